"""Small, fully synthetic text corpora for tests."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.by_hand import find_connected_components
from tests.tables import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th ing er wh ou ea st ly".split(),
    "de": "sch ung ei ü keit pf ch ß".split(),
    "fr": "eau oi é ç ier aux è que".split(),
    "es": "ción ñ ll ado í rr ue os".split(),
    "ru": "ов ст ни ж ть ка щи мы".split(),
    "el": "ος αι θη λω πε ξι νυ φα".split(),
    "hi": "का री मे नो सु ता वि है".split(),
}
COMMON_WORDS = {
    "en": "the of and",
    "de": "der und die",
    "fr": "le de et",
    "es": "el que y",
}


def generate_text(seed: Hashable, n_words: int = 80, lang: str = "en") -> str:
    rng = Random(str(seed))
    common_words = COMMON_WORDS.get(lang, "").split()

    def generate_word() -> str:
        if common_words and rng.random() < 0.3:
            return rng.choice(common_words)
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))

    return " ".join(generate_word() for _ in range(n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two WORDS",
    "123 456 !!!",
    "İstanbul ΣΊΣΥΦΟΣ ǅ J̌ é 😀 表 nul\0byte no break wide\x1fsep",
    "y" * 70_000,
    generate_text("long", 60_000),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, all nulls, a null ID, a duplicate row and a duplicate ID."""
    rows = [(1000 + i, text, "en", "web") for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate = (2000, generate_text("twice"), None, None)
    return [
        *rows,
        (None,) * 4,
        (None, generate_text("nameless")),
        duplicate,
        duplicate,
        (2000, generate_text("namesake")),
    ]


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a literal column for each space-separated name, plus two whose names need quoting."""
    return df.withColumns(
        {name: F.lit("kept") for name in [*column_names.split(), "a.b", "c`d"]}
    )


def get_component_ids(
    nodes: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = find_connected_components([*zip(nodes, nodes), *edges])
    return {node: min(component) for component in components for node in component}
