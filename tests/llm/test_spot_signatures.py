"""Tests that spot signatures match a reference implementation and pruning misses no similar pair."""

import re
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from lakegauge.llm.spot_signatures import (
    ANCHORS,
    are_similar,
    jaccard,
    similar_documents,
    spot_signatures,
)
from tests.compare import assert_same_rows, get_query_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    get_component_ids,
    with_conflicting_columns,
)
from tests.tables import create_df


def signatures_by_hand(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    content_positions = [pos for pos, word in enumerate(words) if word not in ANCHORS]
    signatures = {
        (
            words[pos - 1] if pos else None,
            *(words[chain_pos] for chain_pos in content_positions[n : n + 4]),
        )
        for n, pos in enumerate(content_positions)
        if pos == 0 or words[pos - 1] in ANCHORS or len(content_positions) == len(words)
    }
    return signatures or ({text} if text else set())


def reference_jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_similarity_matches_reference_without_python_udfs(spark):
    base = generate_text(0, 200)
    texts = [
        None,
        "",
        "?!",
        "the of",
        "The OF",
        "one two three four five six",
        "one two three four five",
    ]
    texts += [
        base,
        base.upper(),
        base[:600],
        apply_random_edits(base, 1, 3),
        f"Home | News | {base}",
        generate_text(1, 200, "fr"),
    ]
    pairs = list(combinations(texts, 2))
    left, right = (spot_signatures(F.col(name)) for name in ("one", "other"))
    pairs_df = create_df(spark, "one string, other string", pairs).repartition(1)
    result = pairs_df.select(
        "*", F.size(left), jaccard(left, right), are_similar(left, right)
    )
    signature_pairs = [list(map(signatures_by_hand, pair)) for pair in pairs]
    expected_metrics = [
        (len(pair[0]), reference_jaccard(*pair), reference_jaccard(*pair) >= 0.8)
        for pair in signature_pairs
    ]
    assert_same_rows(
        result, [(*pair, *metrics) for pair, metrics in zip(pairs, expected_metrics)]
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result))


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_components_match_brute_force(spark, threshold):
    rng = Random(5)
    texts = [generate_text(n, 30 + 40 * n) for n in range(10)]
    for n in range(200):
        source = rng.choice([texts[9], rng.choice(texts)])
        texts.append(
            apply_random_edits(
                source[: len(source) * rng.randint(17, 22) // 20], n, rng.randrange(8)
            )
        )
    signatures = list(map(signatures_by_hand, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if reference_jaccard(signatures[a], signatures[b]) >= threshold
    ]
    expected = get_component_ids(range(len(texts)), edges)
    assert_same_rows(
        similar_documents(documents(spark, texts), threshold), expected.items()
    )


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows()), "set node class_id"
    )
    expected = [
        (doc_id, doc_id if text else 1000) for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(similar_documents(docs), expected)
