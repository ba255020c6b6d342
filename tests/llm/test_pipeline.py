"""Tests that each pipeline stage feeds the next, and that all queries handle empty tables."""

import inspect

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from lakegauge.llm import queries
from lakegauge.sources import files
from lakegauge.sources.scratch import materialize, get_scratch_root
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import write_table

QUERY_FUNCTIONS = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    and function.__annotations__["return"] == "DataFrame"
]


@pytest.fixture
def corpus_dir(tmp_path):
    rows = [
        (n, generate_text(n, 60, lang), lang, "web")
        for n, lang in enumerate(["en", "en", "de", "fr"] * 25)
    ]
    # Add an uppercase duplicate, a mislabelled text and a fake password.
    rows += [
        (100, rows[0][1].upper(), "en", "web"),
        (101, generate_text(101, 60, "de"), "en", "books"),
    ]
    rows += [
        (102, f"{generate_text(102)} password: made-up-value", "en", "books"),
        *make_edge_case_rows(),
    ]
    write_table(
        tmp_path / "documents.parquet", StructType.fromDDL(DOCUMENTS_SCHEMA), rows
    )
    labels = [(n, 1, 0) for n in range(60)]
    write_table(
        tmp_path / "labels.parquet",
        StructType.fromDDL("doc_id long, quality int, toxic int"),
        labels,
    )
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir):
    docs = with_conflicting_columns(
        queries.read_table(spark, corpus_dir), "score row lang_pred"
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        results.append(docs.collect())
    identified, deduplicated, redacted, mixed, packed = results
    ids = [{row.doc_id for row in rows} for rows in results]

    assert all(
        list(rows[0].asDict()) == list(corpus_pipeline.COLUMNS) for rows in results[:-1]
    )
    assert ids[0] >= set(range(103)) and ids[0].isdisjoint({1000, 1001, 1002, 1005})
    assert [row.lang for row in identified if row.doc_id == 101] == ["de"]
    assert ids[0] - ids[1] == {100} and len(deduplicated) == len(identified) - 2
    (redacted_row,) = set(redacted) - {
        row for row in redacted if row.text in {doc.text for doc in deduplicated}
    }
    assert redacted_row.text.endswith(
        "password: [SECRET]"
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert (
        set(mixed) <= set(redacted) and sum(row.source == "books" for row in mixed) > 2
    )
    assert_same_rows(
        [row[:1] for row in packed if row.piece == 0], [row[:1] for row in mixed]
    )

    scratch_before = files.children(spark, get_scratch_root(spark))
    assert_same_rows(
        [row[:5] for row in corpus_pipeline.run(spark, corpus_dir).collect()],
        [row[:5] for row in packed],
    )
    assert (
        len(files.children(spark, get_scratch_root(spark))) == len(scratch_before) + 1
    )


@pytest.mark.parametrize(
    "run", [*QUERY_FUNCTIONS, corpus_pipeline.run], ids=lambda run: run.__name__
)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, run):
    assert run(spark, empty_dir).collect() == []
