"""Tests that toxic passages are detected anywhere in a text. The insults here are made up."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakegauge.llm import queries
from lakegauge.llm.toxicity import (
    fit_extreme_values,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import create_df

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blorg", "snarfle", "grumpkin", "grumpface", "grumpnose"]


def generate_toxic_text(seed):
    words = generate_text(seed).split()
    rng = Random(seed)
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(session):
    """Fit a model on a corpus in which over a third of the texts are toxic near-duplicates."""
    texts = [
        generate_toxic_text(n) if n % 8 == 0 else generate_text(n) for n in range(400)
    ]
    texts += [f"{generate_toxic_text('flood')} harmless {n}" for n in range(250)]
    labels = [(n, int(n % 8 == 0 or n >= 400)) for n in range(len(texts))]
    labels += [
        (None, 1),
        (1, None),
        *labels[:5],
        *((row[0], 0) for row in make_edge_case_rows()),
    ]
    docs = documents(session, texts).union(
        create_df(session, DOCUMENTS_SCHEMA, make_edge_case_rows())
    )
    return fit_toxicity(docs, create_df(session, LABELS_SCHEMA, labels))


def reference_segments(scores, offset=0):
    """Find the highest-scoring segment by brute force, then recurse on both sides of it."""
    spans = [(a, b) for b in range(len(scores) + 1) for a in range(b)]
    a, b = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = (offset + a, offset + b - 1, sum(scores[a:b]))
    return [
        *reference_segments(scores[:a], offset),
        best,
        *reference_segments(scores[b:], offset + b),
    ]


@given(st.lists(st.sampled_from([0, 0, 0, 0, 2, 3, 5]), max_size=40))
def test_linear_scan_finds_all_maximal_segments(gains):
    segments = find_maximal_segments(
        [(pos, gain) for pos, gain in enumerate(gains) if gain], toll=1
    )
    assert segments == reference_segments([gain - 1 for gain in gains])


def test_fit_recovers_extreme_value_distribution_parameters():
    rng = np.random.default_rng(0)
    n_words = rng.integers(10, 2000, 20_000)
    max_scores = (np.log(0.002 * n_words) + rng.gumbel(size=len(n_words))) / 0.7
    distribution = fit_extreme_values(
        np.where(max_scores > 0.97, max_scores, 0), n_words
    )
    assert (distribution.rate, distribution.decay) == pytest.approx(
        (0.002, 0.7), rel=0.1
    )


def test_returns_offsets_of_all_toxic_passages_in_long_text(spark, model):
    passages = ["Blorg, you SNARFLE", "grumpkin é grumpling"]
    text = " ".join(
        [
            "😀",
            generate_text(1, 9000),
            passages[0],
            generate_text(2, 9000),
            passages[1],
            generate_text(3),
        ]
    )
    _, scored = score_toxicity(
        documents(spark, ["before", text]).coalesce(1), model
    ).collect()
    assert [
        text[passage.start : passage.end] for passage in scored.passages
    ] == passages
    assert scored.score > 0.7


def test_classifies_unseen_texts(spark, model):
    texts = [
        generate_toxic_text(n) if n % 2 else f"{generate_text(n, 2 * n)} harmless"
        for n in range(1000, 1100)
    ]
    scored = score_toxicity(documents(spark, texts), model)
    assert scored.filter("int(score >= 0.7) != doc_id % 2").isEmpty()


def test_scores_edge_case_rows_as_non_toxic(spark, model):
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows()),
        "score passages toxic",
    )
    scored = score_toxicity(docs, model).selectExpr("score < 0.1", "passages", "toxic")
    assert_same_rows(scored, [(True, [], "kept")] * len(make_edge_case_rows()))


def test_model_trained_without_labels_returns_neutral_score(spark):
    docs = documents(spark, [generate_toxic_text(0), None])
    scored = score_toxicity(
        docs, fit_toxicity(docs, create_df(spark, LABELS_SCHEMA, []))
    )
    assert_same_rows(scored.select("score"), [(0.5,), (0.5,)])


def test_held_out_precision_and_recall_on_sample(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    held_out = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.85 * predicted_positives
        and true_positives >= 0.5 * actual_positives
    )
