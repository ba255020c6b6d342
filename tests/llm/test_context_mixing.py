"""Check that the baseline matches naive counts and the mixing model learns a valid distribution."""

import math
import zlib
from collections import Counter
from dataclasses import replace
from functools import cache
from random import Random

import numpy as np
import pytest

from lakegauge.llm import bit_predictors, context_mixing, queries, unigram
from lakegauge.llm.bit_predictors import (
    Contexts,
    ShardCounts,
    fit_predictors,
    estimate_text_bytes,
)
from lakegauge.llm.context_mixing import Mixer, fit_text_model, score_texts
from lakegauge.llm.text import spell
from lakegauge.sources.scratch import scratch_scope
from tests.by_hand import read_rows
from tests.compare import assert_same_rows
from tests.event_log import measured
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import create_df, settings

PHRASES = [generate_text(n, 5) for n in range(40)]


def phrased(seed):
    return " ".join(Random(seed).choices(PHRASES, k=20))


TRAINING_TEXTS = [None, "", "Two words", *map(phrased, range(150))]


@pytest.fixture(scope="module")
def model(session):
    with scratch_scope(session):
        yield fit_text_model(documents(session, TRAINING_TEXTS))


def reference_baseline(training_texts, texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    token_counts = Counter(token for text in training_texts for token in tokenize(text))
    denominator = token_counts.total() + len(token_counts) + 1
    counts_per_text = [
        [token_counts[token] for token in tokenize(text)] for text in texts
    ]
    return [
        (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((n + 1) / denominator) for n in counts),
        )
        for counts in counts_per_text
    ]


@cache
def all_counts(predictors):
    return ShardCounts(predictors.shards.toArrow().to_pylist())


def bits(model, data, before=()):
    contexts = Contexts([*before, data])
    odds = all_counts(model.predictors).odds(contexts.keys)
    return Mixer(model.weights, model.seen).read(*contexts.predictions(odds)[-1])


def reference_byte_features(text):
    """Yield each byte's four raw contexts, its bit string and its word offset (the mixer gate)."""
    prev_bytes, prev_word, word = b"\n" * 4, b"", b""
    for byte in spell((text or "").encode()):
        yield list(
            enumerate([prev_bytes[2:], prev_bytes, word, (prev_word, word)])
        ), f"{byte:08b}", len(word)
        prev_bytes = prev_bytes[1:] + bytes([byte])
        prev_word, word = (
            (word, b"") if byte == 32 else (prev_word, word + bytes([byte]))
        )


def test_scores_match_naive_context_counts(spark, model):
    counts = Counter(
        (context, bit_string[:i], bit_string[i])
        for text in TRAINING_TEXTS
        for contexts, bit_string, _ in reference_byte_features(text)
        for context in contexts
        for i in range(8)
    )

    def compute_log_odds(context, bit_string, i):
        bit_count, opposite_count = (
            counts[context, bit_string[:i], bit]
            for bit in (bit_string[i], "10"[int(bit_string[i])])
        )
        return round(8 * math.log((bit_count + 0.4) / (opposite_count + 0.4)))

    def compute_score(text):
        features = list(reference_byte_features(text))
        odds = [
            [[compute_log_odds(c, bit_string, i) for i in range(8)] for c in contexts]
            for contexts, bit_string, _ in features
        ]
        gates = np.array([min(word_offset, 7) for *_, word_offset in features])
        bit_cost = Mixer(model.weights, model.seen).read(
            np.array(odds).swapaxes(0, 1), gates
        )
        return -bit_cost * math.log10(2)

    texts = [
        None,
        phrased(3),
        phrased("new"),
        generate_text("new", 300),
        generate_text(0, 300, "de"),
    ]
    scored_rows = (
        score_texts(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        list(map(compute_score, texts))
    )


def test_count_shards_are_smaller_than_twice_the_input_text(spark):
    texts = [generate_text(n, 300) for n in range(300)]
    shards = fit_predictors(documents(spark, texts)).shards.toArrow()
    assert shards.nbytes < 2 * sum(map(len, texts))


def test_multi_pass_scoring_matches_per_text_scores(spark, model, monkeypatch):
    texts = [None, "a \0 é\0 b", "x" * 5000, *map(phrased, [7, *range(30)])]
    docs_df = documents(spark, texts)
    half_task_bytes = estimate_text_bytes(docs_df) // (
        2 * spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(bit_predictors, "BLOCK_BYTES", half_task_bytes)
    scored_rows = score_texts(docs_df, model).orderBy("doc_id").collect()
    expected = [
        -bits(model, spell((text or "").encode())) * math.log10(2) for text in texts
    ]
    assert [row.score for row in scored_rows] == pytest.approx(expected)


def test_counts_are_scanned_at_most_four_times_regardless_of_block_count(
    spark, model, monkeypatch
):
    docs_df = documents(spark, TRAINING_TEXTS)
    passes = []
    monkeypatch.setattr(
        bit_predictors, "materialize", lambda df: passes.append(df) or df
    )
    texts_df = docs_df.selectExpr("doc_id AS group", "doc_id AS id", "text")
    bit_predictors.map_text_blocks(
        texts_df, 10**10, model.predictors, lambda rows, _: rows, "id long"
    )
    assert len(passes) == 4


def test_scoring_does_not_shuffle_counts(spark, model, event_log_dir):
    predictors = fit_predictors(
        documents(spark, [generate_text(n, 300) for n in range(300)])
    )
    with measured(spark, event_log_dir) as job_metrics:
        score_texts(
            documents(spark, [PHRASES[0]]), replace(model, predictors=predictors)
        )
    assert job_metrics.shuffled_bytes < predictors.shards.toArrow().nbytes / 4


def test_shards_use_distinct_buckets_and_leave_no_catalog_tables(spark, model):
    buckets = {path.rpartition("_")[2] for path in model.predictors.shards.inputFiles()}
    assert len(buckets) == model.predictors.n_shards
    assert spark.catalog.listTables(pattern="lakegauge_*") == []


@pytest.mark.parametrize(
    "setting",
    [
        {"spark.sql.sources.bucketing.enabled": "false"},
        {"spark.sql.sources.bucketing.maxBuckets": "3"},
        {"spark.sql.shuffle.partitions": "37"},
    ],
)
def test_edge_case_scores_are_independent_of_bucketing_config(spark, model, setting):
    texts = [None, "", " ", phrased(3), phrased(3), generate_text(0, 50, "de")]
    with settings(spark, setting):
        refitted_model = replace(
            model, predictors=fit_predictors(documents(spark, TRAINING_TEXTS))
        )
        scored_rows = (
            score_texts(documents(spark, texts), refitted_model)
            .orderBy("doc_id")
            .collect()
        )
    expected = [
        -bits(model, spell((text or "").encode())) * math.log10(2) for text in texts
    ]
    assert [row.score for row in scored_rows] == pytest.approx(expected)


def test_training_and_scoring_produce_same_mixer_state(model):
    contexts = Contexts([spell(generate_text(n, 900).encode()) for n in range(3)])
    scoring_mixer, training_mixer = Mixer(), Mixer()
    for prediction in contexts.predictions(
        all_counts(model.predictors).odds(contexts.keys)
    ):
        scoring_mixer.read(*prediction)
        training_mixer.practise(*prediction)
    assert (training_mixer.weights == scoring_mixer.weights).all() and (
        training_mixer.seen == scoring_mixer.seen
    ).all()
    assert (training_mixer.weights != Mixer().weights).any()


@pytest.mark.parametrize("length", [0, 7, 700])
def test_next_byte_probabilities_sum_to_one(model, length):
    prefix = spell(f"{phrased('a')} {phrased('b')}".encode())[:length]
    bit_costs = [
        bits(model, prefix + bytes([byte])) - bits(model, prefix) for byte in range(256)
    ]
    assert sum(2**-cost for cost in bit_costs) == pytest.approx(1)


def test_score_is_independent_of_preceding_texts(model):
    text = spell(phrased("a").encode())
    assert bits(model, text) == bits(model, text, [b"other words \n"])


def test_mixer_adapts_online_to_unseen_language(model):
    text = spell(generate_text(0, 2000, "ru").encode())[:8000]
    assert bits(model, text) - bits(model, text[:4000]) < bits(model, text[:4000])


def test_in_domain_text_has_higher_likelihood_than_shuffled_words(spark, model):
    words = phrased("unseen").split()
    texts = [
        " ".join(words),
        " ".join(Random(0).sample(words, len(words))),
        generate_text(0, 100, "de"),
    ]
    in_domain, shuffled, foreign = (
        score_texts(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert (
        1.5 * in_domain.bits_per_byte < shuffled.bits_per_byte < foreign.bits_per_byte
    )
    assert in_domain.score > in_domain.base_score == pytest.approx(shuffled.base_score)


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize("max_frequent", [0, 30])
def test_edge_case_baseline_is_independent_of_frequent_word_limit(
    spark, model, max_frequent
):
    baseline = unigram.fit_unigrams(documents(spark, TRAINING_TEXTS), max_frequent)
    assert len(baseline.frequent) <= max_frequent
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows()),
        "id row word score n_known rare_words",
    )
    scored_df = score_texts(
        docs_df, type(model)(**vars(model) | {"baseline": baseline})
    )
    baseline_stats = reference_baseline(
        TRAINING_TEXTS, [row[1] for row in make_edge_case_rows()]
    )
    assert_same_rows(
        scored_df.selectExpr(
            "doc_id", "id", "score < 0", "n_tokens", "n_known", "base_score"
        ),
        [
            (row[0], "kept", True, *stats)
            for row, stats in zip(make_edge_case_rows(), baseline_stats)
        ],
    )


def test_mixer_trains_on_all_texts_regardless_of_token_count(spark, model, monkeypatch):
    large_baseline = replace(model.baseline, n_tokens=10**12)
    monkeypatch.setattr(context_mixing, "fit_unigrams", lambda docs_df: large_baseline)
    fitted_model = fit_text_model(documents(spark, TRAINING_TEXTS).repartition(3))
    assert fitted_model.weights == pytest.approx(model.weights)
    assert fitted_model.seen == pytest.approx(model.seen)


def test_empty_training_set_gives_uniform_distribution(spark):
    scored_df = score_texts(
        documents(spark, ["some words", None]), fit_text_model(documents(spark, []))
    )
    assert_same_rows(
        scored_df.select("n_known", "base_score", "bits_per_byte"), [(0, 0.0, 8.0)] * 2
    )


def test_text_likelihoods_on_sample_data(spark, sample_dir):
    docs = {doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in docs}
    baseline_stats = dict(
        zip(
            docs,
            reference_baseline(
                [docs[doc_id] for doc_id in docs if not held_out[doc_id]], docs.values()
            ),
        )
    )
    n_train_tokens = sum(
        baseline_stats[doc_id][0] for doc_id in docs if not held_out[doc_id]
    )
    scored_rows = queries.text_likelihoods(spark, sample_dir).collect()
    expected = [
        (
            doc_id,
            held_out[doc_id],
            *baseline_stats[doc_id][:2],
            n_train_tokens,
            baseline_stats[doc_id][2],
        )
        for doc_id in docs
    ]
    assert_same_rows([row[:6] for row in scored_rows], expected)
    bits_per_byte = sorted(row.bits_per_byte for row in scored_rows if row.held_out)
    assert bits_per_byte[len(bits_per_byte) // 2] < 2.6
