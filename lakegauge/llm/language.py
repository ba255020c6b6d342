"""Identify languages with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit of the code splits the languages in two. One linear
classifier over hashed letter n-grams predicts each bit. Loss-weighted decoding (Escalera, Pujol
and Radeva, 2008) then picks the nearest codeword, weighting each bit by its accuracy for that
language, so a few bit errors are tolerated. Model size is independent of the corpus, and inference
requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.llm.batches import (
    add_text_features,
    iter_text_chunks,
    map_batches,
    sanitise_text,
)
from lakegauge.llm.text import GOLDEN_RATIO_64, to_letter_code_points
from lakegauge.llm.training import uniform
from lakegauge.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 5
BUCKET_BITS = 18
MAX_CODE_BITS = 31
POSITION_BATCH_SIZE = 1 << 14

# Additive smoothing on relative n-gram frequencies, to limit the influence of rare n-grams.
SMOOTHING = 2e-6

# Pseudocount added to each text's letter count, which shrinks short texts' mean weights towards 0.
NEUTRAL_LETTERS = 4

# Scales a bit's margin, which is about 1 for a typical text, to log-odds.
SHARPNESS = 3.0


@dataclass(frozen=True)
class LanguageModel:
    """Fitted parameters of the language classifier.

    ``code`` (1 or -1) and ``trust`` (the loss weights) have one row per language, and ``weights``
    has one row per bucket. All have one column per bit. A bit's margin is the text's mean weight
    minus the bit's ``offset``.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    offset: np.ndarray
    trust: np.ndarray


def fit_languages(
    examples: DataFrame, examples_per_language: int = 5000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using about ``examples_per_language`` rows per language.

    Rows are sampled by a hash of the text and deduplicated. Examples with no language or no letters
    are ignored.
    """
    labelled = examples.filter(F.col("lang") != UNDETERMINED).select(
        "lang", sanitise_text().alias("text")
    )
    lang_counts = labelled.groupBy("lang").count().collect()
    map_args = [
        F.lit(x)
        for lang, count in lang_counts
        for x in (lang, examples_per_language / count)
    ]
    fraction = F.create_map(*map_args).cast("map<string, double>")[F.col("lang")]
    raw_sample = labelled.filter(
        (uniform("text") < fraction) & F.col("text").rlike(r"\p{L}")
    )
    with scratch_scope(examples.sparkSession):
        sample = materialize(raw_sample.distinct())
        ngram_counts = materialize(
            map_batches(sample, _count_ngrams, "lang string, bucket long, n long")
        )
        totals = dict(sorted(ngram_counts.groupBy("lang").agg(F.sum("n")).collect()))
        code = build_codewords(len(totals))
        if len(totals) < 2:
            empty_weights = np.zeros((1 << BUCKET_BITS, 0), np.float32)
            return LanguageModel(list(totals), code, empty_weights, np.zeros(0), code)
        return _calibrate(
            sample, list(totals), code, _compute_bit_weights(ngram_counts, totals, code)
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` in [0, 1] and an ``ambiguous`` flag.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``; ties are
    broken alphabetically. Null texts and texts with no letters get ``und`` with score 0 and are
    flagged ambiguous, as are all texts if the model has no languages. Duplicate rows are preserved.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    labels = np.array([*model.languages, UNDETERMINED], object)
    code = model.code
    offset = model.offset
    loss_weights = model.trust

    def predict_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        probs = np.zeros((len(texts), len(labels) + 1))
        if len(code):
            margins = _compute_mean_weights(texts, broadcast_weights.value) - offset
            probs[:, : len(code)] = decode(margins, code, loss_weights)
        probs[[not any(map(str.isalpha, text)) for text in texts.to_pylist()]] = 0
        second_best, best = np.sort(probs)[:, -2:].T
        return {
            "lang_pred": labels[np.where(best > 0, probs.argmax(1), -1)],
            "score": best,
            "ambiguous": (best == 0) | (best - second_best < min_score_gap),
        }

    return add_text_features(
        docs, predict_batch, "lang_pred string, score double, ambiguous boolean"
    )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for few languages, or the best-separated random code for many."""
    n_splits = 2 ** max(n_languages - 1, 0) - 1
    if n_splits <= MAX_CODE_BITS:
        return 1 - 2 * (
            np.arange(1, n_splits + 1) >> np.arange(n_languages)[:, None] & 1
        )
    balanced = np.tile(1 - 2 * (np.arange(n_languages)[:, None] % 2), MAX_CODE_BITS)
    candidates = (
        np.random.default_rng(seed).permuted(balanced, axis=0) for seed in range(200)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def decode(
    margins: np.ndarray, code: np.ndarray, loss_weights: np.ndarray
) -> np.ndarray:
    """Return per-text language probabilities from each codeword's weighted logistic loss."""
    losses = sum(
        np.logaddexp(0, -sign * SHARPNESS * margins) @ (loss_weights * (code == sign)).T
        for sign in (1, -1)
    )
    scores = np.exp(losses.min(1, keepdims=True) - losses)
    return scores / scores.sum(1, keepdims=True)


def _compute_bit_weights(
    ngram_counts: DataFrame, totals: dict[str, int], code: np.ndarray
) -> np.ndarray:
    """Return the log-ratio of each n-gram's mean frequency between each bit's two classes."""
    class_masks = np.hstack([code == 1, code == -1])
    factors = (
        class_masks / class_masks.sum(0) / np.array(list(totals.values()))[:, None]
    )
    lang_factors = pa.table({"lang": list(totals), "factors": factors.tolist()})
    means = [
        F.sum(F.col("n") * F.col("factors")[i]) + SMOOTHING
        for i in range(len(class_masks.T))
    ]
    log_ratios = [F.log(pos / neg) for pos, neg in zip(means, means[code.shape[1] :])]
    bucket_ratios = (
        ngram_counts.join(
            F.broadcast(ngram_counts.sparkSession.createDataFrame(lang_factors)), "lang"
        )
        .groupBy("bucket")
        .agg(F.array(*log_ratios).cast("array<float>").alias("ratios"))
        .toArrow()
    )
    weights = np.zeros((1 << BUCKET_BITS, code.shape[1]), np.float32)
    flat_ratios = pc.list_flatten(bucket_ratios["ratios"]).to_numpy()
    weights[bucket_ratios["bucket"].to_numpy()] = flat_ratios.reshape(-1, code.shape[1])
    return weights


def _calibrate(
    sample: DataFrame, languages: list[str], code: np.ndarray, weights: np.ndarray
) -> LanguageModel:
    """Set each bit's threshold midway between its closest opposing languages; measure accuracy."""
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(weights)

    def score_batch(texts: pa.Array) -> dict[str, list]:
        return {"means": _compute_mean_weights(texts, broadcast_weights.value).tolist()}

    scored = materialize(
        add_text_features(sample, score_batch, "means array<double>").drop("text")
    )
    bit_scores = [F.col("means")[bit] for bit in range(code.shape[1])]

    def average_by_language(exprs: Iterable) -> np.ndarray:
        averages = dict(
            scored.groupBy("lang").agg(F.array(*map(F.avg, exprs))).collect()
        )
        return np.array(
            [averages.get(language, [0.0] * len(bit_scores)) for language in languages]
        )

    means = average_by_language(bit_scores)
    positive = np.ma.array(means, mask=code < 0)
    negative = np.ma.array(means, mask=code > 0)
    thresholds = (positive.min(0) + negative.max(0)).data / 2
    scale = np.maximum((positive.mean(0) - negative.mean(0)).data / 2, 1e-3)
    positive_rate = average_by_language(
        (score > t).cast("int") for score, t in zip(bit_scores, thresholds.tolist())
    )
    accuracy = np.where(code == 1, positive_rate, 1 - positive_rate) + 1e-3
    loss_weights = accuracy / accuracy.mean(1, keepdims=True)
    return LanguageModel(
        languages,
        code,
        (weights / scale).astype(np.float32),
        thresholds / scale,
        loss_weights,
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            counts = np.zeros(1 << BUCKET_BITS, np.int64)
            for (texts,) in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                for _, buckets in _iter_ngram_buckets(to_letter_code_points(texts)[0]):
                    np.add.at(counts, buckets.ravel(), 1)
            nonzero = np.flatnonzero(counts[1:]) + 1
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(nonzero)),
                    "bucket": nonzero,
                    "n": counts[nonzero],
                }
            )


def _compute_mean_weights(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Sum n-gram weights per text and bit, and normalise by the text's letter count."""
    code_points, starts = to_letter_code_points(texts)
    sums = np.zeros((len(texts), weights.shape[1]))
    for chunk_start, buckets in _iter_ngram_buckets(code_points):
        low = np.searchsorted(starts, chunk_start, "right") - 1
        high = np.searchsorted(starts, chunk_start + buckets.shape[1])
        offsets = np.maximum(starts[low:high] - chunk_start, 0)
        sums[low:high] += np.add.reduceat(
            weights.take(buckets, 0).sum(0), offsets, dtype=float
        )
    return sums / (
        np.add.reduceat(code_points > 0, starts, dtype=int)[:, None] + NEUTRAL_LETTERS
    )


def _iter_ngram_buckets(code_points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's start offset and the hash buckets of the n-grams ending at each position.

    A valid n-gram lies within one word and may include its boundaries. All others map to bucket 0.
    """
    padded = np.concatenate([np.zeros(MAX_NGRAM_LENGTH, np.uint32), code_points])
    for chunk_start in range(1, len(code_points), POSITION_BATCH_SIZE):
        size = min(POSITION_BATCH_SIZE, len(code_points) - chunk_start)
        lagged = [
            padded[chunk_start + MAX_NGRAM_LENGTH - lag :][:size]
            for lag in range(MAX_NGRAM_LENGTH)
        ]
        buckets = np.empty((MAX_NGRAM_LENGTH, size), np.uint32)
        hashes = np.zeros(size, np.uint32)
        within_word = np.ones(size, bool)
        for lag, chars in enumerate(lagged):
            hashes = (hashes ^ hashes >> 15) + chars + 1
            hashes *= np.uint32(GOLDEN_RATIO_64 >> 32)
            if lag >= 2:
                within_word &= lagged[lag - 1] > 0
            is_valid = within_word if lag >= 2 else (lagged[0] | chars) > 0
            buckets[lag] = (hashes >> 32 - BUCKET_BITS) * is_valid
        yield chunk_start, buckets
