"""Score texts with online logistic context mixing (Mahoney, 2005) and a unigram baseline.

Several hashed contexts each predict log-odds for the next bit. A mixer takes their weighted sum,
selecting weights by the bit's position in its byte and the byte's position in its word. An adaptive
probability map (APM) then calibrates the mixed probability against observed outcomes. The mixer and
APM learn online within a text and are reset for the next, so a score depends only on its own text
and the model. The model is a proper distribution over sequences of words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.llm.batches import add_text_features, cache_per_worker, sanitise_text
from lakegauge.llm.bit_predictors import (
    BitPredictors,
    fit_predictors,
    map_text_blocks,
    estimate_text_bytes,
)
from lakegauge.llm.bit_trees import LOG_ODDS_STEP
from lakegauge.llm.phrases import N_CONTEXTS, N_GATES, spans
from lakegauge.llm.unigram import (
    PARTIAL_SCORE_FIELDS,
    FrequentWords,
    UnigramModel,
    fit_unigrams,
    score_rare_words,
)
from lakegauge.operators.joins import lookup_join
from lakegauge.sources.scratch import (
    leaves_only_its_result,
    materialize,
    short_lived_shuffles,
)

# Approximate training bytes per warm-up mixer, and the minimum number of warm-up mixers.
WARM_UP_BYTES, LEAST_WARM_UPS = 1 << 20, 8

# The mixer updates after each chunk of bytes. Chunks double from the first size up to the last.
FIRST_STRETCH, LAST_STRETCH = 256, 2048
LEARNING_RATE, STEADY_BYTES = 0.25, 200

# Number of APM levels on each side of even odds, and per unit of log-odds.
TOP_LEVEL, LEVELS_PER_UNIT = 48, 4
N_LEVELS = 2 * TOP_LEVEL + 1

# Prior observation count for each APM level, and the maximum count retained from training.
MAP_PRIOR, MAP_MEMORY = 100.0, 2000.0


class Mixer:
    """Mixer with ``weights`` by context, gate and bit, and APM counts (``seen``) by bit and level.

    Odds and levels always refer to the observed bit value. The opposite value uses the mirrored
    level, so the two probabilities sum to 1.
    """

    _GATE_ROWS = np.eye(N_GATES, dtype=np.float32)
    _TOPS = np.full((LAST_STRETCH, 8), TOP_LEVEL, np.float32)
    _BOTTOMS = -_TOPS
    _MIRRORS = np.arange(8 * N_LEVELS).reshape(8, N_LEVELS)[:, ::-1].ravel()
    _CENTRES = np.tile(
        np.arange(8, dtype=np.int32) * N_LEVELS + TOP_LEVEL, (LAST_STRETCH, 1)
    )
    _CHANCES = 1 / (1 + np.exp(-np.arange(-TOP_LEVEL, TOP_LEVEL + 1) / LEVELS_PER_UNIT))
    _PULLS = np.tile(LEARNING_RATE * LOG_ODDS_STEP * (1 - _CHANCES), 8).astype(
        np.float32
    )
    _DAMPING = 1 / (
        np.arange(LAST_STRETCH + 1, dtype=np.float32)[:, None] + STEADY_BYTES
    )

    def __init__(
        self, weights: np.ndarray | None = None, seen: np.ndarray | None = None
    ) -> None:
        shape = N_CONTEXTS, N_GATES, 8
        self.weights = (
            np.full(shape, 1 / N_CONTEXTS, np.float32) if weights is None else weights
        )
        self.seen = np.tile(MAP_PRIOR * self._CHANCES, (8, 1)) if seen is None else seen
        self._lesson: tuple[np.ndarray, ...] | None = None

    def read(self, odds: np.ndarray, gates: np.ndarray) -> float:
        """Return the log loss in bits. Each chunk is scored before the mixer trains on it."""
        loss = 0.0
        for chunk in _iter_growing_slices(len(gates)):
            seen = self._mix(odds[:, chunk], gates[chunk])
            apm_counts = self.seen.ravel()
            probs = (apm_counts / (apm_counts + apm_counts[self._MIRRORS])).astype(
                np.float32
            )
            loss -= float(seen.dot(np.log2(probs)))
        return loss

    def practise(self, odds: np.ndarray, gates: np.ndarray) -> None:
        """Train on the input as ``read`` does, without computing the loss."""
        for chunk in _iter_growing_slices(len(gates)):
            self._mix(odds[:, chunk], gates[chunk])

    def _mix(self, odds: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """Mix a chunk's predictions and return a histogram by bit position and APM level."""
        # Defer each update until the next chunk to avoid a wasted update at the end of a text.
        if self._lesson:
            self._learn(*self._lesson)
        self._lesson, odds = None, odds.astype(np.float32)
        terms = (self.weights * (LOG_ODDS_STEP * LEVELS_PER_UNIT)).take(
            gates, 1, mode="clip"
        )
        terms *= odds
        mixed = np.add.reduce(terms)
        np.maximum(mixed, self._BOTTOMS[: len(gates)], out=mixed)
        np.minimum(mixed, self._TOPS[: len(gates)], out=mixed)
        levels = np.rint(mixed, out=mixed).astype(np.int32)
        levels += self._CENTRES[: len(gates)]
        levels = levels.astype(np.intp)
        seen = np.bincount(levels.ravel(), minlength=self.seen.size).astype(np.float64)
        self._lesson = odds, gates, levels, seen
        return seen

    def _learn(
        self, odds: np.ndarray, gates: np.ndarray, levels: np.ndarray, seen: np.ndarray
    ) -> None:
        odds *= self._PULLS.take(levels, mode="clip")
        updates = self._GATE_ROWS.take(gates, 0, mode="clip").T @ odds
        updates *= self._DAMPING.take(np.bincount(gates, minlength=N_GATES), 0)
        self.weights, self.seen = self.weights + updates, self.seen + seen.reshape(
            self.seen.shape
        )


def _iter_growing_slices(n_bytes: int) -> Iterator[slice]:
    start, size = 0, FIRST_STRETCH
    while start < n_bytes:
        yield slice(start, start + size)
        start = start + size
        size = min(2 * size, LAST_STRETCH)


@dataclass(frozen=True)
class TextModel:
    """The bit ``predictors``, the initial mixer state for each text, and the unigram baseline."""

    predictors: BitPredictors
    weights: np.ndarray
    seen: np.ndarray
    baseline: UnigramModel


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit the model by counting words and contexts in the full ``text`` of every document.

    Each distinct context has its own counts. The initial state of the mixer, a classifier with 256
    weights, is trained on all distinct texts.
    """
    with short_lived_shuffles(docs.sparkSession):
        baseline = fit_unigrams(docs)
    predictors = fit_predictors(docs)
    return TextModel(predictors, *_fit_initial_mixer_state(docs, predictors), baseline)


@leaves_only_its_result
def score_texts(docs: DataFrame, model: TextModel) -> DataFrame:
    """Replace the ``text`` column with its scores, preserving all other columns.

    ``score`` is the log10 probability of the text's words and end marker, and ``bits_per_byte`` is
    the corresponding log loss per predicted byte. ``base_score`` is the baseline's log10
    probability of the text's ``n_tokens`` tokens, of which ``n_known`` were seen in training. Null
    or empty texts are scored as the end marker alone. Duplicate rows are preserved and get
    identical scores. A model fitted on no texts gives every bit even odds. The texts are scanned
    several times instead of being copied, so ``docs`` must be deterministic.
    """
    get_frequent = cache_per_worker(
        docs.sparkSession, FrequentWords, model.baseline.frequent
    )
    state = (model.weights, model.seen)
    score_columns = ["score", "bits_per_byte"]

    def score_block(texts: pa.Table, predictions: Iterator) -> pa.Table:
        results = [
            (Mixer(*state).read(odds, gates), len(gates)) for odds, gates in predictions
        ]
        bits, n_bytes = np.array(results).T
        return pa.table(
            [texts["id"], -bits * math.log10(2), bits / n_bytes], ["id", *score_columns]
        )

    digest = F.unhex(F.sha2(sanitise_text(), 256)).alias("id")
    distinct_texts = _select_distinct_texts(docs).select(
        "text", digest, F.xxhash64("text").alias("group")
    )
    fields = "id binary, score double, bits_per_byte double"
    scores = map_text_blocks(
        distinct_texts, estimate_text_bytes(docs), model.predictors, score_block, fields
    )
    partial_scores = add_text_features(
        docs.drop(*score_columns),
        lambda texts: get_frequent().score(texts),
        PARTIAL_SCORE_FIELDS,
    )
    rows = materialize(
        partial_scores.select(digest, F.struct("*").dropFields("text").alias("row"))
    )
    scored = lookup_join(rows, scores, ["id"], "inner")
    return score_rare_words(scored.select("row.*", *score_columns), model.baseline)


def _select_distinct_texts(docs: DataFrame) -> DataFrame:
    return docs.select(sanitise_text().alias("text")).distinct()


def _fit_initial_mixer_state(
    docs: DataFrame, predictors: BitPredictors
) -> tuple[np.ndarray, np.ndarray]:
    """Train one mixer sequentially on each group of texts and return their average state.

    Uses leave-one-out counts for each byte, so the training odds resemble those of unseen text.
    """

    def train_mixers(texts: pa.Table, predictions: Iterator) -> pa.Table:
        states = []
        for start, end in spans(texts["group"].to_numpy()):
            mixer = Mixer()
            for odds, gates in islice(predictions, end - start):
                mixer.practise(odds, gates)
            states.append(
                {"weights": mixer.weights.ravel(), "seen": mixer.seen.ravel()}
            )
        return pa.Table.from_pylist(states)

    n_bytes = predictors.n_bytes
    group = F.crc32("text") % max(n_bytes // WARM_UP_BYTES + 1, LEAST_WARM_UPS)
    distinct_texts = _select_distinct_texts(docs).withColumns(
        {"id": F.hash("text"), "group": group}
    )
    fields = "weights array<float>, seen array<double>"
    states = map_text_blocks(
        distinct_texts, n_bytes, predictors, train_mixers, fields, less=1
    )
    states = states.withColumn(
        "n_bits", F.aggregate("seen", F.lit(0.0), lambda acc, x: acc + x)
    )
    state_vector = F.concat(
        F.transform("weights", lambda weight: weight * F.col("n_bits")), "seen"
    )
    sums = states.select(F.posexplode(state_vector)).groupBy("pos").sum("col").collect()
    mixer = Mixer()
    if not sums:
        return mixer.weights, mixer.seen
    weights, seen = np.split(np.array(sorted(sums))[:, 1], [mixer.weights.size])
    weights = (weights / seen.sum()).reshape(mixer.weights.shape).astype(np.float32)
    seen = seen.reshape(mixer.seen.shape)
    return weights, seen * np.minimum(MAP_MEMORY / (seen + seen[:, ::-1]), 1)
