"""Score toxicity by searching texts for their maximum-scoring segments.

Each word scores its log-odds of occurring in toxic text, estimated under Dirichlet priors, minus a
small penalty. One linear scan (Ruzzo and Tompa, 1999) finds all maximal segments, so an insult in a
long text is not averaged away. In clean text the top segment score follows an extreme value
distribution (Karlin and Altschul, 1990), giving each passage a p-value adjusted for text length.
Scoring uses a lexicon of bounded size and requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.llm.batches import (
    add_text_features,
    iter_text_chunks,
    map_batches,
    sanitise_text,
)
from lakegauge.llm.text import GOLDEN_RATIO_64, SpanHashes, to_letter_code_points
from lakegauge.llm.training import with_labels
from lakegauge.sources.scratch import materialize, scratch_scope

# Word prefixes of these lengths also count as terms, so unseen word forms match by stem.
STEM_LENGTHS = (3, 4, 5, 6, 7)

# A mixture of two Dirichlet priors on a term's toxic and clean document counts. A few terms are
# abusive and use these pseudo-counts; the rest shrink towards the base rate with this strength.
ABUSIVE_SHARE = 0.001
ABUSIVE_PRIOR = (8.0, 0.5)
NEUTRAL_STRENGTH = 200.0

# Lower log-odds reflect topic or language rather than abuse, and are set to 0.
MIN_LOG_ODDS = 1.0

WORD_PENALTY = 0.03
SIGNIFICANCE_LEVEL = 0.05


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of segment scores in clean text.

    A text of n words is expected to have ``rate * n * exp(-decay * s)`` segments scoring s or more.
    """

    rate: float
    decay: float

    def surprise(self, score: Column, n_words: Column) -> Column:
        """Return the negative log probability that a clean text has a segment scoring this high."""
        log_expected = F.log(self.rate * n_words) - self.decay * score
        exact = -F.log(-F.expm1(-F.exp(log_expected)))
        return F.when(log_expected < -30, -log_expected).otherwise(exact)

    def evidence(self, segments: Column, n_words: Column) -> Column:
        """Return log1p of the total surprisal of significant segments, or of the best if none."""
        surprisals = F.transform(
            segments, lambda segment: self.surprise(segment["score"], n_words)
        )
        significant = F.filter(surprisals, lambda x: x >= -math.log(SIGNIFICANCE_LEVEL))
        total = F.aggregate(significant, F.lit(0.0), lambda acc, x: acc + x)
        return F.log1p(F.greatest(total, F.array_max(surprisals)))


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed ``terms``, their ``log_odds`` and the calibration from segments to a probability.

    The probability rises logistically with the evidence from ``floor``, the fraction of texts that
    are toxic without any lexical evidence.
    """

    terms: np.ndarray
    log_odds: np.ndarray
    law: ExtremeValueDistribution
    floor: float
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents that ``labels`` marks ``toxic`` (1) or not.

    The lexicon holds the ``max_terms`` most predictive terms. Calibration uses leave-one-out
    counts, so each example is scored like unseen text. With no examples, all texts score 0.5.
    """
    labelled = with_labels(docs.select("doc_id", "text"), labels, "toxic", max_examples)
    with scratch_scope(docs.sparkSession):
        examples = materialize(_deduplicate_examples(labelled))
        terms, n_toxic, n_clean, base_rate = _select_toxic_terms(examples, max_terms)
        leave_one_out = [
            term_log_odds(n_toxic, np.maximum(n_clean - 1, 0), base_rate),
            term_log_odds(n_toxic - 1, n_clean, base_rate),
        ]
        scanned = _scan(examples, terms, np.stack(leave_one_out), F.col("toxic"))
        scanned = materialize(scanned.drop("text"))
        max_score = F.coalesce(F.array_max("passages.score"), F.lit(0.0))
        null_dist = fit_extreme_values(
            *_collect_as_numpy(scanned.where("toxic = 0").select(max_score, "n_words"))
        )
        evidence = null_dist.evidence(F.col("passages"), F.col("n_words"))
        calibration = _fit_logistic(
            *_collect_as_numpy(scanned.select(evidence.alias("x"), "toxic"))
        )
    log_odds = term_log_odds(n_toxic, n_clean, base_rate)
    return ToxicityModel(
        terms[log_odds > 0], log_odds[log_odds > 0], null_dist, *calibration
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``n_words``, the significant ``passages`` and ``score``, the toxicity probability.

    Each passage has ``start`` and ``end`` offsets in code points, a ``score`` and a ``p_value``.
    Null, empty and clean texts have no passages and get the lowest score. Duplicate rows are kept.
    """
    segments = F.col("passages")
    n_words = F.col("n_words")
    passages = F.transform(
        segments,
        lambda s: s.withField(
            "p_value", F.exp(-model.law.surprise(s["score"], n_words))
        ),
    )
    log_odds = model.intercept + model.slope * model.law.evidence(segments, n_words)
    return _scan(docs, model.terms, model.log_odds[None], F.lit(0)).withColumns(
        {
            "passages": F.filter(
                passages, lambda passage: passage["p_value"] <= SIGNIFICANCE_LEVEL
            ),
            "score": 1 - (1 - model.floor) / (1 + F.exp(log_odds)),
        }
    )


def term_log_odds(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute each term's posterior log-odds relative to ``base_rate`` from its document counts."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])

    def evaluate_prior(a: float, b: float) -> tuple[np.ndarray, np.ndarray]:
        loglik = (
            log_gamma(n_toxic + a)
            + log_gamma(n_clean + b)
            - log_gamma(n_toxic + n_clean + a + b)
        )
        loglik -= math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
        return loglik, (n_toxic + a) / (n_toxic + n_clean + a + b)

    abusive_loglik, abusive_mean = evaluate_prior(*ABUSIVE_PRIOR)
    neutral_loglik, neutral_mean = evaluate_prior(
        NEUTRAL_STRENGTH * base_rate, NEUTRAL_STRENGTH * (1 - base_rate)
    )
    p_abusive = np.exp(
        -np.logaddexp(0, neutral_loglik - abusive_loglik - math.log(ABUSIVE_SHARE))
    )
    mean = p_abusive * abusive_mean + (1 - p_abusive) * neutral_mean
    log_odds = np.log(mean / (1 - mean)) - math.log(base_rate / (1 - base_rate))
    return np.where(log_odds >= MIN_LOG_ODDS, log_odds, 0)


def find_maximal_segments(
    scores: Iterable[tuple[int, float]], toll: float
) -> list[tuple[int, int, float]]:
    """Return all maximal segments as (first position, last position, score) tuples.

    ``toll`` is the penalty per position. ``scores`` lists positions in ascending order, each with a
    score above that penalty. Each candidate points to the nearest earlier one that starts at a
    lower cumulative score, which keeps the scan linear.
    """
    candidates: list[tuple[float, float, int, int, int]] = []
    running_total = 0.0
    for position, score in scores:
        first, low = position, running_total - toll * position
        running_total += score
        high, prev_index = running_total - toll * (position + 1), len(candidates) - 1
        while prev_index >= 0:
            prev_low, prev_high, prev_first, _, back_pointer = candidates[prev_index]
            if prev_low < low:
                if prev_high >= high:
                    break
                first, low = prev_first, prev_low
                del candidates[prev_index:]
            prev_index = back_pointer
        candidates.append((low, high, first, position, prev_index))
    return [(first, last, high - low) for low, high, first, last, _ in candidates]


def fit_extreme_values(
    max_scores: np.ndarray, n_words: np.ndarray
) -> ExtremeValueDistribution:
    """Fit a Gumbel distribution to the top segment scores of clean texts by maximum likelihood.

    Many clean texts have no segment. One pseudo-observation with a weak segment keeps the fit
    defined when none has any.
    """
    min_score = MIN_LOG_ODDS - WORD_PENALTY
    excess, n_words = np.append(np.maximum(max_scores - min_score, 0), 1.0), np.append(
        n_words, 100
    )
    n_observed = np.count_nonzero(max_scores) + 1
    decays = np.geomspace(0.05, 2, 200)
    rates = np.array(
        [n_observed / (n_words @ np.exp(-decay * excess)) for decay in decays]
    )
    best_index = np.argmax(n_observed * np.log(decays * rates) - decays * excess.sum())
    decay = float(decays[best_index])
    return ExtremeValueDistribution(
        float(rates[best_index]) * math.exp(decay * min_score), decay
    )


class _TokenizedTexts:
    """Hashed words of a text batch. ``terms`` has one row per distinct word, indexed by ``forms``."""

    def __init__(self, texts: pa.Array) -> None:
        code_points, self.text_starts = to_letter_code_points(texts)
        self.starts, self.ends = (
            (np.flatnonzero(np.diff(code_points > 0)) + 1).reshape(-1, 2).T
        )
        first_word_indices = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(first_word_indices, append=len(self.starts))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        hasher = SpanHashes(code_points)
        self.hashes = hasher.between(self.starts, self.ends + 1)
        self.forms, distinct_hashes = pd.factorize(self.hashes)
        representatives = np.empty(len(distinct_hashes), int)
        representatives[self.forms] = np.arange(len(self.forms))
        starts = self.starts[representatives]
        ends = self.ends[representatives] + 1
        stems = [
            hasher.between(starts, np.minimum(starts + n, ends)) for n in STEM_LENGTHS
        ]
        self.terms = np.column_stack([distinct_hashes, *stems]).view(np.int64)


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Deduplicate examples by label and by their minimum and maximum bigram hash.

    Otherwise thousands of near-duplicates of one toxic text would make all its words look abusive.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, list]:
        words = _TokenizedTexts(texts)
        hashes_by_text = np.split(words.hashes, np.cumsum(words.counts)[:-1])
        bigram_hashes = [
            (h * np.uint64(GOLDEN_RATIO_64) ^ np.roll(h, 1)).view(np.int64)
            for h in hashes_by_text
        ]
        return {
            "echo": [h.min() ^ h.max() >> 1 if len(h) else 0 for h in bigram_hashes]
        }

    is_toxic = (F.col("toxic").cast("int") > 0).cast("int")
    fingerprinted = add_text_features(labelled, compute_fingerprints, "echo long")
    return fingerprinted.groupBy("echo", is_toxic.alias("toxic")).agg(
        F.min(sanitise_text()).alias("text")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the toxic and clean documents containing each term."""
    for batch in batches:
        for texts, labels in iter_text_chunks(
            batch["text"], batch["toxic"], size=1 << 21
        ):
            words = _TokenizedTexts(texts)
            codes, terms = pd.factorize(words.terms.ravel())
            codes_by_word = codes.reshape(words.terms.shape)[words.forms]
            term_text_keys = codes_by_word * len(texts) + words.owners[:, None]
            term_indices, text_indices = np.divmod(
                pd.unique(term_text_keys.ravel()), len(texts)
            )
            counts = np.bincount(
                2 * term_indices + labels.to_numpy()[text_indices],
                minlength=2 * len(terms),
            )
            yield pa.record_batch(
                {"term": terms, "toxic": counts[1::2], "clean": counts[::2]}
            )


def _select_toxic_terms(
    examples: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Return the terms most associated with toxicity, their per-class counts and the base rate."""
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in ("toxic", "clean")]
    partial_counts = map_batches(
        examples, _count_terms, "term long, toxic long, clean long"
    )
    counts = materialize(partial_counts.groupBy("term").agg(*sums))
    total_toxic, total_clean = counts.agg(*sums).first()
    base_rate = (total_toxic + 1) / (total_toxic + total_clean + 2)
    doc_freq = F.col("toxic") + F.col("clean")
    association = (F.col("toxic") - base_rate * doc_freq) / F.sqrt(doc_freq)
    ranked = counts.where((F.col("toxic") > 1) & (association > 0)).orderBy(
        association.desc(), "term"
    )
    return *_collect_as_numpy(ranked.limit(max_terms)), base_rate


def _scan(
    docs: DataFrame, terms: np.ndarray, log_odds: np.ndarray, variant: Column
) -> DataFrame:
    """Add ``n_words`` and all maximal segments. ``variant`` picks each text's ``log_odds`` row."""
    padded_log_odds = np.pad(log_odds, ((0, 0), (0, 1)))
    lexicon = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(terms), padded_log_odds)
    )

    def extract_passages(texts: pa.Array, variants: pa.Array) -> dict[str, object]:
        vocabulary, term_scores = lexicon.value
        words = _TokenizedTexts(texts)
        term_indices = vocabulary.get_indexer(words.terms.ravel()).reshape(
            words.terms.shape
        )
        word_scores = term_scores[:, term_indices].max(2)[
            variants.to_numpy()[words.owners], words.forms
        ]
        all_hits = np.flatnonzero(word_scores)
        hits_by_text = np.split(
            all_hits, np.searchsorted(all_hits, np.cumsum(words.counts)[:-1])
        )
        passages = [
            [
                (
                    words.starts[hits[0] + first] - offset,
                    words.ends[hits[0] + last] - offset,
                    score,
                )
                for first, last, score in find_maximal_segments(
                    zip((hits - hits[:1]).tolist(), word_scores[hits].tolist()),
                    WORD_PENALTY,
                )
            ]
            for hits, offset in zip(hits_by_text, words.text_starts)
        ]
        return {"n_words": words.counts, "passages": passages}

    schema = (
        "n_words long, passages array<struct<start: long, end: long, score: double>>"
    )
    return add_text_features(docs, extract_passages, schema, sanitise_text(), variant)


def _fit_logistic(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float, float]:
    """Fit the floor, intercept and slope by expectation-maximisation.

    Without the floor, a few toxic texts with no evidence would flatten the curve for all others.
    The update steps cannot overshoot (Böhning and Lindsay, 1988).
    """
    features = np.column_stack([np.ones(len(evidence)), evidence])
    ridge = 0.01
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + ridge * np.eye(2))
    floor, weights = 0.01, np.zeros(2)
    for _ in range(1000):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        responsibilities = labels * probs / (floor + (1 - floor) * probs)
        floor = max(
            (labels - responsibilities).sum() / ((1 - responsibilities).sum() + 1),
            1e-12,
        )
        weights += inv_hessian_bound @ (
            features.T @ (responsibilities - probs) - ridge * weights
        )
    return float(floor), float(weights[0]), max(float(weights[1]), 0.0)


def _collect_as_numpy(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().columns]
