"""Classify texts by domain with naive Bayes, using only built-in Spark functions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.sources.scratch import materialize

UNKNOWN = "unknown"

# Number of hash buckets for words. Bounds the size of the broadcast weights table.
N_BUCKETS = 1 << 16

# Interpolation weight of the pooled word frequencies when smoothing each domain's frequencies.
SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes model. ``weights`` maps each word ``bucket`` to per-domain log-likelihoods."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame


def fit_domains(examples: DataFrame) -> DomainModel:
    """Fit a model on ``text`` and ``domain``. With no examples, it always predicts ``unknown``."""
    words = examples.dropna(subset="domain").select("domain", _explode_words())
    counts = materialize(
        words.groupBy("domain", _word_bucket()).agg(
            F.count("word").alias("n_words"),
            F.count_if(_is_first_exploded_row()).alias("n_texts"),
        )
    )
    totals = sorted(
        counts.groupBy("domain").agg(F.sum("n_words"), F.sum("n_texts")).collect()
    )
    domains, n_words, n_texts = zip(*totals or [(UNKNOWN, 0, 1)])
    smoothing_term = SMOOTHING * F.sum("n_words") / max(sum(n_words), 1)
    likelihoods = [
        F.sum(F.when(F.col("domain") == domain, F.col("n_words")).otherwise(0))
        / max(size, 1)
        for domain, size in zip(domains, n_words)
    ]
    log_probs = F.array(
        *(F.log((1 - SMOOTHING) * prob + smoothing_term) for prob in likelihoods)
    )
    weights = (
        counts.filter("n_words > 0")
        .groupBy("bucket")
        .agg(log_probs.alias("likelihoods"))
    )
    return DomainModel(
        list(domains), [math.log(n / sum(n_texts)) for n in n_texts], weights
    )


def compute_domain_posteriors(
    docs: DataFrame, model: DomainModel, keys: Sequence[str]
) -> DataFrame:
    """Return ``n_rows``, ``n_tokens`` and domain ``posteriors``, grouped by ``keys``.

    Rows with the same keys must have the same ``text``. Tokens are whitespace-delimited words.
    Because words are far from independent, the log-likelihood is divided by the square root of the
    token count, so a mixed text keeps probability mass in several domains. A text with no words
    falls back to the priors.
    """
    words = docs.select(*keys, _explode_words()).select("*", _word_bucket())
    log_probs = [
        F.zeroifnull(F.sum(F.col("likelihoods")[i])) for i in range(len(model.domains))
    ]
    aggregated = (
        words.join(F.broadcast(model.weights), "bucket", "left")
        .groupBy(*keys)
        .agg(
            F.count_if(_is_first_exploded_row()).alias("n_rows"),
            F.count("word").alias("n_words"),
            F.array(*log_probs).alias("evidence"),
        )
        .withColumn("n_tokens", F.expr("n_words div n_rows"))
    )
    scale = F.col("n_rows") * F.sqrt(F.greatest("n_tokens", F.lit(1)))
    logits = [
        F.col("evidence")[i] / scale + prior for i, prior in enumerate(model.log_priors)
    ]
    odds = F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits")))
    total = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    return (
        aggregated.withColumn("logits", F.array(*logits))
        .withColumn("odds", odds)
        .withColumn("posteriors", F.transform("odds", lambda x: x / total))
        .select(*keys, "n_rows", "n_tokens", "posteriors")
    )


def _explode_words() -> Column:
    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    return F.posexplode_outer(words).alias("position", "word")


def _is_first_exploded_row() -> Column:
    """True for exactly one exploded row per input text."""
    return F.zeroifnull("position") == 0


def _word_bucket() -> Column:
    return F.when(F.isnotnull("word"), F.pmod(F.hash("word"), F.lit(N_BUCKETS))).alias(
        "bucket"
    )
