"""Mix sources and domains to target weights, where a document may belong to several domains.

A document counts fully towards its source, and towards each domain in proportion to its classifier
posterior. Its sampling rate is its expected number of copies in the mixture. Projected gradient
descent finds the rates, between 0 and a cap, that minimise the squared error between expected and
target token counts for every source and domain. It starts from uniform rates, so it adjusts them
only as much as the targets require.

The texts are scanned once. Each step then joins a narrow table to per-source statistics and
aggregates it, which scales to any number of sources. Only the per-domain totals and the largest
rate change are collected to the driver. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.llm.domains import DomainModel, compute_domain_posteriors
from lakegauge.llm.training import uniform
from lakegauge.operators.joins import lookup_join
from lakegauge.sources.scratch import leaves_only_its_result, materialize

# The rate expression grows with each step, so the table is rematerialized at this interval.
STEPS_PER_WRITE = 12

STEP_SIZE = 2 / 3


@dataclass(frozen=True)
class TargetShares:
    """Target token shares for sources or domains.

    Entries in ``shares`` are fixed. The remainder is split among the others in proportion to their
    current token counts raised to ``exponent``: 1 keeps their proportions and 0 makes them uniform.
    Names with no tokens are skipped, and the shares are normalised to sum to 1.
    """

    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def divide(
        self, budget: float, names: Sequence, tokens: Sequence[float]
    ) -> list[float]:
        counts = {name: count for name, count in zip(names, tokens) if count > 0}
        shares = {name: self.shares[name] for name in counts if name in self.shares}
        weights = {
            name: count**self.exponent
            for name, count in counts.items()
            if name not in shares
        }
        remainder = max(1 - sum(shares.values()), 0)
        shares |= {
            name: remainder * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        return [
            budget * shares.get(name, 0) / (sum(shares.values()) or 1) for name in names
        ]


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture targets and solver settings. ``epochs`` is the output size relative to the corpus.

    Each source, including the null source, has its own target. The fit converges when a step
    changes every mean rate by less than ``tolerance``.
    """

    sources: TargetShares = TargetShares()
    domains: TargetShares = TargetShares()
    epochs: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 0.002
    max_steps: int = 48
    seed: int = 0


@leaves_only_its_result
def mixing_rates(
    docs: DataFrame, model: DomainModel, mixture: MixtureConfig
) -> DataFrame:
    """Return a sampling rate per distinct (``doc_id``, ``source``, ``text``), keyed by ``row_key``.

    Each row has the duplicate count ``n_rows``, ``n_tokens`` per document, ``posteriors`` by
    domain, ``rate``, and ``copies``: the rate after unbiased, hash-based stochastic rounding. Null
    or empty texts have no tokens and get rate 0. Targets that are infeasible under the rate cap are
    met as closely as possible.
    """
    keyed = docs.select(_row_key(), "doc_id", F.col("source").cast("string"), "text")
    doc_stats = materialize(
        compute_domain_posteriors(keyed, model, ["doc_id", "source", "row_key"])
    )
    rates = _fit_sampling_rates(doc_stats, model.domains, mixture)
    rate = F.when(F.col("n_tokens") > 0, F.col("rate")).otherwise(0.0)
    output_cols = {
        "posteriors": F.map_from_arrays(F.lit(model.domains), "posteriors"),
        "rate": rate,
        "copies": F.floor(rate + uniform("row_key", F.lit(mixture.seed))).cast("int"),
    }
    return rates.select(*doc_stats.columns, "rate").withColumns(output_cols)


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, preserving all its columns."""

    def join_keys(row_key: Column) -> tuple[Column, Column]:
        return row_key, F.struct("doc_id").alias("id")

    rows = docs.select(*join_keys(_row_key()), F.struct("*").alias("row"))
    sampled = rates.filter("copies > 0").select(*join_keys(F.col("row_key")), "copies")
    exploded_keys = rates.select(
        *join_keys(F.col("row_key")), F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    joined = lookup_join(
        rows, sampled, ["row_key", "id"], "inner", source=exploded_keys
    )
    return joined.select(F.inline(F.array_repeat("row", "copies")))


def _row_key() -> Column:
    return F.xxhash64("doc_id", F.isnull("source"), "source", "text").alias("row_key")


def _fit_sampling_rates(
    doc_stats: DataFrame, domains: list[str], mixture: MixtureConfig
) -> DataFrame:
    """Minimise the sum of ``(expected - target) ** 2 / present`` over all sources and domains.

    With each rate weighted by its tokens, the source and domain terms each have curvature at most
    1. Any step size below 1 therefore reduces the loss, and 2/3 converges fastest when the two
    terms are independent.
    """
    # Wrap the source in a struct to make the join key null-safe.
    doc_stats = doc_stats.withColumn("key", F.struct("source"))
    checkpoint_cols = [*doc_stats.columns, "rate"]
    domain_cols = [f"domain_{n}" for n in range(len(domains))]
    domain_totals = [F.zeroifnull(F.sum(name)) for name in domain_cols]
    source_tokens = materialize(
        _compute_expected_tokens(
            doc_stats.withColumn("rate", F.lit(1.0)), ["key"], domain_cols
        )
    )
    domain_tokens = source_tokens.agg(*domain_totals).first()
    budget = mixture.epochs * sum(domain_tokens)
    targets = mixture.domains.divide(budget, domains, domain_tokens)

    initial_rate = min(mixture.epochs, mixture.max_rate)
    rate, expected = F.lit(float(initial_rate)), [
        initial_rate * count for count in domain_tokens
    ]
    sources = _with_targets(
        source_tokens.selectExpr("key", "expected as present"), mixture.sources, budget
    )
    sources = sources.withColumn("expected", rate * F.col("present"))
    rates = doc_stats.withColumn("rate", rate)
    for step in range(1, mixture.max_steps + 1):
        # Each source keeps one update column per step since the table was last materialized.
        update_col = f"pull_{step % STEPS_PER_WRITE}"
        sources = sources.drop("earlier", *domain_cols).withColumnRenamed(
            "expected", "earlier"
        )
        sources = sources.withColumn(
            update_col, STEP_SIZE * _rate_gap("target", "earlier")
        )
        domain_updates = [
            STEP_SIZE * (t - e) / (n or 1)
            for t, e, n in zip(targets, expected, domain_tokens)
        ]
        rate = _step(rate, F.col(update_col), domain_updates, mixture.max_rate)
        rates = lookup_join(doc_stats, sources, ["key"], "inner").withColumn(
            "rate", rate
        )
        sources = materialize(
            _compute_expected_tokens(rates, sources.columns, domain_cols)
        )
        if step % STEPS_PER_WRITE == 0:
            doc_stats = materialize(rates.select(checkpoint_cols))
            rate = F.col("rate")
        max_delta = F.zeroifnull(F.max(F.abs(_rate_gap("expected", "earlier"))))
        previous, (source_delta, *expected) = (
            expected,
            sources.agg(max_delta, *domain_totals).first(),
        )
        domain_deltas = (
            abs(new - old) / (n or 1)
            for new, old, n in zip(expected, previous, domain_tokens)
        )
        if max(source_delta, *domain_deltas) < mixture.tolerance:
            break
    return rates


def _with_targets(
    sources: DataFrame, targets: TargetShares, budget: float
) -> DataFrame:
    """Add each source's ``target``, matching ``TargetShares.divide`` on its ``present`` tokens."""
    source = F.col("key.source")
    n_tokens = F.col("present")
    overrides = [
        F.when(source.eqNullSafe(name), float(share))
        for name, share in targets.shares.items()
    ]
    fixed_share = F.when(
        n_tokens > 0, F.coalesce(*overrides, F.lit(None).cast("double"))
    )
    free_weight = F.when((n_tokens > 0) & F.isnull("fixed"), n_tokens**targets.exponent)
    shares = sources.withColumn("fixed", fixed_share).withColumn("free", free_weight)
    total_fixed, total_free = shares.agg(
        F.zeroifnull(F.sum("fixed")), F.sum("free")
    ).first()
    remainder = max(1 - total_fixed, 0) if total_free else 0
    share = F.coalesce(
        "fixed", remainder * F.col("free") / (total_free or 1), F.lit(0.0)
    )
    target = budget * share / (total_fixed + remainder or 1)
    return shares.select(*sources.columns, target.alias("target"))


def _rate_gap(tokens_col: str, baseline_col: str) -> Column:
    """Express the difference between two token counts of a source as a difference in mean rate."""
    return F.zeroifnull(
        F.try_divide(F.col(tokens_col) - F.col(baseline_col), F.col("present"))
    )


def _step(
    rate: Column, source_update: Column, domain_updates: list[float], max_rate: float
) -> Column:
    """Apply one gradient descent step and clip the rate to ``[0, max_rate]``."""
    total_update = source_update
    for i, update in enumerate(domain_updates):
        total_update += F.col("posteriors")[i] * update
    return F.least(F.greatest(rate + total_update, F.lit(0.0)), F.lit(float(max_rate)))


def _compute_expected_tokens(
    rates: DataFrame, source_cols: list[str], domain_cols: list[str]
) -> DataFrame:
    """Return each source's ``expected`` token count at these rates, with a per-domain breakdown."""
    rates = rates.withColumn("tokens", F.col("rate") * _total_tokens())
    tokens = F.col("tokens")
    posteriors = F.col("posteriors")
    domain_sums = [
        F.sum(tokens * posteriors[i]).alias(name) for i, name in enumerate(domain_cols)
    ]
    return rates.groupBy(*source_cols).agg(
        F.sum(tokens).alias("expected"), *domain_sums
    )


def _total_tokens() -> Column:
    return F.col("n_rows") * F.col("n_tokens")
