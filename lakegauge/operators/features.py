"""Prepare numeric features: bin, smooth, scale and combine them.

Statistics are fitted on finite values. There is one per column or per bin, so they are collected
and applied as literals, and the input table is never shuffled or joined. Rows with null, NaN or
infinite values are kept and get a null result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.cells import sum_columns, column, finite_or_null, is_non_empty
from lakegauge.functions.dates import format_date, parse_date
from lakegauge.functions.features import bin_number, count_edges_at_or_below, rescaled
from lakegauge.operators.ordering import compute_exact_medians
from lakegauge.operators.weights import fit_weights, weighted_index
from lakegauge.sizing import coalesce_for_sketching

BinEdges = Sequence[float]
Range = tuple[float | None, float | None]

BIN_AGGREGATES = {"mean": F.avg, "min": F.min, "max": F.max}
BIN_STATISTICS = (*BIN_AGGREGATES, "median")
BIN_EDGE_ACCURACY = 10_000


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], name_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot finite values of ``columns`` into ``name_col`` and ``value``, retaining ``keep``."""
    cells = [
        F.struct(
            F.lit(name).alias(name_col), finite_or_null(column(name)).alias("value")
        )
        for name in columns
    ]
    return df.select(*keep, F.inline(F.array(*cells))).filter(
        F.col("value").isNotNull()
    )


def bin_features(
    df: DataFrame,
    bin_edges: Mapping[str, BinEdges],
    output_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace each feature with its bin number, named by ``output_cols`` or ``<feature>_bin``."""
    renames = {feature: f"{feature}_bin" for feature in bin_edges} | dict(
        output_cols or {}
    )
    binned = {
        feature: bin_number(column(feature), edges)
        for feature, edges in bin_edges.items()
    }
    return df.withColumns(binned).withColumnsRenamed(renames)


def fit_bins(
    df: DataFrame, feature: str, edges: BinEdges, statistics: Sequence[str] = ("mean",)
) -> dict[str, list[float | None]]:
    """Compute the requested ``BIN_STATISTICS`` as lists indexed by bin, with None for empty bins."""
    if unknown := set(statistics) - set(BIN_STATISTICS):
        raise ValueError(
            f"unknown statistics {sorted(unknown)}; choose from {BIN_STATISTICS}"
        )
    value = finite_or_null(column(feature))
    binned = df.select(
        bin_number(value, edges).alias("bin"), value.alias("value")
    ).dropna()
    summary = binned.groupBy("bin").agg(
        *(agg_fn("value").alias(name) for name, agg_fn in BIN_AGGREGATES.items())
    )
    if "median" in statistics:
        summary = summary.join(compute_exact_medians(binned, ["bin"], "value"), "bin")
    stats_by_bin = {row["bin"]: row for row in summary.collect()}
    return {
        name: [
            stats_by_bin[i][name] if i in stats_by_bin else None
            for i in range(len(edges) + 1)
        ]
        for name in statistics
    }


def lookup_bin_value(
    feature: str, edges: BinEdges, bin_values: Sequence[float | None]
) -> Column:
    """Return the entry of ``bin_values`` for the bin that the feature falls into."""
    return F.get(
        F.array(*map(_double_literal, bin_values)),
        bin_number(finite_or_null(column(feature)), edges),
    )


def smooth_feature(
    df: DataFrame, feature: str, edges: BinEdges, output_cols: str | Mapping[str, str]
) -> DataFrame:
    """Replace a feature with statistics of its bin.

    ``output_cols`` maps each new column to one of ``BIN_STATISTICS``; a single name gets the mean.
    """
    stat_by_col = {output_cols: "mean"} if isinstance(output_cols, str) else output_cols
    bin_stats = fit_bins(df, feature, edges, list(stat_by_col.values()))
    smoothed = df.withColumns(
        {
            name: lookup_bin_value(feature, edges, bin_stats[stat])
            for name, stat in stat_by_col.items()
        }
    )
    return smoothed if feature in stat_by_col else smoothed.drop(feature)


def fit_ranges(df: DataFrame, features: Sequence[str]) -> dict[str, Range]:
    """Compute the minimum and maximum finite value of each feature in one pass."""
    values = [finite_or_null(column(feature)) for feature in features]
    ranges = df.agg(*(F.struct(F.min(value), F.max(value)) for value in values)).first()
    return dict(zip(features, map(tuple, ranges)))


def scaled_value(feature: str, bounds: Range) -> Column:
    """Min-max scale a feature using fitted bounds, without clipping; 0.5 if min equals max."""
    return rescaled(column(feature), *map(_double_literal, bounds))


def min_max_scale(
    df: DataFrame,
    features: Sequence[str],
    output_col: str = "norm_features",
    as_vector: bool = False,
) -> DataFrame:
    """Scale each feature to [0, 1] and add the results as a single array column.

    ``as_vector`` gives an MLlib vector instead, ready for an estimator, with NaN in place of null.
    """
    ranges = fit_ranges(df, features)
    scaled = [scaled_value(name, ranges[name]) for name in features]
    if not as_vector:
        return df.withColumn(output_col, F.array(*scaled))
    filled = [F.coalesce(value, F.lit(math.nan)) for value in scaled]
    return df.withColumn(output_col, array_to_vector(F.array(*filled)))


def add_weighted_sum(
    df: DataFrame,
    columns: Sequence[str],
    weights: Sequence[float],
    output_col: str = "weighted_score",
    term_names: Sequence[str] = (),
) -> DataFrame:
    """Add the weighted sum of ``columns``, and the individual terms if ``term_names`` is given."""
    if len(columns) != len(weights) or len(term_names) not in (0, len(columns)):
        raise ValueError("columns, weights and term names must be equally many")
    terms = [
        finite_or_null(column(name)) * float(weight)
        for name, weight in zip(columns, weights)
    ]
    return df.withColumns(
        {**dict(zip(term_names, terms)), output_col: sum_columns(terms)}
    )


def add_entropy_index(
    df: DataFrame, features: Sequence[str], output_col: str
) -> DataFrame:
    """Replace finite features with their scaled values and add their entropy-weighted sum."""
    ranges = fit_ranges(df, features)
    scaled = df.withColumns(
        {name: scaled_value(name, ranges[name]) for name in features}
    )
    index = weighted_index(features, F.lit(fit_weights(scaled, features)))
    return scaled.withColumn(output_col, F.when(index > 1, 1.0).otherwise(index))


def compute_quantile_bins(
    df: DataFrame, features: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Split each feature into approximate quantile bins, with each bin's exact count and mean."""
    values = unpivot_finite_values(df, features, "feature_name")
    probabilities = [i / n_bins for i in range(1, n_bins)]
    # Collect the edges once, since re-evaluating approximate percentiles could change them.
    quantile_exprs = [
        F.percentile_approx(
            finite_or_null(column(name)), probabilities, BIN_EDGE_ACCURACY
        )
        for name in features
    ]
    quantiles = coalesce_for_sketching(df).agg(*quantile_exprs).first()
    bin_edges = {name: edges for name, edges in zip(features, quantiles) if edges}
    edges_map = F.create_map(
        *(F.lit(part) for entry in bin_edges.items() for part in entry)
    )
    edges_map = edges_map.cast("map<string,array<double>>")
    edges = edges_map[F.col("feature_name")]
    bin_no = F.col("bin_no")
    assigned_bin = count_edges_at_or_below(
        F.col("value"), [edges[i] for i in range(n_bins - 1)]
    )
    all_bins = (
        df.sparkSession.range(1)
        .select(F.explode(F.map_keys(edges_map)).alias("feature_name"))
        .withColumn("bin_no", F.explode(F.lit(list(range(n_bins)))))
    )
    return (
        values.withColumn("bin_no", assigned_bin)
        .unionByName(all_bins, allowMissingColumns=True)
        .groupBy("feature_name", "bin_no")
        .agg(
            F.get(edges, bin_no - 1).alias("lower_cut"),
            F.get(edges, bin_no).alias("upper_cut"),
            F.count("value").alias("row_cnt"),
            F.avg("value").alias("bin_mean"),
        )
    )


def read_dates(df: DataFrame, date_col: str, as_of: date) -> DataFrame:
    """Parse a yyyy-MM-dd string column, flagging missing or invalid values instead of failing.

    Adds ``status``, the parsed date as ``<date_col>_on``, the formatted date as
    ``<date_col>_text``, and the days from that date to ``as_of`` as ``age_days``.
    """
    parsed_date = parse_date(column(date_col))
    status = F.when(parsed_date.isNotNull(), "ok").when(
        is_non_empty(column(date_col)), "invalid"
    )
    return df.withColumns(
        {
            "status": status.otherwise("missing"),
            f"{date_col}_on": parsed_date,
            f"{date_col}_text": format_date(parsed_date),
            "age_days": F.datediff(F.lit(as_of), parsed_date),
        }
    )


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")
