"""Combine quality scores into weighted value indices, and rank tables by them.

The three classic indices use ``null_score`` (the fraction of blank cells) without inverting it,
and omit ``time_score``. ``compute_four_score_index`` is an alternative that fixes both issues.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegauge.functions.cells import finite_or_null
from lakegauge.functions.features import rescaled
from lakegauge.functions.scores import coalesce_zero
from lakegauge.operators.joins import broadcast_join_on_date, lookup_join
from lakegauge.operators.ordering import add_running_totals
from lakegauge.operators.weights import compute_entropy_weights, weighted_index
from lakegauge.schemas import DATE, PROJECT, SCORE_COLUMNS, TABLE_DAY, TABLE_KEY
from lakegauge.sources.scratch import leaves_only_its_result, materialize

VALUATION_SCORE_COLUMNS = ("null_score", "stab_score", "uniq_score")

# Multipliers that each index applies to the three valuation scores, on top of the entropy weights.
INDEX_MULTIPLIERS = {
    "bvi_score": (0.2, 0.4, 0.4),
    "ivi_score": (1.0, 1.0, 1.0),
    "cvi_score": (1.0, 1.0, 1.0),
}

IndexMultipliers = Mapping[str, Sequence[float]]


def prepare_valuation_scores(scores: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace null, non-finite and negative valuation scores with 0, and deduplicate the rows."""
    cleaned_cols = [
        F.greatest(finite_or_null(F.col(name)), F.lit(0.0)).alias(name)
        for name in VALUATION_SCORE_COLUMNS
    ]
    return scores.select(*TABLE_DAY, *cleaned_cols, *keep).distinct()


def index_columns(
    weights: Column, multipliers: IndexMultipliers = INDEX_MULTIPLIERS
) -> list[Column]:
    """Build index columns for ``prepare_valuation_scores`` output from an array of three weights."""
    return [
        weighted_index(VALUATION_SCORE_COLUMNS, weights, factors).alias(n)
        for n, factors in multipliers.items()
    ]


def compute_value_indices(
    scores: DataFrame,
    per_project: bool = False,
    multipliers: IndexMultipliers = INDEX_MULTIPLIERS,
    compat: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute each scored table's value indices, with weights per day or per project and day.

    ``compat`` reproduces legacy reports, which normalised every score by the ``null_score`` total.
    """
    prepared = prepare_valuation_scores(scores, keep)
    group_cols = [PROJECT, DATE] if per_project else [DATE]
    weights = compute_entropy_weights(
        prepared, VALUATION_SCORE_COLUMNS, group_cols, "null_score" if compat else None
    )
    weights = weights.select(*group_cols, "weights")
    if per_project:
        with_weights = lookup_join(
            prepared, weights, group_cols, "inner", source=scores
        )
    else:
        with_weights = broadcast_join_on_date(prepared, weights)
    return with_weights.select(
        *TABLE_KEY, *index_columns(F.col("weights"), multipliers), DATE, *keep
    )


def explain_weights(scores: DataFrame) -> DataFrame:
    """Return the total, entropy and weight of each valuation score on each day."""
    position = F.col("position")
    return (
        compute_entropy_weights(
            prepare_valuation_scores(scores), VALUATION_SCORE_COLUMNS, [DATE]
        )
        .select(
            "*",
            F.posexplode(F.lit(list(VALUATION_SCORE_COLUMNS))).alias(
                "position", "score_name"
            ),
        )
        .select(
            DATE,
            "score_name",
            F.col("row_cnt").alias("table_cnt"),
            F.col("totals")[position].alias("score_total"),
            F.col("entropies")[position].alias("entropy"),
            F.col("weights")[position].alias("weight"),
        )
    )


def compute_score_shares(scores: DataFrame) -> DataFrame:
    """Compute each table's share of each valuation score's daily total, as used for entropy."""
    prepared = prepare_valuation_scores(scores)
    totals = compute_entropy_weights(prepared, VALUATION_SCORE_COLUMNS, [DATE]).select(
        DATE, "totals"
    )
    shares = [
        coalesce_zero(F.try_divide(name, F.col("totals")[position])).alias(
            name.replace("score", "share")
        )
        for position, name in enumerate(VALUATION_SCORE_COLUMNS)
    ]
    return broadcast_join_on_date(prepared, totals).select(*TABLE_DAY, *shares)


def compute_four_score_index(scores: DataFrame) -> DataFrame:
    """Compute a 0-1 index from all four scores, each min-max scaled per day so that 1 is best."""
    valid_scores = scores.select(
        *TABLE_DAY, *(finite_or_null(F.col(n)).alias(n) for n in SCORE_COLUMNS)
    )
    valid_scores = valid_scores.dropna().distinct()
    bounds = []
    for name in SCORE_COLUMNS:
        worst, best = (F.max, F.min) if name == "null_score" else (F.min, F.max)
        bounds += [worst(name).alias(f"worst_{name}"), best(name).alias(f"best_{name}")]
    scaled = broadcast_join_on_date(
        valid_scores, valid_scores.groupBy(DATE).agg(*bounds)
    ).withColumns(
        {
            n: rescaled(F.col(n), F.col(f"worst_{n}"), F.col(f"best_{n}"))
            for n in SCORE_COLUMNS
        }
    )
    weights = compute_entropy_weights(scaled, SCORE_COLUMNS, [DATE]).select(
        DATE, "weights"
    )
    index = weighted_index(SCORE_COLUMNS, F.col("weights"))
    return broadcast_join_on_date(scaled, weights).select(
        *TABLE_DAY, F.least(index, F.lit(1.0)).alias("value_index")
    )


def top_assets(values: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each project's ``top_n`` tables by value for one day, with their share of its total.

    Spark applies the limit within each input partition before the window's shuffle, so a large
    project does not overload a single task.
    """
    window = Window.partitionBy(PROJECT).orderBy(F.desc("ivi_score"), "table_name")
    top_tables = values.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= top_n
    )
    totals = values.groupBy(PROJECT).agg(F.sum("ivi_score").alias("project_value"))
    share = coalesce_zero(F.try_divide("ivi_score", "project_value"))
    return top_tables.join(totals, PROJECT).select(
        PROJECT, "place", "table_name", "ivi_score", share.alias("value_share")
    )


@leaves_only_its_result
def rank_by_value(values: DataFrame) -> DataFrame:
    """Add each table's daily ``rank`` across the whole warehouse; ties share a rank."""
    # Materialize once: the floating-point score is a join key, and recomputing it could change it.
    values = materialize(values.select(*TABLE_DAY, "ivi_score"))
    score_counts = values.groupBy(DATE, "ivi_score").agg(F.count("*").alias("tables"))
    ranks = add_running_totals(score_counts, [DATE], ["ivi_score"], ["tables"]).select(
        DATE,
        "ivi_score",
        (F.col("tables_total") - F.col("tables_so_far") + 1).alias("rank"),
    )
    return lookup_join(values, ranks, [DATE, "ivi_score"], "inner")


def compute_rank_changes(values: DataFrame, old_day: date, new_day: date) -> DataFrame:
    """Return each table's value and rank on two days, and its rank gain between them."""

    def get_for_day(day: date, col_name: str) -> Column:
        return F.max(F.when(F.col(DATE) == day, F.col(col_name)))

    return (
        rank_by_value(values.filter(F.col(DATE).isin(old_day, new_day)))
        .groupBy(*TABLE_KEY)
        .agg(
            get_for_day(old_day, "ivi_score").alias("old_value"),
            get_for_day(new_day, "ivi_score").alias("new_value"),
            get_for_day(old_day, "rank").alias("old_rank"),
            get_for_day(new_day, "rank").alias("new_rank"),
        )
        .withColumn("places_gained", F.col("old_rank") - F.col("new_rank"))
    )


def aggregate_value_by_owner(scores: DataFrame, meta: DataFrame) -> DataFrame:
    """Compute one day's value indices across all projects and aggregate them by owner."""
    with_owner = scores.join(
        meta.select(*TABLE_DAY, "owner", "total_fize_size"), list(TABLE_DAY)
    )
    return (
        compute_value_indices(
            with_owner, keep=["owner", "total_fize_size", "time_score"]
        )
        .fillna({"owner": ""})
        .groupBy("owner")
        .agg(
            F.count("*").alias("table_cnt"),
            F.zeroifnull(F.sum("total_fize_size")).alias("total_bytes"),
            F.count_if(F.col("time_score") < 1).alias("overdue_cnt"),
            F.sum("ivi_score").alias("total_ivi"),
            F.sum("bvi_score").alias("total_bvi"),
        )
    )
