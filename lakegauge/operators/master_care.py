"""Audit, compare and repair identity master snapshots. Rows without a person key are excluded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.cells import is_non_empty
from lakegauge.operators.identity import IdAllocator, has_key, allocate_ids
from lakegauge.operators.joins import lookup_join
from lakegauge.schemas import (
    DATE,
    PERSON_ATTRIBUTES,
    PERSON_COLUMNS,
    PERSON_DOCUMENTS,
    PERSON_KEY,
)
from lakegauge.sources.scratch import leaves_only_its_result, materialize

# Each identifier value should map to exactly one value of its holder column.
HOLDER_COLUMN_BY_IDENTIFIER = {
    PERSON_KEY: "oneid",
    **dict.fromkeys(("oneid", *PERSON_DOCUMENTS), PERSON_KEY),
}


def audit_master(snapshots: DataFrame) -> DataFrame:
    """Find uniqueness violations: person keys with multiple IDs, and shared IDs or documents."""
    identifier_structs = [
        F.struct(
            F.lit(id_col).alias("column_name"),
            F.col(id_col).alias("shared_value"),
            F.col(holder_col).alias("holder"),
        )
        for id_col, holder_col in HOLDER_COLUMN_BY_IDENTIFIER.items()
    ]
    group_cols = (DATE, "column_name", "shared_value")
    return (
        snapshots.filter(has_key())
        .select(DATE, F.inline(F.array(*identifier_structs)))
        .filter(is_non_empty(F.col("shared_value")))
        .groupBy(*group_cols, "holder")
        .agg(F.count("*").alias("row_cnt"))
        .groupBy(*group_cols)
        .agg(
            F.count("holder").alias("holder_cnt"),
            F.sum("row_cnt").alias("row_cnt"),
            F.min("holder").alias("first_holder"),
        )
        .filter(F.col("holder_cnt") > 1)
    )


@leaves_only_its_result
def compare_snapshots(snapshots: DataFrame, old_day: date, new_day: date) -> DataFrame:
    """Return people who were added, removed, renumbered or updated, with their IDs on both days.

    Full rows are compared with a group-by, and IDs are collected only for keys that changed.
    """
    keyed_df = snapshots.filter(has_key() & F.col(DATE).isin(old_day, new_day))
    in_old, in_new = (F.bool_or(F.col(DATE) == day) for day in (old_day, new_day))
    diff_df = keyed_df.groupBy(*PERSON_COLUMNS, "oneid").agg(
        (in_old != in_new).alias("differs")
    )
    changed_keys_df = materialize(
        diff_df.filter("differs").select(PERSON_KEY).distinct()
    )

    def collect_ids(day: date) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col(DATE) == day, F.col("oneid"))))

    change_kind = (
        F.when(F.size("old_ids") == 0, "added")
        .when(F.size("new_ids") == 0, "lost")
        .when(F.col("old_ids") != F.col("new_ids"), "renumbered")
        .otherwise("updated")
    )
    return (
        lookup_join(
            keyed_df.select(PERSON_KEY, "oneid", DATE),
            changed_keys_df,
            [PERSON_KEY],
            "left_semi",
        )
        .groupBy(PERSON_KEY)
        .agg(
            collect_ids(old_day).alias("old_ids"), collect_ids(new_day).alias("new_ids")
        )
        .select(PERSON_KEY, change_kind.alias("change_kind"), "old_ids", "new_ids")
    )


def repair_master(
    master_df: DataFrame,
    id_allocator: IdAllocator,
    preassigned_df: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate to one row per person and one person per ID, keeping existing IDs if possible.

    Each person takes their smallest ID, and each attribute comes from the smallest ID where it is
    non-null. On an ID conflict, the smallest person key keeps the ID. The others are marked
    ``reissued`` and get their ID from ``preassigned_df`` if present, or a newly allocated one.
    """
    keyed_df = master_df.filter(has_key())
    attribute_aggs = [
        F.min(F.when(F.isnotnull(name), F.struct("oneid", name)))[name].alias(name)
        for name in PERSON_ATTRIBUTES
    ]
    people_df = (
        keyed_df.groupBy(PERSON_KEY, "oneid")
        .agg(*(F.min(name).alias(name) for name in PERSON_ATTRIBUTES))
        .groupBy(PERSON_KEY)
        .agg(
            *attribute_aggs,
            F.min("oneid").alias("claimed_oneid"),
            F.count("*").alias("id_cnt"),
        )
    )
    candidate_ids_df = keyed_df.groupBy(PERSON_KEY).agg(
        F.min("oneid").alias("claimed_oneid")
    )
    duplicate_ids_df = (
        candidate_ids_df.groupBy("claimed_oneid")
        .agg(F.min(PERSON_KEY).alias("keeper"), F.count("*").alias("claimants"))
        .filter(F.col("claimants") > 1)
    )
    existing_ids_df = keyed_df.select(F.col("oneid").alias("claimed_oneid"))
    conflicts_df = lookup_join(
        candidate_ids_df,
        duplicate_ids_df,
        ["claimed_oneid"],
        "inner",
        source=existing_ids_df,
    )
    reissue_keys_df = conflicts_df.filter(F.col(PERSON_KEY) != F.col("keeper")).select(
        PERSON_KEY
    )
    reissued_df = allocate_ids(
        reissue_keys_df, [PERSON_KEY], id_allocator, preassigned_df
    )
    return people_df.join(reissued_df, PERSON_KEY, "left").select(
        *PERSON_COLUMNS,
        F.coalesce("oneid", "claimed_oneid").alias("oneid"),
        "claimed_oneid",
        "id_cnt",
        F.isnotnull("oneid").alias("reissued"),
    )


def id_mapping(master_df: DataFrame, repaired_df: DataFrame) -> DataFrame:
    """Map each (person key, ``old_oneid``) pair to its final ``oneid`` to update other tables."""
    keyed_df = master_df.filter(has_key())
    final_ids_df = repaired_df.select(PERSON_KEY, "oneid")
    old_ids_df = keyed_df.select(
        PERSON_KEY, F.col("oneid").alias("old_oneid")
    ).distinct()
    return lookup_join(
        old_ids_df,
        final_ids_df,
        [PERSON_KEY],
        "inner",
        source=keyed_df.select(PERSON_KEY),
    )
