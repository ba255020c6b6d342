"""Aggregate the business tables into a person overview with one row per unified ID."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.identifiers import nullify_placeholder
from lakegauge.operators.joins import distinct_lookup_join, lookup_join
from lakegauge.operators.linkage import single_value_or_null
from lakegauge.schemas import PERSON_KEY


def person_overview(
    master_df: DataFrame,
    staging_df: DataFrame,
    checkups_df: DataFrame,
    corps_df: DataFrame,
) -> DataFrame:
    """Summarize each person's records, sources, checkups, fees, latest risk class and companies.

    A row matches a person if its national ID or health card number is not a placeholder and maps
    to exactly one ``oneid`` in the master. Duplicate rows are counted once, and people with no
    matches get zero totals. Records and checkups are deduplicated in the lookup join's shuffle.
    """
    key_lookup_df = _build_oneid_lookup(master_df, PERSON_KEY)
    card_lookup_df = _build_oneid_lookup(master_df, "jkkh")
    visit_cols = ("checked_at", "check_id", "risk_class")
    records_df = _join_oneid(
        _select_with_join_key(staging_df, PERSON_KEY, "record_id", "source_system"),
        key_lookup_df,
    )
    visits_df = _join_oneid(
        _select_with_join_key(checkups_df, "jkkh", *visit_cols, "fee"), card_lookup_df
    )
    distinct_corps_df = _distinct_with_join_key(corps_df, "rep_jmsfzh", "corp_id")
    matched_corps_df = lookup_join(
        distinct_corps_df,
        key_lookup_df,
        ["link"],
        "inner",
        source=_select_with_join_key(corps_df, "rep_jmsfzh"),
    )
    source_dfs = [
        master_df.select("oneid"),
        records_df.select("oneid", F.lit(1).alias("records"), "source_system"),
        visits_df.select(
            "oneid",
            F.lit(1).alias("visits"),
            "fee",
            F.struct(*visit_cols).alias("last"),
        ),
        matched_corps_df.groupBy("oneid").agg(
            F.count_distinct("corp_id").alias("corps")
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)
        .groupBy("oneid")
        .agg(
            _total("records").alias("record_cnt"),
            F.sort_array(F.collect_set("source_system")).alias("source_systems"),
            _total("visits").alias("checkup_cnt"),
            _total("fee").cast("decimal(20,2)").alias("total_fee"),
            F.max("last")["checked_at"].alias("last_checked_at"),
            F.max("last")["risk_class"].alias("last_risk_class"),
            _total("corps").alias("corp_cnt"),
        )
    )


def _select_with_join_key(df: DataFrame, join_key: str, *columns: str) -> DataFrame:
    return df.select(
        nullify_placeholder(F.col(join_key)).alias("link"), *columns
    ).dropna(subset="link")


def _distinct_with_join_key(df: DataFrame, join_key: str, *columns: str) -> DataFrame:
    return _select_with_join_key(df, join_key, *columns).distinct()


def _build_oneid_lookup(master_df: DataFrame, join_key: str) -> DataFrame:
    return (
        _select_with_join_key(master_df, join_key, "oneid")
        .groupBy("link")
        .agg(single_value_or_null("oneid").alias("oneid"))
        .dropna()
    )


def _join_oneid(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return distinct_lookup_join(df, lookup_df, ["link"], "inner")


def _total(value_col: str) -> Column:
    return F.zeroifnull(F.sum(value_col))
