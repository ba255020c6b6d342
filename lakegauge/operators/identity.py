"""Upsert staged person records into the identity master and assign unified ids.

People are matched on the exact national id. Placeholder keys are treated like any other key and can
heavily skew either table, so records are deduplicated by key before any shuffle, and the joins are
skew-aware lookup joins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegauge.functions.cells import is_non_empty
from lakegauge.functions.identifiers import (
    USABLE_KEY_STATUSES,
    classify_national_id,
    normalise_national_id,
)
from lakegauge.operators.joins import (
    distinct_lookup_join,
    lookup_join,
    many_to_many_join,
)
from lakegauge.operators.ordering import (
    number_and_count,
    run_length_encode,
    cumulative_window,
)
from lakegauge.schemas import DATE, PERSON_ATTRIBUTES, PERSON_COLUMNS, PERSON_KEY
from lakegauge.sizing import is_broadcastable
from lakegauge.sources.scratch import leaves_only_its_result, materialize

# Ids are computed as decimal(38,0), which leaves headroom above any id of up to 37 digits.
MAX_ID_DIGITS = 37
BIGINT_DIGITS = 18

HISTORY_COLUMNS = ("added_on", "last_seen")

# Takes the number of ids needed and returns the start of an unused contiguous range of that size.
IdAllocator = Callable[[int], int]


def has_key() -> Column:
    """Return a predicate for rows whose national id is neither null nor empty."""
    return is_non_empty(F.col(PERSON_KEY))


def recency_sort_key() -> Column:
    """Return an oldest-to-latest sort key: update time (nulls first), then arrival order."""
    return F.struct("updated_at", "record_id")


def get_latest_snapshot(master: DataFrame) -> DataFrame:
    """Return the master rows for the latest date, or all rows if the master has no dates."""
    # Collect the date once so that downstream scans are pruned by a literal.
    latest_date = master.agg(F.max(DATE)).first()[0]
    return master if latest_date is None else master.filter(F.col(DATE) == latest_date)


def get_latest_records(
    staging: DataFrame,
    columns: Sequence[str] = PERSON_ATTRIBUTES,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the ``columns`` of the latest record for each key, as the struct ``staged``.

    If a feed has no timestamps or record ids, ties are broken by value to keep reruns deterministic.
    """
    record = F.struct(recency_sort_key(), F.struct(*columns).alias("staged")).alias(
        "record"
    )
    records = staging.filter(has_key()).select(PERSON_KEY, *per, record)
    return records.groupBy(PERSON_KEY, *per).agg(
        F.max("record")["staged"].alias("staged")
    )


def coalesce_attributes() -> list[Column]:
    """Return the updated attributes, preferring any non-null ``staged`` value, even an empty one."""
    return [
        F.coalesce(f"staged.{name}", name).alias(name) for name in PERSON_ATTRIBUTES
    ]


def first_free_id(issued: DataFrame, max_digits: int = MAX_ID_DIGITS) -> int:
    """Return the highest all-digit ``oneid`` of up to ``max_digits`` digits plus one, or 0 if none."""
    is_numeric = F.col("oneid").rlike(rf"\A[0-9]{{1,{max_digits}}}\z")
    max_id = (
        issued.filter(is_numeric)
        .agg(F.max(F.col("oneid").try_cast("decimal(38,0)")))
        .first()[0]
    )
    return 0 if max_id is None else int(max_id) + 1


def allocate_ids(
    people: DataFrame,
    order_by: Sequence[str],
    reserve: IdAllocator,
    promised: DataFrame | None = None,
) -> DataFrame:
    """Assign new sequential ``oneid`` values in sort order, regardless of retries or input order.

    Keys with a preassigned ``oneid`` in ``promised`` reuse that id instead.
    """
    if promised is not None:
        preassigned_ids = promised.groupBy(PERSON_KEY).agg(
            F.min("oneid").alias("oneid")
        )
        people = materialize(people.join(preassigned_ids, PERSON_KEY, "left"))
        newly_assigned = allocate_ids(
            people.filter(F.isnull("oneid")).drop("oneid"), order_by, reserve
        )
        return people.filter(F.isnotnull("oneid")).unionByName(newly_assigned)
    numbered, count = number_and_count(people, order_by, "oneid")
    first_id = F.lit(str(reserve(count))).cast("decimal(38,0)")
    return numbered.withColumn("oneid", (first_id + F.col("oneid")).cast("string"))


def find_new_people(incoming: DataFrame, master: DataFrame) -> DataFrame:
    """Return the incoming rows whose key is not in the master. Expects one incoming row per key."""
    existing_keys = master.select(PERSON_KEY)
    if not is_broadcastable(existing_keys) and is_broadcastable(incoming):
        # An anti join cannot broadcast its left side, so prefilter to avoid shuffling every master key.
        existing_keys = existing_keys.join(incoming, PERSON_KEY, "left_semi")
    return incoming.join(existing_keys.distinct(), PERSON_KEY, "left_anti")


def assign_ids(staging: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Assign gap-free ids, after the highest ever issued, to keys missing from the latest snapshot."""
    records = staging.filter(has_key()).select(PERSON_KEY, "record_id").distinct()
    key_counts = records.groupBy(PERSON_KEY).agg(F.count("*").alias("record_cnt"))
    new_people = find_new_people(key_counts, get_latest_snapshot(snapshots))
    first_id = first_free_id(snapshots, BIGINT_DIGITS)
    with_ids = allocate_ids(new_people, [PERSON_KEY], lambda _: first_id)
    return with_ids.select(PERSON_KEY, "oneid", "record_cnt")


def merge_master(
    master: DataFrame,
    staging: DataFrame,
    day: date,
    reserve: IdAllocator,
    promised: DataFrame | None = None,
    keep_unmatched: bool = True,
) -> DataFrame:
    """Upsert the staged records into the master and return the snapshot for ``day``.

    Only the latest record per key is applied, and records without a key are ignored. New people
    with a preassigned ``oneid`` in ``promised`` reuse that id. People missing from the staging
    table are carried over unless ``keep_unmatched`` is false.
    """
    latest_records = materialize(get_latest_records(staging))
    how = "left" if keep_unmatched else "inner"
    existing_people = distinct_lookup_join(
        _get_existing_people(master), latest_records, [PERSON_KEY], how
    )
    new_people = _assign_new_person_ids(
        latest_records.withColumn("added_on", F.lit(day)), master, reserve, promised
    )
    merged = existing_people.unionByName(new_people, allowMissingColumns=True)
    seen_on = F.when(F.col("staged").isNotNull(), F.lit(day))
    return _build_snapshot_rows(
        merged.withColumns({DATE: F.lit(day), "seen_on": seen_on})
    )


def replay_loads(
    master: DataFrame,
    staging: DataFrame,
    days: Sequence[date],
    reserve: IdAllocator,
    promised: DataFrame | None = None,
) -> DataFrame:
    """Backfill the snapshots for ``days``, with the same rows and ids as sequential daily merges.

    The master is joined once for all days: each key's loads are first accumulated into versions,
    and each version is valid until the next one starts.
    """
    loads = staging.filter(F.col(DATE).isin(list(days)) & has_key())
    first_seen = loads.groupBy(PERSON_KEY).agg(F.min(DATE).alias("added_on"))
    key_window = Window.partitionBy(PERSON_KEY).orderBy(DATE)
    forward_filled = [
        F.last(f"staged.{name}", ignorenulls=True)
        .over(cumulative_window(key_window))
        .alias(name)
        for name in PERSON_ATTRIBUTES
    ]
    versions = get_latest_records(loads, per=[DATE]).select(
        PERSON_KEY,
        F.struct(*forward_filled).alias("staged"),
        F.col(DATE).alias("seen_on"),
        F.lag(DATE).over(key_window).alias("seen_before"),
        F.lead(DATE).over(key_window).alias("seen_next"),
    )
    day = F.col(DATE)
    has_started = F.col("seen_on") <= day
    # A key's first version also covers earlier days, but applies no updates to them.
    covers_day = (has_started | F.isnull("seen_before")) & (
        (day < F.col("seen_next")) | F.isnull("seen_next")
    )
    new_people = _assign_new_person_ids(first_seen, master, reserve, promised)
    people = (
        _get_existing_people(master)
        .distinct()
        .unionByName(new_people, allowMissingColumns=True)
    )
    return _build_snapshot_rows(
        lookup_join(people, versions, [PERSON_KEY], source=master)
        .withColumn(DATE, F.explode(F.lit(list(days))))
        .filter(covers_day & (has_started | F.isnotnull("prior_oneid")))
        .withColumns(
            {name: F.when(has_started, F.col(name)) for name in ("staged", "seen_on")}
        )
    )


def merge_by_record(
    master: DataFrame, staging: DataFrame, reserve: IdAllocator
) -> DataFrame:
    """Fill the nulls of each staged record from every matching master row, without deduplicating.

    Each unmatched record gets its own new id. These ids are unique but not consecutive.
    """
    existing_people = master.filter(has_key()).select(
        *PERSON_COLUMNS, F.col("oneid").alias("prior_oneid")
    )
    records = staging.select(
        "record_id", PERSON_KEY, F.struct(*PERSON_ATTRIBUTES).alias("staged")
    )
    return allocate_ids(
        many_to_many_join(records, existing_people, PERSON_KEY), [], reserve
    ).select(
        "record_id",
        PERSON_KEY,
        *coalesce_attributes(),
        F.coalesce("prior_oneid", "oneid").alias("oneid"),
        "prior_oneid",
    )


def find_attribute_changes(master: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the master attributes a merge would fill, replace or empty, with the source record."""
    latest_records = get_latest_records(
        staging, [*PERSON_ATTRIBUTES, "record_id", "source_system"]
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("attribute_name"),
            F.col(name).alias("old_value"),
            F.col(f"staged.{name}").alias("new_value"),
        )
        for name in PERSON_ATTRIBUTES
    ]
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_kind = (
        F.when(new_value == "", "emptied")
        .when(is_non_empty(old_value), "replaced")
        .otherwise("filled")
    )
    return (
        lookup_join(master, latest_records, [PERSON_KEY], "inner")
        .select(PERSON_KEY, "oneid", "staged", F.inline(F.array(*comparisons)))
        .filter(new_value.isNotNull() & ~new_value.eqNullSafe(old_value))
        .select(
            PERSON_KEY,
            "oneid",
            "attribute_name",
            old_value,
            new_value,
            change_kind.alias("change_kind"),
            "staged.record_id",
            "staged.source_system",
        )
        .distinct()
    )


def validate_keys(staging: DataFrame) -> DataFrame:
    """Deduplicate records and add the national id's ``verdict`` and, if usable, its ``clean_key``."""
    key = F.col(PERSON_KEY)
    classified = staging.distinct().withColumn("verdict", classify_national_id(key))
    is_usable = F.col("verdict").isin(*USABLE_KEY_STATUSES)
    return classified.withColumn(
        "clean_key", F.when(is_usable, normalise_national_id(key))
    )


@leaves_only_its_result
def phone_history(staging: DataFrame) -> DataFrame:
    """Return the validity periods of each person's phone numbers, numbered chronologically."""
    is_usable = has_key() & is_non_empty(F.col("sjhm")) & F.isnotnull("updated_at")
    records = (
        staging.filter(is_usable)
        .select(PERSON_KEY, "updated_at", "record_id", "sjhm")
        .distinct()
    )
    return run_length_encode(
        records, PERSON_KEY, ["updated_at", "record_id"], "sjhm"
    ).select(
        PERSON_KEY,
        F.col("run_no").alias("spell_no"),
        "sjhm",
        F.col("previous_value").alias("previous_sjhm"),
        F.col("starts").alias("valid_from"),
        F.col("ends").alias("valid_to"),
        F.col("row_cnt").alias("record_cnt"),
    )


def _get_existing_people(master: DataFrame) -> DataFrame:
    missing_columns = {
        name: F.lit(None).cast("date")
        for name in HISTORY_COLUMNS
        if name not in master.columns
    }
    people = master.withColumns(missing_columns).select(
        *PERSON_COLUMNS, "oneid", *HISTORY_COLUMNS
    )
    return people.withColumn("prior_oneid", F.col("oneid"))


def _assign_new_person_ids(
    incoming: DataFrame,
    master: DataFrame,
    reserve: IdAllocator,
    promised: DataFrame | None,
) -> DataFrame:
    """Return the incoming people who are not in the master, each with an assigned id."""
    return allocate_ids(
        find_new_people(incoming, master), ["added_on", PERSON_KEY], reserve, promised
    )


def _build_snapshot_rows(merged: DataFrame) -> DataFrame:
    status = (
        F.when(F.isnull("prior_oneid") & (F.col("added_on") == F.col(DATE)), "new")
        .when(F.col("seen_on") == F.col(DATE), "matched")
        .otherwise("kept")
    )
    return merged.withColumn("status", status).select(
        PERSON_KEY,
        *coalesce_attributes(),
        "oneid",
        F.when(F.col("status") != "new", F.col("oneid")).alias("prior_oneid"),
        "status",
        "added_on",
        F.coalesce("seen_on", "last_seen").alias("last_seen"),
        DATE,
    )
