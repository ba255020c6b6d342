"""Jobs that maintain a project's identity master.

The project holds the staged records in ``person_staging``, and optionally initial snapshots in
``person_master``. Both are read-only: each job writes new snapshots to the store, so an interrupted
run leaves the previous master intact. All jobs allocate new ids from the project's ledger.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import batched, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.dates import parse_run_date
from lakegauge.operators import identity, master_care
from lakegauge.operators.days import filter_date_range, collect_distinct_dates
from lakegauge.operators.identity import (
    IdAllocator,
    first_free_id,
    has_key,
    get_latest_snapshot,
)
from lakegauge.operators.linkage import tag_with_oneid
from lakegauge.schemas import (
    DATE,
    DAY,
    PERSON_COLUMNS,
    PERSON_KEY,
    PERSON_MASTER_SCHEMA,
    PERSON_RECORD_SCHEMA,
    PERSON_STAGING_SCHEMA,
    TEXT,
    schema,
)
from lakegauge.session import run_concurrently
from lakegauge.sources.frames import create_small_dataframe
from lakegauge.sources.lake import DEFAULT_PROJECT, Lake
from lakegauge.sources.scratch import scratch_scope
from lakegauge.sources.store import Store
from lakegauge.sources.tables import DatedTable

STAGING_TABLE = "person_staging"
MASTER_TABLE = "person_master"
REJECTED_SCHEMA = schema(PERSON_RECORD_SCHEMA, loaded_on=DAY, statis_date=DAY)
DAYS_PER_BATCH = 7
STALE = "stale"


def merge_identities(
    store: Store,
    lake: Lake,
    run_date: date | str,
    project: str = DEFAULT_PROJECT,
    keep_unmatched: bool = True,
) -> DataFrame:
    """Write the ``run_date`` snapshot by merging all staged records into the latest earlier one.

    If no snapshot exists, every person is new. Records without a key are quarantined. A rerun
    reuses the ids previously assigned to new people, even if more records have been staged since.
    """
    day = parse_run_date(run_date)
    master_table = store.master(project)
    staging = lake.table(project, STAGING_TABLE, PERSON_STAGING_SCHEMA)

    def merge() -> None:
        master, allocate_ids = starting_point(store, lake, project, before=day)
        assigned_ids = read_snapshots_since(master_table, day)
        merged = identity.merge_master(
            master, staging, day, allocate_ids, assigned_ids, keep_unmatched
        )
        master_table.replace_day(merged, day)

    with scratch_scope(store.spark):
        write_rejected = partial(
            get_quarantine_table(store, project).replace_day,
            _get_rejected_records(staging),
            day,
        )
        run_concurrently(store.spark, [merge, write_rejected])
    return master_table.read(day)


def replay_identities(
    store: Store,
    lake: Lake,
    project: str = DEFAULT_PROJECT,
    first: date | str | None = None,
    last: date | str | None = None,
    days_per_step: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Backfill one snapshot per load date, and return the last one.

    Dates that already have a snapshot are skipped, so a restart resumes after them. If a date
    arrives late, the later dates in the backfill are merged again, preserving all ids. A backfill
    that predates any other stored snapshot is rejected, since that snapshot would not reflect it.
    """
    master_table = store.master(project)
    staging = filter_date_range(
        lake.table(project, STAGING_TABLE, PERSON_STAGING_SCHEMA), first, last
    )
    days = collect_distinct_dates(staging)
    stored_days = set(master_table.dates())
    completed_days = list(
        takewhile(
            lambda day: day in stored_days and not master_table.is_flagged(day, STALE),
            days,
        )
    )
    pending_days = days[len(completed_days) :]
    if pending_days and any(
        day > pending_days[0] for day in stored_days - set(pending_days)
    ):
        raise ValueError(
            f"project {project} already has a snapshot later than {pending_days[0]}"
        )
    for day in stored_days.intersection(pending_days):
        master_table.flag(day, STALE)

    def replay_batch(batch: Sequence[date]) -> None:
        latest_snapshot, allocate_ids = starting_point(
            store, lake, project, redoing=days[len(completed_days) :]
        )
        master = (
            master_table.read(completed_days[-1]) if completed_days else latest_snapshot
        )
        assigned_ids = read_snapshots_since(master_table, batch[0])
        master_table.replace_dates(
            identity.replay_loads(master, staging, batch, allocate_ids, assigned_ids)
        )

    for batch in batched(pending_days, days_per_step):
        # A snapshot marks its date as complete, so write that date's rejected records first.
        rejected = _get_rejected_records(staging.filter(F.col(DATE).isin(*batch)))
        get_quarantine_table(store, project).replace_dates(rejected, also=batch)
        with scratch_scope(store.spark):
            replay_batch(batch)
        completed_days += batch
    if not days:
        return get_latest_snapshot(read_all_snapshots(store, lake, project)).distinct()
    return master_table.read(days[-1])


def stamp_records(
    store: Store, lake: Lake, project: str = DEFAULT_PROJECT
) -> DataFrame:
    """Enrich the staged records from the master, assign their ids and overwrite the output table."""
    staging = lake.table(project, STAGING_TABLE, PERSON_STAGING_SCHEMA)
    master, allocate_ids = starting_point(store, lake, project)
    with scratch_scope(store.spark):
        enriched = identity.merge_by_record(master, staging, allocate_ids)
        return store.replace(f"{project}_stamped_records", enriched, tidy=False)


def repair_identities(
    store: Store, lake: Lake, run_date: date | str, project: str = DEFAULT_PROJECT
) -> DataFrame:
    """Write the ``run_date`` snapshot by repairing the latest earlier one; return the repair results.

    Also writes the mapping from old to final ids, and quarantines rows without a key. A date that
    already has a merged snapshot is rejected, since the merge would be overwritten.
    """
    day = parse_run_date(run_date)
    master_table = store.master(project)
    if not master_table.read(day).filter(F.col("last_seen") == day).isEmpty():
        raise ValueError(
            f"project {project} was merged on {day}; repair it into a later date"
        )
    master, allocate_ids = starting_point(store, lake, project, before=day)
    return repair_into(master_table, store, master, allocate_ids, day, project)


def repair_into(
    target: DatedTable,
    store: Store,
    master: DataFrame,
    allocate_ids: IdAllocator,
    day: date,
    project: str,
) -> DataFrame:
    """Repair ``master`` and write it to the ``day`` partition of ``target``. Reruns preserve ids."""
    assigned_ids = (
        target.read(day).filter("status = 'reissued'")
        if day in target.dates()
        else None
    )
    with scratch_scope(store.spark):
        repaired = master_care.repair_master(master, allocate_ids, assigned_ids)
        repaired = store.replace(f"{project}_repair", repaired, tidy=False)
    tracking_dates = (
        master.filter(has_key())
        .groupBy(PERSON_KEY)
        .agg(F.min("added_on").alias("added_on"), F.max("last_seen").alias("last_seen"))
    )
    status = F.when(F.col("reissued"), "reissued").otherwise("kept")
    snapshot = repaired.join(tracking_dates, PERSON_KEY).withColumns(
        {"prior_oneid": F.col("claimed_oneid"), "status": status}
    )

    def write_partition(name: str, rows: DataFrame) -> None:
        table = store.dated(f"{project}_{name}", schema(rows.schema, statis_date=DAY))
        table.replace_day(rows, day)

    writes = [
        partial(target.replace_day, snapshot, day),
        partial(
            write_partition, "id_mapping", master_care.id_mapping(master, repaired)
        ),
        partial(
            write_partition,
            "keyless_people",
            master.filter(~has_key()).select(*PERSON_COLUMNS, "oneid"),
        ),
    ]
    run_concurrently(store.spark, writes)
    return repaired


def validate_keys(store: Store, staging: DataFrame) -> DataFrame:
    """Validate national ids and split the records into ``valid_records`` and ``invalid_records``.

    Returns the union of both tables, with each record's validation result.
    """
    output_schema = schema(PERSON_STAGING_SCHEMA, verdict=TEXT, clean_key=TEXT)
    valid_table = store.dated("valid_records", output_schema, tidy=False)
    invalid_table = store.dated("invalid_records", output_schema)
    validated = identity.validate_keys(staging)
    # On a rerun, a date may no longer have any valid or any invalid records; clear that partition.
    days = (
        collect_distinct_dates(staging)
        if valid_table.dates() or invalid_table.dates()
        else []
    )
    run_concurrently(
        store.spark,
        [
            partial(
                valid_table.replace_dates,
                validated.filter(F.isnotnull("clean_key")),
                days,
            ),
            partial(
                invalid_table.replace_dates,
                validated.filter(F.isnull("clean_key")),
                days,
            ),
        ],
    )
    return valid_table.read().unionByName(invalid_table.read())


def tag_table(
    store: Store,
    name: str,
    rows: DataFrame,
    master: DataFrame,
    link_column: str,
    master_column: str,
) -> DataFrame:
    """Tag a business table's rows with the unified id and overwrite ``<name>_tagged``."""
    tagged = tag_with_oneid(rows, master, link_column, master_column)
    return store.replace(f"{name}_tagged", tagged, tidy=False)


def read_all_snapshots(
    store: Store, lake: Lake, project: str = DEFAULT_PROJECT
) -> DataFrame:
    """Read the imported and stored snapshots, preferring the stored one for the same date."""
    master_table = store.master(project)
    return _union_snapshots(
        _read_imported_snapshots(lake, project), master_table, master_table.dates()
    )


def get_quarantine_table(store: Store, project: str = DEFAULT_PROJECT) -> DatedTable:
    """Return the table of staged records rejected for a missing key, partitioned by merge date."""
    return store.dated(f"{project}_rejected_records", REJECTED_SCHEMA)


def starting_point(
    store: Store,
    lake: Lake,
    project: str,
    before: date | None = None,
    redoing: Sequence[date] = (),
) -> tuple[DataFrame, IdAllocator]:
    """Return the latest snapshot, optionally ``before`` a date, and an allocator of never-issued ids.

    Stored snapshots for the dates being reprocessed (``redoing``) are ignored.
    """
    master_table = store.master(project)
    imported = _read_imported_snapshots(lake, project)
    days = [day for day in master_table.dates() if day not in redoing]

    def read_latest_snapshot() -> DataFrame:
        if before is None:
            return get_latest_snapshot(
                _union_snapshots(imported, master_table, days[-1:])
            )
        last_stored = [day for day in days if day < before][-1:]
        earlier_imported = imported.filter(F.isnull(DATE) | (F.col(DATE) < before))
        return get_latest_snapshot(
            _union_snapshots(earlier_imported, master_table, last_stored)
        )

    master, min_free_id = run_concurrently(
        store.spark, [read_latest_snapshot, partial(first_free_id, imported)]
    )
    ledger = store.ledger(project, min_free_id)
    if master_table.dates() and ledger.is_new():
        ledger.lowest = max(min_free_id, first_free_id(master_table.read()))
    return master, ledger.reserve


def read_snapshots_since(master_table: DatedTable, day: date) -> DataFrame | None:
    """Read the stored snapshots on or after ``day``, if any. A rerun must preserve their ids."""
    snapshot_days = [
        stored_day for stored_day in master_table.dates() if stored_day >= day
    ]
    return master_table.read_dates(snapshot_days) if snapshot_days else None


def _get_rejected_records(staging: DataFrame) -> DataFrame:
    return staging.filter(~has_key()).withColumn("loaded_on", F.col(DATE))


def _read_imported_snapshots(lake: Lake, project: str) -> DataFrame:
    if lake.table_names(project, include=[MASTER_TABLE]):
        return lake.table(project, MASTER_TABLE, PERSON_MASTER_SCHEMA)
    return create_small_dataframe(lake.spark, [], PERSON_MASTER_SCHEMA)


def _union_snapshots(
    imported: DataFrame, master_table: DatedTable, days: list[date]
) -> DataFrame:
    if days:
        imported = imported.filter(~F.col(DATE).isin(days))
    return master_table.read_dates(days).unionByName(imported, allowMissingColumns=True)
