"""Identity resolution for one project and date: repair, validation, merge and fallback matching."""

from __future__ import annotations

from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.dates import parse_run_date
from lakegauge.operators import identity
from lakegauge.operators.linkage import resolve_records
from lakegauge.plans.chain import StagedJob
from lakegauge.plans.identity import (
    REJECTED_SCHEMA,
    STAGING_TABLE,
    repair_into,
    read_snapshots_since,
    starting_point,
)
from lakegauge.schemas import (
    BIGINT,
    DATE,
    DAY,
    PERSON_KEY,
    PERSON_STAGING_SCHEMA,
    TEXT,
    schema,
)
from lakegauge.sources.lake import DEFAULT_PROJECT, Lake
from lakegauge.sources.scratch import materialize
from lakegauge.sources.store import MASTER_SCHEMA, Store

VALIDATED_SCHEMA = schema(REJECTED_SCHEMA, verdict=TEXT, clean_key=TEXT)
UNRESOLVED_SCHEMA = schema(REJECTED_SCHEMA, verdict=TEXT, status=TEXT)
RECORD_PEOPLE_SCHEMA = schema(
    record_id=BIGINT,
    **dict.fromkeys(("source_system", "verdict", "status"), TEXT),
    **dict.fromkeys(("person_key", "xm", "sjhm", "oneid", "kept_oneid"), TEXT),
    statis_date=DAY,
)


def resolve_identities(
    store: Store,
    lake: Lake,
    run_date: date | str,
    project: str = DEFAULT_PROJECT,
    again: bool = False,
) -> DataFrame:
    """Update the master to ``run_date``, and return the mapping from staged records to people.

    The latest earlier snapshot is repaired, and records with a valid national id are merged into it
    to produce the ``run_date`` snapshot. Other records are matched by document number and leave the
    master unchanged; those without a unique match go to ``PROJECT_unresolved_records``. A second
    call runs only the incomplete stages, and ``again`` reruns all; neither changes an issued id.
    """
    day = parse_run_date(run_date)
    master_table = store.master(project)
    repaired_table = store.dated(
        f"{project}_repaired_people", MASTER_SCHEMA, tidy=False
    )
    validated_table = store.dated(
        f"{project}_judged_records", VALIDATED_SCHEMA, tidy=False
    )
    mapping_table = store.dated(
        f"{project}_record_people", RECORD_PEOPLE_SCHEMA, tidy=False
    )
    # Loaded lazily by the first stage that needs it, which may be the merge after a restart.
    get_starting_point = cache(
        partial(starting_point, store, lake, project, before=day)
    )

    def repair() -> None:
        master, allocate_ids = get_starting_point()
        repair_into(repaired_table, store, master, allocate_ids, day, project)

    def validate() -> None:
        records = identity.validate_keys(
            lake.table(project, STAGING_TABLE, PERSON_STAGING_SCHEMA)
        )
        validated_table.replace_day(records.withColumn("loaded_on", F.col(DATE)), day)

    def merge() -> None:
        normalized = validated_table.read(day).withColumn(
            PERSON_KEY, F.col("clean_key")
        )
        _, allocate_ids = get_starting_point()
        assigned_ids = read_snapshots_since(master_table, day)
        merged = identity.merge_master(
            repaired_table.read(day), normalized, day, allocate_ids, assigned_ids
        )
        master_table.replace_day(merged, day)

    def resolve() -> None:
        records = validated_table.read(day)
        keyless = materialize(records.filter(F.isnull("clean_key")))
        resolved = resolve_records(
            records, repaired_table.read(day), master_table.read(day), keyless
        )
        mapping_table.replace_day(resolved, day)
        unmatched = (
            mapping_table.read(day)
            .filter(F.isnull("oneid"))
            .select("record_id", "status")
        )
        unresolved = keyless.join(unmatched, "record_id")
        store.dated(f"{project}_unresolved_records", UNRESOLVED_SCHEMA).replace_day(
            unresolved, day
        )

    job = StagedJob(store, "identities", day, project, again)
    job.run("repair", repair)
    job.run("validate", validate)
    job.run("merge", merge)
    job.run("rescue", resolve)
    return mapping_table.read(day).drop(DATE)
