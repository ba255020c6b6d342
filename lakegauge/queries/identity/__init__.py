"""Identity resolution queries that merge, validate and link person records under a unified id."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.operators import identity, linkage, master_care, overview
from lakegauge.plans import identity as jobs
from lakegauge.plans import learning
from lakegauge.plans.resolution import resolve_identities
from lakegauge.queries.warehouse import LOAD_DAY, open_lake
from lakegauge.schemas import DATE, PERSON_COLUMNS, PERSON_KEY
from lakegauge.session import run_concurrently
from lakegauge.sources.lake import DEFAULT_PROJECT, read_input
from lakegauge.sources.store import Store

SNAPSHOT_DAYS = (date(2024, 2, 17), date(2024, 2, 24))

# Per business table: its row id column, its person join key, and the matching master column.
BUSINESS_TABLE_KEYS = {
    "checkups_d": ("check_id", "jkkh", "jkkh"),
    "corps_m": ("corp_id", "rep_jmsfzh", PERSON_KEY),
}


def identity_merge(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY
) -> DataFrame:
    """Merge the staged records into the master and store the new snapshot."""
    merged = jobs.merge_identities(
        Store.scratch(spark), open_lake(spark, data_dir), day
    )
    return merged.drop(*identity.HISTORY_COLUMNS)


def identity_merge_staged_only(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY
) -> DataFrame:
    """Merge full-load feeds into the master, dropping people who are absent from staging."""
    store = Store.scratch(spark)
    lake = open_lake(spark, data_dir)
    merged = jobs.merge_identities(store, lake, day, keep_unmatched=False)
    return merged.drop(*identity.HISTORY_COLUMNS)


def identity_merge_by_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each staged record from the master, tag it with a unified id and store the result."""
    return jobs.stamp_records(Store.scratch(spark), open_lake(spark, data_dir))


def identity_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one snapshot per load date, and return the last with the initial master's ids."""
    final_snapshot = jobs.replay_identities(
        Store.scratch(spark), open_lake(spark, data_dir)
    )
    prior_oneid = F.when(F.isnull("added_on"), F.col("oneid")).alias("prior_oneid")
    return final_snapshot.select(
        *PERSON_COLUMNS, "oneid", prior_oneid, *identity.HISTORY_COLUMNS
    )


def identity_assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to the new people in the staged records."""
    return identity.assign_ids(
        _staging(spark, data_dir), _read_snapshots(spark, data_dir)
    )


def identity_key_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store records with a valid national id, quarantine the rest and return all validation results."""
    validated = jobs.validate_keys(Store.scratch(spark), _staging(spark, data_dir))
    return validated.select("record_id", "source_system", "verdict", "clean_key")


def identity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the attributes that a merge would populate, overwrite or clear."""
    return identity.find_attribute_changes(
        _read_latest_master(spark, data_dir), _staging(spark, data_dir)
    )


def identity_master_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each snapshot for people with multiple ids, and ids or documents shared between people."""
    return master_care.audit_master(_read_snapshots(spark, data_dir))


def identity_master_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the latest master to one row and id per person, stored as the next day's snapshot."""
    latest_date = (
        _read_snapshots(spark, data_dir).agg(F.max(DATE)).first()[0] or LOAD_DAY
    )
    lake = open_lake(spark, data_dir)
    return jobs.repair_identities(
        Store.scratch(spark), lake, latest_date + timedelta(days=1)
    )


def identity_snapshot_diff(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = SNAPSHOT_DAYS
) -> DataFrame:
    """Find the people added, removed, assigned a new id or updated between two snapshots."""
    return master_care.compare_snapshots(_read_snapshots(spark, data_dir), *days)


def identity_phone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's full phone number history; the master retains only two numbers."""
    return identity.phone_history(_staging(spark, data_dir))


def identity_keyless_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match records without a valid national id to people by document number."""
    return linkage.match_keyless(
        _staging(spark, data_dir), _read_latest_master(spark, data_dir)
    )


def identity_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely typos: new national ids that differ from a known one by a single character."""
    return linkage.near_duplicate_keys(
        _staging(spark, data_dir), _read_latest_master(spark, data_dir)
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the staged records into people as connected components of shared identifiers."""
    return linkage.cluster_records(_staging(spark, data_dir))


def phone_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each former phone number to the current number."""
    return linkage.phone_chains(_staging(spark, data_dir))


def identity_match_model(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY
) -> DataFrame:
    """Predict the person for each record loaded on or after ``day``, without using its key."""
    staging = _staging(spark, data_dir)
    master = _read_latest_master(spark, data_dir)
    matches = learning.match_records(Store.scratch(spark), staging, master, day)
    return matches.select("record_id", "predicted_key", "confidence")


def oneid_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store checkups and companies tagged with the unified id, and return each row's match status."""
    store = Store.scratch(spark)
    master = _read_latest_master(spark, data_dir)

    def tag_business_table(name: str) -> DataFrame:
        id_column, link_column, master_column = BUSINESS_TABLE_KEYS[name]
        df = read_input(spark, data_dir, name)
        return jobs.tag_table(
            store, name, df, master, link_column, master_column
        ).select(
            F.lit(name).alias("source_table"),
            F.col(id_column).alias("row_id"),
            F.col(link_column).alias("link_value"),
            "status",
            "oneid",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(tag_business_table, name) for name in BUSINESS_TABLE_KEYS]
        ),
    )


def identity_resolution_run(
    spark: SparkSession,
    data_dir: str,
    day: date = LOAD_DAY,
    project: str = DEFAULT_PROJECT,
) -> DataFrame:
    """Run the full identity resolution pipeline, and return the mapping from records to people."""
    return resolve_identities(
        Store.scratch(spark), open_lake(spark, data_dir), day, project
    )


def person_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person summarizing their feeds, checkups and companies."""
    business_tables = (
        read_input(spark, data_dir, name) for name in BUSINESS_TABLE_KEYS
    )
    return overview.person_overview(
        _read_latest_master(spark, data_dir),
        _staging(spark, data_dir),
        *business_tables,
    )


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, jobs.STAGING_TABLE)


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, jobs.MASTER_TABLE)


def _read_latest_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.get_latest_snapshot(_read_snapshots(spark, data_dir))
