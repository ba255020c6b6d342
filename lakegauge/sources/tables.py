"""Parquet result tables with idempotent, restart-safe writes.

Each table, or each project's partition of a table, supports one writer at a time. As with Spark's
dynamic partition overwrite, the storage must support atomic folder renames.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakegauge import schemas
from lakegauge.functions.cells import column, quoted, sql_string_literal
from lakegauge.operators.days import collect_distinct_dates, collect_run_keys
from lakegauge.operators.joins import lookup_join
from lakegauge.schemas import DATE, PROJECT
from lakegauge.sizing import is_broadcastable
from lakegauge.sources import files
from lakegauge.sources.frames import create_small_dataframe
from lakegauge.sources.lake import RESULT_MARKER
from lakegauge.sources.scratch import materialize, scratch_scope

BATCH_ID_COLUMN = "batch_id"
PROJECT_KEY = "project_key"
LAYOUT_MARKER = "_partitioned_by_"
UPSERT_KEY_MARKER = "upsert_key"
KEY_HASH_COLUMN = "_key_hash"
TOMBSTONE_COLUMN = "_removed"
SHARED_MARKER = "_has_shared_files"
CLAIM_COLUMN = "_claim"
WRITE_NUMBER_COLUMN = "_write_number"

# Writes with up to this many projects use one partition per project. Larger ones use shared files.
MAX_SEPARATE_PROJECTS = 32

# Lookups with up to this many keys push their hashes down to the scan to skip Parquet pages.
MAX_PUSHED_KEYS = 1000

Run = tuple[date, str]
RUNS_SCHEMA = schemas.schema(statis_date=schemas.DAY, project_name=schemas.TEXT)


def project_key(project: str) -> str:
    """Return a short, path-safe project key that is unique even on case-insensitive storage."""
    digest = hashlib.sha256(project.encode()).hexdigest()
    return f"{re.sub('[^a-z0-9_]', '_', project)[:40]}-{digest[:16]}"


def create_runs_df(spark: SparkSession, runs: Iterable[Run]) -> DataFrame:
    """Create a DataFrame from (date, project) pairs."""
    return create_small_dataframe(
        spark, [dict(zip(RUNS_SCHEMA.names, run)) for run in runs], RUNS_SCHEMA
    )


def has_many_projects(runs: DataFrame) -> bool:
    """Return whether ``runs`` covers too many projects to write separate files for each."""
    projects_df = runs.select(PROJECT).distinct().limit(MAX_SEPARATE_PROJECTS + 1)
    return projects_df.count() > MAX_SEPARATE_PROJECTS


def filter_by_keys(
    rows: DataFrame, keys: Iterable[tuple[date, str]], how: str
) -> DataFrame:
    """Semi-join or anti-join ``rows`` against (date, ``project_key``) pairs."""
    keys_df = create_runs_df(rows.sparkSession, keys).withColumnRenamed(
        PROJECT, PROJECT_KEY
    )
    return (
        _with_project_key(rows)
        .join(keys_df, [DATE, PROJECT_KEY], how)
        .select(*map(column, rows.columns))
    )


def _with_project_key(rows: DataFrame) -> DataFrame:
    """Add the project key column, computed the same way as in ``project_key``."""
    prefix = F.left(F.regexp_replace(PROJECT, "[^a-z0-9_]", "_"), F.lit(40))
    key = F.concat(prefix, F.lit("-"), F.left(F.sha2(PROJECT, 256), F.lit(16)))
    return rows.withColumn(PROJECT_KEY, key)


class ParquetTable:
    """A folder of Parquet files with a fixed schema, optionally registered as ``catalog_name``.

    ``tidy`` adds a rebalancing shuffle to each write, producing one file for a small result and
    evenly sized files for a large one. Disable it for tables too large to justify the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        catalog_name: str | None = None,
        tidy: bool = True,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.catalog_name = catalog_name
        self.tidy = tidy

    def mark(self) -> None:
        """Create the table folder and mark it as a result table so that jobs do not profile it."""
        files.touch(self.spark, f"{self.path}/{RESULT_MARKER}")

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the table schema, including column order, types and comments."""
        # Column comments are written to the files only if they are set on an alias.
        columns = [
            column(f.name).alias(f.name, metadata=f.metadata) for f in self.schema
        ]
        return rows.select(columns).to(self.schema)

    def _arrange(self, rows: DataFrame, *by: str) -> DataFrame:
        """Conform ``rows`` for writing and, if ``tidy``, cluster them on ``by`` into fewer files."""
        rows = self._conform(rows)
        if not self.tidy:
            return rows
        if by and is_broadcastable(rows):
            # Rebalancing would leave a single task writing all the small files sequentially.
            return rows.repartition(self.spark.sparkContext.defaultParallelism, *by)
        return rows.hint("rebalance", *by)

    def _scan(self, *folders: str, **options: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).options(**options)
        return reader.parquet(*map(files.literal, folders))

    def _empty(self) -> DataFrame:
        return self.spark.range(0).select().to(self.schema).limit(0)

    def _register(self, location: str, partition_columns: Sequence[str] = ()) -> None:
        path_only_fields = {
            name: schemas.TEXT
            for name in partition_columns
            if name not in self.schema.names
        }
        catalog_schema = schemas.schema(self.schema, **path_only_fields)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_columns)})"
            if partition_columns
            else ""
        )
        files.touch(self.spark, f"{location}/{RESULT_MARKER}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.catalog_name} ({catalog_schema.toDDL()}) "
            f"USING parquet {partition_clause} LOCATION {sql_string_literal(location)}"
        )

    def _numbers(self, label: str) -> list[int]:
        """Return the numbers of the ``<label>-<number>`` subfolders in ascending order."""
        matches = (
            re.fullmatch(rf"{label}-(\d+)", n)
            for n in files.children(self.spark, self.path)
        )
        return sorted(int(match.group(1)) for match in matches if match)

    def _subfolder(self, label: str, number: int) -> str:
        return f"{self.path}/{label}-{number:08d}"

    def _is_complete(self, label: str, number: int) -> bool:
        return files.is_complete(self.spark, self._subfolder(label, number))

    def _write_subfolder(
        self, rows: DataFrame, label: str, number: int, mode: str
    ) -> None:
        folder = self._subfolder(label, number)
        self.mark()
        self._arrange(rows).write.parquet(folder, mode)
        files.mark_complete(self.spark, folder)


class DatedTable(ParquetTable):
    """A table partitioned by ``statis_date``, where a write affects only its target dates.

    New files are staged first and committed only after the whole write succeeds.
    """

    partitioning: tuple[str, ...] = (DATE,)

    def create(self) -> None:
        """Create the table if it does not exist."""
        self.mark()
        if self.catalog_name:
            self._register(self.path, self.partitioning)

    def dates(self) -> list[date]:
        """Return the dates of the existing partitions, oldest first."""
        names = files.children(self.spark, self.path)
        prefix = f"{DATE}="
        return [
            date.fromisoformat(n.removeprefix(prefix))
            for n in names
            if n.startswith(prefix)
        ]

    def read(self, day: date | None = None) -> DataFrame:
        """Read the whole table or one date partition. The result is empty before the first write."""
        return self.read_dates(self.dates() if day is None else [day])

    def read_dates(self, days: Iterable[date]) -> DataFrame:
        """Read the given date partitions without listing the files of any others."""
        return self._read(
            [self._partition(day) for day in sorted(set(days) & set(self.dates()))]
        )

    def read_project(self, days: Iterable[date], project: str | None) -> DataFrame:
        """Read the given dates for one project, or for all projects if ``project`` is None."""
        df = self.read_dates(days)
        return df if project is None else df.filter(F.col(PROJECT) == project)

    def replace_day(self, rows: DataFrame, day: date) -> None:
        """Set the date of ``rows`` to ``day`` and overwrite that partition, even with no rows."""
        self._write(
            self._arrange(rows.withColumn(DATE, F.lit(day))), [self._partition(day)]
        )

    def replace_dates(self, rows: DataFrame, also: Collection[date] = ()) -> None:
        """Overwrite the dates present in ``rows``. Dates in ``also`` with no new rows are cleared."""
        self._write(self._arrange(rows, DATE), map(self._partition, also))

    def replace_groups(
        self, rows: DataFrame, group: str = PROJECT, also: Collection[Run] = ()
    ) -> None:
        """Overwrite only the (date, ``group``) pairs present in ``rows`` or ``also``."""
        if not self.dates():
            self.replace_dates(rows)
            return
        with scratch_scope(self.spark):
            incoming_df = materialize(self._conform(rows))
            keys_df = (
                incoming_df.select(DATE, group)
                .union(create_runs_df(self.spark, also))
                .distinct()
            )
            days = collect_distinct_dates(keys_df)
            unchanged_df = self.read_dates(days).join(
                keys_df, [DATE, group], "left_anti"
            )
            self.replace_dates(incoming_df.unionByName(unchanged_df), days)

    def replace_run(self, rows: DataFrame, day: date, project: str | None) -> None:
        """Overwrite one day's results for ``project``, or for all projects in ``rows`` if None."""
        if day not in self.dates():
            self.replace_day(rows, day)
        else:
            self.replace_groups(rows, also=[] if project is None else [(day, project)])

    def replace_runs(self, rows: DataFrame, runs: DataFrame) -> None:
        """Overwrite the given distinct ``runs`` (``RUNS_SCHEMA``), clearing any with no rows."""
        self.replace_groups(rows, also=collect_run_keys(runs))

    def flag(self, day: date, name: str) -> None:
        """Add a marker file to an existing date partition. It lasts until the date is overwritten."""
        files.touch(self.spark, f"{self._partition(day)}/_{name}")

    def is_flagged(self, day: date, name: str) -> bool:
        return files.exists(self.spark, f"{self._partition(day)}/_{name}")

    def _partition(self, day: date) -> str:
        return f"{self.path}/{DATE}={day.isoformat()}"

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._empty()
        return self._scan(*folders, basePath=self.path).selectExpr(
            *map(quoted, self.schema.names)
        )

    def _write(self, rows: DataFrame, target_paths: Iterable[str]) -> None:
        """Overwrite the partitions in ``rows`` and clear any ``target_paths`` that receive no rows."""
        self._check_layout()
        self.create()
        existing_files = {
            folder: files.children(self.spark, folder) for folder in target_paths
        }
        # Set per write, because the session default (static) would delete all other partitions.
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", list(self.partitioning))
        for folder, old_files in existing_files.items():
            may_have_rows = old_files or self._has_shared_files()
            if may_have_rows and old_files == files.children(self.spark, folder):
                self._empty().drop(DATE).write.parquet(folder, "overwrite")
        if self.catalog_name:
            self.spark.catalog.recoverPartitions(self.catalog_name)

    def _has_shared_files(self) -> bool:
        return files.exists(self.spark, f"{self.path}/{SHARED_MARKER}")

    def _check_layout(self) -> None:
        """Record the partition layout, rejecting a conflict that would make the table unreadable."""
        layout = f"{LAYOUT_MARKER}{'_and_'.join(self.partitioning)}"
        for name in files.children(self.spark, self.path):
            if name.startswith(LAYOUT_MARKER) and name != layout:
                raise ValueError(
                    f"{self.path} is not partitioned by {self.partitioning}"
                )
        files.touch(self.spark, f"{self.path}/{layout}")


class SharedFileTable(ParquetTable):
    """A date-partitioned table that stores many projects in shared, immutable files.

    Each write appends a numbered folder to its date partitions. It includes a claim row for each of
    its runs, even empty ones, which supersedes earlier writes of those runs. Writes for different
    projects can run concurrently.
    """

    def __init__(self, spark: SparkSession, path: str, fields: StructType) -> None:
        internal_fields = {
            CLAIM_COLUMN: schemas.BOOLEAN,
            WRITE_NUMBER_COLUMN: schemas.INT,
        }
        super().__init__(spark, path, schemas.schema(fields, **internal_fields))

    def add(self, rows: DataFrame, runs: DataFrame) -> None:
        """Append rows for the given distinct ``runs`` (``RUNS_SCHEMA``), superseding their old rows."""
        claims_df = runs.withColumn(CLAIM_COLUMN, F.lit(True))
        combined_df = rows.withColumn(CLAIM_COLUMN, F.lit(False)).unionByName(
            claims_df, allowMissingColumns=True
        )
        files.touch(self.spark, f"{self.path}/{SHARED_MARKER}")
        for day in collect_distinct_dates(runs):
            previous_writes = files.children(self.spark, self._folder(day))
            write_number = (
                max(
                    (int(name.partition("-")[0]) for name in previous_writes), default=0
                )
                + 1
            )
            folder = f"{self._folder(day)}/{write_number:08d}-{uuid.uuid4().hex}"
            day_df = combined_df.filter(F.col(DATE) == day).withColumn(
                WRITE_NUMBER_COLUMN, F.lit(write_number)
            )
            self._arrange(day_df).sortWithinPartitions(
                CLAIM_COLUMN, PROJECT
            ).write.parquet(folder)
            files.mark_complete(self.spark, folder)

    def writes(self, days: Iterable[date]) -> list[str]:
        """Return the folders of the completed writes for the given dates."""
        folders = [
            f"{self._folder(day)}/{name}"
            for day in sorted(set(days))
            for name in files.children(self.spark, self._folder(day))
        ]
        return [folder for folder in folders if files.is_complete(self.spark, folder)]

    def read_dates(self, days: Iterable[date]) -> DataFrame:
        """Read the given dates, keeping only the rows from the latest write of each run."""
        folders = self.writes(days)
        join_keys = [*RUNS_SCHEMA.names, WRITE_NUMBER_COLUMN]
        stored_df = self._scan(*folders) if folders else self._empty()
        latest_write = (
            F.max(WRITE_NUMBER_COLUMN)
            .over(Window.partitionBy(*RUNS_SCHEMA.names))
            .alias("last")
        )
        superseded_df = (
            stored_df.filter(CLAIM_COLUMN)
            .select(*join_keys, latest_write)
            .filter(F.col(WRITE_NUMBER_COLUMN) < F.col("last"))
        )
        current_df = stored_df.filter(~F.col(CLAIM_COLUMN)).join(
            superseded_df, join_keys, "left_anti"
        )
        return current_df.select(*map(column, self.schema.names)).drop(
            CLAIM_COLUMN, WRITE_NUMBER_COLUMN
        )

    def _folder(self, day: date) -> str:
        return f"{self.path}/{DATE}={day.isoformat()}/_shared"


class ProjectTable(DatedTable):
    """A date-partitioned table that isolates each project's writes, so projects can run concurrently.

    Each project has its own subpartition under each date, unless it was written together with many
    other projects, in which case a ``SharedFileTable`` is used. Once a project has its own
    subpartition, that takes precedence over its rows in the shared files.
    """

    partitioning = (DATE, PROJECT_KEY)

    def create(self) -> None:
        if self.catalog_name and self._has_shared_files():
            raise ValueError(
                f"a catalog would not see the rows in the shared files of {self.path}"
            )
        super().create()

    def read_dates(self, days: Iterable[date]) -> DataFrame:
        days = set(days)
        df = super().read_dates(days)
        if not self._has_shared_files():
            return df
        return df.union(
            filter_by_keys(
                self._shared().read_dates(days), self._keys(days), "left_anti"
            )
        )

    def read_project(self, days: Iterable[date], project: str | None) -> DataFrame:
        if project is None:
            return self.read_dates(days)
        days = set(days) & set(self.dates())
        partitioned_days = {
            day for day in days if files.exists(self.spark, self._part(day, project))
        }
        df = self._read([self._part(day, project) for day in sorted(partitioned_days)])
        if partitioned_days == days or not self._has_shared_files():
            return df
        return df.union(
            self._shared()
            .read_dates(days - partitioned_days)
            .filter(F.col(PROJECT) == project)
        )

    def replace_day(self, rows: DataFrame, day: date) -> None:
        self.replace_dates(rows.withColumn(DATE, F.lit(day)), [day])

    def replace_dates(self, rows: DataFrame, also: Collection[date] = ()) -> None:
        days = {*also, *collect_distinct_dates(rows)} if self.dates() else set()
        partition_paths = [
            f"{self._partition(day)}/{PROJECT_KEY}={key}"
            for day, key in self._keys(days)
        ]
        self._write(self._keyed(rows), partition_paths)
        if (shared_table := self._shared()).writes(days):
            shared_table.add(
                self._empty(),
                shared_table.read_dates(days).select(RUNS_SCHEMA.names).distinct(),
            )

    def replace_groups(
        self, rows: DataFrame, group: str = PROJECT, also: Collection[Run] = ()
    ) -> None:
        if group == PROJECT:
            self._write(self._keyed(rows), [self._part(*run) for run in also])
        else:
            super().replace_groups(rows, group, also)

    def replace_run(self, rows: DataFrame, day: date, project: str | None) -> None:
        day_df = rows.withColumn(DATE, F.lit(day))
        self.replace_groups(day_df, also=[] if project is None else [(day, project)])

    def replace_runs(self, rows: DataFrame, runs: DataFrame) -> None:
        if self.catalog_name or not has_many_projects(runs):
            super().replace_runs(rows, runs)
            return
        self.create()
        keys = self._keys(collect_distinct_dates(runs))
        if keys and (
            partitioned_runs := collect_run_keys(
                filter_by_keys(runs, keys, "left_semi")
            )
        ):
            self.replace_groups(
                filter_by_keys(rows, keys, "left_semi"), also=partitioned_runs
            )
        self._shared().add(rows, runs)

    def _shared(self) -> SharedFileTable:
        return SharedFileTable(self.spark, self.path, self.schema)

    def _keys(self, days: Iterable[date]) -> list[tuple[date, str]]:
        """Return the (date, ``project_key``) pair of each project subpartition in the given dates."""
        return [
            (day, name.partition("=")[2])
            for day in days
            for name in files.children(self.spark, self._partition(day))
            if name.startswith(PROJECT_KEY)
        ]

    def _part(self, day: date, project: str) -> str:
        return f"{self._partition(day)}/{PROJECT_KEY}={project_key(project)}"

    def _keyed(self, rows: DataFrame) -> DataFrame:
        return _with_project_key(self._arrange(rows, DATE, PROJECT))


class BatchLog(DatedTable):
    """A date-partitioned table for streaming appends. A replayed batch overwrites only its own rows."""

    partitioning = (DATE, BATCH_ID_COLUMN)

    def __init__(self, spark: SparkSession, path: str, fields: StructType) -> None:
        super().__init__(spark, path, schemas.schema(fields, batch_id=schemas.BIGINT))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's rows to their date partitions."""
        self.replace_dates(rows.withColumn(BATCH_ID_COLUMN, F.lit(batch_id)))


class VersionedTable(ParquetTable):
    """A table that is fully replaced on every run.

    Each run writes a new version and readers use the latest complete one, so an interrupted run
    leaves the previous result readable. Deleting old versions is left to storage retention policies.
    """

    def read(self) -> DataFrame:
        """Read the latest complete version, or return an empty DataFrame if there is none."""
        for version in reversed(self._numbers("version")):
            if self._is_complete("version", version):
                return self._scan(self._subfolder("version", version))
        return self._empty()

    def replace(self, rows: DataFrame) -> None:
        """Write a new version, updating the catalog location only after the write succeeds."""
        version = max(self._numbers("version"), default=0) + 1
        self._write_subfolder(rows, "version", version, "error")
        if self.catalog_name:
            folder = self._subfolder("version", version)
            self._register(folder)
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name} SET LOCATION {sql_string_literal(folder)}"
            )


class UpsertTable(ParquetTable):
    """A merge-on-read table for streaming upserts: a base snapshot plus one delta per batch.

    The cost of a batch scales with the rows it changes, not the table size. Deltas are merged every
    ``fold_every`` batches, and compacted into a new base only once they reach half the base's size.
    Batch n writes only step n + 1, so replaying it after a restart is idempotent. Step 0 holds the
    initial rows, if any. Files are sorted by a hash of the key, or of its ``found_by`` lookup
    columns, so a small lookup reads only a few pages per file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fold_every: int = 16,
        found_by: Sequence[str] | None = None,
    ) -> None:
        # Record the key in the column metadata so readers can open the table from its path alone.
        annotated_fields = [
            StructField(
                f.name,
                f.dataType,
                metadata={**f.metadata, UPSERT_KEY_MARKER: f.name in key},
            )
            for f in schema
            if f.name not in (KEY_HASH_COLUMN, TOMBSTONE_COLUMN)
        ]
        internal_fields = {
            KEY_HASH_COLUMN: schemas.INT,
            TOMBSTONE_COLUMN: schemas.BOOLEAN,
        }
        super().__init__(
            spark,
            path,
            schemas.schema(StructType(annotated_fields), **internal_fields),
            tidy=False,
        )
        self.key = list(key)
        self.fold_every = fold_every
        self.found_by = list(found_by or key)
        self._own = files.ManagedFolders(spark)

    def start_from(self, rows: DataFrame) -> None:
        """Write the initial base snapshot, unless the table is already initialized."""
        if not self._current_steps():
            self._write_subfolder(rows, "base", 0, "overwrite")

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Return the latest row for each key, optionally as of just before ``before_batch``."""
        return self._present(self._newest(self._current_steps(before_batch)))

    def lookup(self, keys_df: DataFrame, before_batch: int | None = None) -> DataFrame:
        """Like ``read``, but only for the distinct, materialized lookup keys in ``keys_df``.

        Each step is filtered before merging, so the table is scanned at most once and is not
        shuffled unless ``keys_df`` is too large to broadcast.
        """
        steps, keys_df = self._current_steps(before_batch), keys_df.select(
            self.found_by
        )
        hashes = keys_df.select(self._hash()).take(MAX_PUSHED_KEYS + 1) if steps else []

        def apply_key_filter(rows: DataFrame) -> DataFrame:
            if len(hashes) <= MAX_PUSHED_KEYS:
                rows = rows.filter(
                    F.col(KEY_HASH_COLUMN).isin([value for (value,) in hashes])
                )
            return lookup_join(rows, keys_df, self.found_by, "left_semi")

        return self._present(self._newest(steps, apply_key_filter))

    def has_batch(self, batch_id: int) -> bool:
        return self._is_complete("changes", batch_id + 1)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, which must contain at most one row per key.

        If a row's optional ``TOMBSTONE_COLUMN`` is true, its key is deleted instead.
        """
        step = batch_id + 1
        self._write_step(rows, "changes", step)
        steps = self._current_steps()
        if len(steps) > self.fold_every:
            oldest_size, *delta_sizes = (
                files.size(self.spark, self._subfolder(*entry)) for entry in steps
            )
            if steps[0][0] == "base" and 2 * sum(delta_sizes) < oldest_size:
                self._write_step(self._newest(steps[1:]), "merged", step)
            else:
                self._write_step(self.read(), "base", step)
            self._release_all_but([*steps, *self._current_steps()])

    def _hash(self) -> Column:
        return F.hash(*map(column, self.found_by))

    def _arrange(self, rows: DataFrame, *by: str) -> DataFrame:
        is_deleted = (
            F.col(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in rows.columns
            else F.lit(False)
        )
        output_df = rows.withColumns(
            {KEY_HASH_COLUMN: self._hash(), TOMBSTONE_COLUMN: is_deleted}
        )
        return self._conform(output_df).sortWithinPartitions(KEY_HASH_COLUMN)

    def _newest(
        self,
        steps: Sequence[tuple[str, int]],
        prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return the latest row for each key across ``steps``, including tombstones."""
        if not steps:
            return self._empty()
        oldest_path, *delta_paths = (self._subfolder(*step) for step in steps)
        if not delta_paths:
            return prefilter(self._scan(oldest_path))
        # Folder names end in a zero-padded step number, which sorts correctly as a string.
        step = F.regexp_extract("_metadata.file_path", r"-(\d+)/[^/]*$", 1).alias(
            "_step"
        )
        deltas_df = prefilter(self._scan(*delta_paths).select("*", step))
        latest_row = F.max_by(F.struct(*self.schema.names), "_step").alias("row")
        changed_df = deltas_df.groupBy(self.key).agg(latest_row).select("row.*")
        unchanged_df = prefilter(self._scan(oldest_path)).join(
            changed_df.select(self.key), self.key, "left_anti"
        )
        return changed_df.unionByName(unchanged_df)

    def _present(self, rows: DataFrame) -> DataFrame:
        return (
            rows.filter(~F.col(TOMBSTONE_COLUMN))
            .select(self.schema.names)
            .drop(KEY_HASH_COLUMN, TOMBSTONE_COLUMN)
        )

    def _write_step(self, rows: DataFrame, label: str, step: int) -> None:
        self._own.claim(self._subfolder(label, step))
        self._write_subfolder(rows, label, step, "overwrite")

    def _current_steps(self, max_step: int | None = None) -> list[tuple[str, int]]:
        """Return the latest complete base and the deltas to apply to it, oldest first."""
        steps: list[tuple[str, int]] = []
        for label, step in reversed(self._all_steps()):
            is_needed = label == "base" or not steps or steps[0][0] != "merged"
            is_in_range = max_step is None or step <= max_step
            if is_needed and is_in_range and self._is_complete(label, step):
                steps.insert(0, (label, step))
                if label == "base":
                    break
        return steps

    def _all_steps(self) -> list[tuple[str, int]]:
        """Return all steps in write order, with each compaction after the deltas it includes."""
        labels = ("changes", "merged", "base")
        steps = [(label, step) for label in labels for step in self._numbers(label)]
        return sorted(steps, key=lambda step: step[1])

    def _release_all_but(self, retained_steps: Collection[tuple[str, int]]) -> None:
        """Delete this run's superseded steps, except those just compacted, which may be in use."""
        for step in set(self._all_steps()) - set(retained_steps):
            self._own.release(self._subfolder(*step))


def open_table(
    spark: SparkSession, path: str
) -> DatedTable | VersionedTable | UpsertTable:
    """Open an existing table, inferring its type and schema from its files."""
    entries = files.children(spark, path)
    days = (
        DatedTable(spark, path, RUNS_SCHEMA).dates() if SHARED_MARKER in entries else []
    )
    if write_paths := SharedFileTable(spark, path, RUNS_SCHEMA).writes(days):
        df = spark.read.parquet(files.literal(write_paths[-1]))
        return ProjectTable(
            spark, path, df.drop(CLAIM_COLUMN, WRITE_NUMBER_COLUMN).schema
        )
    if any(entry.startswith(f"{DATE}=") for entry in entries):
        df = spark.read.parquet(files.literal(path))
        table_cls = ProjectTable if PROJECT_KEY in df.columns else DatedTable
        return table_cls(spark, path, df.drop(PROJECT_KEY).schema)
    for entry in reversed(entries):
        if files.is_complete(spark, f"{path}/{entry}"):
            schema = spark.read.parquet(files.literal(f"{path}/{entry}")).schema
            if key := [
                field.name for field in schema if field.metadata.get(UPSERT_KEY_MARKER)
            ]:
                return UpsertTable(spark, path, schema, key)
            return VersionedTable(spark, path, schema)
    raise FileNotFoundError(f"nothing has been written to {path}")
