"""Storage for the result tables written by jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakegauge import schemas
from lakegauge.functions.cells import quoted
from lakegauge.schemas import BIGINT, DAY, DOUBLE, TEXT, schema
from lakegauge.sources import files
from lakegauge.sources.lake import DEFAULT_PROJECT, RESULT_PREFIX
from lakegauge.sources.ledger import IdLedger
from lakegauge.sources.scratch import new_scratch_folder
from lakegauge.sources.tables import (
    DatedTable,
    ProjectTable,
    VersionedTable,
    open_table,
    project_key,
)

METADATA_SCHEMA = schema(
    schemas.TABLE_KEY_SCHEMA, schemas.metadata_fields(BIGINT), statis_date=DAY
)
VALUES_SCHEMA = schema(
    schemas.TABLE_KEY_SCHEMA,
    **dict.fromkeys(schemas.VALUE_COLUMNS, DOUBLE),
    statis_date=DAY,
)
MASTER_SCHEMA = schema(
    schemas.PERSON_SCHEMA,
    oneid=TEXT,
    prior_oneid=TEXT,
    status=TEXT,
    added_on=DAY,
    last_seen=DAY,
    statis_date=DAY,
)


class Store:
    """A folder of result tables, also registered in the catalog if ``database`` is set.

    In the four daily tables, projects never overwrite each other's files. A ``pooled`` store
    partitions by date only, which suits a single writer that processes all projects at once.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        pooled: bool = False,
    ) -> None:
        self.spark = spark
        # The catalog would resolve a relative path against the database location.
        self.root = (
            files.qualify_path(spark, str(root)) if database else str(root).rstrip("/")
        )
        self.database = database

        def build_daily_table(name: str, table_schema: StructType) -> DatedTable:
            table_cls = DatedTable if pooled else ProjectTable
            return table_cls(
                spark, self.path(name), table_schema, self._catalog_name(name)
            )

        self.metadata = build_daily_table("table_meta", METADATA_SCHEMA)
        self.counts = build_daily_table("table_counts", schemas.TABLE_COUNTS_SCHEMA)
        self.scores = build_daily_table("table_scores", schemas.TABLE_SCORES_SCHEMA)
        self.values = build_daily_table("table_values", VALUES_SCHEMA)

    @classmethod
    def scratch(cls, spark: SparkSession, pooled: bool = True) -> Store:
        """Create an empty store for a single run in the cluster's shared scratch space."""
        return cls(spark, new_scratch_folder(spark), pooled=pooled)

    def master(self, project: str = DEFAULT_PROJECT) -> DatedTable:
        """Return a project's identity master table, which holds one full snapshot per date."""
        return self.dated(f"{project}_people", MASTER_SCHEMA, tidy=False)

    def ledger(self, project: str, lowest: int = 0) -> IdLedger:
        """Return the ledger that all of a project's jobs use to allocate new person IDs."""
        return IdLedger(self.spark, f"{self.root}/_ids/{project_key(project)}", lowest)

    def path(self, name: str) -> str:
        """Return the storage path of the named table."""
        return f"{self.root}/{RESULT_PREFIX}{name}"

    def read(self, name: str) -> DataFrame:
        """Read the current rows of any table written to this store by a batch or streaming job."""
        return open_table(self.spark, self.path(name)).read()

    def dated(
        self, name: str, table_schema: StructType, tidy: bool = True
    ) -> DatedTable:
        """Return a date-partitioned table."""
        return DatedTable(
            self.spark, self.path(name), table_schema, self._catalog_name(name), tidy
        )

    def replaced(
        self, name: str, table_schema: StructType, tidy: bool = True
    ) -> VersionedTable:
        """Return a versioned table that is fully replaced on each write."""
        return VersionedTable(
            self.spark, self.path(name), table_schema, self._catalog_name(name), tidy
        )

    def replace(self, name: str, df: DataFrame, tidy: bool = True) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        table = self.replaced(name, df.schema, tidy)
        table.replace(df)
        return table.read()

    def _catalog_name(self, name: str) -> str | None:
        return quoted(self.database, RESULT_PREFIX + name) if self.database else None
