"""Discover and read a project's tables from a catalog or from plain directories."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakegauge.functions.cells import column, quoted
from lakegauge.schemas import INPUT_SCHEMAS
from lakegauge.session import run_concurrently
from lakegauge.sources import files
from lakegauge.sources.parquet import read_parquet_table

DEFAULT_PROJECT = "default"

# Result tables are identified by both this prefix and this marker file, so the jobs never profile
# their own output or misclassify a source table as a result.
RESULT_PREFIX = "gauge_"
RESULT_MARKER = "_GAUGE_RESULT"

PARQUET_SUFFIX = ".parquet"


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path to ``name.parquet`` (file or directory) if it exists, otherwise ``name``."""
    path = f"{str(data_dir).rstrip('/')}/{name}"
    return path + PARQUET_SUFFIX if files.exists(spark, path + PARQUET_SUFFIX) else path


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a known input table with its declared schema."""
    return read_parquet_table(
        spark, resolve_table_path(spark, data_dir, name), INPUT_SCHEMAS[name]
    )


class Lake(ABC):
    """A set of projects, each a database whose tables and schemas are discovered at runtime."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def table_names(
        self, project: str, include: Sequence[str] = ("*",), exclude: Sequence[str] = ()
    ) -> list[str]:
        """List the project's tables filtered by glob patterns, excluding result tables."""
        return [
            name
            for name in sorted(self._all_names(project))
            if _matches_any(name, include)
            and not _matches_any(name, exclude)
            and not self._is_result(project, name)
        ]

    def tables(self, project: str, names: Sequence[str]) -> dict[str, DataFrame]:
        """Open tables concurrently, since each blocks on file listing and schema resolution."""
        dfs = run_concurrently(
            self.spark, [partial(self.table, project, name) for name in names]
        )
        return dict(zip(names, dfs))

    @abstractmethod
    def table(
        self, project: str, name: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read a table, optionally conforming it to ``schema`` with nulls for missing columns."""

    @abstractmethod
    def location(self, project: str, name: str) -> str | None:
        """Return the path to a table's data file or directory, or None for a view."""

    @abstractmethod
    def _all_names(self, project: str) -> set[str]: ...

    def _is_result(self, project: str, name: str) -> bool:
        location = name.startswith(RESULT_PREFIX) and self.location(project, name)
        return bool(location) and files.exists(
            self.spark, f"{location}/{RESULT_MARKER}"
        )


class FolderLake(Lake):
    """A lake of Parquet tables. ``table_patterns`` separates projects that share a directory."""

    def __init__(
        self,
        spark: SparkSession,
        project_dirs: Mapping[str, str],
        table_patterns: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        super().__init__(spark)
        self._folders = {project: str(path) for project, path in project_dirs.items()}
        self._members = table_patterns or {}

    def table(
        self, project: str, name: str, schema: StructType | None = None
    ) -> DataFrame:
        return read_parquet_table(self.spark, self.location(project, name), schema)

    def location(self, project: str, name: str) -> str:
        return resolve_table_path(self.spark, self._folders[project], name)

    def _all_names(self, project: str) -> set[str]:
        project_dir = self._folders[project]
        if not files.is_folder(self.spark, project_dir):
            raise FileNotFoundError(f"project {project} has no folder at {project_dir}")
        names = {
            entry.removesuffix(PARQUET_SUFFIX)
            for entry in files.children(self.spark, project_dir)
            if not entry.startswith(files.HIDDEN_PREFIXES)
            and (
                entry.endswith(PARQUET_SUFFIX)
                or files.is_folder(self.spark, f"{project_dir}/{entry}")
            )
        }
        return {
            name
            for name in names
            if _matches_any(name, self._members.get(project, ["*"]))
        }


class CatalogLake(Lake):
    """A lake whose projects are databases in the session catalog, such as a Hive metastore."""

    def table(
        self, project: str, name: str, schema: StructType | None = None
    ) -> DataFrame:
        df = self.spark.table(quoted(project, name))
        if schema is None:
            return df
        existing_columns = {column_name.lower() for column_name in df.columns}
        df = df.withColumns(
            {n: F.lit(None) for n in schema.names if n.lower() not in existing_columns}
        )
        return df.select([column(field.name).cast(field.dataType) for field in schema])

    def location(self, project: str, name: str) -> str | None:
        return self.description(project, name)["Detailed Table Information"].get(
            "Location"
        )

    def description(self, project: str, name: str) -> dict[str, dict[str, str]]:
        """Parse ``DESCRIBE EXTENDED`` output into key-value pairs grouped by section."""
        sections: dict[str, dict[str, str]] = {
            "Columns": {},
            "Partition Information": {},
        }
        section = sections["Columns"]
        description_df = self.spark.sql(f"DESCRIBE EXTENDED {quoted(project, name)}")
        for label, value, _ in description_df.collect():
            if label.startswith("# ") and not value:
                section = sections.setdefault(label.removeprefix("# "), {})
            elif label and label != "# col_name":
                section[label] = value
        return sections

    def properties(self, project: str, name: str) -> dict[str, str]:
        """Return a table's ``TBLPROPERTIES`` as a dict."""
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {quoted(project, name)}").collect()
        )

    def _all_names(self, project: str) -> set[str]:
        table_rows = self.spark.sql(f"SHOW TABLES IN {quoted(project)}").collect()
        return {row.tableName for row in table_rows if not row.isTemporary}


def _matches_any(name: str, patterns: Sequence[str]) -> bool:
    return any(fnmatchcase(name, pattern) for pattern in patterns)
