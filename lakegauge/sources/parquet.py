"""Read a Parquet table recursively, merging the schemas of all its data files.

By default, Spark infers the schema from a single file. It also supports either ``key=value``
partition discovery or recursive file lookup, but not both at once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakegauge.functions.cells import column
from lakegauge.sources import files

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A partition column is inferred as the first type whose pattern matches all of its values.
PARTITION_TYPES = {
    "int": r"-?\d{1,9}",
    "bigint": r"-?\d{1,18}",
    "date": r"\d{4}-\d\d-\d\d",
}

Folders = Sequence[str]


def read_parquet_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or folder as a single table, using ``schema`` if provided.

    Columns missing from a file are read as null. A folder is treated as an empty table only if it
    has no non-empty data files; unreadable files raise an error.
    """
    reader = (
        spark.read.option("mergeSchema", True)
        if schema is None
        else spark.read.schema(schema)
    )
    if not files.is_folder(spark, path):
        return reader.parquet(files.literal(path))
    uris = files.data_files(spark, path)
    root_depth = (
        re.sub(r"^[^/]*(//[^/]*)?", "", files.qualify_path(spark, path))
        .rstrip("/")
        .count("/")
    )
    subpaths = {
        tuple(urlsplit(uri).path.split("/")[root_depth + 1 : -1]) for uri in uris
    }
    layouts = {
        tuple(_parse_partition_key(folder) for folder in subpath)
        for subpath in subpaths
    }
    is_standard_layout = len(layouts) == 1 and all(*layouts)
    reader = reader.option("recursiveFileLookup", not is_standard_layout)
    try:
        df = reader.parquet(files.literal(path))
    except (AnalysisException, Py4JJavaError):
        # Scans skip zero-byte files, but schema inference does not.
        empty_uris = files.find_empty_files(spark, uris)
        non_empty_paths = [
            files.literal(unquote(uri)) for uri in uris if uri not in empty_uris
        ]
        if not non_empty_paths:
            return spark.range(0).select()
        if not empty_uris:
            raise
        merged_schema = spark.read.parquet(*non_empty_paths, mergeSchema=True).schema
        df = reader.schema(merged_schema).parquet(files.literal(path))
    return (
        df
        if is_standard_layout
        else _with_partition_columns(df, subpaths, root_depth, schema is None)
    )


def _parse_partition_key(folder: str) -> str:
    """Return the column name of a ``key=value`` folder, or an empty string for any other folder."""
    return folder.partition("=")[0] if "=" in folder else ""


def _with_partition_columns(
    df: DataFrame,
    subpaths: Collection[Folders],
    root_depth: int,
    allow_new_columns: bool,
) -> DataFrame:
    """Populate partition columns from the ``key=value`` folders in each row's file path."""
    partition_values = defaultdict(set)
    for subpath in sorted(subpaths):
        for folder in filter(_parse_partition_key, subpath):
            partition_values[_parse_partition_key(folder)].add(folder.partition("=")[2])
    uri = F.col("_metadata.file_path")
    relative_path = F.regexp_replace(
        uri, rf"^[^/]*(//[^/]*)?+(/[^/]*){{{root_depth}}}", ""
    )
    column_types = {field.name.lower(): field.dataType for field in df.schema}
    partition_columns = {}
    for key, raw_values in partition_values.items():
        name = unquote(unquote(key))
        value = F.regexp_extract(relative_path, rf"/\Q{key}\E=([^/]+)/", 1)
        value = F.when(~value.isin("", NULL_PARTITION), value)
        # Values are URL-encoded twice: once in the folder name and again in the URI.
        for _ in range(2):
            value = F.coalesce(
                F.try_url_decode(F.replace(value, F.lit("+"), F.lit("%2B"))), value
            )
        if name.lower() in column_types:
            partition_columns[name] = F.coalesce(
                value.cast(column_types[name.lower()]), column(name)
            )
        elif allow_new_columns:
            partition_columns[name] = value.cast(
                _infer_partition_type(raw_values - {NULL_PARTITION})
            )
    return df.withColumns(partition_columns)


def _infer_partition_type(values: Collection[str]) -> str:
    for data_type, pattern in PARTITION_TYPES.items():
        if all(re.fullmatch(pattern, value) for value in values):
            return data_type
    return "string"
