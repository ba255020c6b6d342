"""Build small DataFrames from driver-side data, such as table lists or model parameters."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so the plan needs no Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
