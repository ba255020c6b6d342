"""Build small tables for tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakegauge.sources.frames import create_small_dataframe

LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

Rows = Sequence[Sequence | Mapping]


def march(day: int) -> date:
    return date(2024, 3, day)


def create_df(spark: SparkSession, schema: StructType | str, rows: Rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_small_dataframe(spark, _as_dicts(schema, rows), schema)


def evaluate_expression(
    spark: SparkSession, expression: Column, data_type: str, values: Sequence
) -> list:
    """Evaluate the expression for each value, supplied as column ``x``."""
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(expression).collect()]


def write_table(path: Path, schema: StructType, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(_as_dicts(schema, rows), to_arrow_schema(schema)), path
    )


def list_data_files(directory: str | Path) -> set[Path]:
    """Recursively list the Parquet files in a directory. Every write produces new file names."""
    return set(Path(directory).rglob("*.parquet"))


def stop(*_args: object, **_options: object) -> None:
    """Simulate a process interruption when patched in for a pipeline step."""
    raise InterruptedError("stopped")


def record(
    record_id: int, key: str | None, day: int = 1, hour: int | None = 0, **values
) -> dict:
    """Build a synthetic staging record loaded on March ``day``, updated at ``hour`` on March 1."""
    return {
        "record_id": record_id,
        "jmsfzh": key,
        "source_system": "desk",
        "updated_at": None if hour is None else datetime(2024, 3, 1, hour),
        "statis_date": march(day),
        **values,
    }


def person(key: str | None, oneid: str, **values) -> dict:
    """Build a synthetic row for the 2024-02-24 master snapshot."""
    return {"jmsfzh": key, "oneid": oneid, "statis_date": date(2024, 2, 24), **values}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _as_dicts(schema: StructType, rows: Rows) -> list[dict]:
    return [
        dict(r) if isinstance(r, Mapping) else dict(zip(schema.names, r)) for r in rows
    ]
