"""Run vectorised functions over a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakegauge.functions.cells import column

CHUNK_BYTES = 1 << 20

# Spark's default limit is 64 MB, and each task holds several off-heap copies of a batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 23


def sanitise_text(name: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 sequences replaced."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` with a batch size limit suitable for large rows."""
    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def cache_per_worker(spark: SparkSession, factory: Callable, data: object) -> Callable:
    """Broadcast ``data`` and return a getter for tasks that caches ``factory(data)`` per worker."""
    broadcast = spark.sparkContext.broadcast({"material": data})

    def get_or_create() -> object:
        if "built" not in broadcast.value:
            broadcast.value.update(
                built=factory(broadcast.value["material"]), material=None
            )
        return broadcast.value["built"]

    return get_or_create


def add_text_features(
    df: DataFrame,
    feature_fn: Callable[..., Mapping[str, object]],
    output_ddl: str,
    *input_cols: Column,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``feature_fn`` to each chunk of texts.

    Only ``input_cols`` are sent to Python, text first. They default to the text column alone.
    """
    configure_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(output_ddl)

    def compute_batch_features(*arrays: pa.Array) -> pa.Array:
        results = (dict(feature_fn(*chunk)) for chunk in iter_text_chunks(*arrays))
        return pa.concat_arrays(
            [pa.record_batch(result, schema).to_struct_array() for result in results]
        )

    features = F.arrow_udf(compute_batch_features, output_ddl)(
        *(input_cols or [sanitise_text()])
    )
    passthrough_cols = map(column, df.drop(*schema.names).columns)
    # The generator blocks pushdown of filters on result columns, which would re-evaluate the UDF.
    return df.select(*passthrough_cols, F.inline(F.array(features)))


def enable_memory_reuse() -> None:
    """Make the allocator reuse memory. Call in tasks before allocating many short-lived arrays."""
    # After freeing a block this large, glibc reuses the memory of smaller arrays instead of
    # returning it to the OS after each chunk. Page faults cost more than most of the computation.
    np.empty(1 << 24, np.uint8)


def iter_text_chunks(
    texts: pa.Array, *other_arrays: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.Array, ...]]:
    """Yield consecutive slices with about ``size`` bytes of text, never splitting a text."""
    enable_memory_reuse()
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // size)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield tuple(array[start:end] for array in (texts, *other_arrays))


def rebatch(
    batches: Iterable[pa.RecordBatch], max_rows: int, max_bytes: int
) -> Iterator[pa.Table]:
    """Yield a task's rows in order as tables of up to ``max_rows`` rows and about ``max_bytes``."""
    buffer: list[pa.RecordBatch] = []
    n_rows = n_bytes = 0
    for batch in batches:
        while batch.num_rows:
            row_budget = (max_bytes - n_bytes) * batch.num_rows // max(
                batch.nbytes, 1
            ) + 1
            buffer.append(batch.slice(0, min(max_rows - n_rows, row_budget)))
            batch = batch.slice(buffer[-1].num_rows)
            n_rows = n_rows + buffer[-1].num_rows
            n_bytes = n_bytes + buffer[-1].nbytes
            if n_rows >= max_rows or n_bytes >= max_bytes:
                yield pa.Table.from_batches(buffer).combine_chunks()
                buffer, n_rows, n_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
