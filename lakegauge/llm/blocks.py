"""Split a sorted table into blocks and find the candidate block pairs that may contain neighbours.

Both similarity self-joins use this approach. Blocks stay small however skewed the data is, and each
pair of blocks is an independent unit of work that can run in any task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.llm.batches import arrow_schema, map_batches, rebatch
from lakegauge.sources.scratch import materialize

FAN_OUT = 32
BLOCK_BYTES = 1 << 23


def build_sorted_blocks(
    df: DataFrame,
    n_rows: int,
    order_by: Sequence[str],
    rows_per_block: int,
    build_blocks: Callable[[pa.Table], Iterable[dict]],
    bounds_fields: str,
) -> DataFrame:
    """Sort the rows and materialise the blocks that ``build_blocks`` creates from each batch.

    Each block has a ``rows`` table and a ``bounds`` struct of ``bounds_fields``, which must include
    the block's ``first`` and ``last`` group. Only rows in the same group can be neighbours.
    """
    fields = f"number long, bounds struct<{bounds_fields}>, rows binary"
    schema = arrow_schema(fields)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = chain.from_iterable(
            map(build_blocks, rebatch(batches, rows_per_block, BLOCK_BYTES))
        )
        for number, block in enumerate(blocks):
            record = {
                **block,
                "number": number,
                "rows": _serialise_table(block["rows"]),
            }
            yield pa.RecordBatch.from_pylist([record], schema)

    # Limit the partition count: blocks cannot span partitions, and block pairs grow quadratically.
    n_tasks = max(
        n_rows // rows_per_block, df.sparkSession.sparkContext.defaultParallelism
    )
    sorted_df = (
        df.repartitionByRange(*order_by)
        .coalesce(n_tasks)
        .sortWithinPartitions(*order_by)
    )
    return materialize(
        sorted_df.mapInArrow(split_partition, fields).withColumn(
            "slice", F.spark_partition_id()
        )
    )


def join_blocks(
    blocks: DataFrame,
    merge_bounds: Callable[[Column, Column], Column],
    may_match: Callable[[Column, Column], Column],
    join_fn: Callable[[pa.Table, pa.Table | None], pa.Table],
    fields: str,
) -> DataFrame:
    """Apply ``join_fn`` within each block and to each pair whose bounds satisfy ``may_match``.

    ``merge_bounds`` combines the bounds of adjacent blocks into a tree of intervals. The search
    traverses the tree top-down, pruning pairs of intervals that cannot match.
    """
    n_slices, stride = blocks.agg(
        *(F.zeroifnull(F.max(n)) + 1 for n in ("slice", "number"))
    ).first()
    blocks = blocks.withColumn(
        "node", F.col("slice").cast("long") * stride + F.col("number")
    )
    levels = [blocks.select("node", "bounds")]
    while FAN_OUT ** len(levels) < n_slices * stride:
        children = F.collect_list("bounds")
        parents = levels[-1].groupBy(F.expr(f"node div {FAN_OUT}").alias("node"))
        levels.append(
            parents.agg(F.reduce(children, children[0], merge_bounds).alias("bounds"))
        )
    pairs = blocks.sparkSession.range(1, numPartitions=1).selectExpr(
        "id as left", "id as right"
    )
    for level in reversed(levels):
        for side in ("left", "right"):
            first = F.col(side) * FAN_OUT
            pairs = pairs.withColumn(
                side, F.explode(F.sequence(first, first + FAN_OUT - 1))
            )
            pairs = pairs.join(level.toDF(side, f"{side}_bounds"), side)
        left = F.col("left_bounds")
        right = F.col("right_bounds")
        overlap = (left["first"] <= right["last"]) & (right["first"] <= left["last"])
        is_candidate = overlap & may_match(left, right)
        pairs = pairs.filter((F.col("left") <= F.col("right")) & is_candidate).select(
            "left", "right"
        )
    pairs = pairs.filter("left < right")
    for side in ("left", "right"):
        pairs = pairs.join(
            blocks.select("node", "rows").toDF(side, f"{side}_rows"), side
        )
    self_pairs = blocks.select("rows", F.lit(None).cast("binary"))

    def join_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_rows, right_rows in zip(*batch.columns):
                yield from join_fn(
                    _deserialise_table(left_rows), _deserialise_table(right_rows)
                ).to_batches()

    return map_batches(
        pairs.select("left_rows", "right_rows").union(self_pairs), join_pairs, fields
    )


def _serialise_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialise_table(value: pa.BinaryScalar) -> pa.Table | None:
    return pa.ipc.open_stream(value.as_py()).read_all() if value.is_valid else None
