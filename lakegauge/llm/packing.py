"""Pack document chunks into training sequences with hierarchical residual best-fit bin packing.

Each task packs its own chunks using best-fit decreasing. Nearly full bins are final and never
shuffled. The rest are merged in a tree using only their sizes: each level repacks the bins of
many groups as items, until no two bins fit together.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakegauge.llm.batches import rebatch
from lakegauge.sources.scratch import materialize, new_scratch_folder, scratch_scope

GROUP_BYTES = 1 << 26
PLACEMENT_FIELDS = "bin long, offset long, fill long"


def pack_sequences(
    chunks: DataFrame,
    capacity: int = 2048,
    fill_threshold: float = 0.995,
    group_size: int = 100_000,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Every row, including duplicates, is packed once and keeps its other columns. Its ``length``
    must be between 1 and ``capacity``; ties in length are broken by row order. A bin is final once
    its fill ratio reaches ``fill_threshold``. Each best-fit pass handles at most roughly
    ``group_size`` items.
    """
    length = F.col("length").cast("long")
    length_error = F.raise_error(
        F.lit(f"the length of a piece must be from 1 to {capacity}")
    )
    items = chunks.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("item"),
        F.when(length.between(1, capacity), length)
        .otherwise(length_error)
        .alias("size"),
        F.struct("*").alias("piece"),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in rebatch(batches, group_size, GROUP_BYTES):
            yield from _assign_bins(group, capacity).to_batches()

    placements = materialize(items.mapInArrow(pack_partition, _placement_schema(items)))
    is_final = F.col("fill") >= math.ceil(fill_threshold * capacity)
    result_dir = new_scratch_folder(chunks.sparkSession)
    with scratch_scope(chunks.sparkSession):
        levels, n_groups = [placements], math.inf
        # Stop at one group: after a single best-fit pass, no two bins can be merged.
        while n_groups > 1:
            bins, n_bins = _find_mergeable_bins(
                levels[-1].filter(~is_final & (F.col("offset") == 0)), capacity
            )
            n_groups = max(math.ceil(n_bins / group_size), 1)
            levels.append(
                materialize(_merge_bins(bins, n_groups, capacity, seed=len(levels)))
            )
        merges = materialize(
            reduce(_propagate_bin_merges, reversed(levels[1:])), result_dir
        )
    packed = placements.filter(is_final).unionByName(
        _propagate_bin_merges(merges, placements.filter(~is_final))
    )
    return packed.select("piece.*", F.col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, concatenated ``ids`` and chunk ``starts``."""
    chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    token_ids = F.aggregate(
        chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        token_ids.alias("ids"),
        chunks["offset"].alias("starts"),
    )


def pack_best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items using best-fit decreasing and return each item's bin ID and offset.

    A bin's ID is the index of its first item. Bins are indexed by free space, and a bitmask
    tracks which amounts of free space are available.
    """
    bin_ids, offsets = np.empty((2, len(sizes)), np.int64)
    bins_by_space, space_mask = defaultdict(list), 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = item, capacity
        if fit_mask := space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_space[free_space - size].append(bin_id)
        space_mask |= 1 << (free_space - size)
    return bin_ids, offsets


def _assign_bins(items: pa.Table, capacity: int) -> pa.Table:
    """Add ``bin`` (the ID of the bin's first item), ``offset`` and ``fill`` (the bin's total size)."""
    sizes = items["size"].to_numpy()
    bin_ids, offsets = pack_best_fit(sizes, capacity)
    fills = np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids]
    placement_columns = [items["item"].take(bin_ids), offsets, fills]
    return pa.table(
        [*items.columns, *placement_columns],
        [*items.column_names, "bin", "offset", "fill"],
    )


def _placement_schema(items: DataFrame) -> StructType:
    return StructType(
        [*items.schema, *StructType.fromDDL(PLACEMENT_FIELDS)]
    ).toNullable()


def _find_mergeable_bins(bins: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Return the bins with space for the smallest bin, and their count. No others can merge."""
    counts = dict(bins.groupBy("fill").count().collect())
    max_fill = capacity - min(counts, default=0)
    n_bins = sum(count for fill, count in counts.items() if fill <= max_fill)
    return bins.filter(F.col("fill") <= max_fill), n_bins


def _merge_bins(bins: DataFrame, n_groups: int, capacity: int, seed: int) -> DataFrame:
    items = bins.select(
        F.pmod(F.xxhash64("bin", F.lit(seed)), F.lit(n_groups)).alias("group"),
        F.col("bin").alias("item"),
        F.col("fill").alias("size"),
    )
    return items.groupBy("group").applyInArrow(
        lambda group: _assign_bins(group.sort_by("item"), capacity),
        _placement_schema(items),
    )


def _propagate_bin_merges(upper: DataFrame, lower: DataFrame) -> DataFrame:
    """Update the bin and offset of each ``lower`` item whose bin was merged at the ``upper`` level."""
    merges = (
        upper.filter("item != bin")
        .select("item", "bin", "offset")
        .toDF("bin", "into", "shift")
    )
    updates = {
        "bin": F.coalesce("into", "bin"),
        "offset": F.col("offset") + F.zeroifnull("shift"),
    }
    return lower.join(merges, "bin", "left").withColumns(updates).select(lower.columns)
