"""Hamming distance join on 64-bit codes, using a hierarchical index in Gray order.

Codes that are neighbours in Gray order share most of their leading bits (Tang et al., 2015). Each
node of a tree over the sorted codes stores the bits common to all its descendants. Differences in
those bits give a lower bound on the Hamming distance that only grows with depth, so a node pair is
pruned as soon as it exceeds the limit. Upper nodes are rows joined by Spark; lower ones are arrays.

Two codes at distance d match on at least one of d + 1 bands. Each code is therefore indexed once
per band, rotated so that the band comes first, and node pairs with no common band are also pruned.
This keeps the number of candidate pairs linear in the number of codes, regardless of task count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.llm.blocks import build_sorted_blocks, join_blocks
from lakegauge.llm.components import UnionFind

PAIR_BATCH_SIZE = 1 << 16
MAX_DISTANCE = 31

# The sort key (``place``) is the band index followed by this many bits of Gray rank.
RANK_BITS = 58

BOUNDS_FIELDS = "first long, last long, ones long, zeros long"


def link_similar_codes(
    codes: DataFrame, max_distance: int, block_rows: int = 1 << 17
) -> DataFrame:
    """Return ``src``-``dst`` edges with the same connectivity as all pairs within ``max_distance``.

    ``codes`` must have a single column of distinct longs. Each task emits only a spanning forest.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    expand_bands = partial(_expand_bands, n_bands=max_distance + 1)
    entries = codes.mapInArrow(expand_bands, "code long, place long, band long")
    n_entries = codes.count() * (max_distance + 1)
    blocks = build_sorted_blocks(
        entries, n_entries, ["place", "code"], block_rows, _build_blocks, BOUNDS_FIELDS
    )

    def is_candidate_pair(one: Column, other: Column) -> Column:
        diff_bits = one["ones"].bitwiseAND(other["zeros"])
        diff_bits = diff_bits.bitwiseOR(one["zeros"].bitwiseAND(other["ones"]))
        return F.bit_count(diff_bits) <= max_distance

    link = partial(_link, max_distance=max_distance)
    return join_blocks(
        blocks, _merge_bounds, is_candidate_pair, link, "src long, dst long"
    )


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> shift
    return codes


class GrayTree:
    """A binary tree over a block. Each level stores the arrays ``first, last, ones, zeros``."""

    def __init__(self, rows: pa.Table, height: int) -> None:
        bands = rows["band"].to_numpy()
        codes = rows["code"].to_numpy()
        self.levels = [(bands, bands, codes, ~codes)]
        reducers = np.minimum, np.maximum, np.bitwise_and, np.bitwise_and
        for _ in range(height):
            children = self.levels[-1]
            starts = np.arange(0, len(children[0]), 2)
            self.levels.append(
                [op.reduceat(bound, starts) for op, bound in zip(reducers, children)]
            )

    def close_pairs(
        self, other: GrayTree, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (self, other) indices of same-band codes within ``max_distance``, once per pair."""
        stack = [(len(self.levels) - 1, np.zeros(1, int), np.zeros(1, int))]
        while stack:
            level, left_idx, right_idx = stack.pop()
            left_bounds, right_bounds = self.levels[level], other.levels[level]
            is_valid = (left_idx < len(left_bounds[0])) & (
                right_idx < len(right_bounds[0])
            )
            if other is self:
                is_valid &= left_idx <= right_idx
            left_idx, right_idx = left_idx[is_valid], right_idx[is_valid]
            first, last, ones, zeros = (bound[left_idx] for bound in left_bounds)
            other_first, other_last, other_ones, other_zeros = (
                bound[right_idx] for bound in right_bounds
            )
            diff_bits = (ones & other_zeros | zeros & other_ones).view(np.uint64)
            is_candidate = np.bitwise_count(diff_bits) <= max_distance
            is_candidate &= (first <= other_last) & (other_first <= last)
            left_idx, right_idx = left_idx[is_candidate], right_idx[is_candidate]
            if level == 0:
                yield left_idx, right_idx
                continue
            for start in range(0, len(left_idx), PAIR_BATCH_SIZE):
                chunk = slice(start, start + PAIR_BATCH_SIZE)
                children = 2 * left_idx[chunk, None] + [0, 0, 1, 1], 2 * right_idx[
                    chunk, None
                ] + [0, 1, 0, 1]
                stack.append((level - 1, children[0].ravel(), children[1].ravel()))


def _expand_bands(
    batches: Iterator[pa.RecordBatch], n_bands: int
) -> Iterator[pa.RecordBatch]:
    """Emit each code once per band, with its sort key ``place`` and that key's ``band`` prefix."""
    boundaries = [64 * band_idx // n_bands for band_idx in range(n_bands + 1)]
    for batch in batches:
        codes = batch[0].to_numpy().view(np.uint64)
        for band_idx, (start, end) in enumerate(pairwise(boundaries)):
            rotated = codes << start | codes >> (64 - start) % 64
            sort_keys = (
                gray_rank(rotated) >> 64 - RANK_BITS | band_idx << RANK_BITS
            ).view(np.int64)
            bands = sort_keys & -1 << max(RANK_BITS - (end - start), 0)
            yield pa.record_batch({"code": batch[0], "place": sort_keys, "band": bands})


def _build_blocks(rows: pa.Table) -> Iterator[dict]:
    root = GrayTree(rows, len(rows).bit_length()).levels[-1]
    yield {
        "bounds": tuple(bound[0] for bound in root),
        "rows": rows.select(["code", "band"]),
    }


def _merge_bounds(one: Column, other: Column) -> Column:
    return F.struct(
        F.least(one["first"], other["first"]).alias("first"),
        F.greatest(one["last"], other["last"]).alias("last"),
        one["ones"].bitwiseAND(other["ones"]).alias("ones"),
        one["zeros"].bitwiseAND(other["zeros"]).alias("zeros"),
    )


def _link(left: pa.Table, right: pa.Table | None, max_distance: int) -> pa.Table:
    blocks = [left] if right is None else [left, right]
    trees = [GrayTree(block, max(map(len, blocks)).bit_length()) for block in blocks]
    codes = pa.concat_tables(blocks)["code"].to_numpy()
    union_find = UnionFind(codes)
    for left_idx, right_idx in trees[0].close_pairs(trees[-1], max_distance):
        union_find.link(left_idx, right_idx + len(codes) - len(blocks[-1]))
    roots = union_find.roots()
    return pa.table({"src": codes, "dst": roots}).filter(codes != roots)
