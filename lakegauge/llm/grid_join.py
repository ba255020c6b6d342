"""Find near-duplicate embeddings with an epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity c are ``sqrt(2 - 2c)`` apart, and no projection increases that
distance. Vectors are sorted by cell in a grid of that width over the leading principal axes.
Intervals of this order are joined recursively, first across the cluster and then within tasks,
pruning pairs whose bounding boxes are too far apart. The result is exact. Pruning depends on the
variance the axes explain; in the worst case, all vectors of a label are compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.llm.blocks import build_sorted_blocks, join_blocks
from lakegauge.llm.components import UnionFind, find_connected_components
from lakegauge.operators.joins import lookup_join
from lakegauge.sources.scratch import leaves_only_its_result, materialize

LEAF_ROWS = 256

# Added to the search radius so that projection rounding errors never drop a pair at the threshold.
TOLERANCE = 1e-6

BOUNDS_FIELDS = "first string, last string, low array<double>, high array<double>"


@leaves_only_its_result
def near_duplicate_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.98,
    n_axes: int = 16,
    block_rows: int = 16_384,
) -> DataFrame:
    """Link same-``label`` rows whose ``embedding`` cosine similarity is at least ``least_cosine``.

    Returns each row's ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether the two ids are equal). A row has no links if its label is
    null, or if its vector is null, empty, zero or has a null or non-finite element. Vectors of
    different dimensions never link. Duplicate rows link to each other, and a row with a null id is
    never kept.
    """
    if not -1 < least_cosine < 1:
        raise ValueError("least_cosine must lie between -1 and 1")
    rows = _add_group_and_node_ids(vectors)
    members = materialize(rows.select("vec_id", "node"))
    aggs = F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    distinct_vectors = (
        rows.dropna(subset="node").groupBy("node", "group", "embedding").agg(*aggs)
    )
    distinct_vectors = materialize(distinct_vectors)
    edges = materialize(
        _join_similar_vectors(
            distinct_vectors.drop("first_id"), least_cosine, n_axes, block_rows
        )
    )
    neighbour_counts = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("n").alias("n")
    )
    components = find_connected_components(
        distinct_vectors.select("node", "copies", "first_id"), edges
    )
    duplicate_nodes = components.join(neighbour_counts, "node", "left").filter(
        "copies > 1 or n > 0"
    )
    component_id = F.coalesce("component_id", "vec_id")
    result = lookup_join(members, duplicate_nodes, ["node"]).select(
        "vec_id",
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("n")).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
    return result


def _add_group_and_node_ids(vectors: DataFrame) -> DataFrame:
    """Add the blocking key ``group`` and a 128-bit ``node`` hash shared by exact duplicates."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    group = F.concat_ws(":", F.array_size("embedding"), F.col("label").cast("string"))
    hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(n), group, "embedding")), 16, "0") for n in (0, 1)
    ]
    node = F.when(is_valid, F.concat(*hashes))
    return vectors.select(
        "vec_id", "embedding", group.alias("group"), node.alias("node")
    )


def _join_similar_vectors(
    distinct_vectors: DataFrame, least_cosine: float, n_axes: int, block_rows: int
) -> DataFrame:
    """Per block pair, return each ``src`` with its neighbour count ``n`` and local root ``dst``."""
    reach = math.sqrt(2 - 2 * least_cosine) + TOLERANCE
    axes = _fit_principal_axes(distinct_vectors, n_axes)
    grid_schema = distinct_vectors.withColumn("cells", F.lit(b"")).schema.toNullable()
    with_cells = distinct_vectors.mapInArrow(
        partial(_add_grid_cells, axes=axes, reach=reach), grid_schema
    )
    sort_keys = ["group", "cells", "node"]
    build_blocks = partial(_build_blocks, axes=axes)
    blocks = build_sorted_blocks(
        with_cells,
        distinct_vectors.count(),
        sort_keys,
        block_rows,
        build_blocks,
        BOUNDS_FIELDS,
    )

    def is_candidate_pair(one: Column, other: Column) -> Column:
        def axis_gaps(lower: Column, upper: Column) -> Column:
            return F.zip_with(
                lower["high"], upper["low"], lambda a, b: F.greatest(b - a, F.lit(0))
            )

        all_gaps = F.concat(axis_gaps(one, other), axis_gaps(other, one))
        squared_distance = F.aggregate(
            all_gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap
        )
        return squared_distance <= reach**2

    link = partial(_link, axes=axes, reach=reach, least_cosine=least_cosine)
    return join_blocks(
        blocks, _merge_bounds, is_candidate_pair, link, "src string, dst string, n long"
    )


def _merge_bounds(one: Column, other: Column) -> Column:
    return F.struct(
        F.least(one["first"], other["first"]).alias("first"),
        F.greatest(one["last"], other["last"]).alias("last"),
        F.zip_with(one["low"], other["low"], lambda a, b: F.least(a, b)).alias("low"),
        F.zip_with(one["high"], other["high"], lambda a, b: F.greatest(a, b)).alias(
            "high"
        ),
    )


def _fit_principal_axes(distinct_vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Fit PCA on unit vectors of the most common dimension; return axes as orthonormal columns."""
    dim_counts = distinct_vectors.groupBy(
        F.array_size("embedding").alias("width")
    ).count()
    dim = dim_counts.agg(F.max(F.struct("count", "width"))["width"]).first()[0]
    if dim is None:
        return np.eye(1)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.pad(
                _normalise_vectors(batch["embedding"]),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            moments += augmented.T @ augmented
        if moments.any():
            yield pa.record_batch(
                {"cell": np.arange(moments.size), "sum": moments.ravel()}
            )

    embeddings = distinct_vectors.filter(F.array_size("embedding") == dim).select(
        "embedding"
    )
    sums = (
        embeddings.mapInArrow(sum_moments, "cell long, sum double")
        .groupBy("cell")
        .agg(F.sum("sum"))
    )
    moments = sums.toArrow().sort_by("cell")[1].to_numpy().reshape(dim + 1, -1)
    moments = moments / moments[-1, -1]
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :n_axes].copy()


def _normalise_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise same-dimension vectors into matrix rows, rescaling first to avoid overflow."""
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project onto ``axes``, truncating or zero-padding to fit, which never increases distances."""
    return unit_vectors[:, : len(axes)] @ axes[: unit_vectors.shape[1]]


def _add_grid_cells(
    batches: Iterator[pa.RecordBatch], axes: np.ndarray, reach: float
) -> Iterator[pa.RecordBatch]:
    """Add grid cell coordinates, encoded as bytes that sort in grid order."""
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"])
        for dim in dims.unique():
            rows = batch.filter(pc.equal(dims, dim))
            cells = (
                (_project(_normalise_vectors(rows["embedding"]), axes) + 2) // reach
            ).astype(">u4")
            yield rows.append_column(
                "cells", pa.array([cell.tobytes() for cell in cells])
            )


def _build_blocks(rows: pa.Table, axes: np.ndarray) -> Iterator[dict]:
    start = 0
    for end in pc.run_end_encode(rows["group"].chunk(0)).run_ends.to_pylist():
        block, start = rows[start:end], end
        group = block["group"][0].as_py()
        points = _project(_normalise_vectors(block["embedding"]), axes)
        bounds = {
            "first": group,
            "last": group,
            "low": points.min(0),
            "high": points.max(0),
        }
        yield {"bounds": bounds, "rows": block.select(["node", "copies", "embedding"])}


def _link(
    left: pa.Table,
    right: pa.Table | None,
    axes: np.ndarray,
    reach: float,
    least_cosine: float,
) -> pa.Table:
    rows = left if right is None else pa.concat_tables([left, right])
    unit_vectors = _normalise_vectors(rows["embedding"])
    copies = rows["copies"].to_numpy()
    union_find = UnionFind(rows["node"].to_numpy().astype(str))
    neighbour_counts = np.zeros(len(rows), np.int64)
    left_range = range(len(left))
    right_range = left_range if right is None else range(len(left), len(rows))
    for left_slice, right_slice in find_nearby_intervals(
        _project(unit_vectors, axes), left_range, right_range, reach
    ):
        matches = unit_vectors[left_slice] @ unit_vectors[right_slice].T >= least_cosine
        if left_slice == right_slice:
            matches = np.triu(matches, 1)
        if matches.any():
            neighbour_counts[left_slice] += matches @ copies[right_slice]
            neighbour_counts[right_slice] += copies[left_slice] @ matches
            left_idx, right_idx = np.nonzero(matches)
            union_find.link(left_idx + left_slice.start, right_idx + right_slice.start)
    edges = pa.table(
        {"src": rows["node"], "dst": union_find.roots(), "n": neighbour_counts}
    )
    return edges.filter(neighbour_counts > 0)


def find_nearby_intervals(
    points: np.ndarray, one: range, other: range, reach: float
) -> Iterator[tuple[slice, slice]]:
    """Bisect two intervals (equal in a self-join) and yield leaf pairs at most ``reach`` apart."""
    bounding_box = cache(lambda span: (points[span].min(0), points[span].max(0)))
    stack = [(one, other)]
    while stack:
        other, one = sorted(stack.pop(), key=len)
        (low, high), (other_low, other_high) = bounding_box(one), bounding_box(other)
        if (
            np.linalg.norm(np.maximum(low - other_high, other_low - high).clip(0))
            > reach
        ):
            continue
        first_half = one[: len(one) // 2]
        second_half = one[len(one) // 2 :]
        if len(one) <= LEAF_ROWS:
            yield slice(one.start, one.stop), slice(other.start, other.stop)
        elif one == other:
            stack += [
                (first_half, first_half),
                (first_half, second_half),
                (second_half, second_half),
            ]
        else:
            stack += [(first_half, other), (second_half, other)]
