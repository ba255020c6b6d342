"""Simple, unoptimized reference implementations that tests use to compute expected results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_latest_master(data_dir: str | Path) -> list[dict]:
    snapshots = read_rows(data_dir, "person_master")
    latest_date = max(row["statis_date"] for row in snapshots)
    return [row for row in snapshots if row["statis_date"] == latest_date]


def is_valid_identifier(identifier: str | None) -> bool:
    return any(digit in (identifier or "") for digit in "123456789")


def is_finite(number: float | None) -> bool:
    return number is not None and math.isfinite(number)


def entropy(labels: Sequence[Hashable]) -> float:
    probabilities = [count / len(labels) for count in Counter(labels).values()]
    return -sum(p * math.log2(p) for p in probabilities)


def find_connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node: dict[Hashable, set] = {}
    for edge in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
