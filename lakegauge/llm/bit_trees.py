"""Compute per-bit log-odds from phrase counts.

The sorted tails of a root form the leaves of a binary trie, and each adjacent pair diverges at one
branch node. Counts change only at branch nodes, so the cost of looking up a tail depends on the
number of branches on its path rather than on its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakegauge.llm.phrases import (
    sliding_uint64_windows,
    heads,
    byte_lengths,
    sizes_to_offsets,
    ranges,
    find_run_boundaries,
)

# Quantisation step for log-odds, which are stored as signed bytes.
LOG_ODDS_STEP = 1 / 8

PSEUDO_COUNT = 0.4

# Log-odds for counts below this limit come from a precomputed lookup table.
LOOKUP_COUNT_LIMIT = 256

# Number of branch nodes to traverse before dropping tails that have reached the top of their trie.
FORK_BATCH_SIZE = 4


class BitTrees:
    """Binary tries over distinct, sorted phrases. ``less=1`` excludes each bit's own count.

    Node indices cover the phrases first, then the gaps before, between and after them.
    """

    def __init__(
        self, phrases: pa.RecordBatch, counts: np.ndarray, less: int = 0
    ) -> None:
        roots = phrases["root"].to_numpy()
        self._tails = _PhraseSuffixes(phrases["tail"])
        self._bounds = find_run_boundaries(roots)
        self._roots = roots.take(self._bounds[:-1])
        tree_ids = np.arange(len(self._roots)).repeat(np.diff(self._bounds))
        keys = self._sort_keys(tree_ids, self._tails.heads)
        self._key_bounds = find_run_boundaries(keys)
        self._keys = keys.take(self._key_bounds[:-1])

        depths = np.full(len(phrases) + 1, -1)
        leaves = np.arange(len(phrases))
        branches = np.flatnonzero(roots[1:] == roots[:-1]) + 1
        depths[branches] = self._tails.common_bits(branches - 1, self._tails, branches)
        starts = np.append(leaves, _find_nearest_shallower_gaps(depths, branches, -1))
        ends = np.append(leaves + 1, _find_nearest_shallower_gaps(depths, branches, 1))

        left = depths.take(starts)
        right = depths.take(ends)
        prefix_sums = sizes_to_offsets(counts)
        self._tops = np.maximum(left, right)
        self._parents = ends + (left > right) * (starts - ends) + len(phrases)
        self._counts = totals = prefix_sums.take(ends) - prefix_sums.take(starts)
        adjusted = np.maximum(totals - less, 0)
        self._runs = _get_quantised_log_odds(adjusted, 0)
        self._top_runs = _get_quantised_log_odds(
            np.maximum(np.diff(prefix_sums.take(self._bounds)) - less, 0), 0
        )
        at_branch = _get_quantised_log_odds(
            adjusted, np.maximum(totals.take(self._parents) - totals, 0)
        )
        self._changes = _changes(self._runs.take(self._parents), at_branch, self._runs)

    def odds(self, phrases: pa.RecordBatch) -> np.ndarray:
        """Return quantised log-odds for every bit of every tail. Unseen contexts get even odds."""
        tails = _PhraseSuffixes(phrases["tail"])
        known, tree_ids = self._known(phrases["root"].to_numpy())
        nodes, prefix_bits = self._closest(tails, known, tree_ids)
        bounds = 8 * tails.bounds
        starts = bounds.take(known)
        deltas = np.zeros(bounds[-1] + 8, np.uint16)

        # Once a tail diverges from its trie, its remaining bits get even odds.
        active = diverged = np.flatnonzero(
            starts + prefix_bits < bounds.take(known + 1)
        )
        while len(
            active := active.compress(
                self._tops.take(nodes.take(active)) >= prefix_bits.take(active)
            )
        ):
            nodes[active] = self._parents.take(nodes.take(active))
        last_runs = self._runs.take(nodes)
        mismatch_odds = _get_quantised_log_odds(
            0, self._counts.take(nodes.take(diverged))
        )
        deltas[(starts + prefix_bits).take(diverged)] = _changes(
            last_runs.take(diverged), mismatch_odds, 0
        )
        last_runs[diverged] = 0
        self._climb(nodes, starts, deltas)

        boundary_deltas = np.zeros(len(bounds), np.int8)
        boundary_deltas[known] = self._top_runs.take(tree_ids)
        boundary_deltas[known + 1] ^= last_runs
        run_deltas = deltas.astype(np.int8)
        run_deltas[bounds] ^= boundary_deltas
        deltas >>= 8
        return (_prefix_xor(run_deltas) ^ deltas.astype(np.int8))[:-8]

    def _sort_keys(self, tree_ids: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """Pack each tail's tree ID and leading bits into an order-preserving sort key."""
        n_bits = len(self._roots).bit_length()
        return tree_ids.view(np.uint64) << 64 - n_bits | prefixes >> n_bits

    def _known(self, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the roots that have a trie, and their tree IDs."""
        bounds = find_run_boundaries(roots)
        tree_ids = self._roots.searchsorted(roots.take(bounds[:-1])).repeat(
            np.diff(bounds)
        )
        known = np.flatnonzero(self._roots.take(tree_ids, mode="clip") == roots)
        return known, tree_ids.take(known)

    def _closest(
        self, tails: _PhraseSuffixes, known: np.ndarray, tree_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each known tail's longest prefix match in its trie: the leaf and bit length."""
        keys = self._sort_keys(tree_ids, tails.heads.take(known))
        first = self._bounds.take(tree_ids)
        last = self._bounds.take(tree_ids + 1) - 1
        indices = _searchsorted(self._keys, keys)
        leaves = np.minimum(self._key_bounds.take(indices), last)
        upper = (
            self._key_bounds.take(
                indices + (self._keys.take(indices, mode="clip") == keys)
            )
            - 1
        )
        active = np.flatnonzero(leaves < upper)
        while len(active):
            low = leaves.take(active)
            high = upper.take(active)
            middle = (low + high) >> 1
            targets = tails.strings.take(known.take(active))
            go_right = pc.less(self._tails.strings.take(middle), targets)
            go_right = go_right.to_numpy(zero_copy_only=False)
            low += go_right * (middle + 1 - low)
            middle += go_right * (high - middle)
            leaves[active], upper[active] = low, middle
            active = active[low < middle]

        prefix_bits = self._tails.common_bits(leaves, tails, known)
        inexact = np.flatnonzero(
            (prefix_bits < 8 * tails.sizes.take(known)) & (leaves > first)
        )
        prev_prefix_bits = self._tails.common_bits(
            leaves[inexact] - 1, tails, known[inexact]
        )
        leaves[inexact] -= prev_prefix_bits > prefix_bits[inexact]
        prefix_bits[inexact] = np.maximum(prev_prefix_bits, prefix_bits[inexact])
        return leaves, prefix_bits

    def _climb(self, nodes: np.ndarray, starts: np.ndarray, deltas: np.ndarray) -> None:
        """Record the XOR delta at each node's ancestors. ``deltas`` ends with a sentinel slot."""
        offsets = self._tops + (self._tops < 0) * len(deltas)
        sentinel = len(deltas) - 1
        while len(active := np.flatnonzero(self._tops.take(nodes) >= 0)):
            nodes = nodes.take(active)
            starts = starts.take(active)
            for _ in range(FORK_BATCH_SIZE):
                bits = offsets.take(nodes, mode="clip")
                bits += starts
                deltas[np.minimum(bits, sentinel, out=bits)] = self._changes.take(
                    nodes, mode="clip"
                )
                nodes = self._parents.take(nodes, mode="clip")


class _PhraseSuffixes:
    """Tail ``strings`` and their eight-byte prefixes (``heads``), which decide most comparisons."""

    def __init__(self, strings: pa.BinaryArray) -> None:
        self.strings = strings
        self.sizes = byte_lengths(strings).astype(np.int64)
        self.bounds = sizes_to_offsets(self.sizes)
        self._eights = sliding_uint64_windows(strings)
        self.heads = heads(self._eights, self.bounds)

    def common_bits(
        self, indices: np.ndarray, other: _PhraseSuffixes, other_indices: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length in bits of each selected pair of strings."""
        min_sizes = np.minimum(
            self.sizes.take(indices), other.sizes.take(other_indices)
        )
        prefix_bits = _count_leading_zeros(
            self.heads.take(indices) ^ other.heads.take(other_indices)
        )
        ties = np.flatnonzero((prefix_bits == 64) & (min_sizes > 8))
        n_chunks = (min_sizes.take(ties) - 1) >> 3
        offsets = 8 * ranges(1, n_chunks)

        def get_remaining_chunks(
            tails: _PhraseSuffixes, selected: np.ndarray
        ) -> np.ndarray:
            return tails._eights[
                tails.bounds.take(selected.take(ties)).repeat(n_chunks) + offsets
            ]

        diff = get_remaining_chunks(self, indices) ^ get_remaining_chunks(
            other, other_indices
        )
        depths = np.where(
            diff > 0, 8 * offsets + _count_leading_zeros(diff), np.iinfo(np.int64).max
        )
        prefix_bits[ties] = np.minimum.reduceat(depths, sizes_to_offsets(n_chunks)[:-1])
        return np.minimum(prefix_bits, 8 * min_sizes)


def _find_nearest_shallower_gaps(
    depths: np.ndarray, branches: np.ndarray, direction: int
) -> np.ndarray:
    """Map each branch to the nearest shallower gap in ``direction``, and other gaps to themselves."""
    nearest = np.arange(len(depths))
    branch_depths = depths.take(branches)
    nearest[branches] = candidates = branches + direction
    while len(deeper := np.flatnonzero(depths.take(candidates) > branch_depths)):
        branches = branches.take(deeper)
        branch_depths = branch_depths.take(deeper)
        nearest[branches] = candidates = nearest.take(candidates.take(deeper))
    return nearest


def _searchsorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Run ``searchsorted``, roughly sorting the queries first because that is much faster."""
    n_bits = len(queries).bit_length()
    packed = np.sort(
        queries >> n_bits << n_bits | np.arange(len(queries), dtype=np.uint64)
    )
    order = (packed & (1 << n_bits) - 1).view(np.int64)
    indices = np.empty_like(order)
    indices[order] = keys.searchsorted(queries.take(order))
    return indices


def _count_leading_zeros(values: np.ndarray) -> np.ndarray:
    # Clear adjacent set bits so the float conversion cannot round up to the next power of two.
    exponents = (values & ~(values >> 1)).astype(np.float64).view(np.int64) >> 52
    return np.minimum(1023 + 63 - exponents, 64)


def _changes(
    before: np.ndarray, at_branch: np.ndarray, after: np.ndarray | int
) -> np.ndarray:
    """Pack the log-odds XOR deltas from a branch onwards (low byte) and at its bit (high byte)."""
    run_delta = (before ^ after).view(np.uint8)
    bit_delta = (at_branch ^ after).view(np.uint8)
    return bit_delta.astype(np.uint16) << 8 | run_delta


def _prefix_xor(values: np.ndarray) -> np.ndarray:
    """Compute the cumulative XOR in place, eight bytes at a time."""
    words = values.view("<u8")
    for n_bits in (8, 16, 32):
        words ^= words << n_bits
    words[1:] ^= np.bitwise_xor.accumulate(words[:-1] >> 56) * np.uint64(
        0x0101010101010101
    )
    return values


def _get_quantised_log_odds(
    hits: np.ndarray | int, misses: np.ndarray | int
) -> np.ndarray:
    log_odds = _LOG_ODDS_LOOKUP.take(hits * LOOKUP_COUNT_LIMIT + misses, mode="clip")
    large = np.flatnonzero(hits | misses >= LOOKUP_COUNT_LIMIT)
    log_odds[large] = _compute_quantised_log_odds(
        *(counts[large] for counts in np.broadcast_arrays(hits, misses))
    )
    return log_odds


def _compute_quantised_log_odds(hits: np.ndarray, misses: np.ndarray) -> np.ndarray:
    odds = (hits + PSEUDO_COUNT) / (misses + PSEUDO_COUNT)
    return np.rint(np.log(odds) / LOG_ODDS_STEP).clip(-127, 127).astype(np.int8)


_LOG_ODDS_LOOKUP = _compute_quantised_log_odds(
    *np.indices((LOOKUP_COUNT_LIMIT, LOOKUP_COUNT_LIMIT))
).ravel()
