"""Predict each bit of a text from hashed contexts, using counts aggregated over the whole corpus.

The contexts of a byte are the previous two bytes, the previous four bytes, the current word prefix,
and that prefix combined with the previous word. Every observed context has its own counts. Counts
are keyed by phrase, so a word or word pair is stored and shuffled once rather than once per byte.

The counts grow with the corpus, so they are sharded and no task holds them all. Each block of texts
sends its distinct phrases to the matching shards and receives their log-odds. The shards are stored
in a bucketed table, so each task reads its own from storage and lookups never shuffle them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.llm.batches import (
    arrow_schema,
    configure_arrow_batch_size,
    map_batches,
    rebatch,
    enable_memory_reuse,
    sanitise_text,
)
from lakegauge.llm.bit_trees import BitTrees
from lakegauge.llm.phrases import (
    Contexts,
    concat_bytes,
    byte_lengths,
    sizes_to_offsets,
    split_bytes,
    positions,
    ranges,
    find_run_boundaries,
    spans,
)
from lakegauge.llm.text import normalise_texts
from lakegauge.sizing import get_shuffle_partitions
from lakegauge.sources.scratch import (
    materialize,
    materialize_in_buckets,
    short_lived_shuffles,
)

# Approximate bytes of input text per block and per shard.
BLOCK_BYTES, SHARD_BYTES = 6 << 20, 12 << 20

# Approximate stored bytes a task decompresses at once, and tail bytes it processes at once.
PACKED_BYTES, PART_BYTES = 12 << 20, 1 << 18

# Maximum number of passes over the blocks. Only one pass has shuffle files on disk at a time,
# but each pass rescans all texts and decompresses all counts again.
MAX_PASSES = 4

# Candidate keys to try per bucket when searching for one that Spark hashes to that bucket.
KEY_ATTEMPTS_PER_BUCKET = 32

PHRASE_FIELDS = "shard int, roots binary, repeats binary, sizes binary, tails binary"
COUNT_FIELDS = f"{PHRASE_FIELDS}, counts binary, position long"
REQUEST_FIELDS = f"{PHRASE_FIELDS}, block int"
RESPONSE_FIELDS = "shard int, block int, odds binary"


class ShardCounts:
    """A shard's counts, as ``COUNT_FIELDS`` rows that each hold the part starting at ``position``.

    A part stays compressed until it is queried.
    """

    def __init__(self, rows: Iterable[dict]) -> None:
        self._parts = sorted(rows, key=itemgetter("position"))
        self._cuts = np.array([part["position"] for part in self._parts[1:]], np.int64)

    def odds(self, phrases: pa.RecordBatch, less: int = 0) -> np.ndarray:
        """Return the quantised log-odds of the bits of each tail byte, given its context.

        Unseen contexts get even odds. ``less=1`` excludes each byte's own count (leave-one-out).
        """
        roots = phrases["root"].to_numpy()
        bounds = find_run_boundaries(roots)
        part_ids = self._cuts.searchsorted(positions(roots.take(bounds[:-1])), "right")
        part_ids = part_ids.astype(np.min_scalar_type(len(self._parts))).repeat(
            np.diff(bounds)
        )
        order = np.argsort(part_ids, kind="stable")
        part_ids = part_ids.take(order)
        sizes = byte_lengths(phrases["tail"])
        starts = sizes_to_offsets(sizes).take(order)
        sizes = sizes.take(order)
        offsets = sizes_to_offsets(sizes)
        odds = np.zeros(offsets[-1], np.uint64)
        for first, last in spans(part_ids) if self._parts else ():
            part = [self._parts[part_ids[first]]]
            trees = BitTrees(
                _decode_phrases(part), _decode_column(part, "counts", np.int64), less
            )
            for start, end in spans(
                (offsets[first:last] - offsets[first]) // PART_BYTES
            ):
                chunk = slice(first + start, first + end)
                chunk_odds = trees.odds(phrases.take(order[chunk]))
                odds[ranges(starts[chunk], sizes[chunk])] = chunk_odds.view(np.uint64)
        return odds.view(np.int8).reshape(-1, 8)


@dataclass(frozen=True)
class BitPredictors:
    """Phrase counts, partitioned into ``n_shards`` ``shards`` by root position.

    ``n_bytes`` is the approximate size of the training texts. The shards are bucketed using
    ``bucket_keys``.
    """

    shards: DataFrame
    n_shards: int
    n_bytes: int
    bucket_keys: tuple[int, ...]


def fit_predictors(docs: DataFrame) -> BitPredictors:
    """Count all phrases in the full ``text`` of every document.

    Each task pre-aggregates its own texts, so a single task can sum each shard even when contexts
    are skewed. The number of shards scales with the corpus to keep shard size bounded.
    """
    spark = docs.sparkSession
    schema = arrow_schema(COUNT_FIELDS)
    n_bytes = estimate_text_bytes(docs)
    n_shards = _round_up_task_count(n_bytes // SHARD_BYTES + 1, docs)
    count_fn = partial(_count_phrases, n_shards=n_shards, schema=schema)
    partial_counts = map_batches(docs.select(sanitise_text()), count_fn, COUNT_FIELDS)
    by_shard = partial_counts.repartitionById(n_shards, "shard")
    totals = by_shard.mapInArrow(partial(_aggregate_shard, schema=schema), COUNT_FIELDS)
    keys = _find_bucket_keys(spark, max(n_shards, get_shuffle_partitions(docs)))
    with short_lived_shuffles(spark):
        shards = materialize_in_buckets(
            totals.select("*", _bucket_column(keys)), len(keys), "bucket"
        )
    return BitPredictors(shards, n_shards, n_bytes, keys)


def map_text_blocks(
    texts: DataFrame,
    n_bytes: int,
    predictors: BitPredictors,
    block_fn: Callable,
    fields: str,
    less: int = 0,
) -> DataFrame:
    """Apply ``block_fn`` to blocks of rows with ``group``, ``id`` and ``text`` columns.

    ``n_bytes`` is the approximate total text size, and ``fields`` is the output schema. Groups are
    never split across blocks. ``block_fn`` receives the rows sorted by group and id, and an
    iterator over the odds and gates of each text.
    """
    n_shards = predictors.n_shards
    keys = predictors.bucket_keys
    columns = ["group", "id", "text"]
    n_passes = min(
        n_bytes // (_round_up_task_count(1, texts) * BLOCK_BYTES) + 1, MAX_PASSES
    )
    n_blocks = _round_up_task_count(n_bytes // (n_passes * BLOCK_BYTES) + 1, texts)

    def build_requests(rows: pa.Table) -> pa.Table:
        requests = _split_by_shard(_build_contexts(rows["text"], n_shards))
        block = {"block": rows["block"][0].as_py()}
        return pa.table(
            _to_record_batch([row | block for row, _ in requests], request_schema)
        )

    def lookup(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _lookup_odds(shard, less, response_schema)

    def process_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in columns])
        contexts = _build_contexts(rows["text"], n_shards)
        # Sorting by shard aligns the returned odds with the block's keys.
        responses = responses.sort_by("shard").to_pylist()
        return block_fn(
            rows, contexts.each_prediction(_decode_column(responses, "odds", np.uint8))
        )

    configure_arrow_batch_size(texts.sparkSession)
    request_schema = arrow_schema(REQUEST_FIELDS)
    response_schema = arrow_schema(RESPONSE_FIELDS)
    results = []
    block = (
        (F.pmod("group", F.lit(n_passes * n_blocks)) / n_passes)
        .cast("int")
        .alias("block")
    )
    for pass_id in range(n_passes):
        pass_df = texts.filter(F.pmod("group", F.lit(n_passes)) == pass_id).select(
            block, *columns
        )
        blocks = pass_df.repartitionById(n_blocks, "block").groupBy("block")
        requests = blocks.applyInArrow(build_requests, REQUEST_FIELDS).select(
            "*", _bucket_column(keys)
        )
        bucketed_requests = requests.repartition(len(keys), "bucket")
        combined = bucketed_requests.unionByName(
            predictors.shards, allowMissingColumns=True
        )
        # With the requests first, Spark sees both inputs are co-partitioned and skips the shuffle.
        combined = combined.repartition(len(keys), "bucket")
        by_shard = combined.sortWithinPartitions("bucket", "shard", "block").groupBy(
            "bucket", "shard"
        )
        responses = by_shard.applyInArrow(lookup, RESPONSE_FIELDS).repartitionById(
            n_blocks, "block"
        )
        result = blocks.cogroup(responses.groupBy("block")).applyInArrow(
            process_block, fields
        )
        with short_lived_shuffles(texts.sparkSession):
            results.append(materialize(result))
    return reduce(DataFrame.union, results)


def estimate_text_bytes(docs: DataFrame) -> int:
    """Return an upper bound on the total size in bytes of the normalised texts."""
    return docs.agg(F.sum(F.octet_length(sanitise_text()) + 2)).first()[0] or 0


def _round_up_task_count(n_tasks: int, rows: DataFrame) -> int:
    """Round ``n_tasks`` up to a multiple of the default parallelism to load all cores evenly."""
    return n_tasks + -n_tasks % rows.sparkSession.sparkContext.defaultParallelism


def _find_bucket_keys(spark: SparkSession, wanted: int) -> tuple[int, ...]:
    """Find a key that hashes to each bucket. Raw shard IDs would collide and cause task skew."""
    n_buckets = min(
        wanted, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    bucket = F.pmod(F.hash("id"), F.lit(n_buckets))
    keys = dict(
        spark.range(KEY_ATTEMPTS_PER_BUCKET * n_buckets)
        .groupBy(bucket)
        .min("id")
        .collect()
    )
    return tuple(keys.get(bucket_id, bucket_id) for bucket_id in range(n_buckets))


def _bucket_column(keys: tuple[int, ...]) -> Column:
    key_array = F.expr(f"array({', '.join(f'{key}L' for key in keys)})")
    return key_array[F.col("shard") % len(keys)].alias("bucket")


def _build_contexts(texts: pa.ChunkedArray, n_shards: int) -> Contexts:
    enable_memory_reuse()
    contexts = Contexts(normalise_texts(texts), n_shards)
    pa.default_memory_pool().release_unused()
    return contexts


def _split_by_shard(contexts: Contexts) -> Iterator[tuple[dict, slice]]:
    """Yield a ``PHRASE_FIELDS`` row for each shard, with the slice of keys it contains."""
    for start, end in spans(contexts.shards):
        yield _row(int(contexts.shards[start]), contexts.keys[start:end]), slice(
            start, end
        )


def _count_phrases(
    batches: Iterator[pa.RecordBatch], n_shards: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for texts in rebatch(batches, BLOCK_BYTES, BLOCK_BYTES):
        contexts = _build_contexts(texts[0], n_shards)
        counts = contexts.counts()
        rows = [
            row | {"counts": _compress_ints(counts[span])}
            for row, span in _split_by_shard(contexts)
        ]
        del contexts
        yield _to_record_batch(rows, schema)


def _aggregate_shard(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    parts = []
    for partial_counts in rebatch(batches, PACKED_BYTES, PACKED_BYTES):
        parts = list(_merge_phrase_counts(parts + partial_counts.to_pylist()))
    yield from (_to_record_batch([part], schema) for part in parts)
    pa.default_memory_pool().release_unused()


def _merge_phrase_counts(rows: list[dict]) -> Iterator[dict]:
    """Sum a shard's counts by phrase, yielding small parts that never split a root's phrases."""
    phrases = _decode_phrases(rows).append_column(
        "n", pa.array(_decode_column(rows, "counts", np.int64))
    )
    root_positions = positions(phrases["root"].to_numpy())
    n_parts = len(concat_bytes(phrases["tail"])) // PART_BYTES + 1
    part_ids = (
        (root_positions - root_positions.min())
        * n_parts
        // (np.ptp(root_positions) + 1)
    )
    part_ids = part_ids.astype(np.min_scalar_type(n_parts))
    order = np.argsort(part_ids, kind="stable")
    for start, end in spans(part_ids.take(order)):
        part = phrases.take(order[start:end])
        part = part.sort_by([("root", "ascending"), ("tail", "ascending")])
        key_changed = pc.or_(
            *(pc.not_equal(col[1:], col[:-1]) for col in part.columns[:2])
        )
        run_starts = np.flatnonzero(np.append(True, key_changed))
        yield _row(rows[0]["shard"], part.take(run_starts)) | {
            "counts": _compress_ints(np.add.reduceat(part["n"].to_numpy(), run_starts)),
            "position": int(root_positions.take(order[start:end]).min()),
        }


def _lookup_odds(
    batches: Iterator[pa.RecordBatch], less: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Look up a shard's requests in bounded batches. Its count rows, if any, must come first."""
    enable_memory_reuse()
    counts = ShardCounts([])
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in spans(batch["block"].is_null().to_numpy(zero_copy_only=False))
    )
    for is_request, group in groupby(runs, lambda run: run["block"][0].is_valid):
        if not is_request:
            counts = ShardCounts(chain.from_iterable(run.to_pylist() for run in group))
            continue
        for request_batch in rebatch(group, PACKED_BYTES, PACKED_BYTES // 2):
            requests = request_batch.to_pylist()
            offsets = np.cumsum(
                [int(_decompress_ints(row["sizes"]).sum()) for row in requests]
            )[:-1]
            odds = np.split(
                counts.odds(_decode_phrases(requests), less).view(np.uint8), offsets
            )
            yield _to_record_batch(
                [
                    row | {"odds": _compress_ints(values)}
                    for row, values in zip(requests, odds)
                ],
                schema,
            )


def _row(shard: int, phrases: pa.RecordBatch) -> dict:
    """Encode phrases as a single ``PHRASE_FIELDS`` row."""
    roots = phrases["root"].to_numpy()
    tails = phrases["tail"]
    run_bounds = np.flatnonzero(
        np.concatenate([[True], roots[1:] != roots[:-1], [True]])
    )
    return {
        "shard": shard,
        "roots": _compress_ints(roots.take(run_bounds[:-1])),
        "repeats": _compress_ints(np.diff(run_bounds)),
        "sizes": _compress_ints(byte_lengths(tails)),
        "tails": _compress_ints(concat_bytes(tails)),
    }


def _decode_phrases(rows: list[dict]) -> pa.RecordBatch:
    """Decode ``PHRASE_FIELDS`` rows into a batch of phrases."""
    roots = _decode_column(rows, "roots", np.uint64).repeat(
        _decode_column(rows, "repeats", np.int64)
    )
    tails = split_bytes(
        _decode_column(rows, "tails", np.uint8), _decode_column(rows, "sizes", np.int64)
    )
    return pa.record_batch({"root": roots, "tail": tails})


def _to_record_batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def _decode_column(rows: list[dict], name: str, kind: type) -> np.ndarray:
    parts = [np.empty(0, kind), *(_decompress_ints(row[name]) for row in rows)]
    return np.concatenate(parts, dtype=kind, casting="unsafe")


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers using the narrowest dtype that fits them."""
    values = values.astype(np.min_scalar_type(values.max()), copy=False)
    header = bytes([values.itemsize]) + values.nbytes.to_bytes(5)
    return header + pa.compress(values.ravel().data, "zstd", asbytes=True)


def _decompress_ints(compressed: bytes) -> np.ndarray:
    data = pa.decompress(
        compressed[6:], int.from_bytes(compressed[1:6]), "zstd", asbytes=True
    )
    return np.frombuffer(data, f"u{compressed[0]}")
