"""Detect near-duplicate documents with SimHash (Charikar, 2002) and a Gray-order index.

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before
the search, so any number of exact duplicates takes up a single index entry.
"""

from __future__ import annotations

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegauge.llm.batches import add_text_features
from lakegauge.llm.components import find_connected_components
from lakegauge.llm.gray_index import link_similar_codes
from lakegauge.operators.joins import lookup_join
from lakegauge.sources.scratch import leaves_only_its_result, materialize

SEED = 42
SHINGLE_BATCH_SIZE = 1 << 16


def fingerprint(text: bytes, shingle_length: int) -> int:
    """Return the SimHash as a signed long: the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_length`` words forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_length, len(words)))
    ]
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_votes = np.zeros(64, np.int64)
    for batch in batched(hashes, SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(0, np.int32) - len(batch)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def with_fingerprints(docs: DataFrame, shingle_length: int = 3) -> DataFrame:
    """Add a ``fingerprint`` column with the SimHash of ``text``."""

    def compute_fingerprints(texts: pa.Array) -> dict[str, list[int]]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return {"fingerprint": [fingerprint(text, shingle_length) for text in encoded]}

    return add_text_features(docs, compute_fingerprints, "fingerprint long")


@leaves_only_its_result
def near_duplicate_texts(
    docs: DataFrame, shingle_length: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ID in the connected component. Null and empty texts have
    fingerprint 0 and are linked like any others. Duplicate rows are preserved. Rows with a null ID
    are also linked, and a component containing only such rows has a null ID.
    """
    fingerprints, clusters = _cluster_fingerprints(
        docs, F.col("doc_id"), shingle_length, max_distance
    )
    duplicates = clusters.filter("copies > 1 or not component_id <=> first_id")
    duplicates = duplicates.select(F.col("node").alias("fingerprint"), "component_id")
    component = F.coalesce("component_id", "doc_id").alias("component_id")
    labelled = lookup_join(fingerprints, duplicates, ["fingerprint"])
    return labelled.select("doc_id", "fingerprint", component)


def drop_near_duplicates(
    docs: DataFrame, shingle_length: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per near-duplicate cluster, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls last. IDs need not be unique: duplicate
    rows collapse to one, and rows that share only an ID are evaluated independently.
    """
    key = F.struct(
        F.isnull("doc_id").alias("last"), "doc_id", F.xxhash64("text").alias("digest")
    )
    representative_keys = _select_representative_keys(
        docs, key, shingle_length, max_distance
    )
    # Spark also applies this top-1 filter before the shuffle. The join reuses that shuffle only if
    # both join keys have exactly the same type.
    dedup_window = Window.partitionBy("first_id").orderBy("first_id")
    keyed = docs.select(
        key.cast(representative_keys.schema[0].dataType).alias("first_id"),
        F.struct("*").alias("row"),
    )
    deduplicated = keyed.withColumn("turn", F.row_number().over(dedup_window)).filter(
        "turn = 1"
    )
    return deduplicated.join(representative_keys, "first_id", "left_semi").select(
        "row.*"
    )


@leaves_only_its_result
def _select_representative_keys(
    docs: DataFrame, key: Column, shingle_length: int, max_distance: int
) -> DataFrame:
    _, clusters = _cluster_fingerprints(docs, key, shingle_length, max_distance)
    return clusters.filter("component_id = first_id").select("first_id")


def _cluster_fingerprints(
    docs: DataFrame, key: Column, shingle_length: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and each distinct fingerprint with its component."""
    keyed = docs.select(key.alias("doc_id"), "text")
    fingerprints = materialize(with_fingerprints(keyed, shingle_length).drop("text"))
    nodes = fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    nodes = materialize(nodes)
    edges = link_similar_codes(nodes.select("node"), max_distance)
    return fingerprints, find_connected_components(nodes, edges)
