"""Fingerprint documents using spot signatures (Theobald, Siddharth and Paepcke, 2008).

A signature is a stop word (the anchor) plus the chain of content words that follows it. Anchors are
common in prose but rare in menus and lists, so a fingerprint represents the body text. Signature
sets are compared by Jaccard similarity, and only if their sizes allow it to reach the threshold.
This module uses only built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.llm.components import find_connected_components
from lakegauge.operators.joins import lookup_join, many_to_many_join
from lakegauge.sources.scratch import leaves_only_its_result, materialize

# Articles, conjunctions, prepositions and auxiliaries of English, German, French and Spanish.
ANCHORS = """
    the a an and of to in that it is was are be has have will can for with
    der die das den dem des ein eine einen und zu von mit auf ist sind
    le la les un une du de et que est sont dans pour
    el los las una del y en es por con para
""".split()

SIGNATURE_DIGITS = 12

# Prevents floating-point error from pruning a pair that is exactly at the threshold.
TOLERANCE = 1e-9


def spot_signatures(
    text: Column, anchors: Sequence[str] = ANCHORS, chain_length: int = 4
) -> Column:
    """Return the sorted, distinct 48-bit hashes of each anchor and the content words after it.

    Words are lowercased runs of letters and digits. Only the last of consecutive anchors is used,
    the start of the text also counts as an anchor, and chains are truncated at the end of the text.
    A text without anchors starts a chain at every word, and a text without content words is hashed
    as a single signature. Only null or empty texts have no signatures.
    """

    def hash_signature(*cols: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*cols), 64 - 4 * SIGNATURE_DIGITS)

    def hash_chains(words: Column, content_indices: Column) -> Column:
        def hash_chain(start: Column) -> Column:
            chain_words = [
                F.get(words, F.get(content_indices, start + i))
                for i in range(chain_length)
            ]
            return hash_signature(
                F.get(words, content_indices[start] - 1), *chain_words
            )

        def is_chain_start(index: Column) -> Column:
            after_anchor = (
                content_indices[index] - F.get(content_indices, index - 1) > 1
            )
            return (
                (index == 0) | after_anchor | (F.size(content_indices) == F.size(words))
            )

        return F.transform(
            F.filter(_array_indices(content_indices), is_chain_start), hash_chain
        )

    def extract_signatures(words: Column) -> Column:
        content_indices = F.filter(
            _array_indices(words), lambda i: ~words[i].isin(*anchors)
        )
        return _evaluate_once(
            content_indices, lambda indices: hash_chains(words, indices)
        )

    def apply_fallback(signatures: Column) -> Column:
        needs_fallback = (F.size(signatures) == 0) & (text != "")
        return F.when(needs_fallback, F.array(hash_signature(text))).otherwise(
            signatures
        )

    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\pL\pM\pN]+"), 0
    )
    return F.sort_array(
        F.array_distinct(
            _evaluate_once(_evaluate_once(words, extract_signatures), apply_fallback)
        )
    )


def format_signatures(signatures: Column) -> Column:
    """Concatenate signatures into a string of fixed-width hexadecimal values."""
    hex_values = F.transform(
        signatures, lambda x: F.lpad(F.hex(x), SIGNATURE_DIGITS, "0")
    )
    return F.array_join(hex_values, "")


def size_bucket(size: Column, threshold: float) -> Column:
    """Bucket sets by size so that similar sets fall in the same or adjacent buckets."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / -math.log(threshold - TOLERANCE))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty."""

    def compute_similarity(overlap: Column) -> Column:
        return F.coalesce(
            F.try_divide(overlap, F.size(left) + F.size(right) - overlap), F.lit(1.0)
        )

    return _evaluate_once(F.size(F.array_intersect(left, right)), compute_similarity)


def are_similar(left: Column, right: Column, threshold: float = 0.8) -> Column:
    """Check whether Jaccard similarity meets the threshold, short-circuiting on the size filter."""
    return _passes_size_filter(F.size(left), F.size(right), threshold) & (
        jaccard(left, right) >= threshold
    )


@leaves_only_its_result
def similar_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its near-duplicate cluster.

    No similar pair is missed. Texts with identical signatures, including null and empty texts, are
    merged first. The distinct sets are then bucketed and compared with their bucket's leader. This
    connects large near-duplicate groups in linear time, and only sets still in different groups are
    compared pairwise. Duplicate rows are preserved, and a cluster with only null ids has a null id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and not above 1")
    fingerprints = docs.select("doc_id", spot_signatures(F.col("text")).alias("set"))
    fingerprints = materialize(
        fingerprints.withColumn("digest", F.md5(format_signatures(F.col("set"))))
    )
    sets = fingerprints.groupBy("digest").agg(F.min("doc_id"), F.first("set"))
    sets = sets.select("*", F.monotonically_increasing_id())
    sets = materialize(sets.toDF("digest", "first_id", "set", "node"))
    nodes = sets.drop("set")
    prefix_index = materialize(_build_prefix_index(sets, threshold))
    edges = materialize(
        _filter_similar_pairs(_pair_with_bucket_leaders(prefix_index), sets, threshold)
    )
    groups = find_connected_components(
        nodes.withColumn("first_id", F.col("node")), edges
    )
    edges = edges.union(
        _filter_similar_pairs(
            _pair_across_groups(prefix_index, groups, threshold), sets, threshold
        )
    )
    clustered = lookup_join(
        fingerprints.drop("set"), find_connected_components(nodes, edges), ["digest"]
    )
    return clustered.selectExpr("doc_id", "component_id as class_id")


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set by its rarest signatures, in both its own size bucket and the next.

    Under any global ordering, similar sets share one of their first ``(1 - threshold) * size + 1``
    signatures.
    """
    postings = sets.select(
        "node", F.size("set").alias("size"), F.explode("set").alias("signature")
    )
    shared_counts = postings.groupBy("signature").count().filter("count > 1")
    ranked = F.sort_array(F.collect_list(F.struct("count", "signature")))["signature"]
    size = F.col("size")
    shared_postings = lookup_join(postings, shared_counts, ["signature"], "inner")
    # Signatures unique to one set rank first and are omitted from the prefix.
    prefix_length = F.greatest(
        F.size(ranked) - F.ceil(threshold * size - TOLERANCE).cast("int") + 1, F.lit(0)
    )
    base_bucket = size_bucket(size, threshold)
    buckets = [
        F.xxhash64("signature", bucket) for bucket in (base_bucket, base_bucket + 1)
    ]
    return (
        shared_postings.groupBy("node", "size")
        .agg(F.slice(ranked, 1, prefix_length).alias("rarest"))
        .select("node", "size", F.explode("rarest").alias("signature"))
        .select("node", "size", F.explode(F.array(*buckets)).alias("bucket"))
    )


def _pair_with_bucket_leaders(prefix_index: DataFrame) -> DataFrame:
    leaders = prefix_index.groupBy("bucket").agg(F.min("node").alias("dst"))
    return lookup_join(prefix_index, leaders, ["bucket"], "inner").selectExpr(
        "node as src", "dst"
    )


def _pair_across_groups(
    prefix_index: DataFrame, groups: DataFrame, threshold: float
) -> DataFrame:
    """Pair sets from different groups in a bucket, without self-joining its largest group."""
    prefix_index = materialize(
        prefix_index.join(groups.selectExpr("node", "component_id as group"), "node")
    )
    largest = F.max(F.struct("count", "group"))["group"].alias("largest")
    largest = (
        prefix_index.groupBy("bucket", "group").count().groupBy("bucket").agg(largest)
    )
    dst_entries = lookup_join(prefix_index, largest, ["bucket"], "inner").filter(
        "group != largest"
    )
    dst_entries = dst_entries.selectExpr(
        "bucket", "node as dst", "size as dst_size", "group as dst_group"
    )
    pairs = many_to_many_join(prefix_index, materialize(dst_entries), "bucket").filter(
        "group != dst_group"
    )
    candidates = pairs.filter(
        _passes_size_filter(F.col("size"), F.col("dst_size"), threshold)
    )
    return candidates.selectExpr(
        "least(node, dst) as src", "greatest(node, dst) as dst"
    )


def _filter_similar_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    pairs = joined = materialize(pairs.filter("src != dst").distinct())
    for side in ("src", "dst"):
        side_sets = sets.select("node", "set").toDF(side, f"{side}_set")
        joined = lookup_join(joined, side_sets, [side], "inner", source=pairs)
    is_similar = are_similar(F.col("src_set"), F.col("dst_set"), threshold)
    return joined.filter(is_similar).select("src", "dst")


def _passes_size_filter(
    left_size: Column, right_size: Column, threshold: float
) -> Column:
    return F.least(left_size, right_size) >= (threshold - TOLERANCE) * F.greatest(
        left_size, right_size
    )


def _array_indices(array: Column) -> Column:
    return F.slice(F.sequence(F.lit(0), F.size(array)), 1, F.size(array))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. In a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]
