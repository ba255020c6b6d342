"""Record linkage beyond exact matching on the national id.

Only identifiers containing a digit from 1 to 9 are used, which excludes the common placeholders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.cells import is_non_empty
from lakegauge.functions.identifiers import nullify_placeholder
from lakegauge.operators.graphs import connected_components, follow_links
from lakegauge.operators.identity import recency_sort_key
from lakegauge.operators.joins import lookup_join
from lakegauge.schemas import PERSON_DOCUMENTS, PERSON_KEY
from lakegauge.sources.scratch import leaves_only_its_result, materialize

KEY_LENGTH = 18
SEGMENT_LENGTH = 6
LINKING_COLUMNS = (PERSON_KEY, *PERSON_DOCUMENTS)


def single_value_or_null(name: str) -> Column:
    """Aggregate a column to its only distinct value, or to null if it has several."""
    return F.when(F.min(name) == F.max(name), F.min(name))


def tag_with_oneid(
    df: DataFrame, master: DataFrame, link_column: str, master_column: str
) -> DataFrame:
    """Look up the ``oneid`` by ``link_column`` and add a ``status``. No row is dropped or duplicated."""
    id_lookup = (
        master.select(nullify_placeholder(F.col(master_column)).alias("_link"), "oneid")
        .dropna()
        .groupBy("_link")
        .agg(single_value_or_null("oneid").alias("oneid"), F.lit(True).alias("_known"))
    )
    status = (
        F.when(F.isnull("_link"), "no_key")
        .when(F.isnull("_known"), "unknown")
        .when(F.isnull("oneid"), "ambiguous")
        .otherwise("tagged")
    )
    linked = lookup_join(
        df.withColumn("_link", nullify_placeholder(F.col(link_column))),
        id_lookup,
        ["_link"],
    )
    return linked.withColumn("status", status).drop("_link", "_known")


def match_keyless(staging: DataFrame, master: DataFrame) -> DataFrame:
    """Match records with a missing or placeholder national id to people by document number.

    A document is used only if all the master rows that contain it have the same id.
    """
    documents = F.posexplode(
        F.array(*(nullify_placeholder(F.col(name)) for name in PERSON_DOCUMENTS))
    )
    document_key = ["kind", "number"]
    id_lookup = (
        master.select("oneid", documents.alias(*document_key))
        .dropna()
        .groupBy(document_key)
        .agg(single_value_or_null("oneid").alias("holder"))
    )
    keyless = staging.filter(nullify_placeholder(F.col(PERSON_KEY)).isNull())
    record_documents = keyless.select(
        "record_id", documents.alias(*document_key)
    ).dropna()
    first_matched_kind = F.min(F.when(F.isnotnull("holder"), F.col("kind")))
    is_matched = F.isnotnull("oneid")
    is_unmatched = F.isnull("deciding")
    status = (
        F.when(is_matched, "matched")
        .when(is_unmatched, "unmatched")
        .otherwise("conflict")
    )
    return (
        lookup_join(record_documents, id_lookup, document_key, "inner")
        .unionByName(keyless.select("record_id"), allowMissingColumns=True)
        .groupBy("record_id")
        .agg(
            single_value_or_null("holder").alias("oneid"),
            first_matched_kind.alias("deciding"),
        )
        .select(
            "record_id",
            status.alias("status"),
            "oneid",
            F.when(is_matched, F.get(F.lit(list(PERSON_DOCUMENTS)), "deciding")).alias(
                "matched_by"
            ),
        )
    )


def resolve_records(
    records: DataFrame,
    repaired: DataFrame,
    merged: DataFrame,
    keyless: DataFrame | None = None,
) -> DataFrame:
    """Resolve each validated record to a person in the ``merged`` master by clean key or documents.

    ``kept_oneid`` is the person's id if they kept their original id in the ``repaired`` master, the
    input to the merge. Both masters must have one row per person and one person per id. Records
    without a clean key are scanned several times, so pass a materialized copy as ``keyless``.
    """
    pre_merge = repaired.select(PERSON_KEY, (F.col("status") == "kept").alias("kept"))
    people = merged.join(pre_merge, PERSON_KEY, "left").select(
        F.when(F.isnull("kept"), "new").otherwise("known").alias("status"),
        F.col(PERSON_KEY).alias("person_key"),
        "xm",
        "sjhm",
        "oneid",
        F.when(F.col("kept"), F.col("oneid")).alias("kept_oneid"),
    )
    record_columns = ["record_id", "source_system", "verdict"]
    keyed = records.select(
        *record_columns, F.col("clean_key").alias("person_key")
    ).dropna(subset="person_key")
    if keyless is None:
        keyless = records.filter(F.isnull("clean_key"))
    unresolved = keyless.withColumn(PERSON_KEY, F.col("clean_key"))
    # The key is as unique as the id, and resolving to it lets all records share one join to people.
    master_by_key = merged.dropna(subset="oneid").withColumn("oneid", F.col(PERSON_KEY))
    matches = match_keyless(unresolved, master_by_key).join(
        unresolved.select(record_columns), "record_id"
    )
    matches = materialize(
        matches.select(*record_columns, F.col("oneid").alias("person_key"), "status")
    )
    matched_by_document = matches.dropna(subset="person_key").withColumnRenamed(
        "status", "match"
    )
    resolved = keyed.unionByName(matched_by_document, allowMissingColumns=True)
    return (
        lookup_join(resolved, people, ["person_key"], "inner")
        .withColumn("status", F.coalesce("match", "status"))
        .drop("match")
        .unionByName(matches.filter(F.isnull("person_key")), allowMissingColumns=True)
    )


@leaves_only_its_result
def near_duplicate_keys(staging: DataFrame, master: DataFrame) -> DataFrame:
    """Find all pairs of a new and a known national id that differ in exactly one character.

    Two distinct keys form a pair if and only if they are equal with that position removed, so an
    equi-join finds exactly these pairs. As a blocking step, a segment's positions are compared only
    if the key has a match with that segment removed, which rules out most keys.
    """
    staged, known = (
        df.filter(F.length(PERSON_KEY) == KEY_LENGTH).select(
            F.col(PERSON_KEY).alias(name), "xm"
        )
        for name, df in (("new_key", staging), ("known_key", master))
    )
    keys = materialize(
        staged.select(F.col("new_key").alias("key"), F.lit(False).alias("is_known"))
        .union(known.select("known_key", F.lit(True)))
        .groupBy("key")
        .agg(F.bool_or("is_known").alias("is_known"))
    )
    pairs = materialize(_find_one_character_mismatches(keys))
    new_names, known_names = (
        df.filter(is_non_empty(F.col("xm"))).distinct() for df in (staged, known)
    )
    same_name_pairs = (
        lookup_join(new_names, pairs, ["new_key"], "inner", source=staged)
        .join(known_names, ["known_key", "xm"], "left_semi")
        .select(*pairs.columns, F.lit(True).alias("same_name"))
    )
    return (
        same_name_pairs.union(pairs.withColumn("same_name", F.lit(False)))
        .groupBy(pairs.columns)
        .agg(F.bool_or("same_name").alias("same_name"))
    )


@leaves_only_its_result
def cluster_records(staging: DataFrame) -> DataFrame:
    """Cluster records that are transitively linked by shared national ids or documents.

    Each record is first mapped to its anchor, its highest-priority identifier. This already groups
    most of a person's records, so the graph covers only the few documents shared between anchors.
    """
    key, *documents = _prefixed_identifiers(LINKING_COLUMNS)
    anchor = F.coalesce(key, *documents, F.concat(F.lit("#"), "record_id")).alias(
        "anchor"
    )
    records = materialize(staging.select("record_id", anchor).distinct())
    anchor_documents = staging.select(
        anchor, F.explode(F.array(*documents)).alias("document")
    )
    components = connected_components(_build_document_edges(anchor_documents.dropna()))
    anchors = materialize(
        records.groupBy("anchor")
        .agg(F.min("record_id").alias("first_record"), F.count("*").alias("records"))
        .join(components.withColumnRenamed("node", "anchor"), "anchor", "left")
        .withColumn("component", F.coalesce("component", "anchor"))
    )
    clusters = anchors.groupBy("component").agg(
        F.min("first_record").alias("cluster_id"),
        F.sum("records").alias("record_cnt"),
        F.count_if(F.col("anchor").startswith(_position_prefix(0))).alias("key_cnt"),
    )
    anchor_clusters = lookup_join(
        anchors.select("anchor", "component"), clusters, ["component"], "inner"
    )
    return lookup_join(records, anchor_clusters, ["anchor"], "inner").select(
        "record_id", "cluster_id", "record_cnt", "key_cnt"
    )


def phone_chains(staging: DataFrame) -> DataFrame:
    """Resolve each former phone number to the current one by following each number's latest change."""
    links = (
        staging.filter(
            nullify_placeholder(F.col("cysjhm")) != nullify_placeholder(F.col("sjhm"))
        )
        .groupBy(F.col("cysjhm").alias("node"))
        .agg(F.max_by("sjhm", recency_sort_key()).alias("successor"))
    )
    return follow_links(links).select(
        F.col("node").alias("former_phone"),
        F.col("successor").alias("next_phone"),
        F.col("destination").alias("current_phone"),
        "hops",
        F.isnull("destination").alias("loops"),
    )


def _find_one_character_mismatches(keys: DataFrame) -> DataFrame:
    """Pair new keys with known keys at Hamming distance 1. Expects distinct ``keys``."""
    start = F.col("start")
    segments = keys.withColumn(
        "start", F.explode(F.lit([*range(1, KEY_LENGTH, SEGMENT_LENGTH)]))
    )
    # Hash collisions are harmless: they only add candidates to the exact comparison.
    segments = segments.withColumn(
        "outside", F.xxhash64(start, _remove_key_segment(start, SEGMENT_LENGTH))
    )
    candidate_blocks = (
        segments.groupBy("outside")
        .agg((F.bool_or("is_known") & ~F.bool_and("is_known")).alias("is_mixed"))
        .filter("is_mixed")
    )
    deletion_variants = (
        lookup_join(segments, candidate_blocks, ["outside"], "left_semi")
        .withColumn(
            "differs_at", F.explode(F.sequence(start, start + SEGMENT_LENGTH - 1))
        )
        .select(
            "key",
            "is_known",
            "differs_at",
            _remove_key_segment(F.col("differs_at"), 1).alias("rest"),
        )
    )
    new_keys = deletion_variants.filter("not is_known").withColumnRenamed(
        "key", "new_key"
    )
    known_keys = deletion_variants.filter("is_known").withColumnRenamed(
        "key", "known_key"
    )
    return new_keys.join(known_keys, ["differs_at", "rest"]).select(
        "new_key", "known_key", "differs_at"
    )


def _remove_key_segment(start: Column, length: int) -> Column:
    return F.concat(F.left("key", start - 1), F.substr("key", start + length))


def _position_prefix(position: int) -> str:
    return f"{position}:"


def _prefixed_identifiers(columns: Sequence[str]) -> list[Column]:
    """Prefix non-placeholder identifiers with their column index to prevent cross-column matches."""
    return [
        F.concat(F.lit(_position_prefix(i)), nullify_placeholder(F.col(name)))
        for i, name in enumerate(columns)
    ]


def _build_document_edges(anchor_documents: DataFrame) -> DataFrame:
    """Link the anchors sharing a document to the smallest one, forming a star instead of all pairs."""
    deduplicated = anchor_documents.distinct()
    shared_documents = (
        deduplicated.groupBy("document")
        .agg(F.min("anchor").alias("dst"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = lookup_join(
        deduplicated, shared_documents, ["document"], "inner", source=anchor_documents
    )
    return edges.select(F.col("anchor").alias("src"), "dst").filter("src != dst")
