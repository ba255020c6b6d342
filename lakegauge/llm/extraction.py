"""Extract the main text of web pages by wrapper induction.

Induction merges all pages of a host into one template. Each task pre-aggregates its own pages, and
the partial templates are then merged in two stages, first by salted host and then by host. This
avoids shuffling HTML and keeps a skewed host (say, a third of all pages) from landing on a single
task. Each page is then aligned with its template.

Alignment is quadratic in the number of slots, so template size is capped. For hosts that reach the
cap, a second pass over the pages counts the texts of all their slots.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.cells import column
from lakegauge.llm.batches import (
    add_text_features,
    arrow_schema,
    map_batches,
    sanitise_text,
)
from lakegauge.llm.templates import (
    MIN_PAGES,
    MAX_SLOTS,
    Slot,
    main_text,
    iter_slot_fingerprints,
    merge,
    build_slot_tree,
    prune_template,
)
from lakegauge.operators.joins import lookup_join
from lakegauge.sources.scratch import leaves_only_its_result, materialize

TEMPLATE_FIELDS = "host string, n_pages long, n_slots long, template string"
FINGERPRINT_FIELDS = "host string, parent long, path long, mark long"

# A task flushes its partial templates once it has buffered this many hosts.
MAX_OPEN_HOSTS = 512

# Number of salt values used to spread a host's partial templates over tasks before the final merge.
N_SALTS = 64


@leaves_only_its_result
def induce_templates(pages: DataFrame) -> DataFrame:
    """Return ``n_pages`` and a JSON ``template`` for each ``host`` with more than one page.

    Uses the full ``html`` of every page whose ``url`` has a host. For hosts that reach the slot
    limit, ``marks`` holds the fingerprints of their constant texts as JSON.
    """
    schema = arrow_schema(TEMPLATE_FIELDS)
    host_pages = pages.select(
        _extract_host(), sanitise_text("html").alias("html")
    ).filter("host != ''")
    templates = map_batches(
        host_pages, partial(_build_partial_templates, schema=schema), TEMPLATE_FIELDS
    )
    for keys in (["host", F.spark_partition_id() % N_SALTS], ["host"]):
        by_host = templates.repartition(*keys).sortWithinPartitions("host", "template")
        templates = by_host.mapInArrow(
            partial(_merge_partial_templates, schema=schema), TEMPLATE_FIELDS
        )
    templates = materialize(templates.filter("n_pages > 1"))
    capped_hosts = templates.filter(F.col("n_slots") >= MAX_SLOTS).select("host")
    if capped_hosts.isEmpty():
        return templates.withColumn("marks", F.lit(None).cast("string"))
    fingerprints = _find_constant_fingerprints(
        lookup_join(host_pages, materialize(capped_hosts), ["host"], "left_semi")
    )
    return templates.join(fingerprints, "host", "left")


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add a ``text`` column with each page's main content blocks, space-joined in document order.

    Removes text that is constant in the template, along with menus, adverts, comments and other
    boilerplate. Pages with no host or template fall back on their own markup and text position.
    Null or empty ``html`` yields an empty string. Duplicate rows are preserved.
    """
    rows = pages.select(_extract_host(), F.struct("*").alias("row"))
    joined = lookup_join(rows, templates.select("host", "template", "marks"), ["host"])

    def extract_batch(
        htmls: pa.Array, templates: pa.Array, fingerprints: pa.Array
    ) -> dict[str, list[str]]:
        fingerprint_sets = _map_distinct_texts(
            fingerprints, lambda text: set(json.loads(text))
        )
        texts = map(
            main_text,
            htmls.to_pylist(),
            _map_distinct_texts(templates, _read),
            fingerprint_sets,
        )
        return {"text": list(texts)}

    joined = joined.withColumn("html", F.col("row.html"))
    inputs = sanitise_text("html"), F.col("template"), F.coalesce("marks", F.lit("[]"))
    extracted = add_text_features(joined, extract_batch, "text string", *inputs)
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in pages.drop("text").columns
    ]
    return extracted.select(*passthrough_cols, column("text"))


def _extract_host() -> Column:
    host = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)", 1
    )
    return F.lower(host).alias("host")


def _read(template: str) -> Slot:
    return Slot.from_lists(json.loads(template))


def _map_distinct_texts(texts: pa.Array, parse: Callable[[str], object]) -> list:
    encoded = texts.dictionary_encode(null_encoding="encode")
    values = [text and parse(text) for text in encoded.dictionary.to_pylist()]
    return [values[index] for index in encoded.indices.to_pylist()]


def _serialise_templates(
    templates: Sequence[tuple[str, Slot]], schema: pa.Schema
) -> pa.RecordBatch:
    rows = [
        (host, slot.n_pages, sum(1 for _ in slot.walk()), json.dumps(slot.to_lists()))
        for host, slot in templates
    ]
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )


def _build_partial_templates(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    templates: dict[str, Slot] = {}
    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page = Slot.from_lists(
                prune_template(build_slot_tree(html.as_py())).to_lists()
            )
            templates[host] = (
                merge(templates[host], page) if host in templates else page
            )
            if len(templates) >= MAX_OPEN_HOSTS:
                yield _serialise_templates(list(templates.items()), schema)
                templates.clear()
    yield _serialise_templates(list(templates.items()), schema)


def _merge_partial_templates(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    merged = (
        (host, reduce(merge, (_read(row["template"]) for row in host_rows)))
        for host, host_rows in groupby(rows, lambda row: row["host"])
    )
    for chunk in batched(merged, MAX_OPEN_HOSTS):
        yield _serialise_templates(chunk, schema)


def _find_constant_fingerprints(host_pages: DataFrame) -> DataFrame:
    """Return each host's fingerprints found on every page with their path, skipping rare paths."""
    fingerprints = map_batches(
        host_pages,
        partial(_fingerprint_pages, schema=arrow_schema(FINGERPRINT_FIELDS)),
        FINGERPRINT_FIELDS,
    )
    counts = materialize(
        fingerprints.groupBy(*fingerprints.columns)
        .count()
        .filter(F.col("count") >= MIN_PAGES)
    )
    paths = counts.filter("mark is null").select("host", "path", "count")
    constant = lookup_join(
        counts.filter("mark is not null"), paths, paths.columns, "left_semi"
    )
    with_parent_counts = lookup_join(
        constant, paths.toDF("host", "parent", "possible"), ["host", "parent"]
    )
    frequent = with_parent_counts.filter(F.col("count") >= F.col("possible") / 2)
    fingerprints_json = F.to_json(F.array_sort(F.collect_list("mark")))
    return frequent.groupBy("host").agg(fingerprints_json.alias("marks"))


def _fingerprint_pages(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """For each page, emit a row per distinct (path, text), plus a null-``mark`` row per path."""
    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            rows = {(host, None, 0, None)}
            for slot, parent, path, fingerprint in iter_slot_fingerprints(
                build_slot_tree(html.as_py())
            ):
                rows.add((host, parent, path, None))
                if any(block.size for block in slot.blocks):
                    rows.add((host, parent, path, fingerprint))
            yield pa.record_batch(
                [list(values) for values in zip(*rows)], schema=schema
            )
