"""Predefined queries that run the corpus operators on full tables, given (spark, data_dir).

The directory contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``.
Queries that train a model exclude one fold of the documents and flag it as ``held_out``, so that
results can be evaluated on unseen texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.llm import settings
from lakegauge.llm.context_mixing import fit_text_model, score_texts
from lakegauge.llm.domains import DomainModel, fit_domains
from lakegauge.llm.extraction import extract_main_text, induce_templates
from lakegauge.llm.grid_join import near_duplicate_vectors
from lakegauge.llm.language import fit_languages, identify_languages
from lakegauge.llm.mixing import mixing_rates
from lakegauge.llm.packing import pack_sequences
from lakegauge.llm.secret_scan import BASE_RULES, find_secrets, format_spans
from lakegauge.llm.simhash import near_duplicate_texts
from lakegauge.llm.spot_signatures import similar_documents
from lakegauge.llm.tokens import tokenize_documents
from lakegauge.llm.toxicity import fit_toxicity, score_toxicity
from lakegauge.llm.training import in_fold, with_labels
from lakegauge.sources.lake import DEFAULT_PROJECT, FolderLake
from lakegauge.sources.scratch import leaves_only_its_result, materialize


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return FolderLake(spark, {DEFAULT_PROJECT: data_dir}).table(DEFAULT_PROJECT, name)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's cosine near-duplicates within its label, and its cluster representative."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), settings.MIN_COSINE_SIMILARITY
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document chunk."""
    return packing_manifest(read_table(spark, data_dir))


@leaves_only_its_result
def packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing each chunk's token IDs with their CRC-32."""
    chunks = tokenize_documents(
        docs, settings.resolve_tokenizer_path(), settings.SEQUENCE_LENGTH
    )
    # Chunks are small without their IDs. Materializing them keeps each task to one Python worker.
    chunk_metadata = materialize(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return pack_sequences(chunk_metadata, settings.SEQUENCE_LENGTH)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domains and the sampling rate needed to meet the mixture weights."""
    model = fit_labelled_domains(spark, data_dir)
    return mixing_rates(read_table(spark, data_dir), model, settings.MIXTURE)


def fit_labelled_domains(spark: SparkSession, data_dir: str) -> DomainModel:
    """Fit a domain classifier on labelled documents, with one class per language plus junk."""
    docs = read_table(spark, data_dir).select("doc_id", "text", "lang")
    labels = read_table(spark, data_dir, "labels")
    examples = with_labels(docs, labels, "quality", settings.MAX_DOMAIN_EXAMPLES)
    domain = F.when(F.col("quality") == 0, settings.JUNK_DOMAIN).otherwise(
        F.col("lang")
    )
    return fit_domains(examples.select("text", domain.alias("domain")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= settings.TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of ``BASE_RULES`` matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return find_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a context-mixing model and a unigram baseline."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    held_out = in_fold(7, 2)
    model = fit_text_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.baseline.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by spot signature similarity."""
    return similar_documents(read_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a confidence score and an ambiguity flag."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(4, 2)
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using the template induced from its host's pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, induce_templates(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate cluster."""
    docs = read_table(spark, data_dir)
    clusters = near_duplicate_texts(
        docs, settings.SHINGLE_LENGTH, settings.MAX_HAMMING_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
