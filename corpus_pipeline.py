"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return only the columns of ``documents``. Handling of nulls, duplicate rows and empty
tables is defined by each stage's operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegauge.llm import settings
from lakegauge.llm.language import fit_languages, identify_languages
from lakegauge.llm.mixing import mixing_rates, resample
from lakegauge.llm.queries import fit_labelled_domains, packing_manifest, read_table
from lakegauge.llm.secret_scan import redact_secrets
from lakegauge.llm.simhash import drop_near_duplicates
from lakegauge.sources.scratch import materialize, new_scratch_folder, scratch_scope

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language, dropping ambiguous texts and those with no letters."""
    predicted_df = identify_languages(docs.select(*COLUMNS), fit_languages(docs))
    return (
        predicted_df.filter("not ambiguous")
        .withColumn("lang", F.col("lang_pred"))
        .select(*COLUMNS)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each near-duplicate cluster."""
    docs = docs.select(*COLUMNS)
    return drop_near_duplicates(
        docs, settings.SHINGLE_LENGTH, settings.MAX_HAMMING_DISTANCE
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No documents are dropped."""
    redacted_df = redact_secrets(docs.select(*COLUMNS))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source and domain weights. Upsampled documents repeat their ids."""
    docs = docs.select(*COLUMNS)
    return resample(
        docs, mixing_rates(docs, fit_labelled_domains(spark, sf_dir), settings.MIXTURE)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir)
    output_dir = new_scratch_folder(spark)
    with scratch_scope(spark):
        stage_dirs = [*(new_scratch_folder(spark) for _ in STAGES[1:]), output_dir]
        for (_, stage), stage_dir in zip(STAGES, stage_dirs):
            with scratch_scope(spark):
                docs = materialize(stage(spark, docs, sf_dir), stage_dir)
    return docs
