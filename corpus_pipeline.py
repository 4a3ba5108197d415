"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, source_dir), works on all documents that the stage before
it kept, and returns the columns of ``documents``; the last returns token ids with their
places in the mix, since the order of rows does not outlast a table of several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewell.llm import boilerplate, language, mixing, near_duplicates, piece_codec
from ridewell.llm.jobs import model_path
from ridewell.llm.staging import Staging

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no text, no letter, or no language learned."""
    found = language.identify_with_labels(docs, keep=["text", "lang", "source", "n_chars"])
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(COLUMNS)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the lines that many of a source's pages repeat; all documents stay."""
    cleaned = boilerplate.drop_boilerplate(docs.select(COLUMNS), host="source")
    size = F.when(F.col("n_dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", size.cast("long")).select(COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 percent of its five-word shingles."""
    groups = near_duplicates.near_duplicates(docs, shingle=5, percent=80)
    copies = groups.where("NOT kept").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.select(COLUMNS).join(copies, F.col("doc_id") == F.col("copy_id"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Order the documents so that sources alternate by the square root of their size."""
    docs = docs.select(COLUMNS)
    return mixing.mix(docs, mixing.tempered_weights(docs)).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Turn each text into token ids; ``mix_slot`` and ``mix_row`` give its place in the mix.

    The places follow from the rows alone, whatever order they are read in.
    """
    docs = docs.select(COLUMNS)
    placed = mixing.mix(docs, mixing.tempered_weights(docs))
    return piece_codec.encode_texts(placed, model_path(), keep=["mix_slot", "mix_row"])


STAGES = [
    ("known languages", keep_known_languages),
    ("boilerplate lines", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder, each to what the one before it wrote."""
    staging = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staging.write(stage(spark, docs, source_dir))
    staging.drop(docs)
    return docs
