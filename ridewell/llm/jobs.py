"""The operators applied to the tables of a source folder: each job takes (spark, source_dir)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewell.llm import archives, boilerplate, language, mixing, near_duplicates, nearest, piece_codec, quality, repeated_passages, token_counts, url_filters, vector_codes
from ridewell.llm.staging import Staging

#: The SentencePiece model of token counts and ids, in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"

#: Sites and sections that are always taken or left out, whatever their record.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main language of every document, learned from the labels that are not held out."""
    return language.identify_with_labels(_read(spark, source_dir, "documents"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.count_tokens(_read(spark, source_dir, "documents"), model_path(), limit=4096)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of every document once passages of 50 words that an earlier one holds are removed."""
    cut = repeated_passages.remove_repeated_passages(_read(spark, source_dir, "documents"), window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are 80 percent alike."""
    return near_duplicates.near_duplicates(_read(spark, source_dir, "documents"), shingle=4, percent=80)


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in an order that lifts small sources to the square root of their size."""
    docs = _read(spark, source_dir, "documents")
    return mixing.mix(docs, mixing.tempered_weights(docs))


def document_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the very same text."""
    docs = _read(spark, source_dir, "documents")
    encoded = piece_codec.encode_texts(docs.withColumn("digest", F.xxhash64("text")), model_path(), keep=["digest"])
    decoded = piece_codec.decode_tokens(encoded, model_path())
    return decoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), (F.xxhash64("text") == F.col("digest")).alias("same_text"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge_quality(_read(spark, source_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines that many of their source's pages repeat."""
    return boilerplate.drop_boilerplate(_read(spark, source_dir, "documents"), host="source")


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder, read these back and report every record."""
    path = Staging(spark, "archives").path()
    archives.write_archives(_read(spark, source_dir, "pages"), path)
    return archives.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = nearest.whole_components(_read(spark, source_dir, "embeddings"), scale=1024)
    return nearest.top_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def page_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages to take by their urls: listed sites first, then how often a host's pages hold running text."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_filters.judge_urls(_read(spark, source_dir, "pages"), url_filters.has_running_text(F.col("html")), rules)


def vector_codes_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """A code of four bytes for every embedding, with its error and that of all embeddings of its label."""
    vectors = nearest.whole_components(_read(spark, source_dir, "embeddings"), scale=1024, keep=("label",))
    codes, codebooks = vector_codes.compress(vectors, parts=4, size=256, rounds=4, keep=("label",))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    errors = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"),
    )
