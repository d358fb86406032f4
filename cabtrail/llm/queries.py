"""The jobs over a tables folder, one per operator of this package.

Each reads its whole table and returns the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.llm import embedding_dedup, exact_dedup, main_text, minhash_dedup, packing, personal_data, quality_classifier, sharding, token_alignment, token_counts, transducer
from cabtrail.sources.tables import read_table


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return minhash_dedup.near_copies(read_table(spark, tables_dir, "documents"), words=4)


EXACT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER same AS keep_id,
    count(*) OVER same AS group_size,
    doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept,
    text_sha256
FROM texts
WINDOW same AS (PARTITION BY text_sha256)
"""


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and the digest of every text."""
    digest = {"text_sha256": exact_dedup.text_digest(F.col("text"))}
    return exact_dedup.exact_copies(read_table(spark, tables_dir, "documents"), also=digest)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents dealt into 16 shards with row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.assign_shards(rows, "doc_id", shards=16).withColumn("grown_shard", F.lit(None).cast("int"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-budget batches of the documents with the least padding."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings at a cosine of 0.9 or more."""
    return embedding_dedup.near_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.9)


def held_out() -> Column:
    """True for the fifth of the documents whose labels are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality labels to learn from."""
    return read_table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document."""
    documents = read_table(spark, tables_dir, "documents")
    return quality_classifier.quality_scores(documents, quality_labels(spark, tables_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality_classifier.GOOD).cast("int").alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, positions and their digest."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents, personal_data.learn(documents))
    kinds = F.transform("exact_spans", lambda s: s["kind"])
    counts = ((F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS)
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.spans_text(F.col("exact_spans")), 256).alias("base_sha256"),
        personal_data.spans_text(F.col("all_spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_text(read_table(spark, tables_dir, "pages"))


def piece_model_file() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return transducer.encode_texts(read_table(spark, tables_dir, "documents"), piece_model_file())


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of SentencePiece tokens of every document."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), piece_model_file())


def byte_level_file() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    documents = read_table(spark, tables_dir, "documents")
    aligned = token_alignment.align_tokens(documents, byte_level_file(), piece_model_file())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("*", digest.alias("groups_sha256")).drop("groups")
