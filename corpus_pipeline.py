"""From raw documents to packed training batches.

Each stage takes what the one before it kept.  All but the last return the
columns of ``documents``, so stages can be left out, repeated or reordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.llm import exact_dedup, minhash_dedup, packing, personal_data, quality_classifier
from cabtrail.llm.queries import quality_labels
from cabtrail.sources.tables import read_table
from cabtrail.sources.workdir import materialize, temporary_tables


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the quality classifier scores as bad."""
    return quality_classifier.good_documents(docs, quality_labels(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of every group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of every group of nearly equal texts."""
    return minhash_dedup.without_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the texts in batches of nearly equal length, with their content."""
    return packing.pack(docs, with_content=True)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``, each written to
    the shared work folder and read again.  Only the last result stays there."""
    docs = read_table(spark, sf_dir, "documents")
    with temporary_tables(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}", result=name == STAGES[-1][0])
    return docs
