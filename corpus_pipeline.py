"""A training corpus from raw documents: filtered, deduplicated, cleaned and packed.

The stages run in order, each on the whole output of the one before:

1. ``quality``          documents that the learnt quality rules reject are removed
2. ``near_duplicates``  one document of each group of near-duplicates stays
3. ``decontamination``  documents with passages of the benchmark are removed
4. ``secrets``          credentials in texts are masked; the documents stay
5. ``packing``          documents become token sequences of one length

Every stage takes ``(spark, docs, tables_dir)``. All but the last return the columns of
``documents``; :func:`run` writes each result as Parquet and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import decontamination, neardup, packing, quality, secrets
from eventide.session import scratch_path, table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules, learnt from the ``labels`` table, accept."""
    return quality.drop_low_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return neardup.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    return secrets.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document piece and its place in a training sequence.

    ``ids`` are little-endian unsigned 32-bit integers; the pieces of one ``sequence_id``
    in the order of ``offset`` are the sequence.
    """
    return packing.pack_pieces(packing.token_pieces(docs, packing.tokenizer_file()))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages and return the packed pieces."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
