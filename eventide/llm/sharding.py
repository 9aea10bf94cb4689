"""Rendezvous hashing of records over weighted shards, with gapless slots inside each shard.

Every (record key, shard) pair gets a pseudo-random score that grows with the shard's
weight, and the record goes to its best-scoring shard. A new shard can only win records
for itself: nothing moves between the old ones, so growing from 40 to 41 shards moves
about one record in 41.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.session import scratch_path, table_path

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SLOT_BLOCKS = 1024


def rendezvous_shard(key: Sequence[Column], weights: Mapping[int, float]) -> Column:
    """The shard of the record with this key, as an int column.

    ``weights`` maps each shard number to its positive weight; a shard's expected share
    is its weight over the sum of all. The score of a shard is ``-weight / ln(u)``, where
    ``u`` in (0, 1) is a hash of the key and the shard number. A null key part is a value
    like any other.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("weights must name at least one shard, each with a positive weight")
    mantissa = float(1 << 52)

    def score(shard: int, weight: float) -> Column:
        draw = F.xxhash64(*key, F.lit(shard)).bitwiseAND(F.lit((1 << 52) - 1))
        u = (draw + F.lit(0.5)) / F.lit(mantissa)
        return F.struct((F.lit(-float(weight)) / F.log(u)).alias("score"), F.lit(shard).cast("int").alias("shard"))

    scores = [score(shard, weight) for shard, weight in sorted(weights.items())]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_slots(counted: DataFrame, group: str, copies: str, order: Sequence[str],
                 blocks: int = SLOT_BLOCKS) -> DataFrame:
    """One output row per copy, with ``slot`` counting from 0 without gaps in each group.

    ``counted`` holds distinct records with their number of ``copies``; it is read twice,
    so it should be a written table. A group's records are spread over ``blocks`` by hash
    and numbered there, then shifted by the sizes of the blocks before: no task ever sorts
    a whole group. The table of block sizes has at most ``groups * blocks`` rows.
    """
    blocked = counted.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocked.groupBy(group, "_block").agg(F.sum(copies).alias("_size"))
               .select(group, "_block", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")))
    within = (Window.partitionBy(group, "_block").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("_offset") + F.coalesce(F.sum(copies).over(within), F.lit(0))
    return (blocked.join(offsets, [group, "_block"])
            .withColumn("_start", start)
            .withColumn("slot", F.explode(F.sequence(F.col("_start"), F.col("_start") + F.col(copies) - 1)))
            .drop("_block", "_offset", "_start", copies))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard, slot and next shard layout of every document, keyed by ``doc_id``.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: ``size`` is the
    text's UTF-8 bytes plus a fixed overhead, ``grown_shard`` the shard the row would have
    if one more were added. A null text counts as empty; null ids share one key; repeated
    rows each keep a slot of their own; other columns are ignored. Texts are hashed where
    they are read and never shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    records = docs.select("doc_id", (F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
                          F.crc32(text).alias("text_crc32"))
    counted = records.groupBy("doc_id", "size", "text_crc32").agg(F.count(F.lit(1)).alias("copies"))
    path = scratch_path(docs.sparkSession, "shard-records")
    placed = counted.withColumn("shard", rendezvous_shard([F.col("doc_id")], dict.fromkeys(range(shards), 1.0)))
    grown = rendezvous_shard([F.col("doc_id")], dict.fromkeys(range(shards + 1), 1.0))
    placed.withColumn("grown_shard", grown).write.parquet(path)
    slots = number_slots(docs.sparkSession.read.parquet(path), "shard", "copies", ["doc_id", "size", "text_crc32"])
    return slots.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), "grown_shard")


def run_document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document placed on 40 equal shards; see :func:`shard_documents`."""
    return shard_documents(spark.read.parquet(table_path(tables_dir, "documents")))
