"""Near-duplicate documents by compressed MinHash registers (HyperMinHash).

A document is the set of its word shingles. For each of many hash functions its register
keeps the leading-zero count and ten mantissa bits of the smallest hash: 16 bits instead
of 64. Registers are cut into bands, and documents that agree in a whole band are looked
at together. Agreement between registers, corrected for chance collisions, estimates the
Jaccard similarity; only pairs it leaves in doubt or favours are compared on full sets.

Groups of copies may be very large, so nothing ever lists the pairs of a group:

1. Documents with equal words collapse into one representative.
2. In each band bucket every document is tied to the smallest one. Ties that recur in two
   or more bands join documents into loose groups, which hold most links.
3. A group is cut into blocks of bounded size and documents within a block are linked
   exactly. Some documents, the pivots, are in all blocks of their group and so connect
   what the blocks find.
4. Documents of a cut group that its largest component did not take in, usually few, are
   compared with all blocks of their group. So are those of a band bucket that several
   groups meet in: where many documents resemble each other a little, two near-duplicates
   may have a different smallest document in every bucket and so be in no common group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.words import consecutive_groups, mix, split_words, window_hashes, word_hashes
from eventide.session import scratch_path, table_path

BANDS, ROWS = 50, 6
MANTISSA_BITS = 10
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 2_000_000
PIVOTS = 32
ESTIMATE_MARGIN = 0.15  # over six standard deviations of the estimate at 0.8
_SLICE = 1 << 15


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``width`` words, A-Z in lower case.

    A text with fewer words, but not none, is one shingle.
    """
    words = split_words(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
                        if text else text)
    hashes = word_hashes(words)
    return np.unique(window_hashes(hashes, min(width, len(words)))) if words else hashes


def registers(sets: list[np.ndarray], count: int = BANDS * ROWS) -> np.ndarray:
    """``count`` 16-bit registers for each non-empty set: leading zeros, then mantissa bits.

    A minimum turned into a floating-point number has both as its exponent and fraction.
    """
    seeds = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((len(sets), count), np.uint16)
    first = 0
    while first < len(sets):
        last, size = first + 1, len(sets[first])
        while last < len(sets) and size + len(sets[last]) <= _SLICE:
            size += len(sets[last])
            last += 1
        values = np.concatenate(sets[first:last])
        starts = np.cumsum([0, *map(len, sets[first:last - 1])])
        for i, seed in enumerate(seeds):
            least = np.minimum.reduceat(values * seed, starts)
            bits = (least.astype(np.float64) + 1.0).view(np.uint64)
            out[first:last, i] = (bits >> np.uint64(52 - MANTISSA_BITS)).astype(np.uint16)
        first = last
    return out


def estimate_jaccard(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Estimated similarity of register rows ``a`` to ``b``, corrected for chance collisions.

    Two different minima share a register if they fall into one cell, whose width is on
    average 0.72 / 2**mantissa_bits of the value: for sets of n and m shingles that
    happens with probability 0.72 / 2**mantissa_bits * n * m / (n + m)**2.
    """
    chance = 0.7213 / (1 << MANTISSA_BITS) * size_a * size_b / (size_a + size_b) ** 2
    equal = (a == b).mean(axis=-1)
    return np.clip((equal - chance) / (1 - chance), 0.0, 1.0)


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n_shingles, digest, bands)`` per row: the digest identifies the word sequence."""
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch = whole.iloc[at:at + 512]
                sets = [shingle_set(t, width) for t in batch["text"]]
                full = [i for i, s in enumerate(sets) if len(s)]
                digests: list[bytes | None] = [None] * len(sets)
                bands: list[np.ndarray | None] = [None] * len(sets)
                if full:
                    rows = registers([sets[i] for i in full]).astype(np.uint64).reshape(len(full), BANDS, ROWS)
                    keys = np.zeros((len(full), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                    for i in range(ROWS):
                        keys = mix(keys * np.uint64(0x2545F4914F6CDD1D) + rows[:, :, i] + np.uint64(1))
                    for i, row in zip(full, keys.view(np.int64)):
                        words = b" ".join(split_words(batch["text"].iloc[i])).lower()
                        digests[i], bands[i] = hashlib.blake2b(words, digest_size=16).digest(), row
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "n_shingles": [len(s) for s in sets],
                                    "digest": digests, "bands": bands})

    return docs.select("doc_id", "text").mapInPandas(
        make, "doc_id long, n_shingles long, digest binary, bands array<long>")


def link_block(texts: list[str], nodes: np.ndarray, labels: np.ndarray, probes: np.ndarray, width: int,
               percent: int) -> Iterator[tuple[int, int]]:
    """Links that join documents of one block into their components, found exactly.

    ``labels`` are the components known so far and ``probes`` marks the documents to compare
    with all others. Overlaps of one document
    with the whole block are counted in one pass over the block's shingles. Documents that
    are already in one component are not compared again, nor is a document whose estimates
    show no other component near it. In small blocks counting costs less than estimates.
    """
    sets = [shingle_set(t, width) for t in texts]
    sizes = np.array([len(s) for s in sets], np.int64)
    rows = registers(sets) if len(sets) > BANDS * ROWS else None
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    label = np.unique(labels, return_inverse=True)[1]
    marked = np.zeros(int(tokens.max()) + 1, np.int64)
    for i in np.flatnonzero(probes).tolist():
        apart = np.flatnonzero(label != label[i])
        near = apart if rows is None else apart[
            estimate_jaccard(rows[apart], rows[i], sizes[apart], sizes[i]) >= percent / 100 - ESTIMATE_MARGIN]
        if not len(near):
            continue
        own = tokens[starts[i]:starts[i] + sizes[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[tokens], starts)
        marked[own] = 0
        for j in near[100 * shared[near] >= percent * (sizes[i] + sizes[near] - shared[near])].tolist():
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                yield int(nodes[i]), int(nodes[j])


def _links(members: DataFrame, keys: list[str], width: int, percent: int) -> DataFrame:
    """Exact links within the blocks that ``keys`` name; ``members`` has node, label, probe and text."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in consecutive_groups(batches, keys):
            found = list(link_block(block["text"].tolist(), block["node"].to_numpy(),
                                    block["label"].to_numpy(), block["probe"].to_numpy(), width, percent))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return (members.select(*keys, "node", "label", "probe", "text").repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(find, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked if ``100 * shared >= percent * united`` over their shingle sets.
    ``component_id`` is the smallest id reachable over links and ``kept`` marks the
    documents that carry it. Null and empty texts are linked with nothing. Rows that
    repeat an id are one document. A row without an id is linked with nothing and kept.
    """
    spark = docs.sparkSession
    written = lambda frame, name: _written(spark, frame, name)
    sketches = written(sketch(docs, width), "sketches")
    usable = sketches.where("doc_id is not null and digest is not null")
    nodes = usable.groupBy("digest").agg(F.min("doc_id").alias("node"))
    heads = usable.join(nodes, "digest").where("doc_id = node").dropDuplicates(["digest"])

    buckets = heads.select("node", F.explode("bands").alias("band"))
    leaders = buckets.groupBy("band").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = written(buckets.join(leaders, "band").select("band", "node", "leader"), "shared-bands")
    ties = (shared.where("node <> leader").groupBy("node", "leader")
            .agg(F.count(F.lit(1)).alias("shared")).where("shared > 1"))
    groups = connected_components(ties.select(F.col("node").alias("a"), F.col("leader").alias("b")))

    members = (heads.select("node", "n_shingles", "digest").join(shared.select("node").distinct(), "node")
               .join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")))
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS),
                        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    sizes = members.groupBy("group").agg(blocks, F.count(F.lit(1)).alias("n"))
    one_in = lambda n, salt: F.pmod(F.xxhash64("digest", F.lit(salt)), n)
    members = (members.join(sizes, "group")
               .select("node", "n_shingles", "group", "n", "blocks", one_in(F.col("blocks"), 0).alias("block"),
                       (one_in(F.ceil(F.col("n") / PIVOTS), 1) == 0).alias("pivot")).dropDuplicates(["node"]))
    texts = written(docs.select(F.col("doc_id").alias("node"), "text").where("doc_id is not null and text is not null")
                    .join(members, "node"), "group-texts")

    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)
    first = texts.where("n > 1").withColumn(
        "block", F.explode(F.when(F.col("pivot"), all_blocks).otherwise(F.array("block"))))
    first = first.withColumns({"label": F.col("node"), "probe": F.lit(True)})
    links = written(_links(first, ["group", "block"], width, percent), "links")

    linked = connected_components(links).withColumnRenamed("component", "linked")
    known = (texts.select("node", "n_shingles", "group", "blocks", "block").dropDuplicates(["node"])
             .join(linked, "node", "left").withColumn("label", F.coalesce("linked", "node")))
    met = shared.select("band", "node").join(known.select("node", "n_shingles", "group", "label"), "node")
    mixed = (met.groupBy("band").agg(blocks, F.min("group").alias("least"), F.max("group").alias("most"))
             .where("least <> most").select("band", "blocks"))
    across = met.join(mixed, "band").select(F.col("band").alias("group"), "node", "label", "blocks",
                                            F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"))
    cut = written(known.where("blocks > 1").select("group", "node", "label", "blocks", "block").union(across), "cut")
    largest = (cut.groupBy("group", "label").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("group").agg(F.max_by("label", F.struct("n", "label")).alias("largest")))
    cut = cut.join(largest, "group").withColumn("apart", F.col("label") != F.col("largest"))
    apart = cut.where("apart").withColumn("probe_block", F.col("block"))
    probes = apart.withColumns({"block": F.explode(all_blocks), "probe": F.lit(True)})
    others = (cut.join(apart.select("group", "probe_block").distinct(), "group")
              .where("not apart or block <> probe_block").withColumn("probe", F.lit(False)))
    asked = probes.unionByName(others).join(texts.select("node", "text"), "node")
    late = _links(asked, ["group", "block", "probe_block"], width, percent)

    components = connected_components(links.union(late))
    found = nodes.join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("found"))
    same = sketches.join(found, "digest", "left")
    reached = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return same.select("doc_id", "n_shingles", reached.alias("component_id"),
                       F.coalesce(F.col("doc_id") == reached, F.lit(True)).alias("kept"))


def _written(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared checkpoint folder and read back."""
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.parquet(path)


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the near-duplicates of a kept document; see :func:`near_duplicates`.

    Of rows that repeat both id and text one stays.
    """
    dropped = near_duplicates(docs, width, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def run_document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of two words at 80 %."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), width=2)
