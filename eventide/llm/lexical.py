"""Ranked lexical search, reversed: a few items are the queries, all documents stream past them.

An index over all documents would have to be built, stored and read for a few searches. Here
the items are indexed instead, and every document is a query against them:

1. Each text is read once. What stays of it is its number of terms and how often it holds the
   terms that items have; a written table of those counts serves the next two steps.
2. Spark sums the document frequencies and the corpus' size from it.
3. The inverted index of the items' terms is broadcast. The term counts stream through it, and
   each task keeps a heap of the best documents per item. Spark merges the heaps.

Items are searched in blocks with a limited number of terms, so index and heaps stay small
however many items there are.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n
from eventide.session import materialize, table_path

BEST = 10
BLOCK_TERMS = 2_000_000      # terms of the items that are searched at once, repeats included
LENGTH_PERCENT = 75          # how much a document's length counts
SCALE = 1_000_000_000
DOCS_AT_ONCE = 256
LANES = 64                   # heaps of one item are merged in so many parts first

# Terms are runs of digits, letters and all characters outside ASCII.
_TERM_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """A text's terms as UTF-8, with A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_TERM_BYTES).split() if text else []


def term_weight(documents: int, frequency: int) -> int:
    """Weight of a term that ``frequency`` of ``documents`` documents hold."""
    return math.floor(1000 * math.log((2.0 * documents + 2) / (2.0 * frequency + 1)))


def index_items(items: list[Mapping[int, int]], weights: np.ndarray) -> dict[str, np.ndarray]:
    """The items that hold each numbered term, and what one full share of it adds to their score."""
    places = sorted((term, item, count) for item, found in enumerate(items) for term, count in found.items())
    term, item, count = np.array(places, np.int64).reshape(-1, 3).T
    return {"item": item.copy(), "gain": weights[term] * count,
            "starts": np.searchsorted(term, np.arange(len(weights) + 1)), "items": np.array(len(items))}


def add_scores(index: Mapping[str, np.ndarray], docs: np.ndarray, found: np.ndarray, shares: np.ndarray,
               count: int) -> np.ndarray:
    """Scores of ``count`` documents for all items; document ``docs[i]`` has ``shares[i]`` of term ``found[i]``."""
    items, starts = int(index["items"]), index["starts"][found]
    sizes = index["starts"][found + 1] - starts
    owner = np.repeat(np.arange(len(found)), sizes)
    places = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes)
    out = np.zeros(count * items, np.int64)
    np.add.at(out, docs[owner] * items + index["item"][places], shares[owner] * index["gain"][places])
    return out.reshape(count, items)


def count_terms(docs: DataFrame, vocabulary: Mapping[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, counts)``: each document's number of terms, and how often it holds
    those of ``vocabulary``, by number. Documents without any term are left out."""
    known = docs.sparkSession.sparkContext.broadcast(dict(vocabulary))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = known.value.get
        for whole in batches:
            for at in range(0, len(whole), DOCS_AT_ONCE):
                rows = []
                for doc, text in whole.iloc[at:at + DOCS_AT_ONCE].itertuples(index=False):
                    words = terms(text)
                    if words:
                        found = Counter(map(number, words))
                        found.pop(None, None)
                        rows.append((doc, len(words), list(found), list(found.values())))
                yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    return (docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
            .mapInPandas(count, "doc_id long, n long, terms array<int>, counts array<int>"))


def _search_block(docs: DataFrame, items: list, best: int) -> DataFrame:
    """The ``best`` documents for each ``(item number, text)``, with their scores."""
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    found = [Counter(vocabulary.setdefault(word, len(vocabulary)) for word in terms(text)) for _, text in items]
    counted = materialize(count_terms(docs, vocabulary))
    size = counted.agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("terms")).first()
    documents, all_terms = size["documents"], size["terms"] or 0
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, holders in counted.select(F.explode("terms")).groupBy("col").count().collect():   # one row per term of the items
        frequency[term] = holders
    weights = np.array([term_weight(documents, holders) for holders in frequency.tolist()], np.int64)
    index = spark.sparkContext.broadcast(index_items(found, weights))
    numbers = [number for number, _ in items]

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heaps: list[list[tuple[int, int]]] = [[] for _ in numbers]
        least = np.ones(len(numbers), np.int64)      # the score a document must reach to be kept
        at_once = max(1, min(DOCS_AT_ONCE, BLOCK_TERMS // max(1, len(numbers))))
        for whole in batches:
            for at in range(0, len(whole), at_once):
                batch = whole.iloc[at:at + at_once]
                held = batch["terms"].map(len).to_numpy(np.int64)
                if not held.sum():
                    continue
                owner = np.repeat(np.arange(len(batch)), held)
                times = np.concatenate(batch["counts"].to_list()).astype(np.int64)
                length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * batch["n"].to_numpy(np.int64) * documents // all_terms
                shares = SCALE * times // (1000 * times + 8 * length[owner])
                scores = add_scores(index.value, owner, np.concatenate(batch["terms"].to_list()), shares, len(batch))
                ids = batch["doc_id"].to_numpy(np.int64)
                for doc, item in np.argwhere(scores >= least).tolist():
                    heap, entry = heaps[item], (int(scores[doc, item]), -int(ids[doc]))
                    if len(heap) < best:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == best:
                        least[item] = heap[0][0]
        rows = [(numbers[item], -doc, score) for item, heap in enumerate(heaps) for score, doc in heap]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"])

    heaps = counted.mapInPandas(rank, "item long, doc_id long, score long")
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    merged = top_n(heaps.withColumn("lane", F.spark_partition_id() % LANES), ["item", "lane"], order, best)
    return top_n(merged.drop("lane", "rank"), ["item"], order, best)


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``best`` documents for every row of ``items``.

    A score sums, over the item's terms with repeats, the term's weight times a share that
    grows with its count in the document and shrinks with the document's length. Equal scores
    rank by ``doc_id``. Documents that share no term with an item are not listed. Null texts
    have no terms, documents without an id take no part, repeated documents rank one by one.
    Items that share an id and text are one item; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = items.select("item_id", "text").where("text is not null").distinct()
    numbered = materialize(texts.withColumn("item", F.monotonically_increasing_id()))
    size = numbered.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // (2 * BLOCK_TERMS) + 1                        # a term and what parts it take two bytes at least
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for number in range(blocks):
        rows = numbered.where(block == number).select("item", "text").collect()
        ranked = _search_block(docs, [tuple(row) for row in rows], best)
        found = ranked if found is None else found.unionByName(ranked)
    return found.join(numbered.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def run_item_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(spark.read.parquet(table_path(tables_dir, "documents")),
                          spark.read.parquet(table_path(tables_dir, "benchmark")))
