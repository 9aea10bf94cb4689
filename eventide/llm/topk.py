"""Exact top-k search by inner product, one term at a time.

Vectors are sparse rows of whole weights by term. A block of candidates is turned into
postings: for each term, which candidates have it and with what weight. A query walks its own
terms and scatters ``query weight * posting weight`` into a dense array of scores, one place
per candidate. After its last term the array holds exact scores, from which a partial
selection takes the best k. Blocks of candidates and of queries meet pairwise, so a task never
holds more than one of each, and only k rows per query leave it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.session import table_path

LEVELS = 256
QUERY_STEP = 50
TOP = 5
CANDIDATES_PER_BLOCK, QUERIES_PER_BLOCK = 32_768, 8_192


def whole_weights(vector: Column, levels: int = LEVELS) -> Column:
    """``floor(levels * x)`` of each component, as longs."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * levels))


def is_searchable(vector: Column) -> Column:
    """True for vectors that are not null and have only finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(finite(x), F.lit(False))), F.lit(False))


def postings(rows: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each term the candidates that have it, and their weights."""
    lengths = np.array([len(row) for row in rows], np.int64)
    row = np.repeat(np.arange(len(rows)), lengths)
    term = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    weight = np.concatenate(rows).astype(np.int64)
    row, term, weight = row[weight != 0], term[weight != 0], weight[weight != 0]
    order = np.argsort(term, kind="stable")
    cuts = np.searchsorted(term[order], np.arange(lengths.max(initial=0) + 1))
    return [(row[order[a:b]], weight[order[a:b]]) for a, b in zip(cuts, cuts[1:])]


def top_of_block(queries: pd.DataFrame, candidates: pd.DataFrame, top: int) -> pd.DataFrame:
    """The best ``top`` candidates of a block for each query: ``query_id, vec_id, score``.

    A candidate with the query's own id is skipped; equal scores go to the smaller id.
    """
    candidates = candidates.sort_values("vec_id")
    ids = candidates["vec_id"].to_numpy()
    by_term = postings(candidates["weights"].tolist())
    found = []
    for query, weights in zip(queries["vec_id"].tolist(), queries["weights"]):
        scores = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(weights[:len(by_term)]).tolist():
            rows, weight = by_term[term]
            if len(rows) == len(ids):
                scores += weights[term] * weight
            else:
                scores[rows] += weights[term] * weight
        others = np.ones(len(ids), bool)
        others[np.searchsorted(ids, query, "left"):np.searchsorted(ids, query, "right")] = False
        place = np.flatnonzero(others)
        if len(place) > top:
            least = np.partition(scores[place], -top)[-top]
            better = place[scores[place] > least]
            place = np.append(better, place[scores[place] == least][:top - len(better)])
        found.append((np.full(len(place), query), ids[place], scores[place]))
    if not found:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def exact_top(queries: DataFrame, candidates: DataFrame, top: int = TOP) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``top`` best candidates of every query.

    Both sides have ``vec_id`` and ``weights``, an array of longs in which a missing end
    counts as zeros. Rows without an id take no part. A query never finds rows with its own
    id; repeated query rows are answered once, repeated candidates are found as often as
    they occur. A query with fewer candidates gets all of them.
    """
    sides = [side.select("vec_id", "weights").where("vec_id is not null") for side in (queries.distinct(), candidates)]
    blocks = [max(1, -(-side.count() // size)) for side, size in zip(sides, (QUERIES_PER_BLOCK, CANDIDATES_PER_BLOCK))]
    own = [F.pmod(F.xxhash64("vec_id", "weights"), F.lit(n)) for n in blocks]
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in blocks]
    asked = sides[0].withColumn("q", own[0]).withColumn("c", every[1])
    given = sides[1].withColumn("c", own[1]).withColumn("q", every[0])
    best = asked.groupBy("q", "c").cogroup(given.groupBy("q", "c")).applyInPandas(
        lambda a, b: top_of_block(a, b, top), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")


def run_vector_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by integer inner product."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).where(is_searchable(F.col("embedding")))
    weights = vectors.select("vec_id", whole_weights(F.col("embedding")).alias("weights"))
    return exact_top(weights.where(F.col("vec_id") % QUERY_STEP == 0), weights)
