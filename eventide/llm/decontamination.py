"""Benchmark passages in training documents, found with suffix arrays over the training text.

The training text is cut into shards of whole documents. Each shard gets a suffix array: the
places where a benchmark passage could start, sorted by the words that follow. Every suffix
of every benchmark text is then looked up by binary search, which gives all places where it
occurs. Neighbouring hits join into the longest verbatim matches.

A passage can stand in thousands of documents and in thousands of benchmark texts at once.
Hits therefore name a window, not every text that has it; texts are looked at in slices of
bounded size, and a stretch of a document is kept once, whichever texts share it.

Words are compared as numbers in the benchmark's own vocabulary. A word outside it ends any
match, so suffixes that reach such a word too early are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import materialize, table_path

WINDOW_WORDS = 10
SHARD_WORDS = 1_000_000
PART_WORDS = 2_000_000       # of the benchmark, searched for at once
ENTRIES_AT_ONCE = 1_000_000  # pairs of a document's place and a benchmark text's, or names of texts, in memory

# Bytes that are no part of a word become spaces; A-Z become a-z.
_WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                    for b in range(256))


def benchmark_words(text: str | None) -> list[bytes]:
    """Lower-case runs of digits, letters and everything outside ASCII."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() if text else []


class Suffixes(NamedTuple):
    """Distinct windows of a part of the benchmark, ready for binary search.

    ``low`` and ``high`` are the smallest and largest keys that begin with a window's words,
    ``lengths`` its word count. The texts that have window ``w`` and its places in them are
    ``texts[first[w]:first[w + 1]]`` and ``places[first[w]:first[w + 1]]``.
    """
    vocabulary: dict[bytes, int]
    width: int
    shortest: int
    low: np.ndarray
    high: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    texts: np.ndarray
    places: np.ndarray


def suffixes(texts: Iterable[Sequence[bytes]], width: int) -> Suffixes:
    """The windows of ``width`` words of each text; a shorter text is one window."""
    vocabulary: dict[bytes, int] = {}
    gap = np.zeros(width, np.uint32)
    numbers = []
    for words in texts:
        numbers += [np.array([vocabulary.setdefault(word, len(vocabulary) + 1) for word in words], np.uint32), gap]
    sizes = np.array([len(words) for words in numbers[::2]], np.int64)
    text, place = _spread(np.zeros(len(sizes), np.int64), np.maximum(1, sizes - width + 1))
    rows = np.lib.stride_tricks.sliding_window_view(np.concatenate(numbers), width)[
        (np.cumsum(sizes + width) - sizes - width)[text] + place].astype(">u4")
    keys = _keys(rows)
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    rows = rows[order[first]]
    lengths = np.minimum(sizes, width)[text[order[first]]]
    high = np.where(np.arange(width) < lengths[:, None], rows, 0xFFFFFFFF).astype(">u4")
    return Suffixes(vocabulary, width, int(lengths.min()), _keys(rows), _keys(high), lengths,
                    np.append(first, len(order)), text[order], place[order])


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian numbers as byte strings, which sort in the same order."""
    return np.ascontiguousarray(rows).view(f"S{4 * rows.shape[1]}").ravel()


def _spread(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of ``counts`` numbers from ``first``: each number's range, and the number."""
    which = np.repeat(np.arange(len(counts)), counts)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + first[which]


class Hits(NamedTuple):
    """Where windows begin in a shard, in order of ``start``; document ``d`` begins at ``documents[d]``."""
    documents: np.ndarray
    start: np.ndarray
    window: np.ndarray


def search_shard(shard: Sequence[Sequence[bytes]], wanted: Suffixes) -> Hits:
    """Every place of a shard's documents at which a window of the benchmark begins."""
    gap = np.zeros(wanted.width, np.uint32)
    numbers = [gap]
    for words in shard:
        numbers += [np.fromiter((wanted.vocabulary.get(word, 0) for word in words), np.uint32, len(words)), gap]
    documents = np.cumsum([wanted.width, *(len(words) + wanted.width for words in shard)])
    text = np.concatenate(numbers)
    stops = np.flatnonzero(text == 0)
    places = np.flatnonzero(text)
    places = places[stops[np.searchsorted(stops, places)] - places >= wanted.shortest]
    array = _keys(np.lib.stride_tricks.sliding_window_view(text, wanted.width)[places].astype(">u4"))
    order = np.argsort(array, kind="stable")
    array, places = array[order], places[order]

    left = np.searchsorted(array, wanted.low, "left")
    window, at = _spread(left, np.searchsorted(array, wanted.high, "right") - left)
    order = np.argsort(places[at], kind="stable")
    return Hits(documents, places[at][order], window[order])


def longest_matches(hits: Hits, wanted: Suffixes) -> np.ndarray:
    """Rows ``(start, stop, text, place)``: the stretches of a shard that equal a stretch of a
    benchmark text and lie in no longer one. ``text`` is the first text that has the stretch.

    Hits are taken in slices with ``ENTRIES_AT_ONCE`` places in benchmark texts. A match that
    reaches the end of a slice goes on in the next one.
    """
    counts = np.diff(wanted.first)[hits.window]
    total = np.cumsum(counts)
    full = np.searchsorted(total, np.arange(ENTRIES_AT_ONCE, total[-1] if len(total) else 0, ENTRIES_AT_ONCE))
    cuts = np.unique([0, *np.searchsorted(hits.start, hits.start[full]), len(hits.start)])
    found = [np.empty((0, 4), np.int64)]
    text, place, start, last, stop = np.empty((5, 0), np.int64)
    for a, b in zip(cuts, cuts[1:]):
        hit, at = _spread(wanted.first[hits.window[a:b]], counts[a:b])
        begins = hits.start[a:b][hit]
        ends = begins + wanted.lengths[hits.window[a:b]][hit]
        text, place = np.append(text, wanted.texts[at]), np.append(place, wanted.places[at])
        start, last, stop = np.append(start, begins), np.append(last, begins), np.append(stop, ends)
        order = np.lexsort((start, start - place, text))
        text, place, start, last, stop = (x[order] for x in (text, place, start, last, stop))
        opens = np.append(True, (np.diff(text) != 0) | (np.diff(start - place) != 0) | (start[1:] - last[:-1] != 1))
        closes = np.append(opens[1:], True)
        text, place, start, last, stop = text[opens], place[opens], start[opens], last[closes], stop[closes]
        over = (last < hits.start[b - 1]) | (b == len(hits.start))
        found.append(_outermost(np.stack([start, stop, text, place], axis=1)[over]))
        text, place, start, last, stop = (x[~over] for x in (text, place, start, last, stop))
    return _outermost(np.concatenate(found))


def _outermost(matches: np.ndarray) -> np.ndarray:
    """Matches whose stretch lies in no other's, in order; of equal stretches the first text's."""
    start, stop, text, place = matches.T
    matches = matches[np.lexsort((place, text, -stop, start))]
    reach = np.maximum.accumulate(matches[:, 1])
    return matches[np.append(True, reach[1:] > reach[:-1])[:len(matches)]]


def matched_texts(hits: Hits, wanted: Suffixes) -> Iterator[np.ndarray]:
    """For each document of a shard the numbers of the benchmark texts it shares a window with."""
    cuts = np.searchsorted(hits.start, hits.documents)
    known, texts = b"", np.empty(0, np.int64)
    for a, b in zip(cuts, cuts[1:]):
        windows = np.unique(hits.window[a:b])
        if windows.tobytes() != known:      # copies and shared openings often follow one another
            known = windows.tobytes()
            texts = np.unique(wanted.texts[_spread(wanted.first[windows], np.diff(wanted.first)[windows])[1]])
        yield texts


def _parts(benchmark: DataFrame) -> Iterator[dict[tuple[bytes, ...], list[str | None]]]:
    """Distinct benchmark texts with their ids, in parts of bounded size."""
    part: dict[tuple[bytes, ...], list[str | None]] = {}
    size = 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = tuple(benchmark_words(text))
        if words:
            part.setdefault(words, []).append(item)
            size += len(words)
        if size >= PART_WORDS:
            yield part
            part, size = {}, 0
    if part:
        yield part


_FOUND = "matches array<struct<item_id:string,item_start:int,start:int,length:int>>, items array<string>"


def _shards(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of whole documents, in shards that end once they have ``SHARD_WORDS``."""
    shard: list[list[bytes]] = []
    size = 0
    for text in texts:
        shard.append(benchmark_words(text))
        size += len(shard[-1])
        if size >= SHARD_WORDS:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _search(docs: DataFrame, part: dict[tuple[bytes, ...], list[str | None]], width: int) -> DataFrame:
    """``docs`` with what a part of the benchmark adds to ``matches`` and ``items``."""
    shared = docs.sparkSession.sparkContext.broadcast((list(part.values()), tuple(suffixes(part, width))))

    def describe(shard: list[list[bytes]]) -> Iterator[tuple[list[dict], list[str]]]:
        ids, wanted = shared.value[0], Suffixes(*shared.value[1])
        hits = search_shard(shard, wanted)
        matches = longest_matches(hits, wanted)
        cuts = np.searchsorted(matches[:, 0], hits.documents)
        for first, a, b, texts in zip(hits.documents.tolist(), cuts, cuts[1:], matched_texts(hits, wanted)):
            yield ([{"item_id": ids[text][0], "item_start": place, "start": start - first, "length": stop - start}
                    for start, stop, text, place in matches[a:b].tolist()],
                   sorted({name for text in texts.tolist() for name in ids[text] if name is not None}))

    def rows(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in _shards(batch):
                held, size = [], 0
                for row in describe(shard):
                    held.append(row)
                    size += len(row[0]) + len(row[1])
                    if size >= ENTRIES_AT_ONCE:
                        yield pd.DataFrame(held, columns=["matches", "items"])
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held, columns=["matches", "items"])

    found = F.pandas_udf(rows, _FOUND)
    return docs.withColumn("_found", found("text")).select(
        *[c for c in docs.columns if c not in ("matches", "items")],
        F.concat("matches", "_found.matches").alias("matches"),
        F.array_sort(F.array_union("items", "_found.items")).alias("items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``matches`` and ``items``; columns of these names are replaced.

    ``matches`` are the longest verbatim matches of at least ``width`` words with a benchmark
    text, or with the whole of a shorter text: where they lie in both, counted in words. A
    stretch that many texts share is listed once, with one of them; a stretch inside a longer
    match is not listed. ``items`` are the distinct ids of all texts matched, as strings in
    order. Null and empty texts match nothing; a benchmark text without an id matches but is
    not named.

    A benchmark of over ``PART_WORDS`` words is searched for part by part: each part is small
    enough to send to all tasks, and the documents are written in between. Each part lists its
    own longest matches.
    """
    none = lambda column: F.array().cast(_FOUND.split(", ")[column].split(" ", 1)[1])
    docs = docs.withColumns({"matches": none(0), "items": none(1)})
    for number, part in enumerate(_parts(benchmark)):
        docs = _search(materialize(docs) if number else docs, part, width)
    return docs


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without those that share a passage of ``width`` words with the benchmark."""
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    return find_contamination(rows, benchmark, width).where(F.size("matches") == 0).select("row.*")


def run_document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words, those inside benchmark passages, and the texts they are from."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    n_words = F.pandas_udf(lambda texts: pd.Series([len(benchmark_words(t)) for t in texts], dtype="int64"), "long")
    hit = F.array_distinct(F.flatten(F.transform(
        "matches", lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1))))
    return found.select("doc_id", n_words("text").alias("n_words"), F.size(hit).cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("matches") > 0).alias("contaminated"))
