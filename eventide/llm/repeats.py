"""Removal of long passages that an earlier document already has, by super-k-mers.

A window is a fixed number of consecutive words. The minimiser of a window is the smallest
hash among its short word runs. Neighbouring windows mostly share it, so a whole stretch of
them travels as one packed string to the bucket of their minimiser: about three times the
text is moved instead of fifty times. Equal windows have equal minimisers and meet in one
bucket, where sorting shows which document has each window first.

Passages found in very many documents would overload the bucket of their minimiser. The few
minimisers with over a thousandth of all strings are therefore counted first; their windows
go one by one through an aggregation that combines equal windows before the shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import consecutive_groups, mix, split_words, text_hashes, window_hashes, word_hashes
from eventide.session import scratch_path, table_path

WINDOW_WORDS = 50
MINIMISER_WORDS = 8
STRINGS_PER_BUCKET = 8000
HOT_SHARE, HOT_LEAST = 1000, 1000
PACKED_BYTES = 48 << 20
_SECOND = np.uint64(0xD6E8FEB86659FD93)


def super_kmers(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows with one minimiser: ``(minimisers, first windows, ends)``.

    ``hashes`` are the word hashes of a document; windows are numbered by their first word.
    """
    runs = window_hashes(hashes, min(MINIMISER_WORDS, width))
    windows = len(hashes) - width + 1
    if windows <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    per_window = len(runs) - windows + 1
    least, size = runs, 1
    while 2 * size <= per_window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:windows], least[per_window - size:per_window - size + windows])
    cuts = np.flatnonzero(least[1:] != least[:-1]) + 1
    starts = np.concatenate([[0], cuts])
    return least[starts].view(np.int64), starts, np.append(cuts, windows)


def window_keys(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that identify each window, as two signed 64-bit columns."""
    return (window_hashes(hashes, width).view(np.int64),
            window_hashes(mix(hashes ^ _SECOND), width).view(np.int64))


def _minimisers(docs: DataFrame, width: int) -> tuple[list[int], int]:
    """Minimisers with over a thousandth of all strings that share theirs, at most a thousand,
    and the number of all strings."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [super_kmers(word_hashes(split_words(text)), width)[0] for text in batch["text"]]
            values, counts = np.unique(np.concatenate([np.empty(0, np.int64), *found]), return_counts=True)
            yield pd.DataFrame({"minimiser": values, "n": counts})
            yield pd.DataFrame({"minimiser": pd.array([None], "Int64"), "n": [counts.sum()]})

    path = scratch_path(docs.sparkSession, "minimisers")
    (docs.select("text").mapInPandas(count, "minimiser long, n long")
     .groupBy("minimiser").agg(F.sum("n").alias("n")).where("n > 1 or minimiser is null").write.parquet(path))
    counts = docs.sparkSession.read.parquet(path)
    shared, strings = (value or 0 for value in counts.agg(
        F.sum(F.when(F.col("minimiser").isNotNull(), F.col("n"))), F.sum(F.when(F.col("minimiser").isNull(), F.col("n")))).first())
    hot = counts.where(F.col("minimiser").isNotNull() & (F.col("n") > max(shared // HOT_SHARE, HOT_LEAST)))
    return [row[0] for row in hot.select("minimiser").collect()], strings


def _pack(pieces: list[tuple[int, int, int, bytes]]) -> bytes:
    """Strings with their document, text key and first window, compressed together."""
    docs, keys, starts, texts = zip(*pieces)
    head = np.array([len(pieces), *docs, *keys, *starts], "<i8").tobytes()
    return zstandard.ZstdCompressor(level=3).compress(head + b"\n".join(texts))


def _unpack(blob: bytes) -> tuple[np.ndarray, bytes]:
    """Documents, text keys and first windows as three rows, and the strings, one per line."""
    data = zstandard.ZstdDecompressor().decompress(blob)
    count = int.from_bytes(data[:8], "little")
    head = np.frombuffer(data, "<i8", 3 * count, 8).reshape(3, count)
    return head, data[8 * (3 * count + 1):]


def _repeats_in_bucket(blobs: list[bytes], width: int) -> pd.DataFrame:
    """Word ranges whose windows start in a document with a smaller id, by sorting all windows."""
    heads, texts = zip(*map(_unpack, blobs))
    docs, keys, starts = np.concatenate(heads, axis=1)
    text = b"\n".join(texts)
    first, second = window_keys(text_hashes(text), width)
    breaks = np.frombuffer(text, np.uint8)
    breaks = np.append(breaks[(breaks == 32) | (breaks == 10)], 10)
    last = np.flatnonzero(breaks == 10)
    before = np.append(0, last[:-1] + 1)
    windows = last - before + 2 - width
    piece = np.repeat(np.arange(len(docs)), windows)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = before[piece] + place
    first, second, owner = first[at], second[at], docs[piece]
    order = np.argsort(first)
    alike = np.diff(first[order]) == 0
    order = order[np.append(alike, False) | np.append(False, alike)]  # all others are the only ones of their kind
    order = order[np.lexsort((owner[order], second[order], first[order]))]
    repeated = np.zeros(len(piece), bool)
    if len(order):
        new = np.append(True, (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0))
        repeated[order] = owner[order] > owner[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    hit = np.flatnonzero(repeated)
    if not len(hit):
        return pd.DataFrame({"doc_id": [], "text_key": [], "start": [], "end": []}, dtype="int64")
    opens = np.append(True, (np.diff(hit) != 1) | (np.diff(piece[hit]) != 0))
    closes = np.append(opens[1:], True)
    from_, to = hit[opens], hit[closes]
    return pd.DataFrame({"doc_id": docs[piece[from_]], "text_key": keys[piece[from_]],
                         "start": starts[piece[from_]] + place[from_],
                         "end": starts[piece[to]] + place[to] + width})


def repeated_ranges(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, text_key, start, end)``: word ranges covered by windows of earlier documents.

    ``docs`` has ``doc_id, text, text_key``. A range may be cut into several that touch or
    overlap. Documents with fewer words than a window have none.
    """
    hot, strings = _minimisers(docs, width)
    hot, buckets = np.array(sorted(hot), np.int64), strings // STRINGS_PER_BUCKET + 1

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packed: dict[int, list] = defaultdict(list)
        size = 0
        for batch in batches:
            for doc, key, text in zip(batch["doc_id"].tolist(), batch["text_key"].tolist(), batch["text"]):
                words = split_words(text)
                minimisers, starts, ends = super_kmers(word_hashes(words), width)
                cold = ~np.isin(minimisers, hot)
                for bucket, start, end in zip((minimisers[cold] % buckets).tolist(), starts[cold].tolist(),
                                              ends[cold].tolist()):
                    piece = b" ".join(words[start:end + width - 1])
                    packed[bucket].append((doc, key, start, piece))
                    size += len(piece)
                if size > PACKED_BYTES:
                    yield pd.DataFrame({"bucket": list(packed), "blob": [_pack(p) for p in packed.values()]})
                    packed, size = defaultdict(list), 0
        if packed:
            yield pd.DataFrame({"bucket": list(packed), "blob": [_pack(p) for p in packed.values()]})

    def receive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bucket in consecutive_groups(batches, ["bucket"]):
            yield _repeats_in_bucket(bucket["blob"].tolist(), width)

    def send_hot(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, key, text in zip(batch["doc_id"].tolist(), batch["text_key"].tolist(), batch["text"]):
                hashes = word_hashes(split_words(text))
                minimisers, starts, ends = super_kmers(hashes, width)
                picked = np.isin(minimisers, hot)
                if picked.any():
                    first, second = window_keys(hashes, width)
                    at = np.flatnonzero(np.repeat(picked, ends - starts))
                    yield pd.DataFrame({"first": first[at], "second": second[at], "doc_id": doc, "text_key": key,
                                        "start": at})

    ranges = "doc_id long, text_key long, start long, end long"
    found = (docs.mapInPandas(send, "bucket long, blob binary").repartition("bucket").sortWithinPartitions("bucket")
             .mapInPandas(receive, ranges))
    if len(hot):
        path = scratch_path(docs.sparkSession, "hot-windows")
        docs.mapInPandas(send_hot, "first long, second long, doc_id long, text_key long, start long").write.parquet(path)
        windows = docs.sparkSession.read.parquet(path)
        earliest = windows.groupBy("first", "second").agg(F.min("doc_id").alias("earliest"))
        late = windows.join(earliest, ["first", "second"]).where("doc_id > earliest")
        found = found.union(late.select("doc_id", "text_key", "start", F.col("start") + width))
    return found


def covered(length: int, ranges: list | np.ndarray | None) -> np.ndarray:
    """Which of ``length`` words lie in any of the ``(start, end)`` ranges."""
    steps = np.zeros(length + 1, np.int64)
    for start, end in ranges if ranges is not None else ():
        steps[start] += 1
        steps[end] -= 1
    return np.cumsum(steps)[:length] > 0


def remove_repeats(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)`` for every row of ``docs``.

    Each word covered by a window of ``width`` words that also starts in a document with a
    smaller id is removed; what is left is joined by single spaces. Windows are judged on
    the texts as given. Null texts have no words. Rows without an id keep all their words
    and take none from others; rows that share an id take none from each other.
    """
    rows = docs.select("doc_id", "text").withColumn("text_key", F.xxhash64("text"))
    found = repeated_ranges(rows.where("doc_id is not null and text is not null"), width)
    ranges = found.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "end")).alias("ranges"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [split_words(text) for text in batch["text"]]
            gone = [covered(len(w), [(r["start"], r["end"]) for r in given] if given is not None else None)
                    for w, given in zip(words, batch["ranges"])]
            kept = [b" ".join([word for word, drop in zip(w, g.tolist()) if not drop] if g.any() else w)
                    .decode("utf-8", "surrogatepass") for w, g in zip(words, gone)]
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "n_words": list(map(len, words)),
                                "n_removed": [int(g.sum()) for g in gone], "kept_text": kept})

    return (rows.join(ranges, ["doc_id", "text_key"], "left").select("doc_id", "text", "ranges")
            .mapInPandas(keep, "doc_id long, n_words long, n_removed long, kept_text string"))


def run_document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    left = remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
