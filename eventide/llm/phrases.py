"""Phrases whose words stand together more often than chance explains.

The corpus is cut into shards of a million words, and Spark sums what the shards count:

1. Each shard hashes every phrase up to the longest allowed, and the corpus counts the hashes. A
   phrase whose hash is too rare is too rare itself. That settles nearly all phrases for about a
   byte each, without sending their words.
2. Pairs of neighbours that are too rare part the text like a full stop. An FM-index over what is
   left of a shard extends all phrases by one word at a time, up to the longest allowed.
3. The counts of phrases whose hash is frequent are summed over the shards, which makes them exact.

Only rows of one shard, or one range of hashes, are ever in one task at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import mix, word_hashes
from eventide.operators.ranking import top_n
from eventide.session import materialize, scratch_path, table_path

LONGEST = 5                 # words of a phrase
LEAST = 100                 # occurrences of a phrase
LISTED = 2000               # phrases per language
SHARD_WORDS = 1_000_000
UNKNOWN_LANGUAGE = "und"
SHARDS_PER_TASK_LOG2 = 24
HASHES_PER_RANGE = 1 << 22  # phrases of one length whose hashes are counted together, on average
BYTES_PER_WORD = 6          # about; used to size the ranges

_FACTOR = np.uint64(0x2545F4914F6CDD1D)

# No text in UTF-8 holds the byte 255, so it can stand for what parts a text.
_PART = b"\xff"
_BYTES = bytes(32 if byte == 9 else 255 if byte in b".,;:!?\n\x0b\x0c\r" else byte for byte in range(256)).lower()


def split_parts(text: str | None) -> list[bytes]:
    """A text's words, with A-Z in lower case, and ``_PART`` where punctuation or a line break is."""
    if not text:
        return []
    return text.encode("utf-8", "replace").translate(_BYTES).replace(_PART, b" \xff ").split()


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers with equal bytes side by side; the upper ones are mostly zero and compress well."""
    return np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _coded(numbers: np.ndarray) -> bytes:
    """Ascending numbers as the steps between them: a byte each, after one of 255 for every 255."""
    steps = np.diff(numbers, prepend=0)
    ends = np.cumsum(steps // 255 + 1)
    data = np.full(ends[-1] if len(ends) else 0, 255, np.uint8)
    data[ends - 1] = steps % 255
    return data.tobytes()


def _decoded(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps < 255]


def _longer(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one word more, from those of the phrases and of the words."""
    return mix(hashes * _FACTOR + words)


def _hashed_words(langs: list[str], words: list[bytes]) -> np.ndarray:
    """The hash of each word number. ``words`` has the words of each language, parted by spaces."""
    first = [word_hashes([b"-" + lang.encode("utf-8", "replace")])[:1] for lang in langs]
    return np.concatenate([np.zeros(1, np.uint64), *[_longer(lang, word_hashes([known])) for lang, known in zip(first, words)]])


def read_shards(docs: DataFrame, longest: int, shard_words: int, width: int, ranges: int) -> DataFrame:
    """The corpus in shards, ``(shard, size, part, data, langs, words)``.

    A row of size 0 has the text as word numbers. They count from 1 through the ``words`` of each
    of the ``langs``; 0 parts pieces and documents. The other rows have the hashes of all phrases
    of ``size`` words that fall in one of the ``ranges``, each ``width`` wide.
    """
    columns = ["shard", "size", "part", "data", "langs", "words"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId() << SHARDS_PER_TASK_LOG2

        def fresh():
            numbers = count(1)
            return defaultdict(lambda: defaultdict(numbers.__next__, {_PART: 0}))

        def shard_rows(texts, known):
            known = {lang: words for lang, words in known.items() if len(words) > 1}     # else no words, only what parts them
            if not known:
                return
            order = np.concatenate([[0], *[np.fromiter(words.values(), np.int64, len(words))[1:] for words in known.values()]])
            numbers = np.empty(len(order), np.int32)
            numbers[order] = np.arange(len(order))
            text = numbers[np.concatenate(texts)]
            langs, words = list(known), [b" ".join(list(words)[1:]) for words in known.values()]
            yield pd.DataFrame([(shard, 0, 0, _packed(text), langs, words)], columns=columns)
            single = _hashed_words(langs, words)[text]
            hashes, inside = single, text != 0
            for size in range(1, longest + 1):
                places = np.sort((hashes[inside] % np.uint64(width * ranges)).astype(np.int64))
                cuts = np.searchsorted(places, np.arange(ranges + 1) * width)
                rows = [(shard, size, part, _coded(places[start:end] - part * width), None, None)
                        for part, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])) if end > start]
                if rows:
                    yield pd.DataFrame(rows, columns=columns)
                hashes = _longer(hashes[:-1], single[size:])
                inside = inside[:-1] & (text[size:] != 0)

        texts, size, known = [], 0, fresh()
        for batch in batches:
            for lang, text in batch.itertuples(index=False):
                words = split_parts(text)
                numbers = np.fromiter(map(known[lang].__getitem__, words), np.int32, len(words))
                texts += [numbers, np.zeros(1, np.int32)]
                size += len(words)
                if size >= shard_words:
                    yield from shard_rows(texts, known)
                    shard, texts, size, known = shard + 1, [], 0, fresh()
        if texts:
            yield from shard_rows(texts, known)

    return (docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)), "text")
            .mapInPandas(read, "shard long, size int, part int, data binary, langs array<string>, words array<binary>"))


def trim(text: np.ndarray, together: np.ndarray) -> np.ndarray:
    """``text`` parted wherever ``together`` is false, without words that stand alone.

    ``together[i]`` tells whether the words ``i`` and ``i + 1`` may share a phrase. The result
    starts with a 0 and has no two in a row.
    """
    together = together & (text[:-1] != 0) & (text[1:] != 0)
    kept = np.append(together, False) | np.append(False, together)
    parted = np.stack([np.where(kept, text, 0), np.append(np.where(together, -1, 0), 0)], 1).ravel()
    parted = np.append(0, parted[parted >= 0])
    return parted[np.append(True, (parted[1:] != 0) | (parted[:-1] != 0))]


class PhraseIndex:
    """An FM-index over the word numbers of a text, read backwards, so that phrases grow at their end.

    Rows are sorted by their first ``depth`` words only: that settles the borders of every
    phrase up to this length. The text starts with a 0, and 0 ends a phrase.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self.size = len(text)
        text = text[::-1].astype(np.int64)
        key, inside = text, text != 0
        for step in range(1, depth):
            following = np.where(inside, np.roll(text, -step), 0)
            key = (key if step == 1 else np.unique(key, return_inverse=True)[1]) << 32 | following
            inside = following != 0
        # The word after each row's phrase, and these words with their rows, sorted.
        self.after = np.roll(text, 1)[np.argsort(key, kind="stable")]
        self.places = np.sort(self.after * self.size + np.arange(self.size))

    def phrases(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1 on: the phrases and their counts."""
        words = np.empty((1, 0), np.int64)
        start, times = np.zeros(1, np.int64), np.array([self.size])
        for _ in range(longest):
            owner = np.repeat(np.arange(len(times)), times)
            rows = np.arange(len(owner)) - np.repeat(np.cumsum(times) - times - start, times)
            found, counts = np.unique(owner << 32 | self.after[rows], return_counts=True)
            owner, word = found >> 32, found & 0xFFFFFFFF
            start = np.searchsorted(self.places, word * self.size + start[owner])
            real = word != 0
            words = np.column_stack([words[owner], word])[real]
            start, times = start[real], counts[real]
            if not len(times):
                return
            yield words, times


def count_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST,
                  shard_words: int = SHARD_WORDS) -> DataFrame:
    """``(lang, phrase, a)``: phrases of 1 to ``longest`` words that occur ``least`` times or more.

    Words are parted by one space. The empty phrase stands for all words of a language.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // (BYTES_PER_WORD * HASHES_PER_RANGE) + 1
    width = max(1, 4 * HASHES_PER_RANGE // least)      # so that rare phrases sharing a hash seldom add up to ``least``
    path = scratch_path(spark, "phrase-shards")
    read_shards(docs, longest, shard_words, width, ranges).write.parquet(path)
    rows = spark.read.parquet(path)

    def keep_frequent(group: pd.DataFrame) -> pd.DataFrame:
        places = [_decoded(data) for data in group["data"]]
        frequent = np.bincount(np.concatenate(places)) >= least
        return group.assign(data=[_coded(np.unique(own[frequent[own]])) for own in places])

    def count_shard(texts: pd.DataFrame, kept: pd.DataFrame) -> pd.DataFrame:
        (data, langs, words), = texts[["data", "langs", "words"]].itertuples(index=False)
        frequent = {size: np.concatenate([_decoded(own) + part * width for part, own in zip(rows["part"], rows["data"])])
                    for size, rows in kept.groupby("size")}

        def may_count(hashes, size):
            return np.isin((hashes % np.uint64(width * ranges)).astype(np.int64), frequent.get(size, ()))

        text, hashes = _unpacked(data), _hashed_words(langs, words)
        names = np.array([b"", *[word for known in words for word in known.split(b" ")]], object)
        first = np.cumsum([1, *[known.count(b" ") + 1 for known in words]])
        times = np.bincount(text, minlength=len(names))
        out = [pd.DataFrame({"lang": langs, "phrase": "", "n": np.add.reduceat(times, first[:-1])})]

        def add(found, times):
            spelled = [b" ".join(phrase).decode() for phrase in zip(*[names[column] for column in found.T])]
            owner = np.searchsorted(first, found[:, 0], "right") - 1
            out.append(pd.DataFrame({"lang": np.array(langs, object)[owner], "phrase": spelled, "n": times}))

        single = np.flatnonzero(may_count(hashes, 1) & (times > 0) & (np.arange(len(names)) > 0))
        add(single[:, None], times[single])
        text = trim(text, may_count(_longer(hashes[text[:-1]], hashes[text[1:]]), 2))
        for found, times in PhraseIndex(text, longest).phrases(longest):
            if (size := found.shape[1]) > 1:
                own = hashes[found[:, 0]]
                for column in found.T[1:]:
                    own = _longer(own, hashes[column])
                own = may_count(own, size)
                add(found[own], times[own])
        return pd.concat(out)

    kept = (rows.where("size > 0").select("shard", "size", "part", "data").groupBy("size", "part")
            .applyInPandas(keep_frequent, "shard long, size int, part int, data binary"))
    counts = (rows.where("size = 0").select("shard", "data", "langs", "words").groupBy("shard")
              .cogroup(kept.groupBy("shard")).applyInPandas(count_shard, "lang string, phrase string, n long"))
    return materialize(counts.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, listed: int = LISTED,
                 shard_words: int = SHARD_WORDS) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``listed`` strongest phrases.

    ``a`` counts the phrase, ``n`` all words of the language. Cut in two, its parts occur ``l``
    and ``r`` times, and ``score`` is 1000 times what ``a`` is to the number expected if the parts
    met by chance. The cut with the lowest score counts. A phrase that a longer one contains
    each time is left out. Null texts have no words, a null language is ``und``, repeated rows
    count one by one, and other columns are ignored.
    """
    counts = count_phrases(docs, longest, least, shard_words)
    sizes = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    phrases = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    piece = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    # If a longer phrase holds this one each time, so does one with a single word more.
    inner = (phrases.where(F.size("words") > 2)
             .select("lang", F.explode(F.array(piece(F.lit(1), F.size("words") - 1), piece(F.lit(2), F.size("words") - 1)))
                     .alias("phrase"), "a"))
    parts = (phrases.join(inner, ["lang", "phrase", "a"], "left_anti")
             .select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
             .select("lang", "phrase", "a", "cut", piece(F.lit(1), F.col("cut")).alias("left"),
                     piece(F.col("cut") + 1, F.size("words")).alias("right"))
             .join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"]))
    wide = "cast({} as decimal(19, 0)) * cast({} as decimal(19, 0))"
    score = F.expr(f"({wide.format('1000 * a', 'n')}) div ({wide.format('l', 'r')})")
    scored = (parts.join(F.broadcast(sizes), "lang").groupBy("lang", "phrase")
              .agg(F.first("a").alias("a"), F.first("n").alias("n"),
                   F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    ranked = top_n(scored.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"), ["lang"], order, listed)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return collocations(spark.read.parquet(table_path(tables_dir, "documents")))
