"""Documents packed into token sequences of one fixed length, with as little padding as possible.

Packing looks at lengths only. There are at most as many different lengths as a sequence has
tokens, so a table of how often each occurs describes any corpus, and a plan made from it is
equally small:

1. Long documents are sorted by length and cut into groups of equal size; each length is
   rounded up to the longest of its group. That leaves a few sizes.
2. For these sizes the best mix of configurations (how many documents of each size share a
   sequence) is found by linear programming with column generation.
3. The actual documents take the places of their group's size.
4. What rounding left over and all short documents go where they fit best.

The plan states runs: so many documents of a length, from this rank on, go to these sequences
at this offset. Every document finds its own place from its rank among those of its length.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.sharding import number_slots
from eventide.session import scratch_path, table_path

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
LONG_SHARE = 8  # documents over an eighth of a sequence are grouped
GROUPS = 12
CACHED_BYTES = 160 << 20    # of words and their ids, per worker process
ENTRY_BYTES = 170           # what a word takes besides its text and ids

# In lower case this letter ends in a combining dot, which tokens do join to the signs after it.
DOTTED = "\u0130"
# A word whose last letter is followed by digits or signs of ASCII: tokens never span that border.
_LETTERS_THEN_SIGNS = re.compile(r"(.*[^\W\d_])([!-&(-@\[-`{-~]+)", re.DOTALL)


class WordTokens(dict):
    """Token ids of words as little-endian unsigned 32-bit bytes, worked out once per word.

    For byte-level tokenizers that lower-case their input and never join characters across
    white space; a word of lower-case ASCII letters goes straight to such a tokenizer's model.
    A word is looked up in lower case; letters and the signs after them are encoded apart, as
    the letters recur with other signs. Words with an apostrophe or a special token are
    encoded as they are.
    """

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.room = tokenizer, CACHED_BYTES

    def __missing__(self, word: bytes) -> bytes:
        lowered = word if b"<|" in word else word.lower()
        if lowered != word:
            ids = self[lowered]
        elif word.isalpha():  # of bytes: ASCII letters only
            ids = self._packed([token.id for token in self.tokenizer.model.tokenize(word.decode())])
        else:
            text = word.decode("utf-8", "replace")
            parts = None if "<|" in text or "'" in text or DOTTED in text else _LETTERS_THEN_SIGNS.fullmatch(text)
            ids = (self[parts[1].encode()] + self[parts[2].encode()] if parts else
                   self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids))
        size = ENTRY_BYTES + len(word) + len(ids)
        if size > self.room:
            self.clear()
            self.room = CACHED_BYTES
        if size <= self.room:
            self[word] = ids
            self.room -= size
        return ids

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: the tokens of every document, cut if over ``size``.

    ``ids`` are little-endian unsigned 32-bit token ids and end, per document, with the end
    id. A null or empty text has that id only. ``start`` counts the document's ids before
    the piece.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        text = file.read()
    tokenizer_id = hashlib.sha256(text.encode()).hexdigest()
    definition = docs.sparkSession.sparkContext.broadcast(text)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Worker processes serve many tasks; what one has learnt stays with its tokenizer library.
        learnt = vars(tokenizers).setdefault("word_tokens", {})
        if tokenizer_id not in learnt:
            learnt.clear()
            learnt[tokenizer_id] = WordTokens(tokenizers.Tokenizer.from_str(definition.value))
        known = learnt[tokenizer_id]
        end = np.array([END_ID], "<u4").tobytes()
        for whole in batches:
            for at in range(0, len(whole), 1000):
                rows = []
                batch = whole.iloc[at:at + 1000]
                for doc, text in zip(batch["doc_id"], batch["text"]):
                    raw = (text or "").encode("utf-8", "replace")
                    words = (raw if b"<|" in raw else raw.lower()).split()
                    ids = b"".join([known[word] for word in words]) + end
                    rows += [(doc, start // size, start, min(size, len(ids) // 4 - start),
                              ids[4 * start:4 * (start + size)]) for start in range(0, len(ids) // 4, size)]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInPandas(
        pieces, "doc_id long, piece int, start long, length long, ids binary")


class Run(NamedTuple):
    """From ``rank`` on, documents of ``length`` go to sequences from ``first`` on: ``each`` to
    one sequence, the first at ``offset``."""
    length: int
    rank: int
    first: int
    each: int
    offset: int


def configurations(sizes: np.ndarray, demand: np.ndarray, size: int) -> list[tuple[np.ndarray, float]]:
    """How many sequences to fill with which numbers of documents of each size.

    Solves the linear program "fewest sequences that hold the demand" by column generation:
    the dual prices of the sizes tell, through a knapsack, which configuration is worth
    adding to the basis. The result has at most as many configurations as sizes.
    """
    count = len(sizes)
    basis = np.diag((size // sizes).astype(float))
    amounts = demand / np.diag(basis)
    for _ in range(40 * count):
        prices = np.linalg.solve(basis.T, np.ones(count))
        column = _most_valuable(sizes, prices, size)
        if prices @ column <= 1 + 1e-9:
            break
        change = np.linalg.solve(basis, column.astype(float))
        ratios = np.where(change > 1e-12, amounts / np.where(change > 1e-12, change, 1.0), np.inf)
        leaves = int(np.argmin(ratios))
        step = ratios[leaves]
        amounts = np.maximum(amounts - step * change, 0.0)
        amounts[leaves] = step
        basis[:, leaves] = column
    return [(basis[:, i].astype(int), float(amounts[i])) for i in range(count)]


def _most_valuable(sizes: np.ndarray, prices: np.ndarray, size: int) -> np.ndarray:
    """The configuration with the highest total price, built up document by document."""
    value, picks = np.zeros(size + 1), []
    while len(picks) < size // sizes.min():
        better, pick = value.copy(), np.full(size + 1, -1)
        for i, (length, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
            gain = value[:size + 1 - length] + price > better[length:] + 1e-12
            better[length:][gain] = value[:size + 1 - length][gain] + price
            pick[length:][gain] = i
        value = better
        picks.append(pick)
    column, room = np.zeros(len(sizes), int), size
    for pick in reversed(picks):
        if pick[room] >= 0:
            column[pick[room]] += 1
            room -= sizes[pick[room]]
    return column


def plan_sequences(counts: Mapping[int, int], size: int = SEQUENCE_TOKENS) -> list[Run]:
    """Where the documents go, given how many there are of each length from 1 to ``size``."""
    left = {length: n for length, n in counts.items() if n > 0}
    if any(not 0 < length <= size for length in left):
        raise ValueError(f"lengths must lie between 1 and {size}")
    done = dict.fromkeys(left, 0)
    runs: list[Run] = []
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, how many)
    opened = 0

    def put(length: int, first: int, sequences: int, each: int, free: int) -> None:
        """``sequences`` with ``free`` tokens get ``each`` documents of ``length``."""
        runs.append(Run(length, done[length], first, each, size - free))
        done[length] += sequences * each
        left[length] -= sequences * each

    groups = _equal_groups({length: n for length, n in left.items() if length > size // LONG_SHARE})
    if groups:
        sizes = np.array([group[0] for group in groups])
        demand = np.array([sum(left[length] for length in group) for group in groups], float)
        for column, amount in configurations(sizes, demand, size):
            parts = [(opened, int(amount), size)]
            opened += int(amount)
            for group in np.repeat(np.arange(len(groups)), column).tolist():
                parts = _substitute(parts, groups[group], left, put)
            for first, sequences, free in parts:
                if sequences:
                    room[free].append((first, sequences))

    for length in sorted(left, reverse=True):
        for free in sorted(f for f in room if f >= length):
            while room[free] and left[length]:
                first, sequences = room[free].pop()
                each = min(free // length, left[length])
                used = min(sequences, left[length] // each)
                put(length, first, used, each, free)
                room[free - each * length].append((first, used))
                if used < sequences:
                    room[free].append((first + used, sequences - used))
            if not left[length]:
                break
        while left[length]:
            each = min(size // length, left[length])
            used = left[length] // each
            put(length, opened, used, each, size)
            room[size - each * length].append((opened, used))
            opened += used
    return runs


def _equal_groups(counts: Mapping[int, int]) -> list[list[int]]:
    """Lengths in falling order, cut into at most ``GROUPS`` groups with about as many documents."""
    total, seen, groups = sum(counts.values()), 0, {}
    for length in sorted(counts, reverse=True):
        groups.setdefault(seen * GROUPS // total, []).append(length)
        seen += counts[length]
    return list(groups.values())


def _substitute(parts: list[tuple[int, int, int]], group: list[int], left: Mapping[int, int], put) -> list[tuple[int, int, int]]:
    """Give each sequence of ``parts`` one actual document of the group, the longest first.

    ``parts`` are ``(first sequence, how many, free tokens)``; they are split where the
    length changes. Sequences for which the group has no document left stay as they are.
    """
    out = []
    for first, sequences, free in parts:
        for length in group:
            used = min(sequences, left[length])
            if used:
                put(length, first, used, 1, free)
                out.append((first, used, free - length))
                first, sequences = first + used, sequences - used
        if sequences:
            out.append((first, sequences, free))
    return out


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the place of each piece of ``length`` tokens.

    Sequences are filled from offset 0 without gaps. ``doc_id`` and ``piece`` tell pieces
    apart; all other columns are kept. The pieces are written once, as their lengths are
    counted before they are placed.
    """
    spark = pieces.sparkSession
    path = scratch_path(spark, "pieces")
    pieces.withColumn("_copies", F.lit(1)).write.option("compression", "zstd").parquet(path)
    written = spark.read.parquet(path)
    counts = {row["length"]: row["n"] for row in written.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = sorted(plan_sequences(counts, size))
    plan = spark.sparkContext.broadcast(np.array(runs, np.int64).reshape(-1, len(Run._fields)))
    ranked = number_slots(written, "length", "_copies", ["doc_id", "piece"])

    place = "struct<sequence_id:long,offset:long>"

    @F.pandas_udf(place)
    def find(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        length, rank, first, each, offset = plan.value.T
        most = int(rank.max()) + int(ranks.max()) + 1
        at = np.searchsorted(length * most + rank, (lengths * most + ranks).to_numpy(), "right") - 1
        nth = ranks.to_numpy() - rank[at]
        return pd.DataFrame({"sequence_id": first[at] + nth // each[at],
                             "offset": offset[at] + nth % each[at] * lengths.to_numpy()})

    placed = ranked.withColumn("_place", find(F.col("length"), F.col("slot")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    """Path of a tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in sequences of 4096 tokens, with a checksum of its token ids."""
    pieces = token_pieces(spark.read.parquet(table_path(tables_dir, "documents")), tokenizer_file())
    packed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
