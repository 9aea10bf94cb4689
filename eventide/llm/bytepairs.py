"""Byte-level BPE: texts to token ids and back.

Merging the best pair again and again takes time that grows with the square of a piece's
length. Here a piece is read once instead:

1. An Aho-Corasick automaton over all tokens finds the longest token that starts at each byte.
   It works on characters, so every byte stands as the Latin-1 character of its number.
2. Tokens are laid from left to right, the longest first. Two tokens may stand side by side if
   merging would never have joined bytes across their border. That depends on the two tokens
   alone, so it is worked out once per pair.
3. Where no token fits, the last one is taken back and the next shorter one tried. A place that
   led nowhere is never entered again, which keeps the time linear.

The only sequence in which all neighbours fit is the one that merging gives.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.session import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = float("inf")
CACHED_BYTES = 64 << 20     # of pieces and their ids, per task; twice as much is held at most
CACHED_PAIRS = 1 << 20
ENTRY_BYTES = 180           # what a cached piece takes besides its text and ids
TEXT_BYTES_AT_ONCE = 8 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of lines ``<base64> <id>``."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _longest_prefixes(ranks: Mapping[bytes, int]) -> dict[int, int | None]:
    """For each token, the longest other token that it starts with."""
    return {rank: next((ranks[token[:end]] for end in range(len(token) - 1, 0, -1) if token[:end] in ranks), None)
            for token, rank in ranks.items()}


class BytePairs:
    """The tokens of a byte-level BPE vocabulary; all 256 single bytes must be tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        import ahocorasick

        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must be a token")
        self.ranks = dict(ranks)
        self.content = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}             # the last merge that makes a token
        self.fitting: dict[tuple[int, int], bool] = {}
        self.shorter = _longest_prefixes(ranks)
        for rank, token in sorted(self.content.items()):
            self._learn_merge(rank, token)
        made = {token: rank for token, rank in ranks.items() if len(token) == 1 or rank in self.halves}
        self.shorter = _longest_prefixes(made)
        self.automaton = ahocorasick.Automaton()
        for token, rank in made.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()

    def _learn_merge(self, rank: int, token: bytes) -> None:
        """Tokens are learnt by rank, so all merges that precede this one are known."""
        left = self.shorter[rank]
        while left is not None:
            right = self.ranks.get(token[self.sizes[left]:])
            if right is not None and max(left, right) < rank and self._border_holds(left, right):
                self.halves[rank] = left, right
                self.merges[left, right] = rank
                return
            left = self.shorter[left]

    def _border_holds(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two adjacent tokens alone.

        The merges that made both tokens are undone, latest first. The two that then meet at
        the border were neighbours until that merge, so an earlier one must not join them.
        Of equal merges, the one further left comes first.
        """
        before = NEVER
        while self.merges.get((left, right), NEVER) >= before:
            if left in self.halves and (left > right or right not in self.halves):
                before, left = left, self.halves[left][1]
            elif right in self.halves:
                before, right = right + 1, self.halves[right][0]
            else:
                return True
        return False

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece of text."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        sizes, fitting = self.sizes, self.fitting
        longest: list[int | None] = [None] * (len(piece) + 1)
        for last, token in self.automaton.iter(piece.decode("latin-1")):
            longest[last + 1 - sizes[token]] = token     # ends only grow, so the longest comes last
        dead: set[int] = set()
        ids: list[int] = []
        at, token = 0, longest[0]
        while at < len(piece):
            while token is not None:
                if at + sizes[token] not in dead:
                    if not ids:
                        break
                    pair = ids[-1], token
                    fits = fitting.get(pair)
                    if fits is None:
                        if len(fitting) >= CACHED_PAIRS:
                            fitting.clear()
                        fits = fitting[pair] = self._border_holds(*pair)
                    if fits:
                        break
                token = self.shorter[token]
            if token is None:
                dead.add(at)
                token = ids.pop()
                at -= sizes[token]
            else:
                ids.append(token)
                at += sizes[token]
                token = longest[at]
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.content.__getitem__, ids))


class PieceIds(dict):
    """Ids of text pieces as little-endian 32-bit integers, each worked out once while it is in use.

    When the pieces take ``CACHED_BYTES``, only those seen again since the last time stay.
    """

    def __init__(self, pairs: BytePairs) -> None:
        super().__init__()
        self.pairs, self.room, self.older = pairs, CACHED_BYTES, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            found = self.pairs.encode(piece.encode("utf-8", "replace"))
            ids = struct.pack(f"<{len(found)}i", *found)
        self.room -= ENTRY_BYTES + 4 * len(piece) + len(ids)
        if self.room < 0:
            self.older = dict(self)
            self.clear()
            self.room = CACHED_BYTES
        else:
            self[piece] = ids
        return ids


def _parts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about ``TEXT_BYTES_AT_ONCE``, so that very long texts come few at a time."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.flatnonzero(np.diff(np.cumsum(sizes) // TEXT_BYTES_AT_ONCE, append=-1)) + 1
    for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
        yield batch.slice(start, end - start)


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs``: the token ids of its whole text.

    The text is split by ``pattern``, which must match all of it, and each match is encoded by
    itself; special tokens have no meaning. A null or empty text has no ids. Repeated rows
    stay, a null ``doc_id`` too, and other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    vocabulary = hash(frozenset(ranks.value.items()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick
        import regex

        # A worker process serves many tasks: what one has learnt stays with the automaton's library.
        learnt = vars(ahocorasick).setdefault("piece_ids", {})
        if vocabulary not in learnt:
            learnt.clear()
            learnt[vocabulary] = PieceIds(BytePairs(ranks.value))
        known, split = learnt[vocabulary], regex.compile(pattern).findall
        for whole in batches:
            for batch in _parts(whole, "text") if whole.num_rows else ():
                ids = [b"".join([known[piece] for piece in split(text or "")]) for text in batch["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                 pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``tokens`` with the bytes of its ``ids`` in ``decoded``, a new column instead of ``ids``.

    No ids give no bytes; null ids give null.
    """
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    schema = StructType([field for field in tokens.schema if field.name not in ("ids", "decoded")])
    kept = schema.names.copy()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = np.empty(max(ranks.value.values()) + 1, object)
        for token, rank in ranks.value.items():
            content[rank] = token
        for batch in batches:
            texts = [b"".join(content[value.values.to_numpy()].tolist()) if value.is_valid else None
                     for value in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(texts, pa.binary())],
                                             [*kept, "decoded"])

    return tokens.select(*kept, "ids").mapInArrow(decode, schema.add("decoded", "binary"))


def run_byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    tokens = encode_texts(spark.read.parquet(table_path(tables_dir, "documents")), path)
    digests = tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                            F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), "ids")
    return decode_ids(digests, path).select("doc_id", "n_tokens", "ids_sha256",
                                            F.sha2("decoded", 256).alias("decoded_sha256"))
