"""Word splitting and 64-bit word hashes over whole batches of texts, in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd

MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
WORDS_AT_ONCE = 1 << 15


def split_words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8: what lies between spaces, tabs, line breaks and form feeds."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` or more, modulo 2**64; the longest list asked for is kept."""
    if len(_POWERS.get(base, ())) < count:
        _POWERS[base] = np.multiply.accumulate(np.append(np.uint64(1), np.full(count - 1, base, np.uint64)))
    return _POWERS[base]


def text_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word of a text whose words are divided by one space or line feed each.

    The same word has the same hash in every process. Each byte stands for a random number,
    and a word for the polynomial of its numbers: the difference of two running sums over the
    text, divided by the power at which the word starts.
    """
    if not text:
        return np.empty(0, np.uint64)
    data = np.frombuffer(text + b" ", np.uint8)
    ends = np.flatnonzero((data == 32) | (data == 10))
    out, begin = np.empty(len(ends), np.uint64), 0
    for at in range(0, len(ends), WORDS_AT_ONCE):
        stops = ends[at:at + WORDS_AT_ONCE] - begin
        size = int(stops[-1]) + 1
        room = 1 << size.bit_length()
        sums = np.cumsum(_BYTES[data[begin:begin + size]] * _powers(BASE, room)[:size])
        starts = np.append(0, stops[:-1] + 1)
        words = sums[stops - 1] - np.append(np.uint64(0), sums[stops[:-1]])
        out[at:at + len(stops)] = mix(words * _powers(INVERSE, room)[starts])
        begin += size
    return out


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash per word; words hold no spaces or line feeds."""
    return text_hashes(b" ".join(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive word hashes; order matters.

    Runs of 1, 2, 4, ... words are hashed from two halves each, and a run of any width from
    those that make it up.
    """
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    factor = np.uint64(0x2545F4914F6CDD1D)
    total, done, size, runs = np.zeros(count, np.uint64), 0, 1, hashes
    while size <= width:
        if width & size:
            total = mix(total * factor + runs[done:done + count])
            done += size
        if 2 * size <= width:
            runs = mix(runs[:-size] * factor + runs[size:])
        size *= 2
    return total


def consecutive_groups(batches: Iterable[pd.DataFrame], keys: Sequence[str]) -> Iterator[pd.DataFrame]:
    """The groups of a partition sorted by ``keys``, each as one frame, across batch borders."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        values = batch[list(keys)]
        changed = (values != values.shift()).any(axis=1).to_numpy()
        changed[0] = bool(held) and tuple(held[-1][list(keys)].iloc[-1]) != tuple(values.iloc[0])
        start = 0
        for cut in np.flatnonzero(changed).tolist():
            if cut > start:
                held.append(batch.iloc[start:cut])
            if held:
                yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0].reset_index(drop=True)
            held, start = [], cut
        held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0].reset_index(drop=True)
