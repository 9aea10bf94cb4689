"""Main text of web pages, found by a recurrent network that labels every text block.

A page is read as the sequence of its text blocks. Each block is described by its tag path
(element names, classes, ids and roles down from the root) and by its words, both hashed into
vectors of fixed length. A bidirectional LSTM reads the sequence from both ends, so every block
is judged with the whole page in view, and the blocks it labels as article text are joined.

The network is trained when a job starts, on pages composed from common layouts whose labels
are known, and is sent to the tasks. Training is seeded: the same version gives the same text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.layouts import TELLING_NAMES, Block, training_pages
from eventide.session import table_path

PATH_DIMS, WORD_DIMS, HIDDEN = 128, 48, 24
DIMS = PATH_DIMS + WORD_DIMS + 3
TRAINING_PAGES, EPOCHS, BATCH, RATE = 2000, 9, 48, 0.012
PAGES_AT_ONCE = 256
DEEPEST = 256  # elements nested deeper are read, but are not part of tag paths

SKIPPED = frozenset("title script style template noscript svg iframe object select textarea".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SPACE = re.compile(r"\s+")
# Skipped elements that hold markup: without an end tag they would take the rest of the page along.
_HOLDERS = re.compile(r"<(/?)(template|noscript|svg|object|select)(?=[\s/>])", re.IGNORECASE | re.ASCII)


def _unclosed(html: str) -> set[tuple[int, int]]:
    """Line and column of the start tags of skipped markup that no end tag belongs to."""
    waiting: dict[str, list[int]] = {}
    for tag in _HOLDERS.finditer(html):
        starts = waiting.setdefault(tag[2].lower(), [])
        if not tag[1]:
            starts.append(tag.start())
        elif starts:
            starts.pop()
    out, line, done = set(), 1, 0
    for at in sorted(at for starts in waiting.values() for at in starts):
        line, done = line + html.count("\n", done, at), at
        out.add((line, at - html.rfind("\n", 0, at) - 1))
    return out


class _BlockReader(HTMLParser):
    """Collects text between block elements; inline markup does not cut a block."""

    def __init__(self, unclosed: set[tuple[int, int]]) -> None:
        super().__init__(convert_charrefs=True)
        self.unclosed = unclosed
        self.blocks: list[Block] = []
        self.open: list[tuple[str, str]] = []
        self.names: Counter[str] = Counter()  # of the open elements
        self.skipping: str | None = None
        self.skipped = 0  # elements of this name that are open
        self.parts: list[str] = []

    def finish_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.blocks.append(Block(tuple(element for _, element in self.open[:DEEPEST]), text))
        self.parts = []

    def close_last(self) -> str:
        name, _ = self.open.pop()
        self.names[name] -= 1
        return name

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipping:
            self.skipped += tag == self.skipping and self.getpos() not in self.unclosed
            return
        if tag in SKIPPED:
            if self.getpos() not in self.unclosed:
                self.skipping, self.skipped = tag, 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self.finish_block()
            closes = {"li": "li", "td": "td", "th": "td", "tr": "tr", "dt": "dd", "dd": "dd"}.get(tag, "p")
            if self.open and self.open[-1][0] in (closes, "p"):
                self.close_last()
            if tag not in VOID and tag != "head":
                names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
                self.open.append((tag, f"{tag} {names}".lower().strip()))
                self.names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.skipping:
            self.skipped -= tag == self.skipping
            if not self.skipped:
                self.skipping = None
        elif tag not in INLINE:
            self.finish_block()
            if self.names[tag]:
                while self.close_last() != tag:
                    pass

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append(data)


def read_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space
    turned into single spaces. Null and empty pages have none."""
    reader = _BlockReader(_unclosed(html or ""))
    reader.feed(html or "")
    reader.close()
    reader.finish_block()
    return reader.blocks


def _hashed(tokens: list[str], dims: int) -> np.ndarray:
    """Each token adds 1 or -1 at two places given by its hash."""
    out = np.zeros(dims, np.float32)
    for token in tokens:
        code = zlib.crc32(token.encode("utf-8", "replace"))
        out[code % dims] += 1 if code & 1 << 28 else -1
        out[(code >> 8) % 65521 * 31 % dims] += 1 if code & 1 << 29 else -1
    return out


def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Telling names on the tag path, each once, and the innermost element once more as such.

    Other class names, often made by a program, say nothing and would only disturb.
    """
    names = dict.fromkeys(name for element in path for name in re.findall(r"[a-z]+[1-6]?", element) if name in TELLING_NAMES)
    return _hashed([*names, f"in:{path[-1].split()[0]}" if path else "in:"], PATH_DIMS)


def block_vector(block: Block, of_path: Callable[[tuple[str, ...]], np.ndarray] = path_vector) -> np.ndarray:
    """Path, distinct words, and whether the block is long, ends a sentence or is as short as a link."""
    words = block.text.lower().split()
    known = _hashed(list(dict.fromkeys(words)), WORD_DIMS)
    shape = (np.log1p(len(words)) / 3, block.text[-1] in ".!?…。", len(words) < 4)
    return np.concatenate([of_path(block.path), known / (2 * np.linalg.norm(known) + 1), shape]).astype(np.float32)


class Network(NamedTuple):
    """Weights of both reading directions, and of the output, which also sees the block itself."""
    forward: np.ndarray
    backward: np.ndarray
    out: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(inputs: np.ndarray, mask: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each step of ``inputs`` (steps, pages, dims), and what learning needs of them.

    Where ``mask`` is 0 a page has no block and its state stays zero.
    """
    steps, pages, dims = inputs.shape
    given = inputs @ weights[:dims] + weights[-1]
    state = cell = np.zeros((pages, HIDDEN), np.float32)
    states, tape = np.empty((steps, pages, HIDDEN), np.float32), []
    for t in range(steps):
        gates = given[t] + state @ weights[dims:-1]
        take, keep, show = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
        new = np.tanh(gates[:, 3 * HIDDEN:])
        before, cell = (state, cell), (keep * cell + take * new) * mask[t][:, None]
        bent = np.tanh(cell)
        state = show * bent
        states[t] = state
        tape.append((before, take, keep, show, new, bent))
    return states, tape


def _learn(inputs: np.ndarray, mask: np.ndarray, weights: np.ndarray, tape: list, blame: np.ndarray) -> np.ndarray:
    """Gradient of one direction's weights, given that of its states (back through time)."""
    dims = inputs.shape[2]
    gradient = np.zeros_like(weights)
    by_state = by_cell = np.zeros_like(blame[0])
    for t in reversed(range(len(inputs))):
        (state, cell), take, keep, show, new, bent = tape[t]
        by_state = by_state + blame[t]
        by_cell = (by_cell + by_state * show * (1 - bent ** 2)) * mask[t][:, None]
        gates = np.concatenate([by_cell * new * take * (1 - take), by_cell * cell * keep * (1 - keep),
                                by_state * bent * show * (1 - show), by_cell * take * (1 - new ** 2)], axis=1)
        gradient[:dims] += inputs[t].T @ gates
        gradient[dims:-1] += state.T @ gates
        gradient[-1] += gates.sum(axis=0)
        by_state, by_cell = gates @ weights[dims:-1].T, by_cell * keep
    return gradient


def _stack(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of different length as (steps, pages, dims), with a mask of where blocks are."""
    inputs = np.zeros((max(map(len, pages)), len(pages), DIMS), np.float32)
    mask = np.zeros(inputs.shape[:2], np.float32)
    for i, page in enumerate(pages):
        inputs[:len(page), i] = page
        mask[:len(page), i] = 1
    return inputs, mask


def _judge(inputs: np.ndarray, mask: np.ndarray, network: Network) -> tuple[np.ndarray, np.ndarray, list, list]:
    ahead, ahead_tape = _read(inputs, mask, network.forward)
    back, back_tape = _read(inputs[::-1], mask[::-1], network.backward)
    seen = np.concatenate([ahead, back[::-1], inputs, np.ones((*mask.shape, 1), np.float32)], axis=2)
    return _sigmoid(seen @ network.out), seen, ahead_tape, back_tape


def train(pages: list[tuple[np.ndarray, np.ndarray]], seed: int = 0) -> Network:
    """Fit the network to pages given as block vectors and 0/1 labels, with Adam steps."""
    random = np.random.default_rng(seed)
    shape = (DIMS + HIDDEN + 1, 4 * HIDDEN)
    network = [random.normal(0, 0.08, shape).astype(np.float32), random.normal(0, 0.08, shape).astype(np.float32),
               np.zeros(2 * HIDDEN + DIMS + 1, np.float32)]
    for weights in network[:2]:
        weights[-1, HIDDEN:2 * HIDDEN] = 1  # remember by default
    means, squares = [np.zeros_like(w) for w in network], [np.zeros_like(w) for w in network]
    step, steps = 0, EPOCHS * -(-len(pages) // BATCH)
    for _ in range(EPOCHS):
        order = random.permutation(len(pages))
        for at in range(0, len(order), BATCH):
            chosen = [pages[i] for i in order[at:at + BATCH]]
            inputs, mask = _stack([vectors for vectors, _ in chosen])
            target = np.zeros(mask.shape, np.float32)
            for i, (_, labels) in enumerate(chosen):
                target[:len(labels), i] = labels
            score, seen, ahead_tape, back_tape = _judge(inputs, mask, Network(*network))
            error = (score - target) * mask / mask.sum()
            blame = error[:, :, None] * network[2][:2 * HIDDEN]
            gradients = [_learn(inputs, mask, network[0], ahead_tape, blame[:, :, :HIDDEN]),
                         _learn(inputs[::-1], mask[::-1], network[1], back_tape, blame[::-1, :, HIDDEN:]),
                         np.tensordot(error, seen, 2)]
            step += 1
            for weights, gradient, mean, square in zip(network, gradients, means, squares):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient ** 2 - square)
                weights -= RATE * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
    return Network(*network)


def label_blocks(pages: list[list[Block]], network: Network,
                 of_path: Callable[[tuple[str, ...]], np.ndarray] = path_vector) -> list[np.ndarray]:
    """For each page which blocks are article text. Pages of similar length are read together."""
    out = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
    while order:
        together = max(1, min(PAGES_AT_ONCE, 20_000 // len(pages[order[-1]])))
        chosen, order = order[-together:], order[:-together]
        inputs, mask = _stack([np.array([block_vector(block, of_path) for block in pages[i]]) for i in chosen])
        score = _judge(inputs, mask, network)[0]
        for column, i in enumerate(chosen):
            out[i] = score[:len(pages[i]), column] > 0.5
    return out


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``: the article of every page, blocks joined by blank lines.

    The whole page is read. Pages without any, null and empty ones among them, have an empty
    text. Repeated rows are all kept; other columns are ignored.
    """
    network = train([(np.array([block_vector(block) for block, _ in page]), np.array([label for _, label in page]))
                     for page in training_pages(TRAINING_PAGES)])
    shared = pages.sparkSession.sparkContext.broadcast(tuple(network))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network, of_path = Network(*shared.value), lru_cache(maxsize=20_000)(path_vector)
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.iloc[at:at + 1000]
                blocks = [read_blocks(html) for html in batch["html"]]
                texts = ["\n\n".join(block.text for block, keep in zip(page, kept.tolist()) if keep)
                         for page, kept in zip(blocks, label_blocks(blocks, network, of_path))]
                yield pd.DataFrame({"page_id": batch["page_id"].to_numpy(), "url": batch["url"].to_numpy(),
                                    "text": texts, "n_chars": list(map(len, texts))})

    return pages.select("page_id", "url", "html").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")


def run_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(table_path(tables_dir, "pages")))
