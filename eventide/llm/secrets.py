"""Credentials in texts: known formats by pattern, unknown ones by sliding-window entropy.

Known formats are assignments to password-like names, cloud access keys and long hex
strings. Anything else that looks random is found by measuring the Shannon entropy of a
window that slides over long runs of one character class: a window enters with one count
going up and one going down, so a run is scanned in time linear in its length.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import table_path

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
ASSIGN_MIN, ACCESS_MIN = 8, 16
ASSIGN_NAMES = ("passw", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "entropy")

# Candidate strings: what keys are written in. A window of WINDOW characters is random
# if its entropy in bits per character reaches the threshold of its character class.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
CLASSES = (
    ("hex", re.compile(r"[0-9a-fA-F]{20,}"), 3.0),
    ("alphanumeric", re.compile(r"[A-Za-z0-9]{20,}"), 3.6),
    ("base64", re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.9),
)

# Random-looking strings that are no secrets: identifiers in UUID form, words and names
# without any digit, plain numbers, dates and version paths, and documented sample keys.
ALLOWED = re.compile(r"""[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}
    | [^0-9]*
    | [0-9+/_=-]*
    | ([a-z]*[0-9]{0,4}[/_=-])*[a-z]*[0-9]{0,4}
    | .*EXAMPLE.*""", re.VERBOSE)

_WEIGHTS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_spans(run: str, threshold: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Merged spans of ``run`` covered by windows whose entropy reaches ``threshold``.

    The entropy of a window of ``w`` characters with counts ``n`` is
    ``log2(w) - sum(n log2 n) / w``. Moving on by one character changes two counts, so
    only their two terms of the sum are replaced.
    """
    if len(run) < window:
        return []
    weights = _WEIGHTS if window == WINDOW else [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    most = (math.log2(window) - threshold) * window + 1e-9
    counts: dict[str, int] = {}
    total = 0.0
    spans: list[tuple[int, int]] = []
    for i, char in enumerate(run):
        n = counts.get(char, 0)
        total += weights[n + 1] - weights[n] if n < window else 0.0
        counts[char] = n + 1
        if i + 1 < window:
            continue
        start = i + 1 - window
        if total <= most:
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
        n = counts[run[start]]
        total += weights[n - 1] - weights[n]
        counts[run[start]] = n - 1
    return spans


def _uncovered(start: int, end: int, known: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The span without the sorted ``known`` ones; parts they cut off need a whole window."""
    inside = [(a, b) for a, b in known if a < end and start < b]
    if not inside:
        return [(start, end)]
    parts = []
    for a, b in [*inside, (end, end)]:
        if a - start >= WINDOW:
            parts.append((start, a))
        start = max(start, b)
    return parts


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` in code points, sorted by start, then by kind as listed.

    Spans found by entropy are reported only where no known format already covers them. What a
    known format leaves of one counts if it is long enough to be found on its own.
    """
    if not text:
        return []
    found: list[tuple[int, int, str]] = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_MIN]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= ACCESS_MIN]
    candidates = [m for m in CANDIDATE.finditer(text)]
    if candidates:
        found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    known = sorted((start, end) for start, end, _ in found)
    for candidate in candidates:
        if ALLOWED.fullmatch(candidate[0]):
            continue
        at = candidate.start()
        spans = sorted((at + run.start() + a, at + run.start() + b) for _, pattern, threshold in CLASSES
                       for run in pattern.finditer(candidate[0]) for a, b in random_spans(run[0], threshold))
        merged: list[tuple[int, int]] = []
        for a, b in spans:
            if merged and a <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
            else:
                merged.append((a, b))
        found += [(*part, "entropy") for a, b in merged for part in _uncovered(a, b, known)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, an array of ``(start, end, kind)`` spans of its text column.

    The whole text is scanned. Null and empty texts have no spans; all columns and rows
    are kept, whatever their names, except that an existing ``secrets`` is replaced.
    """
    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b, "kind": kind} for a, b, kind in find_secrets(t)] for t in texts])

    return docs.withColumn("secrets", spans(F.col(text)))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``<KIND>``, and ``n_chars`` to match.

    Documents stay; texts without secrets, null texts among them, are unchanged.
    """
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([mask(t) for t in texts], dtype=object)

    out = docs.withColumn("text", masked(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars"))
                             .otherwise(F.length("text")).cast(kind))
    return out.select(*docs.columns)


def mask(text: str | None) -> str | None:
    """``text`` with its secrets replaced; overlapping spans become one replacement."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts: list[str] = []
    done = 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def run_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the known formats, and all spans.

    Spans are written ``kind:start:end`` and joined by commas, in text order.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = scan_secrets(docs).select("doc_id", "secrets")
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))
