"""Lexical search, byte-level tokens and phrases against plain Python on small texts made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.llm import bytepairs, lexical, phrases

ODD_TEXTS = [None, "", " \t\n ", "One", "one", "ONE  two", "x" * 4000, "na " * 3000, "Été — ÉTÉ, été! 世界 😀", "\x1c\x00 .", "a.b,c"]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None, str]]:
    """Texts with odd and repeated rows; ``slot`` stands for a column that the operators use themselves."""
    source = random.Random(11)
    words = [f"w{i}" for i in range(60)] + ["Alpha", "beta-gamma", "it's", "ünïcode"]
    texts = [" ".join(source.choices(words, k=source.randrange(1, 120))) for _ in range(150)]
    texts += texts[:20] + ODD_TEXTS
    return [(i if i % 50 else None, text, "taken") for i, text in enumerate(texts)] + [(7, texts[7], "taken")] * 2


def _terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _best(rows, items, best):
    docs = [(doc, Counter(_terms(text))) for doc, text, _ in rows if doc is not None and _terms(text)]
    count, total = len(docs), sum(sum(found.values()) for _, found in docs)
    holders = Counter(term for _, found in docs for term in found)
    out = []
    for item, text in items:
        scored = []
        for doc, found in docs:
            length = 25 + 75 * sum(found.values()) * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holders[term] + 1)))
                        * (10**9 * found[term] // (1000 * found[term] + 8 * length)) for term in _terms(text) if found[term])
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def test_best_documents_equal_brute_force(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(5)
    items = [("a", "w1 w2 w2 Alpha"), ("b", "ünïcode"), ("c", "nowhere"), ("d", ""), ("e", "one ONE " * 3), ("f", "w3"), ("g", "W1, beta")]
    table = spark.createDataFrame([(i, t, 1) for i, t in [*items, items[0], ("n", None)]], "item_id string, text string, score int")
    expected = _best(rows, items, 4)
    assert sorted(map(tuple, lexical.best_documents(docs, table, 4).collect())) == expected
    monkeypatch.setattr(lexical, "BLOCK_TERMS", 10)      # several blocks of items
    assert sorted(map(tuple, lexical.best_documents(docs, table, 4).collect())) == expected
    assert lexical.best_documents(docs.limit(0), table).count() == 0
    assert lexical.best_documents(docs, table.limit(0)).count() == 0


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], bytepairs.RANKS_FILE)


@pytest.fixture(scope="module")
def encoding(ranks_path):
    import tiktoken

    return tiktoken.Encoding("own", pat_str=bytepairs.SPLIT_PATTERN, mergeable_ranks=bytepairs.read_ranks(ranks_path),
                             special_tokens={})


def test_ids_equal_merging_on_random_text(ranks_path, encoding):
    pairs, source = bytepairs.BytePairs(bytepairs.read_ranks(ranks_path)), random.Random(3)
    letters = ["a", "aa", "the", "in", "ing", "er", " ", "  ", "\n", "0", "12", "é", "ß", "世", "😀", "'s", "-", "_", "İ", "\x1c"]
    for _ in range(3000):
        text = "".join(source.choices(letters, k=source.randrange(60)))
        assert pairs.encode(text.encode()) == encoding._core_bpe.encode_single_piece(text.encode()) if text else True


def test_vocabulary_without_merges_falls_back_to_bytes():
    pairs = bytepairs.BytePairs({bytes([i]): i for i in range(256)} | {b"abc": 256})   # no way to merge "abc"
    assert pairs.encode(b"abcd") == [97, 98, 99, 100]
    with pytest.raises(ValueError):
        bytepairs.BytePairs({b"a": 0})


def test_every_text_decodes_to_itself(spark, rows, ranks_path, encoding, monkeypatch):
    monkeypatch.setattr(bytepairs, "TEXT_BYTES_AT_ONCE", 500)
    monkeypatch.setattr(bytepairs, "CACHED_BYTES", 5000)
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    tokens = bytepairs.encode_texts(docs, ranks_path)
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(((doc, ids) for doc, ids in tokens.collect()), key=key) == sorted(
        ((doc, encoding.encode_ordinary(text or "")) for doc, text, _ in rows), key=key)
    decoded = bytepairs.decode_ids(tokens, ranks_path)
    assert decoded.columns == ["doc_id", "decoded"]
    assert Counter((doc, bytes(text)) for doc, text in decoded.collect()) == Counter(
        (doc, (text or "").encode()) for doc, text, _ in rows)
    assert bytepairs.encode_texts(docs.limit(0), ranks_path).count() == 0


def test_token_digests(spark, tmp_path, rows, encoding):
    spark.createDataFrame(rows, "doc_id long, text string, slot string").write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda data: hashlib.sha256(data).hexdigest()
    expected = []
    for doc, text, _ in rows:
        ids = encoding.encode_ordinary(text or "")
        expected.append((doc, len(ids), sha(" ".join(map(str, ids)).encode()), sha((text or "").encode())))
    assert Counter(map(tuple, bytepairs.run_byte_tokens(spark, str(tmp_path)).collect())) == Counter(expected)


def _phrases(rows, longest, least, listed):
    """Phrases by counting every run of words."""
    grams, sizes = Counter(), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                grams.update((lang or "und", *words[i:i + size]) for i in range(len(words) - size + 1))
    kept = {gram: a for gram, a in grams.items() if len(gram) > 2 and a >= least}
    inner = {part for gram, a in kept.items() for start in range(1, len(gram)) for end in range(start + 2, len(gram) + 1)
             if len(part := (gram[0], *gram[start:end])) < len(gram) and a >= kept[part]}
    out = []
    for lang, n in sizes.items():
        scored = []
        for gram, a in kept.items():
            if gram[0] == lang and gram not in inner:
                cuts = [(1000 * a * n // (grams[gram[:k + 1]] * grams[(lang, *gram[k + 1:])]), k) for k in range(1, len(gram) - 1)]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(gram[1:]).encode(), grams[gram[:k + 1]], grams[(lang, *gram[k + 1:])]))
        out += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:listed], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_words", [50, 10**6])
def test_collocations_equal_counting_every_phrase(spark, shard_words):
    source = random.Random(2)
    fixed = ["New York City hall", "na na na na na na", "à côté de", "x  y\tz"]
    texts = []
    for _ in range(200):
        words = [source.choice(fixed) if source.random() < 0.2 else source.choice("abcdefgh") for _ in range(source.randrange(30))]
        texts.append(("".join(w + source.choice([" ", " ", " ", ". ", "\n", ",", "\x1c", " !? "]) for w in words),
                      source.choice(["en", "fr", None, "und"])))
    texts += [(text, lang) for text in (None, "", ".", "one", " \x0b", "a b" * 300) for lang in ("en", "zz", None)] + texts[:9]
    docs = spark.createDataFrame([(*row, 5) for row in texts], "text string, lang string, word int").repartition(4)
    found = phrases.collocations(docs, 4, 12, 50, shard_words)
    assert sorted(map(tuple, found.collect())) == _phrases(texts, 4, 12, 50)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_collocations_are_exact_over_many_ranges_of_hashes(spark, monkeypatch):
    monkeypatch.setattr(phrases, "HASHES_PER_RANGE", 200)
    source = random.Random(4)
    texts = [(" ".join(source.choice(["the", "of", "New York", *map(str, range(60))]) for _ in range(40)), source.choice(["en", "zh tw", ""]))
             for _ in range(100)]
    docs = spark.createDataFrame(texts, "text string, lang string").repartition(3)
    expected = [(lang or "und", *row) for lang, *row in _phrases(texts, 3, 6, 50)]
    found = phrases.collocations(docs.withColumn("lang", F.expr("nullif(lang, '')")), 3, 6, 50, 500)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_rare_words_are_not_sent_one_by_one(spark):
    docs = spark.createDataFrame([(" ".join(f"w{i}" for i in range(start, start + 5000)), "en") for start in range(0, 20000, 5000)],
                                 "text string, lang string").coalesce(1)
    rows = phrases.read_shards(docs, 3, 10**6, 10**6, 2).collect()
    assert len(rows) == 1 + 3 * 2       # the text, and each length's hashes in two ranges
    assert sum(len(row.data) for row in rows if row.size) < 2 * 3 * 20000
