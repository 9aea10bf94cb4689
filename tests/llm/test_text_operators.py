"""Near-duplicates, repeated passages and benchmark search against brute force on small texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from eventide.llm import components, decontamination, neardup, repeats

SCHEMA = "doc_id long, text string, slot string"
SPACES = r"[^\x20\x09-\x0D]+"


def _sentence(source: random.Random, count: int, vocabulary: int = 400) -> list[str]:
    return [f"w{source.randrange(vocabulary)}" for _ in range(count)]


def _edited(source: random.Random, words: list[str], share: float) -> list[str]:
    return [f"x{source.randrange(10**6)}" if source.random() < share else word for word in words]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None, str]]:
    """Made-up word sequences: copies, edited copies, shared passages, odd and repeated rows."""
    source = random.Random(5)
    base = _sentence(source, 160)
    passage = _sentence(source, 70)
    rows = [(100 + i, " ".join(_edited(source, base, source.choice((0.01, 0.04, 0.08, 0.15))))) for i in range(40)]
    rows += [(300 - i, " ".join(_sentence(source, 20) + passage + _sentence(source, 30))) for i in range(12)]
    rows += [(400 + i, " ".join(base)) for i in range(5)] + [(500 + i, " ".join(_sentence(source, 80))) for i in range(10)]
    rows += [(1, None), (2, ""), (3, " \t\n "), (4, "One"), (5, "one"), (6, "ONE  two"), (7, "one two"), (8, "Été É"),
             (9, "été é"), (10, "\x1c \x1c"), (11, "a " * 5000), (12, "a " * 200), (None, " ".join(base)), (None, None)]
    rows += [rows[3], rows[3], (100, " ".join(passage))]
    return [(doc, text, "taken") for doc, text in rows]


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _components(rows, width: int, percent: int) -> dict[int, int]:
    sets = []
    for doc, text, _ in rows:
        words = re.findall(SPACES, _lower(text or ""))
        grams = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
        sets.append((doc, grams))
    found = {doc: doc for doc, _ in sets if doc is not None}
    changed = True
    while changed:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if (a is not None and b is not None and x and found[b] < found[a]
                        and (a == b or 100 * len(x & y) >= percent * len(x | y))):
                    found[a] = found[b]
                    changed = True
    return found


@pytest.mark.parametrize("width, block, pivots", [(2, 1024, 32), (2, 6, 2), (5, 1024, 32)])
def test_near_duplicates_equal_brute_force(spark, texts, monkeypatch, width, block, pivots):
    monkeypatch.setattr(neardup, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(neardup, "PIVOTS", pivots)
    found = neardup.near_duplicates(spark.createDataFrame(texts, SCHEMA), width).collect()
    assert len(found) == len(texts)
    expected = _components(texts, width, 80)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    assert all(r.kept == (r.doc_id is None or r.doc_id == expected[r.doc_id]) for r in found)


def test_near_duplicates_among_many_moderately_similar_texts(spark):
    """Texts of 50 out of 100 words; every second one repeats 45 words of the text before it."""
    source = np.random.default_rng(3)
    has = np.zeros((5000, 100), np.int32)
    for i in range(0, len(has), 2):
        order = source.permutation(100)
        has[i, order[:50]] = has[i + 1, order[5:55]] = 1
    ids = source.permutation(len(has)).tolist()
    both = has @ has.T
    linked = np.argwhere(np.triu(100 * both >= 80 * (100 - both), 1)).tolist()
    assert linked == [[i, i + 1] for i in range(0, len(has), 2)]
    rows = [(doc, " ".join(f"w{word}" for word in np.flatnonzero(row))) for doc, row in zip(ids, has)]
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1).collect()
    expected = {ids[i]: min(ids[a], ids[b]) for a, b in linked for i in (a, b)}
    assert {r.doc_id: r.component_id for r in found} == expected


def test_one_document_of_each_group_stays_with_all_its_columns(spark, texts):
    docs = spark.createDataFrame(texts, SCHEMA)
    left = neardup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert {1, 2, 3, 500, 509} <= set(ids) and not {401, 402, 403, 404} & set(ids)
    assert ids.count(texts[3][0]) <= 1


def test_estimate_is_close_and_corrected():
    source = random.Random(1)
    words = _sentence(source, 3000, 10**6)
    a, b = (neardup.shingle_set(" ".join(w), 1) for w in (words, words[:2400]))
    rows = neardup.registers([a, b])
    estimate = neardup.estimate_jaccard(rows[0], rows[1], len(a), len(b))
    assert abs(estimate - len(b) / len(a)) < 0.1


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


def _without_repeats(rows, width: int) -> list[tuple]:
    words = [re.findall(SPACES, text or "") for _, text, _ in rows]
    first: dict[tuple, int] = {}
    for (doc, _, _), found in zip(rows, words):
        for i in range(len(found) - width + 1 if doc is not None else 0):
            window = tuple(found[i:i + width])
            first[window] = min(first.get(window, doc), doc)
    out = []
    for (doc, _, _), found in zip(rows, words):
        gone = set()
        for i in range(len(found) - width + 1 if doc is not None else 0):
            if first[tuple(found[i:i + width])] < doc:
                gone |= set(range(i, i + width))
        out.append((doc, len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("width, hot", [(50, 1000), (50, 3), (12, 3), (4, 1000)])
def test_repeated_passages_equal_brute_force(spark, texts, monkeypatch, width, hot):
    monkeypatch.setattr(repeats, "HOT_LEAST", hot)
    monkeypatch.setattr(repeats, "HOT_SHARE", 10**9)
    left = repeats.remove_repeats(spark.createDataFrame(texts, SCHEMA), width)
    assert sorted(map(tuple, left.collect()), key=str) == _without_repeats(texts, width)


def test_benchmark_passages_equal_brute_force(spark, texts, monkeypatch):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    source = random.Random(9)
    long = texts[60][1].split()
    items = [(7, " ".join(long[5:40])), (70, " ".join(long[5:40])), (8, "ÉTÉ, One-two!"), (9, None), (10, "..."),
             (11, " ".join(_sentence(source, 30))), (None, " ".join(long[50:62])), (8, " ".join(long[44:47]))]
    monkeypatch.setattr(decontamination, "PART_WORDS", 40)
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 500)
    rows = texts + [(600, "so: one, TWO! été one two", "taken"), (601, texts[60][1] + " " + texts[61][1], "taken")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    windows = []
    for item, text in items:
        words = re.findall(pattern, _lower(text or ""))
        windows += [(item, words[i:i + 10]) for i in range(max(1, len(words) - 9))] if words else []
    expected = []
    for doc, text, _ in rows:
        words, hit, names = re.findall(pattern, _lower(text or "")), set(), set()
        for item, window in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    names |= {str(item)} if item is not None else set()
        expected.append((doc, tuple(sorted(hit)), tuple(sorted(names))))
    got = [(r.doc_id, tuple(sorted({i for m in r.matches for i in range(m.start, m.start + m.length)})), tuple(r["items"]))
           for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(hit for _, hit, _ in expected)
    longest = max(m.length for r in found for m in r.matches if r.doc_id == rows[60][0])
    assert longest == 35


@pytest.mark.parametrize("entries", [1, 7, 100, 10**6])
def test_longest_matches_do_not_depend_on_slices(monkeypatch, entries):
    source = random.Random(entries)
    bench = [[source.choice((b"a", b"b")) for _ in range(source.randrange(1, 30))] for _ in range(12)] + [[b"a"] * 25]
    shard = [[source.choice((b"a", b"b", b"a", b"c")) for _ in range(source.randrange(60))] for _ in range(20)] + [[b"a"] * 40]
    monkeypatch.setattr(decontamination, "ENTRIES_AT_ONCE", entries)
    wanted = decontamination.suffixes(bench, 4)
    hits = decontamination.search_shard(shard, wanted)
    found = decontamination.longest_matches(hits, wanted)
    got, expected = set(), set()
    for start, stop, text, place in found.tolist():
        document = int(np.searchsorted(hits.documents, start, "right")) - 1
        start, stop = start - int(hits.documents[document]), stop - int(hits.documents[document])
        assert shard[document][start:stop] == bench[text][place:place + stop - start]
        got.add((document, start, stop))
    for document, words in enumerate(shard):
        same = {(i, j) for i in range(len(words)) for j in range(i + 1, len(words) + 1) for text in bench
                if j - i >= min(4, len(text)) and any(text[k:k + j - i] == words[i:j] for k in range(len(text) - (j - i) + 1))}
        expected |= {(document, i, j) for i, j in same if not any((a, b) != (i, j) and a <= i and j <= b for a, b in same)}
    assert got == expected and len(got) == len(found)
    for document, texts in enumerate(decontamination.matched_texts(hits, wanted)):
        joined = b" " + b" ".join(shard[document]) + b" "
        assert texts.tolist() == [n for n, text in enumerate(bench) if any(
            b" " + b" ".join(text[k:k + 4]) + b" " in joined for k in range(max(1, len(text) - 3)))]


def test_an_opening_shared_by_all_texts_is_listed_once(spark):
    opening = "which of the following answers to this question is right now "
    docs = spark.createDataFrame([(i, f"{opening} d{i}") for i in range(300)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, f"{opening} b{i}") for i in range(400)], "item_id long, text string")
    for row in decontamination.find_contamination(docs, bench).collect():
        assert [(m.start, m.length) for m in row.matches] == [(0, 11)]
        assert row["items"] == sorted(map(str, range(400)))


def test_contaminated_documents_leave_and_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a b c", "own"), (2, "d e", "own"), (3, None, None)],
                                 "doc_id long, text string, matches string")
    bench = spark.createDataFrame([(1, "b c")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.drop_contaminated(docs, bench).orderBy("doc_id").collect()] == [
        (2, "d e", "own"), (3, None, None)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert neardup.near_duplicates(docs).collect() == []
    assert repeats.remove_repeats(docs).collect() == []
    assert decontamination.find_contamination(docs, bench).collect() == []


