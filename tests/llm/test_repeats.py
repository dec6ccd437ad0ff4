"""Removal of repeated strings and passages against plain searches, on small
made-up texts with planted copies."""

import random
from collections import Counter

import numpy as np
import pytest

from tierline.llm import byte_repeats, repeats, word_repeats


def corpus(seed):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("abé \n") for _ in range(n))
    passages = [text(60), text(25), "ab " * 40]
    texts = [text(rng.randint(0, 30)) + rng.choice(passages) + text(rng.randint(0, 30)) for _ in range(60)]
    return [(k, t) for k, t in enumerate([None, "", "a", *texts, texts[0], passages[0] + passages[0]])]


def plain_bytes(rows, length):
    seen, out = set(), {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone.update(range(i, i + length))
            seen.add(data[i : i + length])
        out[doc] = (bytes(b for i, b in enumerate(data) if i not in gone), len(data), len(gone), sum(i - 1 not in gone for i in gone))
    return out


@pytest.mark.parametrize("common", [3, 1000])
def test_bytes_that_stand_earlier_go(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON_ANCHOR", common)  # also as single windows
    rows = corpus(1)
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows[::-1]], "doc_id long, text string, runs int")
    found = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in byte_repeats.without_repeats(docs, length=20, trigger=5).collect()}
    assert found == plain_bytes(rows, 20)


@pytest.mark.parametrize("common", [3, 1000])
def test_passages_that_stand_elsewhere_go(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON_ANCHOR", common)
    rows = corpus(2)
    windows = Counter()
    split = {d: (t or "").encode().split() for d, t in rows}
    for words in split.values():
        windows.update(tuple(words[i : i + 6]) for i in range(len(words) - 5))
    found = {r.doc_id: r for r in word_repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=6, minimiser=2).collect()}
    assert len(found) == len(rows)
    for doc, words in split.items():
        gone = {k for i in range(len(words) - 5) if windows[tuple(words[i : i + 6])] > 1 for k in range(i, i + 6)}
        assert found[doc].kept.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert (found[doc].n_words, found[doc].n_removed) == (len(words), len(gone))


@pytest.mark.parametrize("factor", [0x9E3779B97F4A7C15, 0])  # with 0 all hashes are equal
def test_first_of_equal_windows(monkeypatch, factor):
    monkeypatch.setattr(repeats, "_FACTOR", np.uint64(factor))
    numbers = np.random.default_rng(3).integers(0, 3, 400)
    starts = np.concatenate([np.arange(0, 190), np.arange(200, 396)])
    windows = [tuple(numbers[s : s + 5]) for s in starts]
    assert repeats.first_equal(numbers, starts, 5).tolist() == [windows.index(w) for w in windows]
    assert not len(repeats.first_equal(numbers, starts[:0], 5))


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "x " + text)], "doc_id long, text string")
    assert sorted(r.n_removed for r in byte_repeats.without_repeats(docs).collect()) == [0, len(text), len(text)]
    assert [r.n_removed for r in byte_repeats.without_repeats(docs.where("doc_id = 1")).collect()] == [0, 0]
    assert [r.n_removed for r in word_repeats.without_repeats(docs).collect()] == [60, 60, 60]
    assert byte_repeats.without_repeats(docs.limit(0)).count() == 0 == word_repeats.without_repeats(docs.limit(0)).count()


def test_texts_of_a_repeated_id_stay_apart(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text), (1, "short"), (1, "other " * 3 + " ".join(f"v{k}" for k in range(90))), (2, text)]
    found = {(r.doc_id, r.n_bytes): r.n_removed for r in byte_repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(d, len(t)): len(t) if d == 2 else 0 for d, t in rows}


def test_words_that_stand_once_stay_in_texts_of_one_id(spark):
    rng = random.Random(8)
    # Many texts of one id and of none share anchors, as their few words recur.
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randint(10, 40))) for _ in range(60)]
    rows = [(None if k % 2 else 1, t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    windows = Counter(tuple(t.split()[i : i + 8]) for t in texts for i in range(len(t.split()) - 7))
    wanted = []
    for doc, text in rows:
        words = text.split()
        gone = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        wanted.append((str(doc), " ".join(w for i, w in enumerate(words) if i not in gone)))
    found = word_repeats.without_repeats(docs, length=8, minimiser=2).collect()
    assert sorted((str(r.doc_id), r.kept) for r in found) == sorted(wanted)


def test_bytes_shared_by_texts_without_an_id_stay_once(spark):
    shared = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(None, shared + " one"), (None, shared + " two")], "doc_id long, text string")
    assert sorted(r.n_removed for r in byte_repeats.without_repeats(docs).collect()) == [0, len(shared) + 1]


def test_texts_are_searched_for_anchors_once(spark):
    docs = repeats.placed(spark.createDataFrame(corpus(1), "doc_id long, text string"))
    kind = repeats.Windows(12, 4, byte_repeats._hashes, byte_repeats._encoded, bytes, byte_repeats._numbers)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plan = repeats.repeated_windows(docs, kind, first_stays=True)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("MapInArrow find(") == 1
