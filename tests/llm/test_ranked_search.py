"""Ranked search against scoring every document, on texts made up for the test."""

import random
import re
from collections import Counter
from math import floor, log

from tierline.llm import ranked_search


def terms(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low)


def plain(docs, items, top):
    held = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    df = Counter(w for _, t in held for w in set(t))
    out = []
    for item, text in items:
        scored = []
        for doc_id, found in held:
            if found:
                tf, m, score = Counter(found), 75 + 25 * len(found) * n_docs // total, 0
                for t in terms(text):
                    score += floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m))
                if score > 0:
                    scored.append((-score, doc_id is None, doc_id or 0))
        out += [(item, rank, None if none else d, -s) for rank, (s, none, d) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


def test_ranking_matches_scoring_everything(spark, monkeypatch):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(300)] + ["Été", "日本", "x-y", "A", "a", "don't", "[", "\x00z", "\x1ca"]
    docs = [(k, " ".join(rng.choices(words[: rng.choice([20, 309])], k=rng.choice([1, 5, 80, 400])))) for k in range(400)]
    docs += [(None, "w1 w2 w3"), (None, "w1"), (900, None), (901, ""), (902, "-- !"), *docs[:30], *[(1000 + k, docs[5][1]) for k in range(60)]]
    items = [(k, " ".join(rng.choices(words, k=rng.choice([1, 3, 40])))) for k in range(30)] + [(30, None), (31, ""), (32, "nowhere"), (33, "w1 W1 w1"), (33, "w1 W1 w1"), (None, "w2"), (34, docs[5][1])]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(3)
    queries = spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, rank string")
    expected = plain(docs, items, 7)
    assert sorted(map(tuple, ranked_search.search(frame, queries, top=7).collect()), key=str) == expected
    # Searching in many small blocks of queries changes nothing.
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 900)
    assert sorted(map(tuple, ranked_search.search(frame, queries, top=7).collect()), key=str) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert [tuple(r)[:3] for r in ranked_search.search(docs, items).collect()] == [("q", 1, 1)]
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
