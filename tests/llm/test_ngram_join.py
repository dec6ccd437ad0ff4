"""Groups of similar documents against a comparison of all with all, on small
texts made up for the test."""

import random

import pytest

from tierline.llm import ngram_join
from tierline.llm.components import components


def test_components(spark):
    links = [(k, k + 1) for k in range(10, 60)] + [(100, 5), (5, 70), (200, 201), (201, 200), (8, 8)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 10 for k in range(10, 61)}, 5: 5, 70: 5, 100: 5, 200: 200, 201: 200}


def plain(rows):
    sets = {}
    for doc, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    least = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    return {d: (len(s), least[d]) for d, s in sets.items()}


@pytest.mark.parametrize("crowded", [4, 1000])
def test_groups_match_a_full_comparison(spark, monkeypatch, crowded):
    monkeypatch.setattr(ngram_join, "FREQUENT_FROM", 4)
    monkeypatch.setattr(ngram_join, "CROWDED", crowded)
    rng = random.Random(4)
    word = lambda: rng.choice("ABcdefghij") + rng.choice("klmnopqr") + rng.choice("stuvé")
    passage = [word() for _ in range(30)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c d e", "A B C D E"]
    for _ in range(6):
        base = [word() for _ in range(rng.randint(40, 120))]
        for _ in range(7):  # chains: copies of copies, each further from the first
            texts.append(" ".join(base))
            base = list(base)
            for _ in range(rng.randint(0, 3)):
                base[rng.randrange(len(base))] = word()
    texts += [" ".join([word() for _ in range(50)] + passage) for _ in range(12)] + [texts[20], texts[20].upper()]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    found = ngram_join.similar_documents(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain(rows) and len(found) == len(rows)


def test_empty_table(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_words_are_told_apart_by_all_their_letters(spark):
    first = "x" * 9000
    other = first[:5000] + "yz" + first[5002:]
    turned = first[:5000] + "zy" + first[5002:]
    rows = [(1, first), (2, other), (3, turned), (4, other)]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 2, 3: 3, 4: 2}


def test_a_passage_that_many_texts_share_is_ranked_last(spark):
    """Each text, made up for the test, comes to another task, so none sees that it recurs."""
    passage = " ".join(f"common{k}" for k in range(40))
    texts = [(" ".join(f"own{doc}x{k}" for k in range(80)) + " " + passage,) for doc in range(40)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(texts, 40), "text string")
    chosen = ngram_join._rarest(docs, 5, 0.75, ngram_join._loads(docs, 5))
    assert chosen.count() == 40 * 30 and chosen.select("gram").distinct().count() == 40 * 30
