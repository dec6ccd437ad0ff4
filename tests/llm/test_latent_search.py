"""Benchmark passages planted in small made-up texts."""

import random

import numpy as np

from tierline.llm import latent_search, word_repeats


def test_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(50):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(0, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert latent_search.common_words(a, b) == best[-1][-1]


def test_copies_and_reworded_passages_are_found(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklm", k=rng.randint(3, 8))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(k, text(30)) for k in range(20)] + [(90, None), (91, " . ")]
    docs = [(k, text(200)) for k in range(60)]
    for k in range(10):  # whole, in capitals with marks, and with each tenth word changed
        passage = items[k][1].split()
        if k % 3 == 1:
            passage = [w.upper() + "," for w in passage]
        if k % 3 == 2:
            passage[::10] = text(3).split()
        docs.append((100 + k, f"{text(33)} {' '.join(passage)} {text(50)}"))
    docs += [(200, None), (201, ""), (202, items[5][1]), (202, items[5][1])]
    found = latent_search.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [*((100 + k, k) for k in range(10)), (202, 5), (202, 5)]


def test_few_items_are_found_as_well_as_many(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklm", k=rng.randint(3, 8))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(k, text(30)) for k in range(40)]
    docs = [(k, text(200)) for k in range(60)]
    for k, passage in items:  # a fifth of the words changed, three of them to the same one
        passage = passage.split()
        passage[::6] = text(5).split()
        passage[1::12] = ["zzyzx"] * 3
        docs.append((100 + k, f"{text(33)} {' '.join(passage)} {text(50)}"))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    for number in (1, 19, 20, 40):
        found = latent_search.find_passages(table, spark.createDataFrame(items[:number], "item_id long, text string")).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(100 + k, k) for k in range(number)]


def test_the_space_of_items_holds_nothing_else(spark):
    weights = np.ones(latent_search.TERMS, np.float32)
    space = latent_search.latent_space(spark.createDataFrame([("one two three",), ("four five six",)], "text string"), weights)
    terms = latent_search._term(latent_search.split_terms(["one two three four five six"])[0])
    assert np.count_nonzero(np.abs(space).max(axis=0) > 1e-6) == 2
    assert np.abs(np.delete(space, terms, axis=0)).max() < 1e-6


def test_empty_sides(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert latent_search.find_passages(docs.limit(0), items).count() == 0
    assert latent_search.find_passages(docs, items.limit(0)).count() == 0


def test_words_of_many_texts_are_hashed_as_single_words():
    texts = [None, "", " ,", "One two", "\u00e9t\u00e9-ONE \x0b x9", "y" * 9000 + " two"]
    words = [[], [], [], [b"one", b"two"], ["\u00e9t\u00e9".encode(), b"one", b"x9"], [b"y" * 9000, b"two"]]
    hashes, starts = word_repeats.split_hashes(texts, latent_search._PLAIN)
    assert starts.tolist() == [0, 0, 0, 0, 2, 5, 7]
    assert hashes.tolist() == word_repeats.word_hashes([w for part in words for w in part]).tolist()
