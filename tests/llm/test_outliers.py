"""Document statistics against a plain count, and outliers among made-up texts."""

import random
import re
from collections import Counter

from tierline.llm import outliers


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len({k for i, t in enumerate(triples) if often[t] > 1 for k in (i, i + 1, i + 2)}))


def test_statistics_match_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "  x y é𝄞 <|>", "a a a a", "x\n x\nx\n\n x\r\n x", "a b c d a b c", " a b a b a b "]
    texts += ["".join(rng.choice(["a", "bb", "#", " ", " ", "\n", "\t", "\x0b"]) for _ in range(rng.randint(1, 300))) for _ in range(60)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    for row in outliers.text_statistics(docs, "doc_id").collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain(texts[row.doc_id]), repr(texts[row.doc_id])


def test_outliers_of_a_group_go_and_the_rest_stays(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    rows = [(k, " ".join(word() for _ in range(rng.randint(60, 400))), "en" if k % 2 else None, "s", "clash") for k in range(300)]
    rows += [(1000 + k, " ".join(word() + "%%%%" for _ in range(90)), "en", "s", "clash") for k in range(20)]
    rows += [(2000, " ".join(word() + "%%%%" for _ in range(90)), "rare", "s", ""), (3000, None, "en", "s", ""), (3001, "the end " * 100, "en", "s", "")]
    found = {r.doc_id: r for r in outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance string")).collect()}
    assert len(found) == len(rows)
    assert all(found[k].kept for k in range(300)) and not any(found[1000 + k].kept for k in range(20))
    assert not found[2000].kept  # the only one of its language, judged by the corpus
    assert found[3000].base_failed and found[3001].base_failed and not found[3001].kept


def test_small_groups_are_judged_by_their_language_or_the_corpus(spark):
    rng = random.Random(6)
    word = lambda n: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(n, n + 6)))
    text = lambda n, mark="": " ".join(word(n) + mark for _ in range(rng.randint(60, 400)))
    # No source has more than two texts; words of the second language are long.
    rows = [(k, text(2), "a", f"s{k // 2}") for k in range(300)] + [(1000 + k, text(12), "b", f"s{k // 2}") for k in range(60)]
    rows += [(2000, text(2, "%%%%"), "a", "s0"), (2001, text(12, "%%%%"), "b", None), (2002, text(2, "%%%%"), None, None), (2003, text(2), None, None), (2004, text(12), "a", None)]
    found = {r.doc_id: r for r in outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(found) == len(rows) and all(r.distance is not None for r in found.values())
    assert {k for k, r in found.items() if not r.kept} == {2000, 2001, 2002, 2004}


def test_empty_table(spark):
    assert outliers.judge(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
