"""The audit of filters against applying them one after the other to texts made
up for the test."""

import random
import re
from itertools import permutations

from tierline.llm import filter_audit


def fails(k, docs):
    doc_id, text, _ = docs[k]
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": any(i is not None and doc_id is not None and i < doc_id and (t or "") == text for i, t, _ in docs),
    }


def test_every_order_matches_applying_the_filters(spark):
    rng = random.Random(4)
    pool = ["a b x", "é" * 300, "word", "Title", "#", "LOUD", "x\x1cy", "\n", "\x0b"] + [f"w{k}" for k in range(400)]
    texts = [None, "", " ", "Q", "#"] + [" ".join(rng.choices(pool[: rng.choice([6, 60, 409])], k=rng.choice([3, 150, 199, 200, 260]))) for _ in range(40)]
    docs = [(rng.choice([None, *range(60)]) if k % 9 == 0 else k, rng.choice(texts), rng.choice(["en", "de", None])) for k in range(150)]
    docs += docs[:5]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 150, 2)] + [(2, 1, 1), (None, 1, 1)]
    good, toxic = {k for k, q, _ in labels if q == 1}, {k for k, _, t in labels if t == 1}
    failing = [fails(k, docs) for k in range(len(docs))]
    expected, total = {}, {}
    for part in ("en", "de", ""):
        mine = [k for k, d in enumerate(docs) if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [k for k in left if failing[k][f]]
                left = [k for k in left if not failing[k][f]]
                total[part, f] = total.get((part, f), 0) + len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(failing[k][f] for k in mine) - len(gone), sum(failing[k][f] and sum(failing[k].values()) == 1 for k in mine),
                    sum(docs[k][0] in good - {None} for k in gone), sum(docs[k][0] in toxic - {None} for k in gone))
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, lang string, part string")
    rows = filter_audit.audit(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(rows) == 3 * 600
    for r in rows:
        assert tuple(r)[3:9] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == total[r.part, r.filter_order[r.step - 1]]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
