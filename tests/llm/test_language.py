"""Language models on small made-up languages, and odd texts."""

import random

import pytest

from tierline.llm import language
from tierline.llm.batches import slices


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    parts = {"aa": ["the", "ing", "and", "ou", "st"], "bb": ["der", "sch", "ung", "ein", "ä"]}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(n))
    rows = [(k, text(lang, 40), lang) for k, lang in enumerate(["aa", "bb"] * 60)]
    return spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "bb"), (902, "", None), (903, "qzx wvk qqz " * 40, None)], "doc_id long, text string, lang string")


def test_held_out_texts_are_recognised(docs):
    models = language.learn(docs.where("doc_id < 80"))
    rows = {r.doc_id: r for r in language.score(docs.withColumnRenamed("lang", "score"), models, "doc_id", "score").toDF("doc_id", "lang", "lang_pred", "share", "nats", "letters", "rejected").collect()}
    assert len(rows) == 124
    assert all(rows[k].lang_pred == rows[k].lang and not rows[k].rejected and 0.5 < rows[k].share <= 1 for k in range(80, 120))
    assert all(rows[k].lang_pred == "und" and rows[k].rejected and rows[k].share == 0 for k in (900, 901, 902))
    assert rows[903].rejected


def test_no_models_and_no_rows(docs):
    assert language.learn(docs.where("lang is null")) is None
    assert {r.lang_pred for r in language.score(docs, None, "doc_id").collect()} == {"und"}
    assert language.score(docs.limit(0), language.learn(docs), "doc_id").count() == 0


def test_large_batches_are_judged_in_parts(spark, docs, monkeypatch):
    def bounded(*args):
        for part in slices(*args):
            assert sum(map(len, part.column("_text").to_pylist())) <= 250_000
            yield part

    models = language.learn(docs.where("doc_id < 80"))
    monkeypatch.setattr(language, "slices", bounded)
    long = docs.where("doc_id = 0").selectExpr("explode(sequence(1, 60)) as doc_id", "repeat(concat(text, ' '), 50) as text").coalesce(1)
    assert {r.lang_pred for r in language.score(long, models, "doc_id").collect()} == {"aa"}
