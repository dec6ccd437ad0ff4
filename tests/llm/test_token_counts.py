"""Token counts of prefixes against the library's own counts."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tierline.llm.token_counts import chars_within, count_prefixes, tokens_before

PARTS = ["a", "b", "th", "e", " ", "  ", "é", "日本", "\n", "\t", "ing", "ﬁ", "▁", "😀", "12", ",", ". ", " the", "́", "\0", "　", "<s>", "</s>", "<0x0A>", "\r\n", "="]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_all_prefixes_count_like_the_library(spark, model_file):
    rng = random.Random(1)
    texts = [None, "", " ", "the end", "the end"] + ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    plain = SentencePieceProcessor(model_file=model_file)
    found = count_prefixes(docs, model_file, "doc_id").withColumn("at", F.explode(F.sequence(F.lit(0), F.col("n_chars") + 1)))
    found = found.withColumns({"before": tokens_before("prefix_steps", "at"), "within": chars_within("prefix_steps", "at")})
    rows = found.collect()
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    for r in rows:
        text = texts[r.doc_id] or ""
        counts = [len(plain.encode(text[:k])) for k in range(len(text) + 1)]
        assert (r.n_bytes, r.n_chars, r.n_tokens) == (len(text.encode()), len(text), counts[-1])
        assert r.before == counts[min(r["at"], len(text))]
        assert r.within == max(k for k, n in enumerate(counts) if n <= r["at"])


def test_long_texts_without_spaces(spark, model_file):
    texts = ["日本語テスト漢字" * 4000, "abcxyz" * 6000, "x" * 25_000, "and so on. " * 9000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    plain = SentencePieceProcessor(model_file=model_file)
    assert sorted(r.n_tokens for r in count_prefixes(docs, model_file).collect()) == sorted(len(plain.encode(t)) for t in texts)


def test_empty_table(spark, model_file):
    assert count_prefixes(spark.createDataFrame([], "doc_id long, text string"), model_file, "doc_id").count() == 0
