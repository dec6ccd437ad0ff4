"""Stages of the corpus pipeline on small texts made up for the tests."""

import random

import corpus_pipeline


def test_one_row_of_each_group_keeps_its_text(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [(1, text("a")), (1, text("a")), (2, text("a") + " end"),  # landed twice, with a near copy
            (None, text("b")), (None, text("b")), (None, text("b") + " end"), (None, text("c")), (3, text("c")),
            (4, text("d")), (4, text("e")), (5, text("e")), (6, "few words"), (None, None), (None, None)]
    docs = spark.createDataFrame([(*r, "en", "s", len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    found = [(r.doc_id, (r.text or "")[:60]) for r in kept.collect()]
    assert kept.columns == docs.columns
    assert sorted(found, key=str) == sorted([(1, text("a")[:60]), (None, text("b")[:60]), (3, text("c")[:60]), (4, text("d")[:60]), (4, text("e")[:60]), (6, "few words"), (None, "")], key=str)
    after = corpus_pipeline.own_passages(spark, kept, "")
    assert sorted(r.text or "" for r in after.collect()) == sorted(r.text or "" for r in kept.collect())


def test_one_copy_of_a_passage_stays_and_lines_too(spark):
    passage = " ".join(f"p{k}" for k in range(40))
    texts = [(None, f"one\n\n1.  {passage}\nend"), (None, f"two\n\n2.  {passage}\nclose"), (7, "other\n text "), (7, f"{passage} three"), (8, passage), (9, passage + " "), (None, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in texts], "doc_id long, text string, n_chars long")
    found = corpus_pipeline.own_passages(spark, docs, "").collect()
    whole = [r.text for r in found if passage in (r.text or "")]
    assert len(whole) == 1 and whole[0] in [t for _, t in texts]
    cut = {f"one\n\n1.  {passage}\nend": "one\n\n1.  end", f"two\n\n2.  {passage}\nclose": "two\n\n2.  close", f"{passage} three": "three", passage: None, passage + " ": None}
    assert sorted(r.text for r in found if r.text) == sorted([whole[0], "other\n text ", *(v for k, v in cut.items() if k != whole[0] and v)])
    assert all(r.n_chars == len(r.text) for r in found if r.text is not None)
    assert corpus_pipeline.own_passages(spark, docs.drop("n_chars"), "").columns == ["doc_id", "text"]


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, folder, docs):
    spark.createDataFrame([(*r, "s", len(r[1] or "")) for r in docs], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    items = [(k, " ".join(f"item{k}word{j}" for j in range(25))) for k in range(3)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return items


def test_all_stages_on_an_empty_table(spark, tmp_path):
    tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_documents_with_a_benchmark_passage_go(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]
    own = lambda: " ".join(rng.choices(words, k=80))
    docs = [(k, own(), "en") for k in range(40)]
    items = tables(spark, tmp_path, docs)
    planted = [(100 + k, f"{own()} {text} {own()}", "en", "s", 0) for k, text in items]
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.no_benchmark(spark, table.union(spark.createDataFrame([*planted, (None, None, None, None, None)], COLUMNS)), str(tmp_path))
    assert found.columns == table.columns
    assert sorted((r.doc_id for r in found.collect()), key=str) == sorted([*range(40), None], key=str)


def test_packing_keeps_every_token(spark):
    docs = spark.createDataFrame([(k, "some words " * (k * 40)) for k in range(12)] + [(None, None)], "doc_id long, text string")
    pieces = corpus_pipeline.packed(spark, docs, "").collect()
    sizes = {}
    for piece in pieces:
        sizes[piece.doc_id] = sizes.get(piece.doc_id, 0) + piece.length
    assert sizes == {piece.doc_id: piece.doc_tokens for piece in pieces} and len(sizes) == 13
