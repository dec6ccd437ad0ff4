"""Token files and packing against plain encoding, on small made-up texts."""

from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer

from tierline.llm import batches, packing, token_files
from tierline.llm.tokens import encoder, tokenizer_file

TEXTS = ["One. Two, three!\nFour", "a  b   c\n d \n\n e", " x", "x ", "", None, "a b\x1c c", "<|endoftext|> hi", "see <|endoftext|> here", "a<|endoftext|><|endoftext|>b <|endoftext", "don't 's  's x\n\ny _z9² 5",
         "é日本 語. ok", "again and again. " * 900, "One. Two, three!\nFour"]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_pieces_encode_like_whole_texts(plain):
    ids, counts = encoder(tokenizer_file()).encode(TEXTS)
    assert ids.tolist() == [i for x in plain for i in x]
    assert counts.tolist() == [len(x) for x in plain]


def test_a_worker_keeps_its_encoder_for_one_stage(monkeypatch):
    found = []
    for stage in (1, 1, 2):
        monkeypatch.setattr(batches.TaskContext, "get", lambda: SimpleNamespace(stageId=lambda: stage))
        assert not list(batches.slices([]))
        found.append(encoder(tokenizer_file()))
    assert found[0] is found[1] is not found[2]


def test_new_pieces_are_encoded_together():
    # Made-up texts without a special string, and with all kinds of white space.
    texts = ["a b\x85 c\xa0 d", "x\u3000 y\u2003  z\x0b q", "nul\0 in  it\0\0 x", " lead", "trail ", "\t \n  x", "a\r\n b", "", None, " ".join(f"w{i}" for i in range(25_000))]
    tokenizer, calls = Tokenizer.from_file(tokenizer_file()), []
    cache = encoder.__wrapped__(tokenizer_file())
    inner = cache.encode_new
    cache.encode_new = lambda new: calls.append(len(new)) or inner(new)
    for some in (texts, texts[::-1]):
        ids, counts = cache.encode(some)
        expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in some]
        assert ids.tolist() == [i for x in expected for i in x] and counts.tolist() == [len(x) for x in expected]
    assert len(calls) == 1  # nothing is encoded twice


def test_files_hold_every_document_in_order(spark, plain, tmp_path):
    docs = spark.createDataFrame([(None if k == 3 else 50 - k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    index = token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer_file())
    rows = {r.doc_id: r for r in token_files.read_token_files(index, str(tmp_path / "t")).collect()}
    start = 0
    for k in [3, *(k for k in reversed(range(len(TEXTS))) if k != 3)]:
        row, ids = rows[None if k == 3 else 50 - k], [*plain[k], 0]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_planes_round_trip():
    ids = np.random.default_rng(0).integers(0, 2**32, 200_000, dtype=np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids)) == ids).all()
    assert len(token_files.from_planes(token_files.to_planes(ids[:0]))) == 0


def test_pieces_fill_sequences_without_gaps(spark, plain):
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, start int")
    rows = packing.pack(docs, tokenizer_file(), size=64).collect()
    for k, ids in enumerate(plain):
        mine = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        assert b"".join(r.ids for r in mine) == np.array([*ids, 1], "<u4").tobytes()
        assert {r.doc_tokens for r in mine} == {len(ids) + 1}
    for s in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at and r.length * 4 == len(r.ids)
            at += r.length
        assert at <= 64


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(50):
        places = np.concatenate([[0], np.cumsum(rng.integers(1, 9, 12))])
        penalties = rng.integers(0, 9, 13)
        best = {0: 0}
        for j in range(1, 13):
            best[j] = min(best[i] + 20 - (places[j] - places[i]) + penalties[j] for i in range(j) if places[j] - places[i] <= 20)
        cuts = [0, *packing.best_cuts(places, penalties, 20)]
        assert cuts[-1] == 12
        assert sum(20 - (places[b] - places[a]) + penalties[b] for a, b in zip(cuts, cuts[1:], strict=False)) == best[12]


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(none, tokenizer_file()).count() == 0
    index = token_files.write_token_files(none, str(tmp_path / "t"), tokenizer_file())
    assert token_files.read_token_files(index, str(tmp_path / "t")).count() == 0
