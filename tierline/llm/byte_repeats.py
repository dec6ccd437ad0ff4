"""Removal of byte strings that stand earlier in the corpus.

Strings of a fixed length are grouped by the short sequence of least rolling hash
in them, which equal strings share, and compared exactly within each group, so
the corpus itself is never sorted.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tierline.llm.batches import slices
from tierline.llm.repeats import NO_ID, Windows, covered, placed, repeated_windows

_TABLE = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)


def _encoded(text) -> bytes:
    return (text or "").encode()


def _hashes(texts):
    data = [_encoded(t) for t in texts]
    return _TABLE[np.frombuffer(b"".join(data), np.uint8)], np.cumsum([0, *map(len, data)])


def _numbers(strings):
    return np.frombuffer(b"".join(strings), np.uint8), np.array([len(s) for s in strings])


def without_repeats(docs: DataFrame, length: int = 100, trigger: int = 24) -> DataFrame:
    """Remove from each text of ``docs`` (doc_id, text) the bytes covered by a
    string of ``length`` bytes that also starts earlier.

    Returns ``doc_id, kept`` (the other bytes, joined), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (removed stretches).  Earlier means in a
    smaller doc_id, null first, or at an earlier place of the same text; texts
    of one doc_id, or of none, follow each other in a fixed order.  Rows alike in
    doc_id and text don't make each other repeated.  A null text is empty; texts
    shorter than ``length`` stay whole.
    """
    kind = Windows(length, trigger, _hashes, _encoded, bytes, _numbers)

    def remove(batches):
        for batch in slices(batches):
            rows = []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
                data = _encoded(text)
                if runs:
                    gone = covered(len(data), runs, length)
                    spans = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                    rows.append((kept, len(data), len(data) - len(kept), spans))
                else:
                    rows.append((data, len(data), 0, 0))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.binary(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    rows = placed(docs)
    return rows.join(repeated_windows(rows, kind, first_stays=True), "row_id", "left").select(F.when(F.col("place") != NO_ID, F.col("place")).alias("doc_id"), "text", "runs").mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
