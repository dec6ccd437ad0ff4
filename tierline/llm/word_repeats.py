"""Removal of word sequences that stand in the corpus more than once.

Consecutive windows of words that share their minimiser travel as one packed
string, a super-k-mer, to the minimiser's bucket, where sorting counts equal
windows exactly.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tierline.llm.batches import slices
from tierline.llm.repeats import NO_ID, Windows, covered, placed, repeated_windows

_TABLE = np.random.default_rng(9).integers(0, 2**64, 256, dtype=np.uint64)


#: A word and the white space after it.
_WORD_AND_SPACE = re.compile(rb"[^\t-\r ]+[\t-\r ]*")


def split_words(text) -> list[bytes]:
    """Words between spaces and the characters 0x09 to 0x0D, in UTF-8."""
    return (text or "").encode().split()


def _powers(factor: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, factor, np.uint64), dtype=np.uint64)


#: Powers of an odd number, for the places of letters in a word.
_POWERS = _powers(0x9E3779B97F4A7C15, 4096)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return _hashed(np.frombuffer(b"".join(words), np.uint8), np.fromiter(map(len, words), np.int64, len(words)))


def split_hashes(texts, signs: bytes) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` of the words of all texts, and where each text begins, plus
    the end.  ``signs`` translates the bytes of the texts; spaces then part words."""
    parts = [b"", *((t or "").encode() for t in texts), b""]
    data = np.frombuffer(b" ".join(parts).translate(signs), np.uint8)
    letter = data != 32
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    begins = np.cumsum([len(p) + 1 for p in parts[:-1]])
    return _hashed(data[letter], edges[1::2] - edges[::2]), np.searchsorted(edges[::2], begins)


def _hashed(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of the words of these ``sizes`` that lie end to end in ``data``."""
    if not len(sizes):
        return np.zeros(0, np.uint64)
    starts = np.cumsum(sizes) - sizes
    letters = _TABLE[data]
    places = np.arange(len(letters)) - np.repeat(starts, sizes)
    letters *= _POWERS[places % 4096]
    if (longest := int(sizes.max())) > 4096:
        letters *= np.append(np.uint64(1), _powers(int(_POWERS[-1]), longest // 4096))[places // 4096]
    sums = np.add.reduceat(letters, starts) + sizes.astype(np.uint64)
    return (sums ^ (sums >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _hashes(texts):
    split = [split_words(t) for t in texts]
    return word_hashes([w for words in split for w in words]), np.cumsum([0, *map(len, split)])


def _numbers(strings):
    numbers, split = {}, [s.split(b" ") for s in strings]
    return np.array([numbers.setdefault(w, len(numbers)) for words in split for w in words]), np.array([len(words) for words in split])


def without_repeats(docs: DataFrame, length: int = 35, minimiser: int = 8, first_stays: bool = False, own_space: bool = False) -> DataFrame:
    """Remove from each text of ``docs`` (doc_id, text) the words covered by a
    window of ``length`` words whose sequence also starts anywhere else, or, with
    ``first_stays``, earlier: in a smaller doc_id or before it in the same text.

    Returns ``doc_id, kept`` (the other words, joined by one space, or with
    ``own_space`` by the white space that follows each in the text), ``n_words``
    and ``n_removed``.  A repeated row is another document, so both
    lose what they share, but not with ``first_stays``.  A null text has no words; texts of fewer than
    ``length`` words stay whole.
    """
    kind = Windows(length, minimiser, _hashes, split_words, b" ".join, _numbers)

    def remove(batches):
        for batch in slices(batches):
            rows = []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
                words = _WORD_AND_SPACE.findall((text or "").encode()) if own_space else split_words(text)
                kept = [w for w, gone in zip(words, covered(len(words), runs, length).tolist(), strict=True) if not gone] if runs else words
                rows.append(((b"".join(kept).strip() if own_space else b" ".join(kept)).decode(), len(words), len(words) - len(kept)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "kept", "n_words", "n_removed"])

    rows = placed(docs)
    return rows.join(repeated_windows(rows, kind, first_stays), "row_id", "left").select(F.when(F.col("place") != NO_ID, F.col("place")).alias("doc_id"), "text", "runs").mapInArrow(remove, "doc_id long, kept string, n_words long, n_removed long")
