"""Exact token counts of every prefix of a text.

A text may end at any character, and cutting inside a token changes the tokens
before the cut, so counts of prefixes can't be read off the tokens of the whole.
They follow from each other instead: the last token of a prefix is the one that
stands unmerged behind the last token of the shorter prefix before it, and
exactly one token does.  One step through the text thus counts all its prefixes.
Stored beside the text, they tell how long any beginning is and where a token
budget ends, without encoding again.

For sentencepiece models of kind BPE with byte fallback that leave characters
as they are.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType

from tierline.llm.batches import slices
from tierline.llm.tokens import Numbers, words

#: Words and characters of words that a worker remembers before it starts over.
WORDS_KEPT, CHARACTERS_KEPT = 400_000, 20_000_000
#: Answers on neighbouring tokens that a worker remembers (about 100 bytes each).
PAIRS_KEPT = 500_000


class PrefixCounter:
    """Counts the tokens of all prefixes of texts with one model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        n = self.model.vocab_size()
        self.ids = {self.model.id_to_piece(i): i for i in range(n) if not (self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i))}
        if any("▁" in piece.lstrip("▁") for piece in self.ids):
            raise ValueError("the model has tokens that span words")
        self.longest = max(map(len, self.ids))
        self._forget()

    def _forget(self):
        self.numbers = Numbers()
        self.steps, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.after, self.pairs = {}, 0  # token -> {next token: whether they stand apart}

    def _stand_apart(self, left: str, right: str) -> bool:
        """Whether the two tokens are what their joined text is encoded as."""
        # No token holds a tab, so nothing merges with what the library puts in front.
        found = self.model.encode("\t" + (left + right).replace("▁", " "))[2:]
        known = found == [self.ids[x] for x in (left, right) if x]
        self.after.setdefault(left, {})[right] = known
        self.pairs += 1
        return known

    def _add_steps(self, word: str, steps: list[int]) -> None:
        """Append by how much each character of a word (spaces as ▁) changes the
        number of tokens of the word up to it."""
        ids, after, longest = self.ids, self.after, self.longest
        # Of the prefixes: tokens, last token, and which tokens stand apart behind it.
        counts, last, follow = [0], [""], [after.setdefault("", {})]
        start, end = 0, 1
        while end <= len(word):
            # Mostly the last token grows by the character; else look for its begin.
            for begin in (start, *range(end - 1, max(0, end - longest) - 1, -1)):
                token = word[begin:end]
                if token in ids:
                    known = follow[begin].get(token)
                    if known or (known is None and self._stand_apart(last[begin], token)):
                        counts.append(counts[begin] + 1)
                        start = begin
                        break
            else:  # a character outside the vocabulary is one token for each byte
                token, start = "", end
                counts.append(counts[-1] + len(word[end - 1].encode()))
            steps.append(counts[end] - counts[end - 1])
            last.append(token)
            follow.append(after.setdefault(token, {}))
            end += 1
            if end > 10_000:  # only the last few prefixes are looked at again
                gone = end - longest - 1
                word, start, end = word[gone:], start - gone, end - gone
                del counts[:gone], last[:gone], follow[:gone]

    def count(self, texts) -> list[np.ndarray]:
        """For each text, by how much each of its characters changes the number
        of tokens of the text up to it.  They sum up to the text's tokens."""
        if len(self.numbers) > WORDS_KEPT or len(self.steps) > CHARACTERS_KEPT or self.pairs > PAIRS_KEPT:
            self._forget()
        number, rows, ends = self.numbers.__getitem__, [], [0]
        for text in texts:
            if text:
                rows.extend(map(number, words(" " + text.replace("▁", " "))))
            ends.append(len(rows))
        fresh = list(islice(self.numbers, len(self.starts) - 1, None))
        if fresh:
            steps = []
            for word in fresh:
                self._add_steps(word.replace(" ", "▁"), steps)
            self.steps = np.concatenate([self.steps, np.array(steps, np.int32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(word) for word in fresh])])
        at = np.array(rows, np.int64)
        begin, lengths = self.starts[at], self.starts[at + 1] - self.starts[at]
        places = np.concatenate([[0], np.cumsum(lengths)])
        flat = self.steps[np.arange(places[-1]) + np.repeat(begin - places[:-1], lengths)]
        out = []
        for text, a, b in zip(texts, ends, ends[1:]):
            own = flat[places[a] : places[b]]
            # The space that the library puts in front is no character of the text.
            out.append(np.concatenate([own[:1] + own[1:2], own[2:]]) if text else own)
        return out


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """The worker's counter for a model file, kept between tasks."""
    return PrefixCounter(path)


def _packed(steps: np.ndarray) -> bytes:
    """One byte a character, or a zero and four bytes each where a step doesn't
    fit.  The first step is never zero, so the two can be told apart."""
    small = steps.astype(np.int8)
    return small.tobytes() if (small == steps).all() else b"\0" + steps.astype("<i4").tobytes()


def _counts(packed: bytes) -> np.ndarray:
    """Tokens of the first 1, 2, ... characters."""
    wide = packed[:1] == b"\0"
    return np.cumsum(np.frombuffer(packed[1:], "<i4") if wide else np.frombuffer(packed, np.int8), dtype=np.int64)


def count_prefixes(docs: DataFrame, model_file: str, *keep: str) -> DataFrame:
    """The columns ``keep`` with ``n_bytes``, ``n_chars``, ``n_tokens`` and
    ``prefix_steps`` of each whole ``text``.

    ``prefix_steps`` holds the counts of all prefixes in about a byte a
    character; read it with ``tokens_before`` and ``chars_within``.  Null counts
    as empty and has no tokens; repeated rows stay; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(model_file).count
        for rows in slices(batches):
            steps = count(rows.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*[rows.column(c) for c in keep], pa.compute.binary_length(rows.column("text")).cast("int64").fill_null(0), pa.array([len(s) for s in steps], pa.int64()),
                 pa.array([int(s.sum()) for s in steps], pa.int64()), pa.array([_packed(s) for s in steps], pa.binary())],
                [*keep, "n_bytes", "n_chars", "n_tokens", "prefix_steps"])

    own = docs.select(*keep, "text")
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in own.schema.fields[:-1])
    return own.mapInArrow(run, f"{kept}n_bytes long, n_chars long, n_tokens long, prefix_steps binary")


@F.pandas_udf(LongType())
def tokens_before(prefix_steps: pd.Series, n_chars: pd.Series) -> pd.Series:
    """Tokens of the text's first ``n_chars`` characters, or of all if fewer."""
    return pd.Series([int(_counts(p)[: max(0, n)][-1:].sum()) for p, n in zip(prefix_steps, n_chars)])


@F.pandas_udf(LongType())
def chars_within(prefix_steps: pd.Series, budget: pd.Series) -> pd.Series:
    """Characters of the longest beginning with at most ``budget`` tokens."""
    return pd.Series([int(np.append(0, np.flatnonzero(_counts(p) <= b) + 1)[-1]) for p, b in zip(prefix_steps, budget)])
