"""Fast exact encoding with a tokenizer file of the ``tokenizers`` library.

A byte-level tokenizer always starts a new token at a space after a non-space
character and at a mark after a letter or digit, so a text may be cut there and the
pieces encoded apart.  Natural text repeats its words, so Arrow reduces a batch to
its different pieces, and each worker keeps the ids of those it has met.  New pieces are encoded as one text,
with a special token between them, as a call for each would cost more.
"""

import os
import re
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierline.llm.batches import kept_in_stage

#: Pieces and ids of pieces that a worker remembers before it starts over.  They
#: bound its memory to about 90 MB, as workers go on from task to task.
PIECES_KEPT, IDS_KEPT = 600_000, 4_000_000
#: New pieces that are encoded as one text.
PIECES_AT_ONCE = 10_000

#: All that may count as white space, for a set of characters in a pattern.
_SPACES = r"\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: Stands between the pieces of a text; a text that holds it stays whole.
_CUT = "\0"

_SPACE_RUN = re.compile(r"\s ")
_AT_SPACE = re.compile(r"(?<=\S)(?= )")


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the byte-level vocabulary in ``folder`` (default: the folder
    that the environment variable TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(text: str) -> list[str]:
    if _SPACE_RUN.search(text):
        return _AT_SPACE.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + x for x in rest]]


def pieces(texts: pa.Array, whole: pa.Array) -> pa.Array:
    """Lists of the pieces of each text, cut before each space that follows
    another character than white space, before marks and line ends in words and
    after single line ends; texts marked ``whole`` are one piece."""
    if pc.any(pc.match_substring_regex(texts, f"[{_SPACES}] ")).as_py():
        cut = pc.replace_substring_regex(texts, f"([^{_SPACES}]) ", f"\\1{_CUT} ")
    else:
        cut = pc.replace_substring(texts, " ", f"{_CUT} ")
    cut = pc.replace_substring_regex(cut, r"([A-Za-z0-9])([!-/:-@\[-`{-~\n])", f"\\1{_CUT}\\2")
    cut = pc.replace_substring_regex(cut, f"([^{_SPACES}]\n)([A-Za-z0-9])", f"\\1{_CUT}\\2")
    found = pc.split_pattern(cut, _CUT)
    if not pc.any(whole).as_py():
        return found
    single = pa.LargeListArray if pa.types.is_large_list(found.type) else pa.ListArray
    return pc.if_else(whole, single.from_arrays(pa.array(range(len(texts) + 1), found.offsets.type), texts), found)


class Numbers(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __missing__(self, piece):
        self[piece] = number = len(self)
        return number


class PieceCache:
    """Encodes texts as one flat array of ids with the count of each text.

    ``special`` strings in a text are tokens of their own, so a text with one
    stays whole; ``encode`` gives the ids and counts of pieces not seen before.
    """

    def __init__(self, special, encode):
        self.special, self.encode_new = special, encode
        self._forget()

    def _forget(self):
        self.numbers = Numbers()
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, counts)`` of the texts; None counts as empty."""
        if len(self.numbers) > PIECES_KEPT or len(self.ids) > IDS_KEPT:
            self._forget()
        texts = pa.array(texts, pa.large_string()).fill_null("")
        whole = pc.match_substring(texts, _CUT)
        for string in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, string))
        split = pieces(texts, whole)
        found = split.flatten().dictionary_encode()
        numbers = np.fromiter(map(self.numbers.__getitem__, found.dictionary.to_pylist()), np.int64, len(found.dictionary))
        fresh = list(islice(self.numbers, len(self.starts) - 1, None))
        if fresh:
            ids, counts = self.encode_new(fresh)
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
            self.ids = np.concatenate([self.ids, ids])
        at = numbers[found.indices.to_numpy()]
        taken = pa.LargeListArray.from_arrays(self.starts, self.ids).take(pa.array(at))
        rows = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        return taken.flatten().to_numpy(), np.diff(taken.offsets.to_numpy()[rows])


@kept_in_stage
def encoder(path: str) -> PieceCache:
    """The worker's encoder for a tokenizer file, kept between the tasks of a stage."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    # The library takes the strings of special tokens out of a text first.
    added = tokenizer.get_added_tokens_decoder()
    special = [t.content for t in added.values()]
    marks = [number for number, t in added.items() if not (t.lstrip or t.rstrip or t.single_word)]

    def encode(new):
        ids, counts = [np.zeros(0, np.uint32)], []
        for first in range(0, len(new), PIECES_AT_ONCE):
            some = new[first : first + PIECES_AT_ONCE]
            joined = added[marks[0]].content.join(some) if marks else ""
            if marks and sum(map(joined.count, special)) == len(some) - 1:
                found = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
                ends = np.flatnonzero(found == marks[0])
                ids.append(np.delete(found, ends))
                counts.append(np.diff(ends, prepend=-1, append=len(found)) - 1)
            else:
                found = [np.array(x.ids, np.uint32) for x in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
                ids += found
                counts.append([len(x) for x in found])
        return np.concatenate(ids), np.concatenate(counts)

    return PieceCache(special, encode)
