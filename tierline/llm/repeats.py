"""Windows of a fixed length that stand in a corpus more than once.

Comparing every window of every text would move the corpus many times over.
Here consecutive windows that share an anchor (the short sequence of least
rolling hash within them) form one run.  Equal windows have equal anchors, so
only runs whose anchor recurs are cut out and sent, as one string each, to the
bucket of their anchor, where their windows are compared exactly.

Skew: a task sends a string that it meets again no more than twice, and runs
with a very common anchor travel as single windows, dealt by their content.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tierline.llm.batches import row_identity, slices

#: From so many runs on, the runs of one anchor are dealt as single windows.
COMMON_ANCHOR = 20_000
#: Strings that a task remembers to have sent, and symbols compared at once.
STRINGS_KEPT, SYMBOLS_AT_ONCE = 300_000, 1_000_000

#: Stands for a null doc_id.
NO_ID = -(2**63)

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Windows:
    """What a window is: ``length`` symbols of a text, with anchors of
    ``anchor`` symbols.  ``hashes`` gives a number for each symbol of a text,
    ``symbols`` splits it, ``join`` makes one string of some of its symbols and
    ``numbers`` gives the symbols of such strings as exact small numbers and
    their count in each."""

    length: int
    anchor: int
    hashes: Callable
    symbols: Callable
    join: Callable
    numbers: Callable


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each ``width`` consecutive ones."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def runs(hashes: np.ndarray, starts: np.ndarray, kind: Windows) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor in texts laid end to end (``starts``: the
    first symbol of each text, and the end): anchor hash, text, first window and
    number of windows."""
    if len(hashes) < kind.length:
        return tuple(np.zeros((4, 0), np.int64))
    grams, done = hashes, 1
    while done < kind.anchor:
        step = min(done, kind.anchor - done)
        grams = grams[:-step] * _FACTOR + grams[step:]
        grams ^= grams >> np.uint64(32)
        done += step
    grams = grams * _FACTOR
    placed = (grams & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(grams), dtype=np.uint64)
    places = _least(placed, kind.length - kind.anchor + 1) & np.uint64(0xFFFFFFFF)
    counts = np.maximum(np.diff(starts) - kind.length + 1, 0)
    texts = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(texts)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = places[starts[texts] + at].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]])[: len(places)])
    return grams[places[first]].view(np.int64), texts[first], at[first], np.diff(np.append(first, len(places)))


def first_equal(numbers: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` numbers that begins at one of the ``starts``
    (ascending), the index of the first window equal to it.

    Windows are grouped by a rolling hash, and then compared with the first of
    their group: where the windows before both were equal too, only by their last number.
    """
    if not len(starts):
        return np.zeros(0, np.int64)
    powers = np.cumprod(np.full(len(numbers), _FACTOR), dtype=np.uint64)
    mixed = (numbers.astype(np.uint64) + np.uint64(1)) * _FACTOR
    mixed ^= mixed >> np.uint64(32)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * powers, dtype=np.uint64)])
    hashes = (sums[starts + length] - sums[starts]) * powers[len(numbers) - 1 - starts]
    order = np.argsort(hashes)
    ranked = hashes[order]
    groups = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    first = np.empty(len(starts), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(order, groups), np.diff(groups, append=len(order)))

    other = np.flatnonzero(first != np.arange(len(first)))
    left, right = starts[other], starts[first[other]]
    follows = np.concatenate([[False], (np.diff(left) == 1) & (np.diff(right) == 1)])[: len(other)]
    equal = (numbers[left + length - 1] == numbers[right + length - 1]).all()
    left, right = left[~follows], right[~follows]
    if equal and all((numbers[left + i] == numbers[right + i]).all() for i in range(length - 1)):
        return first
    # Different windows have one hash.
    _, first, same = np.unique(np.lib.stride_tricks.sliding_window_view(numbers, length)[starts], axis=0, return_index=True, return_inverse=True)
    return first[same.ravel()]


def repeated_windows(docs: DataFrame, kind: Windows, first_stays: bool) -> DataFrame:
    """For each ``row_id`` of ``docs`` (see ``placed``) with repeated windows,
    their ``runs``: an array of (start, n).

    With ``first_stays`` a window counts only if an equal one starts earlier, in
    a smaller doc_id (null is least), in a text of the same doc_id with a smaller
    row_id, or earlier in the same text; without, if one starts anywhere else,
    also in a repeated row.
    """
    def find(batches):
        for batch in slices(batches):
            hashes, starts = kind.hashes(batch.column("text").to_pylist())
            keys, texts, first, n = runs(hashes, starts, kind)
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column("row_id").take(pa.array(texts)), pa.array(first * 256 + n)], ["anchor", "row_id", "run"])

    def cut(batches):
        sent: dict[int, list] = {}
        for batch in slices(batches):
            out = []
            for place, row_id, text, found in zip(*(batch.column(c).to_pylist() for c in ("place", "row_id", "text", "found")), strict=True):
                symbols, again = kind.symbols(text), []
                for start, n, anchor in sorted(((x["run"] // 256, x["run"] % 256, x["anchor"]) for x in found), key=lambda x: x[:2]):
                    for at, count in [(start + i, 1) for i in range(n)] if anchor is None else [(start, n)]:
                        string = kind.join(symbols[at : at + count + kind.length - 1])
                        digest = xxhash.xxh3_128_intdigest(string)
                        bucket = anchor if anchor is not None else (digest & 0x7FFFFFFFFFFFFFFF)
                        before = sent.get(digest)
                        if before is None:
                            sent[digest] = [(place, row_id, at), False]
                            out.append((bucket, place, row_id, at, count, string))
                        elif first_stays and (place, row_id, at) <= before[0]:
                            if (place, row_id, at) != before[0]:
                                before[0] = place, row_id, at
                                out.append((bucket, place, row_id, at, count, string))
                        else:
                            if again and again[-1][0] + again[-1][1] == at:
                                again[-1][1] += count
                            else:
                                again.append([at, count])
                            if not first_stays and not before[1]:
                                before[1] = True
                                out.append((bucket, None, None, at, count, string))
                out += [(row_id, None, row_id, at, count, None) for at, count in again]
                if len(sent) > STRINGS_KEPT:
                    sent.clear()
                if len(out) > 20_000:
                    yield batch_of(out, cut_types)
                    out = []
            yield batch_of(out, cut_types)

    def compare(batches):
        held, size, last = [], 0, None
        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                bucket, _, row_id, at, count, string = row
                if string is None:
                    found.append((row_id, at, count))
                    continue
                if size > SYMBOLS_AT_ONCE and bucket != last:  # all strings of a bucket stay together
                    yield from matched(held)
                    held, size = [], 0
                held.append(row)
                size, last = size + len(string), bucket
            yield batch_of(found, mark_types)
        if held:
            yield from matched(held)

    def matched(rows):
        # In the order of the corpus, so that the first of equal windows is the earliest.
        rows = sorted(rows, key=lambda row: (row[1] is None, row[1:4]))
        _, _, row_ids, starts, counts, strings = zip(*rows, strict=True)
        numbers, sizes = kind.numbers(strings)
        counts, owner = np.array(counts), np.repeat(np.arange(len(rows)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        first = first_equal(numbers, np.repeat(np.cumsum(sizes) - sizes, counts) + offset, kind.length)
        at = np.array(starts)[owner] + offset
        if first_stays:
            doc = np.array(row_ids)[owner]
            repeated = (doc != doc[first]) | (at != at[first])
        else:
            repeated = np.bincount(first, minlength=len(first))[first] > 1
        begins = np.flatnonzero(repeated & ~(np.concatenate([[False], repeated[:-1]]) & (offset > 0)))
        ends = np.flatnonzero(repeated & ~np.concatenate([(repeated & (offset > 0))[1:], [False]]))
        yield batch_of([(row_ids[owner[a]], int(at[a]), int(b - a + 1)) for a, b in zip(begins, ends, strict=True) if row_ids[owner[a]] is not None], mark_types)

    def batch_of(rows, types):
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))

    mark_types = {"row_id": pa.int64(), "start": pa.int32(), "n": pa.int32()}
    cut_types = {"bucket": pa.int64(), "place": pa.int64(), "row_id": pa.int64(), "start": pa.int32(), "n": pa.int32(), "string": pa.binary()}

    # Dealt by anchor once: the count names all columns and both uses have the same
    # filter, so the count reads the same shuffled rows as the join.
    anchors = docs.select("row_id", "text").mapInArrow(find, "anchor long, row_id long, run long").where("anchor is not null and row_id is not null").repartition("anchor")
    recurring = anchors.groupBy("anchor").agg(F.expr("count(row_id, run)").alias("copies")).where("copies > 1")
    run = F.struct("run", F.when(F.col("copies") < COMMON_ANCHOR, F.col("anchor")).alias("anchor"))
    # As sets, since the rows of a text that landed often have the same runs.
    found = anchors.join(recurring, "anchor").groupBy("row_id").agg(F.collect_set(run).alias("found"))
    # The caller joins ``docs`` by row_id too, so its texts are shuffled once.
    strings = docs.join(found, "row_id").mapInArrow(cut, "bucket long, place long, row_id long, start int, n int, string binary")
    marks = strings.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "row_id long, start int, n int")
    return marks.groupBy("row_id").agg(F.collect_set(F.struct("start", "n")).alias("runs"))


def placed(docs: DataFrame) -> DataFrame:
    """``place, row_id, text``: the doc_id, or the least number for null, and
    what tells the texts of one doc_id apart."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("place"), row_identity().alias("row_id"), "text")


def covered(size: int, found, length: int) -> np.ndarray:
    """Which of the ``size`` symbols of a text lie in one of its ``found`` runs."""
    steps = np.zeros(size + 1, np.int32)
    for run in found:
        steps[run["start"]] += 1
        steps[run["start"] + run["n"] + length - 1] -= 1
    return np.cumsum(steps[:-1]) > 0
