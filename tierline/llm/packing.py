"""Packing documents into training sequences of a fixed length.

Documents keep their order.  Dynamic programming chooses where sequences end:
at document ends for free, at sentence ends for a small penalty, elsewhere for a
larger one, and each padded place costs one.  The best previous cut within
reach comes from a monotone queue, so the time is linear in the number of cuts.
"""

from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tierline.llm.batches import slices
from tierline.llm.tokens import encoder

#: Padding that a cut at a sentence end, or inside a sentence, must save.
SENTENCE_PENALTY, WORD_PENALTY = 4, 12
#: Tokens between the cuts offered inside sentences.
WORD_STEP = 32
#: Tokens that are planned together.
PLANNED_TOKENS = 500_000

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def sentence_ends(tokenizer: str) -> np.ndarray:
    """For each id, whether its token ends a sentence or a line."""
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(tokenizer).get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[number for token, number in vocabulary.items() if token[-1:] in (".", "!", "?", "Ċ")]] = True  # U+010A stands for a line end
    return ends


def best_cuts(places: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """Indexes of the cuts, the last place included, that minimise padding plus
    penalties.  ``places`` ascend from 0 in steps of ``size`` at most."""
    place, penalty = places.tolist(), penalties.tolist()
    came, queue, totals = [0] * len(place), deque([(0, 0)]), 0  # (cost + place, index)
    for j in range(1, len(place)):
        at = place[j]
        while at - place[queue[0][1]] > size:
            queue.popleft()
        least, came[j] = queue[0]
        totals = least + size + penalty[j]  # the cost of ending here, plus the place
        while queue and queue[-1][0] >= totals:
            queue.pop()
        queue.append((totals, j))
    cuts, j = [], len(place) - 1
    while j:
        cuts.append(j)
        j = came[j]
    return cuts[::-1]


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``size`` tokens.

    Returns a row for each piece of a document: its place in the document
    (``start``, of ``doc_tokens`` ids with the closing ``end_id``), its ids
    (binary, little-endian unsigned 32-bit) and its place in a sequence.
    Documents follow each other by doc_id, null first.  A null text has only
    the closing id; an empty table has no pieces.  The order holds within each
    range of doc_ids that one task packs; only its last sequence may be short.
    """
    def packed(batches):
        ends, sequence = sentence_ends(tokenizer), TaskContext.get().partitionId() << 33
        ids, open_docs = np.zeros(0, np.uint32), []  # [doc_id, where it begins in ids, its tokens]

        def plan(last: bool):
            nonlocal ids, open_docs, sequence
            penalty = np.full(len(ids) + 1, -1, np.int32)
            penalty[::WORD_STEP] = WORD_PENALTY
            penalty[1:][ends[ids]] = SENTENCE_PENALTY
            doc_ends = np.array([begin + tokens for _, begin, tokens in open_docs])
            penalty[doc_ends] = penalty[0] = 0
            places = np.flatnonzero(penalty >= 0)
            bounds = np.concatenate([[0], places[best_cuts(places, penalty[places], size)]])
            if not last:
                bounds = bounds[:-1]  # the last sequence goes on with the next documents
            columns = [[] for _ in schema.names]
            doc = 0
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                at = begin
                while at < end:
                    name, first, tokens = open_docs[doc]
                    to = min(end, first + tokens)
                    for column, value in zip(columns, (name, at - first, to - at, ids[at:to].tobytes(), tokens, sequence, at - begin), strict=True):
                        column.append(value)
                    at, doc = to, doc + (to == first + tokens)
                sequence += 1
            ids, cut = ids[bounds[-1] :], int(bounds[-1])
            open_docs = [[name, first - cut, tokens] for name, first, tokens in open_docs[doc:]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

        for batch in slices(batches):
            new, lengths = encoder(tokenizer).encode(batch.column("text").to_pylist())
            new = np.insert(new, np.cumsum(lengths), end_id)
            begins = len(ids) + np.cumsum(lengths + 1) - lengths - 1
            open_docs += [list(x) for x in zip(batch.column("doc_id").to_pylist(), begins.tolist(), (lengths + 1).tolist(), strict=True)]
            ids = np.concatenate([ids, new])
            if len(ids) >= PLANNED_TOKENS:
                yield plan(last=False)
        if len(ids):
            yield plan(last=True)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(packed, PIECES)
