"""Ranked word search: the best documents of a corpus for each of many queries.

Each word that a document holds has an impact on its score.  A document's
impacts are folded into a short sketch, hashed by word, that keeps the largest
impact of each place.  Looking up a query's words in the sketches gives an upper
bound of every document's score in a few operations for whole batches.  Exact
scores are then computed from the highest bound down, until no document left
can reach the best ones found.

Queries are handled in blocks of bounded size, each against all documents: one
pass counts how often its words occur, the next one searches.  Documents are
never shuffled; each task sends its own best ones of each query.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import islice
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tierline.llm.batches import slices
from tierline.llm.tokens import Numbers
from tierline.sinks.workspace import run_folder

#: Places of a sketch.
PLACES = 4096
#: Bytes of query text that are searched together.
BLOCK_BYTES = 2_000_000
#: Different words that a task remembers before it starts over.
WORDS_KEPT = 500_000
#: Documents scored exactly at once.
SCORED_AT_ONCE = 64

_LETTERS = bytes(b if chr(b).isalnum() or b > 0x7F else 0x20 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits in order, with A-Z in lower case; characters
    outside ASCII count as letters."""
    return text.encode().lower().translate(_LETTERS).split() if text else []


def count_terms(docs: DataFrame, wanted: list[bytes]) -> tuple[int, int, list[int]]:
    """``(documents with a term, their terms, documents that hold each wanted term)``."""
    places = {term: k for k, term in enumerate(wanted)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents, total = Counter(), 0, 0
        for rows in slices(batches):
            for text in rows.column("text").to_pylist():
                terms = terms_of(text)
                documents, total = documents + bool(terms), total + len(terms)
                found.update(places.keys() & set(terms))
        yield pa.RecordBatch.from_arrays(
            [pa.array([-2, -1, *[places[t] for t in found]], pa.int64()), pa.array([documents, total, *found.values()], pa.int64())], ["term", "n"])

    counts = dict(docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return counts.get(-2, 0), counts.get(-1, 0), [counts.get(k, 0) for k in range(len(wanted))]


class _Search:
    """The best documents of each query among those seen so far."""

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]], wanted: list[bytes], documents: int, total: int, top: int):
        self.queries, self.documents, self.total, self.top = queries, documents, total, top
        self.wanted = {term: k for k, term in enumerate(wanted)}
        self.places = np.array([crc32(t) % PLACES for t in wanted], np.int64)
        self.best = [[] for _ in queries]  # (-score, doc_id is null, doc_id), best first
        self._forget()

    def _forget(self):
        self.numbers = Numbers()
        self.place, self.term = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: list, texts: list) -> None:
        if len(self.numbers) > WORDS_KEPT:
            self._forget()
        number, found, lengths = self.numbers.__getitem__, [], []
        for text in texts:
            terms = terms_of(text)
            found.extend(map(number, terms))
            lengths.append(len(terms))
        if not found:
            return
        fresh = list(islice(self.numbers, len(self.place), None))
        self.place = np.concatenate([self.place, np.array([crc32(t) % PLACES for t in fresh], np.int64)])
        self.term = np.concatenate([self.term, np.array([self.wanted.get(t, -1) for t in fresh], np.int64)])

        lengths = np.array(lengths, np.int64)
        held, times = np.unique(np.repeat(np.arange(len(texts)) * len(self.place), lengths) + np.array(found, np.int64), return_counts=True)
        document, word = np.divmod(held, len(self.place))
        scale = 100 - 25 + 25 * lengths * self.documents // self.total
        impact = 1_000_000_000 * times // (1000 * times + 12 * scale[document])
        sketches = np.zeros((PLACES, len(texts)), np.int64)
        np.maximum.at(sketches, (self.place[word], document), impact)

        # Impacts of the queries' own words, ordered by document and word.
        mine = self.term[word] >= 0
        exact = document[mine] * len(self.wanted) + self.term[word[mine]]
        order = np.argsort(exact)
        exact, impact = np.append(exact[order], -1), np.append(impact[mine][order], 0)
        for k, (terms, weights) in enumerate(self.queries):
            bounds = weights @ sketches[self.places[terms]]
            self._rescore(k, ids, bounds, terms, weights, exact, impact)

    def _rescore(self, k, ids, bounds, terms, weights, exact, impact):
        best = self.best[k]
        left = np.flatnonzero(bounds >= (-best[-1][0] if len(best) == self.top else 1))
        left = left[np.argsort(-bounds[left], kind="stable")]
        for begin in range(0, len(left), SCORED_AT_ONCE):
            some = left[begin : begin + SCORED_AT_ONCE]
            # An equal bound may still win by its id.
            if len(best) == self.top and bounds[some[0]] < -best[-1][0]:
                break
            keys = some[:, None] * len(self.wanted) + terms
            at = np.searchsorted(exact[:-1], keys)
            scores = np.where(exact[at] == keys, impact[at], 0) @ weights
            best += [(-int(s), ids[d] is None, ids[d] or 0) for s, d in zip(scores, some) if s > 0]
            best.sort()
            del best[self.top :]


def search(docs: DataFrame, queries: DataFrame, top: int = 20, id_column: str = "item_id") -> DataFrame:
    """Rank all ``docs`` (``doc_id``, whole ``text``) for each row of ``queries``
    (``id_column``, ``text``).

    Returns ``id_column``, ``rank``, ``doc_id`` and ``score`` of the ``top`` best
    documents with a score above 0, or all if there are fewer; equal scores are
    ranked by doc_id, missing ids last.  A query's repeated words count each
    time.  Null and texts without a word are never found, and such queries find
    nothing.  Each row of either table counts by itself, also if it stands there
    twice; other columns are ignored.

    Bounded by the queries, not by the documents: a task holds one block of
    queries with ``top`` documents each.
    """
    spark = docs.sparkSession
    out = run_folder(spark, "ranked_search")
    id_type = queries.schema[id_column].dataType
    schema = f"query long, `{id_column}` {id_type.simpleString()}, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(out)
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def search_block(block: list, first: int) -> None:
        words = [Counter(terms_of(text)) for _, text in block]
        wanted = sorted(set().union(*words))
        documents, total, holders = count_terms(docs, wanted)
        places = {term: k for k, term in enumerate(wanted)}
        weight = [floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in holders]
        compiled = [(np.array([places[t] for t in w], np.int64), np.array([weight[places[t]] * n for t, n in w.items()], np.int64)) for w in words]
        names = [name for name, _ in block]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = _Search(compiled, wanted, documents, total, top)
            for rows in slices(batches):
                found.add(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist())
            hits = [(first + k, names[k], None if nameless else doc_id, -score) for k, best in enumerate(found.best) for score, nameless, doc_id in best]
            columns = list(zip(*hits)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["query", id_column, "doc_id", "score"])

        docs.mapInArrow(run, schema).write.mode("append").parquet(out)

    types = [pa.int64(), to_arrow_type(id_type), pa.int64(), pa.int64()]
    block, size, first = [], 0, 0
    for row in queries.select(id_column, "text").toLocalIterator():
        if block and size + len(row.text or "") > BLOCK_BYTES:
            search_block(block, first)
            block, size, first = [], 0, first + len(block)
        block.append(tuple(row))
        size += len(row.text or "")
    if block:
        search_block(block, first)

    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = spark.read.schema(schema).parquet(out).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= top).select(id_column, "rank", "doc_id", "score")
