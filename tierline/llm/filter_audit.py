"""How document filters interact: what each one removes, alone and in any order.

Every document fails some set of the filters, so a table of how many documents
fail each set tells what any coalition of filters removes together.  The steps
of every order of application are differences of two coalitions.  Each filter's
fair share of the whole (its Shapley value) is the exact solution of a least
squares problem over all coalitions, in rational numbers.

Texts are read once.  Everything after it works on counts, at most two to the
number of filters for each part of the corpus.
"""

import re
from collections.abc import Iterator
from fractions import Fraction
from hashlib import sha256
from itertools import permutations
from math import comb, factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tierline.llm.batches import slices, written

FILTERS = "ABCDE"
ALL = (1 << len(FILTERS)) - 1
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOL = re.compile(rb"[#$%&*|]")
AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
                "good_lost long, toxic_lost long, shapley long")


def text_failures(text: bytes, characters: int) -> int:
    """Which filters a text fails by itself, as bits: A (fewer than 200 words),
    B (under half of the words are different), C (over 3% capital letters) and
    D (holds a symbol of program text)."""
    words = text.split()  # at ASCII white space only, as text is bytes
    few = len(words) < 200
    alike = 100 * len(set(words)) < 50 * len(words)
    loud = 100 * (len(text) - len(text.translate(None, _CAPITALS))) > 3 * characters
    return few | alike << 1 | loud << 2 | bool(_SYMBOL.search(text)) << 3


def _solve(rows: list[list[Fraction]]) -> list[Fraction]:
    """The solution of linear equations, each given with its right side last."""
    rows = [list(r) for r in rows]
    for k in range(len(rows)):
        pivot = next(i for i in range(k, len(rows)) if rows[i][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for i in range(len(rows)):
            if i != k and rows[i][k]:
                rows[i] = [x - rows[i][k] * y for x, y in zip(rows[i], rows[k])]
    return [r[-1] for r in rows]


def shapley(removed: list[int], n: int = len(FILTERS)) -> list[Fraction]:
    """Each filter's share of what all remove, from what every coalition removes.

    The shares are the additive model nearest to the coalitions by weighted
    squares, under the condition that they sum up to the whole; the last unknown
    is the multiplier of that condition.
    """
    equations = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]
    for coalition in range(1, (1 << n) - 1):
        size = coalition.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        members = [i for i in range(n) if coalition >> i & 1]
        for i in members:
            for j in members:
                equations[i][j] += weight
            equations[i][-1] += weight * removed[coalition]
    for i in range(n):
        equations[i][n] = equations[n][i] = Fraction(1)
    equations[n][-1] = Fraction(removed[-1])
    return _solve(equations)[:n]


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All steps of all orders for one part, from its documents (``n``, and of
    these ``good`` and ``toxic``) by the set of filters that they fail."""
    def lost(column: str) -> list[int]:
        by_fails = list(zip(counts["fails"].tolist(), counts[column].tolist()))
        return [sum(n for fails, n in by_fails if fails & coalition) for coalition in range(ALL + 1)]

    total, removed, good, toxic = int(counts["n"].sum()), lost("n"), lost("good"), lost("toxic")
    orders = factorial(len(FILTERS))
    shares = [int(x * orders) for x in shapley(removed)]
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            rows.append((counts["part"].iloc[0], "".join(FILTERS[k] for k in order), step, total - removed[after], here, removed[1 << i] - here,
                         removed[ALL] - removed[ALL ^ 1 << i], good[after] - good[before], toxic[after] - toxic[before], shares[i]))
            before = after
    return pd.DataFrame(rows, columns=[c.split()[0] for c in AUDIT_SCHEMA.split(", ")])


def document_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language), ``fails`` (see ``text_failures``) and
    a SHA-256 ``digest`` of each whole text, for telling equal texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            text = rows.column("text").fill_null("")
            plain = text.cast("binary").to_pylist()
            fails = pa.array(map(text_failures, plain, pa.compute.utf8_length(text).to_pylist()), pa.int32())
            digest = pa.array([sha256(x).digest() for x in plain], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("part"), fails, digest], ["doc_id", "part", "fails", "digest"])

    own = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    return own.mapInArrow(run, "doc_id long, part string, fails int, digest binary")


def count_failures(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and set of failed filters, now with filter E: an equal
    text has a smaller doc_id.

    Copies are found by the least id of each text, so a text that a large share
    of the corpus repeats costs one row a task.
    """
    # A document with several labels is good or toxic if any of them says so.
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce((F.col("quality") == 1).cast("long"), F.lit(0))).alias("good"), F.max(F.coalesce((F.col("toxic") == 1).cast("long"), F.lit(0))).alias("toxic"))
    first = failures.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("first", F.lit(True))
    known = failures.where("doc_id is not null").join(marks, "doc_id", "left").join(first, ["doc_id", "digest"], "left")
    copy = F.when(F.col("first").isNull(), F.lit(1 << FILTERS.index("E"))).otherwise(0)
    judged = known.select("part", F.col("fails").bitwiseOR(copy).alias("fails"), "good", "toxic")
    # Rows without an id would meet in one task of the joins, which can't change them.
    nameless = failures.where("doc_id is null").select("part", "fails")
    return judged.unionByName(nameless, allowMissingColumns=True).groupBy("part", "fails").agg(
        F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the five filters on ``docs`` (``doc_id``, ``text``, ``lang``) with
    ``labels`` (``doc_id``, ``quality``, ``toxic``).

    Returns one row for each part, order of filters and step: documents left
    after the step, removed in it, failing its filter but removed earlier,
    failing no other filter, good and toxic ones removed, and the filter's
    removals summed over all orders.

    A null text counts as empty, a null language is the part ``''``.  Rows that
    stand in the table twice are no copies of each other, and neither are rows
    without a doc_id.  An empty table gives no rows; other columns are ignored.
    """
    counts = count_failures(written(document_failures(docs), "filter_failures"), labels)
    return counts.groupBy("part").applyInPandas(audit_part, AUDIT_SCHEMA)
