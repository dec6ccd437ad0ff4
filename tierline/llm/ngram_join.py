"""Documents whose sets of word n-grams are nearly equal.

A set becomes a point: its n-grams are dealt into groups by hash and counted.
The sum of the lesser counts of two points bounds how many n-grams their sets
share, so most pairs are refused without their sets.  Pairs are found through
n-grams that both sets must have among their rarest, and judged exactly.

Equal sets count as one.  Of the sets with a rare n-gram in common, each is
first compared with two of them; those found linked form components, and only
sets of different components are compared further, so large groups of copies
need no comparison of all with all.
"""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from tierline.llm.batches import row_identity, slices, written
from tierline.llm.components import components
from tierline.llm.word_repeats import split_hashes

#: Groups that the n-grams of a set are dealt into, by the size of the set: with
#: one or two in a group, the bound on the overlap is tight.
LEAST_GROUPS, MOST_GROUPS = 64, 65_536
#: Cells that n-grams are counted in (a power of two), to rank frequent ones last, and
#: the load from which on cells differ in rank.  Both change only the speed.
CELLS, FREQUENT_FROM = 1 << 21, 16
#: Rounds in which sets are compared with few others, before the rest is.
STAR_ROUNDS = 2
#: From so many sets under one n-gram on, the n-grams that each has alone are
#: counted to refuse pairs before they are formed; changes only the speed.
CROWDED = 50

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: A-Z in lower case, and all white space as spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))


def ngram_sets(texts, n: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct word n-grams of each text, A-Z lower-cased.
    A text of fewer words has its whole sequence as one; without words, none."""
    hashes, starts = split_hashes(texts, _PLAIN)

    def joined(parts):
        total = np.full_like(parts[0], len(parts))
        for part in parts:
            total = (total ^ (total >> np.uint64(32))) * _FACTOR + part
        return total ^ (total >> np.uint64(29))

    grams = joined([hashes[i : len(hashes) - n + 1 + i] for i in range(n)]) if len(hashes) >= n else hashes[:0]
    found = []
    for at, size in zip(starts.tolist(), np.diff(starts).tolist()):
        if size >= n:
            found.append(np.unique(grams[at : at + size - n + 1]))
        else:
            found.append(joined([hashes[at + i : at + i + 1] for i in range(size)]) if size else hashes[:0])
    return found


def _identity(grams: np.ndarray) -> int:
    """One number for a set; equal sets have equal numbers."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63


def _counts(grams: np.ndarray) -> np.ndarray:
    """How many n-grams fall into each group, 255 for that many or more."""
    groups = min(max(1 << (len(grams) // 2).bit_length(), LEAST_GROUPS), MOST_GROUPS)
    return np.minimum(np.bincount((grams % np.uint64(groups)).astype(np.int64), minlength=groups), 255).astype(np.uint8)


def most_shared(left: np.ndarray, right: np.ndarray) -> float:
    """How many n-grams two sets may share by their counts.  Where one has more
    groups, several of them make one group of the other."""
    if (left == 255).any() or (right == 255).any():
        return math.inf
    groups = min(len(left), len(right))
    left, right = (x.reshape(-1, groups).sum(axis=0, dtype=np.int64) if len(x) > groups else x for x in (left, right))
    return int(np.minimum(left, right).sum(dtype=np.int64))


def _rows(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, row_id, set_id, size, counts`` (a byte for each group) of each row."""
    def named(batches):
        for batch in slices(batches):
            sets = ngram_sets(batch.column("text").to_pylist(), n)
            columns = pa.array([_identity(s) for s in sets], pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array([_counts(s).tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_id"), *columns], ["doc_id", "row_id", "set_id", "size", "counts"])

    return docs.select("doc_id", "row_id", "text").mapInArrow(named, "doc_id long, row_id long, set_id long, size long, counts binary")


def _cell(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - CELLS.bit_length() + 1)).astype(np.int64)


def _loads(docs: DataFrame, n: int) -> np.ndarray:
    """How many n-grams of all documents fall into each cell of their hashes.  An
    n-gram that many documents share stands out, and the cells never get more."""
    rows = CELLS // 32

    def count(batches):
        total = np.zeros(CELLS, np.int64)
        for batch in slices(batches):
            total += np.bincount(_cell(np.concatenate(ngram_sets(batch.column("text").to_pylist(), n))), minlength=CELLS)
        least = np.minimum(total, 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array(range(0, CELLS, rows)), pa.array([least[i : i + rows].tobytes() for i in range(0, CELLS, rows)], pa.binary())], ["cell", "loads"])

    def add(batches):
        total = {}
        for batch in batches:
            for cell, loads in zip(batch.column("cell").to_pylist(), batch.column("loads").to_pylist(), strict=True):
                total[cell] = total.get(cell, 0) + np.frombuffer(loads, np.uint8).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([v.tobytes() for v in total.values()], pa.binary())], ["cell", "loads"])

    loads = np.zeros(CELLS, np.uint32)
    for row in docs.select("text").mapInArrow(count, "cell long, loads binary").repartition("cell").mapInArrow(add, "cell long, loads binary").toArrow().to_pylist():
        loads[row["cell"] : row["cell"] + rows] = np.frombuffer(row["loads"], np.uint32)
    return np.maximum(loads, FREQUENT_FROM)


def _rarest(docs: DataFrame, n: int, similarity: float, loads: np.ndarray) -> DataFrame:
    """``gram, set_id``: of each set so many n-grams, those of the least loaded cells
    first and otherwise by hash, that sets of that similarity have one of them in common."""
    shared = docs.sparkSession.sparkContext.broadcast(loads)

    def rarest(batches):
        loads = shared.value
        for batch in slices(batches):
            sets = {_identity(s): s for s in ngram_sets(batch.column("text").to_pylist(), n) if len(s)}
            chosen = []
            for grams in sets.values():
                count = len(grams) - math.ceil(similarity * len(grams) - 1e-9) + 1
                chosen.append(grams[np.argsort(loads[_cell(grams)], kind="stable")[:count]])
            grams = np.concatenate([np.zeros(0, np.uint64), *chosen]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(np.repeat(np.array(list(sets), np.int64), [len(c) for c in chosen]))], ["gram", "set_id"])

    return docs.select("text").mapInArrow(rarest, "gram long, set_id long")


def _possible(pairs: DataFrame, points: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) of sets whose points allow that similarity."""
    def bounded(batches):
        for batch in batches:
            left, right = ([np.frombuffer(x.as_buffer(), np.uint8) for x in batch.column(c)] for c in ("counts_a", "counts_b"))
            sizes = sum(batch.column(c).to_numpy() for c in ("size_a", "size_b"))
            may = np.array([most_shared(a, b) for a, b in zip(left, right, strict=True)], float) * (1 + similarity) >= similarity * sizes - 1e-6
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(pa.array(may)), batch.column("b").filter(pa.array(may))], ["a", "b"])

    def side(name: str) -> DataFrame:
        return points.select(F.col("set_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("counts").alias(f"counts_{name}"))

    near = F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b") - 1e-6
    return pairs.join(side("a"), "a").join(side("b"), "b").where(near).select("a", "b", "size_a", "size_b", "counts_a", "counts_b").mapInArrow(bounded, "a long, b long")


def _texts(needed: DataFrame, docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``set_id, text``: a text for each of the ``needed`` (set_id); a row that
    landed twice gives its text twice."""
    chosen = written(rows.join(needed, "set_id").groupBy("set_id").agg(F.min("row_id").alias("row_id")), "chosen_rows")
    return docs.select("row_id", "text").join(chosen, "row_id").select("set_id", "text")


def _alone(texts: DataFrame, n: int) -> DataFrame:
    """``set_id, alone``: how many n-grams of each set of the ``texts`` no other of
    them has, if any.  Two of them share none of these, which bounds their similarity."""
    def grams(batches):
        for batch in slices(batches):
            sets = ngram_sets(batch.column("text").to_pylist(), n)
            owners = np.repeat(batch.column("set_id").to_numpy(), [len(s) for s in sets])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64)), pa.array(owners)], ["gram", "set_id"])

    single = texts.mapInArrow(grams, "gram long, set_id long").groupBy("gram").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last")).where("set_id = last")
    return single.groupBy("set_id").agg(F.count("*").alias("alone"))


def _linked(pairs: DataFrame, texts: DataFrame, n: int, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) of sets that reach the similarity exactly, by their ``texts``."""
    def exact(batches):
        for batch in slices(batches, "text_a"):
            found = []
            for left, right in zip(*(ngram_sets(batch.column(c).to_pylist(), n) for c in ("text_a", "text_b")), strict=True):
                shared = len(np.intersect1d(left, right, assume_unique=True))
                found.append(shared >= similarity * (len(left) + len(right) - shared) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(pa.array(found, pa.bool_())), batch.column("b").filter(pa.array(found, pa.bool_()))], ["a", "b"])

    single = texts.dropDuplicates(["set_id"])
    joined = pairs.join(single.toDF("a", "text_a"), "a").join(single.toDF("b", "text_b"), "b")
    return written(joined.select("a", "b", "text_a", "text_b").mapInArrow(exact, "a long, b long"), "similar_sets")


def _members(docs: DataFrame, n: int, similarity: float) -> DataFrame:
    """``doc_id, row_id, size, component`` of each row of ``docs`` (doc_id, text):
    linked rows have the same component, those without words none."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    docs = docs.withColumn("row_id", row_identity())
    rows = written(_rows(docs, n), "set_rows")

    # Dealt by n-gram once; the count, the join and the removal of repeats all use it.
    grams = _rarest(docs, n, similarity, _loads(docs, n)).repartition("gram")
    common = grams.groupBy("gram").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low != high").select("gram")
    found = written(grams.join(common, "gram").distinct(), "common_grams")
    points = written(rows.join(found.select("set_id").distinct(), "set_id").groupBy("set_id", "size").agg(F.any_value("counts").alias("counts")), "points")

    def pair(left: Column, right: Column) -> list[Column]:
        return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]

    def judged(pairs: DataFrame) -> DataFrame:
        # The counts refuse most pairs, so only few texts are brought together.
        possible = written(_possible(pairs, points, similarity), "possible_pairs")
        needed = possible.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        return _linked(possible, _texts(needed, docs, rows), n, similarity)

    def members(joined: DataFrame) -> DataFrame:
        named = joined.withColumnRenamed("node", "set_id")
        return found.join(named, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))

    # The centre of a group of near copies has few n-grams of its own, so most of
    # its rarest ones are common.  It links to more of the group than others do.
    central = found.groupBy("set_id").agg(F.count("*").alias("common")).join(points.select("set_id", "size"), "set_id")
    found = written(found.join(central.select("set_id", "size", F.round(F.col("common") / F.col("size"), 3).alias("central")), "set_id"), "central_grams")
    centre = F.max(F.struct("central", "component", "set_id"))

    links = spark.createDataFrame([], "a long, b long")
    joined = spark.createDataFrame([], "node long, component long")
    for turn in range(STAR_ROUNDS):
        # Each set meets one of the least component under its n-grams, and the
        # centre, later one of the greatest component; most are the same few.
        member = members(joined)
        named = F.struct("component", F.xxhash64("set_id", F.lit(turn)).alias("turn"), "set_id")
        ends = member.groupBy("gram").agg(F.min(named).alias("low"), F.max(named).alias("high"), centre.alias("centre")).where("low.component != high.component")
        other = F.explode(F.array(*[F.struct(f"{end}.component", f"{end}.set_id") for end in ("low", "high" if turn else "centre")])).alias("other")
        met = member.join(ends, "gram").select("set_id", "component", other).where("component != other.component").groupBy("set_id", F.col("other.set_id").alias("other")).agg(F.count("*").alias("times"))
        order = Window.partitionBy("set_id").orderBy(F.desc("times"), "other")
        stars = met.withColumn("n", F.row_number().over(order)).where("n <= 2").select(*pair(F.col("set_id"), F.col("other"))).distinct()
        links = links.union(judged(stars))
        joined = written(components(links), "components")
    # What is left are pairs of different components.  The centre's component is
    # compared with the others only, not with itself.
    member = members(joined)
    split = member.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"), centre.alias("centre"), F.count("*").alias("sets")).where("low != high")
    member = written(member.join(split.select("gram", F.col("centre.component").alias("main"), (F.col("sets") >= CROWDED).alias("crowded")), "gram"), "open_grams")
    crowded = member.where("crowded").select("set_id").distinct()
    alone = written(crowded.join(_alone(_texts(crowded, docs, rows), n), "set_id", "left").select("set_id", F.coalesce("alone", F.lit(0)).alias("alone")), "own_grams")
    member = member.join(alone, "set_id", "left").where(~F.col("crowded") | (F.col("size") - F.col("alone") >= similarity * F.col("size") - 1e-6))
    left, right = member.where("component != main").alias("l"), member.alias("r")
    most = F.least(F.col("l.size") - F.col("l.alone"), F.col("r.size") - F.col("r.alone"))
    may = F.coalesce(most >= similarity * (most + F.col("l.alone") + F.col("r.alone")) - 1e-6, F.lit(True))
    apart = (F.col("l.gram") == F.col("r.gram")) & ((F.col("r.component") == F.col("r.main")) | (F.col("l.component") < F.col("r.component"))) & (F.least("l.size", "r.size") >= similarity * F.greatest("l.size", "r.size") - 1e-6) & may
    rest = left.join(right, apart).select(*pair(F.col("l.set_id"), F.col("r.set_id"))).distinct()
    joined = components(links.union(judged(rest)))

    return rows.select("doc_id", "row_id", "set_id", "size").join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").select("doc_id", "row_id", "size", F.when(F.col("size") > 0, F.coalesce("component", "set_id")).alias("component"))


def similar_documents(docs: DataFrame, n: int = 5, similarity: float = 0.75) -> DataFrame:
    """Link documents whose sets of word n-grams have that Jaccard similarity.

    Returns for each row of ``docs`` (doc_id, text) its ``doc_id``, the size of
    its set (``n_shingles``) and ``component_id``: the least doc_id that links
    lead to.  Rows with equal sets are linked; a null text or one without words
    is linked with nothing and is its own component, as is a null doc_id that
    has no link.  Repeated rows stay.
    """
    placed = _members(docs, n, similarity)
    least = placed.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "component", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, n: int = 5, similarity: float = 0.75) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) without near copies:
    of all that links lead to, the one of the least doc_id (null last) stays.
    Of a row that stands there twice one stays, also if it has no words."""
    alone = F.when(F.col("size") == 0, F.col("row_id")).alias("alone")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    first = _members(docs, n, similarity).groupBy("component", alone).agg(F.min(order)["row_id"].alias("_row"))
    return docs.withColumn("_row", row_identity()).dropDuplicates(["_row"]).join(written(first.select("_row"), "first_rows"), "_row", "left_semi").select(docs.columns)
