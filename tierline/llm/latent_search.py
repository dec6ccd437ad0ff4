"""Search of a corpus for passages of evaluation benchmarks, also reworded ones.

Items become TF-IDF vectors, weighted by the words of the whole corpus.  A randomised
singular value decomposition of all items finds their latent space; Spark sums its
products over them.  Windows of every document are projected to it.  Those at a small
angle to an item are candidates, and the longest common subsequence of words decides.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tierline.llm.batches import slices, written
from tierline.llm.word_repeats import split_hashes

#: Hashed terms, dimensions of the latent space, and words of a block.
TERMS, RANK, BLOCK = 32_768, 96, 8
#: Items searched for in one pass; a larger benchmark takes several.
ITEMS_AT_ONCE = 20_000
#: Text bytes handled at once: each word takes RANK floats.
BYTES_AT_ONCE = 500_000

#: ASCII letters in lower case; other ASCII signs but digits part words.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def split_terms(texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text begins, plus the end."""
    return split_hashes(texts, _PLAIN)


def _term(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % TERMS


def _blocks(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the blocks of ``size`` words in texts laid end to end, and
    the number of blocks of each text."""
    counts = -(-np.diff(starts) // size)
    text = np.repeat(np.arange(len(counts)), counts)
    return starts[text] + size * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)), counts


def _block_sums(terms: np.ndarray, first: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``matrix`` for the terms of each block."""
    ends, sums = np.append(first[1:], len(terms)), matrix[terms[first]]
    for k in range(1, BLOCK):
        longer = first + k < ends
        sums += matrix[terms[np.minimum(first + k, len(terms) - 1)]] * longer[:, None]
    return sums


def term_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hashed term over all documents."""
    def count(batches):
        total, rows = np.zeros(TERMS, np.int64), 0
        for batch in slices(batches, at_once=BYTES_AT_ONCE):
            hashes, starts = split_terms(batch.column("text").to_pylist())
            both = np.repeat(np.arange(len(starts) - 1), np.diff(starts)) * TERMS + _term(hashes)
            total += np.bincount(np.unique(both) % TERMS, minlength=TERMS)
            rows += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([*range(TERMS), -1]), pa.array([*total.tolist(), rows])], ["term", "docs"])

    found = docs.select("text").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    counts = np.zeros(TERMS + 1)
    counts[found["term"].to_numpy()] = found["docs"].to_numpy()
    return np.log((counts[-1] + 1) / (counts[:-1] + 0.5)).clip(0.01).astype(np.float32)


def latent_space(passages: DataFrame, weights: np.ndarray, rounds: int = 2) -> np.ndarray:
    """The main right singular vectors (TERMS x RANK) of the TF-IDF rows of the
    texts of ``passages``, each cut into parts of 64 words, over the roots of their
    singular values: else the words that every text has would outweigh the rest.
    Fewer parts span fewer dimensions; the others are zero."""
    space = np.random.default_rng(0).normal(size=(TERMS, RANK)).astype(np.float32)
    rows = 1024

    def product(batches):
        space, total = shared.value, np.zeros((TERMS, RANK), np.float32)
        for batch in slices(batches, at_once=BYTES_AT_ONCE):
            hashes, starts = split_terms(batch.column("text").to_pylist())
            if not len(hashes):
                continue
            terms, (first, _) = _term(hashes), _blocks(starts, 64)
            part = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(terms))))
            squares = np.bincount(part, weights[terms] ** 2)
            scale = 1 / squares
            found = np.add.reduceat(weights[terms, None] * space[terms], first, axis=0) * scale[:, None].astype(np.float32)
            order = np.argsort(terms, kind="stable")
            begins = np.flatnonzero(np.diff(terms[order], prepend=-1))
            total[terms[order][begins]] += np.add.reduceat(weights[terms[order], None] * found[part[order]], begins, axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(TERMS // rows)), pa.array([total[i : i + rows].tobytes() for i in range(0, TERMS, rows)], pa.binary())], ["block", "sums"])

    def add(batches):
        total = {}
        for batch in batches:
            for block, sums in zip(batch.column("block").to_pylist(), batch.column("sums").to_pylist(), strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(sums, np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([v.tobytes() for v in total.values()], pa.binary())], ["block", "sums"])

    for _ in range(rounds):
        shared = passages.sparkSession.sparkContext.broadcast(space)
        sums = passages.mapInArrow(product, "block long, sums binary").repartition("block").mapInArrow(add, "block long, sums binary").toArrow().to_pylist()
        total = np.zeros((TERMS, RANK), np.float32)
        for row in sums:
            total[row["block"] * rows : (row["block"] + 1) * rows] = np.frombuffer(row["sums"], np.float32).reshape(rows, RANK)
        vectors, values, _ = np.linalg.svd(total, full_matrices=False)  # of the product with the transpose: values are squares
        space = vectors.astype(np.float32)
    spanned = values > values[0] * 1e-6
    return space * np.where(spanned, np.where(spanned, values, 1) ** -0.25, 0).astype(np.float32)


def common_words(left: list[int], right: list[int]) -> int:
    """Length of the longest common subsequence, with a bit for each of ``left``."""
    places: dict[int, int] = {}
    for i, word in enumerate(left):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(left)) - 1
    free = full
    for word in right:
        if met := free & places.get(word, 0):
            free = (free + met | free - met) & full
    return len(left) - free.bit_count()


def _projected(texts, matrix: np.ndarray) -> np.ndarray:
    """Latent vectors of short whole texts, of length one."""
    hashes, starts = split_terms(texts)
    sums = np.zeros((len(starts), RANK))
    np.add.at(sums, np.repeat(np.arange(len(starts) - 1), np.diff(starts)), matrix[_term(hashes)])
    return (sums[:-1] / np.maximum(np.linalg.norm(sums[:-1], axis=1), 1e-9)[:, None]).astype(np.float32)


def find_passages(docs: DataFrame, items: DataFrame, answer: str | None = None, cosine: float = 0.65, certain: float = 0.7, likely: float = 0.5) -> DataFrame:
    """Find ``items`` (item_id, text, perhaps an ``answer`` column) in ``docs``
    (doc_id, text).

    Returns ``doc_id, item_id, start_word, n_words`` (the window of the text),
    ``cosine`` and ``common`` (share of the item's words in order), one row for
    each document and item.  An item is found where ``certain`` of its words
    stand in order within a window little longer than the item, or ``likely``
    of them with every word of its answer nearby.  Items of fewer than eight
    words must stand there whole.  Words that no item has do not turn a window away;
    many words of other items can.  Null and empty texts on either side are never
    found; repeated rows are each reported.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = written(items.select("item_id", "text", (F.col(answer) if answer else F.lit(None)).cast("string").alias("answer")).where(F.col("text").rlike(r"[^\W_]|[^\x00-\x7F]")), "benchmark_items")
    weights, number = term_weights(docs), items.count()
    matrix = spark.sparkContext.broadcast(weights[:, None] * latent_space(items.select("text"), weights))
    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, item_id {kind}, start_word long, n_words long, cosine double, common double"

    def search(known):
        def found(batches):
            matrix_, (names, texts, answers) = matrix.value, known.value
            hashes, starts = split_terms(texts)
            words = [hashes[a:b].tolist() for a, b in zip(starts, starts[1:])]
            hashes, starts = split_terms(answers)
            wanted = [set(hashes[a:b].tolist()) for a, b in zip(starts, starts[1:])]
            vectors = _projected(texts, matrix_)
            sizes = np.array([-(-len(w) // BLOCK) + 1 for w in words])  # blocks that hold the item wherever it begins
            sizes = np.where(sizes > 4, -(-sizes // 2) * 2, sizes)
            # A window that holds an item has at least this many words whose terms are in items.
            least = np.array([len(w) * (1 if len(w) < 8 else min(certain, likely) if a else certain) for w, a in zip(words, wanted)]) - 1e-6
            in_items = np.zeros((TERMS, 1), np.float32)
            in_items[_term(np.concatenate([np.zeros(0, np.uint64), *(np.array(w, np.uint64) for w in words)]))] = 1
            matrix_ = np.hstack([matrix_, in_items])
            for batch in slices(batches, at_once=BYTES_AT_ONCE):
                rows = []
                hashes, starts = split_terms(batch.column("text").to_pylist())
                if len(hashes):
                    first, counts = _blocks(starts, BLOCK)
                    sums = np.concatenate([np.zeros((1, RANK + 1)), np.cumsum(_block_sums(_term(hashes), first, matrix_), axis=0, dtype=np.float64)])
                    text = np.repeat(np.arange(len(counts)), counts)
                    last = np.cumsum(counts)[text]
                    seen = set()
                    for size in np.unique(sizes):
                        chosen = np.flatnonzero(sizes == size)
                        ends = np.minimum(np.arange(len(first)) + size, last)
                        full = np.flatnonzero(sums[ends, RANK] - sums[:-1, RANK] >= least[chosen].min())
                        window = (sums[ends[full]] - sums[full]).astype(np.float32)
                        window, held = window[:, :RANK], window[:, RANK]
                        window /= np.maximum(np.sqrt(np.einsum("ij,ij->i", window, window)), 1e-9)[:, None]
                        for begin in range(0, len(chosen), 512):
                            near = window @ vectors[chosen[begin : begin + 512]].T
                            at, which = np.divmod(np.flatnonzero(near >= cosine), near.shape[1])
                            enough = held[at] >= least[chosen[begin + which]]
                            at, which = at[enough], which[enough]
                            for k in np.argsort(-near[at, which], kind="stable").tolist():
                                block, item = int(full[at[k]]), int(chosen[begin + which[k]])
                                row = int(text[block])
                                if (row, item) in seen:
                                    continue
                                start = int(first[block])
                                end = min(start + int(size) * BLOCK, int(starts[row + 1]))
                                common = common_words(words[item], hashes[start:end].tolist()) / len(words[item])
                                answered = common >= likely and wanted[item] and wanted[item] <= set(hashes[start : min(end + 64, int(starts[row + 1]))].tolist())
                                if common >= (certain if len(words[item]) >= 8 else 1) or len(words[item]) >= 8 and answered:
                                    seen.add((row, item))
                                    rows.append((row, names[item], start - int(starts[row]), end - start, float(near[at[k], which[k]]), common))
                columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], id_type), *(pa.array(c, t) for c, t in zip(columns[2:], (pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True))],
                                                 ["doc_id", "item_id", "start_word", "n_words", "cosine", "common"])

        return found

    passes = []
    id_type = items.select("item_id").limit(0).toArrow().schema.field("item_id").type
    parts = max(1, -(-number // ITEMS_AT_ONCE))
    for part in range(parts):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) if parts > 1 else items
        rows = block.toArrow()
        if rows.num_rows:
            passes.append(docs.mapInArrow(search(spark.sparkContext.broadcast(tuple(rows[c].to_pylist() for c in ("item_id", "text", "answer")))), schema))
    result = passes[0] if passes else spark.createDataFrame([], schema)
    for more in passes[1:]:
        result = result.union(more)
    return result
