"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of character sequences.  All
models share sorted arrays of sequence hashes, with a column of log
probabilities for each language, so one search in an array serves them all.  A
text gets the language whose model needs the fewest nats a character, and is
rejected where even that one needs far more than it does on known texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tierline.llm.batches import slices, written

ORDER, DISCOUNT = 4, 0.75
#: Documents of each language that a model learns from, and their usual length
#: at most; longer ones are taken only where a language has too few others.
DOCUMENTS_LEARNT, USUAL_LENGTH = 400, 20_000
UNKNOWN = "und"
#: Bytes of text learnt from or judged at once: the arrays take over 100 bytes for each character.
JUDGED_AT_ONCE = 250_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)])


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lower-case texts, each run of other characters than
    letters as one 32, with ``ORDER`` zeros before each text; and where each
    text begins among them, plus the end."""
    codes, starts, at = [], [0], 0
    for text in texts:
        found = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
        found = np.where(_LETTERS[np.minimum(found, 0x10FFFF)], found, 32)
        found = found[np.concatenate([[True], (found[1:] != 32) | (found[:-1] != 32)])[: len(found)]]
        codes += [np.zeros(ORDER, np.uint64), found]
        at += ORDER + len(found)
        starts.append(at)
    return np.concatenate(codes).astype(np.uint64) if codes else np.zeros(0, np.uint64), np.array(starts)


def sequences(codes: np.ndarray) -> list[np.ndarray]:
    """For each length from 1 to ORDER, the hash of the sequence that ends at
    each place (of places too early for it, a shorter one)."""
    found = [codes * _FACTOR + np.uint64(1)]
    for _ in range(ORDER - 1):
        before = np.concatenate([np.zeros(1, np.uint64), found[-1][:-1]])
        found.append((before ^ (before >> np.uint64(31))) * _FACTOR + found[0])
    return found


@dataclass
class Models:
    """Sorted hashes of each length with log probabilities, and of contexts
    with log weights of the shorter sequence; one column for each language."""

    languages: list[str]
    hashes: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    unseen: float
    limit: float = np.inf

    def nats(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats a character of each text under each language, and its letters."""
        codes, starts = characters(texts)
        hashes = sequences(codes)
        real = np.flatnonzero(codes)
        total = np.zeros((len(codes), len(self.languages)), np.float32)
        left = real
        for order in range(ORDER, 0, -1):
            known = self.hashes[order - 1]
            at = np.minimum(np.searchsorted(known, hashes[order - 1][left]), len(known) - 1)
            hit = known[at] == hashes[order - 1][left]
            total[left[hit]] += self.logs[order - 1][at[hit]]
            left = left[~hit]
            if order > 1 and len(left):  # go on with a shorter sequence, at its weight
                known, context = self.contexts[order - 2], hashes[order - 2][left - 1]
                at = np.minimum(np.searchsorted(known, context), len(known) - 1)
                total[left] += np.where((known[at] == context)[:, None], self.weights[order - 2][at], 0)
        total[left] += self.unseen
        counts = np.add.reduceat(codes > 0, starts[:-1]) if len(texts) else np.zeros(0)
        letters = np.add.reduceat(codes > 32, starts[:-1]) if len(texts) else np.zeros(0)
        sums = np.add.reduceat(total, starts[:-1], axis=0, dtype=np.float64) if len(texts) else np.zeros((0, len(self.languages)))
        return -sums / np.maximum(counts, 1)[:, None], letters


def estimate(languages: list[str], counts: list[dict]) -> Models:
    """Models from, for each language, {(length, hash): (count, context hash,
    hash of the sequence without its first character)}, as arrays:
    ``counts[language][length - 1]`` = (hashes, counts, contexts, shorter)."""
    size = len(languages)
    hashes = [np.unique(np.concatenate([counts[a][k][0] for a in range(size)])) for k in range(ORDER)]
    contexts = [np.unique(np.concatenate([counts[a][k][2] for a in range(size)])) for k in range(1, ORDER)]
    shorter = [np.zeros(len(h), np.uint64) for h in hashes]
    context_of = [np.zeros(len(h), np.uint64) for h in hashes]
    for a in range(size):
        for k in range(ORDER):
            at = np.searchsorted(hashes[k], counts[a][k][0])
            shorter[k][at], context_of[k][at] = counts[a][k][3], counts[a][k][2]
    unseen = 1 / (len(hashes[0]) + 1)
    probabilities = [np.zeros((len(h), size)) for h in hashes]
    weights = [np.ones((len(c), size)) for c in contexts]
    for a in range(size):
        for k in range(ORDER):
            seen = np.zeros(len(hashes[k]))
            if k == ORDER - 1:
                seen[np.searchsorted(hashes[k], counts[a][k][0])] = counts[a][k][1]
            else:  # in how many ways the sequence is continued to the left
                np.add.at(seen, np.searchsorted(hashes[k], counts[a][k + 1][3]), 1)
            if k == 0:
                total = max(seen.sum(), 1)
                probabilities[0][:, a] = np.maximum(seen - DISCOUNT, 0) / total + max(DISCOUNT * (seen > 0).sum() / total, 1e-9) * unseen
                continue
            context = np.searchsorted(contexts[k - 1], context_of[k])
            totals, kinds = (np.bincount(context, x, len(contexts[k - 1])) for x in (seen, seen > 0))
            weight = np.where(totals > 0, DISCOUNT * kinds / np.maximum(totals, 1), 1)
            weights[k - 1][:, a] = weight
            lower = probabilities[k - 1][np.searchsorted(hashes[k - 1], shorter[k]), a]
            probabilities[k][:, a] = np.maximum(seen - DISCOUNT, 0) / np.maximum(totals[context], 1) + weight[context] * lower
    logs = [np.log(p).astype(np.float32) for p in probabilities]
    return Models(languages, hashes, logs, contexts, [np.log(w).astype(np.float32) for w in weights], float(np.log(unseen)) - 2)


def learn(labelled: DataFrame) -> Models | None:
    """Models of all languages of ``labelled`` (text, lang); rows without a
    language or letters are ignored, and None is returned if none is left.

    A fixed number of documents of each language is used, whole, chosen by a
    hash of their text.  Spark counts their sequences; every fifth document
    only sets the limit beyond which texts are rejected.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    order = Window.partitionBy("lang").orderBy(F.char_length("text") > USUAL_LENGTH, F.xxhash64("text"), "text")
    chosen = written(usable.withColumn("n", F.row_number().over(order)).where(F.col("n") <= DOCUMENTS_LEARNT), "language_sample")

    def count(batches):
        for batch in slices(batches, at_once=JUDGED_AT_ONCE):
            names = np.array(batch.column("lang").to_pylist(), object)
            for name in np.unique(names):
                texts = [t for t, n in zip(batch.column("text").to_pylist(), names, strict=True) if n == name]
                codes, _ = characters(texts)
                hashes, real = sequences(codes), np.flatnonzero(codes)
                for k in range(ORDER):
                    found, first, n = np.unique(hashes[k][real], return_index=True, return_counts=True)
                    place = real[first]
                    none = np.zeros(len(found), np.uint64)
                    columns = [found, hashes[k - 1][place - 1] if k else none, hashes[k - 1][place] if k else none]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(found), pa.string()), pa.array([k] * len(found), pa.int32()), *(pa.array(c.view(np.int64)) for c in columns), pa.array(n)],
                        ["lang", "k", "hash", "context", "shorter", "n"])

    # At least one document teaches, whatever the number of documents.
    counted = chosen.where("n % 5 != 0").select("lang", "text").mapInArrow(count, "lang string, k int, hash long, context long, shorter long, n long")
    table = counted.groupBy("lang", "k", "hash", "context", "shorter").agg(F.sum("n").alias("n")).toArrow()
    if not table.num_rows:
        return None
    names, k = np.array(table["lang"].to_pylist(), object), table["k"].to_numpy()
    columns = [table[c].to_numpy().view(np.uint64) for c in ("hash", "n", "context", "shorter")]
    languages = sorted(set(names))
    models = estimate(languages, [[tuple(c[(names == name) & (k == order)] for c in columns) for order in range(ORDER)] for name in languages])

    held = score(chosen.where("n % 5 = 0"), models, "lang").where("letters >= 100").agg(F.percentile_approx("nats", 0.99)).first()[0]
    models.limit = np.inf if held is None else 1.6 * held
    return models


def score(docs: DataFrame, models: Models | None, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred``, ``score`` (0 to 1:
    the share of the best language among all), ``nats`` a character, ``letters``
    and ``rejected``.  A null text or one without letters is ``und``, at score
    0, and rejected; short texts may need more nats before they are."""
    if models is None:
        return docs.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("nats"), F.lit(0).cast("long").alias("letters"), F.lit(False).alias("rejected"))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches):
        models = shared.value
        names = np.array([*models.languages, UNKNOWN], object)
        for batch in slices(batches, "_text", JUDGED_AT_ONCE):
            nats, letters = models.nats(batch.column("_text").to_pylist())
            best = np.argmin(nats, axis=1)
            least = nats[np.arange(len(nats)), best]
            shares = np.exp(-(nats - least[:, None]) * np.minimum(letters, 40)[:, None])
            known = letters > 0
            found = {"lang_pred": names[np.where(known, best, -1)], "score": np.where(known, 1 / shares.sum(axis=1), 0.0), "nats": least, "letters": letters.astype(np.int64),
                     "rejected": ~known | (least > models.limit + 2 / np.sqrt(np.maximum(letters, 1)))}
            yield pa.RecordBatch.from_arrays([*(batch.column(f"_{i}") for i in range(len(keep))), *map(pa.array, found.values())], [*(f"_{i}" for i in range(len(keep))), *found])

    schema = "".join(f"_{i} {docs.schema[c].dataType.simpleString()}, " for i, c in enumerate(keep))
    rows = docs.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(keep)], F.col("text").alias("_text"))
    rows = rows.mapInArrow(predict, schema + "lang_pred string, score double, nats double, letters long, rejected boolean")
    return rows.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(keep)], "lang_pred", "score", "nats", "letters", "rejected")
