"""Quality rules for documents, and robust outliers among those that pass.

Fixed rules reject texts that are too short or mostly repeat themselves.  The
others are judged against their own language and source: the minimum covariance
determinant gives the centre and spread of the densest part of each group, and
documents whose statistics lie far outside by Mahalanobis distance are rejected.
Small groups are judged by their language, or else by the whole corpus.
All of it is DataFrame expressions.
"""

from pyspark.sql import Column, DataFrame, functions as F

from tierline.llm.batches import written

SPACES = " \t\n\u000b\f\r"
#: Transformed statistics, each with the least standard deviation it is given:
#: many texts have no symbol or repeated line at all, which is no spread.
FEATURES = {
    "f_length": (lambda: F.log1p("n_words"), 0.5),
    "f_word": (lambda: F.col("word_chars") / F.col("n_words"), 0.5),
    "f_symbols": (lambda: F.sqrt(F.col("n_symbols") / F.col("word_chars")), 0.1),
    "f_lines": (lambda: F.sqrt(F.col("n_dup_lines") / F.col("n_words")), 0.05),
    "f_repeats": (lambda: F.col("n_repeat_words") / F.col("n_words"), 0.1),
}
#: Median of the squared distance of normal data with as many features.
MEDIAN_DISTANCE = 4.35


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` with n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words of each ``text`` (null: no words)."""
    def long(column: Column) -> Column:
        return column.cast("long")

    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    own = [F.col(c) for c in keep]
    # One step for each array, so that lambdas read a finished column.
    split = docs.select(
        *own, F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("_words"), lines.alias("_lines"),
        long(F.char_length(F.translate(text, SPACES, ""))).alias("word_chars"), long(F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))).alias("n_symbols"))
    base = [*own, "word_chars", "n_symbols"]
    counted = [*base, "n_words", "n_dup_lines"]
    triples = split.select(
        *base, long(F.size("_words")).alias("n_words"), long(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.when(F.size("_words") >= 3, F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))).alias("_triples"))
    ordered = triples.select(*counted, F.when(F.size("_triples") > F.size(F.array_distinct("_triples")), F.sort_array(F.transform("_triples", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))).alias("_ordered"))

    def near(k: Column) -> Column:
        return F.get("_ordered", k)["x"]

    repeated = ordered.select(*counted, F.sort_array(F.transform(F.filter("_ordered", lambda p, k: F.coalesce(p["x"] == near(k - 1), F.lit(False)) | F.coalesce(p["x"] == near(k + 1), F.lit(False))), lambda p: p["i"])).alias("_at"))
    # Each repeated window covers three words, less what the next one covers.
    covered = F.aggregate(F.transform("_at", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("_at", k + 1) - p, F.lit(3)))), F.lit(0), lambda a, x: a + x)
    return repeated.select(*counted, long(F.coalesce(covered, F.lit(0))).alias("n_repeat_words"))


def _fit(spread: DataFrame) -> DataFrame:
    """Adds to each group's means ``m_*`` and covariances ``c_i_j`` the inverse
    ``w_i_j`` of the covariance's Cholesky factor, which makes features
    uncorrelated with variance one.  Each variance gets its least value added."""
    floors = [floor for _, floor in FEATURES.values()]
    col, total = F.col, lambda terms: sum(terms, F.lit(0.0))
    for i, floor in enumerate(floors):
        for j in range(i):
            spread = spread.withColumn(f"l_{i}_{j}", (col(f"c_{i}_{j}") - total(col(f"l_{i}_{k}") * col(f"l_{j}_{k}") for k in range(j))) / col(f"l_{j}_{j}"))
        spread = spread.withColumn(f"l_{i}_{i}", F.sqrt(F.greatest(F.lit(floor**2), col(f"c_{i}_{i}") + floor**2 - total(col(f"l_{i}_{k}") ** 2 for k in range(i)))))
        for j in range(i):
            spread = spread.withColumn(f"w_{i}_{j}", -total(col(f"l_{i}_{k}") * col(f"w_{k}_{j}") for k in range(j, i)) / col(f"l_{i}_{i}"))
        spread = spread.withColumn(f"w_{i}_{i}", 1 / col(f"l_{i}_{i}"))
    return spread.select("_group", *[c for c in spread.columns if c[:2] in ("m_", "w_")])


def _measured(rows: DataFrame, fits: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with their squared Mahalanobis distance in ``_distance``.  The fits
    go to every task, as one group may hold most of the rows."""
    parts = [sum((F.col(f"w_{i}_{j}") * (F.col(f) - F.col(f"m_{j}")) for j, f in enumerate(list(FEATURES)[: i + 1])), F.lit(0.0)) ** 2 for i in range(len(FEATURES))]
    return rows.join(F.broadcast(fits), "_group", how).withColumn("_distance", sum(parts, F.lit(0.0)))


def judge(docs: DataFrame, keys: tuple[str, ...] = ("lang", "source"), id_column: str = "doc_id", dense_share: float = 0.75, steps: int = 3,
          limit: float = 45.0, least_group: int = 50, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Judge each row of ``docs`` (``id_column``, ``text`` and ``keys``).

    Returns the id, the statistics, ``base_failed`` (fewer than ``min_words``
    words, or more than ``max_repeated`` of them in repeated windows),
    ``distance`` (squared, scaled so that its median is that of normal data;
    null where not measured) and ``kept``.  Rows pass the second test unless
    their distance exceeds ``limit``.  Where fewer than ``least_group`` rows of a
    group pass the base rules, they are judged by all rows with the same keys but
    the last, and so on up to the whole corpus; only a corpus that is itself
    smaller has nothing to judge by.  Null keys form groups of their own; repeated
    rows are judged alike; null and empty texts fail the base rules.

    Each of the ``steps`` refits mean and covariance to the ``dense_share`` of a
    group that lies nearest to the previous fit, starting from the quartiles.
    """
    names = list(FEATURES)
    # From the narrowest group to the whole corpus; the number keeps levels apart.
    levels = [F.concat(F.lit(f"{k} "), F.to_json(F.struct(*keys[:k]))) for k in range(len(keys), 0, -1)] + [F.lit("0")]
    keyed = docs.withColumn("_groups", F.array(*levels))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    rows = text_statistics(keyed, id_column, "_groups").withColumn("base_failed", failed)
    rows = written(rows.withColumns({name: F.when(~F.col("base_failed"), make()) for name, (make, _) in FEATURES.items()}), "text_statistics")
    members = rows.where(~F.col("base_failed")).withColumn("_group", F.explode("_groups"))

    quartiles = written(members.groupBy("_group").agg(F.count("*").alias("n"), *[F.percentile_approx(f, [0.25, 0.5, 0.75]).alias(f) for f in names]).where(F.col("n") >= least_group), "group_quartiles")
    for k in range(len(levels)):
        rows = rows.join(F.broadcast(quartiles.select(F.col("_group").alias(f"_level_{k}"))), F.get("_groups", F.lit(k)) == F.col(f"_level_{k}"), "left")
    rows = rows.withColumn("_group", F.coalesce(*[f"_level_{k}" for k in range(len(levels))]))
    quartiles = quartiles.join(rows.where(~F.col("base_failed")).select("_group").distinct(), "_group")
    fits = written(_fit(quartiles.select(
        "_group", *[F.get(f, F.lit(1)).alias(f"m_{i}") for i, f in enumerate(names)],
        *[(((F.get(f, F.lit(2)) - F.get(f, F.lit(0))) / 1.349) ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i, f in enumerate(names) for j in range(i + 1)])), "group_fits")
    for _ in range(steps):
        reach = written(_measured(members, fits).groupBy("_group").agg(F.percentile_approx("_distance", dense_share).alias("_reach")), "group_reach")
        dense = _measured(members, fits).join(F.broadcast(reach), "_group").where("_distance <= _reach")
        fits = written(_fit(dense.groupBy("_group").agg(
            *[F.avg(f).alias(f"m_{i}") for i, f in enumerate(names)],
            *[F.covar_pop(f, names[j]).alias(f"c_{i}_{j}") for i, f in enumerate(names) for j in range(i + 1)])), "group_fits")
    scale = written(_measured(members, fits).groupBy("_group").agg(F.greatest(F.lit(1.0), F.percentile_approx("_distance", 0.5) / MEDIAN_DISTANCE).alias("_scale")), "group_scale")
    distance = F.when(~F.col("base_failed"), F.col("_distance") / F.col("_scale"))
    return _measured(rows, fits, "left").join(F.broadcast(scale), "_group", "left").select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", distance.alias("distance"),
        (~F.col("base_failed") & F.coalesce(distance <= limit, F.lit(True))).alias("kept"))
