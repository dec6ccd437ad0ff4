"""Approximate, bounded-memory summaries built on Spark's sketch aggregates.

Both are ordinary aggregate functions with mergeable buffers, so Spark
computes them partially in every task and merges the partial sketches after
the shuffle: memory per task is fixed by the sketch size, not by the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_members(docs: DataFrame, min_share: float = 0.01, tracked: int = 10000) -> DataFrame:
    """Member ids holding at least ``min_share`` of all rows, found in one pass.

    A frequent-items sketch (``approx_top_k``) tracking ``tracked`` items
    estimates each count within about ``3.5 / tracked`` of the row total.  Every
    id with at least ``min_share`` is among the top ``2 / min_share`` items, and
    ids are reported when their estimate reaches three quarters of the
    threshold, which keeps all true heavy ids and no id below half of it.
    NULL and blank ids are not reported but count in the total.
    """
    ids = F.nullif(F.trim(F.col("member_id")), F.lit(""))
    k = int(round(2 / min_share))
    one = docs.select(ids.alias("member_id")).agg(
        F.expr(f"approx_top_k(member_id, {k}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    items = one.select(F.explode("top").alias("t"), "n").select(
        F.col("t.item").alias("member_id"), F.col("t.count").cast("double").alias("est_rows"), "n"
    )
    return items.where(
        F.col("member_id").isNotNull() & (F.col("est_rows") >= F.col("n") * (0.75 * min_share))
    ).select("member_id", "est_rows", (F.col("est_rows") / F.col("n")).alias("est_share"))


def approx_redeeming_members(dim: DataFrame, fact: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimated distinct redeeming members per current country and tier.

    A theta sketch is exact while a group holds fewer than
    ``2 ** lg_nom_entries`` members and has a relative standard error of about
    ``1 / sqrt(2 ** lg_nom_entries)`` (0.8% for 14) beyond that.  The fact is
    reduced to its distinct member ids first, so the join is never skewed.
    """
    ids = fact.where(F.col("member_id").isNotNull()).select("member_id").distinct()
    joined = ids.join(dim.select("member_id", "country", "tier_code"), "member_id", "inner")
    return joined.groupBy("country", "tier_code").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("member_id", lg_nom_entries)).cast("double").alias("est_members")
    )
