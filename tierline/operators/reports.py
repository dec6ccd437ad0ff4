"""Summaries over the current dimension and the fact, plus batch audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.derive import stale_at, stale_label


def members_by_country(dim: DataFrame) -> DataFrame:
    """Current members per country (NULL its own group), ordered by country."""
    return (
        dim.groupBy("country").agg(F.count(F.lit(1)).alias("members"))
        .orderBy(F.col("country").asc_nulls_last())
    )


def miles_by_country_tier(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Distinct redeeming members and total miles per current country and tier.

    The fact is first reduced to one row per member (a partial aggregate,
    so a pooled account with a huge share of rows is combined map-side); the
    join with the dimension then sees at most one row per member on each side
    and cannot be skewed.  Every status counts, negatives and copies included.
    """
    per_member = (
        fact.where(F.col("member_id").isNotNull())
        .groupBy("member_id").agg(F.sum("miles_redeemed").alias("miles"))
    )
    joined = per_member.join(dim.select("member_id", "country", "tier_code"), "member_id", "inner")
    return (
        joined.groupBy("country", "tier_code")
        .agg(F.count(F.lit(1)).alias("members"), F.sum("miles").cast("bigint").alias("total_miles"))
        .orderBy(F.col("country").asc_nulls_last(), F.col("tier_code").asc_nulls_last())
    )


def stale_members_by_country(dim: DataFrame, as_of) -> DataFrame:
    """Current members per country and staleness label recomputed at the as-of date."""
    labelled = dim.select("country", stale_label(stale_at("flight_date", as_of)).alias("stale_status"))
    return labelled.groupBy("country", "stale_status").agg(F.count(F.lit(1)).alias("members"))


def member_key_skew(docs: DataFrame, k: int) -> DataFrame:
    """The ``k`` member ids carrying the most rows and their share of all rows.

    Per-id counts are a partial aggregate; the top-k selection is Spark's
    bounded ``TakeOrderedAndProject`` (k rows per task), and the table total
    is a single scalar.  Nothing unbounded reaches one task or Spark's driver.
    """
    ids = F.nullif(F.trim(F.col("member_id")), F.lit(""))
    total = docs.count()
    counts = docs.select(ids.alias("member_id")).where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    top = counts.orderBy(F.col("rows").desc(), F.col("member_id").asc()).limit(k)
    share = (F.col("rows") / F.lit(float(total))) if total else F.lit(None).cast("double")
    return top.select("member_id", "rows", share.alias("share")).orderBy(F.col("rows").desc(), "member_id")
