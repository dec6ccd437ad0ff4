"""Data-quality rules for staged member records.

A rule is a name and a Column that is never NULL.  Flags, the valid/rejected
split, rejection reasons and the read-only checks all come from the same rule
list, so they cannot disagree.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.codes import MEMBER_FLAGS, TIERS
from tierline.functions.derive import as_date
from tierline.functions.text import is_present


def member_rules(as_of) -> dict:
    """The six member flags as never-NULL boolean Columns over staged rows."""
    ref = as_date(as_of)
    enrol, flight, dob = F.col("enrollment_date"), F.col("flight_date"), F.col("dob")
    return {
        "dq_member_id_missing": F.col("member_id").isNull(),
        "dq_name_missing": F.col("member_name").isNull(),
        "dq_enrollment_missing": enrol.isNull(),
        "dq_invalid_tier": F.coalesce(~F.col("tier_code").isin(*TIERS), F.lit(True)),
        "dq_flight_before_enrollment": F.coalesce(flight < enrol, F.lit(False)),
        "dq_future_dob": F.coalesce(dob > ref, F.lit(False)),
    }


def with_flags(staged: DataFrame, as_of) -> DataFrame:
    """Attach the six flags to every staged row."""
    return staged.withColumns(member_rules(as_of))


def any_flag(names=MEMBER_FLAGS) -> Column:
    return F.greatest(*[F.col(n) for n in names]) if len(names) > 1 else F.col(names[0])


def reasons(names=MEMBER_FLAGS) -> Column:
    """Comma-separated names of the true flags, in rule order; NULL when none."""
    return F.nullif(F.concat_ws(",", *[F.when(F.col(n), F.lit(n)) for n in names]), F.lit(""))


def split_valid_rejected(staged: DataFrame, as_of):
    """(valid, rejected): rows with no flag and rows with at least one.

    Flags are never NULL, so every row lands on exactly one side.
    """
    flagged = with_flags(staged, as_of).withColumn("_rejected", any_flag())
    valid = flagged.where(~F.col("_rejected")).drop("_rejected")
    rejected = flagged.where(F.col("_rejected")).drop("_rejected")
    return valid, rejected


def eligible(staged: DataFrame, as_of) -> DataFrame:
    """Staged rows eligible for the current dimension (the valid side),
    written as one filter that the scan can use."""
    rules = member_rules(as_of)
    keep = ~F.greatest(*rules.values())
    return staged.where(keep)


def side_label(as_of) -> Column:
    return F.when(F.greatest(*member_rules(as_of).values()), F.lit("rejected")).otherwise(F.lit("valid"))


# -- read-only checks over staging -------------------------------------------

def check_invalid_tier(staged: DataFrame) -> DataFrame:
    """Rows whose tier is present but not an accepted tier."""
    return staged.where(F.col("tier_code").isNotNull() & ~F.col("tier_code").isin(*TIERS))


def check_flight_before_enrollment(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("flight_date") < F.col("enrollment_date"))


def check_future_dob(staged: DataFrame, as_of) -> DataFrame:
    return staged.where(F.col("dob") > as_date(as_of))


def missing_mandatory(staged: DataFrame) -> DataFrame:
    """One row: how many staged rows lack an id, a name or an enrolment date."""
    miss = F.col("member_id").isNull() | F.col("member_name").isNull() | F.col("enrollment_date").isNull()
    return staged.agg(F.count_if(miss).cast("bigint").alias("missing_mandatory"))


def duplicate_members(staged: DataFrame) -> DataFrame:
    """Member ids in more than one staged row; NULL ids form one group.
    The count is a partial aggregate, so a hot id is combined map-side."""
    return (
        staged.groupBy("member_id").agg(F.count(F.lit(1)).alias("record_count"))
        .where(F.col("record_count") > 1)
    )


def duplicates_in_batch(staged: DataFrame) -> DataFrame:
    """Member ids repeated within one layout and batch (NULL ids left out)."""
    return (
        staged.where(F.col("member_id").isNotNull())
        .groupBy("layout", "batch_id", "member_id").agg(F.count(F.lit(1)).alias("record_count"))
        .where(F.col("record_count") > 1)
    )


def check_invalid_country(staged: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Rows whose cleaned country is NULL or not an active configured code.

    The active code list is a dimension of a handful of rows; it is collected
    as a literal list so the check stays a narrow filter over staging."""
    active = [r[0] for r in country_codes.where(F.col("active")).select("country_code").distinct().collect()]
    ctry = F.nullif(F.upper(F.trim(F.col("country"))), F.lit(""))
    return staged.where(ctry.isNull() | ~ctry.isin(*active))


def unparseable_dates(normalized_with_raw: DataFrame, fields: dict) -> DataFrame:
    """One row per (row, date field) whose raw text is present but parsed NULL.

    ``fields`` maps a canonical date column to the raw text column beside it.
    The fields become rows with one ``stack`` (a narrow generator), not a union.
    """
    n = len(fields)
    args = ", ".join(f"'{k}', `{v}`, `{k}`" for k, v in fields.items())
    long = normalized_with_raw.select(
        "*", F.expr(f"stack({n}, {args}) AS (field, raw_value, parsed)")
    )
    return long.where(is_present("raw_value") & F.col("parsed").isNull())
