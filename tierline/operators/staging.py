"""Staging: every member record of every layout in one canonical shape."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.derive import age_at, stale_at
from tierline.functions.text import blank_to_null, clean_code
from tierline.operators.layouts import CANONICAL, LAYOUTS, LINEAGE, normalize

# Staged member columns, in order.
STAGED_COLUMNS = (
    "layout", "member_id", "member_name", "tier_code", "dob", "enrollment_date", "flight_date", "country",
    "individual_or_corporate", "agent_name", "state", "post_code", "active_member", "age", "stale_member",
    *LINEAGE,
)


def standardize(df: DataFrame, as_of) -> DataFrame:
    """Common cleaning and derivations over normalised rows.

    Ids and names are trimmed with blanks as NULL, the tier is trimmed and
    upper-cased, and age and staleness are derived at the as-of date.
    Applying it twice gives the same result.
    """
    cols = []
    for c in df.columns:
        if c in ("member_id", "member_name"):
            cols.append(blank_to_null(c).alias(c))
        elif c == "tier_code":
            cols.append(clean_code(c).alias(c))
        elif c in ("age", "stale_member"):
            continue
        else:
            cols.append(F.col(c))
    out = df.select(*cols)
    return out.select(
        *[F.col(c) for c in out.columns],
        age_at("dob", as_of).alias("age"),
        stale_at("flight_date", as_of).alias("stale_member"),
    )


def stage_layout(df: DataFrame, layout_name: str, as_of, keep_raw: bool = False) -> DataFrame:
    """Normalise and standardise one landed member table."""
    staged = standardize(normalize(df, LAYOUTS[layout_name], keep_raw=keep_raw), as_of)
    return staged.select(*STAGED_COLUMNS, *(["raw_record"] if keep_raw else []))


def stage_all(tables: dict, as_of, keep_raw: bool = False) -> DataFrame:
    """Stage every layout and union them by name under one global member key.

    Each layout is normalised on its own (its columns are bound by name, never
    by position), so mixed headers cannot shift values between columns.
    """
    parts = [stage_layout(df, name, as_of, keep_raw) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def stage_formal(df: DataFrame, as_of) -> DataFrame:
    """The formal layout's staging columns, in its table order."""
    staged = stage_layout(df, "formal", as_of)
    return staged.select(
        "member_name", "member_id", "enrollment_date", "flight_date", "tier_code", "agent_name", "state",
        "country", "post_code", "dob", "active_member", "age", "stale_member", *LINEAGE,
    )


__all__ = ["STAGED_COLUMNS", "CANONICAL", "standardize", "stage_layout", "stage_all", "stage_formal"]
