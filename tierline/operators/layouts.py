"""Member file layouts and their normalisation to canonical columns.

A layout is data, not code: its column names in file order, which source
column feeds each canonical column, how its dates are written and which
country it stands for.  One normaliser applies any layout, so adding a region
means adding a ``Layout`` value.
"""

from dataclasses import dataclass, field
from typing import Optional

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions import dates
from tierline.functions.text import blank_to_null, clean_code

# Canonical member columns produced by normalisation, in order.
CANONICAL = (
    "member_id",
    "member_name",
    "tier_code",
    "dob",
    "enrollment_date",
    "flight_date",
    "country",
    "individual_or_corporate",
    "agent_name",
    "state",
    "post_code",
    "active_member",
)

# Landing columns carried by every landed member row.
LINEAGE = ("batch_id", "source_file", "line_no", "ingestion_ts")

_TYPES = {
    "dob": "date",
    "enrollment_date": "date",
    "flight_date": "date",
    "post_code": "bigint",
}


def _as_given(c: str) -> Column:
    return F.col(c)


def _upper(c: str) -> Column:
    return F.upper(F.col(c))


def _post_code(c: str) -> Column:
    """Numeric post code: surrounding spaces ignored, decimal text rounded half
    away from zero to a whole number, anything else NULL."""
    return F.expr(f"try_cast(try_cast(trim(`{c}`) AS decimal(38,0)) AS bigint)")


@dataclass(frozen=True)
class Layout:
    name: str
    columns: tuple
    # canonical column -> (source column, rule applied to it)
    mapping: dict
    country: Optional[str] = None
    extra_rules: dict = field(default_factory=dict)

    @property
    def header(self) -> str:
        return ",".join(self.columns)

    def date_fields(self) -> dict:
        """Canonical date column -> source column, for the dates this layout has."""
        return {k: v[0] for k, v in self.mapping.items() if k in ("dob", "enrollment_date", "flight_date")}


# The USA layout: ISO dates, tier upper-cased as read.
USA = Layout(
    name="usa",
    columns=("unique_id", "member_name", "tier_type", "date_of_birth", "date_of_enrollment", "date_of_flight"),
    mapping={
        "member_id": ("unique_id", _as_given),
        "member_name": ("member_name", _as_given),
        "tier_code": ("tier_type", _upper),
        "dob": ("date_of_birth", dates.iso_date),
        "enrollment_date": ("date_of_enrollment", dates.iso_date),
        "flight_date": ("date_of_flight", dates.iso_date),
    },
    country="USA",
)

# The AUS layout: month-day-year digits, no birth date.
AUS = Layout(
    name="aus",
    columns=("id", "name", "tier_code", "enrollment_date", "flight_date"),
    mapping={
        "member_id": ("id", _as_given),
        "member_name": ("name", _as_given),
        "tier_code": ("tier_code", _as_given),
        "enrollment_date": ("enrollment_date", dates.month_first_digits_date),
        "flight_date": ("flight_date", dates.month_first_digits_date),
    },
    country="AUS",
)

# The IND layout: month-first slash dates and an individual/corporate marker.
IND = Layout(
    name="ind",
    columns=("id", "name", "dob", "tier_code", "enrollment_date", "individual_or_corporate", "flight_date"),
    mapping={
        "member_id": ("id", _as_given),
        "member_name": ("name", _as_given),
        "tier_code": ("tier_code", _as_given),
        "dob": ("dob", dates.month_first_slash_date),
        "enrollment_date": ("enrollment_date", dates.month_first_slash_date),
        "flight_date": ("flight_date", dates.month_first_slash_date),
        "individual_or_corporate": ("individual_or_corporate", _as_given),
    },
    country="IND",
)

# The formal layout: cleaned on read, compact dates (birth date day-first),
# numeric post code, country from the record.
FORMAL = Layout(
    name="formal",
    columns=(
        "member_name", "member_id", "enrollment_date_raw", "flight_date_raw", "tier_code", "agent_name",
        "state", "country", "post_code_raw", "dob_raw", "active_member",
    ),
    mapping={
        "member_id": ("member_id", blank_to_null),
        "member_name": ("member_name", blank_to_null),
        "tier_code": ("tier_code", clean_code),
        "dob": ("dob_raw", dates.compact_dmy_date),
        "enrollment_date": ("enrollment_date_raw", dates.compact_ymd_date),
        "flight_date": ("flight_date_raw", dates.compact_ymd_date),
        "country": ("country", clean_code),
        "agent_name": ("agent_name", _as_given),
        "state": ("state", _as_given),
        "post_code": ("post_code_raw", _post_code),
        "active_member": ("active_member", _as_given),
    },
)

LAYOUTS = {lay.name: lay for lay in (USA, AUS, IND, FORMAL)}


def layout_for_country(code: str) -> Layout:
    """The regional layout for a country code; unknown codes are refused."""
    by_country = {lay.country: lay for lay in LAYOUTS.values() if lay.country}
    if code not in by_country:
        raise ValueError(f"unknown country code {code!r}; expected one of {sorted(by_country)}")
    return by_country[code]


def normalize(df: DataFrame, layout: Layout, batch_col: str = "load_batch_id", keep_raw: bool = False) -> DataFrame:
    """Map a landed layout to the canonical member columns plus lineage.

    Columns the layout lacks are NULL.  Nothing is trimmed here except what the
    layout itself prescribes; staging applies the common cleaning.  With
    ``keep_raw`` the source row's text is kept as a JSON object in
    ``raw_record`` (for quarantine and raw landing).
    """
    check_columns(df, layout)
    out = [F.lit(layout.name).alias("layout")]
    for name in CANONICAL:
        if name in layout.mapping:
            src, rule = layout.mapping[name]
            expr = rule(src)
        elif name == "country" and layout.country:
            expr = F.lit(layout.country)
        else:
            expr = F.lit(None)
        out.append(expr.cast(_TYPES.get(name, "string")).alias(name))
    out += [
        F.col(batch_col).cast("string").alias("batch_id"),
        F.col("source_file"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("ingestion_ts"),
    ]
    if keep_raw:
        out.append(raw_record(layout).alias("raw_record"))
    return df.select(*out)


def check_columns(df: DataFrame, layout: Layout) -> None:
    """Refuse a landed table that lacks any of the layout's columns, so a
    foreign layout is never bound to the wrong columns."""
    missing = [c for c in layout.columns if c not in df.columns]
    if missing:
        raise ValueError(f"table does not have the {layout.name} layout: missing columns {missing}")


def raw_record(layout: Layout) -> Column:
    """The layout's columns with their text exactly as given, as a JSON object
    (NULL becomes JSON null)."""
    return F.to_json(
        F.struct(*[F.col(c).cast("string").alias(c) for c in layout.columns]),
        {"ignoreNullFields": "false"},
    )
