"""Attributes derived from dates at an as-of date."""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.functions.codes import STALE_AFTER_DAYS
from tierline.functions.text import _col


def as_date(as_of) -> Column:
    """A date literal from ``datetime.date`` or ``yyyy-MM-dd`` text."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.date):
        as_of = as_of.isoformat()
    return F.to_date(F.lit(str(as_of)))


def age_at(dob, as_of) -> Column:
    """Completed years from ``dob`` to ``as_of``.

    The largest n with dob + n years on or before the as-of date; a 29 February
    birthday falls on 28 February in common years (``add_months`` clamps to
    the month end).  Negative for birth dates after the as-of date, NULL
    without a birth date.
    """
    dob = _col(dob)
    ref = as_date(as_of)
    years = F.year(ref) - F.year(dob)
    overshoot = F.add_months(dob, years * 12) > ref
    return (years - F.when(overshoot, 1).otherwise(0)).cast("bigint")


def stale_at(flight_date, as_of) -> Column:
    """True when the last flight lies more than 90 days before the as-of date;
    NULL without a flight; false for flights on or after it."""
    return F.datediff(as_date(as_of), _col(flight_date)) > STALE_AFTER_DAYS


def stale_label(stale) -> Column:
    """STALE, ACTIVE or UNKNOWN for a three-valued staleness flag."""
    s = _col(stale)
    return F.when(s.isNull(), "UNKNOWN").when(s, "STALE").otherwise("ACTIVE")


def batch_id_of(as_of) -> str:
    """The run's batch id: the as-of date without dashes."""
    if isinstance(as_of, _dt.date):
        as_of = as_of.isoformat()
    return str(as_of).replace("-", "")


def folder_batch(path_col) -> Column:
    """The ``yyyyMMdd`` date folder of a landed file path."""
    return F.nullif(F.regexp_extract(_col(path_col), r"/([0-9]{8})/", 1), F.lit(""))


def folder_feed(path_col) -> Column:
    """The feed name: the folder right after ``landing/`` in a landed file path."""
    return F.nullif(F.regexp_extract(_col(path_col), r"landing/([^/]+)/", 1), F.lit(""))


def ts_literal(ts) -> Column:
    """A zone-less timestamp literal with exactly the given wall time."""
    if isinstance(ts, Column):
        return ts.cast("timestamp_ntz")
    text = ts.isoformat(sep=" ") if isinstance(ts, _dt.datetime) else str(ts)
    return F.lit(text).cast("timestamp_ntz")
