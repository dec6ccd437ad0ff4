"""Text cleaning rules.

Spark's ``trim`` removes spaces only (not tabs or other white space), which is
the rule the feeds are specified with.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def clean_code(c) -> Column:
    """Trim spaces and upper-case; an empty result becomes NULL."""
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def is_present(c) -> Column:
    """True when raw text carries a value: not NULL, not blank after trimming
    spaces, and not the word NULL in any case."""
    t = F.trim(_col(c))
    return _col(c).isNotNull() & (t != F.lit("")) & (F.upper(t) != F.lit("NULL"))
