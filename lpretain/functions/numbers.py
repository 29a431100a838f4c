"""Reading numbers and absent values from legacy text columns.

Older loaders stored every column as text.  Integers appear as decimal text,
as decimal text with a ``.0`` suffix, or as ``0x`` hex; absent values appear
as NULL, ``''`` or ``'None'``, and in number columns also as ``'nan'``.  These helpers turn such text into
typed values with JVM-side expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms that older loaders wrote for a missing value.
ABSENT_TEXT = ("", "None")


def absent_to_null(col: Column | str) -> Column:
    """NULL for the absent-value spellings, the text itself otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*ABSENT_TEXT), F.lit(None).cast("string")).otherwise(c)


def read_long(col: Column | str) -> Column:
    """Parse decimal, ``.0``-suffixed decimal or ``0x`` hex text as a bigint.

    Anything else (absent spellings, fractions, out-of-range values, junk)
    gives NULL instead of failing the job.  Plain decimal text, the common
    case, takes a cast; only the other spellings reach the regex branches.
    """
    c = F.col(col) if isinstance(col, str) else col
    plain = c.try_cast("bigint")
    t = F.trim(c)
    digits = F.substr(t, F.lit(3))
    hex_value = F.when(digits.rlike("^[0-9a-fA-F]+$"), F.conv(digits, 16, 10).try_cast("bigint"))
    dotted = F.regexp_extract(t, r"^([+-]?[0-9]+)\.0*$", 1)
    return (
        F.when(plain.isNotNull(), plain)
        .when(t.startswith("0x") | t.startswith("0X"), hex_value)
        .when(dotted != "", dotted.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def read_int(col: Column | str) -> Column:
    """As :func:`read_long`, narrowed to an int (NULL when out of range)."""
    return read_long(col).try_cast("int")
