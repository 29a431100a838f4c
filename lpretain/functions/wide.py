"""Exact arithmetic on integers wider than Spark decimals.

Pool amounts reach 2^256 - 1 (78 digits) while Spark decimals stop at 38
digits.  Wide values travel as canonical decimal text.  To sum them, each
value is split into three signed ``decimal(26,0)`` limbs of 26 digits; the
limbs are summed with ordinary ``sum`` (headroom for 10^10 rows per group)
and recombined with ``pmod`` and integral division.  Unary minus is avoided
because it rounds wide decimals; ``0 - x`` is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIMB_DIGITS = 26
LIMB_TYPE = "decimal(26,0)"


def _base() -> Column:
    return F.lit(str(10**LIMB_DIGITS)).cast("decimal(27,0)")


def to_limbs(text: Column) -> list[Column]:
    """Signed limbs ``[high, middle, low]`` of canonical decimal text."""
    negative = F.substring(text, 1, 1) == "-"
    digits = F.regexp_replace(text, "^[+-]", "")
    padded = F.lpad(digits, 3 * LIMB_DIGITS, "0")
    limbs = []
    for i in range(3):
        limb = F.substring(padded, 1 + i * LIMB_DIGITS, LIMB_DIGITS).cast(LIMB_TYPE)
        limbs.append(F.when(negative, F.lit(0).cast(LIMB_TYPE) - limb).otherwise(limb))
    return limbs


def _carry(high: Column, middle: Column, low: Column) -> tuple[Column, Column, Column]:
    base = _base()
    r0 = F.pmod(low, base)
    c0 = (low - r0).cast("decimal(38,0)") / base
    m = middle + c0.cast("decimal(38,0)")
    r1 = F.pmod(m, base)
    c1 = (m - r1).cast("decimal(38,0)") / base
    h = high + c1.cast("decimal(38,0)")
    return h, r1, r0


def _digits(high: Column, middle: Column, low: Column) -> Column:
    """Decimal text of a non-negative normalised value."""
    def plain(c: Column) -> Column:
        return c.cast("decimal(38,0)").cast("string")

    return (
        F.when(high > 0, F.concat(plain(high), F.lpad(plain(middle), LIMB_DIGITS, "0"),
                                  F.lpad(plain(low), LIMB_DIGITS, "0")))
        .when(middle > 0, F.concat(plain(middle), F.lpad(plain(low), LIMB_DIGITS, "0")))
        .otherwise(plain(low))
    )


def limbs_to_text(high: Column, middle: Column, low: Column) -> Column:
    """Canonical decimal text of ``high * 10^52 + middle * 10^26 + low``."""
    h, m, lo = _carry(high, middle, low)
    zero = F.lit(0).cast(LIMB_TYPE)
    nh, nm, nl = _carry(zero - high, zero - middle, zero - low)
    return F.when(h < 0, F.concat(F.lit("-"), _digits(nh, nm, nl))).otherwise(_digits(h, m, lo))


def limbs_positive(high: Column, middle: Column, low: Column) -> Column:
    """True when the limbs add up to a value above zero."""
    h, m, lo = _carry(high, middle, low)
    return (h > 0) | ((h == 0) & ((m > 0) | (lo > 0)))


def negate_text(text: Column) -> Column:
    """Exact negation of canonical decimal text."""
    return (
        F.when(text == "0", text)
        .when(F.substring(text, 1, 1) == "-", F.substr(text, F.lit(2)))
        .otherwise(F.concat(F.lit("-"), text))
    )


def is_positive_text(text: Column) -> Column:
    """True for canonical decimal text above zero."""
    return (F.substring(text, 1, 1) != "-") & (text != "0")


def sort_key(text: Column) -> Column:
    """Text that sorts as canonical decimal text of any sign does by value, for up to 999 digits."""
    digits = F.ltrim(text, F.lit("-"))
    turned = F.translate(digits, "0123456789", "9876543210")
    return F.when(F.substring(text, 1, 1) == "-", F.concat(F.lit("-"), F.lpad((999 - F.length(digits)).cast("string"), 3, "0"), turned)) \
        .otherwise(F.concat(F.lit("0"), F.lpad(F.length(digits).cast("string"), 3, "0"), digits))
