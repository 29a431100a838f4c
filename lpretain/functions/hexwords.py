"""ABI words of pool logs: slicing, addresses, small signed values and
exact 256-bit values as canonical decimal text.

A log's ``data`` is ``0x`` followed by 32-byte words of 64 hex digits.  Word
``i`` starts at digit ``64 * i``; a word cut short is read from the digits
present and an absent word reads as 0.  Slicing, addresses and values that
fit in a bigint stay JVM-side.  Only the conversion of a whole 256-bit word
to decimal text, which no built-in function can do exactly, runs in an
Arrow-batched pandas UDF.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's UDF code to Python workers by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TWO_256 = 1 << 256
_TWO_255 = 1 << 255


def _strip_0x(c: Column) -> Column:
    return F.when(F.lower(F.substring(c, 1, 2)) == "0x", F.substr(c, F.lit(3))).otherwise(c)


def hex_digits(col: Column | str) -> Column:
    """The digits of a ``0x`` value in lower case; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(_strip_0x(c))


def data_word(data: Column | str, index: int) -> Column:
    """Digits of word ``index`` of ``data``; ``''`` when the word is absent."""
    digits = hex_digits(data)
    return F.coalesce(F.substring(digits, 1 + 64 * index, 64), F.lit(""))


def address_of(word_digits: Column) -> Column:
    """``0x`` plus the last 40 digits, lower case; NULL when the word is absent."""
    return F.when(
        F.coalesce(F.length(word_digits), F.lit(0)) > 0,
        F.concat(F.lit("0x"), F.lower(F.substring(word_digits, -40, 40))),
    )


def topic_address(topic: Column | str) -> Column:
    """Address held in an indexed topic; NULL for an absent topic."""
    return address_of(hex_digits(topic))


def signed_long(word_digits: Column) -> Column:
    """Two's-complement 256-bit word as a bigint, JVM-side.

    An absent word is 0.  A value outside the bigint range, or digits that
    are not hex, give NULL.  Used for ticks, which always fit.
    """
    w = F.lower(F.coalesce(word_digits, F.lit("")))
    negative = (F.length(w) == 64) & F.substring(w, 1, 1).isin(*"89abcdef")
    neg_value = F.when(
        (F.substring(w, 1, 48) == "f" * 48) & F.substring(w, 49, 1).isin(*"89abcdef"),
        F.conv(F.substring(w, 49, 16), 16, -10).try_cast("bigint"),
    )
    trimmed = F.regexp_replace(w, "^0+", "")
    pos_value = (
        F.when(trimmed == "", F.lit(0).cast("bigint"))
        .when(
            (F.length(trimmed) < 16)
            | ((F.length(trimmed) == 16) & (F.substring(trimmed, 1, 1) < "8")),
            F.conv(trimmed, 16, 10).try_cast("bigint"),
        )
    )
    return (
        F.when(~w.rlike("^[0-9a-f]*$"), F.lit(None).cast("bigint"))
        .when(negative, neg_value)
        .otherwise(pos_value)
    )


def _word_text(words: pd.Series, signed: bool) -> pd.Series:
    out = []
    for w in words:
        if w is None:
            out.append(None)
            continue
        try:
            v = int(w, 16) if w else 0
        except ValueError:
            out.append(None)
            continue
        if signed and v >= _TWO_255:
            v -= _TWO_256
        out.append(str(v))
    return pd.Series(out, index=words.index, dtype=object)


@F.pandas_udf(StringType())
def uint_text(words: pd.Series) -> pd.Series:
    """Unsigned word as canonical decimal text (exact to 2^256 - 1)."""
    return _word_text(words, signed=False)


@F.pandas_udf(StringType())
def int_text(words: pd.Series) -> pd.Series:
    """Two's-complement word as canonical decimal text (``-`` for negatives)."""
    return _word_text(words, signed=True)
