"""DuckDB SQL text for the plain-SQL statements of the jobs' results.

Several jobs carry a second, independent statement of their result as one
DuckDB query over the landed tables (registered as views under their table
names).  The tests run both and compare.  These helpers build the repeated
pieces of that SQL: reading legacy number text, slicing ABI words, and the
exact 256-bit word value as decimal text, which DuckDB computes with
arbitrary-precision ``BIGNUM`` addition (Horner's rule in base 16).
"""

from __future__ import annotations

# 2^256, the modulus of two's-complement ABI words, as decimal text.
TWO_256 = "115792089237316195423570985008687907853269984665640564039457584007913129639936"


def absent(x: str) -> str:
    """NULL for the absent-value spellings NULL, '' and 'None'."""
    return f"(CASE WHEN {x} IN ('', 'None') THEN NULL ELSE {x} END)"


def read_long(x: str) -> str:
    """Decimal, '.0'-suffixed decimal or 0x hex text as a BIGINT, else NULL."""
    t = f"trim({x})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT)"
        f" WHEN regexp_full_match({t}, '[+-]?[0-9]+\\.0*') THEN TRY_CAST(split_part({t}, '.', 1) AS BIGINT)"
        f" WHEN regexp_full_match({t}, '0[xX][0-9a-fA-F]+')"
        f" THEN TRY_CAST(TRY_CAST('0x' || substr({t}, 3) AS UBIGINT) AS BIGINT) END)"
    )


def digits(x: str) -> str:
    """Lower-case hex digits of a 0x value; NULL for an absent value."""
    v = absent(x)
    return f"lower(CASE WHEN lower(substr({v}, 1, 2)) = '0x' THEN substr({v}, 3) ELSE {v} END)"


def word(data: str, index: int) -> str:
    """Digits of ABI word ``index`` of ``data``; '' when absent."""
    return f"coalesce(substr({digits(data)}, {1 + 64 * index}, 64), '')"


def address(word_digits: str) -> str:
    """'0x' plus the last 40 digits; NULL when the word is absent."""
    return f"(CASE WHEN coalesce(length({word_digits}), 0) > 0 THEN '0x' || right({word_digits}, 40) END)"


def uint_value(word_digits: str) -> str:
    """Unsigned word as a BIGNUM; an empty word is 0."""
    sixteen = " + ".join(["acc"] * 16)
    return (
        f"(CASE WHEN {word_digits} = '' THEN 0::BIGNUM ELSE list_reduce("
        f"list_transform(string_split({word_digits}, ''), lambda c: TRY_CAST('0x' || c AS INTEGER)::BIGNUM), "
        f"lambda acc, d: {sixteen} + d) END)"
    )


def int_value(word_digits: str) -> str:
    """Two's-complement word as a BIGNUM."""
    return (
        f"(CASE WHEN length({word_digits}) = 64 AND substr({word_digits}, 1, 1) IN ('8','9','a','b','c','d','e','f')"
        f" THEN {uint_value(word_digits)} - '{TWO_256}'::BIGNUM ELSE {uint_value(word_digits)} END)"
    )


def uint_text(word_digits: str) -> str:
    return f"CAST({uint_value(word_digits)} AS VARCHAR)"


def int_text(word_digits: str) -> str:
    return f"CAST({int_value(word_digits)} AS VARCHAR)"


def int_long(word_digits: str) -> str:
    """Two's-complement word as a BIGINT (ticks); NULL when out of range."""
    return f"TRY_CAST({int_text(word_digits)} AS BIGINT)"
