"""Decoding of any event type from its declaration, as contracts write it, without a decoder of its own.

For example ``Flash(address indexed sender, uint256 amount0)``.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lpretain.functions.hexwords import address_of, data_word, hex_digits, int_text, signed_long, uint_text
from lpretain.functions.keccak import keccak256
from lpretain.schemas import BASE_EVENT_COLUMNS

FLASH = """Flash(address indexed sender, address indexed recipient,
              uint256 amount0, uint256 amount1, uint256 paid0, uint256 paid1)"""

#: Integers of up to this many bits become bigint, wider ones decimal text.
BIGINT_BITS = 32


class Field(NamedTuple):
    name: str
    type: str
    indexed: bool


class Event(NamedTuple):
    name: str
    fields: list[Field]

    @property
    def signature(self) -> str:
        """The name and types, which the hash is taken of."""
        return f"{self.name}({','.join(f.type for f in self.fields)})"

    @property
    def topic0(self) -> str:
        return "0x" + keccak256(self.signature.encode()).hex()


def parse_event(declaration: str) -> Event:
    """Read a declaration; white space, a leading ``event`` and a closing semicolon don't matter.

    Fields are addresses and integers.  ``uint`` and ``int`` stand for their
    256-bit types.  Anything else raises a ValueError.
    """
    whole = re.fullmatch(r"\s*(?:event\s+)?(\w+)\s*\((.*)\)\s*;?\s*", declaration, re.DOTALL)
    if not whole:
        raise ValueError(f"not an event declaration: {declaration!r}")
    fields = []
    for text in whole[2].split(",") if whole[2].strip() else []:
        part = re.fullmatch(r"\s*(address|u?int\d*)(\s+indexed)?\s+(\w+)\s*", text)
        if not part:
            raise ValueError(f"not an address or integer field with a name: {text.strip()!r}")
        kind = part[1] + "256" if part[1] in ("int", "uint") else part[1]
        bits = int(re.sub(r"\D", "", kind) or 8)
        if bits % 8 or not 8 <= bits <= 256:
            raise ValueError(f"no such type: {kind}")
        fields.append(Field(part[3], kind, bool(part[2])))
    names = [f.name.lower() for f in fields]
    if len({*names, *BASE_EVENT_COLUMNS}) < len(names) + len(BASE_EVENT_COLUMNS):
        raise ValueError("fields need names that differ from each other and from the columns of every event")
    if sum(f.indexed for f in fields) > 3:
        raise ValueError("a log has room for three indexed fields")
    return Event(whole[1], fields)


def _value(kind: str, word: Column) -> Column:
    """A word's value; an absent number is 0, an absent address NULL."""
    if kind == "address":
        return address_of(word)
    if int(kind.lstrip("uint")) <= BIGINT_BITS:
        return signed_long(word)
    return (uint_text if kind.startswith("u") else int_text)(F.coalesce(word, F.lit("")))


def decode_declared_event(timed: DataFrame, declaration: str = FLASH) -> DataFrame:
    """The logs of the declared event: the columns of every event, then one for each field in the order declared.

    Indexed fields come from topics 1 to 3 in turn, the others from the words of the data.
    """
    event = parse_event(declaration)
    columns, topics, words = [], 0, 0
    for field in event.fields:
        if field.indexed:
            topics += 1
            word = hex_digits(f"topic{topics}")
        else:
            word = data_word("data", words)
            words += 1
        columns.append(_value(field.type, word).alias(field.name))
    return timed.where(F.col("topic0") == event.topic0).select(*BASE_EVENT_COLUMNS, *columns)
