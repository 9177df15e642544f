"""IPv4 address text to its number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTETS = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_long(ip: Column) -> Column:
    """a.b.c.d as a*2^24 + b*2^16 + c*2^8 + d; NULL unless the text is four
    dot-separated decimal octets 0-255 with nothing else (IPv6, blanks,
    values above 255 and short forms give NULL).

    One pattern match validates the shape; the octets then come from a
    single split and plain casts, not one regular expression each.
    """
    parts = F.split(ip, r"\.", 4)
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    in_range = (F.greatest(*octets) <= 255)
    return F.when(ip.rlike(_OCTETS) & in_range, number)


def block_of(number: Column, bits: int = 16) -> Column:
    """The aligned block (number >> bits) an address falls in; used as an
    equi-join key so range lookups plan as hash joins."""
    return F.shiftright(number, bits)
