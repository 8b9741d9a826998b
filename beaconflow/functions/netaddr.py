"""IPv4 address helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def ipv4_number(c: Column) -> Column:
    """The address as a 32-bit number a*2^24 + b*2^16 + c*2^8 + d.

    Null unless the text is four dot-separated decimal octets, each 0-255.
    """
    octets = F.split(c, r"\.")  # one split for all four, and null from the first that is too large
    number = F.aggregate(
        octets, F.lit(0).cast("bigint"), lambda n, o: F.when(o.cast("bigint") <= 255, n * 256 + o.cast("bigint"))
    )
    return F.when(c.rlike(_DOTTED_QUAD), number)
