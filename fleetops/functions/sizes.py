"""Readable byte sizes, computed exactly with integer arithmetic.

``N B`` below 1024; otherwise ``bytes / 1024**e`` for the largest ``e`` in
1..6 that leaves a value of at least 1, with two decimals rounded half to
even and the unit KB, MB, GB, TB, PB or EB.  Rounding is done on the exact
quotient (a 38-digit decimal), never on a binary double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size units for exponents 1 to 6 of 1024.
UNITS = ["KB", "MB", "GB", "TB", "PB", "EB"]


def _scaled_hundredths(n: Column, e: Column) -> Column:
    """round_half_even(n * 100 / 1024**e) as a long, exactly."""
    d = F.element_at(F.array(*[F.lit(1024 ** k) for k in range(1, 7)]), e).cast("decimal(38,0)")
    num = n.cast("decimal(38,0)") * F.lit(100).cast("decimal(38,0)")
    q = F.floor(num / d).cast("long")
    r = num - q.cast("decimal(38,0)") * d
    up = (r * 2 > d) | ((r * 2 == d) & (q % 2 == 1))
    return q + F.when(up, 1).otherwise(0)


def readable_size(n: Column) -> Column:
    """'1023 B', '1.00 KB', '1.12 KB', '1024.00 KB' ... ; null stays null."""
    e = F.floor((F.length(F.bin(n)) - 1) / 10).cast("int")
    e = F.least(e, F.lit(6))
    h = _scaled_hundredths(n, e)
    unit = F.element_at(F.array(*[F.lit(u) for u in UNITS]), e)
    scaled = F.concat(F.floor(h / 100).cast("long").cast("string"), F.lit("."),
                      F.lpad((h % 100).cast("string"), 2, "0"), F.lit(" "), unit)
    return (F.when(n.isNull(), F.lit(None).cast("string"))
            .when(n < 1024, F.concat(n.cast("string"), F.lit(" B")))
            .otherwise(scaled))


def readable_size_with_bytes(n: Column) -> Column:
    """As :func:`readable_size`, followed by ' (N bytes)' from 1024 up."""
    return F.when(n >= 1024, F.concat(readable_size(n), F.lit(" ("), n.cast("string"),
                                      F.lit(" bytes)"))).otherwise(readable_size(n))
