"""Column expressions that parse exported text into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits, optionally a point and digits.
# \z is the very end; $ would also match before a final newline.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Acquisition time as delivered: one to four digits, HHMM once left-padded.
ACQ_TIME_DIGITS = r"^[0-9]{1,4}\z"

# Outer ring of a single-ring polygon: POLYGON ((x y, x y, ...)).
SINGLE_RING_POLYGON = r"^\s*POLYGON\s*\(\(([^()]*)\)\)\s*$"

VERTEX_TYPE = T.ArrayType(
    T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
)


def parse_decimal_text(text: Column) -> Column:
    """Parse trimmed text as a double; anything but a plain decimal is null.

    Empty text, ``NA``, comma decimals and exponents all give null; the
    expression never fails.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast("double"))


def acq_time_hhmm(acq_time: Column) -> Column:
    """Left-pad an ``HHMM`` acquisition time to four digits; null if malformed."""
    padded = F.lpad(acq_time, 4, "0")
    valid = (
        acq_time.rlike(ACQ_TIME_DIGITS)
        & (F.substring(padded, 1, 2).cast("int") <= 23)
        & (F.substring(padded, 3, 2).cast("int") <= 59)
    )
    return F.when(valid, padded)


def acquisition_timestamp(acq_date: Column, hhmm: Column) -> Column:
    """UTC timestamp of an acquisition date plus an ``HHMM`` time."""
    seconds = (
        F.unix_date(acq_date).cast("long") * 86400
        + F.substring(hhmm, 1, 2).cast("long") * 3600
        + F.substring(hhmm, 3, 2).cast("long") * 60
    )
    return F.timestamp_seconds(seconds)


def wkt_vertices(wkt: Column) -> Column:
    """Outer-ring vertices of a ``POLYGON`` WKT as ``array<struct<x, y>>``.

    The ring is kept in the order written, closing vertex included.  Text
    that is not a single-ring polygon, or holds a malformed pair, gives null.
    """
    ring = F.regexp_extract(wkt, SINGLE_RING_POLYGON, 1)
    pairs = F.split(F.trim(ring), r"\s*,\s*")
    coords = F.transform(pairs, lambda p: F.split(F.trim(p), r"\s+"))
    points = F.transform(
        coords,
        lambda c: F.when(
            F.size(c) == 2,
            F.struct(c[0].try_cast("double").alias("x"), c[1].try_cast("double").alias("y")),
        ),
    )

    def well_formed(ring: Column) -> Column:
        return F.when(F.forall(ring, lambda p: p.isNotNull() & p.x.isNotNull() & p.y.isNotNull()), ring)

    # As the element of an array the points are parsed once, though they are checked and returned.
    return F.transform(F.array(points), well_formed)[0].cast(VERTEX_TYPE)
