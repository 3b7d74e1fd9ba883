"""Column expressions shared by the operators: safe maths, casts, time and JSON helpers.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL, so that missing values have one representation."""
    c = _c(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c: ColumnOrName) -> Column:
    """NaN and both infinities become NULL."""
    c = _c(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den``; NULL when either side is NULL, the divisor is 0 or the result is infinite."""
    return finite_or_null(F.try_divide(_c(num), _c(den)))


def valuation_ratio(mcap: ColumnOrName = "mcap", tvl: ColumnOrName = "native_tvl") -> Column:
    """Market cap over TVL, the valuation ratio that ranks cheaper protocols first."""
    return safe_ratio(mcap, tvl)


def text_to_long(c: ColumnOrName) -> Column:
    """Integer text as BIGINT; anything that is not an integer becomes NULL."""
    return _c(c).try_cast(T.LongType())


def text_to_double(c: ColumnOrName) -> Column:
    """Decimal text (or a JSON number rendered as text) as DOUBLE; bad or empty text is NULL."""
    return finite_or_null(_c(c).try_cast(T.DoubleType()))


def round_half_even(c: ColumnOrName, places: int = 2) -> Column:
    """Round by scaling, then to the nearest integer with halves to even.

    This is how NumPy rounds doubles: 1.015 gives 1.01 because 1.015 * 100 is
    just below 101.5 in binary floating point.
    """
    scale = float(10**places)
    return F.rint(_c(c) * F.lit(scale)) / F.lit(scale)


def epoch_seconds_to_timestamp(c: ColumnOrName) -> Column:
    """Epoch seconds (number or numeric text) as a UTC timestamp; bad text is NULL."""
    return F.timestamp_seconds(_c(c).try_cast(T.LongType()))


def epoch_millis_to_timestamp(c: ColumnOrName) -> Column:
    return F.timestamp_millis(_c(c))


def time_of_day(c: ColumnOrName) -> Column:
    """Time of day as ``HH:mm:ss.SSSSSS`` text."""
    return F.date_format(_c(c), "HH:mm:ss.SSSSSS")


def json_object_as_text_map(c: ColumnOrName) -> Column:
    """Parse a JSON object to ``map<string,string>``; numbers keep their text.

    Reading values as text keeps one odd value from voiding the whole object;
    callers cast the values they use. Invalid JSON gives NULL.
    """
    return F.from_json(_c(c), T.MapType(T.StringType(), T.StringType()))


def map_lookup(m: ColumnOrName, key: ColumnOrName) -> Column:
    """Case-sensitive map lookup; NULL on a missing key or a NULL map."""
    return F.try_element_at(_c(m), _c(key))


def all_not_null(*cols: ColumnOrName) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & _c(c).isNotNull()
    return cond
