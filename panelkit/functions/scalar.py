"""Scalar expressions shared by the pipelines."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius of the spherical distance used by the spatial buffer, in km.
EARTH_RADIUS_KM = 6378.388


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def to_number(col) -> Column:
    """Lenient numeric parse: null, NaN, infinities and text that is not a plain decimal number
    (such as ``'12D'``) all become null."""
    text = _c(col).cast("string")
    v = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(F.abs(v) < float("inf"), v)


def normalize_id(col, width: int = 7) -> Column:
    """Municipality id as zero-padded decimal text: read as a number, fraction dropped,
    left-padded to ``width``; null or unreadable gives all zeros, longer numbers stay longer.
    ``'1100015.0'`` -> ``'1100015'``, ``'123'`` -> ``'0000123'``."""
    n = F.coalesce(to_number(col).try_cast("long"), F.lit(0).cast("long"))
    return F.format_string(f"%0{width}d", n)


def division_from_text(col) -> Column:
    """Activity division: the first two characters as an integer when both are digits."""
    head = F.substring(_c(col), 1, 2)
    return F.when(head.rlike(r"^[0-9]{2}\z"), head.cast("int"))


def division_from_number(col, divisor: int = 1000) -> Column:
    """Division of an all-digit numeric activity class: ``floor(code / divisor)``.

    A null code counts as 0; a code that is not all digits, or too long to be one, gives null
    (residual sector).
    """
    c = _c(col)
    n = F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("long"))
    return F.when(c.isNull(), F.lit(0)).otherwise(F.floor(n / F.lit(divisor)).try_cast("int"))


def year_of(col) -> Column:
    """Year of a ``YYYYMMDD`` text date by integer arithmetic, with no calendar check;
    empty, unreadable or oversized text gives 0 (so ``'2019'`` gives 0 and ``'20190231'`` 2019)."""
    v = F.coalesce(to_number(col), F.lit(0.0))
    return F.coalesce(F.floor(v / F.lit(10000.0)).try_cast("int"), F.lit(0))


def is_calendar_yyyymmdd(col) -> Column:
    """True when the text is exactly eight ASCII digits forming a real Gregorian date."""
    c = _c(col)
    d = F.try_to_date(c, "yyyyMMdd")
    return F.coalesce(c.rlike(r"^[0-9]{8}\z") & d.isNotNull() & (F.date_format(d, "yyyyMMdd") == c), F.lit(False))


def month_keys(first: int, last: int) -> Column:
    """Array of ``YYYYMM`` integer keys from ``first`` to ``last`` inclusive."""
    start = F.to_date(F.lit(f"{first // 100:04d}-{first % 100:02d}-01"))
    stop = F.to_date(F.lit(f"{last // 100:04d}-{last % 100:02d}-01"))
    months = F.sequence(start, stop, F.expr("interval 1 month"))
    return F.transform(months, lambda d: (F.year(d) * 100 + F.month(d)).cast("int"))


def macro_region(id_col) -> Column:
    """Macro region code: the first character of the cleaned municipality id."""
    return F.substring(_c(id_col), 1, 1)


def log_stock(col, single: bool = False) -> Column:
    """``ln(1 + x)``; with ``single=True`` in single precision (float in, float out)."""
    c = _c(col)
    if single:
        return F.log1p(c.cast("float")).cast("float")
    return F.log1p(c.cast("double"))


def clip(col, lower=None, upper=None) -> Column:
    """Clamp to [lower, upper]; null stays null (unlike ``least``/``greatest``)."""
    c = _c(col)
    out = c
    if upper is not None:
        out = F.when(c > F.lit(upper), F.lit(upper)).otherwise(out)
    if lower is not None:
        out = F.when(c < F.lit(lower), F.lit(lower)).otherwise(out)
    return out


def per_capita(num, den) -> Column:
    """``num / den`` as double; null when the denominator is 0 or null or the numerator null."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return F.when((d != 0) & n.isNotNull(), n / d)


def capped_ratio(num, den, cap: float = 1.0) -> Column:
    """``num / den`` capped at ``cap``: a positive numerator over 0 gives ``cap``, 0 over 0
    and any null give null, a negative numerator over 0 gives null."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    ratio = F.when(d != 0, n / d).when((d == 0) & (n > 0), F.lit(float(cap)))
    return clip(ratio, upper=float(cap))


def point_xy(col) -> tuple[Column, Column]:
    """Longitude and latitude of a WKT ``POINT(lon lat)`` text; null for null or bad text."""
    c = _c(col)
    pattern = r"^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$"
    lon = F.regexp_extract(c, pattern, 1)
    lat = F.regexp_extract(c, pattern, 2)
    return to_number(F.nullif(lon, F.lit(""))), to_number(F.nullif(lat, F.lit("")))


def great_circle_km(lon1, lat1, lon2, lat2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Spherical law-of-cosines distance in km with the cosine clamped to [-1, 1]."""
    k = math.pi / 180.0
    a1, a2 = _c(lat1) * k, _c(lat2) * k
    b1, b2 = _c(lon1) * k, _c(lon2) * k
    cosang = F.sin(a1) * F.sin(a2) + F.cos(a1) * F.cos(a2) * F.cos(b1 - b2)
    return F.lit(radius) * F.acos(clip(cosang, -1.0, 1.0))
