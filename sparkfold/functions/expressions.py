"""Numeric and key expressions used by the price and distance jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def adjusted_price(price: Column | str, discount: Column | str, rate: Column | str) -> Column:
    """Unit price net of its fractional discount, converted to the base currency.

    ``rate`` is units of the order's currency per base unit, so the price is divided by it.
    Computed in double; any null input gives null.
    """
    return (_col(price).cast("double") * (F.lit(1.0) - _col(discount).cast("double"))
            / _col(rate).cast("double"))


def null_default(value: Column | str, default: object) -> Column:
    """``value``, or ``default`` where it is null."""
    return F.coalesce(_col(value), F.lit(default))


def year_of(ts: Column | str) -> Column:
    """Calendar year of a timestamp or date, as int."""
    return F.year(_col(ts)).cast("int")


def date_key(ts: Column | str) -> Column:
    """``yyyymmdd`` integer key of a timestamp's calendar day."""
    c = _col(ts)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous``; null when ``previous`` is null or zero."""
    cur, prev = _col(current), _col(previous)
    return F.when(prev != 0, (cur - prev) / prev)


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Aggregate: sum(value * weight) / sum(weight).

    A null value drops out of the numerator but its weight stays in the denominator.
    A zero total weight gives null instead of failing the job.
    """
    v, w = _col(value).cast("double"), _col(weight)
    total = F.sum(w)
    return F.when(total != 0, F.sum(v * w) / total)


def ci_key(text: Column | str) -> Column:
    """Comparison key that ignores case and trailing spaces."""
    return F.rtrim(F.lower(_col(text)))


def ci_in(text: Column | str, values: Iterable[str]) -> Column:
    """True where ``text`` equals one of ``values`` ignoring case and trailing spaces."""
    keys = sorted({v.lower().rstrip(" ") for v in values if v is not None})
    return ci_key(text).isin(keys)


def round_half_away(x: Column | str, scale: int = 4) -> Column:
    """Round half away from zero to ``scale`` decimals (Spark's ``round``)."""
    return F.round(_col(x), scale)


def squared_distance(left: Sequence[Column | str], right: Sequence[Column | str]) -> Column:
    """Sum of squared differences, added left to right, in double."""
    if len(left) != len(right) or not left:
        raise ValueError("feature lists must be non-empty and of equal length")
    total = None
    for a, b in zip(left, right):
        diff = _col(a).cast("double") - _col(b).cast("double")
        term = diff * diff
        total = term if total is None else total + term
    return total


def to_decimal(x: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """Cast to ``decimal(precision, scale)``, rounding half up; overflow raises in ANSI mode."""
    return _col(x).cast(f"decimal({precision},{scale})")
