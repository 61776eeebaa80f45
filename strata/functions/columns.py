"""Scalar Column expressions: names, labels, times, money and array pairing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- names and labels

def full_name(first, last, sep: str = " ") -> Column:
    """``first || sep || last``; NULL when either part is NULL (unlike concat_ws)."""
    return F.concat(_col(first), F.lit(sep), _col(last))


def capitalize(c) -> Column:
    """First character upper case, the rest lower case (only the first word is touched)."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(c.substr(F.lit(2), F.length(c))))


def group_concat(c, distinct: bool = False, sep: str = ", ") -> Column:
    """Aggregate: values sorted in binary order and joined by ``sep``; NULLs skipped,
    NULL when the group has no non-NULL value."""
    values = F.collect_set(_col(c)) if distinct else F.collect_list(_col(c))
    return F.when(F.size(values) > 0, F.array_join(F.sort_array(values), sep))


# ---------------------------------------------------------------- times

def date_of(ts) -> Column:
    """Calendar date of a timestamp, in the (UTC) session time zone."""
    return F.to_date(_col(ts))


def epoch_seconds(ts) -> Column:
    """Whole seconds since the epoch, the fraction truncated. Works for both
    ``timestamp`` and ``timestamp_ntz`` (read as UTC wall-clock time)."""
    return F.unix_seconds(_col(ts).cast("timestamp"))


def whole_days_between(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (floor; negative when reversed)."""
    micros = F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(_col(start).cast("timestamp"))
    return F.floor(micros / F.lit(86_400_000_000))


def overdue_days(rented, returned, allowed_days) -> Column:
    """Days held beyond the allowance, floored at 0; an open rental gives 0."""
    over = whole_days_between(rented, returned) - _col(allowed_days)
    return F.when(_col(returned).isNull(), F.lit(0)).otherwise(F.greatest(over, F.lit(0)))


def month_start(ts, months_back: int = 0) -> Column:
    """First day of the month ``months_back`` months before the date of ``ts``."""
    return F.trunc(F.add_months(F.to_date(_col(ts)), -months_back), "month")


def month_end(ts) -> Column:
    """Last date of the month of ``ts``; NULL gives NULL."""
    return F.last_day(_col(ts))


def hour_bucket(ts) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.date_trunc("hour", _col(ts))


# Timestamp layouts accepted from producers, in the order they are tried.
ALARM_TIME_FORMATS = ("yyyyMMdd HH:mm:ss", "yyyy-MM-dd HH:mm:ss")


def parse_timestamp(text, formats=ALARM_TIME_FORMATS) -> Column:
    """First format that parses the whole text, else NULL (never raises).

    The text must be as long as the format, which rules out signed years of five digits and more.
    """
    return F.coalesce(*[F.when(F.length(_col(text)) == len(fmt), F.try_to_timestamp(_col(text), F.lit(fmt)))
                        for fmt in formats])


def int_flag(c) -> Column:
    """An integer flag read as a boolean: 0 false, other values true, NULL stays NULL."""
    return _col(c).cast("boolean")


# ---------------------------------------------------------------- paired arrays

def paired_value(names, values, name: str) -> Column:
    """Value paired with ``name`` in two parallel arrays, NULL when the name is absent."""
    return F.get(_col(values), F.array_position(_col(names), F.lit(name)).cast("int") - 1)


# ---------------------------------------------------------------- log positions

def lsn_number(lsn) -> Column:
    """Log position ``X/Y`` (two hexadecimal numbers) as ``X * 2^32 + Y``, so that it
    orders numerically; ``0/FFF8`` precedes ``0/10000``."""
    parts = F.split(_col(lsn), "/")
    high = F.conv(parts.getItem(0), 16, 10).cast("bigint")
    low = F.conv(parts.getItem(1), 16, 10).cast("bigint")
    return high * F.lit(4294967296) + low


# ---------------------------------------------------------------- load-time types

def conform_types(df, types: dict[str, str], errors_col: str = "conform_errors"):
    """Cast columns to their target types at load time (integer to boolean, text to
    date or decimal, ...). A value that cannot be cast becomes NULL and its column
    name is listed in ``errors_col`` so the row can be set aside instead of failing
    the load."""
    out = df
    failed = []
    for name, type_ in types.items():
        cast = F.col(name).try_cast(type_)
        failed.append(F.when(F.col(name).isNotNull() & cast.isNull(), F.lit(name)))
        out = out.withColumn(f"_typed_{name}", cast)
    out = out.withColumn(errors_col, F.array_compact(F.array(*failed)))
    for name in types:
        out = out.withColumn(name, F.col(f"_typed_{name}")).drop(f"_typed_{name}")
    return out


def utc_time(moment: dt.datetime | str) -> Column:
    """A point in time as a timestamp; a time without a zone is in UTC, wherever the program runs."""
    if isinstance(moment, dt.datetime) and moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return F.lit(moment).cast("timestamp")
