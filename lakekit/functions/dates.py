"""Dates, times, bins and epochs (the session time zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
OPEN_END = "9999-12-31 00:00:00"  # valid_to of a current dimension version


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_date(col, fmt: str = "yyyy-MM-dd", shape: str = r"^\d{4}-\d{2}-\d{2}$") -> Column:
    """Text to DATE only when the whole text has ``shape`` and names a real day, else NULL."""
    c = _c(col)
    return F.when(c.rlike(shape), F.try_to_date(c, fmt))


def iso_date(col) -> Column:
    """``yyyy-MM-dd`` text naming a real date, else NULL (``2025-02-30`` is NULL)."""
    return strict_date(col)


def any_date(col) -> Column:
    """First of: ``yyyy-MM-dd``, ``dd/MM/yyyy``, the date of ``yyyy-MM-ddTHH:mm:ss``."""
    c = _c(col)
    with_time = F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
        F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss"))),
    )
    return F.coalesce(
        iso_date(c), strict_date(c, "dd/MM/yyyy", r"^\d{2}/\d{2}/\d{4}$"), with_time
    )


def day_of_week0(col) -> Column:
    """0-6 with Sunday 0 and Monday 1."""
    return F.dayofweek(_c(col)) - 1


def month_start(col) -> Column:
    return F.trunc(_c(col), "month")


def previous_month_end(col) -> Column:
    return F.date_sub(month_start(col), 1)


def epoch_seconds(col) -> Column:
    """Whole Unix seconds, rounded down."""
    return F.unix_seconds(_c(col))


def micros(col) -> Column:
    return F.unix_micros(_c(col))


def seconds_between(start, end) -> Column:
    """(end - start) in seconds, as a double with microsecond precision."""
    return (micros(end) - micros(start)) / F.lit(float(MICROS_PER_SECOND))


def time_bin(col, seconds: int) -> Column:
    """Start of the ``seconds``-wide bin holding ``col``, bins aligned to 1970-01-01 00:00 UTC.

    Integer arithmetic on microseconds, so a value on a boundary opens its bin.
    """
    step = F.lit(int(seconds) * MICROS_PER_SECOND)
    m = micros(col)
    return F.timestamp_micros(m - F.pmod(m, step))


def hour_start(col) -> Column:
    return time_bin(col, 3600)


def day_of(col) -> Column:
    return F.to_date(_c(col))


def format_ts(col, fmt: str) -> Column:
    """``formatDateTime``: timestamp to text in a Java pattern, e.g. ``yyyyMMdd_HHmmss``."""
    return F.date_format(_c(col), fmt)


def micro_text(col) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC."""
    return F.date_format(_c(col), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp")


def recent(col, span_seconds: int, now: str) -> Column:
    """``col > now - span``, strict."""
    return _c(col) > (F.lit(now).cast("timestamp") - F.make_dt_interval(secs=F.lit(span_seconds)))


def window_starts(col, size_seconds: int, slide_seconds: int | None = None) -> Column:
    """Starts of every window of ``size`` (advancing every ``slide``) holding ``col``.

    Windows are aligned to 1970-01-01 00:00 UTC, so to 00:00 of every day for sizes that
    divide a day; a tumbling window is the case ``slide == size``.
    """
    slide = slide_seconds or size_seconds
    copies = -(-size_seconds // slide)
    last = time_bin(col, slide)
    return F.filter(
        F.transform(
            F.sequence(F.lit(0), F.lit(copies - 1)),
            lambda i: last - F.make_dt_interval(secs=i * F.lit(slide)),
        ),
        lambda s: s + F.make_dt_interval(secs=F.lit(size_seconds)) > _c(col),
    )


def days_between(start, end) -> Column:
    """``DATEDIFF(day, start, end)``: calendar days from start to end (Spark swaps the arguments)."""
    return F.datediff(_c(end), _c(start))


def add_span(col, seconds: int) -> Column:
    """``ts + 5m``, ``addhours``: a timestamp moved by a fixed number of seconds."""
    return _c(col) + F.make_dt_interval(secs=F.lit(seconds))
