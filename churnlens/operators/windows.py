"""Reference-date windows cut into elementary intervals.

A panel asks, for every reference date d, about sales in the look-back window
[d - L months, d) and orders in the label window [d, d + H months). All window
bounds together cut the time line into elementary intervals: consecutive
bounds delimit one interval, and every window is an exact union of intervals.
Sales are summarised once per (seller, interval); a window then adds up the
few interval summaries it covers instead of re-reading every sale it holds.

Both lookup tables are computed from the parameters alone: the day map has
one row per calendar day between the first and last bound, and the window map
one row per (date, role, interval inside the window). Their sizes are known
before the job runs: up to MAX_BROADCAST_ROWS they are broadcast, and beyond
that joined like any other table.
"""

from __future__ import annotations

from bisect import bisect_left
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.dates import distinct_dates, shift_months_value

FEATURE = "feature"
LABEL = "label"

# Lookup tables of up to this many rows (of about 20 bytes) are broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def sized_lookup(table: DataFrame, rows: int) -> DataFrame:
    """`table`, which has `rows` rows, marked for broadcasting if that is small enough."""
    return F.broadcast(table) if rows <= MAX_BROADCAST_ROWS else table


def window_bounds(d: date, lookback: int, horizon: int | None) -> dict:
    """The half-open windows around reference date d, by role."""
    bounds = {FEATURE: (shift_months_value(d, -lookback), d)}
    if horizon:
        bounds[LABEL] = (d, shift_months_value(d, horizon))
    return bounds


def window_span(dates, lookback: int, horizon: int | None) -> tuple[date, date]:
    """Smallest start and largest end over all windows, for a literal scan filter."""
    windows = [w for d in distinct_dates(dates) for w in window_bounds(d, lookback, horizon).values()]
    return min(lo for lo, _ in windows), max(hi for _, hi in windows)


def interval_tables(spark: SparkSession, dates, lookback: int = 6,
                    horizon: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(day map, window map) for the windows of `dates`.

    day map: _day (date) -> _k, the interval holding that day.
    window map: ref_date, _role, _k for every interval inside a window.

    The driver only computes the interval bounds (at most three per date) and
    each window's range of interval numbers; Spark expands them into rows.
    """
    if lookback < 1:
        raise ValueError("the look-back must be at least one month")
    if horizon is not None and horizon < 1:
        raise ValueError("the label horizon must be at least one month")
    dates = distinct_dates(dates)
    windows = [(d, role, lo, hi) for d in dates
               for role, (lo, hi) in window_bounds(d, lookback, horizon).items()]
    cuts = sorted({b for _, _, lo, hi in windows for b in (lo, hi)})
    ranges = [(d, role, bisect_left(cuts, lo), bisect_left(cuts, hi)) for d, role, lo, hi in windows]
    span_days = (cuts[-1] - cuts[0]).days
    window_rows = sum(k_hi - k_lo for _, _, k_lo, k_hi in ranges)
    intervals = spark.createDataFrame(
        [(k, cuts[k], cuts[k + 1]) for k in range(len(cuts) - 1)], "_k int, _start date, _end date")
    day_map = intervals.select(
        F.explode(F.sequence("_start", F.date_sub("_end", 1))).alias("_day"), "_k")
    spans = spark.createDataFrame(ranges, "ref_date date, _role string, _k_lo int, _k_hi int")
    window_map = spans.select("ref_date", "_role",
                              F.explode(F.sequence("_k_lo", F.col("_k_hi") - 1)).alias("_k"))
    return sized_lookup(day_map, span_days), sized_lookup(window_map, window_rows)


def clamped_day(ts, dates) -> Column:
    """The day of `ts`, moved into the span that `date_steps` covers."""
    dates = distinct_dates(dates)
    return F.greatest(F.least(F.to_date(ts), F.lit(dates[-1])), F.lit(dates[0] - timedelta(days=1)))


def date_steps(spark: SparkSession, dates) -> DataFrame:
    """_day -> _reached, the last reference date on or before it, and _next, the first one after it.

    Covers the day before the first date up to the last date; use `clamped_day` to look days up.
    """
    dates = distinct_dates(dates)
    starts = [dates[0] - timedelta(days=1), *dates]
    steps = [(a, b - timedelta(days=1), a if i else None, b)
             for i, (a, b) in enumerate(zip(starts, dates))] + [(dates[-1], dates[-1], dates[-1], None)]
    table = spark.createDataFrame(steps, "_from date, _to date, _reached date, _next date")
    days = table.select(F.explode(F.sequence("_from", "_to")).alias("_day"), "_reached", "_next")
    return sized_lookup(days, (dates[-1] - dates[0]).days + 2)
