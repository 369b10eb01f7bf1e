from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from churnlens.functions.dates import monthly_calendar, shift_months, shift_months_value


@pytest.mark.parametrize("d, n, expected", [
    ("2017-08-31", -6, date(2017, 3, 3)),
    ("2017-08-31", 3, date(2017, 12, 1)),
    ("2016-08-31", -6, date(2016, 3, 2)),
    ("2017-07-15", -6, date(2017, 1, 15)),
    ("2023-01-01", -6, date(2022, 7, 1)),
])
def test_month_shift_spills_overflow_forward(d, n, expected):
    assert shift_months_value(d, n) == expected


def test_column_shift_equals_value_shift_for_every_day(spark):
    days = [date(2015, 1, 1) + timedelta(days=i) for i in range(0, 3 * 366)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select("d", shift_months(F.col("d"), -6).alias("m6"),
                     shift_months(F.col("d"), 3).alias("p3")).collect()
    for r in rows:
        assert r.m6 == shift_months_value(r.d, -6)
        assert r.p3 == shift_months_value(r.d, 3)


def test_calendar_clamps_and_never_grows_back():
    assert monthly_calendar("2017-01-31", "2017-04-30") == [
        date(2017, 1, 31), date(2017, 2, 28), date(2017, 3, 28), date(2017, 4, 28)]


def test_calendar_includes_end_and_steps_monthly():
    assert monthly_calendar("2023-01-01", "2023-09-01") == [date(2023, m, 1) for m in range(1, 10)]
    assert monthly_calendar("2023-01-01", "2023-01-01") == [date(2023, 1, 1)]


def test_reversed_or_missing_range_is_an_error():
    with pytest.raises(ValueError):
        monthly_calendar("2017-03-01", "2017-01-01")
    with pytest.raises(ValueError):
        monthly_calendar(None, "2017-01-01")
    with pytest.raises(ValueError):
        monthly_calendar("2017-13-01", "2017-01-01")


def test_scan_query_binds_parameters(spark):
    from churnlens.sources.tables import scan_query
    spark.createDataFrame([(1, date(2023, 1, 5)), (2, date(2023, 3, 1))], "id long, d date") \
        .createOrReplaceTempView("scan_query_probe")
    rows = scan_query(spark, "SELECT id FROM scan_query_probe WHERE d < :cut", cut=date(2023, 2, 1)).collect()
    assert [r.id for r in rows] == [1]


def test_window_intervals_cover_each_window_exactly(spark):
    import random
    from churnlens.operators.windows import interval_tables, window_bounds
    rng = random.Random(5)
    dates = sorted({date(2016, 1, 1) + timedelta(days=rng.randint(0, 900)) for _ in range(7)})
    day_map, window_map = interval_tables(spark, dates, 6, 3)
    days = {}
    for r in day_map.collect():
        assert r._day not in days
        days[r._day] = r._k
    by_k = {}
    for day, k in days.items():
        by_k.setdefault(k, set()).add(day)
    windows = {}
    for r in window_map.collect():
        windows.setdefault((r.ref_date, r._role), set()).update(by_k[r._k])
    for d in dates:
        for role, (lo, hi) in window_bounds(d, 6, 3).items():
            expected = {lo + timedelta(days=i) for i in range((hi - lo).days)}
            assert windows[(d, role)] == expected


def test_calendars_too_large_to_broadcast_give_the_same_panel(spark, monkeypatch):
    from churnlens.operators import features, windows
    from tests.fixtures import edge_tables
    dates = [date(2017, 6, 1) + timedelta(days=i) for i in range(40)]
    small = sorted(map(str, features.seller_panel(spark, edge_tables(spark), dates).collect()))
    monkeypatch.setattr(windows, "MAX_BROADCAST_ROWS", 0)
    assert small and sorted(map(str, features.seller_panel(spark, edge_tables(spark), dates).collect())) == small
