"""Default parameters of the jobs, and rendering of their check SQL."""

from __future__ import annotations

from importlib import resources

from churnlens.functions.dates import parse_date, shift_months_value

REF_DATE = "2023-07-01"
PANEL_START = "2023-01-01"
PANEL_END = "2023-09-01"
SCORE_DATE = "2023-10-01"
STATUS_AS_OF = "2023-09-01 00:00:00"
# The status feed starts on 2023-04-01; this date's six-month look-back lies inside it.
STATUS_AS_OF_SNAPSHOT = "2023-10-01"
# Months of features before, and of the churn label after, each date of a panel.
LOOKBACK = 6
HORIZON = 3
LONGEST_SILENCE = 12
TRAIN_DEPTH = 8
EVAL_DEPTH = 10
MAX_BINS = 1024
SEED = 42
RESAMPLES = 1000
# Features are valued on months whose sellers the tree could not have seen.
VALUE_TRAIN_END = "2023-05-01"
VALUE_TEST_START = "2023-08-01"
SHUFFLES = 10


def window_params(d=REF_DATE, lookback: int = 6, activity: int = 3, horizon: int = 3) -> dict:
    """The bounds of the windows around d, as ISO strings for SQL text."""
    d = parse_date(d)
    return {
        "d": d.isoformat(),
        "lo": shift_months_value(d, -lookback).isoformat(),
        "cut": shift_months_value(d, -activity).isoformat(),
        "hi": shift_months_value(d, horizon).isoformat(),
    }


def load_sql(name: str, **params) -> str:
    """Read churnlens/plans/sql/<name>.sql and fill its {placeholders}."""
    text = resources.files("churnlens.plans").joinpath("sql", f"{name}.sql").read_text()
    return text.format(**params) if params else text


def panel_sql(start=PANEL_START, end=PANEL_END, sold="o.status = 'delivered'", orders="shop_orders") -> str:
    """Check SQL of the labelled panel (first-of-month dates only)."""
    return load_sql("churn_training_table", start=start, end=end, sold=sold, orders=orders)


def snapshot_sql(d=REF_DATE) -> str:
    return load_sql("seller_feature_snapshot", **window_params(d))


def sale_lines_sql(d=REF_DATE) -> str:
    return load_sql("sale_lines", **window_params(d))


def active_sellers_sql(d=REF_DATE) -> str:
    return load_sql("active_sellers_at", **window_params(d))


def future_orders_sql(d=REF_DATE) -> str:
    return load_sql("future_order_counts", **window_params(d))


def current_status_sql() -> str:
    return load_sql("current_order_status")
