"""Feature snapshots, labels and the labelled monthly panel, as jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.functions.dates import monthly_calendar
from churnlens.operators import features, feed, labels
from churnlens.operators.sales import sale_lines as _sale_lines
from churnlens.plans import params as P
from churnlens.sources import storage
from churnlens.sources.tables import ShopTables, load_shop_tables, read_table


def seller_feature_snapshot(spark: SparkSession, data_dir: str, d=P.REF_DATE) -> DataFrame:
    """Features at d of every seller with a delivered sale in the three months before d."""
    tables = load_shop_tables(spark, data_dir)
    return features.seller_feature_snapshot(spark, tables, d)


def seller_feature_snapshot_windows(spark: SparkSession, data_dir: str, d=P.REF_DATE,
                                    lookback: int = 6, activity: int = 3,
                                    status: str = "delivered") -> DataFrame:
    """The snapshot with look-back, activity window and status as parameters.

    Active months are counted as distinct (year, month) pairs over the
    look-back, which equals the month-of-year count for windows up to a year.
    """
    tables = load_shop_tables(spark, data_dir)
    return features.seller_feature_snapshot(spark, tables, d, lookback, activity, status,
                                            month_rule=features.YEAR_MONTH)


def snapshots_for_many_dates(spark: SparkSession, data_dir: str, dates=None) -> DataFrame:
    """Snapshots of several dates in one plan; each sale counts in every window holding it."""
    if dates is None:
        dates = monthly_calendar(P.PANEL_START, P.PANEL_END)
    tables = load_shop_tables(spark, data_dir)
    return features.snapshots_for_dates(spark, tables, dates)


def panel_dates(start, end) -> list:
    """Validated reference dates of a panel; a missing or reversed range raises ValueError."""
    if start is None or end is None:
        raise ValueError("both start and end dates are required")
    return monthly_calendar(start, end)


def churn_training_table(spark: SparkSession, data_dir: str, start=P.PANEL_START,
                         end=P.PANEL_END, save_table: bool = False, save_csv: bool = False,
                         store: str | None = None) -> DataFrame:
    """Labelled monthly panel: features at each date plus churn in the next three months.

    With save_table the panel replaces the table named for its date range,
    partitioned by ref_date; with save_csv it replaces the CSV export. Without
    either nothing is written. The returned frame is the panel itself.
    """
    dates = panel_dates(start, end)
    tables = load_shop_tables(spark, data_dir)
    panel = features.seller_panel(spark, tables, dates)
    if save_table or save_csv:
        store = store or storage.default_store(spark)
        if save_table:
            storage.save_panel_table(panel, store, start, end)
        if save_csv:
            storage.write_panel_csv(panel, storage.panel_csv_path(store, start, end))
    return panel


def panel_status_as_of(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                       save_table: bool = False, store: str | None = None) -> DataFrame:
    """The labelled monthly panel whose features count only orders known to be delivered at each date.

    `churn_training_table` reads today's status, so its features look ahead: an order delivered
    after the date counts already. Here statuses come from the feed and its archive, as far as
    they had arrived by the date. With save_table the panel replaces the saved panel of its
    range, where training finds it.
    """
    dates = panel_dates(start, end)
    tables = load_shop_tables(spark, data_dir, with_feed=True)
    spans = feed.status_spans(tables.updates, read_table(spark, data_dir, "order_updates_archive"), dates)
    panel = features.seller_panel(spark, tables, dates, sold_spans=spans)
    if save_table:
        storage.save_panel_table(panel, store or storage.default_store(spark), start, end)
    return panel


def sale_lines(spark: SparkSession, data_dir: str, d=P.REF_DATE) -> DataFrame:
    """Delivered order lines of the six months before d with lookups and the late flag."""
    return _sale_lines(load_shop_tables(spark, data_dir), d)


def active_sellers_at(spark: SparkSession, data_dir: str, d=P.REF_DATE) -> DataFrame:
    return labels.active_sellers_at(load_shop_tables(spark, data_dir), d)


def future_order_counts(spark: SparkSession, data_dir: str, d=P.REF_DATE) -> DataFrame:
    return labels.future_order_counts(load_shop_tables(spark, data_dir), d)


def churn_labels_at(spark: SparkSession, data_dir: str, d=P.REF_DATE) -> DataFrame:
    return labels.churn_labels_at(load_shop_tables(spark, data_dir), d)


def silent_seller_returns(spark: SparkSession, data_dir: str, start=P.PANEL_START, end=P.PANEL_END,
                          longest: int = P.LONGEST_SILENCE) -> DataFrame:
    """How many sellers that fell silent sold again later: a check of the three-month churn rule."""
    return labels.silent_seller_returns(spark, load_shop_tables(spark, data_dir), panel_dates(start, end), longest)


def seller_active_month_ratio(spark: SparkSession, data_dir: str, d=P.REF_DATE) -> DataFrame:
    return labels.seller_active_months(load_shop_tables(spark, data_dir), d)


def seller_recency_at(spark: SparkSession, data_dir: str, d=P.REF_DATE) -> DataFrame:
    return labels.seller_recency(load_shop_tables(spark, data_dir), d)


def seller_feature_snapshot_status_as_of(spark: SparkSession, data_dir: str,
                                         d=P.STATUS_AS_OF_SNAPSHOT) -> DataFrame:
    """The feature snapshot at d with each order's status as it stood just before d.

    The plain snapshot reads today's status, so an order delivered after d
    already counts as delivered in an old snapshot. Here the status comes
    from the feed (latest event before d, normalised), which removes that
    look-ahead; choose d at least six months after the feed starts so the
    whole look-back is covered.
    """
    tables = load_shop_tables(spark, data_dir, with_feed=True)
    orders = feed.orders_with_status_as_of(tables.orders, tables.updates, d)
    as_of = ShopTables(orders, tables.items, tables.sellers, tables.products)
    return features.seller_feature_snapshot(spark, as_of, d)
