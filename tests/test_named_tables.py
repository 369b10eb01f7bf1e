"""Saved panels, snapshots and scores are tables that SQL reads by name; refreshed orders are merged."""

from datetime import date

import pytest

from churnlens.operators import features, feed
from churnlens.plans import feed as feed_jobs
from churnlens.plans import reports
from churnlens.plans import storage as jobs
from churnlens.plans.models import train_from_saved_panel
from churnlens.sources import storage
from churnlens.sources.tables import load_shop_tables
from tests.compare import normalized
from tests.conftest import sf_dir


def test_panel_and_snapshot_are_read_by_name(spark, store):
    folder = sf_dir("sf0.01")
    panel = jobs.save_panel_table(spark, folder, "2023-05-01", "2023-06-01", store).count()
    count = "SELECT count(*) AS n FROM churn_panel_20230501_20230601 WHERE ref_date >= '2023-06-01'"
    june = spark.sql(count).first().n
    assert 0 < june < panel
    path = storage.panel_table_path(store, "2023-05-01", "2023-06-01")
    tables = load_shop_tables(spark, folder)
    storage.replace_panel_dates(features.seller_panel(spark, tables, ["2023-06-01"]).limit(3), path, [date(2023, 6, 1)])
    assert spark.sql(count).first().n == 3
    assert train_from_saved_panel(spark, store, "2023-05-01", "2023-06-01", max_depth=1).importances.count() == 10
    snapshot = jobs.save_feature_snapshot(spark, folder, "2023-06-01", "predict", store)
    assert spark.sql("SELECT * FROM seller_snapshot_predict").count() == snapshot.count() == june


def test_score_table_is_created_once_under_its_name(spark, store):
    scores = spark.createDataFrame([(1, 0.5)], "seller_id long, churn_prob double")
    name = "scores_" + store.rsplit("-", 1)[-1]
    storage.create_score_table(scores, store + "/first", name)
    for path in ("/first", "/second"):
        with pytest.raises(Exception, match="(?i)exists"):
            storage.create_score_table(scores.limit(0), store + path, name)
    assert spark.sql(f"SELECT churn_prob FROM {name}").first()[0] == 0.5


def test_refreshed_orders_take_only_what_changed(spark, store, tmp_path):
    whole = feed_jobs.refresh_orders_from_feed(spark, sf_dir("sf0.01"), store + "/whole")
    table = feed_jobs.refreshed_orders_table(store + "/grown")
    early = str(tmp_path)
    for name in ("shop_orders", "order_updates"):
        rows = spark.read.parquet(f"{sf_dir('sf0.01')}/{name}.parquet")
        if name == "order_updates":
            rows = rows.where("ingested_at < timestamp_ntz '2023-08-01'")
        rows.write.parquet(f"{early}/{name}.parquet")
    feed_jobs.refresh_orders_from_feed(spark, early, store + "/grown")
    assert table.next_batch_id(spark) == 1
    for _ in range(2):
        grown = feed_jobs.refresh_orders_from_feed(spark, sf_dir("sf0.01"), store + "/grown")
        assert normalized(map(tuple, grown.collect())) == normalized(map(tuple, whole.collect()))
        assert table.next_batch_id(spark) == 2
    merged = spark.read.parquet(table.path)
    assert merged.where("_batch = 1").count() < merged.where("_batch = 0").count() / 2
    tables = load_shop_tables(spark, sf_dir("sf0.01"), with_feed=True)
    expected = feed.refresh_orders(tables.orders, feed.current_order_status(tables.updates)).drop("changed")
    assert normalized(map(tuple, table.read(spark).select(*expected.columns).collect())) == normalized(map(tuple, expected.collect()))


def test_dated_sql_may_name_any_table(spark):
    sql = "SELECT count(*) AS n FROM customer WHERE :d > DATE '2000-01-01' AND EXISTS (SELECT 1 FROM Events)"
    rows = reports.dated_sql_report(spark, sf_dir("sf0.01"), "2023-01-01", "2023-02-01", sql).collect()
    assert [r.ref_date for r in rows] == [date(2023, 1, 1), date(2023, 2, 1)] and rows[0].n > 0
