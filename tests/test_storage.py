import os
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from churnlens.operators import features, summary
from churnlens.plans.storage import append_month, backfill_panel, finished_dates
from churnlens.schema import PANEL_COLUMNS
from churnlens.sources import storage
from churnlens.sources.keyed import KeyedTable

from tests.fixtures import edge_tables

DATES = [date(2017, m, 1) for m in range(4, 10)]


def key(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_panel_table_round_trip_and_full_replace(spark, store):
    tables = edge_tables(spark)
    panel = features.seller_panel(spark, tables, DATES)
    storage.save_panel_table(panel, store, "2017-04-01", "2017-09-01")
    storage.save_panel_table(panel.where(F.col("ref_date") == date(2017, 5, 1)), store,
                             "2017-04-01", "2017-09-01")
    back = storage.read_panel_table(spark, storage.panel_table_path(store, "2017-04-01", "2017-09-01"))
    assert back.columns == PANEL_COLUMNS
    assert {r.ref_date for r in back.collect()} == {date(2017, 5, 1)}
    assert storage.panel_table_name("2017-04-01", "2017-09-01") == "churn_panel_20170401_20170901"


def test_csv_round_trip_replace_and_quarantine(spark, store):
    panel = features.seller_panel(spark, edge_tables(spark), DATES)
    path = storage.panel_csv_path(store, "2017-04-01", "2017-09-01")
    storage.write_panel_csv(panel.limit(1), path)
    storage.write_panel_csv(panel, path)
    accepted, rejected = storage.read_panel_csv(spark, path)
    assert key(accepted.collect()) == key(panel.collect())
    assert rejected.count() == 0
    header = open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")][0]).readline()
    assert header.strip() == ",".join(PANEL_COLUMNS)
    # Made-up damaged file: one good row, one with a text count, one short row, one long row.
    damaged = os.path.join(store, "damaged")
    os.makedirs(damaged)
    good = "2017-05-01,1,2017-04-30 10:00:00,10.0,1,1,1,1.0,10.0,1,1.0,1.0,0.5,0,1"
    with open(os.path.join(damaged, "part-0.csv"), "w") as fh:
        fh.write(",".join(PANEL_COLUMNS) + "\n" + good + "\n"
                 + good.replace(",1,1,1,1.0", ",x,1,1,1.0") + "\n" + "2017-05-01,1,2017-04-30\n"
                 + good + ",99\n")
    accepted, rejected = storage.read_panel_csv(spark, damaged)
    assert accepted.count() == 1 and rejected.count() == 3
    with pytest.raises(ValueError):
        storage.read_panel_csv(spark, "")


def test_score_table_refuses_a_second_create(spark, store):
    scores = spark.createDataFrame([(1, 0.5), (2, 0.25)], "seller_id long, churn_prob double")
    path = storage.create_score_table(scores, storage.score_table_path(store))
    with pytest.raises(Exception):
        storage.create_score_table(scores.limit(1), path)
    assert storage.read_parquet_table(spark, path, scores.schema).count() == 2
    csv = storage.write_scores_csv(scores, storage.scores_csv_path(store))
    storage.write_scores_csv(scores.limit(1), csv)
    assert storage.read_scores_csv(spark, csv).count() == 1


def test_snapshot_stage_tables_are_replaced(spark, store):
    tables = edge_tables(spark)
    snap = features.seller_feature_snapshot(spark, tables, "2017-07-01")
    storage.save_snapshot(snap, store, "train")
    storage.save_snapshot(snap.limit(1), store, "train")
    assert storage.read_snapshot(spark, store, "train").count() == 1
    with pytest.raises(ValueError):
        storage.save_snapshot(snap, store, "other")


def test_append_month_replaces_only_its_date_and_is_idempotent(spark, store):
    tables = edge_tables(spark)
    path = storage.panel_table_path(store, "2017-04-01", "2017-08-01")
    storage.save_panel_table(features.seller_panel(spark, tables, DATES[:-1]), store, "2017-04-01", "2017-08-01")
    once = append_month(spark, tables, path, "2017-09-01").collect()
    twice = append_month(spark, tables, path, "2017-09-01").collect()
    assert key(once) == key(twice) == key(features.seller_panel(spark, tables, DATES).collect())


def test_backfill_resumes_without_duplicates(spark, store):
    tables = edge_tables(spark)
    path = storage.panel_table_path(store, "2017-04-01", "2017-09-01")
    backfill_panel(spark, tables, path, "2017-04-01", "2017-09-01", stop_after=2)
    assert finished_dates(spark, path) == set(DATES[:2])
    backfill_panel(spark, tables, path, "2017-04-01", "2017-09-01", stop_after=1)
    done = backfill_panel(spark, tables, path, "2017-04-01", "2017-09-01")
    assert finished_dates(spark, path) == set(DATES)
    assert key(done.collect()) == key(features.seller_panel(spark, tables, DATES).collect())


def test_backfill_reads_the_tables_once_for_all_dates(spark, store):
    tables = edge_tables(spark)
    reads = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    counted = replace(tables, items=tables.items.mapInArrow(seen, tables.items.schema))
    path = storage.panel_table_path(store, "2017-04-01", "2017-09-01")
    done = backfill_panel(spark, counted, path, "2017-04-01", "2017-09-01")
    assert key(done.collect()) == key(features.seller_panel(spark, tables, DATES).collect())
    assert reads.value == tables.items.count()


def test_refresh_rewrites_only_the_dates_that_change(spark, store):
    tables = edge_tables(spark)
    path = storage.panel_table_path(store, "2017-04-01", "2017-09-01")
    storage.save_panel_table(features.seller_panel(spark, tables, DATES), store, "2017-04-01", "2017-09-01")
    # Order 10, of May 20, turns out to be delivered.
    status = F.when(F.col("order_id") == 10, "delivered").otherwise(F.col("status"))
    changed = replace(tables, orders=tables.orders.withColumn("status", status))
    panel = features.seller_panel(spark, changed, DATES)
    assert storage.refresh_panel_dates(panel, path) == [date(2017, 6, 1), date(2017, 7, 1), date(2017, 8, 1)]
    assert key(storage.read_panel_table(spark, path).collect()) == key(panel.collect())
    assert storage.refresh_panel_dates(panel, path) == []


def test_stack_keeps_every_row(spark):
    tables = edge_tables(spark)
    a = features.seller_panel(spark, tables, DATES[:3])
    b = features.seller_panel(spark, tables, DATES[2:])
    stacked = summary.stack_panels(a, b.select(*reversed(PANEL_COLUMNS)))
    assert stacked.count() == a.count() + b.count()
    assert stacked.columns == PANEL_COLUMNS


def test_keyed_table_upserts(spark, store):
    schema = spark.createDataFrame([], "k long, v string").schema
    table = KeyedTable(store + "/keyed", ["k"], schema)
    assert table.read(spark).count() == 0
    table.upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), table.next_batch_id(spark))
    table.upsert(spark.createDataFrame([(2, "c"), (3, "d")], "k long, v string"), table.next_batch_id(spark))
    table.upsert(spark.createDataFrame([(2, "c"), (3, "d")], "k long, v string"), 1)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_keyed_table_compaction_keeps_rows_and_prunes_old_batches(spark, store):
    schema = spark.createDataFrame([], "k long, v string").schema
    table = KeyedTable(store + "/keyed", ["k"], schema)
    for i in range(4):
        rows = spark.createDataFrame([(i, f"v{i}"), (0, f"z{i}")], "k long, v string")
        table.upsert(rows, table.next_batch_id(spark))
    before = sorted(tuple(r) for r in table.read(spark).collect())
    base = table.compact(spark)
    assert base == 4 and table.base_batch(spark) == 4
    assert sorted(tuple(r) for r in table.read(spark).collect()) == before
    table.upsert(spark.createDataFrame([(9, "new"), (1, "changed")], "k long, v string"),
                 table.next_batch_id(spark))
    after = dict(tuple(r) for r in table.read(spark).collect())
    assert after[9] == "new" and after[1] == "changed" and after[0] == "z3" and len(after) == 5


def test_backfill_discards_partial_output_of_an_unfinished_date(spark, store):
    tables = edge_tables(spark)
    path = storage.panel_table_path(store, "2017-04-01", "2017-09-01")
    backfill_panel(spark, tables, path, "2017-04-01", "2017-09-01", stop_after=2)
    # Made-up leftover of an interrupted write: junk rows in the partition of a date not yet finished.
    junk = features.seller_panel(spark, tables, [date(2017, 4, 1)]).withColumn("ref_date", F.lit(date(2017, 7, 1)))
    junk.drop("ref_date").write.mode("append").parquet(os.path.join(path, "ref_date=2017-07-01"))
    done = backfill_panel(spark, tables, path, "2017-04-01", "2017-09-01")
    assert key(done.collect()) == key(features.seller_panel(spark, tables, DATES).collect())


def test_backfill_in_groups_of_dates(spark, store):
    tables = edge_tables(spark)
    path = storage.panel_table_path(store, "2017-04-01", "2017-09-01")
    backfill_panel(spark, tables, path, "2017-04-01", "2017-09-01", stop_after=3, dates_per_commit=2)
    assert finished_dates(spark, path) == set(DATES[:3])
    done = backfill_panel(spark, tables, path, "2017-04-01", "2017-09-01", dates_per_commit=4)
    assert finished_dates(spark, path) == set(DATES)
    assert key(done.collect()) == key(features.seller_panel(spark, tables, DATES).collect())
    with pytest.raises(ValueError):
        backfill_panel(spark, tables, path, "2017-04-01", "2017-09-01", dates_per_commit=0)


def test_saved_inputs_must_be_complete(spark, store):
    from churnlens.plans.models import train_from_saved_panel
    panel = features.seller_panel(spark, edge_tables(spark), DATES)
    span = ("2017-04-01", "2017-09-01")
    with pytest.raises(Exception, match="(?i)path"):
        train_from_saved_panel(spark, store, *span)
    panel.drop("revenue").write.partitionBy("ref_date").parquet(storage.panel_table_path(store, *span))
    with pytest.raises(ValueError, match="revenue"):
        train_from_saved_panel(spark, store, *span)


def test_csv_columns_are_matched_by_name(spark, store):
    panel = features.seller_panel(spark, edge_tables(spark), DATES)
    order = [{"revenue": "freight", "freight": "revenue"}.get(c, c) for c in PANEL_COLUMNS]
    path = os.path.join(store, "swapped")
    (panel.select(*order).write.option("header", True)
     .option("timestampNTZFormat", storage.CSV_TIMESTAMP_FORMAT).csv(path))
    accepted, rejected = storage.read_panel_csv(spark, path)
    assert key(accepted.collect()) == key(panel.collect()) and rejected.count() == 0
    panel.drop("freight").write.option("header", True).csv(path + "_short")
    with pytest.raises(ValueError, match="freight"):
        storage.read_panel_csv(spark, path + "_short")
    with pytest.raises(ValueError, match="2 malformed rows"):
        storage.all_accepted(accepted, accepted.limit(2), path)


def test_a_date_without_rows_any_more_is_emptied(spark, store):
    from dataclasses import replace
    tables = edge_tables(spark)
    path = storage.panel_table_path(store, "2017-04-01", "2017-09-01")
    backfill_panel(spark, tables, path, "2017-04-01", "2017-09-01")
    gone = replace(tables, orders=tables.orders.where("false"))
    left = append_month(spark, gone, path, "2017-07-01")
    assert {r.ref_date for r in left.select("ref_date").distinct().collect()} == set(DATES) - {date(2017, 7, 1)}
    back = append_month(spark, tables, path, "2017-07-01")
    assert key(back.collect()) == key(features.seller_panel(spark, tables, DATES).collect())
