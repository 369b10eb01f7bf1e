"""Reports over the small hand-made tables, with results worked out by hand.

At 2017-07-01 sellers A, B and D and the null seller (an order without lines) are active; B and
the null seller order nothing in the three months after it.
"""

from datetime import date, datetime

import pytest

from churnlens.operators import features, labels, reports, summary

from tests.fixtures import A, B, C, D, edge_tables

DAY = date(2017, 7, 1)


@pytest.fixture(scope="module")
def tables(spark):
    return edge_tables(spark)


@pytest.fixture(scope="module")
def panel(spark, tables):
    return features.seller_panel(spark, tables, [DAY])


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_purchase_date_range(tables):
    assert rows(summary.purchase_date_range(tables.orders)) == {
        (datetime(2016, 12, 31, 23, 59, 59), datetime(2017, 10, 1))}


def test_panel_summaries(tables, panel):
    assert rows(summary.panel_dates_present(panel)) == {(DAY, 4)}
    assert rows(summary.churn_rate_by_ref_date(panel)) == {(DAY, 4, 2, 0.5), (None, 4, 2, 0.5)}
    assert [r.seller_id for r in summary.panel_preview(panel, 3).collect()] == [None, A, B]
    assert rows(summary.churned_revenue_by_ref_date(panel)) == {(DAY, 430.0, 80.0, 80 / 430)}
    assert rows(summary.churn_by_state(panel, tables.sellers)) == {
        (DAY, "SP", 1, 0, 0.0), (DAY, "RJ", 1, 1, 1.0), (DAY, None, 2, 1, 0.5)}


def test_monthly_active_sellers(tables):
    assert rows(reports.monthly_active_sellers(tables)) == {
        (date(2016, 12, 1), 1, 1, 999.0), (date(2017, 1, 1), 1, 1, 250.0), (date(2017, 3, 1), 1, 1, 20.0),
        (date(2017, 4, 1), 1, 1, 40.0), (date(2017, 6, 1), 2, 1, 140.0), (date(2017, 9, 1), 1, 1, 40.0),
        (date(2017, 10, 1), 1, 1, 10.0)}


def test_late_delivery_rate_by_seller(tables):
    assert rows(reports.late_delivery_rate_by_seller(tables, DAY)) == {
        (A, 2, 1, 0.5), (B, 1, 0, 0.0), (C, 1, 0, 0.0), (D, 1, 0, 0.0)}


def test_revenue_by_state_and_category(spark, tables):
    once = {("SP", "toys", 2, 200.0, 1), ("SP", "books", 1, 50.0, 1), ("SP", None, 2, 60.0, 1),
            ("RJ", "toys", 1, 80.0, 1), ("MG", "books", 1, 20.0, 1), (None, None, 1, 40.0, 1)}
    assert rows(reports.revenue_by_state_and_category(tables, DAY)) == once
    twice = edge_tables(spark, sellers=[(A, "SP"), (B, "RJ"), (B, "RJ"), (C, "MG")])
    assert rows(reports.revenue_by_state_and_category(twice, DAY)) == (
        once - {("RJ", "toys", 1, 80.0, 1)} | {("RJ", "toys", 2, 160.0, 1)})


def test_seller_first_sale_cohorts(tables):
    found = {}
    for r in reports.seller_first_sale_cohorts(tables).orderBy("months_after").collect():
        found.setdefault(r.cohort, []).append(r.sellers)
    assert found == {date(2016, 12, 1): [1, 1, 0, 0, 0, 0, 1, 0, 0, 0, 0], date(2017, 3, 1): [1, 0, 0, 0, 0, 0, 0, 0],
                     date(2017, 4, 1): [1, 0, 0, 0, 0, 1, 0], date(2017, 6, 1): [1, 0, 0, 0, 1]}


def test_silent_sellers_that_return(spark, tables):
    """Of A, B and D, A orders on July 1 (cancelled), D on September 30 and B on October 1, the last day."""
    assert rows(labels.silent_seller_returns(spark, tables, [DAY])) == {
        (DAY, 1, 3, 2, 2), (DAY, 2, 3, 2, 2), (DAY, 3, 3, 1, 1)}
