from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import clean, connect_duckdb, make_line, rows
from tillwise.operators import sketches
from tillwise.queries import _sql as sql
from tillwise.queries import features


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


@pytest.fixture(scope="module")
def sales(medium_data):
    with connect_duckdb(medium_data) as connection:
        return connection.sql(f"WITH {sql.CLEAN_CTE} SELECT * FROM clean").df()


def test_product_reach_approximates_exact_counts(spark, medium_data, sales):
    exact_counts = sales.groupby("stock_code").agg(
        {"quantity": "size", "invoice_no": "nunique", "customer_id": "nunique"}
    )
    expected = {
        code: [lines, approx_count(invoices), approx_count(buyers)]
        for code, lines, invoices, buyers in exact_counts.itertuples()
    }
    assert {
        code: counts
        for code, *counts in rows(features.approx_product_reach(spark, medium_data))
    } == expected


def test_product_reach_counts_empty_invoice_numbers_but_not_nulls(spark):
    lines_df = clean(
        spark, [make_line(invoice="", code="A"), make_line(invoice=None, code="B")]
    )
    assert rows(sketches.estimate_product_reach(lines_df)) == [
        ("A", 1, 1, 1),
        ("B", 1, 0, 1),
    ]


def test_active_customers_approximate_exact_counts(spark, medium_data, sales):
    days = sales.invoice_ts.dt.date
    result = rows(features.approx_active_customers(spark, medium_data))
    assert len(result) == (days.max() - days.min()).days + 1
    for day, n_lines, n_active, n_cumulative in result:
        assert n_lines == (days == day).sum()
        assert n_active == approx_count(
            sales.customer_id[days.between(day - timedelta(29), day)].nunique()
        )
        assert n_cumulative == approx_count(sales.customer_id[days <= day].nunique())


def test_cumulative_customer_count_carries_over_gaps_in_sales(spark):
    lines_df = clean(
        spark,
        [make_line(date="1/1/2024 9:00"), make_line(date="3/1/2024 9:00", customer=2)],
    )
    counts_by_day = {
        day: counts
        for day, *counts in rows(sketches.estimate_active_customers(lines_df))
    }
    assert counts_by_day[date(2024, 1, 30)] == [0, 1, 1]
    assert counts_by_day[date(2024, 1, 31)] == [0, 0, 1]
    assert counts_by_day[date(2024, 3, 1)] == [1, 1, 2]


def test_quantiles_are_observed_values_within_rank_tolerance(spark, medium_data):
    customers = features.customer_rfm(spark, medium_data).toPandas()
    result = rows(features.approx_rfm_quantiles(spark, medium_data))
    assert len(result) == 21
    for feature, percentile, cut_point in result:
        values = np.sort(customers[feature])
        rank = len(customers) * percentile / 100
        assert cut_point in values
        assert (values < cut_point).sum() <= rank + 1 and (
            values <= cut_point
        ).sum() >= rank - 1
