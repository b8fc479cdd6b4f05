"""Pipeline tests, from raw export to association rules, on synthetic data small enough to verify by hand."""

import pytest

from tests.support import clean, make_line, raw, rows
from tillwise.operators import baskets, cleaning, customers, products
from tillwise.operators.itemsets import frequent_itemsets
from tillwise.operators.rules import generate_association_rules


def test_history_features_ignore_the_label_window(spark):
    history_lines = [
        make_line("1", date="1/1/2024 9:00"),
        make_line("2", date="1/10/2024 20:00", customer=2),
    ]

    def build_labelled_rows(quantity):
        label_lines = [
            make_line("3", date="3/1/2024 9:00", quantity=quantity),
            make_line("4", date="3/1/2024 9:00", customer=3),
        ]
        labelled_df = customers.labelled_history(
            clean(spark, history_lines + label_lines)
        )
        return rows(
            labelled_df.select("customer_id", *customers.FEATURE_COLUMNS, "label")
        )

    assert (
        build_labelled_rows(1)
        == build_labelled_rows(500)
        == [(1, 10, 1, 1.0, 1.0, 0.0, 1), (2, 1, 1, 1.0, 0.0, 1.0, 0)]
    )


def test_cleaning_outcome_uses_first_matching_rule(spark):
    cases = {
        "no_customer": make_line(customer=None, quantity=0, price="0", date=""),
        "bad_quantity": make_line(quantity=None, price="0", date=""),
        "bad_price": make_line(price=None, date=""),
        "bad_date": make_line(date=None),
        "kept": make_line(invoice="C1"),
    }
    assert [
        row.outcome
        for row in cleaning.with_cleaning_outcome(
            raw(spark, list(cases.values()))
        ).collect()
    ] == list(cases)
