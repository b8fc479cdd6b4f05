import random
from collections import Counter, defaultdict, deque

from tests.support import sort_rows, make_line, raw, rows
from tillwise.operators import dealing, joins
from tillwise.operators.returns import (
    match_returns,
    compute_net_spend,
    filter_sales_and_returns,
)
from tillwise.plans.net_sales import run_net_sales


def brute_force_match_returns(transactions):
    """Match returns to sales unit by unit in FIFO order and return the totals for each customer.

    ``transactions`` are (customer, code, day, quantity, price) tuples.
    """
    queues = defaultdict(deque)
    totals = defaultdict(Counter)
    for customer, code, _, quantity, price in sorted(
        transactions, key=lambda txn: (txn[2], txn[3] < 0, txn[4])
    ):
        queue = queues[customer, code]
        customer_totals = totals[customer]
        queue.extend([price] * quantity if code else [])
        customer_totals.update(
            gross=max(quantity, 0) * price, net=max(quantity, 0) * price
        )
        for _ in range(-quantity):
            customer_totals.update(
                {"matched": 1, "net": -queue.popleft()} if queue else {"unmatched": 1}
            )
    return [
        (customer, float(t["gross"]), float(t["net"]), t["matched"], t["unmatched"])
        for customer, t in totals.items()
    ]


def make_lines_df(spark, transactions):
    lines = [
        make_line("1", code, "x", qty, f"1/{day}/2024 9:00", str(price), customer)
        for customer, code, day, qty, price in transactions
    ]
    return raw(spark, lines)


def test_net_spend_matches_brute_force_fifo(spark, tmp_path, as_at_scale):
    rng = random.Random(1)
    choices = (
        [1] * 20 + list(range(30)),
        ["A", "A", "a", None],
        range(1, 8),
        [-3, -2, -1, 1, 1, 2, 3],
        [1, 2, 5],
    )
    transactions = [tuple(map(rng.choice, choices)) for _ in range(900)]
    assert rows(
        run_net_sales(make_lines_df(spark, transactions), str(tmp_path))
    ) == sort_rows(brute_force_match_returns(transactions))


def test_output_tables_contain_net_quantities_and_unmatched_returns(spark, tmp_path):
    max_int = 2**31 - 1
    transactions = [
        (1, "A", 1, -2, 9),
        (1, "A", 2, 3, 5),
        (1, "A", 2, 3, 4),
        (1, "A", 2, -4, 9),
        (1, "A", 3, 0, 9),
    ]
    edge_cases = [
        (2, "A", 1, max_int, 1),
        (2, "A", 2, -max_int - 1, 1),
        (None, "A", 2, -1, 1),
    ]
    for _ in range(2):
        result = run_net_sales(
            make_lines_df(spark, transactions + edge_cases), str(tmp_path)
        )
    assert rows(result) == [(1, 27.0, 10.0, 4, 2), (2, float(max_int), 0.0, max_int, 1)]
    sales_df, returns_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("net_sales", "unmatched_returns")
    )
    assert rows(sales_df.select("unit_price", "net_quantity")) == [
        (1, 0),
        (4, 0),
        (5, 2),
    ]
    assert rows(returns_df.select("customer_id", "unmatched_units")) == [(1, 2), (2, 1)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert rows(run_net_sales(raw(spark, []), str(tmp_path))) == []


def test_reading_matched_lines_needs_no_shuffle_with_broadcast_disabled(
    spark, as_at_scale, capsys
):
    transactions = [(customer, "A", 1, 2, 5) for customer in range(50)] + [
        (1, "A", 2, -1, 5)
    ]
    matched_df = match_returns(
        filter_sales_and_returns(make_lines_df(spark, transactions))
    )
    matched_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert rows(compute_net_spend(matched_df)) == sort_rows(
        brute_force_match_returns(transactions)
    )


def test_skewed_keys_and_bloom_filter_false_positives_do_not_change_results(
    spark, monkeypatch
):
    rng = random.Random(2)
    choices = (
        [1] * 20 + list(range(30)),
        ["A", "A", "a", None],
        range(1, 8),
        [-3, -2, -1, 1, 1, 2, 3],
        [1, 2, 5],
    )
    transactions = [tuple(map(rng.choice, choices)) for _ in range(600)]
    transactions += [
        (customer, "A", 1, 2, 5) for customer in [*range(40, 60), *[97, 98, 99] * 60]
    ]
    lines_df = filter_sales_and_returns(make_lines_df(spark, transactions))
    expected = rows(match_returns(lines_df))

    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", 1)
    matched_df = match_returns(lines_df)
    assert rows(matched_df) == expected
    assert rows(compute_net_spend(matched_df)) == sort_rows(
        brute_force_match_returns(transactions)
    )
