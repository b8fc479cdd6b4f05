import pytest

from tests.support import (
    clean,
    sort_rows,
    make_line,
    raw,
    rows,
    count_rows_per_partition,
)
from tillwise.operators import baskets, dealing
from tillwise.queries.itemsets import invoice_baskets

N_INVOICES = 1500


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 150)


@pytest.fixture
def lines(spark):
    return clean(
        spark,
        [
            make_line(str(n), description=item)
            for n in range(N_INVOICES)
            for item in ("MUG", "CUP", "MUG")
        ],
    )


def test_basket_items_deduplicates_with_bounded_partition_size(lines):
    partition_sizes = count_rows_per_partition(baskets.basket_items(lines))
    assert (
        partition_sizes.total() == 2 * N_INVOICES
        and max(partition_sizes.values()) <= 200
    )


def test_oversized_invoice_is_split_across_partitions_without_losing_items(
    spark, as_at_scale
):
    entries = [("long", n, f"{n:03}") for n in range(400)] + [("short", 7, "007")]
    items_df = baskets.basket_items(
        clean(
            spark,
            [make_line(invoice, description=item) for invoice, _, item in entries * 2],
        )
    )
    assert max(count_rows_per_partition(items_df).values()) <= 200
    assert rows(baskets.incidence_matrix(items_df)) == sort_rows(entries)


def test_basket_arrays_uses_one_shuffle_with_bounded_partition_size(lines, capsys):
    arrays_df = baskets.basket_arrays(baskets.basket_items(lines))
    arrays_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert max(count_rows_per_partition(arrays_df).values()) <= 100
    assert rows(arrays_df) == sort_rows(
        (str(n), ["CUP", "MUG"]) for n in range(N_INVOICES)
    )


def test_invoice_baskets_bounds_partition_size_despite_oversized_invoice(
    spark, tmp_path
):
    invoice_items = {str(n): ["CUP", "MUG"] for n in range(N_INVOICES)} | {
        "long": [f"{n:03}" for n in range(400)]
    }
    sales = [
        make_line(invoice, description=item)
        for invoice, items in invoice_items.items()
        for item in reversed(items * 2)
    ]
    raw(spark, sales).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    result_df = invoice_baskets(spark, str(tmp_path))
    assert rows(result_df) == sort_rows(
        (invoice, len(items), " | ".join(items))
        for invoice, items in invoice_items.items()
    )
    assert max(count_rows_per_partition(result_df).values()) <= 100
