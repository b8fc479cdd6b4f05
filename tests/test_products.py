from tests.support import clean, make_line, rows
from tillwise.operators import dealing, products


def test_repurchase_rates_partition_count_scales_with_input_size(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 10)
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    rates_df = products.compute_product_repurchase_rates(
        clean(spark, [make_line(customer=n) for n in range(10 * n_tasks)])
    )
    rates_df.explain()
    assert f", {n_tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert rows(rates_df) == [("A", 10 * n_tasks, 0, 0.0)]


def test_buyer_exceeding_rows_per_task_is_counted_once(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 10)
    invoices = {1: map(str, range(40)), 2: ["1", "1", None], 3: [None], 4: ["1", "2"]}
    lines = [
        make_line(invoice, customer=customer)
        for customer, invoice_nos in invoices.items()
        for invoice in invoice_nos
    ]
    assert rows(
        products.compute_product_repurchase_rates(
            clean(spark, [*lines, make_line(code=None)])
        )
    ) == [("A", 4, 2, 0.5)]
