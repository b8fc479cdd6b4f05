"""Test data builders and helpers for comparing results with DuckDB and brute-force references."""

import math
import sys
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from tillwise import schemas
from tillwise.operators.cleaning import clean_lines
from tillwise.sources.tables import TABLE_SCHEMAS, create_literal_df


def make_line(
    invoice="1",
    code="A",
    description="MUG",
    quantity=1,
    date="1/1/2024 9:00",
    price="1",
    customer=1,
    country="X",
):
    return (
        invoice,
        code,
        description,
        quantity,
        date,
        price and Decimal(price),
        customer,
        country,
    )


def raw(spark, lines):
    return create_literal_df(spark, lines, schemas.INVOICE_LINES)


def clean(spark, lines):
    return clean_lines(raw(spark, lines))


def make_items_df(spark, baskets, key="invoice_no"):
    pairs = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return create_literal_df(spark, pairs, f"{key} string, item string")


def rows(df):
    """Collect all rows as tuples, sorted by their non-float values."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def count_rows_per_partition(df):
    """Return the row count of each non-empty partition in the final stage."""
    return Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())


def sort_rows(tuples):
    return sorted(
        tuples,
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def get_reference_sql(query):
    """Return the DuckDB reference SQL defined in the query's module, or None if there is none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def assert_matches_sql(df, sql, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(rows(df), sort_rows(expected.fetchall()))


def read_table_rows(data_dir, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def write_data_dir(spark, output_dir, template_dir, **tables):
    """Write the given tables to ``output_dir``, copy the rest from ``template_dir``, and return the output path."""
    for name, schema in TABLE_SCHEMAS.items():
        table_rows = (
            tables[name] if name in tables else read_table_rows(template_dir, name)
        )
        pq.write_table(
            create_literal_df(spark, table_rows, schema).toArrow(),
            Path(output_dir) / f"{name}.parquet",
        )
    return str(output_dir)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def brute_force_itemsets(baskets, min_support, min_count=1):
    baskets = [sorted(basket) for basket in baskets if basket]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for itemset in combinations(basket, size)
    )
    threshold = max(Fraction(str(min_support)) * len(baskets), min_count)
    return {itemset: count for itemset, count in counts.items() if count >= threshold}


def brute_force_auc(scores, labels):
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def logistic_objective(weights, features, labels):
    margins = weights[0] + features @ weights[1:]
    return (np.logaddexp(0, margins) - labels * margins).sum() + (
        weights[1:] ** 2
    ).sum() / 2


def fit_logistic_newton(features, labels):
    """Minimise ``logistic_objective`` with Newton's method and return the weights, intercept first."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = design_matrix.T @ (probs - labels) + penalty @ weights
        step = np.linalg.solve(
            design_matrix.T * (probs * (1 - probs)) @ design_matrix + penalty, gradient
        )
        candidates = [weights - step / 2**halvings for halvings in range(20)]
        weights = min(
            candidates,
            key=lambda candidate: logistic_objective(candidate, features, labels),
        )
    return weights
