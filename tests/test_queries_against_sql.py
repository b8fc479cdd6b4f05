"""Check that every query with DuckDB reference SQL returns the same rows as that SQL, including on edge-case data."""

from datetime import datetime

import pytest

from tests.support import (
    assert_matches_sql,
    make_line,
    get_reference_sql,
    read_table_rows,
    write_data_dir,
)
from tillwise.cli import available_queries

QUERIES = {
    name: query
    for name, query in available_queries().items()
    if get_reference_sql(query)
}

# All of these rows are synthetic, and many are deliberately malformed.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "mug",
    "MUG ",
    'say "hi", twice',
    "back\\slash",
    "two\nlines",
    "é",
    "e\u0301",
    "～",
    "😀",
]
EDGE_CASE_LINES = [
    *(
        make_line(
            f"odd{number}",
            text,
            text,
            customer=7 + number % 3,
            date=f"11/{number + 1}/2024 18:00",
        )
        for number in range(16)
        for text in EDGE_CASE_TEXTS[number % 2 :: 2]
    ),
    make_line(invoice=None, customer=11),
    make_line(invoice="", code=None, description=None, customer=12, country=None),
    make_line(invoice="two months", date="1/31/2024 23:59", customer=13),
    make_line(
        invoice="two months", date="2/1/2024 0:00", customer=13, description="TIN"
    ),
    make_line(invoice="two months", date="2/1/2024 0:00", customer=14, country="Y"),
    make_line(date="3/31/2024 1:30", customer=-5),
    make_line(date="10/27/2024 1:30", customer=2**62, price="0.0001"),
    make_line(invoice="long ago", date="02/28/2023 06:00", customer=15),
    make_line(date="12/31/2030 9:00", customer=None),
    make_line(date="1/1/2024 9:00\n"),
    make_line(date="2/29/2023 9:00"),
    make_line(quantity=None, customer=16),
    make_line(price=None),
    (None,) * 8,
]
EDGE_CASE_RECORDS = [
    "",
    " ",
    ",,,,,,,",
    ",,,,,,,,",
    '"1","A","""","12.0","1/1/2024 9:00","0.00005","7.00","NA"',
    "1,A, back\\slash ,2147483648,1/1/2024 9:00,1e3,+7,Côte",
    '1,A,"a,""b"",c",1,1/1/2024 9:00,0.00004,7,na',
]


@pytest.fixture(scope="module")
def awkward_data(spark, small_data, tmp_path_factory):
    messages = [
        (number, datetime(2024, 11, 21), *fields)
        for number, fields in enumerate(EDGE_CASE_LINES)
    ]
    records = [
        (number, "odd 50%+é.csv", text.encode("latin-1"))
        for number, text in enumerate(EDGE_CASE_RECORDS)
    ]
    return write_data_dir(
        spark,
        tmp_path_factory.mktemp("awkward"),
        small_data,
        invoice_lines=EDGE_CASE_LINES
        + read_table_rows(small_data, "invoice_lines")
        + EDGE_CASE_LINES[:9],
        invoice_feed=messages + read_table_rows(small_data, "invoice_feed") + messages,
        invoice_exports=records + read_table_rows(small_data, "invoice_exports"),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, awkward_data, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_data),
        get_reference_sql(QUERIES[name]),
        awkward_data,
    )


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize(
    "name", ["basket_incidence", "segment_pair_rules", "rfm_quintile_scores"]
)
def test_query_matches_sql_without_broadcast_joins(spark, awkward_data, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_data),
        get_reference_sql(QUERIES[name]),
        awkward_data,
    )
