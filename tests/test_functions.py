from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col

from tillwise.functions import itemsets, numbers, times
from tillwise.sources.tables import create_literal_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_invoice_time_accepts_only_valid_calendar_dates(spark):
    def expected_timestamp(year, month, day):
        try:
            return datetime(year, month, day, 7, 5)
        except ValueError:
            return None

    cases = {
        f"{month:0{width}}/{day:0{width}}/{year} {7:0{width}}:05": expected_timestamp(
            year, month, day
        )
        for year in (1900, 2000, 2023, 2024)
        for month in range(14)
        for day in range(33)
        for width in (1, 2)
    }
    assert evaluate(spark, times.invoice_time, cases) == cases


def test_invoice_time_rejects_other_formats(spark):
    invalid_values = [
        *(
            None,
            "",
            "unknown",
            "1/1/2024",
            "1/1/24 9:00",
            "2024-01-01 09:00",
            "1/1/2024 9:00:00",
            "1/1/2024 9:5",
        ),
        *(
            "1/1/2024 24:00",
            "1/1/2024 9:60",
            " 1/1/2024 9:00",
            "1/1/2024  9:00",
            "1/1/2024 9:00\n",
            "١/1/2024 9:00",
        ),
    ]
    assert evaluate(spark, times.invoice_time, invalid_values) == dict.fromkeys(
        invalid_values
    )


def test_invoice_time_preserves_timestamps_in_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 31, 1, 30)
    assert evaluate(spark, times.invoice_time, ["3/31/2024 1:30"]) == {
        "3/31/2024 1:30": dst_gap_time
    }
    cases = {"31.03.2024 01:30": dst_gap_time, "3/31/2024 1:30": None}
    assert (
        evaluate(
            spark, lambda text: times.invoice_time(text, "dd.MM.yyyy HH:mm"), cases
        )
        == cases
    )


def test_invoice_time_requires_full_match_of_any_given_format(spark):
    formats = (
        "M/d/yyyy H:mm",
        "yyyy-MM-dd HH:mm:ss",
        "d.M.yyyy H:mm",
        "yyyy-MM-dd'T'HH:mm[:ss]",
    )
    valid = [
        "3/31/2024 1:30",
        "2024-03-31 01:30:00",
        "31.3.2024 1:30",
        "31.03.2024 01:30",
        "2024-03-31T01:30",
    ]
    invalid = [
        "30.2.2024 1:30",
        "1.003.2024 1:30",
        "1.3.0000 1:30",
        "2024-3-31 01:30:00",
        "2024-03-31 24:00:00",
    ]
    invalid += ["2024-03-31 01:30:60", "2024-03-31 01:30:00 ", "+12024-03-31 01:30:00"]
    cases = dict.fromkeys(valid, datetime(2024, 3, 31, 1, 30)) | dict.fromkeys(invalid)
    assert (
        evaluate(spark, lambda text: times.invoice_time(text, *formats), cases) == cases
    )


def test_elapsed_days_counts_full_24_hour_periods(spark):
    cases = {
        datetime(2024, 3, 30, 12, 1): 1,
        datetime(2024, 3, 30, 12): 2,
        datetime(2024, 3, 31, 18): 0,
    }
    end_time = times.timestamp_ntz_literal(datetime(2024, 4, 1, 12))
    assert (
        evaluate(
            spark,
            lambda start_time: times.elapsed_days(start_time, end_time),
            cases,
            "timestamp_ntz",
        )
        == cases
    )


def test_parse_integer(spark):
    cases = {"12": 12, "12.00": 12, "-3": -3, "007": 7, "2147483647": 2**31 - 1}
    cases |= dict.fromkeys(["2.5", "12.", "+1", " 1", "1e2", "dozen", "", "2147483648"])
    assert (
        evaluate(spark, lambda text: numbers.parse_integer(text, "int"), cases) == cases
    )


def test_parse_decimal_rounds_half_up(spark):
    cases = {
        "1.00005": Decimal("1.0001"),
        "-1.00005": Decimal("-1.0001"),
        "0." + "4" * 60: Decimal("0.4444"),
    }
    cases |= dict.fromkeys([".5", "1,5", "£1.25", "NaN", "1e2", "99999999999999.99995"])
    assert (
        evaluate(
            spark, lambda text: numbers.parse_decimal(text, "decimal(18,4)"), cases
        )
        == cases
    )


def test_metrics_round_half_to_even_after_scaling(spark):
    cases = {0.125: 0.12, 0.285: 0.28, 1.015: 1.01, 0.375: 0.38}
    assert (
        evaluate(spark, lambda value: numbers.round_metric(value, 2), cases, "double")
        == cases
    )


def test_min_count_for_share_threshold_is_inclusive(spark):
    cases = {100: 7, 101: 8, 0: 1, 10**15: 7 * 10**13}
    assert (
        evaluate(
            spark,
            lambda total: numbers.min_count_for_share(total, 0.07),
            cases,
            "bigint",
        )
        == cases
    )


def test_itemset_and_rule_label_formatting(spark):
    assert evaluate(spark, itemsets.itemset_label, ["LAMP"]) == {"LAMP": "LAMP..."}
    cases = {"😀" * 30: "😀" * 30, "x" * 31: "x" * 30 + "..."}
    assert evaluate(spark, itemsets.rule_side_label, cases) == cases
