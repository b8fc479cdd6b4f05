"""Read exports with schema drift, mapping columns by each file's header row."""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillwise.functions.columns import evaluate_once
from tillwise.operators.joins import lookup
from tillwise.scratch import materialize, small_rows
from tillwise.sources import exports
from tillwise.sources.exports import HeaderError

OPTIONAL_FIELDS = ("Country",)
MAX_LAYOUTS = 100
# Column names used by the output and by the clean lines derived from it. Extra columns must not collide with them.
RESERVED_NAMES = frozenset(
    "file_name record malformed invoice_no stock_code description quantity invoice_date invoice_ts unit_price"
    " customer_id country total_amount".split()
)


def read_records_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Read records like ``exports.read_export_records``, keeping extra columns as strings under their header names.

    Columns missing from a file are null in its rows. A record is malformed if its field count differs from its
    header's. Raises ``HeaderError`` if a header lacks a standard column other than Country, or has duplicate names.
    """
    lines = exports.read_lines(spark, folder)
    headers = materialize(exports.first_lines(spark, folder))
    distinct_headers = small_rows(
        headers.groupBy("header").agg(F.min("file")), "different headers", MAX_LAYOUTS
    )
    layouts = {
        header: _parse_and_validate_header(header, file)
        for header, file in sorted(distinct_headers)
    }
    layouts = layouts or {exports.HEADER: list(exports.FIELDS)}
    extra_names = {
        name.lower(): name
        for names in layouts.values()
        for name in names
        if name not in exports.FIELDS
    }

    header, record = col("header"), col("record")
    records = lookup(lines, headers, ["file"]).filter(
        (record != "") & (record != header)
    )
    layout_structs = (
        when(
            header == header_text,
            exports.split_record(record, [f"f{n}" for n in range(len(names))]),
        ).alias(f"l{layout_id}")
        for layout_id, (header_text, names) in enumerate(layouts.items())
    )
    parsed_df = records.withColumn("fields", evaluate_once(struct(*layout_structs)))

    def resolve_field(name: str) -> Column:
        candidates = (
            col("fields")[f"l{layout_id}"][f"f{position}"]
            for layout_id, names in enumerate(layouts.values())
            for position, column_name in enumerate(names)
            if column_name.lower() == name.lower()
        )
        return coalesce(*candidates, lit(None).cast("string"))

    unparsed_cols = (
        col("fields")[f"l{layout_id}"][exports.UNPARSED]
        for layout_id in range(len(layouts))
    )
    extra_cols = (
        exports.text_value(resolve_field(name)).alias(name)
        for name in sorted(extra_names.values())
    )
    return parsed_df.select(
        "file_name",
        "record",
        *extra_cols,
        exports.typed_fields(resolve_field, coalesce(*unparsed_cols)),
    )


def _parse_and_validate_header(header: str, file: str) -> list[str]:
    names = exports.header_names(header)
    for name in exports.FIELDS:
        if name not in names and name not in OPTIONAL_FIELDS:
            raise HeaderError(f"{file} has no column {name}")
    name_counts = Counter(name.lower() for name in names)
    for name in names:
        if (
            not name
            or name_counts[name.lower()] > 1
            or name not in exports.FIELDS
            and name.lower() in RESERVED_NAMES
        ):
            raise HeaderError(
                f"{file} has a column {name!r} whose name is empty or already taken"
            )
    return names
