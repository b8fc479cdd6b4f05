"""The command line: run the batch analysis on a folder of exports, or one query on a folder of tables."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tillwise import queries, schemas
from tillwise.plans.analysis import JOBS, run_analysis
from tillwise.plans.settings import USUAL_SETTINGS, AnalysisSettings
from tillwise.session import build_session
from tillwise.sources.exports import HeaderError
from tillwise.sources.storage import MissingInputError, require_path_exists

Query = Callable[[SparkSession, str], DataFrame]

SETTING_OPTIONS = (
    (
        "--support",
        "min_support",
        float,
        "share of baskets that makes an itemset frequent",
    ),
    ("--confidence", "min_confidence", float, "least confidence of a rule"),
    (
        "--label-window",
        "label_window_days",
        int,
        "last days in which a purchase counts as a repurchase",
    ),
    ("--held-out", "held_out_share", float, "share of customers kept out of training"),
)


def available_queries() -> dict[str, Query]:
    """Return the public query functions in ``tillwise.queries``, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        if not module_info.name.startswith("_"):
            module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries_by_name[name] = function
    return queries_by_name


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s\n", stream=sys.stdout)
    logging.getLogger("tillwise").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except MissingInputError as error:
        print(f"Missing input: {error}", file=sys.stderr)
        return 1
    except HeaderError as error:
        print(f"Unexpected header: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    analyse_parser = subparsers.add_parser(
        "analyse",
        help="from CSV exports to features, itemsets, segments and predictions",
    )
    analyse_parser.add_argument("exports", help="folder of Latin-1 CSV exports")
    analyse_parser.add_argument("output", help="folder for the saved tables")
    analyse_parser.add_argument(
        "--jobs", nargs="+", choices=JOBS, default=JOBS, help="run only these jobs"
    )
    analyse_parser.add_argument(
        "--redo",
        action="store_true",
        help="overwrite finished tables instead of resuming",
    )
    for option, name, value_type, help_text in SETTING_OPTIONS:
        default = getattr(USUAL_SETTINGS, name)
        analyse_parser.add_argument(
            option,
            dest=name,
            type=value_type,
            default=default,
            help=f"{help_text} (default {default})",
        )
    analyse_parser.add_argument(
        "--time-formats",
        nargs="+",
        default=USUAL_SETTINGS.time_formats,
        help="accepted Spark patterns for InvoiceDate",
    )
    analyse_parser.add_argument(
        "--by-header",
        action="store_true",
        help="find each export's columns by their names",
    )
    analyse_parser.add_argument(
        "--history-only",
        action="store_true",
        help="keep the label window out of the features",
    )
    analyse_parser.add_argument(
        "--strategy-rules", help="Parquet table of rule_no, keyword and strategy"
    )
    analyse_parser.set_defaults(run=_analyse)

    query_parser = subparsers.add_parser("query", help="run one ready-made query")
    query_parser.add_argument(
        "name",
        choices=sorted(available_queries()),
        metavar="name",
        help="see the list command",
    )
    query_parser.add_argument("data_dir", help="folder of Parquet input tables")
    query_parser.add_argument(
        "--output",
        help="save the result as Parquet in this new folder instead of showing its start",
    )
    query_parser.set_defaults(run=_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list
    )
    return parser


def _analyse(arguments: argparse.Namespace) -> None:
    settings = AnalysisSettings(
        **{
            field.name: getattr(arguments, field.name)
            for field in fields(AnalysisSettings)
        }
    )
    spark, rules_df = build_session(), None
    if arguments.strategy_rules:
        require_path_exists(spark, arguments.strategy_rules)
        rules_df = spark.read.schema(schemas.STRATEGY_RULES).parquet(
            arguments.strategy_rules
        )
    run = run_analysis(
        spark,
        arguments.exports,
        arguments.output,
        jobs=arguments.jobs,
        strategy_rules=rules_df,
        resume=not arguments.redo,
        settings=settings,
    )
    if not run.written:
        print("All tables were already finished; pass --redo to write them again.")


def _query(arguments: argparse.Namespace) -> None:
    result_df = available_queries()[arguments.name](build_session(), arguments.data_dir)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    entries = sorted(available_queries().items())
    sys.stdout.write(
        "".join(f"{name:32}{inspect.getdoc(query)}\n" for name, query in entries)
    )
