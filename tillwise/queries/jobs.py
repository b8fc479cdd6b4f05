"""End-to-end batch jobs, each returning its main output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.functions.itemsets import format_itemset
from tillwise.operators.customers import RFM_COLUMNS, customer_features
from tillwise.operators.itemsets import support
from tillwise.operators.rules import generate_association_rules, with_rule_stats
from tillwise.operators.summaries import count_table_rows
from tillwise.plans import repurchase
from tillwise.plans.analysis import JOB_OUTPUTS, run_analysis
from tillwise.plans.basket_rules import load_itemsets, run_basket_rules
from tillwise.plans.feature_build import run_feature_build
from tillwise.plans.net_sales import run_net_sales
from tillwise.plans.segmentation import run_segmentation
from tillwise.plans.settings import AnalysisSettings
from tillwise.plans.workspace import Workspace
from tillwise.queries import _sql as sql
from tillwise.queries._inputs import prepare_export_files, history
from tillwise.scratch import new_scratch_path
from tillwise.session import run_concurrently
from tillwise.sources.tables import create_literal_df, read_table

BRANCH_SETTINGS = AnalysisSettings(
    min_support=0.008,
    min_confidence=0.3,
    label_window_days=60,
    held_out_share=0.25,
    time_formats=("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss", "d.M.yyyy H:mm"),
)


def feature_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """From CSV exports to saved clean lines, customer features and product features; returns the customers."""
    workspace = _create_workspace(spark)
    run_feature_build(workspace, prepare_export_files(spark, data_dir))
    return workspace.load("customer_features")


FEATURE_BUILD_JOB_SQL = f"""
WITH {sql.CLEAN_EXPORTS_CTE}, {sql.customers("customers", "clean")}
SELECT customer_id, recency, frequency, monetary, morning_ratio, night_ratio FROM customers
"""


def basket_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write frequent itemsets and rule reports from CSV exports, and return the itemsets with rule statistics."""
    workspace = _create_workspace(spark)
    run_basket_rules(workspace, prepare_export_files(spark, data_dir))
    itemsets_df = load_itemsets(workspace)
    return with_rule_stats(itemsets_df, generate_association_rules(itemsets_df)).select(
        format_itemset("items").alias("itemset"),
        "freq",
        support(),
        "n_rules",
        "best_confidence",
    )


BASKET_RULES_JOB_SQL = f"""
WITH RECURSIVE {sql.CLEAN_EXPORTS_CTE}, {sql.baskets("basket_items", "clean")},
{sql.itemsets("itemsets", "basket_items")}, {sql.rules("rules", "itemsets")}
SELECT itemset, i.freq, i.support, count(confidence) AS n_rules, max(confidence) AS best_confidence
FROM itemsets i LEFT JOIN rules USING (items) GROUP BY items, itemset, i.freq, i.support
"""


def segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster saved customer features into three named K-Means segments and return the saved segment table."""
    workspace = _create_workspace(spark)
    _segment_history(workspace, history(spark, data_dir))
    return workspace.load("customer_segments")


def repurchase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with the best of three classifiers and return all customers left-joined to the saved predictions."""
    workspace = _create_workspace(spark)
    clean_df = history(spark, data_dir)
    run_concurrently(
        spark,
        [
            lambda: workspace.save("clean_lines", clean_df),
            lambda: _segment_history(workspace, clean_df),
        ],
    )

    split_df = repurchase.load_split(workspace)
    reports = repurchase.predict_and_save(
        workspace, split_df, read_table(spark, data_dir, "strategy_rules")
    )
    best_model = next(score.model for score in reports["model_scores"] if score.is_best)
    customers_df = split_df.select(
        "customer_id", "label", "held_out", lit(best_model).alias("model")
    )
    return customers_df.join(
        workspace.load("predictions").drop("label"), "customer_id", "left"
    )


def full_analysis_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job, resume the remaining jobs, and return each output's row count and the run that wrote it."""
    workspace = _create_workspace(spark)
    exports = prepare_export_files(spark, data_dir)
    runs = [
        run_analysis(spark, exports, workspace.folder, jobs=["features"]),
        run_analysis(
            spark,
            exports,
            workspace.folder,
            strategy_rules=read_table(spark, data_dir, "strategy_rules"),
        ),
    ]
    run_by_output = {
        name: run_number
        for run_number, run in enumerate(runs, start=1)
        for name in run.written
    }
    row_counts_df = count_table_rows(
        **{
            name: workspace.load(name)
            for names in JOB_OUTPUTS.values()
            for name in names
        }
    )
    output_runs_df = create_literal_df(
        spark, list(run_by_output.items()), "output string, written_in_run int"
    )
    return row_counts_df.withColumnRenamed("table", "output").join(
        output_runs_df, "output"
    )


FULL_ANALYSIS_RESTART_SQL = f"""
WITH RECURSIVE {sql.CLEAN_EXPORTS_CTE}, {sql.baskets("basket_items", "clean")}, {sql.itemsets("itemsets", "basket_items")}
SELECT 'clean_lines' AS output, count(*) AS n_rows, 1 AS written_in_run FROM clean
UNION ALL SELECT 'customer_features', count(DISTINCT customer_id), 1 FROM clean
UNION ALL SELECT 'product_features', count(DISTINCT stock_code), 1 FROM clean
UNION ALL SELECT 'frequent_itemsets', count(*), 2 FROM itemsets
UNION ALL SELECT 'customer_segments', count(DISTINCT customer_id), 2 FROM clean
UNION ALL SELECT 'segment_strategies', 3, 2
UNION ALL SELECT 'predictions', (count(DISTINCT customer_id) + 4) // 5, 2 FROM clean
"""


def configured_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis with branch settings (three date formats, 60-day window); return per-customer results."""
    workspace = _create_workspace(spark)
    rules_df = read_table(spark, data_dir, "strategy_rules")
    run_analysis(
        spark,
        prepare_export_files(spark, data_dir),
        workspace.folder,
        strategy_rules=rules_df,
        settings=BRANCH_SETTINGS,
    )

    itemsets_df = load_itemsets(workspace)
    n_itemsets = itemsets_df.count()
    n_rules = generate_association_rules(
        itemsets_df, BRANCH_SETTINGS.min_confidence
    ).count()
    split_df = repurchase.load_split(workspace, BRANCH_SETTINGS)
    return (
        split_df.select("customer_id", *RFM_COLUMNS, "segment", "label", "held_out")
        .join(
            workspace.load("predictions").select("customer_id", "prediction"),
            "customer_id",
            "left",
        )
        .withColumns(
            {
                "n_itemsets": lit(n_itemsets).cast("bigint"),
                "n_rules": lit(n_rules).cast("bigint"),
            }
        )
    )


def net_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returns to sales, write both, and return each customer's gross and net spend."""
    return run_net_sales(
        read_table(spark, data_dir, "invoice_lines"),
        new_scratch_path(spark, "net_sales"),
    )


def _create_workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark, new_scratch_path(spark, "analysis"))


def _segment_history(workspace: Workspace, clean_df: DataFrame) -> None:
    workspace.save("customer_features", customer_features(clean_df))
    run_segmentation(workspace)
