"""Resumable entry point for running all four jobs."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.strategies import build_default_strategy_rules
from tillwise.plans import basket_rules, feature_build, repurchase, segmentation
from tillwise.plans.settings import USUAL_SETTINGS, AnalysisSettings
from tillwise.plans.workspace import Reports, Workspace
from tillwise.scratch import small_rows
from tillwise.session import run_concurrently

# Output tables of each job, in execution order.
JOB_OUTPUTS = {
    "features": feature_build.OUTPUTS,
    "baskets": basket_rules.OUTPUTS,
    "segments": segmentation.OUTPUTS,
    "repurchase": repurchase.OUTPUTS,
}
JOBS = tuple(JOB_OUTPUTS)


@dataclass(frozen=True)
class AnalysisRun:
    """Result of a run: the names of the tables written and the reports of the jobs that ran."""

    written: frozenset[str]
    reports: Reports


def run_analysis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    jobs: Collection[str] = JOBS,
    strategy_rules: DataFrame | None = None,
    resume: bool = True,
    settings: AnalysisSettings = USUAL_SETTINGS,
) -> AnalysisRun:
    """Run ``jobs`` on the CSV exports in ``input_dir``. Jobs share data only through the files in ``output_dir``.

    With ``resume``, completed tables are left untouched, while partially written tables and those invalidated by a
    settings change are rebuilt. All jobs are idempotent, so the result matches that of an uninterrupted run.
    If the input has changed, disable ``resume`` or use a new output directory.
    """
    if unknown := set(jobs) - set(JOBS):
        raise ValueError(
            f"Unknown jobs {sorted(unknown)}; choose from {', '.join(JOBS)}"
        )
    rules = (
        build_default_strategy_rules(spark)
        if strategy_rules is None
        else strategy_rules
    )
    versions = settings.versions(
        [tuple(rule) for rule in small_rows(rules, "strategy rules")]
    )
    workspace = Workspace(spark, output_dir, keep_finished=resume, versions=versions)
    runners = {
        "features": lambda: feature_build.run_feature_build(
            workspace, input_dir, settings
        ),
        "baskets": lambda: basket_rules.run_basket_rules(
            workspace, input_dir, settings
        ),
        "segments": lambda: segmentation.run_segmentation(workspace),
        "repurchase": lambda: repurchase.run_repurchase(workspace, rules, settings),
    }

    def run_sequentially(*job_names: str) -> Reports:
        job_reports: Reports = {}
        for job in job_names:
            if job in jobs and not (
                resume and all(map(workspace.has, JOB_OUTPUTS[job]))
            ):
                job_reports |= runners[job]()
        return job_reports

    reports = run_sequentially("features")
    branches = [
        partial(run_sequentially, "baskets"),
        partial(run_sequentially, "segments", "repurchase"),
    ]
    # Run concurrently so that itemset mining uses the cores left idle by the many short model-fitting stages.
    # Fall back to sequential execution if the basket job has to save the clean lines first.
    for branch_reports in (
        run_concurrently(spark, branches)
        if workspace.has("clean_lines")
        else (run() for run in branches)
    ):
        reports |= branch_reports
    return AnalysisRun(frozenset(workspace.written), reports)
