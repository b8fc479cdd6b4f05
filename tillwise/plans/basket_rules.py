"""Basket analysis job: mine and save frequent itemsets, then report the top itemsets and association rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, to_json

from tillwise.operators.baskets import select_basket_lines
from tillwise.operators.itemsets import frequent_itemsets, support, top_itemsets
from tillwise.operators.rules import generate_association_rules, top_rules
from tillwise.plans.feature_build import clean_exports
from tillwise.plans.settings import USUAL_SETTINGS, AnalysisSettings
from tillwise.plans.workspace import Reports, Workspace
from tillwise.scratch import materialize, materialize_as_parquet

OUTPUTS = ("frequent_itemsets",)


def run_basket_rules(
    workspace: Workspace,
    input_dir: str | None = None,
    settings: AnalysisSettings = USUAL_SETTINGS,
) -> Reports:
    """Mine itemsets and rules from ``clean_lines``, first building it from the exports in ``input_dir`` if missing."""
    if input_dir is not None and not workspace.has("clean_lines"):
        workspace.save("clean_lines", clean_exports(workspace, input_dir, settings))
    itemsets = frequent_itemsets(
        materialize_as_parquet(select_basket_lines(workspace.load("clean_lines"))),
        settings.min_support,
    )
    save_itemsets(workspace, itemsets)
    rules = generate_association_rules(itemsets, settings.min_confidence)
    return workspace.report(
        {"top_rules": top_rules(rules), "top_itemsets": top_itemsets(itemsets)}
    )


def save_itemsets(workspace: Workspace, itemsets: DataFrame) -> None:
    """Save itemsets with ``items`` serialised as a JSON array, so that any description round-trips exactly."""
    workspace.save(
        "frequent_itemsets",
        itemsets.withColumns({"items": to_json("items"), "support": support()}),
    )


def load_itemsets(workspace: Workspace) -> DataFrame:
    """Load the saved itemsets, parsing ``items`` from JSON back into an array."""
    saved = workspace.load("frequent_itemsets")
    return materialize(
        saved.select(
            from_json("items", "array<string>").alias("items"), "freq", "n_baskets"
        )
    )
