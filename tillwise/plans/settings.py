"""User-configurable analysis settings, and the saved tables that depend on each one."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from tillwise.functions.times import DEFAULT_TIME_FORMATS
from tillwise.operators.customers import LABEL_WINDOW_DAYS
from tillwise.operators.itemsets import MIN_SUPPORT
from tillwise.operators.rules import MIN_CONFIDENCE
from tillwise.operators.sampling import HOLDOUT_FRACTION


@dataclass(frozen=True)
class AnalysisSettings:
    """Configuration for the analysis jobs.

    ``time_formats`` are Spark datetime patterns; an invoice date must fully match one of them. ``history_only``
    excludes the label window from the repurchase models' features. ``by_header`` resolves each export's columns by
    name instead of by position.
    """

    min_support: float = MIN_SUPPORT
    min_confidence: float = MIN_CONFIDENCE
    label_window_days: int = LABEL_WINDOW_DAYS
    held_out_share: float = HOLDOUT_FRACTION
    time_formats: Sequence[str] = DEFAULT_TIME_FORMATS
    history_only: bool = False
    by_header: bool = False

    def __post_init__(self) -> None:
        checks = {
            "min_support must be above 0 and at most 1": 0 < self.min_support <= 1,
            "min_confidence must be from 0 to 1": 0 <= self.min_confidence <= 1,
            "label_window_days must not be negative": self.label_window_days >= 0,
            "held_out_share must be between 0 and 1": 0 < self.held_out_share < 1,
            "time_formats must be a list of patterns": self.time_formats
            and not isinstance(self.time_formats, str),
        }
        if errors := [message for message, is_valid in checks.items() if not is_valid]:
            raise ValueError("; ".join(errors))

    def versions(self, strategy_rules: Sequence[tuple]) -> dict[str, str]:
        """Map each saved table to a hash of the settings that its job's results depend on."""
        parse_settings = (tuple(self.time_formats), self.by_header)
        label_settings = (*parse_settings, self.label_window_days, self.history_only)
        dependencies = {
            "malformed_records": self.by_header,
            "clean_lines": parse_settings,
            "customer_features": parse_settings,
            "product_features": parse_settings,
            "customer_segments": parse_settings,
            "frequent_itemsets": (
                *parse_settings,
                float(self.min_support),
                float(self.min_confidence),
            ),
            "segment_strategies": (*label_settings, sorted(strategy_rules)),
            "predictions": (*label_settings, self.held_out_share),
        }
        return {
            table: hashlib.sha256(repr(values).encode()).hexdigest()[:16]
            for table, values in dependencies.items()
        }


USUAL_SETTINGS = AnalysisSettings()
