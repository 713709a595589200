"""Tunable model parameters."""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import date


@dataclass(frozen=True)
class Params:
    """All parameters that affect model output.

    A model declares the parameters it needs as keyword-only arguments of the same name.

    Attributes:
        start_date: First day of the shop's reporting period.
        end_date: Last day of the reporting period, and the as-of date for measuring inactivity.
        churn_days: A shopper has churned after more than this many days of inactivity.
        trend_threshold: Relative change beyond which a trend is no longer flat.
        disengaged_days: A reader is at risk after more than this many days of inactivity.
        min_clicks: Minimum clicks a reader needs in both periods for drift to be measured.
        drift_threshold: Change in a category's share of clicks that counts as drift.
        last_reads: Number of most recent reads listed for each at-risk reader.
        max_contacts: Maximum number of contacts in the deterministic CRM sample.
        max_leads: Maximum number of leads in the deterministic CRM sample.
        sample_only: Whether to filter the CRM tables to the sampled people's records.
        top_channels: Number of channels reported individually in the weekly report.
        top_categories: Number of categories reported individually in the daily report.
        top_k: Number of articles returned per search request.
        dimensions: Number of embedding dimensions.
    """

    start_date: date = date(2020, 11, 1)
    end_date: date = date(2021, 1, 31)
    churn_days: int = 30
    trend_threshold: float = 0.10
    disengaged_days: int = 2
    min_clicks: int = 3
    drift_threshold: float = 0.20
    last_reads: int = 10
    max_contacts: int = 400
    max_leads: int = 200
    sample_only: bool = False
    top_channels: int = 5
    top_categories: int = 6
    top_k: int = 10
    dimensions: int = 64

    @property
    def period(self) -> str:
        """The reporting period as a human-readable string."""
        return f"{self.start_date} to {self.end_date}"

    def __post_init__(self) -> None:
        if self.start_date > self.end_date:
            raise ValueError(
                f"start_date {self.start_date} is after end_date {self.end_date}"
            )
        for field in fields(self):
            value = getattr(self, field.name)
            if not isinstance(value, date) and value < 0:
                raise ValueError(f"{field.name} must not be negative, got {value}")


DEFAULT_PARAMS = Params()
