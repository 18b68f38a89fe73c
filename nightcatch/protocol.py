"""Study dates, targets and thresholds used to validate records."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Protocol:
    """Study protocol parameters.

    Attributes:
        as_of: Reference date used in place of the current date, so that runs are reproducible.
        study_start: Earliest valid record date.
        households_per_site: Number of households a team visits in each collection round.
        round_gap_days: Maximum gap between consecutive nights of the same collection round.
        observation_slack_days: Maximum gap between an observation and the nights it belongs to.
        catch_hours: Hour codes of the catch window, 6 pm to 6 am.
        longest_catch_hours: Maximum plausible duration between a collection's start and stop.
        stale_after_days: Age at which a record is considered stale.
        late_after_days: Maximum acceptable delay before a record's first upload.
    """

    as_of: date
    study_start: date = date(2026, 4, 13)
    households_per_site: int = 6
    round_gap_days: int = 2
    observation_slack_days: int = 3
    catch_hours: tuple[int, ...] = tuple(range(3, 15))
    longest_catch_hours: int = 12
    stale_after_days: int = 30
    late_after_days: int = 14


# Default protocol for queries: the 2026 season, as of the day after its last night.
SEASON_2026 = Protocol(as_of=date(2026, 10, 15))
