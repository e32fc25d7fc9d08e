"""Business parameters for an analysis and their default values."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends on {self.end}, before its start on {self.start}"
            )

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.end - self.start).days + 1

    @property
    def last_month(self) -> Period:
        """The part of the period in its last calendar month, used as the model holdout set."""
        return Period(max(self.start, self.end.replace(day=1)), self.end)

    def require_days(self, min_days: int) -> None:
        """Raise ValueError if the period is shorter than `min_days`."""
        if self.days < min_days:
            raise ValueError(
                f"at least {min_days} days are needed, but the period has {self.days}"
            )

    def extended_back(self, days: int) -> Period:
        """Return a copy of the period that starts `days` days earlier."""
        return Period(self.start - timedelta(days), self.end)


@dataclass(frozen=True)
class Rules:
    """Business rules that determine whether a log row counts toward key demand.

    Attributes:
        service_ids: IDs of the subscription packages that entitle a customer to keys.
        locked_value: the `is_locked` value that marks a title as requiring a key.
        sentinel: placeholder customer ID for key requests with no real customer.
        term_days: duration of one subscription purchase or renewal, in days.
        idle_days: days of inactivity after which a key lease expires.
    """

    service_ids: tuple[int, ...] = (60, 89, 148, 149, 150, 154)
    locked_value: int = 1
    sentinel: int = 0
    term_days: int = 30
    idle_days: int = 30

    def __post_init__(self) -> None:
        if not self.service_ids:
            raise ValueError("at least one entitling service is needed")
        if min(self.term_days, self.idle_days) < 1:
            raise ValueError("a subscription term and a lease last at least one day")


@dataclass(frozen=True)
class Sizing:
    """Current key pool capacity and the margins used for capacity planning.

    Attributes:
        held: number of keys currently held.
        quota: maximum number of keys that may be held.
        k_sigma: standard deviations from the mean to the sigma fences.
        k_iqr: interquartile ranges from the quartiles to the IQR fences.
        buffer: fractional headroom added to the upper sigma fence to get the safe ceiling.
        alert_pct: utilization, as a percentage of keys held, at which the dashboard alerts.
    """

    held: int = 334_000
    quota: int = 380_000
    k_sigma: float = 2.0
    k_iqr: float = 1.5
    buffer: float = 0.2
    alert_pct: int = 80


@dataclass(frozen=True)
class Feed:
    """Streaming ingestion settings for log files.

    Attributes:
        interval: trigger interval, such as "1 minute". If None, the job processes all available
            files and stops.
        max_files: maximum number of files per log in each micro-batch, or None for no limit.
        late_days: allowed lateness, in days after the event date, for a row to be included in
            final results.
    """

    interval: str | None = None
    max_files: int | None = None
    late_days: int = 1


@dataclass(frozen=True)
class Settings:
    """All query and job configuration except the data location.

    Attributes:
        study: the period used to size the key pool.
        history: the longer period used for seasonal analyses, models and the maintained series.
        cutoff: the first day of the post-event period in `period_comparison`.
        cutoff_labels: labels for the periods before the cutoff and on or after it.
        deliveries: the load dates that end each run of the incremental job.
        buckets: number of buckets that job state is split into, by customer or device. A batch
            reads only the buckets its rows map to. Aim for about a million customers per bucket.
    """

    study: Period = Period(date(2020, 4, 3), date(2020, 6, 1))
    history: Period = Period(date(2019, 6, 1), date(2020, 6, 30))
    cutoff: date = date(2020, 4, 23)
    cutoff_labels: tuple[str, str] = ("Pre-Reopening (Lockdown)", "Post-Reopening")
    deliveries: tuple[date, ...] = (date(2020, 3, 31), date(2020, 4, 30))
    buckets: int = 8
    rules: Rules = Rules()
    sizing: Sizing = Sizing()
    feed: Feed = Feed()


DEFAULTS = Settings()
RULES = DEFAULTS.rules
SIZING = DEFAULTS.sizing
