"""Time-based train/test splits on calendar month boundaries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Holdout:
    """A test period of ``months`` full months from ``first_day``. Models train only on earlier rows."""

    first_day: date
    months: int

    def __post_init__(self) -> None:
        if self.first_day.day != 1 or self.months < 1:
            raise ValueError(
                "A holdout starts on the first of a month and lasts a month or more"
            )

    @property
    def cutoff(self) -> date:
        """The last day of the training period."""
        return self.first_day - timedelta(days=1)

    @property
    def last_day(self) -> date:
        """The last day of the test period."""
        return self.shifted(self.months).cutoff

    def shifted(self, months: int) -> Holdout:
        """Return a period of the same length, shifted forward by ``months``."""
        year, month = divmod(
            self.first_day.year * 12 + self.first_day.month - 1 + months, 12
        )
        return Holdout(date(year, month + 1, 1), self.months)


DEFAULT_HOLDOUT = Holdout(date(2024, 7, 1), months=6)
