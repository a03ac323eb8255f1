"""Calendar months, the granularity at which trip data is published and loaded."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR, date, datetime


@dataclass(frozen=True, order=True)
class Month:
    """A calendar month, formatted as ``yyyy-MM``."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not (MINYEAR <= self.year <= MAXYEAR and 1 <= self.month <= 12):
            raise ValueError(f"there is no month {self.month} of year {self.year}")

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @classmethod
    def of(cls, day: date) -> Month:
        """Return the month containing ``day``."""
        return cls(day.year, day.month)

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a ``yyyy-MM`` string."""
        return cls.of(datetime.strptime(text, "%Y-%m"))

    @property
    def first_day(self) -> date:
        """The first day of the month."""
        return date(self.year, self.month, 1)

    @property
    def last_day(self) -> date:
        """The last day of the month."""
        return date(self.year, self.month, monthrange(self.year, self.month)[1])

    def through(self, end: Month) -> list[Month]:
        """Return all months from this one to ``end``, inclusive."""
        if end < self:
            raise ValueError(f"the range {self} to {end} ends before it starts")
        years = range(self.year, end.year + 1)
        return [month for month in months_in_years(years) if self <= month <= end]


def months_in_years(years: Iterable[int]) -> list[Month]:
    """Return all months of the given years in chronological order."""
    return [Month(year, month) for year in sorted(set(years)) for month in range(1, 13)]
