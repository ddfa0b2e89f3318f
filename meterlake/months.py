"""Calendar months and source files, the units in which data is published and reloaded."""

from __future__ import annotations

import re
from typing import NamedTuple

FIRST_REVISION = 1


class Month(NamedTuple):
    """A calendar month. Months sort chronologically and print as ``YYYY-MM``."""

    year: int
    month: int

    @classmethod
    def of(cls, year: int, month: int) -> Month:
        """Create a month, raising ``ValueError`` if the arguments aren't a valid calendar month."""
        if not (isinstance(year, int) and isinstance(month, int) and 1 <= month <= 12):
            raise ValueError(f"Not a calendar month: year={year!r}, month={month!r}")
        return cls(year, month)

    @classmethod
    def parse(cls, text: str) -> Month:
        """Parse a ``YYYY-MM`` string."""
        match = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})", text)
        if not match:
            raise ValueError(f"Expected a month as YYYY-MM, got {text!r}")
        return cls.of(int(match[1]), int(match[2]))

    @property
    def number(self) -> int:
        """The month index since year 0. Consecutive months differ by 1, even across years."""
        return self.year * 12 + self.month - 1

    def is_within(self, start: Month | None, end: Month | None) -> bool:
        """Return whether the month is in the inclusive range. A ``None`` bound is open-ended."""
        return (start or self) <= self <= (end or self)

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


class SourceFile(NamedTuple):
    """One published revision of a month's data. A higher revision supersedes the lower ones."""

    month: Month
    revision: int = FIRST_REVISION

    def __str__(self) -> str:
        return f"{self.month}r{self.revision}"


def month_range(start: Month, end: Month) -> list[Month]:
    """Return all months from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"The range ends ({end}) before it starts ({start})")
    indices = range(start.number, end.number + 1)
    return [Month(index // 12, index % 12 + 1) for index in indices]
