"""A table partitioned by calendar month."""

from __future__ import annotations

from collections.abc import Sequence

from meterlake.months import Month
from meterlake.sources.partitioned import PartitionedTable


class MonthTable(PartitionedTable):
    """A partitioned table whose two partition columns are the year and the month."""

    def months(self) -> list[Month]:
        """Return all months that have a partition, in ascending order."""
        return [Month(*key) for key in self.keys()]

    def require(self, months: Sequence[Month]) -> None:
        """Raise if a month's partition is missing, so that it isn't mistaken for an empty one."""
        if missing := [str(month) for month in months if not self.has(month)]:
            raise FileNotFoundError(
                f"{self.path} has not been built for {', '.join(missing)}"
            )

    def folders(self) -> dict[Month, str]:
        """Map each existing month to its partition path, for registration in the catalog."""
        return {month: self.folder(month) for month in self.months()}
