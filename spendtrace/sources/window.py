"""The date range covered by an ad extract."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

DEFAULT_DAYS = 365


@dataclass(frozen=True)
class ReportingWindow:
    """An inclusive date range from `start` to `end`.

    It applies to ads only. Filtering out old orders would make returning customers look new.
    """

    start: date
    end: date

    def __post_init__(self):
        if self.start > self.end:
            raise ValueError(
                f"The window starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def of(
        cls, start: date | None = None, end: date | None = None
    ) -> "ReportingWindow":
        """Create a window that by default ends yesterday (UTC) and spans one year."""
        end_date = end or datetime.now(UTC).date() - timedelta(days=1)
        return cls(start or end_date - timedelta(days=DEFAULT_DAYS - 1), end_date)

    def covers(self, date_col: str) -> Column:
        """Check whether a date or yyyy-MM-dd string column falls within the window."""
        return expr(
            f"try_cast({date_col} AS date) BETWEEN DATE '{self.start}' AND DATE '{self.end}'"
        )
