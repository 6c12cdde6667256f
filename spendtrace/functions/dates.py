"""Date and time expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_US_DATE_PATTERN = r"(\d\d?)/(\d\d?)/(?!0000)(\d{4})"
_TIME_SUFFIX_PATTERN = r"(?s:[ T].*)?"


def parse_iso_date(text: str) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null if it is not a valid date."""
    return expr(parse_iso_date_sql(text))


def parse_iso_date_sql(text: str) -> str:
    """Build the SQL for `parse_iso_date`."""
    return (
        rf"if({text} RLIKE r'^{_ISO_DATE_PATTERN}\z', try_cast({text} AS date), NULL)"
    )


def parse_local_date(text: str) -> Column:
    """Parse a yyyy-MM-dd or M/d/yyyy date, ignoring any trailing time and time zone.

    No time zone conversion is applied: an order at 23:30 in New York keeps the shop's local date.
    """
    iso_regex, us_regex = (
        rf"r'^{pattern}{_TIME_SUFFIX_PATTERN}\z'"
        for pattern in (_ISO_DATE_PATTERN, _US_DATE_PATTERN)
    )
    normalised_date = f"""
        CASE WHEN {text} RLIKE {iso_regex} THEN left({text}, 10)
             WHEN {text} RLIKE {us_regex} THEN regexp_replace({text}, {us_regex}, '$3-$1-$2') END
    """
    return expr(f"try_cast({normalised_date} AS date)")


def month_start(date: str) -> Column:
    """Truncate a date to the first day of its month."""
    return expr(f"trunc({date}, 'month')")


def calendar_months_between(end: str, start: str) -> Column:
    """Count the month boundaries between two dates: 30 January to 1 February is 1."""
    return expr(f"(year({end}) - year({start})) * 12 + month({end}) - month({start})")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return expr(f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)")


def count_late_rows(event_date: str, load_date: str) -> Column:
    """Count rows that missed the nightly load following their event date, as `late_rows`."""
    return expr(f"count_if(datediff({load_date}, {event_date}) > 1) AS late_rows")
