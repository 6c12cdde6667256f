"""Synthetic data for a shop with five customers, small enough to verify results by hand."""

from tests.support import parse_utc

LOADED_AT = parse_utc("2026-05-01")

META_ROWS = [
    ("2026-01-30", "m1", "Reach", 100.0, 10000, 100, 3.0, 240.0),
    ("2026-01-30", "m2", "Return", 20.0, 2000, 20, 1.0, 60.0),
    ("2026-01-31", "m1", "Reach", 50.0, 5000, 0, 0.0, 0.0),
]
GOOGLE_ROWS = [
    ("2026-01-30", "g1", "Search", 80_000_000, 1000, 40, 2.5, 200.0),
    ("2026-02-01", "g1", "Search", 0, 0, 0, 0.0, 0.0),
]
ORDER_ROWS = [
    ("1", "A", "2026-01-30", 60.0, " FB "),
    ("2", "B", "2026-01-30", 90.0, "instagram"),
    ("9", "C", "2026-01-30", 10.0, "email"),
    ("10", "C", "2026-01-30", 40.0, "AdWords"),
    ("11", "A", "2026-02-01", 30.0, None),
    ("12", "D", "2026-02-01", 70.0, "meta"),
    ("13", "B", "2026-04-15", 50.0, "podcast"),
    ("14", "D", "2026-04-15", 10.0, "direct"),
    ("15", "E", "2026-01-30", 20.0, "newsletter"),
]


def build_raw_tables(
    meta=META_ROWS, google=GOOGLE_ROWS, orders=ORDER_ROWS
) -> dict[str, list[tuple]]:
    """Build the three raw tables with a load timestamp. Each table's rows can be overridden."""
    tables = {"meta_ads_daily": meta, "google_ads_daily": google, "shop_orders": orders}
    return {name: [(*row, LOADED_AT) for row in rows] for name, rows in tables.items()}


def replace_value(
    rows: list[tuple], row_index: int, column_index: int, value
) -> list[tuple]:
    """Return a copy of the rows with a single value replaced."""
    updated_row = (
        *rows[row_index][:column_index],
        value,
        *rows[row_index][column_index + 1 :],
    )
    return [*rows[:row_index], updated_row, *rows[row_index + 1 :]]


TABLES = build_raw_tables()
