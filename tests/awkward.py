"""A small synthetic test dataset covering the edge cases that the input tables allow.

Values are drawn from small pools, so ties, duplicates and boundary cases are common. Keys are
skewed: one customer, order ID, campaign and visitor each account for about a third of their table.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from tests.support import parse_utc

UTM_SOURCES = [
    None,
    "",
    "  ",
    "direct",
    "fb",
    " FB ",
    "\N{NO-BREAK SPACE}Meta\N{IDEOGRAPHIC SPACE}",
    "ig",
    "google",
    "AdWords",
    "\tgoogle",
    "google\n",
    "email",
    "Klaviyo",
    "BOLETÍN",
    "boletín",
    'flyer, "spring"',
    "メルマガ",
]
INVALID_DATES = [
    None,
    "NaT",
    "",
    "2025-02-30",
    "2025-1-05",
    "2025-01-05 ",
    "2025-01-05\n",
    "20250105",
]
EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    -0.0,
    -250.0,
    0.1234564,
    float("nan"),
    float("inf"),
    1e12,
    -3e15,
]
CAMPAIGN_NAMES = [None, "Spring", "Spring", "spring", "Spring ", "Été", "春"]
ORDER_FIELDS = ["order_id", "customer_id", "order_date", "revenue", "utm_source"]


class EdgeCaseTables:
    """Generate rows for every input table, deterministically for a given seed."""

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "shop_orders": self.repeated(
                [(*self.order(), self.instant()) for _ in range(900)]
            ),
            "meta_ads_daily": self.repeated(
                [self.ad(self.amount()) for _ in range(400)]
            ),
            "google_ads_daily": self.repeated(
                [self.ad(self.micros()) for _ in range(400)]
            ),
            "meta_insight_pages": [self.page(i) for i in range(60)],
            "google_ads_batches": [self.batch(i) for i in range(40)],
            "order_export_files": [self.export(i) for i in range(40)],
            "order_changes": self.repeated([self.change(i) for i in range(300)]),
            "web_sessions": self.repeated([self.session(i) for i in range(900)]),
            "ad_creatives_daily": self.repeated([self.creative() for _ in range(300)]),
            "holdout_members": self.repeated([self.member(i) for i in range(300)]),
            "source_reviews": [self.review(i) for i in range(60)],
        }

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + rows[:1] * (len(rows) // 4)
        )
        self.random.shuffle(rows)
        return rows

    def mostly(self, default, edge_cases, edge_case_rate: float = 0.08):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def key(self, hot_key: str, num_keys: int) -> str:
        key_id = self.random.randrange(num_keys)
        return self.mostly(
            self.mostly(str(key_id), [f"0{key_id}", f"é{key_id}"]), [hot_key], 0.33
        )

    def day(self) -> date:
        """Return a random date from one of a few date ranges separated by long gaps."""
        start = self.random.choice(
            [date(2024, 12, 20), date(2025, 10, 1), date(2025, 12, 15)]
        )
        return start + timedelta(self.random.randrange(25))

    def day_text(self) -> str | None:
        return self.mostly(self.day().isoformat(), INVALID_DATES)

    def instant(self) -> datetime:
        hours = self.random.choice([0, 0, 12])
        micros = self.mostly(0, [1, -1])
        return parse_utc(self.day().isoformat()) + timedelta(
            hours=hours, microseconds=micros
        )

    def amount(self) -> float | None:
        return self.mostly(
            self.random.choice([5.0, 19.99, 20.1, 64.05, 80.0]), EDGE_CASE_AMOUNTS, 0.2
        )

    def micros(self) -> int | None:
        return self.mostly(
            self.random.randrange(90) * 1_000_001, [None, -400_000_000, 10**18], 0.2
        )

    def count(self) -> int | None:
        return self.mostly(self.random.randrange(4), [None])

    def customer(self) -> str | None:
        return self.mostly(self.key("guest", 150), [None])

    def order(self) -> tuple:
        order_id = self.mostly(
            self.key("7", 500) + self.mostly("", ["-R"], 0.15), [None]
        )
        source = self.random.choice(UTM_SOURCES)
        return order_id, self.customer(), self.day_text(), self.amount(), source

    def ad(self, cost) -> tuple:
        campaign = self.mostly(self.key("1", 14), [None]), self.random.choice(
            CAMPAIGN_NAMES
        )
        metrics = self.count(), self.count(), self.amount(), self.amount()
        return self.day_text(), *campaign, cost, *metrics, self.pull_time()

    def pull_time(self) -> datetime:
        return parse_utc("2025-12-30") + timedelta(days=self.random.randrange(3))

    def change(self, change_id: int) -> tuple:
        operation = self.random.choice(["upsert", "upsert", "delete", "DELETE"])
        return (
            change_id,
            self.pull_time(),
            operation,
            self.key("7", 550),
            *self.order()[1:],
        )

    def session(self, session_id: int) -> tuple:
        visitor = self.mostly(
            self.mostly(self.random.randrange(200), [999], 0.33), [None]
        )
        customer = self.mostly(None, [self.customer()], 0.4)
        started_at = self.instant() + self.mostly(
            timedelta(), [timedelta(hours=720)], 0.2
        )
        campaign = self.mostly(self.key("1", 20), [None, "{{campaign}}"], 0.3)
        order_id = self.mostly(
            None, [self.key("7", 550)], 0.03 if visitor == 999 else 0.3
        )
        source = self.random.choice(UTM_SOURCES)
        return (
            session_id,
            visitor,
            customer,
            started_at,
            source,
            campaign,
            order_id,
            self.instant(),
        )

    def creative(self) -> tuple:
        ids = self.key("1", 6), self.random.choice(["meta", "google"]), self.key("1", 4)
        metrics = (
            self.amount(),
            self.count(),
            self.count(),
            self.amount(),
            self.amount(),
        )
        return *ids, self.day(), *metrics

    def member(self, member_id: int) -> tuple:
        start = self.mostly(date(2025, 10, 5), [self.day()], 0.15)
        experiment = (
            self.random.choice(["meta", "google"]),
            start,
            start + timedelta(13),
        )
        return (
            member_id,
            *experiment,
            self.random.random() < 0.4,
            self.mostly(self.customer(), [None], 0.3),
        )

    def review(self, review_id: int) -> tuple:
        label = self.random.choice(
            ["meta", "email", "organic", "other", "Meta", "unsure", None]
        )
        return review_id, self.pull_time(), self.random.choice(UTM_SOURCES), label

    def number_text(self, default: str) -> str | None:
        edge_cases = [
            None,
            "-3",
            "2.5",
            "1e2",
            "1,5",
            "pending",
            "NaN",
            "Infinity",
            "1e999",
            "7d",
            "",
        ]
        return self.mostly(default, edge_cases, 0.1)

    def actions(self) -> list[dict] | None:
        action_types = ["purchase", "purchase", "PURCHASE", "link_click", None]
        entries = [
            self.sparse(
                {
                    "action_type": action_type,
                    "value": self.number_text(str(self.count() or 9)),
                }
            )
            for action_type in self.random.choices(
                action_types, k=self.random.randrange(4)
            )
        ]
        return self.mostly(entries, [None])

    def sparse(self, fields: dict) -> dict:
        return {
            name: value for name, value in fields.items() if self.random.random() > 0.03
        }

    def page(self, page_id: int) -> tuple:
        records = [
            self.sparse(
                {
                    "date_start": self.day_text(),
                    "campaign_id": self.key("1", 3),
                    "campaign_name": self.random.choice(CAMPAIGN_NAMES),
                    "spend": self.mostly(self.number_text(f"{page_id}.25"), [12.5, 3]),
                    "impressions": self.mostly(self.number_text("100"), [100]),
                    "clicks": self.number_text(str(index)),
                    "actions": self.actions(),
                    "action_values": self.actions(),
                }
            )
            for index in range(self.random.randrange(12))
        ]
        body = json.dumps({"data": records, "paging": {}})
        edge_cases = [
            None,
            "",
            "{}",
            "null",
            "[]",
            '{"data":null}',
            '{"data":[null]}',
            '{"data":{}}',
        ]
        body = self.mostly(
            body, [*edge_cases, body[:-9], f"{body} x", f"[{body}]"], 0.3
        )
        return page_id, self.pull_time(), self.mostly(200, [429]), body

    def batch(self, batch_id: int) -> tuple:
        metric_names = [
            "cost_micros",
            "impressions",
            "clicks",
            "conversions",
            "conversions_value",
        ]
        results = [
            self.sparse(
                {
                    "segments": {"date": self.day_text()},
                    "campaign": {
                        "id": self.key("1", 3),
                        "name": self.random.choice(CAMPAIGN_NAMES),
                    },
                    "metrics": {
                        name: self.number_text(f"{batch_id}0{index}")
                        for name in metric_names
                    },
                }
            )
            for index in range(self.random.randrange(12))
        ]
        return (
            batch_id,
            self.pull_time(),
            self.mostly(results, [None, [*results, None]], 0.15),
        )

    def export(self, file_id: int) -> tuple:
        header = ORDER_FIELDS + self.mostly(
            [], [["note"], ["revenue"], ["", "é", "Z"]], 0.5
        )
        header = self.mostly(header, [["Order_ID", *header[1:]], header[:3]], 0.15)
        self.random.shuffle(header)
        buffer = io.StringIO()
        buffer.write(self.mostly("", ["\N{ZERO WIDTH NO-BREAK SPACE}", "\r\n"], 0.4))
        writer = csv.writer(
            buffer,
            lineterminator=self.random.choice(["\n", "\r\n"]),
            quoting=self.random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(self.random.randrange(20)):
            row = [self.export_field(name) for name in header]
            writer.writerow(self.mostly(row, [[], row[:-2], [*row, ""]], 0.12))
        return (
            file_id,
            f"{file_id}.csv",
            self.pull_time(),
            self.mostly(buffer.getvalue(), [None, ""]),
        )

    def export_field(self, name: str) -> str | None:
        day = self.day()
        us_date = f"{day.month}/{day.day}/{day.year}"
        date_strings = [
            f"{day}",
            f"{day} 18:45:30",
            f"{day}T23:15:00-06:00",
            us_date,
            f"{us_date} 7:30",
        ]
        field_values = {
            "order_id": self.key("7", 200),
            "customer_id": self.customer(),
            "order_date": self.mostly(
                self.random.choice(date_strings),
                [*INVALID_DATES, "2/30/2025", "1/2/25"],
            ),
            "revenue": self.number_text(f"{self.random.randrange(90)}.05"),
        }
        value = field_values.get(name, self.random.choice(UTM_SOURCES))
        return self.mostly(value, ["N/A", "NULL", "nan"], 0.03)
