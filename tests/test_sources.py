"""Tests for parsing landed payloads. All payloads, including malformed ones, are synthetic."""

import csv
import gzip
import io
import json
import random
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import PythonException

from spendtrace.jobs import load
from spendtrace.session import create_literal_df
from spendtrace.sources.export_folder import read_export_folder
from spendtrace.sources.google_batches import parse_google_batches
from spendtrace.sources.landed import get_accepted_records, get_rejected_records
from spendtrace.sources.meta_pages import parse_meta_pages
from spendtrace.sources.order_exports import (
    REQUIRED_COLUMNS,
    header_report,
    parse_order_exports,
)
from spendtrace.sources.tables import RAW_ORDERS, MissingColumnsError, conform_to_schema
from spendtrace.sources.window import ReportingWindow
from spendtrace.storage.warehouse import QUARANTINE, scratch_warehouse
from tests.support import assert_rows_equal, table, parse_utc

LANDED_AT = parse_utc("2026-01-05")
HEADER = ",".join(REQUIRED_COLUMNS)
RECORD = {"date_start": "2025-06-01", "campaign_id": "007", "spend": "1.5", "clicks": 2}


def create_insight_pages_df(spark, *bodies, status=200):
    payloads = [json.dumps(body) if isinstance(body, dict) else body for body in bodies]
    rows = [
        (landing_id, LANDED_AT, status, payload)
        for landing_id, payload in enumerate(payloads)
    ]
    return table(spark, "meta_insight_pages", rows)


def create_order_exports_df(spark, *contents):
    rows = [
        (index, f"{index}.csv", LANDED_AT, content)
        for index, content in enumerate(contents)
    ]
    return table(spark, "order_export_files", rows)


def test_meta_parser_accepts_quoted_unquoted_and_missing_numbers(spark):
    record = {**RECORD, "actions": [{"action_type": "lead", "value": 4}]}
    parsed_df = parse_meta_pages(
        create_insight_pages_df(spark, {"data": [record]}), purchase_action="lead"
    )
    actual_df = parsed_df.select(
        "campaign_id", "spend", "impressions", "clicks", "purchases", "reason"
    )
    assert_rows_equal(actual_df, [("007", 1.5, 0, 2, 4, None)])


def test_meta_parser_rejects_only_invalid_records(spark):
    overrides = [
        {"campaign_id": None, "spend": "x"},
        {"date_start": "2025-02-30"},
        {"clicks": "2.5"},
    ]
    records = [{**RECORD, **override} for override in [*overrides, {}]]
    parsed_df = parse_meta_pages(create_insight_pages_df(spark, {"data": records}))
    expected = [(1, "missing_campaign"), (2, "bad_date"), (3, "bad_number"), (4, None)]
    assert_rows_equal(parsed_df.select("record_number", "reason"), expected)


def test_meta_parser_rejects_invalid_pages_but_not_empty_pages(spark):
    body = json.dumps({"data": [RECORD, RECORD]})
    malformed = [
        None,
        "",
        body[:-20],
        f"{body} x",
        f"[{body}]",
        '{"data": 3}',
        '{"data": [3]}',
    ]
    pages_df = create_insight_pages_df(
        spark, *malformed, {}, {"data": None}, {"data": []}
    )
    parsed_df = parse_meta_pages(
        pages_df.union(create_insight_pages_df(spark, body, status=500))
    )
    assert get_accepted_records(parsed_df).isEmpty()
    assert_rows_equal(
        get_rejected_records(parsed_df),
        [("meta", i, 0, "bad_response") for i in [0, *range(len(malformed))]],
    )


def test_meta_parser_rejects_trailing_content_after_json(spark):
    body = json.dumps({"data": [RECORD]})
    suffixes = [
        ',"x":1',
        f",{body}",
        "]}",
        f'],"items":[{{}},{body}',
        ',{"seal":"1"}]}',
        ",",
    ]
    parsed_df = parse_meta_pages(
        create_insight_pages_df(spark, *(body + suffix for suffix in suffixes))
    )
    assert_rows_equal(
        parsed_df.select("record_number", "reason"),
        [(0, "bad_response")] * len(suffixes),
    )


def test_malformed_action_entries_do_not_drop_purchases(spark):
    purchase = {"action_type": "purchase", "value": "3"}
    lead = {"action_type": "lead", "value": 1}
    malformed = [7, "x", None, [1], True, {"action_type": ["odd"]}]
    action_lists = [
        actions
        for x in malformed
        for actions in ([x, purchase], [purchase, x], [lead, x, purchase])
    ]
    records = [{**RECORD, "actions": actions} for actions in action_lists]
    parsed_df = parse_meta_pages(create_insight_pages_df(spark, {"data": records}))
    assert_rows_equal(
        parsed_df.select("purchases", "reason"), [(3, None)] * len(action_lists)
    )


def test_pagination_url_does_not_leak_into_output(spark):
    # The token is a dummy value.
    body = json.dumps(
        {"paging": {"next": "https://ads.example/?token=SECRET"}, "data": [RECORD]}
    )
    rows = parse_meta_pages(
        create_insight_pages_df(spark, body, body[:-5]), keep_actions=True
    ).collect()
    assert len(rows) == 2
    assert "SECRET" not in repr(rows)


def test_google_parser_keeps_cost_in_micros_and_treats_null_structs_as_empty(spark):
    record = {
        "segments": {"date": "2025-06-01"},
        "campaign": {"id": "12"},
        "metrics": {"cost_micros": "-1234567", "conversions": "0.5"},
    }
    results = [record, {**record, "metrics": None}, {**record, "segments": None}, None]
    batches_df = table(
        spark, "google_ads_batches", [(1, LANDED_AT, results), (2, LANDED_AT, None)]
    )
    parsed_df = parse_google_batches(batches_df)
    assert_rows_equal(
        parsed_df.select("record_number", "cost_micros", "conversions", "reason"),
        [
            (1, -1234567, 0.5, None),
            (2, 0, 0, None),
            (3, -1234567, 0.5, "bad_date"),
            (4, 0, 0, "missing_campaign"),
        ],
    )


def test_csv_round_trip_preserves_arbitrary_text(spark):
    rng = random.Random(0)
    tokens = ["a", "007", " ", ",", '"', '""', "\n", "\r\n", "\\", "é", "\t", "'"]
    expected, contents = [], []
    for landing_id in range(40):
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            rng.sample([*REQUIRED_COLUMNS, "note"], 6),
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writeheader()
        for record_number in range(1, 20):
            length = (
                50_000 if (landing_id, record_number) == (0, 1) else rng.randint(1, 5)
            )
            order_id, customer_id, note = (
                "".join(rng.choices(tokens, k=length)) for _ in range(3)
            )
            writer.writerow(
                {"order_id": order_id, "customer_id": customer_id, "note": note}
            )
            expected.append((landing_id, record_number, order_id, customer_id, None))
        contents.append(buffer.getvalue())
    parsed_df = parse_order_exports(create_order_exports_df(spark, *contents))
    actual_df = parsed_df.select(
        "landing_id", "record_number", "order_id", "customer_id", "reason"
    )
    assert_rows_equal(actual_df, expected)


def test_export_records_are_validated_independently(spark):
    lines = [
        f"\N{ZERO WIDTH NO-BREAK SPACE}{HEADER}",
        '007,"NULL",2026-01-31T23:30:00-05:00,9.5,N/A',
        "",
        "8,A",
        "9,A,never,1,fb,extra",
        "10,A,2/30/2026,x,fb",
        '11,A,2/3/2026,"12,50",fb',
    ]
    parsed_df = parse_order_exports(create_order_exports_df(spark, "\r\n".join(lines)))
    accepted = [("007", None, "2026-01-31", 9.5, None), ("8", "A", None, None, None)]
    rejected = [(3, "surplus_fields"), (4, "bad_date"), (5, "bad_number")]
    assert_rows_equal(
        conform_to_schema(get_accepted_records(parsed_df), RAW_ORDERS), accepted
    )
    assert_rows_equal(
        get_rejected_records(parsed_df).select("record_number", "reason"), rejected
    )


def test_headers_must_match_column_names_exactly(spark):
    exports_df = create_order_exports_df(
        spark, f'\n"z",{HEADER},a,a', "utm_source,Order_ID,customer_id, revenue", None
    )
    assert_rows_equal(
        header_report(exports_df),
        [
            (0, "", "a,z", True),
            (1, "order_date,order_id,revenue", " revenue,Order_ID", False),
            (2, ",".join(sorted(REQUIRED_COLUMNS)), "", False),
        ],
    )


def test_reads_all_export_files_regardless_of_name_or_depth(spark, tmp_path):
    names = [
        "a.csv",
        "b.Csv",
        "_c.csv",
        ".d",
        "2025/e.txt",
        "x=1/f [1] 100%.csv",
        "g.gz",
    ]
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"note,{HEADER}\nhello,{name},A,1/2/2026,5,\n")
    (tmp_path / "h.csv.gz").write_bytes(gzip.compress(f"{HEADER}\nh.csv.gz,B".encode()))
    (tmp_path / "zero.csv").touch()
    (tmp_path / "zero.gz").touch()
    parsed_df = parse_order_exports(
        read_export_folder(spark, str(tmp_path)), "file_name"
    )
    rejected = [(name, 0, None, "missing_columns") for name in ("zero.csv", "zero.gz")]
    assert_rows_equal(
        parsed_df.select("file_name", "record_number", "order_id", "reason"),
        [*((name, 1, name, None) for name in [*names, "h.csv.gz"]), *rejected],
    )
    single_file_df = read_export_folder(spark, str(tmp_path / names[-2]))
    assert_rows_equal(
        parse_order_exports(single_file_df).select("order_id"), [(names[-2],)]
    )


@pytest.mark.parametrize("name", ["absent", "hollow"])
def test_missing_or_empty_export_folder_raises(spark, tmp_path, name):
    (tmp_path / "hollow" / "deeper").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        read_export_folder(spark, str(tmp_path / name))


@pytest.mark.parametrize("block_bytes", [5, 64, 1500])
def test_chunked_read_preserves_records_numbering_and_rejections(
    spark, tmp_path, block_bytes
):
    rng = random.Random(0)
    fields = [
        "A",
        '12" pizza',
        '"a\nb"',
        '"\n\n,\r\n"',
        '"""\n"""',
        '""',
        '"x,""\n"y"',
        "é…",
    ]
    records = "".join(
        f"{rng.choice(fields)},{customer_id},2026-01-02,1,{rng.choice(fields)}"
        + rng.choice(["\n", "\r\n", "\n\n", ",surplus\n"])
        for customer_id in range(300)
    )
    contents = {
        "marked.csv": f"\N{ZERO WIDTH NO-BREAK SPACE}{HEADER}\r\n{records}last",
        "late.csv": "\n" * 70 + f'"two\nlines",{HEADER}\n{records}',
        "bad-header.csv": f"order_id\n{records}",
        "unclosed.csv": f'{HEADER}\n1,A\n"2,B\n' + "3,C\n" * 20,
        "blank.csv": "\n" * 70,
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    (tmp_path / "zipped.csv.gz").write_bytes(
        gzip.compress(contents["marked.csv"].encode())
    )

    chunks_df = read_export_folder(spark, str(tmp_path), block_bytes)
    assert max(len(chunk.content) for chunk in chunks_df.collect()) < block_bytes + 250
    expected_df = parse_order_exports(read_export_folder(spark, str(tmp_path)))
    assert expected_df.count() == 301 + 300 + 1 + 2 + 1 + 301
    assert_rows_equal(parse_order_exports(chunks_df), expected_df)


def test_record_exceeding_max_record_bytes_raises(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(f'{HEADER}\n"1,A\n' + "2,B\n" * 500)
    with pytest.raises(PythonException, match="orders.csv has an endless record"):
        read_export_folder(
            spark, str(tmp_path), block_bytes=100, max_record_bytes=500
        ).collect()


def test_strict_extract_reports_missing_columns_and_quarantines_file(spark):
    warehouse = scratch_warehouse(spark)
    exports_df = create_order_exports_df(
        spark, "order_id,customer_id,order_date\n1,A,2026-01-01"
    )
    with pytest.raises(
        load.RejectedInputError, match=r"missing_columns \(revenue,utm_source\)"
    ):
        load.extract(load.ORDERS, exports_df, warehouse, strict=True)
    quarantined_df = warehouse.read(QUARANTINE, "order_export_files")
    assert_rows_equal(quarantined_df, [("orders", 0, 0, "missing_columns")])


def test_reporting_window_is_inclusive_and_filters_without_rejecting(spark):
    records = [{**RECORD, "date_start": f"2025-06-0{day}"} for day in range(1, 5)]
    window = ReportingWindow(date(2025, 6, 2), date(2025, 6, 3))
    pages_df = create_insight_pages_df(spark, {"data": records})
    warehouse = scratch_warehouse(spark)
    extracted_df = load.extract(load.META, pages_df, warehouse, window, strict=True)
    assert_rows_equal(
        extracted_df.select("date_start"), [("2025-06-02",), ("2025-06-03",)]
    )


def test_reporting_window_defaults_to_year_ending_yesterday():
    assert ReportingWindow.of().end == datetime.now(UTC).date() - timedelta(days=1)
    assert ReportingWindow.of(end=date(2025, 12, 31)).start == date(2025, 1, 1)
    with pytest.raises(ValueError, match="after its end"):
        ReportingWindow(date(2025, 1, 2), date(2025, 1, 1))


def test_conform_to_schema_reorders_columns_and_reports_missing_columns(spark):
    df = create_literal_df(spark, [(1, 2, 3)], "b int, extra int, a int")
    assert conform_to_schema(df, "a string, b double").dtypes == [
        ("a", "string"),
        ("b", "double"),
    ]
    with pytest.raises(MissingColumnsError, match="c, z"):
        conform_to_schema(df, "z int, a int, c int")
