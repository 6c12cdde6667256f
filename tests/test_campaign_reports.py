"""Tests for campaign and creative reports, using synthetic rows and hand-calculated results."""

import json
from datetime import date

from spendtrace.plans import campaigns, quality
from tests.support import ad, assert_rows_equal, parse_utc

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def make_january_date(day):
    return date(2026, 1, day)


def creative(creative_id, day, spend, impressions, clicks):
    return (
        creative_id,
        "meta",
        "c",
        make_january_date(day),
        spend,
        impressions,
        clicks,
        1.0,
        40.0,
    )


def test_renamed_campaign_is_aggregated_under_latest_name(answer):
    ads = [
        ad("2026-01-30", spend=30.0, name="Old", value=60.0),
        ad("2026-01-31", spend=0.0, name="New"),
        ad("2026-02-01", spend=0.0, name=None),
        ad("2026-01-31", "other", spend=10.0),
    ]
    monthly_df = answer(campaigns.campaign_monthly, meta_ads_daily=ads).filter(
        "campaign_id = 'c'"
    )
    assert_rows_equal(
        monthly_df.select(
            "month", "campaign_name", "active_days", "platform_roas", "spend_share"
        ),
        [(JANUARY, "New", 1, 2, 0.75), (FEBRUARY, "New", 0, None, None)],
    )


def test_top_campaigns_ranks_ten_best_and_worst_with_ties_broken_by_lowest_id(answer):
    ads = [
        ad("2026-01-05", str(campaign_id), spend=10.0, value=15.0)
        for campaign_id in range(1, 12)
    ]
    ads += [
        ad("2026-01-05", "loser", spend=10.0),
        ad("2026-01-05", "free", spend=0.0, value=99.0),
    ]
    boundary_ranks_df = answer(campaigns.top_campaigns, meta_ads_daily=ads).filter(
        "place NOT BETWEEN 2 AND 9"
    )
    best = [("best", 1, "1", 5), ("best", 10, "8", 5)]
    worst = [("worst", 1, "loser", -10), ("worst", 10, "7", 5)]
    assert_rows_equal(
        boundary_ranks_df.select("side", "place", "campaign_id", "net_value"),
        best + worst,
    )


def test_name_history_adds_version_for_reused_name_and_ignores_nulls(answer):
    names_by_day = {1: "Sale", 2: None, 4: "Sale", 5: "sale", 9: "Sale"}
    ads = [ad(f"2026-01-0{day}", name=name) for day, name in names_by_day.items()]
    assert_rows_equal(
        answer(campaigns.campaign_name_history, meta_ads_daily=ads).drop(
            "channel", "campaign_id"
        ),
        [
            (1, "Sale", make_january_date(1), make_january_date(5), False),
            (2, "sale", make_january_date(5), make_january_date(9), False),
            (3, "Sale", make_january_date(9), None, True),
        ],
    )


def test_day_with_null_spend_is_not_reported_as_gap(answer):
    ads = [
        ad("2026-01-01"),
        ad("2026-01-02", spend=None),
        ad("2026-01-04"),
        ad("2026-02-02"),
    ]
    assert_rows_equal(
        answer(campaigns.campaign_day_gaps, meta_ads_daily=ads * 2),
        [
            ("meta", "c", make_january_date(3), make_january_date(3), 1),
            ("meta", "c", make_january_date(5), FEBRUARY, 28),
        ],
    )


def test_spend_anomaly_requires_seven_days_of_history_and_change_over_threefold(answer):
    cases = {
        "thrice": (8, 27.0),
        "spike": (29, 27.01),
        "third": (8, 3.0),
        "drop": (8, 2.99),
    }
    cases["forgotten"] = (30, 900.0)
    ads = [
        ad(f"2026-01-0{day}", campaign_id, spend=9.0)
        for campaign_id in cases
        for day in range(1, 8)
    ]
    ads += [
        ad(str(make_january_date(day)), campaign_id, spend)
        for campaign_id, (day, spend) in cases.items()
    ]
    assert_rows_equal(
        answer(campaigns.spend_anomalies, meta_ads_daily=ads),
        [
            (make_january_date(8), "meta", "drop", 2.99, 9, 7, "drop"),
            (make_january_date(29), "meta", "spike", 27.01, 9, 7, "spike"),
        ],
    )


def test_action_costs_use_latest_extract_and_first_entry_per_action_type(answer):
    def make_page(page_number, spend, *actions):
        record = {"date_start": "2026-01-01", "campaign_id": "c", "spend": spend}
        record["actions"] = [
            {"action_type": action_type, "value": value}
            for action_type, value in actions
        ]
        return page_number, parse_utc("2026-01-05"), 200, json.dumps({"data": [record]})

    pages = [
        make_page(1, 99, ("stale", 1)),
        make_page(2, 12, ("lead", 4), ("lead", 50), ("LEAD", "soon")),
    ]
    assert_rows_equal(
        answer(campaigns.meta_action_costs, meta_insight_pages=pages),
        [("c", "lead", 4, 0, 12, 3), ("c", "LEAD", 0, 0, 12, None)],
    )


def test_creative_performance_deduplicates_rows_and_compares_with_campaign(answer):
    rows = [creative("a", 1, 10.0, 100, 4)] * 2 + [creative("a", 1, 20.0, 100, 2)]
    rows += [creative("b", 3, 10.0, 200, 2), creative("unseen", 3, None, 0, 0)]
    result_df = answer(campaigns.creative_performance, ad_creatives_daily=rows)
    assert_rows_equal(
        result_df.select(
            "creative_id", "spend", "ctr", "cpa", "spend_share", "ctr_index"
        ),
        [
            ("a", 30, 0.03, 15, 0.75, 1.5),
            ("b", 10, 0.01, 10, 0.25, 0.5),
            ("unseen", 0, None, 0, 0, None),
        ],
    )


def test_creative_age_is_one_week_on_eighth_day(answer):
    rows = [creative("a", 1, 10.0, 100, 5), creative("a", 7, 10.0, 100, 3)]
    rows += [creative("a", 8, 20.0, 100, 1), creative("b", 8, 10.0, 100, 4)]
    assert_rows_equal(
        answer(campaigns.creative_fatigue, ad_creatives_daily=rows),
        [
            ("meta", 0, 2, 300, 12, 30, 0.04, 4, 1),
            ("meta", 1, 1, 100, 1, 20, 0.01, 2, 0.25),
        ],
    )


def test_creative_coverage_uses_latest_loaded_campaign_spend(answer):
    ads = [
        ad("2026-01-01", spend=99.0),
        ad("2026-01-01", spend=40.0, loaded="2026-06-01"),
    ]
    ads.append(ad("2026-02-01", spend=7.0))
    rows = [creative("a", 1, 10.0, 0, 0), creative("b", 31, 20.0, 0, 0)]
    assert_rows_equal(
        answer(quality.creative_coverage, meta_ads_daily=ads, ad_creatives_daily=rows),
        [(JANUARY, "meta", "c", 2, 40, 30, 10, 0.75)],
    )


def test_restatements_count_spend_changes_and_ignore_unchanged_reloads(answer):
    spend_histories = {
        "reloaded": (5, 5, 5),
        "restated": (5, 500, 500),
        "undone": (5, 6, 5),
    }
    ads = [
        ad("2026-01-01", campaign_id, spend, value=8.0, loaded=loaded_at)
        for campaign_id, history in spend_histories.items()
        for spend, loaded_at in zip(
            history, ["2026-01-02", "2026-01-04", "2026-01-30"], strict=True
        )
    ]
    assert_rows_equal(
        answer(quality.claim_settlement, meta_ads_daily=ads),
        [
            ("meta", 1, 1, 0, 5, 5, 8, 8, 1 / 3),
            ("meta", 3, 1, 1, 5, 500, 8, 8, 2 / 3),
            ("meta", 29, 1, 1, 5, 5, 8, 8, 1),
        ],
    )
