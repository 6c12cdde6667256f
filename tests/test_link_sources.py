"""Tests for link source channel prediction, evaluated against held-out reviews."""

import numpy as np

from spendtrace.plans.channels import link_source_channels
from tests.support import ad, assert_rows_equal, parse_utc

NOW = parse_utc("2026-01-01")


def test_predictions_have_high_accuracy_and_low_dispute_rate(spark, medium_dir):
    rows = link_source_channels(spark, medium_dir).collect()
    reviewed = [row for row in rows if row.reviewed_channel]
    assert len({row.utm_source for row in rows}) == len(rows) > len(reviewed)
    assert (
        np.mean([row.predicted_channel == row.reviewed_channel for row in reviewed])
        > 0.8
    )
    assert np.mean([row.disputed for row in reviewed]) < 0.06


def test_prediction_handles_typos_uses_campaign_tags_and_flags_incorrect_reviews(
    answer,
):
    prefixes = {
        "digest": ("email", None),
        "reels": ("meta", "c"),
        "flyer": ("other", None),
    }
    sources = [
        (f"{prefix}-{n}", *attrs)
        for prefix, attrs in prefixes.items()
        for n in range(20)
    ]
    sources += [
        ("digest-99", "other", None),
        (" Digst 7", None, None),
        ("link-1", None, "c"),
    ]
    clicks = [(n, NOW, source, tag) for n, (source, _, tag) in enumerate(sources)]
    result_df = answer(
        link_source_channels,
        link_clicks=[*clicks, *clicks, (-1, NOW, None, "c")],
        source_reviews=[
            (n, NOW, source, label) for n, (source, label, _) in enumerate(sources)
        ],
        meta_ads_daily=[ad("2026-01-01", "c")],
    )
    assert_rows_equal(
        result_df.filter("disputed OR reviewed_channel IS NULL").drop("confidence"),
        [
            ("digest-99", 1, "other", "email", True),
            ("digst 7", 1, None, "email", False),
            ("link-1", 1, None, "meta", False),
        ],
    )


def test_prediction_is_null_without_reviews(answer):
    result_df = answer(link_source_channels, link_clicks=[(1, NOW, "123", None)])
    assert_rows_equal(result_df, [("123", 1, None, None, None, False)])
