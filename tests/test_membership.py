"""Tests for null-safe semi and anti joins."""

from spendtrace.functions.membership import null_safe_semi_join, null_safe_anti_join
from spendtrace.session import create_literal_df
from tests.support import assert_rows_equal

ROWS = [(n % 900 or None, [None, "", "a"][n % 7 % 3], n) for n in range(6000)]
KEYS = [(None, None), (None, None), (5000, "a"), *((n, "") for n in range(1, 300))]


def test_semi_and_anti_joins_are_complementary_and_null_safe(hostile_session):
    df = create_literal_df(
        hostile_session, ROWS, "number bigint, letter string, value int"
    )
    keys_df = create_literal_df(hostile_session, KEYS, "number int, letter string")
    assert_rows_equal(
        null_safe_semi_join(df, keys_df), [row for row in ROWS if row[:2] in KEYS]
    )
    assert_rows_equal(
        null_safe_anti_join(df, keys_df), [row for row in ROWS if row[:2] not in KEYS]
    )
