"""Data quality checks. Each check returns its failing rows and passes when there are none."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from spendtrace.functions.amounts import null_safe_sums
from spendtrace.functions.channels import CHANNELS, UNMAPPED_CHANNEL
from spendtrace.functions.columns import exprs, grain_key, to_sql_literals
from spendtrace.functions.frames import union_all
from spendtrace.operators.channel_marts import CHANNEL_DAY_KEY
from spendtrace.operators.cohorts import COHORT_AGE_WINDOW
from spendtrace.operators.staging import with_channel
from spendtrace.session import create_literal_df

REVENUE_TOLERANCE = Decimal("0.01")
LTV_TOLERANCE = 0.0001
_ORDER_TOTALS = "order_totals"

Models = Mapping[str, DataFrame]


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the `occurrences` of each non-null value in a column."""
    return (
        df.filter(isnotnull(column))
        .groupBy(column)
        .agg(*null_safe_sums(occurrences="1"))
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's duplicate non-null values, with their `occurrences`."""
    return value_counts(df, column).filter("occurrences > 1")


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return a column's non-null values that are not in `accepted`, with their `occurrences`."""
    return value_counts(
        df.filter(f"{column} NOT IN ({to_sql_literals(accepted)})"), column
    )


def find_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in `columns`, naming the null column in `column_name`."""
    incomplete = df.filter(" OR ".join(f"{column} IS NULL" for column in columns))
    null_columns = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in columns
    )
    return incomplete.selectExpr(
        "*", f"explode(array_compact(array({null_columns}))) AS column_name"
    )


def find_negative_spend(channel_days: DataFrame) -> DataFrame:
    """Return channel-days with negative total spend."""
    negative = channel_days.filter("spend < 0")
    return negative.select(
        grain_key(*CHANNEL_DAY_KEY).alias("channel_day_id"), *CHANNEL_DAY_KEY, "spend"
    )


def revenue_totals(orders: DataFrame, channel_days: DataFrame) -> DataFrame:
    """Return one row of staging and channel mart revenue totals, each null if it has no values."""
    sources = {"staging_revenue": orders, "mart_revenue": channel_days}
    combined = union_all(
        df.selectExpr(f"revenue AS {alias}") for alias, df in sources.items()
    )
    return combined.selectExpr(*(f"sum({alias}) AS {alias}" for alias in sources))


def reconcile_revenue(
    orders: DataFrame, channel_days: DataFrame, tolerance: Decimal = REVENUE_TOLERANCE
) -> DataFrame:
    """Compare revenue totals, failing only if both are non-null and differ beyond `tolerance`."""
    passed = (
        f"(abs(staging_revenue - mart_revenue) > {tolerance:f}) IS NOT TRUE AS passed"
    )
    return revenue_totals(orders, channel_days).selectExpr("*", passed)


def find_decreasing_ltv(
    cohorts: DataFrame, tolerance: float = LTV_TOLERANCE
) -> DataFrame:
    """Return cohort rows whose lifetime value is below the previous row's, e.g. after refunds.

    The previous value, which may be from several months earlier, is added as `previous_ltv`.
    """
    ltv = "cumulative_ltv_per_customer"
    lagged = cohorts.selectExpr(
        "*", f"lag({ltv}) OVER ({COHORT_AGE_WINDOW}) AS previous_ltv"
    )
    return lagged.filter(f"{ltv} < previous_ltv - double({tolerance!r})")


def source_mapping(raw_orders: DataFrame) -> DataFrame:
    """Return each raw `utm_source` with its staged value, channel and order count."""
    source_counts = raw_orders.groupBy("utm_source").agg(*null_safe_sums(orders="1"))
    staged = with_channel(source_counts.selectExpr("utm_source AS raw_source", "*"))
    return staged.select("raw_source", "utm_source", "channel", "orders")


def find_unmapped_sources(orders: DataFrame) -> DataFrame:
    """Summarise orders, customers and revenue for each traffic source in the fallback channel."""
    source_aggs = exprs(
        orders="count(*)",
        customers="count(DISTINCT customer_id)",
        revenue="coalesce(sum(revenue), 0)",
        first_seen="min(order_date)",
        last_seen="max(order_date)",
    )
    return (
        orders.filter(f"channel = '{UNMAPPED_CHANNEL}'")
        .groupBy("utm_source")
        .agg(*source_aggs)
    )


@dataclass(frozen=True)
class Rule:
    """A custom check, in addition to unique and not-null. It may reference other models."""

    name: str
    column: str
    violations: Callable[[Models], DataFrame]


@dataclass(frozen=True)
class Expectations:
    """Data quality expectations for one model."""

    # Primary key: must be unique and non-null.
    key: str
    # Columns that identify a failing row, reported as row_day, channel, record_id and amount.
    trace: tuple[str, str | None, str | None, str]
    # Additional columns that must be non-null.
    required: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()

    @property
    def not_null(self) -> tuple[str, ...]:
        """All columns that must be non-null."""
        return (self.key, *self.required)

    def checks(self) -> list[tuple[str, str]]:
        """Return the name and column of every check."""
        return [
            ("unique", self.key),
            *(("not_null", column) for column in self.not_null),
            *((rule.name, rule.column) for rule in self.rules),
        ]


def _accepted_channels_rule(model: str) -> Rule:
    return Rule(
        "accepted_values",
        "channel",
        lambda models: find_unaccepted_values(models[model], "channel", CHANNELS),
    )


def _find_revenue_mismatch(models: Models) -> DataFrame:
    result = reconcile_revenue(models[_ORDER_TOTALS], models["channel_daily"])
    return result.filter("NOT passed")


_STAGED_ADS_EXPECTATIONS = Expectations(
    key="campaign_day_id",
    trace=("date_day", "channel", "campaign_id", "spend"),
    required=("date_day", "spend"),
)

EXPECTATIONS = {
    "stage_meta_ads": _STAGED_ADS_EXPECTATIONS,
    "stage_google_ads": _STAGED_ADS_EXPECTATIONS,
    "stage_orders": Expectations(
        key="order_id",
        trace=("order_date", "channel", "order_id", "revenue"),
        required=("customer_id",),
        rules=(_accepted_channels_rule(_ORDER_TOTALS),),
    ),
    "channel_daily": Expectations(
        key="channel_day_id",
        trace=("date_day", "channel", None, "revenue"),
        rules=(
            _accepted_channels_rule("channel_daily"),
            Rule(
                "non_negative",
                "spend",
                lambda models: find_negative_spend(models["channel_daily"]),
            ),
            Rule("reconciles", "revenue", _find_revenue_mismatch),
        ),
    ),
    "blended_daily": Expectations(
        key="date_day", trace=("date_day", None, None, "total_revenue")
    ),
    "cohort_ltv": Expectations(
        key="cohort_key",
        trace=("cohort_month", "acquisition_channel", None, "revenue"),
        rules=(
            Rule(
                "non_decreasing",
                "cumulative_ltv_per_customer",
                lambda models: find_decreasing_ltv(models["cohort_ltv"]),
            ),
        ),
    ),
}


def order_totals(orders: DataFrame) -> Models:
    """Eagerly compute revenue per channel so the two checks that use it don't rescan the orders."""
    totals = orders.groupBy("channel").agg(*exprs(revenue="sum(revenue)"))
    collected_totals = create_literal_df(
        orders.sparkSession, totals.collect(), totals.schema.toDDL()
    )
    return {_ORDER_TOTALS: collected_totals}


def check_model(model: str, models: Models) -> DataFrame:
    """Validate a model, returning one row per check with `failures`, `passed` and `row_count`.

    The row count, the unique check and all not-null checks come from a single scan. `models` must
    include the `order_totals`.
    """
    expectations = EXPECTATIONS[model]
    count_columns = {check: f"_{'_'.join(check)}" for check in expectations.checks()}
    null_flags = {
        count_columns["not_null", name]: f"int({name} IS NULL)"
        for name in expectations.not_null
    }
    is_duplicate = f"{expectations.key} IS NOT NULL AND row_count > 1"
    key_counts = (
        models[model]
        .groupBy(expectations.key)
        .agg(*null_safe_sums(row_count="1", **null_flags))
        .selectExpr(
            "*", f"int({is_duplicate}) AS {count_columns['unique', expectations.key]}"
        )
    )
    violations = [
        rule.violations(models).selectExpr(
            f"1 AS {count_columns[rule.name, rule.column]}"
        )
        for rule in expectations.rules
    ]
    result_structs = ", ".join(
        f"struct('{name}' AS check_name, '{column}' AS column_name, {count_column} AS failures)"
        for (name, column), count_column in count_columns.items()
    )
    return (
        union_all([key_counts, *violations])
        .agg(*null_safe_sums("row_count", *count_columns.values()))
        .selectExpr(
            f"'{model}' AS model", "row_count", f"inline(array({result_structs}))"
        )
        .selectExpr("*", "failures = 0 AS passed")
    )


def quality_suite(models: Models) -> DataFrame:
    """Run every check on every model, regardless of upstream check failures."""
    if _ORDER_TOTALS not in models:
        models = {**models, **order_totals(models["stage_orders"])}
    return union_all(check_model(model, models) for model in EXPECTATIONS).drop(
        "row_count"
    )


def find_duplicate_keys(models: Models) -> DataFrame:
    """Return the duplicate primary key values in each model."""
    return union_all(
        find_duplicate_values(models[model], expectations.key).selectExpr(
            f"'{model}' AS model",
            f"'{expectations.key}' AS column_name",
            f"string({expectations.key}) AS key_value",
            "occurrences",
        )
        for model, expectations in EXPECTATIONS.items()
    )


def find_incomplete_rows(models: Models) -> DataFrame:
    """Return the rows in each model that fail a not-null check, with identifying columns."""
    trace_schema = {
        "row_day": "date",
        "channel": "string",
        "record_id": "string",
        "amount": "double",
    }
    return union_all(
        find_missing_values(models[model], expectations.not_null).selectExpr(
            f"'{model}' AS model",
            "column_name",
            *(
                f"CAST({column or 'NULL'} AS {dtype}) AS {name}"
                for column, (name, dtype) in zip(
                    expectations.trace, trace_schema.items(), strict=True
                )
            ),
        )
        for model, expectations in EXPECTATIONS.items()
    )


def channel_values(models: Models) -> DataFrame:
    """Count rows per `channel` in each model and flag whether the value is `accepted`."""
    return union_all(
        value_counts(df, "channel").selectExpr(
            f"'{model}' AS model",
            "*",
            f"channel IN ({to_sql_literals(CHANNELS)}) AS accepted",
        )
        for model, df in models.items()
    )
