"""Quarantine incomplete and superseded rows so that dirty input doesn't fail a build.

No data is lost: every row is either retained or written to a quarantine table with its `reason`.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from spendtrace.functions.frames import union_all
from spendtrace.jobs.build import BuildResult, RawTables, build_models
from spendtrace.jobs.load import Source
from spendtrace.operators.versions import (
    current_campaign_days,
    current_orders,
    latest,
    get_superseded_rows,
)
from spendtrace.session import run_concurrently
from spendtrace.sources.landed import LANDING_ORDER
from spendtrace.sources.tables import LOADED_AT
from spendtrace.storage.scratch import Materializer, materialize, temporary_tables
from spendtrace.storage.warehouse import ANALYTICS, QUARANTINE, View, Warehouse


class _CleaningRule(NamedTuple):
    pick_current: Callable[[DataFrame], DataFrame]
    key: Sequence[str]
    # Non-key columns that must not be null in the current version.
    required: Sequence[str]


_AD_CLEANING_RULE = _CleaningRule(
    current_campaign_days, ["date_day", "campaign_id"], ["spend"]
)
_CLEANING_RULES = {
    "stage_meta_ads": _AD_CLEANING_RULE,
    "stage_google_ads": _AD_CLEANING_RULE,
    "stage_orders": _CleaningRule(
        current_orders, ["order_id"], ["customer_id", "order_date"]
    ),
}


def keep_latest_complete_records(
    source: Source,
    records_df: DataFrame,
    warehouse: Warehouse,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return the latest complete record per key; overwrite `quarantine.<raw table>` with the rest.

    Few keys have duplicates. Only those keys and their latest landing order are materialized, and
    the resulting size statistics let Spark find superseded rows without shuffling the records.
    """
    required_cols = [*source.key, *source.required]
    complete_df = records_df.dropna(subset=required_cols)
    landing_order = struct(*LANDING_ORDER)
    key_stats_df = complete_df.groupBy(*source.key).agg(
        count("*").alias("n"), F.max(landing_order).alias("top")
    )
    duplicates_df = complete_df.join(
        materializer(key_stats_df.filter("n > 1"), "contested"), list(source.key)
    )
    superseded_df = duplicates_df.filter(landing_order < col("top")).select(
        complete_df.columns
    )
    quarantine_dfs = [
        _find_incomplete_rows(records_df, required_cols),
        superseded_df.withColumn("reason", lit("superseded")),
    ]
    warehouse.replace(QUARANTINE, source.raw_table, union_all(quarantine_dfs))
    return latest(complete_df, source.key, LANDING_ORDER)


def build_with_quarantine(
    raw_tables: RawTables, warehouse: Warehouse, namespace: str = ANALYTICS
) -> tuple[BuildResult, Mapping[str, int]]:
    """Run `build_models` on the current version of each raw row, if that version is complete.

    Current versions are written to `<namespace>.current_<staging model>`, which the staging views
    read. Excluded rows overwrite the `quarantine.<staging model>` tables. Returns the build result
    and the quarantined row count for each staging model.
    """
    staged_dfs = raw_tables.staged(LOADED_AT)

    def clean_model(model_name: str, materializer: Materializer) -> tuple[View, int]:
        df, (deduplicate, key_cols, required_cols) = (
            staged_dfs[model_name],
            _CLEANING_RULES[model_name],
        )
        current_df = warehouse.replace(
            namespace, f"current_{model_name}", deduplicate(df)
        )
        quarantine_dfs = [
            _find_incomplete_rows(df, key_cols),
            get_superseded_rows(df, current_df, key_cols, materializer).withColumn(
                "reason", lit("superseded")
            ),
            _find_incomplete_rows(current_df.drop("versions"), required_cols),
        ]
        quarantined_count = warehouse.replace(
            QUARANTINE, model_name, union_all(quarantine_dfs)
        ).count()
        is_complete = " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
        query = (
            f"SELECT * EXCEPT (versions, {LOADED_AT}) FROM newest WHERE {is_complete}"
        )
        return (
            View(
                query,
                {"newest": warehouse.relation(namespace, f"current_{model_name}")},
            ),
            quarantined_count,
        )

    with temporary_tables(warehouse.spark) as materializer:
        cleaned = run_concurrently(
            warehouse.spark,
            {m: partial(clean_model, m, materializer) for m in staged_dfs},
        )
    build_result = build_models(
        {name: view for name, (view, _) in cleaned.items()}, warehouse, namespace
    )
    return build_result, {
        name: quarantined_count for name, (_, quarantined_count) in cleaned.items()
    }


def _find_incomplete_rows(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return rows with a null in any required column, with `reason` naming the first one."""
    when_clauses = " ".join(
        f"WHEN {name} IS NULL THEN 'missing_{name}'" for name in required_cols
    )
    incomplete_df = df.filter(" OR ".join(f"{name} IS NULL" for name in required_cols))
    return incomplete_df.selectExpr("*", f"CASE {when_clauses} END AS reason")
