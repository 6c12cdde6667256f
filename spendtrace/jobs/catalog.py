"""Publish the whole warehouse to a catalog, with a data dictionary that profiles each column."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
)

from spendtrace.functions.columns import exprs
from spendtrace.functions.frames import union_all
from spendtrace.jobs.build import MODEL_LAYERS, ModelPublisher, RawTables
from spendtrace.session import run_concurrently, create_literal_df
from spendtrace.storage.warehouse import ANALYTICS, RAW, CatalogWarehouse

_GROUP_SCHEMA = "position int, is_null boolean, count bigint"


def publish_catalog(
    raw_tables: RawTables,
    warehouse: CatalogWarehouse,
    raw_namespace: str = RAW,
    namespace: str = ANALYTICS,
) -> DataFrame:
    """Write the raw tables and publish all eight models, without running data quality checks.

    Returns the `<namespace>.data_dictionary` table, which profiles the models as read back from
    the catalog by name.
    """
    warehouse.replace_all(raw_namespace, raw_tables.rows())
    staging_views = RawTables.from_warehouse(warehouse, raw_namespace).views()
    publisher = ModelPublisher(staging_views, warehouse, namespace)
    for layer in MODEL_LAYERS:
        run_concurrently(
            warehouse.spark, {m.name: partial(publisher.publish, m) for m in layer}
        )
    profiles_df = union_all(
        profile_columns(warehouse.read(namespace, model.name)).selectExpr(
            f"'{model.name}' AS model",
            "column_name",
            f"'{model.materialization}' AS materialization",
            "* EXCEPT (column_name)",
        )
        for layer in MODEL_LAYERS
        for model in layer
    )
    return warehouse.replace(namespace, "data_dictionary", profiles_df)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts per column, plus the range of dates, in one scan.

    Amounts and ratios are measures rather than dimensions, so they get no distinct count.
    """
    metadata = {
        "column_name": df.columns,
        "is_measure": [
            isinstance(field.dataType, FractionalType) for field in df.schema
        ],
        "is_date": [isinstance(field.dataType, DateType) for field in df.schema],
    }
    metadata_cols = {
        name: lit(values)[F.col("position") - 1] for name, values in metadata.items()
    }
    # Add a zero-count group per column so that an empty table still lists every column.
    empty_groups = [(position + 1, True, 0) for position in range(len(df.columns))]
    empty_groups_df = create_literal_df(df.sparkSession, empty_groups, _GROUP_SCHEMA)
    unpivoted_df = _unpivot_columns(df)
    value_counts_df = union_all(
        [unpivoted_df.groupBy(unpivoted_df.columns).count(), empty_groups_df]
    )
    agg_exprs = exprs(
        row_count="sum(count)",
        null_rows="sum(count) FILTER (WHERE is_null)",
        distinct_values="count_if(NOT is_null)",
        lowest="min(number) FILTER (WHERE NOT is_null)",
        highest="max(number) FILTER (WHERE NOT is_null)",
    )
    stats_df = (
        value_counts_df.groupBy("position").agg(*agg_exprs).withColumns(metadata_cols)
    )
    return stats_df.selectExpr(
        "column_name",
        "position",
        "row_count",
        "null_rows",
        "if(is_measure, NULL, distinct_values) AS distinct_values",
        "date_from_unix_date(int(if(is_date, lowest, NULL))) AS first_day",
        "date_from_unix_date(int(if(is_date, highest, NULL))) AS last_day",
    )


def _unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot to one row per value: its column `position`, `is_null`, and typed value columns.

    Multiple `count(DISTINCT)` aggregates would instead expand each row into copies as wide as all
    columns and counts. Unused value columns hold defaults, which Spark groups faster than nulls.
    """
    value_exprs = [_slot_value_sql(field) for field in df.schema]
    defaults = {col: "NULL" for sql_by_col in value_exprs for col in sql_by_col} | {
        "text": "''",
        "number": "0L",
    }
    output_cols = ["position", "is_null", *defaults]
    wide_cols, column_groups = [], []
    for position, (name, sql_by_col) in enumerate(
        zip(df.columns, value_exprs, strict=True), start=1
    ):
        coalesced = (
            f"coalesce({sql_by_col.get(col, default)}, {default})"
            for col, default in defaults.items()
        )
        aliases = [f"{col}_{position}" for col in output_cols]
        aliased_exprs = zip(
            [str(position), f"{name} IS NULL", *coalesced], aliases, strict=True
        )
        wide_cols += [F.expr(expr).alias(alias) for expr, alias in aliased_exprs]
        column_groups.append(f"({', '.join(aliases)})")
    select_list = ", ".join(output_cols)
    unpivot_clause = f"UNPIVOT INCLUDE NULLS (({select_list}) FOR origin IN ({', '.join(column_groups)}))"
    query = f"SELECT {select_list} FROM {{wide}} {unpivot_clause}"
    return df.sparkSession.sql(query, wide=df.select(wide_cols))


def _slot_value_sql(field: StructField) -> dict[str, str]:
    """Return lossless SQL for a field, keyed by its target value column. Empty for measures."""
    name, data_type = field.name, field.dataType
    if isinstance(data_type, FractionalType):
        return {}
    if isinstance(data_type, DateType):
        return {"number": f"bigint(unix_date({name}))"}
    if isinstance(data_type, IntegralType | BooleanType):
        return {"number": f"bigint({name})"}
    return {"text" if data_type == StringType() else f"own_{name}": name}
