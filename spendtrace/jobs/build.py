"""Build, publish and validate the models derived from the raw tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendtrace.operators import quality, staging, views
from spendtrace.operators.channel_marts import blended_daily, channel_daily
from spendtrace.operators.cohorts import cohort_ltv
from spendtrace.operators.quality import Models
from spendtrace.session import run_concurrently, create_literal_df
from spendtrace.sources.tables import SCHEMAS, conform_to_schema, read_table, table_path
from spendtrace.storage.warehouse import ANALYTICS, RAW, Relation, View, Warehouse

VIEW, TABLE = "view", "table"
PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

_INPUT_TABLES = {
    "meta_ads_daily": "meta_ads_daily",
    "google_ads_daily": "google_ads_daily",
    "orders": "shop_orders",
}
_MODEL_RESULTS_SCHEMA = "model string, materialization string, status string, row_count bigint, failed_checks int"
_CHECK_RESULTS_SCHEMA = "model string, check_name string, column_name string, failures bigint, passed boolean"


@dataclass(frozen=True)
class RawTables:
    """The three raw tables that all models derive from, keyed by warehouse table name."""

    relations: Mapping[str, Relation]

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        """Read the raw tables from a data folder."""

        def read_relation(table: str) -> Relation:
            df = read_table(spark, data_dir, table)
            return Relation.of_files(df, table_path(data_dir, table))

        return cls(
            {name: read_relation(table) for name, table in _INPUT_TABLES.items()}
        )

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse, namespace: str = RAW) -> "RawTables":
        """Read the raw tables from a warehouse namespace. Raises if a column is missing."""

        def read_relation(name: str) -> Relation:
            relation = warehouse.relation(namespace, name)
            return Relation(
                conform_to_schema(relation.rows, SCHEMAS[_INPUT_TABLES[name]]),
                relation.name,
            )

        return cls({name: read_relation(name) for name in _INPUT_TABLES})

    def rows(self) -> Models:
        """Return the DataFrame of each raw table."""
        return {name: relation.rows for name, relation in self.relations.items()}

    def staged(self, *passthrough_cols: str) -> Models:
        """Return the DataFrames of the three staging models."""
        raw = self.rows()
        return {
            "stage_meta_ads": staging.stage_meta_ads(
                raw["meta_ads_daily"], *passthrough_cols
            ),
            "stage_google_ads": staging.stage_google_ads(
                raw["google_ads_daily"], *passthrough_cols
            ),
            "stage_orders": staging.stage_orders(raw["orders"], *passthrough_cols),
        }

    def views(self) -> Mapping[str, View]:
        """Return the view definitions of the three staging models."""
        raw = self.relations
        return {
            "stage_meta_ads": View(
                views.STAGE_META_ADS, {"loaded": raw["meta_ads_daily"]}
            ),
            "stage_google_ads": View(
                views.STAGE_GOOGLE_ADS, {"loaded": raw["google_ads_daily"]}
            ),
            "stage_orders": View(views.STAGE_ORDERS, {"loaded": raw["orders"]}),
        }


@dataclass(frozen=True)
class Model:
    """A named relation, its definition, and the upstream models that must pass before it builds."""

    name: str
    materialization: str
    needs: tuple[str, ...] = ()
    # For a view, SQL over its upstream models; for a table, a function returning its DataFrame.
    # None for the staging views, which are passed in to each build.
    definition: str | Callable[[Models], DataFrame] | None = None


# Models within a layer are independent. The marts are consistent with customer_orders and wait for
# it to pass, but aggregate the staged orders directly because none needs order sequence numbers.
MODEL_LAYERS = (
    (
        Model("stage_meta_ads", VIEW),
        Model("stage_google_ads", VIEW),
        Model("stage_orders", VIEW),
    ),
    (
        Model(
            "ad_spend_unioned",
            VIEW,
            ("stage_meta_ads", "stage_google_ads"),
            views.AD_SPEND_UNIONED,
        ),
        Model("customer_orders", VIEW, ("stage_orders",), views.CUSTOMER_ORDERS),
    ),
    (
        Model(
            "channel_daily",
            TABLE,
            ("ad_spend_unioned", "customer_orders"),
            lambda models: channel_daily(
                models["ad_spend_unioned"], models["stage_orders"]
            ),
        ),
        Model(
            "cohort_ltv",
            TABLE,
            ("customer_orders",),
            lambda models: cohort_ltv(models["stage_orders"]),
        ),
    ),
    (
        Model(
            "blended_daily",
            TABLE,
            ("channel_daily",),
            lambda models: blended_daily(models["channel_daily"]),
        ),
    ),
)


class ModelPublisher:
    """Publishes models to a namespace, resolving dependencies from those it already published."""

    def __init__(
        self, staging_views: Mapping[str, View], warehouse: Warehouse, namespace: str
    ):
        self._staged = staging_views
        self._warehouse = warehouse
        self._namespace = namespace
        self._views: dict[str, Relation] = {}
        self.models: dict[str, DataFrame] = {}

    def publish(self, model: Model) -> None:
        """Create the model's view or overwrite its table, and add its DataFrame to `models`."""
        name = model.name
        if model.materialization == TABLE:
            df = model.definition(self.models)
            self.models[name] = self._warehouse.replace(self._namespace, name, df)
        else:
            inputs = {upstream: self._views[upstream] for upstream in model.needs}
            view = (
                View(model.definition, inputs)
                if model.definition
                else self._staged[name]
            )
            self._views[name] = self._warehouse.publish_view(
                self._namespace, name, view
            )
            self.models[name] = self._views[name].rows


@dataclass(frozen=True)
class ModelResult:
    """The result of building one model. `rows` is None if it was skipped."""

    model: Model
    rows: DataFrame | None = None
    row_count: int | None = None
    # Failure counts keyed by (check name, column).
    failures: Mapping[tuple[str, str], int] = field(default_factory=dict)

    @property
    def failed_checks(self) -> int | None:
        """The number of this model's checks that failed, or None if it was skipped."""
        return (
            None
            if self.rows is None
            else sum(count > 0 for count in self.failures.values())
        )

    @property
    def status(self) -> str:
        """The build status: passed, failed or skipped."""
        if self.rows is None:
            return SKIPPED
        return FAILED if self.failed_checks else PASSED


class BuildFailedError(RuntimeError):
    """Raised when at least one model fails a data quality check."""


@dataclass(frozen=True)
class BuildResult:
    """The result of each model, keyed by name, and the persisted summary table."""

    outcomes: Mapping[str, ModelResult]
    summary: DataFrame

    def built(self) -> Models:
        """Return the models that this build published, whether or not they passed."""
        return {name: r.rows for name, r in self.outcomes.items() if r.rows is not None}

    def raise_on_failure(self) -> None:
        """Raise `BuildFailedError`, listing the failed checks, unless every model passed."""
        messages = [
            f"{name}: {check}({column}) has {count} failures"
            for name, result in self.outcomes.items()
            for (check, column), count in result.failures.items()
            if count
        ]
        if messages:
            raise BuildFailedError("; ".join(messages))


def build_models(
    staging_views: Mapping[str, View], warehouse: Warehouse, namespace: str = ANALYTICS
) -> BuildResult:
    """Publish and validate the staging models and all downstream models.

    A model that fails a check is still published, but its downstream models are skipped and left
    unchanged. The results overwrite the `model_results` and `check_results` tables.
    """
    publisher = ModelPublisher(staging_views, warehouse, namespace)
    results: dict[str, ModelResult] = {}

    def build_model(model: Model) -> ModelResult:
        if any(results[upstream].status != PASSED for upstream in model.needs):
            return ModelResult(model)
        publisher.publish(model)
        if model.name == "stage_orders":
            publisher.models.update(quality.order_totals(publisher.models[model.name]))
        return _run_model_checks(model, publisher.models, results)

    for layer in MODEL_LAYERS:
        results.update(
            run_concurrently(
                warehouse.spark, {m.name: partial(build_model, m) for m in layer}
            )
        )
    return BuildResult(results, _write_build_results(results, warehouse, namespace))


def _run_model_checks(
    model: Model, models: Models, results: Mapping[str, ModelResult]
) -> ModelResult:
    df = models[model.name]
    if model.name not in quality.EXPECTATIONS:
        # Models without checks preserve every upstream row, so the upstream counts can be summed.
        return ModelResult(
            model, df, sum(results[upstream].row_count for upstream in model.needs)
        )
    check_rows = quality.check_model(model.name, models).collect()
    failures = {(row.check_name, row.column_name): row.failures for row in check_rows}
    return ModelResult(model, df, check_rows[0].row_count, failures)


def _write_build_results(
    results: Mapping[str, ModelResult], warehouse: Warehouse, namespace: str
) -> DataFrame:
    """Write `check_results` (null for skipped checks) and `model_results`; return the latter."""
    check_rows = []
    for name, expectations in quality.EXPECTATIONS.items():
        for check in expectations.checks():
            failures = results[name].failures.get(check)
            check_rows.append(
                (name, *check, failures, None if failures is None else failures == 0)
            )
    model_rows = [
        (name, r.model.materialization, r.status, r.row_count, r.failed_checks)
        for name, r in results.items()
    ]
    spark = warehouse.spark
    tables = {
        "check_results": create_literal_df(
            spark, check_rows, _CHECK_RESULTS_SCHEMA
        ).coalesce(1),
        "model_results": create_literal_df(
            spark, model_rows, _MODEL_RESULTS_SCHEMA
        ).coalesce(1),
    }
    return warehouse.replace_all(namespace, tables)["model_results"]
