"""Predicting from a customer's first order alone whether they return and what they will be worth.

Customers are split by the date of that order, so that a model is tested on people who came after
all those that it learned from. Each fit adds a version at the model's path, and `score_*` applies
the latest to any rows with `first_order_revenue` and `acquisition_channel`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, expr, when

from spendtrace.functions.channels import CHANNELS
from spendtrace.functions.columns import clip, exprs
from spendtrace.functions.frames import union_all
from spendtrace.operators.customer_value import early_outcomes
from spendtrace.session import create_literal_df
from spendtrace.storage.files import COMMIT_MARKER, VersionedFolder
from spendtrace.storage.scratch import materialize

Model = GeneralizedLinearRegressionModel

# Customer ids under which many unrelated people check out.
SHARED_CUSTOMER_IDS = ("guest",)

_FIRST_ORDER_REVENUE_SQL = "double(coalesce(first_order_revenue, 0))"
# Like a logarithm, but defined for refunds too, in steps of about 1%.
_ORDER_SIZE_SQL = f"(rint(asinh({_FIRST_ORDER_REVENUE_SQL}) * 100) / 100)"
_INDICATOR_FEATURES = (
    f"double({_FIRST_ORDER_REVENUE_SQL} <= 0)",
    *(f"double(acquisition_channel <=> '{channel}')" for channel in CHANNELS[1:]),
)

_PROBABILITY_EPSILON = 1e-6
_RIDGE_PENALTY = 1e-3
# A few trade accounts are worth thousands of ordinary customers. Labels are clipped to these
# quantiles so that the fit isn't about them.
_LABEL_QUANTILES = [0.002, 0.998]


@dataclass(frozen=True)
class TimeSplit:
    """Customers are 'train' before the first date, 'test' before the second, and else 'score'."""

    test_from: date
    score_from: date

    def assign(self, customers: DataFrame) -> DataFrame:
        """The customers with their `split`."""
        first = col("first_order_date")
        split = when(first < self.test_from, "train").when(
            first < self.score_from, "test"
        )
        return customers.withColumn("split", split.otherwise("score"))


def repeat_propensity(
    orders: DataFrame, split: TimeSplit, model_path: str, days: int = 90
) -> DataFrame:
    """Each customer's probability of buying again within the days, by logistic regression."""
    customers = materialize(split.assign(early_outcomes(orders, days)), "outcomes")
    training = customers.filter("split = 'train'").selectExpr(
        "*", "double(repeated) AS label"
    )
    # The features take few distinct values. Counting those first means that the solver's passes
    # run over a table whose size doesn't depend on the number of customers.
    tallies = (
        _add_smoothing_rows(training)
        .groupBy("label", _build_features(_ORDER_SIZE_SQL).alias("x"))
        .count()
    )
    examples = tallies.withColumn("features", array_to_vector("x")).orderBy(
        "label", "x"
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, weightCol="count"
    )
    model = estimator.fit(materialize(examples, "examples"))
    model.save(_versions(model_path).new())
    return score_propensity(customers, model).select(
        "customer_id",
        "split",
        _label_if_observed("repeated").alias("repeated"),
        "probability",
    )


def score_propensity(customers: DataFrame, model: Model | str) -> DataFrame:
    """The customers with their `probability` under a model, or under the one stored at a path."""
    chance = 1 / (1 + exp(-_linear_predictor(model, _ORDER_SIZE_SQL)))
    certain = 1 - _PROBABILITY_EPSILON
    return customers.withColumn(
        "probability", clip(chance, _PROBABILITY_EPSILON, certain)
    )


def value_prediction(
    orders: DataFrame,
    split: TimeSplit,
    model_path: str,
    days: int = 180,
    shared_ids: Sequence[str] = SHARED_CUSTOMER_IDS,
) -> DataFrame:
    """Each customer's expected revenue over the days: the first order, plus a fit of the rest."""
    customers = materialize(split.assign(early_outcomes(orders, days)), "outcomes")
    people = customers.filter(
        (col("split") == "train") & ~col("customer_id").isin(*shared_ids)
    )
    training = _add_smoothing_rows(
        people.selectExpr("*", f"double(value) - {_FIRST_ORDER_REVENUE_SQL} AS label")
    )
    low, high = training.approxQuantile("label", _LABEL_QUANTILES, 1e-4)
    examples = training.withColumns(
        {
            "label": clip("label", low, high),
            "features": array_to_vector(_build_features(_FIRST_ORDER_REVENUE_SQL)),
        }
    )
    model = GeneralizedLinearRegression(family="gaussian", regParam=_RIDGE_PENALTY).fit(
        examples
    )
    model.save(_versions(model_path).new())
    return score_value(customers, model).select(
        "customer_id",
        "acquisition_channel",
        "split",
        _label_if_observed("value").alias("actual_value"),
        "predicted_value",
    )


def score_value(customers: DataFrame, model: Model | str) -> DataFrame:
    """The customers with their `predicted_value` under a model, or the one stored at a path."""
    predicted = expr(_FIRST_ORDER_REVENUE_SQL) + _linear_predictor(
        model, _FIRST_ORDER_REVENUE_SQL
    )
    return customers.withColumn("predicted_value", predicted)


def _versions(model_path: str) -> VersionedFolder:
    # A model writes its coefficients last.
    return VersionedFolder(
        SparkSession.active(), model_path, marker=f"data/{COMMIT_MARKER}"
    )


def _build_features(order_size: str) -> Column:
    return array(*exprs(order_size, *_INDICATOR_FEATURES))


def _linear_predictor(model: Model | str, order_size: str) -> Column:
    """The model's weighted sum as plain arithmetic, which needs no vector per row."""
    fitted = Model.load(_versions(model).current()) if isinstance(model, str) else model
    weights = [fitted.intercept, *fitted.coefficients.toArray().tolist()]
    terms = zip(weights, ["1", order_size, *_INDICATOR_FEATURES], strict=True)
    return expr(" + ".join(f"{weight!r}D * {feature}" for weight, feature in terms))


def _add_smoothing_rows(training: DataFrame) -> DataFrame:
    """Add-one smoothing, which keeps a fit defined with one-sided history, or with none."""
    prior = create_literal_df(training.sparkSession, [(0.0,), (1.0,)], "label double")
    return union_all([training, prior])


def _label_if_observed(outcome: str) -> Column:
    return expr(f"if(split != 'score', {outcome}, NULL)")
