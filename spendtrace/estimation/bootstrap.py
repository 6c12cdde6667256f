"""Confidence intervals for customer value, using a Poisson bootstrap over customer buckets.

Follows Chamandy, Muralidharan, Najmi and Naidu, "Estimating uncertainty for massive data streams"
(2012). Sampling with replacement would require colocating all of a channel's data, so each unit
instead gets a Poisson(1) weight in each resample. The units are hash buckets of customers, which
preserve the sampling variance and make the resampling cost independent of data size.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff

from spendtrace.functions.amounts import safe_divide, null_safe_sums
from spendtrace.functions.columns import exprs
from spendtrace.operators.customer_value import early_outcomes

_NUM_BUCKETS = 2048
_DRAW_RANGE = 2**32
# Larger weights are too improbable to occur with 32-bit draws.
_MAX_WEIGHT = 12


def bootstrap_ltv_intervals(
    orders: DataFrame, days: int = 180, num_resamples: int = 250, seed: int = 0
) -> DataFrame:
    """Return mean customer value and its 95% confidence interval per acquisition channel.

    Value covers each customer's first `days` days, and only customers observed for that full
    window are included. Buckets and weights are hash-based and sums are exact, so results are
    deterministic across retries and reruns.
    """
    observed_days = datediff(
        orders.agg(F.max("order_date")).scalar(), "first_order_date"
    )
    bucket_sql = f"pmod(xxhash64({seed:d}, customer_id), {_NUM_BUCKETS})"
    bucket_totals = (
        early_outcomes(orders, days)
        .filter(observed_days >= days)
        .groupBy(*exprs("acquisition_channel", bucket=bucket_sql))
        .agg(*null_safe_sums("value", customers="1"))
    )
    # Resample 0 is the original, unweighted sample.
    draw_sql = f"pmod(xxhash64({seed:d}, acquisition_channel, bucket, resample), {_DRAW_RANGE})"
    resample_means = (
        bucket_totals.selectExpr(
            "*", f"explode(sequence(0, {num_resamples:d})) AS resample"
        )
        .selectExpr("*", f"{draw_sql} AS draw")
        .selectExpr(
            "*", f"if(resample = 0, 1, {_poisson_weight_sql('draw')}) AS weight"
        )
        .groupBy("acquisition_channel", "resample")
        .agg(*null_safe_sums(customers="weight * customers", value="weight * value"))
        .withColumn("mean", safe_divide("value", "customers"))
    )
    summary_exprs = exprs(
        customers="min_by(customers, resample)",
        mean_value="min_by(mean, resample)",
        standard_error="round(stddev(mean) FILTER (WHERE resample > 0), 8)",
        low="percentile(mean, 0.025) FILTER (WHERE resample > 0)",
        high="percentile(mean, 0.975) FILTER (WHERE resample > 0)",
    )
    return resample_means.groupBy("acquisition_channel").agg(*summary_exprs)


def _poisson_weight_sql(draw_col: str) -> str:
    """Return SQL that maps a uniform draw to a Poisson(1) count using the inverse CDF."""
    probabilities = (
        math.exp(-1) / math.factorial(count) for count in range(_MAX_WEIGHT)
    )
    thresholds = (round(cdf * _DRAW_RANGE) for cdf in accumulate(probabilities))
    return " + ".join(f"int({draw_col} >= {threshold})" for threshold in thresholds)
