"""Campaign response curves and budget optimization under diminishing returns."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, lit, log

from spendtrace.functions.columns import clip, exprs
from spendtrace.operators.staging import CAMPAIGN_KEY
from spendtrace.storage.scratch import materialize

_SEARCH_SECTIONS = 128
_SEARCH_TOLERANCE = 1e-5


class _AllocationTrial(NamedTuple):
    """A candidate log marginal return for all campaigns and the total spend it implies."""

    log_return: float
    spend: float


def fit_response_curves(campaign_days: DataFrame, min_days: int = 14) -> DataFrame:
    """Fit value = exp(intercept) * spend ^ elasticity per campaign by log-log least squares."""
    fit_exprs = exprs(
        days="count(*)",
        mean_spend="double(sum(spend)) / count(*)",
        elasticity="regr_slope(ln(platform_conversion_value), ln(spend))",
        intercept="regr_intercept(ln(platform_conversion_value), ln(spend))",
        spend_varies="min(spend) < max(spend)",
    )
    valid_days = campaign_days.filter("spend > 0 AND platform_conversion_value > 0")
    curves = (
        valid_days.groupBy(*CAMPAIGN_KEY)
        .agg(*fit_exprs)
        .filter(f"days >= {min_days:d} AND spend_varies")
    )
    marginal_roas = col("elasticity") * expected_value("mean_spend") / col("mean_spend")
    return curves.drop("spend_varies").withColumn("marginal_roas", marginal_roas)


def expected_value(spend: Column | str) -> Column:
    """Return the daily value predicted by each row's response curve at the given spend."""
    return exp(col("intercept") + col("elasticity") * log(spend))


def allocate_budget(curves: DataFrame, max_change: float = 2.0) -> DataFrame:
    """Reallocate the current total daily spend across campaigns to maximize expected value.

    Only campaigns with diminishing returns are included, and none changes by more than a factor of
    `max_change`. At the optimum, all campaigns not at a bound have the same marginal return, so the
    search is over that single value and campaigns are never collected to the driver.
    """
    campaigns = materialize(
        curves.filter("elasticity > 0 AND elasticity < 1"), "curves"
    )
    proposed_spend = _optimize_spend(campaigns, max_change)
    return campaigns.select(
        *CAMPAIGN_KEY,
        col("mean_spend").alias("current_spend"),
        expected_value("mean_spend").alias("current_value"),
        proposed_spend.alias("proposed_spend"),
        expected_value(proposed_spend).alias("proposed_value"),
    )


def _optimize_spend(campaigns: DataFrame, max_change: float) -> Column:
    max_log_change = math.log(max_change)

    def spend_at(log_return: Column | float) -> Column:
        log_change = (log("marginal_roas") - log_return) / (1 - col("elasticity"))
        return col("mean_spend") * exp(
            clip(log_change, -max_log_change, max_log_change)
        )

    budget, min_log_return, max_log_return = campaigns.agg(
        F.sum("mean_spend"), log(F.min("marginal_roas")), log(F.max("marginal_roas"))
    ).first()
    if budget is None or max_log_change <= 0:
        return col("mean_spend")

    # Total spend falls as the target marginal return rises, so these two trials bracket the budget.
    over_budget = _AllocationTrial(min_log_return - max_log_change, budget * max_change)
    under_budget = _AllocationTrial(
        max_log_return + max_log_change, budget / max_change
    )
    while under_budget.log_return - over_budget.log_return > _SEARCH_TOLERANCE:
        grid = np.linspace(
            over_budget.log_return, under_budget.log_return, _SEARCH_SECTIONS + 1
        )[1:-1]
        by_trial = campaigns.withColumn("trial", explode(lit(grid))).groupBy("trial")
        spend_totals = by_trial.agg(F.sum(spend_at(col("trial")))).collect()
        trials = [over_budget, under_budget, *map(_AllocationTrial._make, spend_totals)]
        over_budget = max(trial for trial in trials if trial.spend >= budget)
        under_budget = min(
            trial for trial in trials if trial.log_return > over_budget.log_return
        )
    # Interpolate to match the budget exactly, then clip so rounding error can't violate a bound.
    weight = (budget - under_budget.spend) / (over_budget.spend - under_budget.spend)
    interpolated = weight * spend_at(over_budget.log_return) + (1 - weight) * spend_at(
        under_budget.log_return
    )
    return clip(
        interpolated, col("mean_spend") / max_change, col("mean_spend") * max_change
    )
