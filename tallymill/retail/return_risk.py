"""Predict an order's return probability from features available at order time."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.parsing import to_boolean
from tallymill.models.likelihood import LikelihoodModel, fit_likelihood
from tallymill.plans.reports import Reports
from tallymill.retail.commerce import load_data, parse_dates
from tallymill.sources.files import Source


def _features() -> dict[str, Column]:
    discount = F.col("discount_rate")
    return {
        "category": F.col("category"),
        "channel": F.col("channel"),
        "discount_tenth": F.when(discount.between(0, 1), F.floor(discount * 10)),
    }


def fit_return_model(orders: DataFrame) -> LikelihoodModel:
    """Fit the model on orders whose `returned` label is `Y` or `N`."""
    return fit_likelihood(orders, _features(), to_boolean("returned"))


def score_later_orders(orders: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predict `return_probability` for orders on or after `cutoff`, training on earlier orders."""
    order_date = F.col("order_date")
    model = fit_return_model(orders.filter(order_date < cutoff))
    return model.score(orders.filter(order_date >= cutoff), "return_probability")


def run(
    spark: SparkSession, orders: Source, *, cutoff: dt.date = dt.date(2025, 9, 1)
) -> Reports:
    """Train a return risk model on orders before `cutoff` and score orders on or after it."""
    parsed_df = parse_dates(load_data(spark, orders))
    return Reports(scored_orders=lambda: score_later_orders(parsed_df, cutoff))
