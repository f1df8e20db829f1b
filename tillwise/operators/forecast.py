"""Forecasts of unit sales per product, by the method that did best on earlier periods.

Sales are summed per product over periods of equal length, counted back from the latest day.
A product sells a few units a period, so its last period alone is a poor guide; how far back to
look, and whether a mean or a median serves better, is decided by the errors over all products.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD_DAYS = 28
#: A year of periods to look back on, and the one that the forecast is tested on.
PERIODS = 14
#: The methods are compared on so many periods.
TRIALS = 3


def _mean(periods: int) -> Callable[[Column], Column]:
    def forecast(history: Column) -> Column:
        recent = F.slice(history, 1, periods)
        return F.aggregate(recent, F.lit(0.0), lambda total, units: total + units) / F.size(recent)

    return forecast


def _median(periods: int) -> Callable[[Column], Column]:
    def forecast(history: Column) -> Column:
        ordered = F.array_sort(F.slice(history, 1, periods))
        last = F.size(ordered) - 1
        return (F.get(ordered, F.floor(last / 2).cast("int")) + F.get(ordered, F.ceil(last / 2).cast("int"))) / 2

    return forecast


#: Each turns a product's units per period, latest first, into those of the next period.
METHODS = {"last": _mean(1)} | {f"{name} of {n}": of(n) for n in (3, 6, 13) for name, of in (("mean", _mean), ("median", _median))}


def units_by_period(products: DataFrame, daily_units: DataFrame, latest: date | None) -> DataFrame:
    """``product_id`` of every product and ``units``: its sales per period, the latest first."""
    period = F.floor(F.datediff(F.lit(latest).cast("date"), "txn_date") / PERIOD_DAYS)
    sums = (F.coalesce(F.sum(F.when(period == n, F.col("units"))), F.lit(0)).cast("long") for n in range(PERIODS))
    sold = daily_units.groupBy("product_id").agg(F.array(*sums).alias("units"))
    none = F.array_repeat(F.lit(0).cast("long"), PERIODS)
    return products.select("product_id").join(sold, "product_id", "left").withColumn("units", F.coalesce("units", none))


def _history(after: int, known: int) -> Column:
    """The periods before number ``after`` that lie within the time of the sales; the one before it at least."""
    return F.slice("units", after + 2, max(1, known - after - 1))


def best_method(units: DataFrame, start: int, known: int) -> str:
    """The method with the least total error on the latest periods from number ``start`` on.

    ``known``: how many periods the sales cover. Where these leave nothing to compare, ``last``.
    """
    trials = range(start, min(start + TRIALS, known - 1))
    if not trials:
        return "last"
    errors = {
        name: sum((F.abs(forecast(_history(n, known)) - F.get("units", F.lit(n))) for n in trials), F.lit(0.0)) for name, forecast in METHODS.items()
    }
    totals = units.agg(*(F.sum(error).alias(name) for name, error in errors.items())).first().asDict()  # one row
    return min(METHODS, key=lambda name: totals[name] or 0.0)


def demand_forecast(units: DataFrame, known: int) -> DataFrame:
    """Per product: units of the latest period, their forecast from earlier ones, and the next period's forecast.

    ``units`` comes from ``units_by_period`` and is read three times.
    """
    tested, current = METHODS[best_method(units, 1, known)], METHODS[best_method(units, 0, known)]
    return units.select(
        "product_id",
        F.get("units", F.lit(0)).alias("actual_units"),
        tested(_history(0, known)).cast("double").alias("backtest_units"),
        current(_history(-1, known)).cast("double").alias("next_units"),
    )
