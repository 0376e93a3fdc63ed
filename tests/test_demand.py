"""Forecasts beat the guess that a month sells what the last one did, and never look ahead."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seed import AS_OF, rows, seed
from shopflow.operators.demand import forecast_demand
from shopflow.operators.reports import recent_fulfilled_units
from shopflow.plans.jobs import FORECAST_AS_OF
from shopflow.sources.tables import Tables


@pytest.mark.parametrize("as_of", [FORECAST_AS_OF, dt.datetime(2024, 10, 1)])
def test_forecast_beats_the_last_month(spark, sf001, as_of):
    t = Tables(spark, sf001)
    month = dt.timedelta(days=30)

    def units(start):
        orders = t["shop_orders"].where((F.col("order_date") >= F.lit(str(start))) & (F.col("order_date") < F.lit(str(start + month))))
        sold = recent_fulfilled_units(t["order_lines"], orders, F.lit("2000-01-01").cast("timestamp_ntz"))
        return {r["product_id"]: r["qty"] for r in sold.collect()}

    real, plain = units(as_of), units(as_of - month)
    forecast = {r["product_id"]: r["forecast"] for r in forecast_demand(t["products"], t["shop_orders"], t["order_lines"], as_of).collect()}
    error = lambda guess: sum(abs(guess.get(p, 0) - real.get(p, 0)) for p in forecast)
    assert error(forecast) < 0.9 * error(plain)


def test_later_orders_and_empty_books(spark):
    t = seed(spark)
    after = forecast_demand(t["products"], t["shop_orders"], t["order_lines"], AS_OF + dt.timedelta(days=1)).collect()
    assert len(after) == 5 and all(r["forecast"] > 0 for r in after)
    for orders in (t["shop_orders"], rows(spark, "shop_orders", [])):
        before = forecast_demand(t["products"], orders, t["order_lines"], AS_OF).collect()
        assert [r["forecast"] for r in before] == [0.0] * 5
