"""Demand forecasts: quality against a plain average, and nothing learned from the weeks that are forecast."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyho.plans.retail import demand_forecast
from tallyho.sources import read_table

FROM = dt.date(2022, 1, 3)


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01", "odd"])
def test_forecast_is_about_as_good_as_a_plain_average_or_better(spark, data_root, table_set):
    root = os.path.join(data_root, table_set)
    lines, details = read_table(spark, root, "basket_lines"), read_table(spark, root, "product_details")
    rows = demand_forecast(lines, details, FROM).collect()
    sold = {(p, w): (units, plain) for p, w, units, plain in duckdb.sql(f"""WITH l AS (SELECT prod_id, qty, CAST(date_trunc('week', start_txn_time) AS DATE) AS w FROM '{root}/basket_lines.parquet'),
        p AS (SELECT product_id, CAST(DATE '2022-01-03' + INTERVAL (7 * i) DAY AS DATE) AS w FROM '{root}/product_details.parquet', range(4) t(i))
        SELECT product_id, w, COALESCE((SELECT SUM(qty) FROM l WHERE prod_id = product_id AND l.w = p.w), 0),
               COALESCE((SELECT SUM(qty) FROM l WHERE prod_id = product_id AND l.w >= DATE '2021-11-08' AND l.w < DATE '2022-01-03'), 0) / 8 FROM p""").fetchall()}
    assert {(r["product_id"], r["week_start"]): r["actual_units"] for r in rows} == {key: units for key, (units, _) in sold.items()}
    assert all(r["forecast_units"] >= 0 for r in rows)
    missed = sum(abs(r["forecast_units"] - r["actual_units"]) for r in rows)
    assert missed <= 1.05 * sum(abs(float(plain) - float(units)) for units, plain in sold.values())

    blind = demand_forecast(lines.filter(F.col("start_txn_time") < F.lit(FROM)), details, FROM).collect()
    assert {(r["product_id"], r["week_start"], r["forecast_units"]) for r in blind} == {(r["product_id"], r["week_start"], r["forecast_units"]) for r in rows}


def test_products_without_sales_and_no_lines(spark, data_root):
    details = read_table(spark, os.path.join(data_root, "sf0.001"), "product_details")
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "basket_lines").filter("false")
    rows = demand_forecast(lines, details, FROM).collect()
    assert len(rows) == 4 * details.count() and {(r["forecast_units"], r["actual_units"]) for r in rows} == {(0.0, 0)}
