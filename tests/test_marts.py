"""Backtest, forecast and segment moves against plain versions; marts worked out by hand."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import baskets, customer_value, demand, migration, restatement
from salesmart.plans.silver import SALES_COLUMNS, clean_sales
from salesmart.sources.schemas import RAW_SCHEMAS
from tests.compare import normalized
from tests.test_scenario import day, shop

FACT = "customer_key long, order_number string, order_date date, sales_amount decimal(10,2)"


@pytest.fixture(scope="module")
def sales_rows():
    """Made-up customers of whom some come back often and some hardly ever."""
    draw = random.Random(5)
    rows = [(1, "A", dt.date(2020, 1, 1), 5.0), (None, "N", dt.date(2020, 5, 1), 5.0), (1, "B", None, 5.0)]
    for customer in range(60):
        date = dt.date(2020, 1, 1) + dt.timedelta(draw.randrange(300))
        while date < dt.date(2021, 12, 31):
            rows.append((customer, f"O{len(rows)}", date, float(draw.randrange(1, 50))))
            date += dt.timedelta(1 + int(draw.expovariate(1 / (30 if customer % 2 else 200))))
    return [(c, o, d, None if a is None else round(a, 2)) for c, o, d, a in rows]


def _fact(spark, rows):
    return spark.createDataFrame(rows, FACT.replace("decimal(10,2)", "double")).withColumn("sales_amount", _money("sales_amount"))


def _money(name):
    return F.col(name).cast("decimal(10,2)")


def test_one_large_order_is_dealt_out(spark):
    rows = [("big", f"p{i}") for i in range(30)] + [("BIG", "P1"), ("small", "p1"), ("small", "p2"), (None, "p1"), ("small", None)]
    sales = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string")
    found = {(r[0], r[1]): tuple(r)[2:] for r in baskets.products_bought_together(sales, part=4).collect()}
    assert len(found) == 30 * 29 / 2
    assert found["P1", "P2"] == (2, 2, 2, 1.0, 1.0, 1.0)
    assert found["P1", "P3"] == (1, 2, 1, 0.5, 1.0, 1.0)


def test_late_and_corrected_lines_restate_a_month(spark):
    def line(order, ordered, amount, landed):
        values = {"sls_ord_num": order, "sls_prd_key": "p", "sls_order_dt": ordered and day(ordered), "sls_sales": amount, "load_ts": dt.datetime.fromisoformat(landed)}
        return tuple(values.get(c) for c in [*SALES_COLUMNS, "load_ts"])

    rows = [
        line("a", "2024-01-05", 10, "2024-01-06"),
        line("A", "2024-01-05", 12, "2024-03-01"),  # corrected in March
        line("b", "2024-01-31", 5, "2024-02-01"),  # landed after the close
        line("b", "2024-01-31", 5, "2024-02-01"),  # a repeat
        line("c", "2024-02-10", None, "2024-02-11"),
        line("d", None, 7, "2024-02-11"),
        line("e", "2024-01-20", 3, "2024-01-21"),
        line("e", "2024-02-20", 3, "2024-04-21"),  # the order date itself was wrong
    ]
    kinds = "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, load_ts timestamp_ntz"
    sales = spark.createDataFrame(rows, kinds).withColumn("sls_sales", _money("sls_sales"))
    found = [(r[0].month, r[1].month, *map(lambda x: x if x is None else int(x), r[2:])) for r in restatement.monthly_sales_restatement(sales).collect()]
    assert sorted(found, key=lambda r: r[:2]) == [
        (1, 1, 2, 13, 0), (1, 2, 3, 18, 5), (1, 3, 3, 20, 7), (1, 4, 2, 17, 4),
        (2, 2, 1, None, None), (2, 3, 1, None, None), (2, 4, 2, 3, None),
    ]


def test_forecast_sees_nothing_of_the_tested_months(spark):
    sold = [("x", dt.date(2023 + m // 12, m % 12 + 1, 3), 6) for m in range(9, 21)] + [("X", dt.date(2024, 12, 1), 12), ("y", dt.date(2024, 11, 1), None)]
    sales = spark.createDataFrame(sold, "sls_prd_key string, sls_order_dt date, sls_quantity int")
    products = spark.createDataFrame([("x", None), ("X", None), ("z", None), ("y", dt.date(2020, 1, 1)), ("", None)], "prd_key string, prd_end_dt date")
    found = {(r[0], str(r[1])[:7]): (r[2], r[3]) for r in demand.product_demand_forecast(sales, products).collect()}
    assert len(found) == 12
    assert found["X", "2024-10"] == (0, 6.0) and found["X", "2024-12"] == (12, 6.0)
    assert found["X", "2025-01"] == (None, (9 * 6 + 12) / 12)
    assert found["Z", "2024-12"] == (0, 0.0) and found["Z", "2025-03"] == (None, 0.0)


def test_every_customer_is_in_each_quarter(spark, sales_rows):
    moves = migration.rfm_segment_migration(_fact(spark, sales_rows)).collect()
    for end in {r.quarter_end for r in moves}:
        known = {c for c, _, d, _ in sales_rows if c is not None and d and d <= end}
        assert sum(r.customers for r in moves if r.quarter_end == end) == len(known)
    spent = sum(a for c, _, d, a in sales_rows if c is not None and d)
    assert float(sum(r.sales for r in moves)) == pytest.approx(spent)


#: Expected rows over the small shop of the scenario, reporting date 2026-01-01.
MARTS = {
    "crm_erp_customer_conflicts": [("AW001", 1, 1, 1, True, 1), ("AW003", 1, 1, 0, False, 0)],
    "products_bought_together": [("BK-R9", "HL-U1", 1, 1, 4, 1.0, 0.25, 1.25)],
}


@pytest.mark.parametrize("name", MARTS)
def test_marts_of_the_small_shop(spark, shop, name):
    assert normalized(getattr(jobs, name)(spark, shop).collect()) == normalized(MARTS[name])


def test_value_forecast_beats_repeating_the_year_and_ignores_the_tested_one(spark):
    # Made-up customers who spend about the same every year, by chance more or less.
    draw, rows, last = random.Random(3), [], dt.date(2024, 6, 30)
    for customer in range(150):
        for years in range(5):
            for i in range(draw.randrange(0, 4)):
                rows.append((customer, f"{customer}-{years}-{i}", last - dt.timedelta(365 * years + draw.randrange(365)), float(draw.randrange(1, 50) + customer)))
    rows += [(999, "new", last, 80.0), (998, "unpriced", last, None), (None, "N", last, 5.0), (1, "undated", None, 5.0)]
    found = {r.customer_key: r for r in customer_value.customer_value_forecast(_fact(spark, rows)).collect()}
    spent = lambda c, ago: sum(a or 0 for k, _, d, a in rows if k == c and d and (last - d).days // 365 == ago)
    known = {c for c, _, d, _ in rows if c is not None and d}
    assert set(found) == known
    assert all(float(r.sales_last_year) == spent(c, 0) and r.forecast_next_year >= 0 for c, r in found.items())
    tested = {c: r.predicted_last_year for c, r in found.items() if r.predicted_last_year is not None}
    assert 999 not in tested and 998 not in tested
    assert sum((p - spent(c, 0)) ** 2 for c, p in tested.items()) < sum((spent(c, 1) - spent(c, 0)) ** 2 for c in tested)
    later = [(c, o, d, a if a is None or not d or (last - d).days >= 365 else a * 9) for c, o, d, a in rows]
    changed = {r.customer_key: r.predicted_last_year for r in customer_value.customer_value_forecast(_fact(spark, later)).collect()}
    assert {c: p for c, p in changed.items() if p is not None} == pytest.approx(tested)


def test_value_forecast_of_a_short_history_repeats_it(spark):
    rows = [(1, "A", day("2024-01-01"), 5.0), (1, "B", day("2024-02-01"), 2.0)]
    found = customer_value.customer_value_forecast(_fact(spark, rows)).collect()
    assert [tuple(r) for r in found] == [(1, 7, None, 7.0)]
    assert customer_value.customer_value_forecast(_fact(spark, rows).where("false")).count() == 0


def test_known_lines_are_not_moved_again(spark):
    made_up = ("SO1", "BK-1", "11", "20250301", "20250305", "20250310", "10", "1", "10", dt.datetime(2025, 3, 1))
    lines = clean_sales(spark.createDataFrame([made_up], RAW_SCHEMAS["crm_sales_details"]), keep_load_ts=True)
    plan = restatement.line_versions(lines.hint("merge"))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("SortMergeJoin") < plan.index("Exchange")
