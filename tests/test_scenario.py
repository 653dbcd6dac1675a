"""A small shop worked out by hand: cleaned tables, star schema, reports and churn features.

The extracts are made up for the test.  They hold a repeated customer, a retired
product, an unknown category, and lines without a match or an order date.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest

from salesmart import jobs
from salesmart.plans import marts
from salesmart.sources.schemas import RAW_SCHEMAS
from tests.compare import normalized

LANDED = dt.datetime(2025, 12, 31)
EXTRACTS = {
    "crm_cust_info": [
        ("1", "AW001", "Anna", "Lee", "S", "F", "01-01-2019"),
        ("1", "AW001", " Ann ", "Lee", "M", "F", "01-01-2020"),
        ("2", "aw002", "Bob", "Ray", "S", "", "02-01-2020"),
        ("3", "AW003", "Cyd", "Poe", "x", "M", ""),
        (" ", "AW004", "No", "Id", "M", "M", "01-01-2020"),
    ],
    "crm_prd_info": [
        ("10", "AC-HE-HL-U1", "Helmet", "10", "S", "01-01-2018", ""),
        ("9", "BI-RB-BK-R9", "Old road bike", "400", "R", "01-01-2015", "31-12-2016"),
        ("11", "BI-RB-BK-R9", "Road bike", "500.5", "R", "01-01-2017", ""),
        ("12", "CL-XX-CAP", "Cap", "", "", "01-01-2019", ""),
    ],
    "crm_sales_details": [
        ("SO1", "BK-R9", "1", "20240110", "20240113", "20240120", "6000", "1", "6000", LANDED),
        ("SO1", "HL-U1", "1", "20240110", "20240113", "20240120", "", "2", "-20", LANDED),
        ("SO2", "HL-U1", "1", "20250215", "20250216", "20250225", "30", "1", "20", LANDED),
        ("SO3", "hl-u1", "2", "20251201", "20251205", "20251210", "20", "1", "20", LANDED),
        ("SO4", "NOPE", "99", "20251205", "20251206", "20251215", "10", "1", "10", LANDED),
        ("SO5", "HL-U1", "2", "0", "20251212", "20251220", "20", "1", "20", LANDED),
    ],
    "erp_cust_az12": [("NASAW001", "05-06-1990", "M"), ("AW002", "07-08-2005", "Male"), ("AW003", "01-01-2030", "")],
    "erp_loc_a101": [("AW-001", "DE"), ("AW-002", "usa")],
    "erp_px_cat_g1v2": [("AC_HE", "Accessories", "Helmets", "Yes"), ("BI_RB", "Bikes", "Road Bikes", "No")],
}


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


#: Expected rows for reporting date 2026-01-01
EXPECTED = {
    "clean_customers": [
        (1, "AW001", "Ann", "Lee", "Married", "Female", day("2020-01-01")),
        (2, "aw002", "Bob", "Ray", "Single", "N/A", day("2020-01-02")),
        (3, "AW003", "Cyd", "Poe", "N/A", "Male", None),
    ],
    "clean_demographics": [("AW001", day("1990-06-05"), "Male"), ("AW002", day("2005-08-07"), "Male"), ("AW003", None, "N/A")],
    "clean_locations": [("AW001", "Germany"), ("AW002", "United States")],
    "clean_categories": EXTRACTS["erp_px_cat_g1v2"],
    "clean_products": [
        (10, "AC_HE", "HL-U1", "Helmet", 10, "Other Sales", day("2018-01-01"), None),
        (9, "BI_RB", "BK-R9", "Old road bike", 400, "Road", day("2015-01-01"), day("2016-12-31")),
        (11, "BI_RB", "BK-R9", "Road bike", Decimal("500.5"), "Road", day("2017-01-01"), None),
        (12, "CL_XX", "CAP", "Cap", None, "N/A", day("2019-01-01"), None),
    ],
    "clean_sales": [
        ("SO1", "BK-R9", 1, day("2024-01-10"), day("2024-01-13"), day("2024-01-20"), 6000, 1, 6000),
        ("SO1", "HL-U1", 1, day("2024-01-10"), day("2024-01-13"), day("2024-01-20"), 40, 2, 20),
        ("SO2", "HL-U1", 1, day("2025-02-15"), day("2025-02-16"), day("2025-02-25"), 30, 1, 20),
        ("SO3", "hl-u1", 2, day("2025-12-01"), day("2025-12-05"), day("2025-12-10"), 20, 1, 20),
        ("SO4", "NOPE", 99, day("2025-12-05"), day("2025-12-06"), day("2025-12-15"), 10, 1, 10),
        ("SO5", "HL-U1", 2, None, day("2025-12-12"), day("2025-12-20"), 20, 1, 20),
    ],
    "dim_customers": [
        (1, 1, "AW001", "Ann", "Lee", "Germany", "Married", "Female", day("1990-06-05"), day("2020-01-01")),
        (2, 2, "aw002", "Bob", "Ray", "United States", "Single", "Male", day("2005-08-07"), day("2020-01-02")),
        (3, 3, "AW003", "Cyd", "Poe", None, "N/A", "Male", None, None),
    ],
    "dim_products": [
        (1, 11, "BK-R9", "Road bike", "BI_RB", "Bikes", "Road Bikes", "No", Decimal("500.5"), "Road", day("2017-01-01")),
        (2, 10, "HL-U1", "Helmet", "AC_HE", "Accessories", "Helmets", "Yes", 10, "Other Sales", day("2018-01-01")),
        (3, 12, "CAP", "Cap", "CL_XX", None, None, None, None, "N/A", day("2019-01-01")),
    ],
    "fact_sales": [
        ("SO1", 1, 1, day("2024-01-10"), day("2024-01-13"), day("2024-01-20"), 6000, 1, 6000),
        ("SO1", 2, 1, day("2024-01-10"), day("2024-01-13"), day("2024-01-20"), 40, 2, 20),
        ("SO2", 2, 1, day("2025-02-15"), day("2025-02-16"), day("2025-02-25"), 30, 1, 20),
        ("SO3", 2, 2, day("2025-12-01"), day("2025-12-05"), day("2025-12-10"), 20, 1, 20),
        ("SO4", None, None, day("2025-12-05"), day("2025-12-06"), day("2025-12-15"), 10, 1, 10),
        ("SO5", 2, 2, None, day("2025-12-12"), day("2025-12-20"), 20, 1, 20),
    ],
    "report_customers": [
        (1, "AW001", "Ann Lee", 35, "30-39", "VIP", day("2025-02-15"), 10, 2, 6070, 4, 2, 13, 3035, Decimal("466.923077")),
        (2, "aw002", "Bob Ray", 20, "20-29", "New", day("2025-12-01"), 1, 1, 20, 1, 1, 0, 20, 20),
        (None, None, None, None, "50 and above", "New", day("2025-12-05"), 0, 1, 10, 1, 0, 0, 10, 10),
    ],
    "report_products": [
        (1, "Road bike", "Bikes", "Road Bikes", Decimal("500.5"), day("2024-01-10"), 23, "Low-Performer", 0, 1, 6000, 1, 1, 6000, 6000, 6000),
        (2, "Helmet", "Accessories", "Helmets", 10, day("2025-12-01"), 1, "Low-Performer", 22, 3, 90, 4, 2, Decimal("23.3"), 30, Decimal("4.090909")),
        (None, None, None, None, None, day("2025-12-05"), 0, "Low-Performer", 0, 1, 10, 1, 0, 10, 10, 10),
    ],
    "rfm_features": [(1, 293, 2, 6070, 695), (2, 4, 2, 40, 4), (None, 0, 1, 10, 0)],
    "churn_labels": [(1, 293, 2, 6070, 695, 1, True), (2, 4, 2, 40, 4, 0, True), (None, 0, 1, 10, 0, 0, True)],
    "churn_rate": [(3, 1, 33.3, 0)],
    "executive_summary": [
        ("year_country", 2024, "Germany", 6040, 1, 1, 3, 6040),
        ("year_country", 2025, "Germany", 30, 1, 1, 1, 30),
        ("year_country", 2025, "United States", 20, 1, 1, 1, 20),
        ("year_country", 2025, None, 10, 1, 0, 1, 10),
        ("year", 2024, None, 6040, 1, 1, 3, 6040),
        ("year", 2025, None, 60, 3, 2, 3, 20),
        ("all", None, None, 6100, 4, 2, 6, 1525),
    ],
    "monthly_sales_time_intelligence": [
        (2024, 1, 6040, 1, 6040, None, None, None, None),
        (2024, 2, 0, 0, 6040, 6040, None, -1.0, None),
        *[(2024, month, 0, 0, 6040, 0, None, None, None) for month in range(3, 13)],
        (2025, 1, 0, 0, 0, 0, 6040, None, -1.0),
        (2025, 2, 30, 1, 30, 0, 0, None, None),
        (2025, 3, 0, 0, 30, 30, 0, -1.0, None),
        *[(2025, month, 0, 0, 30, 0, 0, None, None) for month in range(4, 12)],
        (2025, 12, 30, 2, 60, 0, 0, None, None),
    ],
    "top_products_per_category": [
        ("Bikes", 1, 1, "Road bike", 6000, 1.0, (6000 - 500.5) / 6000),
        ("Accessories", 1, 2, "Helmet", 90, 1.0, (90 - 4 * 10) / 90),
    ],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    for name, rows in EXTRACTS.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    with jobs.shared_contexts():
        yield folder


@pytest.mark.parametrize("name", EXPECTED)
def test_scenario(spark, shop, name):
    found = getattr(jobs, name)(spark, shop).collect()
    assert normalized(found) == normalized(EXPECTED[name])


def test_calendar_covers_whole_years(spark, shop):
    days = {r.date: tuple(r) for r in jobs.date_dimension(spark, shop).collect()}
    assert (min(days), max(days), len(days)) == (day("2024-01-01"), day("2025-12-31"), 366 + 365)
    assert days[day("2024-02-29")] == (20240229, day("2024-02-29"), 2024, 1, 2, "February", 29, 4, "Thursday", False)
    assert days[day("2025-06-01")][-3:] == (7, "Sunday", True)


def test_a_role_sees_the_lines_of_its_countries(spark, shop):
    grants = spark.createDataFrame([("eu", " germany"), ("eu ", "Germany"), ("us", "United States"), ("eu", None)], "role string, country string")
    lines = lambda role: sorted(r.order_number for r in marts.rows_for_role(*star, grants, role).collect())
    star = jobs.fact_sales(spark, shop), jobs.dim_customers(spark, shop)
    assert lines("eu") == ["SO1", "SO1", "SO2"]
    assert lines(" us ") == ["SO3", "SO5"]
    assert lines("nobody") == []
