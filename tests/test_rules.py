"""Column rules on hand-written edge cases, one branch or threshold per case."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions import cleansing as C
from salesmart.functions import measures as M

AS_OF = dt.date(2020, 6, 15)


def one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_blank_to_null(spark):
    assert one(spark, C.blank_to_null, [" a ", "  ", "", None]) == ["a", None, None, None]


def test_parse_unsigned(spark):
    assert one(spark, C.parse_unsigned, [" 007 ", "", "x", "-1", "1.5", "99999999999", None]) == [
        7, None, None, None, None, None, None,
    ]


def test_parse_money_rounds_half_up_and_rejects_overflow(spark):
    assert one(spark, C.parse_money, ["1.005", "12.5", "100000000", " 3 ", "abc"]) == [
        Decimal("1.01"), Decimal("12.50"), None, Decimal("3.00"), None,
    ]


def test_parse_dmy_date(spark):
    got = one(spark, C.parse_dmy_date, ["05-03-2019", "5-3-2019", "31-02-2019", "05-03-19", "2019-03-05", "00-00-0000", "n/a", ""])
    assert got == [dt.date(2019, 3, 5), dt.date(2019, 3, 5), None, None, None, None, None, None]


def test_parse_compact_date(spark):
    got = one(spark, C.parse_compact_date, ["20190305", "0", "32154", "", "20191345", "2019031", " 20190305 "])
    assert got == [dt.date(2019, 3, 5), None, None, None, None, None, dt.date(2019, 3, 5)]


def test_decoders(spark):
    assert one(spark, C.decode_marital_status, [" m ", "s", "X", None, "Married"]) == [
        "Married", "Single", "N/A", "N/A", "N/A",
    ]
    assert one(spark, C.decode_product_line, [" m ", "R ", "s", "t", "X ", None]) == [
        "Mountain", "Road", "Other Sales", "Touring", "N/A", "N/A",
    ]
    assert one(spark, C.decode_crm_gender, ["f", "Male", " m", "U"]) == ["Female", "N/A", "Male", "N/A"]
    assert one(spark, C.decode_erp_gender, ["f", "Male", "female ", " MALE", "U", None]) == [
        "Female", "Male", "Female", "Male", "N/A", "N/A",
    ]


def test_normalize_country(spark):
    assert one(spark, C.normalize_country, [" usa", "uk", " peru ", " ", None, "Germany", "DE", "aus"]) == [
        "United States", "United Kingdom", "peru", None, None, "Germany", "Germany", "Australia",
    ]


def test_split_product_key(spark):
    assert one(spark, C.category_id, ["AA-BB-P-1", "AA"]) == ["AA_BB", "AA"]
    assert one(spark, C.product_number, ["AA-BB-P-1", "AA", "AA-BB-"]) == ["P-1", "", ""]


def test_strip_id_prefix_and_separators(spark):
    assert one(spark, C.strip_id_prefix, ["NASCU1", "nasCU1", "CU1", "NAS", " NASCU2 "]) == ["CU1", "CU1", "CU1", "", "CU2"]
    assert one(spark, C.strip_id_separators, ["CU-0-1", "--", " CU-1 "]) == ["CU01", None, "CU1"]


def test_repair_sales(spark):
    df = spark.createDataFrame(
        [("", "2", "-5"), ("0", "2", "5"), ("-3", "2", "5"), ("99", "2", "5"), ("0", "2", None), (None, None, "5")],
        "s string, q string, p string",
    )
    price = F.abs(C.parse_money("p"))
    got = [r[0] for r in df.select(C.repair_sales(C.parse_money("s"), C.parse_unsigned("q"), price)).collect()]
    assert got == [Decimal("10.00"), Decimal("10.00"), Decimal("10.00"), Decimal("99.00"), None, None]


def test_null_after_and_resolve_gender(spark):
    got = one(spark, lambda c: C.null_after(c, AS_OF), [dt.date(2020, 6, 15), dt.date(1890, 1, 1), dt.date(2020, 6, 16)], "date")
    assert got == [dt.date(2020, 6, 15), dt.date(1890, 1, 1), None]
    df = spark.createDataFrame([("Male", "Female"), ("N/A", "Female"), ("N/A", None), ("n/a", "Male")], "c string, e string")
    assert [r[0] for r in df.select(C.resolve_gender(F.col("c"), F.col("e"))).collect()] == ["Male", "Female", "N/A", "Male"]


@pytest.mark.parametrize(
    "start,end,months",
    [
        (dt.date(2013, 1, 31), dt.date(2013, 2, 28), 0),
        (dt.date(2013, 1, 31), dt.date(2013, 3, 1), 1),
        (dt.date(2012, 2, 29), dt.date(2013, 2, 28), 11),
        (dt.date(2020, 1, 1), dt.date(2020, 1, 1), 0),
    ],
)
def test_completed_months(spark, start, end, months):
    df = spark.createDataFrame([(start, end)], "a date, b date")
    assert df.select(M.months_between_completed(F.col("a"), F.col("b"))).first()[0] == months


def test_age_group_segments_and_ratios(spark):
    assert one(spark, M.age_group, [19, 20, 29, 30, 49, 50, None], "int") == [
        "Under 20", "20-29", "20-29", "30-39", "40-49", "50 and above", "50 and above",
    ]
    df = spark.createDataFrame(
        [(12, Decimal("5000.01")), (12, Decimal("5000.00")), (11, Decimal("9999")), (12, None)],
        "l int, s decimal(20,2)",
    )
    assert [r[0] for r in df.select(M.customer_segment(F.col("l"), F.col("s"))).collect()] == ["VIP", "Regular", "New", "New"]
    assert one(spark, M.product_segment, [Decimal("50000.01"), Decimal("50000"), Decimal("10000"), Decimal("9999.99"), None], "decimal(20,2)") == [
        "High-Performer", "Mid-Range", "Mid-Range", "Low-Performer", "Low-Performer",
    ]
    df = spark.createDataFrame([(Decimal("10.00"), 3), (Decimal("10.00"), 0), (Decimal("0.05"), 6)], "s decimal(20,2), n long")
    got = [tuple(r) for r in df.select(M.sales_per_order(F.col("s"), F.col("n")), M.sales_per_month(F.col("s"), F.col("n"))).collect()]
    assert got == [
        (Decimal("3.333333"), Decimal("3.333333")),
        (Decimal("0.000000"), Decimal("10.000000")),
        (Decimal("0.008333"), Decimal("0.008333")),
    ]


def test_customer_name_is_null_when_a_part_is_missing(spark):
    df = spark.createDataFrame([("Ann", "Lee"), ("Ann", None)], "f string, l string")
    assert [r[0] for r in df.select(M.customer_name(F.col("f"), F.col("l"))).collect()] == ["Ann Lee", None]
