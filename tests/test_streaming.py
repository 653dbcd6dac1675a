"""Streams of landed order lines that come late, worked out by hand."""

from decimal import Decimal

from salesmart.sources.schemas import RAW_SCHEMAS
from salesmart.streaming import sales
from tests.test_scenario import LANDED, day


def _land(spark, folder, name, lines):
    rows = [(order, "P", "1", date, "", "", amount, "1", amount, LANDED) for order, date, amount in lines]
    spark.createDataFrame(rows, RAW_SCHEMAS["crm_sales_details"]).coalesce(1).write.parquet(f"{folder}/{name}")


def test_lines_after_their_day_is_final_are_set_aside(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    arrivals = [
        [("A", "20240101", "10"), ("a", "20240101", "5"), ("B", "20240120", "20"), ("X", "0", "1")],
        # The first day is still open, as the latest known date is January 20; March 15 closes it.
        [("C", "20240101", "1"), ("D", "20240315", "30")],
        # Too late for January 1, and for January 25, which had no line before.
        [("E", "20240101", "100"), ("F", "20240125", "7"), ("G", "20240315", "2"), ("H", "20240320", "3")],
    ]
    for i, lines in enumerate(arrivals):
        _land(spark, landing, i, lines)
        sales.late_sales_stream(spark, f"{landing}/*", out, checkpoint)
        if i == 0:
            assert not sales.late_sales_daily(spark, out).where("final OR late_lines > 0").count()
    found = sorted(tuple(r) for r in sales.late_sales_daily(spark, out).collect())
    assert found == [
        (day("2024-01-01"), 3, 3, Decimal(16), 2, 1, True),
        (day("2024-01-20"), 1, 1, Decimal(20), 1, 0, True),
        (day("2024-01-25"), 0, 0, Decimal(0), 0, 1, True),
        (day("2024-03-15"), 2, 2, Decimal(32), 2, 0, False),
        (day("2024-03-20"), 1, 1, Decimal(3), 1, 0, False),
    ]
    late = sales.sales_by_lateness(spark, out).where("late")
    assert sorted(r.sls_ord_num for r in late.collect()) == ["E", "F"]
