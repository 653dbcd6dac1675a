"""Chaining the layers in memory: raw extracts -> cleaned tables -> star schema.

Used by read-only jobs that need the business tables without writing a
warehouse.  The dimensions are materialised once by their numbering step, so
the fact and every report built from one ``Star`` share the same keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame

from salesmart.operators.joins import DEFAULT_MAX_BROADCAST_ROWS
from salesmart.plans import silver as S
from salesmart.plans import star

# Reporting date used when none is given: the day after the last order date
# the extracts can hold.
DEFAULT_AS_OF = dt.date(2026, 1, 1)


class LazyTables(Mapping):
    """Tables by name, each defined on first use and then reused.

    Defining a DataFrame costs driver time (file listing, footer reads,
    analysis of the cleaning expressions); a job that needs one table should
    not pay for all of them.
    """

    def __init__(self, names: Iterable[str], build: Callable[[str], DataFrame]):
        self._names = list(names)
        self._build = build
        self._made: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._made:
            self._made[name] = self._build(name)
        return self._made[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


class Star:
    """The dimensions and the fact over cleaned tables, each built on first use."""

    def __init__(self, silver: Mapping[str, DataFrame], max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS):
        self._silver = silver
        self._max_broadcast_rows = max_broadcast_rows

    @cached_property
    def dim_customers(self) -> DataFrame:
        s = self._silver
        return star.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"], self._max_broadcast_rows)

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dim_products(self._silver["crm_prd_info"], self._silver["erp_px_cat_g1v2"], self._max_broadcast_rows)

    @cached_property
    def fact_sales(self) -> DataFrame:
        sales = self._silver["crm_sales_details"]
        return star.fact_sales(sales, self.dim_products, self.dim_customers, self._max_broadcast_rows)


def build_silver(raw: Mapping[str, DataFrame], as_of) -> Mapping[str, DataFrame]:
    """The cleaned tables over ``raw``, each defined when first used."""
    return LazyTables(raw, lambda name: S.clean_table(name, raw[name], as_of))
