"""Column rules that turn raw CRM/ERP text into typed, decoded values.

Every function takes and returns a ``Column`` and uses only built-in Spark
expressions, so the rules run inside whole-stage codegen and are applied to a
whole table by a single ``select``.  Malformed values become NULL instead of
failing the load; the data quality report counts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money columns are stored as decimal(10,2); a parsed value above this bound
# does not fit and is treated as unparsable.
MONEY_TYPE = "decimal(10,2)"

# Day-month-year with hyphens: day and month of one or two digits, a
# four-digit year.  Two-digit years and other shapes are malformed.
_DMY_SHAPE = r"\A[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"
# Compact sales dates: exactly eight digits, yyyyMMdd.
_COMPACT_SHAPE = r"\A[0-9]{8}\z"
_UNSIGNED_SHAPE = r"\A[0-9]+\z"

# Code tables of the decoding rules, keyed by the trimmed upper-case code.
MARITAL_STATUS_CODES = {"M": "Married", "S": "Single"}
CRM_GENDER_CODES = {"M": "Male", "F": "Female"}
ERP_GENDER_CODES = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Country codes and spellings folded to one name; other values pass through.
COUNTRY_CODES = {
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
    "AU": "Australia",
    "AUS": "Australia",
    "GB": "United Kingdom",
    "UK": "United Kingdom",
    "FR": "France",
    "CA": "Canada",
}
UNKNOWN = "N/A"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trim surrounding spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def parse_unsigned(c: Column | str) -> Column:
    """Parse trimmed digits as a non-negative int; anything else is NULL.

    Leading zeros are allowed ('007' is 7); signs, decimals, letters and values
    beyond the int range give NULL.
    """
    t = blank_to_null(c)
    return F.when(t.rlike(_UNSIGNED_SHAPE), t.try_cast("int"))


def parse_money(c: Column | str) -> Column:
    """Parse a number to two decimals, rounding half up; NULL if it does not fit."""
    return blank_to_null(c).try_cast(MONEY_TYPE)


def parse_dmy_date(c: Column | str) -> Column:
    """Parse 'd-M-yyyy' text (one or two digit day and month) to a date."""
    t = blank_to_null(c)
    return F.when(t.rlike(_DMY_SHAPE), F.try_to_date(t, "d-M-yyyy"))


def parse_compact_date(c: Column | str) -> Column:
    """Parse exactly eight characters of 'yyyyMMdd' text to a date."""
    t = blank_to_null(c)
    return F.when(t.rlike(_COMPACT_SHAPE), F.try_to_date(t, "yyyyMMdd"))


def decode(c: Column | str, codes: dict[str, str], default: Column | None = None) -> Column:
    """Map the trimmed upper-case value through ``codes``; otherwise ``default``.

    ``default`` defaults to the literal 'N/A', which NULL input also receives.
    """
    key = F.upper(F.trim(_col(c)))
    out = None
    for code, name in codes.items():
        out = F.when(key == code, F.lit(name)) if out is None else out.when(key == code, F.lit(name))
    return out.otherwise(F.lit(UNKNOWN) if default is None else default)


def decode_marital_status(c: Column | str) -> Column:
    return decode(c, MARITAL_STATUS_CODES)


def decode_crm_gender(c: Column | str) -> Column:
    """Single-letter CRM gender codes only; whole words are not accepted."""
    return decode(c, CRM_GENDER_CODES)


def decode_erp_gender(c: Column | str) -> Column:
    return decode(c, ERP_GENDER_CODES)


def decode_product_line(c: Column | str) -> Column:
    return decode(c, PRODUCT_LINE_CODES)


def normalize_country(c: Column | str) -> Column:
    """Fold country codes to names; other values pass through trimmed; blank is NULL."""
    return decode(c, COUNTRY_CODES, default=blank_to_null(c))


def category_id(prd_key: Column | str) -> Column:
    """First five characters of the product key with '-' turned into '_'."""
    return F.replace(F.left(blank_to_null(prd_key), F.lit(5)), F.lit("-"), F.lit("_"))


def product_number(prd_key: Column | str) -> Column:
    """The product key from its seventh character; '' for a short key."""
    return F.substring(blank_to_null(prd_key), 7, 1 << 30)


def strip_id_prefix(cid: Column | str) -> Column:
    """Drop one leading 'NAS' in any case; 'NAS' alone gives ''."""
    t = blank_to_null(cid)
    return F.when(F.upper(F.left(t, F.lit(3))) == "NAS", F.substring(t, 4, 1 << 30)).otherwise(t)


def strip_id_separators(cid: Column | str) -> Column:
    """Remove every hyphen; an empty result is NULL."""
    return F.nullif(F.replace(F.trim(_col(cid)), F.lit("-"), F.lit("")), F.lit(""))


def non_negative(c: Column) -> Column:
    """Keep values >= 0; negative and NULL become NULL."""
    return F.when(c >= 0, c)


def repair_sales(sales: Column, quantity: Column, price: Column) -> Column:
    """Keep a positive amount; otherwise quantity x price (NULL if either is NULL).

    ``price`` is expected to be the already absolute price.  A positive amount
    that disagrees with quantity x price is kept as it is.
    """
    derived = (quantity.cast("decimal(10,0)") * price).try_cast(MONEY_TYPE)
    return F.when(sales > 0, sales).otherwise(derived)


def null_after(d: Column, as_of) -> Column:
    """A date after ``as_of`` becomes NULL; very old dates stay."""
    return F.when(d <= F.lit(as_of).cast("date"), d)


def resolve_gender(crm: Column, erp: Column) -> Column:
    """CRM gender unless unknown (any case); then the ERP gender; then 'N/A'."""
    return F.when(F.upper(crm) != UNKNOWN, crm).otherwise(F.coalesce(erp, F.lit(UNKNOWN)))
