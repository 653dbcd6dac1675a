"""Incremental loads: merging landed order lines by line key, and bringing the
cleaned and business layers up to date after new lines land.

The merged table takes each batch as added rows.  Reading it keeps, per line key,
the rows with the greatest load_ts, so repeated or reordered batches give the
same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.plans import churn, refresh, star
from salesmart.plans import silver as S
from salesmart.runtime import materialize
from salesmart.sources.extracts import read_extracts
from salesmart.sources.schemas import GOLD_TABLES, RAW_SCHEMAS, SOURCE_TABLES
from salesmart.sources.warehouse import Warehouse, silver_schema

MERGED_COLUMNS = [*S.SALES_COLUMNS, "load_ts"]
MERGED_TABLE = "crm_sales_details_merged"


def _keyed(df: DataFrame) -> DataFrame:
    """The lines that have a line key, with its two parts."""
    keyed = df.withColumn("_ko", F.upper("sls_ord_num")).withColumn("_kp", F.upper("sls_prd_key"))
    return keyed.where(F.col("_ko").isNotNull() & F.col("_kp").isNotNull())


def merge_latest(*parts: DataFrame) -> DataFrame:
    """Union cleaned lines (with load_ts) and keep, per line key, the distinct rows
    with the key's greatest load_ts.  Lines with a blank order number or product
    key are not merged.

    The latest load_ts per key is a partially aggregated maximum joined back to
    the lines, so a key repeated many times never gathers in one task.  The line key
    stays until repeats are gone: they meet where the join has put them.
    """
    lines = None
    for p in parts:
        p = p.select(*MERGED_COLUMNS)
        lines = p if lines is None else lines.unionByName(p)
    keyed = _keyed(lines)
    latest = keyed.groupBy(F.col("_ko").alias("_lo"), F.col("_kp").alias("_lp")).agg(F.max("load_ts").alias("_lt"))
    joined = keyed.join(
        latest, (keyed["_ko"] == latest["_lo"]) & (keyed["_kp"] == latest["_lp"]) & (keyed["load_ts"] == latest["_lt"])
    )
    return joined.select("_ko", "_kp", *MERGED_COLUMNS).distinct().select(*MERGED_COLUMNS)


def upsert_sales(wh: Warehouse, landed_raw: DataFrame) -> DataFrame:
    """Merge one landed batch of raw order lines into the merged sales table.

    The batch's cleaned lines are added as one atomic version; nothing stored is
    read or rewritten.  Readers resolve which lines of a key are the latest, so a
    repeated, reordered or interrupted batch ends in the same table.
    """
    wh.add(_keyed(S.clean_sales(landed_raw, keep_load_ts=True)).select(*MERGED_COLUMNS), "silver", MERGED_TABLE)
    return read_merged_sales(wh)


def compact_merged_sales(wh: Warehouse) -> DataFrame:
    """Replace the added batches by their merged content, which stays the same.

    Run now and then, while no batch is being added, so that readers have fewer
    outdated lines to resolve.  Returns the stored lines, which need no more merging.
    """
    if not wh.exists("silver", MERGED_TABLE):
        return read_merged_sales(wh)
    wh.replace(read_merged_sales(wh), "silver", MERGED_TABLE)
    return wh.read("silver", MERGED_TABLE)


def read_merged_sales(wh: Warehouse) -> DataFrame:
    """The merged sales table (empty before the first merge)."""
    if wh.exists("silver", MERGED_TABLE):
        return merge_latest(wh.read("silver", MERGED_TABLE))
    schema = T.StructType([*silver_schema(wh.spark, "crm_sales_details").fields, T.StructField("load_ts", T.TimestampNTZType())])
    return wh.spark.createDataFrame([], schema).select(*MERGED_COLUMNS)


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality, decided by two distributed set differences."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _mark(wh: Warehouse, complete: bool) -> None:
    """Record whether the layers agree with each other."""
    wh.replace(wh.spark.createDataFrame([(complete,)], "complete boolean"), "audit", "incremental_state")


def _lines_not_in(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Lines of ``source`` beyond those stored, repeated lines counted.

    Days (of load_ts) whose number of lines and sum of hashes agree are equal; only
    the lines of other days are compared one by one.
    """
    columns = RAW_SCHEMAS["crm_sales_details"].fieldNames()
    day = F.to_date("load_ts")

    def digest(df: DataFrame) -> DataFrame:
        hashes = F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))
        return df.groupBy(day.alias("day")).agg(F.count("*").alias("n"), hashes.alias("hashes"))

    changed = materialize(digest(source).exceptAll(digest(stored)).select("day"), "changed-days")
    of_changed = lambda df: df.select(*columns).join(changed, day.eqNullSafe(changed["day"]), "left_semi")
    return of_changed(source).exceptAll(of_changed(stored))


def incremental_refresh(spark: SparkSession, wh: Warehouse, source_dir: str, as_of) -> DataFrame:
    """Update silver and gold after new order lines land, ending equal to a full refresh.

    New lines are those of the source that bronze lacks, whatever their load_ts;
    only they are cleaned and added to bronze and silver, each as an added version, so
    the write costs the new lines rather than the table.  The small sources are
    reloaded in full.  The dimensions are rebuilt; when they come out unchanged,
    only the new lines are keyed and added to the fact, otherwise (keys may
    have shifted) the fact is rebuilt from the cleaned sales with the new
    dimensions, and stored churn scores are recomputed so that they carry the
    new keys.  A refresh stopped half way leaves no record of its end; the next
    one then rebuilds every layer.
    """
    columns = RAW_SCHEMAS["crm_sales_details"].fieldNames()
    complete = all(wh.exists(layer, name) for layer, name in [("bronze", "crm_sales_details"), ("gold", "fact_sales")])
    if complete and wh.exists("audit", "incremental_state"):
        complete = wh.read("audit", "incremental_state").first()["complete"]
    if not complete:
        refresh.refresh(spark, wh, source_dir, as_of)
        _mark(wh, complete=True)
        return refresh.layer_counts(wh, layers=("silver", "gold"))
    _mark(wh, complete=False)
    raw = read_extracts(spark, source_dir)
    arrived = _lines_not_in(raw["crm_sales_details"], wh.read("bronze", "crm_sales_details"))

    for name in SOURCE_TABLES:
        if name == "crm_sales_details":
            continue
        wh.replace(raw[name], "bronze", name, RAW_SCHEMAS[name])
        wh.replace(S.clean_table(name, wh.read("bronze", name), as_of), "silver", name, silver_schema(spark, name))
    arrived = materialize(arrived.select(*columns), "arrived-lines")
    wh.add(arrived, "bronze", "crm_sales_details", RAW_SCHEMAS["crm_sales_details"])
    new_lines = S.clean_sales(arrived)
    wh.add(new_lines, "silver", "crm_sales_details", silver_schema(spark, "crm_sales_details"))

    silver = {name: wh.read("silver", name) for name in SOURCE_TABLES}
    old_dc, old_dp = wh.read("gold", "dim_customers"), wh.read("gold", "dim_products")
    dc = star.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    dp = star.dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    unchanged = _same_rows(dc, old_dc) and _same_rows(dp, old_dp)
    if unchanged:
        wh.add(star.fact_sales(new_lines, old_dp, old_dc), "gold", "fact_sales")
    else:
        wh.replace(dc, "gold", "dim_customers")
        wh.replace(dp, "gold", "dim_products")
        fact = star.fact_sales(silver["crm_sales_details"], wh.read("gold", "dim_products"), wh.read("gold", "dim_customers"))
        wh.replace(fact, "gold", "fact_sales")
    for name in GOLD_TABLES:
        wh.publish_view("gold", name)
    if not unchanged and wh.exists("gold", "customer_churn_scores"):
        # Stored scores carry dimension keys: rescore against the new fact.
        churn.run_churn_scores(churn.ChurnRun(wh.read("gold", "fact_sales")), wh)
    _mark(wh, complete=True)
    return refresh.layer_counts(wh, layers=("silver", "gold"))
