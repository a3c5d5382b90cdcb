"""Catalog reconciliation: the shop's ``goods`` table against the vendor's product snapshot.

* ``delist_products`` takes off sale (``sale_yn = 'N'``) every catalog row whose non-NULL code is
  ``NOT IN`` the snapshot's codes. Only ``sale_yn`` changes; nothing ever sets it back to ``'Y'``.
* ``add_new_products`` appends, off sale and with defaults, every snapshot row whose code is ``NOT
  IN`` the catalog's codes. It is an insert, not an upsert: existing rows keep their prices, and a
  soft-deleted catalog row still blocks its code. A code listed twice is appended twice.

Both use SQL's three-valued ``NOT IN`` (``operators.relational``): a NULL code on the other side
turns the step into a no-op, and an empty other side lets every row through. Codes compare
exactly (binary): case, spaces and Unicode form matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.operators.relational import mark_not_in, filter_not_in, replace_column
from nightjar.schemas import NEW_GOODS_COLUMNS

_MISSING = "__nj_missing"
NEW_FLAG = "__nj_new"


def _ts_literal(run_ts: str | dt.datetime | Column) -> Column:
    if isinstance(run_ts, Column):
        return run_ts
    text = run_ts.strftime("%Y-%m-%d %H:%M:%S") if isinstance(run_ts, dt.datetime) else str(run_ts)
    return F.lit(text).cast("timestamp_ntz")


def delist_products(goods: DataFrame, products: DataFrame, collation: str | None = None) -> DataFrame:
    """The catalog's next state: rows whose code the snapshot lacks get ``sale_yn = 'N'``."""
    marked = mark_not_in(goods, "goods_code", products, "goodsCode", _MISSING, collation)
    new = F.when(F.col(_MISSING) & F.col("goods_code").isNotNull(), F.lit("N")).otherwise(F.col("sale_yn"))
    return replace_column(marked, "sale_yn", new).drop(_MISSING)


def new_goods_rows(goods: DataFrame, products: DataFrame, run_ts: str | dt.datetime,
                   collation: str | None = None) -> DataFrame:
    """Snapshot rows whose code the catalog lacks, as catalog rows with the insert defaults."""
    return as_goods_rows(filter_not_in(products, "goodsCode", goods, "goods_code", collation), goods, run_ts)


def as_goods_rows(fresh: DataFrame, goods: DataFrame, run_ts: str | dt.datetime | Column) -> DataFrame:
    """Snapshot rows in the columns of ``goods``, with the insert defaults."""
    ts = _ts_literal(run_ts)
    copied = {dst: F.col(src) for src, dst in NEW_GOODS_COLUMNS}
    defaults = {
        "sale_yn": F.lit("N"), "del_yn": F.lit("N"), "reg_dt": ts, "mod_dt": ts,
        "del_dt": F.lit(None).cast("timestamp_ntz"), "buy_cnt": F.lit(0).cast("bigint"),
        "order_num": F.lit(0).cast("bigint"), "category_id": F.lit(0).cast("bigint"),
    }
    cols = []
    for field in goods.schema.fields:
        value = copied.get(field.name, defaults.get(field.name, F.lit(None)))
        cols.append(value.cast(field.dataType).alias(field.name))
    return fresh.select(*cols)


def add_new_products(goods: DataFrame, products: DataFrame, run_ts: str | dt.datetime,
                     collation: str | None = None) -> DataFrame:
    """The catalog's next state: every existing row unchanged, plus the new snapshot products."""
    return goods.unionByName(new_goods_rows(goods, products, run_ts, collation))


def sync_goods(goods: DataFrame, products: DataFrame, run_ts: str | dt.datetime, flag_new: bool = False,
               collation: str | None = None) -> DataFrame:
    """Delist missing codes, then append new ones, as one next state.

    The order does not matter: delisting changes no codes, and appended rows are already off sale.
    With ``flag_new`` a boolean column ``__nj_new`` marks the appended rows.
    """
    kept = delist_products(goods, products, collation)
    added = new_goods_rows(goods, products, run_ts, collation)
    if flag_new:
        kept = kept.withColumn(NEW_FLAG, F.lit(False))
        added = added.withColumn(NEW_FLAG, F.lit(True))
    return kept.unionByName(added)


def refresh_goods_details(goods: DataFrame, products: DataFrame, run_ts: str | dt.datetime) -> DataFrame:
    """The catalog's next state with the vendor's current prices, names and other details.

    Each detail is taken by itself, where the listings of the row's code agree on one value; where they
    hold none, or several, the stored value stays. ``mod_dt`` becomes ``run_ts`` for rows that change.
    """
    details = [(src, dst) for src, dst in NEW_GOODS_COLUMNS if dst != "goods_code"]
    agreed = products.where(F.col("goodsCode").isNotNull()).groupBy(F.col("goodsCode").alias("__nj_code")).agg(
        *[F.when(F.min(src) == F.max(src), F.min(src)).alias(f"__nj_{dst}") for src, dst in details])
    joined = goods.join(agreed, F.col("goods_code") == F.col("__nj_code"), "left")
    changed, new = F.lit(False), {}
    for _, dst in details:
        new[dst] = F.coalesce(F.col(f"__nj_{dst}").cast(goods.schema[dst].dataType), F.col(dst))
        changed = changed | ~F.col(dst).eqNullSafe(new[dst])
    new["mod_dt"] = F.when(changed, _ts_literal(run_ts)).otherwise(F.col("mod_dt"))
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in goods.columns])


def codes_missing_from_snapshot(goods: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct catalog codes ``NOT IN`` the snapshot, with their row and on-sale counts."""
    per_code = (goods.where(F.col("goods_code").isNotNull()).groupBy("goods_code")
                .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("sale_yn") == "Y").alias("n_on_sale")))
    return filter_not_in(per_code, "goods_code", products, "goodsCode").select(
        "goods_code", F.col("n_rows").cast("bigint"), F.col("n_on_sale").cast("bigint"))


def duplicate_goods_codes(goods: DataFrame) -> DataFrame:
    """Catalog codes stored in two or more rows."""
    return (goods.where(F.col("goods_code").isNotNull()).groupBy("goods_code")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("del_yn") == "N").alias("n_live"),
                 F.count_if(F.col("sale_yn") == "Y").alias("n_on_sale"))
            .where(F.col("n_rows") >= 2))


def duplicate_snapshot_codes(products: DataFrame) -> DataFrame:
    """Vendor codes listed two or more times in the snapshot, with the number of distinct sale prices."""
    return (products.where(F.col("goodsCode").isNotNull()).groupBy("goodsCode")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("salePrice").alias("n_prices"))
            .where(F.col("n_rows") >= 2))


def stale_goods_prices(goods: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (code, catalog prices, snapshot prices) where a matched pair's prices differ."""
    g = goods.where(F.col("goods_code").isNotNull()).select("goods_code", "sale_price", "discount_price").distinct()
    p = (products.where(F.col("goodsCode").isNotNull())
         .select("goodsCode", F.col("salePrice").alias("snapshot_sale_price"),
                 F.col("discountPrice").alias("snapshot_discount_price")).distinct())
    j = g.join(p, g["goods_code"] == p["goodsCode"], "inner")
    differs = (~g["sale_price"].eqNullSafe(p["snapshot_sale_price"])) | (
        ~g["discount_price"].eqNullSafe(p["snapshot_discount_price"]))
    return j.where(differs).select("goods_code", "sale_price", "discount_price",
                                   "snapshot_sale_price", "snapshot_discount_price")


def goods_snapshot_diff(goods: DataFrame, products: DataFrame) -> DataFrame:
    """Per non-NULL code of either side: rows in the catalog, rows in the snapshot, and whether both hold it.

    Written as a tagged union and one aggregate, so there is a single shuffle and no join.
    """
    g = goods.where(F.col("goods_code").isNotNull()).select(
        F.col("goods_code").alias("code"), F.lit(1).alias("g"), F.lit(0).alias("s"))
    s = products.where(F.col("goodsCode").isNotNull()).select(
        F.col("goodsCode").alias("code"), F.lit(0).alias("g"), F.lit(1).alias("s"))
    return (g.unionByName(s).groupBy("code")
            .agg(F.sum("g").cast("bigint").alias("n_goods"), F.sum("s").cast("bigint").alias("n_snapshot"))
            .withColumn("in_both", (F.col("n_goods") > 0) & (F.col("n_snapshot") > 0)))


def goods_status_summary(goods: DataFrame, products: DataFrame, run_ts: str | dt.datetime) -> DataFrame:
    """Rows per (sale_yn, del_yn) of the reconciled catalog, and how many of them the run appended."""
    synced = sync_goods(goods, products, run_ts, flag_new=True)
    return synced.groupBy("sale_yn", "del_yn").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(NEW_FLAG)).alias("n_new"))


def new_goods_by_brand(goods: DataFrame, products: DataFrame) -> DataFrame:
    """The number of snapshot rows the sync will append, per brand (NULL its own group)."""
    fresh = filter_not_in(products, "goodsCode", goods, "goods_code")
    return fresh.groupBy(F.col("brandName").alias("brand_name")).agg(F.count(F.lit(1)).alias("n_new"))


# Reference SQL (DuckDB). NOT IN is used as written by SQL, so its three-valued logic is the oracle.
_RUN_TS = "(SELECT CAST(CAST(max(fetched_at) AS DATE) AS TIMESTAMP) + INTERVAL 150 MINUTE FROM feed_pages)"

_GOODS_COLS = ("goods_code, goods_name, goods_img_s, goods_img_b, limit_day, sale_price, discount_price, content, "
               "brand_name, brand_icon_img, discount_rate")

DELIST_PRODUCTS_SQL = f"""
SELECT {_GOODS_COLS},
       CASE WHEN goods_code IS NOT NULL AND goods_code NOT IN (SELECT goodsCode FROM products) THEN 'N' ELSE sale_yn END AS sale_yn,
       del_yn, reg_dt, mod_dt, del_dt, buy_cnt, order_num, category_id
FROM goods
"""

_NEW_ROWS_SQL = f"""
SELECT goodsCode AS goods_code, goodsName AS goods_name, goodsImgS AS goods_img_s, goodsImgB AS goods_img_b,
       limitDay AS limit_day, salePrice AS sale_price, discountPrice AS discount_price, content,
       brandName AS brand_name, brandIconImg AS brand_icon_img, discountRate AS discount_rate,
       'N' AS sale_yn, 'N' AS del_yn, {_RUN_TS} AS reg_dt, {_RUN_TS} AS mod_dt, CAST(NULL AS TIMESTAMP) AS del_dt,
       CAST(0 AS BIGINT) AS buy_cnt, CAST(0 AS BIGINT) AS order_num, CAST(0 AS BIGINT) AS category_id
FROM products WHERE goodsCode NOT IN (SELECT goods_code FROM goods)
"""

ADD_NEW_PRODUCTS_SQL = f"""
SELECT {_GOODS_COLS}, sale_yn, del_yn, reg_dt, mod_dt, del_dt, buy_cnt, order_num, category_id FROM goods
UNION ALL
{_NEW_ROWS_SQL}
"""

SYNC_GOODS_SQL = f"""
{DELIST_PRODUCTS_SQL}
UNION ALL
{_NEW_ROWS_SQL}
"""

GOODS_CODES_MISSING_FROM_SNAPSHOT_SQL = """
SELECT goods_code, count(*) AS n_rows, count(*) FILTER (WHERE sale_yn = 'Y') AS n_on_sale
FROM goods WHERE goods_code NOT IN (SELECT goodsCode FROM products)
GROUP BY goods_code
"""

DUPLICATE_GOODS_CODES_SQL = """
SELECT goods_code, count(*) AS n_rows, count(*) FILTER (WHERE del_yn = 'N') AS n_live,
       count(*) FILTER (WHERE sale_yn = 'Y') AS n_on_sale
FROM goods WHERE goods_code IS NOT NULL GROUP BY goods_code HAVING count(*) >= 2
"""

DUPLICATE_SNAPSHOT_CODES_SQL = """
SELECT goodsCode, count(*) AS n_rows, count(DISTINCT salePrice) AS n_prices
FROM products WHERE goodsCode IS NOT NULL GROUP BY goodsCode HAVING count(*) >= 2
"""

STALE_GOODS_PRICES_SQL = """
SELECT DISTINCT g.goods_code, g.sale_price, g.discount_price,
       p.salePrice AS snapshot_sale_price, p.discountPrice AS snapshot_discount_price
FROM goods g JOIN products p ON g.goods_code = p.goodsCode
WHERE g.sale_price IS DISTINCT FROM p.salePrice OR g.discount_price IS DISTINCT FROM p.discountPrice
"""

GOODS_SNAPSHOT_DIFF_SQL = """
WITH codes AS (SELECT goods_code AS code FROM goods WHERE goods_code IS NOT NULL
               UNION SELECT goodsCode FROM products WHERE goodsCode IS NOT NULL)
SELECT c.code,
       (SELECT count(*) FROM goods g WHERE g.goods_code = c.code) AS n_goods,
       (SELECT count(*) FROM products p WHERE p.goodsCode = c.code) AS n_snapshot,
       (SELECT count(*) FROM goods g WHERE g.goods_code = c.code) > 0
         AND (SELECT count(*) FROM products p WHERE p.goodsCode = c.code) > 0 AS in_both
FROM codes c
"""

GOODS_STATUS_SUMMARY_SQL = f"""
WITH synced AS (
  SELECT CASE WHEN goods_code IS NOT NULL AND goods_code NOT IN (SELECT goodsCode FROM products) THEN 'N' ELSE sale_yn END AS sale_yn,
         del_yn, 0 AS is_new FROM goods
  UNION ALL
  SELECT 'N', 'N', 1 FROM products WHERE goodsCode NOT IN (SELECT goods_code FROM goods))
SELECT sale_yn, del_yn, count(*) AS n_rows, sum(is_new) AS n_new FROM synced GROUP BY sale_yn, del_yn
"""

NEW_GOODS_BY_BRAND_SQL = """
SELECT brandName AS brand_name, count(*) AS n_new
FROM products WHERE goodsCode NOT IN (SELECT goods_code FROM goods)
GROUP BY brandName
"""


_DETAILS = {"goods_name": "goodsName", "goods_img_s": "goodsImgS", "goods_img_b": "goodsImgB", "limit_day": "limitDay",
            "sale_price": "salePrice", "discount_price": "discountPrice", "content": "content", "brand_name": "brandName",
            "brand_icon_img": "brandIconImg", "discount_rate": "discountRate"}
REFRESH_GOODS_DETAILS_SQL = f"""
WITH fresh AS (
  SELECT g.*, {", ".join(f"CASE WHEN (SELECT count(DISTINCT p.{src}) FROM products p WHERE p.goodsCode = g.goods_code) = 1 "
                         f"THEN (SELECT max(p.{src}) FROM products p WHERE p.goodsCode = g.goods_code) ELSE g.{dst} END AS new_{dst}"
                         for dst, src in _DETAILS.items())}
  FROM goods g)
SELECT goods_code, new_goods_name AS goods_name, new_goods_img_s AS goods_img_s, new_goods_img_b AS goods_img_b, new_limit_day AS limit_day,
       new_sale_price AS sale_price, new_discount_price AS discount_price, new_content AS content, new_brand_name AS brand_name,
       new_brand_icon_img AS brand_icon_img, new_discount_rate AS discount_rate, sale_yn, del_yn, reg_dt,
       CASE WHEN {" OR ".join(f"{dst} IS DISTINCT FROM new_{dst}" for dst in _DETAILS)} THEN TIMESTAMP '2027-01-01 02:30:00' ELSE mod_dt END AS mod_dt,
       del_dt, buy_cnt, order_num, category_id
FROM fresh
"""
