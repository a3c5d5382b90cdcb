"""Schemas of the app's tables and of the vendor feed.

Operators select columns by name and pass unknown columns through, so these schemas are used to
type the feed, to build empty tables and to document the stored layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 33 product fields of the vendor feed, in the column order of the stored snapshot table.
FEED_FIELDS: tuple[str, ...] = (
    "goodsCode", "rmIdBuyCntFlagCd", "discountRate", "mdCode", "endDate", "discountPrice",
    "mmsGoodsImg", "srchKeyword", "limitDay", "content", "goodsImgB", "goodsTypeNm", "validPrdDay",
    "goodsComName", "goodsName", "mmsReserveFlag", "goodsStateCd", "brandCode", "goodsNo",
    "brandName", "mmsBarcdCreateYn", "salePrice", "brandIconImg", "goodsComId", "affiliateId",
    "rmCntFlag", "goodsTypeDtlNm", "category1Seq", "goodsImgS", "affiliate", "validPrdTypeCd",
    "saleDateFlag", "realPrice",
)

# Feed fields stored as numbers: DECIMAL(5,2) for the rate, BIGINT for the rest. All other fields
# are kept as the JSON text they arrive as.
DECIMAL_FIELDS: tuple[str, ...] = ("discountRate",)
BIGINT_FIELDS: tuple[str, ...] = ("discountPrice", "salePrice", "realPrice", "limitDay", "goodsNo", "category1Seq")
NUMERIC_FIELDS: tuple[str, ...] = tuple(f for f in FEED_FIELDS if f in DECIMAL_FIELDS + BIGINT_FIELDS)

RATE_TYPE = T.DecimalType(5, 2)


def feed_field_type(name: str) -> T.DataType:
    if name in DECIMAL_FIELDS:
        return RATE_TYPE
    if name in BIGINT_FIELDS:
        return T.LongType()
    return T.StringType()


PRODUCTS = T.StructType([T.StructField(f, feed_field_type(f)) for f in FEED_FIELDS])

# Feed products are parsed with every field as text; numbers are read afterwards (functions.numbers).
RAW_PRODUCT = T.StructType([T.StructField(f, T.StringType()) for f in FEED_FIELDS])

# The column Spark fills with the raw text of a body that is not well-formed JSON.
CORRUPT = "_corrupt_record"

# A response body: {"code": "0000", "message": ..., "result": {"listNum": n, "goodsList": [...]}}.
# Each product is kept as its own JSON text, so one odd element never spoils the whole list.
ENVELOPE = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("result", T.StructType([T.StructField("goodsList", T.ArrayType(T.StringType()))])),
    T.StructField(CORRUPT, T.StringType()),
])

# The same body with every field as text: any well-formed JSON fits, so only malformed JSON is
# flagged as corrupt. Used to tell a malformed body from one whose result or list has another type.
LOOSE_ENVELOPE = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("result", T.StringType()), T.StructField(CORRUPT, T.StringType()),
])

RESULT_OBJECT = T.StructType([T.StructField("goodsList", T.StringType()), T.StructField(CORRUPT, T.StringType())])

# Snapshot field -> catalog column for products appended to the catalog.
NEW_GOODS_COLUMNS: tuple[tuple[str, str], ...] = (
    ("goodsName", "goods_name"), ("goodsCode", "goods_code"), ("goodsImgS", "goods_img_s"),
    ("goodsImgB", "goods_img_b"), ("limitDay", "limit_day"), ("salePrice", "sale_price"),
    ("discountPrice", "discount_price"), ("content", "content"), ("brandName", "brand_name"),
    ("brandIconImg", "brand_icon_img"), ("discountRate", "discount_rate"),
)

_TS = T.TimestampNTZType()

GOODS = T.StructType([
    T.StructField("goods_code", T.StringType()), T.StructField("goods_name", T.StringType()),
    T.StructField("goods_img_s", T.StringType()), T.StructField("goods_img_b", T.StringType()),
    T.StructField("limit_day", T.LongType()), T.StructField("sale_price", T.LongType()),
    T.StructField("discount_price", T.LongType()), T.StructField("content", T.StringType()),
    T.StructField("brand_name", T.StringType()), T.StructField("brand_icon_img", T.StringType()),
    T.StructField("discount_rate", RATE_TYPE), T.StructField("sale_yn", T.StringType()),
    T.StructField("del_yn", T.StringType()), T.StructField("reg_dt", _TS), T.StructField("mod_dt", _TS),
    T.StructField("del_dt", _TS), T.StructField("buy_cnt", T.LongType()),
    T.StructField("order_num", T.LongType()), T.StructField("category_id", T.LongType()),
])

USERS = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("nickname", T.StringType()),
    T.StructField("del_yn", T.StringType()), T.StructField("continue_num", T.LongType()),
    T.StructField("activity_num", T.LongType()), T.StructField("following_num", T.LongType()),
    T.StructField("follower_num", T.LongType()), T.StructField("reg_dt", _TS),
])

ACTIVITY = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("uid", T.LongType()), T.StructField("reg_dt", _TS),
    T.StructField("del_yn", T.StringType()), T.StructField("like_cnt", T.LongType()),
    T.StructField("reply_cnt", T.LongType()),
])

ACTIVITY_LIKE = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("activity_id", T.LongType()),
    T.StructField("uid", T.LongType()), T.StructField("del_yn", T.StringType()), T.StructField("reg_dt", _TS),
])

REPLY = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("activity_id", T.LongType()),
    T.StructField("uid", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("del_yn", T.StringType()), T.StructField("reg_dt", _TS),
])

CONTENTS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("del_yn", T.StringType()), T.StructField("like_cnt", T.LongType()), T.StructField("reg_dt", _TS),
])

CONTENT_LIKE = T.StructType([
    T.StructField("content_id", T.LongType()), T.StructField("uid", T.LongType()),
    T.StructField("del_yn", T.StringType()), T.StructField("reg_dt", _TS),
])

FOLLOW = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("following_uid", T.LongType()),
    T.StructField("del_yn", T.StringType()), T.StructField("reg_dt", _TS),
])

PUSH_FATIGUE = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("push_type", T.StringType()), T.StructField("sent_dt", _TS),
])

FEED_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("fetched_at", _TS),
    T.StructField("page_no", T.LongType()), T.StructField("body", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "users": USERS, "activity": ACTIVITY, "activity_like": ACTIVITY_LIKE, "reply": REPLY,
    "contents": CONTENTS, "content_like": CONTENT_LIKE, "follow": FOLLOW, "push_fatigue": PUSH_FATIGUE,
    "feed_pages": FEED_PAGES, "products": PRODUCTS, "goods": GOODS,
}
