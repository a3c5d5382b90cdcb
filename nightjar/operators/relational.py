"""Relational building blocks with SQL's null rules.

``k NOT IN (SELECT c FROM t)`` is three-valued: one NULL in ``c`` makes it never true, and a NULL
``k`` passes only when ``t`` is empty. Spark's own ``NOT IN`` subquery has these semantics but is
planned as a broadcast nested-loop join over the whole right side, which does not survive a large
right side. Here the right side is first reduced to two counts (one small driver action), and the
remaining case runs as an ordinary equi-join that Spark may plan as sort-merge or broadcast-hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY = "__nj_key"
_HIT = "__nj_hit"


def _null_profile(right: DataFrame, right_col: str) -> tuple[int, int]:
    """(rows, non-NULL keys) of the right side, as one aggregate row."""
    row = right.agg(F.count(F.lit(1)).alias("n"), F.count(F.col(right_col)).alias("nn")).first()
    return int(row["n"]), int(row["nn"])


def _key(column: str, collation: str | None) -> Column:
    """A comparison key: the column itself (binary), or the column under a Spark collation."""
    return F.col(column) if collation is None else F.collate(F.col(column), collation)


def distinct_keys(df: DataFrame, column: str, key_name: str = _KEY, collation: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``column`` with a TRUE marker column, for left joins that must not multiply rows."""
    return (df.where(F.col(column).isNotNull()).select(_key(column, collation).alias(key_name)).distinct()
            .withColumn(_HIT, F.lit(True)))


def mark_not_in(left: DataFrame, left_col: str, right: DataFrame, right_col: str, out: str,
                collation: str | None = None) -> DataFrame:
    """``left`` plus a boolean column ``out`` that is TRUE exactly where ``left_col NOT IN right.right_col`` is TRUE.

    Values compare binary (case, spaces and Unicode form matter) unless a Spark ``collation`` such
    as ``"UTF8_LCASE"`` is given, which applies to both sides.
    """
    n, nn = _null_profile(right, right_col)
    if n == 0:
        return left.withColumn(out, F.lit(True))
    if nn < n:
        return left.withColumn(out, F.lit(False))
    keys = distinct_keys(right, right_col, collation=collation)
    joined = left.join(keys, _key(left_col, collation) == keys[_KEY], "left")
    flag = F.col(left_col).isNotNull() & keys[_HIT].isNull()
    return joined.select(*[left[c] for c in left.columns], flag.alias(out))


def filter_not_in(left: DataFrame, left_col: str, right: DataFrame, right_col: str,
                  collation: str | None = None) -> DataFrame:
    """Rows of ``left`` for which ``left_col NOT IN (SELECT right_col FROM right)`` is TRUE (see ``mark_not_in``)."""
    n, nn = _null_profile(right, right_col)
    if n == 0:
        return left
    if nn < n:
        return left.where(F.lit(False))
    keys = right.where(F.col(right_col).isNotNull()).select(_key(right_col, collation).alias(_KEY))
    return left.where(F.col(left_col).isNotNull()).join(keys, _key(left_col, collation) == keys[_KEY], "left_anti")


def mark_matching(left: DataFrame, left_col: str, keys: DataFrame, key_col: str, out: str) -> DataFrame:
    """``left`` plus boolean ``out``: TRUE where ``left_col`` equals some non-NULL ``keys.key_col``; never NULL.

    The key side is made distinct first, so the left join keeps exactly the rows of ``left``.
    """
    k = distinct_keys(keys, key_col)
    joined = left.join(k, left[left_col] == k[_KEY], "left")
    return joined.select(*[left[c] for c in left.columns], F.coalesce(k[_HIT], F.lit(False)).alias(out))


def replace_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with column ``name`` replaced by ``value``, keeping the column order."""
    return df.select(*[value.alias(c) if c == name else F.col(c) for c in df.columns])


def mark_matching_spread(left: DataFrame, left_col: str, spread_col: str, keys: DataFrame, key_col: str, out: str,
                         salts: int = 64) -> DataFrame:
    """``mark_matching`` for a ``left`` in which one key may hold a large share of the rows.

    Rows are dealt into ``salts`` parts by a hash of ``spread_col`` and joined on key and part, with
    each distinct key repeated once per part, so a hot key's rows are spread over many tasks.
    """
    part = F.pmod(F.xxhash64(spread_col), F.lit(salts)).cast("int")
    k = distinct_keys(keys, key_col).withColumn("__nj_part", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    joined = left.join(k, (left[left_col] == k[_KEY]) & (part == k["__nj_part"]), "left")
    return joined.select(*[left[c] for c in left.columns], F.coalesce(k[_HIT], F.lit(False)).alias(out))
