"""Re-coded products and outdated prices against plain comparisons of every row with every other."""

import random

from pyspark.sql import functions as F
from nightjar.sources.tables import Tables
from tests.compare import normalise


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def alike(a, b):
    longer = max(len(a or ""), len(b or ""))
    if not a or not b or 10 * abs(len(a) - len(b)) > longer:
        return None
    n = edits(a, b)
    return n if 10 * n <= longer else None


def expected(goods, products):
    old_codes, new_codes = {g[0] for g in goods}, {p[0] for p in products}
    best = {}
    for code, name, content in {g for g in goods if g[0] is not None and g[0] not in new_codes}:
        for new_code, new_name, new_content in {p for p in products if p[0] is not None and p[0] not in old_codes}:
            if alike(name, new_name) is not None and (n := alike(content, new_content)) is not None:
                best[code, new_code] = min(n, best.get((code, new_code), n))
    return normalise([(*pair, n) for pair, n in best.items()])


def test_refreshing_details_twice_changes_nothing_more(spark, odd):
    from nightjar.operators.catalog import refresh_goods_details

    t = Tables(spark, odd)
    once = refresh_goods_details(t.goods, t.products, "2027-01-01 02:30:00")
    twice = refresh_goods_details(once, t.products, "2027-01-02 02:30:00")
    assert normalise([tuple(r) for r in once.collect()]) == normalise([tuple(r) for r in twice.collect()])
