"""Column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_here(column: Column) -> Column:
    """The same values, but later filters on them stay above this step.

    The optimizer moves filters down by copying the expressions they use. For columns built in several
    steps over arrays, the copies would compute the earlier arrays anew for every element. It leaves
    expressions alone that depend on the partition.
    """
    return F.when(F.spark_partition_id() >= 0, column)
