"""Totals over ranges of one length, such as the ten minutes around each row.

A range of fixed length always spans two neighbouring blocks of that length:
the end of the block it starts in, and the beginning of the next. So running
totals from the start and from the end of each block answer every range, with
work in proportion to the rows however many of them a range holds, and no row
is joined with another. Blocks also split a hot key by time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How a value is totalled in a block, how two such totals are combined, and the value.
Total = tuple[Callable[[Column], Column], Callable[[str], Column], Column]


def with_totals(asked: DataFrame, facts: DataFrame, keys: Sequence[str], length: Column, totals: dict[str, Total], from_start: bool = True) -> DataFrame:
    """Each range of ``asked`` with ``totals`` of the facts of its keys inside it.

    Both tables have ``keys`` and ``at``, a whole number such as microseconds.
    A range begins at ``at`` (itself included if ``from_start``) and ends
    ``length`` later, end included; ``row``, a struct that differs from range
    to range, is returned with the keys and totals. ``length`` may depend on
    the keys.
    """
    ends = asked.withColumn("_end", F.explode(F.array(F.lit(False), F.lit(True))))
    ends = ends.withColumn("at", F.col("at") + F.when(F.col("_end"), length).otherwise(F.lit(0)))
    line = facts.unionByName(ends, allowMissingColumns=True).withColumn("_block", F.floor(F.col("at") / length))
    block = Window.partitionBy(*keys, "_block")
    # Windows over values of ``at``, so facts at one time are in or out together.
    before = block.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = block.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow if from_start else -1)
    sides = {f"{side}{name}": total(value).over(w) for name, (total, _, value) in totals.items() for side, w in (("_b_", before), ("_a_", after))}
    halves = line.withColumns(sides).where("row IS NOT NULL")
    halves = halves.select(*keys, "row", *[F.when(F.col("_end"), F.col(f"_b_{name}")).otherwise(F.col(f"_a_{name}")).alias(name) for name in totals])
    return halves.groupBy(*keys, "row").agg(*[combine(name).alias(name) for name, (_, combine, _) in totals.items()])
