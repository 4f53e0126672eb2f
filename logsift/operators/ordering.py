"""Exact positions within ordered groups, without sending a group to one task.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sorts each group in
a single task, so one very busy group (a service account, a majority class)
becomes the straggler of the whole job. Here a group is cut into ordered
pieces by a *bucket* column that never decreases along the order, e.g. the
second of the event time or the high bits of a random sort key:

1. each (group, bucket) piece is gathered and sorted as one small array -
   one shuffle, spread over all tasks however large the group;
2. the gathered pieces are counted (one small row per piece crosses the
   network, and the input is read once), and a running sum of the counts over each
   group's pieces gives each piece's offset;
3. the pieces are exploded again with position = offset + place in piece.

The result equals ``row_number()`` over the whole group, ties broken by the
full order. A piece must fit in a task's memory, so buckets should be fine
(seconds of one user's activity, 2^20 hash ranges of one class).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__piece"
_ITEMS = "__items"
_ROWS = "__piece_rows"
_OFFSET = "__piece_offset"
_SPAN = "__span"


def second_bucket(ts: Column) -> Column:
    """Pieces of one second: monotone in any order that starts with ``ts``."""
    return F.unix_seconds(ts)


def hash_prefix_bucket(key: Column, bits: int = 20) -> Column:
    """Pieces by the top ``bits`` of a signed 64-bit hash key, in key order."""
    return F.shiftright(key, 64 - bits)


def _sum_before(value: str, group_cols: Sequence[str], order: str) -> Column:
    earlier = Window.partitionBy(*group_cols).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(earlier), F.lit(0))


def positions_in_groups(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                        bucket: Column, pos_col: str = "pos",
                        size_col: str | None = None, span: int | None = None) -> DataFrame:
    """Add the 1-based rank of each row in its group, ascending by ``order_cols``.

    ``bucket`` must be non-decreasing along ``order_cols`` within a group and
    group columns must be non-null. With ``size_col`` the group's row count is
    added too. All columns of ``df`` are kept. Where a group can have pieces
    without end, ``span`` sums them in two levels: first within every ``span``
    numbers of the bucket, then over those sums.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    rest = [c for c in df.columns if c not in group_cols and c not in order_cols]
    fields = order_cols + rest
    keys = group_cols + [_BUCKET]
    item = F.struct(*[F.col(f"`{c}`") for c in fields])
    staged = df.withColumn(_BUCKET, bucket)
    # Said here, as the join below would say it on one side only and then not share the shuffle.
    for key in keys:
        staged = staged.where(F.col(key).isNotNull())
    pieces = staged.groupBy(*keys).agg(F.array_sort(F.collect_list(item)).alias(_ITEMS))
    sizes = pieces.select(*keys, F.size(_ITEMS).alias(_ROWS))  # shares the shuffle of the pieces
    level = [_SPAN] if span else []
    if span:
        sizes = sizes.withColumn(_SPAN, F.floor(F.col(_BUCKET) / span))
    sizes = sizes.withColumn(_OFFSET, _sum_before(_ROWS, group_cols + level, _BUCKET))
    extra = [size_col] if size_col else []
    if span:
        spans = sizes.groupBy(*group_cols, _SPAN).agg(F.sum(_ROWS).alias("__span_rows"))
        spans = spans.withColumn("__before", _sum_before("__span_rows", group_cols, _SPAN))
        if size_col:
            spans = spans.withColumn(size_col, F.sum("__span_rows").over(Window.partitionBy(*group_cols)))
        sizes = (sizes.join(spans.drop("__span_rows"), group_cols + level)
                 .withColumn(_OFFSET, F.col(_OFFSET) + F.col("__before")).drop(_SPAN, "__before"))
    elif size_col:
        sizes = sizes.withColumn(size_col, F.sum(_ROWS).over(Window.partitionBy(*group_cols)))
    placed = pieces.join(sizes.drop(_ROWS), keys).select(
        *group_cols, _OFFSET, *extra, F.posexplode(_ITEMS).alias("__i", "__item"))
    return placed.select(*group_cols, *[F.col(f"__item.`{c}`").alias(c) for c in fields],
                         (F.col(_OFFSET) + F.col("__i") + 1).alias(pos_col), *extra)
