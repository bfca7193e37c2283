"""Top-k, row numbers and running totals that avoid moving a whole table or large group into a single partition.

Every sort order must be free of ties and should reference plain columns, because Spark re-evaluates sort
expressions on each comparison.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.operators.joins import skew_aware_join
from termweave.operators.measured import checkpoint, materialize

SortOrder = Sequence[Column | str]

# Spark's default window group limit threshold: up to this rank, each group is truncated before the shuffle.
GROUP_LIMIT = 1000
FAN_IN = 4
# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROW_IN_PARTITION = (1 << 33) - 1


def top_k(
    rows: DataFrame,
    k: int,
    order: SortOrder,
    by: Sequence[str] = (),
    max_group_size: int | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of the table or of each group, with a 1-based ``rank``.

    A large ``k`` uses a tree reduction. Rows are hashed into buckets of about ``k`` times :data:`FAN_IN` rows, and
    each round keeps the first ``k`` per bucket until one bucket remains. Passing ``max_group_size`` avoids a count.
    """
    if k <= GROUP_LIMIT:
        return _top_k_by_window(
            rows if by else rows.orderBy(*order).limit(k), k, order, by
        )
    n_buckets = math.ceil(
        (rows.count() if max_group_size is None else max_group_size) / (k * FAN_IN)
    )
    while n_buckets > 1:
        bucketed = rows.withColumn(
            "_heat", F.pmod(F.xxhash64(*rows.columns), F.lit(n_buckets))
        )
        rows = _top_k_by_window(bucketed, k, order, [*by, "_heat"]).drop(
            "_heat", "rank"
        )
        n_buckets = math.ceil(n_buckets / FAN_IN)
    return _top_k_by_window(rows, k, order, by)


def with_global_index(rows: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add a 0-based global row index in the given order as the column ``name``.

    Rows are range-partitioned, sorted and checkpointed, which fixes their partition assignment. Per-partition counts
    then give each partition's offset. The input is read twice, because Spark samples it to choose the range bounds.
    """
    partitioned = _range_partition(rows, order)
    (offset,) = _partition_offsets(partitioned, [F.lit(1)])
    return partitioned.withColumn(name, offset + F.col("_row")).drop("_range", "_row")


def with_group_index(
    rows: DataFrame, by: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add a 0-based row index within each group as the column ``name``, along with ``group_size``."""
    indexed = with_global_index(rows, [*by, *order], name)
    group_stats = indexed.groupBy(*by).agg(
        F.min(name).alias("_start"), F.count("*").alias("group_size")
    )
    return (
        skew_aware_join(indexed, materialize(group_stats), by)
        .withColumn(name, F.col(name) - F.col("_start"))
        .drop("_start")
    )


def with_running_totals(
    rows: DataFrame, order: SortOrder, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named integer expression in ``amounts``."""
    partitioned = _range_partition(rows, order)
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = _partition_offsets(partitioned, list(amounts.values()))
    totals = {
        name: offset + F.sum(amount).over(running_window)
        for (name, amount), offset in zip(amounts.items(), offsets)
    }
    return partitioned.withColumns(totals).drop("_range", "_row")


def _top_k_by_window(
    rows: DataFrame, k: int, order: SortOrder, by: Sequence[str]
) -> DataFrame:
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(f"rank <= {k}")


def _range_partition(rows: DataFrame, order: SortOrder) -> DataFrame:
    position_cols = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION),
    }
    return checkpoint(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(position_cols)
    )


def _partition_offsets(
    partitioned: DataFrame, amounts: Sequence[Column]
) -> list[Column]:
    """Return each amount's sum over all preceding partitions. Collects one row per shuffle partition."""
    subtotals = {
        row[0]: row[1:]
        for row in partitioned.groupBy("_range").agg(*map(F.sum, amounts)).collect()
    }
    ordered_subtotals = [
        subtotals.get(i, [0] * len(amounts))
        for i in range(max(subtotals, default=0) + 1)
    ]
    offset_literals = (
        ",".join(f"{offset}L" for offset in accumulate(sums, initial=0))
        for sums in zip(*ordered_subtotals)
    )
    return [F.expr(f"array({values})[_range]") for values in offset_literals]
