"""Checkpointed intermediate results with size statistics. They are computed once and survive executor loss."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from termweave.sources.paths import get_shared_folder

BROADCAST_BYTES_CONF = "spark.termweave.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with its row count, estimated in-memory size and aggregates observed on write."""

    rows: DataFrame
    n_rows: int
    n_bytes: float
    totals: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.fits(n_tasks=1)

    def fits(self, n_tasks: float) -> bool:
        """Return whether the rows fit in memory when split across ``n_tasks`` tasks."""
        max_bytes_per_task = int(
            self.rows.sparkSession.conf.get(
                BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        return self.n_bytes <= max_bytes_per_task * n_tasks

    def select(self, *columns: Column | str) -> "Measured":
        """Select a subset of the columns. The original size estimate is kept as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, **aggregates: Column) -> Measured:
    """Checkpoint the DataFrame, computing its row count, size and the named aggregates in the same pass."""
    size_exprs = [_size_sql(field) for field in rows.schema]
    total_bytes = F.expr(
        f"coalesce(sum({' + '.join(['16', *filter(None, size_exprs)])}), 0)"
    )
    observed = rows.observe(
        "measured", F.expr("count(*)"), total_bytes, *aggregates.values()
    )
    checkpointed = checkpoint(observed)
    # Read the metrics from the query execution, because in Spark 4.1 an ``Observation`` leaves the session
    # unserialisable, which breaks ``transform`` on every newly fitted Spark ML model.
    metrics = observed._jdf.queryExecution().observedMetrics().apply("measured")
    n_rows, n_bytes, *values = (metrics.get(i) for i in range(2 + len(aggregates)))
    return Measured(
        checkpointed,
        n_rows,
        n_bytes if all(size_exprs) else math.inf,
        dict(zip(aggregates, values)),
    )


def _size_sql(field: StructField) -> str | None:
    """Return SQL estimating a field's size in bytes, or ``None`` for unsupported nested types (never broadcast)."""
    data_type = field.dataType
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8L * coalesce(array_size(`{field.name}`), 0)"
    return "8" if isinstance(data_type, AtomicType) else None
