"""Hash-partition documents into task-sized blocks and compute corpus-wide counts for the keys in each block.

Each block pre-aggregates its keys and shuffles a four-byte fingerprint and a count per distinct key to that key's
bucket. The bucket sums the counts and returns the totals in request order. All data for one (block, bucket) pair is
packed into a single row, and even a hot key that appears in every document is sent only once per block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termweave.llm.batches import (
    Columns,
    as_arrow_schema,
    group_start_mask,
    pack_binary,
    unpack_binary,
)
from termweave.session import get_max_parallelism

BLOCK_BYTES = 4 << 20
ROW_BYTES = 64
BLOCKS_PER_TASK = 8
BLOCKS_PER_BUCKET = 3

KeyCounts = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Blocks:
    """Documents (``doc_id``, ``text`` and any other columns) with a ``block`` id. Uses in one query share a shuffle.

    Applied functions receive each block sorted and deduplicated by ``doc_id``, keeping the row with the greatest
    text. ``n_rows`` is the number of input rows with that id. Rows with a null id are dropped.
    """

    rows: DataFrame
    n_blocks: int

    @classmethod
    def deal(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        docs = docs.filter(F.col("doc_id").isNotNull()).withColumn(
            "doc_id", F.col("doc_id").cast("long")
        )
        (total_bytes,) = docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)
        ).first()
        n_blocks = max(
            math.ceil((total_bytes or 0) / block_bytes),
            get_max_parallelism(docs.sparkSession),
        )
        return cls(docs.withColumn("block", _block_id(n_blocks)), n_blocks)

    def with_rows(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply ``func`` to each block, cogrouped with the rows of ``other_df`` whose ``doc_id`` maps to that block."""
        return self._beside(
            other_df.withColumn("block", _block_id(self.n_blocks)), func, schema
        )

    def with_key_counts(
        self,
        extract_keys: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, KeyCounts], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block, along with a lookup that returns the corpus-wide count of each of its keys.

        Keys must be uniformly distributed 64-bit hashes, and the lookup must be called with all of the block's keys
        at once. Fewer than one key in a thousand has a fingerprint collision, and colliding keys are counted
        together. Counts are therefore never underestimated and are consistent across blocks.
        """
        n_buckets = max(
            self.n_blocks // BLOCKS_PER_BUCKET,
            get_max_parallelism(self.rows.sparkSession),
        )
        keys_per_slot = np.uint64((1 << 32) // n_buckets + 1)

        def build_count_requests(block: pa.Table) -> pa.Table:
            slots, counts = np.unique(
                extract_keys(_deduplicate_documents(block)) // keys_per_slot,
                return_counts=True,
            )
            buckets = (slots >> np.uint64(32)).astype(np.int32)
            offsets = np.append(np.flatnonzero(group_start_mask(buckets)), len(slots))
            return pa.table(
                {
                    "block": pa.repeat(block["block"][0], len(offsets) - 1),
                    "bucket": buckets[offsets[:-1]],
                    "fingerprints": pack_binary(slots.astype(np.uint32), offsets),
                    "counts": pack_binary(counts.astype(np.uint32), offsets),
                }
            )

        def apply_with_counts(docs: pa.Table, block_responses: pa.Table) -> Columns:
            totals, _ = unpack_binary(
                block_responses.sort_by("bucket")["counts"], np.uint32
            )
            return func(
                docs,
                lambda keys: totals[
                    np.unique(keys // keys_per_slot, return_inverse=True)[1]
                ],
            )

        requests = _group_round_robin(self.rows, "block", self.n_blocks).applyInArrow(
            build_count_requests,
            "block int, bucket int, fingerprints binary, counts binary",
        )
        responses = _group_round_robin(requests, "bucket", n_buckets).applyInArrow(
            _sum_key_counts, "block int, bucket int, counts binary"
        )
        return self._beside(responses, apply_with_counts, schema)

    def _beside(
        self, other_df: DataFrame, func: Callable, schema: str | StructType
    ) -> DataFrame:
        arrow_schema = as_arrow_schema(schema)

        def apply_to_block(block: pa.Table, other_rows: pa.Table) -> pa.Table:
            return pa.table(
                dict(func(_deduplicate_documents(block), other_rows)),
                schema=arrow_schema,
            )

        cogrouped = _group_round_robin(self.rows, "block", self.n_blocks).cogroup(
            _group_round_robin(other_df, "block", self.n_blocks)
        )
        return cogrouped.applyInArrow(apply_to_block, schema)


def _block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int")


def _group_round_robin(df: DataFrame, id_col: str, n_groups: int) -> GroupedData:
    """Group by a sequential id, assigning groups to partitions round-robin; hashing so few keys would cause skew."""
    n_tasks = max(n_groups // BLOCKS_PER_TASK, get_max_parallelism(df.sparkSession))
    return df.repartitionById(n_tasks, id_col).groupBy(id_col)


def _deduplicate_documents(block: pa.Table) -> pa.Table:
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "descending")])
    _, first_indices, n_rows = np.unique(
        sorted_block["doc_id"].to_numpy(), return_index=True, return_counts=True
    )
    return sorted_block.take(first_indices).append_column("n_rows", pa.array(n_rows))


def _sum_key_counts(asked: pa.Table) -> pa.Table:
    fingerprints, offsets = unpack_binary(asked["fingerprints"], np.uint32)
    order = np.argsort(fingerprints)
    group_starts = np.flatnonzero(group_start_mask(fingerprints[order]))
    sums = np.add.reduceat(
        unpack_binary(asked["counts"], np.uint32)[0][order],
        group_starts,
        dtype=np.int64,
    )
    totals = np.empty(len(order), np.uint32)
    totals[order] = np.repeat(
        np.minimum(sums, 0xFFFFFFFF).astype(np.uint32),
        np.diff(group_starts, append=len(order)),
    )
    return asked.select(["block", "bucket"]).append_column(
        "counts", pack_binary(totals, offsets)
    )
