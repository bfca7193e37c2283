"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence capacity.

One packing plan is computed for the whole corpus from the histogram of chunk lengths, which has at most ``capacity``
rows. Each chunk is then assigned a slot by its rank among chunks of the same length. Ranks are per-partition counters
plus a prefix sum over partitions, which avoids sorting the token ids or the chunks of a heavily skewed length.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweave.llm.batches import (
    Columns,
    map_batches,
    lengths_to_offsets,
    pack_binary,
    apply_batch_udf,
    concat_ranges,
)
from termweave.llm.packing_plan import PlacementRun, plan_packing
from termweave.llm.token_ids import Encoder
from termweave.operators.joins import skew_aware_join
from termweave.operators.measured import checkpoint, materialize


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    payload: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack its chunks into sequences of at most ``capacity`` tokens.

    A longer document is split into full-size chunks, except the first, which holds the remainder. Returns one row per
    chunk: ``doc_id``, ``piece`` (0-based chunk index), ``start`` (within the document), ``length``, ``ids``
    (little-endian uint32), ``sequence_id`` and ``offset`` (within the sequence). ``payload`` maps column names to
    expressions over ``ids`` that are stored instead of ``ids``.

    Null or empty text becomes the single token ``end_id``. Every row is packed, including duplicates and rows with a
    null id. Other columns are ignored, and an empty input returns an empty result. The tokenizer JSON file only needs
    to exist on the driver.
    """
    sc = docs.sparkSession.sparkContext
    definition = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    )
    tokenized = map_batches(
        texts,
        partial(
            _tokenize_and_chunk, definition=definition, capacity=capacity, end_id=end_id
        ),
        "doc_id long, piece int, start long, length long, task int, rank long, ids binary",
    )
    payload = {"ids": F.col("ids")} if payload is None else payload
    chunks = checkpoint(
        tokenized.select(
            *tokenized.columns[:-1],
            *(value.alias(name) for name, value in payload.items())
        )
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("count")
    partition_counts = materialize(
        chunks.groupBy("length", "task").count().withColumn("n_before", rank_offset)
    )
    histogram = dict(partition_counts.rows.groupBy("length").sum("count").collect())
    runs = sc.broadcast(
        np.array(plan_packing(histogram, capacity), np.int64).reshape(
            -1, len(PlacementRun._fields)
        )
    )

    global_rank = F.col("n_before") + F.col("rank")
    placement_cols = apply_batch_udf(
        partial(_assign_placements, runs=runs),
        "sequence_id long, offset long",
        "length",
        global_rank,
    )
    packed = skew_aware_join(
        chunks,
        partition_counts.select("length", "task", "n_before"),
        ["length", "task"],
    ).withColumns(placement_cols)
    return packed.select(
        "doc_id", "piece", "start", "length", *payload, "sequence_id", "offset"
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, capacity: int, end_id: int
) -> Iterator[Columns]:
    encoder = None
    running_counts = np.zeros(capacity + 1, np.int64)
    for batch in batches:
        encoder = encoder or Encoder(definition.value)
        ids, offsets = encoder.encode(batch["text"])
        n_tokens = np.diff(offsets) + 1
        n_chunks = -(-n_tokens // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
        chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        stop = n_tokens[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
        length = np.minimum(stop, capacity)

        rank = np.empty_like(length)
        batch_counts = np.bincount(length, minlength=capacity + 1)
        rank[np.argsort(length, kind="stable")] = concat_ranges(
            running_counts, batch_counts
        )
        running_counts += batch_counts
        yield {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx,
            "start": stop - length,
            "length": length,
            "task": np.full(len(doc_idx), TaskContext.get().partitionId()),
            "rank": rank,
            "ids": pack_binary(
                np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False),
                lengths_to_offsets(length),
            ),
        }


def _assign_placements(lengths: pa.Array, ranks: pa.Array, runs: Broadcast) -> Columns:
    plan = PlacementRun(*runs.value.T)
    slot_offsets = lengths_to_offsets(plan.n_sequences * plan.n_each)
    slot = (
        slot_offsets[np.searchsorted(plan.length, lengths.to_numpy())]
        + ranks.to_numpy()
    )
    run_idx = np.searchsorted(slot_offsets, slot, "right") - 1
    sequence_idx, position = np.divmod(
        slot - slot_offsets[run_idx], plan.n_each[run_idx]
    )
    return {
        "sequence_id": plan.first_sequence[run_idx] + sequence_idx,
        "offset": plan.offset[run_idx] + position * plan.length[run_idx],
    }
