"""An exact similarity join on word shingles, computed as a blocked product of the sparse document-by-shingle matrix.

The product of that matrix with its transpose holds the overlap of every document pair. Two documents are *linked* if
they meet the similarity threshold. Bounds derived from the set sizes prune nearly all of the product up front:

* A column with a single entry contributes to no overlap, and a row left with too few entries cannot be linked.
* Rows that are identical after this pruning, and had equal sizes, are collapsed into one equivalence *class*.
* Prefix filtering: with columns sorted by ascending frequency, two linked rows share a column within a short *prefix*
  of each. The later that column appears in one row, the smaller the other row must be.

Classes are partitioned into blocks of bounded size, with similar classes mostly co-located. A row is sent to a tile
(a pair of blocks) only if the other block has a row of compatible size with one of its prefix columns. Each tile
returns a spanning forest and link counts rather than all pairs. Shingles are compared by 64-bit hashes.

Counting the links in a large cluster of near-duplicates requires all of its tiles. Finding its component does not: a
first pass compares each block only with the block of the cluster's most representative row, and a second pass skips
rows that are already connected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.batches import (
    Columns,
    group_start_mask,
    lengths_to_offsets,
    concat_ranges,
)
from termweave.llm.blocks import BLOCK_BYTES, Blocks, KeyCounts
from termweave.llm.components import connected_components, local_components
from termweave.llm.words import WordBatch
from termweave.operators.joins import skew_aware_join
from termweave.operators.measured import Measured, checkpoint, materialize
from termweave.session import get_max_parallelism

ENTRIES_PER_ROW = 1024
PANEL_COLUMNS = 1024
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    count_links: bool = True,
    block_rows: int = 768,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than ``width`` words is one shingle; null
    or blank text has none and is never linked. A block holds about ``block_rows`` matrix rows, fewer if they are long.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component), ``n_rows`` and,
    with ``count_links``, the number of other documents it is linked to as ``n_links``. Components are exact either way.

    Rows with a null ``doc_id`` are dropped. The rest are deduplicated by ``doc_id``, keeping the greatest text, and
    ``n_rows`` is the number of input rows with that id. Other columns are ignored. Empty input gives an empty result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    product = _Product(width, percent)
    blocks = Blocks.deal(
        docs.select("doc_id", F.col("text").cast("string")), block_bytes
    )
    schema = "doc_id long, n_rows long, size long, class binary, anchor long, n_prefix int, columns array<long>"
    matrix = _checkpoint_and_release(
        blocks.with_key_counts(product.shingles, product.rows, schema)
    )

    members = matrix.filter("class IS NOT NULL")
    class_attributes = [
        F.any_value(name, True).alias(name)
        for name in ("size", "anchor", "n_prefix", "columns")
    ]
    classes = members.groupBy("class").agg(
        F.min("doc_id").alias("node"),
        F.count("*").alias("n_members"),
        *class_attributes,
    )
    weighted = classes.withColumn(
        "weight", F.greatest(F.size("columns") / ENTRIES_PER_ROW, F.lit(1.0))
    )
    classes = materialize(weighted, weight=F.sum("weight"))

    rows = _assign_blocks(classes, block_rows)
    has_self_link = product.is_link(F.size("columns").cast("long"), 2 * F.col("size"))
    result_cols = {"root": F.coalesce("root", F.when(has_self_link, F.col("node")))}
    if count_links:
        result_cols["n_links"] = F.when(
            has_self_link, F.col("n_members") - 1
        ).otherwise(0) + F.zeroifnull("n_links")
    components = (
        _find_components_with_link_counts if count_links else _find_components
    )(rows, product)
    per_class = (
        classes.rows.join(components, "node", "left")
        .withColumns(result_cols)
        .select("class", *result_cols)
    )

    labelled_members = skew_aware_join(members, materialize(per_class), ["class"])
    return labelled_members.unionByName(
        matrix.filter("class IS NULL"), allowMissingColumns=True
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "doc_id").alias("component_id"),
        "n_rows",
        *([F.zeroifnull("n_links").alias("n_links")] if count_links else []),
    )


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the :func:`jaccard_components`, preserving all columns."""
    is_representative = F.col("doc_id") == F.col("component_id")
    duplicate_ids = components.filter(
        ~is_representative | (F.col("n_rows") > 1)
    ).select("doc_id", is_representative.alias("stays"))
    duplicate_ids = materialize(duplicate_ids, n_repeated=F.count_if("stays"))
    unique_docs = skew_aware_join(
        docs.filter("doc_id IS NOT NULL"),
        duplicate_ids.select("doc_id"),
        ["doc_id"],
        "left_anti",
    )
    if not duplicate_ids.totals["n_repeated"]:
        return unique_docs
    repeated_docs = skew_aware_join(
        docs,
        materialize(duplicate_ids.rows.filter("stays").select("doc_id")),
        ["doc_id"],
        "left_semi",
    )
    deduplicated = (
        repeated_docs.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), F.struct("text")).alias("row"))
        .select("row.*")
    )
    return unique_docs.union(deduplicated)


def _checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and delete the upstream shuffle files immediately, without waiting for garbage collection."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return checkpoint(rows.select("*"))
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _assign_blocks(classes: Measured, block_rows: int) -> DataFrame:
    """Assign a ``block`` by hashing each row's anchor, salting skewed anchors into parts of about half a block."""
    n_blocks = max(
        math.ceil((classes.totals["weight"] or 0) / block_rows),
        get_max_parallelism(classes.rows.sparkSession),
    )
    salt_counts = classes.rows.groupBy("anchor").agg(
        F.ceil(2 * F.sum("weight") / block_rows).alias("n_parts")
    )
    rows = skew_aware_join(
        classes.rows, materialize(salt_counts.filter("n_parts > 1")), ["anchor"], "left"
    )
    salt = F.pmod(F.xxhash64("node"), F.coalesce("n_parts", F.lit(1)))
    return rows.withColumn("block", F.pmod(F.xxhash64("anchor", salt), F.lit(n_blocks)))


def _find_components_with_link_counts(
    rows: DataFrame, product: "_Product"
) -> DataFrame:
    """Return the ``root`` and ``n_links`` of every linked ``node``, evaluating all candidate tiles."""
    candidates = _assign_candidate_blocks(
        rows,
        _build_prefix_index(rows, product.percent).withColumn("leads", F.lit(True)),
    )
    forest = _multiply(
        candidates.unionByName(_assign_diagonal_tiles(rows)), product
    ).rows
    return connected_components(forest).join(
        forest.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node"
    )


def _find_components(rows: DataFrame, product: "_Product") -> DataFrame:
    """Return the ``root`` of every linked ``node``, using two passes over far fewer tiles than link counting needs."""
    entries = _build_prefix_index(rows, product.percent)
    representative_block = F.max_by("block", F.struct("leeway", "block"))
    cross_block = _filter_cross_group_entries(
        entries, "block", representative_block
    ).withColumn("leads", F.expr("block = chosen"))
    forest = _multiply(
        _assign_candidate_blocks(rows, cross_block).unionByName(
            _assign_diagonal_tiles(rows)
        ),
        product,
    )
    initial_components = materialize(connected_components(forest.rows))

    with_roots = skew_aware_join(
        entries, initial_components, ["node"], "left"
    ).withColumn("root", F.coalesce("root", "node"))
    cross_component = _filter_cross_group_entries(
        with_roots, "root", F.max_by("root", "n_entries")
    ).withColumn("leads", F.expr("root != chosen"))
    extra_links = _multiply(_assign_candidate_blocks(rows, cross_component), product)
    if not extra_links.n_rows:
        return initial_components.rows
    return connected_components(
        extra_links.rows.select("node", "other").union(initial_components.rows)
    )


def _build_prefix_index(rows: DataFrame, percent: int) -> DataFrame:
    """Explode each row into one entry per prefix column.

    ``reach`` is the maximum size of a row it can be linked to if the two share no earlier column.
    """
    entries = rows.withColumn("n_shared", F.size("columns").cast("long")).select(
        "node",
        "block",
        "size",
        "n_shared",
        F.posexplode(F.slice("columns", 1, "n_prefix")).alias("place", "column"),
    )
    max_match_size = F.expr(
        f"{100 + percent} * (n_shared - place) div {percent} - size"
    )
    return entries.select(
        "column", "node", "block", "size", max_match_size.alias("reach")
    )


def _filter_cross_group_entries(
    entries: DataFrame, group_col: str, chosen_agg: Column
) -> DataFrame:
    """Keep entries whose column spans several ``group_col`` values and whose ``reach`` covers its smallest row.

    ``chosen_agg`` selects one group per column, which is returned as ``chosen``.
    """
    group_stats = entries.groupBy("column", group_col).agg(
        F.count("*").alias("n_entries"),
        F.min("size").alias("smallest"),
        F.expr("max(reach / size) AS leeway"),
    )
    column_stats = group_stats.groupBy("column").agg(
        chosen_agg.alias("chosen"),
        F.min("smallest").alias("smallest"),
        F.count("*").alias("n_sides"),
    )
    return skew_aware_join(
        entries, materialize(column_stats.filter("n_sides > 1")), ["column"]
    ).filter("reach >= smallest")


def _assign_candidate_blocks(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Pair each row with every other block that may hold a link. At least one matching entry must have ``leads`` set."""
    block_bounds = entries.groupBy(
        "column", "leads", F.col("block").alias("partner")
    ).agg(F.min("size").alias("least"), F.max("reach").alias("furthest"))
    exploded_bounds = block_bounds.withColumn(
        "leads", F.expr("explode(if(leads, array(true, false), array(true)))")
    )
    joined = skew_aware_join(entries, materialize(exploded_bounds), ["column", "leads"])
    partners = joined.filter(
        "partner != block AND least <= reach AND size <= furthest"
    ).select("node", "partner")
    return skew_aware_join(rows, materialize(partners.distinct()), ["node"])


def _assign_diagonal_tiles(rows: DataFrame) -> DataFrame:
    return rows.withColumn("partner", F.col("block"))


def _multiply(tile_assignments: DataFrame, product: "_Product") -> Measured:
    tile_key = [
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    ]
    rows = tile_assignments.select(
        *tile_key, "block", "node", "n_members", "size", "n_prefix", "columns"
    )
    tiles = rows.repartition(
        get_max_parallelism(tile_assignments.sparkSession), "low", "high"
    ).groupBy("low", "high")
    return materialize(
        tiles.applyInArrow(
            lambda rows: product.multiply(rows), "node long, other long, n_links long"
        )
    )


@dataclass(frozen=True)
class _Product:
    width: int
    percent: int

    def is_link(self, overlap, size_sum):
        """Check whether two sets meet the Jaccard threshold. Accepts NumPy arrays or Spark columns."""
        return (100 + self.percent) * overlap >= self.percent * size_sum

    def shingles(self, docs: pa.Table) -> np.ndarray:
        return self._entries(docs)[1]

    def rows(self, docs: pa.Table, lookup_counts: KeyCounts) -> Columns:
        """Return each document's shingle count and, if it can be linked, its equivalence class.

        Only the first document of each class in the block carries the shared columns.
        """
        row, column = self._entries(docs)
        frequency = lookup_counts(column)
        size = np.bincount(row, minlength=len(docs))
        min_overlap = -(-self.percent * size // 100)
        n_prefix = (
            np.bincount(row[frequency > 1], minlength=len(docs)) - min_overlap + 1
        )
        keep_mask = (frequency > 1) & (n_prefix[row] > 0)
        row = row[keep_mask]
        column = column[keep_mask].view(np.int64)
        frequency = frequency[keep_mask]
        column = column[np.lexsort((column, frequency, row))]
        offsets = lengths_to_offsets(np.bincount(row, minlength=len(docs)))

        classes, anchors, columns = ([None] * len(docs) for _ in range(3))
        seen = set()
        for i in np.flatnonzero(np.diff(offsets)):
            doc_columns = column[offsets[i] : offsets[i + 1]]
            classes[i] = xxhash.xxh3_128_digest(
                doc_columns.tobytes(), seed=int(size[i])
            )
            if classes[i] not in seen:
                seen.add(classes[i])
                # Similar rows differ in their rare columns, so they tend to share the minimum hash of the rest.
                anchors[i], columns[i] = (
                    doc_columns[n_prefix[i] - 1 :].min(),
                    doc_columns,
                )
        return {
            "doc_id": docs["doc_id"],
            "n_rows": docs["n_rows"],
            "size": size,
            "class": classes,
            "anchor": anchors,
            "n_prefix": n_prefix,
            "columns": columns,
        }

    def multiply(self, tile: pa.Table) -> pa.Table:
        """Return the number of linked documents and the local component root for each linked row in the tile."""
        node, size, n_members = (
            tile[name].to_numpy() for name in ("node", "size", "n_members")
        )
        lengths = pc.list_value_length(tile["columns"]).to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        columns = pc.list_flatten(tile["columns"]).to_numpy()
        is_diagonal = tile["low"][0] == tile["high"][0]
        in_low_block = pc.equal(tile["block"], tile["low"]).to_numpy()

        def get_entries(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return (
                np.repeat(np.arange(len(rows)), lengths[rows]),
                columns[concat_ranges(starts[rows], lengths[rows])],
            )

        n_links = np.zeros(len(tile), np.int64)
        local_root = node.copy()
        n_prefix = tile["n_prefix"].to_numpy()
        for group in _iter_connected_row_groups(
            columns[concat_ranges(starts, n_prefix)], n_prefix
        ):
            group = group[np.argsort(node[group])]
            left_pos = np.flatnonzero(in_low_block[group])
            right_pos = np.flatnonzero(~in_low_block[group] | is_diagonal)
            left, right = group[left_pos], group[right_pos]
            if not len(left) or not len(right):
                continue
            links = self.is_link(
                _compute_overlaps(*get_entries(left), *get_entries(right)),
                size[left, None] + size[right],
            )
            if is_diagonal:
                links = np.triu(links, 1)
            n_links[left] += links @ n_members[right]
            n_links[right] += n_members[left] @ links
            i, j = np.nonzero(links)
            local_root[group] = node[group][
                local_components(len(group), left_pos[i], right_pos[j])
            ]
        return pa.table({"node": node, "other": local_root, "n_links": n_links}).filter(
            n_links > 0
        )

    def _entries(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents' nonzero matrix entries in COO format, as row indices and shingle hashes."""
        words = WordBatch(docs["text"], lower=True)
        n_shingles = np.maximum(
            words.counts - self.width + 1, np.minimum(words.counts, 1)
        )
        starts = concat_ranges(words.offsets[:-1], n_shingles)
        row = words.text_of[starts]
        column = words.window_hashes(self.width)[starts]
        for start, end in pairwise(lengths_to_offsets(n_shingles).tolist()):
            column[start:end].sort()
        distinct_mask = group_start_mask(row, column)
        return row[distinct_mask], column[distinct_mask]


def _iter_connected_row_groups(
    columns: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield groups of two or more rows connected by shared columns; the product is zero between groups."""
    row = np.repeat(np.arange(len(lengths)), lengths)
    _, first_indices, inverse = np.unique(
        columns, return_index=True, return_inverse=True
    )
    root = local_components(len(lengths), row, row[first_indices][inverse])
    return (
        np.flatnonzero(root == group_root)
        for group_root in np.flatnonzero(np.bincount(root) > 1)
    )


def _compute_overlaps(
    left_row: np.ndarray,
    left_column: np.ndarray,
    right_row: np.ndarray,
    right_column: np.ndarray,
):
    """Compute ``left @ right.T`` for two sparse binary matrices, summing over dense panels of their common columns."""
    common_columns = np.intersect1d(left_column, right_column)

    def iter_panels(row: np.ndarray, column: np.ndarray) -> Iterator[np.ndarray]:
        n_rows, order = row[-1] + 1, np.argsort(column)
        row, column = row[order], column[order]
        for start in range(0, len(common_columns), PANEL_COLUMNS):
            panel_columns = common_columns[start : start + PANEL_COLUMNS]
            entry_starts = np.searchsorted(column, panel_columns)
            n_entries = np.searchsorted(column, panel_columns, "right") - entry_starts
            panel = np.zeros((n_rows, len(panel_columns)), np.float32)
            panel[
                row[concat_ranges(entry_starts, n_entries)],
                np.repeat(np.arange(len(panel_columns)), n_entries),
            ] = 1
            yield panel

    overlaps = np.zeros((left_row[-1] + 1, right_row[-1] + 1), np.int64)
    for left, right in zip(
        iter_panels(left_row, left_column), iter_panels(right_row, right_column)
    ):
        overlaps += (left @ right.T).astype(np.int32)
    return overlaps
