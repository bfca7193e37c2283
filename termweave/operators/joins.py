"""Joins for heavily skewed keys such as words, where a few hot keys account for most rows."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.operators.measured import Measured, checkpoint, materialize

MAX_HOT_KEYS = 100_000
PROBE_FRACTION = 0.01
ROSTER_BLOCK = 1000


def skew_aware_join(
    facts: DataFrame,
    table: Measured,
    on: Sequence[str],
    how: str = "inner",
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup table with few rows per key. Supports inner, left, semi and anti joins.

    A small table is broadcast. Otherwise, facts with hot keys (those in more than 1 / :data:`MAX_HOT_KEYS` of all
    facts) are joined to a broadcast of just those keys, while the long tail is shuffled and partitions evenly. Hot
    keys are detected by sampling unless ``hot_keys`` is supplied from :func:`get_hot_keys`. They affect only the join
    strategy, never the result. When the table is not broadcast, ``facts`` is scanned two or three times, so pass
    expensive inputs through :func:`checkpoint_if_reused` first.
    """
    keys = list(on)
    if table.is_small:
        return facts.join(F.broadcast(table.rows), keys, how)

    # Cast the keys to strings so that both sides hash equally even if their numeric types differ.
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    if hot_keys is None:
        sampled = (
            facts.sample(PROBE_FRACTION, seed=0).groupBy(key_hash.alias("_hot")).count()
        )
        key_counts = materialize(sampled, most=F.max("count"), count=F.sum("count"))
        if (key_counts.totals["most"] or 0) <= _hot_key_threshold(key_counts, "count"):
            return facts.join(with_join_hint(table), keys, how)
        hot_key_hashes = get_hot_keys(key_counts, "count").select("_hot")
    else:
        hot_key_hashes = hot_keys.select(key_hash.alias("_hot"))

    def join_hot_keys(df: DataFrame, join_type: str) -> DataFrame:
        return df.join(
            F.broadcast(hot_key_hashes), key_hash == F.col("_hot"), join_type
        )

    hot_table = materialize(join_hot_keys(table.rows, "left_semi"))
    hot_facts = join_hot_keys(facts, "left_semi").join(
        with_join_hint(hot_table), keys, how
    )
    return hot_facts.unionByName(
        join_hot_keys(facts, "left_anti").join(with_join_hint(table), keys, how)
    )


def get_hot_keys(counts: Measured, count_col: str) -> DataFrame:
    """Return up to :data:`MAX_HOT_KEYS` most frequent keys. ``counts.totals[count_col]`` must be that column's sum."""
    return counts.rows.filter(F.col(count_col) > _hot_key_threshold(counts, count_col))


def with_join_hint(table: Measured) -> DataFrame:
    """Add a broadcast, shuffle hash or sort-merge join hint based on measured size rather than Spark's estimate."""
    if table.is_small:
        return table.rows.hint("broadcast")
    n_partitions = int(table.rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return table.rows.hint("shuffle_hash" if table.fits(n_partitions / 2) else "merge")


def checkpoint_if_reused(facts: DataFrame, table: Measured) -> DataFrame:
    """Checkpoint ``facts`` if a :func:`skew_aware_join` with ``table`` would scan it more than once."""
    return facts if table.is_small else checkpoint(facts)


def member_block_id(members: Measured, member_col: Column) -> Column:
    """Return the ``block`` that :func:`with_member_list` assigns this member to."""
    return F.pmod(F.hash(member_col), F.lit(_n_blocks(members))).alias("block")


def with_member_list(
    rows: DataFrame, members: Measured, member_col: Column
) -> DataFrame:
    """Add the list of all members, such as submissions or models, to every row as the array column ``roster``.

    A long list is hash-partitioned into blocks of about :data:`ROSTER_BLOCK`, and each row is repeated per ``block``.
    """
    blocks = members.rows.groupBy(member_block_id(members, member_col)).agg(
        F.collect_list(member_col).alias("roster")
    )
    replicated = rows.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(_n_blocks(members) - 1)))
    )
    return skew_aware_join(replicated, replace(members, rows=blocks), ["block"])


def _hot_key_threshold(counts: Measured, count_col: str) -> float:
    return max((counts.totals[count_col] or 0) / MAX_HOT_KEYS, 1)


def _n_blocks(members: Measured) -> int:
    return members.n_rows // ROSTER_BLOCK + 1
