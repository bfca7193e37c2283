"""Append-only tables with tiered compaction, so that reads scan few folders even after many small appends.

Each append to a period creates a segment. Once a period has :data:`FAN_IN` segments at one level, they are compacted
into one segment at the next level. After ``n`` appends, both a period's segment count and its write amplification
are about ``log n``. Every version has a manifest of the live segments, so older versions need not be opened to
find them.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.sources.tables import create_small_df
from termweave.sources.versioned import VersionedFolder

FAN_IN = 8
MANIFEST = "segments"
_MANIFEST_SCHEMA = "table string, period long, level int, version string"


class Segment(NamedTuple):
    table: str
    period: int
    level: int
    version: str


@dataclass(frozen=True)
class SegmentedTables:
    """Tables with the given ``schemas``, partitioned by a non-null, low-cardinality ``period long`` such as a week."""

    folder: VersionedFolder
    schemas: Mapping[str, str]

    def segments(self) -> list[Segment]:
        latest = self.folder.latest()
        if latest is None:
            return []
        manifest_df = self.folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{latest.path}/{MANIFEST}"
        )
        return [Segment(*row) for row in manifest_df.collect()]

    def read(self, table: str, periods: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given periods."""
        table_segments = [seg for seg in self.segments() if seg.table == table]
        return self._scan(
            table,
            [seg for seg in table_segments if periods is None or seg.period in periods],
        )

    def append(self, tables: Mapping[str, DataFrame], number: int) -> None:
        """Append to the given tables in a single version. Each input DataFrame is evaluated twice."""
        segments = self.segments()
        with self.folder.new_version(full=False, number=number) as version_path:
            for table, rows in tables.items():
                to_compact: list[Segment] = []
                for period in collect_periods(rows):
                    level = 0
                    while (
                        len(
                            level_segments := [
                                seg
                                for seg in segments
                                if seg[:3] == (table, period, level)
                            ]
                        )
                        >= FAN_IN - 1
                    ):
                        to_compact, level = to_compact + level_segments, level + 1
                    segments.append(
                        Segment(table, period, level, version_path.rpartition("/")[2])
                    )
                segments = [seg for seg in segments if seg not in to_compact]
                output_df = rows.unionByName(self._scan(table, to_compact)).withColumn(
                    "part", F.col("period")
                )
                output_df.hint("rebalance", "part").write.partitionBy("part").parquet(
                    f"{version_path}/{table}"
                )
            manifest_df = create_small_df(
                self.folder.spark, [seg._asdict() for seg in segments], _MANIFEST_SCHEMA
            )
            manifest_df.coalesce(1).write.parquet(f"{version_path}/{MANIFEST}")

    def _scan(self, table: str, segments: list[Segment]) -> DataFrame:
        segment_paths = (
            f"{self.folder.path}/{seg.version}/{table}/part={seg.period}"
            for seg in segments
        )
        return self.folder.spark.read.schema(self.schemas[table]).parquet(
            *segment_paths
        )


def collect_periods(rows: DataFrame) -> set[int]:
    return {row.period for row in rows.select("period").distinct().collect()}
