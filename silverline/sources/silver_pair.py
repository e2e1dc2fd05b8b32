"""The enriched and the rejected table as one pair that changes in one step.

Both tables live under one folder. Every write goes to a run folder of its
own, ``data/run=<id>``, where accepted rows are partitioned by ``event_date``
and rejected ones by ``dt``, so one pass over the parsed lines fills both. A
small list beside them, ``partitions``, says which runs hold each day. A write
becomes visible when its entries join that list as one file: readers see the
old state of both tables or the new one, also when a job stops in between.
Days that a write doesn't name keep their files.

One job at a time may write to a pair. Files of replaced days stay until
someone removes them; :meth:`SilverPair.unused_runs` names the run folders
that no day needs any more.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.schemas import ENRICHED_COLUMNS, ENRICHED_SCHEMA, REJECTED_COLUMNS, REJECTED_SCHEMA

EVENT_DAY, FOLDER_DAY = "event_date", "dt"
ORIGIN = ["source_file", "line_no"]
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

_LIST_SCHEMA = "version bigint, part_col string, day date, runs array<string>"
# Columns of either table, the two partition columns last.
_STORED = T.StructType(
    [f for f in ENRICHED_SCHEMA.fields if f.name != EVENT_DAY]
    + [f for f in REJECTED_SCHEMA.fields if f.name != FOLDER_DAY and f.name not in ENRICHED_COLUMNS]
    + [ENRICHED_SCHEMA[EVENT_DAY], REJECTED_SCHEMA[FOLDER_DAY]])

Day = tuple[str, dt.date]


class SilverPair:
    """The two silver tables under ``path``; an unwritten pair reads as empty tables.

    ``added`` lists columns that the enriched table got after its first write.
    They come last. Days written before read them as null, and a reader that
    doesn't name them sees the table as it was.
    """

    def __init__(self, spark: SparkSession, path: str, added: Iterable[T.StructField] = ()) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self.added = [f.name for f in added]
        self._stored = T.StructType([*added, *_STORED.fields])

    def _stored_rows(self, tagged: DataFrame) -> DataFrame:
        """Rows of both tables: accepted ones have a null ``dt``, rejected ones a null ``event_date``."""
        accepted = F.col("rejection_reason").isNull()
        shared = {*ORIGIN, "rejection_reason", *(c for c in REJECTED_COLUMNS if c in ENRICHED_COLUMNS)}
        return tagged.select(*(
            F.col(c) if c in shared else F.when(accepted if c in [*ENRICHED_COLUMNS, *self.added] else ~accepted, F.col(c)).alias(c)
            for c in self._stored.names))

    def _entries(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LIST_SCHEMA).json(f"{self.path}/partitions")
        except Exception as err:  # nothing was written yet
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], _LIST_SCHEMA)

    def runs_by_day(self) -> tuple[int, dict[Day, list[str]]]:
        """The latest version and the runs that hold each day now, a few rows per day."""
        latest = self._entries().groupBy("part_col", "day").agg(F.max("version").alias("version"), F.max_by("runs", "version").alias("runs"))
        rows = latest.collect()
        return max((r["version"] for r in rows), default=0), {(r["part_col"], r["day"]): r["runs"] for r in rows if r["runs"]}

    def unused_runs(self) -> list[str]:
        """Run folders of earlier writes whose days have all been replaced."""
        written = {r for row in self._entries().select("runs").distinct().collect() for r in row["runs"]}
        used = {r for runs in self.runs_by_day()[1].values() for r in runs}
        return sorted(f"{self.path}/data/run={r}" for r in written - used)

    def write(self, tagged: DataFrame, replaces: Iterable[Day] | None = None, adds_events: bool = False) -> str | None:
        """Writes tagged lines to both tables; returns the run, or None where no row was written.

        ``replaces`` names the days, as (partition column, day), whose old rows
        go; ``None`` replaces both tables whole. A named day that gets no row
        ends up empty. Days that get rows without being named are replaced
        too, except that with ``adds_events`` accepted rows join those there.
        """
        run, seen = uuid.uuid4().hex[:16], Observation()
        rows = self._stored_rows(tagged).observe(seen, F.collect_set(EVENT_DAY).alias(EVENT_DAY), F.collect_set(FOLDER_DAY).alias(FOLDER_DAY))
        # Adaptive execution splits a day's rows into files of the advisory size.
        (rows.hint("rebalance", EVENT_DAY, FOLDER_DAY).write.partitionBy(EVENT_DAY, FOLDER_DAY)
         .parquet(f"{self.path}/data/run={run}"))
        days = {(col, day) for col, found in seen.get.items() for day in found}
        version, now = self.runs_by_day()
        gone = set(now) if replaces is None else set(replaces) & set(now)
        changes = {day: [] for day in gone} | {day: [run] for day in days}
        if adds_events:
            changes |= {day: [*now.get(day, []), run] for day in days if day[0] == EVENT_DAY and day not in gone}
        self._publish(version + 1, changes)
        return run if days else None

    def _publish(self, version: int, changes: dict[Day, list[str]]) -> None:
        """Adds the changed days to the list as a single file, which appears whole or not at all."""
        if changes:
            rows = [(version, col, day, runs) for (col, day), runs in sorted(changes.items())]
            self.spark.createDataFrame(rows, _LIST_SCHEMA).coalesce(1).write.mode("append").json(f"{self.path}/partitions")

    def _folder(self, part_col: str, day: dt.date, run: str) -> str:
        event, folder = (day, _NO_VALUE) if part_col == EVENT_DAY else (_NO_VALUE, day)
        return f"{self.path}/data/run={run}/{EVENT_DAY}={event}/{FOLDER_DAY}={folder}"

    def _read(self, part_col: str, start, end, run: str | None = None) -> DataFrame:
        start, end = as_date(start or dt.date.min), as_date(end or dt.date.max)
        folders = [self._folder(col, day, r) for (col, day), runs in self.runs_by_day()[1].items()
                   if col == part_col and start <= day <= end for r in runs if run in (None, r)]
        if not folders:
            return self.spark.createDataFrame([], self._stored)
        return self.spark.read.schema(self._stored).option("basePath", f"{self.path}/data").parquet(*folders)

    def enriched(self, start=None, end=None, origin: bool = False) -> DataFrame:
        """Accepted events with event_date in [start, end]; only those days' folders are opened.

        With ``origin`` the source file and line number come first.
        """
        return self._read(EVENT_DAY, start, end).select(*(ORIGIN if origin else []), *ENRICHED_COLUMNS, *self.added)

    def rejected(self, start=None, end=None) -> DataFrame:
        """Rejected lines with folder day in [start, end]."""
        return self._read(FOLDER_DAY, start, end).select(*REJECTED_COLUMNS)

    def enriched_by(self, run: str | None) -> DataFrame:
        """The accepted events, with their origin, that one write brought; none for a null run."""
        rows = self._read(EVENT_DAY, None, None, run) if run else self.spark.createDataFrame([], self._stored)
        return rows.select(*ORIGIN, *ENRICHED_COLUMNS)


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))
