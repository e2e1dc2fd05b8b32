"""Daily tables behind dashboards, refreshed only for days whose events changed.

Corrected files arrive for days long published. Reloading them can change
other days too: where an event's first copy disappears, a later copy from
another folder day stands for it. So the days to refresh are not taken from the
files but found by comparing a digest of each day's accepted events with the
one stored at the last refresh.

Each refresh writes its days to run folders of their own, and one small list of
days says which run holds each day. Readers see both tables before a refresh or
after it, also when one stops midway; other days keep their files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.plans.consumers import conversion_funnel, product_daily_metrics
from silverline.schemas import ENRICHED_COLUMNS

_DAYS_SCHEMA = "version bigint, event_date date, digest string, run string"
_FUNNEL_SCHEMA = ("units_view bigint, units_cart bigint, units_purchase bigint, view_to_cart double, "
                  "cart_to_purchase double, view_to_purchase double, event_date date")
_PRODUCTS_SCHEMA = ("product_id bigint, category string, views bigint, carts bigint, purchases bigint, units bigint, "
                    "revenue decimal(22,2), users bigint, event_date date")


# Columns that the two tables are made from.
_USED = ("event_date", "event_type", "event_timestamp", "user_id", "product_id", "category", "quantity", "price_paid")


def hashed_events(events: DataFrame) -> DataFrame:
    """What a refresh needs of each event: the columns both tables use and two hashes of all its columns."""
    # Null columns are skipped by a hash, so which ones are null is hashed as well.
    nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in ENRICHED_COLUMNS))
    hashes = F.xxhash64(nulls, *ENRICHED_COLUMNS), F.xxhash64(*reversed(ENRICHED_COLUMNS), nulls)
    return events.select(*_USED, *(h.alias(f"hash_{i}") for i, h in enumerate(hashes)))


def day_digests(hashed: DataFrame) -> DataFrame:
    """``(event_date, digest)``: the same digest for the same events, in whatever order.

    It holds the number of events and the sums of their hashes; partial sums
    are made before the shuffle.
    """
    totals = (F.sum(F.col(c).cast("decimal(20,0)")).cast("string") for c in ("hash_0", "hash_1"))
    return hashed.groupBy("event_date").agg(F.concat_ws(":", F.count(F.lit(1)).cast("string"), *totals).alias("digest"))


class DashboardTables:
    """The daily funnel and the daily product metrics under ``path``; empty until the first refresh."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def days(self) -> tuple[int, dict[dt.date, tuple[str, str]]]:
        """The latest version, and the digest and run of each day, one row per day."""
        try:
            listed = self.spark.read.schema(_DAYS_SCHEMA).json(f"{self.path}/days")
        except Exception as err:  # nothing was written yet
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return 0, {}
        rows = listed.groupBy("event_date").agg(F.max(F.struct("version", "digest", "run")).alias("now")).collect()
        return (max((r["now"]["version"] for r in rows), default=0),
                {r["event_date"]: (r["now"]["digest"], r["now"]["run"]) for r in rows if r["now"]["run"]})

    def refresh(self, events: DataFrame) -> list[dt.date]:
        """Brings both tables up to date with ``events`` and returns the days that changed.

        ``events`` are all accepted events, one per event_id. They are worked out
        once; what the digests and both tables need of them stays on the
        executors' disks until the refresh ends. A day that has no events any
        more leaves both tables.
        """
        hashed = hashed_events(events).persist(StorageLevel.DISK_ONLY)
        try:
            return self._refresh(hashed)
        finally:
            hashed.unpersist()

    def _refresh(self, events: DataFrame) -> list[dt.date]:
        version, before = self.days()
        after = {r["event_date"]: r["digest"] for r in day_digests(events).collect()}
        changed = sorted(day for day in before.keys() | after.keys() if before.get(day, (None,))[0] != after.get(day))
        if not changed:
            return []
        run, filled = uuid.uuid4().hex[:16], [day for day in changed if day in after]
        if filled:
            todo = events.where(F.col("event_date").isin(filled))
            for table, rows in (("funnel", conversion_funnel(todo, ["event_date"])), ("products", product_daily_metrics(todo))):
                rows.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{self.path}/{table}/run={run}")
        listed = [(version + 1, day, after.get(day), run if day in after else None) for day in changed]
        # One file, so all days switch at once.
        self.spark.createDataFrame(listed, _DAYS_SCHEMA).coalesce(1).write.mode("append").json(f"{self.path}/days")
        return changed

    def _read(self, table: str, schema: str) -> DataFrame:
        folders = [f"{self.path}/{table}/run={run}/event_date={day}" for day, (_, run) in self.days()[1].items()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/{table}").parquet(*folders)

    def funnel(self) -> DataFrame:
        """Users who reached each step, and the rates between steps, per day."""
        return self._read("funnel", _FUNNEL_SCHEMA).select("event_date", "units_view", "units_cart", "units_purchase",
                                                           "view_to_cart", "cart_to_purchase", "view_to_purchase")

    def products(self) -> DataFrame:
        """The metrics of each product and day."""
        return self._read("products", _PRODUCTS_SCHEMA).select("product_id", "event_date", "category", "views", "carts", "purchases",
                                                               "units", "revenue", "users")
