"""The silver job as a stream over landed files.

Lines go through the same parser, rules and dimension joins as the batch
job (stream-static left joins against the dimensions). The build is
stateless, so the two outputs are plain Parquet file sinks, each with its
own checkpoint: the sink's commit log makes every micro-batch land exactly
once, also across restarts, and no row is ever dropped for lateness.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from silverline.operators.silver import SilverBuild, checked_dimensions, tag_lines
from silverline.schemas import ENRICHED_COLUMNS, ENRICHED_SCHEMA, REJECTED_COLUMNS, REJECTED_SCHEMA, partition_last
from silverline.sources.landing import stream_landed_files


def tagged_stream(spark: SparkSession, landing: str | DataFrame, products: DataFrame, users: DataFrame,
                  max_files_per_trigger: int | None = None) -> SilverBuild:
    """The tagged silver frame as a stream.

    ``landing`` is the landing zone's folder or a stream of lines
    (``sources.landing.stream_event_lines_table``), which sets its own pace.
    """
    b_products, b_users = checked_dimensions(products, users)
    lines = landing if isinstance(landing, DataFrame) else stream_landed_files(spark, landing, max_files_per_trigger)
    return SilverBuild(tag_lines(lines, products, users, broadcast=b_products, broadcast_users=b_users))


def _start(df: DataFrame, path: str, checkpoint: str, part_col: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).partitionBy(part_col).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_silver(spark: SparkSession, landing: str | DataFrame, products: DataFrame, users: DataFrame,
                  enriched_dir: str, rejected_dir: str, checkpoint_dir: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None,
                  ) -> tuple[StreamingQuery, StreamingQuery]:
    """Starts the enriched and rejected sinks; returns both queries.

    With ``available_now`` the queries process what has landed and stop.
    Restarting with the same checkpoint folder resumes where they stopped.
    """
    build = tagged_stream(spark, landing, products, users, max_files_per_trigger)
    enriched = build.accepted().select(*ENRICHED_COLUMNS)
    rejected = build.tagged.where(F.col("rejection_reason").isNotNull()).select(*REJECTED_COLUMNS)
    q1 = _start(enriched, enriched_dir, os.path.join(checkpoint_dir, "enriched"), "event_date", available_now)
    q2 = _start(rejected, rejected_dir, os.path.join(checkpoint_dir, "rejected"), "dt", available_now)
    return q1, q2


def read_stream_output(spark: SparkSession, path: str, kind: str = "enriched") -> DataFrame:
    """Reads a stream sink folder (only committed files) in contract order."""
    schema, part, cols = ((ENRICHED_SCHEMA, "event_date", ENRICHED_COLUMNS) if kind == "enriched"
                          else (REJECTED_SCHEMA, "dt", REJECTED_COLUMNS))
    full = partition_last(schema, part)
    return spark.read.schema(full).parquet(path).select(*cols)
