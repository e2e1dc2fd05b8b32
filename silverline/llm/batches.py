"""Row-wise Python work on batches of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_batches(rows: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: T.StructType | str) -> DataFrame:
    """``rows.mapInPandas(run, schema)`` for a ``run`` that only hands on the table's own ``long`` columns.

    pandas turns whole numbers into floats where a batch has a null among them,
    which rounds ids above 2^53. Such columns travel as text and come back as
    they were.
    """
    result = schema if isinstance(schema, T.StructType) else T.DataType.fromDDL(schema)
    long = {f.name for f in rows.schema if f.dataType == T.LongType()}
    sent = rows.select(*(F.col(f"`{c}`").cast("string").alias(c) if c in long else F.col(f"`{c}`") for c in rows.columns))
    found = sent.mapInPandas(run, T.StructType([T.StructField(f.name, T.StringType()) if f.name in long else f for f in result]))
    return found.select(*(F.col(f"`{f.name}`").cast("long").alias(f.name) if f.name in long else F.col(f"`{f.name}`") for f in result))
