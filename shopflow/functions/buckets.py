"""Order-preserving ranges of rows, each small enough for one task.

Rows are range-partitioned by the key itself, so any orderable type and any gaps between keys
work, and every row lands in a range. The rows are checkpointed with the number of their range:
later passes then see the same ranges, also after a lost executor.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.sources.storage import shared_dir

RANGE_COLUMN = "_range"


def add_ranges(df: DataFrame, keys: Sequence[str], rows_per_range: int) -> DataFrame:
    """``df`` with ``_range``: ordering by it and then by ``keys`` orders all rows by ``keys``."""
    shared_dir(df.sparkSession)
    ranges = max(1, math.ceil(df.count() / rows_per_range))
    return df.repartitionByRange(ranges, *keys).withColumn(RANGE_COLUMN, F.spark_partition_id()).checkpoint()
