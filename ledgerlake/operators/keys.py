"""Dense surrogate keys 1..n in a given order, without a single-task window.

A global ``row_number()`` with no partitioning pulls the whole table into one
task. Instead the rows are range-partitioned and sorted on the ordering
columns and written once to the reliable checkpoint folder, which freezes the
sampled range boundaries and the row order inside each partition. Each row's
key is then the number of rows in earlier partitions (a table with one row
per partition, small by construction) plus its position in its own partition.
The result equals ``row_number()`` over the whole table in that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_dir

_PID = "_key_pid"
_POS = "_key_pos"


def dense_keys(
    df: DataFrame,
    order: Sequence[str | Column],
    key_col: str,
    start: int | Column = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` = start + 1, start + 2, ... following ``order``.

    ``order`` must identify rows uniquely, otherwise equal rows get an
    arbitrary (but distinct) order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    frozen = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).checkpoint(eager=True)
    # Evaluated in the scan stage of the checkpoint: partition index and row
    # position are those of the frozen files on every evaluation.
    positioned = frozen.withColumns(
        {_PID: F.spark_partition_id(), _POS: F.monotonically_increasing_id()}
    )
    counts = positioned.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"), F.min(_POS).alias("_first"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    keyed = positioned.join(F.broadcast(offsets), _PID).withColumn(
        key_col,
        (start_col + F.col("_offset") + (F.col(_POS) - F.col("_first")) + 1).cast("bigint"),
    )
    return keyed.drop(_PID, _POS, "_first", "_offset")
