"""Session settings the jobs rely on, and the run context every table is stamped with."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# All timestamps in the feeds are UTC instants and every date part is a UTC date.
SESSION_TIME_ZONE = "UTC"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings that change results or plans.

    The time zone decides every parsed timestamp and extracted date, so it is
    always UTC. Adaptive execution re-plans joins from runtime sizes and
    splits skewed partitions (one customer holds a large share of orders).
    """
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for reliable checkpoints.

    Jobs that cut lineage (dense key numbering, merges that rewrite what they
    read) need it; it must be on storage every executor can reach.
    """
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir() or conf
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage (for example an object-store prefix)"
    )


@dataclass(frozen=True)
class RunContext:
    """Values a run stamps on what it writes: run date, run time and batch id.

    Operators never read the clock; the caller passes this in, so a rerun with
    the same context reproduces the same rows.
    """

    run_date: dt.date
    run_ts: dt.datetime
    batch_id: str

    @classmethod
    def at(cls, run_ts: dt.datetime) -> RunContext:
        if run_ts.tzinfo is None:
            run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
        run_ts = run_ts.astimezone(dt.timezone.utc)
        return cls(run_ts.date(), run_ts, run_ts.strftime("%Y%m%d_%H%M%S"))

    @classmethod
    def now(cls) -> RunContext:
        return cls.at(dt.datetime.now(dt.timezone.utc).replace(microsecond=0))

    @classmethod
    def from_watermark(cls, df: DataFrame, ts_col: str) -> RunContext:
        """Context of a rebuild stamped with the latest lineage time of its input.

        Rebuilding from the same input then yields identical rows, which makes
        full rebuilds idempotent and comparable.
        """
        row = df.agg(F.max(ts_col).alias("m")).first()
        m = row["m"] if row else None
        if m is None:
            m = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return cls.at(m.replace(microsecond=0))

    def ts(self) -> Column:
        return F.lit(self.run_ts).cast("timestamp")

    def date(self) -> Column:
        return F.lit(self.run_date).cast("date")

    def batch(self) -> Column:
        return F.lit(self.batch_id)
