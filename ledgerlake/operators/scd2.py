"""History-keeping (type 2) customer dimension.

Two ways to reach the same table:

* :func:`merge_dimension` applies one delivery to an existing dimension, as a
  nightly job does: classify incoming customers against their current rows
  with one left join, expire changed rows, append new versions with keys
  after the current maximum.
* :func:`rebuild_history` computes the dimension after every delivery at
  once. A customer's deliveries are ordered by date with a window; a record
  opens a version when its tracked columns differ from the previous record
  (the previous record always holds the tracked values of the then-current
  version), so one pass gives every version, its validity interval and its
  key. Replaying hundreds of daily merges one by one would instead cost a
  chain of jobs per day.

Validity is half-open: a version is valid from ``effective_date`` up to, not
including, ``expiry_date``; the current version ends on 2099-12-31.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import sha256_hex
from ledgerlake.operators.keys import dense_keys
from ledgerlake.schemas import DIM_CUSTOMER_COLUMNS, OPEN_END_DATE, TRACKED_CUSTOMER_COLUMNS
from ledgerlake.session import RunContext

NEW, CHANGED, UNCHANGED = "new", "changed", "unchanged"
_ATTRIBUTES = (
    "first_name",
    "last_name",
    "full_name",
    "email",
    "segment",
    "city",
    "country",
    "full_address",
    "registration_date",
)


class MergeError(ValueError):
    """A merge whose inputs would corrupt the dimension."""


def tracking_hash(prefix: str = "") -> Column:
    return sha256_hex([F.col(prefix + c) for c in TRACKED_CUSTOMER_COLUMNS], null_as_empty=True)


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    """Null-safe equality of column groups, NULL equal to ''."""
    out = F.lit(True)
    for c in cols:
        out = out & (F.coalesce(F.col(left + c), F.lit("")) == F.coalesce(F.col(right + c), F.lit("")))
    return out


def _open_end() -> Column:
    return F.lit(OPEN_END_DATE).cast("date")


def _version_row(
    key: Column, effective: Column, expiry: Column, is_current: Column, version: Column, ctx: RunContext
) -> list[Column]:
    return [
        key.cast("bigint").alias("customer_key"),
        F.col("customer_id"),
        *[F.col(c) for c in _ATTRIBUTES],
        effective.cast("date").alias("effective_date"),
        expiry.cast("date").alias("expiry_date"),
        is_current.alias("is_current"),
        version.cast("int").alias("version"),
        tracking_hash().alias("_tracking_hash"),
        ctx.ts().alias("_updated_at"),
    ]


def initial_dimension(clean: DataFrame, run_date: dt.date, ctx: RunContext) -> DataFrame:
    """First load: every clean customer is version 1, current from ``run_date``, keys 1..n by id."""
    keyed = dense_keys(clean.select("customer_id", *_ATTRIBUTES), ["customer_id"], "customer_key")
    return keyed.select(
        *_version_row(F.col("customer_key"), F.lit(run_date), _open_end(), F.lit(True), F.lit(1), ctx)
    )


def _check_incoming(incoming: DataFrame) -> None:
    row = incoming.agg(
        F.count_if(F.col("customer_id").isNull()).alias("null_ids"),
        (F.count(F.lit(1)) - F.count_distinct("customer_id")).alias("repeats"),
    ).first()
    if row["null_ids"] or row["repeats"]:
        raise MergeError(
            f"incoming customers need unique non-NULL ids: {row['null_ids']} NULL, {row['repeats']} repeated"
        )


def merge_dimension(
    existing: DataFrame,
    incoming: DataFrame,
    run_date: dt.date,
    ctx: RunContext,
    overwrite_names: bool = False,
    expire_missing: bool = False,
    full_delivery: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Apply one day's clean customers to the dimension; returns (dimension, change profile).

    New ids get version 1; ids whose tracked columns differ from their
    current row (NULL equal to '') get their current row expired on
    ``run_date`` and a new version; unchanged and absent ids stay as they
    are. New keys follow the largest existing key: new ids first, then
    changed ids, each in ascending id order.

    ``overwrite_names``: a change in names only is a correction that
    overwrites the current row's names in place. ``expire_missing`` with
    ``full_delivery``: current customers absent from the delivery are
    expired; if they come back later they get a new version like a change.
    """
    _check_incoming(incoming)
    stats = existing.agg(
        F.coalesce(F.max("customer_key"), F.lit(0)).alias("max_key"),
        F.max("effective_date").alias("max_effective"),
    ).first()
    if stats["max_effective"] is not None and run_date < stats["max_effective"]:
        raise MergeError(f"run date {run_date} is before the latest effective date {stats['max_effective']}")
    max_key = int(stats["max_key"])

    current = existing.where("is_current").select(
        "customer_id",
        *[F.col(c).alias("cur_" + c) for c in (*TRACKED_CUSTOMER_COLUMNS, "first_name", "last_name")],
        F.lit(True).alias("cur_present"),
    )
    history = existing.groupBy("customer_id").agg(F.max("version").alias("max_version"))
    inc = incoming.select("customer_id", *_ATTRIBUTES)
    classified = inc.join(current, "customer_id", "left").join(history, "customer_id", "left")
    changed = F.col("cur_present").isNull() | ~_same(TRACKED_CUSTOMER_COLUMNS, "", "cur_")
    change = (
        F.when(F.col("max_version").isNull(), F.lit(NEW))
        .when(changed, F.lit(CHANGED))
        .otherwise(F.lit(UNCHANGED))
    )
    classified = classified.withColumn("change", change)
    corrected = (F.col("change") == UNCHANGED) & ~_same(("first_name", "last_name"), "", "cur_")

    # Existing rows: expire changed ids, correct names, expire ids missing from a full delivery.
    flags = classified.select(
        "customer_id",
        F.col("change").alias("inc_change"),
        (corrected if overwrite_names else F.lit(False)).alias("inc_corrected"),
        *[F.col(c).alias("inc_" + c) for c in ("first_name", "last_name", "full_name")],
    )
    ex = existing.join(flags, "customer_id", "left")
    cur = F.col("is_current")
    expire = cur & (F.col("inc_change") == CHANGED)
    if expire_missing and full_delivery:
        expire = expire | (cur & F.col("inc_change").isNull())
    fix = cur & F.coalesce(F.col("inc_corrected"), F.lit(False))
    updated = ex.select(
        "customer_key",
        "customer_id",
        *[
            F.when(fix, F.col("inc_" + c)).otherwise(F.col(c)).alias(c)
            if c in ("first_name", "last_name", "full_name")
            else F.col(c)
            for c in _ATTRIBUTES
        ],
        "effective_date",
        F.when(expire, F.lit(run_date).cast("date")).otherwise(F.col("expiry_date")).alias("expiry_date"),
        F.when(expire, F.lit(False)).otherwise(cur).alias("is_current"),
        "version",
        "_tracking_hash",
        ctx.ts().alias("_updated_at"),
    )

    fresh = classified.where(F.col("change").isin(NEW, CHANGED)).withColumn(
        "_kind", F.when(F.col("change") == NEW, 0).otherwise(1)
    )
    keyed = dense_keys(fresh, ["_kind", "customer_id"], "customer_key", start=max_key)
    inserted = keyed.select(
        *_version_row(
            F.col("customer_key"),
            F.lit(run_date),
            _open_end(),
            F.lit(True),
            F.coalesce(F.col("max_version"), F.lit(0)) + 1,
            ctx,
        )
    )
    merged = updated.select(*DIM_CUSTOMER_COLUMNS).unionByName(inserted.select(*DIM_CUSTOMER_COLUMNS))
    profile = classified.groupBy("change").agg(F.count(F.lit(1)).alias("customers"))
    return merged, profile


def _next_full_dates(daily: DataFrame) -> DataFrame:
    """Per delivery date, the first later date with a full delivery (one row per date)."""
    dates = daily.groupBy("snapshot_date").agg(F.max(F.col("delivery") == "full").alias("is_full"))
    later = Window.orderBy("snapshot_date").rowsBetween(1, Window.unboundedFollowing)
    return dates.select(
        "snapshot_date",
        F.min(F.when(F.col("is_full"), F.col("snapshot_date"))).over(later).alias("next_full"),
    )


def classify_deliveries(daily: DataFrame, expire_missing: bool = False) -> DataFrame:
    """Every (customer, delivery date) record with whether it opens a version, and which one.

    ``daily`` holds one clean record per customer id and delivery date (with
    ``snapshot_date`` and ``delivery``). Adds ``opens`` (bool), ``kind`` (0
    first appearance, 1 later version), ``version`` and, with
    ``expire_missing``, ``next_full`` (first later full delivery date).
    """
    w = Window.partitionBy("customer_id").orderBy("snapshot_date")
    prev = daily.select(
        "*",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        *[F.lag(c).over(w).alias("prev_" + c) for c in TRACKED_CUSTOMER_COLUMNS],
    )
    opens = F.col("prev_date").isNull() | ~_same(TRACKED_CUSTOMER_COLUMNS, "", "prev_")
    if expire_missing:
        nf = _next_full_dates(daily)
        prev = prev.join(F.broadcast(nf), "snapshot_date", "left")
        prev_nf = F.lag("next_full").over(w)
        prev = prev.withColumn("prev_next_full", prev_nf)
        # Expired by a full delivery between the previous record and this one.
        opens = opens | (F.col("prev_next_full").isNotNull() & (F.col("prev_next_full") < F.col("snapshot_date")))
    out = prev.withColumns(
        {"opens": opens, "kind": F.when(F.col("prev_date").isNull(), 0).otherwise(1)}
    )
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.withColumn("version", F.sum(F.col("opens").cast("int")).over(upto))


def rebuild_history(
    daily: DataFrame,
    ctx: RunContext,
    overwrite_names: bool = False,
    expire_missing: bool = False,
) -> DataFrame:
    """Dimension after applying every delivery in ``daily`` in date order.

    The first delivery date acts as the initial load (all new). The options
    behave as in :func:`merge_dimension` applied at every date.
    """
    recs = classify_deliveries(daily, expire_missing)
    span = Window.partitionBy("customer_id", "version")
    by_version = Window.partitionBy("customer_id").orderBy("version")
    # Names change only where they differ with NULL as '', as in a merge of each date.
    names = F.struct(*(F.coalesce(c, F.lit("")).alias(c) for c in ("first_name", "last_name", "full_name")))
    before = F.lag(names).over(span.orderBy("snapshot_date"))
    recs = recs.withColumn("_renamed_on", F.when(before.isNull() | (before != names), F.col("snapshot_date")))
    spans = recs.withColumns(
        {
            "_last_date": F.max("snapshot_date").over(span),
            "_last_names": F.max_by(
                F.struct("first_name", "last_name", "full_name"), F.col("_renamed_on")
            ).over(span),
        }
    )
    if expire_missing:
        # First full delivery after the span's last record: the one that expired it, if any.
        spans = spans.withColumn("_last_nf", F.max_by(F.col("next_full"), F.col("snapshot_date")).over(span))
    versions = spans.where("opens")
    if overwrite_names:
        versions = versions.withColumns(
            {c: F.col("_last_names")[c] for c in ("first_name", "last_name", "full_name")}
        )
    versions = versions.withColumn("_next_effective", F.lead("snapshot_date").over(by_version))
    if expire_missing:
        gone = F.col("_last_nf").isNotNull() & (
            F.col("_next_effective").isNull() | (F.col("_last_nf") < F.col("_next_effective"))
        )
        versions = versions.withColumn("_gone", F.when(gone, F.col("_last_nf")))
    else:
        versions = versions.withColumn("_gone", F.lit(None).cast("date"))
    expiry = F.coalesce(F.col("_gone"), F.col("_next_effective"), _open_end())
    is_current = F.col("_gone").isNull() & F.col("_next_effective").isNull()
    keyed = dense_keys(versions, ["snapshot_date", "kind", "customer_id"], "customer_key")
    return keyed.select(
        *_version_row(F.col("customer_key"), F.col("snapshot_date"), expiry, is_current, F.col("version"), ctx)
    )


def change_profile(daily: DataFrame) -> DataFrame:
    """Per delivery date: new, changed and unchanged ids, and dimension size after the merge."""
    recs = classify_deliveries(daily)
    per_date = recs.groupBy("snapshot_date").agg(
        F.count_if(F.col("opens") & (F.col("kind") == 0)).cast("bigint").alias("new"),
        F.count_if(F.col("opens") & (F.col("kind") == 1)).cast("bigint").alias("changed"),
        F.count_if(~F.col("opens")).cast("bigint").alias("unchanged"),
    )
    upto = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(F.col("new") + F.col("changed")).over(upto)
    current = F.sum("new").over(upto)
    return per_date.select(
        "snapshot_date",
        "new",
        "changed",
        "unchanged",
        current.cast("bigint").alias("current_rows"),
        (total - current).cast("bigint").alias("historical_rows"),
        total.cast("bigint").alias("total_rows"),
    )


def apply_deliveries(existing: DataFrame, daily: DataFrame, ctx: RunContext) -> DataFrame:
    """Dimension after applying several deliveries (``daily``, one record per id and date) in date order.

    Equals one :func:`merge_dimension` per delivery date, computed in one
    pass: each customer's current row seeds its sequence of records, a
    record opens a version when its tracked columns differ from the record
    before it, the current row of a customer with new versions expires on
    the first of them, and new keys follow the largest existing key in
    (date, new before changed, id) order.
    """
    stats = existing.agg(
        F.coalesce(F.max("customer_key"), F.lit(0)).alias("max_key"), F.max("effective_date").alias("last")
    ).first()
    if stats["last"] is not None:
        first_new = daily.agg(F.min("snapshot_date").alias("d")).first()["d"]
        if first_new is not None and first_new < stats["last"]:
            raise MergeError(f"delivery {first_new} is before the latest effective date {stats['last']}")
    recs = daily.select("customer_id", "snapshot_date", *_ATTRIBUTES, F.lit(None).cast("int").alias("_seed_version"))
    seeds = existing.where("is_current").select(
        "customer_id",
        F.col("effective_date").alias("snapshot_date"),
        *_ATTRIBUTES,
        F.col("version").alias("_seed_version"),
    )
    w = Window.partitionBy("customer_id").orderBy(F.col("snapshot_date"), F.col("_seed_version").asc_nulls_last())
    seq = recs.unionByName(seeds).select(
        "*",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        *[F.lag(c).over(w).alias("prev_" + c) for c in TRACKED_CUSTOMER_COLUMNS],
        F.max("_seed_version").over(Window.partitionBy("customer_id")).alias("_base"),
    )
    is_seed = F.col("_seed_version").isNotNull()
    opens = ~is_seed & (F.col("prev_date").isNull() | ~_same(TRACKED_CUSTOMER_COLUMNS, "", "prev_"))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seq = seq.withColumn("opens", opens).withColumn(
        "version", F.coalesce(F.col("_base"), F.lit(0)) + F.sum(F.col("opens").cast("int")).over(upto)
    )
    fresh = seq.where("opens").withColumns(
        {
            "kind": F.when(F.col("_base").isNull() & (F.col("version") == 1), 0).otherwise(1),
            "_next": F.lead("snapshot_date").over(Window.partitionBy("customer_id").orderBy("version")),
        }
    )
    keyed = dense_keys(fresh, ["snapshot_date", "kind", "customer_id"], "customer_key", start=int(stats["max_key"]))
    inserted = keyed.select(
        *_version_row(
            F.col("customer_key"),
            F.col("snapshot_date"),
            F.coalesce(F.col("_next"), _open_end()),
            F.col("_next").isNull(),
            F.col("version"),
            ctx,
        )
    )
    first_change = fresh.where(F.col("_base").isNotNull()).groupBy("customer_id").agg(
        F.min("snapshot_date").alias("_expire_on")
    )
    ex = existing.join(first_change, "customer_id", "left")
    expire = F.col("is_current") & F.col("_expire_on").isNotNull()
    updated = ex.withColumns(
        {
            "expiry_date": F.when(expire, F.col("_expire_on")).otherwise(F.col("expiry_date")),
            "is_current": F.when(expire, F.lit(False)).otherwise(F.col("is_current")),
            "_updated_at": ctx.ts(),
        }
    ).select(*DIM_CUSTOMER_COLUMNS)
    return updated.unionByName(inserted.select(*DIM_CUSTOMER_COLUMNS))


def undo_deliveries(dim: DataFrame, since: dt.date) -> DataFrame:
    """The dimension as it was before the deliveries dated ``since`` or later.

    Versions opened from then on go, and those they closed are current again.
    """
    reopened = F.col("expiry_date") >= F.lit(since)
    return dim.where(F.col("effective_date") < F.lit(since)).withColumns(
        {
            "expiry_date": F.when(reopened, _open_end()).otherwise(F.col("expiry_date")),
            "is_current": reopened,
        }
    )


def keep_keys(existing: DataFrame, corrected: DataFrame) -> DataFrame:
    """A corrected history with the surrogate keys of the existing one.

    A version that began for the same customer on the same date keeps its key.
    All others get keys after the largest existing one, by effective date, then
    customer id, so that keys of versions that disappeared are not used again.
    """
    identity = ["customer_id", "effective_date"]
    most = existing.agg(F.coalesce(F.max("customer_key"), F.lit(0)).alias("m")).first()["m"]
    keyed = corrected.drop("customer_key").join(existing.select(*identity, "customer_key"), identity, "left")
    fresh = keyed.where(F.col("customer_key").isNull()).drop("customer_key")
    fresh = dense_keys(fresh, ["effective_date", "customer_id"], "customer_key", start=int(most))
    known = keyed.where(F.col("customer_key").isNotNull())
    return known.select(*DIM_CUSTOMER_COLUMNS).unionByName(fresh.select(*DIM_CUSTOMER_COLUMNS))


def apply_late_deliveries(existing: DataFrame, daily: DataFrame, ctx: RunContext) -> DataFrame:
    """Correct the dimension by deliveries that arrived after later-dated ones, as if they had come in time.

    ``daily`` holds all deliveries from the first late one on, those already
    applied included. Existing versions keep their keys (see :func:`keep_keys`),
    and applying the same deliveries again changes nothing.
    """
    since = daily.agg(F.min("snapshot_date").alias("d")).first()["d"]
    if since is None:
        return existing
    return keep_keys(existing, apply_deliveries(undo_deliveries(existing, since), daily, ctx))
