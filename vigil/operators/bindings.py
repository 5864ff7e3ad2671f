"""Rule versions in force over time, per binding (device_key, rule_id).

A listed change of rule R starts a version of (d, R) for each listed device d.
The version ends at the first later event that affects the binding: another
listing of d by R or a tombstone of R ("listed" scope, the service's
behaviour), or any later change of R ("replace" scope, where a change also
unbinds the devices it no longer lists). Disabled versions and versions that
end where they start are not in force.

"Later" is (record_ts, seq) order by default. In log order a version ends at
the earliest record_ts of any event with a greater seq: applying every change
stamped at or before t in seq order leaves the version with the greatest such
seq in force, so each version holds from its record_ts until a later-logged
event becomes visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.changelog import (EVENT_ORDER, LOG_ORDER, RULE_FIELDS, annotate_rule_order, dedupe,
                                       fanout, with_later)

VERSION_COLUMNS = ["device_key", "rule_id", "valid_from", "valid_to", "change_seq", *RULE_FIELDS]

# What decides which rules are in force: the latest listing of each binding and, with a null
# device_key, the latest delete of each rule.
LISTING_COLUMNS = ["device_key", "rule_id", "record_ts", "seq", "is_enabled", *RULE_FIELDS]
ALWAYS, NEVER = "0001-01-01", "9999-12-31"


def _order(order: str) -> tuple[str, ...]:
    if order == "event":
        return EVENT_ORDER
    if order == "log":
        return LOG_ORDER
    raise ValueError(f"order must be 'event' or 'log', not {order!r}")


def binding_versions(changes: DataFrame, order: str = "event", scope: str = "listed",
                     prior: DataFrame | None = None, log_key: tuple[str, ...] | None = ("seq",),
                     keep_all: bool = False) -> DataFrame:
    """Every binding version with its span [valid_from, valid_to), valid_to null if open.

    changes: the rule changelog (rule_id, record_ts, seq, is_tombstone, device_ids,
             rule fields, is_enabled).
    prior:   bindings in force before every row of ``changes`` (the output of
             :func:`active_bindings` of an earlier run); they continue until the
             first event of ``changes`` that ends them.
    log_key: columns that identify a delivered row, for dropping redeliveries.
    keep_all: keep disabled and empty versions, flagged by ``in_force``.
    """
    if scope not in ("listed", "replace"):
        raise ValueError(f"scope must be 'listed' or 'replace', not {scope!r}")
    seq_order = _order(order)
    delivered, changes = changes, dedupe(changes, log_key)
    annotated = annotate_rule_order(changes, seq_order, log=delivered)
    listed = fanout(delivered).select("device_key", "rule_id", "record_ts", "seq")
    fan = fanout(annotated).select(
        "device_key", "rule_id", "record_ts", "seq", "is_enabled", *RULE_FIELDS,
        "next_tomb", "next_change")

    if prior is not None:
        pos = F.struct("record_ts", "seq")
        firsts = changes.groupBy("rule_id").agg(
            F.min(F.when(F.col("is_tombstone"), pos)).alias("next_tomb"),
            F.min(pos).alias("next_change"))
        carried = (prior.select("device_key", "rule_id", F.col("valid_from").alias("record_ts"),
                                F.col("change_seq").alias("seq"),
                                F.lit(True).alias("is_enabled"), *RULE_FIELDS)
                   .join(firsts, "rule_id", "left")
                   .select(*fan.columns))
        fan = carried.unionByName(fan)
        listed = carried.select(*listed.columns).unionByName(listed)

    if scope == "listed":
        fan = with_later(fan, ["device_key", "rule_id"], seq_order, {"next_listing": F.col("record_ts")}, log=listed)
        valid_to = F.least(F.col("next_listing"), F.col("next_tomb.record_ts"))
    else:
        valid_to = F.col("next_change.record_ts")

    versions = fan.select(
        "device_key", "rule_id", F.col("record_ts").alias("valid_from"),
        valid_to.alias("valid_to"), F.col("seq").alias("change_seq"), *RULE_FIELDS,
        F.coalesce("is_enabled", F.lit(True)).alias("enabled"))
    in_force = F.col("enabled") & (F.col("valid_to").isNull()
                                   | (F.col("valid_to") > F.col("valid_from")))
    if keep_all:
        return versions.withColumn("in_force", in_force)
    return versions.where(in_force).select(*VERSION_COLUMNS)


def active_bindings(versions: DataFrame) -> DataFrame:
    """Versions still in force after the last change: one row per binding."""
    return (versions.where(F.col("valid_to").isNull())
            .select("device_key", "rule_id", F.col("valid_from").alias("record_ts"),
                    "change_seq", *RULE_FIELDS))


def versions_in_force_at(versions: DataFrame, instant) -> DataFrame:
    """Point-in-time lookup: the versions in force on each device at ``instant``
    (a change stamped exactly then counts)."""
    t = F.lit(instant).cast("timestamp")
    return (versions.where((F.col("valid_from") <= t)
                           & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
            .select("device_key", "rule_id", "change_seq", *RULE_FIELDS))


def rules_per_device(changes: DataFrame) -> DataFrame:
    """Each listed device with its active rule ids, oldest version first; a device
    whose rules were all switched off or deleted keeps an empty list.

    One aggregate over the flagged versions: the list holds only the device's
    active rules, which is the output itself."""
    versions = binding_versions(changes, keep_all=True)
    active = F.col("in_force") & F.col("valid_to").isNull()
    entry = F.when(active, F.struct("valid_from", "change_seq", "rule_id"))
    return (versions.groupBy("device_key")
            .agg(F.array_sort(F.collect_list(entry)).alias("entries"))
            .select("device_key", F.transform("entries", lambda e: e["rule_id"]).alias("rule_ids")))


# --- rules that keep changing ----------------------------------------------------------

def listings(changes: DataFrame) -> DataFrame:
    """The latest listings and deletes (LISTING_COLUMNS) among ``changes``."""
    enabled = F.coalesce("is_enabled", F.lit(True)).alias("is_enabled")
    listed = fanout(changes).select("device_key", "rule_id", "record_ts", "seq", enabled, *RULE_FIELDS)
    deletes = changes.where("is_tombstone").select(
        F.lit(None).cast("string").alias("device_key"), "rule_id", "record_ts", "seq",
        F.lit(False).alias("is_enabled"), *RULE_FIELDS)
    return latest_listings(listed.unionByName(deletes))


def latest_listings(rows: DataFrame) -> DataFrame:
    """The row with the greatest (record_ts, seq) of each binding and of each rule's deletes.

    Neither repeated rows nor their order matter, so parts can be merged at any time."""
    latest = F.max(F.struct("record_ts", "seq", "is_enabled", *RULE_FIELDS)).alias("v")
    return rows.groupBy("device_key", "rule_id").agg(latest).select("device_key", "rule_id", "v.*")


def standing_listings(rows: DataFrame) -> DataFrame:
    """Listings, switched off or not, that no later delete has ended."""
    deletes = rows.where("device_key IS NULL").select("rule_id", F.struct("record_ts", "seq").alias("deleted"))
    return (rows.where("device_key IS NOT NULL").join(deletes, "rule_id", "left")
            .where(F.col("deleted").isNull() | (F.col("deleted") < F.struct("record_ts", "seq")))
            .select(*LISTING_COLUMNS))


def versions_from_now(changes: DataFrame, state: DataFrame) -> DataFrame:
    """The versions in force while ``changes`` arrive on top of ``state`` (LISTING_COLUMNS).

    What is in force already applies to readings of any age until a change ends it. Changes
    older than the state of their binding have no effect."""
    pos = F.struct("record_ts", "seq")
    changes = changes.withColumn("held", F.lit(False))
    touched = changes.select("rule_id").distinct()
    held = standing_listings(state)
    steady = held.join(touched, "rule_id", "left_anti").select(*LISTING_COLUMNS, F.lit(None).cast("timestamp").alias("valid_to"),
                                                               F.lit(True).alias("held"))

    held = held.join(touched, "rule_id", "left_semi")
    marks = held.select("rule_id", "record_ts", "seq").distinct().withColumns(
        {"is_tombstone": F.lit(False), "held": F.lit(True)})
    ordered = annotate_rule_order(changes.unionByName(marks, allowMissingColumns=True), blockwise=False)
    held = held.join(ordered.where("held").select("rule_id", "record_ts", "seq", "held", "next_tomb"),
                     ["rule_id", "record_ts", "seq"])
    deleted = state.where("device_key IS NULL").select("rule_id", pos.alias("deleted"))
    arrived = (fanout(ordered.where("NOT held")).join(deleted, "rule_id", "left")
               .where(F.col("deleted").isNull() | (F.col("deleted") < pos))
               .withColumn("is_enabled", F.coalesce("is_enabled", F.lit(True))))
    rows = held.unionByName(arrived.select(*held.columns))
    binding = ["device_key", "rule_id"]
    known = F.max(F.when(F.col("held"), pos)).over(Window.partitionBy(*binding))
    rows = rows.withColumn("known", known).where(F.col("held") | F.col("known").isNull() | (F.col("known") < pos))
    rows = with_later(rows, binding, EVENT_ORDER, {"next_listing": F.col("record_ts")}, blockwise=False)
    changing = rows.select(*LISTING_COLUMNS, F.least("next_listing", "next_tomb.record_ts").alias("valid_to"), "held")

    start = F.when(F.col("held"), F.lit(ALWAYS).cast("timestamp")).otherwise(F.col("record_ts"))
    return steady.unionByName(changing).where("is_enabled").select(
        *binding, start.alias("valid_from"), "valid_to", F.col("seq").alias("change_seq"), *RULE_FIELDS).where(
        "valid_to IS NULL OR valid_to > valid_from")


def with_lead(versions: DataFrame) -> DataFrame:
    """``versions`` with ``leads_from``: from then on, until it ends, a version is the one that
    started first of those in force on its device. One version leads at any time, so counting
    pairs under the leading version counts the readings that met any."""
    earlier = Window.partitionBy("device_key").orderBy("valid_from", "rule_id", "change_seq").rowsBetween(
        Window.unboundedPreceding, -1)
    ended = F.max(F.coalesce("valid_to", F.lit(NEVER).cast("timestamp"))).over(earlier)
    return versions.withColumn("leads_from", F.greatest("valid_from", ended))
