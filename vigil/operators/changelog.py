"""Rule changelog operators: dedupe, tombstone markers, fan-out, last-write-wins,
disables, deletes, the binding audit log and log compaction.

A rule change carries the whole rule and applies to the devices it lists. A
*binding* is one (device_key, rule_id); a change sets each listed binding to
its own version, and a tombstone ends every binding of its rule. Changes apply
in (record_ts, seq) order unless stated otherwise.

Every operator is a shuffle on rule_id or on (device_key, rule_id) followed by a
sorted window or an aggregate, so the work is linear in the number of changes
times their list lengths; no list of devices is ever collected per rule. Windows
run within blocks of the log and are joined across blocks, so the history of one
busy rule is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RULE_FIELDS = ["metric_name", "threshold_type", "threshold_value", "severity"]

# Log positions of one change: the order changes apply in.
EVENT_ORDER = ("record_ts", "seq")
LOG_ORDER = ("seq",)

# Stretches of a log whose rows of one rule are looked at together.
BLOCK_SECONDS, BLOCK_ROWS = 86_400, 1_000_000


def dedupe(log: DataFrame, key: tuple[str, ...] | None = ("seq",)) -> DataFrame:
    """Redelivered rows repeat their log position with identical content: keep one."""
    return log if key is None else log.dropDuplicates(list(key))


def with_later(rows: DataFrame, keys: list[str], order: tuple[str, ...],
               columns: dict[str, Column], blockwise: bool = True, log: DataFrame | None = None) -> DataFrame:
    """``rows`` with the smallest value that each of ``columns`` takes after the row, in
    ``order`` within ``keys``; null if none.

    A window sees the rows of one block of the log. What comes in later blocks is known
    from one row for each key and block, so no task gets the whole history of a key. A few
    rows, such as a micro-batch, can do without blocks. ``log`` has the same keys, order and
    values, perhaps repeated, and spares working out ``rows`` twice where it is quicker to read."""
    behind = lambda *by: Window.partitionBy(*by).orderBy(*[F.desc(c) for c in order]).rowsBetween(
        Window.unboundedPreceding, -1)
    if not blockwise:
        return rows.withColumns({name: F.min(c).over(behind(*keys)) for name, c in columns.items()})
    block = (F.floor(F.unix_seconds("record_ts") / BLOCK_SECONDS) if order[0] == "record_ts"
             else F.floor(F.col("seq") / BLOCK_ROWS))
    at = [*keys, "_block"]
    log, rows = (rows if log is None else log).withColumn("_block", block), rows.withColumn("_block", block)
    later_blocks = Window.partitionBy(*keys).orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = log.groupBy(*at).agg(*[F.min(c).alias(name) for name, c in columns.items()])
    ahead = blocks.select(*at, *[F.min(name).over(later_blocks).alias(f"_{name}") for name in columns]).where(
        " OR ".join(f"_{name} IS NOT NULL" for name in columns))
    return rows.join(ahead, at, "left").withColumns({
        name: F.least(F.min(c).over(behind(*at)), F.col(f"_{name}")) for name, c in columns.items()}).drop("_block", *[f"_{name}" for name in columns])


def tombstone_markers(changes: DataFrame) -> DataFrame:
    """Each delete as a switched-off rule record naming the deleted rule, with the
    schema defaults for every other field."""
    return (changes.where(F.col("is_tombstone"))
            .select("seq", "rule_id", "record_ts",
                    F.array().cast("array<string>").alias("device_ids"),
                    F.lit("UNKNOWN").alias("metric_name"),
                    F.lit("UNKNOWN").alias("threshold_type"),
                    F.lit(None).cast("float").alias("threshold_value"),
                    F.lit("UNKNOWN").alias("severity"),
                    F.lit(False).alias("is_enabled")))


def annotate_rule_order(changes: DataFrame, order: tuple[str, ...] = EVENT_ORDER,
                        blockwise: bool = True, log: DataFrame | None = None) -> DataFrame:
    """Per rule, the first tombstone and the first change of any kind after each change.

    ``next_tomb`` and ``next_change`` are structs of (record_ts, seq), null if none.
    In log order "after" means a greater seq; their record_ts is the earliest such.
    ``log`` may be the changes as delivered, some of them repeated (see :func:`with_later`).
    """
    pos = F.struct("record_ts", "seq")
    return with_later(changes, ["rule_id"], order, {
        "next_tomb": F.when(F.col("is_tombstone"), pos), "next_change": pos}, blockwise, log)


def fanout(changes: DataFrame) -> DataFrame:
    """One row per (non-tombstone change, distinct listed device), the device as
    written; an empty list gives no rows. Other columns are kept."""
    return (changes.where(~F.col("is_tombstone"))
            .withColumn("device_key", F.explode(F.array_distinct("device_ids")))
            .where(F.col("device_key").isNotNull())
            .drop("device_ids"))


def rule_fanout(changes: DataFrame) -> DataFrame:
    """Query form of :func:`fanout` over a deduplicated changelog."""
    return fanout(dedupe(changes)).select(
        "seq", "device_key", "rule_id", "record_ts", "is_enabled", *RULE_FIELDS)


def rule_upsert(changes: DataFrame) -> DataFrame:
    """Last write wins per binding: the listed change with the greatest (record_ts, seq).

    Disabled changes are kept; tombstones are not part of this step. A partial
    max of a struct per binding, so the shuffle carries one row per binding and
    map task."""
    fan = fanout(changes)
    latest = F.max(F.struct("record_ts", "seq", "is_enabled", *RULE_FIELDS)).alias("v")
    return (fan.groupBy("device_key", "rule_id").agg(latest)
            .select("device_key", "rule_id", "v.*"))


def rule_disable(changes: DataFrame) -> DataFrame:
    """Bindings whose latest change switched them off and whose rule has not been
    deleted since: a later enabled change of the rule would restore them."""
    annotated = annotate_rule_order(dedupe(changes))
    fan = fanout(annotated)
    latest = F.max(F.struct("record_ts", "seq", "is_enabled", "next_tomb")).alias("v")
    return (fan.groupBy("device_key", "rule_id").agg(latest)
            .where((F.col("v.is_enabled") == F.lit(False)) & F.col("v.next_tomb").isNull())
            .select("device_key", "rule_id", "v.record_ts", "v.seq"))


def rule_delete(changes: DataFrame) -> DataFrame:
    """Each delete expanded to the devices its rule listed since the rule's previous
    delete: a listed device belongs to the first tombstone after the change that
    listed it, so the expansion is linear in the fan-out."""
    fan = fanout(annotate_rule_order(dedupe(changes)))
    return (fan.where(F.col("next_tomb").isNotNull())
            .select(F.col("next_tomb.seq").alias("tomb_seq"), "device_key", "rule_id",
                    F.col("next_tomb.record_ts").alias("record_ts"))
            .dropDuplicates(["tomb_seq", "device_key"]))


def rule_change_audit(changes: DataFrame) -> DataFrame:
    """The log of binding effects: 'removed' when a change replaces a version in force
    (an update gives 'removed' then 'added'), 'added' for each enabled listing, and
    for a delete one 'tombstone' row plus 'removed' per device the rule was on."""
    annotated = annotate_rule_order(dedupe(changes))
    fan = fanout(annotated).withColumn("enabled", F.coalesce("is_enabled", F.lit(True)))
    binding = Window.partitionBy("device_key", "rule_id").orderBy("record_ts", "seq")
    pos = F.struct("record_ts", "seq")
    fan = with_later(fan.withColumn("prev", F.lag(F.struct("enabled", "next_tomb")).over(binding)),
                     ["device_key", "rule_id"], EVENT_ORDER, {"next_listing": pos})

    replaced = (F.col("prev.enabled")
                & (F.col("prev.next_tomb").isNull() | (F.col("prev.next_tomb") > pos)))
    removed_by_change = fan.where(F.coalesce(replaced, F.lit(False))).select(
        "seq", "device_key", F.lit("removed").alias("action"), "rule_id", "record_ts")
    added = fan.where("enabled").select(
        "seq", "device_key", F.lit("added").alias("action"), "rule_id", "record_ts")
    ended_by_tomb = (F.col("enabled") & F.col("next_tomb").isNotNull()
                     & (F.col("next_listing").isNull()
                        | (F.col("next_listing") > F.col("next_tomb"))))
    removed_by_tomb = fan.where(ended_by_tomb).select(
        F.col("next_tomb.seq").alias("seq"), "device_key", F.lit("removed").alias("action"),
        "rule_id", F.col("next_tomb.record_ts").alias("record_ts"))
    tombstones = annotated.where("is_tombstone").select(
        "seq", F.lit(None).cast("string").alias("device_key"),
        F.lit("tombstone").alias("action"), "rule_id", "record_ts")
    return (removed_by_change.unionByName(added).unionByName(removed_by_tomb)
            .unionByName(tombstones))


def compact_rule_changes(changes: DataFrame) -> DataFrame:
    """What a compacted rule topic keeps: the last record per rule id by log position,
    with deleted rules gone."""
    cols = [c for c in changes.columns]
    last = F.max_by(F.struct(*cols), F.col("seq")).alias("v")
    return (changes.groupBy("rule_id").agg(last).select("v.*")
            .where(~F.col("is_tombstone"))
            .select("rule_id", "record_ts", "seq", "is_tombstone", "device_ids", *RULE_FIELDS,
                    "is_enabled"))
