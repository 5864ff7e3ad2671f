"""Questions about the alert history: lasting problems, effects of rule updates, late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil import schemas as S
from vigil.operators.arrival import ARRIVED_AT, with_arrival
from vigil.operators.bindings import binding_versions
from vigil.operators.changelog import RULE_FIELDS
from vigil.plans import replay as R
from vigil.sources import tables as T

BINDING = ["device_key", "rule_id", "change_seq"]


def is_alert() -> Column:
    return F.col("outcome") == S.ALERT


def episodes(evaluated: DataFrame) -> DataFrame:
    """Runs of alerts of one rule version on one device, each up to the reading that clears it.

    A reading clears if its measure was compared with the threshold and is quiet. Runs are
    formed within days first, so that a busy device's readings spread over tasks; what is
    left of a day are its runs with alerts and its first one, which may end an earlier day's."""
    clears = (F.col("outcome") == S.QUIET) & F.col("compared")
    day = [*BINDING, "day"]
    readings = (evaluated.where(is_alert() | clears)
                .select(*BINDING, F.floor(F.unix_seconds("record_ts") / 86_400).alias("day"), "severity", "record_ts",
                        "seq", is_alert().alias("alert"))
                .repartition(*day).distinct())
    earlier = Window.partitionBy(*day).orderBy("record_ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    runs = (readings.withColumn("run", F.count_if(~F.col("alert")).over(earlier))
            .groupBy(*day, "severity", "run").agg(
                F.min(F.when(F.col("alert"), F.struct("record_ts", "seq"))).alias("first"),
                F.max(F.when(F.col("alert"), F.col("record_ts"))).alias("last"),
                F.max(F.when(~F.col("alert"), F.col("record_ts"))).alias("cleared_at"),
                F.count_if("alert").alias("alerts"))
            .where("alerts > 0 OR run = 0"))
    before = Window.partitionBy(*BINDING).orderBy("day", "run").rowsBetween(Window.unboundedPreceding, -1)
    return (runs.withColumn("episode", F.count("cleared_at").over(before))
            .groupBy(*BINDING, "severity", "episode").agg(
                F.min("first").alias("first"), F.max("last").alias("last_alert_at"),
                F.max("cleared_at").alias("cleared_at"), F.sum("alerts").alias("alerts"))
            .where("alerts > 0")
            .select(*BINDING, F.col("first.seq").alias("first_seq"), "severity",
                    F.col("first.record_ts").alias("started_at"), "last_alert_at", "cleared_at", "alerts"))


def change_impact(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Alerts under each rule update against those the version it replaced would have raised."""
    binding = Window.partitionBy("device_key", "rule_id").orderBy("valid_from", "change_seq")
    updates = versions.withColumn("old", F.lag(F.struct("valid_to", *RULE_FIELDS)).over(binding)).where(
        F.col("old.valid_to") == F.col("valid_from"))
    both = updates.select("device_key", "rule_id", "valid_from", "valid_to", "change_seq", F.explode(F.array(
        F.struct(F.lit(False).alias("replaced"), *RULE_FIELDS),
        F.struct(F.lit(True).alias("replaced"), *[F.col(f"old.{name}").alias(name) for name in RULE_FIELDS]))).alias("v")
    ).select("device_key", "rule_id", "valid_from", "valid_to", "change_seq", "v.*")
    judged = R.evaluate(readings, versions=both).groupBy("change_seq", "rule_id", "seq").agg(
        F.bool_or(is_alert() & ~F.col("replaced")).alias("new"), F.bool_or(is_alert() & F.col("replaced")).alias("old"))
    counts = judged.groupBy("change_seq", "rule_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("new").alias("alerts"), F.count_if("old").alias("old_alerts"),
        F.count_if(F.expr("new AND NOT old")).alias("gained"), F.count_if(F.expr("old AND NOT new")).alias("lost"))
    return updates.select("change_seq", "rule_id").distinct().join(counts, ["change_seq", "rule_id"], "left").fillna(0)


def live_evaluation(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """Every reading against the rules current at its arrival, as a live job sees both logs."""
    arrived = with_arrival(changes).withColumn("record_ts", F.col(ARRIVED_AT)).drop(ARRIVED_AT)
    return R.evaluate(with_arrival(readings), arrived, R.ReplayOptions(at=ARRIVED_AT))


def reconciliation(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """Alerts that late data made a live job miss, raise wrongly or raise from another version."""

    def alerts(evaluated: DataFrame, side: str) -> DataFrame:
        return evaluated.where(is_alert()).select(
            "seq", "rule_id", F.struct("device_key", "record_ts").alias(f"{side}_reading"),
            F.col("change_seq").alias(f"{side}_change_seq")).distinct()

    due, live = alerts(R.evaluate(readings, changes), "due"), alerts(live_evaluation(readings, changes), "live")
    finding = (F.when(F.col("live_change_seq").isNull(), "missed")
               .when(F.col("due_change_seq").isNull(), "false_alarm").otherwise("other_version"))
    return (due.join(live, ["seq", "rule_id"], "full")
            .where(~F.col("due_change_seq").eqNullSafe(F.col("live_change_seq")))
            .withColumn("reading", F.coalesce("due_reading", "live_reading"))
            .select("seq", "rule_id", "reading.device_key", "reading.record_ts", finding.alias("finding"),
                    "due_change_seq", "live_change_seq"))


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per lasting problem, so that paging fires once."""
    return episodes(R.evaluate(T.readings(spark, tables_dir), T.rule_changes(spark, tables_dir)))


def rule_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each rule update did to the number of alerts."""
    return change_impact(T.readings(spark, tables_dir), binding_versions(T.rule_changes(spark, tables_dir)))


def alert_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the live alerts differ from those due by the times in the data."""
    return reconciliation(T.readings(spark, tables_dir), T.rule_changes(spark, tables_dir))
