"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

These are the runnable entry points. Each reads the ``readings`` /
``rule_changes`` (or raw record) tables from ``tables_dir`` and calls the
DataFrame API; jobs that publish tables write them under a fresh folder of the
session's work folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.alerts import message
from vigil.functions.catalogue import AIR_QUALITY, BUILTIN
from vigil.functions.checks import CheckOptions
from vigil.operators import bindings as B
from vigil.operators import changelog as C
from vigil.plans import replay as R
from vigil.session import run_dir
from vigil.sources import tables as T

# Parameters of the point-in-time and range jobs.
IN_FORCE_AT = "2026-03-20 12:00:00+00:00"
RANGE_START, RANGE_END = "2026-03-10 00:00:00+00:00", "2026-03-17 00:00:00+00:00"
INCREMENTAL_CUT = "2026-03-16 00:00:00+00:00"


def _versions(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return B.binding_versions(T.rule_changes(spark, tables_dir), **kw)


def evaluated_replay(spark: SparkSession, tables_dir: str, readings: DataFrame | None = None,
            options: R.ReplayOptions = R.ReplayOptions(), versions: DataFrame | None = None):
    readings = T.readings(spark, tables_dir) if readings is None else readings
    changes = T.rule_changes(spark, tables_dir)
    return R.evaluate(readings, changes, options, versions=versions)


def replay_alerts(spark, tables_dir, readings=None, options=R.ReplayOptions(), versions=None):
    evaluated = evaluated_replay(spark, tables_dir, readings, options, versions)
    return R.alert_rows(evaluated, options.checks)


def _readings_of_type(spark, tables_dir, device_type: str) -> DataFrame:
    return T.readings(spark, tables_dir).where(F.col("device_type") == device_type)


def alerts_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per UTC day, rule and severity, to size downstream paging."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("timestamp") / 86_400).cast("int"))
    return (replay_alerts(spark, tables_dir).groupBy(day.alias("day"), "rule_id", "severity")
            .agg(F.count(F.lit(1)).alias("alerts")))


def monitoring_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device its readings, active rules and those of them that can check it.

    Shows rules on devices that never report, and reporting devices no rule can check."""
    seen = (T.readings(spark, tables_dir).where("device_key IS NOT NULL")
            .select("device_key", "device_type", "record_ts", "seq").distinct()
            .groupBy("device_key").agg(F.count(F.lit(1)).alias("readings"),
                                       F.max(F.struct("record_ts", "seq", "device_type")).alias("last")))
    rules = active_rule_bindings(spark, tables_dir).where("device_key IS NOT NULL").groupBy(
        "device_key", "metric_name").agg(F.count(F.lit(1)).alias("rules"))
    checks = spark.createDataFrame([(t, m) for t, m, _ in BUILTIN.pairs()],
                                   "device_type string, metric_name string").withColumn("checkable", F.lit(True))
    rated = (rules.join(seen.select("device_key", F.col("last.device_type").alias("device_type")), "device_key", "left")
             .join(checks, ["device_type", "metric_name"], "left").groupBy("device_key")
             .agg(F.sum("rules").alias("active_rules"),
                  F.sum(F.when(F.col("checkable"), F.col("rules"))).alias("checkable_rules")))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return seen.join(rated, "device_key", "full").select(
        "device_key", F.col("last.device_type").alias("device_type"), zero("readings"),
        F.col("last.record_ts").alias("last_reading_at"), zero("active_rules"), zero("checkable_rules"))


# --- rule changelog -------------------------------------------------------------------

def tombstone_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.tombstone_markers(C.dedupe(T.rule_changes(spark, tables_dir)))


def rule_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.rule_fanout(T.rule_changes(spark, tables_dir))


def rule_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.rule_upsert(T.rule_changes(spark, tables_dir))


def rule_disable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.rule_disable(T.rule_changes(spark, tables_dir))


def rule_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.rule_delete(T.rule_changes(spark, tables_dir))


def rule_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.rule_change_audit(T.rule_changes(spark, tables_dir))


def compact_rule_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.compact_rule_changes(T.rule_changes(spark, tables_dir))


def alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    changes = C.dedupe(T.rule_changes(spark, tables_dir)).where(~F.col("is_tombstone"))
    return changes.select("seq", "rule_id", message().alias("message"))


def rule_binding_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _versions(spark, tables_dir)


def active_rule_bindings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The active-rule table, written once per run and returned from the written copy."""
    path = f"{run_dir(spark, 'active_rule_bindings')}/bindings"
    B.active_bindings(_versions(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def rules_in_force_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.versions_in_force_at(_versions(spark, tables_dir), IN_FORCE_AT)


def rules_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.rules_per_device(T.rule_changes(spark, tables_dir))


# --- pairs and outcomes ---------------------------------------------------------------

def reading_rule_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.pair_rows(evaluated_replay(spark, tables_dir))


def reading_rule_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.outcome_rows(evaluated_replay(spark, tables_dir))


def alerts_per_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.alerts_per_reading(evaluated_replay(spark, tables_dir))


def evaluation_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.error_rows(evaluated_replay(spark, tables_dir))


# --- alert replays --------------------------------------------------------------------

def alerts_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replay job: alerts and error pairs written to their own tables."""
    out = run_dir(spark, "alerts_as_of")
    alerts_path, _ = R.run_replay(evaluated_replay(spark, tables_dir), out)
    return spark.read.parquet(alerts_path)


def alerts_current_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    snapshot = B.active_bindings(_versions(spark, tables_dir)).withColumnRenamed(
        "record_ts", "valid_from")
    evaluated = R.evaluate_snapshot(T.readings(spark, tables_dir), snapshot)
    return R.alert_rows(evaluated)


def alerts_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    ts = F.col("record_ts")
    week = T.readings(spark, tables_dir).where(
        (ts >= F.lit(RANGE_START).cast("timestamp")) & (ts < F.lit(RANGE_END).cast("timestamp")))
    return replay_alerts(spark, tables_dir, readings=week)


def alerts_replace_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_alerts(spark, tables_dir, options=R.ReplayOptions(scope="replace"))


def alerts_with_equality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_alerts(spark, tables_dir,
                   options=R.ReplayOptions(checks=CheckOptions(equality=True)))


def alerts_elapsed_timeout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_alerts(spark, tables_dir,
                   options=R.ReplayOptions(checks=CheckOptions(timeout="elapsed")))


def alerts_processing_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_alerts(spark, tables_dir,
                   options=R.ReplayOptions(checks=CheckOptions(clock="processing")))


def alerts_log_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_alerts(spark, tables_dir, options=R.ReplayOptions(order="log"))


def alerts_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts, or an EvaluationError at the first pair that cannot be evaluated."""
    return R.strict_alerts(evaluated_replay(spark, tables_dir))


def custom_device_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    checks = CheckOptions(catalogue=BUILTIN.extend(AIR_QUALITY))
    readings = _readings_of_type(spark, tables_dir, "AirQualitySensor")
    return replay_alerts(spark, tables_dir, readings=readings, options=R.ReplayOptions(checks=checks))


def _metric_alerts(spark, tables_dir, metric: str) -> DataFrame:
    versions = _versions(spark, tables_dir).where(F.col("metric_name") == metric)
    return replay_alerts(spark, tables_dir, versions=versions)


def battery_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric_alerts(spark, tables_dir, "BATTERY_LEVEL")


def timeout_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric_alerts(spark, tables_dir, "TIME_OUT")


def tamper_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metric_alerts(spark, tables_dir, "TAMPER")


def door_sensor_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_alerts(spark, tables_dir, readings=_readings_of_type(spark, tables_dir, "DoorSensor"))


def energy_meter_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_alerts(spark, tables_dir, readings=_readings_of_type(spark, tables_dir, "EnergyMeter"))


def smart_light_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_alerts(spark, tables_dir, readings=_readings_of_type(spark, tables_dir, "SmartLight"))


def smart_plug_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_alerts(spark, tables_dir, readings=_readings_of_type(spark, tables_dir, "SmartPlug"))


def soil_moisture_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_alerts(spark, tables_dir,
                   readings=_readings_of_type(spark, tables_dir, "SoilMoistureSensor"))


def temperature_sensor_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_alerts(spark, tables_dir,
                   readings=_readings_of_type(spark, tables_dir, "TemperatureSensor"))


def thermostat_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_alerts(spark, tables_dir, readings=_readings_of_type(spark, tables_dir, "Thermostat"))


def alerts_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two runs split at a cut time. Run 1 saves its rule state; run 2 reads only rows
    at or after the cut plus that state; both append to one alerts table."""
    out = run_dir(spark, "alerts_incremental")
    cut = F.lit(INCREMENTAL_CUT).cast("timestamp")
    readings, changes = T.readings(spark, tables_dir), T.rule_changes(spark, tables_dir)
    alerts_path, state_path = f"{out}/alerts", f"{out}/rule_state"

    before = changes.where(F.col("record_ts") < cut)
    R.alert_rows(R.evaluate(readings.where(F.col("record_ts") < cut), before)) \
        .write.mode("append").parquet(alerts_path)
    R.save_rule_state(before, state_path)

    state = spark.read.parquet(state_path)
    after = changes.where(F.col("record_ts") >= cut)
    versions = B.binding_versions(after, prior=state)
    R.alert_rows(R.evaluate(readings.where(F.col("record_ts") >= cut), versions=versions)) \
        .write.mode("append").parquet(alerts_path)
    return spark.read.parquet(alerts_path)
