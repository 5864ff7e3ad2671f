"""Replaying telemetry history against the rule versions in force.

``evaluate`` builds the plan: rule versions from the changelog, the as-of join,
and the outcome CASE. ``alert_rows`` and ``error_rows`` shape its alerts and its
unevaluable pairs; ``run_replay`` writes both tables from one evaluation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vigil import schemas as S
from vigil.functions.alerts import message, random_id, stable_id
from vigil.functions.checks import (CheckOptions, evaluation_time, prepare_readings,
                                   prepare_versions, with_outcome)
from vigil.operators.asof import DEFAULT_BUCKET_SECONDS, pair_as_of, pair_snapshot
from vigil.operators.bindings import active_bindings, binding_versions
from vigil.operators.changelog import fanout


@dataclass(frozen=True)
class ReplayOptions:
    """order: "event" applies rule changes in (record_ts, seq) order, "log" in seq
    order as the live service does. scope: "listed" or "replace" (see bindings). at: the
    column with the time at which a reading meets the rules."""
    order: str = "event"
    scope: str = "listed"
    checks: CheckOptions = field(default_factory=CheckOptions)
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS
    at: str = "record_ts"


def evaluate(readings: DataFrame, rule_changes: DataFrame | None = None,
             options: ReplayOptions = ReplayOptions(), versions: DataFrame | None = None,
             rule_log_key: tuple[str, ...] | None = ("seq",)) -> DataFrame:
    """Every (reading, version in force) pair with its outcome and checked value."""
    listed = None
    if versions is None:
        versions = binding_versions(rule_changes, options.order, options.scope,
                                    log_key=rule_log_key)
        # each version starts with a listing, and counting those needs no order of events
        listed = fanout(rule_changes).select("device_key")
    pairs = pair_as_of(prepare_readings(readings, options.checks),
                       prepare_versions(versions, options.checks), options.bucket_seconds, options.at, listed)
    return with_outcome(pairs, options.checks)


def evaluate_snapshot(readings: DataFrame, snapshot: DataFrame, checks: CheckOptions = CheckOptions(),
                      also: tuple[str, ...] = ()) -> DataFrame:
    """Every reading checked against one fixed set of versions of its device, which may
    depend on the columns ``also``, too."""
    pairs = pair_snapshot(prepare_readings(readings, checks), prepare_versions(snapshot, checks), also)
    return with_outcome(pairs, checks)


def write_counted_findings(evaluated: DataFrame, path: str, at: str = "record_ts",
                           reading_key: tuple[str, ...] = ("seq",)) -> tuple[DataFrame, dict[str, int]]:
    """Write the pairs that are not quiet to ``path``, and count all of them in the same pass.

    If the versions tell which of them leads (see ``with_lead``), the readings that met any
    are counted, too."""
    counts = [F.count_if(F.col("outcome") == o).alias(f"outcome_{o}") for o in S.OUTCOMES]
    if "leads_from" in evaluated.columns:
        counts.append(F.count_if(F.col(at) >= F.col("leads_from")).alias("readings_matched"))
    seen = Observation()
    findings = evaluated.observe(seen, *counts).where(F.col("outcome") != S.QUIET).select(*finding_columns(reading_key))
    findings.write.mode("overwrite").parquet(path)
    found = dict(seen.get)
    found["pairs"] = sum(n for name, n in found.items() if name.startswith("outcome_"))
    return evaluated.sparkSession.read.schema(findings.schema).parquet(path), found


def alert_rows(evaluated: DataFrame, checks: CheckOptions = CheckOptions(),
               reading_key: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One alert per (reading, rule) whose outcome is alert.

    Ids hash the reading's key and the rule id, so reruns give the same ids; the
    processing clock gives random ids and the run's wall-clock time instead.
    Copies of a redelivered reading give identical rows: ``distinct`` over the
    short source columns folds them, and the id and message are built once per
    alert afterwards. Only alerts are shuffled, by reading, which leaves Spark
    free to split the join below where one device has much of the data."""
    unique = (evaluated.where(F.col("outcome") == S.ALERT)
              .select(*reading_key, "device_key", "device_id", "rule_id", "severity",
                      "record_ts", "metric_name", "threshold_type", "threshold_value",
                      "checked_value")
              .repartition(*reading_key)
              .distinct())
    if checks.clock == "processing":
        alert_id, timestamp = random_id(), evaluation_time(checks)
    else:
        alert_id, timestamp = stable_id(*reading_key, "rule_id"), F.col("record_ts")
    return unique.select(
        *reading_key, "device_key", alert_id.alias("alert_id"), "device_id", "rule_id",
        "severity", timestamp.alias("timestamp"), message().alias("message"),
        F.col("checked_value").alias("actual_value"))


def folded(evaluated: DataFrame, *columns) -> DataFrame:
    """The distinct ``columns``, device_key among them, of evaluated pairs.

    Copies of a pair lie in the same block of the as-of join, so no pair moves again."""
    block = [c for c in ("_block",) if c in evaluated.columns]
    return evaluated.select(*columns, *block).distinct().drop(*block)


def error_rows(evaluated: DataFrame, reading_key: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Pairs that cannot be evaluated, with the reason as ``error``."""
    return folded(evaluated.where(F.col("outcome").isin(S.ERROR_OUTCOMES)),
                  *reading_key, "device_key", "device_type", "rule_id", "change_seq",
                  "metric_name", "threshold_type", F.col("outcome").alias("error"))


def pair_rows(evaluated: DataFrame, reading_key: tuple[str, ...] = ("seq",)) -> DataFrame:
    return folded(evaluated, *reading_key, "device_key", "rule_id", "change_seq")


def outcome_rows(evaluated: DataFrame, reading_key: tuple[str, ...] = ("seq",)) -> DataFrame:
    return folded(evaluated, *reading_key, "device_key", "rule_id", "outcome", "checked_value")


def alerts_per_reading(evaluated: DataFrame) -> DataFrame:
    """Per reading with at least one pair, the ids of the rules that fired, ordered
    by the (record_ts, seq) of the change that set each version.

    A partial collect per map task keeps the shuffle at about one row per reading;
    the list holds only that reading's alerting rules."""
    fired = F.when(F.col("outcome") == S.ALERT,
                   F.struct(F.col("valid_from"), F.col("change_seq"), F.col("rule_id")))
    return (evaluated.groupBy("seq", "device_key")
            .agg(F.array_sort(F.array_distinct(F.collect_list(fired))).alias("fired"))
            .select("seq", "device_key",
                    F.transform("fired", lambda e: e["rule_id"]).alias("alert_rule_ids")))


def first_error(evaluated: DataFrame, reading_key: tuple[str, ...] = ("seq",)):
    """The first unevaluable pair in replay order, or None: one aggregated row."""
    bad = evaluated.where(F.col("outcome").isin(S.ERROR_OUTCOMES))
    first = bad.select(F.min(F.struct("record_ts", *reading_key, "rule_id", "device_type",
                                      "metric_name", "threshold_type", "outcome")).alias("e"))
    return first.first()["e"]


class EvaluationError(RuntimeError):
    """A reading/rule pair could not be evaluated and the replay was asked to stop."""


def strict_alerts(evaluated: DataFrame, checks: CheckOptions = CheckOptions(),
                  reading_key: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Alerts, or an EvaluationError naming the first pair that cannot be evaluated."""
    err = first_error(evaluated, reading_key)
    if err is not None:
        raise EvaluationError(
            f"{err['outcome']}: reading {[err[k] for k in reading_key]} of type "
            f"{err['device_type']} at {err['record_ts']} under rule {err['rule_id']} "
            f"(metric {err['metric_name']}, comparator {err['threshold_type']})")
    return alert_rows(evaluated, checks, reading_key)


def run_replay(evaluated: DataFrame, out_dir: str, checks: CheckOptions = CheckOptions(),
               reading_key: tuple[str, ...] = ("seq",)) -> tuple[str, str]:
    """Write the alerts and the error pairs of one evaluation; returns both paths.

    The pairs that are not quiet are kept once (memory and disk, recomputed from
    lineage if an executor is lost) so the join runs once for both tables."""
    findings = evaluated.where(F.col("outcome") != S.QUIET).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_findings(findings, out_dir, checks, reading_key)
    finally:
        findings.unpersist()


def finding_columns(reading_key: tuple[str, ...] = ("seq",)) -> list[str]:
    """The columns of evaluated pairs that alerts and error pairs are made of."""
    return [*reading_key, "device_key", "device_id", "device_type", "rule_id", "change_seq", "severity",
            "record_ts", "metric_name", "threshold_type", "threshold_value", "checked_value", "outcome"]


def write_findings(findings: DataFrame, out_dir: str, checks: CheckOptions = CheckOptions(),
                   reading_key: tuple[str, ...] = ("seq",)) -> tuple[str, str]:
    """Write the alerts and the error pairs among ``findings``; returns both paths."""
    alerts_path, errors_path = f"{out_dir}/alerts", f"{out_dir}/errors"
    alert_rows(findings, checks, reading_key).write.parquet(alerts_path)
    error_rows(findings, reading_key).write.parquet(errors_path)
    return alerts_path, errors_path


def save_rule_state(rule_changes: DataFrame, path: str, prior: DataFrame | None = None) -> None:
    """Write the bindings in force after ``rule_changes`` (continuing ``prior``)."""
    versions = binding_versions(rule_changes, prior=prior, keep_all=False)
    state = active_bindings(versions).withColumnRenamed("record_ts", "valid_from")
    state.write.parquet(path)


__all__ = ["ReplayOptions", "evaluate", "evaluate_snapshot", "alert_rows", "error_rows",
           "pair_rows", "outcome_rows", "alerts_per_reading", "strict_alerts",
           "EvaluationError", "run_replay", "save_rule_state", "active_bindings"]
