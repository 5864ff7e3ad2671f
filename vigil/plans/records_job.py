"""The whole batch job over raw keyed records.

Both logs are decoded; undecodable records go to a reject table; null telemetry
is dropped and null rule values become deletes; each reading is checked against
the rule versions in force at its transport time; error pairs and alerts are
written, alerts also as keyed records; and the run's counts are kept.

A reading is identified by (partition, offset) and a rule change is ordered by
(timestamp, offset): a rule's records share one log partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vigil import schemas as S
from vigil.operators.bindings import binding_versions, with_lead
from vigil.plans import replay as R
from vigil.plans.queries import evaluated_replay
from vigil.session import run_dir, work_dir
from vigil.sources import records as D
from vigil.sources import sinks
from vigil.sources import tables as T

READING_KEY = ("partition", "offset")

ALERT_COLUMNS = ["partition", "offset", *S.ALERT_COLUMNS]


@dataclass(frozen=True)
class DecodedLogs:
    readings: DataFrame
    changes: DataFrame
    rejects: DataFrame
    counts: dict[str, int]


def decode_logs(telemetry_records: DataFrame, rule_records: DataFrame, path_of: Callable[[str], str],
                payloads: D.PayloadTypes = D.BUILTIN) -> DecodedLogs:
    """Decode both logs and write them to ``path_of("telemetry")`` and ``path_of("rule")``.

    Rejects, readings, rule changes and counts all come from this one decoding pass."""
    rejected, empty, counts = F.col("reason").isNotNull(), F.col("value").isNull(), {}

    def decoded(frame: DataFrame, log: str, other: str, others: Column) -> DataFrame:
        seen = Observation()
        rows = D.without_payloads(frame.observe(
            seen, F.count(F.lit(1)).alias(f"{log}_records"), F.count_if(rejected).alias(f"{log}_rejects"),
            F.count_if(others).alias(other)))
        rows.write.mode("overwrite").parquet(path_of(log))
        counts.update(seen.get)
        return rows.sparkSession.read.schema(rows.schema).parquet(path_of(log))

    telemetry = decoded(D.decode_telemetry_frame(telemetry_records, payloads), "telemetry", "telemetry_dropped",
                        empty | ~rejected & F.col("key").isNull())
    rules = decoded(D.decode_rule_frame(rule_records, payloads), "rule", "rule_deletes", empty)
    return DecodedLogs(D.decoded_telemetry(telemetry), D.as_rule_changes(D.decoded_rules(rules)),
                       D.rejects(telemetry).unionByName(D.rejects(rules)), counts)


@dataclass(frozen=True)
class RecordsRun:
    """Where one run of the records job wrote its tables."""
    out_dir: str
    alerts: str
    errors: str
    rejects: str
    sink: str
    counts: dict[str, int]


def evaluate_records(telemetry_records: DataFrame, rule_records: DataFrame,
                     options: R.ReplayOptions = R.ReplayOptions(),
                     payloads: D.PayloadTypes = D.BUILTIN) -> DataFrame:
    """Every (reading, version in force) pair of both raw logs; nothing is written."""
    readings = D.decoded_telemetry(D.decode_telemetry_frame(telemetry_records, payloads))
    changes = D.as_rule_changes(D.decoded_rules(D.decode_rule_frame(rule_records, payloads)))
    versions = binding_versions(changes, options.order, options.scope, log_key=None)
    return R.evaluate(readings, versions=versions, options=options)


def run_records_job(spark: SparkSession, telemetry_records: DataFrame, rule_records: DataFrame,
                    out_dir: str, options: R.ReplayOptions = R.ReplayOptions(),
                    payloads: D.PayloadTypes = D.BUILTIN) -> RecordsRun:
    """Run the job once, writing the decoded logs, rejects, findings, errors, alerts, alert
    records and counts. The counts come from the passes that write those tables."""
    decoded = decode_logs(telemetry_records, rule_records, lambda log: f"{out_dir}/decoded/{log}", payloads)
    rejects_path = f"{out_dir}/rejects"
    decoded.rejects.write.parquet(rejects_path)

    versions = with_lead(binding_versions(decoded.changes, options.order, options.scope, log_key=None))
    findings, counts = R.write_counted_findings(R.evaluate(decoded.readings, versions=versions, options=options),
                                                f"{out_dir}/findings", options.at, READING_KEY)
    alerts_path, errors_path = R.write_findings(findings, out_dir, options.checks, READING_KEY)

    sink_dir = f"{out_dir}/sink"
    sinks.write_alert_batch(spark.read.parquet(alerts_path), sink_dir, "0")
    counts |= decoded.counts
    spark.createDataFrame(sorted(counts.items()), "name string, count bigint") \
        .write.parquet(f"{out_dir}/counts")
    return RecordsRun(out_dir, alerts_path, errors_path, rejects_path, sink_dir, counts)


# --- jobs over a folder of tables ----------------------------------------------------

def decode_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame = D.decode_telemetry_frame(T.telemetry_records(spark, tables_dir))
    out = run_dir(spark, "decode_telemetry")
    D.rejects(frame).write.parquet(f"{out}/rejects")
    return D.decoded_telemetry(frame)


def decode_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    frame = D.decode_rule_frame(T.rule_records(spark, tables_dir))
    out = run_dir(spark, "decode_rules")
    D.rejects(frame).write.parquet(f"{out}/rejects")
    return D.decoded_rules(frame)


def quarantine_corrupt_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both logs' undecodable records, written to their own table and read back."""
    tel = D.rejects(D.decode_telemetry_frame(T.telemetry_records(spark, tables_dir)))
    rules = D.rejects(D.decode_rule_frame(T.rule_records(spark, tables_dir)))
    path = f"{run_dir(spark, 'quarantine')}/rejects"
    tel.unionByName(rules).write.parquet(path)
    return spark.read.parquet(path)


def _run(spark: SparkSession, tables_dir: str) -> RecordsRun:
    return run_records_job(spark, T.telemetry_records(spark, tables_dir),
                           T.rule_records(spark, tables_dir), run_dir(spark, "records_to_alerts"))


def records_to_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(_run(spark, tables_dir).alerts).select(*ALERT_COLUMNS)


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return spark.read.parquet(f"{run.out_dir}/counts")


def alert_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of the replay written as keyed records into a sink folder for this input.

    The folder is named after the input folder and holds one batch, which each run
    replaces: alerts of rows added since are there, and none is there twice."""
    name = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    sink_dir = f"{work_dir(spark)}/alert_sink/{name}"
    alerts = R.alert_rows(evaluated_replay(spark, tables_dir))
    sinks.write_alert_batch(alerts, sink_dir, "replay", replace=True)
    return sinks.read_alert_records(spark, sink_dir)
