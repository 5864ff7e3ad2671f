"""Reference SQL (DuckDB dialect) for the replay jobs, used by the tests.

Each constant is one self-contained query over views named ``readings`` and
``rule_changes``. The SQL states each result by brute force: a tombstone is
spread to every device its rule ever listed, log-order state is the max-seq
event visible at each reading, and scopes use correlated subqueries. It shares
no code with the Spark plans, so the two agree only if both are right.
"""

from __future__ import annotations

# Deduplicated inputs, the fan-out and the per-binding event log.
_BASE = """
changes AS (SELECT DISTINCT ON (seq) * FROM rule_changes),
listings AS (
  SELECT DISTINCT seq, device_key, rule_id, record_ts, is_enabled, metric_name,
         threshold_type, threshold_value, severity
  FROM (SELECT *, unnest(device_ids) AS device_key FROM changes WHERE NOT is_tombstone)
  WHERE device_key IS NOT NULL),
events AS (
  SELECT device_key, rule_id, record_ts, seq, false AS tomb, is_enabled, metric_name,
         threshold_type, threshold_value, severity FROM listings
  UNION ALL
  SELECT b.device_key, t.rule_id, t.record_ts, t.seq, true, NULL, NULL, NULL, NULL, NULL
  FROM changes t JOIN (SELECT DISTINCT device_key, rule_id FROM listings) b USING (rule_id)
  WHERE t.is_tombstone),
intervals AS (
  SELECT device_key, rule_id, record_ts AS valid_from, valid_to, seq AS change_seq,
         metric_name, threshold_type, threshold_value, severity
  FROM (SELECT *, lead(record_ts) OVER (PARTITION BY device_key, rule_id
                                        ORDER BY record_ts, seq) AS valid_to FROM events)
  WHERE NOT tomb AND coalesce(is_enabled, true)
    AND (valid_to IS NULL OR valid_to > record_ts)),
reads AS (SELECT DISTINCT ON (seq) * FROM readings WHERE device_key IS NOT NULL)
"""

_PAIRS_AS_OF = """
pairs AS (
  SELECT r.*, v.rule_id, v.valid_from, v.change_seq, v.metric_name, v.threshold_type,
         v.threshold_value, v.severity
  FROM reads r JOIN intervals v ON r.device_key = v.device_key
   AND v.valid_from <= r.record_ts AND (v.valid_to IS NULL OR r.record_ts < v.valid_to))
"""


def _measure(extra_pairs: str = "") -> str:
    return f"""CASE device_type || '|' || metric_name
      WHEN 'DoorSensor|BATTERY_LEVEL' THEN battery_level::FLOAT
      WHEN 'EnergyMeter|VOLTAGE' THEN voltage WHEN 'EnergyMeter|CURRENT' THEN "current"
      WHEN 'EnergyMeter|POWER' THEN power WHEN 'EnergyMeter|ENERGY_CONSUMED' THEN energy_consumed
      WHEN 'SmartLight|ENERGY_CONSUMED' THEN power_consumption
      WHEN 'SmartPlug|VOLTAGE' THEN voltage WHEN 'SmartPlug|CURRENT' THEN "current"
      WHEN 'SmartPlug|POWER' THEN power_usage
      WHEN 'SoilMoistureSensor|PERCENTAGE' THEN moisture_percentage
      WHEN 'SoilMoistureSensor|BATTERY_LEVEL' THEN battery_level::FLOAT
      WHEN 'SoilMoistureSensor|TEMPERATURE' THEN soil_temperature
      WHEN 'TemperatureSensor|TEMPERATURE' THEN temperature
      WHEN 'TemperatureSensor|HUMIDITY' THEN humidity
      WHEN 'TemperatureSensor|PRESSURE' THEN pressure
      WHEN 'Thermostat|TEMPERATURE' THEN current_temperature
      WHEN 'Thermostat|HUMIDITY' THEN humidity {extra_pairs} END"""


_PAIR_LIST = ("'DoorSensor|BATTERY_LEVEL', 'DoorSensor|TAMPER', 'DoorSensor|TIME_OUT', "
              "'EnergyMeter|VOLTAGE', 'EnergyMeter|CURRENT', 'EnergyMeter|POWER', "
              "'EnergyMeter|ENERGY_CONSUMED', 'SmartLight|ENERGY_CONSUMED', 'SmartPlug|VOLTAGE', "
              "'SmartPlug|CURRENT', 'SmartPlug|POWER', 'SoilMoistureSensor|PERCENTAGE', "
              "'SoilMoistureSensor|BATTERY_LEVEL', 'SoilMoistureSensor|TEMPERATURE', "
              "'TemperatureSensor|TEMPERATURE', 'TemperatureSensor|HUMIDITY', "
              "'TemperatureSensor|PRESSURE', 'Thermostat|TEMPERATURE', 'Thermostat|HUMIDITY'")
_TYPE_LIST = ("'DoorSensor', 'EnergyMeter', 'SmartLight', 'SmartPlug', 'SoilMoistureSensor', "
              "'TemperatureSensor', 'Thermostat'")


def _outcomes(equality: bool = False, elapsed: bool = False, custom: bool = False) -> str:
    extra_types = ", 'AirQualitySensor'" if custom else ""
    extra_pairs = (", 'AirQualitySensor|TEMPERATURE', 'AirQualitySensor|HUMIDITY', "
                   "'AirQualitySensor|PRESSURE'") if custom else ""
    extra_measures = ("WHEN 'AirQualitySensor|TEMPERATURE' THEN temperature "
                      "WHEN 'AirQualitySensor|HUMIDITY' THEN humidity "
                      "WHEN 'AirQualitySensor|PRESSURE' THEN pressure") if custom else ""
    gap = ("epoch_us(record_ts) - epoch_us(last_opened)" if elapsed
           else "epoch_us(last_opened) - epoch_us(record_ts)")
    eq = ("WHEN threshold_type = 'EQUAL_TO' THEN CASE WHEN m = thr THEN 'alert' ELSE 'quiet' END "
          "WHEN threshold_type = 'NOT_EQUAL_TO' THEN CASE WHEN m <> thr THEN 'alert' ELSE 'quiet' END"
          if equality else "")
    return f"""
measured AS (SELECT *, {_measure(extra_measures)} AS m, threshold_value AS thr FROM pairs),
outcomes AS (
  SELECT *, CASE WHEN outcome = 'alert' THEN
      CASE WHEN metric_name = 'TAMPER' THEN NULL
           WHEN metric_name = 'TIME_OUT' THEN epoch_ms(last_opened)::FLOAT ELSE m END
    END AS checked_value
  FROM (SELECT *, CASE
    WHEN device_type NOT IN ({_TYPE_LIST}{extra_types}) THEN 'unknown_device_type'
    WHEN device_type = 'SmartLight' AND metric_name IS DISTINCT FROM 'ENERGY_CONSUMED'
      THEN 'quiet'
    WHEN coalesce(device_type || '|' || metric_name, '') NOT IN ({_PAIR_LIST}{extra_pairs})
      THEN 'unsupported_metric'
    WHEN metric_name = 'TAMPER' THEN 'alert'
    WHEN metric_name = 'TIME_OUT' THEN CASE
      WHEN last_opened IS NULL OR thr IS NULL THEN 'quiet'
      WHEN isinf(thr) THEN 'non_finite'
      WHEN {gap} > trunc(CASE WHEN isnan(thr) THEN 0 ELSE thr END)::BIGINT * 1000000
        THEN 'alert'
      ELSE 'quiet' END
    WHEN m IS NULL THEN 'quiet'
    WHEN isnan(m) OR isinf(m) OR isnan(thr) OR isinf(thr) THEN 'non_finite'
    WHEN thr IS NULL THEN 'null_threshold'
    WHEN threshold_type = 'GREATER_THAN' THEN CASE WHEN m > thr THEN 'alert' ELSE 'quiet' END
    WHEN threshold_type = 'LESS_THAN' THEN CASE WHEN m < thr THEN 'alert' ELSE 'quiet' END
    {eq}
    ELSE 'unsupported_comparator' END AS outcome FROM measured))
"""


_THRESHOLD_TEXT = """CASE WHEN threshold_value IS NULL THEN 'null'
  WHEN isnan(threshold_value) THEN 'NaN'
  WHEN threshold_value = 'infinity'::FLOAT THEN 'Infinity'
  WHEN threshold_value = '-infinity'::FLOAT THEN '-Infinity'
  ELSE threshold_value::VARCHAR END"""

_MESSAGE = f"""'The value of ' || replace(lower(metric_name), '_', ' ') || ' is '
  || replace(lower(threshold_type), '_', ' ') || ', defined normal threshold '
  || {_THRESHOLD_TEXT}"""

_ALERT_ID = """substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
  || substr(h, 17, 4) || '-' || substr(h, 21, 12)"""

_ALERT_SELECT = f"""SELECT seq, device_key, {_ALERT_ID} AS alert_id, device_id, rule_id, severity,
  record_ts AS "timestamp", {_MESSAGE} AS message, checked_value AS actual_value
FROM (SELECT *, md5(seq::VARCHAR || chr(31) || rule_id) AS h FROM outcomes)
WHERE outcome = 'alert'"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n"


RULE_BINDING_INTERVALS_SQL = _with(_BASE) + "SELECT * FROM intervals"

ACTIVE_RULE_BINDINGS_SQL = _with(_BASE) + """SELECT device_key, rule_id, valid_from AS record_ts,
  change_seq, metric_name, threshold_type, threshold_value, severity
FROM intervals WHERE valid_to IS NULL"""

RULES_IN_FORCE_AT_SQL = _with(_BASE) + """SELECT device_key, rule_id, change_seq, metric_name,
  threshold_type, threshold_value, severity FROM intervals
WHERE valid_from <= TIMESTAMPTZ '2026-03-20 12:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2026-03-20 12:00:00+00' < valid_to)"""

RULE_FANOUT_SQL = _with(_BASE) + """SELECT seq, device_key, rule_id, record_ts, is_enabled,
  metric_name, threshold_type, threshold_value, severity FROM listings"""

RULE_UPSERT_SQL = _with(_BASE) + """SELECT device_key, rule_id, record_ts, seq, is_enabled,
  metric_name, threshold_type, threshold_value, severity
FROM (SELECT *, row_number() OVER (PARTITION BY device_key, rule_id
                                   ORDER BY record_ts DESC, seq DESC) AS rn FROM listings)
WHERE rn = 1"""

RULE_DISABLE_SQL = _with(_BASE) + """SELECT u.device_key, u.rule_id, u.record_ts, u.seq
FROM (SELECT *, row_number() OVER (PARTITION BY device_key, rule_id
                                   ORDER BY record_ts DESC, seq DESC) AS rn FROM listings) u
WHERE u.rn = 1 AND u.is_enabled = false AND NOT EXISTS (
  SELECT 1 FROM changes t WHERE t.is_tombstone AND t.rule_id = u.rule_id
    AND (t.record_ts > u.record_ts OR (t.record_ts = u.record_ts AND t.seq > u.seq)))"""

RULE_DELETE_SQL = _with(_BASE) + """SELECT DISTINCT t.seq AS tomb_seq, l.device_key, t.rule_id,
  t.record_ts
FROM changes t JOIN listings l ON l.rule_id = t.rule_id
WHERE t.is_tombstone
  AND (l.record_ts < t.record_ts OR (l.record_ts = t.record_ts AND l.seq < t.seq))
  AND NOT EXISTS (SELECT 1 FROM changes p WHERE p.is_tombstone AND p.rule_id = t.rule_id
    AND (p.record_ts > l.record_ts OR (p.record_ts = l.record_ts AND p.seq > l.seq))
    AND (p.record_ts < t.record_ts OR (p.record_ts = t.record_ts AND p.seq < t.seq)))"""

RULE_CHANGE_AUDIT_SQL = _with(_BASE, """
ordered AS (
  SELECT *, lag(tomb) OVER w AS prev_tomb, lag(coalesce(is_enabled, true)) OVER w AS prev_enabled
  FROM events WINDOW w AS (PARTITION BY device_key, rule_id ORDER BY record_ts, seq))
""") + """SELECT seq, device_key, 'removed' AS action, rule_id, record_ts FROM ordered
WHERE prev_tomb = false AND prev_enabled
UNION ALL
SELECT seq, device_key, 'added', rule_id, record_ts FROM ordered
WHERE NOT tomb AND coalesce(is_enabled, true)
UNION ALL
SELECT seq, NULL, 'tombstone', rule_id, record_ts FROM changes WHERE is_tombstone"""

RULES_PER_DEVICE_SQL = _with(_BASE) + """SELECT d.device_key,
  coalesce(a.rule_ids, []::VARCHAR[]) AS rule_ids
FROM (SELECT DISTINCT device_key FROM listings) d
LEFT JOIN (SELECT device_key, list(rule_id ORDER BY valid_from, change_seq) AS rule_ids
           FROM intervals WHERE valid_to IS NULL GROUP BY device_key) a USING (device_key)"""

COMPACT_RULE_CHANGES_SQL = """SELECT rule_id, record_ts, seq, is_tombstone, device_ids, metric_name,
  threshold_type, threshold_value, severity, is_enabled
FROM (SELECT DISTINCT ON (rule_id) * FROM rule_changes ORDER BY rule_id, seq DESC)
WHERE NOT is_tombstone"""

TOMBSTONE_MARKERS_SQL = """SELECT DISTINCT ON (seq) seq, rule_id, record_ts,
  []::VARCHAR[] AS device_ids, 'UNKNOWN' AS metric_name, 'UNKNOWN' AS threshold_type,
  NULL::FLOAT AS threshold_value, 'UNKNOWN' AS severity, false AS is_enabled
FROM rule_changes WHERE is_tombstone"""

ALERT_MESSAGES_SQL = f"""SELECT DISTINCT ON (seq) seq, rule_id, {_MESSAGE} AS message
FROM rule_changes WHERE NOT is_tombstone"""

READING_RULE_PAIRS_SQL = _with(_BASE, _PAIRS_AS_OF) + \
    "SELECT seq, device_key, rule_id, change_seq FROM pairs"

READING_RULE_OUTCOMES_SQL = _with(_BASE, _PAIRS_AS_OF, _outcomes()) + \
    "SELECT seq, device_key, rule_id, outcome, checked_value FROM outcomes"

EVALUATION_ERRORS_SQL = _with(_BASE, _PAIRS_AS_OF, _outcomes()) + """SELECT seq, device_key,
  device_type, rule_id, change_seq, metric_name, threshold_type, outcome AS error
FROM outcomes WHERE outcome IN ('unknown_device_type', 'unsupported_metric', 'non_finite',
  'null_threshold', 'unsupported_comparator')"""

ALERTS_PER_READING_SQL = _with(_BASE, _PAIRS_AS_OF, _outcomes()) + """SELECT seq, device_key,
  coalesce(list(rule_id ORDER BY valid_from, change_seq) FILTER (WHERE outcome = 'alert'),
           []::VARCHAR[]) AS alert_rule_ids
FROM outcomes GROUP BY seq, device_key"""

ALERTS_AS_OF_SQL = _with(_BASE, _PAIRS_AS_OF, _outcomes()) + _ALERT_SELECT


def _alerts_where(condition: str) -> str:
    return ALERTS_AS_OF_SQL + f" AND {condition}"


DOOR_SENSOR_ALERTS_SQL = _alerts_where("device_type = 'DoorSensor'")
ENERGY_METER_ALERTS_SQL = _alerts_where("device_type = 'EnergyMeter'")
SMART_LIGHT_ALERTS_SQL = _alerts_where("device_type = 'SmartLight'")
SMART_PLUG_ALERTS_SQL = _alerts_where("device_type = 'SmartPlug'")
SOIL_MOISTURE_ALERTS_SQL = _alerts_where("device_type = 'SoilMoistureSensor'")
TEMPERATURE_SENSOR_ALERTS_SQL = _alerts_where("device_type = 'TemperatureSensor'")
THERMOSTAT_ALERTS_SQL = _alerts_where("device_type = 'Thermostat'")
BATTERY_ALERTS_SQL = _alerts_where("metric_name = 'BATTERY_LEVEL'")
TIMEOUT_ALERTS_SQL = _alerts_where("metric_name = 'TIME_OUT'")
TAMPER_ALERTS_SQL = _alerts_where("metric_name = 'TAMPER'")
ALERTS_TIME_RANGE_SQL = _alerts_where(
    "record_ts >= TIMESTAMPTZ '2026-03-10 00:00:00+00' "
    "AND record_ts < TIMESTAMPTZ '2026-03-17 00:00:00+00'")

ALERTS_WITH_EQUALITY_SQL = _with(_BASE, _PAIRS_AS_OF, _outcomes(equality=True)) + _ALERT_SELECT
ALERTS_ELAPSED_TIMEOUT_SQL = _with(_BASE, _PAIRS_AS_OF, _outcomes(elapsed=True)) + _ALERT_SELECT
CUSTOM_DEVICE_ALERTS_SQL = (_with(_BASE, _PAIRS_AS_OF, _outcomes(custom=True)) + _ALERT_SELECT
                            + " AND device_type = 'AirQualitySensor'")

ALERTS_CURRENT_RULES_SQL = _with(_BASE, """
pairs AS (
  SELECT r.*, v.rule_id, v.valid_from, v.change_seq, v.metric_name, v.threshold_type,
         v.threshold_value, v.severity
  FROM reads r JOIN intervals v ON r.device_key = v.device_key AND v.valid_to IS NULL)
""", _outcomes()) + _ALERT_SELECT

# A change ends a version on every device once any later change of the rule arrives.
ALERTS_REPLACE_SCOPE_SQL = _with(_BASE, """
replaced AS (
  SELECT l.*, (SELECT min(c.record_ts) FROM changes c WHERE c.rule_id = l.rule_id
               AND (c.record_ts > l.record_ts OR (c.record_ts = l.record_ts AND c.seq > l.seq)))
         AS valid_to
  FROM listings l),
pairs AS (
  SELECT r.*, v.rule_id, v.record_ts AS valid_from, v.seq AS change_seq, v.metric_name,
         v.threshold_type, v.threshold_value, v.severity
  FROM reads r JOIN replaced v ON r.device_key = v.device_key
   AND coalesce(v.is_enabled, true) AND (v.valid_to IS NULL OR v.valid_to > v.record_ts)
   AND v.record_ts <= r.record_ts AND (v.valid_to IS NULL OR r.record_ts < v.valid_to))
""", _outcomes()) + _ALERT_SELECT

# Log order: the event of greatest seq among those stamped at or before the reading wins.
ALERTS_LOG_ORDER_SQL = _with(_BASE, """
winners AS (
  SELECT r.seq AS reading_seq, e.device_key, e.rule_id, max(e.seq) AS win_seq
  FROM reads r JOIN events e ON e.device_key = r.device_key AND e.record_ts <= r.record_ts
  GROUP BY ALL),
pairs AS (
  SELECT r.*, e.rule_id, e.record_ts AS valid_from, e.seq AS change_seq, e.metric_name,
         e.threshold_type, e.threshold_value, e.severity
  FROM winners w JOIN reads r ON r.seq = w.reading_seq
  JOIN events e ON e.device_key = w.device_key AND e.rule_id = w.rule_id AND e.seq = w.win_seq
  WHERE NOT e.tomb AND coalesce(e.is_enabled, true))
""", _outcomes()) + _ALERT_SELECT

ALERTS_INCREMENTAL_SQL = ALERTS_AS_OF_SQL


BY_QUERY = {
    "rule_binding_intervals": RULE_BINDING_INTERVALS_SQL,
    "active_rule_bindings": ACTIVE_RULE_BINDINGS_SQL,
    "rules_in_force_at": RULES_IN_FORCE_AT_SQL,
    "rule_fanout": RULE_FANOUT_SQL,
    "rule_upsert": RULE_UPSERT_SQL,
    "rule_disable": RULE_DISABLE_SQL,
    "rule_delete": RULE_DELETE_SQL,
    "rule_change_audit": RULE_CHANGE_AUDIT_SQL,
    "rules_per_device": RULES_PER_DEVICE_SQL,
    "compact_rule_changes": COMPACT_RULE_CHANGES_SQL,
    "tombstone_markers": TOMBSTONE_MARKERS_SQL,
    "alert_messages": ALERT_MESSAGES_SQL,
    "reading_rule_pairs": READING_RULE_PAIRS_SQL,
    "reading_rule_outcomes": READING_RULE_OUTCOMES_SQL,
    "evaluation_errors": EVALUATION_ERRORS_SQL,
    "alerts_per_reading": ALERTS_PER_READING_SQL,
    "alerts_as_of": ALERTS_AS_OF_SQL,
    "door_sensor_alerts": DOOR_SENSOR_ALERTS_SQL,
    "energy_meter_alerts": ENERGY_METER_ALERTS_SQL,
    "smart_light_alerts": SMART_LIGHT_ALERTS_SQL,
    "smart_plug_alerts": SMART_PLUG_ALERTS_SQL,
    "soil_moisture_alerts": SOIL_MOISTURE_ALERTS_SQL,
    "temperature_sensor_alerts": TEMPERATURE_SENSOR_ALERTS_SQL,
    "thermostat_alerts": THERMOSTAT_ALERTS_SQL,
    "battery_alerts": BATTERY_ALERTS_SQL,
    "timeout_alerts": TIMEOUT_ALERTS_SQL,
    "tamper_alerts": TAMPER_ALERTS_SQL,
    "alerts_time_range": ALERTS_TIME_RANGE_SQL,
    "alerts_with_equality": ALERTS_WITH_EQUALITY_SQL,
    "alerts_elapsed_timeout": ALERTS_ELAPSED_TIMEOUT_SQL,
    "custom_device_alerts": CUSTOM_DEVICE_ALERTS_SQL,
    "alerts_current_rules": ALERTS_CURRENT_RULES_SQL,
    "alerts_replace_scope": ALERTS_REPLACE_SCOPE_SQL,
    "alerts_log_order": ALERTS_LOG_ORDER_SQL,
    "alerts_incremental": ALERTS_INCREMENTAL_SQL,
}
