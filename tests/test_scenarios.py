"""The service's own end-to-end scenario and hand-written edge cases, in batch."""

from __future__ import annotations

import datetime as dt

import pytest
from rows import at, naive, reading, readings_df, rule, rules_df

from vigil.functions.checks import CheckOptions
from vigil.operators.bindings import binding_versions, rules_per_device
from vigil.plans import replay as R


def evaluate(spark, rules, readings, **options):
    checks = CheckOptions(**{k: options.pop(k) for k in ("equality", "timeout", "clock")
                             if k in options})
    opts = R.ReplayOptions(checks=checks, **options)
    return R.evaluate(readings_df(spark, readings), rules_df(spark, rules), opts), opts


def alerts(spark, rules, readings, **options):
    evaluated, opts = evaluate(spark, rules, readings, **options)
    return sorted((r.asDict() for r in R.alert_rows(evaluated, opts.checks).collect()),
                  key=lambda a: (a["seq"], a["rule_id"]))


def outcomes(spark, rules, readings, **options):
    evaluated, _ = evaluate(spark, rules, readings, **options)
    return {(r.seq, r.rule_id): (r.outcome, r.checked_value)
            for r in R.outcome_rows(evaluated).collect()}


def test_reference_scenario_gives_one_alert(spark):
    rules = [rule()]
    readings = [reading(0, 2, voltage=220.0), reading(1, 3, voltage=223.0),
                reading(2, 4, voltage=226.0, current=0.1, power=110.0, energy_consumed=1000.0,
                        status="ONLINE", firmware_version="1.01v")]
    got = alerts(spark, rules, readings)
    assert len(got) == 1
    a = got[0]
    assert (a["device_id"], a["rule_id"], a["severity"], a["actual_value"]) == \
        ("d1", "r1", "CRITICAL", 226.0)
    assert a["message"] == "The value of voltage is greater than, defined normal threshold 225.0"
    assert a["timestamp"] == naive(at(4))


@pytest.mark.parametrize("comparator", ["GREATER_THAN", "LESS_THAN"])
def test_boundary_is_strict(spark, comparator):
    assert alerts(spark, [rule(comparator=comparator)], [reading(0, voltage=225.0)]) == []


def test_each_breach_alerts_again_with_its_own_id(spark):
    got = alerts(spark, [rule()], [reading(0, 1, voltage=226.0), reading(1, 2, voltage=226.0)])
    assert len(got) == 2 and got[0]["alert_id"] != got[1]["alert_id"]


def test_float32_comparison(spark):
    assert outcomes(spark, [rule(threshold=0.1)], [reading(0, voltage=0.1)])[(0, "r1")] == \
        ("quiet", None)


@pytest.mark.parametrize("voltage,threshold,expected", [
    (None, None, "quiet"),
    (226.0, None, "null_threshold"),
    (float("nan"), 225.0, "non_finite"),
    (float("inf"), 225.0, "non_finite"),
    (226.0, float("nan"), "non_finite"),
    (226.0, float("-inf"), "non_finite"),
])
def test_null_and_non_finite_lines(spark, voltage, threshold, expected):
    got = outcomes(spark, [rule(threshold=threshold)], [reading(0, voltage=voltage)])
    assert got[(0, "r1")][0] == expected


def test_equality_is_unsupported_unless_enabled(spark):
    rules, readings = [rule(comparator="EQUAL_TO")], [reading(0, voltage=225.0)]
    assert outcomes(spark, rules, readings)[(0, "r1")][0] == "unsupported_comparator"
    got = alerts(spark, rules, readings, equality=True)
    assert [a["actual_value"] for a in got] == [225.0]
    assert got[0]["message"].startswith("The value of voltage is equal to")
    ne = alerts(spark, [rule(comparator="NOT_EQUAL_TO")], [reading(0, voltage=224.0)],
                equality=True)
    assert len(ne) == 1
    unknown = outcomes(spark, [rule(comparator="UNKNOWN")], readings, equality=True)
    assert unknown[(0, "r1")][0] == "unsupported_comparator"


def test_bad_rule_does_not_hide_other_alerts(spark):
    rules = [rule(), rule("r2", seq=1, metric="HUMIDITY")]
    got = outcomes(spark, rules, [reading(0, voltage=226.0)])
    assert got == {(0, "r1"): ("alert", 226.0), (0, "r2"): ("unsupported_metric", None)}


def test_smart_light_is_silent_on_other_metrics(spark):
    got = outcomes(spark, [rule(metric="POWER", threshold=1.0)],
                   [reading(0, device_type="SmartLight", power_consumption=50.0)])
    assert got[(0, "r1")][0] == "quiet"
    got = outcomes(spark, [rule(metric="ENERGY_CONSUMED", threshold=1.0)],
                   [reading(0, device_type="SmartLight", power_consumption=50.0)])
    assert got[(0, "r1")] == ("alert", 50.0)


def test_unknown_type(spark):
    got = outcomes(spark, [rule()], [reading(0, device_type="Camera")])
    assert got[(0, "r1")][0] == "unknown_device_type"
    assert outcomes(spark, [rule(devices=["d9"])], [reading(0, device_type="Camera")]) == {}


def test_battery_level_is_compared_as_float(spark):
    got = alerts(spark, [rule(metric="BATTERY_LEVEL", comparator="LESS_THAN", threshold=10.0)],
                 [reading(0, device_type="DoorSensor", battery_level=9),
                  reading(1, 2, device_type="SoilMoistureSensor", battery_level=-1)])
    assert [(a["seq"], a["actual_value"]) for a in got] == [(0, 9.0), (1, -1.0)]


def test_tamper_always_alerts_without_value(spark):
    rules = [rule(metric="TAMPER", comparator="UNKNOWN", threshold=None, severity="UNKNOWN")]
    got = alerts(spark, rules, [reading(0, device_type="DoorSensor")])
    assert len(got) == 1 and got[0]["actual_value"] is None
    assert got[0]["message"] == "The value of tamper is unknown, defined normal threshold null"


def door(seq, ts, opened):
    return reading(seq, ts, device_type="DoorSensor", last_opened=opened)


@pytest.mark.parametrize("offset,threshold,expected", [
    (61, 60.0, "alert"), (-3600, 60.0, "quiet"), (1.5, 1.9, "alert"), (0.5, 1.9, "quiet"),
    (None, 60.0, "quiet"), (61, None, "quiet"), (1, float("nan"), "alert"),
    (61, float("inf"), "non_finite"), (61, 3.0e38, "quiet"), (-61, -3.0e38, "alert"),
])
def test_timeout_looks_ahead(spark, offset, threshold, expected):
    opened = None if offset is None else at(10 + offset)
    got = outcomes(spark, [rule(metric="TIME_OUT", threshold=threshold)], [door(0, 10, opened)])
    assert got[(0, "r1")][0] == expected


def test_elapsed_timeout(spark):
    rules = [rule(metric="TIME_OUT", threshold=60.0)]
    got = outcomes(spark, rules, [door(0, 10, at(10 - 3600))], timeout="elapsed")
    assert got[(0, "r1")][0] == "alert"
    got = outcomes(spark, rules, [door(0, 10, at(10 + 61))], timeout="elapsed")
    assert got[(0, "r1")][0] == "quiet"


def test_timeout_value_is_epoch_ms_as_float32(spark):
    opened = dt.datetime(2024, 1, 1, 0, 0, 7, tzinfo=dt.timezone.utc)
    rules = [rule(metric="TIME_OUT", threshold=-1e9, ts=0)]
    row = door(0, 1, opened)
    got = alerts(spark, rules, [row])
    assert got[0]["actual_value"] == 1704067203072.0


def test_rule_after_reading_does_not_apply(spark):
    assert alerts(spark, [rule(ts=5)], [reading(0, 4, voltage=226.0)]) == []


def test_change_applies_before_reading_on_equal_time(spark):
    assert len(alerts(spark, [rule(ts=5)], [reading(0, 5, voltage=226.0)])) == 1


def test_update(spark):
    rules = [rule(ts=0), rule(ts=5, seq=1, threshold=230.0)]
    got = alerts(spark, rules, [reading(0, 3, voltage=226.0), reading(1, 6, voltage=226.0)])
    assert [a["seq"] for a in got] == [0]


def test_disable_and_restore(spark):
    rules = [rule(ts=0), rule(ts=2, seq=1, enabled=False), rule(ts=4, seq=2)]
    got = alerts(spark, rules, [reading(0, 3, voltage=226.0), reading(1, 5, voltage=226.0)])
    assert [a["seq"] for a in got] == [1]


def test_shrink_keeps_old_version_on_dropped_device_unless_replace(spark):
    rules = [rule(ts=0), rule(ts=2, seq=1, devices=["d2"], threshold=300.0)]
    readings = [reading(0, 3, voltage=226.0)]
    got = alerts(spark, rules, readings)
    assert [a["message"][-5:] for a in got] == ["225.0"]
    assert alerts(spark, rules, readings, scope="replace") == []


def test_delete_reaches_every_bound_device(spark):
    rules = [rule(ts=0), rule(ts=2, seq=1, devices=["d2"], threshold=300.0),
             rule(ts=4, seq=2, tombstone=True)]
    readings = [reading(0, 5, voltage=400.0), reading(1, 5, device="d2", voltage=400.0)]
    assert alerts(spark, rules, readings) == []


def test_delete_then_recreate(spark):
    rules = [rule(ts=0), rule(ts=2, seq=1, tombstone=True), rule(ts=4, seq=2)]
    readings = [reading(0, 3, voltage=226.0), reading(1, 5, voltage=226.0)]
    assert [a["seq"] for a in alerts(spark, rules, readings)] == [1]


def test_delete_of_unknown_rule_changes_nothing(spark):
    rules = [rule(ts=0), rule("zz", ts=2, seq=1, tombstone=True)]
    assert len(alerts(spark, rules, [reading(0, 3, voltage=226.0)])) == 1


def test_device_list_repeats_and_empty(spark):
    assert len(alerts(spark, [rule(devices=["d1", "d1"])], [reading(0, voltage=226.0)])) == 1
    assert alerts(spark, [rule(devices=[])], [reading(0, voltage=226.0)]) == []


def test_device_ids_match_exactly(spark):
    assert alerts(spark, [rule(devices=["D1", "d1 "])], [reading(0, voltage=226.0)]) == []


def test_rule_list_order_follows_upserts(spark):
    rules = [rule("r1", ts=0, seq=0), rule("r2", ts=1, seq=1), rule("r1", ts=2, seq=2)]
    got = {r.device_key: r.rule_ids for r in rules_per_device(rules_df(spark, rules)).collect()}
    assert got["d1"] == ["r2", "r1"]
    per_reading = R.alerts_per_reading(R.evaluate(
        readings_df(spark, [reading(0, 3, voltage=226.0)]), rules_df(spark, rules)))
    assert per_reading.collect()[0].alert_rule_ids == ["r2", "r1"]


def test_key_and_payload_id_are_both_kept(spark):
    got = alerts(spark, [rule()], [reading(0, voltage=226.0, device_id="x")])
    assert (got[0]["device_key"], got[0]["device_id"]) == ("d1", "x")


def test_null_key_reading_is_dropped(spark):
    assert alerts(spark, [rule()], [reading(0, device=None, device_id="d1", voltage=226.0)]) == []


def test_redelivered_rows_count_once(spark):
    rules = [rule(), rule()]
    readings = [reading(0, voltage=226.0), reading(0, voltage=226.0)]
    assert len(alerts(spark, rules, readings)) == 1


def test_late_change_loses_to_newer_change(spark):
    # seq 1 arrives after seq 0 but is stamped earlier: (record_ts, seq) decides
    rules = [rule(ts=5, seq=0, threshold=230.0), rule(ts=3, seq=1, threshold=225.0)]
    readings = [reading(0, 4, voltage=226.0), reading(1, 6, voltage=226.0)]
    assert [a["seq"] for a in alerts(spark, rules, readings)] == [0]
    # applied in log order instead, the late change overrides once both are visible
    assert [a["seq"] for a in alerts(spark, rules, readings, order="log")] == [0, 1]


def test_replay_is_identical(spark):
    rules, readings = [rule()], [reading(0, voltage=226.0)]
    assert alerts(spark, rules, readings) == alerts(spark, rules, readings)


def test_processing_clock(spark):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    got = alerts(spark, [rule()], [reading(0, voltage=226.0)], clock="processing")
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert len(got) == 1 and before - dt.timedelta(seconds=1) <= got[0]["timestamp"] <= after
    other = alerts(spark, [rule()], [reading(0, voltage=226.0)], clock="processing")
    assert other[0]["alert_id"] != got[0]["alert_id"]


def test_strict_mode_stops_at_first_error(spark):
    rules = [rule(), rule("r2", seq=1, metric="HUMIDITY")]
    evaluated = R.evaluate(readings_df(spark, [reading(0, voltage=226.0)]), rules_df(spark, rules))
    with pytest.raises(R.EvaluationError, match="unsupported_metric"):
        R.strict_alerts(evaluated)
    clean = R.evaluate(readings_df(spark, [reading(0, voltage=226.0)]),
                       rules_df(spark, [rule()]))
    assert R.strict_alerts(clean).count() == 1


def test_versions_of_simple_history(spark):
    rules = [rule(ts=0), rule(ts=2, seq=1, devices=["d2"]), rule(ts=4, seq=2, tombstone=True)]
    got = sorted((r.device_key, r.valid_from, r.valid_to)
                 for r in binding_versions(rules_df(spark, rules)).collect())
    assert got == [("d1", naive(at(0)), naive(at(4))), ("d2", naive(at(0)), naive(at(2))),
                   ("d2", naive(at(2)), naive(at(4))), ("d3", naive(at(0)), naive(at(4)))]


def test_catalogue_extension_for_a_new_device_type(spark):
    from vigil.functions.catalogue import BUILTIN, TimeOut
    catalogue = BUILTIN.extend({"Freezer": {"TEMPERATURE": "temperature",
                                            "TIME_OUT": TimeOut("last_opened")}})
    rules = [rule(metric="TEMPERATURE", comparator="GREATER_THAN", threshold=-18.0),
             rule("r2", seq=1, metric="TIME_OUT", threshold=60.0),
             rule("r3", seq=2, metric="HUMIDITY", threshold=1.0)]
    readings = [reading(0, 10, device_type="Freezer", temperature=-12.0, last_opened=at(100))]
    evaluated = R.evaluate(readings_df(spark, readings), rules_df(spark, rules),
                           R.ReplayOptions(checks=CheckOptions(catalogue=catalogue)))
    got = {(r.rule_id, r.outcome) for r in R.outcome_rows(evaluated).collect()}
    assert got == {("r1", "alert"), ("r2", "alert"), ("r3", "unsupported_metric")}
    builtin = {(r.rule_id, r.outcome) for r in R.outcome_rows(R.evaluate(
        readings_df(spark, readings), rules_df(spark, rules))).collect()}
    assert builtin == {("r1", "unknown_device_type"), ("r2", "unknown_device_type"),
                       ("r3", "unknown_device_type")}
