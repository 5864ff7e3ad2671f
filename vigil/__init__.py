"""vigil: rule-based alerting on IoT device telemetry, as Spark jobs.

A changelog of alert rules becomes, per device, the rule versions in force over
time. Readings of seven device types are joined to the versions in force at the
reading's time, checked (thresholds, battery, tamper, time-out) and turned into
alerts, with tables of corrupt records and of pairs that could not be evaluated.
The same Column expressions serve batch replays and Structured Streaming jobs.
"""

from vigil.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
