"""Which reading column each rule metric checks, per device type.

A catalogue maps ``device_type -> {metric_name: Check}``. Pairs not in it are
``unsupported_metric``, except on types listed as *silent*, whose unmapped
metrics are quiet. Callers extend the built-in catalogue for new device types
(for example an air-quality sensor) without writing a UDF: every check stays a
Column expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Measure:
    """Compare a numeric column with the threshold as 32-bit floats."""
    column: str


@dataclass(frozen=True)
class Tamper:
    """Alert on every reading, with no value."""


@dataclass(frozen=True)
class TimeOut:
    """Compare a timestamp column with the evaluation time plus the threshold in seconds."""
    column: str


Check = Measure | Tamper | TimeOut


@dataclass(frozen=True)
class Catalogue:
    checks: dict[str, dict[str, Check]]
    silent_types: frozenset[str] = field(default_factory=frozenset)

    @property
    def device_types(self) -> list[str]:
        return list(self.checks)

    def pairs(self) -> list[tuple[str, str, Check]]:
        return [(t, m, c) for t, metrics in self.checks.items() for m, c in metrics.items()]

    def extend(self, checks: dict[str, dict[str, Check | str]],
               silent_types: frozenset[str] | set[str] = frozenset()) -> "Catalogue":
        """A new catalogue with ``checks`` added; a plain string means ``Measure(column)``."""
        merged = {t: dict(m) for t, m in self.checks.items()}
        for device_type, metrics in checks.items():
            target = merged.setdefault(device_type, {})
            for metric, check in metrics.items():
                target[metric] = Measure(check) if isinstance(check, str) else check
        return Catalogue(merged, frozenset(self.silent_types) | frozenset(silent_types))


# The built-in device checks: 19 (type, metric) pairs. A SmartLight answers only
# ENERGY_CONSUMED (read from power_consumption) and is silent on other metrics.
BUILTIN = Catalogue(
    {
        "DoorSensor": {"BATTERY_LEVEL": Measure("battery_level"), "TAMPER": Tamper(),
                       "TIME_OUT": TimeOut("last_opened")},
        "EnergyMeter": {"VOLTAGE": Measure("voltage"), "CURRENT": Measure("current"),
                        "POWER": Measure("power"), "ENERGY_CONSUMED": Measure("energy_consumed")},
        "SmartLight": {"ENERGY_CONSUMED": Measure("power_consumption")},
        "SmartPlug": {"VOLTAGE": Measure("voltage"), "CURRENT": Measure("current"),
                      "POWER": Measure("power_usage")},
        "SoilMoistureSensor": {"PERCENTAGE": Measure("moisture_percentage"),
                               "BATTERY_LEVEL": Measure("battery_level"),
                               "TEMPERATURE": Measure("soil_temperature")},
        "TemperatureSensor": {"TEMPERATURE": Measure("temperature"),
                              "HUMIDITY": Measure("humidity"), "PRESSURE": Measure("pressure")},
        "Thermostat": {"TEMPERATURE": Measure("current_temperature"),
                       "HUMIDITY": Measure("humidity")},
    },
    silent_types=frozenset({"SmartLight"}),
)

# An extension for air-quality sensors, whose readings carry temperature,
# humidity and pressure like a temperature sensor.
AIR_QUALITY = {"AirQualitySensor": {"TEMPERATURE": "temperature", "HUMIDITY": "humidity",
                                    "PRESSURE": "pressure"}}
