"""The outcome of checking one reading against one rule version, as one CASE.

The first matching line wins:

1. device type not in the catalogue            -> unknown_device_type
2. silent type (SmartLight), metric unmapped   -> quiet
3. (type, metric) not in the catalogue         -> unsupported_metric
4. tamper check                                -> alert, no value
5. time-out check: null time or threshold      -> quiet; infinite threshold -> non_finite;
   else alert iff the time lies more than trunc(threshold) seconds (NaN as 0) ahead
   of the evaluation time ("ahead", the service's behaviour) or the evaluation time
   lies that far past it ("elapsed"); the value is the time in epoch ms as a float
6. measure null -> quiet; measure or threshold NaN/infinite -> non_finite;
   threshold null -> null_threshold; comparator other than GREATER_THAN/LESS_THAN
   (and EQUAL_TO/NOT_EQUAL_TO when equality is on) -> unsupported_comparator;
   else alert iff the strict comparison holds, both sides as 32-bit floats.

Everything is a built-in Column expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil import schemas as S
from vigil.functions.catalogue import BUILTIN, Catalogue, Measure, Tamper, TimeOut

# |threshold| in seconds beyond which the time-out comparison cannot be met (or is
# always met, when negative) for any real timestamp; keeps the microsecond
# arithmetic inside a 64-bit long.
_MAX_TIMEOUT_SECONDS = 9.0e12


@dataclass(frozen=True)
class CheckOptions:
    """Evaluation switches.

    equality:  evaluate EQUAL_TO / NOT_EQUAL_TO instead of reporting them.
    timeout:   "ahead" (time-out fires for a last opening ahead of the evaluation
               time) or "elapsed" (fires once the threshold has passed since it).
    clock:     "event" evaluates at the reading's record_ts; "processing" at the
               wall clock of the run, with random alert ids.
    """
    catalogue: Catalogue = BUILTIN
    equality: bool = False
    timeout: str = "ahead"
    clock: str = "event"

    def __post_init__(self):
        if self.timeout not in ("ahead", "elapsed"):
            raise ValueError(f"timeout must be 'ahead' or 'elapsed', not {self.timeout!r}")
        if self.clock not in ("event", "processing"):
            raise ValueError(f"clock must be 'event' or 'processing', not {self.clock!r}")


def is_non_finite(c: Column) -> Column:
    return F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))


def is_infinite(c: Column) -> Column:
    return (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))


def evaluation_time(options: CheckOptions) -> Column:
    """The instant a reading is checked at: its record_ts, or the run's wall clock."""
    if options.clock == "processing":
        return F.date_trunc("millisecond", F.current_timestamp())
    return F.col("record_ts")


def _metrics(catalogue: Catalogue) -> list[str]:
    return list(dict.fromkeys([*S.METRIC_NAMES, *(m for _, m, _ in catalogue.pairs())]))


def prepare_readings(readings, options: CheckOptions = CheckOptions()):
    """Resolve the device-type dispatch once per reading, before any join.

    Adds, per metric, the float measure (``_m_<i>``) or time-out column
    (``_t_<i>``) the reading's type checks for it, and bitmasks of the metrics the
    type maps (``_mapped``), answers with a tamper or time-out check, plus whether
    the type is known or silent. Checking a pair then needs only bit tests."""
    cat = options.catalogue
    metrics = _metrics(cat)
    device_type = F.col("device_type")

    def per_type(values: dict[str, Column]) -> Column:
        expr = None
        for t, v in values.items():
            expr = F.when(device_type == t, v) if expr is None else expr.when(device_type == t, v)
        return expr if expr is not None else F.lit(None)

    def mask(pick) -> Column:
        return per_type({t: F.lit(sum(1 << metrics.index(m) for m, c in checks.items() if pick(c)))
                         for t, checks in cat.checks.items()}).cast("long")

    cols = {
        "_known": F.coalesce(device_type.isin(cat.device_types), F.lit(False)),
        "_silent": F.coalesce(device_type.isin(sorted(cat.silent_types)), F.lit(False)),
        "_mapped": F.coalesce(mask(lambda c: True), F.lit(0).cast("long")),
        "_tamper": F.coalesce(mask(lambda c: isinstance(c, Tamper)), F.lit(0).cast("long")),
        "_timeout": F.coalesce(mask(lambda c: isinstance(c, TimeOut)), F.lit(0).cast("long")),
    }
    for i, m in enumerate(metrics):
        measures = {t: F.col(c.column).cast("float") for t, checks in cat.checks.items()
                    for mm, c in checks.items() if mm == m and isinstance(c, Measure)}
        if measures:
            cols[f"_m_{i}"] = per_type(measures)
        opened = {t: F.col(c.column).cast("timestamp") for t, checks in cat.checks.items()
                  for mm, c in checks.items() if mm == m and isinstance(c, TimeOut)}
        if opened:
            cols[f"_t_{i}"] = per_type(opened)
    return readings.select("*", *[c.alias(n) for n, c in cols.items()])


def prepare_versions(versions, options: CheckOptions = CheckOptions()):
    """Add the bit of each version's metric (``_bit``, 0 for an unlisted metric)."""
    metrics = _metrics(options.catalogue)
    bit = None
    for i, m in enumerate(metrics):
        cond = F.col("metric_name") == m
        bit = F.when(cond, F.lit(1 << i)) if bit is None else bit.when(cond, F.lit(1 << i))
    return versions.withColumn("_bit", F.coalesce(bit, F.lit(0)).cast("long"))


def _pair_columns(columns: list[str], options: CheckOptions) -> dict[str, Column]:
    """Per pair: the check's kind (null when unmapped), measure and time-out column."""
    metrics = _metrics(options.catalogue)
    bit = F.col("_bit")
    kind = (F.when((F.col("_mapped").bitwiseAND(bit)) == 0, F.lit(None).cast("string"))
            .when(F.col("_tamper").bitwiseAND(bit) != 0, F.lit("tamper"))
            .when(F.col("_timeout").bitwiseAND(bit) != 0, F.lit("timeout"))
            .otherwise(F.lit("measure")))

    def by_bit(prefix: str, cast: str) -> Column:
        expr = None
        for i, _ in enumerate(metrics):
            name = f"{prefix}{i}"
            if name in columns:
                cond = bit == (1 << i)
                expr = F.when(cond, F.col(name)) if expr is None else expr.when(cond, F.col(name))
        return (expr if expr is not None else F.lit(None)).cast(cast)

    return {"_kind": kind, "_measure": by_bit("_m_", "float"),
            "_opened": by_bit("_t_", "timestamp")}


def _outcome(options: CheckOptions) -> Column:
    """The outcome CASE over the pair columns of :func:`_pair_columns`."""
    kind, measure, opened = F.col("_kind"), F.col("_measure"), F.col("_opened")
    known, silent = F.col("_known"), F.col("_silent")
    thr = F.col("threshold_value")
    comparator = F.col("threshold_type")
    now = evaluation_time(options)

    # Time-out: seconds truncated toward zero, NaN read as 0.
    seconds = F.when(F.isnan(thr), F.lit(0.0)).otherwise(thr.cast("double"))
    ahead_us = F.unix_micros(opened) - F.unix_micros(now)
    gap_us = ahead_us if options.timeout == "ahead" else -ahead_us
    timeout_met = (F.when(F.abs(seconds) < _MAX_TIMEOUT_SECONDS,
                          gap_us > seconds.cast("long") * F.lit(1_000_000))
                   .otherwise(seconds < 0))
    timeout_outcome = (F.when(opened.isNull() | thr.isNull(), S.QUIET)
                       .when(is_infinite(thr), S.NON_FINITE)
                       .when(timeout_met, S.ALERT)
                       .otherwise(S.QUIET))

    compare = (F.when(comparator == "GREATER_THAN", F.when(measure > thr, S.ALERT).otherwise(S.QUIET))
               .when(comparator == "LESS_THAN", F.when(measure < thr, S.ALERT).otherwise(S.QUIET)))
    if options.equality:
        compare = (compare
                   .when(comparator == "EQUAL_TO", F.when(measure == thr, S.ALERT).otherwise(S.QUIET))
                   .when(comparator == "NOT_EQUAL_TO", F.when(measure != thr, S.ALERT).otherwise(S.QUIET)))
    compare = compare.otherwise(S.UNSUPPORTED_COMPARATOR)

    return (F.when(~known, S.UNKNOWN_DEVICE_TYPE)
            .when(silent & kind.isNull(), S.QUIET)
            .when(kind.isNull(), S.UNSUPPORTED_METRIC)
            .when(kind == "tamper", S.ALERT)
            .when(kind == "timeout", timeout_outcome)
            .when(measure.isNull(), S.QUIET)
            .when(is_non_finite(measure) | is_non_finite(thr), S.NON_FINITE)
            .when(thr.isNull(), S.NULL_THRESHOLD)
            .otherwise(compare))


def with_outcome(pairs, options: CheckOptions = CheckOptions()):
    """Add ``outcome``, ``checked_value`` (the value when alert, else null) and ``compared``
    (whether the reading has a measure, and the version a threshold, to compare).

    Expects the reading's device_type, measure columns and record_ts, and the
    version's metric_name, threshold_type and threshold_value. Plans that join
    call :func:`prepare_readings` and :func:`prepare_versions` on each side first,
    so the per-type dispatch runs once per reading rather than once per pair."""
    if "_mapped" not in pairs.columns:
        pairs = prepare_readings(pairs, options)
    if "_bit" not in pairs.columns:
        pairs = prepare_versions(pairs, options)
    helpers = [c for c in pairs.columns
               if c.startswith(("_m_", "_t_")) or c in ("_known", "_silent", "_mapped", "_tamper",
                                                         "_timeout", "_bit")]
    staged = pairs.select("*", *[c.alias(n) for n, c in
                                 _pair_columns(pairs.columns, options).items()])
    staged = staged.withColumn("outcome", _outcome(options))
    value = (F.when(F.col("outcome") != S.ALERT, F.lit(None))
             .when(F.col("_kind") == "timeout", F.unix_millis("_opened").cast("float"))
             .when(F.col("_kind") == "measure", F.col("_measure")))
    compared = (F.when(F.col("_kind") == "timeout", F.col("_opened").isNotNull())
                .when(F.col("_kind") == "measure", F.col("_measure").isNotNull()).otherwise(F.lit(False))
                & F.col("threshold_value").isNotNull())
    return (staged.withColumn("checked_value", value.cast("float")).withColumn("compared", compared)
            .drop("_kind", "_measure", "_opened", *helpers))
