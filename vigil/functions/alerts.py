"""Alert fields: message text, stable ids, timestamps and the keyed record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _words(c: Column) -> Column:
    """Enum symbol as words: lower case, '_' as a space."""
    return F.lower(F.translate(c, "_", " "))


def float_text(c: Column) -> Column:
    """A 32-bit float as the shortest decimal that reads back as the same float,
    printed the Java way: 225.0 and 807.3 between 10^-3 and 10^7, otherwise
    computerized notation such as 1.0E7 or 3.0653904E11; NaN, Infinity, -0.0.

    Spark's own cast is shortest inside [10^-3, 10^7) but may carry extra digits
    in E-notation; there the shortest mantissa is found by rounding to 1..9
    significant digits and keeping the first that parses back to the float."""
    f = c.cast("float")
    d = f.cast("double")
    candidates = [F.format_string(f"%.{p - 1}e", d) for p in range(1, 10)]
    shortest = None
    for cand in candidates[:-1]:
        hit = cand.cast("float") == f
        shortest = F.when(hit, cand) if shortest is None else shortest.when(hit, cand)
    shortest = shortest.otherwise(candidates[-1])
    mantissa = F.substring_index(shortest, "e", 1)
    exponent = F.substring_index(shortest, "e", -1).cast("int")
    mantissa = F.when(F.instr(mantissa, ".") == 0, F.concat(mantissa, F.lit(".0"))) \
        .otherwise(mantissa)
    scientific = F.concat(mantissa, F.lit("E"), exponent.cast("string"))
    magnitude = F.abs(d)
    e_notation = ((magnitude >= 1e7) | (magnitude < 1e-3)) & (magnitude > 0) \
        & ~F.isnan(d) & (magnitude != float("inf"))
    return F.when(e_notation, scientific).otherwise(f.cast("string"))


def message(metric: str | Column = "metric_name", comparator: str | Column = "threshold_type",
            threshold: str | Column = "threshold_value") -> Column:
    """'The value of <metric> is <comparator>, defined normal threshold <threshold>'.

    The threshold prints as Java prints a float (225.0, 1.0E7, 1.0E-4, NaN) and a
    null threshold as 'null'. A version without a metric or comparator symbol has
    no message (null). The reading itself never appears.
    """
    metric, comparator, threshold = (F.col(c) if isinstance(c, str) else c
                                     for c in (metric, comparator, threshold))
    return F.concat(F.lit("The value of "), _words(metric), F.lit(" is "), _words(comparator),
                    F.lit(", defined normal threshold "),
                    F.coalesce(float_text(threshold), F.lit("null")))


def stable_id(*cols: str | Column) -> Column:
    """A UUID-shaped id hashed from the given columns: the same input gives the same id
    on every rerun, so replays and restarted streams can drop repeats by id."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    h = F.md5(F.concat_ws("\u001f", *parts))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def random_id() -> Column:
    """A fresh random UUID per alert and run, as the live service assigns."""
    return F.expr("uuid()")


def alert_json(prefix: str = "") -> Column:
    """The alert as a JSON object with camelCase fields and epoch-ms timestamp."""
    p = prefix
    return F.to_json(F.struct(
        F.col(f"{p}alert_id").alias("alertId"),
        F.col(f"{p}device_id").alias("deviceId"),
        F.col(f"{p}rule_id").alias("ruleId"),
        F.col(f"{p}severity").alias("severity"),
        F.unix_millis(F.col(f"{p}timestamp")).alias("timestamp"),
        F.col(f"{p}message").alias("message"),
        F.col(f"{p}actual_value").alias("actualValue"),
    ), {"ignoreNullFields": "false"})
