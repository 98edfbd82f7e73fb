"""Data-quality rules over the readings table.

A rule suite is a small table of ``(rule_id, rule_type, column_name,
kwargs)``; ``rule_type`` is ``not_null`` or ``between`` and ``kwargs`` holds
``min_value`` / ``max_value`` as JSON (a date bound is text).  No rule has a
tolerance: one breaking row fails it.  Range rules include their bounds and
skip nulls; an empty scope passes every rule.

All rules are evaluated in **one** aggregate pass: each rule contributes a
``count_if`` to a single ``agg``, and the results are turned into one row
per rule with ``inline``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions import instant, run_name


@dataclass(frozen=True)
class Rule:
    rule_id: int
    rule_type: str
    column_name: str
    min_value: object = None
    max_value: object = None

    def _bound(self, value) -> Column:
        if isinstance(value, str):
            return F.to_timestamp(F.lit(value))
        return F.lit(decimal.Decimal(str(value)))

    def breaks(self) -> Column:
        """True for a row breaking the rule (null-safe: never null)."""
        c = F.col(self.column_name)
        if self.rule_type == "not_null":
            return c.isNull()
        if self.rule_type == "between":
            out = F.lit(False)
            if self.min_value is not None:
                out = out | (c < self._bound(self.min_value))
            if self.max_value is not None:
                out = out | (c > self._bound(self.max_value))
            return c.isNotNull() & out
        raise ValueError(f"unknown rule type {self.rule_type!r}")

    def divisor(self) -> Column:
        """Rows the unexpected percentage is taken over (an aggregate)."""
        if self.rule_type == "not_null":
            return F.count(F.lit(1))
        return F.count(F.col(self.column_name))


# The suite the readings table is checked against: three not-null rules,
# a lower date bound on record_ts and a 0-500 mm range on rainfall_mm.
DEFAULT_RULES = (
    Rule(1, "not_null", "city"),
    Rule(2, "not_null", "record_ts"),
    Rule(3, "between", "record_ts", min_value="2025-01-01"),
    Rule(4, "between", "rainfall_mm", min_value=0, max_value=500),
    Rule(5, "not_null", "rainfall_mm"),
)


def load_rules(rule_suite: DataFrame) -> list[Rule]:
    """Read a rule-suite table into rules (a handful of rows of configuration)."""
    rules = []
    for row in rule_suite.orderBy("rule_id").collect():
        kwargs = json.loads(row["kwargs"] or "{}")
        rules.append(
            Rule(
                int(row["rule_id"]),
                row["rule_type"],
                row["column_name"],
                kwargs.get("min_value"),
                kwargs.get("max_value"),
            )
        )
    return rules


def trailing_window(readings: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Rows a validation run checks: event time at or after ``as_of - hours``.

    No upper bound: rows dated after ``as_of`` stay in scope.
    """
    lo = instant(as_of) - F.expr(f"INTERVAL {hours} HOURS")
    return readings.where(F.col("record_ts") >= lo)


def rule_counts(scope: DataFrame, rules: list[Rule], *keys) -> DataFrame:
    """Rows, and per rule breaking rows and the divisor, in one pass: ``[*keys, n, bad_<id>, div_<id>]``.

    The counts add up: those of parts of a scope sum to those of the scope.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for r in rules:
        aggs.append(F.count_if(r.breaks()).alias(f"bad_{r.rule_id}"))
        aggs.append(r.divisor().alias(f"div_{r.rule_id}"))
    return scope.groupBy(*keys).agg(*aggs)


def rule_results(counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """One result row per rule from the counts of a scope (see :func:`validate`)."""
    rows = [
        F.struct(
            F.lit(r.rule_id).cast("int").alias("rule_id"),
            F.lit(r.rule_type).alias("rule_type"),
            F.lit(r.column_name).alias("column_name"),
            F.col("n").alias("element_count"),
            F.col(f"bad_{r.rule_id}").alias("unexpected_count"),
            F.when(
                F.col(f"div_{r.rule_id}") > 0,
                F.col(f"bad_{r.rule_id}") * 100.0 / F.col(f"div_{r.rule_id}"),
            ).alias("unexpected_percent"),
            (F.col(f"bad_{r.rule_id}") == 0).alias("success"),
        )
        for r in rules
    ]
    return counts.select(F.inline(F.array(*rows)))


def validate(scope: DataFrame, rules: list[Rule]) -> DataFrame:
    """One result row per rule over ``scope``, from a single aggregate pass.

    ``[rule_id, rule_type, column_name, element_count, unexpected_count,
    unexpected_percent, success]``; the percentage is over non-null values
    for range rules and over all rows for not-null rules, null when that is 0.
    """
    return rule_results(rule_counts(scope, rules), rules)


def column_check(readings: DataFrame, rules: list[Rule]) -> DataFrame:
    """Whole-table checks keyed by column: ``[column_name, element_count, ...]``."""
    return validate(readings, rules).select(
        "column_name", "element_count", "unexpected_count", "unexpected_percent", "success"
    )


def check_not_null(readings: DataFrame, columns=("city", "record_ts", "rainfall_mm")) -> DataFrame:
    """No nulls in each column, over the whole table, one row per column."""
    return column_check(readings, [Rule(i + 1, "not_null", c) for i, c in enumerate(columns)])


def check_between(readings: DataFrame, column="rainfall_mm", lo=0, hi=500) -> DataFrame:
    """Every non-null value within ``[lo, hi]``, over the whole table."""
    return column_check(readings, [Rule(1, "between", column, lo, hi)])


def check_not_before(readings: DataFrame, column="record_ts", bound="2025-01-01") -> DataFrame:
    """No instant before a date bound given as text (midnight UTC)."""
    return column_check(readings, [Rule(1, "between", column, min_value=bound)])


def run_summary(results: DataFrame, as_of) -> DataFrame:
    """``[run_name, evaluated, rules_failed, success]`` from per-rule results."""
    as_of_ts = instant(as_of)
    return results.agg(
        F.max("element_count").alias("evaluated"),
        F.count_if(~F.col("success")).cast("int").alias("rules_failed"),
    ).select(
        run_name(as_of_ts).alias("run_name"),
        F.coalesce(F.col("evaluated"), F.lit(0)).cast("bigint").alias("evaluated"),
        "rules_failed",
        (F.col("rules_failed") == 0).alias("success"),
    )


def stamp_results(results: DataFrame, as_of) -> DataFrame:
    """Per-rule results with the run's name and time, for the results store."""
    as_of_ts = instant(as_of)
    return results.select(
        run_name(as_of_ts).alias("run_name"), as_of_ts.alias("run_ts"), *results.columns
    )


def failed_rules(rules: list[Rule]) -> Column:
    """Ids of the rules that a row breaks, ascending."""
    ids = [F.when(r.breaks(), F.lit(r.rule_id)) for r in sorted(rules, key=lambda r: r.rule_id)]
    return F.filter(F.array(*ids), lambda x: x.isNotNull()).cast("array<int>")


def quarantine_failed_readings(readings: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every reading breaking at least one rule, with the broken rule ids ascending."""
    return readings.select(
        "id", "city", "record_ts", "rainfall_mm", failed_rules(rules).alias("failed_rules")
    ).where(F.size("failed_rules") > 0)


def rule_violations_by_day(readings: DataFrame, bound="2025-01-01", lo=0, hi=500) -> DataFrame:
    """Per UTC event day with any violation: rows, below 0, above 500, before the bound."""
    bound_ts = F.to_timestamp(F.lit(bound))
    return readings.where(F.col("record_ts").isNotNull()).groupBy(
        F.to_date("record_ts").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("rainfall_mm") < lo).alias("below_zero"),
        F.count_if(F.col("rainfall_mm") > hi).alias("above_500"),
        F.count_if(F.col("record_ts") < bound_ts).alias("before_bound"),
    ).where((F.col("below_zero") + F.col("above_500") + F.col("before_bound")) > 0)


def quality_gate(
    spark: SparkSession, readings: DataFrame, rules: list[Rule], first_run, last_run, hours: int = 24
) -> DataFrame:
    """Gate decision for every hourly run time from ``first_run`` to ``last_run``.

    For run time ``t`` the scope is ``record_ts >= t - hours``.  Rather than
    scanning readings once per run time, each reading is mapped to the last
    run whose scope still holds it, ``k = floor((record_ts + hours - first_run)
    / 1 hour)`` clipped to the run range; run ``i`` then sees exactly the
    readings with ``k >= i``.  One pass builds a histogram over ``k`` (at most
    one row per run time) with per-rule breaking counts, and suffix sums over
    that histogram give every run's scope size and failed rules.
    """
    t0 = instant(first_run)
    t1 = instant(last_run)
    n_runs_col = ((F.unix_seconds(t1) - F.unix_seconds(t0)) / 3600).cast("bigint")
    reach = F.unix_seconds("record_ts") + F.lit(hours * 3600) - F.unix_seconds(t0)
    k = F.least(F.floor(reach / 3600), n_runs_col)
    hist = (
        readings.where(F.col("record_ts") >= t0 - F.expr(f"INTERVAL {hours} HOURS"))
        .select(k.alias("k"), *[r.breaks().alias(f"b{r.rule_id}") for r in rules])
        .where(F.col("k") >= 0)
        .groupBy("k")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.count_if(F.col(f"b{r.rule_id}")).alias(f"b{r.rule_id}") for r in rules],
        )
    )
    runs = spark.range(1).select(
        F.posexplode(F.sequence(t0, t1, F.expr("INTERVAL 1 HOUR"))).alias("k", "run_ts")
    )
    # Suffix sums over at most one row per run time: bounded by the number of runs.
    w = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    grid = runs.select(F.col("k").cast("bigint").alias("k"), "run_ts").join(hist, "k", "left")
    cols = ["n"] + [f"b{r.rule_id}" for r in rules]
    suffix = grid.select(
        "run_ts",
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(w).alias(c) for c in cols],
    )
    failed = sum((F.col(f"b{r.rule_id}") > 0).cast("int") for r in rules)
    return suffix.select(
        "run_ts",
        F.col("n").cast("bigint").alias("in_scope"),
        failed.cast("int").alias("rules_failed"),
        (failed == 0).alias("success"),
    )


def as_timestamp(value) -> dt.datetime:
    """A ``datetime`` (UTC) from text or a ``datetime``."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=dt.timezone.utc)


def gate_decision(results: DataFrame) -> DataFrame:
    """``[success, evaluated, failed]``: whether every rule of a run passed."""
    return results.agg(
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("success"),
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if(~F.col("success")).alias("failed"),
    )


def validate_readings(readings: DataFrame, rules: list[Rule], as_of, hours: int = 24) -> DataFrame:
    """Run the suite on the readings a run at ``as_of`` checks: one result row per rule."""
    return validate(trailing_window(readings, as_of, hours), rules)
