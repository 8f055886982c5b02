"""Column rules checked in one aggregation pass per table: NOT NULL and byte widths."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    column: str
    rule: str  # "not_null" or "max_bytes"
    limit_bytes: int | None = None

    def broken(self) -> Column:
        """True on rows that break the rule. Widths count UTF-8 bytes; NULL passes a width rule."""
        if self.rule == "not_null":
            return F.col(self.column).isNull()
        if self.rule == "max_bytes":
            return F.coalesce(F.octet_length(F.col(self.column)) > self.limit_bytes, F.lit(False))
        raise ValueError(f"unknown rule {self.rule!r}")


def not_null(*columns: str) -> list[Rule]:
    return [Rule(c, "not_null") for c in columns]


def max_bytes(**widths: int) -> list[Rule]:
    return [Rule(c, "max_bytes", w) for c, w in widths.items()]


def violation_report(df: DataFrame, table_name: str, rules: list[Rule]) -> DataFrame:
    """One row per rule: table_name, column_name, rule, limit_bytes, violations.

    All rules of a table are counted in a single aggregation, which Spark runs as
    partial counts per task and one small merge.
    """
    counts = df.agg(*[F.count_if(r.broken()).alias(f"v{i}") for i, r in enumerate(rules)])
    rows = F.array(*[
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(r.column).alias("column_name"),
            F.lit(r.rule).alias("rule"),
            F.lit(r.limit_bytes).cast("int").alias("limit_bytes"),
            F.col(f"v{i}").cast("bigint").alias("violations"),
        )
        for i, r in enumerate(rules)
    ])
    return counts.select(F.inline(rows))


def any_rule_broken(rules: list[Rule]) -> Column:
    """True on rows that break at least one of ``rules``."""
    broken = F.lit(False)
    for r in rules:
        broken = broken | r.broken()
    return broken


def enforce(df: DataFrame, table_name: str, rules: list[Rule]) -> None:
    """Fail when any row breaks a rule, naming the broken rules."""
    report = violation_report(df, table_name, rules).where("violations > 0").collect()
    if report:
        detail = ", ".join(f"{r.column_name} {r.rule} ({r.violations} rows)" for r in report)
        raise ValueError(f"{table_name}: constraint violations: {detail}")
