"""Ordered row-level validation rules and table-level data contracts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from tripgauge.functions.numeric import any_of
from tripgauge.operators.reshape import aggregate_and_stack
from tripgauge.sources.tables import require_schema


@dataclass(frozen=True)
class RejectionRule:
    """A rule that rejects a row when ``broken`` is true. A null condition is not a violation."""

    code: str
    broken: Column


def first_violated_rule(rules: Sequence[RejectionRule]) -> Column:
    """Return the code of the first rule that a row violates, or null if there is none."""
    reason = when(rules[0].broken, rules[0].code)
    for rule in rules[1:]:
        reason = reason.when(rule.broken, rule.code)
    return reason


@dataclass(frozen=True)
class ColumnCheck:
    """A constraint on a single column. A null condition is not a violation."""

    column: str
    name: str
    violated: Column

    @classmethod
    def not_null(cls, column: str) -> ColumnCheck:
        return cls(column, "not_null", isnull(column))

    @classmethod
    def in_range(cls, column: str, low: float, high: float) -> ColumnCheck:
        return cls(column, "in_range", ~col(column).between(low, high))

    @classmethod
    def allowed(cls, column: str, values: Sequence) -> ColumnCheck:
        return cls(column, "allowed", ~col(column).isin(*values))


@dataclass(frozen=True)
class TableContract:
    """A schema, row checks and a unique key. Extra columns and any column order are allowed."""

    schema: StructType
    checks: Sequence[ColumnCheck]
    key: str

    def row_violated(self) -> Column:
        """Return a condition that is true for rows that fail any row check."""
        return any_of(check.violated for check in self.checks)

    def count_violations(self, df: DataFrame) -> DataFrame:
        """Return ``column_name``, ``check_name`` and ``violations`` per check, including zeros."""
        require_schema(df, self.schema, "the table")
        violation_counts = aggregate_and_stack(
            df.groupBy(),
            [
                {
                    "column_name": lit(check.column),
                    "check_name": lit(check.name),
                    "violations": count_if(check.violated),
                }
                for check in self.checks
            ],
        )
        # Aggregate separately, or the distinct count would shuffle all other counters per key.
        duplicate_count = df.agg(
            lit(self.key), lit("unique"), count(self.key) - count_distinct(self.key)
        )
        return violation_counts.union(duplicate_count)
