"""Count data quality violations for all rules in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr


@dataclass(frozen=True, eq=False)
class Rule:
    """A numbered data quality rule. A row violates it when ``broken`` is true; null counts as passing."""

    number: int
    description: str
    broken: Column


def any_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in columns))


def count_violations(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``rule_no`` and ``violations`` for each rule and group, including rules with no violations."""
    counts = df.groupBy(*by).agg(
        *(count_if(rule.broken).alias(f"rule_{rule.number}") for rule in rules)
    )
    stack_args = ", ".join(f"{rule.number}, rule_{rule.number}" for rule in rules)
    return counts.selectExpr(
        *by, f"stack({len(rules)}, {stack_args}) AS (rule_no, violations)"
    )
