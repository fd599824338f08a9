"""Declarative column constraints.

A null in a checked column violates only :class:`NotNull` and passes every other rule.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from lendmark.functions.numbers import total
from lendmark.scaling import join_summary, row_per_value, union_all


class ConstraintError(ValueError):
    """Raised when a table violates a constraint required for publishing."""


@dataclass(frozen=True)
class NotNull:
    """Require the column to be non-null."""

    name: str
    column: str

    def broken(self) -> Column:
        """Return a predicate that is true for rows violating the rule."""
        return col(self.column).isNull()


@dataclass(frozen=True)
class Accepted:
    """Require the column to contain one of the accepted values."""

    name: str
    column: str
    values: Sequence[str]

    def broken(self) -> Column:
        """Return a predicate that is true for rows violating the rule."""
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class InRange:
    """Require the column to be within inclusive bounds; None leaves that side unbounded."""

    name: str
    column: str
    low: float | None = None
    high: float | None = None

    def broken(self) -> Column:
        """Return a predicate that is true for rows violating the rule."""
        return (col(self.column) < lit(self.low)) | (col(self.column) > lit(self.high))


@dataclass(frozen=True)
class KnownIn:
    """Require the foreign key ``columns`` to exist in a lookup table with the same column names."""

    name: str
    columns: Sequence[str]
    lookup: str


@dataclass(frozen=True)
class Unique:
    """Require the columns to form a unique key; every row with a duplicated key is a violation."""

    name: str
    columns: Sequence[str]


Constraint = NotNull | Accepted | InRange | KnownIn | Unique

_CONSTRAINT_TYPES = {
    "not_null": NotNull,
    "accepted": Accepted,
    "in_range": InRange,
    "known_in": KnownIn,
    "unique": Unique,
}


def build_constraints(configs: Iterable[Mapping[str, object]]) -> list[Constraint]:
    """Build rules from configs such as ``{"kind": "not_null", "name": ..., "column": ...}``."""
    rules = []
    for config in configs:
        kwargs = dict(config)
        kind = kwargs.pop("kind", None)
        if kind not in _CONSTRAINT_TYPES:
            raise ValueError(
                f"unknown kind of constraint {kind!r}; use one of {', '.join(_CONSTRAINT_TYPES)}"
            )
        rules.append(_CONSTRAINT_TYPES[kind](**kwargs))
    return rules


def check_constraints(
    df: DataFrame,
    rules: Sequence[Constraint],
    group_col: str,
    groups: Sequence[str],
    lookups: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Count violations per rule and ``group_col`` value; ``groups`` are reported even if empty.

    All row-level and lookup rules share a single scan of the table. Each uniqueness rule adds one
    aggregation on its key.
    """
    counts = [row_per_value(df.sparkSession, group_col, groups)]
    flagged, violations = df, []
    for index, rule in enumerate(rules):
        count_col = f"violations_{index}"
        if isinstance(rule, Unique):
            key_counts = df.dropna(subset=list(rule.columns)).groupBy(
                group_col, *rule.columns
            )
            key_counts = key_counts.agg(count("*").alias(count_col))
            counts.append(
                key_counts.filter(col(count_col) > 1).select(group_col, count_col)
            )
        elif isinstance(rule, KnownIn):
            lookup_keys = (lookups or {})[rule.lookup].select(*rule.columns).distinct()
            match_col = f"found_{index}"
            flagged = join_summary(
                flagged, lookup_keys.withColumn(match_col, lit(True)), rule.columns
            )
            all_non_null = ~array_contains(array(*map(isnull, rule.columns)), True)
            violations.append(
                count_if(all_non_null & isnull(match_col)).alias(count_col)
            )
        else:
            violations.append(count_if(rule.broken()).alias(count_col))
    counts.append(
        flagged.groupBy(group_col).agg(count("*").alias("checked"), *violations)
    )

    results = [
        struct(
            lit(rule.name).alias("rule"),
            total(f"violations_{index}").alias("violations"),
        )
        for index, rule in enumerate(rules)
    ]
    return (
        union_all(counts)
        .groupBy(group_col)
        .agg(total("checked").alias("checked"), array(*results).alias("results"))
        .select(group_col, "checked", inline("results"))
        .select(
            group_col,
            "rule",
            "checked",
            "violations",
            (col("violations") == 0).alias("passed"),
        )
    )


def enforce_constraints(df: DataFrame, rules: Sequence[Constraint], table: str) -> None:
    """Raise :class:`ConstraintError` if any row violates a rule."""
    results = check_constraints(
        df.withColumn("table", lit(table)), rules, "table", [table]
    )
    failures = results.filter(~col("passed")).collect()
    if failures:
        details = ", ".join(f"{row.rule} ({row.violations} rows)" for row in failures)
        raise ConstraintError(f"{table} breaks {details}")
