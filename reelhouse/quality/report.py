"""Evaluate rules over a table in one aggregation and reshape the counters into report rows.

Report rows: column_name, rule, checked (rows examined), violations, passed.  All
counters of one table come from a single `agg` - one scan with partial aggregation - and
`inline` turns the one result row into one row per (column, rule).  Schema-level rows
(present, covered, typed, nameFormat) depend only on the table's schema and are emitted as
constants inside the same projection.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.quality import rules as R
from reelhouse.quality.contracts import TableContract

REPORT_COLUMNS = ["column_name", "rule", "checked", "violations", "passed"]
NAME_PATTERN = re.compile(r"^[a-z0-9]+$")


def _row(name: Column | str, rule: str, checked: Column, violations: Column, extra: dict | None = None) -> Column:
    fields = [
        (F.lit(name) if isinstance(name, str) else name).alias("column_name"),
        F.lit(rule).alias("rule"),
        checked.cast("bigint").alias("checked"),
        violations.cast("bigint").alias("violations"),
    ]
    for k, v in (extra or {}).items():
        fields.append(v.alias(k))
    return F.struct(*fields)


def schema_row(column_name: str, rule: str, checked: int, failed: bool) -> Column:
    """A report row that depends only on the schema."""
    return _row(column_name, rule, F.lit(checked), F.lit(1 if failed else 0))


def evaluate(df: DataFrame, rules: Sequence[R.Rule], schema_rows: Sequence[Column] = ()) -> DataFrame:
    """One report row per rule (plus the given schema rows), from one aggregation over `df`."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, r in enumerate(rules):
        examined = r.examined if r.examined is not None else F.lit(True)
        aggs.append(F.count_if(examined & F.coalesce(r.violation, F.lit(False))).alias(f"__v{i}"))
        if r.examined is not None:
            aggs.append(F.count_if(examined).alias(f"__c{i}"))
    counters = df.agg(*aggs)
    rows = [
        _row(r.column_name, r.rule, F.col(f"__c{i}") if r.examined is not None else F.col("__rows"), F.col(f"__v{i}"))
        for i, r in enumerate(rules)
    ] + list(schema_rows)
    if not rows:
        rows = [_row("", "none", F.lit(0), F.lit(0))]
    out = counters.select(F.inline(F.array(*rows)))
    return out.withColumn("passed", F.col("violations") == F.lit(0)).select(*REPORT_COLUMNS)


def _type_ok(expected: str, actual: T.DataType) -> bool:
    if expected == "integer":
        return isinstance(actual, (T.IntegerType, T.LongType, T.ShortType))
    if expected == "string":
        return isinstance(actual, T.StringType)
    return actual.simpleString() == expected


def contract_rules(contract: TableContract, present: set[str]) -> list[R.Rule]:
    """The contract's column rules for the columns the table has."""
    out: list[R.Rule] = []
    for name, spec in contract.columns.items():
        if name not in present:
            continue
        for rule in spec.rules:
            out.append(R.RULE_BUILDERS[rule](name))
        if spec.contained_in:
            out.append(R.contained_in(name, spec.contained_in))
        if spec.pattern:
            out.append(R.upper_words(name))
        if spec.episode_pattern and "contenttype" in present:
            out.append(R.episode_title(name))
    return out


def contract_report(df: DataFrame, contract: TableContract) -> DataFrame:
    """Every rule of a table contract in one report.

    A contract column absent from the table gives one failing `present` row (checked 0)
    and no other rows; a produced column outside the contract gives one failing `covered` row.
    """
    present = set(df.columns)
    schema_rows = [schema_row(c, "present", 0, True) for c in contract.columns if c not in present]
    schema_rows += [schema_row(c, "covered", 0, True) for c in df.columns if c not in contract.columns]
    return evaluate(df, contract_rules(contract, present), schema_rows)


def schema_check(df: DataFrame, contract: TableContract) -> DataFrame:
    """Columns and types against the contract, and well-formed names (checked 1 per row)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for c, spec in contract.columns.items():
        rows.append(schema_row(c, "present", 1, c not in types))
        if c in types:
            rows.append(schema_row(c, "typed", 1, not _type_ok(spec.type, types[c])))
    for c in df.columns:
        rows.append(schema_row(c, "covered", 1, c not in contract.columns))
        rows.append(schema_row(c, "nameFormat", 1, not NAME_PATTERN.match(c)))
    return evaluate(df, [], rows)


def default_value_report(df: DataFrame, columns: Sequence[str], default: str = "NA",
                         max_share: float | None = None) -> DataFrame:
    """Columns with a default hold it instead of blank text; reports each default's share."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.coalesce(R.blank_instead_of_default(c).violation, F.lit(False))).alias(f"__v{i}"))
        aggs.append(F.count_if(F.col(c) == F.lit(default)).alias(f"__d{i}"))
    counters = df.agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        share = F.when(F.col("__rows") > 0, F.col(f"__d{i}") / F.col("__rows"))
        rows.append(_row(c, "defaults", F.col("__rows"), F.col(f"__v{i}"), {"default_share": share.cast("double")}))
    out = counters.select(F.inline(F.array(*rows)))
    passed = F.col("violations") == F.lit(0)
    if max_share is not None:
        passed = passed & ~F.coalesce(F.col("default_share") > F.lit(max_share), F.lit(False))
    return out.withColumn("passed", passed).select(*REPORT_COLUMNS, "default_share")
