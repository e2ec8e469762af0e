"""Table-level checks for the rules a relational database would enforce per row.

Each check returns a DataFrame of violations; an empty result means the rule
holds.  All run as scans, aggregates and anti joins on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokehouse.functions import parse_user_date, too_long
from spokehouse.specs import TableSpec


def null_violations(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """One row per (row, required column that is NULL): ``keep`` columns + ``column_name``."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return (df.select(*keep, F.explode(flags).alias("column_name"))
            .filter(F.col("column_name").isNotNull()))


def row_rule_failures(spec: TableSpec) -> list[tuple[str, Column]]:
    """(reason, failing condition) for every per-row rule of a raw export."""
    rules: list[tuple[str, Column]] = []
    for c in spec.columns:
        col = F.col(c.name)
        if not c.nullable:
            rules.append((f"null {c.name}", col.isNull()))
        if c.text_date:
            rules.append((f"bad date {c.name}", col.isNotNull() & parse_user_date(col).isNull()))
        if c.max_len is not None:
            rules.append((f"too long {c.name}", too_long(col, c.max_len)))
        if isinstance(c.dtype, T.DecimalType):
            rules.append((f"out of range {c.name}", col.isNotNull() & col.try_cast(c.dtype).isNull()))
    if spec.rate_range:
        name, lo, hi = spec.rate_range
        col = F.col(name)
        rules.append((f"{name} outside {lo} to {hi}", col.isNotNull() & ~col.between(lo, hi)))
    return rules


def failure_reasons(spec: TableSpec) -> Column:
    """Semicolon-separated reasons a raw row breaks its table's row rules; NULL if none."""
    rules = row_rule_failures(spec)
    arr = F.array(*[F.when(cond, F.lit(reason)) for reason, cond in rules])
    joined = F.array_join(arr, "; ")
    return F.when(joined == F.lit(""), F.lit(None).cast("string")).otherwise(joined)


def type_violations(df: DataFrame, spec: TableSpec, keep: list[str]) -> DataFrame:
    """Values that do not fit their declared type: ``keep`` + column_name + value."""
    checks = []
    for c in spec.columns:
        col = F.col(c.name)
        if c.max_len is not None:
            checks.append(F.when(too_long(col, c.max_len), F.struct(F.lit(c.name).alias("n"), col.cast("string").alias("v"))))
        if c.text_date:
            bad = col.isNotNull() & parse_user_date(col).isNull()
            checks.append(F.when(bad, F.struct(F.lit(c.name).alias("n"), col.alias("v"))))
    if not checks:
        return df.sparkSession.createDataFrame([], "x string").select()
    return (df.select(*keep, F.explode(F.array(*checks)).alias("_v"))
            .filter(F.col("_v").isNotNull())
            .select(*keep, F.col("_v.n").alias("column_name"), F.col("_v.v").alias("value")))


def unique_violations(df: DataFrame, key: str, all_cols: list[str]) -> DataFrame:
    """Non-NULL values of ``key`` held by two or more rows: value, occurrences, distinct_rows."""
    rows = df.filter(F.col(key).isNotNull())
    per_row = rows.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(key)
            .agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("occurrences") > 1))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent value exactly."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).distinct()
    return (child.filter(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def check_violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which a check is false (NULL passes, as in SQL CHECK)."""
    return df.filter(~F.coalesce(predicate, F.lit(True)))
