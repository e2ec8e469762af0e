"""Data-quality reports over the raw exports, before any load.

They show what a load would reject or ignore and why: required values that
are missing, values that do not fit their declared type, repeated keys,
references without a parent, ratings out of range, exact copies and keys
that arrive in conflicting versions.  Every report is a scan plus
aggregates that combine map-side, so a hot key never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions import as_key_text, parse_user_date
from spokehouse.operators.constraints import null_violations as null_rows
from spokehouse.operators.constraints import type_violations
from spokehouse.operators.dedup import drop_exact_duplicates
from spokehouse.sources.raw import drop_order
from spokehouse.specs import OPERATIONAL, USERS, TableSpec


#: Rows whose references one task compares.  Bare keys compress so well that a task of the usual size
#: in bytes would hold tens of millions.
ROWS_A_TASK = 500_000


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _row_key(spec: TableSpec) -> F.Column:
    first = spec.columns[0]
    return as_key_text(F.col(first.name), first.dtype)


def _present(raw: dict[str, DataFrame]) -> list[TableSpec]:
    return [s for s in OPERATIONAL if s.name in raw]


def null_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table, row key and required column: raw rows holding NULL there."""
    parts = []
    for spec in _present(raw):
        rows = null_rows(raw[spec.name].select(_row_key(spec).alias("row_key"), *spec.required), spec.required,
                         ["row_key"])
        parts.append(rows.groupBy("row_key", "column_name").agg(F.count(F.lit(1)).alias("occurrences"))
                     .select(F.lit(spec.name).alias("table_name"), "row_key", "column_name", "occurrences"))
    return _union(parts)


def type_bound_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Over-long text (trailing blanks not counted) and unreadable user dates, with row counts."""
    parts = []
    for spec in _present(raw):
        checked = [c.name for c in spec.columns if c.max_len is not None or c.text_date]
        if not checked:
            continue
        df = raw[spec.name].select(_row_key(spec).alias("row_key"), *checked)
        v = type_violations(df, spec, ["row_key"])
        parts.append(v.groupBy("row_key", "column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
                     .select(F.lit(spec.name).alias("table_name"), "row_key", "column_name", "value", "occurrences"))
    return _union(parts)


def user_date_parse(users_raw: DataFrame) -> DataFrame:
    """Every distinct raw text of the two user date columns, parsed or flagged."""
    cols = [c.name for c in USERS.columns if c.text_date]
    texts = users_raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")) for c in cols
    ])).alias("t")).select("t.*").distinct()
    parsed = parse_user_date(F.col("raw_text"))
    return texts.select("column_name", "raw_text", parsed.alias("parsed"), parsed.isNotNull().alias("ok"))


def _unique_checks() -> list[tuple[TableSpec, str]]:
    checks = [(s, s.columns[0].name) for s in OPERATIONAL]
    checks += [(s, u) for s in OPERATIONAL for u in s.unique]
    return checks


def unique_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Key values (first columns, email, location) held by two or more raw rows."""
    parts = []
    for spec, key in _unique_checks():
        if spec.name not in raw:
            continue
        df = drop_order(raw[spec.name])
        per_row = (df.filter(F.col(key).isNotNull())
                   .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")))
        agg = (per_row.groupBy(key).agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
               .filter(F.col("occurrences") > 1))
        parts.append(agg.select(F.lit(spec.name).alias("table_name"), F.lit(key).alias("key_column"),
                                as_key_text(F.col(key), spec.column(key).dtype).alias("value"),
                                F.col("occurrences").cast("long"), F.col("distinct_rows").cast("long")))
    return _union(parts)


def orphan_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Child values with no raw parent row holding them, for every declared reference.

    The values of all children and parents meet in one aggregate, so nothing is
    sorted and a frequent value takes no more memory than others.
    """
    references = [(spec, fk) for spec in _present(raw) for fk in spec.foreign_keys if fk.parent in raw]
    held = []
    for number, (spec, fk) in enumerate(references):
        kind = spec.column(fk.column).dtype
        for rows, column, is_child in ((raw[spec.name], fk.column, True), (raw[fk.parent], fk.parent_column, False)):
            held.append(rows.filter(F.col(column).isNotNull()).select(
                F.lit(number).alias("_reference"), as_key_text(F.col(column), kind).alias("value"),
                F.lit(is_child).alias("_is_child")))
    sizes = {name: rows.count() for name, rows in raw.items()}
    tasks = 1 + sum(sizes[spec.name] + sizes[fk.parent] for spec, fk in references) // ROWS_A_TASK
    orphans = (_union(held).repartition(tasks, "_reference", "value").groupBy("_reference", "value")
               .agg(F.count_if("_is_child").alias("occurrences"), F.bool_and("_is_child").alias("_alone")).filter("_alone"))
    name = lambda names: F.element_at(F.array(*map(F.lit, names)), F.col("_reference") + 1)
    return orphans.select(name([spec.name for spec, _ in references]).alias("child_table"),
                          name([fk.column for _, fk in references]).alias("child_column"), "value", "occurrences")


def feedback_rate_violations(feedbacks_raw: DataFrame) -> DataFrame:
    """Raw feedback rows with a rating outside 1 to 5 (NULL passes)."""
    r = F.col("rate")
    return (feedbacks_raw.filter(r.isNotNull() & ((r < 1) | (r > 5)))
            .groupBy("feedback_id", "rate").agg(F.count(F.lit(1)).alias("occurrences")))


def exact_duplicate_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table: raw rows, rows left after removing exact copies, and the surplus."""
    parts = []
    for spec in _present(raw):
        df = drop_order(raw[spec.name])
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_row.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(spec.name).alias("table_name"), F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            F.col("distinct_rows").cast("long")))
    return _union(parts).withColumn("surplus", F.col("rows") - F.col("distinct_rows"))


def write_deduplicated(raw: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each raw export with exact copies removed; returns table -> folder."""
    out = {}
    for spec in _present(raw):
        path = f"{out_dir.rstrip('/')}/{spec.name}"
        drop_exact_duplicates(drop_order(raw[spec.name])).write.mode("errorifexists").parquet(path)
        out[spec.name] = path
    return out


def conflicting_key_versions(raw: dict[str, DataFrame]) -> DataFrame:
    """Keys held by two or more different rows, with the columns whose values disagree.

    Exact copies count as one version; NULL counts as a value.  Values are
    compared per column after exact copies collapse, so the only list built
    per key is of column names, bounded by the table's width.
    """
    parts = []
    for spec in _present(raw):
        df = drop_order(raw[spec.name])
        key = spec.columns[0].name
        versions = df.distinct()
        counts = versions.groupBy(key).agg(F.count(F.lit(1)).alias("versions")).filter(F.col("versions") > 1)
        conflicted = versions.join(counts.select(key), key, "left_semi")
        others = [c for c in df.columns if c != key]
        cells = conflicted.select(key, F.explode(F.array(*[
            F.struct(F.lit(c).alias("col"),
                     F.when(F.col(c).isNull(), F.lit("n")).otherwise(F.concat(F.lit("v:"), F.col(c).cast("string")))
                     .alias("val"))
            for c in others
        ])).alias("cell")).select(key, "cell.col", "cell.val").distinct()
        differing = (cells.groupBy(key, "col").agg(F.count(F.lit(1)).alias("_values"))
                     .filter(F.col("_values") > 1)
                     .groupBy(key).agg(F.array_sort(F.collect_list("col")).alias("columns_differing")))
        res = counts.join(differing, key, "left")
        parts.append(res.select(
            F.lit(spec.name).alias("table_name"), as_key_text(F.col(key), spec.columns[0].dtype).alias("row_key"),
            F.col("versions").cast("long"),
            F.coalesce(F.col("columns_differing"), F.array().cast("array<string>")).alias("columns_differing")))
    return _union(parts)


# ---------------------------------------------------------------- job entry points

def _raw(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    from spokehouse.plans.inputs import raw

    return raw(spark, base_dir)


def null_violations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required columns that are NULL in the raw exports, per table, row key and column."""
    return null_violations(_raw(spark, base_dir))


def type_bound_violations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw values that are too long or unreadable dates, with row counts."""
    return type_bound_violations(_raw(spark, base_dir))


def user_date_parse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw user date text, parsed or flagged."""
    from spokehouse.plans.inputs import raw

    return user_date_parse(raw(spark, base_dir, ("users",))["users"])


def unique_violations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key values (first columns, e-mail, location) held by two or more raw rows."""
    return unique_violations(_raw(spark, base_dir))


def orphan_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw child values without a raw parent, for every declared reference."""
    return orphan_rows(_raw(spark, base_dir))


def feedback_rate_violations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw feedback rows with a rating outside 1 to 5."""
    from spokehouse.plans.inputs import raw

    return feedback_rate_violations(raw(spark, base_dir, ("feedbacks",))["feedbacks"])


def exact_duplicate_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every export with exact copies removed, and report the counts per table."""
    from spokehouse.session import scratch_path

    tables = _raw(spark, base_dir)
    written = write_deduplicated(tables, scratch_path(spark, "deduplicated"))
    counts = exact_duplicate_counts(tables)
    kept = _union([spark.read.parquet(p).agg(F.count(F.lit(1)).alias("_written"))
                   .select(F.lit(n).alias("_t"), "_written") for n, p in written.items()])
    checked = counts.join(kept, counts["table_name"] == kept["_t"], "left")
    ok = F.col("_written") == F.col("distinct_rows")
    return checked.select(
        "table_name", "rows",
        F.when(ok, F.col("distinct_rows")).otherwise(F.raise_error(F.lit("written rows differ")).cast("long"))
        .alias("distinct_rows"),
        "surplus")


def conflicting_key_versions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys that arrive in several versions, with the columns that disagree."""
    return conflicting_key_versions(_raw(spark, base_dir))


# ---------------------------------------------------------------- equivalent DuckDB SQL, used by the tests

def _key_text(col: str) -> str:
    return f"CAST({col} AS VARCHAR)"


def _null_violations_sql() -> str:
    parts = []
    for spec in OPERATIONAL:
        first = spec.columns[0].name
        for c in spec.required:
            parts.append(f"SELECT '{spec.name}' AS table_name, {_key_text(first)} AS row_key, '{c}' AS column_name "
                         f"FROM {spec.name} WHERE {c} IS NULL")
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT table_name, row_key, column_name, count(*)::BIGINT AS occurrences FROM (\n{body}\n) GROUP BY ALL"


_DATE_TEXT_OK = """(CASE
  WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
    THEN try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%m/%d/%Y')::DATE
  WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    THEN try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d')::DATE END)"""


def _type_bound_sql() -> str:
    parts = []
    for spec in OPERATIONAL:
        first = spec.columns[0].name
        for c in spec.columns:
            if c.max_len is not None:
                parts.append(f"SELECT '{spec.name}' AS table_name, {_key_text(first)} AS row_key, '{c.name}' AS column_name, "
                             f"{c.name} AS value FROM {spec.name} WHERE length(rtrim({c.name})) > {c.max_len}")
            if c.text_date:
                parts.append(f"SELECT '{spec.name}', {_key_text(first)}, '{c.name}', {c.name} FROM {spec.name} "
                             f"WHERE {c.name} IS NOT NULL AND {_DATE_TEXT_OK.format(c=c.name)} IS NULL")
    body = "\nUNION ALL\n".join(parts)
    return (f"SELECT table_name, row_key, column_name, value, count(*)::BIGINT AS occurrences FROM (\n{body}\n) "
            "GROUP BY ALL")


def _unique_sql() -> str:
    parts = []
    for spec, key in _unique_checks():
        parts.append(
            f"SELECT '{spec.name}' AS table_name, '{key}' AS key_column, {_key_text(key)} AS value, "
            f"sum(_n)::BIGINT AS occurrences, count(*)::BIGINT AS distinct_rows "
            f"FROM (SELECT *, count(*) AS _n FROM {spec.name} WHERE {key} IS NOT NULL GROUP BY ALL) "
            f"GROUP BY {key} HAVING sum(_n) > 1")
    return "\nUNION ALL\n".join(parts)


def _orphans_sql() -> str:
    parts = []
    for spec in OPERATIONAL:
        for fk in spec.foreign_keys:
            parts.append(
                f"SELECT '{spec.name}' AS child_table, '{fk.column}' AS child_column, {_key_text(fk.column)} AS value, "
                f"count(*)::BIGINT AS occurrences FROM {spec.name} WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN "
                f"(SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL) GROUP BY {fk.column}")
    return "\nUNION ALL\n".join(parts)


def _exact_duplicates_sql() -> str:
    parts = [f"SELECT '{s.name}' AS table_name, (SELECT count(*) FROM {s.name})::BIGINT AS rows, "
             f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {s.name}))::BIGINT AS distinct_rows" for s in OPERATIONAL]
    return "SELECT *, rows - distinct_rows AS surplus FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _conflicting_sql() -> str:
    parts = []
    for spec in OPERATIONAL:
        key = spec.columns[0].name
        others = [c.name for c in spec.columns[1:]]
        flags = ", ".join(
            f"CASE WHEN count(DISTINCT coalesce('v:' || CAST({c} AS VARCHAR), 'n')) > 1 THEN '{c}' END" for c in others)
        parts.append(
            f"SELECT '{spec.name}' AS table_name, {_key_text(key)} AS row_key, count(*)::BIGINT AS versions, "
            f"list_sort(list_filter([{flags}], lambda x: x IS NOT NULL)) AS columns_differing "
            f"FROM (SELECT DISTINCT * FROM {spec.name}) GROUP BY {key} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


NULL_VIOLATIONS_SQL = _null_violations_sql()
TYPE_BOUND_VIOLATIONS_SQL = _type_bound_sql()
USER_DATE_PARSE_SQL = f"""
SELECT column_name, raw_text, {_DATE_TEXT_OK.format(c="raw_text")} AS parsed,
       {_DATE_TEXT_OK.format(c="raw_text")} IS NOT NULL AS ok
FROM (SELECT DISTINCT 'registration_date' AS column_name, registration_date AS raw_text FROM users
      UNION SELECT DISTINCT 'birth_date', birth_date FROM users)
"""
UNIQUE_VIOLATIONS_SQL = _unique_sql()
ORPHAN_ROWS_SQL = _orphans_sql()
FEEDBACK_RATE_VIOLATIONS_SQL = """
SELECT feedback_id, rate, count(*)::BIGINT AS occurrences FROM feedbacks
WHERE rate IS NOT NULL AND (rate < 1 OR rate > 5) GROUP BY ALL
"""
EXACT_DUPLICATE_ROWS_SQL = _exact_duplicates_sql()
CONFLICTING_KEY_VERSIONS_SQL = _conflicting_sql()
