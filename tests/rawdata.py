"""Building small raw exports for tests: rows are written to Parquet in the order given."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from spokehouse.sources.raw import read_raw
from spokehouse.specs import OPERATIONAL_BY_NAME

_ARROW = {
    "StringType()": pa.string(), "LongType()": pa.int64(), "IntegerType()": pa.int32(),
    "DateType()": pa.date32(), "TimestampNTZType()": pa.timestamp("us"), "DecimalType(10,2)": pa.decimal128(10, 2),
}


def raw_schema(table: str) -> pa.Schema:
    spec = OPERATIONAL_BY_NAME[table]
    fields = []
    for c in spec.columns:
        t = pa.string() if c.text_date else _ARROW[repr(c.dtype)]
        fields.append(pa.field(c.name, t))
    return pa.schema(fields)


def write_raw(folder: str, table: str, rows: list[tuple]) -> str:
    os.makedirs(folder, exist_ok=True)
    schema = raw_schema(table)
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    arrays = [pa.array(list(col), type=f.type) for col, f in zip(cols, schema)]
    path = os.path.join(folder, f"{table}.parquet")
    pq.write_table(pa.Table.from_arrays(arrays, schema=schema), path)
    return path


def raw_tables(spark, folder: str, tables: dict[str, list[tuple]]):
    out = {}
    for name, rows in tables.items():
        out[name] = read_raw(spark, write_raw(folder, name, rows))
    return out
