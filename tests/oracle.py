"""Running reference SQL in DuckDB and comparing its rows with a Spark result."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb

from leadfunnel.sources.schemas import SCHEMAS

_DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "BIGINT[]": "array<bigint>",
}


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with every input table as a view under its own name."""
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    types = [_DUCK_TO_SPARK.get(str(t), str(t)) for t in rel.types]
    return cols, types, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def compare(spark_df, con, sql: str) -> list[str]:
    """Differences between a Spark DataFrame and a SQL result, as messages (empty if equal)."""
    problems = []
    cols, types, expected = rows_of_duck(con, sql)
    if spark_df.columns != cols:
        problems.append(f"columns {spark_df.columns} != {cols}")
    stypes = [f.dataType.simpleString() for f in spark_df.schema.fields]
    if stypes != types:
        problems.append(f"types {stypes} != {types}")
    got = rows_of_spark(spark_df)
    cg, ce = collections.Counter(got), collections.Counter(expected)
    if cg != ce:
        extra = list((cg - ce).elements())
        missing = list((ce - cg).elements())
        problems.append(
            f"rows: spark {len(got)} vs sql {len(expected)}; only spark {len(extra)} e.g. "
            f"{sorted(extra, key=_key)[:3]}; only sql {len(missing)} e.g. {sorted(missing, key=_key)[:3]}"
        )
    return problems
