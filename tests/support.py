"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import datetime
import decimal
import json
import math

import duckdb

TABLES = ["repositories", "contributors", "commits", "pull_requests", "issues",
          "repo_catalog", "api_pages", "star_history", "pull_request_people", "issue_people"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, json_columns, i):
    if i in json_columns and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x, (), -1) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(values, json_columns=()):
    return sorted((tuple(_norm(v, json_columns, i) for i, v in enumerate(r)) for r in values),
                  key=repr)


def assert_same(df, con, sql, json_columns=()):
    """The DataFrame holds exactly the rows of the SQL, in any order."""
    got = rows_of([tuple(r) for r in df.collect()], json_columns)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = rows_of(cur.fetchall(), json_columns)
    assert df.columns == names, (df.columns, names)
    if got != expected:
        g, e = set(got), set(expected)
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; only in Spark: "
                             f"{sorted(g - e, key=repr)[:3]}; only in SQL: {sorted(e - g, key=repr)[:3]}")
