"""Comparing a Spark result with a DuckDB result as sets of rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "termweight" / "plans" / "sql"
TABLES = ("corpus_files", "file_lines", "file_events", "stage_lines", "run_manifest", "stage_files")


def duck(tables_dir: str, sql_name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute((SQL_DIR / f"{sql_name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _split_number(line):
    """A stage line's key and its number, so engines' last-place differences compare as close."""
    head, _, tail = line.rpartition("\t")
    try:
        return head, float(tail)
    except ValueError:
        return line, None


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b



def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, tables_dir: str, sql_name: str, keys: list[str],
                     rel: float = 1e-9, numeric_lines: bool = False) -> int:
    """Asserts that ``spark_df`` and the named SQL give the same rows (floats within ``rel``)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck(tables_dir, sql_name)
    assert s_cols == d_cols, (s_cols, d_cols)
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    if numeric_lines:
        li = s_cols.index("line")
        s_rows = [r[:li] + (_split_number(r[li]),) + r[li + 1:] for r in s_rows]
        d_rows = [r[:li] + (_split_number(r[li]),) + r[li + 1:] for r in d_rows]
    idx = [s_cols.index(k) for k in keys]
    s_map = {tuple(r[i] for i in idx): r for r in s_rows}
    d_map = {tuple(r[i] for i in idx): r for r in d_rows}
    assert len(s_map) == len(s_rows), "duplicate keys in the Spark result"
    assert len(d_map) == len(d_rows), "duplicate keys in the SQL result"
    missing = set(d_map) - set(s_map)
    extra = set(s_map) - set(d_map)
    assert not missing and not extra, (sorted(missing)[:5], sorted(extra)[:5])
    bad = [k for k in d_map if not all(_close(a, b, rel) for a, b in zip(s_map[k], d_map[k]))]
    assert not bad, [(s_map[k], d_map[k]) for k in bad[:3]]
    return len(s_rows)
