"""Compare a Spark result with a SQL statement of the same result run in DuckDB."""

from __future__ import annotations

import os
import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

TABLES = ["listen_events", "event_lines", "scored_sessions"]


def table_dir(name: str) -> str:
    """Folder of test tables: sf0.001, sf0.01, sf0.1 or odd; there is no default."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_dir}/{name}.parquet')")
    return con


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for col in frame.columns:
        s = frame[col]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None).astype("object")
        elif pd.api.types.is_float_dtype(s):
            out[col] = s.astype("float64").replace(-0.0, 0.0)
        elif pd.api.types.is_bool_dtype(s) or s.dtype == object and s.dropna().map(type).eq(bool).all() and len(s.dropna()):
            out[col] = s.astype("object")
        elif pd.api.types.is_integer_dtype(s):
            out[col] = s.astype("Int64")
        else:
            out[col] = s.astype("object")
    return pd.DataFrame(out)


def _missing(v) -> bool:
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _sort(frame: pd.DataFrame) -> pd.DataFrame:
    keys = []
    for col in frame.columns:
        s = frame[col]
        if pd.api.types.is_float_dtype(s):
            keys.append(s.round(6).map(lambda v: "￿" if pd.isna(v) else f"{v:+.6e}"))
        else:
            keys.append(s.map(lambda v: "￿" if _missing(v) else str(v)))
    order = pd.DataFrame({i: k for i, k in enumerate(keys)}).sort_values(list(range(len(keys)))).index
    return frame.loc[order].reset_index(drop=True)


_INTS = {pa.int8(), pa.int16(), pa.int32(), pa.int64(), pa.uint8(), pa.uint16(), pa.uint32(), pa.uint64()}


def to_pandas(table: pa.Table) -> pd.DataFrame:
    """Arrow to pandas keeping nullable integers as integers."""
    return table.to_pandas(types_mapper=lambda t: pd.Int64Dtype() if t in _INTS else None)


def spark_frame(sdf) -> pd.DataFrame:
    return to_pandas(sdf.toArrow())


def duck_frame(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    return to_pandas(con.sql(sql).to_arrow_table())


def assert_same(sdf, sql: str, con: duckdb.DuckDBPyConnection, rel: float = 1e-6, abs_: float = 1e-6) -> None:
    left = _normalise(spark_frame(sdf))
    right = _normalise(duck_frame(con, sql))
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), (len(left), len(right))
    left, right = _sort(left), _sort(right)
    for col in left.columns:
        a, b = left[col], right[col]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = a.astype("float64").to_numpy()
            b = b.astype("float64").to_numpy()
            both_nan = np.isnan(a) & np.isnan(b)
            close = np.isclose(a, b, rtol=rel, atol=abs_) | both_nan
            assert close.all(), (col, a[~close][:5], b[~close][:5])
        else:
            bad = [
                (x, y)
                for x, y in zip(a.tolist(), b.tolist())
                if not ((_missing(x) and _missing(y)) or (not _missing(x) and not _missing(y) and x == y))
            ]
            assert not bad, (col, bad[:5])
