"""Row-set comparison between a Spark result and expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(value, digits: int = 6):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(norm(row[i]) for i in idx) for row in cur.fetchall()]


def close(a, b, rel=1e-9, abs_tol=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got, want, key_idx=None, label=""):
    """Equal multisets of rows; floats compared with a tolerance when keys are given."""
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    if key_idx is None:
        diff = Counter(got) - Counter(want)
        assert not diff, f"{label}: unexpected rows {list(diff.items())[:5]}; missing {list((Counter(want) - Counter(got)).items())[:5]}"
        return
    index = {}
    for row in want:
        index.setdefault(tuple(row[i] for i in key_idx), []).append(row)
    for row in got:
        k = tuple(row[i] for i in key_idx)
        assert k in index, f"{label}: unexpected key {k}"
        cands = index[k]
        match = next((c for c in cands if all(close(x, y) for x, y in zip(row, c))), None)
        assert match is not None, f"{label}: {row} != {cands[:2]}"
        cands.remove(match)
