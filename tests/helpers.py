"""Comparison helpers for results of Spark and of plain SQL."""

from __future__ import annotations

import datetime as dt
import decimal


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (decimal.Decimal, float, int)):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time()).isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=repr)


def sql_rows(result, columns):
    rows, names = result
    index = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in index) for r in rows), key=repr)
