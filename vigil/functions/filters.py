"""Transaction filters as Spark Columns.

A filter is the AND of its present parts and stays a plain expression, so it
runs inside whole-stage codegen and the amount and type bounds can reach the
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.rules import TxnFilter
from vigil.functions.sql import in_list, q


def cash_types(ref_txn_type: DataFrame) -> tuple[str, ...]:
    """Transaction types flagged as cash.  The type table is a short
    code list (tens of rows), read once to the driver."""
    rows = ref_txn_type.where(F.col("is_cash") == "Y").select("txn_type").collect()
    return tuple(sorted(r["txn_type"] for r in rows))


def filter_sql(flt: TxnFilter, cash: Iterable[str]) -> str:
    """SQL predicate that is true exactly for the rows the filter keeps
    (never null)."""
    parts = []
    if flt.txn_types is not None:
        parts.append(in_list("txn_type", flt.txn_types))
    if flt.cash is not None:
        is_cash = f"coalesce({in_list('txn_type', cash)}, false)"
        parts.append(is_cash if flt.cash else f"NOT {is_cash}")
    if flt.direction is not None:
        parts.append(f"direction = {q(flt.direction)}")
    if flt.channels is not None:
        parts.append(f"coalesce({in_list('channel', flt.channels)}, false)")
    if flt.min_amount is not None:
        parts.append(f"amount >= {q(flt.min_amount)}")
    if flt.max_amount is not None:
        parts.append(f"amount < {q(flt.max_amount)}")
    if not parts:
        return "true"
    return "coalesce(" + " AND ".join(f"({p})" for p in parts) + ", false)"


def filter_column(flt: TxnFilter, cash: Iterable[str]) -> Column:
    """Boolean Column that is true exactly for the rows the filter keeps."""
    return F.expr(filter_sql(flt, tuple(cash)))
