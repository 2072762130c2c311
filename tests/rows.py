"""Builders for small input tables used by the tests."""

from __future__ import annotations

import datetime as dt

from tillwatch.sources.schemas import EMPLOYEE_MASTER, POS_TRANSACTIONS, STORE_MASTER

LINE_FIELDS = [f.name for f in POS_TRANSACTIONS.fields]


def line(tid, emp, ts, *, line_number=1, store=1, terminal=10, price=10.0, qty=1, discount=0.0,
         final=None, pay="Card", refund=0, void=0, override=0, receipt=1, ingested=None):
    final = price * qty - (discount or 0.0) if final is None else final
    return (
        tid, line_number, store, terminal, emp, ts, "SKU", price, qty, discount, final, pay,
        refund, void, override, receipt, None, None, ingested or dt.datetime(2025, 1, 1),
    )


def lines_df(spark, rows):
    return spark.createDataFrame(rows, POS_TRANSACTIONS)


def employees_df(spark, rows):
    """rows: (employee_id, store_id)."""
    full = [(e, s, f"name {e}", "Cashier", "full_time", dt.date(2020, 1, 1), None) for e, s in rows]
    return spark.createDataFrame(full, EMPLOYEE_MASTER)


def stores_df(spark, ids):
    full = [(s, f"store {s}", "North", "Town", "express", 100, dt.date(2010, 1, 1)) for s in ids]
    return spark.createDataFrame(full, STORE_MASTER)
