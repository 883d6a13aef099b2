"""Small raw exports built by the tests, written as Parquet tables in a folder."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from mercato.sources.raw import RAW_SCHEMAS

_ARROW = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}


def write_raw(folder: str, tables: dict[str, list[dict]]) -> str:
    """Write each table (a list of row dicts) with every declared column; absent values are null.

    Tables not given are written empty, so every raw export exists.
    """
    os.makedirs(folder, exist_ok=True)
    for name, declared in RAW_SCHEMAS.items():
        rows = tables.get(name, [])
        extra = sorted({k for r in rows for k in r} - set(declared))
        schema = pa.schema([(c, _ARROW[t]) for c, t in declared.items()] + [(c, pa.string()) for c in extra])
        if "line_no" in declared:
            rows = [{**r, "line_no": r.get("line_no", i + 1)} for i, r in enumerate(rows)]
        cols = {c: [r.get(c) for r in rows] for c in schema.names}
        pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder


def _rows(header: str, lines: list[str]) -> list[dict]:
    names = header.split(",")
    return [{n: (v if v != "" else None) for n, v in zip(names, line.split(","))} for line in lines]


# A hand-checkable marketplace: five buyers, six orders, three products.
SMALL_SHOP = {
    "purchase_orders": _rows(
        "order_id,customer_id,order_status,order_purchase_timestamp,order_delivered_carrier_date,"
        "order_delivered_customer_date,order_estimated_delivery_date",
        ["o1,c1,delivered,2018-01-05 10:00:00,2018-01-06 10:00:00,2018-01-10 09:00:00,2018-01-15 00:00:00",
         "o2,c1,delivered,2018-03-10 08:00:00,2018-03-11 08:00:00,2018-03-20 15:00:00,2018-03-20 00:00:00",
         "o3,c2,delivered,2018-01-20 12:00:00,2018-01-22 12:00:00,2018-02-05 12:00:00,2018-02-01 00:00:00",
         "o4,c3,delivered,2018-03-15 00:00:00,2018-03-16 00:00:00,,2018-03-30 00:00:00",
         "o5,c4,canceled,2018-09-11 00:00:00,,,2018-09-30 00:00:00",
         "o6,c5,shipped,2018-03-14 00:00:00,2018-03-15 00:00:00,,2018-03-28 00:00:00"]),
    "order_items": [{**r, "order_item_id": 1} for r in _rows(
        "order_id,product_id,price",
        ["o1,p1,100.00", "o1,p2,50.00", "o2,p1,30.05", "o3,p2,200.00", "o4,p3,80.00", "o5,p1,999.00",
         "o6,p3,10.00"])],
    "payments": [{**r, "payment_sequential": 1} for r in _rows(
        "order_id,payment_type,payment_installments",
        ["o1,credit_card,3", "o1,voucher,1", "o2,credit_card,1", "o3,credit_card,8", "o4,bank_slip,",
         "o5,credit_card,1"])],
    "reviews": _rows("review_id,order_id,review_score", ["r1,o1,5", "r2,o2,4", "r3,o3,1", "r4,o3,2", "r5,o5,1"]),
    "products": _rows("product_id,product_category_name", ["p1,toys", "p2,books", "p3,unknown"]),
    "customers": _rows("customer_id,customer_state", ["c1,SP", "c2,RJ", "c3,SP", "c4,MG", "c5,MG"]),
}
