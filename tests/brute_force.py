"""Plain pandas versions of jobs whose result SQL cannot state, for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd

FLOOR = dt.date(1900, 1, 1)


def _dollars(cents):
    return None if cents is None or pd.isna(cents) else Decimal(int(cents)) / 100


def _fact(orders: pd.DataFrame, payments: pd.DataFrame) -> pd.DataFrame:
    """fct_orders of staged-order rows and successful payment rows, row by row."""
    paid = {}
    for oid, amt in zip(payments["order_id"], payments["amount"]):
        if amt is not None:
            paid.setdefault(oid, []).append(amt)
    groups = {}
    for od, oid, cid in zip(orders["order_date"], orders["order_id"], orders["customer_id"]):
        key = (od, oid, cid)
        amounts = paid.get(oid, [])
        total = groups.get(key, ("none",))
        add = sum(amounts, Decimal(0)) if amounts else None
        if total == ("none",):
            groups[key] = add
        elif add is not None:
            groups[key] = add if total is None else total + add
    return pd.DataFrame([(k[0], k[1], k[2], v) for k, v in groups.items()],
                        columns=["order_date", "order_id", "customer_id", "amount"])


def replay_fct_orders(orders_raw: pd.DataFrame, payments_raw: pd.DataFrame) -> list[tuple]:
    """Apply the incremental refresh once per load day, literally."""
    o = pd.DataFrame({
        "order_id": orders_raw["id"], "customer_id": orders_raw["user_id"],
        "order_date": orders_raw["order_date"], "day": orders_raw["_etl_loaded_at"].dt.date,
    })
    p = payments_raw[payments_raw["status"] == "success"]
    p = pd.DataFrame({"order_id": p["orderid"], "amount": [_dollars(a) for a in p["amount"]],
                      "day": p["_batched_at"].dt.date})
    o = o.astype(object).where(o.notna(), None)
    target = None
    for day in sorted(d for d in o["day"].unique() if d is not None):
        vis_o, vis_p = o[o["day"] <= day], p[p["day"] <= day]
        if target is None:
            target = _fact(vis_o, vis_p)
            continue
        dates = [d for d in target["order_date"] if d is not None]
        mark = max(dates) if dates else FLOOR
        new = vis_o[[d is not None and d > mark for d in vis_o["order_date"]]]
        delta = _fact(new, vis_p)
        if delta["order_id"].duplicated().any():
            break
        by_id = {r.order_id: r for r in delta.itertuples()}
        rows = []
        for r in target.itertuples():
            d = by_id.get(r.order_id)
            rows.append((d.order_date, r.order_id, r.customer_id, d.amount) if d is not None
                        else (r.order_date, r.order_id, r.customer_id, r.amount))
        known = set(target["order_id"])
        rows += [(r.order_date, r.order_id, r.customer_id, r.amount) for r in delta.itertuples()
                 if r.order_id not in known]
        target = pd.DataFrame(rows, columns=["order_date", "order_id", "customer_id", "amount"])
    return [tuple(None if (v is None or (not isinstance(v, (str, Decimal, dt.date)) and pd.isna(v))) else v
                  for v in r) for r in target.itertuples(index=False)]
