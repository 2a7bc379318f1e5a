"""A plain, one-batch-at-a-time loader used as the test oracle for the distributed loader.

It follows the load rules literally: batches in (arrived_at, batch_id) order, each checked
against the stored rows plus every earlier accepted batch, keys generated after the current
maximum.  It runs on pandas and is only meant for the small test tables.
"""

from __future__ import annotations

import decimal

import pandas as pd

LIMITS = {"customer_feed": {"name": 100, "email": 150},
          "product_feed": {"name": 100, "category": 150}}
KEYS = {"customer_feed": "customer_id", "product_feed": "product_id", "order_feed": "order_id"}


def _fits(v, limit):
    return v is None or len(v.rstrip(" ")) <= limit


def _cut(v, limit):
    return v if v is None or len(v) <= limit else v[:limit]


def _round(price):
    if price is None:
        return None, False
    r = decimal.Decimal(price).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    if abs(r) >= 100_000_000:
        return None, True
    return r, False


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def load(feed_name: str, feed: pd.DataFrame, stored: pd.DataFrame,
         customers: pd.DataFrame | None = None, products: pd.DataFrame | None = None):
    """Returns (accepted rows as a list of dicts, outcomes as a dict batch_id -> (accepted, rules))."""
    key = KEYS[feed_name]
    feed = feed.drop_duplicates(subset=["batch_id", "line_no"])
    keys = {int(k) for k in stored[key].dropna()}
    emails = set(stored["email"].dropna()) if feed_name == "customer_feed" else set()
    cust_ids = {int(k) for k in customers["customer_id"]} if customers is not None else set()
    prod_ids = {int(k) for k in products["product_id"]} if products is not None else set()
    top = max(keys) if keys else 0
    accepted_rows, outcomes = [], {}
    batches = feed.groupby("batch_id")
    order = sorted(((g["arrived_at"].iloc[0], b) for b, g in batches), key=lambda t: (t[0], t[1]))
    for arrived, b in order:
        g = batches.get_group(b).sort_values("line_no")
        supplied = set(g["supplied"].iloc[0])
        rules, out = set(), []
        seen_keys, seen_emails = set(), set()
        batch_keys = [_none(v) for v in g[key]] if key in supplied else []
        batch_emails = []
        for _, r in g.iterrows():
            row = {c: _none(r[c]) for c in g.columns}
            if key in supplied:
                k = row[key]
                if k is None or int(k) in keys or batch_keys.count(k) > 1:
                    rules.add("primary_key")
            if feed_name == "customer_feed":
                name, email = row["name"], row["email"]
                if not (_fits(name, 100) and _fits(email, 150)):
                    rules.add("length")
                e = _cut(email, 150) if _fits(email, 150) else email
                if email is None:
                    rules.add("not_null")
                batch_emails.append(e)
                vals = {"name": _cut(name, 100), "email": e,
                        "created_at": row["created_at"] if "created_at" in supplied
                        else row["arrived_at"]}
            elif feed_name == "product_feed":
                if not (_fits(row["name"], 100) and _fits(row["category"], 150)):
                    rules.add("length")
                rp, over = _round(row["price"])
                if over:
                    rules.add("check" if row["price"] < 0 else "overflow")
                elif rp is not None and rp <= 0:
                    rules.add("check")
                vals = {"name": _cut(row["name"], 100), "category": _cut(row["category"], 150),
                        "price": rp}
            else:
                q = row["quantity"]
                if q is not None and q <= 0:
                    rules.add("check")
                c, p = row["customer_id"], row["product_id"]
                if (c is not None and int(c) not in cust_ids) or (
                        p is not None and int(p) not in prod_ids):
                    rules.add("foreign_key")
                vals = {"customer_id": c, "product_id": p, "quantity": q,
                        "order_date": row["order_date"] if "order_date" in supplied
                        else row["arrived_at"]}
            out.append((int(row["batch_id"]), int(row["line_no"]), row.get(key), vals))
        if feed_name == "customer_feed":
            for e in batch_emails:
                if e is not None and (e in emails or batch_emails.count(e) > 1):
                    rules.add("unique")
        ok = not rules
        outcomes[int(b)] = (ok, sorted(rules))
        if not ok:
            continue
        for position, (bid, line_no, k, vals) in enumerate(sorted(out, key=lambda row: row[1]), 1):
            k = int(k) if key in supplied else top + position
            accepted_rows.append({"batch_id": bid, "line_no": line_no, key: k, **vals})
            keys.add(k)
            if feed_name == "customer_feed":
                emails.add(vals["email"])
        top = max(keys) if keys else 0
    return accepted_rows, outcomes
