"""Plain-Python, one-request-at-a-time versions of the batch rules.

They follow the business rules literally (a loop over requests in seq order
with a dict of current rows) and serve as an independent check of the
set-based Spark operators. Only for small test tables.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import duckdb

CENT = Decimal("0.01")


def rows(folder: str, table: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def strip(text):
    # str.strip() removes exactly the White_Space characters and U+001C..U+001F.
    return None if text is None else text.strip()


def replay_products(products, requests, used_ids, as_of):
    table = {p["product_id"]: dict(p) for p in products}
    top = max(table, default=0)
    rejects = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        action, pid = r["action"], r["product_id"]
        if action == "add":
            name = strip(r["name"])
            if not name:
                rejects[r["seq"]] = "blank_name"
            elif r["price"] is None or r["price"] <= 0:
                rejects[r["seq"]] = "bad_price"
            elif (r["stock"] is not None and r["stock"] < 0) or (
                r["min_stock"] is not None and r["min_stock"] < 0
            ):
                rejects[r["seq"]] = "bad_stock"
            else:
                top += 1
                table[top] = {
                    "product_id": top, "name": name, "price": r["price"],
                    "stock": 0 if r["stock"] is None else r["stock"],
                    "min_stock": 5 if r["min_stock"] is None else r["min_stock"],
                    "created_at": as_of,
                }
        elif action == "update":
            if pid not in table:
                rejects[r["seq"]] = "unknown_id"
            elif r["name"] is None:
                rejects[r["seq"]] = "null_name"
            elif r["price"] is None or r["price"] < 0:
                rejects[r["seq"]] = "bad_price"
            elif r["stock"] is None or r["min_stock"] is None or r["stock"] < 0 or r["min_stock"] < 0:
                rejects[r["seq"]] = "bad_stock"
            else:
                table[pid].update(name=r["name"], price=r["price"], stock=r["stock"], min_stock=r["min_stock"])
        elif action == "delete":
            if pid not in table:
                rejects[r["seq"]] = "unknown_id"
            elif pid in used_ids:
                rejects[r["seq"]] = "referenced"
            else:
                del table[pid]
    return table, rejects


def replay_customers(customers, requests, buyer_ids, as_of):
    table = {c["customer_id"]: dict(c) for c in customers}
    top = max(table, default=0)
    rejects = {}

    def empty_none(v):
        return None if v == "" else v

    for r in sorted(requests, key=lambda r: r["seq"]):
        action, cid = r["action"], r["customer_id"]
        if action == "add":
            name = strip(r["name"])
            if not name:
                rejects[r["seq"]] = "blank_name"
            else:
                top += 1
                table[top] = {
                    "customer_id": top, "name": name,
                    "phone": empty_none(strip(r["phone"])),
                    "email": empty_none(strip(r["email"])),
                    "created_at": as_of,
                }
        elif action == "update":
            if cid not in table:
                rejects[r["seq"]] = "unknown_id"
            elif r["name"] is None:
                rejects[r["seq"]] = "null_name"
            else:
                table[cid].update(name=r["name"], phone=empty_none(r["phone"]), email=empty_none(r["email"]))
        elif action == "delete":
            if cid not in table:
                rejects[r["seq"]] = "unknown_id"
            elif cid in buyer_ids:
                rejects[r["seq"]] = "referenced"
            else:
                del table[cid]
    return table, rejects


def replay_carts(events, products):
    """Cart lines {(cart, product): line} and refused adds {seq: reason}."""
    catalogue = {p["product_id"]: p for p in products}
    unique = {e["seq"]: e for e in events}
    carts: dict[int, dict[int, dict]] = {}
    rejects = {}
    for e in sorted(unique.values(), key=lambda e: e["seq"]):
        cart = carts.setdefault(e["cart_id"], {})
        p, q = e["product_id"], e["quantity"]
        if e["action"] == "add":
            prod = catalogue.get(p)
            if q is None or q < 1:
                rejects[e["seq"]] = "bad_quantity"
            elif prod is None or prod["stock"] <= 0:
                rejects[e["seq"]] = "not_sellable"
            elif q + (cart[p]["quantity"] if p in cart else 0) > prod["stock"]:
                rejects[e["seq"]] = "insufficient_stock"
            elif p in cart:
                cart[p]["quantity"] += q
            else:
                cart[p] = {"seq": e["seq"], "quantity": q, "name": prod["name"], "price": prod["price"]}
        elif e["action"] == "remove":
            cart.pop(p, None)
        elif e["action"] == "clear":
            cart.clear()
    lines = {}
    for cart_id, cart in carts.items():
        for p, line in cart.items():
            lines[(cart_id, p)] = dict(line, subtotal=line["price"] * line["quantity"])
    return lines, rejects


def half_up(x: Decimal) -> Decimal:
    return x.quantize(CENT, rounding=ROUND_HALF_UP)


def price_checkout(subtotal, kind, value):
    """(discount, total) or a refusal reason string."""
    if subtotal is None:
        return "empty_cart"
    if kind == "none":
        return Decimal("0.00"), subtotal
    if kind == "percent":
        if value is None or value < 0 or value > 100:
            return "bad_discount"
        raw = subtotal * value / Decimal(100)
        return half_up(raw), half_up(subtotal - raw)
    if kind == "fixed":
        if value is None or value < 0:
            return "bad_discount"
        d = min(value, subtotal)
        return d, subtotal - d
    return "bad_discount"


SALE_METHODS = {"Efectivo", "Tarjeta", "Transferencia", "Cuenta Corriente"}
PAY_METHODS = {"Efectivo", "Tarjeta", "Transferencia"}


def replay_checkouts(lines, checkouts, customer_ids, top_sale_id):
    """{seq: (sale_id, total)} for posted checkouts and {seq: reason} for refused ones."""
    by_cart: dict[int, list] = {}
    for (cart_id, _), line in lines.items():
        by_cart.setdefault(cart_id, []).append(line)
    used = set()
    posted, refused = {}, {}
    for c in sorted(checkouts, key=lambda c: c["seq"]):
        cart_lines = by_cart.get(c["cart_id"]) if c["cart_id"] not in used else None
        sub = sum((l["subtotal"] for l in cart_lines), Decimal("0.00")) if cart_lines else None
        priced = price_checkout(sub, c["discount_kind"], c["discount_value"])
        m = c["payment_method"]
        if isinstance(priced, str):
            refused[c["seq"]] = priced
        elif m not in SALE_METHODS:
            refused[c["seq"]] = "bad_method"
        elif m == "Cuenta Corriente" and c["customer_id"] is None:
            refused[c["seq"]] = "credit_needs_customer"
        elif c["customer_id"] is not None and c["customer_id"] not in customer_ids:
            refused[c["seq"]] = "unknown_customer"
        else:
            top_sale_id += 1
            used.add(c["cart_id"])
            posted[c["seq"]] = (top_sale_id, priced[1])
    return posted, refused


def open_balances(sales, payments):
    paid: dict[int, Decimal] = {}
    for p in {p["payment_id"]: p for p in payments}.values():
        paid[p["sale_id"]] = paid.get(p["sale_id"], Decimal("0.00")) + p["amount"]
    return {
        s["sale_id"]: s["total"] - paid.get(s["sale_id"], Decimal("0.00"))
        for s in sales
        if s["is_credit"] is True and s["status"] == "pendiente"
    }


def replay_payments(sales, payments, requests):
    """{seq: recorded amount} for accepted requests and {seq: reason} for refused ones."""
    left = open_balances(sales, payments)
    accepted, refused = {}, {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        sid, amount = r["sale_id"], r["amount"]
        if sid not in left:
            refused[r["seq"]] = "not_open"
        elif r["payment_method"] not in PAY_METHODS:
            refused[r["seq"]] = "bad_method"
        elif amount is not None and amount < CENT:
            refused[r["seq"]] = "bad_amount"
        elif amount is None and left[sid] < CENT:
            refused[r["seq"]] = "bad_amount"
        elif amount is not None and amount > left[sid]:
            refused[r["seq"]] = "exceeds_balance"
        else:
            take = left[sid] if amount is None else amount
            left[sid] -= take
            accepted[r["seq"]] = take
    return accepted, refused


AS_OF = dt.datetime(2024, 12, 20, 12, 0, 0)
