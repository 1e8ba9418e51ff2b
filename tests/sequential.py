"""A one-change-at-a-time simulation of request updates, used to check the
set-based Spark jobs. It walks the changes in call order exactly as the desk
applies them: patch, backfill numbers, then re-bill and upsert charges."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

PATCHABLE = [
    "charge_amount", "report_number", "supervisor_id", "responsible_id",
    "workshop_id", "city_id", "rental_line_id", "currency_id",
]
TRIGGERS = {"charge_amount", "charge_currency_id", "report_number"}
PRODUCT_NAME = "Cargo por Daños y Desgaste"


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def distinct_by(rows: list[dict], key: str) -> dict:
    out = {}
    for r in rows:
        out.setdefault(r[key], r)
    return out


def unnumbered(n) -> bool:
    return n is None or n in ("", "/")


def charge_product(products: list[dict]):
    ok = [p for p in products if p["name"] == PRODUCT_NAME and p["detailed_type"] == "service" and p["sale_ok"]]
    return min(ok, key=lambda p: p["product_id"]) if ok else None


def net(gross, company, currency, product, currencies) -> decimal.Decimal:
    gross = gross if gross is not None else decimal.Decimal("0.00")
    taxes, seen = [], set()
    for t in (product["taxes"] or []) if product else []:
        if t["tax_id"] in seen:
            continue
        seen.add(t["tax_id"])
        if t["company_id"] is None or t["company_id"] == company:
            taxes.append(t)
    if not taxes or gross == 0:
        return gross
    rate = sum(t["rate_pct"] for t in taxes)
    places = currencies.get(currency, {}).get("decimal_places")
    places = 2 if places is None else min(places, 2)
    with decimal.localcontext() as ctx:
        ctx.prec = 60
        exact = gross * 100 / (100 + rate)
        rounded = exact.quantize(decimal.Decimal(1).scaleb(-places), rounding=decimal.ROUND_HALF_UP)
    return rounded.quantize(decimal.Decimal("0.01"))


def strip(s) -> str:
    return "" if s is None else s.strip()


def simulate(folder: str, next_number: int = 1000001, tz: str = "America/Lima"):
    requests = distinct_by(load(folder, "requests"), "request_id")
    changes = sorted(distinct_by(load(folder, "request_changes"), "change_id").values(), key=lambda c: c["change_id"])
    charges = {c["charge_id"]: dict(c) for c in load(folder, "rental_charges")}
    product = charge_product(load(folder, "products"))
    currencies = distinct_by(load(folder, "currencies"), "currency_id")
    state = {rid: {f: r[f] for f in PATCHABLE} | {"company_id": r["company_id"]} for rid, r in requests.items()}
    counter = next_number
    backfill, triggers, patches = [], [], []
    line_currency: dict = {}
    for ch in changes:
        ids = sorted({i for i in ch["request_ids"] if i in state})
        named = set(ch["changed_fields"])
        for rid in ids:
            for f in PATCHABLE:
                if f in named:
                    state[rid][f] = ch[f]
            patches.append((ch["change_id"], rid, tuple(state[rid][f] for f in PATCHABLE)))
        local = ch["ts"].replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(tz))
        numbered = False
        for rid in ids:
            if unnumbered(state[rid]["report_number"]):
                number = f"ITM{counter:08d}-{local.year}"
                counter += 1
                state[rid]["report_number"] = number
                backfill.append((ch["change_id"], rid, number))
                numbered = True
        if not (named & TRIGGERS or numbered):
            continue
        for rid in ids:
            triggers.append((ch["change_id"], rid, not (named & TRIGGERS)))
            st = state[rid]
            if st["rental_line_id"] is None:
                continue
            assert product is not None
            row = {
                "charge_date": local.date(),
                "product_id": product["product_id"],
                "quantity": 1.0,
                "amount": net(st["charge_amount"], st["company_id"], st["currency_id"], product, currencies),
                "description": strip(st["report_number"]),
            }
            key = (st["rental_line_id"], rid)
            hits = [cid for cid, c in charges.items() if (c["rental_line_id"], c["request_id"]) == key]
            if hits:
                charges[min(hits)].update(row)
            else:
                new_id = max(charges) + 1 if charges else 1
                charges[new_id] = {"charge_id": new_id, "rental_line_id": key[0], "request_id": rid, **row}
            if st["currency_id"] is not None:
                line_currency[st["rental_line_id"]] = st["currency_id"]
    return {
        "requests": state,
        "charges": charges,
        "backfill": backfill,
        "triggers": triggers,
        "patches": patches,
        "line_currency": line_currency,
        "next_number": counter,
    }


def simulate_without_backfill(folder: str) -> list[tuple]:
    """(change_id, request_id, values) after every change, no numbering."""
    requests = distinct_by(load(folder, "requests"), "request_id")
    changes = sorted(distinct_by(load(folder, "request_changes"), "change_id").values(), key=lambda c: c["change_id"])
    state = {rid: {f: r[f] for f in PATCHABLE} for rid, r in requests.items()}
    out = []
    for ch in changes:
        named = set(ch["changed_fields"])
        for rid in sorted({i for i in ch["request_ids"] if i in state}):
            for f in PATCHABLE:
                if f in named:
                    state[rid][f] = ch[f]
            out.append((ch["change_id"], rid, tuple(state[rid][f] for f in PATCHABLE)))
    return out
