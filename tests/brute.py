"""Plain-Python reading of the listings, used as the independent answer in tests.

It follows the table rules directly with Python's json module (which accepts
NaN and keeps the last of duplicate keys) and Decimal arithmetic, one document
at a time, with no Spark involved.
"""

from __future__ import annotations

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

SECTION_RE = re.compile(
    r"/(aggregated/(?:transaction|user|insurance)|map/(?:transaction|user|insurance)/hover|top/(?:transaction|user))"
    r"/country/india/state/([^/]+)/([^/]+)/([^/]+)\.json$"
)
INT_TEXT = re.compile(r"[+-]?[0-9]+")
ABSENT = object()


def rows_of(path):
    return pq.read_table(path).to_pylist()


def locate(path):
    m = SECTION_RE.search(path)
    if not m:
        return None
    section, state, y, q = m.groups()
    if not INT_TEXT.fullmatch(y) or not INT_TEXT.fullmatch(q):
        return None
    return section, state, int(y), int(q)


def classify(content):
    """(status, payload) of raw bytes."""
    try:
        doc = json.loads(content.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "corrupt", None
    payload = doc["data"] if isinstance(doc, dict) and "data" in doc else doc
    if isinstance(payload, dict) and payload:
        return "ok", payload
    return "empty", None


def chosen(rows):
    """Per file key, the payload of the newest usable delivery."""
    best = {}
    for r in rows:
        key = locate(r["path"])
        if key is None:
            continue
        status, payload = classify(r["content"])
        if status != "ok":
            continue
        rank = (r["modification_time"], r["path"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, payload)
    return {k: v[1] for k, v in best.items()}


def number(v):
    if v is None or isinstance(v, bool) or isinstance(v, (dict, list)):
        return None
    try:
        d = Decimal(v.strip()) if isinstance(v, str) else Decimal(repr(v) if isinstance(v, float) else v)
    except (InvalidOperation, ValueError):
        return None
    if not d.is_finite():
        return None
    return d


def measure(obj, field):
    """0 when absent; None (drop) for null, non-numeric, NaN; else a Decimal."""
    if not isinstance(obj, dict) or field not in obj:
        return Decimal(0)
    if isinstance(obj[field], float) and math.isnan(obj[field]):
        return None
    return number(obj[field])


def count(d):
    return int(d)


def money(d):
    return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def clean_ok(*vals):
    return all(v is not None and v >= 0 for v in vals)


def title(s):
    out, prev_letter = [], False
    for ch in s:
        out.append((ch.lower() if prev_letter else ch.upper()) if ch.isalpha() else ch)
        prev_letter = ch.isalpha()
    return "".join(out)


def district(name):
    return title(name.replace(" district", "").strip())


def text(obj, field, absent):
    if not isinstance(obj, dict) or field not in obj:
        return absent
    v = obj[field]
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else str(v)


def first(item, member):
    arr = item.get(member) if isinstance(item, dict) else None
    if isinstance(arr, list) and arr:
        return arr[0]
    return None


def items(payload, member):
    arr = payload.get(member)
    return arr if isinstance(arr, list) else []


def tables(source_dir):
    """All ten fact tables as lists of tuples, in the warehouse column order."""
    out = {k: [] for k in (
        "agg_transaction", "agg_user", "agg_user_device", "agg_insurance", "map_transaction", "map_user",
        "map_insurance", "top_transaction_district", "top_transaction_pincode", "top_user_pincode")}
    docs = {}
    for listing in ("aggregated_documents", "map_documents", "top_documents"):
        docs.update(chosen(rows_of(f"{source_dir}/{listing}.parquet")))
    for (section, st, y, q), p in docs.items():
        k = (st, y, q)
        if section in ("aggregated/transaction", "aggregated/insurance"):
            for it in items(p, "transactionData"):
                inst = first(it, "paymentInstruments")
                c, a = measure(inst, "count"), measure(inst, "amount")
                if not clean_ok(c, a) or count(c) < 0:
                    continue
                if section == "aggregated/transaction":
                    out["agg_transaction"].append((*k, text(it, "name", None), count(c), money(a)))
                else:
                    out["agg_insurance"].append((*k, count(c), money(a)))
        elif section == "aggregated/user":
            agg = p.get("aggregated")
            ru, ao = measure(agg, "registeredUsers"), measure(agg, "appOpens")
            if clean_ok(ru, ao):
                out["agg_user"].append((*k, count(ru), count(ao)))
            for d in items(p, "usersByDevice"):
                c = measure(d, "count")
                if not clean_ok(c):
                    continue
                if isinstance(d, dict) and "percentage" in d:
                    share = number(d["percentage"])
                    share = None if share is None else share.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
                else:
                    share = Decimal("0.0000")
                out["agg_user_device"].append((*k, text(d, "brand", None), count(c), share))
        elif section in ("map/transaction/hover", "map/insurance/hover"):
            table = "map_transaction" if section.startswith("map/transaction") else "map_insurance"
            for it in items(p, "hoverDataList"):
                m = first(it, "metric")
                c, a = measure(m, "count"), measure(m, "amount")
                if clean_ok(c, a):
                    out[table].append((*k, district(text(it, "name", "") or ""), count(c), money(a)))
        elif section == "map/user/hover":
            hover = p.get("hoverData")
            for name, vals in (hover.items() if isinstance(hover, dict) else []):
                ru, ao = measure(vals, "registeredUsers"), measure(vals, "appOpens")
                if clean_ok(ru, ao):
                    out["map_user"].append((*k, district(name), count(ru), count(ao)))
        elif section == "top/transaction":
            for d in items(p, "districts"):
                m = d.get("metric") if isinstance(d, dict) else None
                c, a = measure(m, "count"), measure(m, "amount")
                if clean_ok(c, a):
                    out["top_transaction_district"].append((*k, district(text(d, "entityName", "") or ""), count(c), money(a)))
            for d in items(p, "pincodes"):
                m = d.get("metric") if isinstance(d, dict) else None
                c, a = measure(m, "count"), measure(m, "amount")
                if clean_ok(c, a):
                    out["top_transaction_pincode"].append((*k, text(d, "entityName", ""), count(c), money(a)))
        elif section == "top/user":
            for d in items(p, "pincodes"):
                ru = measure(d, "registeredUsers")
                if clean_ok(ru):
                    out["top_user_pincode"].append((*k, text(d, "name", ""), count(ru)))
    return out
