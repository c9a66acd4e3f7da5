"""Plain-Python restatements of the drop parsing rules, used as
brute-force references for the Spark jobs."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

HEADERS = {
    "Row ID": "row_id", "Order ID": "order_id", "Order Date": "order_date", "Ship Date": "ship_date",
    "Ship Mode": "ship_mode", "Customer ID": "customer_id", "Customer Name": "customer_name",
    "Segment": "segment", "Country": "country", "City": "city", "State": "state",
    "Postal Code": "postal_code", "Region": "region", "Product ID": "product_id", "Category": "category",
    "Sub-Category": "sub_category", "Product Name": "product_name", "Sales": "sales",
}
COLUMNS = list(HEADERS.values())
NULLS = {
    "", "NA", "N/A", "NULL", "null", "nan", "NaN", "-nan", "-NaN", "n/a", "#N/A", "#N/A N/A", "#NA",
    "None", "<NA>", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
}
_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})$")
_US = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})$")
_NUM = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def null(v):
    return None if v is None or v in NULLS else v


def date(v):
    v = null(v)
    if v is None:
        return None
    for rx, order in ((_ISO, (0, 1, 2)), (_US, (2, 0, 1))):
        m = rx.match(v)
        if m:
            g = m.groups()
            try:
                return dt.date(int(g[order[0]]), int(g[order[1]]), int(g[order[2]]))
            except ValueError:
                return None
    return None


def money(v):
    """(amount, bad) for a raw amount text."""
    v = null(v)
    if v is None:
        return None, False
    if not _NUM.match(v):
        return None, True
    try:
        d = Decimal(v.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True
    if abs(d) >= Decimal("1000000000000"):
        return None, True
    return d, False


def parse_text(text: str) -> list[dict]:
    """Records of one CSV text, typed, via pandas' own tokenizer."""
    frame = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False, skip_blank_lines=True)
    frame.columns = [c.strip() for c in frame.columns]
    out = []
    for no, (_, row) in enumerate(frame.iterrows(), start=1):
        raw = {HEADERS[h]: row[h] for h in frame.columns if h in HEADERS}
        rec = {c: raw.get(c) for c in COLUMNS}
        amount, bad = money(rec["sales"])
        rid = null(rec["row_id"])
        typed = {
            "record_no": no,
            "row_id": int(rid) if rid is not None and re.fullmatch(r"\s*[+-]?\d+\s*", rid) else None,
            "order_date": date(rec["order_date"]),
            "ship_date": date(rec["ship_date"]),
            "sales": amount,
            "_bad": bad,
        }
        for c in COLUMNS:
            if c not in typed:
                typed[c] = null(rec[c])
        out.append(typed)
    return out


def accepted_records(name: str, text: str) -> list[dict]:
    recs = parse_text(text)
    return [] if any(r["_bad"] for r in recs) else recs


def chosen_member(content: bytes):
    z = zipfile.ZipFile(io.BytesIO(content))
    members = [i for i in z.infolist() if not i.is_dir() and i.filename.lower().endswith(".csv")]
    if not members:
        return None, None
    best = sorted(members, key=lambda i: (-i.file_size, i.filename))[0]
    return best.filename, z.read(best).decode("utf-8")
