"""Plain-Python oracles: straightforward implementations used to check the Spark jobs."""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

ENTITY_FIELDS = {
    "customers": [("customer_id", "bigint")] + [(c, "string") for c in (
        "customer_fname", "customer_lname", "customer_email", "customer_password", "customer_street",
        "customer_city", "customer_state", "customer_zipcode")],
    "orders": [("order_id", "bigint"), ("order_customer_id", "bigint"), ("order_date", "string"),
               ("order_status", "string")],
    "order_items": [("order_item_id", "bigint"), ("order_item_order_id", "bigint"),
                    ("order_item_product_id", "bigint"), ("order_item_product_price", "double"),
                    ("order_item_quantity", "bigint"), ("order_item_subtotal", "double")],
}
ENTITY_KEY = {"customers": "customer_id", "orders": "order_id", "order_items": "order_item_id"}
_BLANK = re.compile(r"^\s*$")


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def entity_of(path: str) -> str:
    m = re.match(r"^exports/([^/]+)/", path)
    return m.group(1) if m else ""


def parse_line(entity: str, line: str):
    """(reason, record): reason is None, 'blank', 'malformed' or 'type'."""
    if line is None or _BLANK.match(line):
        return "blank", None
    try:
        obj = json.loads(line)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    rec = {}
    for name, kind in ENTITY_FIELDS[entity]:
        v = obj.get(name)
        if v is None:
            rec[name] = None
        elif kind == "bigint":
            if isinstance(v, bool) or not isinstance(v, int) or not (-2 ** 63 <= v < 2 ** 63):
                return "type", None
            rec[name] = v
        elif kind == "double":
            if isinstance(v, bool) or not isinstance(v, (int, float)):
                return "type", None
            rec[name] = float(v)
        else:
            rec[name] = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    return None, rec


def classified_lines(lines: list[dict]) -> list[dict]:
    out = []
    for row in lines:
        entity = entity_of(row["export_path"])
        if entity not in ENTITY_FIELDS:
            continue
        reason, rec = parse_line(entity, row["line"])
        out.append({**row, "entity": entity, "reason": reason, "record": rec})
    return out


def arrival_sorted(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda r: (r["exported_at"], r["export_path"], r["line_no"]))


def fingerprint(entity: str, rec: dict):
    vals = []
    for name, _ in ENTITY_FIELDS[entity]:
        v = rec[name]
        vals.append("NaN" if isinstance(v, float) and math.isnan(v) else v)
    return (entity, tuple(vals))


def components(nodes, groups) -> dict:
    """Union-find over nodes; each group (an iterable of nodes) is connected."""
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups:
        members = list(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}
