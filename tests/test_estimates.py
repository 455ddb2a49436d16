"""Identity clusters, approximate estimates and the NULL profile against exact Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from docfold.plans import identity, quality, reports
from tests import brute
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def _norm(v):
    if v is None:
        return None
    v = v.strip().lower()
    return v or None


def test_identity_clusters_match_union_find(spark, folder):
    rows = brute.read_rows(f"{folder}/shop_customers.parquet")
    ids = {r["customer_id"] for r in rows if r["customer_id"] is not None}
    groups = defaultdict(set)
    for r in rows:
        if r["customer_id"] is None:
            continue
        e = _norm(r["customer_email"])
        if e:
            groups[("e", e)].add(r["customer_id"])
        s, z = _norm(r["customer_street"]), _norm(r["customer_zipcode"])
        if s and z:
            groups[("a", s, z)].add(r["customer_id"])
    label = brute.components(ids, groups.values())
    size = Counter(label.values())
    expected = [(i, label[i], size[label[i]]) for i in ids]
    got = identity.run_customer_identity_clusters(spark, folder).collect()
    assert_same_rows([tuple(r) for r in got], expected, "clusters")


def _order_values(folder):
    orders = brute.read_rows(f"{folder}/wh_orders.parquet")
    items = brute.read_rows(f"{folder}/wh_order_items.parquet")
    first = {}
    for o in orders:
        if o["order_id"] is None:
            continue
        d = o["order_date"]
        if o["order_id"] not in first or (d is not None and (first[o["order_id"]] is None or d < first[o["order_id"]])):
            first[o["order_id"]] = d
    revenue = defaultdict(float)
    for i in items:
        if i["order_item_order_id"] in first:
            revenue[i["order_item_order_id"]] += float(i["order_item_subtotal"])
    by_month = defaultdict(list)
    for oid, d in first.items():
        by_month[d[:7] if d else None].append(revenue.get(oid, 0.0))
    return by_month


def test_percentiles_within_rank_error(spark, folder):
    by_month = _order_values(folder)
    got = {r["month"]: r for r in reports.run_order_value_percentiles(spark, folder).collect()}
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values = sorted(values)
        n = len(values)
        assert got[month]["n_orders"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = next(k for k in range(1, n + 1) if k >= p * n)
            v = got[month][col]
            ranks = [k + 1 for k, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-12, abs_tol=1e-9)]
            assert ranks, f"{month} {col}: {v} is not an order value"
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_customers_within_five_percent(spark, folder):
    exact = defaultdict(set)
    for o in brute.read_rows(f"{folder}/wh_orders.parquet"):
        month = o["order_date"][:7] if o["order_date"] is not None else None
        exact[month]
        if o["order_customer_id"] is not None:
            exact[month].add(o["order_customer_id"])
    got = {r[0]: r[1] for r in reports.run_approx_distinct_customers_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, ids in exact.items():
        assert abs(got[month] - len(ids)) <= 0.05 * len(ids)


def test_frequent_products_bounds(spark, folder):
    items = brute.read_rows(f"{folder}/wh_order_items.parquet")
    n = len(items)
    counts = Counter(i["order_item_product_id"] for i in items)
    got = {r[0]: r[1] for r in reports.run_frequent_products_approx(spark, folder).collect()}
    for pid, c in counts.items():
        if c >= n / 100:
            assert pid in got
        if c < n / 200:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - counts[pid]) <= n / 1000


def test_null_profile_matches_python(spark, folder):
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in quality.run_null_profile(spark, folder).collect()}
    for table in ("shop_order_items", "customer_docs", "export_lines", "wh_orders"):
        rows = brute.read_rows(f"{folder}/{table}.parquet")
        for col in rows[0].keys() if rows else []:
            nulls = sum(r[col] is None for r in rows)
            nans = sum(isinstance(r[col], float) and math.isnan(r[col]) for r in rows)
            assert got[(table, col)] == (len(rows), nulls, nans), (table, col)


def test_identity_chain_collapses_to_its_smallest_id(spark):
    # Made-up customers for the test, linked into one chain: 1-2 and 3-4 share an
    # e-mail, 2-3 and 4-5 share street and zip code, and so on.
    n = 40
    rows = [(i, "x", "y", f"e{(i + 1) // 2}@example.com", "p", f"{i // 2} Road", "c", "s",
             f"{i // 2:05d}") for i in range(1, n + 1)]
    schema = ("customer_id bigint, customer_fname string, customer_lname string, customer_email string, "
              "customer_password string, customer_street string, customer_city string, "
              "customer_state string, customer_zipcode string")
    got = identity.identity_clusters(spark.createDataFrame(rows, schema)).collect()
    assert {(r[1], r[2]) for r in got} == {(1, n)}


def test_document_sizes_match_python(spark, folder):
    from docfold.plans import documents
    docs = brute.read_rows(f"{folder}/customer_docs.parquet")

    def real(d):
        return d is not None and any(v is not None for k, v in d.items() if not isinstance(v, list))
    sizes = {"orders": [], "items": []}
    for d in docs:
        orders = d["orders"] or []
        sizes["orders"].append(sum(1 for o in orders if real(o)))
        sizes["items"].append(sum(1 for o in orders if o for i in (o["order_items"] or []) if real(i)))
    got = {r["measure"]: r for r in documents.run_document_sizes(spark, folder).collect()}
    for measure, values in sizes.items():
        values = sorted(values)
        row = got[measure]
        assert row["n_documents"] == len(values) and row["max"] == values[-1]
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = next(k for k in range(1, len(values) + 1) if k >= p * len(values))
            ranks = [k + 1 for k, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - rank) for r in ranks) <= max(1, 0.01 * len(values))
