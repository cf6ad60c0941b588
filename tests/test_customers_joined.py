"""Merged accounts, recommendations and the customer value view."""

from __future__ import annotations

import unicodedata

from martlake import jobs
from martlake.functions.text import fold_accents
from martlake.operators import accounts, baskets
from martlake.operators.fact import FACT_LINES_SQL
from tests.compare import assert_same_rows

COLUMNS = "customer_id string, customer_unique_id string, customer_name string, customer_phone string, customer_email string"


def test_accounts_of_one_person(spark):
    # People made up for the test.
    rows = [
        ("c5", "u1", "Lê Đức  An", "0901 234", None), ("c5", "u1", "Lê Đức  An", "0901 234", None),
        ("c2", "u2", "le duc an", "+901-234", "an@x.vn"), ("c9", "u3", " LE DUC AN ", None, "AN at x.vn "),
        ("c1", "u4", "le duc an", None, None), ("c7", "", None, "", ""), ("c8", "", None, "", ""),
        ("c3", "u3", "Other", "5", "o@x.vn"), ("c4", None, "Mai", "000", None), ("c6", None, "Mai", "0", None),
    ]
    found = {r[0]: (r[1], r[2]) for r in accounts.merge_accounts(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found == {c: ("c2", 4) for c in ("c2", "c3", "c5", "c9")} | {c: (c, 1) for c in ("c1", "c4", "c6", "c7", "c8")}
    assert accounts.merge_accounts(spark.createDataFrame([], COLUMNS)).count() == 0


def test_accounts_match_a_plain_search(spark, sf_dir):
    root = {}

    def top(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    def plain(text):
        text = "".join(c for c in unicodedata.normalize("NFD", text or "") if not 0x300 <= ord(c) <= 0x36F)
        return " ".join(text.replace("đ", "d").replace("Đ", "D").lower().split())

    rows = jobs.load(spark, sf_dir)["customers"].select(*(c.split()[0] for c in COLUMNS.split(", "))).collect()
    for customer, unique, name, phone, email in rows:
        phone = "".join(c for c in phone or "" if c in "0123456789").lstrip("0")
        email = (email or "").strip().lower().replace(" at ", "@")
        top(customer)
        for trait in (("u", unique or "", "-"), ("p", plain(name), phone), ("e", plain(name), email)):
            if trait[1] and trait[2]:
                a, b = top(trait), top(customer)
                root[a] = b
    people = {}
    for customer in {r[0] for r in rows}:
        people.setdefault(top(customer), []).append(customer)
    want = {c: (min(group), len(group)) for group in people.values() for c in group}
    assert {r[0]: (r[1], r[2]) for r in jobs.customer_account_merge(spark, sf_dir).collect()} == want


def test_recommendations_match_sql(spark, sf_dir, duck):
    assert_same_rows(jobs.product_recommendations(spark, sf_dir), duck, baskets.PRODUCT_RECOMMENDATIONS_SQL)


def test_recommendations_leave_out_owned_products(spark):
    fact = spark.createDataFrame([("k", "a"), ("k", "b"), ("m", "a"), ("n", "z")], "customer_id string, product_id string")
    rules = spark.createDataFrame(
        [(["a"], ["b"], 0.5), (["a"], ["c"], 0.2), (["b"], ["c"], 0.4), (["a"], ["d"], 0.4), (["a", "b"], ["e"], 0.9)],
        "antecedent array<string>, consequent array<string>, confidence double")
    found = sorted(map(tuple, baskets.recommend(fact, rules, most=2).collect()))
    assert found == [("k", 1, "c", 0.4), ("k", 2, "d", 0.4), ("m", 1, "b", 0.5), ("m", 2, "d", 0.4)]


def test_value_view_shows_every_customer_with_stored_predictions(spark, small_dir):
    view = {r["customer_id"]: r for r in jobs.customer_value_view(spark, small_dir).collect()}
    assert set(view) == {r[0] for r in jobs.load(spark, small_dir)["customers"].select("customer_id").distinct().collect()}
    churn = {r["customer_id"]: r["churn_probability"] for r in jobs.churn_predictions(spark, small_dir).collect()}
    assert {c: r["churn_probability"] for c, r in view.items() if r["churn_probability"] is not None} == churn
    segment = {r["customer_id"]: r["segment_name"] for r in jobs.segmentation_run(spark, small_dir).collect()}
    assert {c: r["customer_segment"] for c, r in view.items() if r["customer_segment"]} == segment


def test_value_view_revenue_before_the_cutoff(spark, small_dir):
    from tests.conftest import duck_for

    spent = duck_for(small_dir).execute(FACT_LINES_SQL + """
        SELECT customer_id, sum(total_value) FROM fact WHERE purchase_time < TIMESTAMP '2024-01-01' GROUP BY 1""").fetchall()
    view = jobs.customer_value_view(spark, small_dir).select("customer_id", "current_clv").collect()
    assert {r[0]: r[1] for r in view if r[1] is not None} == {c: v for c, v in spent if v is not None}


def test_composed_and_decomposed_names_agree(spark):
    names = ["한국 Lê", unicodedata.normalize("NFD", "한국 Lê"), "が", None, "Zoë", "ß"]
    found = [r[0] for r in spark.createDataFrame([(n,) for n in names], "name string").select(fold_accents("name")).collect()]
    assert found[0] == found[1] == unicodedata.normalize("NFD", "한국") + " Le" and found[3:] == [None, "Zoe", "ß"]
