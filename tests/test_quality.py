"""Quality checks against DuckDB oracles, and name standardisation against Python."""

from __future__ import annotations

import unicodedata

import pytest

from martlake import jobs
from martlake.operators import quality as q
from tests.compare import assert_same_rows

CASES = [
    (jobs.quality_report, q.QUALITY_REPORT_SQL),
    (jobs.quality_revenue_summary, q.QUALITY_REVENUE_SUMMARY_SQL),
    (jobs.quality_ascii_names, q.QUALITY_ASCII_NAMES_SQL),
    (jobs.quality_contact_formats, q.QUALITY_CONTACT_FORMATS_SQL),
    (jobs.constraint_violations, q.CONSTRAINT_VIOLATIONS_SQL),
    (jobs.foreign_key_orphans, q.FOREIGN_KEY_ORPHANS_SQL),
    (jobs.raw_extract, q.RAW_EXTRACT_SQL),
    (jobs.installments_per_order, q.INSTALLMENTS_PER_ORDER_SQL),
    (jobs.review_times_parse, q.REVIEW_TIMES_PARSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def python_standardize(name: str) -> str:
    nfd = unicodedata.normalize("NFD", name)
    kept = "".join(ch for ch in nfd if not 0x300 <= ord(ch) <= 0x36F)
    kept = kept.replace("Đ", "D").replace("đ", "d")
    words = " ".join(kept.split()).split(" ")
    return " ".join(w[:1].upper() + w[1:].lower() for w in words)


def test_standardize_names_matches_python(spark, sf_dir):
    rows = jobs.standardize_names(spark, sf_dir).collect()
    assert rows
    for r in rows:
        assert r["standardized_name"] == unicodedata.normalize("NFC", python_standardize(r["raw_name"])) or \
            r["standardized_name"] == python_standardize(r["raw_name"]), r


def test_standardize_edge_cases(spark):
    from pyspark.sql import functions as F

    from martlake.functions import standardize_name

    decomposed = unicodedata.normalize("NFD", "Trần Lệ")
    data = [("Nguyễn Văn Đức",), (decomposed,), ("Straße Øre",), ("  mẠc   bẢo\thuệ ",), ("",), (None,)]
    df = spark.createDataFrame(data, "n string")
    out = [r[0] for r in df.select(standardize_name("n")).collect()]
    assert out == ["Nguyen Van Duc", "Tran Le", "Straße Øre", "Mac Bao Hue", "", None]
    twice = df.select(standardize_name(standardize_name(F.col("n")))).collect()
    assert [r[0] for r in twice] == out
