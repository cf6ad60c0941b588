"""Generated customers and sellers: shapes, shares and partition independence."""

from __future__ import annotations

import re

from martlake import jobs
from martlake.sources.raw import read_table
from martlake import schemas


def test_generate_sellers_and_csv_round_trip(spark, sf_dir, tmp_path):
    df = jobs.generate_sellers(spark, sf_dir)
    rows = df.collect()
    assert len(rows) == 500 and rows[0]["seller_id"] == "seller_001" and rows[-1]["seller_id"] == "seller_500"
    assert all(re.fullmatch(r"[1-9]\d{5}", r["seller_zip_code_prefix"]) for r in rows)
    out = str(tmp_path / "sellers")
    df.write.mode("overwrite").option("header", True).csv(out)
    back = read_table(spark, out, schemas.SELLERS, fmt="csv")
    assert sorted(back.collect()) == sorted(rows)
