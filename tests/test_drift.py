"""Reports on delivered files. The lines are made up for the tests."""
from bankflow import jobs


def test_a_file_of_blank_lines_is_listed(spark, small, scratch):
    for name in ("cust_feed", "acct_feed", "txn_feed", "stream_feed", "dq_rules"):
        df = spark.read.parquet(f"{small}/{name}.parquet").limit(5)
        if "line" in df.columns:
            df = df.unionByName(df.selectExpr(*[c if c not in ("line", "source_file") else f"'{' ' if c == 'line' else 'blank_20250101'}' {c}" for c in df.columns]))
        df.write.parquet(f"{scratch}/{name}.parquet")
    blank = [tuple(r) for r in jobs.file_manifest(spark, scratch).filter("source_file like 'blank%'").orderBy("feed").select("feed", "records", "malformed", "distinct_keys").collect()]
    assert blank == [("stream", 0, 0, 0), ("transactions", 0, 0, 0)]
    assert [tuple(r) for r in jobs.schema_drift(spark, scratch).filter("source_file like 'blank%'").collect()] == [("blank_20250101", 0, 0, 0, "v1")]
