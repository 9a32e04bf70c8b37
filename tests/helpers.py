import datetime as dt
from decimal import Decimal

import duckdb

FEED_VIEWS = {"cust_feed": "cust_feed", "acct_feed": "acct_feed", "txn_feed": "txn_feed", "stream_feed": "stream_feed",
              "dq_rules": "dq_rules"}


def norm(v):
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01")) if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows(seq):
    return sorted((tuple(norm(x) for x in r) for r in seq), key=repr)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for view, table in FEED_VIEWS.items():
        con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return rows(con.execute(sql).fetchall())


def spark_rows(df):
    return rows(df.collect())
