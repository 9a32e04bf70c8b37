"""Feed readers on small files written by the test (all values are made up for the test)."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from bankflow import constants as K
from bankflow.plans import profiling
from bankflow.sources import feeds as S
from bankflow.sources.transactions import parse_lines, scan_view


def test_csv_values_survive_as_delivered(spark, scratch):
    header = ",".join(K.CUSTOMER_FIELDS)
    rows = [
        ' c1 ,***1234,  Zoë ,Ndlovu,1990-01-01,m,  W. Cape,LOW,MASS, 7 ,VERIFIED,HL|SA',
        'c2,***0001,"Smith, Jr",,22/03/1985,F,GP,HIGH,PRIVATE,5.5,pending,',
        '   ,***0002,\tTab,X,-86400,NB,KZN,MIDDLE,MASS,,FAILED,CA',
    ]
    folder = os.path.join(scratch, "customers")
    os.makedirs(folder)
    with open(os.path.join(folder, "customers_20250101_0000.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\n" + "\n".join(rows) + "\n")
    got = sorted(S.read_customer_csv(spark, folder).collect(), key=lambda r: r["id_number"])
    assert [r["customer_id"] for r in got] == ["c2", "   ", " c1 "]
    assert got[2]["first_name"] == "  Zoë " and got[2]["province"] == "  W. Cape" and got[2]["risk_score"] == " 7 "
    assert got[0]["first_name"] == "Smith, Jr" and got[0]["last_name"] is None and got[0]["product_flags"] is None
    assert got[1]["first_name"] == "\tTab"
    assert {r["source_file"] for r in got} == {"customers_20250101_0000.csv"}


LINES = [
    '{"transaction_id": " t1 ", "account_id": "a1", "transaction_date": "2025-01-02", "amount": 10.5, "currency": "ZAR"}',
    '{"transaction_id": "t2", "account_id": "a1", "transaction_date": 1735776000, "amount": "10.50", "currency": 710,'
    ' "merchant_subcategory": null}',
    '{"transaction_id": "t3", "amount": "R10", "merchant_subcategory": "Cafe", "location": {"province": "GP"}}',
    '{"transaction_id": "t4", "amount": true, "location": null}',
    '{"transaction_id": "t5", "amount": 1.0',
    '[1, 2]',
    '',
    '   ',
]


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_json_lines_keep_token_types(spark, scratch):
    folder = os.path.join(scratch, "txn")
    write_lines(folder, "transactions_20250101_0000.jsonl", LINES)
    lines = S.read_lines(spark, folder)
    assert lines.count() == 6
    rows = {r["transaction_id"]: r for r in scan_view(parse_lines(lines)).collect() if not r["malformed"]}
    assert set(rows) == {" t1 ", "t2", "t3", "t4"}
    assert rows[" t1 "]["amount"] == Decimal("10.50") and rows[" t1 "]["amount_quoted"] is False
    assert rows["t2"]["amount"] == Decimal("10.50") and rows["t2"]["amount_quoted"] is True
    assert rows["t2"]["date_raw"] == "1735776000" and rows["t2"]["currency_raw"] == "710"
    assert rows["t3"]["amount"] is None and rows["t3"]["amount_quoted"] is True
    assert rows["t3"]["merchant_subcategory"] == "Cafe" and rows["t3"]["location_province"] == "GP"
    assert rows["t4"]["amount"] is None and rows["t4"]["amount_quoted"] is None
    malformed = scan_view(parse_lines(lines)).filter("malformed")
    assert malformed.count() == 2
    assert malformed.filter(F.col("transaction_id").isNotNull()).count() == 0


def test_schema_drift_per_file(spark, scratch):
    folder = os.path.join(scratch, "drift")
    write_lines(folder, "transactions_20240101_0000.jsonl", [
        '{"transaction_id": "o1", "amount": 1.0}', '{"transaction_id": "o2", "amount": 2.0}', 'not json'])
    write_lines(folder, "transactions_20250101_0001.jsonl", [
        '{"transaction_id": "n1", "merchant_subcategory": null}', '{"transaction_id": "n2", "merchant_subcategory": "x"}'])
    lines = S.read_lines(spark, folder).groupBy("source_file", "line").agg(F.count("*").alias("copies"))
    out = {r["source_file"]: tuple(r)[1:] for r in profiling.schema_drift(parse_lines(lines, keep=("copies",))).collect()}
    assert out == {"transactions_20240101_0000.jsonl": (3, 0, 0, "v1"), "transactions_20250101_0001.jsonl": (2, 2, 1, "v2")}


def test_quotes_inside_quotes_stay_in_their_column(spark, scratch):
    from bankflow import constants as K
    from bankflow.sources.feeds import read_customer_csv

    # Made up for the test: a name that holds quotes and a comma.
    values = ["c1", "id", '"Ann ""Nan"", A"', *["x"] * (len(K.CUSTOMER_FIELDS) - 3)]
    with open(f"{scratch}/customers_20240101_0001.csv", "w") as f:
        f.write(",".join(K.CUSTOMER_FIELDS) + "\n" + ",".join(values) + "\n")
    row = read_customer_csv(spark, scratch).first()
    assert (row[2], row[3], row[len(K.CUSTOMER_FIELDS) - 1]) == ('Ann "Nan", A', "x", "x")
