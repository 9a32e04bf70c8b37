import pytest

from bankflow.operators import membership


@pytest.mark.parametrize("words", [1, 1 << 18])
def test_rows_are_split_by_key_without_loss(spark, words):
    rows = [(i, f"text {i}") for i in range(500)] + [(7, "again"), (None, "no key")]
    df = spark.createDataFrame(rows, "id long, text string")
    keys = spark.createDataFrame([(i,) for i in range(0, 500, 7)] * 2, "id long")
    likely = {tuple(r) for r in membership.likely_among(df, keys, "id", words).collect()}
    assert {r for r in rows if r[0] is not None and r[0] % 7 == 0} <= likely <= set(rows)
    rest = sorted(tuple(r) for r in membership.not_among(df, keys, "id", words).fillna(-1).collect())
    assert rest == sorted((-1 if i is None else i, t) for i, t in rows if i is None or i % 7)


def test_only_likely_rows_move_between_tasks(spark):
    df = spark.range(100_000).selectExpr("id", "repeat(cast(id as string), 20) text")
    likely = membership.likely_among(df, spark.range(0, 100_000, 1000), "id")
    assert likely.count() < 1_000
    assert "text" not in "".join(line for line in likely._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hash" in line)
