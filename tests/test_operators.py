import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from controlscope.operators import first_per_key, global_rank, quality_profile


def test_global_rank_matches_row_number(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 20), rnd.choice(["a", "b", None])) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, score int, tag string").repartition(9)
    order = [F.col("score").desc(), F.col("tag").asc(), F.col("id").asc()]
    got = {r.id: r["rank"] for r in global_rank(df, order).collect()}
    want = {r.id: r.rn for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == want


def test_global_rank_of_empty_table(spark):
    df = spark.createDataFrame([], "id long")
    assert global_rank(df, [F.col("id")]).count() == 0


def test_first_per_key_with_hot_key(spark):
    rows = [(i, "hot" if i % 3 else f"k{i}", f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, key string, val string").repartition(8)
    got = {r.key: (r.id, r.val, r.n) for r in first_per_key(df, ["key"], "id", ["id", "val"], "n", 2).collect()}
    assert got == {"hot": (1, "v1", 2000)}


def test_quality_profile_keeps_zero_counts(spark):
    df = spark.createDataFrame([("a",), (None,)], "x string")
    out = [(r.column_name, r.issue, r.n) for r in quality_profile(
        df, [("x", "null", F.col("x").isNull()), ("x", "blank", F.col("x") == "")]).collect()]
    assert out == [("x", "null", 1), ("x", "blank", 0)]
