"""Running totals and what is built on them, against plain NumPy, at several partition counts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from playerlytics.operators import evaluation, ordered, preprocess
from tests.conftest import data_root


@pytest.fixture(params=[(4, "true"), (8, "false"), (64, "false")], ids=str)
def partitions(spark, request):
    names = ("spark.sql.shuffle.partitions", "spark.sql.exchange.reuse")
    before = [spark.conf.get(n) for n in names]
    for n, v in zip(names, request.param):
        spark.conf.set(n, v)
    yield request.param[0]
    for n, v in zip(names, before):
        spark.conf.set(n, v)


@pytest.fixture(scope="module")
def predictions(spark):
    """Stored scores at the largest scale, with labels drawn from a hash of the id."""
    table = spark.read.parquet(os.path.join(data_root(), "sf0.1", "predictions.parquet"))
    chance = F.pmod(F.xxhash64("prediction_id"), F.lit(1000)) / 1000
    return table.select("prediction_id", "churn_probability", (chance < F.col("churn_probability")).cast("int").alias("is_churned"))


def test_auc_is_the_share_of_ordered_pairs(predictions, partitions):
    rows = predictions.toPandas()
    ranks = rows["churn_probability"].rank().to_numpy()
    pos = (rows["is_churned"] == 1).to_numpy()
    n, m = pos.sum(), (~pos).sum()
    want = (ranks[pos].sum() - n * (n + 1) / 2) / (n * m)
    assert evaluation.roc_auc(predictions).first()["auc"] == pytest.approx(want, abs=1e-12)


def test_quantiles(predictions, partitions):
    got = ordered.exact_quantiles(predictions, ["churn_probability"], [0.1, 0.5, 0.999], names=["a", "b", "c"]).first()
    want = np.quantile(predictions.toPandas()["churn_probability"].dropna(), [0.1, 0.5, 0.999])
    assert [got["a"], got["b"], got["c"]] == pytest.approx(list(want))


def test_split_sizes_and_stability(predictions, partitions):
    players = predictions.withColumnRenamed("prediction_id", "player_id")
    sizes = {r["is_churned"]: r["count"] for r in players.groupBy("is_churned").count().collect()}
    split = preprocess.stratified_split(players)
    got = {(r["is_churned"], r["split"]): r["count"] for r in split.groupBy("is_churned", "split").count().collect()}
    for label, n in sizes.items():
        assert abs(got[label, "test"] - round(0.2 * n)) <= 1 and abs(got[label, "validation"] - round(0.2 * n)) <= 1
    digest = split.agg(F.sum(F.xxhash64("player_id", "split").cast("decimal(38,0)"))).first()[0]
    assert digest == _digests.setdefault("split", digest)


_digests: dict = {}


def test_baseline_is_the_first_part(spark, predictions, partitions):
    """A third of all rows share one time, so the cut may fall among equal times."""
    time = F.when(F.col("prediction_id") % 3 == 0, 5).otherwise(F.pmod(F.xxhash64("prediction_id"), F.lit(11)))
    rows = predictions.select(F.col("prediction_id").alias("player_id"), F.timestamp_seconds(time).alias("updated_at"))
    got = preprocess.baseline_split(rows).join(rows, "player_id").toPandas().sort_values(["updated_at", "player_id"])
    cut = int(len(got) * 0.7)
    assert (got["period"].to_numpy() == np.where(np.arange(len(got)) < cut, "baseline", "current")).all()


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_with_groups_and_missing_values(spark, partitions, descending):
    rows = [(g, None if v == 0 else float("nan") if v == 99 else float(v), v + 1) for g in "ab" for v in range(100)]
    out = ordered.running_totals(spark.createDataFrame(rows, "g string, v double, n long"), ["g"], "v", ["n"], descending)
    got = sorted((r["g"], r["n"], r["cum_n"]) for r in out.collect())
    total = lambda n: sum(range(n, 101)) if descending else sum(range(1, n + 1))
    assert got == [(g, n, total(n)) for g in "ab" for n in range(1, 101)]


def test_ranges_are_numbered_by_binary_search(spark):
    """Numbers rise with the values, NULL is in the first range, and the search takes a few steps instead of one for each range."""
    values = [(k * 37 % 1000, k) for k in range(1000)] + [(None, 0)]
    df = spark.createDataFrame(values, "v long, k long").withColumn("o", F.struct("v", "k"))
    for order in ("v", "o"):
        number = ordered.range_number(df, order, 40)
        found = df.select("v", number.alias("n")).orderBy("v").collect()
        assert found[0].n == 0 and [x.n for x in found] == sorted(x.n for x in found) and {x.n for x in found} == set(range(40))
        plan = df.select(number.alias("n"))._jdf.queryExecution().optimizedPlan().toString()
        assert "aggregate([32,16,8,4,2,1]" in plan and "filter(" not in plan


def test_values_are_computed_once(spark):
    """Running totals read the counts several times, but not what was counted."""
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch.assign(y=batch["x"] % 2)

    rows = spark.range(100).selectExpr("cast(id as double) as x").mapInPandas(count, "x double, y double")
    assert ordered.exact_quantiles(rows, ["x"], [0.5], names=["half"]).first()["half"] == 49.5
    assert computed.value == 100
    assert evaluation.roc_auc(rows, "y", "x").first()["auc"] == 0.51
    assert computed.value == 200


@pytest.mark.parametrize("ranges", [1, 2, 5, 8, 200])
def test_ranges_of_hashes_are_even_and_in_order(spark, ranges):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("h")).withColumn("k", ordered.hash_range(F.col("h"), ranges))
    found = rows.groupBy("k").agg(F.min("h").alias("low"), F.max("h").alias("high"), F.count("*").alias("n")).orderBy("k").collect()
    assert ranges <= len(found) < 2 * ranges + 1
    assert all(a["high"] < b["low"] for a, b in zip(found, found[1:]))
    assert max(x["n"] for x in found) < 2 * 20_000 / len(found)
