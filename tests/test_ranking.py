import random

import pytest
from pyspark.sql import functions as F

from tillwatch.functions import ranking
from tillwatch.functions.ranking import average_rank_percentile, count_values, exact_quantiles, with_running_totals
from tillwatch.operators import peers


def _long(spark, rows):
    return spark.createDataFrame(rows, "id long, g string, value double")


@pytest.fixture
def many_ranges(spark):
    """Small tables keep all their value ranges, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ties_take_their_average_rank(spark):
    df = _long(spark, [(1, "a", 1.0), (2, "a", 2.0), (3, "a", 2.0), (4, "a", 3.0), (5, "a", None), (6, None, 1.0)])
    got = {r["id"]: r["percentile"] for r in average_rank_percentile(df, ["g"]).collect()}
    assert got == {1: 0.25, 2: 0.625, 3: 0.625, 4: 1.0, 5: None, 6: None}


@pytest.mark.parametrize("rows_of_a_part, most_common", [(200_000, 10_000), (100, 10_000), (20, 2)])
def test_ranks_over_many_ranges_equal_brute_force(spark, many_ranges, monkeypatch, rows_of_a_part, most_common):
    monkeypatch.setattr(ranking, "ROWS_OF_A_PART", rows_of_a_part)
    monkeypatch.setattr(ranking, "MOST_COMMON", most_common)
    rnd = random.Random(7)
    rows = [(i, "hot", float(rnd.choice([0, 0, 0, rnd.randint(-40, 40)]))) for i in range(2000)]
    rows += [(10_000 + i, "cold", float(rnd.randint(0, 5))) for i in range(50)] + [(20_000, "hot", None)]
    got = {r["id"]: r["percentile"] for r in average_rank_percentile(_long(spark, rows), ["g"]).collect()}
    assert len(got) == len(rows)
    for i, g, v in rows:
        if v is None:
            assert got[i] is None
            continue
        peers = [w for _, h, w in rows if h == g and w is not None]
        rank = sum(w < v for w in peers) + (peers.count(v) + 1) / 2
        assert abs(got[i] - rank / len(peers)) < 1e-12


def test_no_task_holds_all_ties_or_a_whole_group(spark, many_ranges):
    rows = spark.range(40_000).select(F.when(F.col("id") % 10 > 0, 0.0).otherwise(F.col("id") / 7).alias("value"))
    counts = rows.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    assert counts.count() == 4_000
    ranged = counts.repartitionByRange("value").groupBy(F.spark_partition_id()).count().collect()
    assert len(ranged) > 1 and max(r["count"] for r in ranged) < 2_000
    sums = {r["value"]: r for r in with_running_totals(counts, [], "value", ["n"]).collect()}
    assert sums[0.0]["n_below"] == 0 and {r["n_total"] for r in sums.values()} == {40_000}
    below = 0
    for value in sorted(sums):
        assert sums[value]["n_below"] == below
        below += sums[value]["n"]


def test_no_task_looks_up_all_ties_or_all_missing_values(spark, many_ranges, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_OF_A_PART", 500)
    value = F.when(F.col("id") % 10 < 5, 0.0).when(F.col("id") % 10 < 9, None).otherwise(F.col("id") / 7)
    rows = spark.range(40_000).select("id", F.lit("g").alias("g"), value.alias("value"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = average_rank_percentile(rows, ["g"]).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(r["count"] for r in tasks) == 40_000 and max(r["count"] for r in tasks) < 12_000


def test_store_percentiles_average_n_plus_one_over_2n(spark):
    rnd = random.Random(3)
    rows = [(i, "s", float(rnd.random())) for i in range(101)]
    out = average_rank_percentile(_long(spark, rows), ["g"]).agg(F.avg("percentile")).first()[0]
    assert abs(out - 102 / 202) < 1e-12


def test_quantiles_interpolate_linearly(spark):
    df = _long(spark, [(i, "m", v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 100.0])])
    q = exact_quantiles(count_values(df, ["g"]), "g", [0.25, 0.75]).first()
    assert (q["q0"], q["q1"]) == (2.0, 4.0)


def test_quantiles_over_many_ranges_equal_the_exact_aggregate(spark, many_ranges):
    rnd = random.Random(11)
    rows = [(i, g, max(0.0, float(rnd.randint(-300, 500))) / 7) for g in ("x", "y") for i in range(3999)]
    df = _long(spark, rows)
    probs = [0.1, 0.25, 0.5, 0.75, 1.0]
    exact = {r["g"]: r["q"] for r in df.groupBy("g").agg(F.percentile("value", probs).alias("q")).collect()}
    for r in exact_quantiles(count_values(df, ["g"]), "g", probs).collect():
        assert all(abs(r[f"q{i}"] - q) < 1e-9 for i, q in enumerate(exact[r["g"]]))


def test_large_and_small_stores_are_ranked_alike(spark, monkeypatch):
    # Ties, missing values, rows without a store, and one store that is larger than the other.
    rows = [(i, "2024-01", 1 if i < 9 else 2 if i < 12 else None, None if i % 5 == 4 else float(i % 4)) for i in range(14)]
    features = spark.createDataFrame(rows, "employee_id long, year_month string, store_id long, refund_rate double")
    expected = {}
    for employee, _, store, value in rows:
        peers_of = [v for _, _, s, v in rows if s == store and v is not None]
        below, equal = sum(v < value for v in peers_of) if value is not None else 0, peers_of.count(value)
        expected[employee] = None if store is None or value is None else (2 * below + equal + 1) / (2 * len(peers_of))
    for limit in (100, 5, 1):
        monkeypatch.setattr(peers, "ROWS_OF_A_STORE", limit)
        got = peers.with_store_percentiles(features, ["refund_rate"])
        assert got.columns == [*features.columns, "refund_rate_percentile"]
        assert {r["employee_id"]: r["refund_rate_percentile"] for r in got.collect()} == pytest.approx(expected)
