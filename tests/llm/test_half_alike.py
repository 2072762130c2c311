"""Texts that share a template but are no copies of each other, beside some that are; made-up texts."""

import random

from pyspark.sql import functions as F

from tillwatch.llm import near_dedup, set_links


def test_texts_with_one_template_are_not_compared_with_each_other(spark, monkeypatch):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(5000)]
    some = lambda n: " ".join(rng.choices(words, k=n))
    template = some(80)
    texts = [f"{template} {some(50)}" for _ in range(5000)]
    copies = [f"{texts[i]} {some(3)}" for i in range(0, 5000, 100)]
    docs = spark.createDataFrame(list(enumerate(texts + copies)), "doc_id long, text string")
    compared, block_links = [], set_links.block_links

    def counted(members, *rest):
        sizes = members.groupBy("leader").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("near")).alias("far")).where("n > 1")
        compared.append(sizes.agg(F.coalesce(F.sum(F.col("n") * F.col("far")), F.lit(0))).first()[0])
        return block_links(members, *rest)

    monkeypatch.setattr(set_links, "block_links", counted)
    got = {r.doc_id: r.component_id for r in near_dedup.group_near_copies(docs).collect()}
    assert got == {i: i if i < 5000 else (i - 5000) * 100 for i in range(5050)}
    assert sum(compared) < 5050**2 / 1000


def test_texts_of_several_megabytes(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(50_000)]
    long = rng.choices(words, k=400_000)
    other = long[:200_000] + rng.choices(words, k=200_000)
    texts = [" ".join(x) for x in (long, long[5000:], other, other[:-9000], long[:150_000])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.component_id for r in near_dedup.group_near_copies(docs).collect()) == [0, 0, 2, 2, 4]
