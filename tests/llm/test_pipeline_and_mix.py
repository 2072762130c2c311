"""The stages of the pipeline one after the other, and a mix that doesn't depend on partitions; made-up texts."""

import os
import random

import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tillwatch.llm import source_mix
from tillwatch.llm.exact_dedup import drop_copies
from tillwatch.llm.near_dedup import drop_near_copies


SYLLABLES = "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea".split()


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)) + "."


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(2)
    texts = [prose(rng, 120) for _ in range(60)]
    copies, near = texts[:5], [t + " more" for t in texts[5:10]]
    rows = [(i, t, "en", "abc"[i % 3], len(t)) for i, t in enumerate(texts + copies + near + ["too short", "same words " * 100, ""])] + [(99, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept, now = [], docs
    for _, stage in corpus_pipeline.STAGES:
        now = corpus_pipeline.stored(stage(spark, now, str(tmp_path)))
        kept.append({r.doc_id for r in now.select("doc_id").collect()})
        if stage is not corpus_pipeline.piece_ids:
            assert now.columns == docs.columns
    assert kept[0] == set(range(70)) and kept[1] == set(range(60)) | set(range(65, 70)) and kept[2] == set(range(60))
    assert kept[3] <= kept[2] and kept[4] == kept[3]
    ids = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert set(ids) == kept[4] and all(own == model.encode(texts[i]) for i, own in ids.items())
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_the_mix_does_not_depend_on_partitions(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, prose(rng, rng.randint(1, 300)), "abcd"[min(3, i % 9)]) for i in range(500)] + [(7, "made up", "a")] * 3, "doc_id long, text string, source string")
    mixes = [sorted(map(tuple, source_mix.document_shares(docs.repartition(n)).collect())) for n in (2, 5, 12)]
    assert mixes[0] == mixes[1] == mixes[2]


def test_columns_with_names_that_operators_use(spark):
    rng = random.Random(4)
    names = ["id", "_id", "times", "time", "_times", "kept_id", "_kept_id", "kept_digest", "_kept_digest", "node", "source_rank"]
    docs = spark.createDataFrame([(i, prose(rng, 60), "a") for i in range(9)], "doc_id long, text string, source string").select("*", *[F.lit(1).alias(n) for n in names])
    for keep in (source_mix.mix_documents, drop_copies, drop_near_copies):
        assert keep(docs).columns == docs.columns and keep(docs).count() == 9
