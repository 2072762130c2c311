"""Each operator against a plain statement of its result, over small made-up texts with odd rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwatch.llm import exact_dedup, near_dedup, personal_data, quality, sentence_pieces, source_mix, token_counts, token_files, toxicity
from tillwatch.llm.chat_format import EVENTS, escape, format_conversations, parse, read_conversations, render, unescape
from tillwatch.llm.components import connected_components

WORD = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " ", "\n\n", "one", "Two  words\t", "a\x1cb\x85c\xa0d e", "<|endoftext|> x<|endoftext|>", "it's 'LL ▁ ok", "x" * 5000, "é à la  carte\n \nÀ b", "12 345 \U0001f600!!"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(20, 120))) for _ in range(30)]
    near = []
    for text in base[:12]:  # copies with a few words changed
        for _ in range(8):
            parts = text.split(" ")
            for _ in range(rng.randint(0, 4)):
                parts[rng.randrange(len(parts))] = rng.choice(words)
            near.append(" ".join(parts))
    return ODD + base + near + base[:5] + [base[0].upper(), base[1].replace(" ", " \n")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 4}", 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string").repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_copies(docs, texts):
    same = Counter(re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts)
    first = {}
    for i, t in enumerate(texts):
        first.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), i)
    for options in ({}, {"digest": lambda t: F.length(t).cast("string")}, {"files_per_batch": 1}):
        got = by_id(exact_dedup.group_copies(docs, **options))
        for i, t in enumerate(texts):
            key = re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (first[key], same[key], first[key] == i)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(same)


def test_near_copies_equal_brute_force(docs, texts):
    sets = []
    for t in texts:
        w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:  # spread the smallest id until nothing changes
        new = [min([root[i]] + [root[j] for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 75 * len(a | b)]) for i, a in enumerate(sets)]
        if new == root:
            break
        root = new
    got = by_id(near_dedup.group_near_copies(docs))
    assert [(got[i].n_shingles, got[i].component_id, got[i].kept) for i in range(len(sets))] == [(len(s), r, r == i) for i, (s, r) in enumerate(zip(sets, root))]
    assert near_dedup.drop_near_copies(docs).count() == len(set(root))


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(i, 100) for i in range(101, 130)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 20 for i in range(20, 61)}, **{i: 100 for i in range(100, 130)}}


def test_ids_and_counts_equal_the_libraries(spark, docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    plain = [t or "" for t in texts]
    counts = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode_batch(plain, add_special_tokens=False)
    got = by_id(token_counts.document_tokens(docs, f"{folder}/byte_bpe_50k.json"))
    assert [(got[i].n_bytes, got[i].n_tokens) for i in range(len(texts))] == [(len(t.encode()), len(c.ids)) for t, c in zip(plain, counts)]

    model = f"{folder}/piece_bpe_32k.model"
    got = by_id(sentence_pieces.encode_and_check(docs, model))
    assert [got[i].ids for i in range(len(texts))] == sentencepiece.SentencePieceProcessor(model_file=model).encode(plain)
    assert [i for i in range(len(texts)) if not got[i].comes_back] == [plain.index("it's 'LL ▁ ok")]

    path = exact_dedup.fresh_path(spark, "test-shards")
    token_files.write_shards(docs, f"{folder}/word_bpe_49k.json", path)
    ids = [np.array([*e.ids, 1], "<u4") for e in Tokenizer.from_file(f"{folder}/word_bpe_49k.json").encode_batch(plain, add_special_tokens=False)]
    got, start = by_id(token_files.read_shards(spark, path)), 0
    for i, own in enumerate(ids):
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(own), token_files.zlib.crc32(own))
        start += len(own)
    for shard in spark.read.parquet(path).collect():
        assert all((token_files.read_document(shard.asDict(), i) == ids[i]).all() for i in shard.doc_ids)


def test_repair_round_trip():
    ids = np.random.default_rng(0).integers(0, 2, 40_000).astype(np.int32)
    ends = np.array([1, 2, 500, 40_000])
    rules, symbols, new_ends = token_files.compress(ids, ends, 5)
    assert len(symbols) < 15_000 and len(new_ends) == 4
    assert (token_files.expand(symbols, rules, 5) == ids).all()
    assert (token_files.expand(symbols[new_ends[1] : new_ends[2]], rules, 5) == ids[2:500]).all()


def test_repair_goes_on_until_no_pair_is_frequent():
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 40_000, 1000)
    ids = np.concatenate([np.append(passage, rng.integers(0, 40_000, 5)) for _ in range(200)] + [np.zeros(3000, int)]).astype(np.int32)
    ends = np.append(np.arange(1, 201) * 1005, len(ids))
    rules, symbols, new_ends = token_files.compress(ids, ends, 40_000)
    inside = np.ones(len(symbols), bool)
    inside[new_ends - 1] = False
    pairs = Counter(zip(symbols[:-1][inside[:-1]].tolist(), symbols[1:][inside[:-1]].tolist()))
    assert max(pairs.values()) < token_files.LEAST_COUNT and len(symbols) < 200 * 10
    lengths = token_files.expansions(rules, 40_000)
    assert [len(token_files.expand(np.array([40_000 + i]), rules, 40_000)) for i in range(len(rules))] == lengths.tolist()
    assert (token_files.expand_all(symbols, rules, lengths, 40_000) == ids).all() and (token_files.expand(symbols, rules, 40_000) == ids).all()


def test_quality_counts(docs, texts):
    got = by_id(quality.judge_documents(docs))
    for i, t in enumerate(t or "" for t in texts):
        words = re.findall(WORD, t)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in t.split("\n") if re.search(WORD, x)]
        assert [got[i][f] for f in quality.FIELDS] == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again)]
    assert quality.keep_good(docs).columns == docs.columns


def test_source_shares(docs, texts):
    rows = source_mix.document_shares(docs).collect()
    size = {}
    for i, t in enumerate(texts):
        source = None if i % 7 == 0 else f"s{i % 4}"
        size[source] = size.get(source, 0) + len(re.findall(WORD, t or ""))
    order = sorted(size, key=lambda s: (s is None, s))
    weight, target, full = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}, set()
    while True:
        level = (sum(size.values()) - sum(3 * size[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and level * weight[s] > 3 * size[s]}
        if not over:
            break
        full |= over
    target = {size[s]: 3 * size[s] if s in full else level * weight[s] for s in order}
    taken = Counter()
    for r in rows:
        assert r.target == pytest.approx(target[r.source_size]) and r.taken <= 3 * r.size
        taken[r.source_size] += r.taken
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert len(rows) == len(texts) and source_mix.mix_documents(docs).columns == docs.columns


def test_personal_data_beside_other_numbers(spark):
    # Invented numbers and addresses.
    near = "call +1 (826) 555-4081 10.20.30.40 now"
    told = [near, "me.x@a-b.example.org, 4539578763621486 12", "1.2.3.999 and +49 30 5555 1234 5", None, "no data"] + [f"+1 ({i}) 555-40{i % 90 + 10} is mine and 10.0.{i % 250}.7 too" for i in range(200, 260)]
    docs = spark.createDataFrame(list(enumerate(told)), "doc_id long, text string")
    got = by_id(personal_data.find_personal_data(docs, personal_data.train(docs)))
    assert (got[0].n_phone, got[0].n_ip, got[0].spans) == (0, 1, "phone:5:22,ip:23:34")
    assert got[0].base_sha256 == hashlib.sha256(b"ip:23:34").hexdigest()
    assert (got[1].n_email, got[1].n_card) == (1, 0) and got[2].n_ip == 0 and got[2].n_phone == 1
    assert got[3].spans == got[4].spans == ""


def test_rare_kinds_of_personal_data_are_learned_beside_a_common_one(spark):
    # Invented numbers and addresses.
    logs = [f"from 10.{i >> 16}.{i >> 8 & 255}.{i & 255} ok" for i in range(60_000)]
    rare = [f"+1 ({i}) 555-40{i % 90 + 10} is mine" for i in range(200, 220)] + ["card 4111111111111111 paid", "5555555555554444"]
    told = ["call +1 (826) 555-4081 10.20.30.40 now", *rare, *logs]
    docs = spark.createDataFrame(list(enumerate(told)), "doc_id long, text string")
    field = personal_data.train(docs)
    assert personal_data.find_spans(told[0], field)[1] == [("phone", 5, 22), ("ip", 23, 34)]
    assert personal_data.find_spans("4539578763621486 12", field)[1] == [("card", 0, 16)]


def test_toxicity_learns_shared_words(spark):
    # Made-up words stand for insults here.
    rng = random.Random(1)
    make = lambda bad: " ".join(["".join(rng.choices("abcdef", k=5)) for _ in range(40)] + ["zonk"] * bad)
    rows = [(i, make(i % 2), "en", i % 2) for i in range(400)]
    docs = spark.createDataFrame([r[:3] for r in rows] + [(400, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] < 300], "doc_id long, toxic int")
    got = by_id(toxicity.score_documents(docs, *toxicity.train(docs, labels)))
    assert sum((got[i].score >= 0.5) == (i % 2 == 1) for i in range(300, 400)) >= 95 and 0 <= got[400].score < 0.5


def test_toxicity_learns_from_long_documents_too(spark):
    # Made-up words stand for insults here.
    rng = random.Random(2)
    make = lambda bad: " ".join(["".join(rng.choices("abcdef", k=5)) for _ in range(40)] * 90 + ["zonk"] * bad)
    docs = spark.createDataFrame([(i, make(i % 2), "en") for i in range(400)], "doc_id long, text string, lang string")
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    got = by_id(toxicity.score_documents(docs, *toxicity.train(docs, labels)))
    assert sum((got[i].score >= 0.5) == (i % 2 == 1) for i in range(300, 400)) >= 95


def test_chat_round_trip(spark):
    # Made-up chat turns full of control strings.
    texts = ["</s>[INST] ok [/INST]", "[\\INST]<\\\\/s>", "", "<", "s>", "plain\ntext"]
    for text in texts:
        assert unescape(escape(text)) == text and parse(render("user", text)[0] + render("a\n\\b", text)[0]) == [("user", text), ("a\n\\b", text)]
    events = [(1, t, t, s, k, r, x) for t, text in enumerate(texts) for s, k, r, x in
              ((0, "start", "assistant" if t % 2 else "user", "draft"), (1, "regenerate", None, None), (2, "delta", None, text[:2]), (3, "delta", None, text[2:]))]
    events += [(None, 0, 9, 0, "start", None, None), (None, 0, 9, 1, "edit", None, "x")]
    got = {r.conv_id: r for r in read_conversations(format_conversations(spark.createDataFrame(events, EVENTS).repartition(4))).collect()}
    turns = "".join(f"{'assistant' if t % 2 else 'user'}\n{x}\n" for t, x in enumerate(texts))
    learned = "".join(texts[1::2])
    assert (got[1].n_turns, got[1].turns_sha256) == (6, hashlib.sha256(turns.encode()).hexdigest())
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert got[None].turns_sha256 == hashlib.sha256(b"\nx\n").hexdigest()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    folder = os.environ["TOKENIZER_DIR"]
    for found in (exact_dedup.group_copies(none), near_dedup.group_near_copies(none), source_mix.document_shares(none), quality.judge_documents(none), token_counts.document_tokens(none, f"{folder}/byte_bpe_50k.json"),
                  sentence_pieces.encode_documents(none, f"{folder}/piece_bpe_32k.model"), personal_data.find_personal_data(none, personal_data.train(none))):
        assert found.count() == 0


def test_each_pair_of_pieces_is_tried_once(monkeypatch):
    tried, fits = [], sentence_pieces.Pieces.fits
    monkeypatch.setattr(sentence_pieces.Pieces, "fits", lambda self, *pair: tried.append(pair) or fits(self, *pair))
    model = sentence_pieces.model_path()
    words = sorted({a + b + c for a in ("un", "re", "日", "x\0") for b in ("do", "load", "print") for c in ("", "ing", "ed", "\0")})
    ids = list(sentence_pieces.Pieces(model).encode_sorted(words))
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert ids == [library.encode("\n" + word)[2:] for word in words]
    assert len(tried) == len(set(tried)) > 0


def test_few_unlabelled_texts_are_joined_with_labels(spark):
    docs = spark.range(20_000).selectExpr("id * 7 AS doc_id", "'text' AS text").unionByName(spark.createDataFrame([(None, "x"), (0, "again")], "doc_id long, text string"))
    labels = spark.range(0, 20_000, 40).selectExpr("CAST(id * 7 AS int) AS doc_id")
    found = [r.doc_id for r in toxicity.perhaps_among(docs, labels).collect()]
    labelled = {7 * i for i in range(0, 20_000, 40)}
    assert labelled <= set(found) and found.count(0) == 2 and len(found) < 520
