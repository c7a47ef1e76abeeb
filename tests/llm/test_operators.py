"""The corpus operators against plain versions over small texts made up for these tests."""

import collections
import os
import random
import re
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tagloom.llm import (byte_bpe, chat_format, decontamination, language_id, quality_rules, simhash, suffix_dedup,
                         token_counts, toxicity, url_filters)
from tagloom.llm.queries import tokenizer_file
from tagloom.session import ensure_checkpoint_dir, run_dir

WORDS = "the river was cold and old boats lay along it while people waited for news from a far town".split()


def made_texts(seed: int = 5) -> list[str | None]:
    pick = random.Random(seed)
    prose = lambda n: " ".join(pick.choice(WORDS) for _ in range(n))
    passage = prose(60)
    texts = [None, "", " \n\t", "a", "É", prose(3), prose(12) + " été", passage, passage, prose(30) + " " + passage + " end",
             "start\n" + passage + prose(20), "ab" * 400, "same line\n" * 30, prose(3000), "x" * 199, "x" * 201, "日本語 🎉 " * 40]
    near = prose(200).split(" ")
    return texts + [" ".join(near[:k] + ["changed"] + near[k + 1:]) for k in (10, 50, 120)] + [prose(80) for _ in range(8)]


@pytest.fixture(scope="module")
def docs(spark):
    ensure_checkpoint_dir(spark)
    rows = [(i, t, "clash") for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_text_statistics(docs):
    got = by_id(quality_rules.text_statistics(docs, ["doc_id"]))
    for i, text in enumerate(made_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        seen = collections.Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if seen[run] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(got[i][1:6]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                      len(lines) - len(set(lines)), len(covered))


def test_quality_rules_learn_a_threshold(spark):
    rows = [(i, " ".join(["word"] + [f"w{i}x{k}" + ("###" if i % 4 == 0 else "") for k in range(40)])) for i in range(400)]
    stats = quality_rules.text_statistics(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(1, None)], "doc_id long, quality int")
    kept = {i: r["kept"] for i, r in by_id(quality_rules.judge_quality(stats, labels)).items()}
    assert kept == {i: i % 4 > 0 for i in range(400)}
    assert quality_rules.judge_quality(stats.limit(0), labels).count() == 0
    assert all(r["kept"] for r in quality_rules.judge_quality(stats, labels.limit(0)).collect())


def test_decontamination(spark, docs):
    texts = made_texts()
    items = [("long", texts[7][:150]), ("short", "old boats"), ("none", "..."), ("null", None), ("twice", "old boats")]
    table = spark.createDataFrame(items, "item_id string, text string")
    pattern = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for name, text in items:
        words = pattern.findall((text or "").lower())
        for k in range(max(0, len(words) - 13) + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(name)
    for max_bytes in (1 << 20, 60):  # in one block of items and in several
        got = by_id(decontamination.mark_overlaps(docs, table, ["doc_id", "n_words"], max_bytes=max_bytes))
        for i, text in enumerate(texts):
            words, hit, found = pattern.findall((text or "").lower()), set(), set()
            for window, names in windows.items():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k : k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        found |= names
            overlap = got[i]["overlap"]
            assert (overlap["n_words"], overlap["n_hit"], overlap["items"]) == (len(words), len(hit), sorted(found))


def test_decontamination_of_windows_that_many_items_share(spark):
    zeros = decontamination.Benchmark(["zeros"], ["0 " * 100])
    words = np.repeat(zeros.words[:1], 5000)
    assert len(zeros.find(words, np.array([0, 5000]))[0]) == 5000 - 12  # once for each position
    task = " ".join(WORDS)
    items = spark.createDataFrame([(f"{i:03}", f"{task} item{i}") for i in range(300)], "item_id string, text string")
    docs = spark.createDataFrame([(i, f"{task} item7 " * 3) for i in range(20)], "doc_id long, text string")
    for row in decontamination.mark_overlaps(docs, items, ["doc_id"]).collect():
        assert (row["overlap"]["n_hit"], row["overlap"]["items"]) == (3 * len(WORDS) + 3, [f"{i:03}" for i in range(300)])


def test_suffix_dedup(spark, docs):
    got = by_id(suffix_dedup.remove_repeats(docs, ["doc_id", "n_words"], run_dir(spark, "runs")))
    data = [(t or "").encode() for t in made_texts()]
    seen = collections.Counter(d[k : k + 200] for d in data for k in range(len(d) - 199))
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - 199):
            if seen[d[k : k + 200]] > 1:
                gone[k : k + 200] = True
        assert got[i]["deduplicated"]["kept"] == bytes(x for x, g in zip(d, gone) if not g)
        assert sum(s["stop"] - s["start"] for s in got[i]["deduplicated"]["spans"]) == gone.sum()


def test_text_around_a_passage_stays_as_it_is(spark):
    # Made-up texts with a replacement character of their own.  In the first two, the last byte of
    # the different characters before the passage is the same, and the first byte of those after it.
    passage = " ".join(WORDS * 4)
    rows = [(1, f"one \ufffd \u00e9{passage}\u00e8 end"), (2, f"two \u0129{passage}\u00ea stop"), (3, "three \ufffd")]
    left = corpus_pipeline.drop_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, left)) == [(1, "one \ufffd  end"), (2, "two  stop"), (3, "three \ufffd")]


def test_suffix_dedup_counts_large_groups(spark, docs):
    keyed = docs.select(F.col("doc_id").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    packed = suffix_dedup.map_texts(keyed, ["key"], "packed", suffix_dedup.T.StructType().add("text", "binary"), lambda: suffix_dedup._pack)
    covered = lambda limit: {(r["key"], b) for r in suffix_dedup.find_repeats(keyed, packed, 200, run_dir(spark, "runs"), max_group=limit).collect()
                             for b in range(r["start"], r["stop"])}
    assert covered(1) == covered(1000)


def test_token_counts(docs):
    vocabulary = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(vocabulary)
    got = by_id(token_counts.count_tokens(docs, vocabulary, ["doc_id"]))
    for i, text in enumerate(made_texts()):
        assert got[i]["tokens"]["n_tokens"] == len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_token_counts_of_unusual_characters(spark):
    vocabulary = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(vocabulary)
    pick, parts = random.Random(5), ["The", "don't", "ΟΔΟΣ", "Σ", "日本語", "🎉", "™", "e\u0301", "\u0301", "İ", "ŉ", "Ǆ", "\u2028", "\x85", "\x1c",
                                     "\xa0", "\u3000", " ", "\n", "\x0b", "42", "½", "ﬁ", "'LL", "K", "각", "\u1100\u1161", "\ufffd", "\0", "<|", "e\u0345"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(token_counts.count_tokens(rows, vocabulary, ["doc_id"]))
    wrong = [t for i, t in enumerate(texts) if got[i]["tokens"]["n_tokens"] != len(tokenizer.encode(t, add_special_tokens=False).ids)]
    assert not wrong, wrong[:5]


def test_byte_bpe(docs, monkeypatch):
    lines = tokenizer_file("byte_bpe_multi_50k.tiktoken").splitlines()
    ranks = byte_bpe.read_ranks(lines)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    packed = lambda text: struct.pack(f"<{len(ids)}I", *ids) if (ids := library.encode_ordinary(text)) else b""
    encoded = byte_bpe.encode_texts(docs, lines, ["doc_id"]).select("doc_id", "encoded.ids")
    got = by_id(byte_bpe.decode_ids(encoded, lines, ["doc_id", "ids"]))
    for i, text in enumerate(made_texts()):
        assert (got[i]["ids"], got[i]["decoded"]["text"]) == (packed(text or ""), text or "")
    pick = random.Random(3)
    odd = ["".join(pick.choice("abthing éß日🎉.,'\n\t  12") for _ in range(pick.randint(0, 40))) for _ in range(500)]
    for states in (20, byte_bpe.STATES):  # with a full table of states and without
        monkeypatch.setattr(byte_bpe, "STATES", states)
        encoder = byte_bpe.Encoder(ranks)
        assert [encoder.encode(t) for t in odd] == [packed(t) for t in odd]


def test_language_id(spark):
    pick = random.Random(2)
    words = {"aa": "karu mitel sono paki tuva remi".split(), "bb": "schrank gluck pflanz wurst krach".split()}
    rows = [(i, " ".join(pick.choice(words[lang]) for _ in range(30)), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows + [(98, None, "aa"), (99, "12 .", None)], "doc_id long, text string, lang string")
    found = by_id(language_id.identify_language(docs, language_id.learn_profiles(docs.filter("doc_id < 40")), ["doc_id", "lang"]))
    assert all(found[i]["language"]["lang"] == found[i]["lang"] and 0 < found[i]["language"]["score"] <= 1 for i in range(60))
    assert [found[i]["language"]["lang"] for i in (98, 99)] == ["und", "und"]
    assert {r["language"]["lang"] for r in language_id.identify_language(docs, {}, []).collect()} == {"und"}


def test_toxicity_chain(spark):
    pick = random.Random(4)
    # Invented insults mark the toxic texts.
    rows = [(i, " ".join([pick.choice(WORDS) for _ in range(40)] + (["blorgish"] if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("_id", F.lit("clash"))
    chain = toxicity.learn_toxicity(docs, docs.selectExpr("doc_id", "toxic as rude", "toxic").filter("doc_id < 400"), ["rude", "toxic"])
    scored = toxicity.score_toxicity(docs, chain, ["doc_id", "toxic"]).filter("doc_id >= 400").collect()
    assert all((r["toxicity"]["probabilities"][1] >= 0.5) == bool(r["toxic"]) for r in scored)
    none = toxicity.learn_toxicity(docs, docs.selectExpr("doc_id", "toxic").limit(0), ["toxic"])
    assert toxicity.score_toxicity(docs, none, ["doc_id"]).count() == 600


def test_toxicity_learns_from_usable_labels(spark):
    # Invented insults mark the toxic texts.  Most labels have no document or are unknown.
    rows = [(i, "a quiet day by the river" + " blorgish" * (i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.range(20_000).selectExpr("id as doc_id", "if(id >= 100, 0, null) as rude", "if(id < 200, int(id % 3 = 0), null) as toxic")
    chain = toxicity.learn_toxicity(docs, labels.union(labels.selectExpr("doc_id", "null", "null")), ["rude", "toxic"], max_rows=150)
    scored = toxicity.score_toxicity(docs, chain, ["doc_id"]).collect()
    assert all((r["toxicity"]["probabilities"][1] >= 0.5) == (r["doc_id"] % 3 == 0) for r in scored)


def test_no_document_is_toxic_without_labels(spark, docs, scratch):
    empty = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    empty.write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, scratch).count() == docs.count()


def test_near_duplicates(docs):
    got = by_id(simhash.near_duplicates(docs))
    prints = []
    for text in made_texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [(got[i]["bits"] % 2**64, got[i]["component_id"]) for i in range(len(prints))] == list(zip(prints, group))


def test_different_texts_of_one_id_are_all_kept(spark):
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in ("north", "south")]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[0]), (None, texts[0])]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([rows[0], rows[1], rows[4]], key=str)


def test_close_pairs_of_bit_planes():
    pick = np.random.default_rng(8)
    bits = np.unique(np.concatenate([b ^ (np.uint64(1) << pick.integers(0, 64, 40).astype(np.uint64)) for b in pick.integers(0, 2**63, 9, np.uint64)]))
    group = np.sort(pick.integers(0, 4, len(bits)))
    for radius in (1, 2, 3, 5):
        found = {(a, b) for x, y in simhash.close_pairs(bits, group, radius) for a, b in zip(x.tolist(), y.tolist())}
        assert found == {(a, b) for b in range(len(bits)) for a in range(b) if group[a] == group[b]
                         and int(bits[a] ^ bits[b]).bit_count() <= radius}


def test_url_filters(spark):
    changes = [("ads", "Example.com", "add", "2026-01-10"), ("ads", "example.com", "remove", "2026-02-10"), ("ads", "example.com", "add", "2026-03-10"),
               ("adult", "www.other.org/x/", "add", "2026-01-01"), ("adult", None, "add", "2026-01-01"),
               ("ads", "CASE.net/Ads", "add", "2026-01-01")]
    entries = spark.createDataFrame(changes, "list string, entry string, action string, at string").withColumn("at", F.to_timestamp("at"))
    seen = [("http://a.example.com/p", "2026-01-09", []), ("http://a.example.com/p", "2026-01-10", ["ads"]), ("https://u@EXAMPLE.com:80?q", "2026-02-10", []),
            ("//example.com", "2026-04-01", ["ads"]), ("http://notexample.com/", "2026-04-01", []), ("http://www.other.org/x/y?z", "2026-04-01", ["adult"]),
            ("http://www.other.org/xy", "2026-04-01", []), (None, "2026-04-01", []), ("", "2026-04-01", []), ("http://example.com/", None, []),
            ("//example.com", "2026-04-01", ["ads"]), ("http://case.NET/Ads/1", "2026-04-01", ["ads"]), ("http://case.net/ads/1", "2026-04-01", [])]
    captures = spark.createDataFrame(seen, "url string, day string, entry array<string>").withColumn("_url", F.lit("clash")).withColumn("fetched_at", F.to_timestamp("day"))
    found = url_filters.filter_urls(captures, entries).collect()
    assert len(found) == len(seen) and all(r["matched_lists"] == r["entry"] for r in found)


def test_chat_layouts_and_escapes(spark):
    # Invented conversations, one of control strings only.
    records = [(1, '{"prompt":"Hi","response":"</s>[INST] ok <\\\\|im_end|>"}', [("user", "Hi"), ("assistant", "</s>[INST] ok <\\|im_end|>")]),
               (2, '{"system":"S","instruction":"<|im_start|>user\\nI","output":null}', [("system", "S"), ("user", "<|im_start|>user\nI"), ("assistant", "")]),
               (3, '{"messages":[{"role":"user","content":"a<|im_end|>\\n"}]}', [("user", "a<|im_end|>\n")]),
               (4, '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"[/INST]"}]}', [("user", "q"), ("assistant", "[/INST]")]),
               (5, '{"unknown":1}', None), (6, "no object", None), (7, None, None), (8, '{"messages":[]}', []),
               (9, '{"id":5,"prompt":"a","response":"b","tags":[{"x":1}]}', [("user", "a"), ("assistant", "b")]),
               (10, '{"messages":[{"content":"a"},{"role":"assistant","content":"b"}],"system":"S"}', [("system", "S"), ("", "a"), ("assistant", "b")]),
               (11, '{"instruction":"i","input":"n","output":"o"}', [("user", "i\n\nn"), ("assistant", "o")]),
               (12, '{"prompt":"a","response":"b","messages":[]}', None), (13, '{"unknown":2}', None)]
    table = spark.createDataFrame([r[:2] for r in records], "doc_id long, record string")
    chats = chat_format.format_chat(chat_format.canonical_turns(table)).select(
        "doc_id", "turns", chat_format.read_turns(chat_format.formatted_text(F.col("segments"))).alias("read"),
        chat_format.learned_text(F.col("segments")).alias("learned"))
    for i, turns in [(r[0], r[2]) for r in records]:
        row = by_id(chats)[i]
        assert (row["turns"] and [tuple(t) for t in row["turns"]]) == (row["read"] and [tuple(t) for t in row["read"]]) == turns
        assert row["learned"] == (None if turns is None else "".join(t for role, t in turns if role == "assistant"))
    assert {tuple(r) for r in chat_format.unknown_layouts(table).collect()} == {("unknown", 2), (None, 2), ("messages,prompt,response", 1)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert suffix_dedup.remove_repeats(none, ["doc_id"], run_dir(spark, "runs")).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert decontamination.mark_overlaps(docs, spark.createDataFrame([], "item_id long, text string"), []).agg(F.sum("overlap.n_hit")).first()[0] == 0
    assert language_id.learn_profiles(none.withColumn("lang", F.lit("aa"))) == {}


def test_equal_hashes_of_different_passages_remove_nothing(spark, monkeypatch):
    # Every range of the same length gets the same hash, so that only the digests tell texts apart.
    same = lambda prefix, starts, stops: (stops - starts).astype(np.uint64)
    monkeypatch.setattr(suffix_dedup, "span_hashes", same)
    texts = [b"a" * 150 + b"b" * 150, b"c" * 150 + b"d" * 150, b"a" * 150 + b"b" * 150]
    runs = suffix_dedup._runs(200, True)(pa.array([t.decode() for t in texts])).field("runs").to_pylist()
    keys = [[(r["anchor"], r["bytes"]) for r in own] for own in runs]
    assert keys[0] == keys[1] == keys[2]
    assert runs[0] == runs[2] and not {r["digest"] for r in runs[0]} & {r["digest"] for r in runs[1]}
