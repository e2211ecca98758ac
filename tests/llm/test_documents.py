"""Document operators against brute-force versions, on small made-up rows with nulls, blanks, repeats and extra columns."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roamrank.llm import mixing, packing, sharding, tokens
from roamrank.llm.near_duplicates import _confirmed, near_duplicates
from roamrank.llm.secrets import dictionary, find_secrets, with_dictionary_coverage, without_secrets
from roamrank.llm.toxicity import train_toxicity

SCHEMA = "doc_id long, text string, source string, component_id string, score string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base = [" ".join(rng.choices("alpha beta gamma delta epsilon zeta eta theta iota kappa".split(), k=60)) for _ in range(12)]
    texts = [*base, *base[:4], None, "", "  \n", "One", "one", "two words", "Two  Words", "x " * 9000, "x<|endoftext|>y", "tab\t\n  end ", "é ü 漢字 123"]
    for text in base[:6]:
        changed = text.split()
        changed[rng.randrange(60)] = "changed"
        texts.append(" ".join(changed))
    return [(k, t, [None, "a", "b", "c"][k % 4], "x", "y") for k, t in enumerate(texts)] + [(3, base[3], "c", "x", "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, rows, none, width):
    sets, root = {}, {}
    for i, text, *_ in rows:
        own = re.sub("[A-Z]", lambda m: m[0].lower(), " ".join(words(text))).split(" ") if words(text) else []
        sets[i] = {tuple(own[k : k + width]) for k in range(max(1, len(own) - width + 1))} if own else set()
        root[i] = i
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    got = near_duplicates(docs, width=width).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(sets[i]), root[i], root[i] == i) for i, *_ in rows)
    assert near_duplicates(none).count() == 0


def test_near_duplicates_of_a_group_larger_than_a_block(spark):
    # Made-up texts: a word more is replaced in each, so that only neighbours in the chain are similar;
    # then many copies of one text with one word changed.
    chain = [" ".join(f"new{j}" if j < 3 * k else f"old{j}" for j in range(60)) for k in range(21)]
    near = [" ".join(f"changed{k}" if j == k % 60 else f"same{j}" for j in range(60)) for k in range(300)]
    table = spark.createDataFrame(list(enumerate(chain + near)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(table, width=2).collect()}
    assert got == {k: 0 if k < 21 else 21 for k in range(321)}


@pytest.mark.parametrize("copies", [0, 400])
def test_documents_apart_from_the_first_of_a_group_meet_all_others(spark, copies):
    # Made-up texts: ids 1000 on are a step from the copies of `middle`, and too far from document 0.
    words_of = lambda changed, tag: " ".join(f"{tag}{j}" if j < changed else f"w{j}" for j in range(100))
    texts = {0: words_of(0, "x")} | {k: words_of(8, "m") + f" end{k}" for k in range(1, copies + 2)} | {1000 + k: words_of(8, "m").replace("w99", "z").replace("w5", f"y{k}y") for k in range(5)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    cluster = table.select(F.col("doc_id").alias("id"), F.lit(0).cast("long").alias("cluster"))
    links = _confirmed(cluster, table.select(F.col("doc_id").alias("id"), "text"), 2, 80).collect()
    sets = {k: {tuple(t.split()[j : j + 2]) for j in range(len(t.split()) - 1)} for k, t in texts.items()}
    root = {k: k for k in texts}

    def top(k):
        return k if root[k] == k else top(root[k])

    def groups(pairs):
        root.update({k: k for k in texts})
        for a, b in pairs:
            low, high = sorted((top(a), top(b)))
            root[high] = low
        return {k: top(k) for k in texts}

    similar = [(a, b) for a in texts for b in texts if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert groups(map(tuple, links)) == groups(similar)


def test_shards_are_gapless_and_growth_moves_rows_into_the_new_shard_only(spark, docs, none):
    many = spark.range(3000).withColumnRenamed("id", "doc_id")
    placed = sharding.place_in_shards(many, sharding.shard_tree(40)).withColumn("grown", sharding.shard_of("doc_id", sharding.shard_tree(41))).collect()
    by = collections.defaultdict(list)
    for row in placed:
        by[row["shard"]].append(row["slot"])
        assert row["grown"] in (row["shard"], 40)
    assert len(by) == 40 and all(sorted(slots) == list(range(len(slots))) for slots in by.values())
    assert any(row["grown"] == 40 for row in placed)
    later = [sharding.shard_of("doc_id", sharding.shard_tree(n)).alias(str(n)) for n in range(41, 54)]
    for row in many.select(*later).collect():
        assert all(new in (old, n) for n, (old, new) in enumerate(zip(row, row[1:]), 41))
    assert sharding.place_in_shards(docs, sharding.shard_tree(7)).count() == docs.count()
    assert sharding.place_in_shards(none, sharding.shard_tree(7)).count() == 0


def test_packing_places_every_token_once(docs, rows, none):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    packed = packing.pack_sequences(packing.token_pieces(docs, vocabulary("byte_bpe_50k.json"), with_ids=True)).collect()
    texts, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in packed:
        assert zlib.crc32(p["ids"]) == p["ids_crc32"] and len(p["ids"]) == 4 * p["length"]
        texts[p["doc_id"]].append((p["start"], bytes(p["ids"])))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text, *_ in rows:
        if i != 3:
            assert np.frombuffer(b"".join(ids for _, ids in sorted(texts[i])), "<u4").tolist() == [*reference.encode(text or "", add_special_tokens=False).ids, 2]
    for own in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 1024
    assert len(sequences) <= -(-sum(p["length"] for p in packed) // 1024) + 1
    assert packing.pack_sequences(packing.token_pieces(none, vocabulary("byte_bpe_50k.json"))).count() == 0


def test_token_counts_equal_the_library(docs, rows):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    expected = [(i, len((t or "").encode()), len(reference.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows]
    got = tokens.count_tokens(docs, vocabulary("word_bpe_49k.json")).collect()
    assert sorted((r[0], r[1], r[2]) for r in got) == sorted(expected)
    assert all(r["over_limit"] == (r["n_tokens"] > 2048) for r in got)


def test_mix_comes_near_its_targets(spark, docs, none):
    sized = spark.range(4000).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 1).alias("size"), F.when(F.col("id") % 10 > 2, "big").when(F.col("id") % 10 > 0, "small").alias("source"))
    mixed = mixing.mix_sources(sized).collect()
    taken = collections.Counter()
    for row in mixed:
        assert 0 <= row["copies"] <= 2
        taken[row["source"], row["target"]] += row["copies"] * row["size"]
    assert all(abs(total - target) <= 97 for (_, target), total in taken.items())
    assert sum(target for _, target in taken) == pytest.approx(1.5 * sum(r["size"] for r in mixed))
    assert sorted(map(str, mixing.mix_sources(sized).collect())) == sorted(map(str, mixed))
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(none).count() == 0


def test_toxicity_tells_pairs_of_words_apart(spark):
    # Made-up texts: all hold the same two invented words equally often, and only in toxic ones do they meet.
    draw, texts = random.Random(3), []
    for k in range(1200):
        parts = [f"w{draw.randrange(60)} {word} w{draw.randrange(60)}" for word in ["zum", "vop"] * 5]
        if k % 2:
            parts[4:6] = [f"w{draw.randrange(60)} zum vop w{draw.randrange(60)} w{draw.randrange(60)} w{draw.randrange(60)}"]
        texts.append((k, " ".join(parts), k % 2))
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = train_toxicity(table.drop("toxic"), table.select("doc_id", "toxic").where("doc_id < 1000"))
    got = {r["doc_id"]: r["predicted"] for r in model.score(table.drop("toxic")).collect()}
    assert sum(got[k] == toxic for k, _, toxic in texts if k >= 1000) >= 195


def test_toxicity_tells_unseen_texts_apart(spark, none):
    rng = random.Random(1)
    plain = "river stone cloud field grass water light night house road".split()
    # Made-up texts: one invented insult among ordinary words makes a text toxic.
    texts = [(k, " ".join(rng.choices(plain, k=40) + ["blorfhead"] * (k % 4 == 0) + rng.choices(plain, k=40)), int(k % 4 == 0)) for k in range(400)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = train_toxicity(table.drop("toxic"), table.select("doc_id", "toxic").where("doc_id < 300"))
    got = {r["doc_id"]: r["predicted"] for r in model.score(table).where("doc_id >= 300").collect()}
    assert sum(got[k] == toxic for k, _, toxic in texts if k >= 300) >= 98
    odd = model.score(spark.createDataFrame([(1, None), (2, ""), (None, "?!")], "doc_id long, text string")).collect()
    assert all(0 <= r["score"] <= 1 for r in odd)
    unlabelled = train_toxicity(none, table.select("doc_id", "toxic").limit(0))
    assert unlabelled.score(table).where("predicted = 1").count() == 0


def test_dictionary_coverage_counts_words_of_several_documents(spark):
    # Made-up texts and values.
    texts = [(k, text) for k, text in enumerate(["green River", "river river GREEN", "River green lonely", "lonely", None, ""])]
    words = dictionary(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r["word"] for r in words.collect()} == {"green", "river"}
    found = spark.createDataFrame([("greenRiver",), ("river-lonely",), ("greenx",), ("river/river1",), ("0123",), ("",)], "value string")
    got = {r["value"]: round(r["dictionary"], 3) for r in with_dictionary_coverage(found, words).collect()}
    assert got == {"greenRiver": 1.0, "river-lonely": 0.417, "greenx": 0.0, "river/river1": 0.833, "0123": 0.0, "": 0.0}
    assert dictionary(spark.createDataFrame([], "text string")).isEmpty()


def test_short_credentials_and_those_near_harmless_words_are_found(spark):
    rng = random.Random(3)
    # Made-up credentials, checksums and texts.
    hard = ['password = "Tr0ub4dor&3"', "pwd=hunter2", "db://app:s3cr!t@host/x", 'passphrase = "correcthorsebattery"']
    values = ["Tr0ub4dor&3", "hunter2", "s3cr!t", "correcthorsebattery"]
    rows = []
    for k in range(200):
        value = "".join(rng.choices("0123456789abcdef", k=40))
        line, secret = [(f'shared secret token = "{value}"', value), (f"commit {value}", None), (f"card {rng.randrange(10**15, 10**16)}", None), (hard[k // 4 % 4], values[k // 4 % 4])][k % 4]
        rows.append((k, f"see https://host.example and {line} then hunter2 ends", secret))
    docs = spark.createDataFrame(rows, "doc_id long, text string, secret string")
    found = find_secrets(docs)
    assert sorted((r["doc_id"], r["value"]) for r in found.collect()) == [(i, v) for i, _, v in rows if v]
    clean = {r["doc_id"]: r["text"] for r in without_secrets(docs, found).collect()}
    assert clean == {i: text.replace(v, "[SECRET]", 1) if v else text for i, text, v in rows}


def test_secrets_are_found_and_hidden(spark, none):
    rng = random.Random(2)
    # Made-up credentials, card numbers and texts.
    rows = []
    for k in range(120):
        value = "".join(rng.choices("0123456789abcdef", k=32))
        line = [f'token = "{value}"', f"card {rng.randrange(10**15, 10**16)} paid", "nothing here"][k % 3]
        rows.append((k, f"some ordinary words {line} and more", value if k % 3 == 0 else None))
    rows.append((None, None, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, secret string")
    found = find_secrets(docs)
    assert sorted((r["doc_id"], r["value"]) for r in found.collect()) == [(i, v) for i, _, v in rows if v]
    clean = without_secrets(docs, found)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    assert not clean.where(F.col("text").contains(F.col("secret"))).count()
    assert clean.where(F.col("text").contains("[SECRET]")).count() == 40
    assert find_secrets(none).count() == 0
