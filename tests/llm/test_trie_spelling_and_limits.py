"""The conversation trie, spelling variants and packing under limits, on small made-up rows."""

import collections
import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from roamrank.llm import tokens
from roamrank.llm.prefix_trie import prefix_trie
from roamrank.llm.spelling_variants import spelling_variants
from roamrank.llm.vector_packing import Limits, pack_examples
from tests.llm.plain_versions import plain_spellings, plain_trie

TURNS = "conv_id long, turn long, role string, text string, key string, depth int"


def tuples(df):
    return collections.Counter(map(tuple, df.collect()))


def test_trie_equals_listing_all_prefixes(spark):
    rng = random.Random(1)
    rows, whole = [], {}
    for conversation in [*range(-3, 40), 10**12]:
        # Made-up chat turns; few different ones, so that conversations share openings.
        turns = [(rng.choice(["user", None]), rng.choice(["hello", "héllo", "", None])) for _ in range(rng.randrange(6))]
        whole[conversation] = [(role or "", text or "") for role, text in turns]
        numbers = [None, *range(1, 9)]
        rows += [(conversation, numbers[k], role, text, "x", 1) for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", 1)], TURNS)
    ids = spark.createDataFrame([(c,) for c in [*whole, None]], "conv_id long")
    for size in (1024, 7):
        assert tuples(prefix_trie(turns, ids, block_size=size)) == collections.Counter(plain_trie(whole))
    assert prefix_trie(turns.limit(0)).isEmpty()


def test_repeated_turns_are_turns_and_copies_share_all(spark):
    rows = [(c, 1, "user", "again", "x", 1) for c in (5, 5, 6, 6, 7)]
    got = tuples(prefix_trie(spark.createDataFrame(rows, TURNS)).select("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"))
    assert got == collections.Counter([(5, 0, 3, 1, 1, 15), (5, 1, 3, 1, 1, 15), (5, 2, 2, 0, 1, 5)])


def test_spelling_variants_equal_comparing_all_words(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("entaxzéÉ", k=rng.choice([5, 6, 6, 7, 8]))) for _ in range(150)]
    for word in words[:100]:
        k = rng.randrange(len(word))
        words += [word[:k] + word[k + 1 :], word[:k] + rng.choice("entax") + word[k:], word[:k] + rng.choice("entax") + word[k + 1 :]]
    texts = [" ".join([rng.choice([word, word.capitalize()]) for word in words for _ in range(rng.choice([0, 1, 1, 8]))]) for _ in range(9)]
    texts += [None, "", "... 123", "short", "e" * 5000 + " ", *["a" * 3000 + " " + "a" * 2999] * 5, "oaken-wooden oakens 漢字"]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    assert tuples(spelling_variants(docs)) == collections.Counter(plain_spellings(texts))
    assert spelling_variants(docs.limit(0)).isEmpty()


def test_packing_places_every_token_once_within_all_limits(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng, library = random.Random(3), Tokenizer.from_file(path)
    # Made-up instruction data: questions as prompts, answers as texts.
    rows = [(k, " ".join(rng.choices("why does the Sea, look blue TATİLİ, BİTTİ!".split(), k=rng.choice([0, 1, 9, 700]))), " ".join(rng.choices("it's 42. light é".split(), k=rng.randrange(40)))) for k in range(300)]
    rows += [(907, "x\x1cy a<|endoftext|>b", None), (908, None, None), (908, None, None), (909, "", "word " * 9000)]
    examples = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, prompt string, length int").repartition(2)
    limits = Limits(tokens=512, segments=9, loss_tokens=300)
    placed = pack_examples(examples, path, limits, prompt_col="prompt").collect()

    def ids(text):
        return library.encode(text or "", add_special_tokens=False).ids

    want = collections.Counter()
    for doc_id, text, prompt in rows:
        want[doc_id, len(ids(prompt) + ids(text)) + 1] += 1
    length = collections.Counter()
    for row in placed:
        length[row.doc_id, row.doc_tokens] += row.length
    assert length == collections.Counter({key: key[1] * n for key, n in want.items()})
    sequences = collections.defaultdict(list)
    for row in placed:
        sequences[row.sequence_id].append(row)
    for own in sequences.values():
        own.sort(key=lambda row: row.offset)
        assert [row.offset for row in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 512 and len(own) <= 9 and sum(r.loss_tokens for r in own) <= 300
    whole = {doc_id: tokens.id_bytes(ids(prompt) + ids(text) + [2]) for doc_id, text, prompt in rows}
    for row in placed:
        assert row.ids_crc32 == zlib.crc32(whole[row.doc_id][4 * row.start : 4 * (row.start + row.length)])
    free = pack_examples(examples, path).groupBy("sequence_id").sum("length").collect()
    lengths = np.array([row[1] for row in free])
    assert ((lengths == 4096) | (lengths & (lengths - 1) == 0)).all()
    assert pack_examples(examples.limit(0), path).isEmpty()


def test_token_counts_equal_the_library_around_punctuation(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["SANAT GALERİ.", "TATİLİ, BİTTİ!", "Étude, naïve. it's", None, ""]
    got = tokens.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    library = Tokenizer.from_file(path)
    assert {row.doc_id: row.n_tokens for row in got} == {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}
