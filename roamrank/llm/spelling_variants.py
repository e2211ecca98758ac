"""Group words that differ by one letter, such as misspellings, under their most frequent spelling.

One inserted, deleted or replaced letter changes a word's letter counts by a surplus of one at most and a
deficit of one at most.  Words are therefore arranged in a trie by the counts of successive letter groups, and
a search for a word goes down all branches that its budget of one surplus and one deficit still allows.
The leaves that it reaches are compared letter by letter.

The trie's top levels, a word's length and the counts of the first letter groups, are the keys by which Spark
deals words to tasks; each task builds and searches the levels below.  A word is also sent to the neighbouring
keys that its budget reaches, always in one direction, so that each pair meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.llm.shared import saved

#: The most frequent letters of European languages form a group each; all others are dealt to OTHERS groups by code point.
LETTERS = "entarioshdlu"
OTHERS = 4
#: Letter groups whose counts are part of a task's key.
TOP = 3
#: Words that a task's trie holds, and pairs of words and nodes that it looks at together.
TRIE_WORDS = 1 << 15
STEP = 1 << 18
PAIR = "a string, a_n long, b string, b_n long"


def word_counts(docs: DataFrame, shortest: int = 6, fewest: int = 5, text_col: str = "text") -> DataFrame:
    """(word, n) of all maximal runs of Latin letters with A-Z lower-cased, of enough letters and occurrences."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))).alias("run"))
    runs = runs.where(F.length("run") >= shortest).groupBy("run").agg(F.count("*").alias("n"))
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return runs.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def letters(words: list[str]) -> np.ndarray:
    """The code points of equally long words, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").reshape(len(words), -1)


def letter_counts(points: np.ndarray) -> np.ndarray:
    """For each word, how many of its letters each group has."""
    single = [(points == ord(c)).sum(axis=1) for c in LETTERS]
    rest = ~np.isin(points, [ord(c) for c in LETTERS])
    return np.stack([*single, *((rest & (points % OTHERS == k)).sum(axis=1) for k in range(OTHERS))], axis=1).astype(np.int32)


class Trie:
    """Rows of letter counts in sorted order; a node of level k is a range of rows that agree in k counts."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        rows = counts[self.order]
        self.levels = []  # for each level below the root: counts of its nodes, and where each upper node's children start
        node = np.zeros(len(rows), dtype=np.int64)
        changed = np.zeros(len(rows), dtype=bool)
        changed[0] = True
        for k in range(rows.shape[1]):
            above = np.flatnonzero(changed)
            changed[1:] |= rows[1:, k] != rows[:-1, k]
            first = np.flatnonzero(changed)
            node = np.cumsum(changed) - 1
            self.levels.append((rows[first, k], np.append(node[above], len(first))))
        self.leaves = np.append(np.flatnonzero(changed), len(rows))

    def search(self, queries: np.ndarray, surplus: int, deficit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, row) pairs whose counts differ by no more than the surplus and deficit of the row, depth first."""
        n = len(queries)
        waiting = [(0, np.arange(n), np.zeros(n, np.int64), np.full(n, surplus), np.full(n, deficit))]
        while waiting:
            level, query, node, more, fewer = waiting.pop()
            if len(query) > STEP:
                half = len(query) // 2
                waiting += [(level, *(part[cut] for part in (query, node, more, fewer))) for cut in (slice(half, None), slice(half))]
                continue
            if level == len(self.levels):
                pair, row = _ranges(self.leaves[node], self.leaves[node + 1])
                yield query[pair], self.order[row]
                continue
            counts, children = self.levels[level]
            pair, child = _ranges(children[node], children[node + 1])
            query, more, fewer = query[pair], more[pair], fewer[pair]
            apart = counts[child] - queries[query, level]
            more, fewer = more - np.maximum(apart, 0), fewer + np.minimum(apart, 0)
            kept = (more >= 0) & (fewer >= 0)
            if kept.any():
                waiting.append((level + 1, query[kept], child[kept], more[kept], fewer[kept]))


def _ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges start[i] to end[i], each with its i."""
    sizes = end - start
    pair = np.repeat(np.arange(len(start)), sizes)
    return pair, np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + start[pair]


def one_letter_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether a[i] becomes b[i], which is as long or one letter longer, by exactly one replaced or inserted letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    alike = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return alike + behind >= a.shape[1]


def _near_pairs(words: pa.Table) -> pa.Table:
    """All near pairs between the words at home in this trie, and between them and the visiting ones."""
    text, n, home = words["word"].to_pylist(), words["n"].to_numpy(), words["home"].to_numpy(zero_copy_only=False)
    length = words["key"][0].as_py()["length"]
    own = np.flatnonzero(home)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    if len(own):
        own_points = letters([text[k] for k in own])
        trie = Trie(letter_counts(own_points))
        sizes = np.array(list(map(len, text)))
        # A word with one letter fewer can only gain one.
        for size, surplus, deficit in ((length, 1, 1), (length - 1, 1, 0)):
            asked = np.flatnonzero(sizes == size)
            if not len(asked):
                continue
            points = letters([text[k] for k in asked])
            for query, row in trie.search(letter_counts(points), surplus, deficit):
                once = ~home[asked[query]] | (asked[query] < own[row])
                query, row = query[once], row[once]
                width = max(1, (1 << 24) // length)
                for start in range(0, len(query), width):
                    q, r = query[start : start + width], row[start : start + width]
                    near = one_letter_apart(points[q], own_points[r])
                    found.append((asked[q[near]], own[r[near]]))
    a, b = (np.concatenate([pair[k] for pair in found]) if found else np.zeros(0, np.int64) for k in (0, 1))
    return pa.table({"a": words["word"].take(a), "a_n": n[a], "b": words["word"].take(b), "b_n": n[b]})


def _neighbour_keys(key: Column) -> Column:
    """The keys other than its own where a word's one-letter changes can lead, in one direction each."""
    counts = [f"c{k}" for k in range(TOP)]

    def moved(longer: int, steps: dict[int, int]) -> Column:
        return F.struct((key["length"] + longer).alias("length"), *((key[c] + steps.get(k, 0)).alias(c) for k, c in enumerate(counts)))

    longer = [moved(1, {}), *(moved(1, {k: 1}) for k in range(TOP))]
    as_long = [moved(0, {k: 1}) for k in range(TOP)] + [moved(0, {k: 1, j: -1}) for k in range(TOP) for j in range(k + 1, TOP)]
    return F.array(*longer, *as_long)


def near_words(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n) for each pair of distinct words (word, n) that are one inserted or replaced letter apart."""
    count = [(F.length("word") - F.length(F.replace("word", F.lit(c)))).cast("int").alias(f"c{k}") for k, c in enumerate(LETTERS[:TOP])]
    words = words.withColumn("key", F.struct(F.length("word").cast("int").alias("length"), *count))
    # A key with many words has several tries, and those who look for near words visit each.
    tries = words.groupBy("key").agg(F.ceil(F.count("*") / TRIE_WORDS).cast("int").alias("tries"))
    home = F.array(F.struct("key", F.lit(True).alias("home")))
    visits = F.transform(_neighbour_keys(F.col("key")), lambda k: F.struct(k.alias("key"), F.lit(False).alias("home")))
    sent = words.select("word", "n", F.explode(F.concat(home, visits)).alias("to")).select("word", "n", "to.key", "to.home").join(tries, "key")
    own = F.pmod(F.xxhash64("word"), F.col("tries")).cast("int")
    sent = sent.withColumn("trie", F.explode(F.sequence(F.lit(0), F.col("tries") - 1))).withColumn("home", F.col("home") & (F.col("trie") == own))
    return sent.select("key", "trie", "word", "n", "home").groupBy("key", "trie").applyInArrow(_near_pairs, PAIR)


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): for each word with a form, the word at the end of the chain of forms.

    A form is always more frequent than its word, so chains end; each round doubles the steps made.
    """
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, shortest: int = 6, fewest: int = 5, ratio: int = 5, text_col: str = "text") -> DataFrame:
    """One row per word of the texts: the spelling that it is a variant of, if any.

    Words are maximal runs of Latin letters with A-Z lower-cased, of at least `shortest` letters that occur
    `fewest` times.  A word's form is its most frequent near word (ties: first in code-point order), if
    that occurs at least `ratio` times as often.  Returns word, form, root (the last form of the chain, or the
    word itself), n, n_near (near words) and form_n.  Null and empty texts have no words; an empty table gives
    an empty one.
    """
    words = saved(word_counts(docs, shortest, fewest, text_col))
    near = near_words(words)
    both = near.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n")), F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("a_n").alias("other_n")))).alias("p")).select("p.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    most = -F.col("best.less")
    follows = most >= ratio * F.col("n")
    formed = saved(words.join(best, "word", "left").select("word", F.when(follows, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(follows, most).alias("form_n")))
    ends = roots(formed.where("form is not null"))
    return formed.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
