"""Toxicity of texts by two Kneser-Ney language models, one of toxic and one of ordinary texts.

A word's probability under a class is its discounted count there, backed off to a continuation probability
that both classes share, which grows with the number of different words it occurs after.  Pairs of neighbouring
words are counted too, and a pair that tells the classes apart in another way than its words do has a
probability of its own, backed off to theirs.  All words and pairs are told apart, so both tables grow with the
labelled texts.  A text is compared by its length-normalised log-likelihood ratios, by words alone and with
pairs: that of the whole text, and the largest of any span of a few words, since one insult in a long text
counts.  A logistic regression turns these into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.llm.words import hash_words

DISCOUNT = 0.75
#: A pair counts by itself where its log-likelihood ratio statistic against each of its words reaches this (p = 0.003).
EVIDENCE = 9.0
BROADCAST_LABELS = 10_000_000
SPANS = (1, 4, 16)
RATIOS = [f"{kind}_{part}" for kind in ("words", "pairs") for part in ("whole", *(f"span_{n}" for n in SPANS))]

_not_in_words = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class LogRatios:
    """Log of toxic over ordinary probability: by word, in the order of the words' hashes, and by pair of words.

    The last one in `of_words` is that of every word that the labelled texts don't have.
    """

    words: np.ndarray
    of_words: np.ndarray
    pairs: np.ndarray
    of_pairs: np.ndarray

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The log ratios at each word of all texts, by words alone and with pairs, and the n + 1 offsets of each text's words."""
        places, pairs, offsets = _places(texts, self.words)
        by_word = self.of_words[places]
        at, known = _find(self.pairs, pairs)
        by_pair = by_word.copy()
        by_pair[known] = self.of_pairs[at[known]]
        return np.stack([by_word, by_pair]), offsets


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _places(texts: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its place in `words` (their number where it is missing), its pair with the word before, and the texts' offsets.

    A pair is the two places in one number, and -1 for a text's first word and where either word is missing.
    """
    hashes, offsets = hash_words(texts, _not_in_words)
    some, back = np.unique(hashes, return_inverse=True)
    at, known = _find(words, some)
    places = np.where(known, at, len(words))[back]
    pairs = np.full(len(places), -1, dtype=np.int64)
    pairs[1:] = (places[:-1] << 32) | places[1:]
    pairs[1:][(places[:-1] == len(words)) | (places[1:] == len(words))] = -1
    pairs[offsets[:-1][np.diff(offsets) > 0]] = -1
    return places, pairs, offsets


def _counted(keys: np.ndarray, toxic: np.ndarray) -> pa.RecordBatch:
    """How often each key occurs in ordinary and in toxic texts."""
    some, back = np.unique(keys, return_inverse=True)
    n, bad = np.bincount(back, minlength=len(some)), np.bincount(back[toxic], minlength=len(some))
    return pa.RecordBatch.from_arrays([pa.array(some.view(np.int64)), pa.array(n - bad), pa.array(bad)], ["key", "ordinary", "toxic"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, offsets = hash_words(batch["text"], _not_in_words)
        yield _counted(hashes, np.repeat(batch["toxic"].to_numpy(zero_copy_only=False), np.diff(offsets)))


def _count_pairs(batches: Iterator[pa.RecordBatch], table: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, pairs, offsets = _places(batch["text"], table.value[0])
        toxic = np.repeat(batch["toxic"].to_numpy(zero_copy_only=False), np.diff(offsets))
        yield _counted(pairs[pairs >= 0], toxic[pairs >= 0])


def _surprise(ordinary: np.ndarray, toxic: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The log-likelihood ratio statistic of counts against an expected share of toxic ones."""
    n = ordinary + toxic
    return 2 * (toxic * np.log(np.maximum(toxic, 1) / (n * share)) + ordinary * np.log(np.maximum(ordinary, 1) / (n * (1 - share))))


def _weigh_pairs(batches: Iterator[pa.RecordBatch], table: Broadcast) -> Iterator[pa.RecordBatch]:
    """The pairs that count by themselves, and with a negative key (-1 - place) after how many words each word occurs."""
    _, *counts = table.value
    after = []
    for batch in batches:
        pairs, ordinary, toxic = (batch[c].to_numpy() for c in ("key", "ordinary", "toxic"))
        sides = pairs >> 32, pairs & 0xFFFFFFFF
        shares = ((counts[1][side] + 0.5) / (counts[0][side] + counts[1][side] + 1.0) for side in sides)
        told = np.minimum(*(_surprise(ordinary, toxic, share) for share in shares)) >= EVIDENCE
        after.append(sides[1].astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(v[told]) for v in (pairs, ordinary, toxic)], ["key", "ordinary", "toxic"])
    if after:
        words, n = np.unique(np.concatenate(after), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(-1 - words.astype(np.int64)), pa.array(n), pa.array(np.zeros_like(n))], ["key", "ordinary", "toxic"])


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def _sorted(counts: DataFrame, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = counts.select("key", F.col("ordinary").cast("int"), F.col("toxic").cast("int")).toArrow()
    keys, ordinary, toxic = (rows[c].to_numpy() for c in ("key", "ordinary", "toxic"))
    order = np.argsort(keys.view(kind))
    return keys.view(kind)[order], ordinary[order], toxic[order]


def _smoothed(counts: tuple[np.ndarray, np.ndarray], totals: list[int], left: float, below: list[np.ndarray]) -> list[np.ndarray]:
    """Probabilities by class: discounted counts, with the share `left` for the probabilities below."""
    return [(1 - left) * np.maximum(n - DISCOUNT, 0) / max(total, 1) + left * p for n, total, p in zip(counts, totals, below)]


def log_ratios(labelled: DataFrame) -> LogRatios:
    """Learn the log ratios of all words and telling pairs from texts with a boolean `toxic`."""
    labelled, kind = labelled.select("text", "toxic"), "key long, ordinary long, toxic long"
    words, *counts = _sorted(_summed(labelled.mapInArrow(_count_words, kind)), np.uint64)
    table = labelled.sparkSession.sparkContext.broadcast((words, *counts))
    pairs = _summed(labelled.mapInArrow(partial(_count_pairs, table=table), kind))
    keys, *rest = _sorted(_summed(pairs.mapInArrow(partial(_weigh_pairs, table=table), kind)), np.int64)
    first = int(np.searchsorted(keys, 0))
    after = np.full(len(words), 0.5)
    after[-1 - keys[:first]] += rest[0][:first]
    pairs, of_pairs = keys[first:], [n[first:] for n in rest]

    totals = [int(n.sum(dtype=np.int64)) for n in counts]
    lefts = [max(DISCOUNT * int((n > 0).sum()), 1) / max(total, 1) for n, total in zip(counts, totals)]
    # By its logarithm, or the commonest words would take nearly all of what is left for words that a class lacks.
    continuation = np.log1p(after)
    continuation /= max(continuation.sum(), 1)
    chance = [np.maximum(n - DISCOUNT, 0) / max(total, 1) + left * continuation for n, total, left in zip(counts, totals, lefts)]
    of_words = np.log(chance[1] / chance[0])
    before, last = pairs >> 32, pairs & 0xFFFFFFFF
    left = min(DISCOUNT, DISCOUNT * float(after.sum()) / max(sum(totals), 1))
    both = _smoothed(of_pairs, totals, left, [p[before] * p[last] for p in chance])
    return LogRatios(words, np.append(of_words, np.log(lefts[1] / lefts[0])).astype(np.float32), pairs, (np.log(both[1] / both[0]) - of_words[before]).astype(np.float32))


def _compare(batches: Iterator[pa.RecordBatch], table: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            levels, offsets = table.value.of(part["text"])
            sizes = np.diff(offsets)
            some = sizes > 0
            ends = np.repeat(offsets[1:], sizes)
            out = np.zeros((len(levels), 1 + len(SPANS), part.num_rows))
            for ratios, found in zip(levels, out):
                sums = np.concatenate([[0.0], np.cumsum(ratios, dtype=np.float64)])
                found[0] = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(sizes, 1)
                for k, span in enumerate(SPANS if some.any() else (), 1):
                    first = np.arange(len(ratios))
                    last = np.minimum(first + span, ends)
                    means = (sums[last] - sums[first]) / np.repeat(np.minimum(sizes, span), sizes)
                    found[k, some] = np.maximum.reduceat(means, offsets[:-1][some])
            out = out.reshape(len(RATIOS), -1)
            yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, out)], [*part.schema.names, *RATIOS])


@dataclass(frozen=True)
class Calibration:
    """A logistic regression over the ratios."""

    weights: tuple[float, ...]
    constant: float

    @classmethod
    def fit(cls, ratios: np.ndarray, toxic: np.ndarray, shrink: float = 1.0) -> Calibration:
        """Fit by Newton's method; without rows of both classes, every score is the share of toxic rows."""
        if not len(toxic) or toxic.min() == toxic.max():
            return cls((0.0,) * len(RATIOS), 20.0 if len(toxic) and toxic[0] else -20.0)
        middle, scale = ratios.mean(axis=0), ratios.std(axis=0) + 1e-9
        x = np.column_stack([(ratios - middle) / scale, np.ones(len(ratios))])
        w, ridge = np.zeros(x.shape[1]), np.diag([shrink] * ratios.shape[1] + [1e-6])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (toxic - p) - ridge @ w)
            w += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        weights = w[:-1] / scale
        return cls(tuple(weights.tolist()), float(w[-1] - weights @ middle))

    def score(self) -> Column:
        total = F.lit(self.constant)
        for weight, ratio in zip(self.weights, RATIOS):
            total = total + F.lit(weight) * F.col(ratio)
        return 1 / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), total))))


@dataclass(frozen=True)
class ToxicityModel:
    """Log ratios of words and pairs, and what makes a score of them."""

    ratios: LogRatios
    calibration: Calibration | None = None

    def compare(self, docs: DataFrame) -> DataFrame:
        """Add to each row the length-normalised log-likelihood ratios (RATIOS) of its `text`, 0 where it has no words."""
        docs = docs.drop(*RATIOS)
        table = docs.sparkSession.sparkContext.broadcast(self.ratios)
        kind = ", ".join([*(f"`{name}` {kind}" for name, kind in docs.dtypes), *(f"{r} double" for r in RATIOS)])
        return docs.mapInArrow(partial(_compare, table=table), kind)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add to each row `score`, from 0 to 1, and `predicted`, which is 1 from a score of 0.5 on, else 0.

        Whole texts are scored where they are read, without a shuffle.  Null and empty texts get the
        score of a text that favours neither class.
        """
        scored = self.compare(docs).withColumn("score", self.calibration.score()).drop(*RATIOS)
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_toxicity(docs: DataFrame, labels: DataFrame, calibration_rows: int = 50_000) -> ToxicityModel:
    """Learn from `docs` (doc_id, text) what `labels` (doc_id, toxic of 0 or 1) marks.

    A null is no label, and of several labels of a document the largest holds.  A quarter of the labelled
    documents, by a hash of their id, calibrates the score, about `calibration_rows` of them at most; the
    language models count all the others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    labels = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("id")).agg((F.max("toxic") > 0).alias("toxic"))
    calibrates = F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(4)) == 0
    calibrating, counted = labels.agg(F.count_if(calibrates), F.count_if(~calibrates)).first()
    # Texts are read twice to learn from them; they stay where they are unless the labels are too many to be sent to them.
    learned = labels.where(~calibrates).hint("broadcast" if counted <= BROADCAST_LABELS else "merge")
    model = ToxicityModel(log_ratios(docs.join(learned, "id")))
    share = min(1.0, calibration_rows / max(1, calibrating))
    drawn = labels.where(calibrates & (F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * share)))
    rows = model.compare(docs.join(F.broadcast(drawn), "id")).select("toxic", *RATIOS).toArrow()
    ratios = np.column_stack([rows[r].to_numpy() for r in RATIOS])
    return ToxicityModel(model.ratios, Calibration.fit(ratios, np.array(rows["toxic"].to_pylist(), dtype=float)))
