"""Pack documents into token sequences of one length with as few sequences as can be.

Only the histogram of piece lengths decides which lengths share a sequence, so the plan is made from that
histogram, of at most `size` numbers, on the driver.  The configuration linear program over it asks how
often to use each configuration, a set of lengths that fits a sequence.  Multiplicative weights price the
lengths, a knapsack dynamic program finds the best configurations at those prices, and what remains after
whole numbers of them is put in by best fit.  Spark numbers the pieces of each length and looks up their place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.llm.shared import numbered, saved
from roamrank.llm.tokens import byte_tokens

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
Configuration = dict[int, int]


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, size: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder, end = byte_tokens(vocabulary), int(end_id).to_bytes(4, "little")
    for batch in batches:
        for begin in range(0, batch.num_rows, 500):
            part = batch.slice(begin, 500)
            columns: tuple[list, ...] = ([], [], [], [], [], [])
            for doc_id, own_ids in zip(part.column(0).to_pylist(), encoder.ids(part.column(1).fill_null("").to_pylist())):
                ids = own_ids + end
                total = len(ids) // 4
                starts = [0, *range(total % size or size, total, size)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total])):
                    own = ids[4 * start : 4 * stop]
                    for column, value in zip(columns, (doc_id, piece, start, stop - start, zlib.crc32(own), own)):
                        column.append(value)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            n = 6 if with_ids else 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns[:n], kinds)], names[:n])


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int = 2, size: int = 1024, with_ids: bool = False) -> DataFrame:
    """Each document's token ids, followed by `end_id`, in pieces of at most `size`.

    Only longer documents are cut; all their pieces but the first are full.  A null text is empty and so
    has the one token `end_id`.  With `with_ids`, `ids` holds them as little-endian 32-bit integers.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    step = partial(_pieces, vocabulary=vocabulary, end_id=end_id, size=size, with_ids=with_ids)
    return docs.mapInArrow(step, PIECE + ", ids binary" * with_ids)


class Knapsack:
    """For each capacity, the most valuable multiset of lengths with no length more often than `counts` has it."""

    def __init__(self, prices: np.ndarray, counts: np.ndarray, size: int):
        self.items: list[tuple[int, int]] = []
        best = np.zeros(size + 1)
        taken = []
        for length in np.flatnonzero(counts).tolist():
            left, many = min(int(counts[length]), size // length), 1
            while left:
                many = min(many, left)
                left -= many
                weight = many * length
                better = best[:-weight] + many * prices[length] > best[weight:]
                take = np.zeros(size + 1, dtype=bool)
                take[weight:] = better
                best[weight:] = np.where(better, best[:-weight] + many * prices[length], best[weight:])
                self.items.append((length, many))
                taken.append(take)
                many *= 2
        self._taken = taken

    def best(self, capacity: int) -> Configuration:
        found: Configuration = {}
        for (length, many), take in zip(reversed(self.items), reversed(self._taken)):
            if take[capacity]:
                found[length] = found.get(length, 0) + many
                capacity -= many * length
        return found


def best_fit(counts: np.ndarray, size: int) -> list[tuple[Configuration, int]]:
    """Best-fit-decreasing over a histogram; sequences with the same content are handled together."""
    groups: list[list] = []  # room left, configuration, how many such sequences
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for group in sorted((g for g in groups if g[0] >= length), key=lambda g: g[0]):
            fit = group[0] // length
            whole = min(group[2], left // fit)
            rest = min(left - whole * fit, fit) if whole < group[2] else 0
            if whole < group[2]:
                groups.append([group[0], group[1], group[2] - whole - bool(rest)])
            if rest:
                groups.append([group[0] - rest * length, group[1] | {length: rest}, 1])
            group[:] = [group[0] - fit * length, group[1] | {length: fit}, whole]
            left -= whole * fit + rest
            if not left:
                break
        fit = size // length
        if left >= fit:
            groups.append([size - fit * length, {length: fit}, left // fit])
        if left % fit:
            groups.append([size - left % fit * length, {length: left % fit}, 1])
        groups = [g for g in groups if g[2]]
    return [(configuration, times) for _, configuration, times in groups]


def plan_sequences(counts: np.ndarray, size: int, rounds: int = 12, rate: float = 0.5, slack: int = 4) -> list[tuple[Configuration, int]]:
    """Configurations, and how often each is used, that place every piece of the histogram `counts`.

    Long pieces are dearest for their length, as short ones still fill gaps later; by multiplicative
    updates a length grows dearer while more of it remains than of the others.  In each round one dynamic
    program gives, for every length, the best configuration that holds it.  Those that leave no room, or
    in round k no more than `slack` * k tokens, are used up to half of what the remaining pieces allow, so
    that new prices can steer the rest.
    """
    lengths = np.arange(size + 1, dtype=float)
    left, weights, plan = counts.copy(), lengths / size, []
    for step in range(rounds):
        if not left.any():
            break
        share = np.divide(left, counts, where=counts > 0, out=np.zeros(size + 1))
        weights *= np.exp(rate * (share - left.sum() / counts.sum()))
        prices = Knapsack(lengths * (1 + weights / weights.max()), left, size)
        for length in np.flatnonzero(left)[::-1].tolist():
            found = prices.best(size - length)
            found[length] = found.get(length, 0) + 1
            most = min(int(left[k]) // n for k, n in found.items())
            if most and sum(k * n for k, n in found.items()) >= size - slack * step:
                times = most if step == rounds - 1 else (most + 1) // 2
                plan.append((found, times))
                for k, n in found.items():
                    left[k] -= n * times
    return plan + best_fit(left, size)


def _places(plan: list[tuple[Configuration, int]]) -> dict[int, np.ndarray]:
    """By length, rows in the order of the pieces' numbers: first number, pieces a sequence, first sequence, offset."""
    rows: dict[int, list] = {}
    used: dict[int, int] = {}
    sequence = 0
    for configuration, times in plan:
        offset = 0
        for length, many in sorted(configuration.items(), reverse=True):
            rows.setdefault(length, []).append((used.get(length, 0), many, sequence, offset))
            used[length] = used.get(length, 0) + many * times
            offset += many * length
        sequence += times
    return {length: np.array(own, dtype=np.int64) for length, own in rows.items()}


def _placed(batches: Iterator[pa.RecordBatch], places: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, numbers = batch["length"].to_numpy(), batch["_number"].to_numpy()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        order = np.argsort(lengths, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
            length = int(lengths[rows[0]])
            own = places[length]
            first, many, base, at = own[np.searchsorted(own[:, 0], numbers[rows], side="right") - 1].T
            sequence[rows] = base + (numbers[rows] - first) // many
            offset[rows] = at + (numbers[rows] - first) % many * length
        kept = batch.drop_columns(["_number"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)], [*kept.schema.names, "sequence_id", "offset"])


def pack_sequences(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Add `sequence_id` and `offset` to rows of doc_id, piece, length and more; no sequence exceeds `size`.

    The pieces of a sequence follow each other without gaps from offset 0.  Repeated rows are pieces of
    their own.  An empty table gives an empty one.
    """
    pieces = saved(pieces)
    counts = np.zeros(size + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().toLocalIterator():
        counts[length] = n
    kind = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes) + ", sequence_id long, offset long"
    places = _places(plan_sequences(counts, size))
    return numbered(pieces, ["length"], ["doc_id", "piece"], "_number").mapInArrow(partial(_placed, places=places), kind)
