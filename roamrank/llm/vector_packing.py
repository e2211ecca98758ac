"""Pack training examples into sequences under several limits at once.

Instruction data fills a sequence in more than one way: an example takes tokens, one segment (attention
kernels allow only so many) and loss-bearing tokens (its answer, not its prompt).  Each task keeps a pool of
examples and fills one sequence after another: of the examples that fit in every respect, it takes the one
whose needs point the same way as the room left, by the dot product of both.  Where none fits any more, a piece
of one example closes the gap, so next to nothing is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.llm.tokens import id_bytes, word_tokens

PLACED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, loss_tokens long, sequence_id long, offset long"
#: Tokens that a task keeps waiting, to choose from.
POOL = 1 << 20


class Limits(NamedTuple):
    """What a sequence holds at most."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096


class Pool:
    """Examples that wait for a place.  A row of `needs` is what is left of one: tokens, one segment, loss-bearing tokens."""

    def __init__(self, limits: Limits):
        self._limits = np.array(limits, dtype=np.int64)
        self.needs = np.zeros((0, 3), dtype=np.int64)
        self.examples: list[list] = []  # doc id, ids as bytes, place of the next token

    @property
    def tokens(self) -> int:
        return int(self.needs[:, 0].sum())

    def add(self, examples: list[tuple[int, bytes, int]]) -> None:
        """Take in (doc id, ids as bytes, tokens of the prompt)."""
        needs = [(len(ids) // 4, 1, len(ids) // 4 - prompt) for _, ids, prompt in examples]
        self.needs = np.vstack([self.needs, np.array(needs, dtype=np.int64).reshape(-1, 3)])
        self.examples += [[doc_id, ids, 0] for doc_id, ids, _ in examples]

    def _take(self, k: int, length: int) -> tuple:
        """Remove the first `length` tokens of an example: (doc id, start, length, checksum, all tokens, loss-bearing tokens)."""
        doc_id, ids, start = self.examples[k]
        total, _, loss = self.needs[k].tolist()
        paid = length - min(length, total - loss)
        if length == total:
            self.needs[k] = self.needs[-1]
            self.needs = self.needs[:-1]
            self.examples[k] = self.examples[-1]
            self.examples.pop()
        else:
            self.needs[k] -= (length, 0, paid)
            self.examples[k][2] += length
        return doc_id, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), len(ids) // 4, paid

    def sequence(self, size: int) -> list[tuple]:
        """Pieces that fill a sequence of `size` tokens: a part of an example that fills it alone, else whole examples as far as they fit."""
        room = np.minimum(self._limits, (size, *self._limits[1:]))
        pieces = []
        while room[0] and room[1] and self.examples:
            # A last segment has to close the gap, so only an example that does so exactly stays whole.
            fits = (self.needs <= room).all(axis=1) if room[1] > 1 else (self.needs[:, 0] == room[0]) & (self.needs[:, 2] <= room[2])
            # The most tokens that an example can give without more loss-bearing ones than there is room for.
            reach = np.minimum(np.minimum(self.needs[:, 0], room[0]), self.needs[:, 0] - self.needs[:, 2] + room[2])
            if fits.any() and (pieces or reach.max() < size):
                k = int(np.argmax(np.where(fits, self.needs @ (room / self._limits**2), -1)))
                length = int(self.needs[k, 0])
            else:
                k = int(np.lexsort((self.needs[:, 0], reach))[-1])
                length = int(reach[k])
                if not length:
                    break
            pieces.append(self._take(k, length))
            room -= (length, 1, pieces[-1][5])
        return pieces


def _examples(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int) -> Iterator[list[tuple[int, bytes, int]]]:
    words, end = word_tokens(vocabulary, id_bytes), id_bytes([end_id])
    for batch in batches:
        for begin in range(0, batch.num_rows, 200):
            part = batch.slice(begin, 200)
            prompts, texts = (list(map(b"".join, words.words(part.column(c).fill_null("").to_pylist()))) for c in ("prompt", "text"))
            yield [(i, p + t + end, len(p) // 4) for i, p, t in zip(part.column("doc_id").to_pylist(), prompts, texts)]


def _packed(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, limits: Limits) -> Iterator[pa.RecordBatch]:
    pool, number, rows = Pool(limits), TaskContext.get().partitionId() << 40, []

    def close(size: int) -> None:
        nonlocal number
        offset = 0
        for piece in pool.sequence(size):
            rows.append((*piece, number, offset))
            offset += piece[2]
        number += 1

    def flushed() -> pa.RecordBatch:
        names = [column.split()[0] for column in PLACED.split(", ")]
        batch = pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names)
        rows.clear()
        return batch

    for examples in _examples(batches, vocabulary, end_id):
        pool.add(examples)
        while pool.tokens > POOL:
            close(limits.tokens)
        if len(rows) > 10_000:
            yield flushed()
    while left := pool.tokens:
        close(limits.tokens if left >= limits.tokens else 1 << left.bit_length() - 1)
    if rows:
        yield flushed()


def pack_examples(
    examples: DataFrame, vocabulary: str, limits: Limits = Limits(), end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None
) -> DataFrame:
    """Place the tokens of every row in sequences that keep all `limits`.

    An example is its prompt, if `prompt_col` names one, then its text and `end_id`; the prompt bears no loss.
    Returns a row for each piece: doc_id, start (tokens before it in its example), length, ids_crc32 (of its ids
    as little-endian 32-bit integers), doc_tokens, loss_tokens, sequence_id and offset (place in the sequence).
    Sequences are full where the limits on segments and loss allow it; what is left at the end of a task goes
    into sequences whose lengths are powers of two, which need no padding either.  Null texts are empty and
    so have the one token `end_id`; repeated rows are examples of their own; an empty table gives an empty one.
    """
    if min(limits) < 1:
        raise ValueError("each limit must be 1 or more")
    prompt = F.lit("") if prompt_col is None else F.col(prompt_col)
    rows = examples.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), prompt.alias("prompt"))
    placed = rows.mapInArrow(partial(_packed, vocabulary=vocabulary, end_id=end_id, limits=limits), PLACED)
    return placed if id_col == "doc_id" else placed.withColumnRenamed("doc_id", id_col)
