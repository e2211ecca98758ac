"""Token ids and token counts of whole texts, with each distinct piece of text encoded once.

Both vocabularies split a text at white space before they merge characters, so a text's tokens are those
of its parts.  A worker keeps the parts that it has met, up to a fixed number, and encodes only new ones.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMO = 400_000
#: A word with its ids takes some 250 bytes, so a worker keeps at most about 500 MB, words and lower-case pieces together.
WORD_MEMO = 1_000_000
#: Control characters that Python takes for white space and the vocabularies do not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WHITE = " \t\n\v\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_MARKS = ".,;:!?"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> list[str]:
    """Characters that stand for bytes in byte-level vocabularies: printable Latin-1 for itself, the rest from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class ByteTokens:
    """Ids of a byte-level BPE vocabulary, read from its tokenizers JSON file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        byte = {c: b for b, c in enumerate(_byte_characters())}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._widths = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self._widths[i] = len(token)
        self._known: dict[str, bytes | None] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode(text, allowed_special="all"), dtype="<u4")

    def _learn(self, words: list[str]) -> None:
        """Encode new words together, each after the space that stands before it.

        A word that is empty or has white space at an edge has no ids of its own: the tokens around it
        depend on its neighbours.
        """
        joined = [w for w in words if w and w.strip(_WHITE) == w]
        if len(joined) < len(words):
            self._known |= dict.fromkeys(set(words).difference(joined))
        if joined:
            ids = self._encode(" " + " ".join(joined))
            ends = np.cumsum(np.fromiter((len(w.encode()) + 1 for w in joined), np.int64, len(joined)))
            cuts = (4 * (np.searchsorted(np.cumsum(self._widths[ids]), ends) + 1)).tolist()
            data = ids.tobytes()
            self._known |= {w: data[i:j] for w, i, j in zip(joined, [0, *cuts], cuts)}

    def ids(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self._known) > MEMO:
            self._known.clear()
        words = [text.split(" ") for text in texts]
        self._learn(list(set().union(*words).difference(self._known)))
        out = []
        for text, own in zip(texts, words):
            first = own[0]
            try:
                if not first or first[-1] in _WHITE:
                    raise TypeError
                own[0] = ""
                rest = b"".join(map(self._known.__getitem__, own[1:]))
                out.append(self._encode(first).tobytes() + rest)
            except TypeError:
                out.append(self._encode(text).tobytes())
        return out


class WordTokens:
    """Tokens of a vocabulary that lower-cases and drops white space, read from its tokenizers JSON file.

    `kept` turns the ids of a piece of text into what is remembered of it: a number or bytes that add up.
    """

    def __init__(self, path: str, kept: Callable[[list[int]], int | bytes]):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._normal, self._merge = self._tokenizer.normalizer.normalize_str, self._tokenizer.model.tokenize
        self._bytes = _byte_characters()
        self._kept = kept
        self._words: dict[str, int | bytes] = {}
        self._pieces: dict[str, int | bytes] = {}

    def _encode(self, text: str) -> int | bytes:
        return self._kept(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _merged(self, letters: str) -> int | bytes:
        """Tokens of lower-case letters, which go straight to the merges."""
        if letters not in self._pieces:
            shown = letters if letters.isascii() else "".join(map(self._bytes.__getitem__, letters.encode()))
            self._pieces[letters] = self._kept([token.id for token in self._merge(shown)])
        return self._pieces[letters]

    def _learn(self, word: str) -> int | bytes:
        """Tokens of a new word: those of its letters and of the punctuation behind them.

        Letters that do not stay letters when lower-cased, such as a capital I with a dot, join the
        punctuation behind them, so such a word is encoded as a whole.
        """
        letters = word.rstrip(_MARKS)
        plain = letters.lower() if letters.isascii() else self._normal(letters)
        if not letters.isalpha() or not plain.isalpha():
            return self._encode(word)
        marks = word[len(letters) :]
        if not marks:
            return self._merged(plain)
        if marks not in self._pieces:
            self._pieces[marks] = self._encode(marks)
        return self._merged(plain) + self._pieces[marks]

    def words(self, texts: list[str]) -> list[list[int | bytes]]:
        """For each text what is kept of its words in order, each distinct word having been encoded once."""
        for known in (self._words, self._pieces):
            if len(known) > WORD_MEMO:
                known.clear()
        words = [None if any(c in t for c in _SEPARATORS) else t.split() for t in texts]
        for word in set().union(*filter(None, words)).difference(self._words):
            self._words[word] = self._learn(word)
        return [[self._encode(t)] if own is None else list(map(self._words.__getitem__, own)) for t, own in zip(texts, words)]


def id_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


byte_tokens, word_tokens = cache(ByteTokens), cache(WordTokens)


def _counted(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    counter = word_tokens(path, len)
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            texts = part.column(1).fill_null("").to_pylist()
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array([sum(own) for own in counter.words(texts)], pa.int64())], ["id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count each document's tokens without building its ids.

    Returns one row per row of `docs`: the id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit`
    tokens).  Null and empty texts have 0 of both.  Special tokens' strings inside a text count as one
    token each, as the vocabulary's library has it.
    """
    counted = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(partial(_counted, path=vocabulary), "id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("id", id_col)
