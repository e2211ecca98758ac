"""Near-duplicate documents by HyperMinHash.

Each document's set of word shingles is summed up in registers: the shingles' hashes are dealt into
buckets, and of a bucket's smallest hash only the count of leading zeros and a few mantissa bits are
stored.  Documents that agree in a whole band of registers meet in a candidate group; inside a group
the share of equal registers, corrected for chance collisions, estimates the Jaccard similarity, and
pairs that may reach the threshold are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.llm.components import components, smallest_reachable
from roamrank.llm.shared import saved
from roamrank.llm.words import mix, shingle_sets

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
BLOCK = 128

_LOW = np.uint64(0xFFFFFFFF)
_32 = np.uint64(32)
_seeds = mix(np.arange(1, REGISTERS + 4, dtype=np.uint64))


def _compressed(x: np.ndarray) -> np.ndarray:
    """Leading-zero count and the bits after the leading one of 64-bit fractions, in 16 bits."""
    x = x | np.uint64(1)
    length = np.frexp((x >> np.uint64(11)).astype(np.float64))[1] + 11
    length[x < 2048] = 11
    zeros = (64 - length).astype(np.uint64)
    mantissa = ((x << zeros) << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    return ((zeros << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set of shingle hashes.

    Buckets that stay empty are filled by dealing the whole set anew with other hashes, and the few left
    after that by a hash of their own, so that equal registers occur with the probability of the Jaccard
    similarity for sets of any size.
    """
    out = np.zeros(REGISTERS, dtype=np.uint16)
    empty = np.ones(REGISTERS, dtype=bool)
    for attempt in range(3):
        hashes = np.sort(mix(shingles ^ _seeds[REGISTERS + attempt]))
        spread = (hashes >> _32) * np.uint64(REGISTERS)
        bucket = (spread >> _32).astype(np.int64)
        first = np.ones(len(hashes), dtype=bool)
        np.not_equal(bucket[1:], bucket[:-1], out=first[1:])
        first &= empty[bucket]
        at = bucket[first]
        out[at] = _compressed(((spread[first] & _LOW) << _32) | (hashes[first] & _LOW))
        empty[at] = False
        if not empty.any():
            return out
    rest = np.flatnonzero(empty)
    step = max(1, 200_000 // len(rest))
    lowest = np.full(len(rest), np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(0, len(shingles), step):
        np.minimum(lowest, mix(shingles[k : k + step, None] ^ _seeds[rest]).min(axis=0), out=lowest)
    out[rest] = _compressed(lowest)
    return out


def estimated_jaccard(equal: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sets of n and m members from their share of equal registers.

    Minima of different members fall into one register value with probability
    0.72 * 2^-bits * nm / (n + m)^2, which is taken off.
    """
    chance = 0.7213 * 2.0**-MANTISSA_BITS * n * m / np.maximum(n + m, 1.0) ** 2
    return (equal - chance) / (1 - chance)


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            sets = shingle_sets(part.column(1), width)
            prints = [mix(s).sum() if len(s) else np.uint64(0) for s in sets]
            more = [mix(s ^ _seeds[0]).sum() if len(s) else np.uint64(0) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array(prints, np.uint64).view(np.int64)),
                    pa.array(np.array(more, np.uint64).view(np.int64)),
                    pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                ["id", "n_shingles", "print_a", "print_b", "registers"],
            )


def _linked_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (key, id) rows: a link from each id to the smallest with its key, and each key's smallest id.

    Links have no key.  However many rows share a key, one row per partition goes on with it.
    """
    for batch in batches:
        keys, ids = batch["key"].to_numpy(), batch["id"].to_numpy()
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        first = np.ones(len(keys), dtype=bool)
        np.not_equal(keys[1:], keys[:-1], out=first[1:])
        lowest = ids[first][np.cumsum(first) - 1]
        nodes, roots = smallest_reachable(ids[~first], lowest[~first])
        moved = nodes != roots
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([pa.nulls(int(moved.sum()), pa.int64()), pa.array(keys[first])]),
                pa.array(np.concatenate([nodes[moved], ids[first]])),
                pa.concat_arrays([pa.array(roots[moved]), pa.nulls(int(first.sum()), pa.int64())]),
            ],
            ["key", "id", "smallest"],
        )


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 20_000):
            part = batch.slice(start, 20_000)
            bands = np.frombuffer(b"".join(part["registers"].to_pylist()), np.uint16).reshape(-1, BANDS, ROWS).astype(np.uint64)
            keys = np.broadcast_to(_seeds[:BANDS], bands.shape[:2])
            for k in range(ROWS):
                keys = mix(keys + bands[:, :, k])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(part["id"].to_numpy(), BANDS))], ["key", "id"]
            )


def _whole(step, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give `step` all narrow rows of a partition at once."""
    kept = [b for b in batches if b.num_rows]
    if kept:
        yield from step(iter(pa.Table.from_batches(kept).combine_chunks().to_batches()))


def _first_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _linked_keys(_band_keys(batches))


def same_key_links(rows: DataFrame, step=_linked_keys) -> tuple[DataFrame, DataFrame]:
    """Links that connect all ids sharing a key, and for each key its smallest id.

    Keys meet first inside each batch and then across partitions, so a key that a third of all rows
    share still costs each task no more than one row per batch.
    """
    kind = "key long, id long, smallest long"
    near = saved(rows.mapInArrow(step, kind))
    far = saved(near.where("key is not null").select("key", "id").repartition("key").mapInArrow(partial(_whole, _linked_keys), kind))
    links = near.unionByName(far).where("key is null").select("id", "smallest")
    return links, far.where("key is not null").select("key", "id")


def _confirm(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links inside each run of rows with one `cell`, which are sorted to stand together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        cut = int(np.searchsorted(cells == cells[-1], True)) if len(cells) else 0
        if cut:
            yield from _confirm_cells(pa.Table.from_batches([*held, batch.slice(0, cut)]), width, percent)
            held = []
        if len(cells):
            held.append(batch.slice(cut))
    if held:
        yield from _confirm_cells(pa.Table.from_batches(held), width, percent)


def _confirm_cells(rows: pa.Table, width: int, percent: int) -> Iterator[pa.RecordBatch]:
    rows = rows.combine_chunks()
    cells = rows["cell"].to_numpy()
    edges = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
    found: list[tuple[int, int]] = []
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if end - start > 1:
            group = rows.slice(start, end - start)
            found += _links(group["id"].to_numpy(), group["side"].to_numpy(), shingle_sets(group["text"].combine_chunks(), width), percent)
    if found:
        a, b = zip(*found)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["id", "smallest"])


def _links(ids: np.ndarray, side: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what pairs of similar sets connect; with two sides, only pairs across them are compared."""
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([registers(s) for s in sets])
    lowest_estimate = percent / 100 - 5 * np.sqrt(0.25 / REGISTERS)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    marked = np.zeros(int(codes.max()) + 1, dtype=np.int64)
    root = np.arange(len(ids))
    two_sides = side.min() != side.max()
    found = []
    for k in range(len(ids) - 1):
        others = root != root[k]
        others &= (side != side[k]) if two_sides else (np.arange(len(ids)) > k)
        if two_sides and side[k]:
            continue
        equal = (sketches == sketches[k]).mean(axis=1)
        others &= estimated_jaccard(equal, sizes[k], sizes) >= lowest_estimate
        if not others.any():
            continue
        own = codes[starts[k] : starts[k] + sizes[k]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        for j in np.flatnonzero(others & (100 * shared >= percent * (sizes + sizes[k] - shared))).tolist():
            if root[j] != root[k]:
                found.append((int(ids[k]), int(ids[j])))
                root[root == root[j]] = root[k]
    return found


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of `width`-word shingles have a Jaccard similarity of `percent` or more.

    Returns one row per document: the id, n_shingles, component_id (the smallest id reachable over
    links) and kept (whether it is that id).  Null, empty and blank texts have no shingles and link with
    nothing; rows that repeat an id count as one document, each returned; rows with a null id are
    returned as kept and link with nothing.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = saved(docs.mapInArrow(partial(_signatures, width=width), "id long, n_shingles long, print_a long, print_b long, registers binary"))
    full = signed.where("id is not null and n_shingles > 0")

    copies, firsts = same_key_links(full.select(F.xxhash64("print_a", "print_b", "n_shingles").alias("key"), "id"))
    one_each = full.join(firsts.select("id").distinct(), "id", "left_semi").select("id", "registers")

    groups = components(same_key_links(one_each, _first_keys)[0])
    grouped = groups.unionByName(groups.select(F.col("parent").alias("node"), "parent").distinct())
    candidates = grouped.select(F.col("node").alias("id"), F.col("parent").alias("cluster"))
    found = components(copies.unionByName(_confirmed(candidates, docs, width, percent)))
    component = F.coalesce("parent", "id")
    return (
        signed.select("id", "n_shingles").join(found.withColumnRenamed("node", "id"), "id", "left")
        .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
    )


def _confirmed(candidates: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (id, smallest) that connect all similar documents of each candidate group (id, cluster).

    A group is cut into blocks of about BLOCK documents, each with the group's first document added.  What
    is linked with the first document after that needs no comparison among itself, so a group of near
    copies costs work in proportion to its size.  Only the documents left apart meet all others of a group.
    """
    kind, confirm = "id long, smallest long", partial(_confirm, width=width, percent=percent)
    sizes = candidates.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = saved(candidates.join(saved(sizes), "cluster"))
    own = F.when(F.col("id") == F.col("cluster"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(_block("blocks")))
    near = placed.join(docs, "id").select("cluster", F.explode(own).alias("block"), F.lit(0).alias("side"), "id", "text")
    near = components(_in_cells(near, "cluster", "block").mapInArrow(confirm, kind)).select(F.col("node").alias("id"), F.col("parent").alias("smallest"))

    apart = F.coalesce("smallest", "id") != F.col("cluster")
    large = saved(placed.where("blocks > 1").join(near, "id", "left").select("id", "cluster", apart.alias("apart")))
    sizes = large.groupBy("cluster").agg(
        F.ceil(F.count_if("apart") / BLOCK).cast("int").alias("apart_blocks"), F.ceil(F.count_if(~F.col("apart")) / BLOCK).cast("int").alias("other_blocks")
    )
    block = F.when(F.col("apart"), _block("apart_blocks")).otherwise(F.col("apart_blocks") + _block("other_blocks"))
    partners = F.col("apart_blocks") + F.when(F.col("apart"), F.col("other_blocks")).otherwise(0)
    far = (
        large.join(saved(sizes.where("apart_blocks > 0")), "cluster").select("id", "cluster", block.alias("block"), partners.alias("partners"))
        .join(docs, "id").select("*", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)).alias("partner"))
        .select("cluster", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"), (F.col("block") > F.col("partner")).cast("int").alias("side"), "id", "text")
    )
    return near.unionByName(_in_cells(far, "cluster", "low", "high").mapInArrow(confirm, kind))


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.greatest(F.col(blocks), F.lit(1))).cast("int")


def _in_cells(rows: DataFrame, *key: str) -> DataFrame:
    """Bring the texts that share a key together in one task, one key after another."""
    return rows.select(F.xxhash64(*key).alias("cell"), "side", "id", "text").repartition("cell").sortWithinPartitions("cell")
