"""Place documents in shards by weighted hash draws down a tree of regions, racks and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamrank.llm.shared import numbered

Tree = list[list[list[float]]]


def shard_tree(shards: int, per_rack: int = 5, racks: int = 2, grouped: int = 40) -> Tree:
    """Weights of `shards` equal shards, by region and rack.

    The first `grouped` shards fill regions of `racks` racks.  Each one after them is a region of its own, so that
    whatever is added later takes rows only into itself.
    """
    region, first = per_rack * racks, min(shards, grouped)
    full = [[[1.0] * min(per_rack, first - rack) for rack in range(start, min(start + region, first), per_rack)] for start in range(0, first, region)]
    return full + [[[1.0]]] * (shards - first)


def _draw(weights: Column, *path: Column) -> Column:
    """Index of the winning child: each draws an exponential time at the rate of its weight, the first wins.

    A draw depends on the key and the child's place only, so a changed weight moves keys to or from that
    child and never between others.
    """
    def time(weight: Column, child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(*path, child), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / weight).alias("time"), child.alias("child"))

    return F.array_min(F.transform(weights, time))["child"]


def shard_of(key: str, tree: Tree) -> Column:
    """Number of the shard that a key falls to, shards being counted through the tree from 0."""
    def literal(values):
        return F.array(*map(literal, values)) if isinstance(values, list) else F.lit(values)

    firsts, count = [], 0
    for region in tree:
        firsts.append([])
        for rack in region:
            firsts[-1].append(count)
            count += len(rack)
    region = _draw(literal([float(sum(map(sum, racks))) for racks in tree]), F.col(key))
    inside = F.transform(F.array(region), lambda r: F.struct(r.alias("r"), _draw(literal([[float(sum(x)) for x in racks] for racks in tree])[r], F.col(key), r).alias("k")))
    leaf = F.transform(inside, lambda p: literal(firsts)[p["r"]][p["k"]] + _draw(literal(tree)[p["r"]][p["k"]], F.col(key), p["r"], p["k"]))
    return leaf[0].cast("int")


def place_in_shards(docs: DataFrame, tree: Tree, key: str = "doc_id", order: list[str] | None = None) -> DataFrame:
    """Add `shard` and `slot`, the row's place in its shard, numbered from 0 without gaps.

    The key and the tree alone decide the shard: rows that repeat a key stay together, rows with a null
    key share one shard.  Changing weights in one region moves rows only into or out of that region and
    inside it; a shard added as a region of its own takes rows only into itself.
    """
    return numbered(docs.withColumn("shard", shard_of(key, tree)), ["shard"], order or [key], "slot")
