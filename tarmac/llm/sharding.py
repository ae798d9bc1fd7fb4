"""Place rows on shards with a hierarchical weighted hash tree.

A row descends from the root to a region, a rack and a shard.  At each node
every child draws a number from the row's key and its own name, scaled by its
weight, and the smallest draw wins, so that a child gets rows in proportion to
its weight.  Raising one child's weight changes only that child's draws: rows
move into it and nowhere else, and other subtrees keep theirs.  New shards come
as a region of their own, so growth takes rows only into the new shard.

The key alone decides.  Rows with equal keys share a shard; a null key counts as
one more key value.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

Tree = dict[str, dict[str, dict[int, float]]]


def shard_tree(shards: int, planned: int, per_rack: int = 2, racks_per_region: int = 2) -> Tree:
    """Regions of racks of equally weighted shards 0 to ``shards`` - 1.

    The first ``planned`` shards fill racks and regions in order; each later one
    is a region of its own until the tree is planned anew.
    """
    tree: Tree = {}
    for shard in range(shards):
        if shard < planned:
            rack = shard // per_rack
            region = f"region{rack // racks_per_region}"
        else:
            rack, region = f"new{shard}", f"new{shard}"
        tree.setdefault(region, {}).setdefault(f"{region}/rack{rack}", {})[shard] = 1.0
    return tree


def place(key: Column, tree: Tree) -> Column:
    """The shard that the tree gives to a key."""
    racks = {rack: sum(shards.values()) for region in tree.values() for rack, shards in region.items()}
    children = {"": {region: sum(racks[r] for r in inside) for region, inside in tree.items()}}
    for region, inside in tree.items():
        children[region] = {rack: racks[rack] for rack in inside}
        for rack, shards in inside.items():
            children[rack] = {str(shard): weight for shard, weight in shards.items()}
    branches = F.create_map(*[x for node, below in children.items() for x in (
        F.lit(node), F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"))
                               for name, weight in below.items() if weight > 0]))])

    def draw(child: Column) -> Column:
        # 52 bits of the hash as a number strictly between 0 and 1
        unit = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
        return F.struct((-F.log(unit) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _ in ("region", "rack", "shard"):
        node = F.array_min(F.transform(F.element_at(branches, node), draw))["name"]
    return node.cast("int")


def assign_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text",
                  slices: int | None = None) -> DataFrame:
    """Shard, place within the shard and size of every row.

    Returns the key, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``shard``,
    ``slot`` (gapless from 0 in each shard) and ``grown_shard`` (the shard with
    one more of them).  A shard is numbered in ``slices`` parts side by side,
    which their counts then join up, so no task holds a whole shard.
    """
    slices = slices or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_, body = F.col(f"`{key}`"), F.coalesce(F.col(f"`{text}`"), F.lit(""))
    part = F.pmod(F.xxhash64(id_, F.lit("slice")), F.lit(slices)).cast("int")
    shard = place(id_, shard_tree(shards, shards))
    rows = docs.select(
        id_.alias("k"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), shard.alias("shard"),
        place(id_, shard_tree(shards + 1, shards)).alias("grown_shard"), part.alias("part"))
    before = (docs.select(shard.alias("shard"), part.alias("part")).groupBy("shard", "part").count()
              .select("shard", "part", F.coalesce(F.sum("count").over(
                  Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)).alias("before")))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("k", "text_crc32", "size")) - 1
    return (rows.withColumn("inside", inside).join(before, ["shard", "part"])
            .select(F.col("k").alias(key), "size", "text_crc32", "shard",
                    (F.col("before") + F.col("inside")).alias("slot"), "grown_shard"))
