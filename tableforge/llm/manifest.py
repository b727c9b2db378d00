"""A hash tree over a table, with a proof for every row that it belongs to the table.

Rows are leaves, ordered within groups; a few nodes side by side become one node above,
the hash of their hashes, until a group has one node left, its subroot. The subroots form
the same kind of tree, whose last node stands for the whole table. A row's proof lists the
other hashes on its way up, so anyone who holds the root can check the row without the
table.

The tree is built in storeys. A node's place in its group is written as digits, and all
digits but the last few name a block of bounded size. One shuffle brings the nodes of a
block together; then one digit after the other is grouped away, and each new node keeps
its children as nested structs. What is left of a block is one row: it is unfolded into
the proofs of its nodes without a join, and its top node enters the next storey. With
256 nodes a block, ten billion rows need five storeys. Coming back down, a block's own
proof is added to those of its nodes, one row per block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableforge.llm.common import stored
from tableforge.operators.joins import measured_side
from tableforge.session import shuffle_partitions

FANOUT = 2
# Digits grouped away within one block: a block holds FANOUT ** BLOCK_DIGITS nodes at most.
BLOCK_DIGITS = 8
PROOF = "array<struct<left:string,right:string>>"


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 of values that cannot run into each other: each is `-` for NULL, else its length in bytes, a colon and the value."""
    sized = [F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")) for c in columns]
    return F.sha2(F.concat(*[F.coalesce(s, F.lit("-")) for s in sized]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's hash and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all hashes of a proof, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _in_order(leaves: DataFrame) -> DataFrame:
    """Append ``place``, from 0 in each ``grp`` by ``id``, and ``total``, the size of the group.

    Groups are cut into ranges of ids, each numbered on its own, so a large group is
    numbered by many tasks.
    """
    ranges = 4 * shuffle_partitions(leaves.sparkSession)
    bounds = sorted(set(leaves.approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    cuts = F.array(*[F.lit(int(b)) for b in bounds]) if bounds else F.array().cast("array<bigint>")
    parted = leaves.withColumn("part", F.size(F.filter(cuts, lambda cut: cut <= F.col("id"))))
    counts = parted.groupBy("grp", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("grp").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offset, total = F.coalesce(F.sum("n").over(earlier), F.lit(0)), F.sum("n").over(Window.partitionBy("grp"))
    offsets = measured_side(counts.select("grp", "part", offset.alias("offset"), total.alias("total")))
    within = F.row_number().over(Window.partitionBy("grp", "part").orderBy("id", "hash")) - 1
    return parted.withColumn("within", within).join(offsets, ["grp", "part"]).select("grp", "item", "hash", (F.col("offset") + F.col("within")).alias("place"), "total")


def _blocks(nodes: DataFrame, fanout: int, digits: int) -> DataFrame:
    """One row per block of ``nodes`` (grp, place, total, hash, item).

    Returns grp, ``place`` of the block, ``total``, the nodes that its group has on this
    storey, ``hash``, the block's top node, and ``below``, its nodes as nested structs.
    """
    width = fanout**digits
    level = nodes.select("grp", F.expr(f"place div {width}").alias("block"), F.pmod("place", F.lit(width)).alias("digits"), "total", "hash", F.col("item").alias("below"))
    # Every grouping below keeps this partitioning, so the nodes are shuffled once.
    level = level.repartition("grp", "block")
    for height in range(digits):
        child = F.struct(F.pmod("digits", F.lit(fanout)).alias("digit"), "hash", "below")
        level = level.groupBy("grp", "block", "total", F.expr(f"digits div {fanout}").alias("digits")).agg(F.array_sort(F.collect_list(child)).alias("below"))
        # A group that is down to one node keeps it.
        joined = F.sha2(F.array_join(F.col("below")["hash"], ""), 256)
        level = level.withColumn("hash", F.when(F.col("total") > fanout**height, joined).otherwise(F.col("below")[0]["hash"]))
    return level.select("grp", F.col("block").alias("place"), "total", "hash", "below")


def _unfolded(below: Column, height: int, above: Column, total: Column, fanout: int) -> Column:
    """The nodes in nested structs of some ``height`` as one array of structs (item, hash, proof)."""

    def entry(child: Column) -> Column:
        beside = lambda wanted: F.array_join(F.filter(below, wanted)["hash"], "")
        left, right = beside(lambda other: other["digit"] < child["digit"]), beside(lambda other: other["digit"] > child["digit"])
        step = F.when(total > fanout**height, F.array(F.struct(left.alias("left"), right.alias("right")))).otherwise(F.array().cast(PROOF))
        proof = F.concat(step, above)
        if height:
            return _unfolded(child["below"], height - 1, proof, total, fanout)
        return F.struct(child["below"].alias("item"), child["hash"].alias("hash"), proof.alias("proof"))

    nodes = F.transform(below, entry)
    return F.flatten(nodes) if height else nodes


def _proven(nodes: DataFrame, fanout: int, digits: int, tops: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ``nodes`` (grp, place, total, hash, item) as grp, item, hash, ``proof`` and what ``tops`` adds.

    ``tops`` maps the last node of each group (grp, hash) to grp, the proof of that node
    and further columns that all nodes of the group get.
    """
    most = nodes.agg(F.max("total")).first()[0] or 1
    storeys = []
    while not storeys or most > 1:
        storeys.append(stored(_blocks(nodes, fanout, digits), "hash-blocks"))
        most = -(-most // fanout**digits)
        nodes = storeys[-1].select("grp", "place", F.ceil(F.col("total") / fanout**digits).alias("total"), "hash", F.col("place").alias("item"))
    above = tops(nodes.select("grp", "hash")).withColumn("place", F.lit(0).cast("long"))
    for storey in reversed(storeys):
        joined = storey.drop("hash").join(above, ["grp", "place"])
        unfolded = F.explode(_unfolded(F.col("below"), digits - 1, F.col("proof"), F.col("total"), fanout))
        more = [c for c in above.columns if c not in ("grp", "place", "hash", "proof")]
        above = joined.select("grp", *more, unfolded.alias("node")).select("grp", *more, "node.hash", F.col("node.item").alias("place"), "node.proof")
    return above.withColumnRenamed("place", "item")


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = FANOUT, block_digits: int = BLOCK_DIGITS) -> DataFrame:
    """Append ``subroot``, ``root`` and ``proof`` to ``rows``, whose column ``leaf`` holds the hash of each row.

    Leaves are ordered by the integer column ``order`` within ``group``, NULL first, ties
    by hash; the groups by name in UTF-8, NULL first. Every ``fanout`` nodes side by side
    become the hash of their hashes, the last few too, until one is left. All columns of
    ``rows`` are carried through the tree, so keep large ones out. Repeated rows are
    leaves of their own; existing columns with the appended names are replaced.
    """
    rows = rows.drop("subroot", "root", "proof")
    # Nothing sorts before the empty text, which stands for NULL.
    named = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(named.alias("grp"), F.col(order).cast("long").alias("id"), F.col(leaf).alias("hash"), F.struct(*rows.columns).alias("item"))
    placed = stored(_in_order(stored(leaves, "hash-leaves")), "placed-leaves")

    def whole(last: DataFrame) -> DataFrame:
        return last.select("grp", F.col("hash").alias("root"), F.array().cast(PROOF).alias("proof"))

    def joined_groups(subroots: DataFrame) -> DataFrame:
        # One row per group.
        place = F.row_number().over(Window.orderBy("grp")) - 1
        nodes = subroots.select(F.lit("").alias("grp"), place.cast("long").alias("place"), F.count(F.lit(1)).over(Window.partitionBy()).alias("total"), "hash", F.col("grp").alias("item"))
        found = _proven(stored(nodes, "subroots"), fanout, block_digits, whole)
        return found.select(F.col("item").alias("grp"), F.col("hash").alias("subroot"), "root", "proof")

    proven = _proven(placed, fanout, block_digits, joined_groups)
    return proven.select("item.*", "subroot", "root", "proof")
