"""A manifest that proves each row of a table: Merkle trees per group of rows under one root.

Nodes first know one step of their proof: the sibling that their parent's digest needs.  Proofs then grow by
pointer jumping.  The table of nodes is joined with itself, every node appends the steps of the ancestor it points
to and takes over its pointer, so the distance doubles with each join until the leaves reach their root.

Inner nodes are made several levels at a time, from aligned runs of nodes, so the number of jobs grows with the
logarithm of the table and no task holds more than one run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text import numbered, staged

LEVELS = 10  # levels made in one pass, from runs of 2 ** LEVELS nodes
LEFT, RIGHT, ALONE = b"l", b"r", b"-"


def row_digest(*values: Column) -> Column:
    """SHA-256 (hexadecimal) of values written as ``bytes:value``, a null as ``-``."""
    def written(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def _parents(digests: Column) -> Column:
    """Digests of every two consecutive nodes; a last one without a partner is hashed alone."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / 2).cast("int")), lambda i: F.sha2(
        F.concat(F.get(digests, 2 * i), F.coalesce(F.get(digests, 2 * i + 1), F.lit(""))), 256))


def tree_nodes(leaves: DataFrame, job: str) -> tuple[DataFrame, int]:
    """All nodes of the trees over ``leaves`` (tree, place, digest), and the height of the tallest.

    Nodes have tree, level, place, digest and steps: how to get from their digest to the parent's, empty for a
    root.  A step is a byte for the sibling's side and its digest, or the byte for ``ALONE``.
    """
    last = F.max("place")  # of n leaves, levels above them: as many as n - 1 has binary digits
    heights = staged(leaves.groupBy("tree").agg(F.when(last > 0, F.length(F.bin(last))).otherwise(0).alias("height")), f"{job}-heights")
    height = heights.agg(F.max("height")).first()[0] or 0
    open_, nodes = leaves.join(heights, "tree"), []
    for low in range(0, height + 1, LEVELS):
        run = open_.groupBy("tree", "height", F.shiftright("place", LEVELS).alias("run")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("n")).withColumn("digests", F.col("n.digest"))
        left = F.col("height") - low
        rising = F.aggregate(F.sequence(F.lit(1), F.least(left, F.lit(LEVELS))), F.array("digests"),
                             lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))
        levels = staged(run.select("tree", "height", "run", F.when(left > 0, rising).otherwise(F.array("digests")).alias("levels")), job)
        each = levels.select("tree", "height", "run", F.posexplode("levels").alias("up", "digests"))
        # a run's last level begins the next pass, unless it is the root
        root = F.col("height") == F.col("up") + low
        here = each.filter((F.col("up") < LEVELS) | root).select("tree", "height", "run", "up", "digests", F.posexplode("digests").alias("i", "digest"))
        sibling = F.unhex(F.get("digests", F.col("i").bitwiseXOR(F.lit(1))))
        step = F.when(sibling.isNull(), F.lit(ALONE)).otherwise(F.concat(F.when(F.col("i") % 2 == 1, F.lit(LEFT)).otherwise(F.lit(RIGHT)), sibling))
        place = F.expr(f"shiftleft(run, {LEVELS} - up)") + F.col("i")
        nodes.append(here.select(
            "tree", (F.col("up") + low).alias("level"), place.alias("place"),
            "digest", F.when(root, F.array().cast("array<binary>")).otherwise(F.array(step)).alias("steps")))
        open_ = each.filter((F.col("up") == LEVELS) & ~root).select("tree", "height", F.col("run").alias("place"), F.col("digests")[0].alias("digest"))
    every = nodes[0]
    for more in nodes[1:]:
        every = every.union(more)
    return every, height


def proofs(nodes: DataFrame, height: int, job: str) -> DataFrame:
    """(tree, place, steps) with all steps from every leaf to its root, by pointer jumping."""
    reached, distance = nodes.select("tree", "level", "place", "steps"), 1
    while distance < height:
        # only nodes at even multiples of the distance are still pointed to afterwards
        lower = reached.filter(F.col("level") % (2 * distance) == 0).withColumns(
            {"up_level": F.col("level") + distance, "up_place": F.shiftright("place", distance)})
        upper = reached.filter(F.col("level") % (2 * distance) == distance).select(
            "tree", F.col("level").alias("up_level"), F.col("place").alias("up_place"), F.col("steps").alias("more"))
        reached = staged(lower.join(upper, ["tree", "up_level", "up_place"], "left").select(
            "tree", "level", "place", F.when(F.col("more").isNull(), F.col("steps")).otherwise(F.concat("steps", "more")).alias("steps")), job)
        distance *= 2
    return reached.filter("level = 0").select("tree", "place", "steps")


def prove_rows(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``leaves`` with subroot, root and steps: the proof of each row's ``digest``.

    Every value of ``group`` has a tree over its rows, ordered by ``order`` and digest; the trees' roots
    (subroots), ordered by ``group`` with null first, are the leaves of the tree above.  Rows that repeat are
    leaves of their own.  An empty table gives no rows.  The columns tree, place, subroot, root and steps are set here.
    """
    placed = staged(numbered(leaves.withColumn("tree", F.struct(group)), "tree", [*order, "digest"], "merkle-order"), "merkle-leaves")
    nodes, height = tree_nodes(placed.select("tree", "place", "digest"), "merkle-nodes")
    steps = proofs(nodes, height, "merkle-proofs")
    subroots = staged(nodes.filter(F.size("steps") == 0).select(F.col("tree").alias("member"), "digest").withColumn(
        "tree", F.struct(F.lit(0).alias("top"))), "merkle-subroots")
    members = staged(numbered(subroots, "tree", ["member"], "merkle-subroot-order"), "merkle-subroots")
    tops, top_height = tree_nodes(members.select("tree", "place", "digest"), "merkle-top-nodes")
    root = tops.filter(F.size("steps") == 0).select("tree", F.col("digest").alias("root"))
    above = staged(members.join(proofs(tops, top_height, "merkle-top-proofs"), ["tree", "place"]).join(root, "tree").select(
        F.col("member").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("steps").alias("above")), "merkle-top")
    return (placed.join(steps, ["tree", "place"]).join(above, "tree")
            .withColumn("steps", F.concat("steps", "above")).drop("tree", "place", "above"))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings of a proof, in order."""
    siblings = F.filter(steps, lambda s: F.octet_length(s) > 1)
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.lower(F.hex(F.substring(s, 2, 32)))), ""), 256)


def folded_root(digest: Column, steps: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    def fold(below: Column, step: Column) -> Column:
        sibling, side = F.lower(F.hex(F.substring(step, 2, 32))), F.substring(step, 1, 1)
        return F.sha2(F.when(side == F.lit(LEFT), F.concat(sibling, below)).otherwise(F.concat(below, sibling)), 256)

    return F.aggregate(steps, digest, fold)
