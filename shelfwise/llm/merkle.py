"""A Merkle tree over a dataset, and a proof for every row.

Each row is a leaf. The leaves of one source form a tree, and the sources'
top nodes form another one above them, whose top is the dataset's root. A node
is the SHA-256 of up to 16 children's digests, written as hexadecimal text.

Every run of children is stored as one row that is linked to its parent's row.
A recursive query then climbs from the leaves to the root over these links. The
leaves of a run have all nodes above them in common, so they climb as one
row: at every step the siblings are appended to their shared proof, and each
leaf's own digest is folded into the next one. A leaf that was tampered with ends
in another root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.llm.storage import keep

ARITY = 16
BYTES = 32
CROWD = 1024
TOP = -1  # the tree above the sources' trees
RECURSION_ROWS = "spark.sql.cteRecursionRowLimit"
UP = ["up_tree", "up_level", "up_place", "up_slot"]

# Digests stand side by side in binary columns. {folds} folds each of a row's digests into a run of siblings.
_FOLD = (f"unhex(array_join(transform(sequence(0, length({{own}}) DIV {BYTES} - 1), i -> sha2(lower(hex(concat("
         f"substr({{run}}, 1, {BYTES} * {{slot}}), substr({{own}}, {BYTES} * i + 1, {BYTES}), substr({{run}}, {BYTES} * ({{slot}} + 1) + 1)))), 256)), ''))")
CLIMB_SQL = f"""
WITH RECURSIVE climb(start_tree, start_place, folded, proof, subroot, tree, level, place, slot) AS (
  SELECT start_tree, start_place, folded, proof, subroot, up_tree, up_level, up_place, up_slot FROM {{starts}}
  UNION ALL
  SELECT c.start_tree, c.start_place,
         {_FOLD.format(own="c.folded", run="r.digests", slot="c.slot")},
         concat(c.proof, substr(r.digests, 1, {BYTES} * c.slot), substr(r.digests, {BYTES} * (c.slot + 1) + 1)),
         IF(r.tree = {TOP} AND r.level = 1, substr(r.digests, {BYTES} * c.slot + 1, {BYTES}), c.subroot),
         r.up_tree, r.up_level, r.up_place, r.up_slot
  FROM climb c JOIN {{runs}} r
    ON r.tree = c.tree AND r.level = c.level AND r.place = c.place AND r.copy = pmod(c.start_place, r.copies)
)
SELECT start_tree, start_place, folded, proof, subroot FROM climb WHERE tree IS NULL
"""


def digest(*values: Column) -> Column:
    """SHA-256 of values written one after the other: ``-`` if missing, else UTF-8 byte count, ``:`` and text."""
    text = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*text), 256)


def _in_order(rows: DataFrame, group: str, *order: str) -> tuple[DataFrame, DataFrame]:
    """Rows sorted within groups in ranges over all machines, and a short table that numbers them.

    A row's number in its group is its ``line`` plus the ``shift`` of its group and
    ``part``; ``of`` is the group's size. So no group has to fit in one task.
    """
    keys = [F.col(x).asc_nulls_first() for x in (group, *order)]
    placed = keep(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("line", F.monotonically_increasing_id()), "sorted-rows")
    placed = placed.withColumn("part", F.shiftright("line", 33))
    parts = placed.groupBy(group, "part").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    upto = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return placed, parts.select(group, "part", (F.coalesce(F.sum("n").over(upto), F.lit(0)) - F.col("first")).alias("shift"),
                                F.sum("n").over(Window.partitionBy(group)).alias("of"))


def _numbered(placed: DataFrame, parts: DataFrame, group: str) -> DataFrame:
    """The rows with their number ``at`` from 0 and the other columns of ``parts``."""
    parts = parts.withColumnsRenamed({group: "_group", "part": "_part"})
    return (placed.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("part") == F.col("_part")))
            .withColumn("at", F.col("line") + F.col("shift")).drop("_group", "_part", "part", "line", "shift"))


def _levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Runs of children on every level above ``nodes``, and each tree's top node.

    Nodes have ``tree``, ``at`` (their number), ``of`` (how many there are), ``digest`` and
    ``below`` (leaves under them). A tree's lone node is its top. The number of
    levels grows with the logarithm of the largest tree.
    """
    runs, tops = [], nodes.where("of = 1")
    while (most := nodes.agg(F.max("of")).first()[0] or 0) > 1:
        children = F.array_sort(F.collect_list(F.struct("at", "digest")))
        text = F.array_join(F.transform(children, lambda x: x["digest"]), "")
        runs.append(keep(nodes.where("of > 1").groupBy("tree", F.expr(f"at DIV {ARITY}").alias("place"), "of")
                         .agg(F.unhex(text).alias("digests"), F.sum("below").alias("below"))
                         .withColumn("level", F.lit(len(runs) + 1)), "merkle-runs"))
        nodes = runs[-1].select("tree", F.col("place").alias("at"), F.expr(f"(of + {ARITY - 1}) DIV {ARITY}").alias("of"),
                                F.sha2(F.lower(F.hex("digests")), 256).alias("digest"), "below")
        tops = tops.union(nodes.where("of = 1"))
        if most <= ARITY:
            break
    return runs, tops


def _next(tree: str, level: str, place: str, highest: Column, sources: bool) -> list[Column]:
    """Where a node stands in its parent's run; a source's top stands in the tree above, if there is one."""
    inside = (F.col(tree), F.col(level) + 1, F.expr(f"{place} DIV {ARITY}"), F.col(place) % ARITY)
    above = (F.lit(TOP), F.lit(1), F.expr(f"{tree} DIV {ARITY}"), F.col(tree) % ARITY) if sources else [F.lit(None)] * 4
    return [F.when(highest, b).otherwise(a).cast(kind).alias(name)
            for a, b, kind, name in zip(inside, above, ("long", "int", "long", "int"), UP)]


def prove(rows: DataFrame, *order: str) -> DataFrame:
    """The Merkle proof of every row: its columns, and ``subroot``, ``root``, ``proof`` and ``folded_root``.

    ``rows`` has ``source``, ``leaf`` (the digest that the tree is built from), ``seen`` (the
    one that is checked against it), and the columns that ``order`` a source's
    leaves; missing values come first. Rows equal in all of these are leaves of
    their own, side by side. Sources are ordered by their UTF-8 bytes.
    ``proof`` has all siblings' digests from the leaf to the root, left to right on
    each level, in binary. ``folded_root`` is what ``seen`` and the siblings lead to.
    """
    spark = rows.sparkSession
    placed, parts = _in_order(rows, "source", *order)
    trees = _numbered(*_in_order(parts.select("source", F.lit(0).alias("all")).distinct(), "all", "source"), "all")
    trees = trees.select(F.col("source").alias("name"), F.col("at").alias("tree"))
    parts = parts.join(trees, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    leaves = keep(_numbered(placed, parts, "source"), "leaves")
    low, tops = _levels(leaves.select("tree", "at", "of", F.col("leaf").alias("digest"), F.lit(1).cast("long").alias("below")))
    count = keep(tops, "subroots")
    sources = count.count()
    high, root = _levels(count.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"),
                                      F.lit(sources).cast("long").alias("of"), "digest", "below"))
    root = root.first()
    root = root.digest if root else ""
    several = sources > 1

    # the leaves of a run start at the run's own node; a source's only leaf starts as a node of the tree above
    members = F.array_sort(F.collect_list(F.struct("at", *(c for c in rows.columns))))
    groups = keep(leaves.groupBy("tree", F.expr(f"at DIV {ARITY}").alias("place"), "of").agg(members.alias("leaves")), "leaf-runs")
    joined = lambda c: F.unhex(F.array_join(F.transform("leaves", lambda x: x[c]), ""))
    run = groups.select("tree", "place", "of", joined("leaf").alias("run"), joined("seen").alias("own"), F.lit(1).alias("level"))
    starts = run.select(
        F.col("tree").alias("start_tree"), F.col("place").alias("start_place"),
        F.expr(f"IF(of = 1, own, {_FOLD.format(own='own', run='run', slot='i')})").alias("folded"),
        F.lit(b"").alias("proof"), F.lit(None).cast("binary").alias("subroot"),
        *_next("tree", "level", "place", F.col("of") <= ARITY, several))
    found = _climb(spark, starts, low, high, several).withColumnsRenamed({"start_tree": "tree", "start_place": "place"})
    text = lambda c: F.lower(F.hex(c))
    siblings = F.expr("unhex(array_join(transform(filter(leaves, (y, j) -> j <> i), y -> y.leaf), ''))")
    return (groups.join(found, ["tree", "place"]).select("*", F.posexplode("leaves").alias("i", "x"))
            .select(*(F.col("x")[c].alias(c) for c in rows.columns), F.coalesce(text("subroot"), F.lit(root)).alias("subroot"),
                    F.lit(root).alias("root"), F.concat(siblings, "proof").alias("proof"),
                    text(F.expr(f"substr(folded, {BYTES} * i + 1, {BYTES})")).alias("folded_root")))


def _climb(spark: SparkSession, starts: DataFrame, low: list[DataFrame], high: list[DataFrame], several: bool) -> DataFrame:
    """Follows the links from each start to the root."""
    runs = [df.select("tree", "level", "place", "digests", "below", *_next("tree", "level", "place", F.col("of") <= ARITY, up))
            for part, up in ((low[1:], several), (high, False)) for df in part]
    if not runs:  # one run in all
        return starts.drop(*UP)
    nodes = runs[0]
    for df in runs[1:]:
        nodes = nodes.union(df)
    # runs that many leaves pass are stored in copies, among which the leaves are dealt out
    nodes = keep(nodes.withColumn("copies", F.expr(f"(below + {CROWD - 1}) DIV {CROWD}"))
                 .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))), "merkle-nodes")
    limit = spark.conf.get(RECURSION_ROWS)
    spark.conf.set(RECURSION_ROWS, "-1")  # the climb has as many rows as there are runs of leaves
    try:
        return keep(spark.sql(CLIMB_SQL, starts=keep(starts, "climb-starts"), runs=nodes), "proofs")
    finally:
        spark.conf.set(RECURSION_ROWS, limit)
