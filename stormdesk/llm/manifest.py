"""A manifest that proves which rows a dataset holds: a tree of digests with one digest at its root.

Whoever keeps the root can check any row later, from the row and its proof
alone. Rows form one tree for each group (such as a source), and the roots of
the groups form the tree of the dataset.

A digest is the lower-case hexadecimal SHA-256 of its input texts joined.
Three neighbours of a level have one parent, the digest of theirs; the last
run of a level may hold fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormdesk.llm.frames import saved
from stormdesk.llm.order import numbered

FANOUT = 3
# Levels of a tree whose records are stored together, so that a search reads them at once.
WIDTHS = (1, FANOUT, FANOUT**2)
SPAN = FANOUT ** len(WIDTHS)

_RECORDS = "array<struct<digest: string, children: array<string>>>"
_PATH = "array<struct<before: string, after: string>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: str | Column) -> Column:
    """The digest of a row: each value as its number of bytes, a colon and its text; `-` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _parents(nodes: DataFrame) -> DataFrame:
    """The nodes some levels above, each with the records that lead from it down to `nodes`.

    Nodes have a `tree`, the `size` of their level in it, their number `node`
    in the level, and a `digest`. Records name the children of a digest.
    """
    runs = F.transform(F.sequence(F.lit(1), F.size("row"), F.lit(FANOUT)), lambda first: F.slice("row", first, FANOUT))
    made = F.transform(runs, lambda run: F.struct(digest(F.array_join(run, "")).alias("digest"), run.alias("children")))
    held = nodes.groupBy("tree", "size", F.expr(f"node div {SPAN}").alias("node")).agg(
        F.sort_array(F.collect_list(F.struct("node", "digest"))).alias("held")
    )
    level = held.select("tree", "size", "node", F.col("held.digest").alias("row"), F.array().cast(_RECORDS).alias("records"))
    for width in WIDTHS:
        # A level of one node is the root; nothing is above it.
        level = level.withColumn("made", F.when(F.col("size") > width, made))
        level = level.withColumns({
            "row": F.coalesce("made.digest", "row"),
            "records": F.concat("records", F.coalesce("made", F.array().cast(_RECORDS))),
        })
    return level.select("tree", _above("size").alias("size"), "node", F.col("row")[0].alias("digest"), "records")


def _above(size: str) -> Column:
    return F.expr(f"({size} - 1) div {SPAN} + 1")


def _build(leaves: DataFrame, largest: int) -> list[DataFrame]:
    """The stored records of all trees, from the leaves up; the last table has one node for each tree, its root.

    `largest` is the size of the largest tree.
    """
    stored, nodes = [], leaves.select("tree", "size", "node", "digest")
    while not stored or largest > 1:
        stored.append(saved(_parents(nodes)))
        nodes, largest = stored[-1].drop("records"), -(-largest // SPAN)
    return stored


def _step(records: Column, width: Column, node: Column):
    """One level down: from a digest to the child that the digit of `node` selects; the other children join the path."""
    digit = F.floor(node / width) % FANOUT

    def down(at: Column, children: Column) -> Column:
        before, after = F.slice(children, F.lit(1), digit.cast("int")), F.slice(children, (digit + 2).cast("int"), F.lit(FANOUT))
        joined = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
        return F.struct(F.get(children, digit.cast("int")).alias("digest"), F.concat(F.array(joined), at["path"]).alias("path"))

    return lambda at: down(at, F.filter(records, lambda r: r["digest"] == at["digest"])[0]["children"])


def _descend(roots: DataFrame, stored: list[DataFrame], requests: DataFrame) -> DataFrame:
    """Lead a request for every leaf (tree, size, node) down from its root; each gets its `path`, leaf first.

    `roots` have a tree, a digest, the path above it, and columns that every
    request of the tree inherits. Requests below one node go down together
    until their ways part, so a level sees each node once.
    """
    found = roots.withColumn("node", F.lit(0).cast("long"))
    for depth in reversed(range(len(stored))):
        wanted = stored[depth - 1].select("tree", "size", "node") if depth else requests
        records = stored[depth].select("digest", "records").where(F.size("records") > 0).dropDuplicates(["digest"])
        held = found.join(records, "digest", "left").withColumnRenamed("node", "parent").withColumnRenamed("tree", "of")
        asked = wanted.join(held, (F.col("tree") == F.col("of")) & (F.expr(f"node div {SPAN}") == F.col("parent"))).drop("of", "parent")
        at = F.struct("digest", "path")
        for width in reversed(WIDTHS):
            asked = asked.withColumn("at", at)
            step = _step(F.col("records"), F.lit(width), F.col("node"))(F.col("at"))
            at = F.when(F.col("size") > width, step).otherwise(F.col("at"))
        found = asked.withColumn("at", at).withColumns({"digest": F.col("at.digest"), "path": F.col("at.path")}).drop("at", "records", "size")
    return found


def prove(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """Build the manifest of `rows` and add to each row `subroot`, `root` and `proof`.

    `leaf` is a column with the digest of the row. The rows of one `group`
    (null is a group too, the first) stand by `order`, nulls first, and by
    digest where that is equal; repeated rows are leaves of their own. The
    proof lists what stood before and after the row, or its ancestor, among
    its parent's children, from the leaf up. An empty table gives no rows.
    Columns named like the three new ones are replaced.
    """
    packed = rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest"))
    placed = numbered(packed, "group", "order", "digest")
    # A large group spans many parts; its parts are joined one by one, never the group as a whole.
    parts = placed.groupBy("group", "part").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    groups = numbered(parts.groupBy("group").agg(F.min("first").alias("first"), F.sum("size").alias("size")), "group", place="tree", part="_")
    known = parts.select(F.col("group").alias("of"), F.col("part").alias("in")).join(groups, F.col("of").eqNullSafe(F.col("group")))
    known = known.select("of", "in", "tree", "first", "size")
    leaves = saved(
        placed.join(known, F.col("group").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in"))).select(
            "row", "digest", "tree", "size", (F.col("place") - F.col("first")).alias("node")
        )
    )
    trees, largest = leaves.agg(F.count_if(F.col("node") == 0), F.max("size")).first()
    stored = _build(leaves, largest or 0)

    of_groups = stored[-1].select(F.lit(0).cast("long").alias("tree"), F.lit(trees).cast("long").alias("size"), F.col("tree").alias("node"), "digest")
    top = _build(of_groups, trees)
    root = top[-1].select("tree", "digest", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    subroots = _descend(root, top, of_groups.drop("digest"))
    subroots = subroots.select(F.col("node").alias("tree"), "digest", "path", F.col("digest").alias("subroot"), "root")
    found = _descend(subroots, stored, leaves.drop("digest"))
    own = [F.col(f"row.`{c}`").alias(c) for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    return found.select(*own, "subroot", "root", F.col("path").alias("proof"))


def siblings_digest(proof: str | Column) -> Column:
    """The digest of all siblings in a proof, from the leaf up."""
    return digest(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""))


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a row's digest and its proof; another root than the manifest's means another row."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda below, s: digest(F.concat(s["before"], below, s["after"])))
