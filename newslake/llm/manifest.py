"""A Merkle manifest of a table: one digest for all rows, and a proof for each of them.

Rows are leaves.  The leaves of a group (such as a source) stand in order of their id;
every run of ``FANOUT`` neighbours becomes one parent, and so on up to the group's own
root.  The groups' roots become one root by the same rule.

A slot pivot builds each level: conditional aggregates spread the children of a parent
over ``FANOUT`` columns.  All columns in a row hash to the parent; all but a child's own
column are its siblings.  A row's path holds its siblings at every level, so anyone with
the row, its path and the root can tell whether the row was changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslake.session import staged

FANOUT = 16
SLOTS = [f"slot_{i}" for i in range(FANOUT)]
PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts in a row."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value as its UTF-8 length, a colon and itself, so that no two rows read alike; NULL is a dash."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row's columns."""
    return digest(*[field(column) for column in columns])


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, leaf, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on the way up, left to right within a level."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with ``at``, their place in the group from 0, and ``nodes``, how many the group has.

    Rows are sorted by range, so a group of any size is numbered by many tasks; only one
    count for each range and group is gathered.
    """
    order = ["group", "id", "leaf"]
    ranged = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    # The number's upper bits are the range, and its lower bits count the rows in it.
    rows = staged(ranged.withColumn("row", F.monotonically_increasing_id()), "manifest-leaves").withColumn(
        "range", F.shiftright("row", 33)
    )
    counts = rows.groupBy("group", "range").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    starts = counts.select("group", "range", (before - F.col("first")).alias("start"), F.sum("n").over(group).alias("nodes"))
    return rows.join(starts, ["group", "range"]).withColumn("at", F.col("row") + F.col("start")).drop("row", "range", "start")


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: each parent with its children's digests in its slots."""
    slots = [F.expr(f"max(CASE WHEN at % {FANOUT} = {i} THEN leaf END) AS {name}") for i, name in enumerate(SLOTS)]
    joined = ", ".join(f"coalesce({name}, '')" for name in SLOTS)
    return (
        nodes.where("nodes > 1")
        .groupBy("group", F.expr(f"at DIV {FANOUT} AS at"), F.expr(f"(nodes + {FANOUT - 1}) DIV {FANOUT} AS nodes"))
        .agg(*slots)
        .withColumn("leaf", F.expr(f"sha2(concat({joined}), 256)"))
    )


def _with_path(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Nodes with their path: the siblings in the parent's other slots, then the parent's own path."""
    children = f"array({', '.join(f'above.{name}' for name in SLOTS)})"
    own = f"CAST(at % {FANOUT} AS INT)"
    siblings = f"""struct(array_join(slice({children}, 1, {own}), '') AS left,
                          array_join(slice({children}, {own} + 2, {FANOUT}), '') AS right)"""
    # A root stands for itself above its level: it has no slots, only the path that it was given.
    path = f"CASE WHEN above.slot_0 IS NULL THEN above.path ELSE concat(array({siblings}), above.path) END AS path"
    above = parents.selectExpr("group", "at AS parent", f"struct({', '.join(SLOTS)}, path, subroot) AS above")
    joined = nodes.withColumn("parent", F.expr(f"at DIV {FANOUT}")).join(above, ["group", "parent"])
    return joined.selectExpr(*[f"`{c}`" for c in nodes.columns], path, "above.subroot AS subroot")


def _tree(leaves: DataFrame, roots_to_paths) -> DataFrame:
    """Leaves with ``path`` and ``subroot``, their group's root.

    ``roots_to_paths`` takes group, leaf (the group's root) and level, and adds the path
    that leads on from there.
    """
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    levels = [leaves]
    while most > 1:
        levels.append(staged(_parents(levels[-1]), "manifest-level"))
        most = -(-most // FANOUT)
    tops = [nodes.where("nodes = 1").select("group", "leaf", F.lit(i).alias("level")) for i, nodes in enumerate(levels)]
    roots = tops[0]
    for top in tops[1:]:
        roots = roots.union(top)
    roots = roots_to_paths(staged(roots, "manifest-roots"))

    below = None
    for level in range(len(levels) - 1, -1, -1):
        empty = [f"CAST(NULL AS STRING) AS {name}" for name in SLOTS]
        own = roots.where(f"level = {level}").selectExpr("group", "0L AS at", *empty, "path", "leaf AS subroot")
        parents = own if below is None else below.select(*own.columns).union(own)
        below = _with_path(levels[level], parents)
        if level:
            below = staged(below, "manifest-paths")
    return below


def merkle_manifest(leaves: DataFrame, id_column: str, group_column: str, leaf_column: str = "leaf") -> DataFrame:
    """Every row of ``leaves`` with its group's root, the table's root and its path of siblings.

    ``leaf_column`` holds each row's digest (see :func:`leaf_digest`).  Groups stand in
    UTF-8 order with NULL first, rows in order of their id with NULL first; rows that
    share an id stand in order of their digest.  A group of one row is its own root, and
    an empty table gives no rows.

    Returns the columns of ``leaves``, then subroot, root and path, an array of (left,
    right): the siblings on either side at each level, upwards.
    """
    clash = {"subroot", "root", "path"} & set(leaves.columns)
    if clash:
        raise ValueError(f"rename these columns first: {sorted(clash)}")
    name = F.col(group_column).cast("string")
    carried = leaves.select(
        F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("group"),
        F.col(id_column).alias("id"),
        F.col(leaf_column).alias("leaf"),
        F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row_columns"),
    )
    placed = staged(_placed(staged(carried, "manifest-rows")), "manifest-places")
    root = []

    def end(top: DataFrame) -> DataFrame:
        root.extend(row.leaf for row in top.collect())  # the one root above all groups
        return top.withColumn("path", F.array().cast(PATH))

    def join_groups(roots: DataFrame) -> DataFrame:
        groups = roots.select(F.lit("").alias("group"), F.col("group").alias("id"), "leaf", "level")
        whole = _tree(staged(_placed(groups), "manifest-groups"), end)
        return staged(whole.select(F.col("id").alias("group"), "leaf", "level", "path"), "manifest-roots")

    found = _tree(placed, join_groups)
    return found.select("row_columns.*", "subroot", F.lit(root[0] if root else None).cast("string").alias("root"), "path")
