"""A Merkle manifest of a dataset: a digest of every row, joined in trees up to one root.

The rows of each group (a source, say) are the leaves of one tree, in a stated order.
Every ``FANOUT`` successive nodes have a parent, until one node is left; the last nodes
of the groups are the leaves of the tree above.  Each level is one grouped aggregation
that spreads the children of a parent over ``FANOUT`` columns: all of them together give
the digest of the parent, all but one the siblings of that one.  On the way back down each
child adds its siblings to those of its parent, so that every row ends up with its proof:
whoever has a row and its proof can compute the root.

A digest is the SHA-256 of its joined parts as lower-case hexadecimal text; tables hold it
as 32 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.operators.files import with_row_index
from skein.session import new_work_path

FANOUT = 3
# Names of groups that are sent to every task at most; more are joined by a shuffle.
MAX_BROADCAST_GROUPS = 100_000
PROOF_TYPE = "array<struct<left: binary, right: binary>>"


def _hex(digests: Column) -> Column:
    """One or more joined digests as text."""
    return F.lower(F.hex(digests))


def leaf_digest(columns: list[Column]) -> Column:
    """Digest of a row: ``-`` for each NULL, else the length in bytes, ``:`` and the value."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(
        F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from the digest of a row and its proof."""
    return _hex(F.aggregate(proof, F.unhex(digest), lambda node, step: F.unhex(F.sha2(
        F.concat(_hex(step["left"]), _hex(node), _hex(step["right"])), 256))))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings, from the row up to the root, left to right."""
    return F.sha2(F.array_join(F.transform(
        proof, lambda step: F.concat(_hex(step["left"]), _hex(step["right"]))), ""), 256)


def _stored(table: DataFrame, name: str) -> DataFrame:
    path = new_work_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _digest(slot: int) -> Column:
    """Digest of one of the children; nothing where there is none."""
    return F.coalesce(F.col(f"child{slot}")["digest"], F.unhex(F.lit("")))


def _joined(slots: range) -> Column:
    return F.concat(F.unhex(F.lit("")), *[_digest(slot) for slot in slots])


def _climb(nodes: DataFrame, widest: int) -> tuple[list[DataFrame], DataFrame]:
    """The parents of each level, and ``(tree, digest)`` of the last node of every tree.

    ``nodes`` has ``tree``, ``pos`` (place in its level, from 0), ``n`` (nodes of that
    level of the tree) and ``item``, a struct with the ``digest``.  A tree with one node
    left hands it on (``alone``) until the tree with the most leaves, ``widest``, is done.
    """
    levels = []
    while not levels or widest > 1:
        parents = _stored(
            nodes.groupBy("tree", F.expr(f"pos div {FANOUT}").alias("pos"),
                          F.expr(f"(n + {FANOUT - 1}) div {FANOUT}").alias("n"),
                          (F.col("n") == 1).alias("alone"))
            .agg(*[F.first(F.when(F.col("pos") % FANOUT == slot, F.col("item")), ignorenulls=True)
                   .alias(f"child{slot}") for slot in range(FANOUT)]), "manifest-level")
        levels.append(parents)
        digest = F.when(F.col("alone"), _digest(0)).otherwise(
            F.unhex(F.sha2(_hex(_joined(range(FANOUT))), 256)))
        nodes = parents.select("tree", "pos", "n", F.struct(digest.alias("digest")).alias("item"))
        widest = -(-widest // FANOUT)
    return levels, nodes.select("tree", "item.digest")


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``tree``, ``pos``, ``item``, ``top`` and ``proof`` of every leaf, from the ``tree``,
    ``digest`` and ``proof`` of every last node."""
    nodes = tops.select("tree", F.lit(0).cast("bigint").alias("pos"),
                        F.col("digest").alias("top"), "proof")
    for parents in reversed(levels):
        children = F.array(*[F.struct(
            (F.col("pos") * FANOUT + slot).alias("pos"), F.col(f"child{slot}").alias("item"),
            F.struct(_joined(range(slot)).alias("left"),
                     _joined(range(slot + 1, FANOUT)).alias("right")).alias("step"))
            for slot in range(FANOUT)])
        nodes = (parents.join(nodes.drop("item"), ["tree", "pos"])
                 .select("tree", "top", "proof", "alone", F.explode(children).alias("child"))
                 .where("child.item IS NOT NULL")
                 .select("tree", "child.pos", "child.item", "top",
                         F.when(F.col("alone"), F.col("proof")).otherwise(
                             F.concat(F.array("child.step"), "proof")).alias("proof")))
    return nodes


def build_manifest(docs: DataFrame, columns: list[str], group: str = "source",
                   order: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """``(row, leaf, subroot, root, proof)`` of every row of ``docs``.

    ``columns`` are what a leaf covers; ``row`` is a struct of the columns in ``keep``
    (``order`` alone if not given).  ``subroot`` is the last node of the row's group and
    ``proof`` lists the siblings per level, from the row up to the root: those left and
    those right of the own node, each joined.  Groups are ordered as UTF-8 bytes, NULL
    first.  Rows without an ``order`` value come first in their group and rows with equal
    ones follow their digests, so repeated rows are leaves of their own and any order of
    the input gives the same root.  An empty table gives no rows.
    """
    # NULL becomes "", any other group gets a letter in front.
    leaves = _stored(docs.select(
        F.coalesce(F.concat(F.lit("g"), docs[group].cast("string")), F.lit("")).alias("tree"),
        docs[order].alias("place"),
        F.struct(F.unhex(leaf_digest([docs[c] for c in columns])).alias("digest"),
                 F.struct(*[docs[c] for c in keep or [order]]).alias("row")).alias("item")),
        "manifest-leaves")
    ordered = with_row_index(leaves, ["tree", "place", "item.digest"], "index")
    groups = _stored(ordered.groupBy("tree").agg(
        F.min("index").alias("first"), F.count("*").alias("n")), "manifest-groups")
    n_groups, widest = groups.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
    if n_groups <= MAX_BROADCAST_GROUPS:  # keeps the leaves of a large group apart
        groups = F.broadcast(groups)
    levels, subroots = _climb(ordered.join(groups, "tree").select(
        "tree", (F.col("index") - F.col("first")).alias("pos"), "n", "item"), widest)

    subroots = _stored(subroots, "manifest-subroots")
    top_levels, root = _climb(with_row_index(subroots, ["tree"], "pos").select(
        F.lit("").alias("tree"), "pos", F.lit(n_groups).alias("n"),
        F.struct("digest", F.col("tree").alias("group")).alias("item")), n_groups)
    found = root.first()
    proofs = _descend(top_levels, root.withColumn("proof", F.array().cast(PROOF_TYPE)))
    proofs = _stored(proofs.select("item.group", "item.digest", "proof"), "manifest-proofs")
    return _descend(levels, proofs.withColumnRenamed("group", "tree")).select(
        "item.row", _hex(F.col("item.digest")).alias("leaf"), _hex(F.col("top")).alias("subroot"),
        F.lit(found["digest"].hex() if found else None).cast("string").alias("root"), "proof")
