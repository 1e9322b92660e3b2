"""Merkle manifest of a dataset: one digest over all rows, and for each row the proof that it is part of it.

Every row is a leaf. In each group (such as a source) leaves stand in order;
three neighbours at a time are hashed into a parent until one digest is left,
and the digests of the groups are hashed into the root in the same way. The
siblings met on the way from a leaf to the root are its proof.

The tree is built by windows over blocks of neighbouring leaves: a node stands
on the row of its first leaf, so the siblings at a level are always the same
number of rows away. The digests of whole blocks, a small table, are then
hashed likewise. No task gets more than one block, whatever a group's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.operators.sequence import number_in_order
from eddy.session import materialize

FANOUT = 3
# Levels hashed within one block, which so holds 3 ** 7 = 2,187 leaves.
BLOCK_LEVELS = 7
BLOCK = FANOUT ** BLOCK_LEVELS

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*inputs: Column) -> Column:
    """Lower-case hex SHA-256 of the inputs joined without a separator; nulls are left out."""
    return F.sha2(F.concat_ws("", *inputs), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as ``length:value`` with its UTF-8 length, or ``-`` if null, so no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _climb_block(nodes: DataFrame, group: str) -> DataFrame:
    """Hash every block of ``group, position, size, node``: adds ``block``, ``path`` and ``block_node``.

    ``path`` lists a row's siblings per level, ``block_node`` is the block's
    own digest, on its first row.
    """
    rows = nodes.withColumn("block", F.floor(F.col("position") / BLOCK).cast("long"))
    in_order = Window.partitionBy(group, "block").orderBy("position")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("node_0", F.col("node"))
    for level in range(BLOCK_LEVELS):
        step, node = FANOUT ** level, f"node_{level}"
        # Nodes of this level in the whole group; a single one is the group's digest already.
        count = F.ceil(F.col("size") / step)
        place = F.floor(F.col("position") / step)
        slot = place % FANOUT
        run_length = F.least(F.lit(FANOUT), count - place + slot)
        stands, open_ = F.col("position") % step == 0, count > 1
        before = [F.when(slot >= k, F.lag(node, k * step).over(in_order)) for k in range(FANOUT - 1, 0, -1)]
        after = [F.when(slot + k < run_length, F.lead(node, k * step).over(in_order)) for k in range(1, FANOUT)]
        siblings = F.struct(F.concat_ws("", *before).alias("left"), F.concat_ws("", *after).alias("right"))
        rows = rows.withColumn(f"siblings_{level}", F.when(stands & open_, siblings))
        parent = F.when(open_, digest(F.col(node), F.col(f"siblings_{level}.right"))).otherwise(F.col(node))
        rows = rows.withColumn(f"node_{level + 1}", F.when(stands & (slot == 0), parent))
    # A leaf's ancestor stands on the last row up to the leaf that holds a node of that level.
    path = F.array(F.col("siblings_0"), *[F.last(f"siblings_{level}", True).over(so_far) for level in range(1, BLOCK_LEVELS)])
    return rows.select(*nodes.columns, "block", F.array_compact(path).alias("path"), F.col(f"node_{BLOCK_LEVELS}").alias("block_node"))


def merkle_paths(nodes: DataFrame, group: str) -> DataFrame:
    """``nodes`` with ``path`` (siblings per level, from the node up) and ``top``, the digest of its group.

    ``nodes`` has ``group`` (never null), ``position`` from 0 and ``size``, the group's number of
    nodes, and ``node``, the digest; it is read twice, so it should be a written table.
    """
    climbed = _climb_block(nodes, group)
    blocks = materialize(climbed.where(F.col("position") % BLOCK == 0).select(
        group, F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block_node").alias("node")),
        "manifest-blocks")
    if blocks.where("size > 1").isEmpty():
        above = blocks.select(group, "position", F.array().cast("array<struct<left:string,right:string>>").alias("path"), F.col("node").alias("top"))
    else:
        above = merkle_paths(blocks, group)
    above = above.select(F.col(group).alias("above_group"), F.col("position").alias("above_position"), F.col("path").alias("above_path"), "top")
    return (climbed.join(above, (F.col(group) == F.col("above_group")) & (F.col("block") == F.col("above_position")))
            .select(*nodes.columns, F.concat("path", "above_path").alias("path"), "top"))


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings hash up to."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings of a path, level by level and from left to right."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""))


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, the digest of its group, ``root``, that of the dataset, and ``path``, the siblings up to it.

    ``leaf`` holds each row's digest (see ``row_digest``). Leaves of a group
    ascend by ``order`` (null first, ties by digest), groups by their UTF-8
    bytes, null first. Keep ``rows`` narrow: every column travels with the
    digests, and names of the form ``own__*`` are taken. Repeated rows are
    leaves of their own. An empty table has no root and gives no rows.
    """
    own = {c: f"own__{i}" for i, c in enumerate(rows.columns)}
    # A null group sorts before all others, the empty name included.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = materialize(rows.select(*[F.col(c).alias(n) for c, n in own.items()], name.alias("group")), "manifest-rows")
    leaves = number_in_order(leaves, ["group"], [own[order], own[leaf]], "position").withColumn("position", F.col("position") - 1)
    leaves = merkle_paths(materialize(leaves.withColumn("node", F.col(own[leaf])), "manifest-leaves"), "group")
    groups = leaves.where("position = 0").select("group", F.col("top").alias("node"), F.lit("all").alias("everything"))
    groups = number_in_order(groups, ["everything"], ["group"], "position").withColumn("position", F.col("position") - 1)
    groups = merkle_paths(materialize(groups, "manifest-groups"), "everything")
    groups = materialize(groups.select(F.col("group").alias("of_group"), F.col("path").alias("group_path"), F.col("top").alias("root")), "manifest-roots")
    kept = [F.col(n).alias(c) for c, n in own.items() if c not in ("subroot", "root", "path")]
    return (leaves.join(groups, F.col("group") == F.col("of_group"))
            .select(*kept, F.col("top").alias("subroot"), "root", F.concat("path", "group_path").alias("path")))


def audit_received(docs: DataFrame, received_text: str) -> DataFrame:
    """Manifest of ``docs`` and whether each document, with its text as received, still proves to be part of it.

    ``received_text`` names the column with the text that arrived. Gives
    doc_id, leaf, subroot, root, proof_sha256, folded_root (from the received
    document and the recorded siblings) and verified. Any column may be null.
    """
    fields = lambda text: [F.col(text if c == "text" else c) for c in DOCUMENT_FIELDS]
    changed = ~F.col("text").eqNullSafe(F.col(received_text))
    leaves = docs.select("doc_id", "source", row_digest(*fields("text")).alias("leaf"),
                         F.when(changed, row_digest(*fields(received_text))).alias("received"))
    return (build_manifest(leaves, "source", "doc_id")
            .select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                    fold_path(F.coalesce("received", "leaf"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
