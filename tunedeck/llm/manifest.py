"""A Merkle manifest of a table: one root hash, and for each row the proof
that it belongs to it."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import number_rows
from ..session import checkpointed
from .columns import sha256_hex

#: Levels of the tree below a block's root, hashed in one task.
BLOCK_LEVELS = 8
#: How many ways the hashes of whole groups are spread while they are swapped.
LANES = 81

STEP = "struct<place: int, siblings: array<string>>"


def row_digest(fields: list[Column]) -> Column:
    """SHA-256, in hex, of a row: each field's text as its length in UTF-8
    bytes, ``:`` and the text; ``-`` where it is null."""
    texts = [field.cast("string") for field in fields]
    return sha256_hex(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts]))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with a proof of :func:`merkle_manifest`."""
    def parent(node: Column, step: Column) -> Column:
        place, siblings = step["place"], step["siblings"]
        run = F.concat(F.slice(siblings, 1, place), F.array(node),
                       F.slice(siblings, place + 1, F.size(siblings)))
        return sha256_hex(F.array_join(run, ""))
    return F.aggregate(proof, leaf, parent)


def _climb(leaves: list[str], fanout: int, height: int | None) -> list[list[str]]:
    """The nodes of each level from the leaves up: ``height`` levels above
    them, or as many as it takes to have one node."""
    levels = [leaves]
    while len(levels[-1]) > 1 if height is None else len(levels) <= height:
        nodes = levels[-1]
        levels.append([sha256("".join(nodes[i:i + fanout]).encode()).hexdigest()
                       for i in range(0, len(nodes), fanout)])
    return levels


def _proofs(levels: list[list[str]], fanout: int, upper: list[dict]) -> pa.Array:
    """Each leaf's way to the root: its level-by-level siblings below the
    block's root, then ``upper``, which all leaves of the block share."""
    steps = [{"place": i % fanout, "siblings": nodes[i - i % fanout:i] + nodes[i + 1:i - i % fanout + fanout]}
             for nodes in levels[:-1] for i in range(len(nodes))] + upper
    leaf = np.arange(len(levels[0]))
    at, base = [], 0
    for level, nodes in enumerate(levels[:-1]):
        at.append(base + leaf // fanout ** level)
        base += len(nodes)
    at += [np.full(len(leaf), base + i) for i in range(len(upper))]
    kind = pa.struct([("place", pa.int32()), ("siblings", pa.list_(pa.string()))])
    order = np.stack(at, axis=1).ravel() if at else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(leaf) + 1, dtype=np.int32) * len(at)),
                                    pa.array(steps, kind).take(pa.array(order)))


def _swapped(state: DataFrame, active: Column, run: list[Column], place: Column, lane: Column,
             members: Column, lanes: int, sends: Column) -> DataFrame:
    """One round: each block learns the hashes of its run and hashes their parent.

    A run is up to ``fanout`` neighbouring nodes.  Every block below a node
    holds its hash, so the blocks share the sending: the block in ``lane`` of a
    node's ``members`` serves the blocks in the same lane below the sibling
    nodes, and in every further lane that the node has no block for.
    """
    keys = [f"_run{i}" for i in range(len(run))]
    placed = state.withColumns(dict(zip(keys, run, strict=True)) | {"_place": place, "_lane": lane})
    sent = (placed.where(active & sends)
            .select(*keys, F.explode(F.sequence(lane, F.lit(lanes - 1).cast("long"), members)).alias("_lane"),
                    F.struct("_place", "node").alias("_sent"))
            .groupBy(*keys, "_lane").agg(F.array_sort(F.collect_list("_sent")).alias("_sent")))
    nodes = F.col("_sent")["node"]
    siblings = F.filter("_sent", lambda s: s["_place"] != F.col("_place"))["node"]
    step = F.struct(F.col("_place").cast("int").alias("place"), siblings.alias("siblings"))
    swapped = F.col("_sent").isNotNull() & active
    joined = placed.join(sent, [*keys, "_lane"], "left")
    return checkpointed(joined.withColumns({
        "node": F.when(swapped, sha256_hex(F.array_join(nodes, ""))).otherwise(F.col("node")),
        "proof": F.when(swapped, F.concat("proof", F.array(step))).otherwise(F.col("proof")),
    }).select(state.columns))


def merkle_manifest(docs: DataFrame, leaf: Column, id_col: str = "doc_id", group_col: str = "source",
                    keep: dict[str, Column] | None = None, fanout: int = 3,
                    block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof) of every row, and ``keep``.

    ``leaf`` is each row's hash in hex.  Within a group, leaves stand by id;
    every ``fanout`` neighbours become the hash of their joined hex, level by
    level, down to one node, the group's subroot.  The subroots, by group, lead
    to the root in the same way.  ``proof`` lists the siblings met on the way,
    and at which place among them each node stands (see :func:`folded_root`).

    Aligned blocks of ``fanout ** block_levels`` leaves are hashed in one task
    each.  Above them, blocks swap hashes with the blocks of neighbouring nodes
    round by round, a butterfly, and each hashes its own ancestors.  So every
    block ends up with the root and its proof, nothing is sent back down the
    tree, and no task sees more than its share of a large group.

    Null groups are one group, before all others; null ids come first in
    theirs, and rows that repeat an id stand by leaf.  An empty table gives an
    empty result.
    """
    keep = keep or {}
    names = ["doc_id", *keep, "leaf"]
    leaves = checkpointed(docs.select(F.col(group_col).alias("_group"), F.col(id_col).alias("doc_id"),
                                      leaf.alias("leaf"), *[c.alias(name) for name, c in keep.items()]))
    order = [F.col("doc_id").asc_nulls_first(), F.col("leaf").asc()]
    rows = (number_rows(leaves, ["_group"], order, "_at")
            .withColumn("_block", F.floor((F.col("_at") - 1) / F.lit(fanout ** block_levels))))
    group_type = leaves.schema["_group"].dataType.simpleString()

    def roots(block: pa.Table) -> pa.Table:
        own = block.sort_by("_at")["leaf"].to_pylist()
        return pa.table({"_group": block["_group"][:1], "_block": block["_block"][:1],
                         "alone": _climb(own, fanout, None)[-1], "one_of_many": _climb(own, fanout, block_levels)[-1]})

    blocks = checkpointed(rows.groupBy("_group", "_block").applyInArrow(
        roots, f"_group {group_type}, _block long, alone string, one_of_many string"))
    groups = number_rows(blocks.groupBy("_group").agg(F.count(F.lit(1)).alias("blocks")), [],
                         [F.col("_group").asc_nulls_first()], "number").withColumn("number", F.col("number") - 1)
    groups = checkpointed(groups)
    count, largest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("blocks"), F.lit(0))).first()
    state = (blocks.join(groups.withColumnRenamed("_group", "_same"), F.col("_group").eqNullSafe(F.col("_same")))
             .select("_group", F.col("_block"), "number", "blocks",
                     F.when(F.col("blocks") == 1, F.col("alone")).otherwise(F.col("one_of_many")).alias("node"),
                     F.expr(f"cast(array() as array<{STEP}>)").alias("proof")))
    block, blocks_in, number = F.col("_block"), F.col("blocks"), F.col("number")

    def over(value: Column, width: int) -> Column:
        return F.floor(value / F.lit(width))

    width = 1
    while width < largest:  # within groups: a node has the blocks of one aligned stretch
        members = F.least(F.lit(width).cast("long"), blocks_in - over(block, width) * width)
        state = _swapped(state, blocks_in > width, [number, over(block, width * fanout)],
                         over(block, width) % fanout, block % width, members, width, F.lit(True))
        width *= fanout
    state, width = state.withColumn("subroot", F.col("node")), 1
    while width < count:  # above groups: the first group below a node sends its hash
        state = _swapped(state, F.lit(True), [over(number, width * fanout)], over(number, width) % fanout,
                         block % LANES, F.least(blocks_in, F.lit(LANES).cast("long")), LANES,
                         (number % width == 0) & (block < LANES))
        width *= fanout

    def proven(block: pa.Table, own: pa.Table) -> pa.Table:
        block = block.sort_by("_at")
        state = own.to_pylist()[0]
        levels = _climb(block["leaf"].to_pylist(), fanout, None if state["blocks"] == 1 else block_levels)
        return pa.table({name: block[name] for name in names}
                        | {name: pa.array([state[key]] * len(block), pa.string())
                           for name, key in [("subroot", "subroot"), ("root", "node")]}
                        | {"proof": _proofs(levels, fanout, state["proof"])})

    kinds = {f.name: f.dataType.simpleString() for f in leaves.schema.fields}
    carried = ", ".join(f"{name} {kinds[name]}" for name in names)
    return (rows.groupBy("_group", "_block").cogroup(state.groupBy("_group", "_block"))
            .applyInArrow(proven, f"{carried}, subroot string, root string, proof array<{STEP}>"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, and a check that it notices changes.

    Half of the documents, by a checksum of their ids, are checked as if their
    line feeds had been lost: those that had any must not lead to the root.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    others = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when((F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0)
                     & F.contains("text", F.lit("\n")),
                     row_digest([*others, F.replace("text", F.lit("\n"), F.lit(""))]))
    manifest = merkle_manifest(docs, row_digest([*others, F.col("text")]), keep={"received": changed})
    siblings = F.flatten(F.transform("proof", lambda step: step["siblings"]))
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", sha256_hex(F.array_join(siblings, "")).alias("proof_sha256"),
        folded_root(F.coalesce("received", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
