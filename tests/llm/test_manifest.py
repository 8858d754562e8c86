"""The Merkle manifest against a tree hashed in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tunedeck.llm.manifest import folded_root, merkle_manifest, row_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climbed(leaves, fanout):
    """The root over ``leaves``, and each leaf's siblings on the way."""
    nodes, proofs, below = list(leaves), [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf] += [nodes[k] for k in run if k != i]
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


# One group with most of the rows, and a null one.  Column names clash on purpose.
SIZES = {"big": 130, None: 1, "": 2, "bé": 10, "a": 3, "Z": 28, "zz": 9, "y": 27}
SCHEMA = "doc_id long, source string, node string, root string, text string"


@pytest.fixture(scope="module")
def rows():
    found = [(1000 * k + i * 7 % size, source, None if i % 5 else "n", "r", None if i == 3 else f"line {i}\n{source}")
             for k, (source, size) in enumerate(SIZES.items()) for i in range(size)]
    return found + [found[0], found[0], (None, "big", None, None, "")]


@pytest.mark.parametrize("fanout, block_levels", [(3, 1), (3, 2), (2, 2), (3, 8)])
def test_every_row_is_proven_by_the_same_tree(spark, rows, fanout, block_levels):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = merkle_manifest(docs, row_digest([F.col(c) for c in docs.columns]), keep={"own": F.col("node")},
                          fanout=fanout, block_levels=block_levels)
    got = got.withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).withColumn(
        "other", folded_root(F.sha2(F.lit("x").cast("binary"), 256), F.col("proof"))).collect()

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*map(field, row))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climbed([leaf for *_, leaf in sorted(groups[s])], fanout) for s in order}
    root, upper = climbed([trees[s][0] for s in order], fanout)
    expected = []
    for s, above in zip(order, upper, strict=True):
        for (known, i, leaf), below in zip(sorted(groups[s]), trees[s][1], strict=True):
            expected.append((i if known else None, leaf, trees[s][0], root, below + above))
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [x for step in r.proof for x in step.siblings]) for r in got]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert all(r.folded == root != r.other for r in got)
    assert {r.own for r in got} == {None, "n"}


def test_single_rows_and_empty_tables(spark):
    one = spark.createDataFrame([(1, "s", "text")], "doc_id long, source string, text string")
    row, = merkle_manifest(one, row_digest([F.col("text")])).collect()
    assert tuple(row) == (1, digest("4:text"), digest("4:text"), digest("4:text"), [])
    assert merkle_manifest(one.limit(0), row_digest([F.col("text")])).collect() == []
