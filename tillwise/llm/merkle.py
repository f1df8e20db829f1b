"""A signed manifest of a dataset: a hash tree over its rows in which single rows can be checked.

Rows form one tree for each group; the groups' roots form a tree above them. A parent keeps
a copy of its hash state from before each child. To check a changed child, folding resumes
that state and adds only the replacement and the children after it.

Trees are built in blocks of ``2 ** LEVELS`` neighbours, each in one task, and the blocks'
roots are the nodes of the next pass. Ways to the root then go down pass by pass.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.session import new_run_dir

#: A block's levels. Each node has up to two children.
LEVELS = 12
NODE = "tree string, at bigint, size bigint, digest string"
WAY = "tree string, at bigint, before array<string>, after array<string>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values; each is written with its length, so no two rows read alike."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text), F.lit(":"), text)) for text in texts)), 256)


class Step(NamedTuple):
    """One parent as seen from one child: the hash state before it, and the digests around it."""

    state: object
    after: bytes
    siblings: bytes


def steps_of(children: list[bytes]) -> tuple[bytes, list[Step]]:
    """The digest of a parent, and what it keeps for each child."""
    state, steps = sha256(), []
    for slot, child in enumerate(children):
        after = b"".join(children[slot + 1 :])
        steps.append(Step(state.copy(), after, b"".join(children[:slot]) + after))
        state.update(child)
    return state.hexdigest().encode(), steps


def build(digests: list[bytes], levels: int) -> tuple[bytes, list[list[Step]]]:
    """The root after ``levels`` levels, and the steps of each level's nodes."""
    above = []
    for _ in range(levels):
        parents = [steps_of(digests[at : at + 2]) for at in range(0, len(digests), 2)]
        above.append([step for _, steps in parents for step in steps])
        digests = [digest for digest, _ in parents]
    return digests[0], above


def fold(digest: bytes, way: list[Step]) -> bytes:
    """The root if the node at the foot of ``way`` has this digest."""
    for step in way:
        state = step.state.copy()
        state.update(digest + step.after)
        digest = state.hexdigest().encode()
    return digest


def levels_of(size: int, most: int) -> int:
    """Levels that a block of a tree of ``size`` nodes has: fewer than ``most`` only if it is the whole tree."""
    return min(most, (size - 1).bit_length())


def _stored(rows: DataFrame) -> DataFrame:
    folder = new_run_dir(rows.sparkSession, "merkle")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with their number ``at`` in their ``tree`` by ``order``, and the tree's ``size``.

    Rows are sorted over all tasks; each task's rows then follow those of the tasks before it.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = _stored(ordered.withColumn("row", F.monotonically_increasing_id())).withColumn("task", F.shiftright("row", 33))
    tasks = ordered.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = tasks.select("tree", "task", (F.col("first") - earlier).alias("zero"), F.sum("n").over(whole).alias("size"))
    return ordered.join(tasks, ["tree", "task"]).withColumn("at", F.col("row") - F.col("zero")).drop("row", "task", "zero")


def _blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.shiftright("at", LEVELS).alias("block"))


def _parents(nodes: DataFrame) -> DataFrame:
    """The root of each block, numbered as the nodes of the next pass."""

    def root(block: pa.Table) -> pa.Table:
        nodes = sorted(zip(block["at"].to_pylist(), block["digest"].to_pylist(), strict=True))
        size = block["size"][0].as_py()
        digest, _ = build([digest.encode() for _, digest in nodes], levels_of(size, LEVELS))
        return pa.table({"tree": [block["tree"][0].as_py()], "at": [nodes[0][0] >> LEVELS], "size": [((size - 1) >> LEVELS) + 1], "digest": [digest.decode()]})

    return _blocks(nodes.select("tree", "at", "size", "digest")).applyInArrow(root, NODE)


def _passes(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of every pass; the last one holds each tree's root."""
    passes = [nodes]
    size = nodes.agg(F.max("size")).first()[0] or 1
    while size > 1:
        passes.append(_stored(_parents(passes[-1])))
        size = ((size - 1) >> LEVELS) + 1
    return passes


def _below(nodes: DataFrame, ways: DataFrame, schema: str | StructType, finish: Callable[[pa.Table, list[list[Step]], pa.Table], pa.Table]) -> DataFrame:
    """Apply ``finish`` to each block of nodes with their ways up to the root."""

    def with_ways(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        _, levels = build([digest.encode() for digest in block["digest"].to_pylist()], levels_of(block["size"][0].as_py(), LEVELS))
        upper = []
        for before, after in zip(above["before"][0].as_py(), above["after"][0].as_py(), strict=True):
            before, after = before.encode(), after.encode()
            upper.append(Step(sha256(before), after, before + after))
        return finish(block, [[level[at >> depth] for depth, level in enumerate(levels)] + upper for at in range(block.num_rows)], above)

    return _blocks(nodes).cogroup(ways.groupBy("tree", "at")).applyInArrow(with_ways, schema)


def _ways(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """For each node of a pass the digests before and after it on every level up to the root."""

    def ways(block: pa.Table, found: list[list[Step]], _: pa.Table) -> pa.Table:
        before = [[step.siblings[: len(step.siblings) - len(step.after)].decode() for step in way] for way in found]
        after = [[step.after.decode() for step in way] for way in found]
        texts = pa.list_(pa.string())
        return pa.table({"tree": block["tree"], "at": block["at"], "before": pa.array(before, texts), "after": pa.array(after, texts)})

    return _below(nodes, above, WAY, ways)


def _descend(passes: list[DataFrame], ways: DataFrame) -> DataFrame:
    """Ways of the blocks of the first pass, given those of the trees' roots."""
    for nodes in reversed(passes[1:-1]):
        ways = _ways(nodes, ways)
    return ways


def check_rows(rows: DataFrame, group: str, received: str, leaf: str = "leaf", id_col: str = "doc_id") -> DataFrame:
    """Build the tree over ``leaf`` and check each row's ``received`` digest against its root.

    In each ``group`` leaves ascend by id; groups ascend by name, null first. Repeated and null
    ids are ordered by their digests. Gives per row: id, ``leaf``, ``subroot`` (its group's
    root), ``root``, ``proof_sha256`` (digest of the siblings on its way up), ``folded_root``
    (the root that the received row leads to) and ``verified``. An empty table gives no row.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = rows.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf).alias("digest"), F.col(received).alias("received"))
    passes = _passes(_numbered(leaves, "id", "digest", "received"))

    # The groups' roots are the leaves of one more tree, whose own tree has no name.
    groups = passes[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    tops = _passes(_numbered(groups, "group"))
    root = tops[-1].select(F.lit("").alias("tree"), F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("before"), F.array().cast("array<string>").alias("after"))
    ways = _ways(tops[0], _descend(tops, root)).drop("tree").join(tops[0].select("at", "group", F.col("digest").alias("subroot")), "at")
    ways = ways.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("at"), "before", "after", "subroot")
    subroots = ways.select("tree", "subroot")
    ways = _descend(passes, ways.drop("subroot")).join(subroots, "tree")
    digest = tops[-1].first()
    top = digest and digest["digest"]

    schema = StructType([rows.schema[id_col]])
    for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root"):
        schema.add(name, "string")

    def checked(block: pa.Table, found: list[list[Step]], above: pa.Table) -> pa.Table:
        proofs = [sha256(b"".join([step.siblings for step in way])).hexdigest() for way in found]
        folded = [fold(digest.encode(), way).decode() for digest, way in zip(block["received"].to_pylist(), found, strict=True)]
        same = [[digest] * block.num_rows for digest in (above["subroot"][0].as_py(), top)]
        return pa.table([block["id"], block["digest"], *(pa.array(column, pa.string()) for column in (*same, proofs, folded))], names=schema.names)

    return _below(passes[0], ways, schema, checked).withColumn("verified", F.col("folded_root") == F.col("root"))
