"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import new_run_dir


def least_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links, and for each the least node it is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        label = label[label]
    while (label[label] != label).any():
        label = label[label]
    return nodes, nodes[label]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links that a task holds by one link from each node to its least partner."""
    table = pa.Table.from_batches(batches, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    nodes, least = least_reached(table["a"].to_numpy(), table["b"].to_numpy())
    other = nodes != least
    yield pa.RecordBatch.from_arrays([nodes[other], least[other]], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b`` (64-bit integers, no nulls).

    The component is its least node. Tasks first contract the links they hold. Then, by turns,
    each node hands its least neighbour to its larger ones and to its smaller ones, until only
    links to the least node are left. Each turn is written to the shared folder.
    """
    spark = links.sparkSession

    def stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
        folder = new_run_dir(spark, "links")
        edges.where("a > b").distinct().mapInArrow(_stars, "a bigint, b bigint").write.parquet(folder)
        edges = spark.read.parquet(folder)
        # More than one partner means that a node has not yet found its least one.
        open_nodes = edges.groupBy("a").count().where("count > 1").select("a")
        return edges, (open_nodes.isEmpty() and edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty())

    edges, done = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while not done:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.union(least.where("least < a"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges, done = stored(small.union(least))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
