"""Find near copies among documents with mergeable sketches, and confirm them on whole texts.

A document is the set of its runs of a few words. Its sketch has one register per hash
function: the least hash value over the set, on an exponential scale. Registers of a union are
the maxima of the parts' registers, and two sets agree in a register about as often as they
share elements. The steps:

1. Documents with equal sets become one class, named by its least id.
2. Classes that agree in all registers of a band are compared by sketch: from the registers
   that are equal, larger and smaller, and the sizes, the likelihood tells whether the
   similarity may reach the threshold. Such links join classes to clusters.
3. Within each cluster all pairs are compared on their full sets, which leaves exact links.

Large bands and clusters are compared block against block, so no task ever holds more than two
blocks. A task returns one link per class, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.llm.components import connected_components, least_reached
from tillwise.llm.row_keys import ROW_KEY, with_row_keys
from tillwise.session import new_run_dir

BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
#: The scale of registers: neighbouring values stand for hash values that differ by this factor.
BASE, RATE, TOP = 1.001, 20.0, (1 << 16) - 1
BLOCK_ROWS = 512

_FACTORS = np.random.default_rng(20).integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted hashes of all runs of ``size`` words; fewer words are one run."""
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for at in range(size):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[at : at + len(runs)]
    runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(runs ^ (runs >> np.uint64(32)))


def sketch(elements: np.ndarray) -> np.ndarray:
    least = (elements.astype(np.uint32)[None, :] * _FACTORS[:, None]).min(axis=1)
    exponential = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / math.log(BASE)), 0, TOP).astype(np.uint16)


def may_reach(similarity: float, n_a: np.ndarray, n_b: np.ndarray, above: np.ndarray, below: np.ndarray) -> np.ndarray:
    """Whether the likeliest similarity of sets of known sizes is at least the one given.

    ``above`` and ``below`` count the registers in which the first set's value is larger or
    smaller. The likelihood has one peak; it lies higher where the slope is still positive.
    """
    a, b = n_a / (n_a + n_b), n_b / (n_a + n_b)
    step = (BASE - 1) / BASE
    more, less = np.maximum(a - b * similarity, 1e-9), np.maximum(b - a * similarity, 1e-9)
    p_above, p_below = -np.log1p(-more * step) / math.log(BASE), -np.log1p(-less * step) / math.log(BASE)
    d_above, d_below = b * step / (1 - more * step) / math.log(BASE), a * step / (1 - less * step) / math.log(BASE)
    equal = REGISTERS - above - below
    return equal * (d_above + d_below) / np.maximum(1 - p_above - p_below, 1e-9) >= above * d_above / p_above + below * d_below / p_below


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from rows sorted by ``group``, with where each group begins and ends."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch["group"].to_numpy()
        last = int(np.searchsorted(groups, groups[-1]))
        if kept and (last or kept[-1]["group"][-1] != batch["group"][0]):
            table = pa.Table.from_batches([*kept, batch.slice(0, last)])
            kept = []
            yield table, _bounds(table)
        elif last:
            table = pa.Table.from_batches([batch.slice(0, last)])
            yield table, _bounds(table)
        kept.append(batch.slice(last))
    if kept:
        table = pa.Table.from_batches(kept)
        yield table, _bounds(table)


def _bounds(table: pa.Table) -> np.ndarray:
    groups = table["group"].to_numpy()
    return np.r_[0, np.flatnonzero(groups[1:] != groups[:-1]) + 1, len(groups)]


def _links(compare: Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]]):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _whole_groups(batches):
            a, b = compare(table, bounds)
            ids = table["id"].to_numpy()
            nodes, least = least_reached(ids[a], ids[b])
            yield pa.RecordBatch.from_arrays([nodes, least], ["a", "b"])

    return linked


def _by_sketch(similarity: float):
    slack = 4.5 * math.sqrt(similarity * (1 - similarity) / REGISTERS)

    def compare(table: pa.Table, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = table["n"].to_numpy().astype(float)
        registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        ends = np.repeat(bounds[1:], np.diff(bounds))
        first, found = np.arange(len(sizes)), []
        for lag in range(1, int(np.diff(bounds).max(initial=1))):
            first = first[first + lag < ends[first]]
            a = first[np.minimum(sizes[first], sizes[first + lag]) >= similarity * np.maximum(sizes[first], sizes[first + lag])]
            x, y = registers[a], registers[a + lag]
            a = a[may_reach(similarity - slack, sizes[a], sizes[a + lag], (x > y).sum(axis=1), (x < y).sum(axis=1))]
            found.append((a, a + lag))
        return tuple(np.concatenate(ends) for ends in zip(*found, strict=True)) if found else (first[:0], first[:0])

    return compare


def shared_elements(sets: list[np.ndarray], columns_at_once: int = 8192) -> np.ndarray:
    """How many elements each two of the sets share."""
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), shared], [shared, len(sets[1])]])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(of) for of in sets])
    common = count[column] > 1
    _, column = np.unique(column[common], return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[common][order], column[order]
    total = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column.max(initial=-1)) + 1, columns_at_once):
        part = slice(*np.searchsorted(column, [start, start + columns_at_once]))
        has = np.zeros((len(sets), columns_at_once), np.float32)
        has[row[part], column[part] - start] = 1
        total += has @ has.T
    return total


def _by_sets(percent: int, size: int):
    def compare(table: pa.Table, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - start > 1:
                sets = [shingle_set(text, size) for text in table["text"][start:end].to_pylist()]
                lengths, shared = np.array([len(of) for of in sets]), shared_elements(sets)
                a, b = np.nonzero(100 * shared >= percent * (lengths[:, None] + lengths[None, :] - shared))
                found.append((a[a < b] + start, b[a < b] + start))
        none = np.zeros(0, int)
        return tuple(np.concatenate(ends) for ends in zip(*found, strict=True)) if found else (none, none)

    return compare


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Add ``group`` so that each two members of a group of two or more meet, in groups of bounded size."""
    counts = members.groupBy(group).agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    joined = members.join(counts, group).withColumn("blocks", blocks).withColumn("own", own)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = joined.select("*", other)
    # With several blocks, a block meets itself within each of its pairs.
    met = met.where("blocks = 1 or own <> other")
    return met.select("id", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("group"))


def _compared(rows: DataFrame, compare: Callable) -> DataFrame:
    dealt = rows.repartition("group").sortWithinPartitions("group")
    return dealt.mapInArrow(_links(compare), "a bigint, b bigint")


def near_duplicates(documents: DataFrame, percent: int = 80, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    Two documents are linked if they share at least ``percent`` of the runs of ``size`` words
    that either has; a component is all that links connect, named by its least id, which is the
    one kept. Ids are 64-bit integers. Texts without words (null, empty) are linked with
    nothing and kept. Rows that share an id count as linked; rows without an id are kept and
    have no component.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py() or "", size) for text in batch["text"]]
            digests = [xxhash.xxh3_128_digest(of.tobytes()) if len(of) else None for of in sets]
            registers = [sketch(of).tobytes() if len(of) else None for of in sets]
            columns = [pa.array([len(of) for of in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array(registers, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "n", "digest", "registers"])

    folder = new_run_dir(spark, "sketches")
    rows.mapInArrow(sketched, StructType.fromDDL("id bigint, n bigint, digest binary, registers binary")).write.parquet(folder)
    sketches = spark.read.parquet(folder)

    named = sketches.where("id is not null and n > 0")
    folder = new_run_dir(spark, "classes")
    # Stored, so that joins can split the partition of a text with very many copies.
    named.groupBy("digest").agg(F.min("id").alias("id")).write.parquet(folder)
    classes = spark.read.parquet(folder)
    class_sketches = named.join(classes, ["digest", "id"]).select("id", "n", "registers")
    bands = F.array(*(F.xxhash64(F.lit(band), F.substring("registers", 2 * ROWS * band + 1, 2 * ROWS)) for band in range(BANDS)))
    members = class_sketches.select("id", F.explode(bands).alias("band"))
    candidates = _in_blocks(members, "band").join(class_sketches, "id")
    clusters = connected_components(_compared(candidates, _by_sketch(percent / 100)))

    clustered = _in_blocks(clusters.select(F.col("node").alias("id"), "component"), "component")
    # The clusters grow with the corpus, so they are never broadcast.
    links = connected_components(_compared(rows.join(clustered.hint("merge"), "id"), _by_sets(percent, size)))

    found = sketches.select("id", "n", "digest").join(classes.withColumnRenamed("id", "class"), "digest", "left")
    found = found.join(links.withColumnRenamed("node", "class"), "class", "left")
    component = F.coalesce("component", "class", "id")
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document, by runs of four words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=4)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies: the one of the least id. Repeated rows are copies too, with or without an id."""
    keyed = with_row_keys(docs)
    components = near_duplicates(keyed, id_col=ROW_KEY).select(F.col("doc_id").alias(ROW_KEY), "component_id")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), ROW_KEY)
    ranked = keyed.select(ROW_KEY, rank.alias("rank")).join(components.hint("merge"), ROW_KEY)
    kept = ranked.groupBy("component_id").agg(F.min("rank").alias("rank")).select(F.col("rank")[ROW_KEY].alias(ROW_KEY))
    return keyed.join(kept.hint("merge"), ROW_KEY, "left_semi").select(*docs.columns)
