"""Group texts of similar length into batches that waste little padding.

Every batch is padded to the longest length of its bucket. The bucket boundaries that need
the least padding over the whole corpus are found by dynamic programming on the histogram
of lengths; batches then fill up to a budget of tokens inside each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.llm.byte_bpe import with_token_lengths
from tillwise.llm.token_counts import default_tokenizer
from tillwise.session import new_run_dir

#: Lengths up to this are counted one by one; beyond it, each doubling has as many bins as given next.
EXACT_LENGTHS = 512
BINS_PER_DOUBLING = 128
#: Rows that one task numbers.
SLICE_ROWS = 50_000


def length_bin(length: Column) -> Column:
    """A bin of lengths that differ by less than one in ``BINS_PER_DOUBLING``. There are some thousand at most."""
    wide = (F.log2(length / EXACT_LENGTHS) * BINS_PER_DOUBLING).cast("int") + EXACT_LENGTHS + 1
    return F.when(length <= EXACT_LENGTHS, length.cast("int")).otherwise(wide)


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least total padding; ``lengths`` ascend."""
    n = len(lengths)
    if not n:
        return []
    buckets = min(buckets, n)
    before = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    # cost[j]: padded tokens of the first j lengths; their sum is fixed, so least padded means least padding.
    cost = np.concatenate([[0.0], lengths * before[1:]])
    starts = []
    for _ in range(buckets - 1):
        best, start = np.empty(n + 1), np.zeros(n + 1, int)
        best[0] = 0
        for end in range(1, n + 1):
            all_starts = cost[:end] + lengths[end - 1] * (before[end] - before[:end])
            start[end] = all_starts.argmin()
            best[end] = all_starts[start[end]]
        cost = best
        starts.append(start)
    ends, end = [], n
    for start in reversed(starts):
        ends.append(end)
        end = start[end]
        if not end:
            break
    if end:
        ends.append(end)
    return [int(lengths[end - 1]) for end in reversed(ends)]


def pack(rows: DataFrame, length: Column, id_col: str = "doc_id", buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``padded_to``, ``batch`` for every row.

    A batch holds rows of one bucket whose padded lengths fit ``batch_tokens``; a longer text
    is a batch of its own. Only a bucket's last batch may hold fewer rows than fit. Rows of
    null length count as empty. Rows in a bucket are ordered by a hash, not by source.
    """
    rows = rows.select(F.col(id_col).alias("doc_id"), F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens"))
    histogram = rows.groupBy(length_bin(F.col("n_tokens")).alias("bin")).agg(F.max("n_tokens").alias("longest"), F.count("*").alias("n"))
    bins = np.array(sorted((row["longest"], row["n"]) for row in histogram.collect()), dtype=np.int64).reshape(-1, 2)
    bounds = best_boundaries(bins[:, 0], bins[:, 1], buckets)
    if not bounds:
        return rows.select("*", F.lit(0).cast("long").alias("padded_to"), F.lit("").alias("batch"))
    padded = F.element_at(F.filter(F.array(*(F.lit(bound).cast("long") for bound in bounds)), lambda bound: bound >= F.col("n_tokens")), 1)
    slices = max(1, int(bins[:, 1].sum()) // SLICE_ROWS)
    order = F.xxhash64("doc_id", "n_tokens")
    rows = rows.withColumn("padded_to", padded).withColumn("order", order).withColumn("slice", F.shiftrightunsigned("order", 1) % slices)

    # A row's number in its bucket: rows of earlier slices, then its number in its own slice.
    before = Window.partitionBy("padded_to").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("padded_to", "slice").count()
    sizes = sizes.select("padded_to", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("padded_to", "slice").orderBy("order", "doc_id")
    number = F.row_number().over(within) - 1 + F.col("before")
    fit = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_to", F.lit(1))), F.lit(1))
    batch = F.concat_ws("-", "padded_to", F.floor(number / fit))
    return rows.join(sizes, ["padded_to", "slice"]).select("doc_id", "n_tokens", "padded_to", batch.alias("batch"))


def pack_by_tokens(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The batch of every document, by its length in the tokenizer's tokens."""
    spark = documents.sparkSession
    folder = new_run_dir(spark, "token-counts")
    with_token_lengths(documents, tokenizer_file or default_tokenizer()).write.parquet(folder)  # packing reads the lengths several times
    return pack(spark.read.parquet(folder), F.col("n_tokens"), id_col="id")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The batch of every document."""
    return pack_by_tokens(spark.read.parquet(f"{folder}/documents.parquet"))


def pack_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_by_tokens(docs)
