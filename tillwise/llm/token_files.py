"""Write token ids as Parquet list columns that can be read selectively.

Files hold documents in ascending id order, in row groups of bounded size; ids are
dictionary-encoded (or delta-encoded where a dictionary grows too large), and page indexes
let a reader fetch a range of documents, or metadata without any token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.llm.byte_bpe import byte_encoder
from tillwise.llm.token_counts import default_tokenizer
from tillwise.session import new_run_dir

WRITE_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.writer.version": "PARQUET_2_0",
    "compression": "zstd",
}
ROWS_AT_ONCE = 500


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every row and write ``doc_id, part, start, n_tokens, tokens``, ascending by id.

    ``tokenizer_file``: a byte-level BPE in the tokenizers library's JSON format; no special
    tokens are added but ``end_id`` after each document, so a null or empty text has that one
    token. ``start`` counts the ids before a document in its ``part``. Rows without an id come
    first; rows that share an id stand in no fixed order.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    added = StructType.fromDDL("part int, start bigint, n_tokens bigint, tokens array<int>")
    schema = StructType([rows.schema["doc_id"], *added.fields])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, written = byte_encoder(tokenizer.value).encode, TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                data = [np.append(encode(text.as_py() or ""), np.uint32(end_id)) for text in batch["text"]]
                ends = np.cumsum([0, *map(len, data)])
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(data).astype(np.int32)))
                columns = [pa.array(np.full(len(data), part, np.int32)), pa.array(ends[:-1] + written), pa.array(np.diff(ends)), tokens]
                written += int(ends[-1])
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], schema.names)

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encoded, schema).write.options(**WRITE_OPTIONS).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows, with ``start`` counted over all files."""
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    parts = parts.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("before"))
    # One row for each task that wrote.
    return rows.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")


def token_digests(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of the ids as little-endian 32-bit integers."""
    rows = tokens.select("doc_id", "start", "n_tokens", "tokens")
    schema = StructType([*rows.schema.fields[:3]]).add("ids_crc32", "long")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in batch["tokens"]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], schema.names)

    return rows.mapInArrow(digests, schema)


def document_token_files(spark: SparkSession, folder: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the corpus as token files and return what reading them back gives per document."""
    path = new_run_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_file or default_tokenizer(), end_id)
    return token_digests(read_tokens(spark, path))
