"""Place rows on shards through a lookup table that every shard helps to fill.

Each shard ranks the slots of a prime-sized table in an order of its own, and the shards take
turns claiming their next free slot. So all shards hold almost equally many slots, and when a
shard is added or removed most slots keep their shard. A row's key is hashed to a slot; the
table has a fixed size and is broadcast.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import new_run_dir

#: A prime, about a hundred times as many slots as there may be shards.
TABLE_SIZE = 65_537
PIECE_BYTES = 256 << 20


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The number of the shard that holds each slot."""
    if not 0 < len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError("shards must be different names, one at least and no more than there are slots")
    orders = []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        first, step = int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:], "big") % (size - 1) + 1
        orders.append([first, step])
    table, free = [-1] * size, size
    while free:
        for shard, order in enumerate(orders):
            while table[order[0]] >= 0:
                order[0] = (order[0] + order[1]) % size
            table[order[0]] = shard
            free -= 1
            if not free:
                break
    return table


def place(rows: DataFrame, shards: list[str], key_col: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row (replacing columns of these names).

    Equal keys share a shard, so repeated rows stay together, and so do rows without a key.
    """
    table = [(slot, shards[shard]) for slot, shard in enumerate(fill_table(shards, size))]
    slots = rows.sparkSession.createDataFrame(table, "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key_col).cast("string")), F.lit(size)).cast("int")
    return rows.drop("shard").withColumn("slot", slot).join(F.broadcast(slots), "slot").select(*rows.drop("slot", "shard").columns, "slot", "shard")


def write_shards(placed: DataFrame, path: str, piece_bytes: int = PIECE_BYTES) -> None:
    """Write each shard to a folder of its own, in files of about ``piece_bytes`` of text and other values.

    A shard's files follow its size, so neither a large corpus nor a shard with a frequent key
    fills one task. The rows are read once more for their sizes.
    """
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in placed.columns), F.lit(0)).cast("long")
    pieces = placed.groupBy("shard").agg(F.ceil((F.sum(size) + 1) / piece_bytes).cast("int").alias("_pieces"))  # one row a shard
    rows = placed.select("shard", F.struct(*placed.columns).alias("row")).join(F.broadcast(pieces), "shard")
    dealt = rows.repartition("shard", F.pmod(F.xxhash64("row"), F.col("_pieces")))
    dealt.select("row.*").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str, shards: int = 64) -> DataFrame:
    """Write all documents to their shards; the shard of every document, with its size in bytes, as the files have them."""
    placed = place(spark.read.parquet(f"{folder}/documents.parquet"), [f"shard-{number:05d}" for number in range(shards)])
    path = new_run_dir(spark, "shards")
    write_shards(placed, path)
    written = spark.read.schema(placed.schema).parquet(path)
    return written.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"), "slot", "shard")
