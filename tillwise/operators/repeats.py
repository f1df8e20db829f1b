"""Finding exact repeats without moving the rows that have none.

Few rows of an export repeat another one. A first pass shuffles one hash for each row and keeps
the hashes found twice or more as a set of bits. This set is small and is sent to the rows, so
only those that it marks have to be compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.cleaning import row_hash

# Bits in the set, a power of two. It never holds more than SET_BITS / 64 words, however many rows repeat.
SET_BITS = 1 << 26


def _word_and_bit(hashed: Column) -> tuple[Column, Column]:
    slot = hashed.bitwiseAND(F.lit(SET_BITS - 1))
    return F.shiftright(slot, 6), slot.bitwiseAND(F.lit(63)).cast("int")


def marks(hashes: DataFrame) -> DataFrame:
    """The values of the column ``hash``, as ``row_hash`` gives them, as a set of words of 64 bits."""
    word, bit = _word_and_bit(F.col("hash"))
    return hashes.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))


def repeat_marks(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The set of the contents of ``columns`` that are on two or more rows. Store it if it is used more than once."""
    return marks(rows.groupBy(row_hash(columns).alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1"))


def split_by_marks(rows: DataFrame, columns: list[str], marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose content is surely not in the set ``marked``, and all others.

    Contents may share a bit, so the others can hold some rows that are not in it either.
    """
    word, bit = _word_and_bit(row_hash(columns))
    found = rows.join(F.broadcast(marked), word == F.col("_word"), "left")
    in_set = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return found.where(~in_set).select(*rows.columns), found.where(in_set).select(*rows.columns)


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` is surely not in ``keys``, and all others: those that a join with ``keys`` has to read."""
    return split_by_marks(rows, [key], marks(keys.select(row_hash([key]).alias("hash"))))


def left_join_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """``rows`` left joined with ``few`` on ``key``, where most rows have no match: these are not shuffled."""
    others, found = rows_with_keys(rows, few, key)
    return found.join(few, key, "left").unionByName(others, allowMissingColumns=True)
