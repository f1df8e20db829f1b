"""Quality rules: repetition inside a text, and lines that a host puts on many documents.

All of it runs on Spark's own functions. Lines are compared by a hash of their lower-cased
words. A line on more documents of a host than the limit allows, however many the host has, is
taken for boilerplate; a document of which too little is left without such lines is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import new_run_dir

WINDOW = 8
SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(of: Column) -> Column:
    """Words inside a run of ``WINDOW`` words that occurs twice or more in the text."""

    def inside(hashes: Column) -> Column:
        entries = F.sort_array(F.transform(hashes, lambda hash, at: F.struct(hash.alias("hash"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(entries, lambda rows: _covered(F.sort_array(F.transform(F.filter(rows, lambda row, at: _has_twin(rows, row, at)), lambda row: row["at"]))))
        )

    def starts(list_of: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(list_of) - WINDOW + 1), lambda at: F.xxhash64(F.slice(list_of, at, WINDOW)))

    return let(of, lambda list_of: F.when(F.size(list_of) <= WINDOW, F.lit(0)).otherwise(let(starts(list_of), inside)))


def _has_twin(rows: Column, row: Column, at: Column) -> Column:
    same = lambda other: F.coalesce(F.get(rows, other)["hash"] == row["hash"], F.lit(False))
    return same(at - 1) | same(at + 1)


def _covered(starts: Column) -> Column:
    """Words covered by the windows that begin at the given places, in ascending order."""
    nothing = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("n"))

    def add(so_far: Column, at: Column) -> Column:
        end = at + WINDOW
        return F.struct(end.alias("reach"), (so_far["n"] + end - F.greatest(at, so_far["reach"])).alias("n"))

    return F.aggregate(starts, nothing, add, lambda total: total["n"])


def _lines(text: Column) -> Column:
    """Lines that have a word: normalised hash and number of words."""
    normal = F.transform(F.split(text, "\n"), lambda line: words(F.lower(line)))
    return F.transform(F.filter(normal, lambda line: F.size(line) > 0), lambda line: F.struct(F.xxhash64(line).alias("line"), F.size(line).alias("words")))


def text_measures(text: Column) -> dict[str, Column]:
    text = F.coalesce(text, F.lit(""))
    own_lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    return {
        "n_words": F.size(words(text)),
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")),
        "n_symbols": F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", "")),
        "n_dup_lines": let(own_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        "n_repeat_words": repeated_words(words(text)),
    }


def judge(
    documents: DataFrame, host_col: str = "source", max_documents: int = 20, min_words: int = 20, min_left: float = 0.2
) -> DataFrame:
    """Measures and verdict for every row.

    A line is boilerplate where it stands in more than ``max_documents`` documents of a host; rows
    of one ``doc_id`` are one document. ``kept`` is false for a text that fails the base rules
    (under 20 words, or over 30 % of them repeated), or that without boilerplate has fewer
    than ``min_words`` words or less than ``min_left`` of them. A null text has no words; rows
    without a host form one host, and rows without an id are told apart by their text. Equal
    rows get equal results.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", "text", F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"))
    lines = rows.select("doc_id", "host", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("at", "entry"))

    each = rows.select("host", F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).alias("document"), F.explode(F.array_distinct(_lines(F.col("text"))["line"])).alias("line"))
    frequent = each.groupBy("host", "line").agg(F.count_distinct("document").alias("n")).where(F.col("n") > max_documents).select("host", "line")
    folder = new_run_dir(spark, "frequent-lines")
    frequent.write.parquet(folder)  # read back, its real size decides how it is joined

    removed = lines.select("doc_id", "host", "text_hash", "at", "entry.*").join(spark.read.parquet(folder), ["host", "line"])
    removed = removed.dropDuplicates(["doc_id", "host", "text_hash", "at"]).groupBy("doc_id", "host", "text_hash").agg(F.sum("words").alias("removed"))

    measured = rows.select("doc_id", "host", F.xxhash64("text").alias("text_hash"), *(of.cast("long").alias(name) for name, of in text_measures(F.col("text")).items()))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    depleted = (left < min_words) | (left < min_left * F.col("n_words"))
    same = [measured[name].eqNullSafe(removed[name]) for name in ("doc_id", "host", "text_hash")]
    joined = measured.join(removed, same, "left").select(*(measured[name] for name in measured.columns), "removed")
    return joined.withColumns({"n_boilerplate_words": F.coalesce("removed", F.lit(0)), "base_failed": failed, "kept": ~failed & ~depleted}).drop("host", "text_hash", "removed")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures, boilerplate and verdict per document."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"))
