"""How far the sources of a language differ in their use of words.

Identical texts are collapsed first: each is cut into terms once, and its counts are added
as often as every source holds it. Shares are then compared source by source, from lists
that hold only the terms a source uses; unused terms have one share in common.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.session import new_run_dir

TERMS = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
COUNTS = "lang string, source string, term string, count bigint, documents bigint"
GAPS = "lang string, source string, item string, value bigint"
SCALE = 1_000_000_000
#: Entries that a task collects before it passes them on.
KEPT_COUNTS = 1_000_000
#: Sources, and about how many terms, whose shares one task compares at once.
BLOCK_SOURCES = 256
SLICE_TERMS = 4096


def _stored(rows: DataFrame) -> DataFrame:
    folder = new_run_dir(rows.sparkSession, "divergence")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def distinct_texts(documents: DataFrame) -> DataFrame:
    """Every text of a language once, with the sources that hold it and how often."""
    rows = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    held = rows.groupBy("lang", "digest", "source").count()
    held = held.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "count")).alias("held"))
    return rows.groupBy("lang", "digest").agg(F.first("text").alias("text")).join(held, ["lang", "digest"]).select("lang", "text", "held")


def term_counts(texts: DataFrame) -> DataFrame:
    """Occurrences of each term in each source, and documents that use it. Only A-Z are lower-cased."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents = defaultdict(Counter), defaultdict(Counter)

        def drained() -> pa.RecordBatch:
            rows = [(*group, term, count, documents[group][term]) for group, terms in counts.items() for term, count in terms.items()]
            counts.clear()
            documents.clear()
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [pa.string()] * 3 + [pa.int64()] * 2
            names = ["lang", "source", "term", "count", "documents"]
            return pa.RecordBatch.from_arrays([pa.array(column, of) for column, of in zip(columns, types, strict=True)], names)

        new = 0
        for batch in batches:
            for lang, text, held in zip(*(column for column in batch.columns), strict=True):
                terms = TERMS.findall(text.as_py().encode().lower().decode())  # lower() of bytes leaves other letters alone
                lang, once = lang.as_py(), set(terms)
                for holder in held.as_py():
                    group = lang, holder["source"]
                    if holder["count"] == 1:
                        counts[group].update(terms)
                        documents[group].update(once)
                    else:
                        counts[group].update({term: n * holder["count"] for term, n in Counter(terms).items()})
                        documents[group].update(dict.fromkeys(once, holder["count"]))
                new += len(once) * len(held)
                if new > KEPT_COUNTS:
                    new = sum(map(len, counts.values()))
                    if new > KEPT_COUNTS // 2:
                        yield drained()
                        new = 0
        yield drained()

    parts = texts.mapInArrow(counted, COUNTS)
    return parts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """One more than the smoothed share of a term, in whole parts of ``SCALE``. Exact up to 19 digits."""
    wide = lambda column: column.cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", wide(count + 5) * F.lit(SCALE), wide(total) + wide(terms) * F.lit(5))


def source_gaps(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """For every two sources of a language the sum of the gaps between their shares of all terms.

    ``shares``: ``lang, source, term, p`` for the terms that a source uses. ``sources``: ``lang,
    source, terms, unused`` (how many terms the language has, and the share of one that the
    source doesn't use). Each task compares two blocks of sources over one slice of the terms.
    """
    numbers = sources.withColumn("block", F.floor((F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1) / BLOCK_SOURCES))
    numbers = numbers.withColumn("blocks", F.max("block").over(Window.partitionBy("lang")) + 1)
    slices = F.floor(F.col("terms") / SLICE_TERMS).cast("int") + 1
    heads = numbers.withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1)))
    heads = heads.select("*", F.lit(None).cast("string").alias("term"), F.lit(None).cast("long").alias("p"))
    used = shares.join(numbers, ["lang", "source"]).withColumn("slice", F.pmod(F.xxhash64("term"), slices).cast("int"))
    rows = heads.unionByName(used.select(*heads.columns)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def gaps(table: pa.Table) -> pa.Table:
        rows = table.select(["source", "block", "terms", "unused", "term", "p"]).to_pandas()
        heads = rows[rows["term"].isna()].sort_values("source", ignore_index=True)
        used = rows[rows["term"].notna()]
        names, unused, block = heads["source"].to_numpy(), heads["unused"].to_numpy("int64"), heads["block"].to_numpy()
        number = {name: at for at, name in enumerate(names)}
        at = used["source"].map(number).to_numpy("int64")
        term, n_terms = used["term"].factorize()[0], used["term"].nunique()
        p = used["p"].to_numpy("int64")
        dense = np.repeat(unused[:, None], n_terms, axis=1)
        dense[at, term] = p
        every = int(heads["terms"].iloc[0]) if table["slice"][0].as_py() == 0 else 0
        lang, out = table["lang"][0].as_py(), []
        for one, name in enumerate(names):
            own = term[at == one]
            # Terms that this source uses, then those that only the other one uses, then all others.
            of_others = np.zeros(len(names), "int64")
            np.add.at(of_others, at, np.abs(unused[one] - p) - np.abs(unused[one] - unused[at]))
            both = np.abs(dense[one, own] - dense[:, own]) - np.abs(unused[one] - dense[:, own])
            value = both.sum(axis=1) + of_others + every * np.abs(unused[one] - unused)
            paired = (block != block[one]) if block.min() < block.max() else np.arange(len(names)) != one
            out += [(lang, name, other, int(gap)) for other, gap in zip(names[paired], value[paired], strict=True)]
        columns = zip(*out, strict=True) if out else [[]] * 4
        types = [pa.string()] * 3 + [pa.int64()]
        return pa.table([pa.array(column, of) for column, of in zip(columns, types, strict=True)], names=["lang", "source", "item", "value"])

    parts = rows.groupBy("lang", "slice", "low", "high").applyInArrow(gaps, GAPS)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far sources of a language lie apart, and by which terms.

    A language's terms are those in ``least_documents`` of its documents. Part ``pair`` ranks
    all other sources by the sum of gaps between the shares of terms; part ``term`` the terms
    that a source uses more than its language, at most ``top_terms``. Null texts, languages and
    sources count as ''. Ties rank by name. An empty table gives no row.
    """
    counts = term_counts(distinct_texts(documents))
    term = Window.partitionBy("lang", "term")
    kept = counts.withColumns({"documents": F.sum("documents").over(term), "in_lang": F.sum("count").over(term)})
    kept = _stored(kept.where(F.col("documents") >= least_documents).drop("documents"))

    groups = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source"))).distinct()
    langs = kept.groupBy("lang", "term").agg(F.sum("count").alias("count")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    unused = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    sources = _stored(sources.withColumn("unused", unused))
    shares = kept.join(sources, ["lang", "source"])
    shares = shares.select("lang", "source", "term", share(F.col("count"), F.col("total"), F.col("terms")).alias("p"), share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q"))

    ranking = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_gaps(shares.drop("q"), sources.select("lang", "source", "terms", "unused"))
    terms = shares.where(F.col("p") > F.col("q")).select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    out = [rows.withColumn("rank", F.row_number().over(ranking)).withColumn("part", F.lit(part)) for part, rows in (("pair", pairs), ("term", terms))]
    return out[0].unionByName(out[1].where(F.col("rank") <= top_terms)).select("lang", "source", "part", "item", "value", "rank")


def document_source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(spark.read.parquet(f"{folder}/documents.parquet"))
