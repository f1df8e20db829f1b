"""Tell the language of a text by compressing it.

Each language has a dictionary of running text. A text's words are compressed with every
dictionary; the one that leaves the fewest bytes names its language. Eight bits less make a language 256
times as likely, which gives the score. A text whose best two sizes differ by less than the share
``min_margin`` of the best is not accepted: it may be of a language not learned, or of several.
Texts of known languages mostly differ by 5 to 50 %, those of others by less than 2 %.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UNKNOWN = "und"
#: Labelled texts per language to learn from. They are read whole.
SAMPLE_TEXTS = 300
DICTIONARY_BYTES = 110_000
RUN_WORDS = 3
LEVEL = 3

_LETTERS = bytes(byte if byte >= 128 or chr(byte).isalpha() else 32 for byte in range(256))


def words_of(text: str) -> list[bytes]:
    return text.lower().encode().translate(_LETTERS).split()


def _joined(words: list[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])


def dictionary_of(texts: list[str]) -> bytes:
    """Running text of up to ``DICTIONARY_BYTES``: the short runs of words that hold a word not seen before."""
    seen: set[bytes] = set()
    kept: list[bytes] = []
    for text in texts:
        words = words_of(text)
        for at in range(0, len(words), RUN_WORDS):
            run = words[at : at + RUN_WORDS]
            if not seen.issuperset(run):
                seen.update(run)
                kept += run
    return _joined(kept)[-DICTIONARY_BYTES:]


def learn_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """A dictionary per language from up to ``SAMPLE_TEXTS`` different texts, picked by hash.

    Rows without a text or a language teach nothing.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().toLocalIterator()}
    if not counts:
        return {}
    # A share of the hash range that holds some times the texts wanted, so that few rows are sorted.
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 20 * SAMPLE_TEXTS / n))))
    rows = rows.withColumn("pick", F.xxhash64("text"))
    rows = rows.where(F.pmod("pick", F.lit(1 << 20)) <= share[F.col("lang")] * (1 << 20)).dropDuplicates(["lang", "pick"])
    number = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    picked = rows.withColumn("number", number).where(F.col("number") <= SAMPLE_TEXTS)

    def learned(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("number")
        return pa.table({"lang": texts["lang"][:1], "words": [dictionary_of(texts["text"].to_pylist())]})

    found = picked.select("lang", "number", "text").groupBy("lang").applyInArrow(learned, "lang string, words binary")
    return {row["lang"]: bytes(row["words"]) for row in found.collect()}


@lru_cache(maxsize=1)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> dict[str, zstandard.ZstdCompressor]:
    out = {}
    for lang, data in dictionaries:
        words = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        out[lang] = zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False)
    return out


def classify(text: str, compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, float]:
    """Language, score and margin to the next language, as a share of the text's compressed size."""
    if not compressors or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, 0.0
    data = _joined(words_of(text))
    sizes = sorted((len(of.compress(data)), lang) for lang, of in compressors.items())
    best = sizes[0][0]
    score = 1 / sum(256.0 ** max(best - size, -100) for size, _ in sizes)
    return sizes[0][1], score, (sizes[1][0] - best) / best if len(sizes) > 1 else 1.0


def identify_language(
    documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02, text_col: str = "text", prefix: str = "lang_"
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_accepted`` to every row.

    A text that is null or has no letter is ``und``, scores 0 and is not accepted. Columns of
    the same names are replaced; all others are kept as they are.
    """
    known = documents.sparkSession.sparkContext.broadcast(tuple(sorted(dictionaries.items())))
    names = [f"{prefix}{name}" for name in ("pred", "score", "accepted")]
    rows = documents.drop(*names)
    schema = StructType([*rows.schema.fields]).add(names[0], "string").add(names[1], "double").add(names[2], "boolean")

    def classified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(known.value)
        for batch in batches:
            found = [classify(text.as_py() or "", compressors) for text in batch[text_col]]
            langs, scores, margins = zip(*found, strict=True) if found else ((), (), ())
            accepted = [lang != UNKNOWN and margin >= min_margin for lang, margin in zip(langs, margins, strict=True)]
            columns = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], schema.names)

    return rows.mapInArrow(classified, schema)


def held_out(id_col: str = "doc_id"):
    """A fifth of the documents, by id, that nothing is learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language and score per document, learned from the documents that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    dictionaries = learn_dictionaries(documents.where(~held_out()))
    rows = identify_language(documents.select("doc_id", "text"), dictionaries)
    return rows.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose language is told with a sufficient margin."""
    dictionaries = learn_dictionaries(docs.where(~held_out()))
    return identify_language(docs, dictionaries, prefix="_lang_").where("_lang_accepted").select(*docs.columns)
