"""Find benchmark passages in a corpus with a positional inverted index.

``build_index`` turns documents into index segments: each holds the posting lists (every
position of every word) of about a million words. ``search`` looks phrases up segment by
segment: it starts from the phrase's rarest word, shifts each posting list by the word's
place in the phrase and intersects, so common words are only probed at few positions. No
rows are shuffled to build or search, and a segment never splits a document.

Words are runs of a-z, 0-9 and any character beyond ASCII, after lower-casing A-Z.
Null and empty texts have no words: they stay in the result, without hits. Repeated rows
and null ids are kept as rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.llm.row_keys import ROW_KEY, with_row_keys
from tillwise.session import new_run_dir

SEGMENT_WORDS = 1_000_000
#: Words of phrases that are sent to the executors at once.
BLOCK_WORDS = 1_000_000

_FOLD = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or 48 <= byte <= 57 or 97 <= byte <= 122 else 32
    for byte in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _planes(values: np.ndarray) -> bytes:
    """Differences of 32-bit values, stored byte plane by byte plane: these compress well."""
    steps = np.diff(values.astype(np.int32), prepend=np.int32(0))
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.int32).ravel()
    return np.cumsum(steps, dtype=np.int32)


def build_index(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index segments: document ids with their first word's position, terms and posting lists."""
    rows = documents.select(F.col(id_col).alias("id"), F.encode(text_col, "UTF-8").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"segment string, ids array<{id_type}>, starts binary, terms binary, list_starts binary, positions binary"
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId(), 0
        ids, starts, vocabulary, terms = [], [0], {}, []
        place = vocabulary.setdefault

        def segment() -> pa.RecordBatch:
            term = np.array(terms, np.int32)
            lists = np.cumsum(np.bincount(term, minlength=len(vocabulary)))
            columns = [f"{part}-{made}", ids, _planes(np.array(starts)), b" ".join(vocabulary), _planes(lists)]
            columns.append(_planes(np.argsort(term, kind="stable")))
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, columns, strict=True))])

        for batch in batches:
            for key, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                terms += [place(word, len(vocabulary)) for word in words_of(text.as_py() or b"")]
                ids.append(key)
                starts.append(len(terms))
                if len(terms) >= SEGMENT_WORDS:
                    yield segment()
                    made += 1
                    ids, starts, terms = [], [0], []
                    vocabulary.clear()
        if ids:
            yield segment()

    return rows.mapInArrow(segments, schema)


class _Segment:
    def __init__(self, row: dict):
        self.starts = _from_planes(row["starts"])
        self.numbers = {term: n for n, term in enumerate(row["terms"].split())}
        self.ends = _from_planes(row["list_starts"])
        self.positions = _from_planes(row["positions"])

    def list_of(self, number: int) -> np.ndarray:
        return self.positions[self.ends[number - 1] if number else 0 : self.ends[number]]

    def document_of(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, position, "right") - 1

    def phrase(self, numbers: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """First and last positions of the exact phrase."""
        rarest_first = sorted(range(len(numbers)), key=lambda at: len(self.list_of(numbers[at])))
        found = self.list_of(numbers[rarest_first[0]]) - rarest_first[0]
        for at in rarest_first[1:]:
            positions = self.list_of(numbers[at])
            slot = np.searchsorted(positions, found + at)
            slot[slot == len(positions)] = 0
            found = found[positions[slot] == found + at]
            if not len(found):
                break
        last = found + len(numbers) - 1
        whole = self.document_of(found) == self.document_of(last)
        return found[whole], last[whole]

    def near(self, numbers: list[int], within: int) -> tuple[np.ndarray, np.ndarray]:
        """Spans around the rarest word that hold all words, each at most ``within`` words from it."""
        rarest, *others = sorted(set(numbers), key=lambda number: len(self.list_of(number)))
        anchor = self.list_of(rarest)
        document = self.document_of(anchor)
        first, last, kept = anchor.copy(), anchor.copy(), np.ones(len(anchor), bool)
        for number in others:
            positions = self.list_of(number)
            after = np.searchsorted(positions, anchor)
            left, right = positions[np.maximum(after - 1, 0)], positions[np.minimum(after, len(positions) - 1)]
            far = np.iinfo(np.int32).max
            left_gap = np.where((left < anchor) & (self.document_of(left) == document), anchor - left, far)
            right_gap = np.where((right > anchor) & (self.document_of(right) == document), right - anchor, far)
            kept &= np.minimum(left_gap, right_gap) <= within
            nearest = np.where(left_gap <= right_gap, left, right)
            first, last = np.minimum(first, nearest), np.maximum(last, nearest)
        return first[kept], last[kept]


def _merged(first: np.ndarray, last: np.ndarray) -> list[dict]:
    """Disjoint spans (end exclusive) that cover the given ones."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    new = np.flatnonzero(np.r_[True, first[1:] > reach[:-1] + 1])
    return [{"start": int(a), "end": int(b) + 1} for a, b in zip(first[new], reach[np.r_[new[1:] - 1, len(reach) - 1]], strict=True)]


def _search_block(index: DataFrame, phrases: dict[tuple[bytes, ...], dict[str, None]], within: int | None) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(phrases)
    id_type = index.schema["ids"].dataType.elementType.simpleString()
    schema = StructType.fromDDL(
        f"segment string, slot int, id {id_type}, n_words bigint, items array<string>, spans array<struct<start:int,end:int>>"
    )
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    arrow = pa.schema([("slot", pa.int32()), ("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(span))])

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                segment = _Segment({name: one[name][0].as_py() for name in ("starts", "terms", "list_starts", "positions")})
                hits: dict[int, list] = {}
                for phrase, items in shared.value.items():
                    numbers = [segment.numbers.get(word, -1) for word in phrase]
                    if -1 in numbers:
                        continue
                    first, last = segment.phrase(numbers) if within is None else segment.near(numbers, within)
                    for document, a, b in zip(segment.document_of(first).tolist(), first, last, strict=True):
                        hits.setdefault(document, []).append((a, b, items))
                count = len(segment.starts) - 1
                rows = []
                for slot in range(count):
                    start, found = int(segment.starts[slot]), hits.get(slot, [])
                    spans = _merged(np.array([a for a, _, _ in found]) - start, np.array([b for _, b, _ in found]) - start) if found else []
                    items = sorted({item for _, _, of in found for item in of})
                    rows.append({"slot": slot, "n_words": int(segment.starts[slot + 1]) - start, "items": items, "spans": spans})
                out = pa.RecordBatch.from_pylist(rows, arrow)
                columns = [pa.array([one["segment"][0].as_py()] * count), out["slot"], one["ids"].flatten(), *out.columns[1:]]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return index.mapInArrow(matches, schema)


def windows_of(words: list[bytes], size: int) -> Iterable[tuple[bytes, ...]]:
    """Every run of ``size`` words; a shorter text, if it has words, is one window."""
    return (tuple(words[at : at + size]) for at in range(max(1, len(words) - size + 1) if words else 0))


def search(
    index: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = 10, within: int | None = None
) -> DataFrame:
    """Per indexed row: ``id``, ``n_words``, the ids (text) of items found in it, and the spans of words hit.

    An item is found where a window of its words occurs as an exact phrase or, with
    ``within``, where all of the window's words lie at most so many words from its rarest
    one. Items are read in blocks of a bounded number of words and ids; the index is searched once for each.
    Items without an id count as the empty id; items without words are never found.
    """
    spark = index.sparkSession
    folder = new_run_dir(spark, "phrase-matches")
    phrases: dict[tuple[bytes, ...], dict[str, None]] = {}
    size, blocks = 0, 0

    def flush() -> None:
        _search_block(index, phrases, within).write.mode("append").parquet(folder)

    for key, text in items.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        for phrase in windows_of(words_of((text or "").encode()), window):
            of = phrases.setdefault(phrase, {})
            size += len(phrase) * (not of) + ((key or "") not in of)
            of[key or ""] = None
        if size >= BLOCK_WORDS:
            flush()
            phrases, size, blocks = {}, 0, blocks + 1
    if phrases or not blocks:
        flush()
    return (
        spark.read.parquet(folder)
        .groupBy("segment", "slot")
        .agg(
            F.first("id").alias("id"),
            F.first("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.flatten(F.collect_list("spans")).alias("spans"),
        )
        .drop("segment", "slot")
    )


def covered(spans: Column) -> Column:
    """Number of words inside at least one of the spans."""
    nothing = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("n"))

    def add(so_far: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], so_far["reach"]), F.lit(0))
        return F.struct(F.greatest(so_far["reach"], span["end"]).alias("reach"), (so_far["n"] + new).alias("n"))

    return F.aggregate(F.sort_array(spans), nothing, add, lambda total: total["n"].cast("long"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Index the documents, keep the index in the shared folder, and search it for the benchmark."""
    folder = new_run_dir(documents.sparkSession, "word-index")
    build_index(documents).write.option("compression", "zstd").parquet(folder)
    return search(documents.sparkSession.read.parquet(folder), benchmark, window=window)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the benchmark items and words that leaked into them, as counts and a digest."""
    found = find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = covered(F.col("spans"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in which no benchmark window occurs."""
    keyed = with_row_keys(docs)
    leaked = find_leaks(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet")).where(F.size("items") > 0)
    # The leaked rows grow with the corpus, so they are never broadcast.
    return keyed.join(leaked.select(F.col("id").alias(ROW_KEY)).hint("merge"), ROW_KEY, "left_anti").select(*docs.columns)
