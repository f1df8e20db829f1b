"""Count byte-level BPE tokens with a transducer compiled from the tokenizer's merges.

Byte-pair encodings have a useful property: of all tokens a text could end with, exactly
one fits the encoding of what stands before it. So the token count of a growing text can
be followed byte by byte, and what later bytes can still change depends only on the last
few bytes and the tokens that ended there. These are the transducer's states; each
transition carries the change in the number of tokens. States are compiled when a text
first needs them and kept within a bound.

Texts are counted in chunks. A chunk's effect on any incoming state is kept as its head
(text before the first place where the encoding surely splits), the tokens in between and
its tail; two neighbours compose into one such map, pairwise up to the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Unicode white space. An encoding surely splits where it begins after another character.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNITS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: How byte-level BPE cuts text into pieces that are merged on their own.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

CHUNK_CHARS = 1 << 16
KEPT_UNITS = 300_000
KEPT_STATES = 400_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable bytes are themselves, others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


class State(NamedTuple):
    """``recent``: the longest end of the text that begins a token. ``ends``: for each place in it (its
    start first, the text's end last) where a token may begin, the token that ended there and
    the count there less the count now; None elsewhere."""

    recent: bytes
    ends: tuple[tuple[bytes, int] | None, ...]


class Transducer:
    def __init__(self, vocabulary: dict):
        letters = byte_letters()
        raw = lambda token: bytes(map(letters.__getitem__, token))
        pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in vocabulary["model"]["merges"])
        self.ranks = {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.tokens = {bytes([byte]) for byte in range(256)}
        self.halves = {a + b: (a, b, rank) for (a, b), rank in self.ranks.items() if self.merged(a + b) == [a + b]}
        self.tokens |= self.halves.keys()
        self.beginnings = {token[:n] for token in self.tokens for n in range(len(token))}
        self.spines: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self.restart()

    def restart(self) -> None:
        self.start = State(b"", ((b"", 0),))
        self.states: list[State] = [self.start]
        self.numbers: dict[State, int] = {self.start: 0}
        self.next: list[dict[int, tuple[int, int]]] = [{}]

    def merged(self, text: bytes) -> list[bytes]:
        """The tokens of a short text, by merging pairs in order of rank."""
        parts = [text[at : at + 1] for at in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get((a, b), len(self.ranks)), at) for at, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def spine(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that stand at one side of a token while it is merged, and the rank that uses each up."""
        if (token, side) not in self.spines:
            parts = [(token, len(self.ranks))]
            while (part := parts[-1][0]) in self.halves:
                *halves, rank = self.halves[part]
                parts.append((halves[side], rank))
            self.spines[token, side] = parts
        return self.spines[token, side]

    def fit(self, a: bytes, b: bytes) -> bool:
        """Whether token b can follow token a: no merge across their border comes before those inside them."""
        if not a:
            return True
        ranks, after = self.ranks, self.spine(b, 0)
        for left, left_used in self.spine(a, 1):
            for right, right_used in after:
                rank = ranks.get((left, right))
                if rank is not None and rank < left_used and rank <= right_used:
                    return False
        return True

    def compile(self, number: int, byte: int) -> tuple[int, int]:
        """The state after ``byte``, and how many tokens more the text then has."""
        state = self.states[number]
        recent = state.recent + bytes([byte])
        rests = [recent[at:] for at in range(len(recent))]
        last, count = next(
            (rest, end[1] + 1)
            for rest, end in zip(rests, state.ends, strict=True)
            if end and rest in self.tokens and self.fit(end[0], rest)
        )
        ends = [(end[0], end[1] - count) if end and rest in self.beginnings else None for rest, end in zip(rests, state.ends, strict=True)]
        first = next((at for at, end in enumerate(ends) if end), len(ends))
        after = State(recent[first:], (*ends[first:], (last, 0)))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
            self.next.append({})
        self.next[number][byte] = self.numbers[after], count
        return self.next[number][byte]

    def count(self, piece: bytes) -> int:
        if len(self.states) > KEPT_STATES:
            self.restart()
        number, total, table = 0, 0, self.next
        for byte in piece:
            number, more = table[number].get(byte) or self.compile(number, byte)
            total += more
        return total


class Recent(dict):
    """Values that are kept while they are in use: at most twice ``KEPT_UNITS``."""

    def __init__(self) -> None:
        self.before: dict = {}

    def __missing__(self, unit: str):
        """Called where a unit is not among the latest: take it over from those before, or make it."""
        value = self.before[unit] if unit in self.before else self.make(unit)
        if len(self) >= KEPT_UNITS:
            self.before = dict(self)
            self.clear()
        self[unit] = value
        return value


class UnitCounts(Recent):
    """Tokens of a unit: white space and what follows it up to the next white space."""

    def __init__(self, vocabulary: dict):
        super().__init__()
        self.transducer = Transducer(vocabulary)
        special = [re.escape(token["content"]) for token in vocabulary.get("added_tokens", [])]
        self.special = re.compile("|".join(special) or "(?!)")

    def make(self, unit: str) -> int:
        texts = self.special.split(unit)
        pieces = (piece for text in texts for piece in PIECES.findall(text))
        return len(texts) - 1 + sum(self.transducer.count(piece.encode()) for piece in pieces)

    def of(self, units: list[str]) -> int:
        return sum(map(self.__getitem__, units))


class ChunkMap(NamedTuple):
    """What a chunk adds after any text. ``tail`` is None if the chunk has no sure split."""

    head: str
    tokens: int
    tail: str | None


def chunk_map(text: str, counts: UnitCounts) -> ChunkMap:
    units = UNITS.findall(text)
    return ChunkMap(units[0], counts.of(units[1:-1]), units[-1]) if len(units) > 1 else ChunkMap(text, 0, None)


def compose(a: ChunkMap, b: ChunkMap, counts: UnitCounts) -> ChunkMap:
    if a.tail is None:
        joined = a.head + b.head
        units = UNITS.findall(joined)
        if len(units) < 2:
            return ChunkMap(joined, b.tokens, b.tail)
        if b.tail is None:
            return ChunkMap(units[0], counts.of(units[1:-1]), units[-1])
        return ChunkMap(units[0], counts.of(units[1:]) + b.tokens, b.tail)
    units = UNITS.findall(a.tail + b.head)
    if b.tail is None:
        return ChunkMap(a.head, a.tokens + counts.of(units[:-1]), units[-1])
    return ChunkMap(a.head, a.tokens + counts.of(units) + b.tokens, b.tail)


def count_text(text: str, counts: UnitCounts, chunk_chars: int = CHUNK_CHARS) -> int:
    if len(text) <= chunk_chars:
        return counts.of(UNITS.findall(text))
    maps = [chunk_map(text[at : at + chunk_chars], counts) for at in range(0, len(text), chunk_chars)]
    while len(maps) > 1:
        maps = [compose(*maps[at : at + 2], counts) if at + 1 < len(maps) else maps[at] for at in range(0, len(maps), 2)]
    return counts.of(UNITS.findall(maps[0].head)) + maps[0].tokens + counts.of(UNITS.findall(maps[0].tail or ""))


@lru_cache(maxsize=1)
def _compiled(vocabulary: str) -> UnitCounts:
    return UnitCounts(json.loads(vocabulary))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row; a null text counts as empty.

    ``tokenizer_file``: a byte-level BPE in the tokenizers library's JSON format. Its special
    tokens count as one where their strings occur in a text. Rows are neither merged nor
    dropped; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _compiled(vocabulary.value)
        for batch in batches:
            tokens = [count_text(text.as_py() or "", counts) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    return rows.mapInArrow(counted, StructType([*rows.schema.fields[:2]]).add("n_tokens", "long"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None, limit: int = 1024) -> DataFrame:
    """Tokens per document, and whether they exceed the context of ``limit`` tokens."""
    counts = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file or default_tokenizer())
    return counts.withColumnRenamed("id", "doc_id").withColumn("over_limit", F.col("n_tokens") > limit)
