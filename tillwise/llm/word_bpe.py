"""Encode texts with a word-level BPE tokenizer file, and decode the ids again.

The new words of some rows are merged together. An index maps each pair of neighbouring
tokens to all places where it stands in these words; the pair of the lowest active rank is
merged everywhere at once, and only the lists of the pairs beside those places change.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from tillwise.llm.token_counts import byte_letters

BEYOND_LATIN = re.compile("[^\x00-\u02ff]")
ROWS_AT_ONCE = 500
KEPT_WORDS = 800_000


class PairMerges:
    """The merges of a vocabulary file, applied through an index of where each pair stands."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable):
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank for rank, (a, b, _) in enumerate(self.merges)}

    def apply(self, words: list[list[int]]) -> list[list[int]]:
        """The tokens of each word, given its first tokens."""
        ranks, rank_of = self.ranks, self.ranks.get
        tokens = [token for word in words for token in (*word, -1)]  # -1 parts the words
        after = list(range(1, len(tokens) + 1))
        before = list(range(-1, len(tokens) - 1))
        places = defaultdict(list)
        for at, pair in enumerate(zip(tokens, tokens[1:])):
            if pair in ranks:
                places[ranks[pair]].append(at)
        active = list(places)
        heapify(active)
        while active:
            rank = heappop(active)
            left, right, merged = self.merges[rank]
            found = sorted(places.pop(rank))
            for number, at in enumerate(found):
                gone = after[at]
                if tokens[at] != left or tokens[gone] != right:
                    continue  # an earlier merge took one of the two
                tokens[at], tokens[gone] = merged, None
                previous, following = before[at], after[gone]
                after[at], before[following] = following, at
                lowest = rank
                new = rank_of((tokens[previous], merged))
                if new is not None:
                    if new not in places:
                        heappush(active, new)
                    places[new].append(previous)
                    lowest = new
                new = rank_of((merged, tokens[following]))
                if new is not None:
                    if new not in places:
                        heappush(active, new)
                    places[new].append(at)
                    lowest = min(lowest, new)
                if lowest < rank:  # it comes before the places that are left
                    if number + 1 < len(found):
                        places[rank] = found[number + 1 :]
                        heappush(active, rank)
                    break
        out, word = [], []
        for token in tokens:
            if token == -1:
                out.append(word)
                word = []
            elif token is not None:
                word.append(token)
        return out


class WordEncoder:
    """Ids (little-endian 32-bit) of texts. Those of words are kept while there is room."""

    def __init__(self, tokenizer: str):
        file = json.loads(tokenizer)
        model, cutter = file["model"], file["pre_tokenizer"]["pretokenizers"][0]
        self.vocabulary, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        self.merges = PairMerges(self.vocabulary, model["merges"])
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.special = {token["content"]: np.array([token["id"]], "<i4").tobytes() for token in file["added_tokens"]}
        self.parts = re.compile(f"({'|'.join(map(re.escape, self.special)) or '(?!)'})")
        self.normalize = Tokenizer.from_str(tokenizer).normalizer.normalize_str
        self.split = Split(Regex(cutter["pattern"]["Regex"]), "removed", invert=True).pre_tokenize_str
        self.pattern = regex.compile(cutter["pattern"]["Regex"])
        self.ids: dict[str, bytes] = dict(self.special)

    def words(self, text: str) -> list[str]:
        """The words and special tokens of a text.

        Composing and lower-casing letters below U+0300 is the same in Python as in the
        library, and faster; other texts take the library's way.
        """
        if not BEYOND_LATIN.search(text) and not self.parts.search(text):
            return self.pattern.findall(text.lower())
        out = []
        for part in self.parts.split(text):
            out += [part] if part in self.special else [word for word, _ in self.split(self.normalize(part))]
        return out

    def first_tokens(self, word: str) -> list[int]:
        letters = [self.letters[byte] for byte in word.encode()]
        letters[-1] += self.end
        return [self.vocabulary[letter] for letter in letters]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.ids) > KEPT_WORDS:
            self.ids = dict(self.special)
        ids, cut = self.ids, [self.words(text) for text in texts]
        new = list({word for words in cut for word in words if word not in ids})
        for word, tokens in zip(new, self.merges.apply(list(map(self.first_tokens, new))), strict=True):
            ids[word] = np.array(tokens, "<i4").tobytes()
        return [b"".join([ids[word] for word in words]) for words in cut]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def encode(rows: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """The rows with the text replaced by its token ids; a null or empty text has none.

    ``tokenizer_file``: a BPE that drops white space, in the tokenizers library's JSON format.
    Ids are those of that library without added special tokens, truncation or padding. Where
    the string of a special token stands in a text, it is that token. Repeated rows stay.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = rows.sparkSession.sparkContext.broadcast(file.read())
    others = [name for name in rows.columns if name not in (text_col, ids_col)]
    rows = rows.select(*others, F.col(text_col).alias(ids_col))
    schema = StructType(rows.schema.fields[:-1]).add(ids_col, ArrayType(IntegerType()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                data = encoder.encode([text or "" for text in batch.column(len(others)).to_pylist()])
                ends = np.cumsum([0, *(len(ids) // 4 for ids in data)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(data), "<i4")))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], schema.names)

    return rows.mapInArrow(encoded, schema)


def decode(rows: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """The rows with the text of their ids, special tokens included; ids that no token has are left out.

    The file names no decoder, so tokens stand as they are spelt in it, parted by spaces. A
    null list gives an empty text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        parsed = json.load(file)
    if parsed.get("decoder"):
        raise ValueError(f"{tokenizer_file} names a decoder; only plain joining is supported")
    spelt = {token: text for text, token in parsed["model"]["vocab"].items()} | {token["id"]: token["content"] for token in parsed["added_tokens"]}
    table = rows.sparkSession.sparkContext.broadcast(spelt)
    rows = rows.select(*[name for name in rows.columns if name != text_col])
    schema, place = StructType([*rows.schema.fields]).add(text_col, "string"), rows.columns.index(ids_col)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = table.value
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                texts = [" ".join([spelling[token] for token in ids or () if token in spelling]) for ids in batch.column(place).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return rows.mapInArrow(decoded, schema)


def token_round_trip(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: the number of its tokens and digests of the ids and of the text decoded from them."""
    tokens = decode(encode(rows.select("doc_id", "text"), tokenizer_file), tokenizer_file)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_round_trip(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document with the tokenizer of ``TOKENIZER_DIR`` that has word ends."""
    return token_round_trip(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file or default_tokenizer())
