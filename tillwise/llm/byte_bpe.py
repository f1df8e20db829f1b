"""Token ids of byte-level BPE tokenizer files, made by tiktoken.

The files are in the tokenizers library's JSON format and the ids are those of that library,
which needs about six times the processor time for them.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.llm.token_counts import PIECES, byte_letters


class ByteEncoder:
    """Encodes texts without adding special tokens; where the string of one stands in a text, it is that token."""

    def __init__(self, tokenizer: str):
        file = json.loads(tokenizer)
        vocabulary, letters = file["model"]["vocab"], byte_letters()
        special = {token["content"]: token["id"] for token in file["added_tokens"]}
        merged = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in file["model"]["merges"]]
        if any(a >= b for a, b in zip(merged, merged[1:], strict=False)):
            raise ValueError("the tokenizer's ids do not follow the order of its merges")
        ranks = {bytes(map(letters.__getitem__, token)): number for token, number in vocabulary.items() if token not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())


@lru_cache(maxsize=1)
def byte_encoder(tokenizer: str) -> ByteEncoder:
    return ByteEncoder(tokenizer)


def with_token_lengths(rows: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``n_tokens`` of every row; a null text counts as empty."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = rows.sparkSession.sparkContext.broadcast(file.read())
    rows = rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(tokenizer.value).encode
        for batch in batches:
            lengths = [len(encode(text.as_py() or "")) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(lengths, pa.int64())], ["id", "n_tokens"])

    return rows.mapInArrow(measured, StructType([rows.schema["id"]]).add("n_tokens", "long"))
