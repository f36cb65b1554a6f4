"""Pack tokenised documents into training sequences of equal length and near equal attention cost.

A sequence costs its tokens once, and each document in it costs the square of its length, as tokens attend to their own
document only. Documents are taken by falling length, and each goes to the sequence of lowest cost that still has room.
The sequences of a group hold exactly as many tokens as its documents have: full ones, and for the rest of the tokens
a few whose lengths are powers of two, so nothing is padded. Groups are runs of documents of one input partition, so
documents need no shuffle, and a task holds about a million tokens at a time.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

CAPACITY = 1024
END_ID = 0
GROUP_TOKENS = 1 << 20
MODEL_WIDTH = 1024
#: How byte-level tokenizers of this kind part a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Token ids of texts by a byte-level BPE tokenizer file. Names of special tokens in a text become their ids."""

    def __init__(self, description: str):
        import tiktoken
        from tokenizers import Tokenizer

        spec = json.loads(description)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the file; the others follow from 256 on
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        ranks = {bytes(map(byte_of.get, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.plain = Tokenizer.from_str(description)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern search gives up on white space of a million characters
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.uint32)


@functools.lru_cache(maxsize=1)
def encoder(description: str) -> Encoder:
    """The encoder of a tokenizer file's content, made once in a process."""
    return Encoder(description)


def attention_cost(tokens: np.ndarray | int, width: int = MODEL_WIDTH) -> np.ndarray | float:
    """Work of a transformer layer on a document, relative to the part that each token needs by itself (12 width ** 2 products)."""
    return tokens + tokens * tokens / (12 * width)


def assignments(sizes: np.ndarray, capacity: int = CAPACITY, width: int = MODEL_WIDTH) -> np.ndarray:
    """(document, start, length, sequence, offset) of all pieces, by sequence and offset.

    Documents of capacity or more tokens first fill sequences of their own. What is left of them and all others stay
    whole while any sequence has room for them, else they fill up the cheapest ones.
    """
    full = sizes // capacity
    document = np.repeat(np.arange(len(sizes)), full)
    start = (np.arange(len(document)) - np.repeat(np.cumsum(full) - full, full)) * capacity
    pieces = [np.stack([document, start, np.full_like(start, capacity), np.arange(len(start)), np.zeros_like(start)], axis=1)]
    rest = sizes % capacity
    sequences, over = divmod(int(rest.sum()), capacity)
    room = np.array([capacity] * sequences + [1 << b for b in range(over.bit_length()) if over >> b & 1], np.int64)
    lengths, cost, placed = room.copy(), np.zeros(len(room)), []
    for doc in np.argsort(-rest, kind="stable")[: np.count_nonzero(rest)].tolist():
        left, at = int(rest[doc]), int(full[doc]) * capacity
        while left:
            fits = room >= left
            best = int(np.where(fits if fits.any() else room > 0, cost, np.inf).argmin())
            n = min(left, int(room[best]))
            placed.append((doc, at, n, len(start) + best, int(lengths[best] - room[best])))
            room[best] -= n
            cost[best] += attention_cost(n, width)
            left, at = left - n, at + n
    pieces.append(np.array(placed, np.int64).reshape(-1, 5))
    found = np.concatenate(pieces)
    return found[np.lexsort((found[:, 4], found[:, 3]))]


def packed_documents(
    docs: DataFrame, tokenizer_file: str | None = None, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """One row per piece of a document: doc_id, start, ids, doc_tokens, sequence_id, offset.

    A document is the ids of its text and end_id; a null text counts as empty. start is the place of the piece in its
    document and offset that in its sequence. Every row is a document of its own, also if ids repeat or are null.
    A sequence has capacity ids, or a power of two below it. The tokenizer file is read once, where the job is started.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(ids: list[pa.Array], tokens: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        sizes = np.array([len(t) for t in tokens])
        document, start, length, sequence, offset = assignments(sizes, capacity).T
        values = np.concatenate([tokens[d][s : s + n] for d, s, n in zip(document.tolist(), start.tolist(), length.tolist())])
        ends = np.concatenate([[0], np.cumsum(length)])
        columns = {
            "id": pa.concat_arrays(ids).take(pa.array(document)),
            "start": pa.array(start),
            "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.astype(np.int32))),
            "doc_tokens": pa.array(sizes[document]),
            "sequence_id": pa.array(first + sequence),
            "offset": pa.array(offset),
        }
        return pa.RecordBatch.from_pydict(columns), first + int(sequence.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        ids, tokens, held, first = [], [], 0, TaskContext.get().partitionId() << 33
        for batch in batches:
            begin = 0
            for i, value in enumerate(batch.column(1)):
                tokens.append(np.append(encode(value.as_py() or ""), np.uint32(end_id)))
                held += len(tokens[-1])
                if held >= GROUP_TOKENS:
                    out, first = pack([*ids, batch.column(0).slice(begin, i + 1 - begin)], tokens, first)
                    yield out
                    ids, tokens, held, begin = [], [], 0, i + 1
            ids.append(batch.column(0).slice(begin))
        if tokens:
            yield pack(ids, tokens, first)[0]

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = f"id {dict(docs.dtypes)[doc_id]}, start long, ids array<int>, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", doc_id)


@F.pandas_udf(LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """Check sum of lists of ids as little-endian unsigned numbers of 32 bits."""
    from zlib import crc32

    return ids.map(lambda own: crc32(np.asarray(own).astype("<u4").tobytes()))
