"""SentencePiece encoding and decoding of texts with a BPE model, equal to the library's own ids.

The words of a batch are encoded once each, equal-length words together. At every end position the hashes of all
substrings that end there probe the sorted piece keys; a Viterbi step takes the piece that may follow the best path to
its start and stores it as back pointer. In a BPE model a piece may follow another if merging would keep the border
between them, so every prefix has exactly one best path and the result is that of the merges.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.words import U, mixed

SPACE = "▁"
WORD = re.compile(r" *[^ \n]+| +|\n")
CHUNK_CHARS = 4 << 20
LONG_WORD = 64
MAX_KNOWN = 500_000
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
NEVER = np.int64(1 << 40)


def default_model() -> str:
    """The BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, U), np.full(n, base, U)]))


@dataclass
class Pieces:
    """A piece model as arrays: piece p has an id, characters, a rank by score and the two parts it is merged from."""

    keys: np.ndarray  # sorted hashes of all mergeable pieces; all other arrays go by this order
    ids: np.ndarray
    sizes: np.ndarray
    ranks: np.ndarray  # -1: a single character
    left: np.ndarray
    right: np.ndarray
    begins: np.ndarray  # where the keys with the same first 20 bits begin, -1 if there are none
    inner: frozenset  # character pairs inside pieces
    raw: list[bytes]  # the bytes of each id
    byte_ids: np.ndarray
    known: dict = field(default_factory=dict)  # number of each word met so far
    word_ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    word_ends: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        texts = [model.id_to_piece(i) for i in range(model.vocab_size())]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i) for i in range(len(texts))]
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        raw = [t.replace(SPACE, " ").encode() for t in texts]
        for i, off in enumerate(special):
            raw[i] = b"" if off else raw[i]
        for b, i in enumerate(byte_ids):
            raw[i] = bytes([b])
        usable = sorted((i for i in range(len(texts)) if not special[i]), key=lambda i: (-model.get_score(i), i))
        rank = {texts[i]: r for r, i in enumerate(usable)}
        parts = {}
        for t in rank:
            symbols = list(t)
            while len(symbols) > 1:
                at = min(range(len(symbols) - 1), key=lambda k: (rank.get(symbols[k] + symbols[k + 1], len(rank)), k))
                if symbols[at] + symbols[at + 1] not in rank:
                    break
                last = symbols[at], symbols[at + 1]
                symbols[at : at + 2] = ["".join(last)]
            if len(symbols) == 1:  # else the merges never make this piece
                parts[t] = last if len(t) > 1 else (t, t)
        names = list(parts)
        keys = np.concatenate([prefix_sums(np.array([[ord(c) for c in t]], np.uint32))[0, -1:] for t in names])
        order = np.argsort(keys)
        place = {names[i]: p for p, i in enumerate(order)}
        names = [names[i] for i in order]
        keys = keys[order]
        begins = np.full(1 << 20, -1, np.int32)
        begins[(keys >> U(44))[::-1]] = np.arange(len(keys))[::-1]
        ranks = np.array([rank[t] if len(t) > 1 else -1 for t in names])
        sides = [np.array([place.get(parts[t][k], -1) for t in names]) for k in (0, 1)]
        ids = {t: i for i, t in enumerate(texts) if not special[i]}
        inner = frozenset(t[k : k + 2].replace(SPACE, " ") for t in names for k in range(len(t) - 1))
        return cls(keys, np.array([ids[t] for t in names], np.int32), np.array([len(t) for t in names]), ranks, *sides, begins, inner, raw, byte_ids)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece numbers of the hashes, -1 where there is no such piece."""
        place = self.begins[hashes >> U(44)]
        open_at = np.flatnonzero(place >= 0)
        found, place, wanted = np.full(len(hashes), -1), place[open_at], hashes[open_at]
        while len(open_at):
            keys = self.keys[place]
            same = keys == wanted
            found[open_at[same]] = place[same]
            more = np.flatnonzero((keys < wanted) & (place < len(self.keys) - 1))
            open_at, place, wanted = open_at[more], place[more] + 1, wanted[more]
        return found

    def may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging would keep the border between two pieces: undo their merges, latest first, and see that no merge across the border came earlier."""
        valid = np.ones(len(first), bool)
        at = np.flatnonzero(first >= 0)
        a, b, limit = first[at], second[at], np.full(len(at), NEVER)
        while len(at):
            across = self.find(joined(self.keys[a], self.sizes[a], self.keys[b]))
            rank = np.where(across >= 0, self.ranks[across], NEVER)
            valid[at[rank < limit]] = False
            ra, rb = self.ranks[a], self.ranks[b]
            undo_first = ra > rb
            limit = np.where(undo_first, ra, rb + 1)
            a, b = np.where(undo_first, self.right[a], a), np.where(undo_first, b, self.left[b])
            more = valid[at] & (np.maximum(ra, rb) >= 0)
            at, a, b, limit = at[more], a[more], b[more], limit[more]
        return valid

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, number of ids of each); spaces are still spaces here."""
        lengths = np.array([len(w) for w in words])
        order = np.argsort(lengths, kind="stable")
        longest = int(self.sizes.max())
        counts, flat = np.zeros(len(words), np.int64), []
        for which in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            size = int(lengths[which[0]])
            own = np.array([words[i] for i in which.tolist()], dtype=f"U{size}")
            characters = own.view(np.uint32).reshape(len(own), size)
            characters[characters == ord(" ")] = ord(SPACE)
            sums, back = prefix_sums(characters), _powers(_INVERSE, size)
            last = np.full((len(which), size + 1), -1)
            for end in range(1, size + 1):
                low = max(0, end - longest)
                piece = self.find(((sums[:, end : end + 1] - sums[:, low:end]) * back[low:end]).ravel())
                hit = np.flatnonzero(piece >= 0)
                row, start = np.divmod(hit, end - low)
                ok = self.may_follow(last[row, start + low], piece[hit])
                last[row[ok], end] = piece[hit[ok]]  # -1 stays where the last character is in no piece
            counts[which], ids = self._follow_back(last, characters)
            flat.append(ids)
        values = np.concatenate(flat)
        ends = np.cumsum(counts[order])
        at = np.empty(len(words), np.int64)
        at[order] = ends - counts[order]
        return values[spread(at, counts)], counts

    def _follow_back(self, last: np.ndarray, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each word, all ids) by the back pointers of words of one length."""
        end, steps = np.full(len(last), last.shape[1] - 1), []
        while end.any():
            piece = last[np.arange(len(last)), end]
            known = (piece >= 0) & (end > 0)
            letter = characters[np.arange(len(last)), np.maximum(end - 1, 0)].astype(np.int64) + 1
            steps.append(np.where(end == 0, -1, np.where(known, self.ids[piece], letter << 32)))  # a letter in no piece is put above the ids
            end = end - np.where(known, self.sizes[piece], end > 0)
        table = np.array(steps[::-1]).T
        letters = np.flatnonzero((table >= 1 << 32).any(1))
        counts, flat = (table >= 0).sum(1), table[table >= 0]
        if not len(letters):
            return counts, flat.astype(np.int32)
        out = []
        for value in flat.tolist():
            out.append([value] if value < 1 << 32 else self.byte_ids[list(chr((value >> 32) - 1).encode("utf-8", "replace"))].tolist())
        sizes = np.array([len(x) for x in out])
        owner = np.repeat(np.arange(len(table)), counts)
        return np.bincount(owner, sizes, len(table)).astype(np.int64), np.array([i for x in out for i in x], np.int32)

    def cut(self, word: str) -> list[str]:
        """A long word in parts between which no piece can lie."""
        borders = [0, *(k + 1 for k in range(len(word) - 1) if word[k : k + 2] not in self.inner), len(word)]
        return [word[a:b] for a, b in zip(borders, borders[1:])]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, offsets by text)."""
        found = [WORD.findall(" " + t) if t else [] for t in texts]
        found = [[p for w in ws for p in (self.cut(w) if len(w) > LONG_WORD else (w,))] if max(map(len, ws), default=0) > LONG_WORD else ws for ws in found]
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
            self.word_ids, self.word_ends = self.word_ids[:0], self.word_ends[:1]
        new = list(set().union(*found).difference(self.known))
        if new:
            ids, counts = self.encode_words(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.word_ids = np.concatenate([self.word_ids, ids])
            self.word_ends = np.concatenate([self.word_ends, self.word_ends[-1] + np.cumsum(counts)])
        number = self.known.__getitem__
        codes = np.array([c for ws in found for c in map(number, ws)], np.int64)
        sizes = self.word_ends[codes + 1] - self.word_ends[codes]
        total = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.word_ids[spread(self.word_ends[codes], sizes)]
        return flat, total[np.concatenate([[0], np.cumsum([len(ws) for ws in found])]).astype(int)]

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts of lists of ids; bytes that are no UTF-8 become replacement characters."""
        raw = pa.array(self.raw, pa.binary())
        pieces = pa.ListArray.from_arrays(ids.offsets, raw.take(ids.values))
        return pa.array([b[1:].decode("utf-8", "replace") for b in pc.binary_join(pieces, b"").to_pylist()], pa.string())


def spread(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places begin, begin + 1, ... of all runs, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(begins - before, sizes) + np.arange(int(sizes.sum()))


def prefix_sums(characters: np.ndarray) -> np.ndarray:
    """word x position: running polynomial sums of the characters of words of one length."""
    sums = np.zeros((len(characters), characters.shape[1] + 1), U)
    np.cumsum(mixed(characters.astype(U) + U(1)) * _powers(_BASE, characters.shape[1])[:-1], axis=1, out=sums[:, 1:])
    return sums


_BASE_POWERS = _powers(_BASE, 4096)


def joined(first: np.ndarray, first_size: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of two strings put together, from theirs."""
    return first + second * _BASE_POWERS[first_size]


def encoded_texts(docs: DataFrame, model_file: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, piece_ids, n_pieces and decoded, the text made again from the ids.

    Null and empty texts have no pieces and decode to an empty text. Characters outside the model become their bytes.
    The model file is read once, where the job is started.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Pieces.load(model_file or default_model()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            ends = np.cumsum([len(t or "") for t in texts]) // CHUNK_CHARS
            for low, high in zip(*(lambda b: (b[:-1], b[1:]))([0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)])):
                ids, offsets = model.encode(texts[low:high])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                counts = pa.array(np.diff(offsets), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), lists, counts, model.decode(lists)], ["id", "piece_ids", "n_pieces", "decoded"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {dict(docs.dtypes)[doc_id]}, piece_ids array<int>, n_pieces long, decoded string").withColumnRenamed("id", doc_id)
