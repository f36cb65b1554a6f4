"""Find passages of a benchmark in documents, edited ones too.

Pigeonhole edit matching over words: an item that may differ by k words is cut into k + 1 pieces, so one piece at
least occurs unchanged in every match. The first words of all pieces are looked up in each document by hash, and
each hit is verified by Myers' bit-parallel edit distance between the item and the words around the hit. Items too
short for a piece are looked up whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from leadlake.llm.words import U, Words, grams, separated, slices

PIECE_WORDS = 5
MAX_ERROR = 0.15
ITEMS_PER_PASS = 20_000
MATCH_FIELDS = "edits int, item_words int, start_word long, end_word long"


def error_budget(n_words: int, max_error: float = MAX_ERROR) -> int:
    """Words that may differ: the given share, and few enough for every piece to have PIECE_WORDS words."""
    return max(0, min(int(n_words * max_error), n_words // PIECE_WORDS - 1))


def edit_search(masks: dict[int, int], m: int, text: list[int]) -> tuple[int, int]:
    """(fewest edits, end) of a pattern of m symbols anywhere in text; masks has the bits of each symbol's places."""
    ones, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, score, best, end = ones, 0, m, m, 0
    for j, symbol in enumerate(text):
        eq = masks.get(symbol, 0)
        diagonal = (((eq & plus) + plus) ^ plus) | eq | minus
        up = minus | (ones & ~(diagonal | plus))
        down = plus & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) & ones, (down << 1) & ones
        plus, minus = down | (ones & ~(diagonal | up)), up & diagonal
        if score < best:
            best, end = score, j + 1
    return best, end


def symbol_masks(symbols: list[int]) -> dict[int, int]:
    masks: dict[int, int] = {}
    for i, s in enumerate(symbols):
        masks[s] = masks.get(s, 0) | 1 << i
    return masks


@dataclass
class PieceIndex:
    """Pieces of one bounded set of items, sorted by the hash of their first words."""

    ids: list
    symbols: list[list[int]]
    budgets: list[int]
    keys: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    seen: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by number of words: sorted hashes of whole items, and the items

    @classmethod
    def of(cls, ids: list, texts: list[str | None], max_error: float) -> PieceIndex:
        symbols, budgets, keys, owners, places = [], [], [np.empty(0, U)], [], []
        whole: dict[int, list[tuple[int, int]]] = {}
        for words in slices(map(separated, texts)):
            for i in range(len(words)):
                own = words.hashes[words.offsets[i] : words.offsets[i + 1]]
                k = error_budget(len(own), max_error)
                symbols.append(own.tolist())
                budgets.append(k)
                if len(own) >= PIECE_WORDS:
                    at = np.arange(k + 1) * len(own) // (k + 1)
                    keys.append(grams(own, PIECE_WORDS)[at])
                    owners += [len(symbols) - 1] * (k + 1)
                    places += at.tolist()
                elif len(own):
                    whole.setdefault(len(own), []).append((int(grams(own, len(own))[0]), len(symbols) - 1))
        all_keys = np.concatenate(keys)
        order = np.argsort(all_keys, kind="stable")
        seen = np.zeros(1 << 22, bool)
        seen[all_keys >> U(42)] = True
        short = {n: (np.array([k for k, _ in sorted(own)], U), np.array([i for _, i in sorted(own)], int)) for n, own in whole.items()}
        return cls(ids, symbols, budgets, all_keys[order], np.array(owners, int)[order], np.array(places, int)[order], seen, short)

    def short_matches(self, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """matches of the items of fewer than PIECE_WORDS words."""
        for n, (keys, items) in self.short.items():
            found = grams(words.hashes, n)
            at = np.flatnonzero(np.isin(found, keys))
            text = np.searchsorted(words.offsets, at, "right") - 1
            at, text = at[ok := at + n <= words.offsets[text + 1]], text[ok]
            _, first = np.unique(np.array([text, np.searchsorted(keys, found[at])]), axis=1, return_index=True)
            for i in first.tolist():
                start = int(at[i] - words.offsets[text[i]])
                for item in items[np.searchsorted(keys, found[at[i]], "left") : np.searchsorted(keys, found[at[i]], "right")].tolist():
                    yield int(text[i]), item, 0, start, start + n

    def matches(self, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, edits, first word, end) of the best match of each item in each text."""
        yield from self.short_matches(words)
        if not len(self.keys):
            return
        found = grams(words.hashes, PIECE_WORDS)
        at = np.flatnonzero(self.seen[found >> U(42)])
        left, right = np.searchsorted(self.keys, found[at], "left"), np.searchsorted(self.keys, found[at], "right")
        counts = right - left
        hit = np.repeat(at, counts)
        which = np.repeat(left - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum()) if len(at) else at
        text = np.searchsorted(words.offsets, hit, "right") - 1
        begin = hit - self.places[which]
        item = self.owners[which]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        done: dict[tuple[int, int], int] = {}
        for i in np.lexsort((begin, item, text)).tolist():
            key, start = (int(text[i]), int(item[i])), int(begin[i])
            k = self.budgets[key[1]]
            if key in done and start <= done[key] or best.get(key, (1,))[0] == 0:
                continue  # the last verified window covers this one
            symbols = self.symbols[key[1]]
            low = max(int(words.offsets[key[0]]), start - 2 * k)
            high = min(int(words.offsets[key[0] + 1]), start + len(symbols) + 3 * k)
            done[key] = start + k
            window = words.hashes[low:high].tolist()
            edits, end = edit_search(symbol_masks(symbols), len(symbols), window)
            if edits <= k and edits < best.get(key, (k + 1,))[0]:
                _, back = edit_search(symbol_masks(symbols[::-1]), len(symbols), window[:end][::-1])
                base = low - int(words.offsets[key[0]])
                best[key] = edits, base + end - back, base + end
        for (t, i), (edits, start, end) in best.items():
            yield t, i, edits, start, end


def _piece_indexes(spark: SparkSession, items: DataFrame, item_id: str, item_text: str, max_error: float) -> Iterator[Broadcast]:
    """The indexes of passes of bounded size over all items."""
    wanted = items.select(F.col(item_id).alias("i"), F.col(item_text).alias("t"))
    passes = max(1, -(-wanted.count() // ITEMS_PER_PASS))
    for part in range(passes):
        own = wanted.where(F.pmod(F.xxhash64("i", "t"), F.lit(passes)) == part).collect()
        yield spark.sparkContext.broadcast(PieceIndex.of([r.i for r in own], [r.t for r in own], max_error))


def benchmark_matches(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", max_error: float = MAX_ERROR
) -> DataFrame:
    """One row for each document and benchmark item that it contains: the ids, edits, item_words, start_word, end_word.

    The words of a document count from 0, end exclusive; of several matches of an item the closest, then first, is
    given. Items of fewer than five words match only unchanged. Null and empty texts have no match;
    repeated rows are matched each on its own. Items are taken in passes of bounded size, whatever their number.
    """
    kinds = dict(docs.dtypes)[doc_id], dict(items.dtypes)[item_id]
    schema = f"doc {kinds[0]}, item {kinds[1]}, {MATCH_FIELDS}"
    rows = docs.select(F.col(doc_id).alias("d"), F.col(text).alias("t"))
    result = None
    for index in _piece_indexes(docs.sparkSession, items, item_id, item_text, max_error):

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [
                    (batch.d.iloc[words.first + t], index.value.ids[i], edits, len(index.value.symbols[i]), start, end)
                    for words in slices(map(separated, batch.t))
                    for t, i, edits, start, end in index.value.matches(words)
                ]
                yield pd.DataFrame(found, columns=["doc", "item", "edits", "item_words", "start_word", "end_word"])

        found = rows.mapInPandas(search, schema)
        result = found if result is None else result.unionAll(found)
    return result.select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "edits", "item_words", "start_word", "end_word")


def _holds_no_item(index: Broadcast) -> Callable[[Column], Column]:
    def clean(texts: pd.Series) -> pd.Series:
        keep = np.ones(len(texts), bool)
        for words in slices(map(separated, texts)):
            for found in index.value.matches(words):
                keep[words.first + found[0]] = False
        return pd.Series(keep)

    return F.pandas_udf(clean, BooleanType())


def without_benchmark(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", max_error: float = MAX_ERROR
) -> DataFrame:
    """Documents in which no benchmark item is found, with all their columns. Each row is judged by its own text, whatever its id."""
    for index in _piece_indexes(docs.sparkSession, items, item_id, item_text, max_error):
        docs = docs.where(_holds_no_item(index)(F.col(text)))
    return docs
