"""Group spelling variants: find for every word the words one letter away, and the far more frequent one it stands for.

One inserted, deleted or replaced letter moves the letter counts of a word by at most two in all. K-d trees over these
counts therefore find all candidates by a range search that skips every box further away; only their letters are then
compared in order. A small tree over a sample of the words deals them out to cells, each word as a point of its own cell
and as a question to every cell its search reaches, so that no task holds more than a bounded part of the vocabulary.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.session import checkpoint_root

LETTER = "[A-Za-zÀ-ÿ]"
MIN_LETTERS = 7
MIN_COUNT = 2
DOMINANCE = 10
SAMPLE_WORDS = 100_000
CELL_WORDS = 50_000
CELL_BYTES = 64 << 20
WORD_BYTES = 640  # what a word takes in a task besides its letters
LEAF_WORDS = 16
PAIRS_AT_ONCE = 1 << 20
_FIRST = ord("a")
_LOW_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)
_TOP_BITS = np.uint64(0x8080808080808080)


def latin_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """(doc_id, word): every whole run of at least min_letters Latin letters, A to Z in lower case; a null text has none."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit(f"({LETTER}{{{min_letters},}})"), F.lit(1))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word"))


def spelling_variants(
    words: DataFrame, word: str = "word", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, dominance: int = DOMINANCE
) -> DataFrame:
    """(word, form, root, n, n_near, form_n), one row per distinct word of the given occurrences.

    n counts its occurrences and n_near the other words one letter away. form is the most frequent of those (ties: the
    first in code-point order) if it occurs at least dominance times as often, with form_n occurrences; root is what
    following forms leads to. Left out are words that are null, hold other characters than small Latin letters, are
    shorter than min_letters or rarer than min_count.
    """
    if dominance < 2:
        raise ValueError("dominance must be at least 2, else words could stand for each other")
    checkpoint_root(words.sparkSession)
    counted = (
        words.groupBy(F.col(word).alias("word"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") >= min_count) & (F.length("word") >= min_letters) & F.col("word").rlike(f"^{LETTER}+\\z"))
        .checkpoint()
    )
    asked = _dealt(counted)
    found = asked.groupBy("cell", "part").applyInPandas(_near_in_cell, "word string, n long, n_near long, near_n long, near string")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    joined = found.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    stands_for = -F.col("best.less") >= dominance * F.col("n")
    forms = joined.select(
        "word", "n", "n_near", F.when(stands_for, F.col("best.near")).alias("form"), F.when(stands_for, -F.col("best.less")).alias("form_n")
    ).checkpoint()
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")), forms, dominance)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame, forms: DataFrame, dominance: int) -> DataFrame:
    """The end of every chain of links. Counts grow by the factor dominance at each step, which bounds the steps; each round doubles those taken."""
    most = forms.agg(F.max("n")).first()[0] or 1
    steps = next(k for k in itertools.count(1) if dominance**k > most)
    for _ in range(math.ceil(math.log2(steps))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return links


def characters(words: list[str], width: int) -> np.ndarray:
    """word x position: the letters as bytes, 0 behind the end."""
    return np.array([w.encode("latin-1") for w in words], f"S{width}").view(np.uint8).reshape(len(words), width)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """letter x word: how often each letter occurs."""
    counts = np.zeros((256, len(letters)), np.uint8 if letters.shape[1] < 256 else np.int32)
    every = np.arange(len(letters))
    for column in letters.T:
        counts[column, every] += 1
    return counts[_FIRST:]


class LetterTree:
    """K-d tree over letter counts. An inner node is (letter, count, child): words with at most count of the letter are below child, others below child + 1; a leaf is an array of words."""

    def __init__(self, counts: np.ndarray, leaf_words: int):
        self.nodes: list = [np.arange(counts.shape[1])]
        at = 0
        while at < len(self.nodes):
            which = self.nodes[at]
            split = self._split(counts, which) if len(which) > leaf_words else None
            if split:
                high = counts[split[0], which] > split[1]
                self.nodes[at] = (*split, len(self.nodes))
                self.nodes += [which[~high], which[high]]
            at += 1

    @staticmethod
    def _split(counts: np.ndarray, which: np.ndarray) -> tuple[int, int] | None:
        """The letter whose mean count parts the words most evenly; none if all have the same letters."""
        own = counts[:, which]
        means = own.sum(axis=1, dtype=np.int64) // len(which)
        above = np.count_nonzero(own > means[:, None], axis=1)
        letter = int(np.minimum(above, len(which) - above).argmax())
        return (letter, int(means[letter])) if above[letter] else None

    def search(self, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, questions that reach it): those for which a word in the leaf's box needs at most so many letters more and fewer."""
        n = counts.shape[1]
        todo = [(0, np.arange(n), np.full(n, more), np.full(n, fewer), {}, {})]
        while todo:
            at, which, more_left, fewer_left, least, most = todo.pop()
            if not len(which):
                continue
            node = self.nodes[at]
            if not isinstance(node, tuple):
                yield at, which
                continue
            letter, count, child = node
            own = counts[letter, which].astype(np.int64)
            need = np.maximum(count + 1 - own, 0) - np.maximum(least.get(letter, 0) - own, 0)
            ok = need <= more_left
            todo.append((child + 1, which[ok], (more_left - need)[ok], fewer_left[ok], {**least, letter: count + 1}, most))
            need = np.maximum(own - count, 0) - np.maximum(own - most.get(letter, own), 0)
            ok = need <= fewer_left
            todo.append((child, which[ok], more_left[ok], (fewer_left - need)[ok], least, {**most, letter: count}))


def _dealt(counted: DataFrame) -> DataFrame:
    """(cell, part, size, point, word, n): each word as a point of one cell and as a question to all it may have near words in.

    A cell belongs to one word length, size. Cells that turn out too large, as of words with all the same letters, are
    dealt out to several parts: a point goes to one of them and a question to all.
    """
    total = counted.count()
    every = -(-total // SAMPLE_WORDS) or 1
    sample = counted.where((F.length("word") < 256) & (F.pmod(F.xxhash64("word"), F.lit(every)) == 0)).select("word").toPandas()["word"]
    trees = {}
    for size, same in sample.groupby(sample.str.len()):
        tree = trees[size] = LetterTree(letter_counts(characters(same.tolist(), size)), max(1, CELL_WORDS // every))
        tree.nodes = [node if isinstance(node, tuple) else None for node in tree.nodes]
    whole = LetterTree(np.zeros((1, 0)), 1)

    def cells(words: pd.DataFrame, step: int, changes: int) -> Iterator[pd.DataFrame]:
        """The words with every cell of words step letters longer that they reach by so many changes."""
        sizes = words["word"].str.len()
        for size, same in words.groupby(sizes):
            tree = trees.get(size + step, whole)
            counts = letter_counts(characters(same["word"].tolist(), size))
            for leaf, which in tree.search(counts, changes if step >= 0 else 0, changes if step <= 0 else 0):
                yield same.iloc[which].assign(cell=(size + step << 32) + leaf, size=size + step)

    def own_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in batches:
            for found in cells(words, 0, 0):
                yield pd.DataFrame({"cell": found["cell"], "bytes": found["size"] + WORD_BYTES})

    filled = counted.mapInPandas(own_cells, "cell long, bytes long").groupBy("cell").agg(F.sum("bytes").alias("bytes"))
    parts = {r.cell: math.ceil(r.bytes / CELL_BYTES) for r in filled.where(F.col("bytes") > CELL_BYTES).collect()}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in batches:
            if words.empty:
                continue
            home = pd.concat(cells(words, 0, 0))["cell"].reindex(words.index)
            for step in (-1, 0, 1):
                for found in cells(words, step, 1):
                    n_parts = parts.get(found["cell"].iloc[0], 1)
                    here = home[found.index] == found["cell"]
                    own_part = pd.util.hash_array(found["word"].to_numpy(object)) % n_parts
                    for part in range(n_parts):
                        yield found.assign(part=part, point=here & (own_part == part))

    return counted.mapInPandas(deal, "cell long, part int, size int, point boolean, word string, n long")


def _near_in_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """For every word of a cell: how many of the cell's points are one letter away, and the most frequent of them."""
    rows = rows.sort_values("word", ignore_index=True)
    size = int(rows["size"].iloc[0])
    sizes = rows["word"].str.len().to_numpy()
    letters = characters(rows["word"].tolist(), (size // 8 + 1) * 8)
    points = np.flatnonzero(rows["point"])
    if not len(points):
        return pd.DataFrame()
    tree = LetterTree(letter_counts(letters[points][:, :size]), LEAF_WORDS)
    hits = [np.empty((2, 0), np.int64)]
    for asked_size in (size - 1, size, size + 1):
        asked = np.flatnonzero(sizes == asked_size)
        counts = letter_counts(letters[asked][:, : size + 1])
        for leaf, which in tree.search(counts, int(asked_size <= size), int(asked_size >= size)):
            hits.append(_one_letter_away(letters, asked[which], points[tree.nodes[leaf]], asked_size - size))
    asked, near = np.concatenate(hits, axis=1)
    n = rows["n"].to_numpy()
    order = np.lexsort((near, -n[near], asked))
    asked, near = asked[order], near[order]
    first = np.flatnonzero(np.diff(asked, prepend=-1))
    out = rows[["word", "n"]].assign(n_near=np.bincount(asked, minlength=len(rows)), near_n=pd.Series(dtype="Int64"), near=None)
    out.loc[asked[first], "near_n"] = n[near[first]]
    out.loc[asked[first], "near"] = rows["word"].to_numpy()[near[first]]
    return out


def _one_letter_away(letters: np.ndarray, asked: np.ndarray, points: np.ndarray, longer: int) -> np.ndarray:
    """(asked, point) of all pairs that differ by exactly one letter; the asked words are longer by -1, 0 or 1 letters."""
    block = max(1, PAIRS_AT_ONCE // len(points))
    if len(asked) > block:
        return np.concatenate([_one_letter_away(letters, asked[i : i + block], points, longer) for i in range(0, len(asked), block)], axis=1)
    one, other = letters[asked], letters[points]
    if longer == 0:
        differ = sum(np.bitwise_count(d) for d in _differences(one, other))
        hit = differ == 1
    else:
        # without its letter at place p, the longer word is the other: equal before p, and from p on when moved by one
        moved = _moved(one) if longer > 0 else one
        moved_other = other if longer > 0 else _moved(other)
        hit, equal = np.ones((len(asked), len(points)), bool), np.ones((len(asked), len(points)), bool)
        for straight, shifted in zip(_differences(one, other), _differences(moved, moved_other)):
            first = straight & (~straight + np.uint64(1))
            hit &= np.where(equal, (straight == 0) | (shifted < first), shifted == 0)
            equal &= straight == 0
    found = np.nonzero(hit)
    return np.stack([asked[found[0]], points[found[1]]])


def _moved(letters: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.pad(letters[:, 1:], ((0, 0), (0, 1))))


def _differences(one: np.ndarray, other: np.ndarray) -> Iterator[np.ndarray]:
    """one x other for every eight letters: the top bit of each byte that differs."""
    for a, b in zip(one.view("<u8").T, other.view("<u8").T):
        x = a[:, None] ^ b[None, :]
        yield (((x & _LOW_BITS) + _LOW_BITS) | x) & _TOP_BITS
