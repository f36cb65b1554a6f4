"""Toxicity of texts by their nearest labelled examples.

Texts are TF-IDF vectors over all their words. Words and word beginnings that mark toxic examples weigh more. The nearest
examples by exact cosine come from an inverted index in blocks of examples: rarer terms are added up from their lists of
examples; for common terms the largest weight in a block bounds the cosine of every example there, so blocks that cannot
hold a neighbour are skipped. The neighbours vote by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.llm.ngram_join import SHINGLE_WORDS, forest_keys
from leadlake.llm.samples import fitted, labelled_examples
from leadlake.llm.words import U, Words, shingles, slices

BEGINNINGS = (5, 6, 7, 8)
CHANCE = 0.05
EMPHASIS = 10.0
NEIGHBOURS = 25
BLOCK = 64
FIRST_BLOCKS = 4
TEXTS_TOGETHER = 256
COMMON_FROM = 0.05
REJECT_FROM = 0.5
_BITS = U(42)


def terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text number, term) of every word and of its beginnings."""
    owner = np.repeat(np.arange(len(words)), np.diff(words.offsets))
    owners, found = [owner], [words.hashes]
    for n in BEGINNINGS:
        at, begun = words.beginnings(n)
        owners.append(owner[at])
        found.append(begun + U(n))
    return np.concatenate(owners), np.concatenate(found)


def signal(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratio of the toxic share among the texts with a term; 0 where it is no higher than usual."""
    rate, both = n_toxic / max(1, n_toxic + n_clean), toxic + clean
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (np.where(toxic > 0, toxic * np.log(toxic / (both * rate)), 0) + np.where(clean > 0, clean * np.log(clean / (both * (1 - rate))), 0))
    return np.where(toxic > both * rate, ratio, 0)


def counted(words: Words, seen: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, place in keys, count) of the terms of each text that are among the sorted keys."""
    owner, found = terms(words)
    hit = np.flatnonzero(seen[found >> _BITS])
    at = np.minimum(np.searchsorted(keys, found[hit]), len(keys) - 1)
    same = keys[at] == found[hit] if len(keys) else np.zeros(0, bool)
    pairs, counts = np.unique(owner[hit[same]] * len(keys) + at[same], return_counts=True)
    return pairs // max(1, len(keys)), pairs % max(1, len(keys)), counts


def seen_parts(keys: np.ndarray) -> np.ndarray:
    """Which leading bits occur among keys, to leave out most other terms cheaply."""
    table = np.zeros(1 << 22, bool)
    table[keys >> _BITS] = True
    return table


@dataclass
class Lists:
    """For each term the examples that have it and how often: all that the index is made of, in a third of its size."""

    keys: np.ndarray  # sorted hashes of all terms
    marks: np.ndarray  # whether each term marks toxic examples
    sizes: np.ndarray  # how many examples have it
    members: np.ndarray
    counts: np.ndarray
    labels: np.ndarray
    ids: list[str]


@dataclass
class Examples:
    """An inverted index of labelled examples, and what texts without any known term are like."""

    keys: np.ndarray  # sorted hashes of all terms
    idf: np.ndarray
    starts: np.ndarray  # of each term's list; lists of common terms are empty
    members: np.ndarray
    weights: np.ndarray
    row: np.ndarray  # of each common term in the two tables below, else -1
    common: np.ndarray  # block x common term x example of the block
    highest: np.ndarray  # common term x block
    labels: np.ndarray
    ids: list[str]
    rest: float
    rate: float

    def vectors(self, words: Words, seen: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """(text number, term numbers, unit weights) of the texts that have known terms."""
        owner, at, counts = counted(words, seen, self.keys)
        weight = (1 + np.log(counts)) * self.idf[at]
        ends = np.flatnonzero(np.diff(owner, append=-1)) + 1
        return [(int(owner[i]), at[i:j], weight[i:j] / np.linalg.norm(weight[i:j])) for i, j in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text (term numbers, unit weights) the nearest examples with a term in common and their cosines; of ties the earlier examples."""
        n_blocks, n_common, _ = self.common.shape
        scores = np.zeros((len(texts), n_blocks * BLOCK), np.float32)
        strong = np.zeros((len(texts), n_common), np.float32)
        for i, (at, weight) in enumerate(texts):
            row = self.row[at]
            strong[i, row[row >= 0]] = weight[row >= 0]
            at, weight = at[row < 0], weight[row < 0]
            sizes = self.starts[at + 1] - self.starts[at]
            listed = np.arange(sizes.sum()) + np.repeat(self.starts[at] - np.cumsum(sizes) + sizes, sizes)
            scores[i] = np.bincount(self.members[listed], self.weights[listed] * np.repeat(weight, sizes), scores.shape[1])
        scores = scores.reshape(len(texts), n_blocks, BLOCK)
        bounds = scores.max(2) + strong @ self.highest
        every = np.arange(len(texts))[:, None]
        first = np.argpartition(-bounds, min(FIRST_BLOCKS, n_blocks) - 1, axis=1)[:, :FIRST_BLOCKS]
        visits = np.zeros(bounds.shape, bool)
        visits[every, first] = True
        self._add_common(scores, strong, visits)
        least = np.maximum(np.partition(scores[every, first].reshape(len(texts), -1), -NEIGHBOURS, axis=1)[:, -NEIGHBOURS] - 1e-5, 1e-9)
        rest = (bounds >= least[:, None]) & ~visits
        self._add_common(scores, strong, rest)
        found = []
        for own, visited, at_least in zip(scores, visits | rest, least):
            block, place = np.nonzero((own >= at_least) & visited[:, None])
            rows, cosines = block * BLOCK + place, own[block, place].astype(float).round(5)
            best = np.lexsort((rows, -cosines))[:NEIGHBOURS]
            found.append((rows[best], cosines[best]))
        return found

    def _add_common(self, scores: np.ndarray, strong: np.ndarray, visits: np.ndarray) -> None:
        """Complete the cosines of the blocks that each text visits."""
        for block in np.flatnonzero(visits.any(0)):
            texts = np.flatnonzero(visits[:, block])
            scores[texts, block] += strong[texts] @ self.common[block]

    def votes(self, words: Words, seen: np.ndarray) -> Iterator[tuple[int, float, list[str]]]:
        """(text number, score, ids of the nearest examples) of the texts that have known terms."""
        known = self.vectors(words, seen)
        for start in range(0, len(known), TEXTS_TOGETHER):
            part = known[start : start + TEXTS_TOGETHER]
            for (i, _, _), (rows, cosines) in zip(part, self.nearest([(at, weight) for _, at, weight in part])):
                yield i, float((cosines @ self.labels[rows] + self.rate) / (cosines.sum() + 1)), [self.ids[j] for j in rows[:3]]


def without_copies(rows: pd.DataFrame) -> pd.DataFrame:
    """Examples without those that share a run of MinHash values with an earlier one: the words of a text that was copied often would seem to mark its label."""
    met, kept = set(), np.ones(len(rows), bool)
    for words in slices(rows.text.tolist()):
        hashes, offsets = shingles(words, SHINGLE_WORDS)
        some = np.flatnonzero(np.diff(offsets))
        keys = forest_keys(hashes, np.append(offsets[some], len(hashes)), depth=3, trees=6) if len(some) else []
        for i, own in zip(some.tolist(), keys):
            own = set(zip(range(len(own)), own.tolist()))
            kept[words.first + i] = met.isdisjoint(own)
            met |= own
    return rows[kept].reset_index(drop=True)


def toxic_marks(texts: list[str], label: np.ndarray) -> np.ndarray:
    """Sorted hashes of the terms that stand in toxic texts more often than chance allows."""
    n_toxic, n_clean = int(label.sum()), int((label == 0).sum())
    tables = np.zeros((2, 1 << 22), np.int32)

    def distinct(chosen: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for words in slices(texts):
            owner, found = terms(words)
            if chosen is not None:
                owner, found = owner[ok := chosen[found >> _BITS]], found[ok]
            order = np.lexsort((owner, found))
            owner, found = owner[order], found[order]
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
            yield label[words.first + owner[new]], found[new]

    for own, found in distinct(None):  # counts by part of the hash first: most terms cannot mark anything
        for kind in (0, 1):
            np.add.at(tables[kind], found[own == kind] >> _BITS, 1)
    toxic, clean = tables[1], tables[0]
    least = 2 * np.log(max(1, np.count_nonzero(toxic + clean)) / CHANCE)  # so high by chance for one term in all texts with that probability
    possible = np.arange(int(toxic.max()) + 1)
    chosen = (signal(possible, np.zeros_like(possible), n_toxic, n_clean) >= least)[toxic]
    del tables, toxic, clean
    counts = [np.empty((3, 0), U)]
    for own, found in distinct(chosen):  # term, toxic and clean texts of each slice, for the pairs of all texts would take much memory
        keys, at = np.unique(found, return_inverse=True)
        counts.append(np.array([keys, *(np.bincount(at[own == kind], minlength=len(keys)).astype(U) for kind in (1, 0))]))
    found, *numbers = np.concatenate(counts, axis=1)
    keys, at = np.unique(found, return_inverse=True)
    toxic, clean = (np.bincount(at, n, len(keys)).astype(int) for n in numbers)
    strength = signal(toxic, clean, n_toxic, n_clean)
    return keys[strength >= least]


def list_examples(rows: pd.DataFrame) -> Lists:
    """List the examples of every word, and of the word beginnings that mark toxic ones."""
    rows = without_copies(rows)
    label, texts = rows.label.to_numpy(int), rows.text.tolist()
    marks = toxic_marks(texts, label)
    keys = np.unique(np.concatenate([marks, *(np.unique(words.hashes) for words in slices(texts))]))
    seen, parts = seen_parts(keys), [np.empty((3, 0), np.int32)]
    for words in slices(texts):
        owner, at, counts = counted(words, seen, keys)
        parts.append(np.array([owner + words.first, at, counts], np.int32))
    owner, at, counts = np.concatenate(parts, axis=1)
    sizes = np.bincount(at, minlength=len(keys))
    by_number = np.lexsort((sizes[at] * counts, owner))
    main = np.full(len(rows), -1)  # the most usual term of each example: those alike in it share blocks, which keeps languages apart
    main[owner[by_number]] = at[by_number]
    order = np.lexsort((np.arange(len(rows)), main))
    place = np.empty(len(rows), np.min_scalar_type(len(rows)))
    place[order] = np.arange(len(rows))
    by_term = np.argsort(at, kind="stable")
    counts = counts[by_term].astype(np.min_scalar_type(counts.max(initial=0)))
    return Lists(keys, np.isin(keys, marks), sizes.astype(np.min_scalar_type(len(rows))), place[owner[by_term]], counts, label[order], rows.id.iloc[order].tolist())


def indexed(lists: Lists) -> Examples:
    """The index of the listed examples, with TF-IDF weights of length 1 for each."""
    n, sizes, owner = len(lists.ids), lists.sizes.astype(int), lists.members.astype(np.int32)
    idf = np.log(1 + n / np.maximum(1, sizes)) * np.where(lists.marks, EMPHASIS, 1)
    weight = ((1 + np.log(lists.counts, dtype=np.float32)) * np.repeat(idf, sizes)).astype(np.float32)
    length = np.sqrt(np.bincount(owner, weight**2, n))
    weight /= np.where(length > 0, length, 1).astype(np.float32)[owner]

    often = sizes > COMMON_FROM * n
    row = np.where(often, np.cumsum(often) - 1, -1)
    dense = np.repeat(often, sizes)
    common = np.zeros((-(-n // BLOCK), int(often.sum()), BLOCK), np.float32)
    common[owner[dense] // BLOCK, np.repeat(row[often], sizes[often]), owner[dense] % BLOCK] = weight[dense]
    starts = np.concatenate([[0], np.cumsum(np.where(often, 0, sizes))])
    empty, rate = length == 0, float(lists.labels.sum() / max(1, n))
    rest = float((lists.labels[empty].sum() + rate) / (empty.sum() + 1))
    return Examples(lists.keys, idf, starts, owner[~dense], weight[~dense], row, common, common.max(2).T.copy(), lists.labels, lists.ids, rest, rate)


def toxicity_scorer(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic"):
    """A function of a text column that gives struct(score, evidence), fitted on the labelled documents of docs.

    The score is the cosine-weighted vote of the 25 nearest examples, drawn towards the overall rate of toxic labels by
    one vote; evidence has the ids of the nearest three. Null and empty texts, and texts without any word of an example,
    score as the labelled texts without words. Without labels every score is 0.
    """
    lists = fitted(labelled_examples(docs, labels, label, doc_id, text), list_examples)
    shared = docs.sparkSession.sparkContext.broadcast(lists)

    @F.pandas_udf("score double, evidence array<string>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        examples = indexed(shared.value)
        seen = seen_parts(examples.keys)
        for texts in batches:
            scores, evidence = np.full(len(texts), examples.rest), [[] for _ in range(len(texts))]
            for words in slices(texts):
                for i, vote, nearest in examples.votes(words, seen):
                    scores[words.first + i], evidence[words.first + i] = vote, nearest
            yield pd.DataFrame({"score": scores, "evidence": evidence})

    return score.asNondeterministic()  # else Spark may run it once for a filter and once more for the columns


def with_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", into: str = "toxicity") -> DataFrame:
    """docs with the column into: struct(score, evidence); a column of that name is replaced."""
    scored: Column = toxicity_scorer(docs, labels, doc_id, text)(F.col(text))
    return docs.withColumn(into, scored)
