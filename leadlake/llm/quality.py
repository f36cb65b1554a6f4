"""Quality of texts by a generalised additive model with pairwise interactions.

Measures of a text are cut into bins. Boosting goes round the measures again and again and adds a shallow tree on one
measure at a time to its lookup table, then the same for the pairs that explain most of what is left. A score is the
sum of the tables' values at the bins of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.samples import fitted, labelled_examples
from leadlake.llm.words import U, slices

BINS, PAIR_BINS, PAIRS = 32, 12, 6
ROUNDS, PAIR_ROUNDS, RATE, PENALTY = 150, 60, 0.15, 5.0
MEASURES = ("length", "word length", "distinct words", "repeats", "capitals", "digits", "marks", "stops", "lines", "wide letters", "long words", "short words")
_CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#$%&*+/<=>@[\\]^_`{|}~!", ".,;:?", "\n")


def measures(texts: list[str]) -> np.ndarray:
    """text x measure; texts without words have zeros."""
    out = np.zeros((len(texts), len(MEASURES)))
    for words in slices(texts):
        here = slice(words.first, words.first + len(words))
        own = texts[here]
        raw = [t.encode("utf-8", "replace") for t in own]
        sizes = np.array([len(r) for r in raw]) + 1
        begins = np.cumsum(sizes) - sizes
        data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
        kinds = [np.add.reduceat(table[data], begins, dtype=np.int64) for table in _TABLES]
        n = np.diff(words.offsets)
        some = np.flatnonzero(n)
        total = np.maximum(1, n)
        owner = np.repeat(np.arange(len(words)), n)
        distinct = np.unique((owner.astype(U) << U(40)) | (words.hashes >> U(24))) >> U(40)
        same = np.zeros(len(words.hashes), bool)
        same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
        length = words.ends - words.starts

        def count(x: np.ndarray, owner: np.ndarray = owner, n_texts: int = len(words)) -> np.ndarray:
            return np.bincount(owner, x, n_texts)

        columns = [np.log1p(n), count(length) / total, np.bincount(distinct.astype(int), minlength=len(words)) / total, count(same) / total]
        columns += [kinds[0] / sizes, kinds[1] / sizes, kinds[2] / total, kinds[3] / total, kinds[4] / total, kinds[5] / sizes]
        columns += [count(length > 12) / total, count(length < 3) / total]
        out[here][some] = np.array(columns).T[some]
    return out


_TABLES = [np.isin(np.arange(256), list(c.encode())) for c in _CLASSES] + [np.arange(256) >= 128]


@dataclass
class AdditiveModel:
    """Bin borders and lookup tables of single measures and of pairs."""

    start: float
    borders: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.array([np.searchsorted(b, v, "right") for b, v in zip(self.borders, values.T)]).T.reshape(values.shape).astype(int)

    def scores(self, values: np.ndarray) -> np.ndarray:
        at = self.bins(values)
        total = self.start + self.tables[np.arange(at.shape[1]), at].sum(1)
        coarse = at * PAIR_BINS // BINS
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-total))


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + PENALTY)


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """The values of a tree with up to three leaves over the sums of gradients and weights by bin."""
    values = np.full(len(g), _leaf(g.sum(), h.sum()))
    left = np.concatenate([[0], np.cumsum(g)]), np.concatenate([[0], np.cumsum(h)])
    spans = [(0, len(g))]
    for _ in range(2):
        best = (1e-9, 0, 0, 0)
        for a, b in spans:
            cut = np.arange(a + 1, b)
            if len(cut):
                parts = [(left[0][y] - left[0][x], left[1][y] - left[1][x]) for x, y in ((a, cut), (cut, b), (a, b))]
                gains = parts[0][0] * _leaf(*parts[0]) + parts[1][0] * _leaf(*parts[1]) - parts[2][0] * _leaf(*parts[2])
                best = max(best, (float(gains.max()), a, int(cut[gains.argmax()]), b))
        _, a, cut, b = best
        if not b:
            break
        spans = [s for s in spans if s != (a, b)] + [(a, cut), (cut, b)]
        for x, y in ((a, cut), (cut, b)):
            values[x:y] = _leaf(left[0][y] - left[0][x], left[1][y] - left[1][x])
    return values


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """(gain, values) of the best tree that cuts both measures of a pair once."""
    sums = [np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for x in (g, h)]
    cuts = []
    for s in sums:
        low, up, left, whole = s[1:-1, 1:-1], s[1:-1, -1:], s[-1:, 1:-1], s[-1, -1]
        cuts.append(np.array([low, up - low, left - low, whole - up - left + low]))
    gain = (cuts[0] * _leaf(*cuts)).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    values = _leaf(*cuts)[:, i, j]
    rows, columns = np.arange(len(g)) > i, np.arange(len(g)) > j
    return float(gain.max()), values[2 * rows[:, None] + columns[None, :]]


def fit_additive(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the tables on examples with labels 0 and 1."""
    n, width = values.shape[0], len(MEASURES)
    rate = (labels.sum() + 0.5) / (n + 1)
    borders = [np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1]) if n else np.zeros(BINS - 1) for v in values.T]
    model = AdditiveModel(float(np.log(rate / (1 - rate))), borders, np.zeros((width, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if not n:
        return model
    at = model.bins(values)
    total = np.full(n, model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for f in range(width):
            g, h = slopes()
            step = RATE * _tree(np.bincount(at[:, f], g, BINS), np.bincount(at[:, f], h, BINS))
            model.tables[f] += step
            total += step[at[:, f]]
    coarse = at * PAIR_BINS // BINS

    def pair_tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        cell = coarse[:, pair[0]] * PAIR_BINS + coarse[:, pair[1]]
        return _quadrants(*(np.bincount(cell, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for x in slopes()))

    model.pairs = sorted(combinations(range(width), 2), key=lambda p: -pair_tree(p)[0])[:PAIRS]
    model.pair_tables = np.zeros((PAIRS, PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for k, pair in enumerate(model.pairs):
            step = RATE * pair_tree(pair)[1]
            model.pair_tables[k] += step
            total += step[coarse[:, pair[0]], coarse[:, pair[1]]]
    return model


def with_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", into: str = "quality_score") -> DataFrame:
    """docs with the column into: how likely a text has label 1, from 0 to 1, fitted on the labelled documents of docs.

    Null and empty texts are scored as texts whose measures are all zero. Without labels every score is one half.
    """
    model = fitted(labelled_examples(docs, labels, label, doc_id, text), lambda rows: fit_additive(measures(rows.text.tolist()), rows.label.to_numpy(float)))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(measures(texts.fillna("").tolist())))

    return docs.withColumn(into, score.asNondeterministic()(F.col(text)))
