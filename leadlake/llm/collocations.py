"""Mine collocations: phrases whose parts seldom occur without each other, by best-first growth from their beginnings.

Words are counted first, then pairs, and longer phrases grow from those, a word at a time. With f(p) occurrences of its
beginning p, a phrase scores at most as if all of them went on alike: 2 f(p) / (f(first word) + f(p)); the same holds from
its end. Only beginnings and ends whose bound reaches a wanted score grow. Each language's wanted score begins at that of
its best pairs and falls until enough phrases above it survive, so that no phrase left out could be among the first.

The phrases that may grow reach the tasks as bit maps of bounded size. Where phrases share a bit, some are counted
needlessly; results don't change, as scores come from exact counts joined by the phrases themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.llm.pieces import spread
from leadlake.llm.words import U, Words, grams, slices
from leadlake.session import checkpoint_root

MIN_COUNT = 30
MAX_WORDS = 4
LIMIT = 2000
COVERED_PERCENT = 80
SCALE = 2_000_000
FIRST_PAIRS = 4  # the wanted score begins at that of the pair of rank FIRST_PAIRS * limit
MORE_PAIRS = 8  # and goes on at this many times the rank
BYTES_AT_ONCE = 5 << 20  # of text whose phrases a task counts before it hands them on
PHRASES_AT_ONCE = 50_000
MIN_MAP_BITS, MAX_MAP_BITS, BITS_A_PHRASE = 1 << 20, 1 << 28, 16
BLOCK_BITS = 1 << 15  # bits in a block of Spark's bitmap functions
_BORDER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_WORD = ~_BORDER & ~np.isin(np.arange(256), list(b" \t"))
_COUNTS = "lang string, phrase string, f long"


def _plain_lower(text: str) -> bytes:
    """UTF-8 with A to Z in lower case, all else as it is."""
    return text.encode("utf-8", "replace").lower()


@dataclass
class Growth:
    """Which phrases of one word more may be wanted: all their parts of often_size words occur often, and they begin or end well."""

    often_size: int
    often: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    def wanted(self, words: Words, size: int, at: np.ndarray, lang_keys: np.ndarray) -> np.ndarray:
        """The places, of those at, where a phrase of size words may be wanted."""
        parts = grams(words.hashes, self.often_size)
        for step in range(size - self.often_size + 1):
            ok = _in_map(self.often, parts[at + step] ^ lang_keys)
            at, lang_keys = at[ok], lang_keys[ok]
        parts = grams(words.hashes, size - 1)
        return at[_in_map(self.begins, parts[at] ^ lang_keys) | _in_map(self.ends, parts[at + 1] ^ lang_keys)]


def _in_map(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys % U(len(bits) * 8)
    return (bits[place >> U(3)] >> (place & U(7)).astype(np.uint8)) & 1 == 1


def _lang_keys(langs: pd.Series) -> np.ndarray:
    return pd.util.hash_array(langs.to_numpy(object))


def _phrases(texts: DataFrame, size: int, growth: Growth | None = None) -> DataFrame:
    """(lang, phrase, f) of all phrases of size words, or of those that may be wanted; for single words also the number of all words as that of the empty phrase."""
    shared = texts.sparkSession.sparkContext.broadcast(growth)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for batch in batches:
            langs = batch.column(0).to_pandas()
            keys = _lang_keys(langs)
            for words in slices(batch.column(1).to_pylist(), _WORD, _plain_lower):
                text = np.repeat(np.arange(len(words)), np.diff(words.offsets)) + words.first
                piece = np.cumsum(_BORDER[words.data])[words.starts] + text
                at = np.flatnonzero(piece[size - 1 :] == piece[: max(0, len(piece) - size + 1)])
                if shared.value is not None:
                    at = shared.value.wanted(words, size, at, keys[text[at]])
                if size == 1:
                    n = pd.Series(1, langs.iloc[text]).groupby(level=0).sum()
                    yield _counts(n.index.tolist(), [""] * len(n), n.to_numpy())
                held.append((grams(words.hashes, size)[at] ^ keys[text[at]], langs.to_numpy(object)[text[at]], at, words.starts, words.ends, words.data))
                n_held += len(words.data)
                if n_held >= BYTES_AT_ONCE:
                    yield from _summed(held, size)
                    held, n_held = [], 0
        if held:
            yield from _summed(held, size)

    return texts.mapInArrow(run, _COUNTS).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _counts(langs: list, phrases: pa.Array | list, f: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(phrases, pa.string()), pa.array(f, pa.int64())], ["lang", "phrase", "f"])


def _summed(held: list[tuple], size: int) -> Iterator[pa.RecordBatch]:
    """The distinct phrases of several slices with their counts; held has keys, languages and first words of phrases, starts and ends of words, and bytes."""
    keys, langs, at, starts, ends, data = (list(part) for part in zip(*held))
    for parts, lengths in ((at, map(len, starts)), (starts, map(len, data)), (ends, map(len, data))):
        for i, shift in enumerate(np.cumsum([0, *lengths])[:-1]):
            parts[i] = (parts[i] + shift).astype(np.int32 if len(data) and sum(map(len, data)) < 1 << 31 else np.int64)
    _, first, f = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
    langs, at, starts, ends, data = map(np.concatenate, (langs, at, starts, ends, data))
    for low in range(0, len(first), PHRASES_AT_ONCE):
        own = first[low : low + PHRASES_AT_ONCE]
        words = at[own][:, None] + np.arange(size)
        sizes = ends[words] - starts[words]
        sizes[:, :-1] += 1  # with the white space behind a word, which becomes one space
        raw = data[spread(starts[words].ravel(), sizes.ravel())]
        raw[(np.cumsum(sizes).reshape(sizes.shape)[:, :-1] - 1).ravel()] = ord(" ")
        offsets = np.concatenate([[0], np.cumsum(sizes.sum(axis=1))]).astype(np.int32)
        phrases = pa.StringArray.from_buffers(len(own), pa.py_buffer(offsets), pa.py_buffer(raw))
        yield _counts(langs[own].tolist(), phrases, f[low : low + PHRASES_AT_ONCE])


def _maps(phrases: DataFrame, size: int, kinds: dict[str, Column]) -> dict[str, np.ndarray]:
    """A bit map of the phrases of size words for each condition in kinds."""
    n = phrases.count()
    n_bits = min(MAX_MAP_BITS, max(MIN_MAP_BITS, 1 << (BITS_A_PHRASE * n).bit_length()))

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            keys = _lang_keys(rows["lang"])
            for words in slices(rows["phrase"], _WORD, _plain_lower):
                own = slice(words.first, words.first + len(words))
                found = grams(words.hashes, size)[words.offsets[:-1]] ^ keys[own]
                yield pd.DataFrame({"kinds": rows["kinds"].iloc[own].to_numpy(), "place": (found % U(n_bits)).astype(np.int64) + 1})

    wanted = F.filter(F.array(*[F.when(condition, F.lit(kind)) for kind, condition in kinds.items()]), lambda kind: kind.isNotNull())
    placed = phrases.select("lang", "phrase", wanted.alias("kinds")).mapInPandas(places, "kinds array<string>, place long")
    blocks = placed.select(F.explode("kinds").alias("kind"), "place").groupBy("kind", F.bitmap_bucket_number("place").alias("block"))
    maps = {kind: np.zeros(n_bits // 8, np.uint8) for kind in kinds}
    for row in blocks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toLocalIterator():
        own = np.frombuffer(row.bits, np.uint8)
        maps[row.kind][(row.block - 1) * BLOCK_BITS // 8 :][: len(own)] = own
    return maps


def _share(part: str, whole: str) -> Column:
    """SCALE * part / whole, rounded down; exact also where products pass 64 bits."""
    return F.expr(f"(cast({part} as decimal(20, 0)) * {SCALE}) div cast({whole} as decimal(21, 0))")


def _scored(phrases: DataFrame, size: int, counts: DataFrame) -> DataFrame:
    """phrases(lang, phrase, f) with l, r and score of their worst cut, and begin and end, the bounds for phrases that begin or end with them.

    The score is null if a part is missing in counts: then it was not wanted, and neither is the phrase.
    """
    cut = F.explode(F.sequence(F.lit(1), F.lit(size - 1))).alias("cut")
    cuts = phrases.select("lang", "phrase", "f", cut).withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    known = cuts.join(left, ["lang", "first"], "left").join(right, ["lang", "rest"], "left").withColumn("score", _share("f", "l + r"))
    worst = F.when(F.count("score") == size - 1, F.min(F.struct("score", "cut", "l", "r"))).alias("worst")
    ends = [F.max(F.when(F.col("cut") == 1, F.col("l"))).alias("first_n"), F.max(F.when(F.col("cut") == size - 1, F.col("r"))).alias("last_n")]
    found = known.groupBy("lang", "phrase", "f").agg(worst, *ends)
    bounds = [_share("f", f"{side} + f").alias(name) for side, name in (("first_n", "begin"), ("last_n", "end"))]
    return found.select("lang", "phrase", "f", "worst.l", "worst.r", "worst.score", *bounds)


def _ranked(phrases: DataFrame, limit: int) -> DataFrame:
    """The first phrases of each language with their rank."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def _surviving(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """phrases without those of which most occurrences lie in one phrase of a word more; through that one, longer ones count as well."""
    inside = F.explode(F.array(F.expr("substring_index(phrase, ' ', size(split(phrase, ' ')) - 1)"), F.expr("substring(phrase, instr(phrase, ' ') + 1)")))
    covers = longer.select("lang", inside.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("within"))
    kept = F.coalesce(F.expr(f"100 * cast(within as decimal(20, 0)) < {COVERED_PERCENT} * cast(f as decimal(20, 0))"), F.lit(True))
    return phrases.join(covers, ["lang", "phrase"], "left").where(kept).drop("within")


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", limit: int = LIMIT, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's first phrases of 2 to 4 words by score.

    Words are parted by blanks and tabs, with A to Z in lower case; phrases don't go beyond the marks . , ; : ! ? and line
    ends. a counts the phrase, at least min_count times, n all words of its language (null: und), and l and r the two
    parts of the cut with the lowest score 2,000,000 a / (l + r). A phrase is left out if a longer one of up to four
    words holds at least 80 % of its occurrences. Ties go by a, then by phrase. A null text has no words.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    often = F.col("f") >= min_count
    counted = _phrases(texts, 1).where(often | (F.col("phrase") == "")).checkpoint()
    words, totals = counted.where(often & (F.col("phrase") != "")), counted.where("phrase = ''").select("lang", F.col("f").alias("n"))
    frequent = _maps(words, 1, {"often": F.lit(True)})["often"]
    counts = _phrases(texts, 2, Growth(1, frequent, frequent, frequent)).where(often).checkpoint()
    pairs = _scored(counts, 2, words).checkpoint()
    found, rank = None, FIRST_PAIRS * limit
    while True:
        best = _ranked(pairs, rank).groupBy("lang").agg(F.count(F.lit(1)).alias("pairs"), F.min("score").alias("least"))
        wanted = best.select("lang", F.when(F.col("pairs") == rank, F.col("least")).otherwise(0).alias("wanted")).checkpoint()
        begins, ends = F.col("begin") >= F.col("wanted"), F.col("end") >= F.col("wanted")
        frequent = None
        levels, known, longer = [pairs], words.unionByName(counts), counts.limit(0)
        for size in range(3, MAX_WORDS + 1):
            kinds = {"begins": begins, "ends": ends} | ({} if frequent is not None else {"often": F.lit(True)})
            maps = _maps(levels[-1].join(wanted, "lang"), size - 1, kinds)
            frequent = maps.get("often", frequent)
            grown = _phrases(texts, size, Growth(2, frequent, maps["begins"], maps["ends"])).where(often).checkpoint()
            levels.append(_scored(grown, size, known).checkpoint())
            known, longer = known.unionByName(grown), longer.unionByName(grown)
        above = reduce(DataFrame.unionByName, levels).join(wanted, "lang").where(F.col("score") >= F.col("wanted"))
        survivors = _ranked(_surviving(above, longer), limit).checkpoint()
        enough = (F.col("wanted") == 0) | (F.coalesce("survivors", F.lit(0)) == limit)
        state = wanted.join(survivors.groupBy("lang").agg(F.count(F.lit(1)).alias("survivors")), "lang", "left").select("lang", enough.alias("settled")).checkpoint()
        settled = survivors.join(state.where("settled"), "lang", "left_semi")
        found = settled if found is None else found.unionByName(settled)
        still_open = state.where("not settled")
        if still_open.isEmpty():
            break
        rank *= MORE_PAIRS
        texts, pairs = texts.join(still_open, "lang", "left_semi"), pairs.join(still_open, "lang", "left_semi")
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score")
