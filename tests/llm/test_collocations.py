"""Collocations of made-up texts against counts of all phrases."""

import collections
import random
import re

import pytest

from leadlake.llm import collocations


def expected(docs, limit, min_count):
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    f = collections.defaultdict(collections.Counter)
    n = collections.Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    f[lang or "und"][tuple(words[i : i + size])] += 1
    out = []
    for lang, own in f.items():
        rows = []
        for p, a in own.items():
            if len(p) < 2 or a < min_count:
                continue
            score, _, l, r = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            inside = any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in own.items() if b >= min_count)
            if not inside:
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:limit], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


def made_up_texts():
    rng = random.Random(8)
    words = ["the", "of", "bank", "river", "United", "States", "é!t", "naïve", "語", "x" * 300, *"abcdefgh"]
    phrases = ["United States of a", "bank of the river", "b  c\tD", "naïve 語", "e f g h", "the the the the the"]
    docs = []
    for i in range(300):
        parts = [rng.choice(phrases) if rng.random() < 0.4 else rng.choice(words[: 4 + i % 14]) for _ in range(rng.randint(0, 60))]
        docs.append((rng.choice(["en", "en", "de", None, "fr"]), "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ";"]) for p in parts)))
    return docs + [("en", None), (None, ""), ("es", " ,, . "), ("xx", "one"), ("en", docs[0][1])]


@pytest.mark.parametrize("limit", [3, 25, 2000])
def test_first_phrases_equal_a_full_count(spark, limit, monkeypatch):
    monkeypatch.setattr(collocations, "FIRST_PAIRS", 1)  # so that few phrases are wanted at first and growth goes on
    docs = made_up_texts()
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "lang string, text string, phrase string, f int")
    got = sorted(tuple(r) for r in collocations.collocations(frame, limit=limit, min_count=6).collect())
    assert got == expected(docs, limit, 6)


def test_products_beyond_64_bits(spark):
    row = spark.createDataFrame([(9 * 10**17, 10**18)], "a long, b long").select(collocations._share("a", "a + b"))
    assert row.first()[0] == 2000000 * 9 * 10**17 // (19 * 10**17)


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
