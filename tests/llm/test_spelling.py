"""Spelling variants on made-up words against a comparison of all pairs."""

import collections
import random
import re

from leadlake.llm import spelling


def one_letter_away(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, dominance=10):
    out = {}
    for w, n in counts.items():
        near = [v for v in counts if one_letter_away(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        out[w] = [best if best and counts[best] >= dominance * n else None, len(near)]
    rows = set()
    for w, (form, n_near) in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        rows.add((w, form, root, counts[w], n_near, counts[form] if form else None))
    return rows


def made_up_words():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(7, 9))) for _ in range(60)]
    words += ["aabbaab", "abababa", "bbaaaab", "z" * 300, "z" * 299, "straßen", "strassen", "ÀBCDEFG".replace("BCDEFG", "bcdefg")]
    for w in list(words):
        for _ in range(4):
            at, c = rng.randrange(len(w)), rng.choice("abcdeé")
            words.append(rng.choice([w[:at] + w[at + 1 :], w[:at] + c + w[at:], w[:at] + c + w[at + 1 :]]))
    return {w: rng.choice([1, 2, 3, 25, 40, 500]) for w in dict.fromkeys(words)}


def test_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 20)  # many small cells
    counts = made_up_words()
    rows = [(w, "x", 1) for w, n in counts.items() for _ in range(n)] + [(None, "x", 1), ("short", "x", 1), ("with space", "x", 1)] * 3
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, near string, cell int"))
    wanted = expected({w: n for w, n in counts.items() if n >= 2 and len(w) >= 7})
    assert {tuple(r) for r in got.collect()} == wanted
    assert any(root != form for _, form, root, *_ in wanted if form)


def test_cells_of_words_with_the_same_letters_are_parted(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_BYTES", 20 * spelling.WORD_BYTES)
    words = sorted({"".join(random.Random(i).sample("aaaabbbb", 8)) for i in range(400)}) + ["aaaabbb", "aaaabbbbb"]
    got = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words for _ in range(2)], "word string"))
    assert {tuple(r) for r in got.collect()} == expected(dict.fromkeys(words, 2))


def test_words_are_whole_runs_of_latin_letters(spark):
    texts = ["Encyclopædia ÉTUDIANT, abc4defghijk", None, "", "naïvely" * 3000, "日本語テスト longest-word"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    wanted = [(i, "".join(c.lower() if c.isascii() else c for c in w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7]
    assert collections.Counter(map(tuple, spelling.latin_words(docs).collect())) == collections.Counter(wanted)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
