"""Text operators on small made-up rows, odd ones among them, against plain Python versions of the same rule."""

import itertools
import os
import random
import re
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadlake.llm import decontaminate, links, main_text, ngram_join, personal_data, pieces, quality, queries, quotes, sharding, toxicity, vectors, words

DOCS = "doc_id long, text string, id string, cell int"
RNG = random.Random(3)
VOCABULARY = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randint(2, 7))) for _ in range(400)]


def passage(n: int) -> list[str]:
    return [RNG.choice(VOCABULARY) for _ in range(n)]


def frame(spark, texts, first=0):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(first + i, t, "x", 1) for i, t in enumerate(texts)], DOCS)


def five_grams(text):
    found = re.findall(r"[a-z0-9]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} or ({tuple(found)} if found else set())


def test_shingles_equal_sets_of_five_words():
    texts = ["a b c d e f g", "a b c d e f g!", None, "", "One two", "one TWO", "a b c d e"]
    part = next(words.slices(texts))
    hashes, offsets = words.shingles(part, 5)
    got = [set(hashes[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
    for i, j in itertools.combinations(range(len(texts)), 2):
        assert len(got[i] & got[j]) == len(five_grams(texts[i]) & five_grams(texts[j]))


def near_copies_and_odd_texts():
    base = [passage(60) for _ in range(6)]
    texts = [" ".join(b) for b in base]
    for b in base:
        for cut in range(0, 12, 2):  # ever shorter copies form chains of links
            texts.append(" ".join(b[cut:]))
    return texts + [texts[0], texts[0].upper(), "", "", None, None, "one two", "One, two!", "z" * 5000, " ".join(passage(3000))]


def test_similar_documents_equal_all_pairs(spark):
    texts = near_copies_and_odd_texts()
    sets = [five_grams(t) for t in texts]
    pairs = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in pairs:
            group[i] = group[j] = min(group[i], group[j])
    links_of = [sum(i in p for p in pairs) for i in range(len(texts))]
    got = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.similar_documents(frame(spark, texts)).collect()}
    assert got == {i: (group[i], links_of[i]) for i in range(len(texts))}
    kept = ngram_join.without_near_copies(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "id", "cell"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in range(len(texts)) if group[i] == i)


def test_rows_that_repeat_an_id_count_once(spark):
    texts = [" ".join(passage(30)), "quite another text of seven words"]
    docs = frame(spark, [texts[0], texts[0], texts[1]])
    got = sorted(tuple(r) for r in ngram_join.similar_documents(docs.unionAll(docs)).collect())
    assert got == sorted(2 * [(0, 0, 1), (1, 0, 1), (2, 2, 0)])
    points = spark.createDataFrame(2 * [(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.0, 1.0], 1)], "vec_id long, embedding array<double>, label int")
    assert sorted(tuple(r) for r in vectors.similar_vectors(points).collect()) == sorted(2 * [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)])


def test_rows_without_an_id_leave_a_group_whole(spark):
    base = passage(60)
    text, near = " ".join(base), " ".join(base[2:])
    docs = spark.createDataFrame([(None, text), (None, text), (None, near), (4, text), (5, text), (6, near)], "doc_id long, text string")
    got = [tuple(r) for r in ngram_join.similar_documents(docs).collect()]
    assert sorted(got, key=str) == [(4, 4, 2), (5, 4, 2), (6, 4, 2)] + 3 * [(None, None, 0)]
    assert sorted((r.doc_id for r in ngram_join.without_near_copies(docs).collect()), key=str) == [4, None, None, None]


def test_large_cells_are_cut_into_blocks_without_losing_links(spark):
    n = 60
    members = spark.createDataFrame([(7, i, i % 3 > 0) for i in range(n)], "cell long, id long, home boolean")
    payload = spark.createDataFrame([(i, str(i), 1 + i % 2) for i in range(n)], "id long, content string, copies long")

    def near(contents, rows, columns):
        values = np.array([int(c) for c in contents])
        return abs(values[rows][:, None] - values[columns][None, :]) <= 2

    counted, edges = links.count_links(members, payload, near, block_rows=8)
    want = {i: sum(1 + j % 2 for j in range(n) if j != i and abs(i - j) <= 2) for i in range(n) if i % 3 > 0}
    assert {r.id: r.links for r in counted.collect() if r.links} == want
    assert {r.group_id for r in links.groups_of(edges).collect()} == {0}


def plain_search(pattern, text):
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for symbol in text:
        above, row = row, [0]
        for i, p in enumerate(pattern):
            row.append(min(above[i] + (p != symbol), above[i + 1] + 1, row[i] + 1))
        best = min(best, row[-1])
    return best


def test_edit_search_equals_the_table_method():
    for _ in range(300):
        pattern, text = ([RNG.randint(0, 3) for _ in range(RNG.randint(1, n))] for n in (9, 25))
        assert decontaminate.edit_search(decontaminate.symbol_masks(pattern), len(pattern), text)[0] == plain_search(pattern, text)


def test_benchmark_matches_find_edited_passages_only(spark):
    item, other = passage(40), passage(30)
    edited, spoiled = list(item), list(item)
    edited[7], edited[20] = "changed", "words"
    del edited[30]
    for i in range(0, 40, 4):
        spoiled[i] = f"new{i}"
    around = " ".join(passage(50))
    texts = [f"{around} {' '.join(item).upper()}. {around}", f"{' '.join(edited)} {around}", f"{around} {' '.join(spoiled)}", around, None, "", f"{' '.join(other)} {' '.join(item)}"]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, "two words"), (4, None)], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.edits, r.start_word, r.end_word) for r in decontaminate.benchmark_matches(frame(spark, texts), items).collect())
    assert got == [(0, 1, 0, 50, 90), (1, 1, 3, 0, 39), (6, 1, 0, 30, 70), (6, 2, 0, 0, 30)]
    assert [r.doc_id for r in decontaminate.without_benchmark(frame(spark, texts), items).orderBy("doc_id").collect()] == [2, 3, 4, 5]
    no_ids = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    assert [r.text for r in decontaminate.without_benchmark(no_ids, items).collect()] == texts[2:6]


def test_edited_item_at_the_very_start_is_found():
    item = passage(40)
    index = decontaminate.PieceIndex.of([1], [" ".join(item)], decontaminate.MAX_ERROR)
    for gone in range(5):
        text = " ".join(item[:gone] + item[gone + 1 :] + passage(20))
        assert [m[:3] for part in words.slices([text]) for m in index.matches(part)] == [(0, 0, 1)]


def test_words_of_scripts_without_spaces(spark):
    item, other = "水の沸点は何度ですか。答えは百度です。", "东西南北"
    texts = [f"前の文です。{item}次の文です。", f"他们走遍了{other}，最后回家", "关于天气的另一篇文章，没有任何问题", "It’s “two words”… here", "two", "words"]
    items = spark.createDataFrame([(1, item), (2, other), (3, "Two words!"), (4, "two words"), (5, "…")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.edits, r.start_word, r.end_word) for r in decontaminate.benchmark_matches(frame(spark, texts), items).collect())
    assert got == [(0, 1, 0, 5, 22), (1, 2, 0, 5, 9), (3, 3, 0, 2, 4), (3, 4, 0, 2, 4)]
    base = "".join(chr(0x4E00 + 7 * i) for i in range(60))
    assert [r.n_links for r in ngram_join.similar_documents(frame(spark, [base, base[2:], base[::-1]])).orderBy("doc_id").collect()] == [1, 1, 0]
    assert words.separated("l’été – größer") == "l été   größer"


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    return {"email": True, "card": 13 <= len(digits) <= 19 and personal_data.passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_pattern_spans_equal_plain_expressions():
    texts = ["".join(RNG.choice("a1.@-+ ()0b9_") for _ in range(45)) for _ in range(5000)]  # made-up, no real data
    texts += ["4111 1111 1111 1111 and +1 (212) 555-0123 x@y.example 10.0.0.255 10.0.0.256", ""]
    for text in texts:
        assert personal_data.pattern_spans(text) == [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if holds(k, m[0])]


def test_addresses_with_thousands_of_zeros():
    assert personal_data.pattern_spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]
    assert personal_data.pattern_spans("0" * 5000 + "256.1.1.1") == []


def test_personal_data_is_extended_and_masked(spark):
    texts = ["call (718) 555-0133 or mail a.b@c.example today", "nothing on 2024-05-06 at 10:30", None, "", "@" * 3000 + "1" * 3000]  # made-up numbers
    found = {r.doc_id: (r.base, r.spans) for r in personal_data.personal_spans(frame(spark, texts)).collect()}
    assert found[0] == ("email:28:41", "email:28:41,phone:5:19")
    assert [found[i] for i in (1, 2, 3, 4)] == [("", "")] * 4
    masked = {r.doc_id: r.text for r in personal_data.without_personal_data(frame(spark, texts)).collect()}
    assert masked == {0: "call [phone] or mail [email] today", **{i: texts[i] for i in (1, 2, 3, 4)}}


def test_numbers_are_found_wherever_they_stand():
    field, number, address = personal_data.ShapeField(), "(212) 555-0182", "jane.roe (at) mail.example.org"  # made-up numbers and addresses
    texts, wanted = [], []
    for n in range(140):
        texts.append(f"in 2024 {'so ' * (n // 3)}{'x' * (n % 3)} call {number} today")
        wanted.append([("phone", at := texts[-1].index(number), at + len(number))])
    for n in range(150, 300):
        texts.append("in 2024 " * (n // 2) + "so " * (n % 2) + f"write to {address} soon or call {number} today" + " in 2024" * 200)
        at, then = texts[-1].index(address), texts[-1].index(number)
        wanted.append([("email", at, at + len(address)), ("phone", then, then + len(number))])
    texts.append("Des +1 (826) 555-4081 190.137.223.2")
    wanted.append([("phone", 4, 21)])
    assert personal_data.shape_spans(texts, field) == wanted


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    from sentencepiece import SentencePieceProcessor

    texts = ["hello  world", " a ", "\n\n x", "日本語のテキスト。", "🎉 emoji 👩‍👩‍👧", "tab\there", "a" * 700, "<s> </s> café \x00", "", None, *(" ".join(passage(40)) for _ in range(20))]
    library = SentencePieceProcessor(model_file=pieces.default_model())
    for r in pieces.encoded_texts(frame(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        assert (r.piece_ids, r.n_pieces, r.decoded) == (library.encode(text), len(r.piece_ids), text)


def test_toxicity_on_held_out_documents(spark, data_root):
    rows = queries.document_toxicity(spark, f"{data_root}/sf0.1").join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert len(rows) > 500 and (rows.predicted == rows.toxic).mean() > 0.97
    assert rows.score.between(0, 1).all()


def test_nearest_examples_equal_a_full_search():
    texts = [" ".join(["the"] * (i % 3) + passage(12) + ["bad", "vile", "foul"][: i % 4]) for i in range(600)]  # made-up marks of a class
    model = toxicity.indexed(toxicity.list_examples(pd.DataFrame({"id": [str(i) for i in range(600)], "text": texts, "label": [int(i % 4 > 0) for i in range(600)]})))
    seen = toxicity.seen_parts(model.keys)
    assert (model.row >= 0).any() and (model.row < 0).any()  # common and rare terms are both searched
    vectors = np.zeros((600, len(model.keys)))
    for part in words.slices(texts):
        for i, at, weight in model.vectors(part, seen):
            vectors[part.first + i, at] = weight
    some = [*range(0, 600, 7)]
    found = model.nearest([(np.flatnonzero(v), v[np.flatnonzero(v)]) for v in vectors[some]])
    for i, (rows, cosines) in zip(some, found):
        every = vectors[[int(n) for n in model.ids]] @ vectors[i]
        np.testing.assert_allclose(cosines, np.sort(every[every > 0])[::-1][: toxicity.NEIGHBOURS], atol=2e-5)
        np.testing.assert_allclose(every[rows], cosines, atol=2e-5)


def test_every_text_with_a_known_word_has_evidence(spark):
    """Made-up texts without any word that marks a label."""
    docs = frame(spark, ["one quiet morning by the sea", "another evening in town", "sea", "unheard", "", None])
    labels = spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, labels).collect()}
    assert [got[i].evidence for i in range(6)] == [["0"], ["1"], ["0"], [], [], []]
    assert got[0].score < 0.5 < got[1].score and got[3].score == got[4].score == got[5].score


def test_quality_on_held_out_documents(spark, data_root):
    rows = queries.document_quality(spark, f"{data_root}/sf0.1").join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert len(rows) > 1000 and (rows.predicted == rows.quality).mean() > 0.97


def test_similar_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(scale=0.12, size=8)).tolist(), int(i % 2)) for i in range(240)]
    rows += [(300, rows[0][1], 0), (301, rows[0][1], None), (302, [0.0] * 8, 0), (303, None, 0), (304, [float("nan")] * 8, 0), (305, [None] * 8, 0), (306, [x * 3 for x in rows[0][1]], 0), (307, [1.0], 0), (308, [], 0)]
    sound = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and (i < 302 or i in (306, 307))}
    label = {r[0]: r[2] for r in rows}
    pairs = [(i, j) for i, j in itertools.combinations(sound, 2) if label[i] == label[j] and len(sound[i]) == len(sound[j]) and sound[i] @ sound[j] >= 0.93]
    group = {r[0]: r[0] for r in rows}
    for _ in rows:
        for i, j in pairs:
            group[i] = group[j] = min(group[i], group[j])
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.similar_vectors(df).collect()}
    assert got == {i: (sum(i in p for p in pairs), group[i], group[i] == i) for i in group}


def test_pivot_cells_lose_no_pair(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(300, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    units = spark.createDataFrame([(i, 1, p.tolist()) for i, p in enumerate(points)], "id long, label int, vector array<double>")
    reach = float(np.sqrt(2 - 2 * 0.93))
    placed = vectors.in_cells(units, {(1, 3): points[:15]}, reach).toPandas()
    home = placed[placed.home].set_index("id").cell
    inside = set(zip(placed.cell, placed.id))
    assert len(home) == 300 and len(placed) < 300 * 15
    assert all((home[i], j) in inside for i, j in zip(*np.nonzero(points @ points.T >= 0.93)))


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    texts = [" ".join(passage(RNG.randint(1, 80))) for _ in range(900)] + ["the same text"] * 40 + [None, ""]
    rows = sharding.sharded(frame(spark, texts), shards=4).toPandas()
    assert sorted(rows.doc_id) == list(range(len(texts)))
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() - sizes.min() <= 2 * rows["size"].max()
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in rows.groupby("shard"))
    assert rows.groupby("text_crc32").shard.nunique().max() == 1
    assert rows[rows.doc_id >= len(texts) - 2][["size", "text_crc32"]].to_numpy().tolist() == [[1, 0], [1, 0]]
    hot = sharding.sharded(frame(spark, ["hot text"] * 400 + texts[:50]), shards=4).toPandas().groupby("shard")["size"].sum()
    assert hot.max() < 1.2 * hot.mean()


def test_replies_follow_their_originals_without_quotes(spark):
    rows = [
        (1, 0, "user", "Hello there\nhow are you?"),
        (1, 1, "assistant", "> how are you?\nFine."),
        (1, 2, "user", "Something else"),
        (1, 3, "user", ">> How are  you\n> Fine.\nGreat"),
        (1, 4, "user", "> nobody wrote this\nOk"),
        (2, 0, None, None),
        (None, None, "user", "lost"),
    ]  # made-up turns
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = [(r.conv_id, r.position, r.turn, r.text, r.reply_to, r.thread) for r in quotes.reply_ordered(df).orderBy("conv_id", "position").collect()]
    assert got == [
        (None, 0, None, "lost", None, None),
        (1, 0, 0, "Hello there\nhow are you?", None, 0),
        (1, 1, 1, "Fine.", 0, 0),
        (1, 2, 3, "Great", 1, 0),
        (1, 3, 2, "Something else", None, 2),
        (1, 4, 4, "> nobody wrote this\nOk", None, 4),
        (2, 0, 0, "", None, 0),
    ]


def test_lines_that_nobody_else_wrote_stay(spark):
    """Made-up turns with code prompts, words of others and a real quote among them."""
    rows = [
        (1, 0, "user", "How do I print one?\nThanks"),
        (1, 1, "assistant", "> How do I print one?\n>\nLike this:\n>>> print(1)\n> Simple is better."),
        (1, 2, "user", "> Words of a book\r\n\r\nI like it"),
    ]
    got = quotes.reply_ordered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("turn").collect()
    assert [(r.text, r.reply_to, r.n_quoted) for r in got] == [
        ("How do I print one?\nThanks", None, 0),
        ("Like this:\n>>> print(1)\n> Simple is better.", 0, 1),
        ("> Words of a book\n\nI like it", None, 0),
    ]


def test_replies_go_to_the_latest_writer_of_a_common_line(spark):
    """A made-up long conversation in which most turns write or quote the same line."""
    rng, last, rows, want = np.random.default_rng(4), {}, [], {}
    for turn in range(9000):
        line, quoted = (f"line {n}" if n > 5 else "Ok" for n in rng.integers(0, 10, 2))
        rows.append((1, turn, "user", f"> {quoted}\n{line}"))
        want[turn] = last.get(quoted)
        last[line] = turn
    got = quotes.reply_ordered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.turn: r.reply_to for r in got.collect()} == want


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
<header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p>First <b>bold</b> part,<br>next&nbsp;line.<p>Second part. <a href="x">A link</a> in it.<div class="ad">Buy this now.</div>
<!-- hidden <p>no</p> --><p>Last part.</p><section id="comments"><p>First reader! This is a long comment. It has sentences.</p></section></article>
<aside>Elsewhere</aside><form><label>Mail</label><input></form><footer>&copy; 2024</footer></body></html>"""


def test_main_text_of_pages():
    assert main_text.main_text(PAGE) == "A & B First bold part, next line. Second part. A link in it. Last part."
    plain = "<div><p>" + "A sentence of the story goes here, long enough to count. " * 6 + "</p></div><div><a href=1>More</a> <a href=2>Links</a></div>"
    assert main_text.main_text(plain) == ("A sentence of the story goes here, long enough to count. " * 6).strip()
    for html in (None, "", "<", "<p", "<!--", "<script>", '<a href="', "</p></div>", "<nav>only a menu</nav>"):
        assert main_text.main_text(html) in ("", "<")


def test_marks_end_with_their_element():
    body = "A sentence of the story goes here, long enough to count. " * 3
    story = f"<p>{body}</p><p>{body}</p>"
    whole = " ".join([body.strip()] * 2)
    for aside in (
        '<span class="byline">By X</span>',
        '<span class="byline">By <span>X</span> <b>Y</b></span>',
        '<div><a class="share" href="1">Share <img class="social"></a></div>',
        '<p><span class="byline">By X',
        "<nav><ul>" + "<li><p>Entry" * 100 + "</ul></nav>",
        "<nav>" + "<div>" * 200 + "Menu</nav>",
    ):
        assert main_text.main_text(f"<article>{aside}{story}</article>") == whole, aside
    assert main_text.main_text(f'<article><p><span class="byline">By <span>X</span> of Y</span>{body}</p></article>') == body.strip()


def test_no_page_form_loses_its_article():
    body = "A sentence of the story goes here, long enough to count. " * 6
    story, whole = f"<article><p>{body}</p></article>", body.strip()
    for page in (
        f'<div class="wrapper has-sidebar">{story}</div>',
        f'<div class="sidebar-layout">{story}</div>',
        f'<svg class="i"/>{story}',
        f"<video-player>{story}</video-player>",
        f'{story}<section class="comments"><article><p>{body}</p></article></section>',
    ):
        assert main_text.main_text(page) == whole, page[:40]
    assert main_text.main_text(f'<article><h1 class="entry-header">Title</h1><p>{body}</p><figure><figcaption>A view.</figcaption></figure></article>') == f"Title {whole} A view."
    assert main_text.main_text(f'<article><p>{body}</p><section id="related-work"><p>{body}</p></section></article>') == f"{whole} {whole}"


def test_long_pages_take_little_time():
    parts = [f"<div><p>{'Some words of a story. ' * (i % 9)}x</p></div>" for i in range(20_000)]
    began = time.process_time()
    assert main_text.main_text("<div>" + "".join(parts) + "</div>")
    assert time.process_time() - began < 10


def test_cut_is_the_cheapest_of_all():
    for _ in range(200):
        n = RNG.randint(1, 6)
        capacities = [(RNG.randint(0, 9), RNG.randint(0, 9)) for _ in range(n)]
        edges = [(a, b, RNG.randint(1, 5)) for a, b in itertools.combinations(range(n), 2) if RNG.random() < 0.5]

        def price(side, capacities=capacities, edges=edges):
            return sum(c[1] if s else c[0] for s, c in zip(side, capacities)) + sum(w for a, b, w in edges if side[a] != side[b])

        assert price(main_text.content_side(capacities, edges)) == min(map(price, itertools.product([False, True], repeat=n)))


def test_empty_tables_give_empty_results(spark):
    docs, labels = frame(spark, ["x"]).limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    empty = [
        ngram_join.similar_documents(docs),
        decontaminate.benchmark_matches(docs, items),
        personal_data.personal_spans(docs),
        pieces.encoded_texts(docs),
        sharding.sharded(docs),
        toxicity.with_toxicity(docs, labels),
        quality.with_quality(docs, labels),
        vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
        quotes.reply_ordered(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
    ]
    assert [df.count() for df in empty] == [0] * len(empty)
    scored = quality.with_quality(toxicity.with_toxicity(frame(spark, ["some text", None]), labels), labels).select("toxicity.score", "quality_score").collect()
    assert all(r.score == 0 and r.quality_score == 0.5 for r in scored)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pipeline_keeps_clean_documents(spark, data_root, folder):
    import corpus_pipeline

    path = os.path.join(data_root, folder)
    docs = start = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, path)
        assert docs.columns == start.columns and 0 < docs.count() <= before.count()
    assert docs.count() > 0.75 * start.count()
    assert corpus_pipeline.run(spark, path).where(F.size("piece_ids") != F.col("n_pieces")).count() == 0
