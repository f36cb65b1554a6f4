"""Packing of made-up texts: every id once, in place, without padding, at near equal cost."""

import collections
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from leadlake.llm import packing


def test_pieces_give_back_all_ids(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 5000)
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["tokens", "of", "Größe", "語", "12345", "\n\n"]) for _ in range(rng.randint(0, 900))) for _ in range(60)]
    texts += [None, "", "a <|endoftext|> b", " " * 1_200_000 + "x", "same", "same"]
    rows = [(None if i == 3 else i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, offset int").repartition(3)
    plain = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.packed_documents(docs).collect()
    found, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in pieces:
        found[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text, *_ in rows:
        own = sorted(found.pop(doc_id), key=lambda r: r.start)
        assert [i for r in own for i in r.ids] == plain.encode(text or "", add_special_tokens=False).ids + [0]
        ends = np.cumsum([len(r.ids) for r in own]).tolist()
        assert [r.start for r in own] == [0, *ends[:-1]] and {r.doc_tokens for r in own} == {ends[-1]}
    assert not found
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        ends = np.cumsum([len(r.ids) for r in own]).tolist()
        assert [r.offset for r in own] == [0, *ends[:-1]]
        assert ends[-1] <= 1024 and ends[-1] & (ends[-1] - 1) == 0


def test_costs_are_near_equal_with_at_most_one_cut_a_sequence():
    sizes = np.random.default_rng(4).integers(1, 700, 3000)
    pieces = packing.assignments(sizes)
    cost = np.bincount(pieces[:, 3], packing.attention_cost(pieces[:, 2].astype(float)))
    full = np.bincount(pieces[:, 3], pieces[:, 2]) == 1024
    assert cost[full].max() < 1.02 * cost[full].min()
    assert len(pieces) < len(sizes) + len(full)


@pytest.mark.parametrize("sizes", [[1], [1024], [1025], [2048, 1], [1] * 3000, [5000, 3, 1023, 1023, 1023]])
def test_every_token_has_one_place(sizes):
    pieces = packing.assignments(np.array(sizes))
    assert np.bincount(pieces[:, 0], pieces[:, 2]).tolist() == sizes
    used = {(s, o + i) for _, _, n, s, o in pieces.tolist() for i in range(n)}
    assert len(used) == sum(sizes)


def test_no_documents(spark):
    assert packing.packed_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_check_sum_of_ids(spark):
    import zlib

    got = spark.createDataFrame([([1, 70000],), ([],)], "ids array<int>").select(packing.ids_crc32("ids")).collect()
    assert [r[0] for r in got] == [zlib.crc32(b"\1\0\0\0\x70\x11\1\0"), 0]
