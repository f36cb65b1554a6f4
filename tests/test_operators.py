"""Custom operators against brute-force versions on made-up rows, hot keys included."""

import datetime as dt
import random

from pyspark.sql import functions as F

from leadlake.operators.asof import asof_last
from leadlake.operators import components
from leadlake.operators.components import connected_groups
from leadlake.operators.ranking import running_count


def test_asof_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(7)
    t0 = dt.datetime(2026, 1, 1)
    keys = [1] * 300 + [2, 3, 4, 5, None] * 20
    left = [(i, k, t0 + dt.timedelta(minutes=rng.randrange(0, 5000))) for i, k in enumerate(keys)]
    right = [(j, rng.choice([1, 1, 1, 2, 3, None]), t0 + dt.timedelta(minutes=rng.randrange(0, 5000)), f"v{j}") for j in range(400)]
    right += [(1000 + j, 1, t0 + dt.timedelta(minutes=100), f"tie{j}") for j in range(3)]
    ldf = spark.createDataFrame(left, "lid long, k long, t timestamp_ntz")
    rdf = spark.createDataFrame(right, "rid long, k long, rt timestamp_ntz, v string")
    got = {r["lid"]: r["r_v"] for r in asof_last(ldf, rdf, ["k"], "t", "rt", "rid", ["v"], bucket_seconds=1800, prefix="r_").collect()}
    want = {}
    for lid, k, t in left:
        cands = [(rt, rid, v) for rid, rk, rt, v in right if k is not None and rk == k and rt <= t]
        want[lid] = max(cands)[2] if cands else None
    assert got == want


def test_running_count_matches_prefix_sum(spark):
    rng = random.Random(3)
    t0 = dt.datetime(2026, 1, 1)
    rows = [(i, t0 + dt.timedelta(seconds=rng.randrange(0, 50)), rng.random() < 0.3) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, t timestamp_ntz, flag boolean")
    got = {r["id"]: r["n"] for r in running_count(df, ["t", "id"], "flag", "n", partitions=7).collect()}
    total, want = 0, {}
    for i, _t, f in sorted(rows, key=lambda r: (r[1], r[0])):
        total += int(f)
        want[i] = total
    assert got == want


def test_connected_groups_match_union_find(spark):
    rng = random.Random(11)
    edges = [(f"n{rng.randrange(60):02d}", f"k{rng.randrange(45)}") for _ in range(70)]
    edges += [(f"n{i:02d}", "hot") for i in range(60, 90)]  # one key shared by many records
    edges += [("solo", None)]
    got = {r["node"]: (r["group_id"], r["group_size"]) for r in connected_groups(spark.createDataFrame(edges, "node string, key string")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        if k is not None:
            find(n)
            by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(ms), len(ms)) for ms in groups.values() for n in ms}
    assert got == want


def test_long_chains_end_in_few_rounds(spark, monkeypatch):
    rounds, lower = [], components._lower_labels
    monkeypatch.setattr(components, "_lower_labels", lambda *args, **options: rounds.append(1) or lower(*args, **options))
    order = random.Random(1).sample(range(600), 600)
    edges = [(i, i + 5000 + step) for i in range(300) for step in (0, 1)]  # records 0 to 299 in order
    edges += [(1000 + order[i], i + 9000 + step) for i in range(600) for step in (0, 1)]  # and 600 others out of order
    got = connected_groups(spark.createDataFrame(edges, "node long, key long"))
    assert {tuple(r) for r in got.select("group_id", "group_size").distinct().collect()} == {(0, 300), (1000, 600)}
    assert len(rounds) <= 14


def test_asof_compares_ties_of_equal_times(spark):
    rows = spark.createDataFrame([(1, 1, "2026-01-01 10:00:00"), (2, 1, "2026-01-01 10:00:00"), (3, 1, "2026-01-01 09:00:00")], "id long, k int, t string").withColumn("t", F.col("t").cast("timestamp_ntz"))

    def found(**options):
        return {r.id: r.r_id for r in asof_last(rows, rows.where("id != 1"), ["k"], "t", "t", "id", ["id"], prefix="r_", **options).collect()}

    assert found() == {1: 2, 2: 2, 3: 3}
    assert found(left_tie="id") == {1: 3, 2: 2, 3: 3}
