"""Groups of linked keys, and master ids of songs."""

from __future__ import annotations

import random

from starloom.operators.graph import linked_groups
from starloom.plans.masters import song_master_ids
from tests.rows import catalog_rows, song


def _groups(keys, linked):
    """Smallest reachable key and group size by plain union of sets."""
    group = {k: {k} for k in keys}
    for a in keys:
        for b in keys:
            if group[a] is not group[b] and linked(a, b):
                group[a] |= group[b]
                for k in group[b]:
                    group[k] = group[a]
    return {k: (min(g), len(g)) for k, g in group.items()}


def test_long_chains_and_hubs_form_one_group_each(spark):
    order = random.Random(1).sample(range(300), 300)
    chain = list(zip(order, order[1:]))
    hub = [(1000, n) for n in range(1001, 1400)]
    got = dict(map(tuple, linked_groups(spark.createDataFrame([*chain, *hub, (5000, 5000)], "a long, b long")).collect()))
    assert got == {**{n: 0 for n in range(300)}, **{n: 1000 for n in range(1000, 1400)}, 5000: 5000}
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_master_ids_equal_a_comparison_of_all_records(spark):
    rng = random.Random(4)
    titles = ["One", " oNE ", "Two", None, ""]
    lengths = [5.0, 9.999998, 10.0, 15.0, 15.000004, 20.1, 31.0, 36.00001, float("nan"), None, *(rng.uniform(0, 90) for _ in range(30))]
    rows = [(f"S{rng.randrange(70):02}", rng.choice(titles), rng.choice(["Art", "ART", "B"]), rng.choice(lengths))
            for _ in range(120)]
    records = {}
    for i, title, artist, length in rows:
        records.setdefault(i, []).append((title, artist, length))

    def same(x, y):
        return (None not in (*x, *y) and x[0].strip(" ").lower() == y[0].strip(" ").lower()
                and x[1].lower() == y[1].lower() and round(abs(x[2] - y[2]), 5) <= 5)

    want = _groups(sorted(records), lambda a, b: any(same(x, y) for x in records[a] for y in records[b]))
    got = song_master_ids(catalog_rows(spark, *[song(i, t, "A", a, d) for i, t, a, d in [*rows, *rows[:9]]])).collect()
    assert {r.song_id: (r.master_id, r.ids) for r in got} == want and len(got) == len(want)
    edges = catalog_rows(spark, song("A", "T", "A", "X", 4.999999), song("B", "T", "A", "X", 10.0), song("C", "T", "A", "X", 15.1))
    assert sorted(map(tuple, song_master_ids(edges).collect())) == [("A", "A", 2), ("B", "A", 2), ("C", "C", 1)]
