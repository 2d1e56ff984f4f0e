"""Vector codes against a plain loop over all entries."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.vector_codes import SplitTree, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, extra string"


def plain(rows: list[tuple]) -> tuple[dict, str]:
    """The same codes by comparing every part with every entry; rows are (vec_id, vector, label)."""
    good = sorted(r[:3] for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1]))
    whole = [[math.floor(4096 * float(np.float32(x))) for x in v] for _, v, _ in good]
    width = len(whole[0]) // 8
    parts = [[v[p * width : (p + 1) * width] for p in range(8)] for v in whole]
    books = [[list(v[p]) for v in parts[:16]] for p in range(8)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(6):
        for p in range(8):
            members = {}
            for v in parts:
                members.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            for i, group in members.items():
                books[p][i] = [sum(c) // len(group) for c in zip(*group)]
    out, labels = {}, {}
    for (vec_id, _, label), v in zip(good, parts):
        found = [nearest(v[p], books[p]) for p in range(8)]
        out[vec_id] = ["".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found), label]
        labels[label] = labels.get(label, 0) + out[vec_id][1]
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    return {k: (code, error, labels[label]) for k, (code, error, label) in out.items()}, digest


def made_up_rows(count: int) -> list[tuple]:
    chosen = random.Random(5)
    rows = []
    for i in range(count):
        vector = [round(chosen.gauss(0, 0.2), 2) for _ in range(16)]
        rows.append((i * 3, vector, chosen.choice([1, 1, 2, None]), "x", "y"))
    same = rows[3][1]
    odd = [None, [None] * 16, [float("nan")] + [0.1] * 15, [float("inf")] * 16]
    return rows + [(1000 + i, same, 1, "x", "y") for i in range(5)] + [(2000 + i, v, 1, "x", "y") for i, v in enumerate(odd)]


def test_codes_equal_those_of_a_plain_loop(spark):
    rows = made_up_rows(300)
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    want, digest = plain(rows)
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in got} == want
    assert len(got) == len(want) and {r.codebooks_sha256 for r in got} == {digest}


def test_fewer_vectors_than_entries_repeated_rows_and_no_rows(spark):
    few = [(7, [0.5] * 16, None, "x", "y"), (7, [0.5] * 16, None, "x", "y"), (2, [-0.5] * 16, 1, "x", "y")]
    got = compress_vectors(spark.createDataFrame(few, SCHEMA)).orderBy("vec_id").collect()
    assert [(r.vec_id, r.code, r.error) for r in got] == [(2, "00" * 8, 0), (7, "01" * 8, 0), (7, "01" * 8, 0)]
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_odd_lengths_and_huge_components_have_codes(spark):
    rows = [(1, [0.5] * 9, 1, "x", "y"), (2, [], 1, "x", "y"), (3, [3e38] * 9, 1, "x", "y"), (4, [-3e38], 1, "x", "y")]
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.vec_id for r in got) == [1, 2, 3, 4] and all(r.error == 0 for r in got)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-4, 4)] * 2), min_size=1, max_size=40),
    st.lists(st.tuples(*[st.integers(-6, 6)] * 2), min_size=1, max_size=30),
)
def test_tree_finds_the_lowest_of_the_nearest_entries(entries, points):
    """A small grid has many equal distances."""
    entries, points = np.array(entries) * 2**25, np.array(points) * 2**25
    which, best = SplitTree.build(entries).nearest(points)
    every = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (which == every.argmin(axis=1)).all() and (best == every.min(axis=1)).all()
