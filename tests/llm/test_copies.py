"""Near copies, fingerprints and vector links against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import fingerprints, near_copies, vectors


def bag(text, weighted):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    grams = [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []
    return Counter(grams) if weighted else Counter(set(grams))


def classes(nodes, links):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


@pytest.mark.parametrize(("operator", "weighted"), [(near_copies.near_copies, True), (fingerprints.similar_documents, False)])
def test_classes_equal_brute_force(docs, operator, weighted):
    bags = {r.doc_id: bag(r.text, weighted) for r in docs.collect()}
    links = [(a, b) for a, b in combinations(bags, 2) if (bags[a] | bags[b]) and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total()]
    assert (43, 44) in [tuple(sorted(p)) for p in links]
    assert {r.id: r.class_id for r in operator(docs).collect()} == classes(bags, links)


def test_classes_of_a_group_around_the_threshold(spark):
    """Made-up texts: copies of one text with some words replaced, added or left out, so that many pairs lie near 0.8."""
    chosen = Random(4)
    words = [f"w{i}" for i in range(120)]
    rows = []
    for number in range(150):
        copy = list(words)
        for place in chosen.sample(range(120), chosen.choice([1, 2, 3, 4, 6])):
            copy[place] = chosen.choice(["", "new", "new", f"x{number}", "one more"])
        rows.append((number, " ".join(copy)))
    bags = {number: bag(text, True) for number, text in rows}
    links = [(a, b) for a, b in combinations(bags, 2) if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total()]
    expected = classes(bags, links)
    assert len(set(expected.values())) > 10
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.id: r.class_id for r in found.collect()} == expected


def test_one_document_of_each_class_stays(docs):
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} == {44, 45}


def test_repeated_rows_and_missing_ids(spark):
    """Made-up texts, some loaded several times and some without an id."""
    rows = [(1, "one text loaded again")] * 3 + [(2, "one text loaded again"), (3, "another"), (None, "no id"), (None, "no id either"), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = Counter([(1, rows[0][1]), (3, "another"), (None, "no id"), (None, "no id either"), (4, None)])
    assert Counter(map(tuple, near_copies.without_near_copies(docs).collect())) == expected
    found = near_copies.classes_of_rows(docs).collect()
    assert len(found) == len(rows)
    assert Counter(r.doc_id for r in found if r.kept) == Counter(i for i, _ in expected.elements())


def test_long_texts_without_common_words_have_different_fingerprints():
    texts = [" ".join(f"{name}{i}" for i in range(60_000)) for name in "ab"]
    one, other = fingerprints.fingerprints(pa.array(texts))
    assert (one == other).mean() < 0.05


def test_signatures_estimate_weighted_similarity():
    random = np.random.default_rng(0)
    shared = random.integers(1, 1 << 62, 300).astype(np.uint64)
    one = np.concatenate([np.repeat(shared, 3), random.integers(1, 1 << 62, 100).astype(np.uint64)])
    other = np.concatenate([np.repeat(shared, 2), random.integers(1, 1 << 62, 100).astype(np.uint64)])
    found = near_copies.bag_signatures(np.concatenate([one, other]), np.array([0, len(one), len(one) + len(other)]), 2048)
    assert abs((found[0] == found[1]).mean() - 600 / 1100) < 0.05


def test_edited_fingerprints(docs):
    rows = {r.doc_id: r for r in fingerprints.compare_edited(docs).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    order = sorted(texts)
    assert sorted(rows) == order
    for number, after in zip(order, [*order[1:], order[0]], strict=True):
        text, cut = texts[number], len(texts[number]) // 4
        edited = text[: len(text) - cut] + texts[after][:cut]
        assert rows[number].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[number].n_chars == len(text)
    assert rows[43].fingerprint == rows[44].fingerprint
    assert rows[43].near_next == 1.0
    assert rows[30].near_edited > 0.3 > rows[30].near_next


@pytest.mark.parametrize("ids", ["large", "close", "missing"])
def test_edited_fingerprints_lose_no_row(spark, ids):
    """Ids beyond 2**53, ids that are equal as doubles, and rows without an id."""
    chosen = Random(4)
    numbers = {"large": [chosen.getrandbits(62) for _ in range(2000)], "close": [2**60 + i for i in range(300)], "missing": [None, None, 7, -3]}[ids]
    docs = spark.createDataFrame([(n, f"text {i}") for i, n in enumerate(numbers)], "doc_id long, text string").repartition(5)
    found = fingerprints.compare_edited(docs).collect()
    assert Counter(r.doc_id for r in found) == Counter(numbers)
    order = sorted(((n is not None, n or 0, f"text {i}") for i, n in enumerate(numbers)))
    texts = [t for _, _, t in order]
    want = Counter(hashlib.sha256((t[: len(t) - len(t) // 4] + after[: len(t) // 4]).encode()).hexdigest() for t, after in zip(texts, [*texts[1:], texts[0]], strict=True))
    assert Counter(r.edited_sha256 for r in found) == want


def test_vector_links(spark):
    random = np.random.default_rng(1)
    centre = random.normal(size=32)
    rows = [(i, [float(x) for x in centre + random.normal(size=32) * (0.1 if i < 60 else 5)], i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, None, 0), (202, [0.0] * 32, 0), (203, [float("nan")] * 32, 0), (204, rows[0][1], None), (205, [1.0, None], 1)]
    found = {r.vec_id: r for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    usable = {i: np.float32(v).astype(float) for i, v, label in rows if label is not None and i not in (201, 202, 203, 205)}
    label = {r[0]: r[2] for r in rows}
    cosine = lambda a, b: usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b])
    links = [(a, b) for a, b in combinations(usable, 2) if label[a] == label[b] and cosine(a, b) >= 0.98]
    counts = Counter(n for pair in links for n in pair)
    assert len(found) == len(rows)
    assert sum(r.n_links for r in found.values()) >= 0.95 * counts.total() > 0
    assert all(found[n].n_links <= counts[n] for n in found)
    assert {n: r.component_id for n, r in found.items()} == classes([r[0] for r in rows], links)


def test_empty_tables(spark, empty):
    assert near_copies.near_copies(empty).count() == 0
    assert fingerprints.compare_edited(empty).count() == 0
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
