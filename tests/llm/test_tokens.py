"""Token ids against the tokenizers library, and exact round trips."""

from __future__ import annotations

import hashlib
import random
import uuid

import numpy as np
import pytest

from shelfcast.llm import bpe, token_files
from shelfcast.session import work_dir


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(bpe.default_vocabulary())


def expected(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_codes_equal_the_library(docs, tokenizer):
    rows = bpe.encode(docs, bpe.default_vocabulary()).collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = expected(tokenizer, row.text)
        assert row.token_ids == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_digests(docs, tokenizer):
    for row in bpe.encode_digests(docs, bpe.default_vocabulary()).collect():
        ids = expected(tokenizer, row.text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


@pytest.mark.parametrize("maker", [bpe.WordEncoder, token_files.LibraryWords])
def test_random_words(maker, tokenizer):
    chosen = random.Random(1)
    signs = [chr(c) for c in [*range(33, 127), *range(161, 400)]]
    words = ["".join(chosen.choices(signs, k=chosen.randint(1, 80))) for _ in range(500)] + ["ab" * 200]
    ids, counts = maker(bpe.default_vocabulary())(words)
    for word, part in zip(words, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert part.tolist() == expected(tokenizer, word)


def test_token_files_round_trip(spark, docs, tokenizer):
    path = f"{work_dir(spark)}/{uuid.uuid4().hex}"
    token_files.write_token_files(docs.union(docs.where("doc_id = 3")), bpe.default_vocabulary(), path)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert [r.id for r in rows] == sorted([*texts, 3])
    start = 0
    for row in rows:
        assert row.start == start
        assert np.frombuffer(row.token_ids, "<u4").tolist() == [*expected(tokenizer, texts[row.id]), token_files.END_ID]
        start += row.n_tokens


def test_blocks_of_large_values():
    values = np.array([0, 255, 256, 65_535, 65_536, 1 << 24, 5], np.uint32)
    assert (token_files.unpack(*token_files.pack(values), len(values)) == values).all()


def test_empty_table(spark, empty):
    assert bpe.encode(empty, bpe.default_vocabulary()).count() == 0
    path = f"{work_dir(spark)}/{uuid.uuid4().hex}"
    token_files.write_token_files(empty, bpe.default_vocabulary(), path)
    assert token_files.read_token_files(spark, path).count() == 0
