"""Token alignments against whole texts encoded by the libraries and counted in plain Python."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfcast.llm import alignment
from shelfcast.llm.packing import pack, unpack
from shelfcast.llm.pieces import BYTE_SIGNS


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    where = os.environ["TOKENIZER_DIR"]
    return os.path.join(where, "byte_bpe_50k.json"), os.path.join(where, "piece_bpe_32k.model")


def plain(rows: list[tuple], paths: tuple[str, str]) -> list[tuple]:
    a_side, b_side = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a_side.encode_special_tokens = True
    byte = {s: i for i, s in enumerate(BYTE_SIGNS)}
    found, pairs = [], Counter()
    for doc_id, text in rows:
        raw = b" " + (text or "").encode()
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_side.encode(text or "")
        a_raw = [bytes(byte[c] for c in a_side.id_to_token(i)) for i in a]
        b_raw = [bytes([i - 3]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups = []
        if text and b"".join(a_raw) == raw == b"".join(b_raw):
            a_at = b_at = i = j = 0
            left, right = [], []
            while i < len(a) or j < len(b):
                if a_at <= b_at:
                    left.append(a[i])
                    a_at, i = a_at + len(a_raw[i]), i + 1
                else:
                    right.append(b[j])
                    b_at, j = b_at + len(b_raw[j]), j + 1
                if a_at == b_at:
                    groups.append((left, right))
                    left, right = [], []
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        pairs.update(links.keys())
        found.append((doc_id, a if groups else [], b if groups else [], groups, links))
    highest = defaultdict(int)
    for (x, _), n in pairs.items():
        highest[x] = max(highest[x], n)
    out = []
    for doc_id, a, b, groups, links in found:
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        best = sum(n for p, n in links.items() if pairs[p] == highest[p[0]])
        total = sum(n * pairs[p] for p, n in links.items())
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        out.append((doc_id, len(a), len(b), len(groups), sum(links.values()), digest, best, total))
    return out


ODD_SPACES = [
    " a  b ", "a\n\n  b\t c \r\n d", "café au lait   x  y", "　 a   b", "a▁b", "it's we'll  'd 12 345!! ??", "\x00 a\x1c b\x85 c",
    "<s> </s> <unk> <0x0A> <|endoftext|>", "日本語 の text \U0001f44d\U0001f3fd !", "    ", "x", " ", "tab\tand space\t ", "ﬁne ½",
]


def test_alignments_equal_plain_python(spark, docs, paths):
    rows = [(r.doc_id, r.text) for r in docs.collect()] + [(100 + i, t) for i, t in enumerate(ODD_SPACES)] + [(100, ODD_SPACES[0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, part string").repartition(4)
    assert sorted(map(tuple, alignment.align_tokens(frame, *paths).collect())) == sorted(plain(rows, paths))


def test_runs_merged_in_levels_equal_one_sum(spark):
    """Three levels of merges for 300 made-up runs."""
    runs, want = [], Counter()
    for block in range(300):
        pairs = sorted({(block * i * i) % 97 for i in range(20)})
        want.update(pairs)
        runs.append((0, block, *(bytearray(pack(np.array(x))) for x in ([b - a for a, b in zip([0, *pairs], pairs)], [1] * len(pairs)))))
    frame = spark.createDataFrame(runs, "part int, block long, pairs binary, holders binary")
    (row,) = alignment.count_pairs(frame, 300 * alignment.FAN_IN, 10).collect()
    pairs, counts, best = np.cumsum(unpack(row.pairs)).tolist(), unpack(row.holders).tolist(), unpack(row.best).tolist()
    assert dict(zip(pairs, counts, strict=True)) == want
    for pair, mark in zip(pairs, best, strict=True):
        assert mark == (want[pair] == max(n for p, n in want.items() if p // 10 == pair // 10))


def test_empty_table(empty, paths):
    assert alignment.align_tokens(empty, *paths).collect() == []
