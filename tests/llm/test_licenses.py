"""License wording against plain searches. The texts are made up for the tests."""

from __future__ import annotations

import re

import pytest

from shelfcast.llm.license_templates import TEMPLATES, Template
from shelfcast.llm.licenses import MARKUP, Automaton, document_licenses, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def plain(text: str | None) -> tuple:
    """Places of the three phrases, by looking at every word."""
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def original(template: Template) -> str:
    """The wording with every region in its original form."""
    tag = lambda m: re.search(r'original="(.*?)"', m.group(), re.DOTALL).group(1) if m.group(1).startswith("var") else " "
    return MARKUP.sub(tag, template.wording)


def mandatory_words(template: Template) -> list[str]:
    """The words outside all regions."""
    wording, cut = re.sub("<<var;.*?>>", " ", template.wording, flags=re.DOTALL), 1
    while cut:
        wording, cut = re.subn("<<beginOptional>>((?!<<beginOptional>>).)*?<<endOptional>>", " ", wording, flags=re.DOTALL)
    return WORD.findall(wording.lower())


TEXTS = [
    None,
    "",
    " \n ",
    "Released under the MIT License.",
    "under the MIT under the mit-license, Apache License, Version 2.0 and CC BY-NC 4.0",
    "under the MİT license; únder the mit license; under the mit licensé",
    "CC BY NC " * 3000,
    "This work is licensed under the GNU General Public License, version 3.",
    "the end is under the mit",
    "license of the next text",
    "x" * 30_000,
]


def test_phrases_equal_a_plain_search(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(2).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_licenses(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == plain(text), text
        assert set(filter(None, got[i].base_labels.split(","))) <= set(got[i].labels.split(",")) and 0 <= got[i].score <= 1
    assert got[7].labels == "gpl-3" and got[6].score == 1


def test_every_template_accepts_its_wording_and_rejects_a_changed_word(spark):
    rows = []
    for t in TEMPLATES:
        text = original(t).lower()
        words = mandatory_words(t) or WORD.findall(text)
        middle = words[len(words) // 2]
        rows += [(t.name, "whole", f"some words before {text} and after"), (t.name, "changed", text.replace(middle, f"{middle}x"))]
    found = find_licenses(spark.createDataFrame(rows, "name string, kind string, text string")).collect()
    for r in found:
        assert (r.name in [m.template for m in r.licenses]) == (r.kind == "whole"), (r.name, r.kind)
    assert all(r.licensed_share > 0.3 for r in found if r.kind == "whole")


def test_regions_may_be_skipped_or_replaced(spark):
    template = Template("t", "t", 'a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> d <<var;match="e f|g">> h <<var;match=".+">> i')
    good = ["a d g h x i", "a b d e f h x y i", "a b c d g h i i", "A, b! c? d-g (h) x i"]
    bad = ["a c d g h x i", "a d h x i", "a d e h x i", "a d g h i", "a d g h " + "x " * 31 + "i"]
    frame = spark.createDataFrame([(t,) for t in good + bad], "text string")
    got = {r.text: len(r.licenses) for r in find_licenses(frame, (template,)).collect()}
    assert [got[t] for t in good] == [1] * len(good) and [got[t] for t in bad] == [0] * len(bad)


def test_templates_without_mandatory_words_are_refused():
    with pytest.raises(ValueError, match="no mandatory word"):
        Automaton((Template("t", "t", "<<beginOptional>>a<<endOptional>>"),))


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], "text string")).collect() == []
