"""Mixing, pseudonyms, classifiers and language-model scores."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import language, mixture, privacy, quality
from shelfcast.llm.packing import pack, unpack
from shelfcast.llm.sampling import sample_per_label


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_mix_meets_targets(docs):
    plan = mixture.Plan()
    rows = mixture.mix_sizes(docs.where("length(text) < 5000 or text is null"), plan).collect()
    texts = {r.doc_id: r for r in docs.collect()}
    taken, target, largest = Counter(), {}, Counter()
    for row in rows:
        source = texts[row.id].source
        assert row.size == len(words(texts[row.id].text))
        assert row.taken in (0, row.size, 2 * row.size)
        taken[source] += row.taken
        target[source] = row.target
        largest[source] = max(largest[source], row.size)
        assert row.target <= 2 * row.source_size + 1e-6
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)


def test_mixed_documents_keep_all_when_asked(docs):
    plan = mixture.Plan(least=1.0)
    found = Counter(r.doc_id for r in mixture.mix_documents(docs, plan).collect())
    sized = {r.doc_id for r in docs.collect() if words(r.text)}
    assert sized == set(found)
    assert max(found.values()) == 2


def test_sources_without_words(spark):
    rows = [(1, "a b c", "s"), (2, "d", "s"), (3, None, "empty"), (4, " \n", "empty"), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.id: (r.size, r.target, r.taken) for r in mixture.mix_sizes(docs, mixture.Plan()).collect()}
    assert found[3] == found[4] == found[5] == (0, 0.0, 0) and found[1][1] == found[2][1] == 6.0
    nothing = mixture.mix_sizes(docs.where("doc_id > 2"), mixture.Plan()).collect()
    assert [r.taken for r in nothing] == [0, 0, 0]


def test_mixed_documents_may_repeat_ids_or_have_none(spark):
    rows = [(1, "a b", "s")] * 5 + [(None, "c d", "s"), (None, "e f", "s")]
    found = mixture.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), mixture.Plan(share=1.0, least=1.0, most=1))
    assert Counter(map(tuple, found.collect())) == Counter(rows)


def card_is_valid(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_pseudonyms(spark):
    # Made-up personal data.
    text = 'Ask ann.lee@mail.example.org or +1 (743) 555-3824, 10.0.12.255, born 1984-02-29, card 4785 3805 9239 1139, key "a1b2c3d4e5f6a7b8c9d0e1".'
    rows = [(1, text), (2, "again 10.0.12.255 and 1984-02-30 and 1234567890123456"), (3, None), (4, ""), (5, "No data here.")]
    found = privacy.hide_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "secret", count="n").orderBy("doc_id").collect()
    hidden = found[0].text
    assert found[0].n == 6
    for value in ("ann.lee", "555-3824", "10.0.12.255", "1984-02-29", "4785", "a1b2c3d4"):
        assert value not in hidden
    form = r'Ask ([a-z]{3}\.[a-z]{3}@[a-z]{4}\.[a-z]{7}\.org) or \+1 \(\d{3}\) \d{3}-\d{4}, ([\d.]+), born (\d{4}-\d\d-\d\d), card ([\d ]{19}), key "\w{22}"\.'
    match = re.fullmatch(form, hidden)
    assert match
    assert card_is_valid(match[4].replace(" ", ""))
    assert found[1].text == f"again {match[2]} and 1984-02-30 and 1234567890123456"
    assert [r.text for r in found[2:]] == [None, "", "No data here."]


def test_numbers_beside_cards_and_phones(spark):
    """Made-up card and phone numbers, with other numbers around them."""
    card, fours, phone = "4785380592391139", "4785 3805 9239 1139", "+1 (743) 555-3824"
    forms = [card, f"{card} 123", f"no 7 {card}", fours, f"{fours} 12 items", f"{fours} 123", f"2024 {fours}", f"{fours} 2024", f"7 {fours}", "47853805 92391139", phone, f"{phone} 12 items", f"{phone} 2024"]
    docs = spark.createDataFrame(list(enumerate(forms)), "doc_id long, text string")
    hidden = [r.text for r in privacy.hide_personal_data(docs, "secret").orderBy("doc_id").collect()]
    new = {card: hidden[0], fours: hidden[3], phone: hidden[10]}
    assert all(old != value for old, value in new.items())
    for form, found in zip(forms, hidden, strict=True):
        old = next((o for o in new if o in form), None)
        assert found == form.replace(old, new[old]) if old else found != form


def hide(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in privacy.hide_personal_data(docs, "secret").orderBy("doc_id").collect()]


def test_dates_in_all_forms_stay_linked(spark):
    """Made-up dates: one day in six forms, and numbers that are no dates."""
    iso, points, slashes, months, short, ended = hide(spark, ["1984-02-29", "29.02.1984", "29/02/1984", "02/29/1984", "29.2.1984", "am 29.02.1984."])
    year, month, day = iso.split("-")
    assert iso != "1984-02-29"
    assert (points, slashes, months) == (f"{day}.{month}.{year}", f"{day}/{month}/{year}", f"{month}/{day}/{year}")
    assert (short, ended) == (f"{int(day)}.{int(month)}.{year}", f"am {points}.")
    others = ["30.02.1984", "02.29.1984", "31/31/1999", "1.29.02.1984", "29.02.1984.7", "version 4.15.2", "1/2/3"]
    assert hide(spark, others) == others


def test_keys_of_any_length_with_and_without_quotes(spark):
    """Made-up keys."""
    long = "k" * 300 + "7" + "q" * 5000
    texts = [f'"{long}"', "api_key=abcd1234efgh5678", "Token: abcd1234efgh5678, next", '{"secret": "abcd1234efgh5678"}']
    found = hide(spark, texts)
    new = found[1].removeprefix("api_key=")
    assert re.fullmatch("[a-z]{4}[0-9]{4}[a-z]{4}[0-9]{4}", new) and new != "abcd1234efgh5678"
    assert found[2:] == [f"Token: {new}, next", f'{{"secret": "{new}"}}']
    assert len(found[0]) == len(texts[0]) and long[:50] not in found[0] and long[-50:] not in found[0]
    clean = ['"internationalisation"', "the key: understanding", "monkey=abc123", "see page=abcd1234efgh5678", "a 1 secret plan"]
    assert hide(spark, clean) == clean


def test_samples_per_label_are_the_lowest_hashes(spark):
    """One label holds most rows, one few, one is missing."""
    rows = spark.range(30_000).selectExpr("id", "case when id % 100 = 0 then 'few' when id % 101 = 0 then null else 'most' end as label")
    hashed = rows.withColumn("hash", F.xxhash64("id")).collect()
    found = sample_per_label(rows, 400).collect()
    for label in ("few", "most", None):
        want = sorted((r.hash, r.id) for r in hashed if r.label == label)[:400]
        assert sorted(r.id for r in found if r.label == label) == sorted(i for _, i in want)


def test_numbers_are_permuted(spark):
    rows = spark.range(200 * 365).select(privacy.permute_number(F.col("id"), 200, 365, "k").alias("n"))
    assert rows.agg(F.countDistinct("n"), F.min("n"), F.max("n")).first() == (73_000, 0, 72_999)


def test_languages(docs):
    network = language.learn_languages(docs.where("doc_id < 30").select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label")))
    rows = {r.doc_id: r for r in language.identify_languages(docs, network).collect()}
    assert all(rows[i].lang_pred == ("en" if i % 3 else "fr") for i in range(30, 40))
    assert {i for i, r in rows.items() if r.lang_pred == "und"} == {40, 41, 42, 48}
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_quality(docs):
    spoiled = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.regexp_replace("text", " ", " ## ")).otherwise(F.col("text")))
    labels = docs.where("doc_id < 30").select(F.col("doc_id").alias("id"), (F.col("doc_id") % 2).cast("int").alias("label"))
    weights = quality.learn_quality(spoiled.select(F.col("doc_id").alias("id"), "text"), labels)
    rows = {r.doc_id: r.score for r in quality.score_quality(spoiled, weights).collect()}
    assert all((rows[i] >= 0.5) == (i % 2 == 1) for i in range(30, 40))
    assert all(0 <= s <= 1 for s in rows.values())


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
