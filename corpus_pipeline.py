"""Prepare a document table for language-model training, one stage after another.

Each stage takes (spark, docs, folder) and returns what it keeps; all but the last return the columns of
the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.bpe import default_vocabulary, encode
from shelfcast.llm.frames import documents
from shelfcast.llm.language import in_known_language
from shelfcast.llm.mixture import Plan, mix_documents
from shelfcast.llm.near_copies import without_near_copies
from shelfcast.llm.privacy import hide_personal_data
from shelfcast.session import work_dir

# Every document stays in the mix; half as many words again come from the sources that weigh more.
MIX = Plan(weights=(5, 2, 1), share=1.5, least=1.0, most=2)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language is not recognised."""
    return in_known_language(docs)


def first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def private_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return hide_personal_data(docs, key="corpus").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of some sources, to come near the target weights."""
    return mix_documents(docs, MIX)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text, and decode the ids again."""
    return encode(docs, default_vocabulary()).select("doc_id", "source", "lang", "token_ids", "decoded")


STAGES = [
    ("known language", known_language),
    ("first copies", first_copies),
    ("private texts", private_texts),
    ("mixed sources", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents table of a folder; each stage's result is stored for the next."""
    docs = documents(spark, folder)
    base = f"{work_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return STAGES[-1][1](spark, docs, folder)
