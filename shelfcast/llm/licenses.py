"""Find license wording by matching texts against marked-up templates.

All templates together are compiled into one automaton over words. Optional regions may be skipped and
replaceable regions take other words; everything else must stand in the text word for word. The automaton is
tried from every word at once: after one step nearly all tries have ended, and the few that live go on
together, so the work hardly depends on how many templates there are. States are numbered as they are met.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from shelfcast.llm.frames import add_columns, documents
from shelfcast.llm.license_templates import PHRASES, TEMPLATES, Template
from shelfcast.llm.words import LOWER, HashIndex, Texts, chunks, span_hashes, split_words

# The most words that a freely replaceable region takes.
REPLACED_WORDS = 30
# States kept between chunks of text; beyond this they are numbered anew, which changes no result.
KEPT_STATES = 20_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MARKUP = re.compile(r"<<(beginOptional|endOptional|var;.*?)>>", re.DOTALL)

# Bytes of words in lower case; every other byte parts words, as a space does.
WORD_BYTES = LOWER.copy()
WORD_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 32

START, DEAD, UNKNOWN = 1, 0, -1
ANY = 0


def words_of(text: str) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text))


class Automaton:
    """Accepts the wording of every template; word 0 is any word that no template holds."""

    def __init__(self, templates: tuple[Template, ...]):
        self.words: dict[str, int] = {}
        self.steps: list[dict[int, set[int]]] = [{}]
        self.skips: list[set[int]] = [set()]
        self.ends: dict[int, int] = {}
        for number, template in enumerate(templates):
            end = self._template(template)
            if self._reach({0}) & (self.ends.keys() | {end}):
                raise ValueError(f"template {template.name!r} has no mandatory word")
            self.ends[end] = number
        if any(ANY in self.steps[node] for node in self._reach({0})):
            raise ValueError("a template begins with a region that takes any words")
        raw = [w.encode() for w in self.words]
        data = np.frombuffer(b"".join(raw), np.uint8)
        bounds = np.cumsum([0, *map(len, raw)])
        self.index = HashIndex(len(raw))
        self.index.add(span_hashes(data, bounds[:-1], bounds[1:]))
        self.restart()

    def restart(self) -> None:
        """Forget all numbered states but the two fixed ones."""
        self.sets = [frozenset(), self._reach({0})]
        self.numbers = {s: i for i, s in enumerate(self.sets)}
        self.table = np.full((64, len(self.words) + 1), UNKNOWN, np.int32)
        self.table[DEAD] = DEAD
        self.accepts = [[], []]

    def _node(self) -> int:
        self.steps.append({})
        self.skips.append(set())
        return len(self.steps) - 1

    def _phrase(self, at: int, text: str) -> int:
        for word in words_of(text):
            after = self._node()
            self.steps[at].setdefault(self.words.setdefault(word, len(self.words) + 1), set()).add(after)
            at = after
        return at

    def _replaceable(self, at: int, tag: str) -> int:
        """The allowed phrases side by side, or up to REPLACED_WORDS words of any kind."""
        match = re.search(r'match="(.*?)"', tag, re.DOTALL).group(1)
        end = self._node()
        if match not in (".*", ".+"):
            for phrase in match.split("|"):
                self.skips[self._phrase(at, phrase)].add(end)
            return end
        if match == ".*":
            self.skips[at].add(end)
        for _ in range(REPLACED_WORDS):
            after = self._node()
            self.steps[at].setdefault(ANY, set()).add(after)
            self.skips[after].add(end)
            at = after
        return end

    def _template(self, template: Template) -> int:
        at = self._node()
        self.skips[0].add(at)
        opened: list[int] = []
        for i, part in enumerate(MARKUP.split(template.wording)):
            if i % 2 == 0:
                at = self._phrase(at, part)
            elif part == "beginOptional":
                opened.append(at)
            elif part == "endOptional":
                end = self._node()
                self.skips[at].add(end)
                self.skips[opened.pop()].add(end)
                at = end
            else:
                at = self._replaceable(at, part)
        return at

    def _reach(self, nodes: set[int]) -> frozenset[int]:
        found, left = set(nodes), list(nodes)
        while left:
            new = self.skips[left.pop()] - found
            found |= new
            left += new
        return frozenset(found)

    def _number(self, nodes: frozenset[int]) -> int:
        if nodes not in self.numbers:
            self.numbers[nodes] = len(self.sets)
            self.sets.append(nodes)
            self.accepts.append([self.ends[n] for n in nodes if n in self.ends])
            if len(self.sets) > len(self.table):
                self.table = np.vstack([self.table, np.full_like(self.table, UNKNOWN)])
        return self.numbers[nodes]

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The state after each state has read its word."""
        after = self.table[states, words]
        if (after == UNKNOWN).any():
            new = after == UNKNOWN
            for state, word in set(zip(states[new].tolist(), words[new].tolist(), strict=True)):
                steps = [self.steps[n] for n in self.sets[state]]
                reached = set().union(*(s.get(w, ()) for s in steps for w in {word, ANY}))
                self.table[state, word] = self._number(self._reach(reached))
            after = self.table[states, words]
        return after

    def find(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of each text's words, and (first word, template, end word) of every match, in this order.

        Of several matches of a template from one word, the longest counts.
        """
        if len(self.sets) > KEPT_STATES:
            self.restart()
        plain = Texts(texts.first, WORD_BYTES[texts.data], texts.offsets)
        spans = split_words(plain)
        words = self.index.find(span_hashes(plain.data, spans.starts, spans.ends)) + 1
        stop = spans.bounds[1:][spans.of]
        first = np.arange(len(words))
        at, state = first, self.step(np.full(len(words), START), words)
        matches = [np.zeros((0, 3), np.int64)]
        while len(first):
            alive = state != DEAD
            first, at, state = first[alive], at[alive] + 1, state[alive]
            for number in np.unique(state):
                for template in self.accepts[number]:
                    here = state == number
                    matches.append(np.stack([first[here], np.full(here.sum(), template), at[here]], axis=1))
            inside = at < stop[first]
            first, at, state = first[inside], at[inside], state[inside]
            state = self.step(state, words[at])
        found = np.concatenate(matches)
        found = found[np.lexsort(found.T[::-1])]
        last = np.ones(len(found), bool)
        last[:-1] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
        return spans.bounds, found[last]


@lru_cache(maxsize=2)
def automaton(templates: tuple[Template, ...]) -> Automaton:
    """One automaton per set of templates in each Python worker."""
    return Automaton(templates)


def _covered(matches: np.ndarray) -> int:
    """How many words lie in at least one match; matches are sorted by their first word."""
    if not len(matches):
        return 0
    ends = np.maximum.accumulate(matches[:, 2])
    return int((matches[:, 2] - np.maximum(matches[:, 0], np.concatenate([[0], ends[:-1]]))).clip(0).sum())


MATCH = StructType(
    [StructField("template", StringType()), StructField("label", StringType()), StructField("first_word", LongType()), StructField("end_word", LongType())]
)


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``licenses`` and ``licensed_share`` to each row.

    Words are runs of letters, digits and non-ASCII characters, numbered from 0, with A-Z in lower case.
    ``licenses`` holds (template, label, first_word, end_word) of every place where a template's wording stands,
    ``licensed_share`` is the share of the text's words inside such places. A null or empty text has no words, no
    places and share 0. Columns of these names are replaced; every row stays.
    """
    where = docs.columns.index(text)
    names = pa.array([t.name for t in templates])
    labels = pa.array([t.label for t in templates])

    def rows(chunk: Texts) -> Iterator[tuple[int, np.ndarray, float]]:
        bounds, found = automaton(templates).find(chunk)
        cuts = np.searchsorted(found[:, 0], bounds)
        for (a, b), (low, high) in zip(pairwise(bounds.tolist()), pairwise(cuts.tolist()), strict=True):
            own = found[low:high] - np.array([a, 0, a])
            yield b - a, own, _covered(own) / (b - a) if b > a else 0.0

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        out = [row for chunk in chunks(batch.column(where)) for row in rows(chunk)]
        offsets = np.cumsum([0, *(len(own) for _, own, _ in out)])
        every = np.concatenate([own for _, own, _ in out])
        matches = pa.StructArray.from_arrays(
            [names.take(pa.array(every[:, 1])), labels.take(pa.array(every[:, 1])), pa.array(every[:, 0]), pa.array(every[:, 2])], MATCH.names
        )
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matches)
        return [pa.array([n for n, _, _ in out], pa.int64()), lists, pa.array([s for _, _, s in out], pa.float64())]

    fields = [StructField("n_words", LongType()), StructField("licenses", ArrayType(MATCH)), StructField("licensed_share", DoubleType())]
    return add_columns(docs, fields, compute)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document, and the places of the three shortest phrases among them.

    ``labels`` holds all licenses found, ``base_labels`` those named by such a phrase, ``n_base``, ``first_word`` and
    ``last_word`` say how often phrases stand in the text and where the first and the last one begins.
    """
    found = find_licenses(documents(spark, folder, "doc_id", "text"))
    base = F.filter("licenses", lambda m: m["template"].isin([p.name for p in PHRASES]))

    def joined(places: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")

    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["first_word"]).alias("first_word"),
        F.array_max(F.col("base")["first_word"]).alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(F.col("licenses")).alias("labels"),
        F.col("licensed_share").alias("score"),
    )
