"""Language of a text from word frequencies with character n-gram backoff.

A known word adds its log frequency in each language.  An unseen word is
scored by its longest character n-grams that are known, falling back to
shorter ones.  The language with the highest total wins.  Words and n-grams
are hashed with numpy for many texts at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.llm.samples import fold, sampled_texts
from lakeshore.llm.words import BASE, mix, powers, slices
from lakeshore.shipping import ship_by_value
from lakeshore.sources.tables import read_table

LONGEST_GRAM = 5
#: Documents a language that the frequencies are learned from, about.
DOCS_PER_LANGUAGE = 1000
#: Most frequent n-grams kept of each length a language; every word is kept.
GRAMS = 10_000
PIECE_CHARS = 1 << 19
UNKNOWN = "und"
LETTERS = np.array([chr(code).isalpha() for code in range(sys.maxunicode + 1)])
#: Beyond the first 65,536 characters, letters begin and end at these codes in turn.
RARE_LETTERS = np.flatnonzero(np.diff(LETTERS[1 << 16:], prepend=False)) + (1 << 16)
LETTERS = LETTERS[:1 << 16]


class Model(NamedTuple):
    """Log frequencies by entry and language; ``keys`` are sorted hashes."""

    languages: list[str]
    keys: np.ndarray
    logs: np.ndarray


def is_letter(codes: np.ndarray) -> np.ndarray:
    found = LETTERS[np.minimum(codes, len(LETTERS) - 1)]
    rare = codes >= len(LETTERS)
    if rare.any():
        found[rare] = np.searchsorted(RARE_LETTERS, codes[rare], "right") % 2 == 1
    return found


class Letters:
    """The words of a stretch of text and the hashes of their n-grams."""

    def __init__(self, text: str):
        codes = np.frombuffer(f"\n{text}\n".encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = is_letter(codes)
        change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = change[::2], change[1::2]
        self.values = np.where(inside, codes, 0).astype(np.uint64)

    def words(self) -> np.ndarray:
        up = powers(BASE, len(self.values))
        total = np.cumsum(self.values * up)
        return mix((total[self.ends - 1] - total[self.starts - 1]) * powers(pow(BASE, -1, 2**64), len(up))[self.starts])

    def grams(self, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """n-gram hashes of the chosen words, boundary marks included, and each one's word."""
        first = self.starts[words] - 1
        counts = np.maximum(self.ends[words] + 2 - n - first, 0)
        own = np.repeat(np.arange(len(words)), counts)
        at = np.arange(len(own)) + (first - np.cumsum(counts) + counts)[own]
        out = np.full(len(at), n, np.uint64)
        for k in range(n):
            out = out * np.uint64(BASE) + self.values[at + k]
        return mix(out), own


def stretches(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, str]]:
    """Join lower-case texts up to a bounded length; long ones are cut at a space.

    Yields the rows, each one's first character, and the joined text.
    """
    rows, starts, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        text, at = (text or "").lower(), 0
        while at < len(text):
            end = min(at + PIECE_CHARS, len(text))
            if end < len(text):
                end = max(text.rfind(" ", at, end) + 1, at) or end
                end = end if end > at else at + PIECE_CHARS
            if size + end - at > PIECE_CHARS and parts:
                yield np.array(rows), np.array(starts), "\n".join(parts)
                rows, starts, parts, size = [], [], [], 0
            rows.append(row)
            starts.append(size)
            parts.append(text[at:end])
            size, at = size + end - at + 1, end
    if parts:
        yield np.array(rows), np.array(starts), "\n".join(parts)


def count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (n = 0) and n-grams by language."""
    for batch in slices(batches, "text"):
        langs, texts = (np.array(batch.column(c).to_pylist(), object) for c in ("lang", "text"))
        for lang in set(langs):
            for _, _, text in stretches(list(texts[langs == lang])):
                found = Letters(text)
                words, first, seen = np.unique(found.words(), return_index=True, return_counts=True)
                for n in range(LONGEST_GRAM + 1):
                    keys, counts = words, seen
                    if n:
                        grams, own = found.grams(first, n)
                        keys, place = np.unique(grams, return_inverse=True)
                        counts = np.bincount(place, seen[own]).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(keys), pa.string()), pa.array(np.full(len(keys), n, np.int32)),
                         pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "n", "entry", "seen"])


def learn_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> Model:
    """Learn frequencies from ``doc_id``, ``text`` and non-null ``lang``.

    The table is bounded by the sample of about ``docs_per_language``
    documents a language: it holds all their words and the ``GRAMS`` most
    frequent n-grams of each length.
    """
    sample = sampled_texts(labelled, labelled, "lang", docs_per_language)
    counted = (sample.select("lang", "text").mapInArrow(count_entries, "lang string, n int, entry long, seen long")
               .groupBy("lang", "n", "entry").agg(F.sum("seen").alias("seen")))
    kept = F.when(F.col("n") == 0, F.count("*")).otherwise(F.least(F.count("*"), F.lit(GRAMS))).cast("int")
    top = counted.groupBy("lang", "n").agg(
        F.sum("seen").alias("total"),
        F.slice(F.sort_array(F.collect_list(F.struct("seen", "entry")), asc=False), F.lit(1), kept).alias("top"))
    rows = [(lang, total, np.array([(entry, seen) for seen, entry in top], np.int64).reshape(-1, 2))
            for lang, total, top in top.select("lang", "total", "top").collect()]
    languages = sorted({lang for lang, _, _ in rows})
    keys = np.unique(np.concatenate([np.zeros(1, np.uint64), *(top[:, 0].astype(np.uint64) for _, _, top in rows)]))
    logs = np.full((len(keys), len(languages)), np.log(0.5 / max((total for _, total, _ in rows), default=1)))
    for lang, total, top in rows:
        logs[np.searchsorted(keys, top[:, 0].astype(np.uint64)), languages.index(lang)] = np.log(top[:, 1] / total)
    return Model(languages, keys, logs)


def known(model: Model, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(model.keys, hashes), len(model.keys) - 1)
    return model.keys[place] == hashes, place


def word_scores(model: Model, found: Letters) -> np.ndarray:
    """Log frequency of each distinct word, or of its longest known n-grams."""
    words, first, back = np.unique(found.words(), return_index=True, return_inverse=True)
    hit, place = known(model, words)
    scores = np.where(hit[:, None], model.logs[place], 0.0)
    left = np.flatnonzero(~hit)
    for n in range(LONGEST_GRAM, 0, -1):
        grams, own = found.grams(first[left], n)
        hit, place = known(model, grams)
        own, place = own[hit], place[hit]
        counts = np.bincount(own, minlength=len(left))
        there = counts > 0
        for k in range(len(model.languages)):
            total = np.bincount(own, model.logs[place, k], minlength=len(left))
            scores[left[there], k] = total[there] / counts[there]
        left = left[~there]
    return scores[back]


def predict(model: Model, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Language and its probability for each text."""
    totals, n_words = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts), np.int64)
    for rows, starts, text in stretches(texts):
        found = Letters(text)
        own = rows[np.searchsorted(starts, found.starts - 1, "right") - 1]
        n_words += np.bincount(own, minlength=len(texts))
        scores = word_scores(model, found)
        for k in range(len(model.languages)):
            totals[:, k] += np.bincount(own, scores[:, k], minlength=len(texts))
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    chances = np.exp(totals - totals.max(axis=1, keepdims=True))
    best = totals.argmax(axis=1)
    names = [model.languages[k] if n else UNKNOWN for k, n in zip(best, n_words)]
    return names, np.where(n_words > 0, 1 / chances.sum(axis=1), 0.0)


def detect_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to ``docs``.

    A null text or one without a letter is ``und`` with score 0.  Columns of
    these names are replaced.
    """
    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names, scores = predict(model, batch.column("text").to_pylist())
            columns = {name: column for name, column in zip(batch.schema.names, batch.columns) if name not in ("lang_pred", "score")}
            yield pa.RecordBatch.from_pydict(columns | {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores)})

    kept = [field for field in docs.schema.fields if field.name not in ("lang_pred", "score")]
    return docs.mapInArrow(detect, T.StructType(kept + [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def keep_known_languages(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Leave out texts without a letter or without a clear language."""
    model = learn_languages(docs)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names, scores = predict(model, batch.column("text").to_pylist())
            yield batch.filter(pa.array((np.array(names) != UNKNOWN) & (scores >= least_score)))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = learn_languages(docs.where(~held_out))
    return detect_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


ship_by_value(__name__)
