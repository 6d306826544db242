"""Find training documents that contain benchmark items, edited or not.

Runs of three words that are rare in the corpus serve as seeds: where a
document contains a seed of a test item, the words around it are aligned
with the whole item (Smith-Waterman).  The alignment's score tells how much
of the item the document repeats, through substituted, added or left-out
words.  The shared words must also be rare enough together, so that a common
phrase is not taken for a short item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.components import stored
from lakeshore.llm.words import IS_MARK, Words, among, hash_words, shingles, slices, spot, text_bytes
from lakeshore.shipping import ship_by_value
from lakeshore.sources.tables import read_table

SEED_WORDS = 3
#: A seed is rare if word frequencies let it occur by chance less than once
#: in so many words of the corpus.
CHANCE_WORDS = 10_000_000
#: The words that a passage shares with an item must meet by chance less than
#: once in so many words of the corpus.  An item too short for that must be
#: repeated nearly whole: this share of its words, rare ones counting more.
CHANCE_SHARED = 10**14
NEARLY_WHOLE = 0.8
#: Seeds that every item has at least, its rarest ones.
LEAST_SEEDS = 3
#: Benchmark bytes that one pass over the documents looks for.
BLOCK_BYTES = 4 << 20
GAP = 1
ALIGNED_TOGETHER = 256

MATCHES = "doc_id long, item_id long, score double, start long, end long"


class Items(NamedTuple):
    """Words of the test items and their seeds, sorted for lookup."""

    ids: np.ndarray
    words: Words
    rarity: np.ndarray
    seeds: np.ndarray
    seed_items: np.ndarray
    seed_places: np.ndarray


def word_chances(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Share of the corpus's words that each word of the vocabulary makes up."""
    there = spot(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in slices(batches, "text"):
            hashes = hash_words(batch.column("text"), IS_MARK).hashes
            counts[:-1] += np.bincount(among(hashes, vocabulary, there)[1], minlength=len(vocabulary))
            counts[-1] += len(hashes)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["word", "seen"])

    total = np.zeros(len(vocabulary) + 1)
    for word, seen in docs.select("text").mapInArrow(count, "word long, seen long").groupBy("word").agg(F.sum("seen")).collect():
        total[word] = seen
    return np.maximum(total[:-1], 1) / max(total[-1], 1)


def choose_seeds(docs: DataFrame, ids: np.ndarray, words: Words) -> Items:
    """Keep runs of words that the frequencies of their words make unlikely."""
    vocabulary, place = np.unique(words.hashes, return_inverse=True)
    logs = np.log(word_chances(docs, vocabulary))[place]
    grams, bounds = shingles(words, SEED_WORDS)
    item = np.repeat(np.arange(len(ids)), np.diff(bounds))
    first = np.arange(len(grams)) - bounds[item]
    at, end = words.bounds[item] + first, words.bounds[item + 1]
    chance = sum(np.where(at + k < end, logs[np.minimum(at + k, len(logs) - 1)], 0) for k in range(SEED_WORDS))
    order = np.lexsort((chance, item))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order)) - bounds[item[order]]
    kept = np.flatnonzero((chance < -math.log(CHANCE_WORDS)) | (rank < LEAST_SEEDS))
    kept = kept[np.argsort(grams[kept], kind="stable")]
    return Items(ids, words, -logs, grams[kept], item[kept], first[kept])


def align(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each row pair and the window word it ends at.

    A match counts 1, a substitution and a gap -1.  Rows are padded with
    values that match nothing.
    """
    ramp = GAP * np.arange(windows.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(windows), windows.shape[1] + 1), np.int32)
    best, end = np.zeros(len(windows), np.int32), np.zeros(len(windows), np.int64)
    for word in items.T:
        step = np.maximum(row[:, :-1] + np.where(windows == word[:, None], 1, -1), row[:, 1:] - GAP)
        row[:, 1:] = np.maximum(step, 0)
        row = np.maximum.accumulate(row + ramp, axis=1) - ramp
        at = row.argmax(axis=1)
        top = row[np.arange(len(row)), at]
        better = top > best
        best[better], end[better] = top[better], at[better] - 1
    return best, end


def padded(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, filler: int) -> np.ndarray:
    at = starts[:, None] + np.arange((ends - starts).max())
    return np.where(at < ends[:, None], hashes[np.minimum(at, len(hashes) - 1)], np.uint64(filler))


def telling(item: np.ndarray, rarity: np.ndarray, passage: np.ndarray) -> bool:
    """Whether the item's words in the passage are more than a common phrase."""
    words, first = np.unique(item, return_index=True)
    shared = rarity[first][np.isin(words, passage)].sum()
    return shared >= min(math.log(CHANCE_SHARED), NEARLY_WHOLE * rarity[first].sum())


def matches(texts: pa.Array, items: Items, there: np.ndarray, least_score: float) -> tuple[np.ndarray, ...]:
    """Rows, items, scores and byte spans of the aligned passages."""
    words = hash_words(texts, IS_MARK)
    grams, bounds = shingles(words, SEED_WORDS)
    at, _ = among(grams, items.seeds, there)
    low, high = np.searchsorted(items.seeds, grams[at]), np.searchsorted(items.seeds, grams[at], "right")
    seed = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low) + np.arange((high - low).sum()) if len(at) else at
    at = np.repeat(at, high - low)
    row, item = np.searchsorted(bounds, at, "right") - 1, items.seed_items[seed]
    length = np.diff(items.words.bounds)[item]
    # Seeds of one passage put the item's start at about the same place.
    step = np.maximum(length // 2, 8)
    begin = (at - bounds[row] - items.seed_places[seed]) // step
    found = np.unique(np.stack([row, item, begin]), axis=1)
    out = []
    for k in range(0, found.shape[1], ALIGNED_TOGETHER):
        row, item, begin = found[:, k:k + ALIGNED_TOGETHER]
        start, end = items.words.bounds[item], items.words.bounds[item + 1]
        length = end - start
        step = np.maximum(length // 2, 8)
        first = np.maximum(words.bounds[row] + begin * step - step // 2, words.bounds[row])
        last = np.minimum(words.bounds[row] + (begin + 1) * step + length + step // 2, words.bounds[row + 1])
        item_words, window = padded(items.words.hashes, start, end, 0), padded(words.hashes, first, last, 1)
        score, stop = align(item_words, window)
        _, back = align(item_words[:, ::-1], window[:, ::-1])
        begin = np.minimum(first + window.shape[1] - 1 - back, first + stop)
        good = score >= least_score * length
        for k in np.flatnonzero(good):
            own = slice(start[k], end[k])
            good[k] = telling(items.words.hashes[own], items.rarity[own], words.hashes[begin[k]:first[k] + stop[k] + 1])
        out.append((row[good], item[good], (score / length)[good], words.starts[begin[good]], words.ends[(first + stop)[good]]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 5


def contaminated(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Documents that repeat benchmark items, one row per document and item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``.  ``score`` is the best alignment's score divided by the item's
    words (1: word for word); ``start`` and ``end`` are the passage's bytes
    in the text.  A phrase of common words is no match for a short item.  Case
    and punctuation don't count.  Items or texts that are
    null or hold no word match nothing.  Large benchmarks are looked for in
    blocks, with a pass over the documents for each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    blocks = math.ceil((benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES)
    found = spark.createDataFrame([], MATCHES)
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        words = hash_words(part.column("text").combine_chunks(), IS_MARK)
        if len(words.hashes):
            found = found.unionByName(search(docs, choose_seeds(docs, np.asarray(part.column("item_id").fill_null(-1)), words), least_score))
    best = F.max_by(F.struct("score", "start", "end"), F.struct("score", -F.col("start")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def search(docs: DataFrame, items: Items, least_score: float) -> DataFrame:
    there = spot(items.seeds)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, item, score, start, end = matches(batch.column("text"), items, there, least_score)
            offset = text_bytes(batch.column("text"))[1][row]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(items.ids[item]),
                                              pa.array(score, pa.float64()), pa.array(start - offset), pa.array(end - offset)],
                                             ["doc_id", "item_id", "score", "start", "end"])

    return docs.mapInArrow(scan, MATCHES)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Leave out the documents that repeat a benchmark item.

    A document without an id is told by its text.
    """
    name = F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"]))
    leaks = stored(contaminated(docs.select(name.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leak_id")).distinct(), "leaks")
    return docs.join(leaks, name == leaks["leak_id"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats an item of the benchmark, with its passage."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


ship_by_value(__name__)
