"""Ranked lexical search over an index that is stratified by document length.

A document's score depends on its length only through a whole-number
normaliser.  Documents with the same normaliser form a stratum, in which a
term that occurs equally often always has the same impact.  So the index keeps
each term's documents by number of occurrences, an impact is computed once per
number, and the highest one bounds what any document of the stratum can score.
A query visits the strata with the highest bounds first and leaves out those
that can't reach its best matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.components import stored
from lakeshore.llm.words import IS_MARK, among, hash_words, slices, spot
from lakeshore.shipping import ship_by_value
from lakeshore.sources.tables import read_table

#: Query bytes that one index is built for.
BLOCK_BYTES = 4 << 20
#: Weights are thousandths, impacts billionths of a document's full score.
WEIGHT_SCALE = 1000
IMPACT_SCALE = 10**9
#: Influence of the length on the score, in percent.
LENGTH_PERCENT = 50
LENGTH_FACTOR = 20

POSTINGS = "doc_id long, n_terms long, terms array<int>, times array<int>"
STRATA = "norm long, docs binary, terms binary, times binary, starts binary, places binary"
FOUND = "item int, doc_id long, score long"


class Queries(NamedTuple):
    """Distinct terms of each query: ``terms[bounds[i]:bounds[i + 1]]`` are places in ``vocabulary``."""

    ids: list[int | None]
    vocabulary: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray


class Stratum(NamedTuple):
    """Documents of one normaliser, with each term's documents by number of occurrences.

    Entry ``i`` is one term and number; its documents are
    ``places[starts[i]:starts[i + 1]]``.
    """

    norm: int
    docs: np.ndarray
    terms: np.ndarray
    times: np.ndarray
    starts: np.ndarray
    places: np.ndarray


def query_terms(ids: list[int | None], texts: pa.Array) -> Queries:
    """Terms of all queries; rows that share an id are one query."""
    words = hash_words(texts, IS_MARK)
    names = sorted(set(ids), key=lambda name: (name is None, name))
    place = {name: k for k, name in enumerate(names)}
    owner = np.repeat(np.array([place[name] for name in ids], np.int64), np.diff(words.bounds))
    vocabulary, term = np.unique(words.hashes, return_inverse=True)
    pairs = np.unique(owner * max(len(vocabulary), 1) + term)
    owner, term = np.divmod(pairs, max(len(vocabulary), 1))
    return Queries(names, vocabulary, term, np.searchsorted(owner, np.arange(len(names) + 1)))


def find_postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Number of terms of every document, and how often it holds those of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        there = spot(vocabulary)
        for batch in slices(batches, "text"):
            words = hash_words(batch.column("text"), IS_MARK)
            at, term = among(words.hashes, vocabulary, there)
            row = np.searchsorted(words.bounds, at, "right") - 1
            pairs, times = np.unique(row * len(vocabulary) + term, return_counts=True)
            row, term = np.divmod(pairs, len(vocabulary))
            bounds = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.bounds)),
                 pa.ListArray.from_arrays(bounds, pa.array(term.astype(np.int32))),
                 pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32)))], ["doc_id", "n_terms", "terms", "times"])

    return docs.mapInArrow(count, POSTINGS)


def stratify(norm: int, docs: np.ndarray, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray) -> Stratum:
    place = np.repeat(np.arange(len(docs), dtype=np.int32), sizes)
    order = np.lexsort((times, terms))
    terms, times, place = terms[order], times[order], place[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (times[1:] != times[:-1])
    starts = np.flatnonzero(new)
    return Stratum(norm, docs, terms[starts], times[starts], np.append(starts, len(terms)).astype(np.int32), place)


def build_strata(postings: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """The index: a row for each stratum, or for each part of a large one."""
    share = F.col("n_terms").cast("decimal(18,0)") * F.lit(LENGTH_PERCENT * n_docs).cast("decimal(20,0)")
    norm = F.lit(100 - LENGTH_PERCENT) + F.call_function("div", share, F.lit(max(n_terms, 1)).cast("decimal(20,0)"))
    rows = postings.where((F.size("terms") > 0) & F.col("doc_id").isNotNull()).withColumn("norm", norm.cast("long"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms = np.asarray(batch.column("norm"))
            cuts = np.flatnonzero(np.diff(norms)) + 1
            for at, end in zip([0, *cuts], [*cuts, len(norms)]):
                if at < end:
                    part = batch.slice(at, end - at)
                    stratum = stratify(int(norms[at]), part.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False),
                                       np.asarray(part.column("terms").value_lengths()),
                                       *(np.asarray(part.column(name).flatten()) for name in ("terms", "times")))
                    yield pa.RecordBatch.from_arrays([pa.array([stratum.norm]), *(pa.array([x.tobytes()], pa.binary()) for x in stratum[1:])],
                                                     list(Stratum._fields))

    # A stratum that many documents share is spread over tasks by their ids.
    spread = rows.repartitionByRange("norm", F.xxhash64("doc_id")).sortWithinPartitions("norm")
    return spread.mapInArrow(build, STRATA)


def read_strata(batch: pa.RecordBatch) -> list[Stratum]:
    kinds = (np.int64, np.int32, np.int32, np.int32, np.int32)
    return [Stratum(norm.as_py(), *(np.frombuffer(x.as_buffer(), kind) for x, kind in zip(parts, kinds)))
            for norm, *parts in zip(*batch.columns)]


def highest(docs: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to the smaller document id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        docs, scores = docs[scores >= least], scores[scores >= least]
    order = np.lexsort((docs, -scores))[:k]
    return docs[order], scores[order]


def visit(stratum: Stratum, impacts: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores of all documents of a stratum for one query."""
    scores = np.zeros(len(stratum.docs), np.int64)
    first, last = np.searchsorted(stratum.terms, terms), np.searchsorted(stratum.terms, terms, "right")
    for at, end, weight in zip(stratum.starts[first], stratum.starts[last], weights):
        scores[stratum.places[at:end]] += weight * impacts[at:end]
    return scores


def search_strata(strata: DataFrame, queries: Queries, weights: np.ndarray, k: int) -> DataFrame:
    """Each task's best ``k`` documents for every query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(queries.ids)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(n)]
        least = np.ones(n, np.int64)
        filled = np.flatnonzero(np.diff(queries.bounds))
        for batch in batches:
            group = read_strata(batch)
            bounds, impacts = np.zeros((len(group), n), np.int64), []
            for row, stratum in enumerate(group):
                times = stratum.times.astype(np.int64)
                impact = IMPACT_SCALE * times // (1000 * times + LENGTH_FACTOR * stratum.norm)
                top = np.zeros(len(weights), np.int64)
                np.maximum.at(top, stratum.terms, impact)
                bounds[row, filled] = np.add.reduceat((weights * top)[queries.terms], queries.bounds[filled])
                impacts.append(np.repeat(impact, np.diff(stratum.starts)))
            order = np.argsort(-bounds, axis=0, kind="stable")
            for query in filled:
                own = queries.terms[queries.bounds[query]:queries.bounds[query + 1]]
                for row in order[:, query]:
                    if bounds[row, query] < least[query]:
                        break
                    scores = visit(group[row], impacts[row], own, weights[own])
                    good = scores >= least[query]
                    if good.any():
                        best[query] = highest(*(np.concatenate(x) for x in zip(best[query], (group[row].docs[good], scores[good]))), k)
                        if len(best[query][1]) == k:
                            least[query] = best[query][1][-1]
        sizes = [len(scores) for _, scores in best]
        docs, scores = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*best))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(n, dtype=np.int32), sizes)), pa.array(docs), pa.array(scores)],
                                         ["item", "doc_id", "score"])

    return strata.mapInArrow(search, FOUND)


def search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    postings = stored(find_postings(docs, queries.vocabulary), "postings")
    n_docs, n_terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(queries.vocabulary), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([math.floor(WEIGHT_SCALE * math.log((2 * n_docs + 2) / (2 * int(held) + 1))) for held in holding], np.int64)
    strata = stored(build_strata(postings, n_docs, n_terms), "strata")
    ids = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), "item int, item_id long")
    return search_strata(strata, queries, weights, k).join(F.broadcast(ids), "item").drop("item")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that match each item best, by rare shared terms.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``;
    other columns don't matter.  A term is a run of letters and digits, where
    A-Z count as a-z and everything beyond ASCII as a letter.  Returns
    ``item_id``, ``rank`` (from 1, ties to the smaller ``doc_id``),
    ``doc_id`` and ``score`` of documents that score above 0.  Null texts have
    no terms; rows of ``items`` that share an id are one item; repeated
    documents are ranked each.  A document without an id takes part in the
    statistics only.  Many items are searched in blocks of bounded size,
    with an index for each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES)
    found = spark.createDataFrame([], "doc_id long, score long, item_id long")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        queries = query_terms(part.column("item_id").to_pylist(), part.column("text").combine_chunks())
        if len(queries.vocabulary):
            found = found.unionByName(search_block(docs, queries, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that are closest to each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


ship_by_value(__name__)
