"""Near-duplicate documents by banded MinHash with odd-sketch checks.

Each text becomes its set of word shingles.  MinHash samples of the set are
cut into bands; texts that agree on a band share a bucket.  Every text of a
bucket is compared with the bucket's most central text, the one whose bands
are shared most often, which joins most copies at one comparison a text.
Texts of a bucket that are still in different groups are then compared with
each other, so that no link between outliers is lost.  An odd sketch (the
samples folded into a parity bitmap) rejects candidates that are clearly too
different; the others are confirmed on their full shingle sets.  Linked
texts form groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.components import components, stored
from lakeshore.llm.words import hash_words, mix, shingles, slices
from lakeshore.shipping import ship_by_value
from lakeshore.sources.tables import read_table

#: Bands and samples a band: texts of similarity 0.8 miss every band with a
#: chance of 3 in a million, those of 0.85 with 7 in a billion.
BANDS = 32
BAND_SAMPLES = 5
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 256
#: A candidate is rejected unconfirmed when its estimated similarity lies
#: this far below the threshold, over five standard errors of the estimate.
SKETCH_MARGIN = 0.2
#: Larger sets of texts are compared block by block, each pair of blocks on
#: its own: so many sketches or shingles make up a block.
BLOCK_SKETCHES = 1024
BLOCK_SHINGLES = 200_000

_random = np.random.default_rng(160)
FACTORS = _random.integers(1, 2**32, SAMPLES, dtype=np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 2**32, SAMPLES, dtype=np.uint32)

SIGNATURE = "id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"


def min_samples(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Smallest value of each row's shingles under every sampling function."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    out, work = np.empty((len(starts), SAMPLES), np.uint32), np.empty_like(values)
    for k in range(SAMPLES):
        np.multiply(values, FACTORS[k], out=work)
        np.add(work, SHIFTS[k], out=work)
        work ^= work >> np.uint32(15)
        out[:, k] = np.minimum.reduceat(work, starts)
    return out


def band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(samples), 1))
    for k in range(BAND_SAMPLES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + samples[:, k::BAND_SAMPLES])
    return keys.view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps: each sample flips the one bit it hashes to."""
    bits = mix(samples + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    flags, rows = np.zeros((len(samples), SKETCH_BITS), np.uint8), np.arange(len(samples))
    for k in range(SAMPLES):
        flags[rows, bits[:, k].astype(np.int64)] ^= 1
    return np.packbits(flags, axis=1).view(np.int64)


def list_column(rows: np.ndarray, there: np.ndarray) -> pa.Array:
    """A list per row; rows that are not ``there`` get an empty one."""
    offsets = np.concatenate([[0], np.cumsum(there * rows.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def signatures(docs: DataFrame, n_words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, bounds = shingles(hash_words(batch.column("text")), n_words)
            sizes, sums = np.zeros(batch.num_rows, np.int64), np.zeros((2, batch.num_rows), np.uint64)
            there = np.diff(bounds) > 0
            for row in np.flatnonzero(there):
                own = np.unique(hashes[bounds[row]:bounds[row + 1]])
                sizes[row], sums[:, row] = len(own), (own.sum(), mix(own).sum())
            if there.any():
                samples = min_samples(hashes, bounds[:-1][there])
            else:
                samples = np.zeros((0, SAMPLES), np.uint32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), *(pa.array(x.view(np.int64)) for x in sums),
                 list_column(band_keys(samples), there), list_column(odd_sketches(samples), there)],
                ["id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return docs.mapInArrow(sign, SIGNATURE)


def shingle_sets(docs: DataFrame, n_words: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, bounds = shingles(hash_words(batch.column("text")), n_words)
            sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "grams"])

    return docs.mapInArrow(build, "id long, grams array<long>")


def most_differing_bits(threshold: float) -> int:
    """Bits in which two sketches may differ before a pair is rejected."""
    differing = 2 * SAMPLES * (1 - max(threshold - SKETCH_MARGIN, 0.0))
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-2 * differing / SKETCH_BITS)))


def shared_buckets(signed: DataFrame) -> DataFrame:
    """Each text's buckets that hold other texts too, with their number of texts."""
    entries = signed.select("id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    return entries.join(shared, "bucket")


def central_pairs(buckets: DataFrame, signed: DataFrame, threshold: float) -> DataFrame:
    """Each text of a shared bucket with the bucket's most central text."""
    ranked = buckets.join(buckets.groupBy("id").agg(F.sum("members").alias("weight")), "id")
    central = ranked.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("id")).alias("rank"), "id")).alias("top"))
    pairs = ranked.join(central, "bucket").select(F.col("id").alias("a"), F.col("top.id").alias("b")).where("a <> b").distinct()
    sketches = signed.select("id", "sketch")
    pairs = (pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b"))
    differing = sum((F.bit_count(F.col("sketch_a")[k].bitwiseXOR(F.col("sketch_b")[k]))
                     for k in range(SKETCH_BITS // 64)), F.lit(0))
    return pairs.where(differing <= most_differing_bits(threshold)).select("a", "b")


def confirmed(candidates: DataFrame, docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share enough."""
    wanted = candidates.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = stored(shingle_sets(docs.join(wanted, "id", "left_semi"), n_words), "sets")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - common
    return (candidates.join(sets.toDF("a", "grams_a"), "a").join(sets.toDF("b", "grams_b"), "b")
            .where(100 * common >= percent * union).select("a", "b"))


def with_groups(buckets: DataFrame, labelled: DataFrame, weight: Column) -> DataFrame:
    return buckets.select("bucket", "id").join(labelled.select("id", "group", weight.alias("weight")), "id")


def mixed_buckets(rows: DataFrame, block: int) -> DataFrame:
    """Buckets that hold several groups, with their texts, weight and heaviest group.

    One is ``crowded`` when the texts outside its heaviest group exceed a block.
    """
    sizes = rows.groupBy("bucket", "group").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"), F.min("id").alias("first"))
    mixed = sizes.groupBy("bucket").agg(F.max(F.struct("weight", "n", "group")).alias("top"), F.sum("n").alias("n"),
                                        F.sum("weight").alias("weight"), F.min("first").alias("first"), F.count("*").alias("groups"))
    mixed = mixed.where("groups > 1").withColumn("crowded", F.col("weight") - F.col("top.weight") > block)
    return stored(mixed, "mixed")


def meetings(rows: DataFrame, mixed: DataFrame, block: int) -> DataFrame:
    """Texts of mixed buckets, dealt into units of bounded weight.

    Any two texts of a bucket and of different groups meet in one unit.
    Texts of a large bucket's largest group meet only those outside it, so
    that a few outliers of a huge group don't multiply its rows.
    ``side`` is negative where all rows of a unit are to be compared;
    elsewhere only rows of different sides are.
    """
    large = F.col("weight") > block
    inner = F.least(F.ceil(F.col("top.weight") / block), "top.n")
    outer = F.least(F.ceil((F.col("weight") - F.col("top.weight")) / block), F.col("n") - F.col("top.n"))
    blocks = mixed.select("bucket", F.col("top.group").alias("largest"), F.when(large, inner).otherwise(0).alias("inner"),
                          F.when(large, outer).otherwise(1).alias("outer"))
    rows = rows.join(blocks, "bucket")
    inside = (F.col("inner") > 0) & (F.col("group") == F.col("largest"))
    deal = F.xxhash64("id", "bucket")
    own = F.when(inside, F.pmod(deal, F.greatest("inner", F.lit(1)))).otherwise(F.col("inner") + F.pmod(deal, "outer"))
    met = F.sequence(F.when(inside, F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1)
    rows = rows.select("bucket", "id", "group", own.alias("own"), F.explode(met).alias("met"))
    return rows.select(F.xxhash64("bucket", F.least("own", "met"), F.greatest("own", "met")).alias("unit"),
                       F.when(F.col("own") == F.col("met"), -1).otherwise(F.col("own")).alias("side"), "id", "group")


def rare_buckets(crowd: DataFrame, docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Texts of each family under the rare shingles that linked ones must share.

    A text shares at least ``percent`` of its set with any text it is linked
    to.  So when the shingles of both are put in one order, here by the
    number of texts in the family that have them, both have a common shingle
    before so few are left.  Shingles of one text alone need no bucket.
    """
    grams = (shingle_sets(docs.join(crowd, "id", "left_semi"), n_words).join(crowd, "id")
             .select("id", "family", F.size("grams").alias("n"), F.explode("grams").alias("gram")))
    texts = grams.groupBy("family", "gram").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = (grams.join(texts, ["family", "gram"]).groupBy("family", "id", "n")
              .agg(F.sort_array(F.collect_set(F.struct("texts", "gram"))).alias("grams")))
    left = F.size("grams") + 1 - F.ceil(F.col("n") * percent / 100).cast("int")
    rare = shared.where(left > 0).select("family", "id", F.explode(F.slice("grams", 1, left)).alias("rare"))
    return rare.select("family", "id", F.xxhash64("family", "rare.gram").alias("bucket"))


def thinned(families: DataFrame, mixed: DataFrame, docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Replace crowded families by buckets of rare shingles wherever that leaves fewer pairs."""
    crowded = mixed.where("crowded").select(F.col("bucket").alias("family"), "n")
    crowd = stored(families.withColumnRenamed("bucket", "family").join(crowded, "family").select("id", "family"), "crowd")
    rare = stored(rare_buckets(crowd, docs, n_words, percent), "rare")
    pairs = rare.groupBy("family", "bucket").agg(F.count("*").alias("k")).groupBy("family").agg(F.sum(F.col("k") * F.col("k")).alias("pairs"))
    replaced = crowded.join(pairs, "family", "left").where("coalesce(pairs, 0) < n * n").select("family")
    kept = families.join(replaced.withColumnRenamed("family", "bucket"), "bucket", "left_anti")
    return stored(kept.select("id", "bucket").unionByName(rare.join(replaced, "family", "left_semi").select("id", "bucket")), "thinned")


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the rows ``a[i]`` and ``b[i]``, and all that share their labels, one label."""
    apart = label[a] != label[b]
    for x, y in zip(a[apart], b[apart]):
        low, high = sorted((label[x], label[y]))
        if low != high:
            label[label == high] = low


def merge_close(rows: pa.Table, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Join texts of different groups whose sketches are close."""
    unit, side, ids, group = (rows.column(name).to_numpy() for name in ("unit", "side", "id", "group"))
    sketch = rows.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(unit), -1)
    label, at, step = ids.copy(), np.arange(len(unit)), 0
    while len(at):
        step += 1
        at = at[:np.searchsorted(at, len(unit) - step)]
        at = at[unit[at] == unit[at + step]]
        a = at[(group[at] != group[at + step]) & ((side[at] < 0) | (side[at] != side[at + step]))]
        a = a[np.bitwise_count(sketch[a] ^ sketch[a + step]).sum(axis=1, dtype=np.int64) <= most_bits]
        merge(label, a, a + step)
    return ids, label


def merge_linked(rows: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join groups of which two texts share enough of their full shingle sets."""
    unit, side, group = (rows.column(name).to_numpy() for name in ("unit", "side", "group"))
    sets = rows.column("grams").combine_chunks()
    sizes, grams = np.diff(sets.offsets.to_numpy()), sets.flatten().to_numpy()
    bounds, label = np.concatenate([[0], np.cumsum(sizes)]), group.copy()
    cuts = np.flatnonzero(np.diff(unit)) + 1
    for first, end in zip([0, *cuts], [*cuts, len(unit)]):
        codes = np.unique(grams[bounds[first]:bounds[end]], return_inverse=True)[1]
        starts, there = bounds[first:end] - bounds[first], np.zeros(len(codes), bool)
        for row in range(first, end - 1):
            others = np.arange(row + 1, end)
            others = others[(label[others] != label[row]) & ((side[row] < 0) | (side[others] != side[row]))]
            if len(others):
                own = codes[starts[row - first]:starts[row - first] + sizes[row]]
                there[own] = True
                common = np.add.reduceat(there[codes], starts, dtype=np.int64)[others - first]
                there[own] = False
                linked = others[100 * common >= percent * (sizes[row] + sizes[others] - common)]
                merge(label, np.full(len(linked), row), linked)
    return group, label


def merged(units: DataFrame, join: Callable[[pa.Table, int], tuple[np.ndarray, np.ndarray]], limit: int) -> DataFrame:
    """Apply ``join`` to whole units; returns what it joined, at most one link a row."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            old, new = join(pa.Table.from_batches(parts), limit)
            return pa.RecordBatch.from_arrays([pa.array(old[old != new]), pa.array(new[old != new])], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                # The last unit may go on in the next batch.
                unit = batch.column("unit").to_numpy()
                cut = int(np.searchsorted(unit, unit[-1]))
                if cut:
                    yield links([*held, batch.slice(0, cut)])
                    held = []
                held.append(batch.slice(cut))
        if held:
            yield links(held)

    return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(compare, "a long, b long")


def links_between_groups(buckets: DataFrame, labelled: DataFrame, docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Links between groups whose texts share a bucket.

    Texts with close sketches are first gathered in families, so that each
    text's shingle set travels once and not once a pair.  A crowded bucket
    is one family as it is; a crowded family, as pages of one template form,
    is split by rare shingles.
    """
    rows = with_groups(buckets, labelled, F.lit(1))
    mixed = mixed_buckets(rows, BLOCK_SKETCHES)
    units = meetings(rows, mixed.where("not crowded"), BLOCK_SKETCHES).join(labelled.select("id", "sketch"), "id")
    crowds = rows.join(mixed.where("crowded").select("bucket", "first"), "bucket").select(F.col("id").alias("a"), F.col("first").alias("b"))
    close = merged(units, merge_close, most_differing_bits(percent / 100)).unionByName(crowds)
    families = stored(components(close).toDF("id", "bucket"), "families")
    rows = with_groups(families, labelled, F.col("n_shingles"))
    mixed = mixed_buckets(rows, BLOCK_SHINGLES)
    if not mixed.where("crowded").isEmpty():
        families = thinned(families, mixed, docs, n_words, percent)
        rows = with_groups(families, labelled, F.col("n_shingles"))
        mixed = mixed_buckets(rows, BLOCK_SHINGLES)
    sets = shingle_sets(docs.join(families, "id", "left_semi"), n_words).where(F.size("grams") > 0)
    return merged(meetings(rows, mixed, BLOCK_SHINGLES).join(sets, "id"), merge_linked, percent)


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union.

    Returns, per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set), ``component_id`` (smallest id it reaches through links, itself
    included) and ``kept`` (true for that document alone).  A text with
    fewer than ``n_words`` words is one shingle; null and empty texts have
    none and are linked with nothing.  Rows that share an id count as one
    document.  A null id is never linked and always kept.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(signatures(docs, n_words), "signatures")
    # Equal sets are one class, so any number of copies costs one comparison.
    classes = stored(signed.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b")
                     .agg(F.min("id").alias("id")), "classes")
    single = signed.where("n_shingles > 0").join(classes.select("id").distinct(), "id", "left_semi")
    buckets = stored(shared_buckets(single), "buckets")
    candidates = stored(central_pairs(buckets, single, percent / 100), "candidates")
    near = components(confirmed(candidates, docs, n_words, percent)).withColumnRenamed("node", "id")
    labelled = stored(single.select("id", "n_shingles", "sketch").join(near, "id", "left")
                      .select("id", "n_shingles", "sketch", F.coalesce("component", "id").alias("group")), "labelled")
    links = links_between_groups(buckets, labelled, docs, n_words, percent)
    joined = (labelled.select("id", "group").distinct()
              .join(components(links).withColumnRenamed("node", "group"), "group", "left"))
    groups = classes.join(joined.select("id", F.coalesce("component", "group").alias("component")), "id")
    groups = groups.select("set_a", "set_b", "component")
    found = signed.select("id", "n_shingles", "set_a", "set_b").join(groups, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.when(F.col("id").isNotNull(), F.col("component"))).otherwise(F.col("id"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    Rows that repeat an id are one document: they stay or go together.
    """
    groups = near_duplicates(docs, n_words, percent)
    dropped = stored(groups.where(~F.col("kept")).select(F.col("doc_id").alias("dropped_id")).distinct(), "dropped")
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), n_words=3, percent=85)


ship_by_value(__name__)
