"""Mix sources to target weights by pivotal dependent rounding.

Each source gets a target number of words; its documents then deserve a
fractional number of copies.  Documents are paired: mass (words) moves from
one to the other in a random direction until one of the two is a whole copy
or none.  Every move keeps the pair's total, so a source ends within half
a document of its target, and every document keeps its expected share.  Pairs
are settled inside small groups, and what each group leaves over meets in
the next level of a tree.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.components import stored
from lakeshore.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Documents settled together at one node of the tree.
GROUP = 200


def uniform(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the given values alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: int) -> DataFrame:
    """Target words per source: ``share`` of all words, dealt by weight.

    ``sizes`` has ``source`` and ``size``.  Weights go to the sources in code
    point order, null last, and repeat.  No target exceeds ``most_copies``
    times its source; the excess goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("members"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.array(*map(F.lit, map(float, weights)))[place % len(weights)])
    weighted = weighted.withColumn("cap", (most_copies * F.col("source_size")).cast("double"))
    # Sources fill up in order of cap per weight; the level is what one unit
    # of weight receives once the full ones are set aside.
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    wanted = share * F.sum("source_size").over(Window.partitionBy())
    levels = weighted.withColumn("level", (wanted - full) / left)
    level = F.max(F.when(F.col("cap") / F.col("weight") >= F.col("level"), F.col("level"))).over(Window.partitionBy())
    return levels.withColumn("level", level).select(
        "source", "source_size", "members", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def settle(state: Column, unit: Column) -> Column:
    """Move mass between the open unit and the next until one is settled."""
    open_, size, mass = state["open"], unit["size"], unit["mass"]
    rise = F.least(open_["size"] - open_["mass"], mass)
    fall = F.least(open_["mass"], size - mass)
    up = unit["draw"] * (rise + fall) < fall
    closes = F.when(up, open_["size"] - open_["mass"] <= mass).otherwise(open_["mass"] <= size - mass)
    moved = F.when(up, rise).otherwise(-fall)
    carry = F.when(closes, F.struct(unit["id"].alias("id"), size.alias("size"), (mass - moved).alias("mass"))
                   ).otherwise(F.struct(open_["id"].alias("id"), open_["size"].alias("size"),
                                        (open_["mass"] + moved).alias("mass")))
    settled = F.struct(F.when(closes, open_["id"]).otherwise(unit["id"]).alias("id"), (up == closes).alias("extra"))
    return F.struct(carry.alias("open"), F.concat(state["settled"], F.array(settled)).alias("settled"))


def round_copies(units: DataFrame, seed: int) -> DataFrame:
    """Decide for every unit whether it gets the copy its ``mass`` is part of.

    ``units`` has ``source``, ``id``, ``size`` (positive), ``mass`` (0 to
    size) and ``members`` (units of the source).
    """
    open_ = units.select("source", "id", F.col("size").cast("double"), F.col("mass").cast("double"), "members")
    most = units.agg(F.max("members")).first()[0] or 0
    decided, level = [], 0
    while level == 0 or most > 1:
        groups = F.ceil(F.col("members") / GROUP)
        group = F.pmod(F.xxhash64("source", "id", F.lit(seed), F.lit(level)), groups)
        draw = uniform(F.lit("draw"), F.lit(seed), F.lit(level), F.col("source"), F.col("id"))
        gathered = (open_.withColumn("group", group).withColumn("members", groups)
                    .groupBy("source", "members", "group")
                    .agg(F.sort_array(F.collect_list(F.struct(draw.alias("draw"), "id", "size", "mass"))).alias("units")))
        first = F.col("units")[0]
        start = F.struct(F.struct(first["id"].alias("id"), first["size"].alias("size"), first["mass"].alias("mass")).alias("open"),
                         F.filter(F.array(F.struct(first["id"].alias("id"), F.lit(False).alias("extra"))),
                                  lambda _: F.lit(False)).alias("settled"))
        # A second draw decides the moves, as the first one orders the units.
        rest = F.transform(F.slice("units", F.lit(2), F.size("units")), lambda u: F.struct(
            u["id"].alias("id"), u["size"].alias("size"), u["mass"].alias("mass"), uniform(u["draw"], u["id"]).alias("draw")))
        folded = stored(gathered.select("source", "members", F.aggregate(rest, start, settle).alias("fold")), "rounding")
        decided.append(folded.select("source", F.explode("fold.settled").alias("unit")).select("source", "unit.*"))
        open_ = folded.select("source", "fold.open.*", "members")
        most, level = math.ceil(most / GROUP), level + 1
    # One unit per source stays open; the nearer whole keeps the source closest.
    result = open_.select("source", "id", (2 * F.col("mass") >= F.col("size")).alias("extra"))
    for part in decided:
        result = result.unionByName(part)
    return result


def copies_per_document(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                        most_copies: int = 2, seed: int = 1) -> DataFrame:
    """Copies of each document in a mix of ``share`` times all words.

    Returns one row per distinct ``source`` and ``doc_id`` with ``copies``
    (0 to ``most_copies``), ``source_size`` and ``target``.  Rows that share
    both count as one document of their total size.  A document without
    words, or of null text, gets copies at its source's rate but takes no
    words; a source without words is copied once.  Null sources form a
    source of their own.
    """
    sized = docs.select("source", F.col("doc_id").alias("id"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size"))
    units = stored(sized.groupBy("source", "id").agg(F.sum("size").alias("size")), "units")
    targets = stored(source_targets(units, weights, share, most_copies), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    units = (units.join(targets.withColumnRenamed("source", "target_source"),
                        F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
             .withColumn("whole", F.floor(rate + 1e-12)).withColumn("part", F.greatest(rate - F.col("whole"), F.lit(0.0))))
    extra = round_copies(units.where("size > 0").withColumn("mass", F.col("size") * F.col("part")), seed)
    extra = extra.toDF("extra_source", "extra_id", "extra")
    joined = units.join(extra, F.col("source").eqNullSafe(F.col("extra_source")) & F.col("id").eqNullSafe(F.col("extra_id")), "left")
    wordless = uniform(F.lit("wordless"), F.lit(seed), F.col("source"), F.col("id")) < F.col("part")
    copies = F.col("whole") + F.coalesce("extra", wordless).cast("long")
    return joined.select("source", F.col("id").alias("doc_id"), copies.alias("copies"), "source_size", "target")


def with_copies(docs: DataFrame, **options) -> DataFrame:
    """Every row of ``docs``, whole in ``row``, beside its ``mix`` of copies and targets."""
    plan = copies_per_document(docs, **options).select(F.struct("source", "doc_id", "copies", "source_size", "target").alias("mix"))
    return docs.select(F.struct("*").alias("row")).join(
        plan, F.col("row")["source"].eqNullSafe(F.col("mix")["source"]) & F.col("row")["doc_id"].eqNullSafe(F.col("mix")["doc_id"]))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as its copies say."""
    copies = F.explode(F.array_repeat(F.lit(1), F.col("mix.copies").cast("int")))
    return with_copies(docs, **options).select("row", copies).select("row.*")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of all documents' words takes from each."""
    docs = read_table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", "text").withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    return with_copies(sized).select("row.doc_id", "row.size", "mix.source_size", "mix.target",
                                     (F.col("mix.copies") * F.col("row.size")).alias("taken"))
