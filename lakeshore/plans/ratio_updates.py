"""The price-to-rent table, kept current as zipped deliveries arrive.

Each area quarter keeps sums, counts and smallest names that can be merged.
A run opens only archives that no earlier run took in, leaves out rows that an
earlier delivery brought already, and adds what is left to the sums; nothing
else is computed again.  What a run writes counts only once its archives are
listed as taken in, so a run that stops halfway leaves no trace.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.arith import safe_ratio
from lakeshore.plans.housing import KEY, RATIO_COLUMNS, house_sales
from lakeshore.plans.housing_loads import ACTIONS, COLUMNS, member_name_pattern, member_periods
from lakeshore.session import work_dir
from lakeshore.sources.archives import archive_rows, bind_by_header
from lakeshore.sources.tables import read_table

#: Side, measure, count of deals and names of each kind of row.
MEASURES = {"transactions": ("sale", "PriceP50", "ParcelsNumber", ("NameDut", "NameGer")),
            "leases": ("lease", "RentP50", "RentsNumber", ("NameFre",))}
NAMES = ("NameFre", "NameDut", "NameGer")
SUMS = [f"{side}_{name}" for side, *_ in MEASURES.values() for name in ("rows", "total", "known", "deals")]
ARRIVAL = ["modificationTime", "path"]

TABLES = {
    "taken": "path string, run string",
    "rows": "action string, NISCode string, Date date, key long, other_key long, run string",
    "sums": ("NISCode string, Date date, modificationTime timestamp, path string, "
             + ", ".join(f"{name} {'long' if name.endswith(('rows', 'known')) else 'double'}" for name in SUMS)
             + "".join(f", {name} string" for name in NAMES) + ", run string"),
    "log": ("path string, NISCode string, Date date, change string, RentP50 double, PriceP50 double, "
            "PriceToRentRatio double, run string"),
}


def committed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Rows of a table that finished runs wrote."""
    def read(table: str) -> DataFrame:
        try:
            return spark.read.schema(TABLES[table]).parquet(f"{base}/{table}")
        except AnalysisException:
            return spark.createDataFrame([], TABLES[table])

    return read(name).join(read("taken").select("run").distinct(), "run", "left_semi")


def row_keys(columns: list[str]) -> list[Column]:
    """Two hashes that rows share only if they are equal in all columns, nulls included."""
    told = [part for name in columns for part in (F.col(name), F.col(name).isNull())]
    return [F.xxhash64(*told).alias("key"), F.xxhash64(*reversed(told)).alias("other_key")]


def delivered_rows(archives: DataFrame) -> DataFrame:
    """Each distinct lease and house sale with the first archive that brings it."""
    unpacked = member_periods(archive_rows(archives, member_name_pattern()))
    arrivals, parts = archives.select("path", F.col("modificationTime").cast("timestamp").alias("modificationTime")), []
    for action in ACTIONS:
        side, measure, deals, names = MEASURES[action]
        columns = [*COLUMNS[action][0], *COLUMNS[action][1]]
        rows = bind_by_header(unpacked.where(F.col("action") == action), *COLUMNS[action]).where("complete")
        rows = house_sales(rows) if action == "transactions" else rows
        parts.append(rows.select("path", F.lit(action).alias("action"), "NISCode", "Date", *row_keys([*columns, "level"]),
                                 F.lit(side).alias("side"), F.col(measure).alias("measure"), F.col(deals).alias("deals"),
                                 *((F.col(name) if name in names else F.lit(None).cast("string")).alias(name) for name in NAMES)))
    rows = parts[0].unionByName(parts[1]).join(arrivals, "path")
    values = F.struct("side", "measure", "deals", *NAMES)
    return (rows.groupBy("action", *KEY, "key", "other_key")
            .agg(F.min(F.struct(*ARRIVAL)).alias("arrival"), F.first(values).alias("row"))
            .select("action", *KEY, "key", "other_key", "arrival.*", "row.*"))


def summed(rows: DataFrame) -> DataFrame:
    """Mergeable sums per area quarter and archive."""
    sums = []
    for side, *_ in MEASURES.values():
        own = F.col("side") == side
        sums += [F.count_if(own).alias(f"{side}_rows"), F.sum(F.when(own, F.col("measure"))).alias(f"{side}_total"),
                 F.count(F.when(own, F.col("measure"))).alias(f"{side}_known"), F.sum(F.when(own, F.col("deals"))).alias(f"{side}_deals")]
    return rows.groupBy(*KEY, *ARRIVAL).agg(*sums, *(F.min(name).alias(name) for name in NAMES))


def merged(sums: DataFrame, merge) -> DataFrame:
    """Ratio columns from sums; ``merge`` says how an aggregate gathers them."""
    total = {name: merge(F.sum(name)) for name in SUMS}
    mean = lambda side: F.when(total[f"{side}_known"] > 0, total[f"{side}_total"] / total[f"{side}_known"])
    return {"RentP50": mean("lease"), "RentsNumber": total["lease_deals"], "PriceP50": mean("sale"), "ParcelsNumber": total["sale_deals"],
            **{name: merge(F.min(name)) for name in NAMES}, "listed": (total["lease_rows"] > 0) & (total["sale_rows"] > 0)}


def take_in(spark: SparkSession, archives: DataFrame, base: str) -> None:
    """Add the archives that are new to the table and the log under ``base``."""
    run = uuid.uuid4().hex
    new = archives.join(committed(spark, base, "taken"), "path", "left_anti")
    known = committed(spark, base, "rows").select("action", *KEY, "key", "other_key")
    staged = work_dir(spark, "ratio_rows")
    delivered_rows(new).join(known, ["action", *KEY, "key", "other_key"], "left_anti").write.parquet(staged)
    rows = spark.read.parquet(staged)
    save = lambda df, name: df.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{base}/{name}")

    save(rows.select("action", *KEY, "key", "other_key"), "rows")
    sums = summed(rows)
    save(sums, "sums")
    earlier = committed(spark, base, "sums").drop("run").join(sums.select(*KEY).distinct(), KEY, "left_semi")
    earlier = earlier.groupBy(*KEY).agg(*(F.sum(name).alias(name) for name in SUMS), *(F.min(name).alias(name) for name in NAMES))
    # What was there before comes first, as its arrival is null.
    steps = sums.unionByName(earlier, allowMissingColumns=True)
    order = Window.partitionBy(*KEY).orderBy(*ARRIVAL)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = steps.select(*KEY, "path", *(column.alias(name) for name, column in merged(steps, lambda agg: agg.over(upto)).items()), *ARRIVAL[:1])
    states = states.withColumn("change", F.when(F.lag("listed").over(order), "revised").otherwise("added"))
    log = states.where("path is not null and listed").select("path", *KEY, "change", "RentP50", "PriceP50",
                                                              safe_ratio("PriceP50", "RentP50").alias("PriceToRentRatio"))
    save(log, "log")
    save(new.select("path").distinct().coalesce(1), "taken")


def current_ratios(spark: SparkSession, base: str) -> DataFrame:
    """The price-to-rent table of all archives taken in so far."""
    sums = committed(spark, base, "sums")
    table = sums.groupBy(*KEY).agg(*(column.alias(name) for name, column in merged(sums, lambda agg: agg).items())).where("listed")
    return table.withColumn("PriceToRentRatio", safe_ratio("PriceP50", "RentP50")).select(*RATIO_COLUMNS)


def ratio_increment(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Take in new deliveries; returns which area quarters each one added or revised.

    With a ``base`` from an earlier run, only later archives are opened.
    """
    base = base or work_dir(spark, "ratio_updates")
    take_in(spark, read_table(spark, folder, "housing_archives"), base)
    return committed(spark, base, "log").drop("run")
