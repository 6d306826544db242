"""Housing load pipeline: zipped quarterly deliveries -> lake -> warehouse -> ratio.

* ``land_archives`` unpacks the selected members of every archive in one
  parallel job, binds cells by each member's own header, marks rows with
  an empty cell as incomplete, and lands the complete rows per action,
  level and quarter as typed Parquet and as comma CSV with a header.
  A log records the landed members: a later delivery of a landed quarter
  adds to it, a rerun after a stop replaces what it had begun, and logged
  members are skipped.
* ``load_warehouse`` rebuilds every quarter that has newly landed members in
  one warehouse table per action and level, keeping only house private
  sales for transactions, and records the members.
* ``housing_archives_to_ratio`` chains both and publishes the
  price-to-rent tables per level.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.dates import date_from_file_name
from lakeshore.plans.housing import house_sales, publish_by_level, ratio_frame, read_published
from lakeshore.session import checkpoint_root, work_dir
from lakeshore.sinks.lake import by_partition, write_periods
from lakeshore.sources.archives import archive_lines, archive_rows, bind_by_header, row_complete
from lakeshore.sources.tables import (LEASES_NUMBER_COLUMNS, LEASES_TEXT_COLUMNS, SALES_NUMBER_COLUMNS,
                                      SALES_TEXT_COLUMNS, read_table)

ACTIONS = {"transactions": "Transactions", "leases": "Rents"}
PERIOD = ["action", "level", "Date"]
COLUMNS = {
    "transactions": (SALES_TEXT_COLUMNS, SALES_NUMBER_COLUMNS),
    "leases": (LEASES_TEXT_COLUMNS, LEASES_NUMBER_COLUMNS),
}
PERIOD_SCHEMA = T.StructType([
    T.StructField("action", T.StringType()), T.StructField("level", T.StringType()),
    T.StructField("Date", T.DateType()), T.StructField("rows", T.LongType()),
])
MEMBER_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("member", T.StringType()),
                              *PERIOD_SCHEMA.fields])
MEMBER = ["path", "member", *PERIOD]


def member_name_pattern(actions=None, levels=None, years=None, months=None) -> str:
    """Regular expression for '{Level}WideRealEstate{Transactions|Rents}_{YYYYMMDD}.csv'
    restricted to the chosen actions, levels, years and quarter-end months."""
    def alt(values, width=None):
        if values is None:
            return r"\d{%d}" % width if width else r"[A-Za-z]+"
        return "(?:" + "|".join(str(v).zfill(width) if width else str(v) for v in values) + ")"
    files = "(?:" + "|".join(ACTIONS[a] for a in (actions or ACTIONS)) + ")"
    return (alt(levels) + "WideRealEstate" + files + "_" + alt(years, 4) + alt(months, 2) + r"\d{2}\.csv")


STAGED_SCHEMA = ("path string, member string, names array<string>, cells array<string>, "
                 "level string, Date date, action string")


def table_schema(action: str) -> T.StructType:
    """Columns of a landed or loaded housing table: codes as text, measures as doubles."""
    text_cols, number_cols = COLUMNS[action]
    return T.StructType([T.StructField(c, T.StringType()) for c in text_cols]
                        + [T.StructField(c, T.DoubleType()) for c in number_cols]
                        + [T.StructField("level", T.StringType()), T.StructField("Date", T.DateType())])


def _member_log(spark: SparkSession, path: str) -> DataFrame:
    """The members recorded at ``path``; an empty log is created on first use."""
    try:
        return spark.read.schema(MEMBER_SCHEMA).parquet(path)
    except AnalysisException:
        spark.createDataFrame([], MEMBER_SCHEMA).write.mode("append").parquet(path)
        return spark.read.schema(MEMBER_SCHEMA).parquet(path)


def read_housing(spark: SparkSession, path: str, action: str) -> DataFrame:
    schema = table_schema(action)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def member_periods(lines: DataFrame) -> DataFrame:
    """Add each line's period: action, level and quarter-end Date from its member name."""
    action = F.when(F.col("member").contains("WideRealEstateRents_"), F.lit("leases")).otherwise(F.lit("transactions"))
    return lines.select("*", action.alias("action"),
                        F.regexp_extract("member", r"([^/]*)WideRealEstate", 1).alias("level"),
                        date_from_file_name("member").alias("Date"))


def land_archives(spark: SparkSession, archives: DataFrame, lake: str, actions=None, levels=None,
                  years=None, months=None, write_csv: bool = True) -> DataFrame:
    """Land the selected members as Parquet (and CSV unless ``write_csv`` is off);
    return rows read and kept per period.

    Members that the lake's log records are not even decompressed.  The
    others are unpacked once into a staging table, which every later step
    reads.  A quarter that a new delivery touches is written again, with the
    rows that earlier deliveries brought; the delivery a row came with is kept
    beside it, so that landing it again replaces exactly its own rows.
    """
    actions = list(actions or ACTIONS)
    log_path = f"{lake}/_members"
    landed = _member_log(spark, log_path).groupBy("path").agg(F.collect_set("member").alias("landed"))
    rows = archive_rows(archives.join(landed, "path", "left"), member_name_pattern(actions, levels, years, months), name_empty=True)
    staging = work_dir(spark, "housing_staging")
    member_periods(rows).write.partitionBy("action").parquet(staging)
    staged = spark.read.schema(STAGED_SCHEMA).parquet(staging)
    members = stored_members(staged, work_dir(spark, "housing_members"))
    for action in actions:
        own = members.where(F.col("action") == action)
        text_cols, number_cols = COLUMNS[action]
        parsed = bind_by_header(staged.where((F.col("action") == action) & F.col("cells").isNotNull()), text_cols, number_cols)
        kept = parsed.where("complete").select(*text_cols, *number_cols, F.sha1("path").alias("delivery"), "level", "Date")
        again = landed_rows(spark, f"{lake}/parquet/{action}", kept.schema)
        if again is not None:
            again = again.join(own.select("level", "Date").distinct(), ["level", "Date"], "left_semi")
            kept = kept.unionByName(again.join(own.select(F.sha1("path").alias("delivery")).distinct(), "delivery", "left_anti"))
        write_periods(kept, f"{lake}/parquet/{action}", ["level", "Date"])
        if write_csv:
            touched = own.select("level", "Date").distinct()
            whole = landed_rows(spark, f"{lake}/parquet/{action}", kept.schema)
            if whole is not None:
                write_periods(whole.join(touched, ["level", "Date"], "left_semi").drop("delivery"), f"{lake}/csv/{action}",
                              ["level", "Date"], fmt="csv", compression=None, header=True)
    members.select(*MEMBER, F.col("rows_kept").alias("rows")).write.mode("append").parquet(log_path)
    return members.groupBy(*PERIOD).agg(F.sum("rows_read").alias("rows_read"), F.sum("rows_kept").alias("rows_kept"))


def stored_members(staged: DataFrame, path: str) -> DataFrame:
    """Rows read and kept per unpacked member, written to ``path``; 0 for a header alone."""
    present = F.col("cells").isNotNull()
    members = staged.groupBy(*MEMBER).agg(F.count_if(present).alias("rows_read"), F.count_if(present & row_complete()).alias("rows_kept"))
    members.write.parquet(path)
    return staged.sparkSession.read.schema(members.schema).parquet(path)


def landed_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Rows landed at ``path`` so far; None before the first ones."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def load_warehouse(spark: SparkSession, lake: str, warehouse: str, actions=None) -> DataFrame:
    """Rebuild the quarters with landed members that the warehouse has not recorded
    yet; return the members loaded so far."""
    actions = list(actions or ACTIONS)
    log_path = f"{warehouse}/_members"
    checkpoint_root(spark)
    todo = (_member_log(spark, f"{lake}/_members").where(F.col("action").isin(actions))
            .join(_member_log(spark, log_path).select(*MEMBER), MEMBER, "left_anti").checkpoint())
    for action in actions:
        quarters = todo.where(F.col("action") == action).select("Date").distinct()
        rows = read_housing(spark, f"{lake}/parquet/{action}", action).join(quarters, "Date", "left_semi")
        if action == "transactions":
            rows = house_sales(rows)
        write_periods(rows, f"{warehouse}/{action}", ["Date"], compression=None)
    todo.write.mode("append").parquet(log_path)
    return spark.read.schema(MEMBER_SCHEMA).parquet(log_path)


def warehouse_counts(spark: SparkSession, warehouse: str, actions=None) -> DataFrame:
    """Rows per action, level and quarter in the warehouse tables."""
    frames = []
    for action in list(actions or ACTIONS):
        t = read_housing(spark, f"{warehouse}/{action}", action)
        frames.append(t.groupBy("level", "Date").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(action).alias("action"), "level", "Date", "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def warehouse_table(spark: SparkSession, warehouse: str, action: str, level: str) -> DataFrame:
    """One warehouse table, chosen by action and geographic level.

    Levels lie side by side in the files of a quarter: a folder for each
    would hold a few kilobytes.
    """
    return read_housing(spark, f"{warehouse}/{action}", action).where(F.col("level") == F.lit(level))


def warehouse_tables(spark: SparkSession, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """The loaded (sales, leases) warehouse tables, each with ``level`` and ``Date``."""
    return (read_housing(spark, f"{warehouse}/transactions", "transactions"),
            read_housing(spark, f"{warehouse}/leases", "leases"))


# --------------------------------------------------------------------------
# Jobs over the test tables

def archive_member_rows(spark: SparkSession, folder: str, members: list[str] | None = None) -> DataFrame:
    """Data lines of the chosen members (default all) of every delivery archive."""
    lines = archive_lines(read_table(spark, folder, "housing_archives"), members)
    return lines.select("path", "member", "line_number", "line")


def housing_archives_to_lake(spark: SparkSession, folder: str, lake: str | None = None, **selection) -> DataFrame:
    """Land every delivery member as Parquet and CSV; report rows read and kept per period."""
    lake = lake or work_dir(spark, "housing_lake")
    return land_archives(spark, read_table(spark, folder, "housing_archives"), lake, **selection)


def load_tables_to_warehouse(sales: DataFrame, leases: DataFrame, warehouse: str) -> None:
    """Append loaded housing rows to one table per action and level, dated from the file name."""
    for action, rows in (("transactions", house_sales(sales)), ("leases", leases)):
        dated = rows.select("*", F.regexp_extract("source_file", r"([^/]*)WideRealEstate", 1).alias("level"),
                            date_from_file_name("source_file").alias("Date"))
        by_partition(dated, ["Date"]).write.mode("append").partitionBy("Date").parquet(f"{warehouse}/{action}")


def housing_lake_to_warehouse(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """House private sales and every lease, appended per action and level and read back."""
    warehouse = warehouse or work_dir(spark, "housing_warehouse")
    load_tables_to_warehouse(read_table(spark, folder, "housing_sales"),
                             read_table(spark, folder, "housing_leases"), warehouse)
    sales, leases = warehouse_tables(spark, warehouse)
    cols = ["level", "Date", "NISCode", "NameFre", "NameDut", "NameGer"]
    return (sales.select(F.lit("transactions").alias("action"), *cols,
                         F.col("PriceP50").alias("p50"), F.col("ParcelsNumber").alias("n"))
            .unionByName(leases.select(F.lit("leases").alias("action"), *cols,
                                       F.col("RentP50").alias("p50"), F.col("RentsNumber").alias("n"))))


def housing_archives_to_ratio(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Deliveries to the price-to-rent table: land, load, then aggregate, join and divide."""
    base = base or work_dir(spark, "housing_pipeline")
    land_archives(spark, read_table(spark, folder, "housing_archives"), f"{base}/lake", write_csv=False)
    load_warehouse(spark, f"{base}/lake", f"{base}/warehouse")
    sales, leases = warehouse_tables(spark, f"{base}/warehouse")
    publish_by_level(ratio_frame(sales, leases), f"{base}/ratio")
    return read_published(spark, f"{base}/ratio")


def housing_reload_restart(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Run landing and loading twice, as after a stop; warehouse rows per period after each run."""
    base = base or work_dir(spark, "housing_reload")
    archives = read_table(spark, folder, "housing_archives")
    runs = []
    for run in ("first", "second"):
        land_archives(spark, archives, f"{base}/lake")
        load_warehouse(spark, f"{base}/lake", f"{base}/warehouse")
        counts = warehouse_counts(spark, f"{base}/warehouse")
        snapshot = f"{base}/counts_{run}"
        counts.write.mode("overwrite").parquet(snapshot)
        runs.append(spark.read.schema(PERIOD_SCHEMA).parquet(snapshot).withColumnRenamed("rows", f"rows_{run}"))
    periods = _member_log(spark, f"{base}/lake/_members").select(*PERIOD).distinct()
    return (periods.join(runs[0], PERIOD, "left").join(runs[1], PERIOD, "left")
            .select(*PERIOD, F.coalesce("rows_first", F.lit(0)).cast("long").alias("rows_first"),
                    F.coalesce("rows_second", F.lit(0)).cast("long").alias("rows_second")))


# Reference SQL (DuckDB) for the warehouse load of the loaded tables.
HOUSING_LAKE_TO_WAREHOUSE_SQL = r"""
SELECT 'transactions' AS action, regexp_extract(source_file, '([^/]*)WideRealEstate', 1) AS level,
       CAST(strptime(regexp_extract(source_file, '(\d{8})\.csv$', 1), '%Y%m%d') AS DATE) AS Date,
       NISCode, NameFre, NameDut, NameGer, PriceP50 AS p50, ParcelsNumber AS n
FROM housing_sales WHERE ParcelNature = '200' AND TransactionType = 'VENTEIMMEUB'
UNION ALL
SELECT 'leases', regexp_extract(source_file, '([^/]*)WideRealEstate', 1),
       CAST(strptime(regexp_extract(source_file, '(\d{8})\.csv$', 1), '%Y%m%d') AS DATE),
       NISCode, NameFre, NameDut, NameGer, RentP50, RentsNumber
FROM housing_leases
"""
