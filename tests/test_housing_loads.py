"""Archive unpacking and the housing load pipeline, against a brute-force
reading of the same zip files with Python's zipfile."""

from __future__ import annotations

import datetime as dt
import io
import tempfile
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeshore.plans import housing_loads as L
from lakeshore.sources.archives import archive_lines
from tests.conftest import assert_same_rows, duck, scale_dir


def brute_force_lines(folder):
    rows = []
    for rec in pq.read_table(f"{folder}/housing_archives.parquet").to_pylist():
        with zipfile.ZipFile(io.BytesIO(rec["content"])) as z:
            for name in z.namelist():
                text = z.read(name).decode("utf-8", errors="replace")
                lines = text.split("\n")
                if lines and lines[-1] == "":
                    lines = lines[:-1]
                lines = [ln[:-1] if ln.endswith("\r") else ln for ln in lines]
                rows += [(rec["path"], name, i, ln) for i, ln in enumerate(lines[1:], start=1)]
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_member_lines_match_brute_force(spark, scale):
    folder = scale_dir(scale)
    assert_same_rows(L.archive_member_rows(spark, folder), brute_force_lines(folder))


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text.encode("utf-8"))
    return buf.getvalue()


# Made-up deliveries: one archive lacks the regional member, headers differ
# (one member has no Fictious column), one row has an empty cell.
SALES_HEAD = "NISCode;Fictious;NameFre;NameDut;NameGer;TransactionType;ParcelNature;ParcelsNumber;PriceP25;PriceP50;PriceP75;ParcelsAreaP25;ParcelsAreaP50;ParcelsAreaP75"
SALES_HEAD_NO_FICT = SALES_HEAD.replace("Fictious;", "")
RENTS_HEAD = "NISCode;NameFre;NameDut;NameGer;RegistrationType;LessorType;TakerType;RentsNumber;RentP25;RentP50;RentP75;ChargesP25;ChargesP50;ChargesP75;TotalRentP25;TotalRentP50;TotalRentP75"


@pytest.fixture()
def archives(spark):
    a1 = _zip({
        "NationalWideRealEstateTransactions_20200331.csv":
            SALES_HEAD + "\r\n01000;0;Bel;Bel;Bel;VENTEIMMEUB;200;2;1;200000;3;4;5;6\r\n"
            "01000;0;Bel;Bel;Bel;VENTEIMMEUB;200;6;1;280000;3;4;5;6\r\n"
            "01000;0;Bel;Bel;;VENTEIMMEUB;200;6;1;999999;3;4;5;6\r\n",
        "RegionalWideRealEstateTransactions_20200331.csv":
            SALES_HEAD_NO_FICT + "\r\n02000;Wal;Wal;Wal;VENTEIMMEUB;200;1;1;100000;3;4;5;6\r\n",
    })
    a2 = _zip({
        "NationalWideRealEstateRents_20200331.csv":
            RENTS_HEAD + "\r\n01000;Bel;Bel;Bel;NEW;PRIVATE;PRIVATE;10;1;600;3;4;5;6;7;8;9\r\n"
            "01000;Bel;Bel;Bel;NEW;PRIVATE;COMPANY;30;1;1000;3;4;5;6;7;8;9\r\n",
    })
    rows = [("file:/l/t/a1.zip", dt.datetime(2020, 4, 1), len(a1), a1),
            ("file:/l/l/a2.zip", dt.datetime(2020, 4, 1), len(a2), a2)]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")


def test_missing_member_gives_no_rows(spark, archives):
    lines = archive_lines(archives, members=["RegionalWideRealEstateTransactions_20200331.csv",
                                             "RegionalWideRealEstateRents_20200331.csv"])
    assert [(r.path, r.line_number) for r in lines.collect()] == [("file:/l/t/a1.zip", 1)]


def test_landing_reports_and_reruns(spark, archives):
    lake = tempfile.mkdtemp(prefix="housing-lake-")
    report = {(r.action, r.level): (r.rows_read, r.rows_kept) for r in L.land_archives(spark, archives, lake).collect()}
    assert report == {("transactions", "National"): (3, 2), ("transactions", "Regional"): (1, 1),
                      ("leases", "National"): (2, 2)}
    landed = L.read_housing(spark, f"{lake}/parquet/transactions", "transactions")
    assert landed.count() == 3
    assert landed.where(F.col("level") == "Regional").first().Fictious is None
    assert landed.where(F.col("NISCode") == "01000").first().NISCode == "01000"
    again = L.land_archives(spark, archives, lake)
    assert again.count() == 0
    assert L.read_housing(spark, f"{lake}/parquet/transactions", "transactions").count() == 3
    csv = spark.read.option("header", True).csv(f"{lake}/csv/leases")
    assert csv.count() == 2 and "RentP50" in csv.columns


def test_archives_to_ratio_end_to_end(spark, archives):
    base = tempfile.mkdtemp(prefix="housing-e2e-")
    L.land_archives(spark, archives, f"{base}/lake")
    L.load_warehouse(spark, f"{base}/lake", f"{base}/warehouse")
    L.load_warehouse(spark, f"{base}/lake", f"{base}/warehouse")
    counts = {(r.action, r.level): r.rows for r in L.warehouse_counts(spark, f"{base}/warehouse").collect()}
    assert counts == {("transactions", "National"): 2, ("transactions", "Regional"): 1, ("leases", "National"): 2}
    from lakeshore.plans.housing import ratio_frame
    sales, leases = L.warehouse_tables(spark, f"{base}/warehouse")
    r = ratio_frame(sales, leases).collect()
    assert len(r) == 1 and r[0].RentP50 == 800.0 and r[0].PriceP50 == 240000.0 and r[0].PriceToRentRatio == 300.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reload_restart_never_grows(spark, scale):
    rows = L.housing_reload_restart(spark, scale_dir(scale)).collect()
    assert rows and all(r.rows_first == r.rows_second for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lake_to_warehouse_matches_sql(spark, scale):
    folder = scale_dir(scale)
    assert_same_rows(L.housing_lake_to_warehouse(spark, folder),
                     duck(folder).execute(L.HOUSING_LAKE_TO_WAREHOUSE_SQL).fetchall())


def test_warehouse_table_by_action_and_level(spark, archives):
    base = tempfile.mkdtemp(prefix="housing-wh-")
    L.land_archives(spark, archives, f"{base}/lake", write_csv=False)
    L.load_warehouse(spark, f"{base}/lake", f"{base}/warehouse")
    national = L.warehouse_table(spark, f"{base}/warehouse", "transactions", "National")
    assert national.count() == 2 and {r.level for r in national.collect()} == {"National"}


def test_byte_order_mark_and_trailing_separator(spark):
    # Made-up member with a byte-order mark and a separator at the end of every line.
    content = _zip({"NationalWideRealEstateRents_20200630.csv":
                    "\ufeff" + RENTS_HEAD + ";\r\n01000;Bel;Bel;Bel;NEW;PRIVATE;PRIVATE;10;1;600;3;4;5;6;7;8;9;\r\n"})
    archives = spark.createDataFrame([("file:/l/a.zip", dt.datetime(2020, 7, 1), len(content), content)],
                                     "path string, modificationTime timestamp, length bigint, content binary")
    lake = tempfile.mkdtemp(prefix="bom-lake-")
    report = L.land_archives(spark, archives, lake).collect()
    assert [(r.rows_read, r.rows_kept) for r in report] == [(1, 1)]
    row = L.read_housing(spark, f"{lake}/parquet/leases", "leases").first()
    assert row.NISCode == "01000" and row.RentP50 == 600.0


def brute_force_ratios(folder):
    """The archive-to-ratio chain in plain Python and pandas, for comparison."""
    import math
    import re

    import pandas as pd

    from lakeshore.sources.tables import (LEASES_NUMBER_COLUMNS, LEASES_TEXT_COLUMNS, SALES_NUMBER_COLUMNS,
                                          SALES_TEXT_COLUMNS)
    spec = {"Transactions": (SALES_TEXT_COLUMNS, SALES_NUMBER_COLUMNS),
            "Rents": (LEASES_TEXT_COLUMNS, LEASES_NUMBER_COLUMNS)}
    rows = {"Transactions": [], "Rents": []}
    for rec in pq.read_table(f"{folder}/housing_archives.parquet").to_pylist():
        with zipfile.ZipFile(io.BytesIO(rec["content"])) as z:
            for name in z.namelist():
                m = re.fullmatch(r"([A-Za-z]+)WideRealEstate(Transactions|Rents)_(\d{8})\.csv", name.rsplit("/", 1)[-1])
                if not m:
                    continue
                level, kind, ymd = m.groups()
                date = dt.date(int(ymd[:4]), int(ymd[4:6]), int(ymd[6:]))
                lines = z.read(name).decode("utf-8-sig").split("\n")
                if lines and lines[-1] == "":
                    lines = lines[:-1]
                lines = [ln[:-1] if ln.endswith("\r") else ln for ln in lines]
                header = lines[0].split(";")
                text_cols, number_cols = spec[kind]
                for line in lines[1:]:
                    cells = line.split(";")
                    named = [(h, cells[i] if i < len(cells) else "") for i, h in enumerate(header) if h]
                    if any(v == "" for _, v in named):
                        continue
                    cell = dict(named)
                    row = {c: cell.get(c) for c in text_cols}
                    row.update({c: float(cell[c]) if c in cell else None for c in number_cols})
                    row.update(level=level, Date=date)
                    rows[kind].append(row)
    sales = pd.DataFrame(rows["Transactions"]).drop_duplicates()
    leases = pd.DataFrame(rows["Rents"]).drop_duplicates()
    if sales.empty or leases.empty:
        return []
    sales = sales[(sales.ParcelNature == "200") & (sales.TransactionType == "VENTEIMMEUB")]
    r = leases.groupby(["NISCode", "Date"]).agg(RentP50=("RentP50", "mean"), RentsNumber=("RentsNumber", "sum"),
                                                NameFre=("NameFre", "min")).reset_index()
    p = sales.groupby(["NISCode", "Date"]).agg(PriceP50=("PriceP50", "mean"), ParcelsNumber=("ParcelsNumber", "sum"),
                                               NameDut=("NameDut", "min"), NameGer=("NameGer", "min")).reset_index()
    j = r.merge(p, on=["NISCode", "Date"], how="inner")

    def clean(v):
        return None if v is None or (isinstance(v, float) and math.isnan(v)) else v

    out = []
    for t in j.itertuples(index=False):
        rent, price = clean(t.RentP50), clean(t.PriceP50)
        ratio = price / rent if rent not in (None, 0) and price is not None else None
        out.append((t.NISCode, t.Date, rent, clean(t.RentsNumber), clean(t.NameFre), price, clean(t.ParcelsNumber),
                    clean(t.NameDut), clean(t.NameGer), ratio))
    return out


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_archives_to_ratio_matches_brute_force(spark, scale):
    folder = scale_dir(scale)
    want = brute_force_ratios(folder)
    got = L.housing_archives_to_ratio(spark, folder)
    assert_same_rows(got, want)
    if scale == "sf0.1":
        assert want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_report_matches_brute_force(spark, scale):
    import re
    folder = scale_dir(scale)
    counts: dict = {}
    for rec in pq.read_table(f"{folder}/housing_archives.parquet").to_pylist():
        with zipfile.ZipFile(io.BytesIO(rec["content"])) as z:
            for name in z.namelist():
                m = re.fullmatch(r"([A-Za-z]+)WideRealEstate(Transactions|Rents)_(\d{8})\.csv", name)
                if not m:
                    continue
                level, kind, ymd = m.groups()
                key = ("transactions" if kind == "Transactions" else "leases", level,
                       dt.date(int(ymd[:4]), int(ymd[4:6]), int(ymd[6:])))
                lines = [ln[:-1] if ln.endswith("\r") else ln
                         for ln in z.read(name).decode("utf-8-sig").split("\n")]
                if lines and lines[-1] == "":
                    lines = lines[:-1]
                header = lines[0].split(";")
                read, kept = counts.get(key, (0, 0))
                for line in lines[1:]:
                    cells = line.split(";")
                    ok = all((cells[i] if i < len(cells) else "") != "" for i, h in enumerate(header) if h)
                    read, kept = read + 1, kept + int(ok)
                counts[key] = (read, kept)
    got = {(r.action, r.level, r.Date): (r.rows_read, r.rows_kept)
           for r in L.housing_archives_to_lake(spark, folder).collect()}
    assert got == counts


def test_selection_by_action_level_year_and_month(spark, archives):
    lake = tempfile.mkdtemp(prefix="select-lake-")
    report = L.land_archives(spark, archives, lake, actions=["transactions"], levels=["Regional"],
                             years=[2020], months=[3]).collect()
    assert [(r.action, r.level, r.Date) for r in report] == [("transactions", "Regional", dt.date(2020, 3, 31))]
    assert L.land_archives(spark, archives, lake, years=[2019]).count() == 0


def test_archives_read_from_files(spark, tmp_path):
    from lakeshore.sources.archives import read_archives
    # Made-up delivery written as a zip file on disk, plus a file that is not a zip.
    folder = tmp_path / "landing" / "2020"
    folder.mkdir(parents=True)
    (folder / "delivery-000.zip").write_bytes(_zip({"NationalWideRealEstateRents_20200331.csv":
                                                    RENTS_HEAD + "\r\n01000;B;B;B;NEW;PRIVATE;PRIVATE;1;1;2;3;4;5;6;7;8;9\r\n"}))
    (folder / "notes.txt").write_text("not an archive")
    archives = read_archives(spark, str(tmp_path / "landing" / "*"))
    lines = archive_lines(archives).collect()
    assert [(r.member, r.line_number) for r in lines] == [("NationalWideRealEstateRents_20200331.csv", 1)]


def rents(quarter: str, *areas: str) -> dict[str, str]:
    rows = "".join(f"{area};Bel;Bel;Bel;NEW;PRIVATE;PRIVATE;10;1;600;3;4;5;6;7;8;9\r\n" for area in areas)
    return {f"NationalWideRealEstateRents_{quarter}.csv": f"{RENTS_HEAD}\r\n{rows}"}


def deliveries(spark, **members: dict[str, str]):
    rows = [(f"file:/l/{name}.zip", dt.datetime(2020, 7, 1), 1, _zip(files)) for name, files in members.items()]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")


def loaded_areas(spark, base):
    L.load_warehouse(spark, f"{base}/lake", f"{base}/warehouse", ["leases"])
    return sorted(r.NISCode for r in L.read_housing(spark, f"{base}/warehouse/leases", "leases").collect())


def test_later_delivery_adds_to_a_landed_quarter(spark, tmp_path):
    first, second = rents("20200331", "01000", "01000"), rents("20200331", "02000")
    assert L.land_archives(spark, deliveries(spark, a=first), f"{tmp_path}/lake").count() == 1
    assert loaded_areas(spark, tmp_path) == ["01000", "01000"]
    report = L.land_archives(spark, deliveries(spark, a=first, b=second), f"{tmp_path}/lake").collect()
    assert [(r.rows_read, r.rows_kept) for r in report] == [(1, 1)]
    assert loaded_areas(spark, tmp_path) == loaded_areas(spark, tmp_path) == ["01000", "01000", "02000"]


def test_landing_resumes_after_a_stop(spark, tmp_path, monkeypatch):
    archives = deliveries(spark, a=rents("20200331", "01000") | {
        "NationalWideRealEstateTransactions_20200331.csv": SALES_HEAD + "\r\n01000;0;B;B;B;VENTEIMMEUB;200;2;1;2;3;4;5;6\r\n"})
    write = L.write_periods

    def stops(rows, path, *args, **kwargs):
        if "csv" in path:
            raise RuntimeError("stopped")
        write(rows, path, *args, **kwargs)

    monkeypatch.setattr(L, "write_periods", stops)
    with pytest.raises(RuntimeError):
        L.land_archives(spark, archives, f"{tmp_path}/lake")
    assert L.read_housing(spark, f"{tmp_path}/lake/parquet/transactions", "transactions").count() == 1
    monkeypatch.setattr(L, "write_periods", write)
    assert L.land_archives(spark, archives, f"{tmp_path}/lake").count() == 2
    assert L.read_housing(spark, f"{tmp_path}/lake/parquet/transactions", "transactions").count() == 1
    assert loaded_areas(spark, tmp_path) == ["01000"]


def test_quoted_cells_keep_their_columns(spark, tmp_path):
    # Made-up member whose quoted names hold a separator, a quote and a line break.
    row = '01000;"Bel; ""Gium""\nNord";Bel;"Bel";NEW;PRIVATE;PRIVATE;10;1;600;3;4;5;6;7;8;9\r\n'
    archives = deliveries(spark, a={"NationalWideRealEstateRents_20200331.csv": f"{RENTS_HEAD}\r\n{row}"})
    L.land_archives(spark, archives, f"{tmp_path}/lake")
    found = L.read_housing(spark, f"{tmp_path}/lake/parquet/leases", "leases").collect()
    assert [(r.NameFre, r.NameGer, r.RentP50) for r in found] == [('Bel; "Gium"\nNord', "Bel", 600.0)]


def test_published_ratios_are_replaced_whole(spark, tmp_path):
    from lakeshore.plans.housing import publish_by_level, ratio_frame, read_published
    from lakeshore.sources.tables import read_tables
    ratios = ratio_frame(*read_tables(spark, scale_dir("sf0.01"), "housing_sales", "housing_leases"))
    publish_by_level(ratios, f"{tmp_path}/ratio")
    level = ratios.first().level
    fewer = ratios.where(F.col("level") != level)
    publish_by_level(fewer, f"{tmp_path}/ratio")
    assert read_published(spark, f"{tmp_path}/ratio").count() == fewer.count() < ratios.count()


def test_header_only_member_and_repeated_column(spark):
    # Made-up members: one has a header alone, the other names a column twice.
    content = _zip({"NationalWideRealEstateRents_20200630.csv": RENTS_HEAD + "\r\n",
                    "RegionalWideRealEstateRents_20200630.csv": RENTS_HEAD + ";RentP50\r\n01000;B;B;B;NEW;PRIVATE;PRIVATE;10;1;600;3;4;5;6;7;8;9;77\r\n"})
    archives = spark.createDataFrame([("file:/l/a.zip", dt.datetime(2020, 7, 1), len(content), content)],
                                     "path string, modificationTime timestamp, length bigint, content binary")
    lake = tempfile.mkdtemp(prefix="header-lake-")
    report = {r.level: (r.rows_read, r.rows_kept) for r in L.land_archives(spark, archives, lake).collect()}
    assert report == {"National": (0, 0), "Regional": (1, 1)}
    assert L.read_housing(spark, f"{lake}/parquet/leases", "leases").first().RentP50 == 600
    assert L.land_archives(spark, archives, lake).count() == 0


def test_second_delivery_adds_to_a_quarter(spark, archives):
    lake = tempfile.mkdtemp(prefix="second-lake-")
    L.land_archives(spark, archives, lake)
    content = _zip({"NationalWideRealEstateRents_20200331.csv": RENTS_HEAD + "\r\n03000;B;B;B;NEW;PRIVATE;PRIVATE;10;1;600;3;4;5;6;7;8;9\r\n"})
    later = spark.createDataFrame([("file:/l/b.zip", dt.datetime(2020, 7, 1), len(content), content)], archives.schema)
    L.land_archives(spark, archives.unionByName(later), lake)
    assert L.read_housing(spark, f"{lake}/parquet/leases", "leases").count() == 3
    assert spark.read.option("header", True).csv(f"{lake}/csv/leases").count() == 3
