"""CSV extracts load to the same silver rows as Parquet extracts."""

from __future__ import annotations

import csv
import uuid

import pytest
from pyspark.sql import functions as F

from paddock.plans.entities import SILVER
from paddock.plans.silver import GENERATED_IDS
from paddock.plans.warehouse import Warehouse
from paddock.sources import files
from paddock.sources.files import read_csv_exact, read_folder_tables

TABLES = ["circuits", "drivers", "races", "results", "sprint_results", "qualifying", "lap_times"]


def write_csv(path, df):
    """Writes a table as other programs do: quotes doubled, NULL as an empty cell."""
    with open(path, "w", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(df.columns)
        writer.writerows(df.collect())


def test_csv_extracts_load_like_parquet(spark, odd, tmp_path):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    tag = uuid.uuid4().hex[:8]
    from_csv = Warehouse(spark, str(tmp_path / "a"), f"s_csv_{tag}", f"g_csv_{tag}")
    from_parquet = Warehouse(spark, str(tmp_path / "b"), f"s_pq_{tag}", f"g_pq_{tag}")
    for t in TABLES:
        raw = spark.read.parquet(f"{odd}/{t}.parquet")
        # CSV has no way to tell an empty text from a missing one
        raw = raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if kind == "string" else F.col(c)
                           for c, kind in raw.dtypes])
        if t == "circuits":
            raw = raw.withColumn("name", F.concat(F.lit('The "Old" Ring,\n north \\" '), "name"))
        write_csv(csv_dir / f"{t}.csv", raw.select(*reversed(raw.columns)))
        from_csv.load_file(t, str(csv_dir), "csv")
        from_parquet.load_silver(t, raw)
        a, b = from_csv.read(SILVER, t), from_parquet.read(SILVER, t)
        assert a.schema == b.schema
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t
    assert GENERATED_IDS["lap_times"] in from_csv.read(SILVER, "lap_times").columns


def test_csv_text_is_converted_once(spark, tmp_path, monkeypatch):
    (tmp_path / "status.csv").write_text("statusId,status\n1,a\n007,b\nx,c\n")
    given = []
    monkeypatch.setattr(Warehouse, "append_extract", lambda self, layer, name, extract: given.append(extract))
    Warehouse(spark, str(tmp_path / "wh")).load_file("status", str(tmp_path), "csv")
    (tmp_path / "status.csv").unlink()
    assert given[0].dtypes == [("statusId", "int"), ("status", "string")]
    assert sorted(given[0].collect(), key=str) == [(1, "a"), (7, "b"), (None, "c")]
    assert "cast" not in given[0]._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("record", ["1", "1,2,3", '1,"2\n",3'])
def test_malformed_record_stops_a_load_before_it_writes(spark, tmp_path, record):
    (tmp_path / "status.csv").write_text(f"statusId,status\n1,a\n{record}\n")
    tag = uuid.uuid4().hex[:8]
    wh = Warehouse(spark, str(tmp_path / "wh"), f"s_bad_{tag}", f"g_bad_{tag}")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        wh.load_file("status", str(tmp_path), "csv")
    assert not (tmp_path / "wh").exists()


def test_files_are_split_unless_a_cell_breaks_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x,y\n"say ""hi"", twice",2\n')
    (tmp_path / "b.csv").write_text('x,y\n"two\nlines",2\n')
    assert not files._breaks_lines(spark, str(tmp_path / "a.csv"))
    assert files._breaks_lines(spark, str(tmp_path / "b.csv"))
    assert read_csv_exact(spark, str(tmp_path / "a.csv")).first() == ('say "hi", twice', "2")
    assert read_csv_exact(spark, str(tmp_path / "b.csv")).first() == ("two\nlines", "2")


def test_folder_scan_names_tables_by_file(spark, odd, tmp_path):
    folder = str(tmp_path / "raw")
    for t in ("races", "drivers"):
        spark.read.parquet(f"{odd}/{t}.parquet").write.option("header", True).csv(
            f"{folder}/{t}.csv")
    tables = read_folder_tables(spark, folder)
    assert sorted(tables) == ["drivers", "races"]
    assert dict(tables["races"].dtypes)["raceId"] == "int"


def test_typed_csv_read_turns_bad_cells_into_null(spark, tmp_path):
    path = tmp_path / "alt.csv"
    # Made-up extract: a number, the missing-value marker and a text cell.
    path.write_text("circuitId,alt\n1,10\n2,\\N\n3,abc\n")
    from paddock.sources.files import read_csv_typed
    df = read_csv_typed(spark, str(path), "circuitId INT, alt DOUBLE")
    assert [tuple(r) for r in df.orderBy("circuitId").collect()] == [(1, 10.0), (2, None), (3, None)]
