"""Readers: stored result pages round-trip; wide tables are validated."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from quarry.functions import split_fixed
from quarry.sources import read_csv, read_delimited, read_table, read_wide_days
from quarry.sources.schemas import FILMS
from quarry.sources.pages import read_team_pages, write_team_pages


def test_team_pages_round_trip(spark):
    # The stored table may hold two teams at one page position; renumber positions densely
    # per page so that every node has its own slot, then the round trip must be exact.
    raw = read_table(spark, data_dir("sf0.01"), "contest_teams").distinct()
    pos = F.row_number().over(Window.partitionBy("page_offset").orderBy("node_pos", "id", "name")) - 1
    teams = raw.withColumn("node_pos", pos.cast("int"))
    path = os.path.join(tempfile.mkdtemp(prefix="quarry-pages-"), "pages")
    write_team_pages(teams, path)
    back = read_team_pages(spark, path)
    assert back.columns == teams.columns
    assert back.exceptAll(teams).count() == 0 and teams.exceptAll(back).count() == 0


def test_wide_days_rejects_a_non_day_column(spark):
    path = tempfile.mkdtemp(prefix="quarry-wide-")
    spark.createDataFrame([(None, "X", 1.0, 2.0, 1, "oops")],
                          "province string, country string, lat double, lon double, d2020_01_01 bigint, note string") \
        .write.mode("overwrite").parquet(f"{path}/cases_wide.parquet")
    with pytest.raises(ValueError, match="unexpected column"):
        read_wide_days(spark, path, "cases_wide")
    ok = read_wide_days(spark, data_dir("sf0.01"), "cases_wide")
    assert ok.schema["d2020_01_22"].dataType.simpleString() == "bigint"
    assert ok.filter(F.col("country").isNull()).count() == 0


def test_delimited_text_round_trip(spark, tmp_path):
    # Films written as 'id::title::genres' lines (titles hold commas, quotes and Unicode)
    # read back field for field.
    films = read_table(spark, data_dir("odd"), "films")
    lines = films.select(F.concat_ws("::", F.col("film_id").cast("string"), "title", "genres").alias("value"))
    path = str(tmp_path / "films.dat")
    lines.write.text(path)
    back = read_delimited(spark, path, FILMS)
    want = sorted((r.film_id, r.title or "", r.genres or "") for r in films.collect() if "::" not in (r.title or ""))
    kept = {w[0] for w in want}
    got = sorted((r.film_id, r.title or "", r.genres or "") for r in back.collect() if r.film_id in kept)
    assert got == want


def test_csv_with_header_infers_types(spark, tmp_path):
    path = str(tmp_path / "coords.csv")
    read_table(spark, data_dir("odd"), "postal_coords").write.option("header", "true").csv(path)
    back = read_csv(spark, path)
    assert dict(back.dtypes) == {"postcode": "string", "latitude": "double", "longitude": "double"}
    want = sorted(tuple(r) for r in read_table(spark, data_dir("odd"), "postal_coords").collect())
    assert sorted(tuple(r) for r in back.collect()) == want


def test_split_fixed_keeps_the_rest_and_pads(spark):
    df = spark.createDataFrame([("a::b::c::d",), ("a",), ("",)], "s string")
    got = [tuple(r) for r in df.select(*split_fixed(F.col("s"), "::", 3)).collect()]
    assert got == [("a", "b", "c::d"), ("a", "", ""), ("", "", "")]


def test_archive_member_lines_round_trip(spark, tmp_path):
    import zipfile

    from quarry.sources.archives import read_archive_lines, split_lines

    rows = read_table(spark, data_dir("odd"), "ratings").collect()
    text = [f"{r.user_id}::{r.film_id}::{'' if r.rating is None else r.rating}::{r.rated_at}" for r in rows]
    folder = tmp_path / "archives"
    folder.mkdir()
    with zipfile.ZipFile(folder / "a.zip", "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("dump/ratings.dat", "\n".join(text) + "\n")
        z.writestr("dump/other.dat", "x\n")
    with zipfile.ZipFile(folder / "b.zip", "w") as z:
        z.writestr("readme.txt", "no ratings here\n")
    for name in ("a", "b"):
        with zipfile.ZipFile(folder / f"{name}.zip") as z:
            z.extractall(tmp_path / "unpacked" / name)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # so that the member is read in many blocks
    try:
        lines = read_archive_lines(spark, str(tmp_path / "unpacked"), "ratings.dat")
        assert lines.sparkSession.read.text(str(tmp_path / "unpacked/a/dump/ratings.dat")).rdd.getNumPartitions() > 1
        got = lines.orderBy("line_no").collect()
        assert read_archive_lines(spark, str(tmp_path / "unpacked"), "dump/ratings.dat").count() == len(text)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line for r in got] == text and [r.line_no for r in got] == list(range(len(text)))
    assert {r.file.split("/unpacked/")[-1] for r in got} == {"a/dump/ratings.dat"}
    parts = split_lines(lines, ["user_id", "film_id", "rating", "rated_at"]).collect()
    assert sorted((p.user_id, p.film_id) for p in parts) == sorted((str(r.user_id), str(r.film_id)) for r in rows)
