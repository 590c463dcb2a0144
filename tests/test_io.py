"""Round trips through files and catalog tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tests.conftest import data_dir


def test_generated_column_rejects_wrong_values(spark, scratch):
    from tessera.sinks.tables import with_generated_columns
    from tessera.functions.dates import utc_date
    df = spark.read.parquet(data_dir("sf0.001") + "/reviews.parquet")
    bad = df.withColumn("created_date", F.lit("1999-01-01").cast("date"))
    with pytest.raises(Exception):
        with_generated_columns(bad, {"created_date": utc_date(F.col("created_at"))}).write.parquet(
            os.path.join(scratch, "bad"))


def test_split_files_keep_to_the_limit_when_rows_grow(spark, scratch):
    from pyspark.sql import functions as F

    from tessera.sinks.files import write_csv_split
    rows = spark.range(0, 12_000, 1, 2).select(
        "id", F.when(F.col("id") % 6000 < 3000, "short").otherwise(F.repeat(F.sha2(F.col("id").cast("string"), 512), 2))
        .alias('a "name", quoted'), F.lit('line\nbreak, "quotes" and \\').alias("text"))
    path = os.path.join(scratch, "rolled")
    files = write_csv_split(rows, path, 50_000).collect()
    assert sum(f["rows"] for f in files) == 12_000 and len(files) > 4
    # A batch of the longest rows takes about 80 kB.
    assert max(f["bytes"] for f in files) < 50_000 + 100_000
    assert {f["file_name"]: f["bytes"] for f in files} == {
        n: os.path.getsize(os.path.join(path, n)) for n in os.listdir(path) if n.endswith(".gz")}
    back = spark.read.options(header="true", multiLine="true", escape='"').csv(path)
    assert back.columns == rows.columns
    assert back.select(F.col("id").cast("bigint"), *map(F.col, map("`{}`".format, rows.columns[1:]))).exceptAll(rows).isEmpty()
    with pytest.raises(FileExistsError):
        write_csv_split(rows, path, 50_000)


def test_create_table_modes(spark, scratch):
    from tessera.sinks.tables import create_database, create_table
    from tessera.sources.schemas import shop_schema
    create_database(spark, "modes_db", os.path.join(scratch, "db"))
    create_table(spark, "modes_db.c", shop_schema("customers"), partition_by="country")
    with pytest.raises(Exception):
        create_table(spark, "modes_db.c", shop_schema("customers"), partition_by="country")
    create_table(spark, "modes_db.c", shop_schema("customers"), mode="if_absent")
    spark.sql("INSERT INTO modes_db.c SELECT * FROM modes_db.c")
    create_table(spark, "modes_db.c", shop_schema("customers"), mode="replace")
    assert spark.table("modes_db.c").count() == 0


def test_zip_members_one_by_one(spark, tmp_path):
    """Made-up archives: one good with a repeated name, one cut off, one with a damaged member, one empty."""
    import zipfile

    from tessera.sources.archives import read_zip_members

    for name in ("good", "cut", "damaged"):
        with zipfile.ZipFile(tmp_path / f"{name}.zip", "w") as archive:
            archive.writestr("folder/", "")
            archive.writestr("folder/a.txt", "one\ntwo\nthree")
            archive.writestr("b.txt", "x" * 3_000_000 + "\n")
            if name == "good":
                archive.writestr("b.txt", "")
    zipfile.ZipFile(tmp_path / "empty.zip", "w").close()
    data = (tmp_path / "cut.zip").read_bytes()
    (tmp_path / "cut.zip").write_bytes(data[:len(data) // 2])
    data = (tmp_path / "damaged.zip").read_bytes()
    (tmp_path / "damaged.zip").write_bytes(data.replace(b"two", b"TWO"))
    rows = read_zip_members(spark, str(tmp_path)).collect()
    assert sorted(tuple(r)[:4] for r in rows if r["status"] == "ok") == [
        ("good.zip", "b.txt", 0, 0), ("good.zip", "b.txt", 3_000_001, 1), ("good.zip", "folder/a.txt", 13, 2)]
    assert sorted((r["archive"], r["member"], bool(r["error"])) for r in rows if r["status"] == "error") == [
        ("cut.zip", None, True), ("damaged.zip", None, True)]
