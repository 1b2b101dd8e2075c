"""Loose files of an old installation reach silver by their names and bytes alone."""

import csv
import glob
from windward.config import shared_dir
from windward.plans.imports import import_storage
from windward.schemas import BRONZE_COLUMNS

NAME = "R-D_leaderboard_20251102_{}0000"


def write_csv(path, boats, columns):
    """A made-up headed file whose skipper texts hold commas, quotes, accents and line breaks."""
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f)
        out.writerow(columns)
        for boat in boats:
            row = dict.fromkeys(BRONZE_COLUMNS, "") | {"rank": "1", "skipper_boat": boat, "dtf": "12.5 nm", "dtl": "3.0 nm"}
            out.writerow([row[c] for c in columns])


def test_many_small_files_are_read_by_few_tasks(spark, tmp_path):
    (tmp_path / "staging").mkdir(), (tmp_path / "bronze").mkdir()
    (tmp_path / "staging" / "notes.txt").write_bytes(b"made-up")
    for i in range(40):
        write_csv(tmp_path / "bronze" / f"R-D{i}_leaderboard_20251102_100000.csv", ["Ana Roux Blue"], BRONZE_COLUMNS)
    before, name = set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/old-files-*")), "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(name)
    spark.conf.set(name, "4m")  # so Spark opens one small file in each task
    try:
        assert import_storage(spark, *(str(tmp_path / d) for d in ("staging", "bronze", "new"))).silver.count() == 40
    finally:
        spark.conf.set(name, old)
    (kept,) = set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/old-files-*")) - before
    assert len(glob.glob(f"{kept}/part-*")) <= 4 * spark.sparkContext.defaultParallelism
