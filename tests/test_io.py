"""File and database round trips: lossless CSV, period selection, the raw-log load and the
atomic table replace."""

import pytest
from tvlens.sources.search_folders import select_periods

ODD = [(1, "  pad  ", "a,b"), (2, 'say "hi"', "line\nbreak"), (3, "back\\slash", ""),
       (None, None, "tiếng Việt"), (5, "\\N", '""'), (6, '"', "\r\n"), (7, "x\\", "\\\"")]


def test_period_prefix_without_folder_fails(spark):
    s = spark.createDataFrame([("20220601", 1)], "folder string, user_id bigint")
    with pytest.raises(FileNotFoundError, match="202207"):
        select_periods(s, {"June": "202206", "July": "202207"})
    assert select_periods(s, {"June": "202206"}).first()["period"] == "June"


def test_text_columns_are_as_wide_as_their_longest_value(spark):
    from tvlens.plans.labelling import column_types
    rows = [(1, "x" * 300, "short", None), (2, None, "y" * 5000, None)]
    got = column_types(spark.createDataFrame(rows, "user_id int, a string, b string, c string"))
    assert got == "user_id INT, a VARCHAR(300), c VARCHAR(255)"


def test_search_comparison_files_are_in_order(spark, scratch_dir):
    import csv
    import os

    from tvlens.plans import searching
    days = ("20220601", "20220702")
    for i, day in enumerate(days):
        rows = [(u, f"k{u}") for u in [*range(i * 100, 500 + i * 100), None]]
        spark.createDataFrame(rows, "user_id bigint, keyword string").write.parquet(f"{scratch_dir}/in/{day}")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        searching.search_comparison_from_folders(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    names = sorted(n for n in os.listdir(f"{scratch_dir}/out") if n.endswith(".csv"))
    read = []
    for name in names:
        with open(f"{scratch_dir}/out/{name}", newline="") as file:
            read += [(int(r["position"]), r["user_id"]) for r in csv.DictReader(file)]
    assert len(names) > 3 and [p for p, _ in read] == list(range(1, 603))
    assert [u for _, u in read] == [str(u) for u in range(599, -1, -1)] + ["", ""]
