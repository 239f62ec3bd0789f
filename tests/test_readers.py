"""Readers of the raw layouts: daily JSON viewing files and Parquet search day folders."""

import datetime as dt
import json
import os

import pytest

from tvlens.sources.search_folders import read_period_folders


def write_day(folder, day, records):
    with open(os.path.join(folder, f"{day}.json"), "w", encoding="utf-8") as f:
        for r in records:
            f.write(json.dumps(r, ensure_ascii=False) + "\n")
        f.write("{not json\n")  # a malformed line, made up for the test


def test_period_folders(spark, scratch_dir):
    schema = "search_id string, searched_at timestamp_ntz, user_id bigint, keyword string, platform string"
    for folder, kw in (("20220601", "a"), ("20220630", "b"), ("20220701", "c"), ("20220801", "d")):
        spark.createDataFrame([(folder, None, 1, kw, "web")], schema).write.parquet(f"{scratch_dir}/{folder}")
    with open(f"{scratch_dir}/202206_notes.txt", "w") as f:
        f.write("a plain file beside the folders\n")
    df = read_period_folders(spark, scratch_dir, {"June": "202206", "July": "202207"})
    got = sorted((r.period, r.folder, r.keyword) for r in df.collect())
    assert got == [("July", "20220701", "c"), ("June", "20220601", "a"), ("June", "20220630", "b")]
    with pytest.raises(FileNotFoundError, match="202209"):
        read_period_folders(spark, scratch_dir, {"Sept": "202209"})
