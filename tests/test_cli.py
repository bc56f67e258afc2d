import os

from recordline.__main__ import main


def test_run_writes_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    assert main(["run", "topic_tally", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5
