import subprocess
import sys

from strata.__main__ import JOBS


def test_every_job_is_documented():
    assert all((f.__doc__ or "").strip() for f in JOBS.values())


def test_list_command():
    out = subprocess.run([sys.executable, "-m", "strata", "list"], capture_output=True, text=True, check=True).stdout
    assert "cdc_replay_batch" in out and "gold_delivery_avg" in out


def test_run_writes_parquet(spark, sf001, tmp_path):
    from strata.__main__ import main
    out = str(tmp_path / "top")
    assert main(["run", "top_branches", sf001, "--out", out]) == 0
    rows = {r.metric: r.branch for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"busiest", "fastest"}
