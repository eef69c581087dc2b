"""The command-line entry point runs a job and writes its result."""

import os
import subprocess
import sys
import time

import pyarrow.parquet as pq


def test_cli_writes_a_result(data_dir, scratch):
    out = os.path.join(scratch, f"cli_{time.time_ns()}")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    cmd = [sys.executable, "-m", "clickmart", "category_top10", "--root", os.path.join(data_dir, "sf0.001"),
           "--param", "task_id=cli", "--param", "min_age=none", "--out", out, "--master", "local[2]"]
    done = subprocess.run(cmd, cwd=repo, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(out).to_pandas()
    assert len(table) == 10 and set(table["task_id"]) == {"cli"}
