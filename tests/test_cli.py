"""The command-line runner, end to end in a subprocess."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_cli_runs_a_job_and_writes_parquet(small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "scores")
    env = dict(os.environ, PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-m", "indicata", "mart_risk_scores", small_dir, "--output", out,
                           "--master", "local[2]"], env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))


def test_cli_lists_jobs():
    env = dict(os.environ, PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-m", "indicata", "--list"], env=env, capture_output=True, text=True,
                          timeout=120)
    assert done.returncode == 0 and "mart_risk_scores" in done.stdout
