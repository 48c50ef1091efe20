"""The command line parses its programs and runs a batch job end to end."""

from __future__ import annotations

import subprocess
import sys
import tempfile

import pytest

from tillflow.__main__ import main
from tillflow.plans.catalog import JOBS


def test_every_job_is_in_the_catalogue():
    assert len(JOBS) >= 55
    assert all(callable(fn) for fn in JOBS.values())


def test_consumer_needs_a_broker_argument(capsys):
    with pytest.raises(SystemExit):
        main(["consumer"])
    assert "servers" in capsys.readouterr().err


def test_run_writes_a_job_result(sf0001):
    import os
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "day_totals")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-m", "tillflow", "--master", "local[2]", "run", "shop_day_totals",
                           sf0001, "--out", out], cwd=root, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))
