"""The command line lists every job and runs one."""

from __future__ import annotations

import inspect
import os
import tempfile

from seatlake.__main__ import job_names, main
from seatlake.plans import jobs
from tests.conftest import data_dir


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert "top_majors" in listed and "stream_dedupe_rows" in listed
    for name in listed:
        params = list(inspect.signature(getattr(jobs, name)).parameters)
        assert params[:2] == ["spark", "tables_dir"]


def test_run_writes_a_report(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "top")
    assert main(["top_universities", data_dir("sf0.001"), "--out", out, "--format", "report"]) == 0
    lines = [line for f in sorted(os.listdir(out)) if f.startswith("part-") for line in open(os.path.join(out, f))]
    assert len(lines) == 10
