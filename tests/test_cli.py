"""The command line lists jobs and runs one."""

from __future__ import annotations

import os

from lotscope.__main__ import job_table, main


def test_list_and_run(spark, sf_small, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "golden_curve_report" in listed and "stream_time_trend" in listed
    assert len(job_table()) >= 78
    assert main(["run", "dataset_summary", sf_small, "--show", "1"]) == 0
    assert "n_rows" in capsys.readouterr().out
    assert os.path.isdir(sf_small)
