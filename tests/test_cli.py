"""The command line lists every question with a description and runs one."""

from __future__ import annotations

import inspect

from fleetlens.__main__ import main, questions


def test_every_question_is_described():
    qs = questions()
    assert len(qs) > 70
    assert all((inspect.getdoc(fn) or "").strip() for fn in qs.values())


def test_run_writes_result(spark, sf0001, tmp_path, capsys):
    out = tmp_path / "avg"
    assert main(["run", "avg_wait", sf0001, "--out", str(out), "--show", "0"]) == 0
    assert spark.read.parquet(str(out)).count() == 1
