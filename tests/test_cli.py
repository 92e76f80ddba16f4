"""The command line: which mode runs, and what is logged before a run starts."""

from __future__ import annotations

import logging

import pytest

from packshift import cli


def test_start_is_logged_with_a_warning_for_an_unusable_date(spark, caplog):
    args = cli.parse_args(["--tables", "somewhere", "--date_from", "2026-02-30", "--date_to", "2026-03-05"])
    with caplog.at_level(logging.INFO, "packshift"):
        cli.log_start(cli.single_run(spark, args, "prod"), "2026-03-01T06:00:00Z", "prod")
    assert [(r.levelname, r.getMessage()) for r in caplog.records] == [
        ("INFO", "run 0: mode prod, date_from 2026-02-30, date_to 2026-03-05"),
        ("WARNING", "run 0: date_from '2026-02-30' is unusable, taking 2026-02-28"),
    ]


def test_dry_run_prints_one_row_per_run(spark, sf0001, capsys):
    assert cli.main(["--tables", sf0001, "--date_from", "2026-12-30"]) == 0
    header, *rows = capsys.readouterr().out.strip().splitlines()
    assert header.split("\t")[:3] == ["target_date", "from_whs", "to_whs"]
    assert [row.split("\t")[:3] for row in rows] == [["2026-12-30", "999", "221"]]
