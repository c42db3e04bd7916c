"""Tests for the command-line interface."""

import pytest

from orderlens.cli import main
from orderlens.queries.index import all_queries
from tests.samples import order, make_order_workbook


def test_list_describes_every_query_in_one_line(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(all_queries())


def test_query_prints_and_writes_results(spark, small_dir, tmp_path, capsys):
    main(
        [
            "query",
            "weekday_pattern",
            small_dir,
            "--output",
            str(tmp_path),
            "--format",
            "csv",
        ]
    )
    assert "Sunday" in capsys.readouterr().out
    assert (
        next((tmp_path / "weekday_pattern").glob("*.csv"))
        .read_text()
        .startswith("day_of_week,")
    )


def test_stream_ingests_workbooks_from_directory(spark, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "june.xlsx").write_bytes(make_order_workbook([order(1)]))
    main(["stream", "workbooks", str(tmp_path / "inbox"), str(tmp_path / "intake")])
    assert " ok|" in capsys.readouterr().out
