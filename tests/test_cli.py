"""Tests for the command-line interface."""

import json
import re
from pathlib import Path

import pytest

from cohortline import queries
from cohortline.cli import main
from cohortline.sources.schemas import TIMELINE, VISIT_OFFSETS
from cohortline.streaming.visits import FIRST_VISITS
from tests.support.compare import assert_rows_equal
from tests.support.tables import write_table

VISITS = [("v1", "p", 1, 10), ("v2", "p", 2, 17)]


@pytest.fixture
def folder(spark, study_dir):
    return study_dir(participants=[("p",)], submitted_visits=VISITS)


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    ] == queries.__all__


def test_documentation_lists_every_query():
    text = (Path(__file__).parent.parent / "QUERIES.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| \[`(\w+)`\]", text, re.MULTILINE) == queries.__all__


def test_increment(folder, store):
    main(["increment", "--input", folder, "--store", store.location])
    assert_rows_equal(store.table(TIMELINE).read().select("study_day"), [(0,), (7,)])


def test_repair(folder, store):
    main(["repair", "--input", folder, "--store", store.location])
    assert_rows_equal(store.table(VISIT_OFFSETS).read(), [("p", 10)])


def test_query_writes_its_result(spark, folder, tmp_path):
    output = str(tmp_path / "result")
    main(["query", "participant_universe", "--input", folder, "--output", output])
    assert_rows_equal(spark.read.parquet(output), [("p", 2, 0, "submitted")])


def test_stream_processes_available_files(store, tmp_path):
    write_table(
        tmp_path / "submitted_visits" / "upload.parquet", "submitted_visits", VISITS
    )
    main(
        [
            "stream",
            "first-visits",
            "--landing",
            str(tmp_path),
            "--store",
            store.location,
        ]
    )
    assert_rows_equal(store.table(FIRST_VISITS).read(), [("p", 10, "v1", 2)])


def test_query_publishes_to_given_store(folder, store, caplog):
    main(["query", "vial_custody_export", "--input", folder, "--store", store.location])
    (export,) = Path(store.location).glob("vial_custody/data/*")
    assert sorted(path.name for path in export.glob("site=*")) == ["site=v1", "site=v2"]
    assert str(export) in caplog.text
    with pytest.raises(SystemExit, match="publishes no table"):
        main(
            [
                "query",
                "participant_universe",
                "--input",
                folder,
                "--store",
                store.location,
            ]
        )
