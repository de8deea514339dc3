"""Tests for raw file ingestion. The malformed lines and payloads are synthetic."""

import json
from datetime import datetime

import pytest

from tests.support import assert_rows_equal, collect_sorted_rows
from thawline.plans import ingest
from thawline.sources import feeds
from thawline.sources.tables import Inputs


def test_parse_revisions_splits_on_tabs_only(lines):
    cases = {
        "x\t12\tx\t7\tAda L\r": ("ok", 12, 7, "Ada L"),
        "x\t012\tx\t0\t\tnote": ("ok", 12, 0, None),
        'x\t1\tx\t2\t "Q" \\ ': ("ok", 1, 2, ' "Q" \\ '),
        f"x\t{'9' * 18}\tx\t2\tA": ("ok", 10**18 - 1, 2, "A"),
        "": ("short", None, None, None),
        "x 1 x 2 A": ("short", None, None, None),
        "x\tbad\tx\t2": ("short", None, None, None),
    }
    for invalid_id in "", "-1", "+1", " 1", "12.0", "\\N", "9" * 19, "١٢":
        cases[f"x\t1\tx\t{invalid_id}\tA"] = ("bad_number", None, None, None)
    parsed = feeds.parse_revisions(lines(*cases)).drop("line_id", "file_name")
    assert_rows_equal(
        parsed, [(raw_line, *expected) for raw_line, expected in cases.items()]
    )


def test_revision_timestamp_is_parsed_when_configured(lines):
    raw_lines = lines("1\t2\t2024-01-31T23:59:59Z\t3\tA", "4\t5\tsoon\t6\tB")
    parsed = feeds.parse_revisions(raw_lines, feeds.RevisionLayout(rev_ts=2))
    assert collect_sorted_rows(parsed, "status", "rev_ts") == [
        ("bad_number", None),
        ("ok", datetime(2024, 1, 31, 23, 59, 59)),
    ]


@pytest.mark.parametrize("positions", [(-1, 3, 4), (1, 1, 4), (1, 3, 4, 3)])
def test_rejects_invalid_layouts(positions):
    with pytest.raises(ValueError):
        feeds.RevisionLayout(*positions)


def test_read_revisions_uses_custom_layout_and_quarantines_malformed_lines(
    spark, tmp_path
):
    (tmp_path / "log.tsv").write_bytes(b"Ada L\t7\t12\r\n\nBo\tseven\t12\nCy\t8\t13")
    layout = feeds.RevisionLayout(doc_id=2, user_id=1, user_name=0)
    ingested = ingest.read_revisions(
        spark, str(tmp_path / "log.tsv"), tmp_path / "inputs", layout
    )
    assert collect_sorted_rows(
        ingested.quarantine, "file_name", "raw_line", "reason"
    ) == [
        ("log.tsv", "", "short"),
        ("log.tsv", "Bo\tseven\t12", "bad_number"),
    ]
    revisions = Inputs(spark, tmp_path / "inputs")["revisions"]
    assert collect_sorted_rows(revisions, "doc_id", "user_id", "user_name") == [
        (12, 7, "Ada L"),
        (13, 8, "Cy"),
    ]


def test_keeps_latest_title_across_files_and_input_splits(
    spark, tmp_path, spark_settings
):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/day1.tsv").write_text(
        "".join(f"{1 + n % 2}\t0\tDraft {n}\n" for n in range(500))
    )
    (tmp_path / "raw/day2.tsv").write_text(
        '2\tany\t ""Żółć\t "東京" x"" \r\n3\t0\t""\n4\t0\t \n', encoding="utf-8"
    )
    spark_settings({"spark.sql.files.maxPartitionBytes": "700"})
    dictionary = ingest.export_title_dictionary(
        spark, str(tmp_path / "raw"), tmp_path / "out"
    )
    assert collect_sorted_rows(dictionary.rows) == [
        (1, "Draft 498"),
        (2, 'Żółć, "東京" x'),
        (3, ""),
    ]
    assert collect_sorted_rows(dictionary.quarantine, "raw_line", "reason") == [
        ("4\t0\t ", "short")
    ]


def test_read_name_list_trims_and_deduplicates(spark, tmp_path):
    (tmp_path / "bots.txt").write_bytes(b" Tidy Bot\t\r\n\nTidy Bot\ntidy bot\n")
    assert collect_sorted_rows(
        feeds.read_name_list(spark, str(tmp_path / "bots.txt"))
    ) == [("Tidy Bot",), ("tidy bot",)]
