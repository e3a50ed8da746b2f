"""Call history from shards with printed lists; the rows are made up for the test."""

import csv

import pytest

from callscope import jobs
from callscope.sources.schemas import CALL_TABLE_COLUMNS
from callscope.sources.tables import MissingColumnsError


def write(path, rows, names=CALL_TABLE_COLUMNS):
    with open(path, "w", newline="", encoding="utf-8") as file:
        out = csv.writer(file)
        out.writerow(names)
        out.writerows([r if isinstance(r, list) else [r.get(c, "") for c in CALL_TABLE_COLUMNS] for r in rows])


def test_rows_are_typed_set_aside_and_unique(spark, tmp_path):
    write(tmp_path / "h_1.csv", [
        {"call_id": "1.0", "call_date": "2026-03-02", "order_count": "2.0", "in_frontend_target": "True", "pitches_in_order": "['a, b'\n None]", "agent_name": " Ann \"A\" "},
        {"call_id": "1", "call_date": "2026-03-01", "points": "1.5"}, {"call_id": "2", "order_count": "1.5", "has_low_rec": "yes"}, {"call_id": "", "points": "1"}])
    write(tmp_path / "h_2.csv", [{"call_id": "3", "call_date": "2026-03-02", "order_count": "2.0", "in_frontend_target": "False", "pitches_in_order": "['a, b'\n None]"}, {"call_id": "4", "pitches_in_order": "['a' ...]"}, ["5", "too", "few"]])
    (tmp_path / "h_notes.csv").write_text("other\n")
    got = {r.call_id: r for r in jobs.legacy_shards_import(spark, str(tmp_path), "h", path=f"{tmp_path}/calls", side_path=f"{tmp_path}/aside").collect()}
    assert set(got) == {1, 3} and (got[1].call_date.day, got[1].points, got[1].order_count) == (1, 1.5, None)
    assert (got[3].order_count, got[3].in_frontend_target, got[3].pitches_in_order, got[3].agent_name) == (2, False, ["a, b", None], None)
    reasons = sorted(r.reason for r in spark.read.parquet(f"{tmp_path}/aside").collect())
    assert reasons == ["call_id", "fields", "order_count, has_low_rec", "pitches_in_order"]


def test_missing_shards_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no call history"):
        jobs.legacy_shards_import(spark, f"{tmp_path}/none")
    write(tmp_path / "h_1.csv", [{"call_id": "1"}], ["id", *CALL_TABLE_COLUMNS[1:]])
    with pytest.raises(MissingColumnsError, match="call_id"):
        jobs.legacy_shards_import(spark, str(tmp_path), "h")
    assert jobs.legacy_shards_import(spark, str(tmp_path), "h", {"id": "call_id"}).first().call_id == 1
