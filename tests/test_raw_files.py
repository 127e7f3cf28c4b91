"""Loading folders of raw log files. All lines are made up for these tests."""

from __future__ import annotations

from datetime import datetime

from vigil.plans import raw_files
from vigil.plans.web import LOG_COLUMNS


def request_file(path, rows):
    lines = ["\t".join(LOG_COLUMNS)]
    for row in rows:
        lines.append("\t".join(row.get(c, "None") for c in LOG_COLUMNS))
    path.write_text("\n".join(lines) + "\n")


def test_later_files_add_only_new_requests(spark, tmp_path):
    first = {"ident": "1", "request_url": '" /a ""b""\nc "', "timestamp": "2026-03-02 23:59:59.5"}
    second = {"ident": "2", "request_url": "/b", "timestamp": "junk"}
    (tmp_path / "day1").mkdir()
    (tmp_path / "day2").mkdir()
    request_file(tmp_path / "day1" / "a.tsv", [first, first, {"ident": "9"}])
    request_file(tmp_path / "day2" / "b.tsv", [first, second, {"ident": "9"}])
    table = str(tmp_path / "table")
    assert raw_files.load_request_files(spark, str(tmp_path / "day1"), table).count() == 1
    rows = {r.ident: r for r in raw_files.load_request_files(spark, str(tmp_path / "day2"), table).collect()}
    assert rows["1"].request_url == ' /a "b"\nc ' and str(rows["1"].event_date) == "2026-03-02"
    assert rows["2"].event_time is None and rows["2"].event_date is None and len(rows) == 2
    assert [r.ident for r in spark.read.parquet(f"{table}/quarantine").collect()] == ["9"]


def test_line_numbers_continue_over_the_splits_of_a_file(spark, tmp_path):
    lines = [f"line {i}" if i % 5 else "" for i in range(5000)]
    (tmp_path / "long file+1.log").write_text("\n".join(lines) + "\n")
    (tmp_path / "short.log").write_text("only\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = raw_files.numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = {(r.log_file, r.line_no): r.line for r in rows}
    assert found == {("long file+1.log", i + 1): line for i, line in enumerate(lines)} | {("short.log", 1): "only\r"}


def test_audit_counts_loaded_and_rejected_lines(spark, tmp_path):
    (tmp_path / "captures").mkdir()
    (tmp_path / "access").mkdir()
    (tmp_path / "captures" / "c.log").write_text("ts\tsource_ip\n1.5\t192.0.2.1\n-\t192.0.2.2\n#close\n")
    (tmp_path / "captures" / "empty.log").write_text("ts\tsource_ip\n")
    (tmp_path / "access" / "a.log").write_text(
        '192.0.2.1 - - [02/Mar/2026:01:00:00 +0100] "GET / HTTP/1.1" 200 5\n\nnoise\n')
    tables = str(tmp_path / "tables")
    rows = raw_files.audit_log_files(spark, str(tmp_path / "captures"), str(tmp_path / "access"), tables).collect()
    at = datetime(2026, 3, 2)
    assert {tuple(r)[:5] for r in rows} == {
        ("capture", "c.log", 3, 2, 1), ("capture", "empty.log", 0, 0, 0), ("access", "a.log", 3, 1, 2)}
    assert {r.first_time for r in rows if r.kind == "access"} == {at}
    apart = spark.read.parquet(f"{tables}/quarantine").collect()
    assert {tuple(r) for r in apart} == {("capture", "c.log", 3, "#close"), ("access", "a.log", 2, ""),
                                         ("access", "a.log", 3, "noise")}
