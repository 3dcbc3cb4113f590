import datetime as dt
import tempfile

import pytest
from starhouse.plans.warehouse import load_rejections, load_warehouse
from starhouse.sources.feeds import FEED_COLUMNS
from starhouse.sources.ingest import (
    DELIVERED_FILES, STUDENT_ABSENT_COLUMNS, STUDENT_SOURCE_HEADERS, assign_row_ids, conform_columns,
    control_totals, file_position, read_raw_csv, stage_delivery)
from tests.builders import make_feeds


def test_raw_student_csv_is_renamed_padded_and_numbered_in_file_order(spark):
    headers = list(STUDENT_SOURCE_HEADERS)
    assert len(headers) == 35
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = [",".join(f'"{h}"' if "," in h else h for h in headers)]
    # made-up student rows; the course of row 2 holds a quoted comma
    for i in range(1, 251):
        values = [str(i)] * len(headers)
        values[headers.index("Course")] = '"1,2"' if i == 2 else str(i % 17)
        lines.append(",".join(values))
    with open(f"{folder}/students.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    raw = read_raw_csv(spark, f"{folder}/students.csv").select("*", *file_position())
    staged = assign_row_ids(conform_columns(raw, STUDENT_SOURCE_HEADERS, STUDENT_ABSENT_COLUMNS))
    rows = {r.student_id: r for r in staged.collect()}
    assert len(rows) == 250
    assert rows["STU00001"].marital_status == "1" and rows["STU00250"].target == "250"
    assert rows["STU00002"].course == "1,2"
    assert rows["STU00007"].admission_grade is None
    assert "previous_qualification_grade" in staged.columns


def test_rejections_report_names_the_refused_run_and_keys(spark):
    # made-up employees: EMP1 appears twice in run2
    feeds = make_feeds(spark, employees=[
        {"run": "run1", "employee_id": "EMP1"},
        {"run": "run2", "employee_id": "EMP1"}, {"run": "run2", "employee_id": "EMP1"}])
    rows = load_rejections(load_warehouse(spark, feeds)).collect()
    assert [(r.table_name, r.load_batch_id, r.key_values, r.rows) for r in rows] == [
        ("dim_employee", "run2", "EMP1", 2)]


def write_delivery(folder, **cells):
    """CSV files of all feeds: only headers, but for the given lines per feed (made-up rows)."""
    for feed, (_, _, columns) in FEED_COLUMNS.items():
        header = STUDENT_SOURCE_HEADERS if feed == "student" else columns
        (folder / DELIVERED_FILES[feed]).write_text("\n".join([",".join(header), *cells.get(feed, [])]) + "\n", newline="")


AT = dt.datetime(2026, 1, 5, 6, 0, 0)


def test_delivery_keeps_cells_as_they_are_and_reports_totals(spark, tmp_path):
    folder = tmp_path / "run1"
    folder.mkdir()
    write_delivery(folder, donor=[
        'DON1," Ann ""A"", Inc.\nfloor 2\r\n",2020-01-01,individual,MA,a@x.org', "DON2,NA,,individual,é\\,", "DON2,NA,,individual,é\\,"])
    students = folder / DELIVERED_FILES["student"]
    header = students.read_text()
    students.unlink()
    students.mkdir()
    # the student file comes in parts, whose order gives the ids
    for part, targets in enumerate((["Graduate", "Dropout"], ["Enrolled"])):
        (students / f"part-{part}.csv").write_text(header + "".join("1," * 34 + t + "\n" for t in targets))
    result = stage_delivery(spark, str(folder), "run1", AT, str(tmp_path / "ops"))
    assert [tuple(r) for r in result.steps.collect()] == [
        ("donor_raw", 3, 3, "Succeeded"), ("donation_raw", 0, 0, "Succeeded"), ("employee_raw", 0, 0, "Succeeded"),
        ("staff_hours_raw", 0, 0, "Succeeded"), ("student_raw", 3, 3, "Succeeded")]
    donors = sorted(map(tuple, spark.read.parquet(f"{result.path}/donor_raw").collect()), key=str)
    assert donors[0] == ("DON1", ' Ann "A", Inc.\nfloor 2\r\n', "2020-01-01", "individual", "MA", "a@x.org", "donors.csv", "run1", AT)
    assert donors[1] == donors[2] == ("DON2", None, None, "individual", "é\\", None, "donors.csv", "run1", AT)
    rows = spark.read.parquet(f"{result.path}/student_raw").collect()
    assert {r.student_id: r.target for r in rows} == {"STU00001": "Graduate", "STU00002": "Dropout", "STU00003": "Enrolled"}
    totals = {(r.feed, r.column_name): tuple(r)[3:] for r in control_totals(spark, [("run1", result.path)]).collect()}
    assert len(totals) == sum(len(columns) for _, _, columns in FEED_COLUMNS.values())
    assert totals["donor_raw", "donor_name"] == (3, 1, 1, 24)
    assert totals["donor_raw", "region"] == (3, 3, 2, 6)
    assert totals["donation_raw", "amount"] == (0, 0, 0, 0)
    assert totals["student_raw", "admission_grade"] == (3, 0, 0, 0)
