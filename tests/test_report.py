"""Test time-in-status metrics and exported report files as read outside Spark."""

import csv
import json
from itertools import pairwise
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, run_sql
from tests.rows import at, change, ticket
from ticketloom import Tracker
from ticketloom.jobs.report_exports import export_sheet, export_xml
from ticketloom.plans.backlog import component_counts
from ticketloom.queries.demo import AS_OF, PROJECT
from ticketloom.queries.reports import REPORT_XML_SQL
from ticketloom.sources import exports
from ticketloom.sources.files import Folder


def files_of(export) -> list[Path]:
    return sorted(Path(export.folder.removeprefix("file:")).glob("part-*"))


@pytest.fixture
def small_files(monkeypatch):
    monkeypatch.setattr(exports, "ROWS_PER_FILE", 25)


def test_csv_files_have_headers_are_sorted_and_preserve_text(
    spark, messy, tmp_path, small_files
):
    tracker = Tracker(spark, messy)
    files = files_of(export_sheet(tracker, tmp_path, AS_OF, PROJECT))
    rows = []
    for file in files:
        with file.open(encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        assert (len(header), header[0], header[11], header[-1]) == (
            34,
            "Ticket",
            "Days in Current Status",
            "Info",
        )
        rows += [(int(row[0]), row[3]) for row in records]
    assert len(files) > 1
    assert rows == sorted(
        (row.id, row.summary or "") for row in tracker.tickets.collect()
    )


def test_xml_files_are_well_formed_and_include_all_fields(
    spark, messy, tmp_path, small_files
):
    expected = {row["id"]: row for row in run_sql(messy, REPORT_XML_SQL).to_pylist()}
    files = files_of(export_xml(Tracker(spark, messy), tmp_path, AS_OF, PROJECT))
    assert len(files) > 1
    for file in files:
        root = ElementTree.parse(file).getroot()
        assert (root.tag, root.attrib) == (
            "tickets",
            {"name": "demo", "url": "https://demo.example.org/"},
        )
        for element in root:
            row = expected.pop(int(element.get("id")))
            scalar_fields = [
                child for child in element if child.tag not in ("keywords", "cc")
            ]
            assert (
                len(element.attrib)
                + sum(1 + len(child.attrib) for child in scalar_fields)
                == 56
            )
            for name in (
                "time",
                "summary",
                "description",
                "owner",
                "status",
                "remaininghours",
                "closed",
            ):
                assert element.find(name).text == row[name]
            assert element.find("owner").get("name") == (row["owner_name"] or "")
            for name, child_tag in (("keywords", "keyword"), ("cc", "username")):
                parent = element.find(name)
                assert row[name] == (
                    None
                    if parent is None
                    else [item.text or "" for item in parent.iter(child_tag)]
                )
    assert not expected


def test_json_blocks_keep_explicit_nulls_and_are_overwritten_on_rerun(
    tracker_of, tmp_path
):
    for component in ("portal", None):
        tracker = tracker_of(
            ticket=[ticket(id, "2014-01-01", component=component) for id in (1, 2)]
        )
        export = exports.write_json_blocks(component_counts(tracker), tmp_path)
    lines = [
        json.loads(line)
        for file in files_of(export)
        for line in file.read_text().splitlines()
    ]
    assert lines == [{"data": [{"count": 2, "component": None}]}]


def sheet_components(tracker, path):
    export_sheet(tracker, path, AS_OF, PROJECT)
    return [
        row["Component"]
        for file in path.glob("latest/*.csv")
        for row in csv.DictReader(file.open())
    ]


def xml_components(tracker, path):
    export_xml(tracker, path, AS_OF, PROJECT)
    return [
        element.text
        for file in path.glob("latest/*.xml")
        for element in ElementTree.parse(file).iter("component")
    ]


def json_components(tracker, path):
    exports.write_json_blocks(component_counts(tracker), path)
    return [
        json.loads(line)["data"][0]["component"]
        for file in path.glob("latest/*.json")
        for line in file.open()
    ]


@pytest.mark.parametrize(
    "exported", [sheet_components, xml_components, json_components]
)
def test_rerun_overwrites_only_the_latest_export_directory(
    tracker_of, tmp_path, exported
):
    (tmp_path / "notes.txt").write_text("the caller's own")
    for component in ("first", "second"):
        assert exported(
            tracker_of(ticket=[ticket(1, "2014-01-01", component=component)]), tmp_path
        ) == [component]
    assert (tmp_path / "notes.txt").read_text() == "the caller's own"


def test_failed_run_preserves_previous_export(spark, tmp_path, monkeypatch):
    export = exports.write_sheet(spark.range(1), tmp_path)
    with pytest.raises(Exception, match="broken row"):
        exports.write_sheet(
            spark.range(9).select(
                F.expr("if(id = 5, raise_error('broken row'), id) as id")
            ),
            tmp_path,
        )

    original_rename = Folder.rename
    pending_errors = [InterruptedError("stopped by the test")]

    def rename_failing_once(folder, name, new_name):
        if new_name == "latest" and pending_errors:
            raise pending_errors.pop()
        original_rename(folder, name, new_name)

    monkeypatch.setattr(Folder, "rename", rename_failing_once)
    with pytest.raises(InterruptedError):
        exports.write_sheet(spark.range(3), tmp_path)
    assert_rows_equal(exports.read_sheet(export), [("0",)])


def test_refuses_to_overwrite_non_export_directory(spark, tmp_path):
    (tmp_path / "latest").mkdir()
    with pytest.raises(FileExistsError, match="other than an export"):
        exports.write_sheet(spark.range(1), tmp_path)


def test_xml_export_contains_all_ticket_values(tracker_of, tmp_path):
    text_fields = (
        "type",
        "summary",
        "description",
        "component",
        "severity",
        "priority",
        "version",
        "milestone",
    )
    start_days = {
        "new": 1,
        "assigned": 2,
        "accepted": 4,
        "review": 7,
        "testing": 11,
        "integration": 16,
        "closed": 22,
    }
    custom = {
        "estimatedhours": "2",
        "totalhours": "3.5",
        "remaininghours": ".25",
        "resolvedinversion": "1.2.3",
    }
    fields = {name: f"the {name}" for name in text_fields} | {
        "owner": "a",
        "reporter": "b",
        "keywords": "x,y",
        "cc": "z",
    }
    tracker = tracker_of(
        ticket=[
            ticket(
                7,
                "2013-12-01",
                changetime=at("2014-02-05"),
                status="closed",
                resolution="fixed",
                **fields,
            )
        ],
        ticket_change=[
            *(
                change(7, f"2013-12-{start_days[new]:02}", "status", old, new)
                for old, new in pairwise(start_days)
            ),
            change(7, "2014-01-09 08:30:15", "resolution", None, "fixed"),
        ],
        ticket_custom=[
            (7, name, value)
            for name, value in {**custom, "qualityassurancecontact": "c"}.items()
        ],
        session_attribute=[(sid, "name", f"User {sid}") for sid in "abc"],
    )
    (file,) = files_of(export_xml(tracker, tmp_path, AS_OF, PROJECT))
    (element,) = ElementTree.parse(file).getroot()

    def with_date_parts(time, *parts):
        return time, dict(
            zip(("year", "quarter", "month", "week", "day"), map(str, parts))
        )

    hours = dict(
        zip(start_days, ("24.0", "48.0", "72.0", "96.0", "120.0", "144.0", "1668.0"))
    )
    assert element.attrib == {"id": "7", "url": "https://demo.example.org/ticket/7"}
    assert {
        child.tag: (child.text or [item.text for item in child], child.attrib)
        for child in element
    } == {
        **{name: (f"the {name}", {}) for name in text_fields},
        "time": with_date_parts("2013-12-01 00:00:00", 2013, 4, 12, 48, 1),
        "changetime": with_date_parts("2014-02-05 00:00:00", 2014, 1, 2, 6, 5),
        "resolutiontime": with_date_parts("2014-01-09 08:30:15", 2014, 1, 1, 2, 9),
        "owner": ("a", {"name": "User a"}),
        "reporter": ("b", {"name": "User b"}),
        "qualityassurancecontact": ("c", {"name": "User c"}),
        "resolvedinversion": ("1.2.3", {}),
        "status": ("closed", {"resolution": "fixed", "days": "69.5"}),
        "estimatedhours": ("2", {}),
        "totalhours": ("3.5", {}),
        "remaininghours": ("0.25", {"overspend": "1.5"}),
        **{
            status: (f"2013-12-{day:02} 00:00:00", {"hours": hours[status]})
            for status, day in start_days.items()
        },
        "keywords": (["x", "y"], {}),
        "cc": (["z"], {}),
    }
