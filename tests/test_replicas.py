"""Bulk load files and changes between two states of the tables; all rows are made up."""

import datetime as dt
import os
from decimal import Decimal

from tests.fixtures import AUTHOR_LINES, POST_LINES, line_frame
from tidyfeed.plans.replicas import apply_changes, copy_lines, table_changes, write_bulk_files
from tidyfeed.plans.reports import linked_annotations
from tidyfeed.plans.tables import FeedModel

COLUMNS = "id long, text string, flag boolean, at timestamp, share decimal(4,3), n int"


def read_back(field, kind):
    """A value as the database would read it."""
    if field == "\\N":
        return None
    if kind == "text":
        signs = {"\\\\": "\\", "\\t": "\t", "\\n": "\n", "\\r": "\r"}
        out = ""
        while field:
            size = 2 if field[0] == "\\" else 1
            out, field = out + signs.get(field[:size], field[:size]), field[size:]
        return out
    return {"flag": lambda f: {"t": True, "f": False}[f], "at": lambda f: dt.datetime.fromisoformat(f + ":00").replace(tzinfo=None),
            "share": Decimal, "n": int, "id": int}[kind](field)


def test_lines_read_back(spark):
    rows = [(1, "a\\b\tc\nd\re\\n", True, dt.datetime(2023, 3, 1, 7, 0, 0, 120000), Decimal("0.500"), 5), (2, "", False, None, None, None),
            (3, None, None, dt.datetime(1969, 12, 31, 23, 59, 59, 1), Decimal("-1.000"), -7), (4, "\\N", True, None, Decimal("0"), 0)]
    lines = {r.id: r.line for r in copy_lines(spark.createDataFrame(rows, COLUMNS)).collect()}
    kinds = [c.split()[0] for c in COLUMNS.split(", ")]
    assert [tuple(read_back(f, k) for f, k in zip(lines[r[0]].split("\t"), kinds, strict=True)) for r in rows] == rows
    assert lines[1].split("\t")[2:] == ["t", "2023-03-01 07:00:00.120000+00", "0.500", "5"]
    assert "\x00" not in copy_lines(spark.createDataFrame([(1, "a\x00b")], "id long, text string")).first().line


def test_bulk_files(spark, tmp_path):
    tables = FeedModel(line_frame(spark, POST_LINES), line_frame(spark, AUTHOR_LINES)).tables()
    write_bulk_files(tables, str(tmp_path))
    order = [line.split()[1] for f in sorted((tmp_path / "load_order").glob("part-*")) for line in f.read_text().splitlines()]
    assert sorted(order) == sorted(tables) and order.index("authors") < order.index("conversations") < order.index("links")
    stored = [line for f in os.listdir(tmp_path / "hashtags") if f.startswith("part-")
              for line in (tmp_path / "hashtags" / f).read_text().splitlines()]
    assert sorted(stored) == ["1\tspark", "2\tSpark", "4\t\\N", "5\tetl", "7\tlate", "8\t\\N"]


def test_changes_lead_from_old_to_new(spark):
    table = lambda rows: spark.createDataFrame(rows, "id long, a string, b int")
    old = table([(1, "x", 1), (2, None, 2), (3, "same", None), (4, "gone", 4), (5, "case", None)])
    new = table([(1, "y", None), (2, None, 2), (3, "same", None), (5, "Case", None), (6, None, None)])
    changes = table_changes(old, new)
    assert sorted((r.id, r.operation, r.changed) for r in changes.collect()) == [
        (1, "update", ["a", "b"]), (4, "delete", None), (5, "update", ["a"]), (6, "insert", None)]
    once = apply_changes(old, changes)
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=str)
    assert rows(once) == rows(apply_changes(once, changes)) == rows(new)


def test_annotations_find_their_entity(spark):
    names = {1: "Zoë  Quinn", 2: "zoë quinn", 3: "Paris", 4: " ", 5: "PARIS"}
    context = [(1, 10), (2, 10), (2, 11), (2, 11), (3, 10), (5, 12)]
    model = FeedModel(None)
    model.__dict__ |= {
        "context_entities": spark.createDataFrame([(i, n, None) for i, n in names.items()], "id long, name string, description string"),
        "context_annotations": spark.createDataFrame(
            [(n, post, 1, entity) for n, (entity, post) in enumerate(context)],
            "id long, conversation_id long, context_domain_id long, context_entity_id long"),
        "annotations": spark.createDataFrame(
            [(n, 1, v, "Person") for n, v in enumerate(["\tZOË quinn ", "Zoe Quinn", "paris", "", None])],
            "id long, conversation_id long, value string, type string")}
    got = {r.id: (r.entity_id, r.candidates) for r in linked_annotations(model).collect()}
    assert got == {0: (2, 2), 1: (None, 0), 2: (3, 2), 3: (None, 0), 4: (None, 0)}
