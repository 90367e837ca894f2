"""The dump loader against a reader that goes character by character, and on lines made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplake.plans.dump_jobs import load_sql_dump
from shoplake.schema import SCHEMAS
from shoplake.sources import committed_tables, read_table, write_table
from shoplake.sources.sql_dump import numbered_rows, read_inserts, row_cells
from tests.conftest import data_dir

SPACE = " \t\n\x0b\x0c\r"
MEANING = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a", "%": "\\%", "_": "\\_"}


def tokens(line: str) -> list[tuple[str, str | None]]:
    """Words, numbers, texts and single signs of a line, read one character after the other."""
    out, i = [], 0
    while i < len(line):
        c = line[i]
        if c in SPACE:
            i += 1
        elif c == "'":
            text, i = "", i + 1
            while line[i] != "'" or line[i + 1:i + 2] == "'":
                if line[i] == "\\":
                    text += MEANING.get(line[i + 1], line[i + 1])
                    i += 2
                elif line[i] == "'":
                    text, i = text + "'", i + 2
                else:
                    text, i = text + line[i], i + 1
            out.append(("text", text))
            i += 1
        elif c.isalnum() or c in "_-.":
            start = i
            while i < len(line) and (line[i].isalnum() or line[i] in "_-."):
                i += 1
            out.append(("word", line[start:i]))
        else:
            out.append(("sign", c))
            i += 1
    return out


def read_slowly(lines: list[tuple[int, str]]) -> set[tuple]:
    """Cells of well-formed statements."""
    cells, seen = set(), {}
    for _, line in sorted(lines):
        if not line.lstrip(SPACE).lower().startswith("insert"):
            continue
        found = [t for t in tokens(line) if t != ("sign", "`")]
        table, rows = found[2][1], []
        for kind, value in found[3:]:
            if (kind, value) == ("sign", "("):
                rows.append([])
            elif kind != "sign" and not (kind == "word" and value.upper() == "VALUES"):
                rows[-1].append(None if kind == "word" and value.upper() == "NULL" else value)
        for row in rows[1:]:
            seen[table] = seen.get(table, 0) + 1
            cells |= {(table, seen[table], name, value) for name, value in zip(rows[0], row, strict=True)}
    return cells


def cells_of(spark, lines, out_dir) -> set[tuple]:
    found = read_inserts(spark.createDataFrame(lines, SCHEMAS["dump_lines"]))
    stored = spark.read.parquet(write_table(found, f"{out_dir}/inserts"))
    rows = [tuple(r) for r in row_cells(numbered_rows(stored)).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_every_value_of_a_dump_is_loaded(spark, out_dir, dataset):
    base = data_dir(dataset)
    refused = {r["line_no"] for r in read_inserts(read_table(spark, base, "dump_lines")).where("refused_line IS NOT NULL").collect()}
    lines = [(r["line_no"], r["line"]) for r in read_table(spark, base, "dump_lines").collect() if r["line_no"] not in refused]
    got = [tuple(r) for r in load_sql_dump(spark, base, out_dir).collect()]
    assert len(got) == len(set(got))
    assert set(got) == read_slowly(lines)


# The statements below are made up for the tests.
def test_escapes_spaces_and_keywords_in_any_case(spark, out_dir):
    lines = [(9000, r"insert into`t`(`a`,b)values('it''s \'so\' \\n \n\t\0\Z\%\_\q', -1.50) , ( null ,'); VALUES (1)' ) ;  "),
             (3, "\tINSERT\tINTO t ( a )\nVALUES\n(''),('''');"), (4, "-- INSERT INTO t (a) VALUES (1);"), (5, None), (6, "")]
    assert cells_of(spark, lines, out_dir) == {
        ("t", 1, "a", ""), ("t", 2, "a", "'"), ("t", 3, "a", "it's 'so' \\n \n\t\0\x1a\\%\\_q"), ("t", 3, "b", "-1.50"),
        ("t", 4, "a", None), ("t", 4, "b", "); VALUES (1)")}


@pytest.mark.parametrize("line", [
    "INSERT INTO t (a, b) VALUES (1, 2), (3);", "INSERT INTO t (a) VALUES (1, 2);", "INSERT INTO t (a) VALUES (1)",
    "INSERT INTO t VALUES (1);", "INSERT IGNORE INTO t (a) VALUES (1);", "INSERT INTO t (a) VALUES ('open);",
    "INSERT INTO t (a) VALUES (now());", "INSERT INTO t (a) VALUES (1),;", "INSERT INTO t (a, A) VALUES (1, 2);",
    "insert", "INSERT INTO t (a) VALUES (1); x", "INSERT INTO t (a) VALUES (.5);", "INSERT INTO t (a) VALUES ();"])
def test_other_inserts_are_refused_whole(spark, line):
    rows = read_inserts(spark.createDataFrame([(1, line), (2, "INSERTED (1);")], SCHEMAS["dump_lines"])).collect()
    assert [tuple(r) for r in rows] == [(1, None, None, None, line)]


def test_a_very_long_statement(spark, out_dir):
    rows = ",".join(f"({i},'{'x' * (i % 50)}''')" for i in range(60_000))
    lines = [(1, f"INSERT INTO t (a,b) VALUES {rows};"), (2, "INSERT INTO t (a) VALUES ('" + "y''" * 500_000 + "');")]
    cells = {(n, c): v for _, n, c, v in cells_of(spark, lines, out_dir)}
    assert len(cells) == 120_001 and cells[60_000, "a"] == "59999" and cells[60_001, "a"] == "y'" * 500_000


def test_tables_have_their_types_and_a_rerun_replaces_them(spark, out_dir):
    lines = [(1, "INSERT INTO products (name, stock, price) VALUES ('Net', 3, 2.50), ('Pump', 99999999999, 1);"),
             (2, "INSERT INTO products (Category, name) VALUES ('plant', 'Moss'), (NULL, 'Eel');"),
             (3, "INSERT INTO customers (name, birth_date) VALUES ('Ana', '1980-02-29'), ('Rui', '1981-02-29');"),
             (4, "INSERT INTO products SELECT 1;"), (5, "INSERT INTO other (x) VALUES (1);")]
    base = f"{out_dir}/in"
    write_table(spark.createDataFrame(lines, SCHEMAS["dump_lines"]), f"{base}/dump_lines.parquet")
    for _ in range(2):
        assert load_sql_dump(spark, base, f"{out_dir}/out").count() == 15
    tables = {name: spark.read.parquet(path) for name, path in committed_tables(spark, f"{out_dir}/out").items()}
    assert [tuple(r) for r in tables["products"].orderBy("product_id").collect()] == [
        (1, "Net", "fish", Decimal("2.50"), 3, None, []), (2, "Pump", "fish", Decimal("1.00"), None, None, ["stock"]),
        (3, "Moss", "plant", None, None, None, []), (4, "Eel", "fish", None, None, None, [])]
    assert [(r["customer_id"], r["birth_date"], r["unreadable"]) for r in tables["customers"].orderBy("customer_id").collect()] == [
        (1, dt.date(1980, 2, 29), []), (2, None, ["birth_date"])]
    assert tables["customers"].drop("unreadable").schema == SCHEMAS["customers"]
    assert tables["employees"].count() == 0
    assert [r["line_no"] for r in tables["refused_lines"].collect()] == [4]
