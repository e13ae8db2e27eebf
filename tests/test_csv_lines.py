"""Parsing CSV lines with a fixed schema; the lines are made up for the test."""

import pytest

from snapdiff.sources.csv_lines import parse_csv_lines

HEADER = "emp_id,first_name,last_name,dept,role,location,salary,bonus,age,years_exp,manager_id,team_size,rating,status,email"
GOOD = "7,Ann,Lee,Eng,Dev,Oslo,85000,100,30,5,9,0,3.5,active,a@example.com"


def parse(spark, lines):
    df = spark.createDataFrame(
        [("f.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string"
    )
    out = parse_csv_lines(df)
    return {r.line_no: r for r in out.rows.collect()}, {r.line_no: r.reason for r in out.quarantine.collect()}


def test_header_and_blank_lines_are_not_data(spark):
    rows, bad = parse(spark, [HEADER, "", "   ", GOOD])
    assert list(rows) == [4] and bad == {}


def test_values_and_types(spark):
    rows, _ = parse(spark, [HEADER, GOOD])
    r = rows[2]
    assert (r.emp_id, r.first_name, r.salary, r.rating, r.email) == (7, "Ann", 85000, 3.5, "a@example.com")


def test_nulls_and_quoted_text(spark):
    line = '0007,"Lee, Ann","O""Brien",,NULL,"NULL",85000.0,,30,5,9,0,,active,""'
    rows, bad = parse(spark, [HEADER, line])
    assert bad == {}
    r = rows[2]
    assert r.emp_id == 7
    assert r.first_name == "Lee, Ann" and r.last_name == 'O"Brien'
    assert r.dept is None and r.role is None and r.location == "NULL"
    assert r.salary == 85000 and r.bonus is None and r.rating is None and r.email == ""


def test_text_kept_as_written(spark):
    line = "7, Ann ,Lee ,Eng,Dev,Oslo,85000,100,30,5,9,0,3.5,active,A@EXAMPLE.COM"
    rows, _ = parse(spark, [HEADER, line])
    assert rows[2].first_name == " Ann " and rows[2].email == "A@EXAMPLE.COM"


@pytest.mark.parametrize(
    "line,reason",
    [
        ("7,Ann,Lee,Eng,Dev,Oslo,85000,100,30", "expected 15 fields"),
        (GOOD + ",extra", "expected 15 fields"),
        ('7,"Ann,Lee,Eng,Dev,Oslo,85000,100,30,5,9,0,3.5,active,a@example.com', "malformed"),
        ("x7,Ann,Lee,Eng,Dev,Oslo,85000,100,30,5,9,0,3.5,active,a@example.com", "does not parse"),
        (",Ann,Lee,Eng,Dev,Oslo,85000,100,30,5,9,0,3.5,active,a@example.com", "does not parse"),
        ("7,Ann,Lee,Eng,Dev,Oslo,85000.5,100,30,5,9,0,3.5,active,a@example.com", "does not parse"),
        ("7,Ann,Lee,Eng,Dev,Oslo,85000,100,30,5,9,0,high,active,a@example.com", "does not parse"),
    ],
)
def test_invalid_lines_are_quarantined(spark, line, reason):
    rows, bad = parse(spark, [HEADER, line])
    assert rows == {}
    assert reason in bad[2]


def test_repeated_lines_are_kept(spark):
    rows, _ = parse(spark, [HEADER, GOOD, GOOD])
    assert sorted(rows) == [2, 3]


def reference_parse(line):
    """Character-level reading of one line: list of (text, quoted) or None if malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append(("".join(buf), True))
            i = j + 1
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append((line[i:j], False))
            i = j
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1


def reference_rows(lines):
    import re

    whole, number = re.compile(r"-?[0-9]+(\.0+)?"), re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
    ints = {"emp_id", "salary", "bonus", "age", "years_exp", "manager_id", "team_size"}
    names = HEADER.split(",")
    good, bad = {}, set()
    for f, no, line in lines:
        if no == 1 or not line.strip():
            continue
        fields = reference_parse(line)
        if fields is None or len(fields) != 15:
            bad.add((f, no))
            continue
        row, ok = [], True
        for name, (text, quoted) in zip(names, fields):
            value = text if quoted or text not in ("", "NULL") else None
            if name in ints:
                pat = re.compile(r"-?[0-9]+") if name == "emp_id" else whole
                if value is None:
                    ok &= name != "emp_id"
                elif pat.fullmatch(value) and -(2**63) <= int(value.split(".")[0]) < 2**63:
                    value = int(value.split(".")[0])
                else:
                    ok = False
            elif name == "rating" and value is not None:
                ok &= bool(number.fullmatch(value))
                value = float(value) if ok else None
            row.append(value)
        if ok:
            good[(f, no)] = tuple(row)
        else:
            bad.add((f, no))
    return good, bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_reference_reader(spark, scale):
    from frames import data_dir

    lines = spark.read.parquet(f"{data_dir(scale)}/export_lines.parquet")
    out = parse_csv_lines(lines)
    want_good, want_bad = reference_rows([tuple(r) for r in lines.collect()])
    names = HEADER.split(",")
    got_good = {(r.file_name, r.line_no): tuple(r[c] for c in names) for r in out.rows.collect()}
    got_bad = {(r.file_name, r.line_no) for r in out.quarantine.collect()}
    assert got_bad == want_bad
    assert got_good == want_good
