"""Parsing of uploaded CSV lines against a plain-Python reading of the same rules."""

import csv
import os
import re

from pyspark.sql import Row
from pyspark.sql import functions as F

from callscope.columns import FEED_COLUMNS, FEED_DOUBLE, FEED_INTEGER
from callscope.sources.feed import check_lines, parse_lines, reject_summary, split_fields, strip_line_end
from tests.conftest import data_root


def split_line(text):
    """Split at commas outside double quotes; remove enclosing quotes only."""
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


def reference_parse(lines):
    files = {}
    for r in lines:
        files.setdefault(r["file_name"], []).append(r)
    rows, rejects = {}, {}
    for name, items in files.items():
        header = next((split_line(r["line"].removesuffix("\r")) for r in items if r["line_no"] == 1), None)
        for r in items:
            text = r["line"].removesuffix("\r")
            if r["line_no"] == 1 or text == "":
                continue
            key = (name, r["line_no"])
            fields = split_line(text)
            if header is None or len(fields) != len(header):
                rejects[key] = r["line"]
                continue
            rec = {c: (fields[header.index(c)] or None) for c in FEED_COLUMNS}
            ok = True
            for c in FEED_INTEGER:
                v = rec[c]
                if v is not None and (not re.fullmatch(r"-?[0-9]+", v) or not -2**31 <= int(v) < 2**31):
                    ok = False
            for c in FEED_DOUBLE:
                if rec[c] is not None and not re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", rec[c]):
                    ok = False
            if not ok or rec["y"] not in ("0", "1"):
                rejects[key] = r["line"]
                continue
            rows[key] = tuple(None if rec[c] is None else int(rec[c]) if c in FEED_INTEGER
                              else float(rec[c]) if c in FEED_DOUBLE else rec[c] for c in FEED_COLUMNS)
    return rows, rejects


def compare(spark, lines):
    rows, rejects = parse_lines(lines)
    got_rows = {(r.file_name, r.line_no): tuple(r[2:]) for r in rows.collect()}
    got_rejects = {(r.file_name, r.line_no): r.line for r in rejects.collect()}
    want_rows, want_rejects = reference_parse([r.asDict() for r in lines.collect()])
    assert got_rows == want_rows
    assert got_rejects == want_rejects


def test_odd_feed_lines(spark):
    compare(spark, spark.read.parquet(os.path.join(data_root(), "odd", "feed_lines.parquet")))


def test_handmade_lines(spark):
    header = ",".join(FEED_COLUMNS)
    good = "30,admin.,married,basic,no,yes,no,cellular,may,mon,100,1,999,0,nonexistent,1.1,93.9,-36.4,4.857,5191.0,1"
    reordered = ",".join(reversed(FEED_COLUMNS))
    rev = ",".join(reversed(good.split(",")))
    # Made-up rows for the test: quoting, CR endings, bad numbers, a repeated header.
    data = [
        ("f1", 1, header + "\r"), ("f1", 2, good + "\r"), ("f1", 3, ""), ("f1", 4, good.replace("30,", '"3,0",', 1)),
        ("f1", 5, good.replace(",100,", ",1.234,5,")), ("f1", 6, good.replace(",100,", ",3O,")),
        ("f1", 7, header), ("f1", 8, good[:-1] + "yes"), ("f1", 9, good.replace("admin.", '"self-employed, part"')),
        ("f1", 10, good.replace(",1.1,", ",n/a,")), ("f1", 11, good.replace("30,", ",", 1)),
        ("f2", 1, reordered), ("f2", 2, rev), ("f3", 2, good),
    ]
    lines = spark.createDataFrame([Row(line_id=i, file_name=f, line_no=n, line=t) for i, (f, n, t) in enumerate(data)])
    compare(spark, lines)
    rows, rejects = parse_lines(lines)
    assert {(r.file_name, r.line_no) for r in rows.collect()} == {("f1", 2), ("f1", 9), ("f1", 11), ("f2", 2)}
    assert {r.reason for r in rejects.collect() if r.file_name == "f3"} == {"no header"}


def test_reject_summary_counts(spark):
    lines = spark.read.parquet(os.path.join(data_root(), "odd", "feed_lines.parquet"))
    checked = check_lines(lines)
    got = {(r.file_name, r.reason): r for r in reject_summary(checked).collect()}
    want_rows, want_rejects = reference_parse([r.asDict() for r in lines.collect()])
    file_lines, file_rejected = {}, {}
    for name, _ in want_rows:
        file_lines[name] = file_lines.get(name, 0) + 1
    for name, _ in want_rejects:
        file_lines[name] = file_lines.get(name, 0) + 1
        file_rejected[name] = file_rejected.get(name, 0) + 1
    per_reason = {}
    for r in checked.filter("reason IS NOT NULL").select("file_name", "reason").collect():
        per_reason[(r.file_name, r.reason)] = per_reason.get((r.file_name, r.reason), 0) + 1
    assert set(got) == set(per_reason)
    assert {name for name, _ in got} == set(file_rejected)
    for (name, reason), row in got.items():
        assert row.rejected == per_reason[(name, reason)]
        assert row.file_lines == file_lines[name]
        assert row.share == row.rejected / file_lines[name]
        assert row.file_share == file_rejected[name] / file_lines[name]


def test_csv_module_agrees_on_plain_quoting():
    line = 'a,"b,c",d'
    assert split_line(line) == next(csv.reader([line]))


def test_quotes_and_line_ends_in_odd_text(spark):
    """Made-up fields with separators that count as line ends elsewhere; only one carriage return is dropped."""
    rows = [('"a\u2028b","c\u0085d",e', ["a\u2028b", "c\u0085d", "e"]), ('x\r\r', ["x\r"]), ('"","', ["", '"']), ('"a,b"\r', ["a,b"]), ("", [""])]
    frame = spark.createDataFrame([(line,) for line, _ in rows], "line string")
    assert [r[0] for r in frame.select(split_fields(strip_line_end(F.col("line")))).collect()] == [fields for _, fields in rows]
