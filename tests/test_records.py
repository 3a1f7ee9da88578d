"""Records over several lines, against a parser that reads a file character by character."""

import random

import pytest

from reelstack.sources.records import landing_multiline_records_query, multiline_records
from reelstack.sources.tables import read_table


def read_file(lines):
    """Records of one file: (number, first line, last line, fields), by reading every character."""
    out, at = [], 0
    while at < len(lines):
        if not lines[at].strip():
            at += 1
            continue
        first, fields, field, state = at, [], "", "start"
        while True:
            text, i = lines[at], 0
            while i < len(text):
                c = text[i]
                if state == "quoted":
                    if c != '"':
                        field += c
                    elif text[i + 1 : i + 2] == '"':
                        field += c
                        i += 1
                    else:
                        state = "plain"
                elif c == ",":
                    fields.append(field)
                    field, state = "", "start"
                elif c == '"' and state == "start":
                    state = "quoted"
                else:
                    field += c
                    state = "plain"
                i += 1
            if state != "quoted":
                break
            at += 1
            field += "\n"
            if at == len(lines):
                return [(0, first + 1, None, None)]
        out.append((len(out) + 1, first + 1, at + 1, [*fields, field]))
        at += 1
    return out


@pytest.mark.parametrize("block_bits", [0, 2, 14])
def test_equals_reading_character_by_character(spark, block_bits):
    rng = random.Random(block_bits)
    pieces = ['"', '""', '"a', 'b"', ",", ",", "x", " ", "\t", "é", '","', 'a"b']
    files = {}
    for f in range(150):
        count = rng.randrange(1, 30)
        files[f"f{f}"] = ["".join(rng.choice(pieces) for _ in range(rng.choice([0, 1, 2, 5, 9]))) for _ in range(count)]
        if f % 2 and [r[0] for r in read_file(files[f"f{f}"])] == [0]:
            files[f"f{f}"].append('"')  # closes the open record
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    rng.shuffle(rows)
    got = {}
    for r in multiline_records(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"), block_bits).collect():
        got.setdefault(r.file_name, []).append((r.record_no, r.first_line, r.last_line, r.fields))
    want = {name: read_file(lines) for name, lines in files.items()}
    assert {n: sorted(r, key=lambda x: x[0]) for n, r in got.items()} == {n: r for n, r in want.items() if r}
    assert sum(r[0][0] == 0 for r in want.values() if r) > 5 and any(r[2] != r[1] for w in want.values() for r in w if r[2])


def test_very_wide_and_very_long_records(spark):
    lines = ["x," * 30_000, '"' + '""' * 50_000, 'end"tail,' + '"q"' * 3]
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines, 1)], "file_name string, line_no bigint, line string")
    first, second = sorted(multiline_records(rows).collect(), key=lambda r: r.record_no)
    assert len(first.fields) == 30_001
    assert second.fields == ['"' * 50_000 + "\nendtail", 'q"q"q']


def test_landing_files(spark, sf001):
    rows = read_table(spark, sf001, "landing_lines").collect()
    files = {}
    for r in sorted(rows, key=lambda r: (r.file_name, r.line_no)):
        files.setdefault(r.file_name, []).append(r.line)
    got = {(r.file_name, r.record_no, r.first_line, r.last_line, tuple(r.fields or ())) for r in landing_multiline_records_query(spark, sf001).collect()}
    assert got == {(name, n, a, b, tuple(fields or ())) for name, lines in files.items() for n, a, b, fields in read_file(lines)}
