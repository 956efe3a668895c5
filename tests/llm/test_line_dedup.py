"""Repeated lines go from all documents but the first, as a plain look at every line says."""

import random
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from revline.llm import line_dedup

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, keep string, lines string"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def brute_force(rows, shortest=10):
    holders = {}
    for k, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add((k is None, k or 0))
    out = {}
    for k, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < shortest or min(holders[key(x)]) == (k is None, k or 0)]
        out[k] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def deduplicated(spark, rows):
    docs = spark.createDataFrame([(*r, "clashing", "name") for r in rows], SCHEMA).repartition(3)
    marked = line_dedup.mark_repeated_lines(docs)
    assert marked.columns == docs.columns
    found = marked.select("doc_id", "lines.total", "lines.dropped",
                          line_dedup.kept_text(F.col("text"), F.col("lines.keep")).alias("kept")).collect()
    return [(r.doc_id, (r.total, r.dropped, r.kept)) for r in found]


@pytest.mark.parametrize("frequent", [1, 1000])
def test_equals_a_look_at_every_line(spark, monkeypatch, frequent):
    monkeypatch.setattr(line_dedup, "FREQUENT_LINES", frequent)
    rng = random.Random(frequent)
    lines = [f"shared line {k}" for k in range(40)] + ["short", "", "ÄRGER im Straßenverkehr", "\x0b SHARED Line 3\t", "nine char"]
    rows = [(k, "\n".join(rng.choices(lines, k=rng.randint(0, 9)) + ["on every page"])) for k in range(80)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "one long line " * 5000), (104, "one long line " * 5000 + " "),
             (105, "\n".join(f"line number {k % 700}" for k in range(2000))), (106, "\n".join(f"line number {k}" for k in range(900))),
             (None, "shared line 1\nonly without an id")]
    assert dict(deduplicated(spark, rows)) == brute_force(rows)


def test_repeated_rows_and_ids(spark):
    text, other = "a line of some length\nanother line", "a line of some length\nsomething else"
    found = deduplicated(spark, [(1, text), (1, text), (2, text), (None, other), (None, other)])
    assert sorted(n for _, (_, n, _) in found) == [0, 0, 1, 1, 2]
    dropped = [n for _, (_, n, _) in deduplicated(spark, [(1, text), (1, other)])]
    assert sorted(dropped) == [0, 1]


def test_no_rows_and_no_python_workers(spark):
    assert deduplicated(spark, []) == []
    docs = spark.createDataFrame([(1, "a line of some length", "", "")], SCHEMA)
    with redirect_stdout(StringIO()) as plan:
        line_dedup.mark_repeated_lines(docs).drop("text").explain()
    assert "Window" in plan.getvalue() and "rangepartitioning" in plan.getvalue()
    assert "Python" not in plan.getvalue() and "Arrow" not in plan.getvalue()
