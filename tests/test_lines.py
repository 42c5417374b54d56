"""Edge-list line shapes: comments, strict edges, token parsing."""

import pytest

from linkscore.sources.edge_text import edge_lines, malformed_lines, parse_edges

# Made-up lines for the test, covering each shape the parser must tell apart.
LINES = [
    ("0 1", (0, 1), True),
    ("0\t1", (0, 1), True),
    ("0 1 ", (0, 1), True),
    ("0  1 9 x", (0, 1), True),
    ("+2 007", (2, 7), True),
    ("-3 4", (-3, 4), True),
    ("2147483648 1", (2147483648, 1), True),
    ("9223372036854775807 -9223372036854775808", (9223372036854775807, -9223372036854775808), True),
    ("5\r9", (5, 9), True),
    ("", (None, None), False),
    (" 0 1", (None, 0), False),
    (" # c", (None, None), False),
    ("5", (5, None), False),
    ("a b", (None, None), False),
    ("0,1", (None, None), False),
    ("1.5 2", (None, 2), False),
    ("0 1#c", (0, None), False),
    ("7 -", (7, None), False),
    ("9223372036854775808 1", (None, 1), False),
    ("٣ 4", (None, 4), False),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, "f.txt", i + 1, v) for i, (v, _, _) in enumerate(LINES)]
    rows.append((len(rows), "f.txt", len(rows) + 1, "# comment"))
    rows.append((len(rows), "f.txt", len(rows) + 1, "#"))
    return spark.createDataFrame(rows, "line_id long, file string, line_no long, value string")


def test_parse_tokens(lines):
    got = {r["line_id"]: (r["src"], r["dst"]) for r in parse_edges(lines.select("line_id", "value")).collect()}
    assert len(got) == len(LINES)
    for i, (value, expected, _) in enumerate(LINES):
        assert got[i] == expected, value


def test_strict_edges_and_malformed(lines):
    edges = {r["line_id"] for r in edge_lines(lines).collect()}
    bad = {r["line_id"] for r in malformed_lines(lines).collect()}
    for i, (value, _, valid) in enumerate(LINES):
        assert (i in edges) == valid, value
        assert (i in bad) == (not valid), value
    assert not edges & bad
    assert len(edges) + len(bad) == len(LINES)
