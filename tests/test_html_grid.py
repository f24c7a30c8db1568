"""Test the HTML table parser on synthetic markup, much of it deliberately malformed."""

import time
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indexledger.sources.html_grid import table_grid
from tests import brute_force

HIDDEN_STYLE = ' style="color:red; DISPLAY : none"'

CASES = {
    "no page": (None, []),
    "no table": ("<p>a < b", []),
    "first table only": ("<table><tr><td>1</table><table><tr><td>2</table>", [["1"]]),
    "comments and scripts": (
        "<!-- <table><tr><td>1</table> --><script>'<table><tr><td>2'</script><TABLE><TR><TD>3",
        [["3"]],
    ),
    "text": (
        "<table><tr><td> A&amp;B&nbsp;\n<i title='a > b'>C</i><!---->D < E<td>&nbsp;<td>&amp;lt;",
        [["A&B CD < E", None, "&lt;"]],
    ),
    "section order": (
        "<table><tfoot><tr><td>f</tfoot><tr><td>b<thead><tr><th>h</table>",
        [["h"], ["b"], ["f"]],
    ),
    "short rows": (
        "<table><tr><td>1<td>2<tr><td>3<tr>",
        [["1", "2"], ["3", None], [None, None]],
    ),
    "spans add no rows": (
        "<table><tr><td rowspan=9 colspan='2'>a<td>b<tr><td>c",
        [["a", "a", "b"], ["a", "a", "c"]],
    ),
    "a span keeps its column beside a short row": (
        "<table><tr><td>a<td>b<td rowspan=2>c<tr><td>d",
        [["a", "b", "c"], ["d", None, "c"]],
    ),
    "unusable spans": (
        "<table><tr><td colspan=x>a<td colspan=0>b<td title='colspan=3'>c<td data-colspan=3>d",
        [["a", "b", "c", "d"]],
    ),
    "nested table": (
        "<table><tr><td>a<table><tr><td>b</table>c<td>d</table>",
        [["abc", "d"]],
    ),
    "hidden parts": (
        f"<table><tr{HIDDEN_STYLE}><td>x<tr><td{HIDDEN_STYLE}>x<td>a<b{HIDDEN_STYLE}><b>x</b>x</b>b<img{HIDDEN_STYLE}>c",
        [["abc"]],
    ),
    "hidden element left open in a cell": (
        f"<table><tr><td>a<i{HIDDEN_STYLE}>x<td>b",
        [["a", "b"]],
    ),
    "hidden tables": (
        f"<div{HIDDEN_STYLE}><table><tr><td>x</table></div><table{HIDDEN_STYLE}><tr><td>x</table><table><tr><td>a",
        [["a"]],
    ),
    "caption": ("<table><caption>x</caption><tr><td>a", [["a"]]),
}


def parse_cells(html):
    column_bounds, rows = table_grid(html)
    widths = [end - start for start, end in pairwise(column_bounds)]
    return [
        [text for text, width in zip(row, widths) for _ in range(width)] for row in rows
    ]


@pytest.mark.parametrize("name", CASES)
def test_parses_known_markup(name):
    html, expected = CASES[name]
    assert parse_cells(html) == expected


def element(tags, attributes, content, optional_end_tag=False):
    def render(tag, attribute, children, has_end_tag):
        return f"<{tag}{attribute}>{''.join(children)}" + (
            f"</{tag}>" if has_end_tag else ""
        )

    return st.builds(
        render,
        st.sampled_from(tags),
        st.sampled_from(["", "", "", " class=x", HIDDEN_STYLE, *attributes]),
        st.lists(content, max_size=3),
        st.booleans() if optional_end_tag else st.just(True),
    )


def tables(content):
    cells = element(
        ["td", "th"], [" rowspan=2", ' colspan="2"', " ROWSPAN='3'"], content, True
    )
    rows = element(["tr"], [], cells, True)
    return element(["table"], [], element(["thead", "tbody", "tfoot"], [], rows, True))


TEXT = st.sampled_from(
    ["a", " b ", "&eacute;", "&nbsp;", "<br>", "<!-- <td> -->", "1 < 2"]
)
INLINE = st.recursive(
    TEXT, lambda inner: element(["b", "span"], [], inner), max_leaves=3
)
TABLE = tables(INLINE | INLINE | tables(TEXT))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(TABLE | element(["div"], [], TABLE) | TEXT, min_size=1, max_size=3).map(
        "".join
    )
)
def test_matches_stdlib_reference_parser(html):
    assert parse_cells(html) == brute_force.grid(html)


@pytest.mark.parametrize(
    "piece", ["<a ", "<", "<!--", '<a b="', "<script>", "</b>", "<a b= ", "&"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.perf_counter()
    table_grid(f"<table><tr><td{HIDDEN_STYLE}><td>" + piece * 100_000)
    assert time.perf_counter() - start_time < 5
