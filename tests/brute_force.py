"""Brute-force Python references for logic SQL cannot express, independent of the library code."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import date
from html.parser import HTMLParser

SECTIONS = ("thead", "tbody", "tfoot")
CELLS = ("td", "th")
ENDED_BY = {
    **dict.fromkeys(CELLS, CELLS),
    "tr": (*CELLS, "tr"),
    **dict.fromkeys(SECTIONS, (*CELLS, "tr", *SECTIONS)),
}


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def shown(self) -> list:
        style = (self.attributes.get("style") or "").replace(" ", "").lower()
        return [] if "display:none" in style else [self]

    def find(self, *tags: str) -> Iterator["Element"]:
        for child in self.children:
            for element in [] if isinstance(child, str) else child.shown():
                yield from [element] if element.tag in tags else element.find(*tags)

    def text(self) -> str:
        parts = (
            child if isinstance(child, str) else child.text() for child in self.children
        )
        return "".join(parts) if self.shown() else ""


class HtmlTreeParser(HTMLParser):
    def __init__(self, html: str) -> None:
        super().__init__()
        self.path = [Element("document", {})]
        self.feed(html + "<end>")

    def handle_starttag(self, tag: str, attrs: list) -> None:
        for implied_end_tag in ENDED_BY.get(tag, ()):
            self.handle_endtag(implied_end_tag)
        self.path[-1].children.append(element := Element(tag, dict(attrs)))
        if tag not in ("br", "meta", "img"):
            self.path.append(element)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.path) - 1, 0, -1):
            if self.path[depth].tag == tag:
                del self.path[depth:]
                return
            if self.path[depth].tag == "table":
                return

    def handle_data(self, data: str) -> None:
        self.path[-1].children.append(data)


def grid(html: str | None) -> list[list[str | None]]:
    table = next(HtmlTreeParser(html or "").path[0].find("table"), None)
    nodes = list(table.find("tr", *SECTIONS)) if table else []
    nodes.sort(key=lambda node: {"thead": 0, "tfoot": 2}.get(node.tag, 1))
    rows = [
        row
        for node in nodes
        for row in ([node] if node.tag == "tr" else node.find("tr"))
    ]
    cell_texts = {}
    for y, row in enumerate(rows):
        x = 0
        for cell in row.find(*CELLS):
            while (y, x) in cell_texts:
                x += 1
            for row_offset in range(int(cell.attributes.get("rowspan", 1))):
                for col_offset in range(int(cell.attributes.get("colspan", 1))):
                    text = re.sub(r"\s+", " ", cell.text()).strip()
                    cell_texts.setdefault(
                        (y + row_offset, x + col_offset), text or None
                    )
    width = max((x + 1 for _, x in cell_texts), default=0)
    return [[cell_texts.get((y, x)) for x in range(width)] for y in range(len(rows))]


def parse_labels_and_rows(page: dict) -> tuple[list | None, list[list]]:
    rows = grid(page["html"])
    n_headers = 2 if page["view_name"] == "sector" else 1
    if len(rows) < n_headers:
        return None, []
    return [lower or upper for upper, lower in zip(rows[0], rows[n_headers - 1])], rows[
        n_headers:
    ]


def quantity(text: str | None) -> int | None:
    digits = (text or "").replace(".", "")
    is_valid_long = re.fullmatch("-?[0-9]+", digits) and -(2**63) <= int(digits) < 2**63
    return int(digits) if is_valid_long else None


def weight(text: str | None) -> float | None:
    digits = (text or "").replace(".", "")
    return (
        float(digits.replace(",", "."))
        if re.fullmatch("-?[0-9]+(,[0-9]+)?", digits)
        else None
    )


def day(text: str | None) -> date | None:
    match = re.fullmatch("([0-9]{2})-([0-9]{2})-([0-9]{4})", text or "")
    try:
        return match and date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


def view_rows(pages: Iterable[dict], view: str) -> Iterator[tuple]:
    for page in pages:
        labels, rows = (
            parse_labels_and_rows(page) if page["view_name"] == view else (None, [])
        )
        for row_no, row in enumerate(rows[:-2]):
            get_cell = dict(reversed(list(zip(labels, row)))).get
            metadata = page["page_id"], row_no, page["index_code"], page["session_date"]
            weight_pct = weight(get_cell("Part. (%)"))
            if view == "ticker":
                values = (
                    get_cell("Ação"),
                    get_cell("Tipo"),
                    quantity(get_cell("Qtde. Teórica")),
                    weight_pct,
                )
            else:
                values = (
                    get_cell("Setor"),
                    weight_pct,
                    weight(get_cell("Part. (%)Acum.")),
                )
            yield *metadata, get_cell("Código"), *values


def snapshots(pages: list[dict]) -> list[tuple]:
    sectors_by_key = defaultdict(list)
    for row in view_rows(pages, "sector"):
        sectors_by_key[row[2:5]].append(row[5:])
    return [
        row[2:] + sector
        for row in view_rows(pages, "ticker")
        for sector in sectors_by_key[row[2:5]]
        if row[4] is not None
    ]


def refined(rows: Iterable[tuple]) -> list[tuple]:
    """Compute totals and session-over-session changes from (date, company, sector, quantity)."""
    totals = defaultdict(dict)
    for session_date, company, sector, qty in rows:
        key = company or None, sector
        non_null = [
            value for value in (totals[session_date].get(key), qty) if value is not None
        ]
        totals[session_date][key] = sum(non_null) if non_null else None
    result, previous_totals = [], {}
    for session_date in sorted(totals):
        for key, total in totals[session_date].items():
            previous = None if None in key else previous_totals.get(key)
            change = (
                0 if previous is None else None if total is None else total - previous
            )
            result.append((session_date, *key, total, previous, change))
        previous_totals = totals[session_date]
    return result
