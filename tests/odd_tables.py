"""Generators for small input tables of edge-case rows. All data is synthetic."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from indexledger.functions.dates import date_as_text
from indexledger.sources.tables import TABLE_SCHEMAS
from tests.support import write_parquet

NAN, INFINITY = float("nan"), float("inf")

INDEXES = ["IA", "IB", "IC", "ia", "I/D", ""]
# The last two sort in opposite order by code point and by UTF-16 code unit.
TICKERS = [
    "AA3",
    "AA4",
    "BB3",
    "CC3",
    "DD3",
    "EE3",
    "FF3",
    "aa3",
    "",
    "Ａ",
    "\U0001d400",
]
COMPANIES = [
    "ALFA S/A",
    "ALFA S/A",
    "007",
    "D'ÁGUA 100%",
    "a=b",
    "AA3",
    "Ç" * 200,
    "..",
    "É",
    "E",
]
SECTORS = ["Bancos", "Bancos", "Energia / Marés", "Ａ", "\U0001d400", "S" * 320]
EDGE_CASE_COMPANIES = [None, "", " ", "Alfa S.A.", "ALFA S/A ", "É", "ø", "7"]
EDGE_CASE_DATES = [
    None,
    "",
    "31-02-2024",
    "1-2-2024",
    "01-02-2024\n",
    " 01-02-2024",
    "01-01-0000",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "-",
    ".",
    "1.2.3",
    "12,5",
    "1 250",
    "+5",
    "5\n",
    "-7",
    ",5",
    "9" * 20,
    "٣",
]
EDGE_CASE_WEIGHTS = [None, NAN, INFINITY, -INFINITY, 0.0, -1.0, 100.0, 2541.0]

DAYS = [
    date(2024, 1, 20) + timedelta(days)
    for days in range(62)
    if days % 7 != 1 and days != 9
]


class _EdgeCaseRandom(random.Random):
    def mostly(
        self, default: object, edge_cases: Sequence[object], rate: float = 0.06
    ) -> object:
        return self.choice(edge_cases) if self.random() < rate else default


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to a data directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, enforcing only key and not-null constraints."""
    rng = _EdgeCaseRandom(seed)
    snapshot_rows, rerun_rows = [], []
    for position, index_code in enumerate(INDEXES):
        for day in DAYS[position : len(DAYS) - 3 * (position // 3)]:
            for _ in range(rng.mostly(1, [0, 0, 2], 0.12)):
                snapshot_rows += _generate_upload(rng, index_code, day)
            for _ in range(rng.mostly(0, [1, 2], 0.05)):
                rerun_rows += _generate_upload(rng, index_code, day)
    single_upload = _generate_upload(rng, "ONCE", date(1999, 12, 31))
    snapshot_rows += single_upload
    # Add a rerun that empties an entire date, a rerun that adds a date, and two stale snapshots.
    rerun_rows += [{**row, "date_text": "NaT"} for row in single_upload]
    rerun_rows += _generate_upload(rng, "IA", date(2024, 1, 29))
    stale = _generate_upload(rng, "STALE", DAYS[0])
    snapshot_rows += [
        {**row, "date_text": date_as_text(day)} for day in DAYS[:3] for row in stale
    ]
    rng.shuffle(snapshot_rows)
    return {
        "snapshot_rows": snapshot_rows,
        "rerun_rows": rerun_rows,
        "upload_events": _generate_events(rng, snapshot_rows + rerun_rows),
        "index_pages": _generate_pages(rng),
        "ticker_cells": _generate_cells(rng),
        "sector_cells": _generate_cells(rng),
    }


def _generate_upload(rng: _EdgeCaseRandom, index_code: str, day: date) -> list[dict]:
    file_stem = rng.mostly(
        date_as_text(day), [date_as_text(day + timedelta(1)), "latest"], 0.04
    )
    delay = timedelta(
        days=rng.mostly(0, [-2, 1, 3], 0.05), hours=rng.choice([9, 10, 11])
    )
    rows = []
    for position, ticker in enumerate(TICKERS):
        if rng.random() < 0.1 or position == len(index_code):
            continue
        weight = rng.randint(8000, 9000) * (1 + 4 * (position < 3)) // 3 / 1000
        quantity = (
            700_000_001 * (position + 1) if day < DAYS[30] or position % 2 else 900
        )
        row = {
            "object_key": f"{index_code}/{file_stem}.parquet",
            "index_code": index_code,
            "landed_at": datetime(day.year, day.month, day.day) + delay,
            "ticker": rng.mostly(ticker, [None]),
            "company": rng.mostly(
                COMPANIES[position % len(COMPANIES)], EDGE_CASE_COMPANIES, 0.01
            ),
            "share_class": rng.choice(
                ["ON", "ON NM", "PNA N2", "UNT", "on", " ON", "ONX", None]
            ),
            "quantity": rng.mostly(quantity, [None, None, 0, -5]),
            "weight_pct": rng.mostly(weight, EDGE_CASE_WEIGHTS),
            "date_text": rng.mostly(date_as_text(day), EDGE_CASE_DATES, 0.02),
            "sector": rng.mostly(
                SECTORS[position % len(SECTORS)], [None, "", *SECTORS]
            ),
            "sector_weight_pct": rng.mostly(weight, EDGE_CASE_WEIGHTS),
            "sector_cum_weight_pct": rng.mostly(weight, EDGE_CASE_WEIGHTS),
        }
        rows += [row] * rng.mostly(1, [2, 3])
    return rows


def _generate_events(rng: _EdgeCaseRandom, rows: list[dict]) -> list[dict]:
    events = []
    for key, landed_at in sorted(
        {(row["object_key"], row["landed_at"]) for row in rows}
    ):
        for _ in range(rng.mostly(1, [0, 0, 2], 0.4)):
            event = {
                "event_id": -len(events),
                "event_time": landed_at
                + timedelta(seconds=rng.choice([0, 0, 2, -1, 3600])),
                "event_name": rng.mostly(
                    "created", ["removed", "test", "Created"], 0.3
                ),
                "object_key": rng.mostly(key, [None, "", "notes.txt", "lost.parquet"]),
                "size_bytes": rng.mostly(5000, [None]),
            }
            events += [event] * rng.mostly(1, [2, 3], 0.2)
    rng.shuffle(events)
    return events


def _generate_page_origin(rng: _EdgeCaseRandom, page_id: int) -> dict:
    return {
        "page_id": page_id,
        "index_code": rng.choice(INDEXES[:3]),
        "session_date": rng.choice([DAYS[20], DAYS[-1], DAYS[-1] + timedelta(3)]),
        "page_no": rng.mostly(rng.randint(1, 3), [0, -1, 2**31 - 1], 0.1),
        "stored_at": datetime(2024, 3, 10) + timedelta(minutes=5 * rng.randint(0, 60)),
    }


def _generate_cell_texts(rng: _EdgeCaseRandom) -> dict:
    return {
        "ticker": rng.mostly(rng.choice(TICKERS), [None]),
        "company": rng.mostly(rng.choice(COMPANIES), EDGE_CASE_COMPANIES),
        "share_class": "ON  NM",
        "sector": rng.mostly(rng.choice(SECTORS), [None]),
        "quantity_text": rng.mostly("4.394.245.879", EDGE_CASE_NUMBERS, 0.3),
        "weight_text": rng.mostly("2,541", EDGE_CASE_NUMBERS, 0.3),
        "cum_weight_text": rng.mostly("1.012,5", EDGE_CASE_NUMBERS, 0.3),
    }


def _generate_cells(rng: _EdgeCaseRandom) -> list[dict]:
    origins = [_generate_page_origin(rng, page_id) for page_id in range(30)]
    return [
        {**origin, "row_no": row_no, **_generate_cell_texts(rng)}
        for origin in origins
        for row_no in rng.sample(range(-2, 12), rng.randint(1, 9))
    ]


def _generate_pages(rng: _EdgeCaseRandom) -> list[dict]:
    headers = {
        "ticker": "C&oacute;digo",
        "company": "A<b>ç</b>ão",
        "share_class": "Tipo",
        "sector": " Setor ",
        "quantity_text": "Qtde.&nbsp;Teórica",
        "weight_text": "Part. (%)",
        "cum_weight_text": "Part. (%)Acum.",
    }
    pages = []
    for page_id in range(60):
        view = rng.mostly(rng.choice(["ticker", "sector"]), ["Sector"])
        columns = rng.sample(list(headers), rng.randint(6, 7)) + rng.mostly(
            [], [["ticker"]], 0.2
        )
        rows = ['<th colspan="2">Papel'] if view == "sector" else []
        rows.append("".join(f"<th>{headers[name]}</th>" for name in columns))
        for _ in range(rng.randint(0, 8)):
            row_columns = columns[: rng.mostly(9, [0, 2])]
            spans = (
                rng.mostly("", [" rowspan=2", " colspan='2'"], 0.02)
                for _ in row_columns
            )
            texts = (_generate_cell_texts(rng)[name] or "" for name in row_columns)
            rows.append(
                "".join(f"<td{span}>{text}</td>" for span, text in zip(spans, texts))
            )
        table = "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"
        invalid_html = [None, "", "<p>Fora do ar", "<table></table>", table[:90]]
        html = rng.mostly(table, invalid_html, 0.15)
        pages.append(
            {**_generate_page_origin(rng, page_id), "view_name": view, "html": html}
        )
    return pages
