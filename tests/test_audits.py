"""Test each audit on a small dataset with hand-computed expected results."""

from datetime import datetime

from tests.support import assert_rows, holding_row, march, uploaded

DAY = march(3)
NAN = float("nan")


def at(day: int, hour: int = 12) -> datetime:
    return datetime(2025, 3, day, hour)


def page(
    page_id: int, *rows: dict, index_code: str = "IDX", total: str | None = None
) -> list:
    """Build one page's cell records from `rows` plus a footer, with non-consecutive row numbers."""
    footer = [
        {"ticker": "Total", "quantity_text": total},
        {"weight_text": "not a number"},
    ]
    metadata = {"page_id": page_id, "index_code": index_code, "session_date": DAY}
    return [
        metadata | row | {"row_no": 2 * n} for n, row in enumerate([*rows, *footer])
    ]


def make_event(
    event_id: int,
    object_key: str | None,
    event_name: str = "created",
    time: datetime = at(3),
) -> dict:
    return {
        "event_id": event_id,
        "object_key": object_key,
        "event_name": event_name,
        "event_time": time,
    }


def test_page_capture_audit(answer):
    captures = [
        ("A", "ticker", 1, "x"),
        ("A", "ticker", 4, ""),
        ("A", "ticker", 4, None),
    ]
    pages = [
        {
            "index_code": index,
            "session_date": DAY,
            "view_name": view,
            "page_no": page_no,
            "html": html,
        }
        for index, view, page_no, html in [*captures, ("B", "sector", 1, " ")]
    ]
    assert_rows(
        answer("page_capture_audit", index_pages=pages),
        [
            ("A", DAY, "ticker", 3, 4, 2, 1, 2, False),
            ("A", DAY, "sector", 0, None, 0, 0, 0, False),
            ("B", DAY, "ticker", 0, None, 0, 0, 0, False),
            ("B", DAY, "sector", 1, 1, 0, 0, 0, True),
        ],
    )


def test_unreadable_cells(answer):
    quantities = ["1.2.3", "12,5", " 7", str(2**63), str(-(2**63)), None]
    ticker_cells = page(1, *({"quantity_text": text} for text in quantities), total="x")
    sector_cells = page(1, {"weight_text": "-1.000,5", "cum_weight_text": "2,"})
    result_df = answer(
        "unreadable_cells", ticker_cells=ticker_cells, sector_cells=sector_cells
    )
    assert_rows(
        result_df.select("view_name", "row_no", "column_name", "cell_text"),
        [
            ("ticker", 2, "quantity_text", "12,5"),
            ("ticker", 4, "quantity_text", " 7"),
            ("ticker", 6, "quantity_text", str(2**63)),
            ("sector", 0, "cum_weight_text", "2,"),
        ],
    )


def test_view_join_audit(answer):
    def make_cells(*rows):
        return page(
            1, *({"ticker": ticker, "weight_text": weight} for ticker, weight in rows)
        )

    common_rows = [("SAME", "1"), ("BLANK", None), (None, "1"), ("TWICE", "1")]
    ticker_cells = make_cells(
        *common_rows, ("TWICE", "2"), ("CASE", "1"), ("TEXT", "1,0"), ("HALF", None)
    )
    sector_cells = make_cells(
        *common_rows, ("case", "1"), ("TEXT", "1,00"), ("HALF", "1")
    )
    result_df = answer(
        "view_join_audit", ticker_cells=ticker_cells, sector_cells=sector_cells
    )
    assert_rows(
        result_df.drop("index_code", "session_date"),
        [
            (None, 1, 1, 0, "null_ticker"),
            ("TWICE", 2, 1, 2, "multiplied"),
            ("CASE", 1, 0, 0, "ticker_only"),
            ("case", 0, 1, 0, "sector_only"),
            ("TEXT", 1, 1, 1, "weight_differs"),
            ("HALF", 1, 1, 1, "weight_differs"),
        ],
    )


def test_footer_total_check(answer):
    valid_row = {"quantity_text": "1.000"}
    malformed_row = {"quantity_text": "?"}
    cells = [
        *page(1, valid_row, index_code="OK", total="2.000"),
        *page(2, valid_row, malformed_row, index_code="OK", total="5"),
        *page(3, valid_row, valid_row, index_code="OVER", total="1.000"),
        *page(4, index_code="SHORT", total="7"),
        *page(5, valid_row, index_code="UNKNOWN", total="7,5"),
    ]
    assert_rows(
        answer("footer_total_check", ticker_cells=cells).drop("session_date"),
        [
            ("OK", 3, 1, 2000, 2000, 0, "ok"),
            ("OVER", 2, 0, 2000, 1000, 1000, "over"),
            ("SHORT", 0, 0, 0, 7, -7, "short"),
            ("UNKNOWN", 1, 0, 1000, None, None, "unknown"),
        ],
    )


def test_session_calendar(answer):
    rows = [
        holding_row(0),
        holding_row(1),
        holding_row(1),
        holding_row(1, index_code="B"),
        holding_row(4),
        uploaded("2-03-2025"),
    ]
    assert_rows(
        answer("session_calendar", rows),
        [
            (march(0), None, march(1), None, 3, False, 1, 1),
            (march(1), march(0), march(4), 1, 2, True, 3, 2),
            (march(4), march(1), None, 3, 1, False, 1, 1),
        ],
    )


def test_missing_snapshots(answer):
    rows = [holding_row(day, index_code="ALL") for day in (1, 2, 3, 7, 8, 9)]
    rows += [holding_row(day, index_code="GAPS") for day in (2, 8, 8)]
    assert_rows(
        answer("missing_snapshots", rows),
        [
            ("GAPS", march(3), march(7), 2, march(2), march(8)),
            ("GAPS", march(9), march(9), 1, march(8), None),
        ],
    )


def test_stale_snapshots(answer):
    rows = [holding_row(day, None, weight_pct=NAN) for day in (1, 2, 2, 9, 10, 11)]
    rows += [holding_row(day, quantity=None) for day in (1, 2, 9, 11)]
    assert_rows(
        answer("stale_snapshots", rows),
        [
            ("IDX", march(2), march(1), march(1), 2),
            ("IDX", march(9), march(2), march(1), 2),
        ],
    )


def test_company_name_variants(answer):
    names = [
        "Ação S/A",
        "Ação S/A",
        "ACAO SA",
        "b1",
        "B 1",
        "alone",
        "alone",
        "--",
        "??",
        None,
    ]
    assert_rows(
        answer(
            "company_name_variants",
            [uploaded("no date", company=name) for name in names],
        ),
        [
            ("Ação S/A", "ACAOSA", 2, "Ação S/A"),
            ("ACAO SA", "ACAOSA", 1, "Ação S/A"),
            ("b1", "B1", 1, "B 1"),
            ("B 1", "B1", 1, "B 1"),
        ],
    )


def test_snapshot_weight_check(answer):
    def make_row(day, sector, weight, cum_weight):
        weights = {"weight_pct": weight, "sector_weight_pct": weight}
        return holding_row(
            day, sector=sector, sector_cum_weight_pct=cum_weight, **weights
        )

    rows = [
        make_row(1, "A", 40.0, 80.01),
        make_row(1, "A", 40.0, 80.0),
        make_row(1, "B", 19.9, 19.911),
    ]
    rows += [
        make_row(2, None, 100.101, 1.0),
        make_row(2, "A", NAN, 5.0),
        make_row(2, "B", float("inf"), NAN),
    ]
    assert_rows(
        answer("snapshot_weight_check", rows),
        [
            ("IDX", march(1), 3, 99.9, True, 2, 1),
            ("IDX", march(2), 3, 100.101, False, 2, 1),
        ],
    )


def test_upload_reconciliation(answer):
    stored = [
        holding_row(1, object_key=f"{name}.parquet")
        for name in ("ok", "ok", "missed", "extra")
    ]
    reruns = [holding_row(1, object_key="missed.parquet", landed_at=at(9))]
    names = ["ok", "missed", "extra", "extra", "gone", "back"]
    events = [
        make_event(event_id, f"{name}.parquet") for event_id, name in enumerate(names)
    ]
    events += [events[0], make_event(7, "notes.txt"), make_event(8, None, "test")]
    events += [
        make_event(9, "gone.parquet", "removed"),
        make_event(10, "back.parquet", "removed", at(2)),
    ]
    assert_rows(
        answer(
            "upload_reconciliation", stored, rerun_rows=reruns, upload_events=events
        ),
        [
            ("ok.parquet", 1, 0, 1, 2, "ok"),
            ("missed.parquet", 1, 0, 2, 2, "missed_trigger"),
            ("extra.parquet", 2, 0, 1, 1, "extra_trigger"),
            ("gone.parquet", 1, 1, 0, 0, "removed"),
            ("back.parquet", 1, 1, 0, 0, "no_rows"),
            ("notes.txt", 1, 0, 0, 0, "foreign"),
        ],
    )


def test_late_file_audit(answer):
    rows = [
        *[holding_row(1, landed_at=at(3, 13))] * 2,
        holding_row(2, landed_at=at(3)),
        holding_row(3, landed_at=at(3)),
        holding_row(
            2, index_code="OTHER", landed_at=at(2, 23), object_key="03-03-2025.parquet"
        ),
    ]
    assert_rows(
        answer("late_file_audit", rows).drop("object_key", "landed_at"),
        [
            ("IDX", march(1), 2, 2, False, True),
            ("IDX", march(2), 1, 1, False, False),
            ("OTHER", march(2), 1, 0, True, False),
        ],
    )


def test_trigger_staleness_audit(answer):
    landings = [(1, at(1)), (2, at(2)), (2, at(9)), (3, at(3)), (4, at(9)), (5, at(5))]
    events = [make_event(day, "any", time=at(day)) for day in (1, 2, 3, 5)]
    rows = [holding_row(day, landed_at=time) for day, time in landings]
    result_df = answer("trigger_staleness_audit", rows, upload_events=events)
    assert_rows(
        result_df.select("session_date", "baseline_date", "run_at", "status"),
        [
            (march(1), None, at(1), "ok"),
            (march(2), march(1), at(2), "incomplete"),
            (march(3), march(2), at(3), "incomplete_baseline"),
            (march(4), None, None, "never_refined"),
            (march(5), march(3), at(5), "wrong_baseline"),
        ],
    )


def test_rerun_differences(answer):
    old = {
        "SAME": 1,
        "BLANK": None,
        "GONE": 1,
        "MORE": 1,
        "LOST": 1,
        "TWICE": 5,
        None: 1,
    }
    new = {"SAME": 1, "BLANK": None, "NEW": 1, "MORE": 2, "LOST": None, "TWICE": 5}
    stored = [
        holding_row(1, ticker, quantity=q, landed_at=at(9)) for ticker, q in old.items()
    ]
    reruns = [
        holding_row(1, t, quantity=q, landed_at=at(5))
        for t, q in [*new.items(), ("TWICE", 4)]
    ]
    reruns.append(holding_row(1, "GONE", landed_at=at(4)))
    assert_rows(
        answer("rerun_differences", [*stored, holding_row(2)], rerun_rows=reruns).drop(
            "object_key"
        ),
        [
            ("NEW", "added", 0, 1, None, 1),
            ("GONE", "removed", 1, 0, 1, None),
            ("MORE", "quantity", 1, 1, 1, 2),
            ("LOST", "quantity", 1, 1, 1, None),
            ("TWICE", "copies", 1, 2, 5, 5),
        ],
    )
