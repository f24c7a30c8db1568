"""Test each analytics report on a small dataset with hand-computed expected results."""

from tests.support import assert_rows, holding_row, march


def test_top_movers(answer):
    companies = {f"T{n:02}": (10, 15) for n in range(11)}
    companies |= {"BIG": (0, 9), "DOWN": (8, 6), "FLAT": (3, 3), None: (1, 99)}
    rows = [
        holding_row(day, company=company, quantity=quantity)
        for company, quantities in companies.items()
        for day, quantity in zip((1, 4), quantities)
    ]
    assert_rows(
        answer("top_movers", [*rows, holding_row(4, company="NEW")]).drop(
            "session_date", "sector"
        ),
        [
            ("up", 1, "BIG", 9, 9, None),
            *(("up", n + 2, f"T{n:02}", 15, 5, 50.0) for n in range(9)),
            ("down", 1, "DOWN", 6, -2, -25.0),
        ],
    )


def test_like_for_like_changes(answer):
    rows = [
        *(holding_row(day, company="STEADY") for day in (1, 2, 3)),
        *(holding_row(day, "A", company="COPIED", quantity=10) for day in (1, 2, 2, 3)),
        *(holding_row(day, "B", company="SKIPPED", quantity=2000) for day in (1, 3)),
        *(
            holding_row(day, "C", company="GROWN", quantity=min(day, 2) * 7)
            for day in (1, 2, 3)
        ),
        holding_row(3, "C", company="GROWN", quantity=500, index_code="NEW"),
        *(holding_row(day, None, company="BLANK", quantity=150) for day in (1, 3)),
        *(
            holding_row(2, None, company="BLANK", quantity=quantity)
            for quantity in (100, 50)
        ),
    ]
    assert_rows(
        answer("like_for_like_changes", rows),
        [
            (march(2), "COPIED", 10, 10, 0, 0, 0),
            (march(3), "COPIED", -10, -10, 0, 0, 0),
            (march(2), "SKIPPED", -2000, 0, 0, -2000, 0),
            (march(3), "SKIPPED", 2000, 0, 0, 2000, 0),
            (march(2), "GROWN", 7, 0, 0, 0, 7),
            (march(3), "GROWN", 500, 0, 500, 0, 0),
        ],
    )


def test_refine_by_issuer(answer):
    rows = [
        holding_row(1, "A3", company="OLD", quantity=100),
        holding_row(1, "A4", company="OLD", quantity=50),
        holding_row(2, "A3", company="NEW", quantity=100, sector="Other"),
        holding_row(2, None, company="NEW", quantity=50),
        holding_row(2, "UNNAMED", company=None, quantity=7),
    ]
    assert_rows(
        answer("refine_by_issuer", rows),
        [
            (march(1), "A3", 150, None, 0),
            (march(2), "A3", 150, 150, 0),
            (march(2), None, 7, None, 0),
        ],
    )


def test_monthly_company_summary(answer):
    totals = [(0, 9), (1, 2), (1, 2), (2, 1), (31, 7), (30, None), (62, 5)]
    rows = [holding_row(day, quantity=quantity) for day, quantity in totals] + [
        holding_row(3, company=None)
    ]
    assert_rows(
        answer("monthly_company_summary", rows).drop("company"),
        [
            (march(-27), 1, 9, 9, 9, 9, 9.0, None),
            (march(1), 3, 4, 7, 1, 7, 4.0, -2),
            (march(62), 1, 5, 5, 5, 5, 5.0, None),
        ],
    )


def test_company_total_outliers(answer):
    series = {
        "A QUARTER": [100] * 10 + [125],
        "OVER A QUARTER": [100] * 10 + [74],
        "FIVE SPREADS": [90, 110] * 5 + [150],
        "OVER FIVE SPREADS": [90, 110] * 5 + [151],
        "TOO YOUNG": [100] * 9 + [900],
    }
    rows = [
        holding_row(day, company=company, quantity=quantity)
        for company, quantities in series.items()
        for day, quantity in enumerate(quantities, 1)
    ]
    assert_rows(
        answer("company_total_outliers", rows).drop("session_date"),
        [("OVER A QUARTER", 74, 100.0, 0.0), ("OVER FIVE SPREADS", 151, 100.0, 10.0)],
    )


def test_daily_filled_totals(answer):
    rows = [
        holding_row(1),
        holding_row(1),
        holding_row(11, quantity=5),
        holding_row(12, company="B"),
        holding_row(20, quantity=None),
    ]
    assert_rows(
        answer("daily_filled_totals", rows),
        [
            *(("ALFA", march(1 + age), march(1), 2, age) for age in range(8)),
            *(("ALFA", march(11 + age), march(11), 5, age) for age in range(2)),
            ("B", march(12), march(12), 1, 0),
        ],
    )


def test_share_class_mix(answer):
    classes = ["ON", "ON NM", "PNA N2", "UNT", "UNTX", "on", " ON", None]
    rows = [
        holding_row(1, name, share_class=name, quantity=2**n)
        for n, name in enumerate(classes)
    ]
    assert_rows(
        answer(
            "share_class_mix",
            [*rows, rows[0], holding_row(1, company=None, quantity=None)],
        ),
        [(march(1), "ALFA", 4, 4, 8, 240, 256, 7), (march(1), None, 0, 0, 0, 0, 0, 1)],
    )


MEMBERS = [
    *(holding_row(day, "STAYS") for day in (1, 2, 5, 5, 9)),
    *(holding_row(day, "BACK", quantity=day) for day in (1, 5, 9)),
    holding_row(2, "BRIEF", company="A", quantity=8),
    holding_row(2, "BRIEF", company="B", quantity=None),
    holding_row(7, None),
    holding_row(7, "ELSEWHERE", index_code="OTHER"),
]


def test_membership_changes(answer):
    assert_rows(
        answer("membership_changes", MEMBERS).drop("index_code"),
        [
            (march(2), "BACK", march(1), "left", "ALFA", 1),
            (march(2), "BRIEF", march(1), "joined", "B", 8),
            (march(5), "BACK", march(2), "returned", "ALFA", 5),
            (march(5), "BRIEF", march(2), "left", "B", 8),
        ],
    )


def test_membership_spells(answer):
    assert_rows(
        answer("membership_spells", MEMBERS).drop("index_code"),
        [
            ("STAYS", 1, march(1), march(9), 4, 9, True),
            ("BACK", 1, march(1), march(1), 1, 1, False),
            ("BACK", 2, march(5), march(9), 2, 5, True),
            ("BRIEF", 1, march(2), march(2), 1, 1, False),
            ("ELSEWHERE", 1, march(7), march(7), 1, 1, True),
        ],
    )


def test_index_turnover(answer):
    before = [("A", 60.0, 1), ("A", 10.0, 1), ("B", 30.0, None), ("OUT", 10.0, 1)]
    after = [("A", 50.0, 2), ("B", 30.0, 1), ("IN", 20.0, 1), ("OUT", 101.0, 1)]
    rows = [
        holding_row(day, ticker, weight_pct=weight, quantity=quantity)
        for day, snapshot in ((1, before), (2, after), (5, after))
        for ticker, weight, quantity in snapshot
    ]
    assert_rows(
        answer("index_turnover", rows).drop("index_code"),
        [(march(2), march(1), 1, 1, 1, 20.0), (march(5), march(2), 0, 0, 0, 0.0)],
    )


def test_split_candidates(answer):
    after = {
        "AT THE LIMITS": [(150, 1.25), (50, 0.8), (149, 1.0)],
        "ONLY HALF": [(200, 1.0), (200, 1.251)],
    }
    rows = [
        holding_row(
            day, ticker, index_code=f"I{n}", quantity=quantity, weight_pct=weight
        )
        for ticker, indexes in after.items()
        for n, values in enumerate(indexes)
        for day, (quantity, weight) in ((1, (100, 1.0)), (2, values))
    ]
    assert_rows(
        answer("split_candidates", rows), [("AT THE LIMITS", march(2), 3, 2, 1.0)]
    )


def test_current_compositions(answer):
    rows = [
        holding_row(1, "OLD"),
        holding_row(2, "a", weight_pct=30.0004),
        holding_row(2, "B", weight_pct=30.0004, quantity=None, company="Z"),
        holding_row(2, "B", weight_pct=500.0, quantity=4),
        holding_row(2, "0", weight_pct=-1.0),
        holding_row(3, None),
    ]
    assert_rows(
        answer("current_compositions", rows).drop("index_code", "sector"),
        [
            ("B", march(2), "Z", 4, 30.0004, 1, 30.0),
            ("a", march(2), "ALFA", 1, 30.0004, 2, 60.001),
            ("0", march(2), "ALFA", 1, None, 3, 60.001),
        ],
    )


def test_index_concentration(answer):
    rows = [holding_row(1, f"T{n}", company=f"C{n}") for n in range(10)]
    rows += [
        holding_row(1, t, weight_pct=w)
        for t, w in (("A3", 6.0), ("A3", 2.0), ("A4", 4.0))
    ]
    rows += [
        holding_row(1, company=None),
        holding_row(1, company="WEIGHTLESS", weight_pct=0.0),
    ]
    expected = ("IDX", march(1), 11, 0.5, 0.95, 0.275, 1 / 0.275)
    assert_rows(answer("index_concentration", rows), [expected])


def test_implied_relative_returns(answer):
    observations = [
        (0, 9.0, 1),
        (1, 2.0, 1),
        (2, 8.0, 1),
        (2, 1.0, 2),
        (3, 1.0, 1),
        (4, 6.0, 1),
    ]
    rows = [
        holding_row(day, weight_pct=weight, quantity=quantity)
        for day, weight, quantity in observations
    ]
    result_df = answer("implied_relative_returns", [*rows, holding_row(5, quantity=0)])
    assert_rows(result_df, [("IDX", "ALFA3", march(1), 4, 3.0, 0.25)])


def test_sector_change_bridge(answer):
    rows = [
        *(
            holding_row(day, company="STAYS", sector="X", quantity=10)
            for day in (1, 4, 4)
        ),
        holding_row(1, company="MOVES", sector="Y", quantity=5),
        holding_row(4, company="MOVES", sector="X", quantity=6),
        holding_row(1, company="BLANK", sector="X", quantity=None),
        holding_row(2, sector=None),
    ]
    assert_rows(
        answer("sector_change_bridge", rows),
        [(march(4), "X", 10, 1, 6, 1, 0, 10, 26), (march(4), "Y", 5, 0, 0, 1, 5, 0, 0)],
    )


def test_sector_migrations(answer):
    assignments = {
        1: ["1X"],
        2: ["1X", "2a"],
        3: ["1X", "1X", "1X", "2Y", "3Y"],
        9: ["1X"],
    }
    rows = [
        holding_row(day, index_code=i, sector=s)
        for day, pairs in assignments.items()
        for i, s in pairs
    ]
    assert_rows(
        answer("sector_migrations", [*rows, holding_row(5, sector=None)]).drop(
            "ticker"
        ),
        [(march(3), march(2), "X", "Y", 2), (march(9), march(3), "Y", "X", 1)],
    )


def test_sector_tilts(answer):
    rows = [
        *[holding_row(1, index_code="A", sector="X", weight_pct=60.0)] * 2,
        holding_row(2, index_code="A", sector=None, weight_pct=20.0),
        holding_row(2, index_code="B", sector="X", weight_pct=10.0),
        holding_row(2, "NIL", index_code="B", sector="Z", weight_pct=0.0),
    ]
    assert_rows(
        answer("sector_tilts", rows).drop("month_start"),
        [
            ("A", "X", 30.0, 20.0, 1.5),
            ("A", None, 10.0, 5.0, 2.0),
            ("B", "X", 10.0, 20.0, 0.5),
            ("B", "Z", 0.0, 0.0, None),
        ],
    )
