"""Golden data: a hand-written history and two pages with expected results. Names are fictional."""

from datetime import date, datetime

from tests.support import uploaded

THURSDAY = date(2025, 1, 30)
FRIDAY = date(2025, 1, 31)
MONDAY = date(2025, 2, 3)

# Spans a weekend and a month end to catch code that subtracts one day or sorts dates as strings.
HISTORY = [
    uploaded(day, ticker, company=company, sector=sector, quantity=quantity)
    for day, ticker, company, sector, quantity in [
        ("30-01-2025", "ALFA3", "ALFA S/A", "Energia", 90),
        ("30-01-2025", "GAMA3", "GAMA", "Varejo", 10),
        ("31-01-2025", "ALFA3", "ALFA S/A", "Energia", 100),
        ("31-01-2025", "ALFA4", "ALFA S/A", "Energia", 50),
        ("31-01-2025", "BETA3", "BETA", "Bancos", 4_000_000_000),
        ("31-01-2025", "SAIU3", "SAIU", "Varejo", 70),
        ("31-01-2025", "MUDA3", "MUDA", "Energia", 30),
        ("31-01-2025", "NULO3", "NULO", "Bancos", 5),
        ("31-01-2025", "SEMS3", "SEMSETOR", None, 8),
        ("03-02-2025", "ALFA3", "ALFA S/A", "Energia", 120),
        ("03-02-2025", "ALFA4", "ALFA S/A", "Energia", 60),
        ("03-02-2025", "BETA3", "BETA", "Bancos", 3_999_999_000),
        ("03-02-2025", "GAMA3", "GAMA", "Varejo", 25),
        ("03-02-2025", "NOVA3", "NOVA", "Saúde", 40),
        ("03-02-2025", "MUDA3", "MUDA", "Varejo", 35),
        ("03-02-2025", "NULO3", "NULO", "Bancos", None),
        ("03-02-2025", "SEMS3", "SEMSETOR", None, 9),
        ("31-02-2025", "ALFA3", "ALFA S/A", "Energia", 999),
    ]
]

REFINED_MONDAY = [
    (MONDAY, "ALFA S/A", "Energia", 180, 150, 30),
    (MONDAY, "BETA", "Bancos", 3_999_999_000, 4_000_000_000, -1000),
    (MONDAY, "GAMA", "Varejo", 25, None, 0),
    (MONDAY, "NOVA", "Saúde", 40, None, 0),
    (MONDAY, "MUDA", "Varejo", 35, None, 0),
    (MONDAY, "NULO", "Bancos", None, 5, None),
    (MONDAY, "SEMSETOR", None, 9, None, 0),
]

TICKER_PAGE = """
<table>
  <thead>
    <tr><th>Código</th><th>Ação</th><th>Tipo</th><th>Qtde. Teórica</th><th>Part. (%)</th></tr>
  </thead>
  <tbody>
    <tr><td>ALFA3</td><td>ALFA S/A</td><td>ON   NM</td><td>4.394.245.879</td><td>2,541</td></tr>
    <tr><td>ALFA4</td><td>ALFA S/A</td><td><b>PN</b></td><td>1.000.000</td><td>0,070</td></tr>
    <tr><td>SOLO3</td><td>SOLO &amp; CIA</td><td>ON</td><td>950</td><td>11,000</td></tr>
  </tbody>
  <tfoot>
    <tr><td colspan="3">Total</td><td>4.395.246.829</td><td>13,611</td></tr>
    <tr><td colspan="3">Nota</td><td></td><td></td></tr>
  </tfoot>
</table>
"""
SECTOR_PAGE = """
<table>
  <thead>
    <tr><th rowspan="2">Setor</th><th rowspan="2">Código</th><th colspan="2">Participação</th></tr>
    <tr><th>Part. (%)</th><th>Part. (%)Acum.</th></tr>
  </thead>
  <tbody>
    <tr><td rowspan="2">Energia</td><td>ALFA3</td><td>2,541</td><td>2,611</td></tr>
    <tr><td>ALFA4</td><td>0,070</td><td>2,611</td></tr>
    <tr><td>Saúde</td><td>ORFA3</td><td>1,000</td><td>1,000</td></tr>
  </tbody>
  <tfoot>
    <tr><td colspan="2">Total</td><td>3,611</td><td></td></tr>
    <tr><td colspan="2">Nota</td><td></td><td></td></tr>
  </tfoot>
</table>
"""


def pages(
    index_code: str = "IDX", day: date = MONDAY, ticker_page: str = TICKER_PAGE
) -> list:
    """Return the ticker and sector page rows for one index and date."""
    stored_at = datetime(day.year, day.month, day.day, 9)
    return [
        (1, index_code, day, "ticker", 1, stored_at, ticker_page),
        (2, index_code, day, "sector", 1, stored_at, SECTOR_PAGE),
    ]


def snapshot(index_code: str = "IDX", day: date = MONDAY) -> list[tuple]:
    """Return the expected snapshot rows for `pages`: only tickers present in both views."""
    return [
        (
            index_code,
            day,
            "ALFA3",
            "ALFA S/A",
            "ON NM",
            4394245879,
            2.541,
            "Energia",
            2.541,
            2.611,
        ),
        (
            index_code,
            day,
            "ALFA4",
            "ALFA S/A",
            "PN",
            1000000,
            0.07,
            "Energia",
            0.07,
            2.611,
        ),
    ]
