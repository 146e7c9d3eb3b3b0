"""Small edge-case tables: nulls, duplicates, ties, boundary values and a hot key (a third of rows).

All names, figures and malformed lines are synthetic test data.
"""

import datetime as dt
import random

from tests.support import archive
from tillwater.schemas import WATER_HEADERS

WATER_HEADER = ",".join(WATER_HEADERS)

PURCHASE_LINES = [
    "2025-01-01\t09:00\tAville\tMen's Hats\t214.05\tCard",
    "2025-01-01\t09:00\tAville\tMen's Hats\t214.05\tCard",
    "",
    " \t ",
    "\t\t\t\t\t",
    "\x1a",
    "\N{NO-BREAK SPACE}",
    "date\theure\tville\tcategorie\tmontant\tpaiement",
    "2025-01-02\t10:00\tX\tMusic\tbad\tCard",
    "2025-01-02\t10:00\tX\tMusic\t5.5",
    "2025-01-02\t10:00\tX\tMusic\t7.25\t",
    "\t10:00\tX\tToys\t3.0\tCard",
    "\t2025-01-02\t10:00\tX\tToys\t3.5\tCard",
    "2025-01-02\t10:00\tX\tMusic\t1.0\tCard\textra",
    "2025-01-02\t10:00\tX\t\t2.0\tCard",
    '2025-01-02\t10:00\tX\t"Open\t4.0\tCard',
    '2025-01-02\t10:00\tX\t"Toys"\t"4.5"\tCard',
    '2025-01-02\t10:00\t"X\tY"\tToys\t6\tCard',
    '2025-01-02\t10:00\tX\t12" Records\t+4.10\tCard',
    '2025-01-02\t10:00\tX\t""\t4.\tCard',
    "  2025-01-02 \t10:00\tX\t Padded, too \t .10 \tCard\x1a",
    "2025-02-30\t25:00\tX\tBack\\slash\t410E-2\tCard",
    "2025-1-2\t\t\t#Hash\t4.10d\tCard",
    "2024-12-31\t10:00\tX\tDeposit\t-0.125\tCash",
    "2024-12-31\t10:00\tX\tNo Amounts\t12,50\tCash",
    "2024-12-31\t10:00\tX\tNo Amounts\tinf\tCash",
    "2024-12-31\t10:00\tX\tTied A\t9\tCash",
    "2024-12-31\t10:00\tX\tTied \N{GRINNING FACE}\t9\tCash",
    "2024-12-31\t10:00\tX\tTied \N{FULLWIDTH TILDE}\t9\tCash",
    "2025-01-03,10:00,X,Commas,1.0,Card",
    '2025-01-03\t10:00\t"X"\tWide\t1.0\tCard' + "\tx" * 30_000,
]

WATER_LINES = [
    "Aland,2001,10.5,200.25,60,20,20,800,4",
    "Aland,2001,10.5,200.25,60,20,20,800,4",
    '"Bland, Republic of",2002,1.0005,100,50.05,25,25,999.99,3.005',
    '"Cland","2002","3","4","55","6","7","8","9"',
    'Dland,FY2017,n/a,19.3%,"0,88",+1, 2 ,3E2,4.5d',
    ' Eland ,+2003,1,2,51,4,5,6,7,a note,"with, commas"',
    "Fland, 2003 ,1",
    "Gland,99999999999,1,2,51,4,5,6,7",
    "Hland,2003.0,1,2,50,4,5,1000,3",
    ",,,,,,,,",
    ",2004,8,2,51,4,5,6,7,",
    "",
    "  ",
    "Note: figures are estimates",
    'Iland,2004,"open,1,2',
    WATER_HEADER,
]

_CITIES = ["Hub"] * 4 + [
    "Aville",
    "aville",
    " Aville",
    "",
    "Zo\N{LATIN SMALL LETTER E WITH ACUTE}",
]
_CATEGORIES = [
    *["Tea"] * 4,
    "TEA\N{NO-BREAK SPACE}",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}  Noir",
    "cafe\N{COMBINING ACUTE ACCENT}\tnoir",
    "Cafe Noir",
    " ",
    "",
    "remark " * 400,
]
_INVALID_TIMES = ["24:00", "9:05", " 11:20", "10:00\n"]
_TIMES = ["00:00", "08:00", "10:00", "12:01", "22:30", "23:59", *_INVALID_TIMES]
_AMOUNTS = [
    0.0,
    -0.125,
    -3.5,
    1.005,
    2.5,
    2.5,
    4.0,
    5.25,
    7.0,
    9.99,
    12.0,
    12.0,
    14.0,
    9999.99,
]
_DAYS = [
    *(
        dt.date(2023, 12, 27) + dt.timedelta(days)
        for days in (0, 1, 4, 5, 6, 10, 11, 40)
    ),
    dt.date(2023, 1, 15),
    dt.date(2024, 3, 10),
    dt.date(2024, 11, 3),
    dt.date(1969, 12, 31),
    dt.date(2031, 1, 1),
]
_COUNTRIES = ["Hub"] * 7 + [
    "",
    " Aland",
    "aland",
    *(f"{letter}land" for letter in "ABCDEFGHIJK"),
]
_YEARS = [2010] * 6 + [
    202,
    1999,
    2000,
    2001,
    2002,
    2004,
    2009,
    2011,
    2019,
    2020,
    2024,
    2025,
]


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.06 else value for name, value in row.items()}


def _purchases(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(500):
        day = rng.choice(_DAYS)
        fields = {
            "date_achat": day,
            "heure": rng.choice([*_TIMES, "01:30", "02:30"]),
            "ville": rng.choice(_CITIES),
            "categorie": rng.choice(_CATEGORIES),
            "montant": rng.choice(_AMOUNTS),
            "paiement": rng.choice(["Card", "Cash", "card"]),
        }
        delay = dt.timedelta(
            hours=rng.choice([-30, 8, 10, 24, 24, 32, 34, 34.001, 48, 1500])
        )
        received_at = dt.datetime.combine(day, dt.time()) + delay
        rows.append({**_inject_nulls(rng, fields), "received_at": received_at})
    late_duplicates = [
        {**row, "received_at": dt.datetime(2032, 1, 1)} for row in rows[:40]
    ]
    null_amount_row = {
        **rows[0],
        "ville": "Silent",
        "categorie": "Till Test",
        "montant": None,
    }
    return [*late_duplicates, *rows, *[rows[1]] * 30, null_amount_row]


def _random_water_row(rng: random.Random) -> dict:
    agri_use = rng.choice([40.0, 50.0, 50.05, 55.0, 60.0, 61.0, 72.5, 100.0, 140.0])
    row = {
        "country": rng.choice(_COUNTRIES),
        "report_year": rng.choice(_YEARS),
        "total_consumption": rng.choice([0.0, -4.0, 16.0, rng.uniform(1, 90)]),
        "per_capita": rng.choice([0.0, 150.0, rng.uniform(50, 400)]),
        "agri_use": agri_use,
        "industrial_use": 100 - agri_use - 10,
        "household_use": rng.choice([10.0, 10.0, 9.0, 8.99, 11.004, 11.01]),
        "rainfall": rng.choice(
            [-1.0, 0.0, 400.0, 600.0, 800.0, 999.99, 1000.0, 1300.0]
        ),
        "groundwater_depletion": rng.choice([2.2, 3.0, 3.005, 3.5, 4.0, 4.5, 6.0]),
    }
    return _inject_nulls(rng, row)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return edge-case rows for all five input tables, keyed by table name."""
    rng = random.Random(7)
    panel = [_random_water_row(rng) for _ in range(400)]
    revisions = [
        {"revision_id": n, "issued_at": dt.datetime(2026, rng.randint(1, 3), 8, 2, 30)}
        | _random_water_row(rng)
        for n in range(200)
    ]
    water_lines = archive(
        plain=[WATER_HEADER, *WATER_LINES],
        misnamed=[
            WATER_HEADER.replace("Household Water", "Household") + ",Notes",
            WATER_LINES[0],
        ],
        blank_header=["", WATER_LINES[2]],
        header_only=[WATER_HEADER],
    )
    return {
        "purchases": _purchases(rng),
        "purchase_lines": archive(
            **{
                "week 1=a.txt": PURCHASE_LINES,
                "_wéek/2": PURCHASE_LINES[::3],
                "empty": [""],
            },
            **{"half sent._COPYING_": PURCHASE_LINES[:1]},
        ),
        "water_panel": [
            *panel,
            *panel[:20],
            {},
            {"country": "Silent", "report_year": 2005},
        ],
        "water_lines": [*water_lines, *archive(lost_header=["", WATER_LINES[3]])[1:]],
        "water_revisions": [*revisions, *revisions[::9]],
    }
