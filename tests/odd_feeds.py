"""Generate a small archive with many edge cases: ties, duplicates, nulls and malformed lines.

All data is synthetic, and the corrupted text is intentional.
"""

import random
from datetime import date, timedelta

from tests.feeds import (
    make_company_line,
    make_filing_line,
    make_security_line,
    make_upload_rows,
)

_IDS = [
    "0000000001",
    "1",
    "+1",
    "0000000002",
    "3",
    "9999999999",
    "-4",
    "",
    "AB12",
    "0000000007",
    "8",
    "9",
]
_NAMES = [
    "Acme",
    "acme",
    "Acme\xa0",
    "Borealis",
    'Bo\tre|al"is\\',
    "2",
    "",
    "\U0001d11e Müsic",
    "Zed",
    "Zedd",
]
_MISSPELLED_NAMES = [
    "ACME",
    "Acne",
    "Boralis",
    "Borealiiss",
    "\U0001d11e MÜsic",
    "Z",
    "Nobody at all",
    "12.6",
    "9" * 20,
]
_RATINGS = ["AAA", "A", "BBB-", "BB+", "CCC", "D", "", "bb+", "NR"]
_SYMBOLS = ["DAILY", "FLAT", "HALT", "WEEK", "TINY", "", "daily", "ORPHAN"]
_FILE_NAMES = [
    "_lead.txt",
    ".hidden.gz",
    "a b+c%20=.txt",
    "x:y[1]*,{}.txt.gz",
    "\N{SNOWMAN}.txt",
    "text.bz2",
    "UP.GZ",
]

# Covers midnight, a year boundary, a leap day, the New York DST gap and a pre-Gregorian timestamp.
_TIMES = [
    "15000301-120000",
    "20191231-235959",
    "20200101-000000",
    "20200229-093000",
    "20200701-000000",
    "20200701-000001",
    "20210314-023000",
    "20210314-031000",
]
_BAD_TIMES = [
    "20200230-120000",
    "20200101-240000",
    "20200101-235960",
    "00000101-000000",
    "2020010 -000000",
    "\N{FULLWIDTH DIGIT TWO}0200101-000000",
]
_DECIMALS = ["1.5", "-2.25", "0", "5.", ".5", "1.25E1", "+3e-2", "0007", "-0.0"]
_BAD_DECIMALS = [
    "",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x10",
    "1,5",
    "1 5",
    "\t1",
    ".",
    "1e",
    "٣",
    "1\x85",
]


def _random_posting_time(rng: random.Random) -> str:
    if rng.random() < 0.02:
        return rng.choice(_BAD_TIMES)
    if rng.random() < 0.3:
        return rng.choice(_TIMES)
    day = date(2019, 1, 1) + timedelta(rng.randrange(1100))
    return f"{day:%Y%m%d}-{rng.choice(['000000', '093000', '093001', '235959'])}"


def _random_decimal(rng: random.Random) -> str:
    return rng.choice(_BAD_DECIMALS if rng.random() < 0.08 else _DECIMALS)


def _random_feed_line(rng: random.Random) -> str | None:
    company_ref = rng.choice(
        rng.choice([_IDS, _IDS, _NAMES, _NAMES, _MISSPELLED_NAMES])
    )
    record_type_draw = rng.random()
    if record_type_draw < 0.3:
        company_index = rng.randrange(len(_IDS))
        name = (
            rng.choice(_NAMES)
            if rng.random() < 0.2
            else _NAMES[company_index % len(_NAMES)]
        )
        return make_company_line(
            _random_posting_time(rng),
            name,
            _IDS[company_index],
            rating=rng.choice(_RATINGS),
            status=rng.choice(["ACTV", "ACTV", "ACTV", "INAC", "TWIN", "actv"]),
            industry=rng.choice(["SW", "SW", "BK", "BK", "NN", "??"]),
            founded=rng.choice(["19990315", "00010101", "", "20200230", "1999-3-1"]),
            city=rng.choice(["Aldwick", ""]),
        )
    if record_type_draw < 0.5:
        return make_security_line(
            _random_posting_time(rng),
            rng.choice(_SYMBOLS[:6]),
            company_ref,
            exchange=rng.choice(["NYSE", "nyse", ""]),
            shares=rng.choice([1000, 9999999999999, "+25", "0040", 1, 7, 0, -5, "1.0"]),
            dividend=_random_decimal(rng),
            status=rng.choice(["ACTV", "ACTV", "INAC", "????"]),
        )
    if record_type_draw < 0.95:
        quarter_start = f"{rng.choice([2019, 2020, 2021])}{rng.choice(['0101', '0401', '0515', '0701', '1001'])}"
        period = rng.choice([None] * 8 + ["20207", "2020 "])
        return make_filing_line(
            _random_posting_time(rng),
            company_ref,
            quarter_start,
            _random_decimal(rng),
            _random_decimal(rng),
            period,
        )
    malformed_lines = [
        _TIMES[2],
        _TIMES[2] + "NWS|news",
        _TIMES[3] + "cmp",
        _TIMES[3] + "CMP",
    ]
    return rng.choice([None, "", "   ", "\t", "junk", *malformed_lines])


def _corrupt_line(rng: random.Random, line: str | None) -> list[str | None]:
    draw = rng.random()
    if line and draw < 0.03:
        return [line[: rng.randrange(len(line))]]
    if line and draw < 0.06:
        return [line.ljust(600) + "run-on"]
    return [line] * (rng.choice([2, 7]) if draw < 0.15 else 1)


def _random_price(rng: random.Random, base_price: float) -> float | None:
    if rng.random() < 0.03:
        return rng.choice([None, float("nan"), float("inf"), float("-inf")])
    return float(base_price + rng.randrange(3))


def _random_bars(rng: random.Random) -> list[tuple]:
    bars = [
        (None, "DAILY", 1.0, 1.0, 1.0, 1.0),
        (date(2020, 5, 5), None, 1.0, 1.0, 1.0, 1.0),
        (None,) * 6,
    ]
    bars += [(date(2020, 1, 6), symbol, None, None, None, None) for symbol in _SYMBOLS]
    bars += [
        (date(1969, 12, 26), "TINY", 2.0, 1.0, 3.0, -1.0),
        (date(1970, 1, 2), "TINY", 0.0, 0.0, -1.0, 0.0),
    ]
    for offset in range(1000):
        day = date(2019, 1, 1) + timedelta(offset)
        bars.append((day, "FLAT", 5.0, 5.0, 5.0, 10.0))
        base_prices = {"DAILY": 20 + offset // 4, "": 400 - offset // 3}
        if day.weekday() < 5:
            base_prices["WEEK"] = 20 + rng.randrange(60)
        if not 200 < offset < 700:
            base_prices["HALT"] = 30
        if offset < 15:
            base_prices["ORPHAN"] = 9
        for symbol, base_price in base_prices.items():
            for _ in range(rng.choice([1] * 8 + [3])):
                close = rng.choice([_random_price(rng, base_price)] * 30 + [0.0, -1.0])
                bars.append(
                    (
                        day,
                        symbol,
                        close,
                        _random_price(rng, base_price + 1),
                        _random_price(rng, base_price - 1),
                        _random_price(rng, 0),
                    )
                )
    return bars


def _random_price_line(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        malformed_lines = [
            "date|symbol",
            "2020-01-01|A|1|1|1|1|",
            '"2020-01-01"|A|1|1|1|1',
        ]
        return rng.choice([None, "", " ", "|||||", " | | | | | ", *malformed_lines])
    day = (
        date(2019, 1, 1) + timedelta(rng.choice([rng.randrange(700, 1040), 1002]))
    ).isoformat()
    if rng.random() < 0.1:
        day = rng.choice(
            [
                "",
                f" {day} ",
                "2020-02-30",
                "2020-1-5",
                "20200105",
                "0000-01-01",
                day + "T00",
            ]
        )
    return "|".join(
        [
            day,
            rng.choice([*_SYMBOLS, "WEEK ", "NEW"]),
            *[_random_decimal(rng) for _ in range(4)],
        ]
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for the five input tables, in batches 1 to 4. The status lookup omits the two standard statuses."""
    rng = random.Random(seed)
    finwire, price_lines = [], []
    for batch_no in (1, 2, 3, 4):
        for file_name in rng.sample(_FILE_NAMES, 3):
            finwire += make_upload_rows(
                file_name,
                batch_no,
                [
                    line
                    for _ in range(50)
                    for line in _corrupt_line(rng, _random_feed_line(rng))
                ],
            )
        for file_name in rng.sample(_FILE_NAMES, batch_no - 1):
            price_lines += make_upload_rows(
                file_name, batch_no, [_random_price_line(rng) for _ in range(30)]
            )
    finwire += make_upload_rows(
        "marked.txt",
        2,
        ["\N{BYTE ORDER MARK}" + make_company_line(_TIMES[3], "Marked", "5")] * 2,
    )
    finwire += make_upload_rows(
        "clean.txt", 3, [make_company_line(_TIMES[3], "Clean", "6"), None]
    )
    price_lines += make_upload_rows("blank.psv", 2, [None]) + make_upload_rows(
        "blank.psv", 3, ["2020-01-01|A|1|1|1|1"]
    )
    return {
        "finwire": finwire,
        "price_lines": price_lines,
        "daily_market": _random_bars(rng),
        "status_type": [("TWIN", "Twin"), ("TWIN", None), (None, "Nameless code")],
        "industry": [
            ("SW", "Software"),
            ("BK", "Banking"),
            ("BK", "Banking"),
            ("NN", None),
            (None, None),
        ],
    }
