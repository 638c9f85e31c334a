"""Small input tables covering edge cases and data quality issues.

All rows, names and deliberately corrupted lines are synthetic test data.
"""

import datetime
import random
from latebird.sources.tables import FLIGHT_FIELDS

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

AIRPORTS = [
    ("ORD", "Lake Field", "Lakeside", "IL", "USA", 41.98, -87.9),
    ("MDW", "Twin Field", "Lakeside", "IL", "USA", 41.98, -87.9),
    ("SFO", 'The "Bay", North', "Baytown", "CA", "USA", 37.62, -122.37),
    ("0E0", None, None, "ca", "NA", 8.0, 0.0),
    ("ÉZE", "Aéroport", "Èze", "É ", "Elsewhere", -41.0, 92.1),
    ("NOS", "Stateless", "Nowhere", None, "USA", 30.0, -90.0),
    ("NLA", "No latitude", "Flat", "IL", None, None, -88.0),
    ("NLO", "No longitude", "Flat", "TX", "USA", 31.0, None),
    ("IDL", "No flights", "Quiet", "CA", "USA", 35.0, -99.0),
]
PLANES = [
    (
        "N1",
        "Corporation",
        "MAKER",
        "02/29/2004",
        "M-1",
        "Valid",
        "Multi-engine",
        "Fan",
        "1999",
    ),
    ("N2", "Individual", "MAKER", "02/29/2003", "M-2", "Valid", None, "Jet", "0000"),
    ("N3", None, None, None, None, None, None, None, None),
    ("N4", "", "MAKER", "None", "M-4", "Valid", "Balloon", "None", "None"),
    (
        "N5",
        "Corporation",
        "MAKER",
        "1/5/2001",
        "M-5",
        "Valid",
        "Multi-engine",
        "Fan",
        "2030",
    ),
    (
        "N6",
        "Corporation",
        "MAKER",
        "01/01/0000",
        "M-6",
        "NA",
        "Multi-engine",
        "Fan",
        "١٩٩٩",
    ),
    (
        "N7",
        "Corporation",
        "MAKER",
        "12/31/1500\n",
        "M-7",
        "Valid",
        "Glider",
        "Fan",
        "1999\n",
    ),
]
_BUSY_AIRPORTS = ["ORD", "ORD", "ORD", "MDW", "SFO", "SFO", "0E0", "ÉZE"]
_EDGE_CASE_AIRPORTS = [
    "NOS",
    "NLA",
    "NLO",
    "ZZZ",
    "ord",
    " ORD",
    "ORD ",
    "",
    "NA",
    'a"b',
    "a,b\\",
]
_CARRIERS = ["WN", "WN", "OO", "NW", "Ü𝔸"]
_EDGE_CASE_VALUES = {
    "flight_year": [0, 1, 1985, 1986, 2021, 9999, 10000, INT_MIN, INT_MAX],
    "flight_month": [0, 13, INT_MIN],
    "day_of_month": [0, -8, 30, 31, 32, INT_MIN, INT_MAX],
    "day_of_week": [0, 1, 8, INT_MIN],
    "crs_dep_time": [
        0,
        -1,
        -150,
        1275,
        2359,
        2400,
        2430,
        2500,
        4700,
        4800,
        INT_MIN,
        INT_MAX,
    ],
    "crs_arr_time": [0, -5, 2400, 2460, INT_MAX],
    "unique_carrier": ["wn", "WN ", "", "XX", "Üﬀ"],
    "origin": _EDGE_CASE_AIRPORTS,
    "dest": _EDGE_CASE_AIRPORTS,
    "arr_delay": [15.0, 15.5, 60.0, 60.25, -0.0, 1400.0],
    "cancelled": [1, 1, 2],
    "diverted": [1, -1],
}


def _make_flight(rng, day, fault_rate=0.025, **overrides):
    hour = rng.choice([0, 5, 6, 6, 7, 9, 17, 18, 23])
    row = dict.fromkeys(FLIGHT_FIELDS, 0) | {
        "flight_year": day.year,
        "flight_month": day.month,
        "day_of_month": day.day,
        "day_of_week": day.isoweekday(),
        "crs_dep_time": 100 * hour + rng.choice([0, 30]),
        "crs_arr_time": 100 * ((hour + rng.randint(1, 4)) % 24),
        "unique_carrier": rng.choice(_CARRIERS),
        "flight_num": rng.randint(1, 2),
        "tail_num": f"N{rng.randint(1, 9)}",
        "arr_delay": float(rng.randint(-20, 15) + hour) + rng.choice([0, 0, 0.25]),
        "origin": rng.choice(_BUSY_AIRPORTS),
        "dest": rng.choice(_BUSY_AIRPORTS),
        "cancellation_code": rng.choice([None, None, "A"]),
    }
    for name in row:
        if rng.random() < fault_rate:
            row[name] = rng.choice(_EDGE_CASE_VALUES.get(name, [None]))
        elif rng.random() < fault_rate / 3:
            row[name] = None
    return row | overrides


def _make_flights(rng):
    start_date = datetime.date(2004, 1, 1)
    offsets = [
        0,
        1,
        11,
        18,
        59,
        90,
        91,
        120,
        121,
        185,
        186,
        300,
        304,
        305,
        329,
        335,
        358,
        365,
    ]
    days = [start_date + datetime.timedelta(offset) for offset in offsets]
    rows = [_make_flight(rng, rng.choice(days)) for _ in range(700)]
    for name, values in _EDGE_CASE_VALUES.items():
        rows += [
            _make_flight(rng, rng.choice(days), 0, **{name: value}) for value in values
        ]
    stops = ["ORD", "SFO", "MDW"]
    for leg in range(21):
        route = {
            "origin": stops[leg % 3],
            "dest": stops[(leg + 1) % 3],
            "crs_dep_time": 100 * leg,
        }
        rows.append(
            _make_flight(rng, days[4], 0, unique_carrier="NW", flight_num=77, **route)
        )
    rows.append(
        _make_flight(rng, days[2], 0, origin="ORD", crs_dep_time=715, flight_num=None)
    )
    rows += [_make_flight(rng, days[2], 0, origin="ORD", crs_dep_time=600)] * (
        len(rows) // 2
    )
    rng.shuffle(rows)
    return [row | {"flight_id": 3 * index - 50} for index, row in enumerate(rows)]


def format_flight_line(row):
    """Format a flight record as a raw CSV line."""
    return ",".join(
        "NA" if row[name] is None else str(row[name]) for name in FLIGHT_FIELDS
    )


def _assign_lines_round_robin(lines, file_names):
    """Assign lines to files round-robin so that line IDs interleave across files."""
    return [
        {
            "line_id": 10 * index,
            "file_name": file_names[index % len(file_names)],
            "line_text": line,
        }
        for index, line in enumerate(lines)
    ]


def _make_requests(rng, flights):
    rows = []
    for request_id, flight in enumerate(rng.sample(flights, 300)):
        date_parts = (
            flight["flight_year"],
            flight["flight_month"],
            flight["day_of_month"],
        )
        try:
            day = datetime.date(*date_parts)
        except (TypeError, ValueError):
            day = rng.choice(
                [None, datetime.date(2021, 6, 18), datetime.date(2005, 12, 26)]
            )
        requested_at = datetime.datetime(2003, 12, 25) + datetime.timedelta(
            rng.randint(0, 520)
        )
        requested_at += rng.choice(
            [datetime.timedelta(0), datetime.timedelta(microseconds=-1)]
        )
        rows.append(
            flight
            | {
                "request_id": request_id,
                "requested_at": requested_at,
                "flight_date": day,
            }
        )
    return [*rows, *rng.sample(rows, 20), *[rows[0]] * 150]


def _make_forecasts(rng, flights):
    delayed_id = next(f["flight_id"] for f in flights if (f["arr_delay"] or 0) > 15)
    rows = [
        {
            "flight_id": rng.choice(
                [delayed_id, None, 10**9, *[rng.choice(flights)["flight_id"]] * 5]
            ),
            "forecaster": rng.choice(["fine", "Fine", "", None]),
            "quoted_chance": rng.choice([None, 0.5, 0.0, -0.0, 0.1, 7.0, rng.random()]),
            "quoted_minutes": rng.choice([None, 15.0, -3.5, rng.uniform(-10, 40)]),
        }
        for _ in range(500)
    ]
    delayed_flight_forecast = {
        "flight_id": delayed_id,
        "forecaster": "gloomy",
        "quoted_chance": 0.2,
    }
    rows += [delayed_flight_forecast | {"quoted_minutes": 1.0}] * 250
    rows.append({"flight_id": delayed_id, "forecaster": "silent"})
    return [row | {"forecast_id": forecast_id} for forecast_id, row in enumerate(rows)]
