"""Edge-case tables that guarantee only NOT NULL constraints and unique IDs.

Values are sampled from short lists of boundary values, so ties and duplicates are common, and each table
has a hot key covering about a third of its rows. All data, including the malformed text, is synthetic.
"""

from __future__ import annotations

import json
from random import Random

from tests.builders import RIDES_HEADER, movie_body, ride_line, search_body
from tripmill.plans.movies.tables import MOVIE_RESPONSES
from tripmill.plans.operational import tables
from tripmill.plans.rides.tables import RIDE_FILE_LINES, RIDES
from tripmill.schema import TableSpec

_EXTREME_IDS = [0, -7, 2**53 + 1, 2**63 - 1, -(2**63)]

_TIMES = [
    "1969-12-31 23:59:59.5",
    "2022-12-31 23:59:59.999999",
    "2023-01-01 00:00:00",
    "2024-02-29 12:00:00",
    "2024-02-29 12:00:03",
    "2024-02-29 12:00:09",
    "2024-03-10 02:30:00",
    "2024-06-01 23:59:59.999999",
    "2024-06-02 00:00:00",
    "2024-07-01 00:00:00",
    "2024-11-03 01:30:00",
    "2025-01-01 00:00:00",
    "2025-12-29 14:44:59",
    "2025-12-31 23:59:59.999999",
    "2026-01-01 00:00:00",
    "2026-01-01 00:00:00.000001",
    "2026-06-30 00:00:00",
    "2026-12-31 23:59:59.999999",
    "2027-01-01 00:00:00",
]

_NAMES = [
    "",
    " \t ",
    "o'NEIL  mary-jane",
    "\tzoë   ÉLAN ",
    "Zoë Élan",
    "e\u0301lan",
    "ана  ПЕТРОВА",
    "李 明",
    "😀 face",
    "～ wide",
    "no\u00a0break",
    "3rd ZEVRIN jr",
    'Doe, "JJ"',
    "100% _sure\\",
    "line\nbreak",
    "x" * 101,
    "é" * 100,
]

_CITIES = [
    "Velmorath",
    "Velmorath",
    "Quorinel",
    "velmorath ",
    "",
    "A city with a very long name",
    "😀",
]

# Default candidate values by data type, used unless the table overrides them for a column.
_EDGE_VALUES_BY_TYPE = {
    "boolean": [True, False],
    "date": ["2020-01-01", "2026-06-30", "2026-07-01", "2030-01-01"],
    "decimal(2,1)": ["-9.9", "0.9", "1.0", "1.9", "2.0", "4.5", "5.0", "9.9"],
    "decimal(4,2)": ["1.00", "1.00", "1.25", "1.25", "0.00", "-99.99", "99.99"],
    "decimal(6,2)": ["0.00", "5.00", "5.01", "-0.01", "9999.99"],
    "decimal(8,2)": ["0.00", "0.00", "0.50", "12.50", "150.00", "-1.00", "999999.99"],
    "decimal(9,6)": ["-179.999999", "27.717245"],
    "decimal(10,2)": [
        "0.00",
        "8.10",
        "8.10",
        "8.14",
        "1234.50",
        "-8.10",
        "99999999.99",
        "-99999999.99",
    ],
    "int": [-1, 0, 3],
    "string": _NAMES,
    "timestamp_ntz": _TIMES,
}

_BAD_FIELDS = {
    "driver_name": [
        "",
        '""',
        '"Doe, ""JJ"""',
        '"open',
        'mid"quote',
        '"a"b',
        " padded ",
        "x" * 101,
        "é" * 100,
    ],
    "fare_amount": [
        "-0.004",
        "-0.005",
        "99999999.995",
        "1e3",
        "+5",
        " 5",
        "5.",
        ".5",
        '"7.50"',
        "٣",
        "007.5",
    ],
    "ride_distance_km": ["9999.994", "10000", "NaN", "1." + "3" * 60],
    "ride_status": ["Completed", "pending", "x" * 51, ""],
    "requested_at": [
        "2026-02-30 10:00:00",
        "2026-07-01T10:00:00",
        "2026-07-01",
        "2026-07-01 24:00:00",
    ],
    "completed_at": [
        "",
        "2024-03-10 02:30:00.1",
        "2026-07-01 10:00:00.1234567",
        "2026-07-01 23:59:60",
    ],
    "rating": ["", "0.94", "0.95", "5.04", "5.05", "9.95", "3"],
    "payment_method": ["", '""', "cash\r", "ca\nsh", "cash,extra", '"a,b"'],
}

_MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    '"True"',
    "<html>Bad gateway</html>",
    '{"Response": "False", "Error": "Movie not \\"found\\"!"}',
    '{"Response": "False"}',
    '{"Response": true, "imdbID": "tt1"}',
    '{"response": "True", "imdbID": "tt1"}',
    '{"Response": "True"}',
    '{"Response": "True", "imdbID": "tt"}',
    '{"Response": "True", "imdbID": "tt1\\n"}',
    "{'Response': 'True', 'imdbID': 'tt1'}",
    movie_body("tt1")[:-1],
    movie_body("tt1") + " trailing",
    movie_body("tt1") + movie_body("tt2"),
    movie_body("tt1") + "," + movie_body("tt2"),
    f"[{movie_body('tt1')}]",
]

_MOVIE_VALUES = {
    "Title": ["", "N/A", " N/A", "Zoë 😀", 'The "One"\n'],
    "Rated": ["PG", "N/A", " R ", None],
    "Released": [
        "01 Jan 1900",
        "31 Dec 1899",
        "01 Jul 2026",
        "02 Jul 2026",
        "31 Feb 1994",
        "7 Mar 1994",
        "N/A",
    ],
    "Runtime": ["95 min", "1,200 min", "1 h", "2147483648 min", "-5 min"],
    "Genre": ["Drama", "Drama,drama , Drama,,N/A", "N/A", "", None, "Noir, Comedy"],
    "Director": [
        "Ila Morn",
        " Ila Morn ,Teo Vask",
        ",Teo Vask",
        "N/A, Teo Vask",
        "Teo Vask",
    ],
    "Metascore": ["61", "N/A", "6.1", ","],
    "imdbRating": ["7.4", "7.5", "10.0", "99.9", "7", "7.45", "N/A"],
    "imdbVotes": ["12,480", "9223372036854775807", "9223372036854775808", "many"],
    "BoxOffice": [
        "$1,250",
        "$1",
        "$999,999,999,999",
        "$1,000,000,000,000",
        "£5",
        "$1.50",
    ],
    "Ratings": [
        [],
        "N/A",
        None,
        [
            {"Source": "Other", "Value": "5%"},
            None,
            {"Source": "Rotten Tomatoes", "Value": "100%"},
        ],
        [
            {"Source": "Rotten Tomatoes", "Value": "N/A"},
            {"Source": "Rotten Tomatoes", "Value": "10%"},
        ],
    ],
}


def _ids(count: int) -> list[int]:
    return [*range(1, count + 1), *_EXTREME_IDS]


def _skewed_choices(hot_value: object, other_values: list) -> list:
    """Return a sampling pool in which ``hot_value`` makes up about a third of the entries."""
    return [hot_value] * (len(other_values) // 2) + other_values


def _generate_rows(
    rng: Random, spec: TableSpec, count: int, **choices: list
) -> list[dict]:
    def sample_value(field) -> object:
        is_null = field.nullable and rng.random() < 0.25
        return (
            None
            if is_null
            else rng.choice(choices.get(field.name) or _EDGE_VALUES_BY_TYPE[field.type])
        )

    return [
        {spec.key: key} | {field.name: sample_value(field) for field in spec.fields[1:]}
        for key in _ids(count)
    ]


def _generate_feed_lines(rng: Random) -> list[dict]:
    def generate_valid_line() -> str:
        ride_id = rng.choice(
            _skewed_choices(500, [*range(140, 180), *_EXTREME_IDS, '"501"', "00501"])
        )
        return ride_line(
            ride_id,
            rating=rng.choice([None, "3", "3.0", "4.5"]),
            fare_amount=rng.choice([5, 6]),
        )

    bad_lines = [
        ride_line(600 + i, **{name: text})
        for name in _BAD_FIELDS
        for i, text in enumerate(_BAD_FIELDS[name])
    ]
    bad_lines += [
        ride_line(2**63),
        ride_line("1.0"),
        ride_line(""),
        "," * 11,
        "\t",
        f"\ufeff{RIDES_HEADER}",
    ]
    files = {
        ("rides_20260701.csv", "2026-08-05"): [
            generate_valid_line() for _ in range(30)
        ],
        ("rides_20260702.csv", "2026-07-03"): [generate_valid_line() for _ in range(30)]
        + ["", "  ", RIDES_HEADER],
        ("rides_20260703.csv", "2026-07-03"): [generate_valid_line() for _ in range(10)]
        + bad_lines,
        ("rides_20260704.csv", "2026-07-05"): [],
        ("rides_20261341.csv", "2026-08-01"): [
            generate_valid_line() for _ in range(10)
        ],
        ("rides_20260705.csv.tmp", "2026-07-06"): [ride_line(700), "half a line"],
        ("RIDES_20260706.CSV", "2026-07-07"): [ride_line(701)],
    }
    lines = [
        {"file_name": name, "arrived_at": f"{arrival_date} 00:00:00", "line": line}
        for (name, arrival_date), content in files.items()
        for line in [RIDES_HEADER, *content]
    ]
    rng.shuffle(lines)
    return [{"line_id": line_id} | line for line_id, line in enumerate(lines)]


def _generate_responses(rng: Random) -> list[dict]:
    def generate_title_body() -> str:
        values = {name: rng.choice(options) for name, options in _MOVIE_VALUES.items()}
        body = movie_body(
            rng.choice(
                _skewed_choices("tt1", [f"tt{number}" for number in range(2, 60)])
            ),
            **values,
        )
        return rng.choice(
            [body, f" {json.dumps(json.loads(body), indent=2, ensure_ascii=False)}\r\n"]
        )

    def generate_page_body() -> str:
        hits = [f"tt{rng.randrange(9)}" for _ in range(rng.choice([0, 2, 3, 3]))]
        return search_body(hits, rng.choice([0, 5, 6, 40, "N/A", "1,0"]))

    title_bodies = [generate_title_body() for _ in range(120)] + _MALFORMED_BODIES
    page_bodies = [generate_page_body() for _ in range(90)] + _MALFORMED_BODIES
    request_texts = _skewed_choices(
        "heat", [f"film {number}" for number in range(9)] + ["", "a|", "Heat"]
    )
    responses = [
        {
            "response_id": response_id,
            "request_kind": (
                "title"
                if response_id < len(title_bodies)
                else rng.choice(["search"] * 9 + ["Title"])
            ),
            "request_text": rng.choice(request_texts),
            "request_year": rng.choice([None, 0, 1994, 2001]),
            "page_number": rng.choice([None, 0, 1, 1, 1, 2, 2, 3, 5]),
            "fetched_at": rng.choice(_TIMES[3:7]),
            "body": body,
        }
        for response_id, body in enumerate(title_bodies + page_bodies)
    ]
    return responses + rng.choices(responses, k=40)


def generate_edge_case_tables(seed: int = 1) -> dict[TableSpec, list[dict]]:
    rng = Random(seed)
    driver_ids = _skewed_choices(3, [*_ids(9), 404])
    location_ids = [*_ids(4), *range(1, 5), 404]
    vehicle_ids = _skewed_choices(3, _ids(4))
    account_choices = {
        "email": [
            f"{name}@example.test"
            for name in ("a", "A", " a", "b", "é", "É", "c", "d", "x" * 150)
        ]
        + ["", " "],
        "phone_number": [
            "+1 555-0101",
            "15550101",
            "(555) 0102",
            "5550102",
            "555 0103",
            "n/a",
            "",
            "0" * 21,
        ],
        "status": ["active", "inactive", "inactive", "suspended", "banned", "Active"],
    }
    table_configs = {
        tables.DRIVERS: (16, account_choices),
        tables.PASSENGERS: (12, account_choices),
        tables.LOCATIONS: (
            5,
            {
                "city_name": _CITIES,
                "state_province": ["Texas", "texas", "Maine", "Guam"],
                "country": ["USA", "usa"],
            },
        ),
        tables.PAYMENT_METHODS: (
            4,
            {
                "name": ["cash", "card", "Unknown", "x" * 31],
                "type": ["card", "cash", "Card"],
            },
        ),
        tables.PROMO_CODES: (4, {"discount_type": ["percent", "flat", "Percent"]}),
        tables.DRIVER_LICENSES: (30, {"driver_id": driver_ids + _ids(16)}),
        tables.VEHICLE_ASSIGNMENTS: (
            400,
            {"driver_id": driver_ids, "vehicle_id": [*vehicle_ids, 404]},
        ),
        tables.TRIPS: (
            600,
            {
                "driver_id": driver_ids,
                "passenger_id": _skewed_choices(1, [*_ids(10), 404]),
                "vehicle_id": [*vehicle_ids, 405],
                "pickup_location_id": location_ids,
                "dropoff_location_id": location_ids,
                "payment_method_id": [*_ids(3), 404],
                "promo_code_id": _skewed_choices(1, [*_ids(3), 404]),
                "status": [
                    "completed",
                    "completed",
                    "completed",
                    "cancelled",
                    "no_show",
                    "Completed",
                    "",
                    "a/b=c",
                ],
            },
        ),
        tables.TRIP_CANCELLATIONS: (
            100,
            {"cancelled_by": ["driver", "passenger", "system", "System ", ""]},
        ),
        RIDES: (
            450,
            {
                "driver_name": _skewed_choices("Halorv Tovquel", _NAMES)
                + ["Halorv Tovquel"] * 3,
                "pickup_city": [*_CITIES, "Pickup only"],
                "dropoff_city": [*_CITIES, "Dropoff only"],
                "ride_status": ["completed"] * 8 + ["cancelled", "Completed", ""],
                "payment_method": [
                    "cash",
                    "Cash",
                    "cash ",
                    "card",
                    "É-Pay",
                    "é-pay",
                    "",
                ],
            },
        ),
    }
    generated = {
        spec: _generate_rows(rng, spec, count, **choices)
        for spec, (count, choices) in table_configs.items()
    }
    return generated | {
        RIDE_FILE_LINES: _generate_feed_lines(rng),
        MOVIE_RESPONSES: _generate_responses(rng),
    }
