"""Small edge-case input tables with many ties, duplicates, nulls, boundary values and skewed keys.

All data is synthetic, including the malformed CSV lines and response bodies.
"""

from datetime import date, datetime, timedelta
from random import Random

from tests.rows import CSV_HEADER, INF, NAN

FARM_IDS = ["FARM_1"] * 5 + ["FARM_2"] * 3 + ["farm_1", "FARM_3 ", "", None]
LABELS = ["rice"] * 6 + [" Rice ", "RICE", "maize", "maize", "Chickpea"]
EDGE_CASE_LABELS = [None, "", "  ", "All", "01", "a/b=c", "x" * 300]
EDGE_CASE_LABELS += ["\trice", "rice ", "rcie", "JALAPEÑO", "jalapeño"]
REGIONS = ["North"] * 5 + ["07", "", None, "Søndre/Vest"]
COORDINATES = [(20.1, 78.1)] * 4 + [
    (20.25, 78.25),
    (20.24, 78.26),
    (20.102, 78.1),
    (-0.1, -0.1),
]
EDGE_CASE_COORDINATES = [
    (None, None),
    (20.1, None),
    (NAN, NAN),
    (0.0, 0.0),
    (999.0, 78.1),
    (90.0, 180.0),
    (20.1, INF),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2000, 1, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 7, 15, 23, 59, 59, 999999),
]

RESPONSE_BODIES = [
    '{"main":{"temp":21.50,"humidity":60},"weather":[{"description":"haze"}]}',
    '{"weather":[{"description":"so \\"dry\\" \\u00e9 "},{"description":"b"}],"main":{"temp":-0.25,"humidity":1e1}}',
    '{\n "main" : {\n  "temp" : 30.0,\n  "humidity" : 55.55\n }\n}',
    '{"main":{"temp":27,"humidity":true},"weather":[]}',
    '{"main":{"temp":"27","humidity":null},"weather":[{"description":5}]}',
    '{"Main":{"temp":1},"main":[],"weather":{"description":"not a list"}}',
    "{}",
    '[{"main":{"temp":1}}]',
    '{"main":{"temp":1}} trailing',
    '{"main":{"temp":2',
    "<html>busy</html>",
    "null",
    "",
    None,
]

CSV_LINES = [
    "90,42,43,20.87,82.00,6.50,202.93,rice",
    "90,42,43,20.87,82.00,6.50,202.93,rice",
    ' 7 ,+8,-9, 1.5 ,  ,0,,"okra ""tall"", wet"',
    '"1","2","3","4.0","","14","7",""',
    ",42,43,20.87,82.00,6.50,202.93, Rice ",
    "1,2,3,4,5,14.1,7,01",
    "1,2,3,4,5,6,7,\tJalapeño",
    '1,2,3,4,5,6,7,5" seedlings',
    "2147483648,2,3,4,5,6,7,rice",
    "1,99999999999999999999,3,4,5,6,7,rice",
    "1,2,3.0,4,5,6,7,rice",
    '1,2,3,NaN,1e3,"6,5",.5,rice',
    CSV_HEADER,
    '1,2,3,4,5,6,7,"never closed',
    "1,2,3,4,5,6,7",
    "1,2,3,4,5,6,7,rice,",
    "",
]

FORM_DATES = [
    "2025-06-01",
    " 2025-06-02 ",
    "2025-06-02T08:00",
    "2024-01-01 noon",
    "2025-02-30",
    "2025-6-1",
    "",
    None,
]
FORM_NUMBERS = [
    "20.5",
    " +21 ",
    "-3.25",
    "20.5",
    "90",
    "180.5",
    "20,5",
    "20°",
    "NaN",
    "1e1",
    "20.5\n",
    " ",
    None,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = Random(seed)

    def maybe_edge_case(default, edge_cases: list, probability: float = 0.08):
        return rng.choice(edge_cases) if rng.random() < probability else default

    def make_timestamp() -> datetime:
        return datetime(2025, 7, 17) - timedelta(
            hours=3 * int(rng.triangular(0, 280, 0))
        )

    def make_coordinates() -> tuple:
        return maybe_edge_case(rng.choice(COORDINATES), EDGE_CASE_COORDINATES, 0.15)

    def make_measurements() -> tuple:
        return (
            maybe_edge_case(rng.randint(60, 90), [None, -(2**31), 999]),
            maybe_edge_case(rng.randint(30, 40), [None], 0.03),
            maybe_edge_case(40, [None], 0.03),
            maybe_edge_case(
                rng.choice([25.1] * 8 + [24.25, 0.35, -0.05]), [None, NAN, INF, 85.0]
            ),
            maybe_edge_case(rng.choice([70.0] * 9 + [61.5]), [None, NAN, -INF]),
            maybe_edge_case(
                rng.choice([4.9, 5.0, 5.2, 5.5, 6.5, 7.0, 7.4]),
                [None, NAN, INF, -0.1, 0.0, 14.0, 14.1],
                0.12,
            ),
            maybe_edge_case(rng.uniform(0, 200), [None, NAN]),
        )

    def make_label() -> str | None:
        return maybe_edge_case(rng.choice(LABELS), EDGE_CASE_LABELS, 0.15)

    def with_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 4)
        rng.shuffle(rows)
        return rows

    readings = []
    for reading_id in range(900):
        ts = make_timestamp()
        arrival_ts = ts + timedelta(hours=rng.choice([0, 0, 0, 0.5, 12, -2, 168, 200]))
        farm_id, region = rng.choice(FARM_IDS), rng.choice(REGIONS)
        readings.append(
            (
                reading_id,
                *make_measurements(),
                make_label(),
                1,
                farm_id,
                maybe_edge_case(ts, EDGE_CASE_TIMESTAMPS),
                region,
                *make_coordinates(),
                arrival_ts,
            )
        )
    readings += [
        (1000 + row[0], *row[1:-1], row[-1] - timedelta(hours=row[0] % 2))
        for row in readings[:30]
    ]

    def make_correction(fix_id: int) -> tuple:
        operation = rng.choice(["update", "update", "delete", "delete", "DELETE", None])
        values = (
            rng.choice([None, 5]),
            rng.choice([None, 6]),
            None,
            rng.choice([None, NAN, 6.0, 15.0]),
        )
        return (
            fix_id,
            rng.randrange(-20, 300),
            datetime(2025, 7, rng.randint(20, 21)),
            operation,
            *values,
        )

    def make_response(response_id: int) -> tuple:
        status = maybe_edge_case(200, [None, 401, 503], 0.25)
        body = rng.choice(RESPONSE_BODIES[:4] * 2 + RESPONSE_BODIES)
        return (
            response_id,
            make_timestamp(),
            *make_coordinates(),
            rng.random() < 0.7,
            status,
            body,
        )

    def make_response_id() -> int | None:
        return maybe_edge_case(rng.randrange(400), [None, -1], 0.2)

    def make_view_request(request_id: int) -> tuple:
        request_ts = make_timestamp()
        day = maybe_edge_case(
            request_ts.date() + timedelta(days=rng.choice([0, 0, -1, -5, 1])),
            [None, date(2030, 1, 1)],
        )
        return (
            request_id,
            request_ts,
            day,
            rng.choice(["All", "All", "rice", "Rice", "all", "", "rye", None]),
            make_response_id(),
        )

    def make_form(form_id: int) -> tuple:
        farm_id = rng.choice([*FARM_IDS, "FARM_4", "FARM_5", "NEW_1", "NEW_2"])
        values = (
            rng.choice(FORM_DATES),
            rng.choice(FORM_NUMBERS),
            rng.choice(FORM_NUMBERS),
        )
        return form_id, farm_id, rng.choice(["South", None]), *values, None

    files = {
        "all.csv": [CSV_HEADER, *CSV_LINES],
        "good é.csv": [CSV_HEADER, *CSV_LINES[:8]],
        "wide.csv": [CSV_HEADER, *CSV_LINES[8:11]],
        "short header.csv": ['"N",,K', CSV_LINES[0]],
        "header only.csv": [CSV_HEADER],
    }
    lines = [
        (name, line_number, text)
        for name, texts in files.items()
        for line_number, text in enumerate(texts, start=1)
    ]
    update_dates = [None, date(2025, 6, 2), date(2023, 1, 1), date(2026, 1, 1)]
    return {
        "farm_readings": with_duplicates(readings),
        "reading_fixes": with_duplicates([make_correction(i) for i in range(250)]),
        "sample_lines": [(i, *line) for i, line in enumerate(lines)],
        "crop_samples": [
            (i, *make_measurements(), make_label()) for i in range(-10, 200)
        ],
        "crop_ranges": [
            ("rice", 80, 35, None, 20.0, 25.1, None, 90.0, 6.5, 7.0, None, None),
            ("maize", None, 40, 41, None, None, 70.0, 70.0, None, 5.2, 50.0, NAN),
            (
                "jalapeño",
                2**31 - 1,
                None,
                None,
                None,
                None,
                None,
                None,
                NAN,
                INF,
                None,
                None,
            ),
            ("Rye", 0, 0, 0, 0.0, 30.0, 0.0, 100.0, 9.0, 3.0, 0.0, 300.0),
            ("rica", 0, 0, 0, 0.0, 30.0, 0.0, 100.0, -5.0, 1e300, 0.0, 300.0),
        ],
        "farms": [
            (f"FARM_{i}", REGIONS[-i % 9], *coordinates, update_dates[i % 4])
            for i, coordinates in enumerate(
                COORDINATES + EDGE_CASE_COORDINATES, start=1
            )
        ],
        "farm_forms": [make_form(i) for i in range(300)],
        "weather_replies": with_duplicates([make_response(i) for i in range(400)]),
        "view_requests": [make_view_request(i) for i in range(300)],
        "advice_requests": with_duplicates(
            [
                (
                    i,
                    rng.choice([*FARM_IDS, "FARM_9"]),
                    make_timestamp(),
                    make_response_id(),
                )
                for i in range(60)
            ]
        ),
    }
