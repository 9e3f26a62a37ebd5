"""Small input tables that cover the edge cases the schemas allow.

All data is synthetic, including the malformed JSON and corrupt files. Values are sampled from
short lists to produce key collisions, ties and boundary values.
"""

import json
import math
from datetime import date, datetime, timedelta
from itertools import pairwise
from random import Random

from stridelake.sources.dataset import OFFICE
from tests.spreadsheets import HR_HEADERS, SPORT_HEADERS, build_workbook
from tests.support import Record, at, make_change_payload, epoch_micros

EMPLOYEE_IDS = [-7, 0, *range(1, 38), 2**62 + 1]
SPORT_IDS = [None, 0, 1, 2, 4, 4, 5, 15, 16]
NAMES = [None, "", " ", "Ana", " ana ", "ANA", "Léa", "Léa", "100%s", "走"]
ADDRESSES = [
    None,
    "",
    "1 rue A",
    "1 RUE A ",
    OFFICE.address,
    *(f"{number} rue B" for number in range(14)),
]
UNITS = [None, "", "Études", "Études", " études ", "Etudes", "Achats"]
MODES = [None, "Bus", "bus", "À pied", "Vélo", "Vélo ", "Kayak"]
SPORTS = [None, "", "Padel", "padel", "Course", "Judo"]
DATE_TEXTS = [None, "1990-02-28", "2/29/2000", "12/1/1985", "01/05/1999", "0001-01-01"]
BAD_DATE_TEXTS = [
    "",
    "1990-2-28",
    "2/29/2001",
    "1990-02-28 ",
    "1990-02-28\n",
    "13/1/1985",
    "1/1/99",
    "hier",
]
DISTANCES = [None, 0.0, -1.0, 0.1, 0.2, 950.0, 1000.0, 1000.0, 10000.0, 10000.5, 1e300]
COMMENTS = [None, "", " ", "null", 'a "b"\\\n', "🏃", "x" * 40_000]

# Trailing-year boundaries, leap days, year ends, and nonexistent or ambiguous times at DST transitions.
EDGE_TIMES = [
    at(text)
    for text in (
        "2023-02-28 10:00",
        "2023-03-01 00:00",
        "2024-01-23 23:59:59.999999",
        "2024-01-24 00:00",
        "2024-02-28 23:30",
        "2024-02-29 12:00",
        "2024-03-10 02:30",
        "2024-03-31 02:30",
        "2024-06-08 22:30",
        "2024-11-03 01:30",
        "2024-12-31 23:30",
        "2025-01-05 08:00",
        "2025-01-24 00:00",
        "2025-03-01 09:00",
    )
]

EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"null",
    b"\xff\xfe",
    b'{"payload":null}',
    b'{"payload":[]}',
    b'{"payload":{}}',
    b'[{"payload":{"op":"c"}}]',
    b'{"payload":{"op":"c","after":{"id":1}}',
    b'{"payload":{"op":"c","after":{"id":1}}} x',
    b'{"payload":{"op":"c"}},"more":1',
    b'{"payload":{"op":"c"}},{"payload":{"op":"u"}}',
    b"{'payload':{'op':'c'}}",
    b'{"payload":{"op":"c","after":{"id":1,"comment":"\xff"}}}',
    b'{"payload":{"op":"c","after":{}}}',
    b'{"payload":{"op":"c","after":[1]}}',
    b'{"payload":{"op":"d","before":{"id":3},"after":{"id_employee":5}}}',
    b'{"payload":{"op":"u","ts_ms":"9","after":{"id":4,"id_sport":1.5,"distance":"far","elevation_m":1.5}}}',
    b'{"payload":{"op":"c","after":{"id":9223372036854775808,"id_employee":{"a":1},"comment":"kept"}}}',
]

EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    " [ ] ",
    "{}",
    "[{}]",
    "[null]",
    "[[]]",
    "[1]",
    '[{"id_employee":1}',
    '[{"id_employee":1}] x',
    '[{"id_employee":1}],"more":1',
    '[{"id_employee":1}],[]',
    '[{"id_employee":"1"}]',
    '[{"id_employee":1.0}]',
    '[{"id_sport":9223372036854775808}]',
    '[{"distance":"NaN"}]',
    '[{"start_date":20250101}]',
    '[{"comment":true}]',
    '[{"id_employee":1,"start_date":"0001-01-01 00:00:00","end_date":"9999-12-31 23:59:59"}]',
    '[{"id_employee":1,"start_date":"2025-02-30 10:00:00","end_date":null,"more":[1]}]',
    '[{"id_employee":1,"start_date":"2025-01-01T10:00:00","end_date":"2025-01-01 24:00:00"}]',
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[Record]]:
    rng = Random(seed)
    activities = _activities(rng)
    responses = _feed_responses(rng, activities)
    return {
        "sports": _labels(
            {0: "Zéro", 1: "Padel", 2: "Padel", 4: "Course", 5: None, 16: "Yoga"}
        ),
        "movement_means": _labels({1: "Bus", 3: "À pied", 4: "Vélo", 5: None, 7: None}),
        "business_units": _labels({-2: "Achats", -1: "Achats", 3: "Études"}),
        "employees": _employees(rng),
        "activities": activities,
        "activity_changes": (log := _changes(rng, activities)),
        "change_batches": _change_batches(log),
        "feed_responses": responses,
        "hr_sheet": _hr_sheet(rng),
        "sport_sheet": _sport_sheet(rng),
        "workbooks": _workbooks(rng),
        **_map_replies(rng),
    }


def _labels(names_by_id: dict[int, str | None]) -> list[Record]:
    return [{"id": label_id, "name": name} for label_id, name in names_by_id.items()]


def _person(rng: Random) -> dict:
    return {
        "last_name": rng.choice(NAMES),
        "first_name": rng.choice(NAMES),
        "income": rng.choice([None, 0, 30001, 2**31 - 1]),
        "vacation_days": rng.choice([None, 25]),
        "address": rng.choice(ADDRESSES),
    }


def _employees(rng: Random) -> list[Record]:
    records = [
        {
            **_person(rng),
            "id_employee": employee_id,
            "birth_date": rng.choice(
                [None, date(1900, 1, 1), date(1990, 2, 28), date(1990, 2, 28)]
            ),
            "hire_date": rng.choice(
                [
                    None,
                    date(1999, 1, 5),
                    date(2024, 2, 29),
                    date(2024, 3, 1),
                    date(2030, 1, 1),
                ]
            ),
            "id_bu": rng.choice([None, -1, 3, 9]),
            "id_movement_means": rng.choice([None, 1, 2, 3, 3, 3, 4, 4, 4, 5]),
            "id_contract_type": rng.choice([None, 1]),
            "id_sport": rng.choice([-1, *SPORT_IDS]),
        }
        for employee_id in EMPLOYEE_IDS
    ]
    # One person under four ids where only adjacent records match, plus an unrelated person with the same first name.
    match_chain = [
        ("Roy", "5 rue B"),
        (" ROY", "1 rue A"),
        ("Petit", "1 RUE A "),
        ("petit ", None),
        ("", None),
    ]
    for record, (last_name, address) in zip(records[::-3], match_chain, strict=False):
        record.update(
            first_name="Zoé",
            birth_date=date(1990, 2, 28),
            last_name=last_name,
            address=address,
        )
    return records


def _activities(rng: Random) -> list[Record]:
    records = []
    for activity_id in rng.sample(range(-50, 5000), 1200):
        start = at("2023-01-01") + timedelta(hours=6 * rng.randrange(3100))
        start = rng.choice(EDGE_TIMES) if rng.random() < 0.3 else start
        records.append(
            {
                "id": activity_id,
                "id_employee": (
                    1
                    if rng.random() < 0.33
                    else rng.choice([None, 99, *EMPLOYEE_IDS[:-8], 2**62 + 1])
                ),
                "id_sport": rng.choice(SPORT_IDS),
                "distance": rng.choice([*DISTANCES, math.nan, math.inf, -math.inf]),
                "start_date": start,
                "end_date": start
                + timedelta(
                    minutes=rng.choice([-90, 0, 20, 40, 120, 120, 360, 1200, 20_000])
                ),
                "comment": rng.choices(COMMENTS, [9, 9, 9, 9, 9, 9, 1])[0],
            }
        )
    return records


def _changes(rng: Random, activities: list[Record]) -> list[Record]:
    ids = [activity["id"] for activity in activities[:40]] + list(range(6000, 6150))
    records = []
    offsets = {0: 0, 1: 65_500, 5: 2**40}
    log_ts = at("2024-12-14 23:58")
    for _ in range(700):
        activity_id = ids[0] if rng.random() < 0.3 else rng.choice(ids)
        change_ts = rng.choice([None, *range(20)])
        template = rng.choice(activities[:25])
        after_image = template | {
            "id": activity_id,
            "distance": rng.choice(DISTANCES),
            "elevation_m": rng.choice([None, 12]),
        }
        after_image |= {
            name: epoch_micros(template[name]) if rng.random() < 0.95 else None
            for name in ("start_date", "end_date")
        }
        payloads = [
            make_change_payload(rng.choice("cccru"), after_image, change_ts),
            make_change_payload("d", None, change_ts, before=activity_id),
            rng.choice(EDGE_CASE_PAYLOADS),
            rng.choice(records)["msg_value"] if records else None,
        ]
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1, 1, 1, 1, 1, 2, 70_000])
        log_ts += timedelta(
            seconds=rng.choice([0, 0, 1, 30, 59.999999, 60, 60, 60.000001, 900, 30_000])
        )
        position = {
            "log_partition": partition,
            "log_offset": offsets[partition],
            "log_ts": log_ts,
        }
        records.append(
            position | {"msg_value": rng.choices(payloads, [12, 2, 3, 3])[0]}
        )
    rng.shuffle(records)
    return records


def _change_batches(log: list[Record]) -> list[Record]:
    """Build a schedule with an empty first batch, two simultaneous batches, and gaps of exactly and just over a minute."""
    arrival_times = sorted(message["log_ts"] for message in log)
    pairs_by_gap = {
        later - earlier: [earlier, later] for earlier, later in pairwise(arrival_times)
    }
    batch_times = [
        arrival_times[0] - timedelta(minutes=5),
        arrival_times[-1],
        arrival_times[-1],
    ]
    batch_times += (
        pairs_by_gap[timedelta(seconds=60)] + pairs_by_gap[timedelta(seconds=60.000001)]
    )
    return [
        {"batch_id": batch_id, "processed_at": batch_time}
        for batch_id, batch_time in enumerate(sorted(batch_times))
    ]


def _feed_responses(rng: Random, activities: list[Record]) -> list[Record]:
    def make_feed_activity() -> Record:
        employee_id = rng.choice(EMPLOYEE_IDS[:5])
        start = at("2025-01-20") + timedelta(hours=rng.randrange(30))
        if rng.random() < 0.25:
            existing = rng.choice(activities[:25])
            employee_id = existing["id_employee"]
            start = existing["start_date"]
        return {
            "id_employee": employee_id,
            "id_sport": rng.choice(SPORT_IDS) if rng.random() < 0.2 else 4,
            "distance": rng.choice(DISTANCES),
            "start_date": f"{start:%Y-%m-%d %H:%M:%S}",
            "end_date": f"{start + timedelta(hours=rng.choice([-1, 2])):%Y-%m-%d %H:%M:%S}",
            "comment": rng.choice(COMMENTS[:-1]),
        }

    bodies = [
        *EDGE_CASE_BODIES,
        *(
            json.dumps([make_feed_activity() for _ in range(rng.randrange(5))])
            for _ in range(300)
        ),
    ]
    return [
        {
            "request_id": request_id,
            "id_employee": rng.choice([99, *EMPLOYEE_IDS[:4]]),
            "fetched_at": at("2024-12-14 23:00")
            + timedelta(minutes=rng.randrange(9000)),
            "http_status": (
                200
                if index < len(EDGE_CASE_BODIES)
                else rng.choice([200] * 6 + [None, 500])
            ),
            "body": body,
        }
        for index, (request_id, body) in enumerate(
            zip(rng.sample(range(-9, 9000), len(bodies)), bodies, strict=True)
        )
    ]


def _hr_sheet(rng: Random) -> list[Record]:
    ids = [*EMPLOYEE_IDS[:30], *range(100, 170), None, None, 1, 1, 2, 100]
    date_strings = [
        *BAD_DATE_TEXTS,
        *rng.choices(DATE_TEXTS, k=2 * len(ids) - len(BAD_DATE_TEXTS)),
    ]
    rng.shuffle(date_strings)
    return [
        {
            **_person(rng),
            "row_no": row_no,
            "source_file": f"site {rng.randrange(40)}.xlsx",
            "id_employee": employee_id,
            "birth_date": date_strings.pop(),
            "hire_date": date_strings.pop(),
            "bu": rng.choice(UNITS),
            "contract_type": rng.choice([None, "CDI", "cdi"]),
            "movement_means": rng.choice(MODES),
        }
        for row_no, employee_id in zip(
            rng.sample(range(-5, 900), len(ids)), ids, strict=True
        )
    ]


def _sport_sheet(rng: Random) -> list[Record]:
    ids = [*EMPLOYEE_IDS[5:], *range(100, 150), None, None, 7, 7, 101, 999]
    return [
        {"row_no": row_no, "id_employee": employee_id, "sport": rng.choice(SPORTS)}
        for row_no, employee_id in zip(
            rng.sample(range(900), len(ids)), ids, strict=True
        )
    ]


def _workbooks(rng: Random) -> list[Record]:
    def make_hr_row(
        employee_id: int | str | None,
        birth_date: int | str = 32932,
        income: int | str | None = 30000,
    ) -> list:
        labels = rng.choice(UNITS), rng.choice(MODES)
        return [
            employee_id,
            *rng.choices(NAMES, k=2),
            birth_date,
            labels[0],
            "1/5/2020",
            income,
            "CDI",
            25,
            "a<b",
            labels[1],
        ]

    rows_by_file = {
        "a/b.xlsx": [
            HR_HEADERS,
            make_hr_row(1),
            [],
            [None, ""],
            make_hr_row(2, "1990-02-28", None),
        ],
        "a b+c%20.xlsx": [["Note", *HR_HEADERS[::-1]], ["x", *make_hr_row(3)[::-1]]],
        "_Z.xlsx": [HR_HEADERS[:3], make_hr_row(2**62 + 1)[:3]],
        "../é:*?.xlsx": [HR_HEADERS, make_hr_row(4)],
        "￮.xlsx": [HR_HEADERS, make_hr_row(5), make_hr_row(6, "2/30/1990", "n/a")],
        "🏃.xlsx": [HR_HEADERS, make_hr_row(7, income=2**31)],
        "null id.xlsx": [
            [*HR_HEADERS, "Note"],
            make_hr_row(8),
            [None] * 11 + ["only a note"],
        ],
        "twice.xlsx": [HR_HEADERS, make_hr_row(9), make_hr_row(10)],
        "blank.xlsx": [],
        "走_." * 90: [HR_HEADERS, make_hr_row(11)],
        "": [HR_HEADERS, make_hr_row(12)],
    }
    files = [
        (name, "hr", build_workbook(rows, inline=rng.random() < 0.5))
        for name, rows in rows_by_file.items()
    ]
    files += [
        (
            "sports.xlsx",
            "sport",
            build_workbook(
                [
                    SPORT_HEADERS,
                    [1, "Judo"],
                    [2],
                    [9, "Padel"],
                    [9, "Padel"],
                    ["?", "Tir"],
                ]
            ),
        ),
        ("other.xlsx", "budget", build_workbook([HR_HEADERS, make_hr_row(1)])),
        ("cut.xlsx", "hr", build_workbook(rows_by_file["twice.xlsx"])[:300]),
        ("void.xlsx", "hr", b""),
    ]
    return [
        {"source_file": name, "kind": kind, "file_bytes": content}
        for name, kind, content in files
    ]


def _map_replies(rng: Random) -> dict[str, list[Record]]:
    points = [{"lat": OFFICE.lat + step / 25, "lng": OFFICE.lng} for step in range(12)]
    invalid_candidates = [None, [], [None], [{"lat": 46.0}, points[1]]]
    route_elements = [
        {"status": "OK", "distance_m": metres}
        for metres in (0, 14_999, 15_000, 15_100, 25_000, 25_100, 90_000)
    ]
    route_elements += [
        None,
        {"status": "OK"},
        {"status": "ZERO_RESULTS", "distance_m": 5},
    ]
    geocode_replies = [
        {"address": address, "candidates": [rng.choice(points)]}
        for address in ADDRESSES[:-1] * 2
    ]
    geocode_replies += [
        {"address": f"{number} rue B", "candidates": reply}
        for number, reply in enumerate(invalid_candidates)
    ]
    route_replies = [
        {"destinations": points[1:] * 2, "elements": rng.choices(route_elements, k=23)}
        for _ in range(2)
    ]
    route_replies += [
        {"destinations": [], "elements": []},
        {"destinations": [None, {"lat": 46.0}, points[1]], "elements": None},
        {"destinations": points[2:4], "elements": route_elements[2:3]},
    ]

    def make_call_records(replies: list[Record]) -> list[Record]:
        return [
            {"call_id": call_id, "called_at": datetime(2025, 1, 1), **reply}
            for call_id, reply in enumerate(replies)
        ][::-1]

    return {
        "geocode_replies": make_call_records(geocode_replies),
        "route_replies": make_call_records(route_replies),
    }
