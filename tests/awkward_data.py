"""Generate a small synthetic dataset of edge cases for the tests.

It covers nulls in every nullable column, IDs that differ only in case or whitespace, fractional
seconds, timestamps on period boundaries and in DST gaps and overlaps, clock skew, open-ended
periods, and skewed keys: one station, user and board each account for a third of the rows.
"""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

from dockroutes.queries.standard import COLD_SEASON, MAIN_STATION, SHARED_ACCOUNT
from tests.support import write_table

STATIONS = [
    *("1", "23", "12", "17", "017", "17 ", "K64", "k64", "86.1", "86.10", "9>B"),
    *("", "*", "a,b", "a: b", "x/y=z", "null", "Ö8", "ｚ", "😀"),
]
USERS = ["u1", "U1", "u2", "u2 ", "", "all"]
BOARDS = ["b1", "B1", "b2", "b3", ""]
NAMES = [
    "Alder St",
    "ALDER ST",
    "Alder St ",
    "Dock Rd, North",
    'The "Old" Quay',
    "駅前",
    "",
]
BASE_TIMESTAMPS = [
    COLD_SEASON.start,
    COLD_SEASON.end,
    datetime(2023, 10, 2),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 2, 1),
    datetime(2024, 3, 10, 2, 30),
]
OFFSETS_SECONDS = [
    0,
    0,
    0,
    1e-6,
    -1e-6,
    0.5,
    -0.5,
    1,
    -1,
    60,
    900,
    901,
    1800,
    1801,
    7200,
    7201,
    -86400,
]
DELAYS_SECONDS = [
    0,
    5,
    5,
    5,
    600,
    3 * 3600,
    3 * 3600 + 1e-6,
    86400,
    86401,
    172800,
    172801,
    4e6,
    -4e5,
]

# Intentionally malformed CSV lines.
BAD_TRIP_LINES = [
    "",
    " \t",
    '"seconds","began","ended","from_id","from_name","lat","lon","to_id","to_name"',
    "# exported by hand",
    '"474","12/12/2023 ',
    '"1"x","1/9/2024 00:13:45","","3","A","","","1","B"',
    '1,1/9/2024 00:13:45,,3,A "B",,,1,C',
    '1,1/9/2024 00:13:45,,3,"A\\"B",,,1,C',
    "NaN,1/9/2024 00:13:45,,3,A,,,1,B",
    " 1,1/9/2024 00:13:45,,3,A,,,1,B",
    "١,1/9/2024 00:13:45,,3,A,,,1,B",
    "1",
    "1,2/30/2024 00:13:45,,3,A,,,1,B",
    "1,1/9/2024 24:00:00,,3,A,,,1,B",
    "1,1/9/2024 10:00:60,,3,A,,,1,B",
    "1,1/9/2024 10:60:00,,3,A,,,1,B",
    "1,1/9/0000 10:00:00,,3,A,,,1,B",
    "1,1/9/2024 10:00,,3,A,,,1,B",
    '1,1/9/2024 00:13:45,,"",A,,,1,B',
    "1,1/9/2024 00:13:45,,3,A,,",
]
REQUEST_LINES = [
    "",
    " \t",
    ",,,",
    ",20231101000000,20240229235959",
    '"3","20231101000000","20240229235959"',
    "3, 20231101000000,20240229235959",
    "3,2023110100000,20240229235959",
    "3,20231101000000",
    "3,20230229000000,20240229235959",
    "3,20231101000060,20240229235959",
    "3,20231101000000,20240310023000,,weekly,,",
    "17 ,20240229235959,20231101000000",
    "1,20231101000000,20240229235959",
]


class EdgeCaseDataGenerator:
    def __init__(self, seed: int, size: int) -> None:
        self.random = random.Random(seed)
        self.size = size

    def write(self, data_dir: os.PathLike | str) -> str:
        tables = {
            "trips": self.with_copies(
                [self.trip(trip_id) for trip_id in self.ids(self.size)]
            ),
            "trip_lines": self.trip_lines(),
            "dock_events": self.with_copies(
                [self.event(event_id) for event_id in self.ids(self.size)]
            ),
            "user_docs": [self.document(doc_id) for doc_id in self.ids(25)],
            "requests": self.requests(),
            "request_lines": self.request_lines(),
            "stations": [
                self.station(station_id) for station_id in ["unused", *STATIONS[3:]]
            ],
            "report_periods": [self.period(period_id) for period_id in self.ids(25)],
        }
        for table, rows in tables.items():
            self.random.shuffle(rows)
            write_table(data_dir, table, rows)
        return str(data_dir)

    def ids(self, count: int) -> list[int]:
        return self.random.sample(range(-10, 2**40), count)

    def maybe(self, value: object) -> object:
        return None if self.random.random() < 0.04 else value

    def skewed(self, hot_key: str, other_keys: list[str]) -> object:
        return self.maybe(
            hot_key if self.random.random() < 0.35 else self.random.choice(other_keys)
        )

    def station_id(self) -> object:
        return self.skewed(MAIN_STATION, STATIONS)

    def user_id(self) -> object:
        return self.skewed(SHARED_ACCOUNT, USERS)

    def later(self, timestamp: datetime, offsets_seconds: list[float]) -> datetime:
        return timestamp + timedelta(seconds=self.random.choice(offsets_seconds))

    def time(self) -> datetime:
        if self.random.random() < 0.5:
            return self.later(self.random.choice(BASE_TIMESTAMPS), OFFSETS_SECONDS)
        return datetime(2023, 10, 1) + timedelta(
            seconds=self.random.uniform(0, 180 * 86400)
        )

    def bounds(self) -> tuple[object, object]:
        first, second = self.time(), self.time()
        start, end = self.random.choice(
            [
                (first, second),
                sorted((first, second)),
                sorted((first, second)),
                (first, self.later(first, OFFSETS_SECONDS)),
                (first, self.later(first, OFFSETS_SECONDS)),
                (max(first, second), datetime.max),
                (datetime.min, min(first, second)),
                (COLD_SEASON.start, COLD_SEASON.end),
            ]
        )
        return self.maybe(start), self.maybe(end)

    def with_copies(self, rows: list) -> list:
        return (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + [rows[0]] * (len(rows) // 5)
        )

    def trip(self, trip_id: int) -> tuple:
        start_time = self.time()
        return (
            trip_id,
            self.user_id(),
            self.skewed("b0", BOARDS),
            self.maybe(start_time),
            self.maybe(
                self.later(start_time, [*OFFSETS_SECONDS, 300, 450, 600, 200_000])
            ),
            self.station_id(),
            self.maybe(self.random.choice(NAMES)),
            self.station_id(),
            self.maybe(self.random.choice(NAMES)),
            self.later(start_time, DELAYS_SECONDS),
        )

    def event(self, event_id: int) -> tuple:
        event_time = self.time()
        return (
            event_id,
            self.skewed("b0", BOARDS),
            self.user_id(),
            self.maybe(event_time),
            self.maybe(
                self.random.choice(["pickup", "return"] * 8 + ["service", "PICKUP"])
            ),
            self.station_id(),
            self.later(event_time, DELAYS_SECONDS),
        )

    def csv_line(self) -> str:
        t = self.time()
        fields = [
            self.random.choice(["300", "-12", "+.5", "7.", "1.2e3"]),
            self.random.choice(
                [f"{t.month}/{t.day}/{t.year} {t.hour}:{t:%M:%S}", f"{t:%m/%d/%Y %T}"]
            ),
            "",
            self.station_id() or "",
            self.random.choice([*NAMES, "back\\", '"' * 3000]),
            "46.5",
            "-33.2",
            self.station_id() or "",
            self.random.choice(NAMES),
            self.user_id() or "",
            *["more"] * 3,
        ][: self.random.randint(8, 13)]
        quote_all = self.random.random() < 0.5
        return ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if quote_all or {",", '"'} & set(field)
                else field
            )
            for field in fields
        )

    def trip_lines(self) -> list[tuple]:
        lines = self.with_copies(
            [self.csv_line() for _ in range(self.size // 3)] + BAD_TRIP_LINES
        )
        rows = [
            (line_id, f"trips_{line_id % 3}.csv", line)
            for line_id, line in enumerate(lines)
        ]
        return [*rows, (-1, "only_blank.csv", "")]

    def request_lines(self) -> list[tuple]:
        job_lines = [
            (job, line) for line in REQUEST_LINES for job in ("END", "start", "end")
        ]
        return [
            (line_id, f"request_{99 - line_id}.csv", *job_line)
            for line_id, job_line in enumerate(job_lines)
        ]

    def requests(self) -> list[tuple]:
        season = COLD_SEASON.start, COLD_SEASON.end
        jobs = ["start", "end", "user"] * 5 + ["START"]
        request_rows = [
            ("user", None, SHARED_ACCOUNT, None, season[1]),
            *((job, MAIN_STATION, SHARED_ACCOUNT, *season) for job in jobs),
            *(
                (
                    self.maybe(self.random.choice(jobs)),
                    self.station_id(),
                    self.user_id(),
                    *self.bounds(),
                )
                for _ in range(self.size // 6)
            ),
        ]
        return [
            (request_id, *request) for request_id, request in enumerate(request_rows)
        ]

    def document(self, doc_id: int) -> tuple:
        entries = [
            self.maybe((self.maybe(self.time()), self.station_id(), self.station_id()))
            for _ in range(self.random.choice([0, 5, 40, 200]))
        ]
        return (
            doc_id,
            self.user_id(),
            self.random.choice([None, *BASE_TIMESTAMPS[:2]]),
            self.maybe(entries),
        )

    def station(self, station_id: str) -> tuple:
        return (
            station_id,
            self.random.choice([None, *NAMES]),
            self.random.choice(["North", "north", "unknown", None]),
            self.maybe(46.5 + self.random.uniform(-0.02, 0.02)),
            self.maybe(-33.2 + self.random.uniform(-0.02, 0.02)),
        )

    def period(self, period_id: int) -> tuple:
        kind = self.random.choice(["event", "week", "month", "season", "Event", None])
        return period_id, "Some days", kind, *self.bounds()
