"""Generate tables that respect their declared keys but are otherwise full of edge cases.

All data is synthetic, including the malformed JSON and the error pages.
"""

import json
import uuid
from datetime import datetime, timedelta
from random import Random

from feedmill import feeds
from feedmill.mappings import REQUEST_ID, Mapping

ID_SOURCES = {
    "matches": "pro_matches_fact.match_id",
    "pro_players_heroes": "pro_players_dict.account_id",
    "heroes_matchups": "heroes_dict.hero_id",
}
MAPPINGS = {mapping.feed: mapping for mapping in feeds.ALL_MAPPINGS}
JOB_UIDS = [str(uuid.UUID(int=0xABC000 + i)) for i in range(12)]

BLANKS = ["", "  padded ", "\ttab", "\u00a0", "line\nbreak\r"]
TEXTS = ["Alpha", "alpha", *BLANKS, 'quo"te\\', "ü🐉\u2028", "7", "null", "x" * 900]
TIMES = [
    "2024-01-31T10:00:00.123Z",
    "2024-02-30T10:00:00.123Z",
    "2024-01-31T10:00:00Z",
    "2024-01-31T24:00:00.000Z",
]
MISTYPED_VALUES = [
    1.5,
    7.0,
    "seven",
    " 7",
    "+7",
    "7.0",
    "",
    True,
    2**63,
    -(2**63) - 1,
    {"n": 1},
    [1, "x"],
    [],
    "true",
]
INVALID_RECORDS = [
    None,
    3,
    "text",
    '{"team_id": 1, "match_id": 1, "id": 1}',
    True,
    [{"team_id": 1}],
    {},
]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "<html>down</html>",
    '[{"team_id": 1}, {"te',
    '[{"team_id": 1}] trailing',
    "[1]]",
    "{} {}",
]
SCALARS = ["null", "7", '"ok"', "false"]


def catalog_row(mapping: Mapping, priority: int = 0, package_size: int = 2) -> dict:
    id_source = ID_SOURCES.get(mapping.feed)
    return {
        "table_name": mapping.feed,
        "priority": priority,
        "url": build_url(mapping.feed, REQUEST_ID if id_source else None),
        "id_source": id_source,
        "data_package_size": package_size,
        "table_name_dwh": mapping.table,
        "unique_field": mapping.unique_field,
        "field_map": [
            {
                "source_field": field.source,
                "target_column": field.target,
                "value_type": field.value_type,
                "is_key": field.is_key,
                "transformation": field.transformation,
            }
            for field in mapping.fields
        ],
    }


def build_url(feed: str, request_id: int | str | None) -> str:
    return f"https://service.invalid/{feed}" + (
        "" if request_id is None else f"/{request_id}"
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    tables = {
        "feed_catalog": [
            catalog_row(mapping, i, 1 + i % 3)
            for i, mapping in enumerate(feeds.ALL_MAPPINGS)
        ],
        "load_jobs": [
            {"id": 3 * i + 1, "uid": uid, "load_date": generator.time()}
            for i, uid in enumerate(JOB_UIDS[:9])
        ],
        "http_attempts": generator.with_copies(
            [generator.attempt(2 * i) for i in range(500)]
        ),
        "extract_envelopes": generator.with_copies(generator.lines(220)),
        "staged_packages": generator.packages(700),
        "teams_dict": [generator.row(feeds.TEAMS, team_id=key) for key in range(1, 11)],
        "pro_players_dict": [
            generator.row(feeds.PRO_PLAYERS, account_id=key) for key in range(-1, 30)
        ],
        "leagues_dict": [
            generator.row(feeds.LEAGUES, league_id=key) for key in range(1, 6)
        ],
        "heroes_dict": [
            generator.row(feeds.HEROES) | generator.row(feeds.HERO_STATS, hero_id=key)
            for key in range(1, 11)
        ],
        "pro_matches_fact": [generator.summary(key) for key in range(3, 420)],
        "matches_dim": [
            generator.row(feeds.MATCHES, match_id=key)
            for key in range(9, 440)
            if key % 7
        ],
        "pro_players_heroes_dim": [
            generator.row(
                feeds.PRO_PLAYERS_HEROES, account_id=account_id, hero_id=hero_id
            )
            for account_id in range(-1, 40)
            for hero_id in generator.sample(
                range(-1, 14), generator.choice([1, 1, 3, 8, 15])
            )
        ],
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


class _DataGenerator(Random):
    def maybe(self, value, alternative=None, chance: float = 0.1):
        return alternative if self.random() < chance else value

    def key(self) -> int:
        """Return an id from a small range, skewed to one hot key a third of the time."""
        return self.maybe(self.randint(-1, 14), 2, 1 / 3)

    def time(self) -> datetime:
        """Return a timestamp on or near one of the time boundaries used by the jobs."""
        day = datetime(2024, 1, 15) + timedelta(
            days=self.choice([-30, -1, 0, 0, 0, 1, 7, 30, 55, 63])
        )
        time_of_day = timedelta(
            hours=self.choice([0, 0, 1, 2, 3, 6, 23]),
            seconds=self.choice([0, 0, 0, 30, 60]),
        )
        return (
            day
            + time_of_day
            + timedelta(microseconds=self.choice([0, 0, 0, 0, 1, -1, 500_000]))
        )

    def value(self, value_type: str):
        factories = {
            "bigint": self.key,
            "double": lambda: self.choice([1000.5, 1000.5, -3.25, 0.0, 1e20, 1200]),
            "string": lambda: self.choice(TEXTS + TIMES),
            "boolean": lambda: self.random() < 0.6,
            "epoch": lambda: int((self.time() - datetime(1970, 1, 1)).total_seconds()),
            "bigints": lambda: [
                self.maybe(self.choice([0, -1, 999, 1000, -1000, 2500]))
                for _ in self.some(9)
            ],
            "draft": lambda: [
                self.maybe(self.draft_entry(), chance=0.05) for _ in self.some(18)
            ],
        }
        return self.maybe(factories[value_type]())

    def some(self, max_count: int) -> range:
        return range(self.randint(0, max_count))

    def draft_entry(self) -> dict:
        team = self.choice([0, 0, 0, 0, 1, 1, 1, 1, 2, None])
        return {
            "hero_id": self.maybe(self.key()),
            "is_pick": self.maybe(self.random() < 0.8),
            "team": team,
        }

    def row(self, mapping: Mapping, **keys: int) -> dict:
        return {
            field.target: self.value(field.value_type) for field in mapping.fields
        } | keys

    def summary(self, match_id: int) -> dict:
        start_time = self.time() - timedelta(days=self.choice([0, 150]))
        low_cardinality_values = {
            "league_id": self.choice([2, 2, 2, 3, 9, None]),
            "series_type": self.choice([0, 0, 1, None]),
        }
        return (
            self.row(feeds.PRO_MATCHES, match_id=match_id)
            | low_cardinality_values
            | {"start_time": self.maybe(start_time)}
        )

    def spoiled(self, value, value_type: str):
        if value_type == "epoch":
            return self.choice(
                [
                    *MISTYPED_VALUES,
                    -62135596801,
                    -62135596800,
                    253402300799,
                    253402300800,
                    -1,
                    "1700000000",
                ]
            )
        if value_type == "draft" and value:
            edge_case_entry = self.choice(
                [
                    {"team": 2**31},
                    {"team": "1", "hero_id": "4"},
                    {"is_pick": 1},
                    {"Team": "x"},
                    5,
                    [],
                ]
            )
            return [*value, edge_case_entry]
        if value_type == "bigints" and value:
            return [*value, self.choice([*MISTYPED_VALUES, "12", "-3"])]
        return self.choice([*MISTYPED_VALUES, "3", "-1", "007"])

    def record(self, feed: str | None):
        record = {}
        for field in MAPPINGS.get(feed, feeds.TEAMS).fields:
            if field.source != REQUEST_ID and self.random() > 0.03:
                value = self.value(field.value_type)
                name = self.maybe(field.source, field.source.title(), 0.02)
                record[name] = self.maybe(
                    value, self.spoiled(value, field.value_type), 0.06
                )
        extra_fields = self.maybe({}, {"unmapped": self.choice(MISTYPED_VALUES)}, 0.2)
        return self.maybe(record | extra_fields, self.choice(INVALID_RECORDS), 0.06)

    def spelled(self, value) -> str:
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.maybe(None, 1)
        )
        return self.maybe(text, f" \r\n{text}\t\n")

    def payload(self, feed: str | None):
        return self.maybe(
            [self.record(feed) for _ in self.some(6)], self.record(feed), 0.2
        )

    def feed(self) -> str:
        return self.choice(
            [
                *MAPPINGS,
                "teams",
                "pro_matches",
                "pro_players",
                "matches",
                "Teams",
                "a/b=c",
                "",
            ]
        )

    def attempt(self, attempt_id: int) -> dict:
        feed = self.feed()
        request_id = (
            self.maybe(self.key()) if feed in ID_SOURCES else self.maybe(None, 1, 0.05)
        )
        status = self.choice([200, 200, 200, 200, 204, 404, 429, 500, 503, None])
        body = self.maybe(
            self.spelled(self.payload(feed)),
            self.choice([None, "[]", *MALFORMED_PAYLOADS, *SCALARS]),
            0.3,
        )
        return {
            "attempt_id": attempt_id,
            "job_uid": self.maybe(
                self.choice([*JOB_UIDS, JOB_UIDS[1].upper()]), JOB_UIDS[0], 1 / 3
            ),
            "table_name": feed,
            "request_id": request_id,
            "url": build_url(feed, request_id),
            "requested_at": self.time(),
            "elapsed_ms": None if status is None else self.maybe(self.randint(0, 4000)),
            "status_code": status,
            "body": self.maybe(body, "[]", 0.15),
        }

    def envelope(self) -> str | None:
        feed = self.feed()
        meta = {
            "job_uid": self.maybe(
                self.choice(JOB_UIDS), self.choice([JOB_UIDS[0].upper(), None, 5])
            ),
            "table_name": self.maybe(feed, self.choice([None, 5, ["teams"]])),
            "data_package_size": self.maybe(
                self.randint(1, 4),
                self.choice([*MISTYPED_VALUES, 0, -1, "2", 2**63 - 1]),
                0.25,
            ),
            "request_id": self.maybe(
                self.key() if feed in ID_SOURCES else None,
                self.choice([*MISTYPED_VALUES, "2"]),
            ),
            "Zone": {"é": None},
        }
        log_keys = self.sample(
            [
                "Try: 0",
                "Try: 1",
                "Try: 01",
                "Try: 1234567890",
                "try: 2",
                "Try: 2\n",
                "note",
            ],
            3,
        )
        logs = {
            key: self.maybe(
                self.choice(["ok", "failed", ""]), self.choice([None, 5, {}])
            )
            for key in log_keys
        }
        invalid_timestamps = [
            "2024-02-30 10:00:00",
            "2024-03-01 24:00:00",
            "2024-3-1 10:00:00",
            "soon",
            None,
            5,
        ]
        fields = {
            "stage": self.maybe("extract", self.choice(["job", None, 1])),
            "start_time": self.maybe(
                f"{self.time():%Y-%m-%d %H:%M:%S}", self.choice(invalid_timestamps)
            ),
            "end_time": self.maybe(
                f"{self.time():%Y-%m-%d %H:%M:%S}", self.choice(invalid_timestamps)
            ),
            "data": self.maybe(self.payload(feed), self.choice([None, 7, "[1]", True])),
            "logs": self.maybe(logs, self.choice(["by hand", None, ["x"], 3]), 0.2),
            "meta": self.maybe(
                self.thinned(meta), self.choice([None, [], "meta"]), 0.05
            ),
            "other": None,
        }
        return self.maybe(
            self.spelled(self.thinned(fields)),
            self.choice([None, "[]", *MALFORMED_PAYLOADS, *SCALARS]),
        )

    def thinned(self, fields: dict) -> dict:
        return {name: value for name, value in fields.items() if self.random() > 0.04}

    def lines(self, count: int) -> list[dict]:
        envelopes = [self.envelope() for _ in range(count)]
        envelopes += self.sample(envelopes, count // 10)
        return [
            {"line_id": 5 * i, "received_at": self.time(), "envelope": envelope}
            for i, envelope in enumerate(envelopes)
        ]

    def package(self) -> dict:
        feed = self.maybe(self.feed(), chance=0.03)
        records_json = self.spelled([self.record(feed) for _ in self.some(5)])
        return {
            "package": self.maybe(
                records_json,
                self.choice([*MALFORMED_PAYLOADS, *SCALARS, '{"team_id": 1}']),
                0.06,
            ),
            "job_id": self.choice([1, 1, 1, 4, 7, 10, 99, 98, None]),
            "load_date": self.maybe(self.time()),
            "table_name": feed,
            "request_id": self.maybe(self.key()) if feed in ID_SOURCES else None,
            "package_number": self.choice([0, 0, 0, 1, 1, 2, 3, -1]),
            "packages_total": self.choice([1, 2, 3, 3, 5, 0]),
        }

    def packages(self, count: int) -> list[dict]:
        rows = self.with_copies([self.package() for _ in range(count)])
        return [
            row | {"id": 10 + 3 * i, "uid": str(uuid.UUID(int=i))}
            for i, row in enumerate(rows)
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 5)
