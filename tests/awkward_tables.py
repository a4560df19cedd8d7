"""Small input tables with a high density of edge cases.

All data here, including the malformed lines, is synthetic.
"""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import timestamp_at, day

_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_PLAY_SCHEMA = {"user_id": _TEXT, "ts": _INSTANT} | dict.fromkeys(
    ["artist_id", "artist_name", "track_id", "track_name"], _TEXT
)
_PROFILE_SCHEMA = dict.fromkeys(
    ["user_id", "gender", "age", "country", "signup"], _TEXT
)
_LINE_SCHEMA = {"line_id": pa.int64(), "file_name": _TEXT, "line_text": _TEXT}
_SCHEMAS = {
    "plays": _PLAY_SCHEMA,
    "profiles": _PROFILE_SCHEMA,
    "play_feed": {"feed_id": pa.int64(), "received_at": _INSTANT, **_PLAY_SCHEMA},
    "profile_changes": {
        "change_id": pa.int64(),
        "changed_at": _INSTANT,
        "change_kind": _TEXT,
        **_PROFILE_SCHEMA,
    },
    "play_lines": _LINE_SCHEMA,
    "profile_lines": _LINE_SCHEMA,
    "countries": {"country": _TEXT, "utc_offset_min": pa.int32()},
    "holidays": {"country": _TEXT, "holiday_date": pa.date32(), "holiday_name": _TEXT},
    "events": {
        "event_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "user_id": pa.int64(),
        "event_type": _TEXT,
        "value": pa.float64(),
        "props": _TEXT,
    },
    "orders": {"o_orderdate": pa.timestamp("us"), "o_orderpriority": _TEXT},
}

_DAY = 86400
_USERS = ["u", "U", "u ", "u_1", "", "ü", "￮", "🎵", "stranger", None]
_TRACKS = ["t1", "t10", "t2", "T1", "", "￮", "🎵", None]
_NAMES = ["Song", " song ", "SONG", '"open', "a,b\\", "NULL", "", " ", None]
_PLAY_GAPS = [
    0,
    0,
    0.4,
    1,
    9,
    10,
    11,
    60,
    300,
    301,
    1199,
    1200,
    1200.7,
    1201,
    21600,
    21601,
    _DAY,
]
_DELAYS = [0, 0, 5, 600, 600, 50_000, _DAY, _DAY + 0.001, -0.001, 3 * _DAY, -2 * _DAY]
_COUNTRIES = ["North", "North", "north", "South ", "East, Republic of", "", None]
_SIGNUPS = [
    "Mar 9, 2019",
    " Mar 09, 2018 ",
    "mar 9, 2017",
    "Feb 30, 2016",
    "2015-01-01",
    None,
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    for name, columns in _SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _generate_plays(
    rng: random.Random, start_sec: float, plays_per_user: int, long_gap_sec: float
) -> list[tuple]:
    def generate_song() -> tuple:
        artist = rng.choice(["a1", "a2", None]), rng.choice(
            ["Band", "band ", "Duo", "", None]
        )
        return *artist, rng.choice(_TRACKS), rng.choice(_NAMES)

    plays = []
    for user in _USERS:
        event_sec, song = start_sec, generate_song()
        for _ in range(plays_per_user):
            event_sec += long_gap_sec if rng.random() < 0.02 else rng.choice(_PLAY_GAPS)
            song = song if rng.random() < 0.6 else generate_song()
            plays.append(
                (user, None if rng.random() < 0.04 else timestamp_at(event_sec), *song)
            )
    return plays


def _generate_profile(rng: random.Random, user: str | None) -> tuple:
    gender = rng.choice(["m", "F", " f ", "x", None])
    age = rng.choice(["25", " 007", "-3", "1000"])
    return user, gender, age, rng.choice(_COUNTRIES), rng.choice(_SIGNUPS)


def _generate_lines(rng: random.Random, texts: list[str]) -> list[tuple]:
    file_names = ["a.tsv", "001", "_hidden", "b c+d%20*~/é.tsv", ""]
    shuffled = rng.sample(texts, len(texts))
    return [
        (line_id, rng.choice(file_names), text) for line_id, text in enumerate(shuffled)
    ]


def _to_tsv_line(row: tuple) -> str:
    fields = [
        f"{v:%Y-%m-%dT%H:%M:%SZ}" if isinstance(v, datetime.datetime) else v
        for v in row
    ]
    return "\t".join(field or "" for field in fields)


def write_edge_case_tables(
    folder: Path, seed: int = 1, plays_per_user: int = 220
) -> str:
    """Write tables with nulls, duplicates, ties, unusual strings, and boundary-value gaps and delays."""
    rng = random.Random(seed)
    plays = _generate_plays(rng, 0, plays_per_user, 12 * _DAY)
    plays += rng.sample(plays, len(plays) // 10)
    plays += [
        ("u", timestamp_at(n * _DAY), None, None, "t1", "Song")
        for n in range(130)
        if n % 7 < 4
    ]
    before_1970 = datetime.datetime(
        1969, 12, 31, 23, 59, 59, 500_000, datetime.timezone.utc
    )
    plays.append(("early", before_1970, "a3", None, "t1", "Song"))
    known_users = [user for user in _USERS if user != "stranger"]
    profiles = [
        _generate_profile(rng, user) for user in known_users + known_users[:4]
    ] + [("early", *[None] * 4)]

    def generate_arrival_time(play: tuple) -> datetime.datetime:
        received_at = (play[1] or timestamp_at(45 * _DAY)) + datetime.timedelta(
            seconds=rng.choice(_DELAYS)
        )
        return min(max(received_at, timestamp_at(40 * _DAY)), timestamp_at(55 * _DAY))

    feed_plays = _generate_plays(
        rng, 40 * _DAY, plays_per_user // 2, 2 * _DAY
    ) + rng.sample(plays, len(plays) // 20)
    feed_plays += rng.sample(feed_plays, len(feed_plays) // 5)
    change_kinds = ["upsert", "delete", "touch"]
    changes = [
        (
            change_id,
            timestamp_at(rng.randrange(3)),
            rng.choice(change_kinds),
            *_generate_profile(rng, rng.choice(_USERS[2:])),
        )
        for change_id in range(25)
    ]
    changes += [
        *changes[:5],
        (99, timestamp_at(9), "upsert", *_generate_profile(rng, "stranger")),
    ]
    malformed_lines = [
        "",
        "  ",
        "\t\t\t\t\t",
        "u",
        "#u\tsoon\t\t\tt\tn",
        "u\t2024-02-30T10:00:00Z\t\t\tt\tn",
    ]
    malformed_lines += [
        "u\t2024-03-04 10:00:00\t\t\tt\tn",
        "u\t2024-03-04T10:00:00Z\t\t\tt\tn\textra",
    ]
    header = "#id\tgender\tage\tcountry\tsignup"
    naive_timestamps = [ts and ts.replace(tzinfo=None) for _, ts, *_ in plays]
    return write_tables(
        folder,
        plays=rng.sample(plays, len(plays)),
        profiles=profiles + profiles[:2],
        play_feed=[
            (feed_id, generate_arrival_time(play), *play)
            for feed_id, play in enumerate(feed_plays)
        ],
        profile_changes=changes,
        play_lines=_generate_lines(rng, [*map(_to_tsv_line, plays), *malformed_lines]),
        profile_lines=_generate_lines(
            rng, [*map(_to_tsv_line, profiles), header, header, "", "#id\tm"]
        ),
        countries=[("North", 345), ("South ", -600), ("", 60)],
        holidays=[
            ("North", day(n), name)
            for n in range(0, 200, 17)
            for name in ("One", "Two")
        ],
        events=[
            (n // 2, ts, rng.choice([0, 1, None]), None, 0.5, "{}")
            for n, ts in enumerate(naive_timestamps)
        ],
        orders=[
            (ts, rng.choice(["HIGH", "high", None])) for ts in naive_timestamps[:-1]
        ],
    )
