"""Helpers for building raw test tables. All names, addresses and messages are synthetic."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.sources.schemas import INPUT_SCHEMAS, parse_schema

EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "￮",
    "😀",
    'q"x,\\y\nz',
    "unknown",
)
EDGE_CASE_POINTS = (None, math.nan, 0.0, 3.5, 10.0, 10.5, 15.0, 18.0, 20.0, 31.0)


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts using a Spark schema. Naive timestamps are UTC."""
    arrow_schema = to_arrow_schema(parse_schema(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> Path:
    """Write each raw table to a Parquet file in the folder."""
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return folder


def make_hit(user_id: int | None, timestamp: str, **columns: object) -> dict:
    """Build a page hit record for the given ISO date or timestamp."""
    return {
        "user_id": user_id,
        "event_time": datetime.fromisoformat(timestamp),
        "host": "h",
        **columns,
    }


def event_time(timestamp: datetime) -> str:
    """Format a timestamp in the clickstream's ISO 8601 format."""
    return timestamp.isoformat(timespec="milliseconds") + "Z"


def write_edge_case_tables(folder: Path, seed: int = 7) -> Path:
    """Write all raw tables with low-cardinality values to force duplicates, ties and key collisions."""
    rng = Random(seed)

    def generate_rows(count: int, **domains: Sequence) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in domains.items()}
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 10)

    def make_ids(count: int) -> list[int | None]:
        return [None, -(2**62), 2**62 + 1, *range(count)]

    days = [
        datetime(2023, 4, 1) - timedelta(days=n)
        for n in (*range(12), 20, 22, 32, 33, 95, 96)
    ]
    offsets = [0, 1, 9_000_000_000, 9_000_000_001, 43_200_000_000, 86_399_999_999]
    timestamps = [
        day + timedelta(microseconds=offset) for day in days for offset in offsets
    ]
    urls = [
        *EDGE_CASE_STRINGS[:4],
        *["/"] * 12,
        "/tasks",
        "/signup",
        "/signup",
        "/api/v1/user",
    ]
    referrers = [
        *EDGE_CASE_STRINGS[:3],
        *["google.example"] * 9,
        "lnkd.t.co",
        "Google",
        "quillmarrow",
    ]
    hit_values = {
        "url": urls,
        "referrer": referrers,
        "device_id": make_ids(9),
        "host": EDGE_CASE_STRINGS,
    }
    burst_timestamps = [days[3] + timedelta(seconds=n) for n in range(150)]
    names = [*EDGE_CASE_STRINGS[1:], *(f"Player {n}" for n in range(9))]
    game_dates = [None, *(date(2021, 1, n) for n in range(1, 9))]
    match_ids = [f"m{n}" for n in range(30)]
    flags = (None, True, False)
    films = generate_rows(
        400,
        actorid=names,
        actor=EDGE_CASE_STRINGS[:5],
        film=EDGE_CASE_STRINGS,
        film_year=[None, 1969, 1970, *range(2014, 2023)],
        votes=(None, 0, 7),
        rating=(None, math.nan, 6.0, 6.9, 7.0, 7.1, 8.0, 9.5),
    )
    arena_matches = generate_rows(
        len(match_ids),
        mapid=EDGE_CASE_STRINGS[:6],
        playlist_id=EDGE_CASE_STRINGS,
        is_team_game=flags,
        is_match_over=flags,
        completion_date=[
            None,
            *(datetime(2016, 1, 1) + timedelta(hours=n) for n in (0, 23, 24)),
        ],
    )
    tables = {
        "web_events": [
            *generate_rows(
                2000,
                user_id=[*[1] * 30, *make_ids(40)],
                event_time=[None, *timestamps],
                **hit_values,
            ),
            *generate_rows(
                300, user_id=range(100, 220), event_time=timestamps, **hit_values
            ),
            *generate_rows(300, user_id=[2], event_time=burst_timestamps, **hit_values),
        ],
        "devices": generate_rows(
            24,
            device_id=make_ids(7),
            browser_type=[*EDGE_CASE_STRINGS, "Straße"],
            os_type=EDGE_CASE_STRINGS,
            device_type=EDGE_CASE_STRINGS[:5],
        ),
        "web_messages": _make_edge_case_messages(rng),
        "events": generate_rows(
            200,
            user_id=make_ids(20),
            event_type=(None, "signup", "purchase", "Purchase"),
            value=(None, math.nan, math.inf, -math.inf, -2.5, 0.1, 19.99),
        ),
        "player_seasons": generate_rows(
            120,
            player_name=names,
            season=(1995, 1996, 2010, *range(2018, 2024)),
            **dict.fromkeys(("pts", "ast", "reb"), EDGE_CASE_POINTS),
            **dict.fromkeys(
                ("height", "college", "draft_year"), (None, None, *EDGE_CASE_STRINGS)
            ),
            weight=(None, 80, 90),
        ),
        "teams": generate_rows(
            20,
            team_id=make_ids(5),
            abbreviation=EDGE_CASE_STRINGS[:3],
            city=EDGE_CASE_STRINGS,
            yearfounded=(None, 1900),
        ),
        "games": generate_rows(
            700,
            game_id=range(5, 400),
            game_date_est=game_dates,
            game_status_text=EDGE_CASE_STRINGS,
            season=(None, 2019, 2021, 2023),
            **dict.fromkeys(("home_team_id", "visitor_team_id"), (None, 0, 1, 1, 2)),
            **dict.fromkeys(("pts_home", "fg_pct_home", "ast_home"), EDGE_CASE_POINTS),
            home_team_wins=(None, 0, 0, 1, 1, 2),
        ),
        "game_details": generate_rows(
            500,
            game_id=make_ids(60),
            team_id=make_ids(3),
            team_abbreviation=EDGE_CASE_STRINGS,
            player_id=[*[1] * 20, *make_ids(70)],
            player_name=[None, *names],
            start_position=(None, "", "G", "g", "C"),
            pts=EDGE_CASE_POINTS,
            reb=EDGE_CASE_POINTS,
        ),
        "actor_films": [
            {**film, "filmid": f"f{n}"} for n, film in enumerate(films[:150])
        ],
        "arena_matches": [
            {**row, "match_id": match_id}
            for row, match_id in zip(arena_matches, match_ids)
        ],
        "match_details": generate_rows(
            150,
            match_id=[None, "stray", *match_ids],
            player_gamertag=EDGE_CASE_STRINGS,
            player_total_kills=(None, 0, 3, 11),
        ),
        "match_medals": generate_rows(
            150,
            match_id=[None, "stray", *match_ids[3:]],
            player_gamertag=EDGE_CASE_STRINGS[:4],
            medal_id=make_ids(3),
            medal_count=(None, 0, 2),
        ),
        "maps_medals": generate_rows(
            20,
            mapid=EDGE_CASE_STRINGS[:5],
            medal_id=make_ids(2),
            display_name=EDGE_CASE_STRINGS[:5],
            classification=(None, "KillingSpree", "killingspree"),
        ),
    }
    ingestion_times = [
        datetime(2023, 4, 3) + timedelta(microseconds=n) for n in (-1, 0, 10**11)
    ]
    older_times = [datetime(2022, 11, 30, 23), datetime(2023, 1, 1)]
    amounts = (None, math.nan, math.inf, *[-2.0, 0.0, 0.25, 0.5, 8.0, 64.0] * 4)
    order_dates = [
        datetime(y, m, d) for y in (1995, 1996, 1998) for m, d in ((1, 1), (3, 31))
    ]
    orders = generate_rows(
        40,
        o_custkey=make_ids(9),
        o_orderdate=[None, datetime(1996, 4, 1), *order_dates],
    )
    parts = generate_rows(12, p_retailprice=amounts)
    tables |= {
        "late_web_events": generate_rows(
            150,
            user_id=make_ids(60),
            event_time=[None, *older_times, *timestamps],
            stored_at=ingestion_times,
            **hit_values,
        ),
        "lineitem": generate_rows(
            300,
            l_orderkey=range(50),
            l_partkey=make_ids(14),
            **dict.fromkeys(("l_quantity", "l_extendedprice", "l_discount"), amounts),
        ),
        "orders": [{**order, "o_orderkey": n} for n, order in enumerate(orders)],
        "part": [{**part, "p_partkey": n} for n, part in enumerate(parts)],
        "customer": [{"c_custkey": n} for n in range(4, 14)],
    }
    return write_tables(folder, tables)


def _make_edge_case_messages(rng: Random) -> list[dict]:
    """Generate out-of-order messages at window and session-gap boundaries, some deliberately malformed."""
    start_times = [datetime(2023, 3, 30, 23, 40)] * 8 + [datetime(2023, 2, 28, 23, 50)]
    start_times += [datetime(1969, 12, 31, 23, 45)]
    malformed_payloads = (
        None,
        "",
        "null",
        "[1]",
        '{"ip":"1',
        '{"ip":"10.0.0.1"} x',
        "{'ip':1}",
        "{}",
    )
    invalid_timestamps = (
        None,
        "",
        "2023-02-30T00:00:00.000Z",
        "2023-03-30T23:40:00Z",
        17,
    )
    messages = []
    for message_id in range(500):
        offset = timedelta(
            minutes=5 * rng.randrange(9), milliseconds=rng.choice((-1, 0, 1))
        )
        timestamp = event_time(rng.choice(start_times) + offset)
        fields = {
            "url": rng.choice(("/", "/tasks", "/signup", None)),
            "referrer": rng.choice(EDGE_CASE_STRINGS),
            "host": rng.choice((None, "", "a", "a", "A")),
            "ip": rng.choice(
                (None, "::1", "10.0.0.1", "10.0.0.1", "10.0.0.29", "1.2.3.4\n")
            ),
            "headers": rng.choice(('{"a":"b"}', {"b": [1, True]}, 3)),
            "geodata": rng.choice((None, "{}")),
            "event_time": (
                timestamp if rng.random() < 0.9 else rng.choice(invalid_timestamps)
            ),
        }
        sampled_fields = dict(rng.sample(list(fields.items()), rng.choice((6, 7, 7))))
        payload = (
            json.dumps(sampled_fields)
            if rng.random() < 0.9
            else rng.choice(malformed_payloads)
        )
        arrived_at = datetime(2023, 3, 30, 23, 59) + timedelta(
            minutes=rng.randrange(90)
        )
        messages.append(
            {"message_id": message_id, "arrived_at": arrived_at, "payload": payload}
        )
    return messages
