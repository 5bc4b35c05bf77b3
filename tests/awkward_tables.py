"""Add edge-case rows to a copy of the input tables.

All added rows, including the deliberately corrupted JSON and CSV text, are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from moodgrid.schemas import EMOTION_SCORES, EMOTION_SUMS
from tests.rows import INF, NAN

SPECIAL_CHARS_ASSET = "o'dd/as set=%41+é"
ASSET_RULES = [
    {
        "asset": SPECIAL_CHARS_ASSET,
        "asset_class": "coin",
        "token": "shared",
        "topic_ids": ["7", "7", None],
        "keywords": ["${x}", "it's"],
    },
    {
        "asset": "twin",
        "asset_class": "meme",
        "token": "shared",
        "topic_ids": ["8", "7"],
        "keywords": [None, "7", "a\\b", ""],
    },
    {
        "asset": "1e3",
        "asset_class": "stock",
        "token": "flat",
        "topic_ids": ["9"],
        "keywords": None,
    },
    {
        "asset": "null-topic",
        "asset_class": "stock",
        "token": "unpriced",
        "topic_ids": [None],
        "keywords": ["w1"],
    },
]
CHANNEL_RULES = [
    {"channel": "extra", "match_column": "source_type", "match_value": "blog"},
    {"channel": "never", "match_column": "topics", "match_value": "7"},
    {"channel": "news", "match_column": "domain", "match_value": 'q"uote,d.example'},
    {"channel": "video", "match_column": "domain", "match_value": ""},
]
DOMAINS = ["chirvel.example"] * 4 + [
    "vajadi-markets.example",
    None,
    "",
    " lead.example",
    'q"uote,d.example',
    "two\nlines",
]
SOURCE_TYPES = ["social", "news", "news", "blog", None, "", "News"]
KEYWORDS = [
    "${x}",
    "it's",
    "a\\b",
    "",
    None,
    "7",
    "\U0001f680",
    "￮",
    "#SNORFL ",
    "ｓｎｏｒｆｌ",
    "w1",
    "w2",
    "w3",
]
# Bursts span the cutoff, both batch boundaries and the end of daylight saving time.
BURST_START_TIMES = [
    datetime(2023, 10, 16, 20),
    datetime(2023, 10, 23, 16),
    datetime(2023, 10, 28, 20),
    datetime(2023, 10, 30, 16),
]
TIMESTAMP_STRINGS = [
    "2023-10-18T00:00:00.000Z",
    "2023-10-18 00:00:00",
    "2023-10-18T02:00:00+02:00",
    "2023-10-17T23:45:00-00:30",
    "2023-10-18T00:07:00.123456",
    "2023-10-29T02:30:00",
    "2023-11-20T12:00:00Z",
    "2023-02-30T00:00:00",
    "2023-10-18T24:00:00",
    "2023-10-18T00:00:60",
    "2023-10-18T00:00:00.1234567",
    "2023-10-18",
    " 2023-10-18 00:00:00",
    "2023-10-18 00:00:00\n",
    "",
    None,
]


def _generate_score(rng: random.Random, lower_bound: int = 0) -> float | None:
    """Return a multiple of 1/64, so that sums are exact in any order, or occasionally an edge-case value."""
    return (
        rng.choice([None, NAN, INF, -INF, 0.0, 2.5])
        if rng.random() < 0.03
        else rng.randint(64 * lower_bound, 64) / 64
    )


def _generate_posts(rng: random.Random) -> list[dict]:
    posts = []
    for _ in range(1500):
        event_time = rng.choice(BURST_START_TIMES) + timedelta(
            minutes=5 * rng.randrange(200), microseconds=rng.choice([0, 0, 1, -1])
        )
        post = {
            "post_id": rng.choice([1, rng.randrange(1200), rng.randrange(1200)]),
            "__time": event_time,
            "ingested_at": event_time
            + timedelta(minutes=rng.choice([0, 0, 1, 5, 10, 20, 65, -900, 11000])),
            "domain": rng.choice(DOMAINS),
            "source_type": rng.choice(SOURCE_TYPES),
            "topics": rng.choice(
                [
                    ["7"],
                    ["8", "8"],
                    ["9", None],
                    ["8", "51726"],
                    ["07"],
                    ["w1"],
                    [None],
                    [],
                    None,
                ]
            ),
            "top_keywords": (
                None
                if rng.random() < 0.1
                else rng.choices(KEYWORDS, k=rng.randrange(4))
            ),
            "sentiment": _generate_score(rng, -1),
        }
        posts.append(post | {name: _generate_score(rng) for name in EMOTION_SCORES})
    base_post = posts[0] | {
        "__time": datetime(2023, 10, 25),
        "ingested_at": datetime(2023, 10, 25),
    }
    long_keyword_lists = [
        [f"s{n}" for n in range(start, start + length)]
        for start, length in [(0, 90), (60, 40), (60, 40), (85, 150)]
    ]
    keyword_lists = [
        *long_keyword_lists,
        ["s1", "s2"],
        ["s1", "s200"],
        ["s95", "s230"],
        ["s61", "s86"],
    ]
    return (
        posts
        + posts[:40]
        + [
            base_post | {"post_id": 5000 + n, "top_keywords": keywords}
            for n, keywords in enumerate(keyword_lists)
        ]
    )


def _generate_prices(rng: random.Random) -> list[dict]:
    prices = []
    for _ in range(900):
        token = rng.choice(
            ["shared", "shared", "flat", "wubbq-pup", "Shared", "", None]
        )
        value = 3.0 if token == "flat" else rng.uniform(1, 2)
        event_time = rng.choice(BURST_START_TIMES) + timedelta(
            minutes=5 * rng.randrange(200)
        )
        prices.append(
            {
                "__time": event_time,
                "token": token,
                "value": rng.choice([value] * 30 + [None, NAN, INF, 0.0, -1.0]),
            }
        )
    return prices + prices[:30]


def _generate_rollup_row(rng: random.Random) -> dict:
    row = {
        "__time": rng.choice(TIMESTAMP_STRINGS),
        "volume": rng.choice([1, 2, 3, 8, 0, -2, None]),
        "domain": rng.choice(DOMAINS),
        "source_type": rng.choice(SOURCE_TYPES),
        "sentiment": _generate_score(rng, -1),
    }
    return row | {name: _generate_score(rng) for name in EMOTION_SUMS}


def _generate_saved_rollups(rng: random.Random) -> list[dict]:
    rows = [
        _generate_rollup_row(rng)
        | {"asset": rng.choice([SPECIAL_CHARS_ASSET, "1e3", "_hidden", ""])}
        for _ in range(300)
    ]
    single_row = {
        "asset": "single",
        "__time": TIMESTAMP_STRINGS[0],
        "volume": 1,
        "domain": "chirvel.example",
    }
    return [*rows, *rows[:20], single_row, {"asset": "unreadable", "__time": "soon"}]


def _generate_responses(rng: random.Random) -> list[dict]:
    def generate_record() -> dict:
        return {
            name: "NaN" if value in (NAN, INF, -INF) else value
            for name, value in _generate_rollup_row(rng).items()
        }

    mistyped_record = {
        "__time": 5,
        "volume": 3.0,
        "domain": 7,
        "source_type": {"a": 1},
        "sentiment": "0.5",
        "sum_emotion_joy": True,
    }
    record_lists = [[generate_record() for _ in range(15)] for _ in range(12)] + [
        [mistyped_record, 5, None, [generate_record()], {}, {"volume": "3"}]
    ]
    bodies = [json.dumps({"data": records, "columns": []}) for records in record_lists]
    bodies += [
        bodies[0] + " x",
        bodies[0] * 2,
        f"[{bodies[0]}]",
        bodies[0][:-1],
        f"\n {bodies[0]} \n",
        "",
        "null",
    ]
    bodies += [
        bodies[0] + ",{}] trailing junk",
        json.dumps(
            {"columns": [], "data": [json.dumps(generate_record()), generate_record()]}
        ),
    ]
    bodies += [
        json.dumps(
            {
                "columns": [],
                "data": [
                    _generate_rollup_row(rng) | {"sentiment": NAN, "domain": -INF}
                ],
            }
        )
    ]
    bodies += [
        json.dumps({"columns": {}, "data": record_lists[0]}),
        json.dumps({"columns": [], "data": record_lists[0][0]}),
    ]
    return [
        {
            "response_id": -n,
            "asset": SPECIAL_CHARS_ASSET,
            "fetched_at": rng.choice(BURST_START_TIMES) + timedelta(hours=8),
            "status_code": 200,
        }
        | {"body": body}
        for n, body in enumerate(bodies, 1)
    ]


def _generate_rollup_files() -> list[dict]:
    timestamp = TIMESTAMP_STRINGS[2]
    lines = [
        'sentiment,"domain",unknown,volume,__time',
        f'0.5,"a,""b""",x,3.0,{timestamp}',
        f'1e-2,"",,007,"{timestamp}"',
        f'1d,in"ner ,x,1,{timestamp}',
        f"1e999,a,x,999999999999999,{timestamp}",
        f"inf,a,x,1,{timestamp}",
        f"0.5,a,x,1234567890123456,{timestamp}",
        f"0.5,a,x,3.00,{timestamp}",
        f"0.5,a,x,-1,{timestamp}",
        f'0.5,"unclosed,x,1,{timestamp}',
        f"0.5,a,x,1,{timestamp},",
        "",
        f"0.5,a,x,1,{timestamp}",
    ]
    csv_by_path = {
        "odd/a.b.csv": "\r\n".join(lines),
        "bare.csv": "\n".join(lines),
        "odd/x.CSV": "\n".join(lines),
        "odd/y.csv": "\n\n",
    }
    return [{"file_path": path, "csv_text": text} for path, text in csv_by_path.items()]


def _generate_feature_files() -> list[dict]:
    lines = [
        "unknown,total_volume,__time,news_sentiment",
        f"x,1,{TIMESTAMP_STRINGS[0]},0.5",
        f'x,"2.0",{TIMESTAMP_STRINGS[2]},inf',
        f"x,,{TIMESTAMP_STRINGS[3]},1e-05",
        f"x,1,{TIMESTAMP_STRINGS[4]},0",
        f"x,1,{TIMESTAMP_STRINGS[7]},0",
        "x,1",
    ]
    files = [
        ("a/1e3.csv", "\r\n".join(lines)),
        ("a/1e3.csv", lines[0]),
        ("single.csv", None),
        ("no.csv", "\n".join(lines)),
    ]
    return [
        {"file_id": -n, "file_path": path, "csv_text": text}
        for n, (path, text) in enumerate(files, 1)
    ]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(7)
    records_by_table = {
        "posts": _generate_posts(rng),
        "prices": _generate_prices(rng),
        "asset_rules": ASSET_RULES,
        "channel_rules": CHANNEL_RULES,
        "saved_rollups": _generate_saved_rollups(rng),
        "query_responses": _generate_responses(rng),
        "rollup_files": _generate_rollup_files(),
        "legacy_rollups": _generate_saved_rollups(rng),
        "feature_files": _generate_feature_files(),
    }
    for name, records in records_by_table.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables(
                [source_table, pa.Table.from_pylist(records, source_table.schema)]
            ),
            target_dir / f"{name}.parquet",
        )
