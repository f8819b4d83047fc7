"""Generate a small export directory of edge-case values.

All data here is synthetic, including the deliberately corrupted text.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
TIME = pa.timestamp("us")
VIEW_COLUMNS = ("timestamp", "user_id", "platform", "course_id", "chapter_id")
MEMBER_STRING_COLUMNS = (
    "user_id",
    "age",
    "created_date",
    "updated_date",
    "salary",
    "last_login",
)
SETTING_STRING_COLUMNS = (
    "user_id",
    "updated_date",
    "plan_name",
    "newsletter",
    "playback_speed",
)
SCHEMAS = {
    "raw_views": {
        **dict.fromkeys(VIEW_COLUMNS, TEXT),
        "file_id": LONG,
        "landed_at": TIME,
    },
    "view_deliveries": {
        **dict.fromkeys(VIEW_COLUMNS, TEXT),
        "file_id": LONG,
        "landed_at": TIME,
    },
    "view_files": {"file_id": LONG, "file_name": TEXT, "body": TEXT, "landed_at": TIME},
    "app_messages": {"line_id": LONG, "payload": TEXT, "landed_at": TIME},
    "player_views": {
        "report_id": LONG,
        **dict(zip(VIEW_COLUMNS, (TIME, TEXT, TEXT, LONG, LONG))),
        "seconds_watched": INT,
        "device": pa.struct({"device_id": TEXT, "model": TEXT}),
        "captions": pa.list_(TEXT),
        "landed_at": TIME,
    },
    "raw_members": {
        "record_id": LONG,
        **dict.fromkeys((*MEMBER_STRING_COLUMNS, "plan_name", "time_zone"), TEXT),
        "landed_at": TIME,
    },
    "raw_member_settings": {
        "record_id": LONG,
        **dict.fromkeys(SETTING_STRING_COLUMNS, TEXT),
        "landed_at": TIME,
    },
    "courses": {
        "course_id": LONG,
        "title": TEXT,
        "category": TEXT,
        "released_on": pa.date32(),
        "summary": TEXT,
    },
    "chapters": {
        "course_id": LONG,
        "chapter_id": LONG,
        "title": TEXT,
        "duration_seconds": INT,
    },
}

EDGE_CASE_USERS = [
    None,
    "",
    " ",
    "ann",
    "Ann",
    "ann ",
    'a"b',
    "a,b",
    "a\nb",
    "a\r\nb",
    "a\\",
    "#a",
]
UNICODE_USERS = [
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
]
USERS = [*EDGE_CASE_USERS, *UNICODE_USERS, "x" * 3000, *["kiosk"] * 9]
PLATFORMS = [
    None,
    "",
    "  ",
    "Web",
    " web",
    "tv, stick",
    "TÉLÉ",
    *["web", "ios", "tv"] * 3,
]
EDGE_CASE_IDS = [
    None,
    "",
    "x",
    "1e2",
    "-1",
    ".5",
    "2147483648",
    "2147483647",
    "１",
    "12,5",
    "9",
]
IDS = [*EDGE_CASE_IDS, "01", " 2 ", "+3", "2.9", *["1", "2", "3"] * 6]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "12:30:00",
    "86400",
    "1746712206",
    "08/05/2025 15:34",
    "2025-02-30 10:00:00",
    "2025-05-10 24:00:00",
    "2025-05-10",
    "2025-05",
    " 2025-05-10 12:00:00\t",
    "2025-05-10T17:30:00+05:30",
    "2025-05-10T09:00:00-03:00",
    "2025-05-10T11:59:59.9999999Z",
    "2025-03-09 16:30:00",
    "1969-12-31 23:45:00",
    "1970-01-01 00:14:59",
    "1500-01-01 00:00:00",
    "2036-02-07 06:28:16",
]
DATES = [
    None,
    "",
    "then",
    "2025",
    "2025-05",
    " 2025-05-10",
    "2025-05-11 23:00:00",
    "2025-05-20",
]
NUMBERS = [
    None,
    "",
    "1.005",
    "-1.005",
    "5.2e4",
    "99999999.995",
    "$5",
    "1.5f",
    "１",
    " 7 ",
    ".5",
]
PLANS = [None, "", "trial", "annual", "gift, 3 months"]
EDGE_CASE_TIME_ZONES = ["asia/tokyo", "Ocean/Kelmar", "EST", "+02:00"]
TIME_ZONES = [None, "", "America/New_York", "Asia/Kathmandu", *EDGE_CASE_TIME_ZONES]
LANDING_TIMES = [
    datetime(2025, 4, 30, 23, 59, 59),
    datetime(2025, 5, 11, 1),
    datetime(2025, 5, 13, 12),
    datetime(2025, 5, 15),
    datetime(2025, 5, 21, 23, 59, 59, 999999),
    datetime(2025, 5, 22),
]
HEADER = ",".join(VIEW_COLUMNS)
FILE_CONTENTS = {
    "plain.csv": f"{HEADER}\n2025-05-10 08:00:00,ann,web,1,2\n2025-05-10 08:00:00,ann,web,01,2\n",
    "marked.csv": f'\N{BOM}{HEADER}\r\n\r\n   \r\n"2025-05-10","","tv, stick"," 2 ",3\r\n,,,,',
    "late [1].csv": f"\N{BOM}\n  \n{HEADER}\nx\n{HEADER}\n1,2,3,4,5,6,7\n",
    "swapped.csv": "user_id,timestamp,platform,chapter_id,course_id\nbo,2025-05-10,tv,1,2\n",
    "loud.csv": ' TIMESTAMP ,"User_ID", PLATFORM, COURSE_ID, CHAPTER_ID\n2025-05-10, bo ,tv,1,2',
    "wider.csv": f'"a,b",{HEADER},referrer,user_id\nx,2025-05-10,cy,tv,1,2,mail,other\nx,2025\n',
    "short.csv": "timestamp,user_id\n2025-05-10,di,tv,1,2\n",
    "anonymous.csv": "timestamp,platform\n2025-05-10,tv\n",
    "headless.csv.gz": "2025-05-10,ed,tv,1,2\n2025-05-11,ed,tv,1,2\n",
    "ragged.csv": f'{HEADER}\n2025-05-10,"fy\rweb",tv\n2025,g\ra\n\t\n2025,wide{",x" * 21_000}\n',
    "bare.csv": HEADER,
    "blank.csv": "\N{BOM} \r\n\n",
    "empty.csv": "",
    "_part=1.csv": f"{HEADER}\n2025-05-10,hidden,tv,1,2\n",
    ".part.csv": f"{HEADER}\n2025-05-10,hidden,tv,1\n",
}
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "  ",
    "{}",
    "[]",
    "null",
    "7",
    '"text"',
    '[{"user_id":"listed"}]',
    '{"user_id":"cut","course_id":1',
    '{"user_id":"trailing"} junk',
    '{"user_id":"twice"}{"user_id":"twice"}',
    '{"user_id":"twice"},{"user_id":"twice"}',
    "{'user_id':'single'}",
    '{"user_id":"zero","course_id":01}',
    '{"user_id":"comma",}',
    '{"User_ID":"cased","course_id":1e2,"chapter_id":2.90,"app":{"version":4.10}}',
    ' { "user_id" : 12.0 , "course_id" : -0.5 , "app" : null } ',
    '{"user_id":"tab\\t\\u00e9 \\"7\\", 8]","app":"4.0","extra":[1,{"user_id":"inner"}]}',
    '{"trace":"' + "\\\\n 1, " * 20000 + '","user_id":"long","course_id":1e1}',
]


def write_edge_case_exports(
    output_dir: Path, seed: int = 0, with_rows: bool = True
) -> str:
    tables = _generate_tables(random.Random(seed))
    for name, fields in SCHEMAS.items():
        rows = [dict(zip(fields, row)) for row in tables[name]] if with_rows else []
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_row(*pools: list) -> tuple:
        return tuple(rng.choice(pool) for pool in pools)

    # Use 15-minute steps around a Sunday midnight so that gaps of exactly 30 minutes occur.
    timestamps = [
        datetime(2025, 5, 11, 10) + timedelta(minutes=15 * step) for step in range(80)
    ]
    timestamps += [
        datetime(2025, 4, 1, 9) + timedelta(days=3 * step) for step in range(18)
    ]
    view_pools = (
        [*EDGE_CASE_TIMESTAMPS, *map(str, timestamps)],
        USERS,
        PLATFORMS,
        IDS,
        IDS,
    )

    views = [
        sample_row(*view_pools, [-1, 1, 2, 3, 2**40], LANDING_TIMES) for _ in range(700)
    ]
    views += [
        (*row[:5], *sample_row([4, 5], LANDING_TIMES[3:])) for row in views[:200]
    ] + views[:30]
    resent = [row[:5] for row in views[:4]]
    for file_id, content in {
        6: resent,
        7: resent[::-1],
        8: resent * 2,
        9: resent,
    }.items():
        views += [
            (*row, file_id, LANDING_TIMES[-1 if file_id < 9 else 0]) for row in content
        ]

    # One file is redelivered unchanged. Another is corrected without changing size, then reverted.
    redelivered = [
        (*row, 10, landed_at) for landed_at in LANDING_TIMES[::2] for row in resent
    ]
    for user, landed_at in zip(
        ("ab", "ba", "ab"), (LANDING_TIMES[0], *LANDING_TIMES[4:])
    ):
        redelivered.append(("2025-05-10", user, None, "1", "1", 11, landed_at))

    device_ids = [None, ""] * 40 + [f"d{i}" for i in range(400)]
    devices = [None] * 40 + [
        {"device_id": device_id, "model": None} for device_id in device_ids
    ]
    long_ids = [None, 1, 2, 3, 2**40, 2**41]
    report_pools = (
        [None, *timestamps[:4]],
        USERS,
        PLATFORMS[:4],
        long_ids,
        long_ids[:3],
    )
    extra_pools = (
        [None, -5, 30, 2**31 - 1],
        devices,
        [None, [], [None], ["en", None, "en"]],
        LANDING_TIMES,
    )
    reports = [(i, *sample_row(*report_pools, *extra_pools)) for i in range(90)]
    reports += [
        (100 + row[0], *row[1:6], *sample_row(*extra_pools)) for row in reports[:30]
    ] + reports[:5]

    payloads = EDGE_CASE_PAYLOADS + [
        json.dumps(dict(zip(VIEW_COLUMNS, row))) for row in views[:60]
    ]
    member_pools = (
        USERS,
        IDS,
        DATES,
        DATES,
        NUMBERS,
        EDGE_CASE_TIMESTAMPS,
        PLANS,
        TIME_ZONES,
        LANDING_TIMES,
    )
    setting_pools = (
        [*USERS[:8], "new"],
        DATES,
        PLANS,
        [None, "", " T ", "no", "on"],
        NUMBERS,
        LANDING_TIMES,
    )
    return {
        "raw_views": views,
        "view_deliveries": views + redelivered,
        "view_files": [
            (i, *file, LANDING_TIMES[0]) for i, file in enumerate(FILE_CONTENTS.items())
        ],
        "app_messages": [
            (i, payload, LANDING_TIMES[0]) for i, payload in enumerate(payloads)
        ],
        "player_views": reports,
        "raw_members": [(i - 3, *sample_row(*member_pools)) for i in range(110)],
        "raw_member_settings": [(i, *sample_row(*setting_pools)) for i in range(25)],
        "courses": [
            (1, 'Say "when"', "art", date(2024, 1, 1), "two\nlines, and a \\"),
            (2, "", "", None, None),
            (3, "Three", None, None, ""),
            (4, "No chapters", "art", date(2026, 1, 1), None),
            (2**40, "Draft", "craft", None, None),
        ],
        "chapters": [
            (1, 1, "One", 60),
            (1, 2, None, None),
            (1, 3, "", -1),
            (2, -1, "Preface", 10),
            (2, 3, "After a gap", 10),
            (3, 7, "Never viewed", 10),
            (9, 1, "Of no course", 10),
            (2**40, 1, "Draft", 5),
        ],
    }
