"""Edge-case test tables. All records, including malformed CSV lines and request bodies, are synthetic."""

import math
import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import HEADER, body, impression, request

# Covers New York's daylight saving time gap and overlap, plus week and year boundaries.
EDGE_CASE_TIMESTAMPS = [
    datetime(2026, 3, 8, 2, 30),
    datetime(2025, 11, 2, 1, 30),
    datetime(2026, 3, 8, 23, 59, 59, 999_999),
    datetime(2026, 3, 9),
    datetime(2025, 12, 31, 23, 59),
    datetime(2026, 1, 1),
    datetime(2026, 3, 16, 6),
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "null",
    "a,b",
    'say "hi"',
    "back\\slash",
    "two\r\nlines\n",
    "é",
    "e\u0301",
    "～",
    "🧳",
]
VALUES_BY_COLUMN = {
    "device_type": ["ios", "mid_android", "flagship_android", "low_end_android"] * 3
    + ["IOS", "", None],
    "os_version": ["v10", "v13"] * 6 + ["x" * 3000, "${env:HOME}'", None],
    "region": ["north", "west"] * 8 + EDGE_CASE_STRINGS,
    "ad_category": ["gaming", "news", "travel"] * 8 + EDGE_CASE_STRINGS,
    "content_type": ["lockscreen", "video", "video\t", None],
    "hour_of_day": [*range(24), 24, -1, None],
    "day_of_week": [*range(7)] * 3 + [7, -1, 2**31 - 1, None],
    "historical_ctr": [step / 50 for step in range(30)]
    + [-0.0, 1.0, 1.000001, -1e-9, math.nan, math.inf, None],
    "session_length_sec": [2.0**power for power in range(-3, 15)]
    + [-0.5, -1, -9, 5000, math.inf, math.nan, None],
    "clicked": [0, 0, 0, 1] * 6 + [2, -1, None],
}


def write_edge_case_tables(output_dir: Path, model_dir: str) -> None:
    """Write the edge-case tables to ``output_dir`` with rows in random order."""
    rng = random.Random(5)
    records_by_table = {
        "impressions": _generate_impressions(rng),
        "impression_lines": _generate_file_lines(),
        "score_requests": _generate_requests(rng),
        "scored_labels": _generate_scored_labels(rng),
    }
    for records in records_by_table.values():
        rng.shuffle(records)
    write_data_folder(output_dir, model_dir, records_by_table)


def write_data_folder(
    output_dir: Path, model_dir: str, records_by_table: dict[str, list[dict]]
) -> None:
    """Write the four log tables (empty if omitted) and copy the saved models to ``output_dir``."""
    for name in ("impressions", "impression_lines", "score_requests", "scored_labels"):
        schema = pq.read_schema(f"{model_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    for name in ("model_inputs", "saved_trees", "saved_network", "saved_centers"):
        shutil.copyfile(f"{model_dir}/{name}.parquet", output_dir / f"{name}.parquet")


def _generate_impressions(rng: random.Random) -> list[dict]:
    rows = []
    for base_id in range(-20, 400):
        for received_at in rng.sample(
            EDGE_CASE_TIMESTAMPS, rng.choice([1, 1, 1, 2, 3])
        ):
            delay_sec = rng.choice([None, -5, 0, 3600, 3601, 86_400])
            row = impression(
                base_id * rng.choice([1] * 200 + [2**40]),
                user_id=rng.choice([2**40] * 20 + [None, -3, *range(40)]),
                received_at=received_at,
                shown_at=(
                    None
                    if delay_sec is None
                    else received_at - timedelta(seconds=delay_sec)
                ),
                **{
                    column: rng.choice(values)
                    for column, values in VALUES_BY_COLUMN.items()
                },
            )
            rows += [row] * rng.choice([1] * 9 + [3])
    return [
        *rows,
        impression(900, user_id=41, session_length_sec=-math.inf),
        *[impression(901, clicked=1)] * 200,
    ]


def _generate_file_lines() -> list[dict]:
    files = [
        [
            HEADER,
            "1,10,ios,v12,west,9,5,news,video,0.5,60,1",
            "1,10,ios,v12,west,9,5,news,video,0.5,60,1",
            HEADER,
            "",
            "   ",
            "\t",
            ",,,,,,,,,,,",
            '9007199254740993, 10 ,"ios","a ""b"", c",back\\,"9.0",+5,null, story ,5e-1,,0.0,surplus,"x,y"',
            '3,11,ios,"",#west,2.3e1,0,news,video,.5,Inf,1.',
            "4,guest,ios,v12,west,7pm,Sat,news,video,8%,2m10s,yes",
            "99999999999999999999,11,ios,v12,west,9.5,2147483648,news,video,NaN,1d,0x1",
            "5,12,ios",
        ],
        [
            'clicked,"note, free",ad_category,historical_ctr,User_Id,user_id,device_type,day_of_week,hour_of_day,spare',
            '0,"x, y",gaming,0.125,1,10,mid_android,6,20,',
            "1,,湖区,1,2,-2147483648,tablet,2147483647,0,",
            "1, ,news,-Inf,-2147483649,13,ios,1,1",
        ],
        [HEADER],
        ["region", "west", "\t", '""'],
    ]
    return [
        {"file_id": 2**33 * file_index - 1, "line_no": line_no, "line_text": line}
        for file_index, lines in enumerate(files)
        for line_no, line in enumerate(lines)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    numeric_field_values = [
        0,
        1,
        6,
        6.0,
        23,
        24,
        -1,
        0.5,
        1e30,
        10**25,
        True,
        False,
        "1",
        " 2.0 ",
        "1e0",
        "",
        "true",
        None,
        [1],
        {},
    ]
    bodies = [
        None,
        "",
        "null",
        "7",
        '"text"',
        "{}",
        f"[{body()}]",
        body()[:-1],
        body() + "x",
        body() + body(),
    ]
    bodies += [
        f"{body()},1",
        f" \n{body()}\t",
        body(extra={"hour_of_day": 99}),
        body().replace("region", "REGION"),
    ]
    bodies += [
        body(**{field: value})
        for field in ("region", "ad_category")
        for value in [*EDGE_CASE_STRINGS, 3, True, ["a"]]
    ]
    for field in ("hour_of_day", "day_of_week", "historical_ctr", "session_length_sec"):
        bodies += [body(**{field: value}) for value in numeric_field_values]
    return [
        request(
            request_id,
            text,
            received_at=rng.choice(EDGE_CASE_TIMESTAMPS),
            caller=rng.choice(["feed", "Feed", "", None]),
        )
        for request_id, text in enumerate(bodies)
    ]


def _generate_scored_labels(rng: random.Random) -> list[dict]:
    score_grid = [percent / 100 for percent in range(101)]
    model_specs = {
        "decision_tree": (400, [0, 0, 1], [0.0, 0.1, 0.1, 0.1, 0.5, 1.0]),
        "random_forest": (
            450,
            [0, 0, 0, 1, 1, 2, None],
            [*score_grid, None, math.nan, -0.1, 1.1],
        ),
        "neural_net": (
            400,
            [0, 1],
            [
                math.nextafter(value, toward)
                for value in score_grid
                for toward in (0, 1)
            ],
        ),
        "Never clicked": (30, [0], score_grid),
        "always clicked": (30, [1], [0.5]),
        "": (1, [1], [0.25]),
        "unusable": (5, [None], [0.5]),
    }
    rows = []
    for name, (count, labels, scores) in model_specs.items():
        for impression_id in range(count):
            row = {
                "impression_id": impression_id,
                "model_name": name,
                "scored_at": rng.choice(EDGE_CASE_TIMESTAMPS),
            }
            rows += [
                row | {"label": rng.choice(labels), "score": rng.choice(scores)}
            ] * rng.choice([1] * 9 + [4])
    return rows
