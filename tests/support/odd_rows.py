"""Edge-case rows and skewed keys for every table. All data, including malformed text, is synthetic."""

import math
import random
from datetime import UTC, datetime
from pathlib import Path

import numpy as np

from tests.support.tables import append_rows, timestamp_at, read_rows, thumbnail_payload

MAX_INT64 = 2**63 - 1
HOT_CAMERA_ID = 9_000_000_000


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Copy the tables in ``source_dir`` to ``output_dir`` and append the edge-case rows."""
    movie_ids = (
        read_rows(source_dir, "ratings")["movie_id"].drop_null().unique().to_pylist()
    )
    rows_by_table = {
        "ratings": _make_rating_rows(movie_ids),
        "movies": [
            (-1, None, None),
            (-2, "  Ünï  CODE (1999) ", "A||B|A| A"),
            (-3, "", " "),
        ],
        "questions": _questions(),
        "question_tags": _make_question_tag_rows(),
        "csv_exports": _make_csv_export_rows(),
        "cameras": [(HOT_CAMERA_ID, None, 640, None)],
        "frames": _make_frame_rows(),
        "frame_tensors": _make_frame_tensor_rows(),
        "replies": _make_reply_rows(),
        "stop_words": [],
        "object_classes": [],
        "detector_network": [],
        "detector_weights": [],
    }
    for table_name, rows in rows_by_table.items():
        append_rows(output_dir, table_name, read_rows(source_dir, table_name))
        append_rows(output_dir, table_name, rows)


def _make_rating_rows(movie_ids: list[int]) -> list[tuple]:
    before_cutoff = datetime(2023, 1, 1, tzinfo=UTC)
    cutoff = datetime(2024, 12, 1, tzinfo=UTC)
    return [
        *[
            (MAX_INT64, movie_id, movie_id % 11 / 2, before_cutoff)
            for movie_id in movie_ids
        ],
        *[(-user, -2, user % 11 / 2, before_cutoff) for user in range(1, 2_200)],
        *[(7, -3, 1.0, before_cutoff)] * 300,
        *[(7, -3, 4.5, None), (7, -3, 2.0, cutoff), (7, -3, 3.0, cutoff)],
        *[
            (-1, -1, 0.0, None),
            (-2, -1, 0.0, None),
            (-MAX_INT64, MAX_INT64, 5.0, cutoff),
        ],
        *[
            (None, -1, 3.0, before_cutoff),
            (1, None, 3.0, before_cutoff),
            (1, -4, None, before_cutoff),
            (None, None, None, None),
        ],
    ]


def _questions() -> list[tuple]:
    texts = [
        (None, None),
        ("", ""),
        (" \t", "<p></p>\r\n"),
        (
            " A  b\n\nC  ",
            "<p>a</p><p>b</p><a\nh>c 1<2 and 3>2 <<x> <y\u2028z> <\x85> &amp;",
        ),
        (
            "Don't für\u00a0ÉTÉ e\u0301 ٣ ½ 😀 <b>",
            "aaaa aa\x0baa\x0c a_b c++ THE the\x1f😀 aa",
        ),
        ("aa Zed", "<" * 20_000 + " " * 20_000 + "Zed"),
    ]
    rows = [
        (-n, None, timestamp_at(0), None, 6, *text)
        for n, text in enumerate(texts, start=1)
    ]
    low_or_null_score_rows = [
        (-20, 1, timestamp_at(0), None, None, "aa", "aa"),
        (-21, 1, timestamp_at(0), None, 5, "aa", "aa"),
    ]
    return rows + [rows[3]] * 80 + low_or_null_score_rows * 2


def _make_question_tag_rows() -> list[tuple]:
    return [
        *[
            (-1, None),
            (-1, None),
            (-20, "aa"),
            (-21, "aa"),
            (MAX_INT64, "aa"),
            (MAX_INT64, "orphan"),
        ],
        *[
            (question_id, tag)
            for question_id in (-2, -3, -4)
            for tag in ("", "é", "\uffff", "😀")
        ]
        * 2,
        *[(-5, "aa")] * 150,
        *[(-6, "Zed")] * 8,
        *[(-6, f"rare-{i}") for i in range(60)],
        *[(-6, "aa "), (-6, "null")],
    ]


def _make_csv_export_rows() -> list[tuple]:
    ratings_csv = (
        "userId,movieId,rating,timestamp\r\n+1,-2,.5,0\r\n\r\n,,,\r\n1,2,3.,9999999999\r\n"
        '"1","","+4",1\r\n 1,2,3,4\r\n1,2,1e1,4\r\n1,2,NaN,4\r\n1,2,3,12345678901\r\n1,2,3\r\n'
        f'{MAX_INT64},2,3,4\r\n{MAX_INT64 + 1},2,3,4\r\n١,2,3,4\r\n1,2,3,4,\r\n \r\n""\r\n#1,2,3,4\r\n1.0,2,3,4'
    )
    questions_csv = (
        "Id,OwnerUserId,CreationDate,ClosedDate,Score,Title,Body\n"
        '1,NA,2024-02-29T23:59:59Z,2023-02-29T00:00:00Z,7,"a, ""b""","x\r\n\r\ny\\"\n\n'
        f',,,,,"""", {"é" * 30_000} \n2,1,,,"7\n",t,"{"a,b\n" * 9_000}"\n3,1,x,y,1,t\n'
    )
    return [
        ("ratings_odd.csv", "ratings", ratings_csv),
        ("ratings_empty.csv", "ratings", "userId,movieId,rating,timestamp"),
        (
            "movies_x.csv",
            "movies",
            "movieId,title,genres\n-1,Z,Z\n-9,b,a\n-9,b,\n-9,a,z\n,t,g\n",
        ),
        (
            "movies_y.csv",
            "movies",
            'movieId,title,genres\n-1,,\n-2,"T, ""The""",G\n-3,t\n',
        ),
        (
            "tags_odd.csv",
            "tags",
            'Id,Tag\n1,\n2,null\n2,NA\n2,"a,b"\n2,NA\n2, x \n,y\n3\n',
        ),
        ("questions_odd.csv", "questions", questions_csv),
    ]


def _make_frame_rows() -> list[tuple]:
    rng = np.random.default_rng(1)
    sizes = [(1, 1), (3, 200), (8, 8), (30, 5)]
    valid_payloads = [
        thumbnail_payload(rng.integers(0, 256, (*size, 3))) for size in sizes
    ]
    malformed_payloads = [
        None,
        b"",
        b"\xff",
        b"\xff\xd8",
        b"\xff\xd8" + bytes(30),
        valid_payloads[2][:-1],
        b"ping",
    ]
    payloads = valid_payloads * 3 + malformed_payloads
    gaps_ms = rng.choice([0, 0.001, 17, 33, 50, 99.999, 100], 700)
    gaps_ms[[200, 400, 600]] = 30_000, 30_000.001, 3_600_000
    rows = [
        (
            -n,
            HOT_CAMERA_ID,
            timestamp_at(sent_ms),
            timestamp_at(sent_ms + rng.choice([5, 5, 90, 9_000])),
            payloads[n % 19],
        )
        for n, sent_ms in enumerate(np.cumsum(gaps_ms), start=1)
    ]
    null_sent_time_rows = [
        (MAX_INT64, HOT_CAMERA_ID, None, timestamp_at(0), valid_payloads[0]),
        (MAX_INT64 - 1, -1, None, timestamp_at(0), valid_payloads[0]),
    ]
    return rows + rows[::7] + [rows[0]] * 300 + null_sent_time_rows


def _make_frame_tensor_rows() -> list[tuple]:
    anchors = [
        [0, 0, 1, 1, 0.5, 0, 0, 0],
        [math.nan, 0, 1, 1, 0.9, 0, 0, 0],
        [0, 0, 1, 1, math.nan, 0, 0, 0],
        [0, 0, 1, 1, 0.9, math.inf, 0, 0],
        [0, None, 1, 1, 0.9, 0, 0, 0],
        [0.25, 0.1, 0.75, 0.5, 0.625, -2.75, None, math.nan],
        [0, 0, 0.5, 0.5, 0.875, 0.25, 0.875, 0],
        [1, 1, 0.5, 0.5, 0.125, 0.875, 0, 0.875],
    ]
    tensor = [anchor[channel] for channel in range(8) for anchor in anchors]
    tensors = [tensor, None, [], tensor[:-1], anchors[0]]
    rows = [
        (-n, timestamp_at(0), timestamp_at(-1.5) if n % 2 else None, t)
        for n, t in enumerate(tensors, start=1)
    ]
    return (
        rows + [rows[0]] * 30 + [(-MAX_INT64, timestamp_at(0), timestamp_at(1), tensor)]
    )


def _make_reply_rows() -> list[tuple]:
    def make_message(
        box: str = "[0,0.25,1,0.5]", class_id: str = "1", confidence: str = "0.75"
    ) -> str:
        return (
            f'{{"bounding_box":{box},"class_id":{class_id},"confidence":{confidence}}}'
        )

    invalid_messages = [
        *[
            None,
            "",
            "none",
            " None",
            "null",
            "[]",
            "{}",
            make_message()[:-1],
            make_message() + " x",
        ],
        *[
            f"[{make_message()}]",
            f"{make_message()},{make_message()}",
            make_message().replace('"', "'"),
        ],
        *[
            make_message() + suffix
            for suffix in ("]", "] junk", "][", ',{"end_mark":"0"}]')
        ],
        *map(make_message, ["[0,1,2]", "[0,1,2,3,4]", "[0,1,2,null]", '[0,1,2,"3"]']),
        *[
            make_message(class_id="1.5"),
            make_message(class_id='"1"'),
            make_message(confidence='"0.5"'),
        ],
    ]
    valid_messages = [
        "None",
        make_message(),
        make_message(class_id="-7", confidence="1"),
        make_message(confidence="1e-1"),
    ]
    rng = random.Random(1)
    messages = [
        message
        for _ in range(60)
        for message in [rng.choice(valid_messages)] * rng.choice([1, 1, 2, 9])
    ]
    messages[100:100] = [make_message()] * 250
    for message in invalid_messages:
        messages.insert(rng.randrange(len(messages)), message)
    rows = [
        (
            -n,
            rng.choice([-1, -1, -n, None]),
            HOT_CAMERA_ID,
            timestamp_at(n // 3 * 250 - 250),
            message,
        )
        for n, message in enumerate(messages, start=1)
    ]
    return rows + rows[::5] + [rows[120]] * 200
