"""Small tables of edge-case rows. All values, including the malformed lines and texts, are synthetic test data."""

import math
import random
from datetime import datetime, timedelta

import numpy as np

NAN, INF = math.nan, math.inf
INVALID_POSITIONS = [
    (None, 1.0),
    (1.0, None),
    (None, None),
    (NAN, 0.0),
    (0.0, -INF),
    (3.4e38, 0.0),
    (1e9, 0.0),
    (0.0, -1e9),
]
BAD_LINES = [
    "",
    " \t",
    "x,y",
    "1",
    "1,",
    ",",
    "1,2,3",
    "nan,1",
    "1,inf",
    "1.5d,2",
    "0x1p3,1",
    '"1","2"',
    "1 2,3",
]
BAD_LINES += [
    "1e9,0",
    "0,-1e999",
    "1,2\r",
    "1,2\n3,4",
    "\N{ARABIC-INDIC DIGIT ONE},2",
    ".,1",
    "1e,1",
]
BAD_LINES += ["9" * 5000 + "x,1"]
GOOD_LINES = [
    "4.32, 4.3",
    " \t+1 ,\t-2 ",
    "1e3,-2E-2",
    "5.,.5",
    "-0.0,0",
    "0." + "3" * 60 + ",1e-999",
    "999999999.9,0",
]
TEXTS = [
    "\N{BYTE ORDER MARK}marked a",
    "a b a",
    "A  b",
    "",
    " ",
    None,
    "c\td a.",
    '"quoted" back\\slash',
    "a " * 300,
]
TEXTS += [
    "\N{LATIN SMALL LETTER E WITH ACUTE} e\N{COMBINING ACUTE ACCENT} \N{GRINNING FACE} \N{FULLWIDTH TILDE} "
]
TEXTS += [
    "a\N{NO-BREAK SPACE}b c\N{IDEOGRAPHIC SPACE}d e\N{LINE SEPARATOR}f",
    "two\nlines\r\nthree\rfour\r",
]

# With radius 1: a dense cluster of four, a point that neighbors all four, a point that neighbors only that point,
# an isolated pair and an isolated point.
SAMPLE_POSITIONS = [
    (0.1, 0.1),
    (0.2, 0.1),
    (0.1, 0.2),
    (0.2, 0.2),
    (1.0, 0.1),
    (1.9, 0.1),
    (-5, 5),
    (-5, 5.1),
    (8, -8),
]


def make_edge_case_positions(radius: float, seed: int = 0) -> list[tuple[float, float]]:
    """Generate edge-case 2D positions.

    Covers dense clusters, duplicates, a chain, a lattice spaced at exactly ``radius``, cell boundaries, signed zeros
    and distant outliers.
    """
    rng = np.random.default_rng(seed)
    cell_side = radius / (2 * math.sqrt(2))
    normalized = [
        *rng.normal(0, 1.5, (150, 2)),
        *rng.uniform(-9, 9, (80, 2)),
        *rng.normal(-6, 0.1, (70, 2)),
    ]
    normalized += (
        [(4.5, -4.5)] * 150
        + [(4.5, -3.6), (5.6, -4.5)]
        + [(20, 20)] * 3
        + [(-20, 20)] * 11
    )
    normalized += [(30 + i, j) for i in range(4) for j in range(4)] + [
        (0.45 * i - 9, 12) for i in range(40)
    ]
    positions = [(float(x * radius), float(y * radius)) for x, y in normalized]
    positions += [
        (i * cell_side, j * cell_side)
        for i in (-64, -2, -1, 1, 64)
        for j in (-65, -1, 63)
    ]
    return positions + [
        (0.0, 0.0),
        (-0.0, 0.0),
        (-0.0, -0.0),
        (9.99e8, -9.99e8),
        (9.99e8, -9.99e8),
        (-4e4, 0.5),
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2025, 3, 8, 2) + timedelta(
        hours=rng.choice([0, 1, 12, 24, 25, 36, 48, 130])
    )


def _make_pickups(rng: random.Random) -> list[tuple]:
    rows = []
    for i, position in enumerate(make_edge_case_positions(0.02) + INVALID_POSITIONS):
        event_time = _random_timestamp(rng) + timedelta(
            microseconds=rng.choice([0, 0, 1])
        )
        arrival_time = event_time + timedelta(
            seconds=rng.choice([0, 5, 5, 3600, 3600.000001, -1, 200_000])
        )
        sender = rng.choice([1, 1, 2, 3, None]), rng.choice(
            ["north", "north", "North", "north ", "", None]
        )
        rows.append(
            (
                i * 7 - 50,
                *sender,
                *position,
                None if i % 31 == 0 else event_time,
                arrival_time,
            )
        )
    return rows + rng.sample(rows, 40) + [rows[320]] * 100


def _make_point_lines(rng: random.Random) -> list[tuple]:
    files = {
        -3: [f"{x!r},{y!r}" for x, y in make_edge_case_positions(0.02, seed=1)],
        2**40: [f"{x!r},{y!r}" for x, y in make_edge_case_positions(1.0, seed=2)],
        5: GOOD_LINES,
        6: GOOD_LINES + BAD_LINES,
        7: ["\N{BYTE ORDER MARK}1,2"],
        8: ["1,1"] * 12,
    }
    lines = [
        (file_id, line_no, line)
        for file_id, texts in files.items()
        for line_no, line in enumerate(texts, start=1)
    ]
    rng.shuffle(lines)
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _make_run_requests(rng: random.Random) -> list[tuple]:
    radii = [
        None,
        "1",
        "1.0",
        "\t+1e0 ",
        ".02",
        "2e-2",
        "1e-6",
        "1e6",
        "9e-7",
        "0",
        "-1",
        "0,02",
        "nan",
        "1d",
        "",
    ]
    thresholds = [
        None,
        "3",
        " +10\t",
        "0",
        "-1",
        "999999999",
        "0000000003",
        "3.5",
        "ten",
        "",
    ]
    file_ids = [-3, 2**40, 5, 6, 8, 404, None]
    rows = [
        (
            i,
            rng.choice(file_ids),
            rng.choice(radii),
            rng.choice(thresholds),
            _random_timestamp(rng),
        )
        for i in range(200)
    ]
    return rows + rows[:9]


def _make_edits(rng: random.Random, n_points: int) -> list[tuple]:
    point_ids = [*range(0, n_points + 40, 9), *range(n_points - 10, n_points)]
    positions = make_edge_case_positions(1.0, seed=3)[:60] + INVALID_POSITIONS
    operations = ["put", "put", "put", "drop", "drop", "PUT", "checked", None]
    rows = [
        (
            i,
            rng.choice(point_ids),
            rng.choice(operations),
            *rng.choice(positions),
            _random_timestamp(rng),
            _random_timestamp(rng),
        )
        for i in range(250)
    ]
    return rows + rows[:20]


def _vectors(dims: int, stddev: float) -> list[list]:
    rng = np.random.default_rng(dims)
    clustered = (
        rng.normal(0, 5, (6, dims))[rng.integers(6, size=150)]
        + rng.normal(0, stddev, (150, dims))
    ).round(2)
    for axis in range(8):
        clustered[axis, axis] += 30
    unit_distance_vectors = [
        [50.0 + offset] + [50.0] * (dims - 1) for offset in (0, 0, 0, 1)
    ]
    invalid_vectors = [None, [], [1.0] * (dims - 1), [1.0] * (dims + 1)]
    invalid_vectors += [
        [1.0] * (dims - 1) + [value] for value in (None, NAN, INF, 1e9, 3e38)
    ]
    return (
        clustered.tolist()
        + [[0.0] * dims] * 70
        + [[-0.0] * dims]
        + unit_distance_vectors
        + [[9e8] * dims]
        + invalid_vectors
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(0)
    pickups = _make_pickups(rng)
    survey_positions = make_edge_case_positions(1.0) + INVALID_POSITIONS
    probe_positions = make_edge_case_positions(0.02, seed=4) + INVALID_POSITIONS
    reviews = [
        (
            i,
            rng.choice(pickups)[0],
            rng.choice([True, False, None]),
            _random_timestamp(rng),
        )
        for i in range(300)
    ]
    texts = TEXTS * 2 + [
        " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 30)))
        for _ in range(250)
    ]
    corpus = []
    for doc_id, text in enumerate(texts):
        event_time = _random_timestamp(rng) + timedelta(minutes=rng.choice([0, 59]))
        arrival_time = event_time + timedelta(
            seconds=rng.choice([0, 9, 3600, 3601, -1])
        )
        source = rng.choice(["news", "News", None])
        corpus.append(
            (doc_id, source, text, event_time if doc_id % 17 else None, arrival_time)
        )
    return {
        "pickups": pickups,
        "pickup_reviews": reviews
        + reviews[:10]
        + [(999, 123_456, True, _random_timestamp(rng))],
        "probe_points": [
            (i, *position, _random_timestamp(rng))
            for i, position in enumerate(probe_positions)
        ],
        "survey_points": [
            (i, *position) for i, position in enumerate(survey_positions)
        ],
        "survey_edits": _make_edits(rng, len(survey_positions)),
        "point_lines": _make_point_lines(rng),
        "run_requests": _make_run_requests(rng),
        "feature_vectors": list(enumerate(_vectors(8, 0.27))),
        "embeddings": list(enumerate(_vectors(64, 0.11))),
        "corpus_lines": corpus
        + [(-1, "silent", None, datetime(2025, 3, 20), datetime(2025, 3, 20))],
        "documents": list(enumerate(texts)),
    }
