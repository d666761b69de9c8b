"""Small synthetic input tables covering edge cases: ties, duplicates, extreme values and corrupt values."""

import math
import random
from datetime import UTC, datetime, timedelta

START = datetime(2025, 3, 3, tzinfo=UTC)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)

INVALID_POSITIONS = [
    (None, 1.0),
    (1.0, None),
    (math.nan, 0.0),
    (0.0, math.inf),
    (1e30, 0.0),
    (0.0, -1.000001e9),
]

EDGE_CASE_LINES = [
    *(
        None,
        "",
        " \t\r",
        "x,y",
        "# note",
        "1;2",
        "1 2",
        '"1","2"',
        "1,",
        ",1",
        "1,2,",
        "NaN,1",
        "inf,1",
        "1_0,1",
    ),
    *(
        "2.5d,1",
        "0x1p3,1",
        "\u22121,2",
        "\uff11,2",
        "\ufeff1,2",
        "1,\u00a02",
        "1,2\n",
        "1\r,2",
        ".,1",
        "1e,1",
    ),
    *(
        "1e400,1",
        "1e400,x",
        "1000000001,0",
        "1e-400,5.",
        "+.5,-5.E0",
        " 7\t,\t8 \r",
        "3",
        "1,2,3",
        "1e10,1,1",
    ),
    *(",".join(["1"] * 600), "9" * 6_000 + "x", "0." + "0" * 900 + "1,0e99999999999"),
]

EDGE_CASE_ITEMS = [
    None,
    "",
    "07",
    "+7",
    " 7",
    "7\t",
    "7\n",
    "-0",
    "0",
    "-3",
    "\u0667",
    "seven",
    "\U0001f600",
    "9" * 19,
]


def generate_positions(rng: random.Random) -> list[tuple[float, float]]:
    """Generate a hotspot, a grid with distances of exactly 2 and 10, a line, a Gaussian cluster and outliers."""
    positions = [(rng.choice([0.0, -0.0]), rng.choice([0.0, -0.0])) for _ in range(260)]
    positions += [(-100.0 + 2 * i, 50.0 + 8 * j) for i in range(10) for j in range(5)]
    positions += [(200 + 3.3 * step, -40.0) for step in range(150)]
    positions += [
        (round(rng.gauss(40, 22), 1), round(rng.gauss(-30, 22), 1)) for _ in range(240)
    ]
    positions += [(rng.uniform(-900, 900), rng.uniform(-900, 900)) for _ in range(50)]
    positions += [(6.0, 8.0), (-10.0, 0.0), (1e9, 1e9), (1e9 - 10, 1e9), (-1e9, 3.0)]
    positions += [(500.0, 500.0)] * 5 + [(-500.0, 500.0)] * 6
    rng.shuffle(positions)
    return positions


def generate_event_time(rng: random.Random, received_at: datetime) -> datetime | None:
    """Generate an event time: usually valid, often on a delay boundary, and sometimes out of range or null."""
    delay = rng.choice(
        [0 * HOUR, HOUR, HOUR / 2] * 5 + [HOUR + TICK, -TICK, 30 * HOUR, None]
    )
    return None if delay is None else received_at - delay


def generate_arrival_times(rng: random.Random, count: int) -> list[datetime]:
    """Generate sorted timestamps on half-hour boundaries over five days, skipping the third day."""
    slots = [slot for slot in range(5 * 48) if slot // 48 != 2]
    return sorted(START + rng.choice(slots) * HOUR / 2 for _ in range(count))


def add_redeliveries(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Return the rows in order with random duplicates inserted and many copies of the first row appended."""
    delivered = []
    for row in rows:
        delivered.append(row)
        if rng.random() < 0.1:
            delivered.append(rng.choice(delivered))
    return delivered + rows[:1] * (len(rows) // 3)


def item(rng: random.Random, progress: float) -> str | None:
    """Sample a hot key, an item frequent only early or only late in the stream, an edge case or a long-tail item."""
    choices = [
        "7",
        "10" if progress < 0.2 else "2",
        rng.choice(EDGE_CASE_ITEMS),
        str(rng.randrange(10**5)),
    ]
    return rng.choices(choices, weights=[33, 8, 24, 35])[0]


def payload(
    rng: random.Random, size: int | None, progress: float
) -> list[str | None] | None:
    return None if size is None else [item(rng, progress) for _ in range(size)]


def vectors(rng: random.Random) -> list[list | None]:
    centers = [[rng.uniform(-40, 40) * axis for axis in range(1, 9)] for _ in range(12)]
    valid_vectors = [
        [round(value + rng.gauss(0, 0.9), 1) for value in rng.choice(centers)]
        for _ in range(150)
    ]
    valid_vectors += [[0.0] * 8] * 70 + [
        [0.0] * 7 + [last] for last in (1.5, 4.0, 300.0)
    ]
    return valid_vectors + [
        None,
        [],
        [1.0] * 7,
        [1.0] * 9,
        [None] + [1.0] * 7,
        [1.0] * 7 + [math.nan],
        [1e30] * 8,
    ]


def build_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    positions = generate_positions(rng) + INVALID_POSITIONS
    # Skew the ids: a third are multiples of 64. Some ids are negative.
    ids = [
        64 * i + (i % 3 and rng.randrange(64))
        for i in range(-200, len(positions) - 200)
    ]
    lines = [
        (rng.choice(["big.csv", "big.csv", "a b/\u00e9=%.csv", "007", ""]), f"{x},{y}")
        for x, y in positions
    ]
    lines += (
        [("big.csv", line) for line in EDGE_CASE_LINES]
        + [("junk.csv", "x,y")]
        + [("one.csv", "900,900")] * 3
    )
    feed_positions = rng.sample(positions, len(positions))
    log_times = generate_arrival_times(rng, 3_000)
    return {
        "planar_points": [
            (point_id, *position)
            for point_id, position in zip(ids, positions, strict=True)
        ],
        "point_lines": [(3 * i - 50, *line) for i, line in enumerate(lines)],
        "vector_points": [
            (5 * i - 99, coords) for i, coords in enumerate(vectors(rng))
        ],
        "point_feed": add_redeliveries(
            rng,
            [
                (
                    i,
                    *feed_positions[i],
                    generate_event_time(rng, received_at),
                    received_at,
                )
                for i, received_at in enumerate(
                    generate_arrival_times(rng, len(positions))
                )
            ],
        ),
        "point_edits": add_redeliveries(
            rng,
            [
                (i, rng.choice(ids[-90:] + [10**12, 10**12 + 1]), rng.random() < 0.3)
                + rng.choice(positions[-70:])
                + (START + rng.randrange(3) * HOUR,)
                for i in range(200)
            ],
        ),
        "point_reviews": [
            (i, rng.choice(ids + [1]), rng.choice([True, False, None]))
            for i in range(300)
        ],
        "item_batches": add_redeliveries(
            rng,
            [
                (2 * i, START + i * HOUR, payload(rng, size, i / 60))
                for i, size in enumerate(
                    [40, None, 0, 1] + [rng.randrange(90) for _ in range(56)]
                )
            ],
        ),
        "item_log": [
            (
                i**5 - 10**6,
                item(rng, i / 3_000),
                rng.choice(["a:1", "a:1", "A:1", "", f"b:{i % 7}"]),
            )
            + (generate_event_time(rng, received_at), received_at)
            for i, received_at in enumerate(log_times)
        ],
        "center_sets": [
            (1_000 * set_index - i, name, *position)
            for set_index, name in enumerate(["fine", "medium", "Medium"])
            for i, position in enumerate(
                [(5.0, 0.0), (0.0, -5.0), (5.0, 0.0), (9e4, 9e4)] + INVALID_POSITIONS
            )
        ]
        + [(5_000, "unusable", None, None)],
        "outlier_runs": [
            (i, *arguments)
            for i, arguments in enumerate(
                [
                    ("10", "5"),
                    ("10.0", "05"),
                    (".00000001", "1"),
                    ("999999999", "999999999"),
                    ("5.", "300"),
                ]
                + [
                    (text, "5")
                    for text in (
                        None,
                        "",
                        ".",
                        "0.0",
                        "1e1",
                        "+1",
                        " 1",
                        "1\n",
                        "1.2.5",
                        "1234567890",
                    )
                ]
                + [("10", text) for text in (None, "0", "5.0", "five", "\u0665")]
            )
        ],
        "events": [
            (
                i // 2,
                (
                    None
                    if x is None
                    else datetime(2024, 1, 1) + HOUR * (round(x) if abs(x) < 1e4 else 0)
                ),
            )
            + (None, rng.choice(["view", None]), y)
            for i, (x, y) in enumerate(positions)
        ]
        + [(1, datetime(2031, 1, 1), 4, "copy", 2.5)] * 3,
        "embeddings": list(
            enumerate(
                [
                    [rng.gauss(center, 0.01) for _ in range(64)]
                    for center in (0, 5, 1e4)
                    for _ in range(40)
                ]
                + [[1.0] * 64] * 60
                + [
                    [3e38] * 64,
                    None,
                    [],
                    [1.0] * 63,
                    [None] * 64,
                    [math.nan] * 64,
                    [-math.inf] * 64,
                ]
            )
        ),
    }
