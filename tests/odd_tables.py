"""Small test tables of edge-case values. All names, tickets and CSV lines are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
NAMES = [
    None,
    "",
    ",",
    "Solo",
    " Ash, A",
    "ash, B",
    "Ash , C",
    "Ash, D, E",
    'O"Ash, F',
    "Zoë, G",
    "Zoe\N{COMBINING DIAERESIS}, H",
    "\N{GOTHIC LETTER AHSA}, I",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}, J",
    "${env:HOME}, K",
    "It's\\, L",
]
TICKETS = [
    None,
    "",
    " ",
    "0",
    "-0",
    "-5",
    "1000",
    "77.",
    ".5",
    "+2.5e3",
    "1e999",
    "12D",
    "0x1F",
    "NaN",
    "Infinity",
    "B/7 250",
    "XY/Z 2. 4500",
    "K.k.M. 12",
    "7 A B 9",
    "A\t9",
    "A\N{NO-BREAK SPACE}8",
    "A\N{EM SPACE}7",
    "9\n",
    "\N{KELVIN SIGN}x 3",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "1_000",
    "OPEN",
]
CABINS = [
    None,
    None,
    "",
    " ",
    " C1",
    "c2",
    "C1 C3 C5",
    "U1",
    "u1",
    "`1",
    ".1",
    "\N{GOTHIC LETTER AHSA}1",
]
CATEGORIES = [None, "", "a", "A", "a ", "b.c", "`d`", "é", "'e'", "${f}"]
SCORES = [*MISSING_VALUES, 0.0, -0.0, 0.45, 0.5, 1.0, 0.25, 0.25, -3.0, 7.0]

MANIFEST_FILES = {
    "train/a.csv": [
        "Name,PassengerId,Survived,Age,Pclass\r",
        '"Ash, A ""B""",1,1,3.5,1\r',
        "",
        "\r",
        " Pad ,2,0, 7 ,+2",
        'NA,3,"NA",1e1',
        '"NULL",4',
        '"",5,,,',
        "Cut,6,1,.5,2,",
        '"Open,7,1,2,3',
        '"a"b,8,1,2,3',
        'a"b,9,1,2,3',
        "NoId,,1,2,3",
        "x,10,1,41d,3",
        "x,11,1,2,2.0",
        "x,12,1,inf,3",
        "x,13,1, ,3",
        "x,14,1,2,99999999999",
        "Name,PassengerId,Survived,Age,Pclass",
        'x,"15","1","2","3"',
        "x,15,1,2,3",
        "x,15,1,2,3",
        '"""",16',
        "x,17,1, NA,3",
        "x,18,1,1e999,3",
        "x\ry,19",
        ",,,,",
    ],
    "score/b.csv": [
        "PassengerId,Cabin,Extra",
        "20,C1,ignored",
        "21,n/a",
        "22,None,x,y",
    ],
    "score/only_header.csv": ["PassengerId"],
}


def write_edge_case_tables(output_dir: Path, like: str) -> None:
    """Write each table as two Parquet files, using the schema of the same table in the `like` directory."""
    rng = random.Random(7)
    tables = {
        "passengers_train": [
            _add_survival_label(rng, _make_passenger(rng, i)) for i in range(-300, 300)
        ],
        "passengers_score": [_make_passenger(rng, i) for i in range(280, 380)]
        + [
            {
                "passenger_id": 999,
                "full_name": "New, N",
                "ticket": "NEW 1",
                "cabin": "Z9",
            }
        ],
        "passenger_feed": _make_feed_events(rng),
        "passenger_csv_lines": _make_numbered_lines(MANIFEST_FILES),
        "digit_csv_lines": _make_numbered_lines({"digits/a.csv": _make_pixel_lines()}),
        "bookings_train": [_make_booking(rng, i) for i in range(250)],
        "bookings_score": [
            _make_booking(rng, i) | {"refund": 1.0, "remark": "new", "port": "new"}
            for i in range(40)
        ],
        "fold_scores": _make_fold_scores(rng),
        "search_fits": _make_search_fits(rng),
        "digit_images": _make_images(rng),
        "digit_logits": _make_logits(rng),
    }
    for name, rows in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                pa.Table.from_pylist(rows[part::2], schema),
                output_dir / f"{name}.parquet/{part}.parquet",
            )


def _make_passenger(rng: random.Random, passenger_id: int) -> dict:
    return {
        "passenger_id": passenger_id,
        "pclass": rng.choice([1, 2, 3, None]),
        "full_name": "Hot, X" if passenger_id % 3 == 0 else rng.choice(NAMES),
        "sex": rng.choice(["male", "male", "female", "Male", "male ", None]),
        "age": rng.choice([*MISSING_VALUES, *(rng.uniform(0, 80) for _ in range(6))]),
        "sibsp": rng.choice([0, 1, None]),
        "parch": 0,
        "ticket": rng.choice(TICKETS),
        "fare": rng.choice([*MISSING_VALUES, 0.0, -0.0, 7.25, rng.uniform(0, 500)]),
        "cabin": rng.choice(CABINS),
        "embarked": rng.choice(["R", "r", "H", "", None]),
    }


def _add_survival_label(rng: random.Random, passenger: dict) -> dict:
    """Add a `survived` label that is learnable from sex and class and is occasionally null."""
    survival_probability = (
        1.1 - 0.55 * (passenger["sex"] == "male") - 0.15 * (passenger["pclass"] or 2)
    )
    return passenger | {
        "survived": (
            None if rng.random() < 0.1 else int(rng.random() < survival_probability)
        )
    }


def _make_feed_events(rng: random.Random) -> list[dict]:
    start = datetime(2025, 3, 1, 23, 59, 59)
    events = [
        _make_passenger(rng, rng.randrange(340, 440))
        | {
            "event_id": event_id,
            "recorded_at": rng.choice(
                [None, start, start + timedelta(seconds=1), start + timedelta(days=3)]
            ),
            "received_at": start + timedelta(days=rng.randrange(9)),
        }
        for event_id in range(150)
    ]
    return events + events[::7]


def _make_numbered_lines(files: dict[str, list[str]]) -> list[dict]:
    numbered_lines = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line_text": text}
        for line_id, (name, line_no, text) in enumerate(numbered_lines)
    ]


def _make_pixel_lines() -> list[str]:
    prefixes = [
        "1,0",
        "9,255",
        " 3 , 007 ",
        "09,199",
        "10,0",
        "-1,0",
        "1,256",
        "1,+1",
        "1,1.0",
        "1,",
        "1, ",
        "1,1 1",
        "1,\t1",
        "1,0,0",
        "1",
        "1,99999999999999999999",
        "1,\N{ARABIC-INDIC DIGIT THREE}",
    ]
    lines = [prefix + ",0" * 783 for prefix in prefixes]
    return [lines[0], *lines, "", "\r", lines[1] + "\r", lines[1] + "\r\r", lines[1]]


def _make_booking(rng: random.Random, booking_id: int) -> dict:
    fare, bags = rng.uniform(5, 500), rng.randrange(4)
    return {
        "booking_id": booking_id,
        "age": rng.choice([*MISSING_VALUES, *(rng.uniform(0, 80) for _ in range(12))]),
        "fare": fare,
        "fare_billed": rng.choice([None, 2 * fare, 2 * fare]),
        "deposit": -fare / 10,
        "party_size": bags + rng.randrange(4),
        "bags": bags,
        "bag_kg": rng.choice([0.0, -0.0, 1.0]),
        "bag_fee": 0.1 if booking_id % 2 else rng.random(),
        "nights": booking_id if booking_id % 2 else None,
        "meal_count": None if booking_id % 2 else booking_id % 11,
        "berth_level": 3 if booking_id == 0 else None,
        "berth_depth": booking_id % 99,
        "stair_metres": 1e6 + rng.random(),
        "booked_day": booking_id % 100,
        "tax_rate": rng.choice([0.19, 0.2]),
        "has_pet": int(booking_id == 5),
        "levy": rng.choice([0.1, None]),
        "upgrade_bid": rng.choice([None, None, None, rng.random()]),
        "refund": rng.choice(MISSING_VALUES),
        "port": rng.choice(CATEGORIES),
        "meal_plan": rng.choice([None, "only"]),
        "agency": rng.choice(["", "", "x", None]),
        "sitting": ["late", "early"][booking_id % 2],
        "survived": rng.choice([int(fare > 200), int(fare > 200), 0, 1, None]),
    }


def _make_fold_scores(rng: random.Random) -> list[dict]:
    outcomes_by_run = {1: [0, 1], 2: [0, 1, 2, None], 3: [0], 4: [1], 5: [None]}
    rows = [
        {
            "run_id": run_id,
            "fold": rng.randint(1, 4),
            "side": rng.choice(["train", "valid"]),
            "sample_id": sample_id,
            "outcome": rng.choice(outcomes),
            "score": rng.random() if run_id == 1 else rng.choice(SCORES),
        }
        for run_id, outcomes in outcomes_by_run.items()
        for sample_id in range(600 if run_id == 1 else 60)
    ]
    return rows + rows[::9]


def _make_search_fits(rng: random.Random) -> list[dict]:
    scores = [0.1, 0.2, 0.3, 0.3 + 1e-10, 0.3 + 1e-7] * 6 + MISSING_VALUES
    rows = [
        {
            "search_id": search_id,
            "candidate_no": candidate_no,
            "fold": fold,
            "model_name": "forest",
            "params": rng.choice(
                ['{"a": 1, "b": "x,\\"y"}', ' {"c": null} ', "NaN", '{\n"d": 2}', "\\"]
                * 3
                + [""]
            ),
            "train_score": rng.choice(scores),
            "test_score": None if search_id == 3 else rng.choice(scores),
            "fit_seconds": rng.choice(scores),
            "score_seconds": rng.choice([*MISSING_VALUES, 1.0]),
        }
        for search_id, num_candidates in ((1, 80), (2, 3), (3, 2))
        for candidate_no in range(1, num_candidates + 1)
        for fold in rng.choice([(1, 2, 3), (1, 2, 3), (2, 10), (1,)])
    ]
    return rows + rows[::5]


def _make_images(rng: random.Random) -> list[dict]:
    labels = [i % 4 for i in range(24)]
    valid_images = [
        (d, [0, 7, 85 * d, rng.randrange(3), *rng.choices(range(256), k=780)])
        for d in labels
    ]
    invalid_images = [
        (None, [1] * 784),
        (10, [1] * 784),
        (1, None),
        (1, []),
        (1, [1] * 783),
        (1, [None] + [1] * 783),
    ]
    return [
        {"image_id": i, "digit": d, "pixels": pixels}
        for i, (d, pixels) in enumerate(valid_images + invalid_images)
    ]


def _make_logits(rng: random.Random) -> list[dict]:
    vectors = [
        None,
        [],
        [1.0] * 9,
        [0.0] * 10,
        [0.0, 5e3, 5e3] + [-5e3] * 7,
        *([missing] + [1.0] * 9 for missing in MISSING_VALUES),
    ]
    vectors += [[rng.gauss(0, 3) for _ in range(10)] for _ in range(20)]
    return [
        {
            "sample_id": sample_id,
            "epoch_no": epoch,
            "digit": rng.choice(digits),
            "logits": vector,
        }
        for epoch, digits in ((1, [0, 1, 2, 9]), (2, [None, -1, 10, 1]), (3, [None]))
        for sample_id, vector in enumerate(vectors)
    ]
