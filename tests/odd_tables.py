"""A small synthetic cohort covering as many edge cases as the schemas allow.

Student 1 is a skewed key with a third of the attendance and note rows, many of them duplicates.
"""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cohortwatch.sources.schemas import SCHEMAS
from tests.support import NOON

SKEWED_STUDENT_ID = 1
TRAIN_IDS = range(1, 41)
TEST_IDS = range(41, 53)
UNKNOWN_IDS = (-7, 2**62)

_TEXTS = [
    None,
    "",
    " ",
    "nan",
    "NA",
    "Law",
    "law",
    "Law ",
    'É, "x"',
    "a\\",
    "two\r\nlines",
    "🙂",
    "￮",
]
_SUBJECTS = [
    None,
    "",
    "Algebra",
    "algebra",
    "Algebra ",
    "Tech. `Writing`",
    "student_id",
    "🙂",
    "￮",
]
_ATTENDANCE_RATES = [0.0, 0.4, 0.5, 0.6, 0.74, 0.75, 0.9, 1.0, -1.0, 85.0]
_WORDS = (
    "not never very slightly happy Happy! (late) LATE, ill skill drop out no show on track the of "
    "a I but ok. ... ?! été ÉTÉ x_1 42 🙂 🙂🙂 状态 doesn't é unsettled -- a.b"
).split()
_SEPARATORS = [" ", " ", " ", "  ", "\t", "\r\n", "\xa0", " "]

CUE_TERMS = [
    *[
        (term, "risk")
        for term in ("late", "ill", "drop out", "no show", "unsettled", "a.b", "unused")
    ],
    *[(term, "positive") for term in ("settled", "on track", "été")],
]
STOP_WORDS = [("the",), ("of",), ("no",), ("but",), ("doesn",)]
LEXICON = [
    ("happy", "valence", 2.4),
    ("ok", "valence", 0.2),
    ("late", "valence", -1.2),
    ("été", "valence", 1.0),
    ("very", "booster", 0.3),
    ("slightly", "booster", -0.35),
    ("not", "negator", -0.75),
    ("never", "negator", -0.5),
    ("doesn't", "negator", -0.75),
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    tables = {
        "students_train": [
            (*_make_roster_row(rng, student_id), student_id % 7 % 3)
            for student_id in TRAIN_IDS
        ],
        "students_test": [_make_roster_row(rng, student_id) for student_id in TEST_IDS],
        "submission_template": [
            (student_id, 0) for student_id in (*TEST_IDS[1:], TEST_IDS[2], 3, 999)
        ],
        "attendance_series": _make_attendance_rows(rng),
        "attendance_upload": _make_upload_rows(rng),
        "counsellor_notes": _make_note_rows(rng),
        "prior_scores": _scores(rng),
        "prior_outcomes": [
            (student_id, student_id % 4 % 3) for student_id in range(-3, 60)
        ],
        "cue_terms": CUE_TERMS,
        "stop_words": STOP_WORDS,
        "sentiment_lexicon": LEXICON,
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rng.sample(rows, len(rows)))
    return str(output_dir)


def write_table(output_dir: Path, name: str, rows: list[tuple]) -> None:
    records = [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name]))
    pq.write_table(table, output_dir / f"{name}.parquet")


def _inject_missing(
    rng: random.Random, value: float, missing_rate: float
) -> float | None:
    return rng.choice([None, math.nan]) if rng.random() < missing_rate else value


def _make_roster_row(rng: random.Random, student_id: int) -> tuple:
    missing_rate = rng.choice([0, 0.2, 0.8, 1])
    grades = [50.0] * 5
    if student_id % 9:
        grades = [rng.choice([0.0, 40.0, rng.uniform(0, 100)]) for _ in grades]
    return (
        student_id,
        *rng.choices(_TEXTS, k=4),
        rng.choice([None, -3, 18, 19, 2**31 - 1]),
        _inject_missing(rng, rng.lognormvariate(10, 3), missing_rate),
        rng.choice([None, *[0] * 9, 4]),
        None if student_id in TRAIN_IDS else _inject_missing(rng, 2500.0, 0.5),
        *[_inject_missing(rng, grade, missing_rate) for grade in grades],
        *[
            _inject_missing(rng, rng.choice(_ATTENDANCE_RATES), missing_rate)
            for _ in range(3)
        ],
    )


def _make_attendance_rows(rng: random.Random) -> list[tuple]:
    row_counts = {
        student_id: student_id % 14
        for student_id in (*TRAIN_IDS, *TEST_IDS, *UNKNOWN_IDS)
    }
    row_counts |= {SKEWED_STUDENT_ID: 230, 2: 70, 3: 45, 4: 40, 5: 40, 6: 40, None: 9}
    entry_ids = iter(rng.sample(range(-(2**40), 2**40), sum(row_counts.values())))
    rows = []
    for student_id, row_count in row_counts.items():
        missing_rate = {SKEWED_STUDENT_ID: 0.1, 2: 0, 3: 0.8, 4: 1, 5: 0, 6: 0}.get(
            student_id, rng.choice([0, 0, 0.3])
        )
        for _ in range(row_count):
            value = rng.choice([rng.random(), rng.choice(_ATTENDANCE_RATES)])
            value = {5: 0.1, 6: rng.uniform(0, 0.76), 12: 0.83}.get(student_id, value)
            attendance_key = (
                student_id,
                rng.choice([None, 1, 1, 2, 2, 4]),
                rng.choice([None, 1, 2]),
                rng.choice(_SUBJECTS),
            )
            recorded_at = NOON + timedelta(
                days=rng.choice([0, 6.5, 200, 514.5, 600]),
                microseconds=rng.choice([0, -1]),
            )
            rows.append(
                (
                    next(entry_ids),
                    *attendance_key,
                    _inject_missing(rng, value, missing_rate),
                    recorded_at,
                )
            )
    return (
        rows
        + rng.sample(rows, 20)
        + [(7, SKEWED_STUDENT_ID, 1, 2, "Algebra", 0.3, NOON)] * 90
    )


def _make_upload_rows(rng: random.Random) -> list[tuple]:
    def make_csv_field(typical_values: list[str], edge_cases: list[str]) -> str:
        text = rng.choice(edge_cases if rng.random() < 0.1 else typical_values)
        return '"' + text.replace('"', '""') + '"' if rng.random() < 0.3 else text

    invalid_integers = ["", "IV", "-1", " 1", "1.0", "١", "1" * 19, "1\n"]
    invalid_rates = ["85%", "0,5", ".5", "1.", "1.01", "2", "-0", "1e-1", "nan", " "]
    lines = [
        ",".join(
            [
                make_csv_field(["1", "001", "2", "900"], invalid_integers),
                make_csv_field(["1", "2", "5"], [*invalid_integers, "1" * 10]),
                make_csv_field(["1", "02"], invalid_integers),
                make_csv_field(
                    ["Algebra", "algebra", " "],
                    ["", 'Studio "B"', "Law, Ethics", "x" * 20_000],
                ),
                make_csv_field(
                    ["0", "1", "0.5", "01.000", "00.25", "", "NA", "NaN"], invalid_rates
                ),
            ]
        )
        for _ in range(300)
    ]
    lines += [
        None,
        "",
        " ",
        ",,,,",
        "1,1,1,a",
        "1,1,1,a,1,",
        '1,1,1,"a,1',
        '1,1,1,"a"b,1',
        '"' * 20_001,
    ]
    lines += ["student_id,semester,week,subject,attendance_pct"]
    return [
        (line_no, f"register_{line_no % 3}.csv", line)
        for line_no, line in enumerate(lines)
    ]


def _make_note_rows(rng: random.Random) -> list[tuple]:
    def make_note_text() -> str | None:
        words = rng.choices(_WORDS, k=rng.choice([0, 1, 1, 2, 3, 12]))
        if not words:
            return rng.choice([None, "", " \xa0"])
        return "".join(rng.choice(_SEPARATORS) + word for word in words)[1:]

    student_ids = (
        [SKEWED_STUDENT_ID] * 60
        + [2] * 25
        + rng.choices([None, *TRAIN_IDS[5:], *TEST_IDS, *UNKNOWN_IDS], k=110)
    )
    notes = [(student_id, make_note_text()) for student_id in student_ids]
    notes += [(3, None)] * 20 + [(4, "the")] * 20 + [(5, "")]
    notes += [
        (SKEWED_STUDENT_ID, "may drop"),
        (SKEWED_STUDENT_ID, "out, not"),
        *[(SKEWED_STUDENT_ID, "a")] * 20,
        (SKEWED_STUDENT_ID, "happy"),
    ]
    rows = [
        (3 * index, *note, NOON + timedelta(hours=rng.randrange(999)))
        for index, note in enumerate(notes)
    ]
    return (
        rows
        + rng.sample(rows, 8)
        + [(1, SKEWED_STUDENT_ID, "track: very late on", NOON)] * 30
    )


def _scores(rng: random.Random) -> list[tuple]:
    def make_probabilities(student_id: int) -> tuple[float, ...]:
        presets = [
            (0.4, 0.4, 0.2),
            (0.0, 0.5, 0.5),
            (0.05, 0.1, 0.85),
            (1.0, 0.0, 0.0),
            (0.1, 0.9, 0.0),
        ]
        if student_id >= 60 or student_id % 5 == 0:
            return presets[student_id // 5 % len(presets)]
        weights = [
            rng.random() + (risk == student_id % 4 % 3) * 0.4 for risk in range(3)
        ]
        return tuple(round(weight / sum(weights), 4) for weight in weights)

    def assign_folds(student_id: int) -> set[int]:
        primary_fold = student_id % 4 + 1
        return (
            {primary_fold, rng.choice([1, *[primary_fold] * 9])}
            if student_id < 60
            else {1, 2, 3}
        )

    models = ["boost_a", "boost_b", "Boost_a", "forest", "x.y"]
    rows = [
        (student_id, model, fold, *make_probabilities(student_id))
        for student_id in range(260)
        for model in rng.sample(models, rng.choice([1, 4, 5]))
        for fold in assign_folds(student_id)
    ]
    return rows + rng.sample(rows, 40) + rows[:1] * 500
