"""Generate a random study from low-cardinality values to produce many ties and edge cases.

All IDs, comments and misspellings here are synthetic test data.
"""

from datetime import date, datetime, timedelta
from random import Random

from cohortline import vocabulary as terms

DAYS = [
    None,
    -1000,
    -31,
    -7,
    -1,
    0,
    0,
    1,
    6,
    7,
    13,
    14,
    21,
    28,
    30,
    35,
    42,
    60,
    61,
    90,
    91,
]
DAYS += [182, 400]
NUMBER_TEXTS = [
    *[str(day) for day in DAYS[1:]] * 2,
    *["0.5", "-0.5", "13.9", "-7.5", " 14 ", "+28", "-0", "007", "14.0"],
    *[None, "", "N/A", "NAN", "nan", "Not Reported", "Not reported", "not reported"],
    *["1e2", ".5", "5.", "2,5", "4 ml", "7\n", "\t7", "10-14", "٣", "Infinity"],
]
COHORTS = [
    *["Healthy", "Healthy", "Cancer", "Cancer|IBD", "IBD|Cancer", " cancer | Renal |"],
    *[
        None,
        "",
        "|",
        "No Data",
        "no data",
        "Sjögren's",
        "'",
        "-10000",
        "-1'0000.0",
        "Ｚ",
        "𝒵",
    ],
]
STATUSES = [
    *terms.ADMINISTERED_DOSE_STATUSES,
    *[terms.FIRST_DOSE, terms.SECOND_DOSE, terms.UNVACCINATED, terms.PLACEHOLDER_STATUS]
    * 3,
    *[None, None, "", "Booster 1 ", "dose 2 of 2", "unvaccinated", "Unknown"],
]
VACCINES = [None, "N/A", "Alpha", "Alpha", "Alpha", "ALPHA", "Beta", ""]
TEST_STATUSES = [
    *["Positive by PCR", "Negative by PCR"] * 4,
    *[
        None,
        "",
        "positive",
        "Likely infected",
        "Likely Negative",
        "Negative | Positive",
    ],
]
MATERIALS = [
    None,
    "Serum",
    "Serum",
    "Serum",
    "SERUM",
    "SERUM",
    "Serum ",
    "PBMC",
    "pbmc",
    "Plasma",
]
VIAL_STATUSES = [None, "In", "In", "In", "IN", "In ", "Out", "Empty", "EMPTY"]
VOLUMES = [
    None,
    None,
    -0.25,
    0.0,
    0.0001,
    0.05,
    0.25,
    0.4,
    0.5,
    0.6,
    0.6001,
    1.0,
    1.0,
    2.0,
    500.0,
]
LOAD_DAYS = [
    datetime(2022, 3, 13, 2),
    datetime(2022, 7, 1),
    datetime(2023, 1, 1),
    datetime(2023, 4, 1),
]
LOAD_SHIFTS = [
    *[timedelta(days=days) for days in (-400, -91, -60, -30, -7, 0, 0, 60)],
    *[timedelta(minutes=minutes) for minutes in (-30, 29, 60)],
]


def generate_messy_tables(
    seed: int, num_participants: int = 40
) -> dict[str, list[tuple]]:
    """Generate rows for every input table, skewed toward one participant, visit and specimen."""
    rng = Random(seed)
    choice = rng.choice
    ids = [
        f"{choice(['01', '11', '11', '2/'])}_{i:06}" for i in range(num_participants)
    ] + ["7", ""]

    def sample_skewed(values: list) -> object:
        return values[0] if rng.random() < 0.2 else choice(values)

    def sample_ids(fraction: float) -> list[str]:
        return [ids[0]] + [pid for pid in ids[1:] if rng.random() < fraction]

    def sample_anchor_date() -> date | None:
        return choice(
            [
                None,
                *[date(2021, 1, 3) + timedelta(days) for days in (0, 3, 7, 28, 29, 70)],
            ]
        )

    def sample_load_time() -> datetime:
        return (
            choice(LOAD_DAYS)
            + choice(LOAD_SHIFTS)
            + timedelta(microseconds=choice([-1, 0, 0, 0, 1]))
        )

    def sample_comment(errors: tuple[str, ...]) -> str | None:
        error = choice(errors)
        variants = [
            error,
            error.upper(),
            error + " ",
            error[:-10],
            error[:-11],
            "é" + error[1:],
        ]
        return choice(
            [None] * 12 + ["", " ", "ok", " OK ", 'a "note"\non two lines', *variants]
        )

    participant_keys = [*ids, None, "99_999999"]
    visit_participants = [
        sample_skewed(participant_keys) for _ in range(num_participants * 5)
    ]
    visits = {f"{pid} : V{i}": pid for i, pid in enumerate(visit_participants)} | {
        "": ids[1]
    }
    visit_keys = [*visits, None, "99_999999 : V0", " " + ids[2]]
    undated_ids = set(ids[3::13])
    specimens = {
        f"{choice(ids)}_S{i}": sample_skewed(visit_keys)
        for i in range(num_participants * 9)
    }
    specimen_keys = [*specimens, None, "unknown"]
    aliquots = [f"{sample_skewed(ids)}_A{i}" for i in range(num_participants * 25)]
    labels = [aliquot for aliquot in aliquots if rng.random() < 0.8] + ["unknown", ""]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + [
            (*choice(rows)[:-1], sample_load_time()) for _ in range(len(rows) // 8)
        ]

    return {
        "participants": [(pid, sample_anchor_date()) for pid in sample_ids(0.85)],
        "accrual_participants": [
            (pid, sample_anchor_date()) for pid in sample_ids(0.8)
        ],
        "visit_offsets": [
            (pid, choice(DAYS)) for pid in [*sample_ids(0.7), "88_888888"]
        ],
        "submitted_visits": [
            (
                visit,
                pid,
                choice([None, 0, 1, 1, 2, 3, 4, 5]),
                None if pid in undated_ids else choice(DAYS),
                choice(COHORTS),
                choice(COHORTS),
                sample_load_time(),
            )
            for visit, pid in visits.items()
        ],
        "accrual_visits": add_duplicates(
            [
                (
                    sample_skewed(ids),
                    choice([1, 1, 2, 3, 4, 5, 7]),
                    choice(DAYS),
                    choice(COHORTS),
                    choice([None, "A", "B"]),
                    choice(NUMBER_TEXTS),
                    choice(NUMBER_TEXTS),
                    sample_load_time(),
                )
                for _ in range(num_participants * 5)
            ]
        ),
        "submitted_doses": add_duplicates(
            [
                (
                    sample_skewed(participant_keys),
                    choice(STATUSES),
                    choice(VACCINES),
                    choice(DAYS),
                    sample_comment(terms.DOSE_ERROR_COMMENTS),
                    sample_load_time(),
                )
                for _ in range(num_participants * 5)
            ]
        ),
        "accrual_doses": add_duplicates(
            [
                (
                    sample_skewed(participant_keys),
                    choice([None, 1, 2, 3]),
                    choice(STATUSES),
                    choice(VACCINES),
                    choice(NUMBER_TEXTS),
                    sample_load_time(),
                )
                for _ in range(num_participants * 6)
            ]
        ),
        "test_reports": add_duplicates(
            [
                (
                    sample_skewed(visit_keys),
                    choice(TEST_STATUSES),
                    choice([None, None, "Yes", "No", "yes"]),
                    choice(NUMBER_TEXTS),
                    sample_load_time(),
                )
                for _ in range(num_participants * 8)
            ]
        ),
        "biospecimens": [
            (
                specimen,
                visit,
                choice(participant_keys) if rng.random() < 0.08 else visits.get(visit),
                choice(MATERIALS),
                choice(DAYS),
                sample_comment(terms.SPECIMEN_ERROR_COMMENTS),
                sample_load_time(),
            )
            for specimen, visit in specimens.items()
        ],
        "aliquots": [
            (
                aliquot,
                sample_skewed(specimen_keys),
                choice(VOLUMES),
                sample_comment(terms.ALIQUOT_ERROR_COMMENTS),
                sample_load_time(),
            )
            for aliquot in aliquots
        ],
        "vial_receipts": [
            (
                label,
                choice(MATERIALS),
                choice(VOLUMES),
                choice(VIAL_STATUSES),
                sample_load_time(),
            )
            for label in labels
        ],
    }
