"""Small source tables consisting mostly of edge cases.

All ids, brands, topics and malformed dates are synthetic. The data is skewed: one customer has a third
of the contracts, one account has a third of the usage rows, and one score row is heavily duplicated.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")
MISSING_VALUES = [None, NAN, INF, -INF]

CUSTOMERS = ["1.1", "1.10", "1.100", "", " 1.1", *(f"2.{n}" for n in range(60))]
BRANDS = ["ePlume", "Nuvexi", "Brevanto", "Tessaro", "Kelvoro"] * 3
BRANDS += [
    "eplume",
    " Nuvexi",
    "",
    None,
    "Orévix",
    "Orévix",
    "\U0001f4f1",
    "Ｎu",
    "it's ${x} \\ `y`",
]
TOPICS = ["invoice", "plans&extras-change", "plans&extras-details", "renewal"] * 3
TOPICS += ["Invoice", "renewal ", "", None, "a.b", "sim `swap`", "\U0001f4de", "ｒ"]
MONTHS = ["2024-04-01", "2024-05-01", "2024-06-01", "2024-07-01"] * 8
MONTHS += [
    "2024-05-15",
    "2024-06-30",
    "2024-02-30",
    "2024-13-01",
    "0000-01-01",
    "2024-4-1",
    "2024-06",
    "01.05.2024",
]
MONTHS += ["2024-06-01 ", "2024-06-01\n", "2024-06-01T00:00", "", None]
LOAD_TIMES = [
    datetime(2024, 7, 31, 23, 59, 59, 999999),
    *(datetime(2024, 8, day) for day in (1, 2, 3)),
]
THRESHOLD_SCORES = [
    0.0,
    -0.0,
    0.1,
    0.2,
    0.3,
    0.1 + 0.2,
    0.4,
    0.5,
    0.6,
    0.7,
    1.0,
    -0.25,
    1.5,
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of each source table, keyed by table name."""
    rng = random.Random(7)
    account_ids = [-5, 0, 2**62, *range(100, 397)]
    return {
        "contracts": [
            _make_contract_row(rng, account_id) for account_id in account_ids
        ],
        "monthly_usage": _with_duplicates(
            rng, [_make_usage_row(rng, account_ids) for _ in range(1200)]
        ),
        "interactions": _with_duplicates(
            rng, [_make_interaction_row(rng) for _ in range(150)]
        ),
        "model_scores": _make_score_rows(rng, [*account_ids[:200], 9001, 9002]),
        "fold_scores": _with_duplicates(rng, _make_fold_score_rows(account_ids[:24])),
        "model_catalog": [
            ("logistic", "linear", 1, "pricing"),
            ("boosted", "trees", 3, ""),
            ("twin of boosted", "trees", 2, None),
            ("crowded", "trees", 3, "lab"),
            ("", "other", 4, "lab"),
            ("retired/`v1`", "trees", 5, "lab"),
        ],
        "search_candidates": [
            (n, n or None, 1, 0.0, 0.8, 0.8, 0.05, None, 1.0) for n in range(0, 9, 2)
        ],
    }


def _make_contract_row(rng: random.Random, account_id: int) -> tuple:
    choice = rng.choice
    return (
        account_id,
        "3.3" if rng.random() < 1 / 3 else choice(CUSTOMERS),
        choice([None, -1, 0, 1, 18, 30, 31, 34, 35, 44, 45, 54, 55, 60, 100, 101]),
        choice(
            [
                None,
                0,
                1,
                299,
                300,
                364,
                365,
                366,
                730,
                1094,
                1095,
                1460,
                1461,
                5000,
                5001,
            ]
        ),
        choice([None, -1000, -999, -1, 0, 59, 60, 89, 90, 180, 366, 1000, 1001]),
        choice([0, 0, 1, 1, 9, None]),
        choice([0, 0, 1, None]),
        choice([None, -2, -1, 0, 10, 20, 21, 50, 51]),
        choice(
            [
                *MISSING_VALUES,
                0.0,
                -0.0,
                -3.5,
                5.0,
                34.99,
                35.0,
                70.0,
                round(rng.uniform(5, 70), 2),
            ]
        ),
        choice(BRANDS),
        choice([0, 0, 0, 0, 0, 1, 1, None, 2]),
    )


def _make_usage_row(rng: random.Random, account_ids: list[int]) -> tuple:
    return (
        100 if rng.random() < 1 / 3 else rng.choice([*account_ids[:250], 9001]),
        rng.choice(MONTHS),
        rng.choice([0, 0, 1, 9, None]),
        rng.choice(
            [
                *MISSING_VALUES,
                0.0,
                -0.0,
                -1.5,
                10.0,
                70.0,
                900.0,
                *(round(rng.uniform(0, 30), 1) for _ in range(15)),
            ]
        ),
        rng.choice(LOAD_TIMES),
    )


def _make_interaction_row(rng: random.Random) -> tuple:
    return (
        rng.choice([None, "3.3", "9.9", *CUSTOMERS[:40]]),
        rng.choice(TOPICS),
        rng.choice([-2, 0, 1, 1, 2, 3, 10, 11, 12]),
        rng.choice([None, None, -1, 0, 29, 30, 31, 180, 181]),
    )


def _make_score_rows(rng: random.Random, account_ids: list[int]) -> list[tuple]:
    rows = []
    for account_id in account_ids:
        split = rng.choice(["train", "train", "test", "test", "live", "Test"])
        label = rng.choice([0, 0, 0, 1, 1, None, 2])
        boosted_score = rng.choice(
            [*MISSING_VALUES, *THRESHOLD_SCORES, *(rng.random() for _ in range(8))]
        )
        scores = {
            "logistic": rng.choice(
                [
                    NAN,
                    *(
                        round(rng.random() / 2 + 0.3 * (label == 1), 2)
                        for _ in range(9)
                    ),
                ]
            ),
            "boosted": boosted_score,
            "twin of boosted": boosted_score,
            "crowded": 0.5 + 1e-12 * (rng.random() + (label == 1) / 3),
            "": rng.random(),
            "flat": 0.07,
            **({"Boosted": rng.random()} if label == 0 else {}),
        }
        for model, score in scores.items():
            model_split = (
                "test" if model == "logistic" and account_id % 17 == 0 else split
            )
            rows.append(
                (
                    account_id,
                    model,
                    model_split,
                    label,
                    score,
                    datetime(2024, 8, 5) + timedelta(hours=account_id % 49),
                )
            )
    retried_row = (396, "boosted", "test", 1, 0.9, datetime(2024, 8, 6))
    return _with_duplicates(rng, rows) + [retried_row] * (len(rows) // 2)


def _make_fold_score_rows(account_ids: list[int]) -> list[tuple]:
    """Generate cross-validation scores where candidates 0 and 1 are identical and candidate 2 has one failed fit."""
    rows = []
    for candidate in range(8):
        rng = random.Random(max(candidate, 1))
        for fold in range(3):
            for i, account_id in enumerate(account_ids):
                score = (
                    None
                    if (candidate, fold) == (2, 1)
                    else round(rng.random() + i % 2 / (2 + candidate // 3), 1)
                )
                rows.append(
                    (
                        account_id,
                        candidate,
                        fold,
                        "validation" if i % 3 == fold else "train",
                        i % 2,
                        score,
                    )
                )
    return rows


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    all_rows = rows + rows[-(len(rows) // 10) :]
    rng.shuffle(all_rows)
    return all_rows
