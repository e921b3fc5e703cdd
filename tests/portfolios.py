"""Test portfolios. All clients, amounts and malformed strings are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from riskledger.sources.schemas import (
    CHANGES,
    HISTORY,
    MASTER,
    PAST_SCORES,
    PAYMENTS,
    VOUCHERS,
)

# Small enough to verify by hand while covering every credit limit tier and every label.
WORKED_EXAMPLE = {
    MASTER: [
        (1, 1, "2024-01-01", "JURIDICO", 9000, "N"),
        (2, 2, "2024-01-01", "ACTIVO", 700, "S"),
        (3, 3, "2024-01-01", "ACTIVO", 9000, "S"),
        (4, 4, "2024-01-01", "ACTIVO", 9000, "N"),
        (5, 5, "01/01/2024", "ACTIVO", 100, "N"),
    ],
    CHANGES: [
        (1, 1, "2024-01-03", 1000, 1500, "m", "ACTIVO", "ACTIVO"),
        (2, 1, "2024-01-03", 1500, 1200, 'a "note",\nin two lines', "ACTIVO", "ACTIVO"),
        (3, 1, "2024-01-05", 1200, 1200, "m", "ACTIVO", "ACTIVO"),
        (4, 2, "2023-12-31", 500, 600, "m", "ACTIVO", "JURIDICO"),
        (5, 3, "2024-01-02", 800, 800, "m", "ACTIVO", "BLOQUEADO"),
        (6, 4, "2024-01-02", 300, 400, "m", "ACTIVO", "GESTORIA"),
    ],
    VOUCHERS: [
        (1, 1, "2024-01-01", "NORMAL", 200),
        (2, 1, "2024-01-04", "OTRO", 999),
        (3, 2, "2024-01-04", "DV", 50),
        (4, 3, "2024-01-01", "VERANO2024", 70),
        (5, 5, "2024-01-02", "NORMAL", 10),
        (6, 9, "2024-01-02", "NORMAL", 10),
    ],
    PAYMENTS: [
        (1, 1, "2024-01-04", " B", 10),
        (2, 1, "2024-01-06", "P ", 100),
        (3, 1, "2024-01-06", "PAG", 25),
        (4, 2, "2024-01-05", "CM", 5),
        (5, 3, "2024-01-05", "XX", 7),
        (6, 4, "2024-01-04", "P", 30),
    ],
}

WORKED_EXAMPLE_LEDGER = [
    (1, 0, "Canje Vale", 200, 1000, 1, "N"),
    (1, 2, "Incremento de Limite", 500, 1500, 1, "N"),
    (1, 2, "Incremento de Limite", -300, 1500, 1, "N"),
    (1, 3, "BOD", 10, 1500, 1, "N"),
    (1, 5, "PAG", 100, 1500, 1, "N"),
    (1, 5, "PAG", 25, 1500, 1, "N"),
    (2, 3, "Canje Vale", 50, 700, 0, "S"),
    (2, 4, "CM", 5, 700, 0, "S"),
    (3, 0, "Canje Vale", 70, 800, -1, "S"),
    (3, 4, "XX", 7, 800, -1, "S"),
    (4, 1, "Incremento de Limite", 100, 400, 1, "N"),
    (4, 3, "PAG", 30, 400, 1, "N"),
]

HOT_CLIENT = 0
LARGEST_AMOUNT = "9999999999999999.99"

_CLIENTS = [*range(-2, 70), 2**63 - 1]
_EDGE_CASE_DATES = [
    *(None, "", "sin fecha", "2024", "2024-02-30", "2024-03-09 10:00:00", "2024-03-9 "),
    *(
        " 2024-03-09",
        "2024-03-09\n",
        "0000-01-01",
        "31/02/2024",
        "1900-01-01",
        "2025-02-01",
    ),
]
_STATUSES = [
    *["ACTIVO"] * 30,
    *("BLOQUEADO", "BLOQUEADO", "JURIDICO", "GESTORIA", "CONVENIO COMERCIAL", "BAJA"),
    *("activo", "JURÍDICO", "", None),
]
_BRANCHES = [
    "Norte",
    "Norte",
    "Norte ",
    "",
    "NA",
    None,
    'Plaza "Sol", 2',
    "a\\",
    "b\r\nc\rd",
    "#ñ",
]
_VOUCHER_TYPES = [
    "NORMAL",
    "NORMAL",
    "DV",
    "VERANO2024",
    "NORMAL ",
    "normal",
    "OTRO",
    "",
    None,
]
_PAYMENT_CODES = [
    *("PAG", "P", "P ", "\tB", "BOD\xa0", "\u3000CM\x85", "CM", "Canje Vale"),
    *("p", "C M", "NA", "  ", "", None),
]
_EVENTS = [
    *("BOD", "CM", "Canje Vale", "Incremento de Limite", "PAG") * 3,
    "PAG ",
    "XX",
    "",
    None,
]
_SCORES = [
    None,
    math.nan,
    -1.0,
    1.5,
    0.0,
    0.5,
    0.5,
    1.0,
    0.29,
    0.3,
    0.7,
    0.57,
    0.1 + 0.2,
    1e-12,
]


def awkward(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties and malformed strings.

    The data is skewed: one client has a third of the rows.
    """
    rng = random.Random(seed)

    def random_client_id() -> int | None:
        return (
            HOT_CLIENT
            if rng.random() < 1 / 3
            else rng.choice([*_CLIENTS, 404, None, None])
        )

    def random_date_string(start_offset: int, end_offset: int) -> str | None:
        day = date(2024, 1, 1) + timedelta(
            days=rng.randrange(start_offset, end_offset, 3)
        )
        year_first_dates = [day.isoformat()] * 12 + [
            f"{day.year}-{day.month}-{day.day}"
        ]
        return rng.choice(
            [
                *year_first_dates,
                f"{day.day}/{day.month:02}/{day.year}",
                rng.choice(_EDGE_CASE_DATES),
            ]
        )

    def random_limit() -> int | None:
        return rng.choice([0, 1000, 1000, 1000, 2000, 2000, 5000, 9000, None])

    def random_amount() -> str | None:
        return rng.choice(
            [f"{rng.uniform(-50, 900):.2f}"] * 6 + ["100", "100", "0", None]
        )

    def add_duplicates_and_seq(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 10)
        seq_numbers = rng.sample(range(-(10**12), 10**12), len(rows))
        return [(seq, *row) for seq, row in zip(seq_numbers, rows)]

    def random_status() -> str | None:
        return rng.choice(_STATUSES)

    def random_history_row() -> tuple:
        client_id = random_client_id()
        day = rng.choice(
            [rng.randrange(-3, 20 + (client_id or 9) % 10 * 20)] * 30 + [None]
        )
        label = rng.choice([(client_id or 0) % 3 - 1] * 20 + [0, 1, 2, None])
        source_file = (
            f"cartera_{rng.randrange(4)}_corte_{rng.choice([1, 2, 2, 2, 2])}.csv"
        )
        event = rng.choice(_EVENTS), random_amount(), random_limit()
        return client_id, day, *event, label, rng.choice(_BRANCHES), source_file

    other_clients = [c for c in _CLIENTS if c != HOT_CLIENT]
    master = [(HOT_CLIENT, "2023-11-30", "ACTIVO", 5000, "Norte")] + [
        (
            client_id,
            random_date_string(-90, 200),
            random_status(),
            random_limit(),
            rng.choice(_BRANCHES),
        )
        for client_id in [*other_clients, *rng.sample(other_clients, 15), None]
    ]
    changes = [
        (
            random_client_id(),
            random_date_string(0, 380),
            random_limit(),
            random_limit(),
            "nota",
            random_status(),
            random_status(),
        )
        for _ in range(450)
    ]
    vouchers, payments = (
        [
            (
                random_client_id(),
                random_date_string(0, 380),
                rng.choice(codes),
                random_amount(),
            )
            for _ in range(1200)
        ]
        for codes in (_VOUCHER_TYPES, _PAYMENT_CODES)
    )
    history = [random_history_row() for _ in range(2500)]
    history += rng.sample(history, 100) + [
        *[(900, 50, "PAG", LARGEST_AMOUNT, LARGEST_AMOUNT, -1, "Norte", "huge.csv")]
        * 12,
        (901, 9000, "PAG", "1", 10, 1, "Norte", "late start.csv"),
        (902, 40, "BOD", "1", 10, None, None, "bare/ledger.csv"),
    ]
    run_dates = [date(2024, month, 28) for month in (3, 4, 5, 6)]
    scores = [
        (
            random_client_id(),
            rng.choice(run_dates),
            rng.choice([*_SCORES, rng.random()]),
        )
        for _ in range(600)
    ]
    return {
        MASTER: add_duplicates_and_seq(master),
        CHANGES: add_duplicates_and_seq(changes),
        VOUCHERS: add_duplicates_and_seq(vouchers),
        PAYMENTS: add_duplicates_and_seq(
            payments + [(HOT_CLIENT, "2024-02-01", "P", LARGEST_AMOUNT)] * 12
        ),
        HISTORY: history,
        PAST_SCORES: [
            *scores,
            (HOT_CLIENT, date(2024, 2, 28), 0.9),
            (1, date(2024, 7, 28), None),
        ],
    }
