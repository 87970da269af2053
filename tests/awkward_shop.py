"""Small synthetic shop datasets that cover the edge cases their formats allow.

The data includes nulls throughout, duplicate rows and keys, skew toward one user and one product,
extreme IDs, malformed CSV lines, and timestamps that tie, sit exactly on boundaries or fall into a
daylight-saving gap.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from shopstrata.sources.datasets import DATASETS, dataset_path
from tests.rows import make_arrow_table, enumerate_file_lines

EVENT_HEADER = "event_id,user_id,event_type,product_id,amount,event_time"
PRODUCT_HEADER = "product_id,name,category,price"

_DAYS = [datetime(2024, 3, day) for day in (3, 9, 10, 10, 11, 17, 24, 25, 31)] + [
    datetime(2024, 4, 1),
    datetime(1969, 12, 31),
    datetime(1970, 1, 1),
]
_USERS = [*range(1, 9), -5, 2**63 - 1, None] + [7] * 5
_PRODUCTS = [*range(1, 14), -(2**63), 99, None] + [3] * 7
_EVENT_TYPES = ["view"] * 8 + ["cart", "purchase"] * 5 + ["search"] * 3
_EDGE_CASE_EVENT_TYPES = [
    "Purchase",
    "purchase ",
    "",
    " ",
    None,
    'a,"b"\\',
    "two\nlines",
    "cr\r\nlf\r",
]
_AMOUNTS = [0.0, 0.0, 0.01, 2.01, 1.15, 19.99, 19.99, -7.35, 250.0, 12345678.91, None]
_CATEGORIES = ["Toys", "Toys", "toys", "Toys ", "Café", "Café", "Bed, Bath", "", None]
_NAMES = [
    "Kite",
    "kite",
    'Rule 12"',
    " padded ",
    "back\\slash",
    "\U0001f381",
    "～",
    "",
    None,
]

_DIRTY_IDS = [
    "N/A",
    "4410.0",
    "99999999999999999999",
    " 5",
    "+6",
    "007",
    "",
    '"8"',
    "1e3",
    "٣",
]
_DIRTY_AMOUNTS = [
    "$18.40",
    '"12,50"',
    "NaN",
    "Infinity",
    "1.5d",
    " 2.5",
    ".5",
    "5.",
    "1E2",
    '""',
    "-3",
]
_DIRTY_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "2024-03-10 02:30:00",
    "2024-03-11 24:00:00",
    "2024-03-11T10:00:00",
    "2024-03-11 10:00:00.5",
    "2024-03-11",
    "2024-3-1 1:00:00",
    "1711012345",
    "",
]


def write(output_dir: Path, rows_by_dataset: dict[str, list[tuple]]) -> str:
    """Write every dataset to ``output_dir`` as Parquet. Omitted datasets are written empty."""
    for name, schema in DATASETS.items():
        table = make_arrow_table(schema, rows_by_dataset.get(name, []))
        pq.write_table(table, dataset_path(str(output_dir), name))
    return str(output_dir)


def generate_datasets(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    events = [_random_event(rng, rng.randrange(2500)) for _ in range(1200)]
    events += rng.sample(events, 40) + [(None,) * 6] * 2
    events += [(77, 7, "purchase", 3, 5.55, datetime(2024, 3, 10, 2, 30))] * 300

    incoming = rng.sample(events, 60) + [
        _random_event(rng, rng.randrange(2300, 3000)) for _ in range(500)
    ]
    arrivals = [
        (i, _random_timestamp(rng, _DAYS[:-2]), *event)
        for i, event in enumerate(incoming * 2)
    ][:600]

    changes = [_random_product_change(rng, change_id) for change_id in range(260)]
    return {
        "raw_events": events,
        "products": [
            _random_product(rng, key)
            for key in [*range(1, 12), 3, 5, 5, 40, None, -(2**63)]
        ],
        "event_arrivals": arrivals,
        "product_changes": changes + rng.sample(changes, 10),
        "event_csv_lines": enumerate_file_lines(_generate_event_files(rng)),
        "product_csv_lines": enumerate_file_lines(_generate_product_files()),
        "data_checks": [
            (1, "exact", "bronze_events", "==", float(len(events))),
            (2, "floor", "total_revenue", ">=", 0.5),
            (3, "too high", "total_orders", "at least", 1e9),
            (4, None, "undated_rows", None, 0.0),
            (5, "unknown metric", "Gold_rows", ">=", 0.0),
            (6, "no target", "categories", "==", None),
            (7, "no metric", None, "==", 0.0),
        ],
        "app_events": [
            _random_event(rng, rng.randrange(2400, 2900)) for _ in range(300)
        ],
        "account_reviews": [
            (user_id, _random_timestamp(rng), verdict, None)
            for user_id, verdict in zip(
                [7, 7, 7, -5, 404, None, 1, 2, 3],
                ["bot", "bot", "human", "bot", "bot", "bot", "Bot", "human", None],
            )
        ],
    }


def _random_timestamp(rng: random.Random, days: list[datetime] = _DAYS) -> datetime:
    minutes = rng.choice([0, 10, 30, 60, 90, 120, 150, 180, 1410, 1430])
    jitter = rng.choice([0, 0, 0, 0, 1, -1])
    return rng.choice(days) + timedelta(minutes=minutes, microseconds=jitter)


def _random_event(rng: random.Random, event_id: int) -> tuple:
    return (
        None if rng.random() < 0.04 else event_id,
        rng.choice(_USERS),
        rng.choice(_EDGE_CASE_EVENT_TYPES if rng.random() < 0.1 else _EVENT_TYPES),
        rng.choice(_PRODUCTS),
        rng.choice(_AMOUNTS),
        None if rng.random() < 0.04 else _random_timestamp(rng),
    )


def _random_product(rng: random.Random, product_id: int | None) -> tuple:
    return product_id, rng.choice(_NAMES), rng.choice(_CATEGORIES), rng.choice(_AMOUNTS)


def _random_product_change(rng: random.Random, change_id: int) -> tuple:
    product_id = rng.choice([1, 2, 3, 3, 3, 3, 5, 12, 99, None])
    change_type, product = rng.choice(
        [
            ("upsert", _random_product(rng, product_id)),
            ("upsert", (product_id, "Kite", "Toys", 2.01)),
            ("upsert", (product_id, None, None, None)),
            ("delete", (product_id, None, None, None)),
        ]
    )
    return change_id, _random_timestamp(rng, _DAYS[2:-2]), change_type, *product


def _generate_event_files(rng: random.Random) -> dict[str, list[str]]:
    def generate_line() -> str:
        def maybe_corrupt(clean_value: str, dirty_values: list[str]) -> str:
            return rng.choice(dirty_values) if rng.random() < 0.15 else clean_value

        fields = [
            maybe_corrupt(str(rng.randrange(100)), _DIRTY_IDS),
            maybe_corrupt(str(rng.randrange(9)), _DIRTY_IDS),
            maybe_corrupt(
                "purchase",
                ['"purchase"', '"a,""b"""', " view", "back\\", '"end\\"', '""', "#x"],
            ),
            maybe_corrupt(str(rng.randrange(9)), _DIRTY_IDS),
            maybe_corrupt(f"{rng.randrange(5000) / 100}", _DIRTY_AMOUNTS),
            maybe_corrupt(f"2024-03-1{rng.randrange(3)} 23:59:59", _DIRTY_TIMESTAMPS),
            "surplus",
        ]
        return ",".join(fields[: rng.choice([6] * 12 + [1, 3, 5, 7])])

    def generate_lines(count: int) -> list[str]:
        return [generate_line() for _ in range(count)]

    base_lines = [
        EVENT_HEADER,
        *generate_lines(200),
        "",
        "   ",
        " \t",
        ",,,,,",
        EVENT_HEADER,
        *generate_lines(20),
    ]
    return {
        "b.csv": base_lines,
        "a copy+1%.csv": base_lines,
        "reordered lines.csv": [EVENT_HEADER, *reversed(base_lines[1:])],
        "shouting.csv": [EVENT_HEADER.upper().replace(",", ", "), *generate_lines(20)],
        "quoted.csv": [
            '"' + EVENT_HEADER.replace(",", '","') + '"',
            *generate_lines(20),
        ],
        "swapped.csv": [
            "user_id,event_id,event_type,user_id,amount,event_time,note",
            *generate_lines(20),
        ],
        "short.csv": [
            "event_id,,event_time",
            "1,,2024-03-11 00:00:00",
            "2,,2024-03-11 00:00:01",
        ],
        "whole_amounts.csv": [EVENT_HEADER, "1,2,view,3,4,2024-03-11 00:00:00"],
        "_header_only.csv": [EVENT_HEADER],
        "blank_header.csv": ["", *generate_lines(3)],
        "2024": [PRODUCT_HEADER, "1,Kite,Toys,2.5"],
    }


def _generate_product_files() -> dict[str, list[str]]:
    return {
        "one.csv": [
            PRODUCT_HEADER,
            "1,Kite,Toys,2.5",
            '2,"Rule 12"", steel","Bed, Bath",$3',
            "3,back\\slash, Toys ,",
            "",
            "3,Twin,Café,1.0,surplus",
            PRODUCT_HEADER,
            "007,Bond",
        ],
        "two.csv": [
            PRODUCT_HEADER,
            "1,Kite,Toys,2.5",
            f'x,"{"long " * 3000}",Toys,1',
            '8,"","",""',
        ],
    }
