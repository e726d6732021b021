"""Small edge-case feeds covering ties, boundary values, nulls and unusual text.

All data, including the malformed lines, is synthetic.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from feedsieve.policies.standard import FIELDS
from tests.support import lines, policy, utc

NUM_FILES = 14
MAX_BIGINT = 2**63 - 1

_EDGE_CASE_DATES = [
    None,
    "",
    "2024-02-30 00:00:00",
    "2024-1-1 0:0:0",
    "2024-06-01",
    "2023-02-29",
    "2024-06-01T08:00:00",
    "01-06-2026 08:00:00",
    "2024-03-10 02:30:00",
    "2024-01-01 24:00:00",
    "2024-01-01 00:00:00\n",
    "9999-12-31 23:59:59",
]
EDGE_CASE_VALUES = {
    "policy_number": [
        None,
        "",
        "  ",
        "\t",
        " 7",
        "\U0001f697",
        "�",
        "7\n",
        '"',
        "NULL",
    ],
    "plate_number": [
        None,
        "",
        "ab 123",
        " abc123 ",
        "AB-123\n",
        "AB-１２３",
        "XX-000",
        "AB–123",
    ],
    "driver_age": [None, -1, 0, 17, 18, 100, 101, MAX_BIGINT, MAX_BIGINT - 1],
    "vehicle_make": [
        *(
            None,
            " ",
            "-",
            "\t",
            "tovrak",
            " TOVREK ",
            "Žarnik",
            "žarnk",
            "X",
            "Tovrek\u0085",
        ),
        *('a|b;"c"\\', "line\r\nbreak\r", "#1", "long " * 3000),
    ],
    "vehicle_year": [None, 1885, 1886, 2025, 3000, -MAX_BIGINT],
    "price": [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 0.99, 1.0, 1_000_000.5],
    "coverage_type": [None, "", " casco ", "limited casco", "Kasko"],
    "variant": [None, "PREMIUM", "Basic ", "Gold"],
    "deductible": [None, 0, 250, -100],
    "policy_start_date": _EDGE_CASE_DATES,
    "policy_end_date": _EDGE_CASE_DATES,
}

_BASE_TIMESTAMPS = [
    utc(day)
    for day in ("2024-03-09", "2025-01-01", "2025-03-01", "2025-04-01", "2025-07-01")
]
_OFFSETS = [
    timedelta(hours=hours, microseconds=micros)
    for hours in (0, 6, 72, 168, 336)
    for micros in (-1, 0, 0, 1)
]


def make_edge_case_tables():
    """Generate deterministic rows for every feed table."""
    rng = random.Random(7)
    records = _records(rng)
    return {
        "policy_records": records,
        "policy_json_lines": lines(_make_json_lines(rng), NUM_FILES),
        "policy_csv_lines": lines(_make_csv_lines(), NUM_FILES),
        "policy_events": _make_events(rng),
        "deliveries": _make_deliveries(rng),
        "policy_corrections": _make_corrections(rng, records),
        "vehicle_makes": [
            {"make_name": name} for name in ("Tovrek", "Tovrik", "Žarnik", "XY")
        ],
        "field_rules": _make_field_rules(),
        "lineitem": _make_order_lines(rng),
    }


def _random_timestamp(rng):
    return rng.choice(_BASE_TIMESTAMPS) + rng.choice(_OFFSETS)


def _random_policy(rng, **overrides):
    start_month = rng.randint(1, 8)
    term_months = rng.randint(1, 4)
    random_fields = {
        "policy_number": "fleet" if rng.random() < 0.35 else str(rng.randint(1, 70)),
        "plate_number": f"AB-{rng.randint(100, 260)}",
        "price": rng.choice([100.0, 100.0, 250.25, math.nan]),
        "variant": rng.choice(["Basic", "Basic", "Premium"]),
        "policy_start_date": f"2024-{start_month:02}-01 00:00:00",
        "policy_end_date": f"2024-{start_month + term_months:02}-01 00:00:00",
    }
    return policy(**{**random_fields, **overrides})


def _make_edge_case_policies(rng):
    single_field_cases = [
        _random_policy(rng, **{f: value})
        for f, values in EDGE_CASE_VALUES.items()
        for value in values
    ]
    multi_field_cases = [
        _random_policy(
            rng, **{f: rng.choice(EDGE_CASE_VALUES[f]) for f in rng.sample(FIELDS, 3)}
        )
        for _ in range(40)
    ]
    return [*single_field_cases, *multi_field_cases, dict.fromkeys(FIELDS)]


def _records(rng):
    policies = _make_edge_case_policies(rng) + [_random_policy(rng) for _ in range(170)]
    policies.append(policy(policy_end_date="2024-05-01 12:00:00"))
    rows = [{"received_at": _random_timestamp(rng), **values} for values in policies]
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return [
        {"record_id": 3 * i - 20, "file_id": rng.randint(1, NUM_FILES), **row}
        for i, row in enumerate(rows)
    ]


def _make_json_lines(rng):
    finite_price_rows = [
        row for row in _make_edge_case_policies(rng) if math.isfinite(row["price"] or 0)
    ]
    schema_drift_rows = [
        policy(driver_age="41"),
        policy(driver_age="forty"),
        policy(driver_age=" 17.9 "),
        policy(policy_number=7001, price=300),
        policy(vehicle_year=2017.5),
        policy(price="12,50"),
        policy(price="NaN"),
        policy(deductible="200"),
        policy(addons=["glass"], agent={"price": "x}"}, telematics=True, legacy=None),
        policy(mixed=[1], odometer=MAX_BIGINT + 1, share=1),
        policy(mixed={"a": 1}, odometer=1, share=0.5),
        policy(**{"a.b c": 1, "ключ": "x"}),
        policy(Price="x", DEDUCTIBLE=1),
        {},
    ]
    valid = json.dumps(policy())
    malformed = [valid[:end] for end in (1, 25, 70, 72, -1)] + [
        "gateway busy",
        "404",
        "null",
        '"x"',
    ]
    malformed += [
        valid + valid,
        f"{valid} end",
        f"[{valid},{valid}]",
        "[]",
        "[error] 7",
        "\t",
    ]
    malformed += ["{'price': 1}", '{"price": NaN}', '{"price": 1,}']
    return [
        *map(json.dumps, finite_price_rows + schema_drift_rows),
        valid,
        valid,
        f"  {valid} ",
        "",
        "   ",
        *malformed,
    ]


def _make_csv_lines():
    def make_line(**overrides):
        return ";".join(map(str, policy(**overrides).values()))

    numbers = [
        "",
        '""',
        "NULL",
        '"NULL"',
        "+20",
        " 20 ",
        "17.9",
        "100.5",
        ".5",
        "2e1",
        "12,50",
    ]
    numbers += ["40 yrs", "20d", "NaN", "Infinity", "２０", str(MAX_BIGINT + 1)]
    numbers += ["200.0", '"200"', "\t20"]
    texts = [
        '"a;b ""c"""',
        "back\\slash",
        '"ends in\\"',
        " padded ",
        "  ",
        "#hash",
        "ë\U0001f697",
    ]
    return [
        *(
            make_line(**{f: cell})
            for f in ("driver_age", "price", "deductible")
            for cell in numbers
        ),
        *(
            make_line(**{f: cell})
            for f in ("policy_number", "vehicle_make")
            for cell in texts
        ),
        *(
            make_line(policy_start_date=text)
            for text in ("2024-05-01", "", "2026-01-01 00:00:00")
        ),
        *(
            make_line(),
            make_line(),
            make_line() + ";surplus",
            make_line() + ";",
            "7;AB-123",
            ";" * 10,
            "",
            "  ",
        ),
        *("\t", " \t\t", ";".join(FIELDS)),
    ]


def _make_events(rng):
    prices = [Decimal("9999999999.99"), Decimal("1.00"), Decimal("0.99"), None]

    def make_event(event_id):
        vehicle = {
            "plate_number": rng.choice(["AB-123", "AB-123", "ab-123", None]),
            "vehicle_make": rng.choice(["Tovrek", None]),
            "vehicle_year": rng.choice([2017, 2017, 1885, None]),
        }
        cover = {
            "price": rng.choice(prices),
            "deductible": rng.choice([200.0, 200.0, 200.5, math.nan, None]),
        }
        return {
            "event_id": event_id,
            "emitted_at": _random_timestamp(rng),
            "policy_number": rng.choice(EDGE_CASE_VALUES["policy_number"]),
            "driver": rng.choice([{"driver_age": 30}, {"driver_age": 17}, {}, None]),
            "vehicle": rng.choice([vehicle, vehicle, {}, None]),
            "cover": rng.choice([cover, cover, None]),
            "policy_start_date": rng.choice(
                [_random_timestamp(rng), utc("2025-01-01"), None]
            ),
            "policy_end_date": rng.choice([date(2025, 1, 1), date(9999, 12, 31), None]),
            "other_driver_ages": rng.choice([None, [], [None], [30, None, 50]]),
            "seal": rng.choice([None, b"", b"\x00\xff"]),
            "remarks": rng.choice(EDGE_CASE_VALUES["vehicle_make"]),
        }

    events = [make_event(event_id) for event_id in range(80)]
    return events + rng.choices(events, k=25) + [events[0]] * 50


def _make_deliveries(rng):
    # Covers a branching chain, a self-reference, a cycle with a tail, and a dangling reference.
    replaced_file_ids = {2: 1, 3: 2, 4: 2, 5: 4, 6: 6, 7: 8, 8: 9, 9: 7, 10: 9, 11: 99}
    return [
        {
            "file_id": file_id,
            "file_name": "cover.dat",
            "file_format": "PARQUET",
            "landed_at": _random_timestamp(rng),
            "sender": rng.choice(["north", "North", "", None]),
            "declared_rows": rng.choice([None, 0, 40, 1000]),
            "rule_set": [None, "ages", "dates", "draft", "dotted", "Ages"][file_id % 6],
            "replaces_file_id": replaced_file_ids.get(file_id),
        }
        for file_id in [*range(1, NUM_FILES - 1), 50, 51]
    ]


def _make_corrections(rng, records):
    values = [None, "", "30", "+30", " 30", "30.5", "1e2", "200", str(MAX_BIGINT + 1)]
    values += ["Casco", "AB-123"]

    def make_correction(correction_id):
        target = rng.choice(records[:8] if correction_id % 3 == 0 else records)
        return {
            "correction_id": correction_id,
            "record_id": rng.choice([target["record_id"]] * 8 + [None, 10**9]),
            "field_name": rng.choice([*FIELDS, "PRICE", "paint", None]),
            "new_value": rng.choice(values),
            "corrected_at": target["received_at"] + rng.choice(_OFFSETS),
        }

    corrections = [make_correction(correction_id) for correction_id in range(400)]
    return corrections + rng.choices(corrections, k=80)


def _make_field_rules():
    rules = [
        ("ages", "driver_age", "minAge18"),
        ("ages", "driver_age", "minAge18"),
        ("ages", "driver_age", "notNull"),
        ("dates", "policy_start_date", "startBeforeEnd"),
        ("draft", "price", "validPrice"),
        ("draft", "price", "positive"),
        ("dotted", "price.validPrice", ""),
    ]
    return [
        {
            "rule_id": rule_id,
            "rule_set": rule_set,
            "field_name": field,
            "rule_name": rule,
        }
        for rule_id, (rule_set, field, rule) in enumerate(rules)
    ]


def _make_order_lines(rng):
    numbers = [5.0, 5.0, 5.0, 0.0, 0.5, math.nan, None]
    return [
        {
            "l_orderkey": i // 3,
            "l_partkey": rng.choice([1, 1, None]),
            "l_linenumber": rng.choice([1, None]),
            **{
                name: rng.choice(numbers)
                for name in ("l_quantity", "l_extendedprice", "l_tax")
            },
            "l_returnflag": rng.choice(["N", "N", " ", None]),
            "l_shipdate": rng.choice([datetime(2024, 3, 10, 2, 30), None]),
        }
        for i in range(60)
    ]
