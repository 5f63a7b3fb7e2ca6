"""Small synthetic source tables covering the edge cases an upstream feed could send.

The CSV text below is intentionally malformed.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import make_trip, write_tables
from tripmart.schemas import DOCUMENTED_TRIP_SCHEMA, RAW_LOOKUP_SCHEMAS

LARGE_ID = 2**53 + 1
VENDORS = [1, 1, 1, 2, 3, 4, -5, LARGE_ID, LARGE_ID - 1, 99, None]
LOCATIONS = [10, 10, 10, 20, 20, 30, 40, 50, LARGE_ID, 77, None]

# Boundary dates around a vendor name change, the DST transition, the date horizon and the Unix epoch.
DAYS = [
    "2019-01-05",
    "2019-01-12",
    "2019-02-28",
    "2019-03-01",
    "2019-03-10",
    "2019-04-30",
    "2019-05-01",
] * 3
DAYS += [
    "2019-12-31",
    "2020-01-01",
    "2020-12-31",
    "2088-02-29",
    "1969-12-31",
    "1899-12-31",
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write the edge-case tables to ``output_dir`` and return its path."""
    lookups = {
        f"{name}{suffix}": [
            dict(zip(RAW_LOOKUP_SCHEMAS[name].names, row)) for row in rows
        ]
        for suffix, snapshot in (
            ("", _build_lookups()),
            ("_next", _build_updated_lookups()),
        )
        for name, rows in snapshot.items()
    }
    return write_tables(
        output_dir,
        raw_trips=_build_trips(random.Random(seed)),
        trip_file_lines=_build_file_lines(),
        **lookups,
    )


def _build_lookups() -> dict[str, list[tuple]]:
    long_history = [
        (1, f"Cab {n}", f"Cab {n + 1}", date(2018, 12, 1) + timedelta(days=n), None)
        for n in range(150)
    ]
    return {
        "taxi_vendors": [
            (1, " Cab 0 ", "A"),
            (1, "Cab 0", None),
            (2, None, "B"),
            (2, "Zed\t", "C"),
            (3, "   ", ""),
            (4, 'Café "交通", Ltd', "D"),
            (-5, "Cab 70", "E"),
            (6, "", "F"),
            (LARGE_ID, "line\nbreak\r\nand\rmore", "G"),
            (None, "Cab 0", "H"),
            (None, None, None),
        ],
        "vendor_name_changes": [
            *long_history,
            (2, "Other", "Zed", date(2019, 3, 1), "late, and\nover two lines"),
            (2, " Another", None, date(2019, 3, 1), "same day"),
            (2, None, None, date(2019, 5, 1), "\\"),
            (4, "Old", "Another", date(2019, 1, 6), None),
            (4, "Old", "Another", date(2019, 1, 6), None),
            (4, "Another", "Another", date(2019, 3, 10), "#1"),
            (4, "Undated", "Never", None, None),
            (99, "Unlisted", "Cab 1", date(2019, 2, 1), None),
            (None, "Nobody", "No one", date(2019, 2, 1), None),
            (None, "No one", "Nobody", date(2019, 4, 1), None),
        ],
        "taxi_zones": [
            (10, " Harbour ", "North "),
            (10, "Harbour", "South"),
            (20, "Harbour", "North\t"),
            (30, None, None),
            (40, "Île", "north"),
            (50, "\U0001f695", "North"),
            (50, "￮", "North"),
            (LARGE_ID, "Far", "South"),
            (None, "Nowhere", "South"),
        ],
        "rate_codes": [
            (1, " Meter"),
            (1, "Meter"),
            (2, None),
            (2, "Flat"),
            (None, "Unknown"),
        ],
        "payment_types": [
            (1, "Card"),
            (2, "Card "),
            (3, None),
            (4, "Cash"),
            (None, "Unknown"),
        ],
    }


def _build_updated_lookups() -> dict[str, list[tuple]]:
    """Build the next lookup snapshot: drop every fourth row and add new, updated and whitespace-padded rows."""
    added_rows = {
        "taxi_vendors": [
            (99, "Listed at last", None),
            (3, None, ""),
            (6, None, "F"),
            (-5, " Cab 70 ", "E"),
        ],
        "vendor_name_changes": [
            (3, "", "Renamed", date(2019, 3, 1), None),
            (4, "Undated", "Ever", None, ""),
        ],
        "taxi_zones": [(5, "New", "East"), (77, "", None), (40, "île", "North")],
        "rate_codes": [(8, "Pooled")],
        "payment_types": [(0, "Voucher"), (2, "CARD")],
    }
    return {
        name: [row for n, row in enumerate(rows) if n % 4 != 3] + added_rows[name]
        for name, rows in _build_lookups().items()
    }


def _build_trips(rng: random.Random) -> list[dict]:
    def maybe_inject_edge_case(
        default: float, *edge_cases: float | None
    ) -> float | None:
        return rng.choice(edge_cases) if rng.random() < 0.15 else default

    def generate_non_key_fields() -> dict:
        batch = rng.choice([1, 3, 4, 5])
        return {
            "passenger_count": maybe_inject_edge_case(rng.randint(1, 3), 0, -1, None),
            "trip_distance": maybe_inject_edge_case(
                rng.randint(1, 900) / 100,
                0.0,
                200.0,
                200.01,
                500.0,
                501.0,
                math.nan,
                None,
            ),
            "rate_code_id": rng.choice([1, 1, 2, 8, None]),
            "payment_type": rng.choice([1, 2, 3, 4, 9, None]),
            "fare_amount": maybe_inject_edge_case(
                rng.choice([6.5, 10.0, 10.01, 30.0]),
                0.0,
                -0.0,
                -4.0,
                60.0,
                60.01,
                400.0,
                None,
            ),
            "extra": rng.choice([0.5, None]),
            "surcharge": rng.choice([1.0, None, None]),
            "tip_amount": maybe_inject_edge_case(rng.choice([0.0, 2.0]), 1.005, None),
            "total_amount": maybe_inject_edge_case(
                rng.randint(1, 5000) / 100, 0.0, 1.005, -2.675, None
            ),
            "batch_id": f"batch_{batch:02}",
            "loaded_at": datetime(2019, batch, 1)
            + timedelta(days=rng.choice([1, 10, 31, 62])),
            "source_file": f"in/{rng.choice('ab')}.csv",
        }

    rows = []
    for _ in range(700):
        pickup = f"{rng.choice(DAYS)} {rng.randrange(24):02}:59:{rng.choice(['00', '30.900', '59.999999'])}"
        pickup_column = rng.choice(["pickup_location_id", "pu_location_id"])
        location_keys = {
            "pickup_location_id": None,
            pickup_column: rng.choice(LOCATIONS),
            "dropoff_location_id": rng.choice(LOCATIONS),
        }
        minutes = maybe_inject_edge_case(
            rng.choice([5, 12.505, 60, 75]), 0, -3, 180, 3000
        )
        rows.append(
            make_trip(
                maybe_inject_edge_case(pickup, None),
                minutes,
                vendor_id=rng.choice(VENDORS),
                **location_keys,
                **generate_non_key_fields(),
            )
        )

    rows += [{**rng.choice(rows), **generate_non_key_fields()} for _ in range(250)]
    rows += [{**rows[0], **generate_non_key_fields()} for _ in range(300)]
    rows += rng.sample(rows, 40)
    for _ in range(60):
        shifted_pickup = datetime(2019, 1, 12, 23, 50) + timedelta(
            seconds=rng.randrange(0, 1800, 20)
        )
        rows.append(
            make_trip(
                str(shifted_pickup),
                rng.randrange(30, 50) / 3,
                **generate_non_key_fields(),
            )
        )

    # Isolate non-finite amounts in their own dates and files so they don't propagate into other sums.
    for day, amount in ((1, math.nan), (2, math.inf), (3, -math.inf)):
        non_finite_fields = {
            "fare_amount": abs(amount),
            "total_amount": amount,
            "pickup_location_id": 40,
            "vendor_id": 3,
        }
        valid_fields = {
            "pickup_location_id": 40,
            "vendor_id": 3,
            "source_file": f"wild_{day}.csv",
        }
        rows.append(
            make_trip(
                f"2019-08-0{day} 09:00:00",
                batch=6,
                source_file=f"wild_{day}.csv",
                **non_finite_fields,
            )
        )
        rows += [make_trip(f"2019-08-0{day} 10:00:00", batch=6, **valid_fields)] * 2

    rows.append(make_trip("2019-06-01 12:00:00", batch=7, passenger_count=0))
    rows.append({**rows[1], "batch_id": "batch_08", "loaded_at": datetime(2019, 9, 1)})
    return rows


def _build_file_lines() -> list[dict]:
    short_header = "vendor_id,pickup_datetime,dropoff_datetime,pickup_location_id,fare_amount,passenger_count"
    files = {
        ("007", "plain.csv"): [
            ",".join(DOCUMENTED_TRIP_SCHEMA.names).upper(),
            "1,2019-01-05 08:00:00,2019-01-05 08:10:00,1,2.5,10,20,1,1,9.5,0,0.5,1,0.00,11.00,0",
            "1,2019-01-05T08:00:00,2019-01-05 08:10:00.0,1.0,2.5,10.0,20,1,1,8.5,0,0.5,1,0.00,10.00,0",
            "",
            f'{LARGE_ID}, 2019-03-10 02:30:00 ,2019-03-10 03:30:00.1234567,"2",'
            '1e1,1.9e1,+2e1,-1.9,.5,5.,"",,x,NaN,1d,  ',
            "9223372036854775808,2019-02-30 10:00:00,2019-01-05 24:00:00,2147483648,Infinity,\t1,0x1,1e-400,1e400,$3",
            "#4,2019-01-05,2019-1-5 1:2:3",
            ",,,",
            "4,2019-01-06 09:00:00,2019-01-06 09:30:00,0,1,10,20,1,1,5,0,0,0,0,5,0,surplus,fields",
            ",".join(DOCUMENTED_TRIP_SCHEMA.names).upper(),
        ],
        ("007", "odd name+%20=[1]é.csv"): [
            'Total_Amount,"Note, free",PU_LOCATION_ID,do_location_id,Surcharge,extra,'
            "total_amount,,Pickup_Datetime,ÉTAT",
            f'7.25,"said ""stop, here"" {"and more " * 2000}",10,20,0.75,0.5,999,,2019-01-12 23:59:59,ok',
            '"1,5",5" of snow,30,,,0.5,999,,2019-01-12 05:00:00,',
        ],
        ("b/2: late", "plain.csv"): [
            short_header + ",dropoff_location_id,batch_id",
            "1,2019-01-05 08:00:00,2019-01-05 08:10:00,10,1.5,1,20,forged",
            "2,2019-03-01 19:00:00,2019-03-01 19:10:00,20,12,1,10,forged",
        ],
        ("batch_04", "late.csv"): [
            short_header + ",DRIVER_NOTE,a.note,trip_date",
            "3,2019-04-30 07:00:00,,10,-1,1,zebra,first,clashes",
            '3,2019-04-30 07:00:00,,10,-1,1," apple, ""green""",second',
            "3,2019-04-30 08:00:00,,10,8,1",
            "3,2019-04-30 08:00:00,,10,8,1,noted",
        ],
        ("batch_05", "early.csv"): [
            short_header,
            "3,2019-04-30 07:00:00,,10,7,1",
            "3,2019-04-30 08:00:00,,10,8,0",
        ],
        ("c_all_bad", "bad.csv"): [
            short_header,
            "2,2019-03-02 13:00:00,2019-03-02 13:10:00,20,-12,1",
        ],
        ("d_empty", "header.csv"): [short_header],
    }
    return [
        {
            "batch_id": batch_id,
            "source_file": name,
            "line_no": line_no,
            "line_text": text,
        }
        for (batch_id, name), lines in files.items()
        for line_no, text in reversed(list(enumerate(lines, 1)))
    ]
