"""Generate a small edge-case dataset. All values are synthetic test data."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_csv_line, trip
from tripyard.months import Month
from tripyard.services import GREEN, YELLOW, Service

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_ZONES = [
    (1, "Harbour", "Tansy Wharf North", "Boro Zone"),
    (2, "Harbour", "Tansy Wharf North", "Boro Zone/Outer Borough"),
    (3, "Harbour", "Tansy Wharf North ", "boro zone"),
    (4, "Uplands", 'Kiln, "Old" Side', "Yellow Zone"),
    (7, "unknown", " Écluse \\ 🚕", "Airports"),
    (17, "Uplands", "Two\nLines", ""),
    (41, "Uplands", None, "Boro Zone"),
    (264, "Unknown", None, None),
    (265, None, "Beyond", None),
]
_ZONE_IDS = [1, 2, 3, 4, 4, 4, 7, 17, 17, 41, 264, 265, 999, -1, None]
_AMOUNTS = [
    0.0,
    -0.0,
    0.5,
    2.0,
    2.0,
    7.25,
    10.0,
    -7.5,
    0.0004,
    1.0000000005,
    nan,
    inf,
    -inf,
    None,
]
_DISTANCES = [0.0, -1.0, 1.0, 1.01, 0.0004, 3.5, 99.9, 99.9, 100.0, nan, inf, None]

_OLD_TIMES = [
    "2019-05-31 23:59:59",
    "2019-06-01 00:00:00",
    "2019-06-30 23:59:59",
    "2019-07-01 00:00:00",
    "2019-03-10 02:30:00",
    "2019-11-03 01:30:00",
    "2020-01-01 00:00:00",
    "2020-02-29 12:00:00",
    "2020-12-31 23:59:59",
    "2021-01-01 00:00:00",
    "1901-01-01 00:00:00",
    "2071-05-09 04:10:00",
    None,
]
_TIMES_2024 = [
    "2024-02-29 23:59:59",
    "2024-03-01",
    "2024-03-15",
    "2024-03-15 00:00:01",
    None,
]
_TIMES_2025 = [
    "2025-10-31 23:59:59",
    "2025-11-01",
    "2025-11-18 23:59:59",
    "2025-12-01",
    None,
]

_INSTANCE = {
    "fare_amount": 9.5,
    "trip_distance": 2,
    "PULocationID": "4",
    "payment_type": "1",
}
_BODIES = [
    None,
    "",
    "fare=12.5",
    "[]",
    '"instances"',
    '{"instances": [{"fare_amount": 9.5',
    '{"instances": [{}]} trailing text',
    '{"instances": [{}]}, {}',
    '{"instances": [{}]}]}',
    '{"instances":[{}]}],"x":[1',
    '{"instances":[{}]}],"length":36}junk',
    '{"instances":[{}]},"x":1',
    '{"instances":[{"PULocationID":{"a":1,"a":2}}]}',
    r'{"note": "\"\\", "instances": [{"PULocationID": "\u0034"}]}',
    '{"instances": [3, {"instances": [{}]}]}',
    '{"instances": [""]}',
    '{"instances": [{"note": 1, "note": 2}], "error": "none", "length": 0}',
    "[" * 5000,
    "null",
    "{'instances': [{}]}",
    '{"instances": []}',
    '{"instances": null}',
    '{"instances": {"fare_amount": 1}}',
    '{"instances": [{}, null]}',
    '{"instances": [{}, 3]}',
    '{"instances": [[{}]]}',
    '{"Instances": [{}]}',
    '[{"instances": [{}]}]',
    ' {\n"caller": "é", "instances": [{}]\n}\n',
    '{"instances": [{"FARE_AMOUNT": "x", "pulocationid": "4", "fare_amount": 1e1}]}',
    *(
        json.dumps({"instances": [_INSTANCE, {**_INSTANCE, key: value}]})
        for key in ("fare_amount", "PULocationID")
        for value in (
            None,
            "4",
            " 4",
            "04",
            "",
            "null",
            4,
            4.0,
            4.5,
            -1,
            True,
            [4],
            {"id": 4},
        )
    ),
]


def write_edge_case_tables(folder: Path) -> None:
    """Write every table of the edge-case dataset to ``folder``."""
    rng = random.Random(7)
    month_column = {"file_month": "date"}
    old_months = ["2019-01-01", "2019-06-01", "2019-12-01", "2020-01-01", "2021-01-01"]
    for service, num_trips in ((YELLOW, 400), (GREEN, 200)):
        rows = _trips(rng, service, num_trips, _OLD_TIMES, old_months)
        _write(
            folder,
            f"{service.name}_trips",
            service.layout | month_column,
            rows + _colliding_trips(service),
        )

    drifted_rows = _trips(
        rng, YELLOW, 100, _TIMES_2024, ["2024-01-01", "2024-03-01", "2024-07-01"]
    )
    for row in drifted_rows:
        row["passenger_count"] = rng.choice(
            [1.0, 2.0, -0.0, 1.5, nan, inf, 2.0**63, None]
        )
        row["ratecodeid"] = rng.choice([1.0, 1.0, 5.0, nan, 1e30, None])
    type_overrides = {
        "passenger_count": "double",
        "ratecodeid": "double",
        "payment_type": "int",
    }
    drifted_schema = (
        YELLOW.layout | type_overrides | {"airport_fee": "double"} | month_column
    )
    _write(folder, "yellow_trips_2024", drifted_schema, drifted_rows)

    recent_rows = _trips(rng, GREEN, 200, _TIMES_2025, ["2025-11-01"])
    _write(folder, "green_trips_2025", GREEN.layout | month_column, recent_rows)

    columns = {"locationid": "bigint", "borough": "string", "zone": "string"}
    columns |= {"service_zone": "string"}
    _write(folder, "zone_lookup", columns, _ZONES)
    _write_archive(folder)
    _write_releases(folder)
    _write_models_and_requests(rng, folder)


def copy_with_empty_fact_tables(source: Path, folder: Path) -> None:
    """Copy a dataset, keeping only the schema of the trip, CSV line and request tables."""
    for path in source.glob("*.parquet"):
        table = pq.read_table(path)
        is_reference_table = path.stem in (
            "zone_lookup",
            "trip_files",
            "republished_files",
            "tip_models",
        )
        pq.write_table(
            table if is_reference_table else table.slice(0, 0), folder / path.name
        )


def _trips(
    rng: random.Random,
    service: Service,
    num_trips: int,
    timestamps: list[str | None],
    months: list[str],
) -> list[dict]:
    rows = []
    for _ in range(num_trips):
        pickup = rng.choice(timestamps)
        if pickup and rng.random() < 0.5:
            pickup = str(
                datetime.fromisoformat(pickup) + timedelta(seconds=rng.randint(-9, 9))
            )
        values = {
            "vendorid": rng.choice([1, 1, 2, 2, -1, None]),
            "pickup": pickup,
            "dropoff": rng.choice(timestamps),
            "passenger_count": rng.choice([0, 1, 1, 6, None]),
            "trip_distance": rng.choice(_DISTANCES),
            "store_and_fwd_flag": rng.choice(["N", "Y", "", "é", None]),
            "payment_type": rng.choice([0, 1, 1, 1, 2, 3, 4, 5, 6, 7, None]),
            "trip_type": rng.choice([1, 2, None]),
            "mta_tax": 0.3,
            "total_amount": rng.choice([*_AMOUNTS, 12345678.5]),
            "file_month": rng.choice(months),
        }
        values |= {
            name: rng.choice(_ZONE_IDS) for name in ("pulocationid", "dolocationid")
        }
        for name in ("fare_amount", "tip_amount", "tolls_amount"):
            values[name] = rng.choice(_AMOUNTS)
        rows += [trip(service, **values) for _ in range(rng.choice([1, 1, 1, 3]))]
    return rows


def _colliding_trips(service: Service) -> list[dict]:
    """Return distinct trips with colliding fingerprints, from files in different years."""
    return [
        trip(service, pulocationid=4, dolocationid=17, extra=1e30),
        trip(service, pulocationid=41, dolocationid=7, file_month="2020-01-01"),
        trip(service, pickup="2019-02-02 02:02:02", dropoff=None),
        trip(
            service, pickup=None, dropoff="2019-02-02 02:02:02", file_month="2021-01-01"
        ),
    ]


def _write_archive(folder: Path) -> None:
    files, lines = [], []
    for service in (GREEN, YELLOW):
        header = ",".join(service.layout).upper()
        standard, nonstandard, malformed = _csv_lines(service, header)
        reversed_column_lines = [
            ",".join(reversed(line.split(","))) for line in (header, *standard)
        ]
        lines_by_month = {
            "2019-01": (header, *standard, *standard[:2]),
            "2019-02": (header, *standard[:3], *nonstandard),
            "2019-03": [line.rpartition(",")[0] for line in (header, *standard)],
            "2019-04": [f"{line},note" for line in (header, *standard)],
            "2019-05": reversed_column_lines,
            "2019-06": (header,),
            "2020-01": (header, *nonstandard, make_csv_line(service, vendorid=6)),
            "2020-02": (
                header,
                *standard,
                *malformed,
                make_csv_line(service, vendorid=7),
            ),
            "2021-01": (header, *standard, *[make_csv_line(service, vendorid=7)] * 5),
            "2021-02": (header, make_csv_line(service, vendorid=8), ""),
            "2021-03": (header,),
        }
        for index, (month_label, (first_line, *data_lines)) in enumerate(
            lines_by_month.items()
        ):
            month = Month.parse(month_label)
            published_at = datetime(2022, 1, 1) - timedelta(days=index // 2)
            file_name = service.csv_name(month)
            files.append(
                (file_name, service.name, month.first_day, published_at, first_line)
            )
            lines += [(file_name, line) for line in data_lines]
    lines.append(("green_tripdata_2021-04.csv.gz", make_csv_line(GREEN, vendorid=9)))

    columns = {"source_file": "string", "service": "string", "file_month": "date"}
    columns |= {"published_at": "timestamp_ntz", "header_text": "string"}
    _write(folder, "trip_files", columns, files)
    lines_with_ids = [(index * 3 - 50, *line) for index, line in enumerate(lines)]
    columns = {"line_id": "bigint", "source_file": "string", "line_text": "string"}
    _write(folder, "trip_csv_lines", columns, reversed(lines_with_ids))


def _write_releases(folder: Path) -> None:
    """Write republished files with fixes, new malformed lines, and a new trip repeated across months."""
    releases, lines = [], []
    for service in (GREEN, YELLOW):
        new_line, higher_tip_line = (
            make_csv_line(service, vendorid=11, tip_amount=tip) for tip in (1, 2)
        )
        for day, month_label, data_lines in [
            (
                3,
                "2021-02",
                [
                    make_csv_line(service, vendorid=8),
                    make_csv_line(service, vendorid=12),
                ],
            ),
            (2, "2021-01", [new_line, new_line]),
            (
                2,
                "2019-01",
                [higher_tip_line, make_csv_line(service, vendorid=11, fare_amount=3)],
            ),
            (1, "2021-02", [new_line, ""]),
            (4, "2019-02", []),
        ]:
            month = Month.parse(month_label)
            published_at = datetime(2022, 2, day)
            lines += [
                (len(lines) + i, len(releases), line)
                for i, line in enumerate(data_lines)
            ]
            file_metadata = service.csv_name(month), service.name, month.first_day
            releases.append(
                (len(releases), *file_metadata, published_at, ",".join(service.layout))
            )
    columns = {"release_id": "bigint", "source_file": "string", "service": "string"}
    columns |= {
        "file_month": "date",
        "published_at": "timestamp_ntz",
        "header_text": "string",
    }
    _write(folder, "republished_files", columns, releases)
    columns = {"line_id": "bigint", "release_id": "bigint", "line_text": "string"}
    _write(folder, "republished_csv_lines", columns, lines)


def _csv_lines(service: Service, header: str) -> tuple[list[str], list[str], list[str]]:
    standard = [
        make_csv_line(service, pickup=time)
        for time in _OLD_TIMES
        if time != "2019-03-10 02:30:00"
    ]
    nonstandard = [
        make_csv_line(
            service,
            vendorid="1.0",
            pulocationid="04",
            fare_amount="10.00",
            tip_amount="9.",
        ),
        make_csv_line(service, pulocationid=41, dolocationid=7, trip_distance=".50"),
        make_csv_line(service, vendorid="-2147483648", passenger_count="2147483647.00"),
        make_csv_line(
            service, vendorid=".0", fare_amount="12345678.50", trip_distance="0.00040"
        ),
        make_csv_line(service, vendorid=3, store_and_fwd_flag=' "é\rx\\ '),
        "," * (len(service.layout) - 1),
    ]
    # Intentionally malformed lines.
    malformed = [
        "",
        "",
        " ",
        header,
        standard[0][:30],
        standard[0] + ",",
        standard[0] + "\r",
        "9" * 5000,
    ]
    malformed += [
        make_csv_line(service, passenger_count=bad)
        for bad in ("1.5", "2147483648", " 1", "+1")
    ]
    malformed += [
        make_csv_line(service, fare_amount=bad)
        for bad in ("NaN", "1e3", "$5", "-", ".", "٣")
    ]
    malformed += [
        make_csv_line(service, pickup=bad, tip_amount="1.2.3")
        for bad in (
            "2019-02-29 00:00:00",
            "2019-01-01 24:00:00",
            "2019-1-1 00:00:00",
            "2019-01-01",
        )
    ]
    return standard, nonstandard, malformed


def _write_models_and_requests(rng: random.Random, folder: Path) -> None:
    terms = [
        ("fare_amount", ""),
        ("trip_distance", ""),
        ("passenger_count", ""),
        ("weather", ""),
    ]
    terms += [("payment_type", "1"), ("payment_type", "2"), ("dolocationid", "17")]
    terms += [("pulocationid", zone) for zone in ("1", "4", "-1", "null")]
    models = [(version, "intercept", "", 0.5, 1.0) for version in (2, 10)]
    models += [
        (
            version,
            *term,
            rng.choice([0.0, rng.uniform(-1, 1), rng.uniform(0, 2)]),
            rng.random(),
        )
        for version in (2, 9, 10)
        for term in terms
    ]
    columns = {"model_version": "bigint", "feature": "string", "category": "string"}
    _write(
        folder,
        "tip_models",
        columns | {"weight": "double", "train_mean": "double"},
        models,
    )

    payloads = [(version, body) for version in (None, 2, 3) for body in _BODIES]
    requests = [
        (request_id, datetime(2025, 12, 1), *payload)
        for request_id, payload in enumerate(payloads)
    ]
    columns = {"request_id": "bigint", "received_at": "timestamp_ntz"}
    columns |= {"model_version": "bigint", "body": "string"}
    _write(folder, "tip_requests", columns, requests + requests[::3])


def _write(
    folder: Path, table_name: str, columns: Mapping[str, str], rows: Iterable
) -> None:
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), folder / f"{table_name}.parquet"
    )
