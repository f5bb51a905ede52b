"""Edge-case rows for every rule, to be added to a directory of regular test tables.

All rows, including the malformed text and JSON, are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    INF,
    NAN,
    NULL_WEATHER,
    noon_plus,
    call,
    make_prediction,
    report,
    make_request_trip,
    trip,
)
from tripgauge.sources.schemas import NUMERIC_INPUT_COLUMNS, TABLE_SCHEMAS

_BASE_ID = 10**15  # Larger than any sequence number in the regular rows.
_DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    rows_by_table = {
        "trips_raw": _with_sequential_ids("feed_seq", _raw_trips()),
        "trips_archive": _archived_trips(),
        "trips_text": _with_sequential_ids("line_seq", _raw_text_rows()),
        "weather_daily": [{"report_seq": _BASE_ID, "weather_date": date(2025, 12, 23)}],
        "holidays": [{"holiday_date": date(2025, 12, 23)}] * 2,
        "trip_requests": _with_sequential_ids("request_seq", edge_case_requests()),
        "prediction_log": _logged_predictions(),
        "prediction_writes": _with_sequential_ids("write_seq", _prediction_writes())
        * 2,
        "feedback_events": _reports() * 2,
        "http_calls": _with_sequential_ids("call_id", _http_requests()),
        "model_runs": _runs(),
    }
    for name in TABLE_SCHEMAS:
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        edge_cases = pa.Table.from_pylist(rows_by_table.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, table]), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _with_sequential_ids(column: str, rows: list[dict]) -> list[dict]:
    return [{column: _BASE_ID + index, **row} for index, row in enumerate(rows)]


def _raw_trips() -> list[dict]:
    zero_distance = {"dropoff_latitude": 40.75, "dropoff_longitude": -73.98}
    rows = [
        *(
            trip(**{name: value})
            for name in NUMERIC_INPUT_COLUMNS
            for value in (None, NAN, INF, -INF)
        ),
        *(trip(minutes) for minutes in (0, -1, 1, 0.999999, 300, 300.000001)),
        trip(pickup_datetime=_DST_GAP_TIME),
        trip(45, pickup_datetime=datetime(2025, 11, 2, 1, 30, 0, 123456)),
        trip(pickup_latitude=40.55, pickup_longitude=-74.10, minutes=60),
        trip(pickup_latitude=-33.9, pickup_longitude=151.2),
        trip(pickup_latitude=120.0),
        trip(90, **zero_distance),
        trip(weather_condition=""),
        trip(store_and_fwd_flag="\U0001f695"),
        trip(store_and_fwd_flag="Ｙ"),
        *(
            trip(trip_id=trip_id)
            for trip_id in (None, None, "", "", " ", "twin", "Twin", "twin")
        ),
        trip(batch_id=_BASE_ID, pickup_datetime=None, vendor_id=None, **NULL_WEATHER),
        trip(batch_id=-1, **NULL_WEATHER),
    ]
    return [{"trip_id": f"odd-{index}", **row} for index, row in enumerate(rows)]


def _archived_trips() -> list[dict]:
    """Return enough trips with the same pickup time that a split boundary must fall among them."""
    tied_trips = [
        trip(pickup_datetime=datetime(2024, 9, 15, 8), minutes=5 + n % 40)
        for n in range(600)
    ]
    rows = [
        *tied_trips,
        trip(pickup_datetime=datetime(2024, 3, 10, 2, 30), **NULL_WEATHER),
    ]
    prefixes = ("T", "t", "Ｔ", "\U0001d413")
    return [{**row, "trip_id": f"{prefixes[n % 4]}{n}"} for n, row in enumerate(rows)]


def _raw_text_rows() -> list[dict]:
    numbers = [
        "1.",
        ".5",
        ".",
        "-0",
        "1e999",
        "1e-999",
        "0x10",
        "1d",
        "1_0",
        "١",
        "2\n",
        "\t2",
    ]
    numbers += [
        "2147483647",
        "2147483648",
        "-2147483648",
        "2.0",
        "2.5",
        "Infinity",
        "   ",
        "1 2",
    ]
    timestamps = [
        "2025-02-29 00:00:00",
        "2024-02-29T23:59:59.999999",
        "2025-01-01 24:00:00",
        "2025",
    ]
    timestamps += ["2025-01-01 00:00:60", "2025-1-1 0:0:0", "2025-01-01 00:00:00Z"]
    timestamps += ["2025-03-09 02:30:00", "  2025-01-01T00:00:00.5 "]
    timestamps += [
        "2025-01-01 00:00:00.1234567",
        "2025-01-01 00:00:00.",
        "2025-01-01 00:00",
    ]
    return [
        *({"vendor_id": text, "wind_kph": text} for text in numbers),
        *({"pickup_datetime": text, "trip_id": " x "} for text in timestamps),
    ]


def edge_case_requests() -> list[dict]:
    valid_trip = make_request_trip()
    trip_json = json.dumps(valid_trip)
    invalid_bodies = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        f"[{trip_json}]",
        trip_json[:-1],
        trip_json + " x",
    ]
    invalid_bodies += [
        trip_json + trip_json,
        f"{trip_json},{trip_json}",
        trip_json + "]}",
        trip_json.replace('"', "'"),
        "{}",
    ]
    invalid_bodies += [trip_json.replace("0.4", "NaN"), trip_json[:-1] + ",}"]
    timestamps = [
        "2025-02-30T10:00:00",
        "2025-06-01",
        "2025-06-01T10:00:00+25:00",
        20250601,
        None,
    ]
    timestamps += [
        "2025-03-09T02:30:00Z",
        "2025-06-01T10:00:00.25-04:00",
        "2025-06-01T10:00+0530",
    ]
    timestamps += [
        "20240715T083000",
        "2024-07-15T08:30:00,5",
        "2024-07-15 08:30:00",
        "2024-07-15T08",
    ]
    timestamps += [
        "20240715T0830-04",
        "2024-0715T08:30",
        "20240230T083000",
        "2024-W29-1T08:30:00",
    ]
    timestamps += ["2020W537T23", "2024-W53-1T08:30", "2025-W01-1T00:00"]
    single_bodies = [
        *invalid_bodies,
        f"\n {trip_json}\t",
        trip_json[:-1] + ', "traffic_index": 7}',
        '{"traffic_index": 7, "note": 1, "note": 2, ' + trip_json[1:],
        '{"traffic_index": 7, ' + trip_json[1:],
        *(make_request_trip(pickup_datetime=timestamp) for timestamp in timestamps),
        *(
            make_request_trip(traffic_index=v)
            for v in (0, 1, 1.0001, "0.5", "", True, [0.5], {}, 1e-3)
        ),
        *(make_request_trip(vendor_id=value) for value in (None, 0, 2.0, 2.5, "3")),
        *(
            make_request_trip(passenger_count=value)
            for value in (None, 6, 7, 1.5, 1e300)
        ),
        *(make_request_trip(without=[key]) for key in valid_trip),
        make_request_trip(**NULL_WEATHER),
        make_request_trip(wind_kph=None, vendor_id=9),
        make_request_trip(precipitation_mm=0.1),
        make_request_trip(precipitation_mm=0.1, weather_condition="Snow"),
        make_request_trip(Vendor_ID=1, trips=[]),
    ]
    batch_bodies = [
        *invalid_bodies,
        *({"trips": [valid_trip] * size} for size in (0, 1, 2, 500, 501)),
        *(
            {"trips": value}
            for value in (
                None,
                valid_trip,
                f"[{trip_json}]",
                [valid_trip, None],
                [[valid_trip]],
            )
        ),
        {"trips": [valid_trip, make_request_trip(wind_kph=-1), {}]},
        {"trips": [valid_trip], "note": None},
        *(
            f'{{"trips": {first}, "trips": [{trip_json}]}}'
            for first in ("[{}]", 5, [1], '"x"', "null")
        ),
        *(
            f'{{"trips": [{trip_json}], "trips": {last}}}'
            for last in (5, [1], json.dumps(f"[{trip_json}]"))
        ),
        *(
            f'{{"trips": 5, "trips": {last}}}'
            for last in (trip_json, [], f"[{trip_json}, 1]", f"[[{trip_json}]]")
        ),
    ]
    return [
        *map(call, single_bodies),
        *(call(body, "/predict/batch") for body in batch_bodies),
    ]


def _logged_predictions() -> list[dict]:
    payloads = [
        '{"traffic_index": "0.5", "wind_kph": 3}',
        '{"wind_kph": 3',
        '{"wind_kph": 3} x',
        "",
    ]
    payloads += [
        '[{"wind_kph": 3}]',
        '{"WIND_KPH": 3, "is_night": null, "hour_sin": [0]}',
        "null",
    ]
    outcome = {"actual_duration_min": 10.0}
    rounding_ties = (0.125, 0.375, 2.675, 1.005, 8.345)
    return [
        *(
            make_prediction(f"json-{n}", features_json=text)
            for n, text in enumerate(payloads)
        ),
        *(make_prediction(f"tie-{x}", x, distance_km=x / 10) for x in rounding_ties),
        *(
            make_prediction(f"same-{x}", x, model_version="flat", **outcome)
            for x in (10.0, 12.0, 70.0)
        ),
        make_prediction("zero", model_version="zero", actual_duration_min=0.0),
        make_prediction(
            "skipped-hour", 45.0, pickup_datetime=datetime(2025, 3, 9, 1, 45)
        ),
        make_prediction("newer-than-its-write", 30.0, noon_plus(hours=5), **outcome),
    ]


def _prediction_writes() -> list[dict]:
    hot_key_rows = [
        make_prediction("hot", float(n), noon_plus(minutes=n // 3 * 47))
        for n in range(300)
    ]
    return [
        *hot_key_rows,
        make_prediction("newer-than-its-write"),
        make_prediction("deadline"),
        make_prediction(""),
    ]


def _reports() -> list[dict]:
    rows = [
        ("hot", float(n % 50), noon_plus(minutes=n // 2 * 13 - 60)) for n in range(300)
    ]
    rows += [
        ("deadline", 5.0, noon_plus(hours=24)),
        ("deadline", 6.0, noon_plus(hours=24, microseconds=1)),
    ]
    rows += [
        ("deadline", minutes, noon_plus(hours=1))
        for minutes in (None, NAN, INF, 1440.0, 1440.1)
    ]
    rows += [
        (request_id, 7.0, noon_plus(hours=6))
        for request_id in ("newer-than-its-write", "", None, "HOT", "zero")
    ]
    return [report(_BASE_ID + index, *row) for index, row in enumerate(rows)]


def _http_requests() -> list[dict]:
    base = {"called_at_utc": noon_plus(), "http_method": "POST", "status_code": 200}
    zero_latency_batch = {**base, "endpoint": "/predict/batch", "latency_s": 0.0}
    return [
        *(
            {**base, "endpoint": "", "latency_s": latency}
            for latency in (0.0, 0.005, 5.0, 5.000001)
        ),
        *({**zero_latency_batch, "trip_count": n} for n in (0, 999)),
    ]


def _runs() -> list[dict]:
    def make_run(
        run_id: str,
        training_id: int,
        model_type: str,
        val_mae: float | None,
        **extra_fields,
    ) -> dict:
        return {
            "run_id": run_id,
            "training_id": training_id,
            "model_type": model_type,
            "started_at_utc": noon_plus(),
            "val_metrics": {"mae": val_mae},
            **extra_fields,
        }

    params_with_nulls = [
        {"param_name": "b", "param_value": "1"},
        {"param_name": "a"},
        None,
    ]
    return [
        *(
            make_run(f"big-{n}", -1, ("ridge", "other", "baseline")[n % 3], n % 7.0)
            for n in range(150)
        ),
        *(
            make_run(f"bad-{value}", -2, "ridge", value)
            for value in (None, NAN, INF, -INF)
        ),
        make_run(
            "alone",
            -3,
            "baseline",
            0.0,
            test_metrics={"mae": 0.0},
            params=params_with_nulls,
        ),
        make_run("again", -3, "baseline", NAN, rerun_of="alone"),
        make_run("itself", -3, "baseline", 1.0, rerun_of="itself"),
    ]
