"""DataFrame test helpers and row factories with valid defaults. All names, contacts and movies are synthetic."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.concurrency import map_concurrently
from tripmill.plans.rides.tables import RIDES
from tripmill.schema import TableSpec
from tripmill.sources.dataset import export_path
from tripmill.sources.generated import create_literal_df

RIDES_HEADER = ",".join(RIDES.columns)


def create_df(
    spark: SparkSession, schema: str | TableSpec, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Decimals, dates and timestamps may be passed as strings."""
    ddl = schema if isinstance(schema, str) else schema.ddl
    names = StructType.fromDDL(ddl).names if isinstance(schema, str) else schema.columns
    return create_literal_df(
        spark,
        [row if isinstance(row, Mapping) else dict(zip(names, row)) for row in rows],
        ddl,
    )


def create_dfs(
    spark: SparkSession, tables: Mapping[TableSpec, list[dict]]
) -> dict[TableSpec, DataFrame]:
    return {spec: create_df(spark, spec, rows) for spec, rows in tables.items()}


def write_dataset(
    spark: SparkSession, data_dir: Path, tables: Mapping[TableSpec, list[dict]]
) -> str:
    map_concurrently(
        spark,
        tables,
        lambda spec: create_df(spark, spec, tables[spec]).write.parquet(
            export_path(str(data_dir), spec)
        ),
    )
    return str(data_dir)


def collect_rows(df: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_column(df: DataFrame, column: str | Column) -> list:
    return [value for (value,) in collect_rows(df, column)]


def evaluate(
    spark: SparkSession,
    func: Callable[[Column], Column],
    inputs: Iterable,
    data_type: str = "string",
) -> dict:
    """Apply a column function and return a dict mapping each input to its result."""
    inputs = list(inputs)
    result_df = create_df(
        spark, f"value {data_type}", [(value,) for value in inputs]
    ).select(func(F.col("value")))
    return {value: result for value, (result,) in zip(inputs, result_df.collect())}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def ride(ride_id: int, **overrides) -> dict:
    return {
        "ride_id": ride_id,
        "driver_name": "Asha Vel",
        "passenger_name": "Bo Tam",
        "pickup_city": "Northport",
        "dropoff_city": "Southport",
        "fare_amount": "100.00",
        "ride_distance_km": "5.00",
        "ride_status": "completed",
        "requested_at": "2026-07-01 10:00:00",
        "completed_at": "2026-07-01 10:20:00",
        "rating": "4.5",
        "payment_method": "cash",
    } | overrides


def ride_line(ride_id: int | str, **overrides) -> str:
    """Format a ride as a CSV line. Values are not escaped, so callers must handle quoting."""
    return ",".join(
        "" if value is None else str(value)
        for value in ride(ride_id, **overrides).values()
    )


def feed_line(line_id: int, line: str, day: int = 1, **overrides) -> dict:
    """Build a feed record from the daily file for ``day`` in July 2026, arriving at 23:00 that day."""
    file_metadata = {
        "file_name": f"rides_202607{day:02d}.csv",
        "arrived_at": f"2026-07-{day:02d} 23:00:00",
    }
    return {"line_id": line_id, "line": line} | file_metadata | overrides


def trip(trip_id: int, **overrides) -> dict:
    return {
        "trip_id": trip_id,
        "driver_id": 1,
        "passenger_id": 1,
        "pickup_location_id": 1,
        "dropoff_location_id": 1,
        "base_fare": "10.00",
        "tip_amount": "0.00",
        "discount_amount": "0.00",
        "surge_multiplier": "1.00",
        "distance_km": "5.00",
        "status": "completed",
        "requested_at": "2025-03-04 08:00:00",
        "completed_at": "2025-03-04 08:30:00",
        "recorded_at": "2025-03-04 09:00:00",
    } | overrides


def cancellation(trip_id: int, **overrides) -> dict:
    return {
        "trip_id": trip_id,
        "cancelled_at": "2025-03-04 08:05:00",
        "cancelled_by": "passenger",
    } | overrides


def driver(driver_id: int, **overrides) -> dict:
    defaults = {
        "name": f"Driver {driver_id}",
        "status": "active",
        "joined_at": "2024-01-01 00:00:00",
    }
    return {"driver_id": driver_id} | defaults | overrides


def passenger(passenger_id: int, **overrides) -> dict:
    defaults = {
        "name": f"Passenger {passenger_id}",
        "status": "active",
        "created_at": "2024-01-01 00:00:00",
    }
    return {"passenger_id": passenger_id} | defaults | overrides


def licence(license_id: int, driver_id: int, **overrides) -> dict:
    defaults = {
        "license_number": f"L-{license_id}",
        "expiry_date": "2030-01-01",
        "is_current": True,
    }
    return {"license_id": license_id, "driver_id": driver_id} | defaults | overrides


def assignment(
    assignment_id: int, vehicle_id: int, driver_id: int, **overrides
) -> dict:
    ids = {
        "assignment_id": assignment_id,
        "vehicle_id": vehicle_id,
        "driver_id": driver_id,
    }
    return ids | {"assigned_at": "2024-01-01 00:00:00"} | overrides


def location(location_id: int, **overrides) -> dict:
    return {"location_id": location_id, "city_name": f"City {location_id}"} | overrides


def payment_method(payment_method_id: int, **overrides) -> dict:
    return {
        "payment_method_id": payment_method_id,
        "name": f"method {payment_method_id}",
        "is_active": True,
    } | overrides


def promo_code(promo_code_id: int, **overrides) -> dict:
    defaults = {
        "code": f"CODE{promo_code_id}",
        "discount_type": "flat",
        "discount_value": "2.00",
        "is_active": True,
    }
    return {"promo_code_id": promo_code_id} | defaults | overrides


def movie_body(imdb_id: str, **overrides) -> str:
    payload = {
        "Title": f"Film {imdb_id}",
        "Rated": "PG",
        "Released": "07 Mar 1994",
        "Runtime": "95 min",
        "Genre": "Drama, Comedy",
        "Director": "Ila Morn, Teo Vask",
        "Language": "English",
        "Country": "Norland",
        "Ratings": [{"Source": "Rotten Tomatoes", "Value": "64%"}],
        "imdbRating": "7.4",
        "imdbVotes": "12,480",
        "imdbID": imdb_id,
        "BoxOffice": "$1,250",
        "Response": "True",
    }
    return json.dumps(payload | overrides)


def search_body(hit_ids: Iterable[str], total: object) -> str:
    hits = [
        {"Title": f"Film {imdb_id}", "imdbID": imdb_id, "Poster": "N/A"}
        for imdb_id in hit_ids
    ]
    return json.dumps({"Search": hits, "totalResults": str(total), "Response": "True"})


def response(
    response_id: int, text: str, body: str | None, page: int | None = None, **overrides
) -> dict:
    """Build a response record for a title request, or for a search request if ``page`` is set."""
    request = {
        "request_kind": "title" if page is None else "search",
        "request_text": text,
        "page_number": page,
    }
    return (
        {"response_id": response_id, "fetched_at": "2026-04-01 00:00:00", "body": body}
        | request
        | overrides
    )
