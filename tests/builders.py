"""Builders for small test inputs. All names, logins and texts are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

from gridorders.sources.schemas import SCHEMAS, to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Default column values. Unless overridden, orders are monitored and interruptions qualify.
DEFAULTS = {
    "service_orders": {
        "cpu": 1,
        "gen": 1,
        "subtype": "722",
        "created_at": datetime(2025, 6, 1),
    },
    "order_notes": {"cpu": 1, "gen": 1},
    "dispatches": {"cpu": 1, "gen": 1},
    "poles": {"pole_status": "AT"},
    "interruptions": {
        "reference_date": "2025-12-01",
        "interruption_type": "ACIDENTAL",
        "electrical_zone": "REDE",
        "equipment_type": "FU",
        "equipment_code": "81234AB123",
    },
}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(
        [{**DEFAULTS.get(name, {}), **row} for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build the input table `name` from `rows`. Omitted columns get their default or null."""
    return spark.createDataFrame(make_arrow_table(name, rows), to_ddl(SCHEMAS[name]))


def sources(
    spark: SparkSession, **rows_by_table: Iterable[Mapping]
) -> dict[str, DataFrame]:
    """Build all input tables, leaving unspecified ones empty."""
    return {name: table(spark, name, rows_by_table.get(name, [])) for name in SCHEMAS}


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema such as 'id bigint, x double'."""
    dtypes = dict(column.split() for column in ddl.split(","))
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in dtypes.items()})
    records = [dict(zip(dtypes, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and optionally selecting only `columns`."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter, ignoring order but counting duplicates."""
    return Counter(collect_tuples(df, *columns))


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Rows for `table` or `sources`, from tuples and column names such as 'unit_id pole_id'."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    actual = collect_multiset(df)
    assert actual == Counter(expected), f"found {list(actual.elements())}"


def write_tables(
    output_dir: Path, rows_by_table: Mapping[str, Iterable[Mapping]]
) -> Path:
    for name in SCHEMAS:
        parquet.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random low-cardinality rows with many nulls, ties, duplicates and boundary cases."""
    rng = random.Random(seed)

    def random_rows(count: int, **values: Iterable) -> list[dict]:
        options = {name: list(choices) for name, choices in values.items()}
        return [
            {name: rng.choice(pool) for name, pool in options.items()}
            for _ in range(count)
        ]

    def deduplicate(rows: list[dict], *key: str) -> list[dict]:
        return list({tuple(row[name] for name in key): row for row in rows}.values())

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(rows + rows[::5], len(rows) + len(rows[::5]))

    start = datetime(2025, 10, 2, 12)
    microsecond = timedelta(microseconds=1)
    times = [
        None,
        datetime(2024, 12, 31, 23, 59),
        datetime(2025, 1, 1),
        datetime(2025, 3, 9, 2, 30),
    ]
    times += [
        start + timedelta(days=days) + offset * microsecond
        for days in (0, 30, 90)
        for offset in (0, 1)
    ]
    dates = [
        f"{start + timedelta(hours=36 * step):%Y-%m-%d %H:%M:%S}"
        for step in range(-3, 4)
    ]
    dates += [
        None,
        "",
        "2025-02-30",
        "2025-11/01",
        " 2025-11-01",
        "2025-11-01 24:00:00",
        "2025/09/30",
    ]
    dates += [
        "2025/10/02",
        "2025/10/02 11:59:59",
        "2025/11/01 12:00:00",
        "2025-07-04 12:00:00",
    ]
    dates += [
        "2025-12-01 12:00:00",
        "2025-12-31",
        "2026-03-31",
        "2026-04-01",
        "2025-03-09 02:30:00",
    ]
    codes = ["81234AB123", "81234AB124", "81234AB133", "80000GERAL"]
    texts = [
        None,
        "",
        "ver rede",
        "Ver  rede.",
        "#GML",
        "#gml #VCQSD2 #obra #obra",
        "#VCQSD #GML 🙂",
    ]
    texts += [
        f"chave {code}" for code in (*codes, "81234ab123", "81234AB134", "8１234AB123")
    ]
    texts += [
        "81234AB12381234AB124",
        "tel 5548999123456",
        "a b c d e f",
        "a b c d e f g",
        "ﬁ",
    ]
    logins = [
        None,
        "",
        "C7",
        "c007",
        "T8x2",
        "E9",
        " C7",
        "W7",
        "CENTRAL",
        "C７",
        "C" + "9" * 20,
    ]
    readings = [None, math.nan, math.inf, 0.0, 10.5, 10.5, 20.25, 30.0]
    version_cols = {
        "order_no": [*range(1, 70), *[7] * 20],
        "cpu": [1, 1, 2],
        "gen": [1, 1, 2, 3],
    }
    crew_cols = {"crew_id": [1, 2, 3], "crew_type": [1, 2]}
    type_cols = {
        "order_type": [None, 1, 2],
        "subtype": [None, "722", "722", "722", "669", "722 ", "215"],
    }
    status_cols = {"status_type": [None, 1], "status_code": [None, "AB", "CO"]}
    labels = [None, "Água", "água", "Zona"]

    orders = random_rows(
        150,
        **version_cols,
        **type_cols,
        **status_cols,
        unit_id=[None, 1, 1, 1, *range(2, 28)],
        created_at=times,
        created_by=logins,
        status_at=times,
        status_by=logins,
        concluded_at=[None] * 12 + times,
        conclusion_code=[None, 1, 2],
        locality_id=[None, *range(1, 8)],
    )
    extra_versions = [{**row, "gen": gen} for row in orders[::3] for gen in (1, 2, 3)]
    orders = deduplicate(orders + extra_versions, *version_cols)
    code_lists = (
        deduplicate(
            random_rows(6, list_name=["status"], label=labels, **status_cols),
            *status_cols,
        )
        + deduplicate(
            random_rows(9, list_name=["subtype"], label=labels, **type_cols), *type_cols
        )
        + deduplicate(
            random_rows(
                9,
                list_name=["conclusion"],
                conclusion_code=[1],
                label=labels,
                **type_cols,
            ),
            *type_cols,
        )
        + deduplicate(
            random_rows(6, list_name=["area"], area_id=[None, 1, 2, 3], label=labels),
            "area_id",
        )
    )
    locality_cols = dict.fromkeys(list(SCHEMAS["localities"])[1:], (None, "A", "B"))
    shared_note = {"description": "ver rede", "execution_note": None}
    shared_visit = {"service_started_at": start, "km_start": 1.0, "km_end": 2.0}
    return {
        "service_orders": with_duplicates(orders),
        "order_notes": with_duplicates(
            random_rows(
                420,
                **version_cols,
                description=texts,
                execution_note=[None, None, "poda feita"],
            )
            + [{**row, **shared_note} for row in extra_versions[:90]]
        ),
        "dispatches": with_duplicates(
            random_rows(
                400,
                **version_cols,
                service_started_at=times,
                km_start=readings,
                km_end=readings,
                crew_id=[None, 1, 1, 2, 9],
                crew_type=[None, 1, 1, 2],
            )
            + [{**row, **shared_visit} for row in extra_versions[30:]]
        ),
        "crews": deduplicate(random_rows(8, **crew_cols, crew_name=labels), *crew_cols),
        "consumer_units": deduplicate(
            random_rows(
                70,
                unit_id=range(1, 26),
                book_code=[None, "007"],
                pole_id=[None, *range(1, 20)],
            ),
            "unit_id",
        ),
        "poles": with_duplicates(
            random_rows(
                60,
                pole_id=range(1, 19),
                pole_status=["AT", "AT", "AT", "at", "DS", None],
                easting=[
                    None,
                    math.nan,
                    0.0,
                    *(499_900.0 + 100 * step for step in range(8)),
                ],
                northing=[
                    None,
                    math.nan,
                    *(7_199_900.0 + 100 * step for step in range(8)),
                ],
            )
        ),
        "unit_areas": with_duplicates(
            random_rows(
                90,
                unit_id=range(1, 29),
                area_id=[None, 1, 2, 3, 4],
                valid_to=[None] * 6 + times,
            )
        ),
        "interruptions": with_duplicates(
            random_rows(
                900,
                reference_date=dates,
                interruption_type=["ACIDENTAL"] * 9 + [None, "acidental"],
                electrical_zone=["REDE"] * 9 + [None, "REDE "],
                equipment_type=[None, "PT", "PT", "PT", "FU", "T", "pt", "JP", "UC"],
                equipment_code=[None, "81234ab123", *codes[1:], *codes[:1] * 15],
                net_impact=[None, math.nan, 0.0, -3.0, 0.1, 2.5, 40.0],
            )
        ),
        "localities": deduplicate(
            random_rows(12, locality_id=range(1, 7), **locality_cols), "locality_id"
        ),
        "code_lists": code_lists,
        "employees": with_duplicates(
            random_rows(
                12,
                employee_id=[None, "tbd", "7", " 007 ", "7.0", "8e0", "8", "9", "9.5"],
                employee_name=[None, "Ana", "Bia"],
                org_unit=[None, "OPS", "ENG"],
                employment_status=[None, "ATIVO", "AFASTADO"],
            )
        ),
        "area_status": [
            {"area_id": "1.0", "status": "\u00a0FORÇA Tarefa\t"},
            {"area_id": " 001", "status": "força tarefa"},
            {"area_id": "2", "status": "forca tarefa"},
            {"area_id": "2.5", "status": "força tarefa"},
            {"area_id": None, "status": "força tarefa"},
            {"area_id": "3", "area_name": "Sul", "status": None},
            {"area_id": "", "area_name": "", "status": None},
        ],
        "equipment_register": deduplicate(
            random_rows(
                30,
                entry_id=range(100),
                equipment_code=[
                    "81234ab123",
                    *codes[:3],
                    *(f"8000{n}ABCDE" for n in range(10)),
                ],
                pole_id=[None, *range(1, 20)],
                area_id=[None, 1, 2, 3, 9],
            ),
            "entry_id",
        ),
    }
