"""Tests for Parquet, workbook and database sources. All data and credentials are synthetic."""

from dataclasses import replace
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql.functions import lit
from gridorders.plans.impact import equipment_impact_totals
from gridorders.plans.staff import employee_directory_load
from gridorders.sources.catalog import SeparateCodeLists
from gridorders.sources.exports import Export, InterruptionExports
from gridorders.sources.parquet import ParquetFiles
from gridorders.sources.portuguese import PORTUGUESE_COLUMNS
from gridorders.sources.schemas import CODE_LIST_KEYS, SchemaError
from gridorders.sources.tables import Tables
from tests.builders import make_arrow_table, collect_multiset, table, collect_tuples


def test_schema_error_names_missing_column(spark, tmp_path):
    parquet.write_table(
        make_arrow_table("crews", []).drop_columns("crew_name"),
        tmp_path / "crews.parquet",
    )
    with pytest.raises(SchemaError, match="crews.parquet lacks the columns crew_name"):
        Tables(spark, tmp_path).check("crews")


def test_lossy_cast_raises_schema_error(spark):
    crews_df = table(spark, "crews", []).withColumn("crew_id", lit(1.5))
    with pytest.raises(SchemaError, match="crew_id is double"):
        Tables(spark, {"crews": crews_df}).check("crews")


def test_column_names_and_types_are_conformed_to_schema(spark):
    raw_df = spark.sql(
        "SELECT 'x' AS extra, 'Leve' AS CREW_NAME, 7BD AS Crew_Id, 1 AS crew_type"
    )
    crews_df = Tables(spark, {"crews": raw_df})["crews"]
    assert crews_df.dtypes == [
        ("crew_id", "bigint"),
        ("crew_type", "bigint"),
        ("crew_name", "string"),
    ]
    assert collect_tuples(crews_df) == [(7, 1, "Leve")]


def test_union_of_separate_code_lists_matches_combined_table(spark, data_dir, tmp_path):
    combined = Tables(spark, data_dir / "sf0.001")
    list_sources = {}
    for name in CODE_LIST_KEYS:
        entries_df = combined.code_list(name).withColumnRenamed(f"{name}_name", "label")
        entries_df.write.parquet(f"{tmp_path}/{name}")
        list_sources[name] = ParquetFiles(f"{tmp_path}/{name}")
    unioned = Tables(spark, {"code_lists": SeparateCodeLists(list_sources)})
    assert collect_multiset(unioned["code_lists"]) == collect_multiset(
        combined["code_lists"]
    )


@pytest.fixture
def nanosecond_folder(tmp_path):
    timestamps = pa.array([1_764_547_200_000_001_999, -1, None], pa.timestamp("ns"))
    arrow_table = make_arrow_table("interruptions", [{"net_impact": 5.0}] * 3)
    parquet.write_table(
        arrow_table.set_column(0, "reference_date", timestamps),
        tmp_path / "export.parquet",
    )
    return str(tmp_path)


@pytest.mark.parametrize("named", [["reference_date"], None])
def test_jobs_accept_timestamps_in_place_of_date_strings(
    spark, nanosecond_folder, named
):
    source = ParquetFiles(nanosecond_folder, named)
    totals_df = equipment_impact_totals(spark, {"interruptions": source})
    assert collect_tuples(totals_df) == [("81234AB123", "C", 1, 5.0)]


def test_exports_with_different_schemas_are_read_as_one_source(spark, tmp_path):
    column_mapping = PORTUGUESE_COLUMNS["interruptions"]

    def write_export(filename, dates, date_formats=(), columns=column_mapping):
        arrow_table = make_arrow_table(
            "interruptions", [{"net_impact": 1.0}] * len(dates)
        )
        without_date = arrow_table.rename_columns(column_mapping).drop_columns(
            "data_referencia"
        )
        parquet.write_table(
            without_date.append_column("Data_Referencia", [dates]), tmp_path / filename
        )
        return Export(
            ParquetFiles(str(tmp_path / filename), columns=columns), date_formats
        )

    string_export = write_export(
        "a", ["2025-12-01T10:07:09.250", "2025-12-01"], ["yyyy-MM-dd'T'HH:mm:ss.SSS"]
    )
    exports = InterruptionExports(
        [string_export, write_export("b", [date(2025, 12, 2)])]
    )
    assert collect_multiset(exports.unified(spark), "export_no", "reference_at") == {
        (0, datetime(2025, 12, 1, 10, 7, 9, 250_000)): 1,
        (0, None): 1,
        (1, datetime(2025, 12, 2)): 1,
    }
    assert (
        equipment_impact_totals(spark, {"interruptions": exports}).first().net_impact
        == 2
    )
    invalid_export = write_export(
        "c", ["2025-12-01"], columns={**column_mapping, "net_impact": "clientes"}
    )
    with pytest.raises(SchemaError, match="/c lacks the columns clientes"):
        InterruptionExports([string_export, invalid_export]).unified(spark)
