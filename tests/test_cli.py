"""Tests for the CLI and run files. All accounts and passwords are fictitious."""

from datetime import date
from pathlib import Path

import pytest
from pyarrow import parquet

from gridorders.cli import main
from gridorders.config import ReportConfig
from gridorders.plans import sql
from gridorders.run_file import read_run_file
from gridorders.sources.portuguese import PORTUGUESE_COLUMNS
from gridorders.sources.schemas import JOINED_ORDERS, SCHEMAS
from tests.builders import generate_edge_case_tables, write_tables
from tests.comparison import assert_same_rows, run_sql

EXAMPLES = Path(__file__).parents[1] / "examples"


@pytest.fixture
def data(tmp_path):
    rows = {
        "service_orders": [
            {"order_no": 1, "unit_id": 1, "created_by": "C7", "subtype": "215"}
        ],
        "order_notes": [{"order_no": 1, "description": "#obra na chave 81234AB123"}],
        "unit_areas": [{"unit_id": 1, "area_id": 5}],
        "interruptions": [{"net_impact": 12.0}],
    }
    return write_tables(tmp_path, rows)


def test_publish_from_joined_source_with_portuguese_columns_matches_sql(
    spark, tmp_path
):
    folder = write_tables(tmp_path, generate_edge_case_tables(seed=5))
    entries = []
    for name, columns in PORTUGUESE_COLUMNS.items():
        rows = run_sql(
            folder, f"FROM {sql.JOINED_ORDER_ROWS if name == JOINED_ORDERS else name}"
        )
        renamed = rows.rename_columns([columns[column] for column in rows.column_names])
        parquet.write_table(renamed.select(renamed.column_names[::-1]), folder / name)
        entries.append(
            f'{name} = {{ parquet = "{folder / name}", columns = "portuguese" }}'
        )
    (folder / "run.toml").write_text("\n".join(["[sources]", *entries]))
    options = ["--as-of", "2025-12-31T12:00", "--output", f"{folder}/out"]
    main(["publish", "--run-file", f"{folder}/run.toml", *options])
    for report, query in [
        ("service_orders", sql.SERVICE_ORDER_REPORT),
        ("repeated_descriptions", sql.REPEATED_DESCRIPTION_REPORT),
    ]:
        assert_same_rows(
            spark.read.parquet(f"{folder}/out/{report}"), run_sql(folder, query)
        )


@pytest.mark.parametrize(
    ("as_of", "rows"), [("2025-12-31T12:00", 1), ("2026-06-01", 0)]
)
def test_run_saves_job_output(spark, data, as_of, rows):
    options = ["--data", str(data), "--as-of", as_of, "--save", str(data / "totals")]
    main(["run", "equipment_impact_totals", *options])
    assert parquet.read_table(data / "totals").num_rows == rows


def test_run_accepts_job_parameters(spark, data):
    options = [
        "--data",
        str(data),
        "--set",
        "cutoff=2026-02-01",
        "--save",
        str(data / "forecast"),
    ]
    main(["run", "forecast_district_orders", *options])
    days = parquet.read_table(data / "forecast")["calendar_day"].to_pylist()
    assert (min(days), max(days)) == (date(2026, 2, 1), date(2026, 2, 28))


def test_stream_processes_available_data_and_stops(spark, data):
    inbox = data / "inbox"
    spark.read.parquet(f"{data}/order_notes.parquet").write.parquet(
        f"{inbox}/order_notes"
    )
    options = ["--data", str(data), "--as-of", "2025-12-31", "--inbox", str(inbox)]
    main(["stream", "enriched_notes", *options, "--state", f"{data}/state"])
    assert parquet.read_table(data / "state" / "table")["net_impact"].to_pylist() == [
        12.0
    ]


def test_example_run_files_are_valid(monkeypatch):
    for env_var in ("OPERATIONS_PASSWORD", "DIRECTORY_PASSWORD"):
        monkeypatch.setenv(env_var, "made-up")
    run = read_run_file(EXAMPLES / "nightly.toml")
    assert run.sources.keys() == SCHEMAS.keys()
    assert run.config == ReportConfig(as_of=run.config.as_of)
    extract_sources = read_run_file(EXAMPLES / "joined_extract.toml").sources
    assert extract_sources.keys() == PORTUGUESE_COLUMNS.keys()
    assert (
        extract_sources["interruptions"].exports[1].source.columns["net_impact"]
        == "clientes"
    )


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert (
        "The whole pole register in latitude and longitude" in capsys.readouterr().out
    )


def test_publish_requires_output_path(data):
    with pytest.raises(SystemExit):
        main(["publish", "--data", str(data)])


@pytest.mark.parametrize(
    "mistake",
    ["[rulez]", "[rules]\nimpact_dayz = 3", "[sources]\npolez = { parquet = 'x' }"],
)
def test_unknown_config_key_is_named_in_error(tmp_path, mistake):
    (tmp_path / "run.toml").write_text(mistake)
    with pytest.raises((TypeError, ValueError), match="rulez|impact_dayz|polez"):
        read_run_file(tmp_path / "run.toml")


def test_restore_recovers_overwritten_publication_from_history(spark, data):
    (data / "run.toml").write_text(
        '[rules]\nsubtypes = ["215"]\n[output]\nheadings = "portuguese"'
    )
    common = ["--run-file", f"{data}/run.toml", "--history", f"{data}/history"]
    snapshots = []
    for as_of in "2025-12-31", "2026-06-30":
        main(
            [
                "publish",
                *common,
                "--data",
                str(data),
                "--output",
                f"{data}/out",
                "--as-of",
                as_of,
            ]
        )
        snapshots.append(parquet.read_table(data / "out/service_orders").to_pylist())
    main(["restore", *common, "--output", f"{data}/restored", "--as-of", "2026-02-01"])
    assert (
        parquet.read_table(data / "restored").to_pylist()
        == snapshots[0]
        != snapshots[1]
    )
    with pytest.raises(ValueError, match="no publication"):
        main(
            [
                "restore",
                *common,
                "--output",
                f"{data}/restored",
                "--as-of",
                "2025-02-01",
            ]
        )
