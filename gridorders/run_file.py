"""Parsing of TOML run files, which configure sources, outputs and report rules."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from gridorders.config import ReportConfig
from gridorders.plans.publishing import Destinations
from gridorders.sources.catalog import CatalogTable, SeparateCodeLists
from gridorders.sources.database import Database, DatabaseTable
from gridorders.sources.exports import Export, InterruptionExports
from gridorders.sources.parquet import ParquetFiles
from gridorders.sources.portuguese import PORTUGUESE_COLUMNS, PORTUGUESE_HEADINGS
from gridorders.sources.schemas import INPUT_SCHEMAS
from gridorders.sources.tables import Source, parquet_folder_sources
from gridorders.sources.workbooks import Workbooks

_HEADINGS = {"english": {}, "portuguese": PORTUGUESE_HEADINGS}


@dataclass(frozen=True)
class RunConfig:
    """Configuration for a job run, excluding the Spark session."""

    sources: dict[str, Source]
    config: ReportConfig
    destinations: Destinations | None
    headings: dict[str, str]


def _lists_to_tuples(value: Any) -> Any:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


def _build_database(
    url: str, password_variable: str | None = None, **options: str
) -> Database:
    """Build a `Database`, reading the password from the environment to keep it out of files."""
    if password_variable:
        options["password"] = os.environ[password_variable]
    return Database(url, options)


def _build_export(
    databases: dict[str, Database], date_forms: Sequence[str] = (), **entry: Any
) -> Export:
    return Export(_build_source("interruptions", entry, databases), date_forms)


def _build_source(
    name: str, entry: dict[str, Any], databases: dict[str, Database]
) -> Source:
    if name not in INPUT_SCHEMAS:
        raise ValueError(f"There is no input called {name}")
    match entry:
        case {"columns": "portuguese"} if name in PORTUGUESE_COLUMNS:
            return _build_source(
                name, {**entry, "columns": PORTUGUESE_COLUMNS[name]}, databases
            )
        case {"columns": str(preset)}:
            raise ValueError(
                f"There are no {preset} column names for {name}; list them"
            )
        case {"exports": exports, **options} if name == "interruptions":
            return InterruptionExports(
                [_build_export(databases, **export) for export in exports], **options
            )
        case {"parquet": path, **options}:
            return ParquetFiles(path, **options)
        case {"workbooks": path, **options}:
            return Workbooks(path, **options)
        case {"database": database, **options}:
            return DatabaseTable(databases[database], **options)
        case {"catalog": table, **options}:
            return CatalogTable(table, **options)
        case {"lists": code_lists, **options}:
            sources = {
                key: _build_source(name, source, databases)
                for key, source in code_lists.items()
            }
            return SeparateCodeLists(sources, **options)
    raise ValueError(
        f"The source of {name} needs parquet, workbooks, database, catalog or lists"
    )


def read_run_file(path: str | os.PathLike | None) -> RunConfig:
    """Parse a run file, or use the default rules if no path is given. Unknown keys are errors."""
    document = tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
    rules, databases, entries, output = (
        document.pop(section, {})
        for section in ("rules", "databases", "sources", "output")
    )
    if document:
        raise ValueError(f"Unknown sections in {path}: {', '.join(document)}")

    databases = {name: _build_database(**entry) for name, entry in databases.items()}
    sources = (
        parquet_folder_sources(entries.pop("folder")) if "folder" in entries else {}
    )
    sources.update(
        {name: _build_source(name, entry, databases) for name, entry in entries.items()}
    )
    config = ReportConfig(
        **{name: _lists_to_tuples(value) for name, value in rules.items()}
    )
    headings = _HEADINGS[output.pop("headings", "english")]
    return RunConfig(
        sources, config, Destinations(**output) if output else None, headings
    )
