"""Diagnostic views that apply each report rule in isolation to full tables.

When a report row is missing or looks wrong, these views show which rule is responsible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last

from gridorders.config import YEAR_END_2025, ReportConfig
from gridorders.functions.logins import has_prefix
from gridorders.functions.numbers import odometer_distance, to_nullable_long
from gridorders.operators.joins import lookup
from gridorders.operators.rows import find_duplicate_rows
from gridorders.plans import (
    areas,
    extract,
    impact,
    network,
    notes,
    orders,
    reports,
    staff,
)
from gridorders.plans.publishing import Destinations, publish
from gridorders.sinks.reports import write_parquet
from gridorders.sources.portuguese import PORTUGUESE_HEADINGS
from gridorders.sources.schemas import CREW_KEY, VERSION_KEY
from gridorders.sources.tables import Sources, Tables
from gridorders.storage import work_folder

_LOGINS = {"creator": "created_by", "updater": "status_by"}


# Order filtering and deduplication


def orders_since_start(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return order rows created on or after the start date."""
    return Tables(spark, sources)["service_orders"].filter(
        orders.is_since_start(config)
    )


def orders_of_monitored_subtypes(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return order rows whose subtype exactly matches a monitored subtype."""
    return Tables(spark, sources)["service_orders"].filter(
        orders.has_monitored_subtype(config)
    )


def subtype_numbers(spark: SparkSession, sources: Sources) -> DataFrame:
    """Parse each order row's subtype as a number to reveal malformed codes such as '0722'."""
    subtype_no = to_nullable_long(col("subtype")).alias("subtype_no")
    return Tables(spark, sources)["service_orders"].select(
        *VERSION_KEY, "subtype", subtype_no
    )


def distinct_order_rows(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return order rows with exact duplicates removed."""
    return Tables(spark, sources)["service_orders"].distinct()


def versions_by_conclusion(spark: SparkSession, sources: Sources) -> DataFrame:
    """Sort order rows by order number and conclusion time, both descending with nulls last."""
    orders_df = Tables(spark, sources)["service_orders"]
    return orders_df.orderBy(desc("order_no"), desc_nulls_last("concluded_at"))


def current_monitored_orders(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return the latest monitored version for each order number."""
    return orders.current_orders(
        orders.filter_monitored_orders(Tables(spark, sources)["service_orders"], config)
    )


# Denormalisation


def orders_with_locality_and_unit(spark: SparkSession, sources: Sources) -> DataFrame:
    """Join each order row to its municipality and its unit's meter-reading book."""
    tables = Tables(spark, sources)
    return (
        tables["service_orders"]
        .join(tables["consumer_units"], "unit_id", "left")
        .join(tables["localities"], "locality_id", "left")
        .select(*VERSION_KEY, "unit_id", "book_code", "region_code", "municipality")
    )


def orders_with_notes_and_labels(spark: SparkSession, sources: Sources) -> DataFrame:
    """Join each order row to its notes and its status, subtype and conclusion labels."""
    tables = Tables(spark, sources)
    return (
        tables["service_orders"]
        .join(tables["order_notes"], list(VERSION_KEY), "left")
        .transform(extract.with_labels, tables, "status", "subtype", "conclusion")
        .select(
            *VERSION_KEY,
            "status_name",
            "subtype_name",
            "conclusion_name",
            "description",
        )
    )


def orders_with_crews(spark: SparkSession, sources: Sources) -> DataFrame:
    """Join each order row to its visits and their crews."""
    tables = Tables(spark, sources)
    return (
        tables["service_orders"]
        .join(tables["dispatches"], list(VERSION_KEY), "left")
        .join(tables["crews"], list(CREW_KEY), "left")
        .select(*VERSION_KEY, "service_started_at", "crew_name")
    )


def recorded_distances(spark: SparkSession, sources: Sources) -> DataFrame:
    """Add `km_travelled` to each dispatch row, computed from its odometer readings."""
    distance = odometer_distance(col("km_start"), col("km_end"))
    return Tables(spark, sources)["dispatches"].withColumn("km_travelled", distance)


def units_with_active_pole(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Join each consumer unit to its pole's coordinates, which are null for inactive poles."""
    tables = Tables(spark, sources)
    units_df = tables["consumer_units"].join(
        network.active_poles(tables, config), "pole_id", "left"
    )
    return units_df.select("unit_id", "pole_id", *network.POSITION_COLUMNS)


def unit_coordinates(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Every consumer unit with the latitude and longitude at which its orders are mapped."""
    return network.with_lat_lon(units_with_active_pole(spark, sources, config), config)


def orders_with_current_area(spark: SparkSession, sources: Sources) -> DataFrame:
    """Join each order row to its unit's current area memberships."""
    tables = Tables(spark, sources)
    joined_df = tables["service_orders"].join(
        network.current_memberships(tables), "unit_id", "left"
    )
    return joined_df.select(*VERSION_KEY, "unit_id", "area_id")


def extract_newest_first(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Sort the extract by creation time, newest first."""
    extract_df = extract.service_order_extract(spark, sources, config)
    return extract_df.orderBy(desc("created_at"), desc("order_no"))


def saved_extract(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    output: str | None = None,
) -> DataFrame:
    """Write the extract as Parquet, so that it can be examined without the source systems."""
    tables = Tables(spark, sources)
    output = tables.output_folder(output, "extract")
    return write_parquet(extract.build_extract(tables, config), output)


# Staff names


def staff_login_flags(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Flag whether each order row's creator and updater logins have a staff prefix."""
    flags = (
        has_prefix(col(login_col), config.staff_prefixes).alias(f"{role}_is_staff")
        for role, login_col in _LOGINS.items()
    )
    return Tables(spark, sources)["service_orders"].select(*VERSION_KEY, *flags)


def login_employee_numbers(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Extract the employee numbers from each order row's creator and updater logins."""
    employee_numbers = (
        staff.extract_employee_number(login_col, config).alias(f"{role}_no")
        for role, login_col in _LOGINS.items()
    )
    return Tables(spark, sources)["service_orders"].select(
        *VERSION_KEY, *employee_numbers
    )


def creator_directory_entries(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Join each order row to all directory entries that match its creator's login."""
    tables = Tables(spark, sources)
    employee_no = staff.extract_employee_number("created_by", config).alias(
        "employee_no"
    )
    creators_df = tables["service_orders"].select(
        *VERSION_KEY, "created_by", employee_no
    )
    directory_df = staff.build_employee_directory(tables["employees"])
    return lookup(
        creators_df,
        directory_df,
        ["employee_no"],
        match_nulls=config.match_missing_numbers,
    )


def expanded_creators(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Enrich each creator login, leaving it unchanged if the directory has no name for it."""
    tables = Tables(spark, sources)
    creators_df = tables["service_orders"].select(*VERSION_KEY, "created_by")
    directory_df = staff.build_employee_directory(tables["employees"])
    return staff.enrich_login(
        creators_df, directory_df, config, "created_by", staff.CREATOR_DETAILS
    )


def updater_labels(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return the distinct pairs of updater login and report label."""
    tables = Tables(spark, sources)
    logins_df = tables["service_orders"].selectExpr(
        "status_by AS login", "status_by AS label"
    )
    directory_df = staff.build_employee_directory(tables["employees"])
    return staff.enrich_login(
        logins_df.distinct(),
        directory_df,
        config,
        "label",
        staff.UPDATER_DETAILS,
        distinct=True,
    )


def extract_with_user_names(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return the extract with both logins enriched from the employee directory."""
    tables = Tables(spark, sources)
    extract_df = extract.build_extract(tables, config)
    return staff.enrich_user_names(extract_df, tables["employees"], config)


# Critical areas


def units_in_critical_areas(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return the current memberships of areas whose normalised status is critical."""
    tables = Tables(spark, sources)
    critical_areas_df = areas.parse_area_status(tables["area_status"], config).filter(
        "critical"
    )
    return lookup(
        network.current_memberships(tables), critical_areas_df, ["area_id"], "left_semi"
    )


def flagged_memberships(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return the full membership history, flagging rows whose area is currently critical."""
    tables = Tables(spark, sources)
    return areas.with_critical_flag(tables["unit_areas"], tables["area_status"], config)


def unit_area_labels(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return each current membership with the area label used in the reports."""
    tables = Tables(spark, sources)
    memberships_df = extract.with_labels(
        network.current_memberships(tables), tables, "area"
    )
    labelled_df = areas.mark_critical_areas(
        memberships_df, tables["area_status"], config
    )
    return labelled_df.select("unit_id", "area_id", "area_label")


def extract_with_critical_areas(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return the extract with critical-area flags and area labels."""
    tables = Tables(spark, sources)
    extract_df = extract.build_extract(tables, config)
    return areas.mark_critical_areas(extract_df, tables["area_status"], config)


# Descriptions


def described_notes(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return notes with a non-null description, including empty strings."""
    return Tables(spark, sources)["order_notes"].filter(col("description").isNotNull())


def notes_with_repeated_description(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return all notes whose description exactly matches that of another note."""
    return find_duplicate_rows(Tables(spark, sources)["order_notes"], ["description"])


def equipment_named_by_orders(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Pair each order number with the first equipment code in each description of its versions."""
    return notes.extract_order_equipment(Tables(spark, sources)["order_notes"], config)


def extract_with_categories(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return the extract with each order's programme category."""
    return notes.with_category(
        extract.service_order_extract(spark, sources, config), config
    )


# Interruption impact


def interruption_export(spark: SparkSession, sources: Sources) -> DataFrame:
    """Read the raw interruption export, enforcing its declared schema."""
    return Tables(spark, sources)["interruptions"]


def interruption_times(spark: SparkSession, sources: Sources) -> DataFrame:
    """Return each interruption's raw date and parsed timestamp (null if unparseable)."""
    interruptions_df = interruption_export(spark, sources)
    return interruptions_df.select(
        "reference_date",
        impact.interruption_time(interruptions_df).alias("reference_at"),
    )


def recent_interruptions(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return interruptions of any type on or after the start of the impact window."""
    return impact.parse_interruption_dates(
        interruption_export(spark, sources), config.impact_start
    )


def accidental_network_interruptions(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return interruptions that exactly match the accidental type and the network zone."""
    rules = impact.selection_rules(config)
    return interruption_export(spark, sources).filter(
        rules["not_accidental"] & rules["not_network"]
    )


def interruptions_of_counted_equipment(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Filter out interruptions at jumpers and consumer units, keeping unknown equipment types."""
    return interruption_export(spark, sources).filter(
        impact.selection_rules(config)["excluded_type"]
    )


def interruption_classes(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return each interruption's equipment code, type and derived class."""
    equipment_class = impact.equipment_class(config).alias("equipment_class")
    return interruption_export(spark, sources).select(
        "equipment_code", "equipment_type", equipment_class
    )


def lifetime_equipment_impact(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Sum the impact by equipment code and class over the full history."""
    qualifying_df = impact.qualifying_interruptions(
        interruption_export(spark, sources), config
    )
    return qualifying_df.groupBy(*impact.EQUIPMENT_KEY).agg(
        F.sum("impact").alias("net_impact")
    )


def named_equipment_impact(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Add recent impact to each order's codes: the switch total, else transformer total, else 0."""
    totals_df = impact.recent_impact_by_code(
        interruption_export(spark, sources), config
    )
    return impact.with_net_impact(
        equipment_named_by_orders(spark, sources, config), totals_df
    )


def extract_with_impact(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return the extract with each order's equipment code and recent impact."""
    tables = Tables(spark, sources)
    extract_df = extract.build_extract(tables, config)
    return impact.equipment_interruption_impact(
        extract_df, tables["interruptions"], config
    )


# Publishing


def enriched_order_rows(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Return the enriched rows that feed both reports, with all helper columns dropped."""
    return reports.enriched_orders(Tables(spark, sources), config)


def main_report_in_portuguese(
    spark: SparkSession, sources: Sources, config: ReportConfig = YEAR_END_2025
) -> DataFrame:
    """Build the main report with the dashboards' Portuguese column names, without publishing it."""
    report_df = reports.main_report(enriched_order_rows(spark, sources, config), config)
    return report_df.withColumnsRenamed(PORTUGUESE_HEADINGS)


def published_repeats(
    spark: SparkSession,
    sources: Sources,
    config: ReportConfig = YEAR_END_2025,
    output: str | None = None,
) -> DataFrame:
    """Run a full trial publish into one folder and return the repeated-description report."""
    destinations = Destinations.below(output or work_folder(spark, "reports"))
    return publish(Tables(spark, sources), config, destinations)["repeats"]
