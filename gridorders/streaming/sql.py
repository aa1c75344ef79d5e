"""DuckDB reference queries for each streaming job's result once all input has arrived.

The tests compare job output against these queries.
"""

from gridorders.plans import sql as shared

LATEST_ORDERS = f"""
    SELECT order_no, cpu, gen, unit_id, subtype, status_code, created_at, status_at, concluded_at
    FROM {shared.latest_versions(shared.MONITORED)}"""

FIRST_RESPONSES = """
    SELECT *, (epoch_us(first_visit_at) - epoch_us(created_at)) / 6e7 AS wait_minutes
    FROM (SELECT order_no, cpu, gen, created_at, min(service_started_at) FILTER (
              service_started_at BETWEEN created_at AND created_at + INTERVAL 30 DAY
          ) AS first_visit_at
          FROM service_orders LEFT JOIN dispatches USING (order_no, cpu, gen)
          WHERE created_at IS NOT NULL GROUP BY order_no, cpu, gen, created_at)"""

ENRICHED_NOTES = "FROM " + shared.with_impact(f"""(
    SELECT DISTINCT order_no, cpu, gen, description, {shared.FIRST_CODE} AS equipment_code,
           {shared.CATEGORY} AS category
    FROM order_notes)""")

REPEATED_DESCRIPTIONS = "FROM " + shared.filter_repeated_descriptions(
    "(SELECT DISTINCT order_no, description FROM order_notes)"
)

DAILY_IMPACT = f"""
    SELECT reference_at::DATE AS calendar_day, equipment_class, count(*) AS interruption_count,
           sum(impact) AS net_impact, max(impact) AS max_impact
    FROM {shared.QUALIFYING_INTERRUPTIONS} GROUP BY ALL"""

INTERRUPTION_BURSTS = f"""
    WITH gaps AS (
        SELECT *, reference_at > INTERVAL 36 HOUR + lag(reference_at) OVER (
            PARTITION BY equipment_code, equipment_class ORDER BY reference_at) AS opens
        FROM {shared.QUALIFYING_INTERRUPTIONS}
    ), runs AS (
        SELECT *, count(*) FILTER (opens) OVER (
            PARTITION BY equipment_code, equipment_class ORDER BY reference_at) AS run
        FROM gaps
    )
    SELECT equipment_code, equipment_class, min(reference_at) AS started_at,
           max(reference_at) AS ended_at, count(*) AS interruption_count, sum(impact) AS net_impact
    FROM runs GROUP BY equipment_code, equipment_class, run HAVING count(*) >= 3"""
