"""Reference DuckDB SQL for the analytics jobs, using unoptimized, brute-force queries.

The tests compare each job's output with the results of these queries.
"""

from gridorders.plans import sql as shared

_OPEN_COUNT = "count(*) FILTER (concluded_at IS NULL) AS open_count"
_EQUIPMENT_ORDERS = (
    f"(FROM {shared.CURRENT_ORDERS} JOIN {shared.NAMED_EQUIPMENT} USING (order_no))"
)
_VALID_POLES = """(FROM poles
    WHERE isfinite(easting) AND isfinite(northing) AND easting > 0 AND northing > 0)"""
_DEDUPLICATE_POLES = (
    "QUALIFY row_number() OVER (PARTITION BY pole_id ORDER BY easting, northing) = 1"
)
_ACTIVE_POSITIONS = (
    f"(FROM {_VALID_POLES} WHERE pole_status = 'AT' {_DEDUPLICATE_POLES})"
)
_DISTANCE = """sqrt((a.easting - b.easting) * (a.easting - b.easting)
    + (a.northing - b.northing) * (a.northing - b.northing))"""
_WORDS = r"regexp_extract_all(lower(description), '[\p{L}\p{M}\p{Nd}]+')"
_BIGRAMS = (
    "list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])"
)

POSITIONED_ORDERS = f"""(FROM {shared.CURRENT_ORDERS} JOIN consumer_units USING (unit_id)
    JOIN {_ACTIVE_POSITIONS} USING (pole_id))"""

AREA_SCORECARD = f"""
    WITH orders AS (
        SELECT DISTINCT order_no, area_id, area_label, critical_area, concluded_at, equipment_code,
               net_impact
        FROM {shared.enriched_extract()}
    )
    SELECT area_id, area_label, critical_area, count(*) AS order_count, {_OPEN_COUNT},
           count(DISTINCT equipment_code) AS equipment_count,
           coalesce(sum(net_impact) FILTER (mention = 1), 0) AS equipment_impact, unit_count,
           1000 * count(*) / nullif(unit_count, 0) AS orders_per_1000_units
    FROM (SELECT *, row_number() OVER (PARTITION BY area_id, equipment_code) AS mention,
                 (SELECT count(DISTINCT unit_id) FROM {shared.MEMBERSHIPS} m
                  WHERE m.area_id = o.area_id) AS unit_count
          FROM orders o)
    GROUP BY area_id, area_label, critical_area, unit_count"""

PRIORITY_OPEN_ORDERS = f"""
    SELECT district_code, (row_number() OVER (PARTITION BY district_code
           ORDER BY net_impact DESC, created_at, order_no))::INT AS priority_rank,
           order_no, created_at, subtype, equipment_code, net_impact
    FROM {shared.with_impact(shared.CODED_EXTRACT)}
    WHERE concluded_at IS NULL AND net_impact > 0 QUALIFY priority_rank <= 10"""

MONTHLY_CATEGORY_COUNTS = f"""
    WITH monthly AS (
        SELECT date_trunc('month', created_at)::DATE AS month_start, subtype,
               count(*) FILTER (category = '#GML') AS gml_orders,
               count(*) FILTER (category = '#VCQSD') AS vcqsd_orders,
               count(*) FILTER (category = 'OUTROS') AS other_orders, count(*) AS order_count
        FROM ({shared.EXTRACT_WITH_CATEGORIES}) GROUP BY ALL
    )
    SELECT m.*, CASE WHEN m.month_start > DATE '2025-01-01'
                THEN m.order_count - coalesce(p.order_count, 0) END AS monthly_change
    FROM monthly m LEFT JOIN monthly p
        ON p.subtype = m.subtype AND p.month_start + INTERVAL 1 MONTH = m.month_start"""

TERRITORY_ROLLUP = f"""
    SELECT CASE grouping(region_code, district_code, section_code) WHEN 0 THEN 'section'
           WHEN 1 THEN 'district' WHEN 3 THEN 'region' ELSE 'total' END AS level_name,
           region_code, district_code, section_code, count(*) AS order_count, {_OPEN_COUNT},
           count(DISTINCT unit_id) AS unit_count
    FROM {shared.LOCATED_ORDERS} GROUP BY ROLLUP (region_code, district_code, section_code)"""

TURNAROUND_PERCENTILES = f"""
    SELECT region_code, subtype, count(*) AS order_count, avg(taken) AS mean_hours,
           quantile_cont(taken, 0.5) AS median_hours, quantile_cont(taken, 0.9) AS p90_hours,
           max(taken) AS max_hours
    FROM (SELECT *, (epoch_us(concluded_at) - epoch_us(created_at)) / 3.6e9 AS taken
          FROM {shared.LOCATED_ORDERS} WHERE concluded_at >= created_at)
    GROUP BY ALL"""

DAILY_BACKLOG = f"""
    SELECT district_code, calendar_day,
           count(*) FILTER (created_at::DATE = calendar_day) AS opened_count,
           count(*) FILTER (concluded_at::DATE = calendar_day) AS concluded_count,
           count(*) FILTER (created_at::DATE <= calendar_day
               AND (concluded_at IS NULL OR concluded_at::DATE > calendar_day)) AS backlog
    FROM (SELECT *, DATE '2025-01-01' + unnest(range(365))::INT AS calendar_day
          FROM {shared.LOCATED_ORDERS}
          WHERE created_at IS NOT NULL AND (concluded_at < created_at) IS NOT TRUE)
    GROUP BY district_code, calendar_day"""

OPEN_ORDER_AGEING = f"""
    SELECT district_code, subtype, count(*) FILTER (age <= 7) AS days_0_7,
           count(*) FILTER (age BETWEEN 8 AND 30) AS days_8_30,
           count(*) FILTER (age BETWEEN 31 AND 90) AS days_31_90,
           count(*) FILTER (age > 90) AS days_over_90,
           first(order_no ORDER BY created_at, order_no) AS oldest_order_no, max(age) AS oldest_days
    FROM (SELECT *, (epoch_us({shared.AS_OF}) - epoch_us(created_at)) // 86400000000 AS age
          FROM {shared.LOCATED_ORDERS} WHERE created_at <= {shared.AS_OF}
           AND (concluded_at IS NULL OR concluded_at > {shared.AS_OF}))
    GROUP BY ALL"""

CREW_MONTHLY_WORKLOAD = f"""
    SELECT crew_id, crew_type, date_trunc('month', service_started_at)::DATE AS month_start,
           crew_name, count(*) AS visit_count, count(DISTINCT order_no) AS order_count,
           count(DISTINCT service_started_at::DATE) AS working_days,
           coalesce(sum(km_end - km_start) FILTER (measured), 0) AS total_km,
           count(*) FILTER (measured IS NOT TRUE) AS unmeasured_visits
    FROM (SELECT *, isfinite(km_start) AND isfinite(km_end) AND km_end >= km_start AS measured
          FROM {shared.VISITS})
    LEFT JOIN crews USING (crew_id, crew_type)
    WHERE crew_id IS NOT NULL AND crew_type IS NOT NULL AND service_started_at IS NOT NULL
    GROUP BY ALL"""

ORG_UNIT_HANDOFFS = f"""
    WITH units AS (SELECT employee_no, min(org_unit) AS name FROM {shared.DIRECTORY} GROUP BY ALL)
    SELECT c.name AS creator_unit, u.name AS updater_unit, count(*) AS order_count,
           count(concluded_at) AS concluded_count,
           count(*) FILTER (creator_no = updater_no) AS same_person_count
    FROM (SELECT *, {shared.login_number("created_by")} AS creator_no,
                 {shared.login_number("status_by")} AS updater_no FROM {shared.CURRENT_ORDERS})
    LEFT JOIN units c ON c.employee_no = creator_no LEFT JOIN units u ON u.employee_no = updater_no
    GROUP BY ALL"""

CONCLUSION_MIX = f"""
    SELECT subtype, label AS conclusion_name, count(*) AS order_count,
           count(*) / sum(count(*)) OVER (PARTITION BY subtype) AS subtype_share,
           sum(visits)::BIGINT AS visit_count, count(*) FILTER (visits = 0) AS unvisited_orders
    FROM (SELECT *, (SELECT count(*) FROM {shared.VISITS} v WHERE v.order_no = o.order_no) AS visits
          FROM {shared.CURRENT_ORDERS} o WHERE concluded_at IS NOT NULL)
    LEFT JOIN {shared.code_list("conclusion")} USING (order_type, subtype, conclusion_code)
    GROUP BY subtype, label"""

UNIT_REQUEST_EPISODES = f"""
    WITH gaps AS (
        SELECT *, created_at > INTERVAL 30 DAY + lag(created_at)
                  OVER (PARTITION BY unit_id ORDER BY created_at, order_no) AS opens
        FROM {shared.CURRENT_ORDERS} WHERE unit_id IS NOT NULL AND created_at IS NOT NULL
    ), episodes AS (
        SELECT *, count(*) FILTER (opens)
                  OVER (PARTITION BY unit_id ORDER BY created_at, order_no) AS episode
        FROM gaps
    )
    SELECT unit_id, min(created_at) AS started_at, max(created_at) AS ended_at,
           first(order_no ORDER BY created_at, order_no) AS first_order_no, count(*) AS order_count,
           count(DISTINCT subtype) AS subtype_count, {_OPEN_COUNT}
    FROM episodes GROUP BY unit_id, episode HAVING count(*) > 1"""

AREA_AT_ORDER_TIME = f"""
    SELECT *, coalesce(area_then != area_now, false) AS moved
    FROM (SELECT order_no, unit_id, created_at,
                 (SELECT first(area_id ORDER BY valid_to NULLS LAST, area_id) FROM unit_areas m
                  WHERE m.unit_id = o.unit_id AND area_id IS NOT NULL
                    AND coalesce(valid_to, 'infinity') > o.created_at) AS area_then,
                 (SELECT min(area_id) FROM {shared.MEMBERSHIPS} m
                  WHERE m.unit_id = o.unit_id) AS area_now
          FROM {shared.CURRENT_ORDERS} o)"""

UNATTENDED_EQUIPMENT = f"""
    SELECT equipment_code, equipment_class, net_impact, count(order_no) AS past_orders,
           max(concluded_at) AS last_concluded_at
    FROM (FROM {shared.impact_totals()}
          QUALIFY equipment_class = min(equipment_class) OVER (PARTITION BY equipment_code))
    LEFT JOIN {_EQUIPMENT_ORDERS} USING (equipment_code)
    WHERE net_impact > 0 GROUP BY ALL HAVING count(order_no) = count(concluded_at)"""

IMPACT_AT_ORDER_TIME = f"""
    FROM (SELECT order_no, o.equipment_code, created_at, equipment_class,
                 count(impact) AS interruption_count, coalesce(sum(impact), 0) AS net_impact
          FROM {_EQUIPMENT_ORDERS} o LEFT JOIN {shared.QUALIFYING_INTERRUPTIONS} q
            ON q.equipment_code = o.equipment_code
           AND reference_at >= created_at - INTERVAL 90 DAY AND reference_at < created_at
          WHERE created_at IS NOT NULL GROUP BY ALL)
    QUALIFY rank() OVER (PARTITION BY order_no, equipment_code ORDER BY equipment_class) = 1"""

IMPACT_BEFORE_AFTER_SERVICE = f"""
    SELECT order_no, equipment_code, equipment_class, concluded_at::DATE AS concluded_on,
           count(*) FILTER (later < 0) AS count_before, count(*) FILTER (later > 0) AS count_after,
           coalesce(sum(impact) FILTER (later < 0), 0) AS impact_before,
           coalesce(sum(impact) FILTER (later > 0), 0) AS impact_after
    FROM (SELECT *, reference_at::DATE - concluded_at::DATE AS later
          FROM {_EQUIPMENT_ORDERS} JOIN {shared.QUALIFYING_INTERRUPTIONS} USING (equipment_code))
    WHERE abs(later) BETWEEN 1 AND 90 GROUP BY ALL"""

ROLLING_EQUIPMENT_IMPACT = f"""
    SELECT equipment_code, equipment_class, calendar_day,
           sum(impact) FILTER (reference_at::DATE = calendar_day) AS day_impact,
           count(*) AS count_90d, sum(impact) AS impact_90d
    FROM (SELECT DISTINCT equipment_code, equipment_class, reference_at::DATE AS calendar_day
          FROM {shared.QUALIFYING_INTERRUPTIONS})
    JOIN {shared.QUALIFYING_INTERRUPTIONS} USING (equipment_code, equipment_class)
    WHERE calendar_day - reference_at::DATE BETWEEN 0 AND 89
    GROUP BY equipment_code, equipment_class, calendar_day"""

EQUIPMENT_IMPACT_PARETO = f"""
    SELECT equipment_code, equipment_class, net_impact, row_number() OVER ranked AS impact_rank,
           sum(net_impact) OVER ranked / sum(net_impact) OVER (PARTITION BY equipment_class)
           AS cumulative_share
    FROM {shared.impact_totals()} WHERE net_impact > 0
    WINDOW ranked AS (PARTITION BY equipment_class ORDER BY net_impact DESC, equipment_code)"""

EQUIPMENT_REPEAT_ORDERS = f"""
    SELECT o.order_no, equipment_code, o.created_at, count(*) AS predecessor_count,
           last(p.order_no ORDER BY p.concluded_at, p.order_no) AS previous_order_no,
           max(p.concluded_at) AS previous_concluded_at
    FROM {_EQUIPMENT_ORDERS} o JOIN {_EQUIPMENT_ORDERS} p USING (equipment_code)
    WHERE p.order_no != o.order_no AND p.concluded_at < o.created_at
      AND p.concluded_at >= o.created_at - INTERVAL 90 DAY
    GROUP BY ALL"""

ORDER_DENSITY_GRID = "FROM " + shared.utm_to_degrees(f"""(
    SELECT *, cell_x * 1e3 + 500 AS easting, cell_y * 1e3 + 500 AS northing
    FROM (SELECT floor(easting / 1000)::BIGINT AS cell_x, floor(northing / 1000)::BIGINT AS cell_y,
                 count(*) AS order_count, {_OPEN_COUNT}, count(DISTINCT unit_id) AS unit_count
          FROM {POSITIONED_ORDERS} GROUP BY ALL))""")

NEARBY_OPEN_ORDERS = f"""
    WITH waiting AS (FROM {POSITIONED_ORDERS} WHERE concluded_at IS NULL)
    SELECT a.order_no, count(b.order_no) AS neighbour_count,
           first(b.order_no ORDER BY {_DISTANCE}, b.order_no) AS nearest_order_no,
           min({_DISTANCE}) AS nearest_metres
    FROM waiting a LEFT JOIN waiting b ON a.order_no != b.order_no AND {_DISTANCE} <= 500
    GROUP BY a.order_no"""

NEAREST_ACTIVE_POLE = f"""
    WITH inactive AS (
        FROM {_VALID_POLES} WHERE pole_id NOT IN (SELECT pole_id FROM {_ACTIVE_POSITIONS})
        {_DEDUPLICATE_POLES}
    )
    SELECT unit_id, a.pole_id, first(b.pole_id ORDER BY {_DISTANCE}, b.pole_id) AS active_pole_id,
           min({_DISTANCE}) AS distance_metres
    FROM consumer_units u JOIN inactive a ON a.pole_id = u.pole_id
    LEFT JOIN {_ACTIVE_POSITIONS} b ON {_DISTANCE} <= 500
    GROUP BY unit_id, a.pole_id"""


def _connected_components_sql(edges: str) -> str:
    """Return SQL mapping each node to its component's minimum node, given symmetric edges (a, b)."""
    return f"""(
        WITH RECURSIVE walk(node, origin) AS (
            SELECT a, a FROM {edges} GROUP BY a HAVING a <= min(b)
            UNION SELECT b, origin FROM walk JOIN {edges} ON a = node WHERE b > origin
        )
        SELECT node, min(origin) AS origin FROM walk GROUP BY node)"""


ORDER_HOTSPOTS = f"""
    WITH placed AS {POSITIONED_ORDERS},
    near AS MATERIALIZED (
        SELECT a.order_no AS a, b.order_no AS b FROM placed a JOIN placed b ON {_DISTANCE} <= 100
    ),
    core AS (SELECT a FROM near GROUP BY a HAVING count(*) >= 25),
    links AS MATERIALIZED (FROM near WHERE a IN (FROM core) AND b IN (FROM core))
    SELECT a AS order_no, CASE WHEN a IN (FROM core) THEN 'core'
           WHEN min(origin) IS NOT NULL THEN 'border' ELSE 'isolated' END AS point_kind,
           min(origin) AS hotspot_id
    FROM near LEFT JOIN {_connected_components_sql("links")} ON node = b GROUP BY a"""

DUPLICATE_ORDER_CLUSTERS = f"""
    WITH traits AS (
        SELECT order_no, unit_id, description, {shared.FIRST_CODE} AS code
        FROM service_orders JOIN order_notes USING (order_no, cpu, gen)
    ), links(a, b) AS MATERIALIZED (
        SELECT order_no, order_no FROM service_orders
        UNION SELECT x.order_no, y.order_no FROM traits x JOIN traits y USING (unit_id, description)
        UNION SELECT x.order_no, y.order_no FROM traits x JOIN traits y USING (unit_id, code)
        UNION SELECT x.order_no, y.order_no FROM traits x JOIN traits y USING (description, code)
    )
    SELECT node AS order_no, origin AS cluster_id,
           count(*) OVER (PARTITION BY origin) AS cluster_size
    FROM {_connected_components_sql("links")}"""

REPEATED_DESCRIPTION_GROUPS = """
    SELECT description, count(DISTINCT order_no) AS order_count, count(*) AS row_count,
           min(order_no) AS first_order_no, max(order_no) AS last_order_no
    FROM order_notes WHERE description IS NOT NULL GROUP BY description HAVING order_count > 1"""

FREQUENT_DESCRIPTION_PHRASES = f"""
    WITH texts AS (
        SELECT {_WORDS} AS words FROM order_notes
        WHERE description IS NOT NULL AND {shared.CATEGORY} = 'OUTROS'
    )
    SELECT phrase, count(*) AS estimated_rows FROM (SELECT unnest({_BIGRAMS}) AS phrase FROM texts)
    GROUP BY phrase HAVING 100 * count(*) >= (SELECT count(*) FROM texts)"""

NEAR_DUPLICATE_DESCRIPTIONS = f"""
    WITH phrases AS (
        SELECT description, len({_BIGRAMS}) AS size, unnest({_BIGRAMS}) AS phrase
        FROM (SELECT DISTINCT description, {_WORDS} AS words FROM order_notes)
    )
    SELECT a.description AS description_a, b.description AS description_b,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM phrases a JOIN phrases b ON a.phrase = b.phrase AND a.description < b.description
    GROUP BY a.description, b.description, a.size, b.size HAVING similarity >= 0.8"""

MAJOR_EVENT_DAYS = f"""
    SELECT *, exp(avg(ln(net_impact)) OVER () + 2.5 * stddev(ln(net_impact)) OVER ()) AS threshold,
           (SELECT count(*) FROM {shared.CURRENT_ORDERS}
            WHERE created_at::DATE = calendar_day) AS orders_created
    FROM (SELECT reference_at::DATE AS calendar_day, count(*) AS interruption_count,
                 sum(impact) AS net_impact
          FROM {shared.QUALIFYING_INTERRUPTIONS} WHERE reference_at < TIMESTAMP '2026-01-01'
          GROUP BY calendar_day HAVING net_impact > 0)
    QUALIFY net_impact > threshold"""

_LATEST_EQUIPMENT = """(FROM equipment_register
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY equipment_code))"""

AREA_INTERRUPTION_FREQUENCY = f"""
    WITH events AS (
        SELECT area_id, date_trunc('month', reference_at)::DATE AS month_start, impact
        FROM {shared.QUALIFYING_INTERRUPTIONS} LEFT JOIN {_LATEST_EQUIPMENT} USING (equipment_code)
    ), areas AS (
        SELECT area_id, count(DISTINCT unit_id) AS unit_count
        FROM (FROM {shared.MEMBERSHIPS} WHERE area_id IS NOT NULL
              UNION ALL SELECT NULL, area_id FROM events)
        GROUP BY area_id
    ), totals AS (
        SELECT a.area_id, m.month_start, unit_count, count(impact) AS interruption_count,
               coalesce(sum(impact), 0) AS net_impact,
               net_impact / nullif(unit_count, 0) AS impact_per_unit
        FROM areas a CROSS JOIN (SELECT DISTINCT month_start FROM events) m
        LEFT JOIN events e
            ON e.area_id IS NOT DISTINCT FROM a.area_id AND e.month_start = m.month_start
        GROUP BY a.area_id, m.month_start, unit_count
    )
    SELECT area_id, month_start, {shared.CRITICAL_FLAG} AS critical_area,
           * EXCLUDE (area_id, month_start),
           CASE WHEN unit_count > 0 THEN 1 + (SELECT count(*) FROM totals o
               WHERE o.month_start = t.month_start AND o.impact_per_unit > t.impact_per_unit)
           END AS frequency_rank
    FROM totals t"""

ORDER_EQUIPMENT_BY_PLACE = f"""
    WITH equipment AS (FROM {_LATEST_EQUIPMENT} JOIN {_ACTIVE_POSITIONS} USING (pole_id)),
    orders AS (
        SELECT order_no, equipment_code, northing, CASE WHEN isfinite(easting + northing)
               AND easting > 0 AND northing > 0 THEN easting END AS easting
        FROM {shared.CODED_EXTRACT}
    ), checked AS (
        SELECT order_no, a.easting, a.northing, equipment_code AS named_code,
               {_DISTANCE} AS named_metres,
               CASE WHEN named_code IS NULL THEN 'unnamed' WHEN named_metres <= 500 THEN 'near'
                    WHEN named_metres > 500 THEN 'far' ELSE 'unchecked' END AS outcome
        FROM orders a LEFT JOIN equipment b USING (equipment_code)
    ), proposed AS (
        SELECT order_no, named_code, named_metres, outcome, min({_DISTANCE}) AS proposed_metres,
               first(b.equipment_code ORDER BY {_DISTANCE}, b.equipment_code) AS equipment_code
        FROM checked a
        LEFT JOIN equipment b ON if(outcome IN ('far', 'unnamed'), {_DISTANCE}, NULL) <= 500
        GROUP BY ALL
    )
    SELECT order_no, named_code, named_metres, outcome, equipment_code AS proposed_code,
           proposed_metres, net_impact AS proposed_impact
    FROM {shared.with_impact("proposed")}"""
