"""Reference implementations of the audits in DuckDB SQL, used by the tests to verify the jobs."""

from gridorders.plans import sql as shared


def _key_stats_sql(source_name: str, table: str, key: str) -> str:
    return f"""
    SELECT '{source_name}' AS source_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n) FILTER (k IS NULL), 0)::BIGINT AS null_key_rows, count(k) AS key_count,
           count(k) FILTER (n > 1) AS repeated_keys,
           count(k) FILTER (kinds > 1) AS conflicting_keys,
           coalesce(max(n) FILTER (k IS NOT NULL), 0) AS max_rows_per_key
    FROM (SELECT {key} AS k, count(*) AS n, count(DISTINCT r) AS kinds FROM {table} r GROUP BY 1)"""


def _parse_key_sql(table: str, key: str) -> str:
    return (
        f"(SELECT * REPLACE ({shared.parse_whole_number(key)} AS {key}) FROM {table})"
    )


SOURCE_KEY_AUDIT = " UNION ALL ".join(
    [
        _key_stats_sql("service_orders", "service_orders", "order_no"),
        _key_stats_sql("order_notes", "order_notes", "(order_no, cpu, gen)"),
        _key_stats_sql("dispatches", "dispatches", "(order_no, cpu, gen)"),
        _key_stats_sql("poles", "(FROM poles WHERE pole_status = 'AT')", "pole_id"),
        _key_stats_sql("unit_areas", shared.MEMBERSHIPS, "unit_id"),
        _key_stats_sql(
            "employees", _parse_key_sql("employees", "employee_id"), "employee_id"
        ),
        _key_stats_sql(
            "area_status", _parse_key_sql("area_status", "area_id"), "area_id"
        ),
    ]
)


def _join_stats_sql(join_name: str, source: str, target: str, keys: str) -> str:
    has_null_key = " OR ".join(f"r.{key} IS NULL" for key in keys.split())
    join_condition = " AND ".join(f"t.{key} = r.{key}" for key in keys.split())
    return f"""
    SELECT '{join_name}' AS link_name, count(*) AS row_count,
           count(*) FILTER (incomplete) AS null_key_rows, count(*) FILTER (found) AS matched_rows,
           count(*) FILTER (NOT incomplete AND NOT found) AS unmatched_rows
    FROM (SELECT {has_null_key} AS incomplete, EXISTS (FROM {target} t WHERE {join_condition}) AS found
          FROM {source} r)"""


UNMATCHED_REFERENCE_AUDIT = " UNION ALL ".join(
    [
        _join_stats_sql(
            "status",
            "service_orders",
            shared.code_list("status"),
            "status_type status_code",
        ),
        _join_stats_sql(
            "subtype",
            "service_orders",
            shared.code_list("subtype"),
            "order_type subtype",
        ),
        _join_stats_sql(
            "conclusion",
            "service_orders",
            shared.code_list("conclusion"),
            "order_type subtype conclusion_code",
        ),
        _join_stats_sql("note", "service_orders", "order_notes", "order_no cpu gen"),
        _join_stats_sql("dispatch", "service_orders", "dispatches", "order_no cpu gen"),
        _join_stats_sql("locality", "service_orders", "localities", "locality_id"),
        _join_stats_sql("unit", "service_orders", "consumer_units", "unit_id"),
        _join_stats_sql("membership", "service_orders", shared.MEMBERSHIPS, "unit_id"),
        _join_stats_sql("crew", "dispatches", "crews", "crew_id crew_type"),
        _join_stats_sql("pole", "consumer_units", shared.ACTIVE_POLES, "pole_id"),
        _join_stats_sql("area", "unit_areas", shared.AREA_NAMES, "area_id"),
    ]
)

LOGIN_DIRECTORY_MATCH = f"""
    WITH logins AS (
        SELECT login, {shared.login_number("login")} AS employee_no,
               count(*) FILTER (created) AS created_rows,
               count(*) FILTER (NOT created) AS updated_rows
        FROM (SELECT created_by AS login, true AS created FROM service_orders
              UNION ALL SELECT status_by, false FROM service_orders)
        WHERE login IS NOT NULL GROUP BY login
    ), entries AS (SELECT DISTINCT * EXCLUDE (employee_id) FROM {shared.DIRECTORY})
    SELECT l.*, count(e.employee_no) AS directory_entries,
           CASE WHEN l.employee_no IS NULL THEN 'no_number'
                WHEN directory_entries = 0 THEN 'unknown'
                WHEN directory_entries = 1 THEN 'matched' ELSE 'ambiguous' END AS outcome,
           CASE WHEN directory_entries = 1 THEN min(e.employee_name) END AS employee_name
    FROM logins l LEFT JOIN entries e ON e.employee_no = l.employee_no
    GROUP BY l.login, l.employee_no, l.created_rows, l.updated_rows"""

EXTRACT_FANOUT_AUDIT = f"""
    SELECT order_no, count(*) AS joined_rows, count(*) FILTER (place = 1) AS tied_rows,
           count(DISTINCT r) FILTER (place = 1) AS distinct_outcomes
    FROM (SELECT *, rank() OVER (PARTITION BY order_no
                    ORDER BY concluded_at DESC NULLS LAST, created_at DESC) AS place
          FROM {shared.JOINED_ORDER_ROWS}) r
    GROUP BY order_no HAVING count(*) > 1"""


def _is_invalid_login(login: str) -> str:
    no_digit = rf"NOT regexp_matches({login}, '\p{{Nd}}')"
    return f"{login} IS NULL OR ({shared.is_staff(login)} AND {no_digit})"


ORDER_VERDICTS = f"""
    SELECT order_no, cpu, gen, problems = '' AS accepted, nullif(problems, '') AS problems
    FROM (SELECT *, concat_ws(',',
        CASE WHEN created_at IS NULL THEN 'no_created_at' END,
        CASE WHEN concluded_at < created_at THEN 'concluded_early' END,
        CASE WHEN {_is_invalid_login("created_by")} OR {_is_invalid_login("status_by")}
            THEN 'bad_login' END,
        CASE WHEN NOT EXISTS (FROM {shared.code_list("subtype")} c
            WHERE c.order_type = o.order_type AND c.subtype = o.subtype) THEN 'unknown_subtype' END,
        CASE WHEN NOT EXISTS (FROM {shared.code_list("status")} c
            WHERE c.status_type = o.status_type AND c.status_code = o.status_code)
            THEN 'unknown_status' END,
        CASE WHEN NOT EXISTS (FROM localities l WHERE l.locality_id = o.locality_id)
            THEN 'unknown_locality' END,
        CASE WHEN unit_id IS NOT NULL AND unit_id NOT IN (SELECT unit_id FROM consumer_units)
            THEN 'unknown_unit' END) AS problems
    FROM service_orders o)"""

INTERRUPTION_FILTER_FUNNEL = f"""
    WITH graded AS (
        SELECT coalesce({shared.nan_to_null("net_impact")}, 0) AS impact,
               {shared.INTERRUPTION_TIME} AS reference_at,
               CASE WHEN reference_at IS NULL THEN 'unreadable_date'
                    WHEN reference_at < TIMESTAMP '2025-10-02 12:00:00' THEN 'too_old'
                    WHEN interruption_type IS DISTINCT FROM 'ACIDENTAL' THEN 'not_accidental'
                    WHEN electrical_zone IS DISTINCT FROM 'REDE' THEN 'not_network'
                    WHEN equipment_type IN ('JP', 'BJ', 'UC') THEN 'excluded_type'
                    WHEN equipment_code IS NULL THEN 'no_code' ELSE 'counted' END AS outcome
        FROM interruptions
    )
    SELECT outcome, count(impact) AS row_count, coalesce(sum(impact), 0) AS net_impact
    FROM unnest(['unreadable_date', 'too_old', 'not_accidental', 'not_network', 'excluded_type',
                 'no_code', 'counted']) AS outcomes(outcome)
    LEFT JOIN graded USING (outcome) GROUP BY outcome"""

ODOMETER_AUDIT = """
    SELECT crew_id, crew_type, service_started_at, order_no, cpu, gen, km_start, km_end,
           lag(km_end) OVER (PARTITION BY crew_id, crew_type
               ORDER BY service_started_at, km_start, km_end, order_no, cpu, gen
           ) AS previous_km_end,
           CASE WHEN km_end < km_start THEN 'reversed'
                WHEN km_start < previous_km_end THEN 'rollback' END AS problem
    FROM (SELECT DISTINCT * FROM dispatches)
    WHERE crew_id IS NOT NULL AND crew_type IS NOT NULL AND service_started_at IS NOT NULL
      AND isfinite(km_start) AND isfinite(km_end)
    QUALIFY problem IS NOT NULL"""

_DOUBLE_COLUMNS = "km_travelled net_impact latitude longitude".split()
_ID_AND_TIME_COLUMNS = (
    """order_no unit_id area_id created_at status_at service_started_at
    concluded_at""".split()
)
_TEXT_COLUMNS = (
    """book_code created_by subtype subtype_name status_code status_name status_by
    crew_name conclusion_name description execution_note region_code municipality district_code
    district_name section_code section_name equipment_code status_by_employment critical_area
    area_label category""".split()
)

REPORT_COLUMN_PROFILE = f"WITH report AS MATERIALIZED ({shared.SERVICE_ORDER_REPORT})" + (
    " UNION ALL ".join(
        f"""
        SELECT '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count,
               {"NULL" if name in _DOUBLE_COLUMNS else f"count(DISTINCT {name})"} AS distinct_count,
               {f"max(length({name}))" if name in _TEXT_COLUMNS else "NULL"}::INT AS max_length
        FROM report"""
        for name in _ID_AND_TIME_COLUMNS + _TEXT_COLUMNS + _DOUBLE_COLUMNS
    )
)

EQUIPMENT_MENTIONS = f"""
    WITH pieces AS (
        SELECT order_no, description, unnest(list) AS piece, generate_subscripts(list, 1) AS n
        FROM (SELECT *, regexp_extract_all(description, '(?s).*?{shared.CODE_PATTERN}') AS list
              FROM (SELECT DISTINCT order_no, description FROM order_notes))
    ), placed AS (
        SELECT *, substr(piece, length(piece) - 9) AS code, ' ' || description AS padded,
               sum(length(piece)) OVER (PARTITION BY order_no, description ORDER BY n)::INT AS stop
        FROM pieces
    )
    SELECT order_no, n::INT AS mention_no, code AS equipment_code,
           NOT regexp_matches(substr(padded, stop - 9, 1) || substr(padded, stop + 2, 1),
                              '[A-Za-z0-9]') AS standalone,
           EXISTS (FROM interruptions i WHERE i.equipment_code = code) AS in_history
    FROM placed"""

_HAMMING_DISTANCE = " + ".join(
    f"(upper(typed_code)[{i}] != known_code[{i}])::INT" for i in range(1, 11)
)

EQUIPMENT_CODE_SUGGESTIONS = f"""
    WITH known AS (
        SELECT DISTINCT equipment_code AS known_code FROM interruptions
        WHERE regexp_full_match(equipment_code, '8[0-9]{{4}}[A-Z0-9]{{5}}')
    ), typed AS (
        SELECT equipment_code AS typed_code, count(*) AS order_count FROM {shared.NAMED_EQUIPMENT}
        WHERE equipment_code NOT IN (FROM known) GROUP BY equipment_code
    ), closest AS (
        SELECT typed_code, known_code, {_HAMMING_DISTANCE} AS differences
        FROM typed JOIN known ON {_HAMMING_DISTANCE} <= 1
        QUALIFY differences = min(differences) OVER (PARTITION BY typed_code)
    )
    SELECT typed_code, order_count, min(known_code) AS suggested_code,
           min(differences) AS differences, count(known_code) AS candidate_count
    FROM typed LEFT JOIN closest USING (typed_code) GROUP BY typed_code, order_count"""

HASHTAG_CENSUS = f"""
    SELECT hashtag, count(DISTINCT order_no) AS order_count,
           count(DISTINCT order_no) FILTER ({shared.CATEGORY} = 'OUTROS') AS uncategorised_orders
    FROM (SELECT *, unnest(regexp_extract_all(description, '#[A-Za-z0-9]+')) AS hashtag
          FROM order_notes)
    GROUP BY hashtag"""

POLE_POSITION_AUDIT = f"""
    WITH centre AS (
        SELECT median(least(floor(easting / 1000), 10000)) * 1000 AS x,
               median(least(floor(northing / 1000), 10000)) * 1000 AS y
        FROM poles WHERE isfinite(easting + northing) AND easting > 0 AND northing > 0
    )
    SELECT DISTINCT pole_id, easting, northing,
           CASE WHEN isfinite(easting + northing) IS NOT TRUE THEN 'missing'
                WHEN least(easting, northing) <= 0 THEN 'zero'
                WHEN (easting - x) ** 2 + (northing - y) ** 2 <= 1e12 THEN NULL
                WHEN (easting - x) ** 2 + (northing * 10 - y) ** 2 <= 1e12 THEN 'dropped_digit'
                ELSE 'remote' END AS problem,
           CASE WHEN problem = 'dropped_digit' THEN northing * 10 END AS suggested_northing,
           (SELECT count(*) FROM consumer_units u WHERE u.pole_id = p.pole_id) AS unit_count
    FROM {shared.ACTIVE_POLES} p, centre WHERE problem IS NOT NULL"""

AREA_SHEET_AUDIT = f"""
    WITH meant_critical AS (
        SELECT DISTINCT s.area_id AS typed_id, area_name, status,
               {shared.parse_whole_number("s.area_id")} AS area_id
        FROM area_status s
        WHERE regexp_replace(strip_accents(lower(status)), '[^a-z]', '', 'g') = 'forcatarefa'
    ), counted AS (
        SELECT typed_id, area_name, status, area_id, count(DISTINCT unit_id) AS unit_count
        FROM meant_critical LEFT JOIN {shared.MEMBERSHIPS} USING (area_id) GROUP BY ALL
    ), graded AS (
        SELECT *, CASE WHEN area_id IS NULL THEN 'unreadable_id'
                       WHEN unit_count = 0 THEN 'empty_area'
                       WHEN {shared.CRITICAL_FLAG} = 'NÃO' THEN 'misspelt_status' END AS problem
        FROM counted
    )
    FROM graded WHERE problem IS NOT NULL"""
