"""Reference DuckDB SQL for this package's jobs, using the default config at year end 2025.

The queries favour readability over performance. The tests compare job output with their results.
"""

# Common SQL fragments, shared with the reference queries of the other packages.

AS_OF = "TIMESTAMP '2025-12-31 12:00:00'"
IS_SINCE_START = "created_at >= TIMESTAMP '2025-01-01'"
HAS_MONITORED_SUBTYPE = "subtype IN ('722', '724', '726', '674', '727', '669')"
CODE_PATTERN = r"8\p{Nd}{4}[A-Za-z0-9]{5}"
FIRST_CODE = f"nullif(regexp_extract(description, '{CODE_PATTERN}'), '')"
CATEGORY = """CASE WHEN contains(description, '#GML') THEN '#GML'
    WHEN contains(description, '#VCQSD') THEN '#VCQSD' ELSE 'OUTROS' END"""
IS_CRITICAL = r"""coalesce(regexp_full_match(
    lower(status), '[\s\p{Z}\x0B\x{85}]*força tarefa[\s\p{Z}\x0B\x{85}]*'), false)"""
EQUIPMENT_CLASS = "CASE WHEN equipment_type = 'PT' THEN 'T' ELSE 'C' END"
IS_ACCIDENTAL_NETWORK = "interruption_type = 'ACIDENTAL' AND electrical_zone = 'REDE'"
HAS_COUNTED_TYPE = (
    "(equipment_type IS NULL OR equipment_type NOT IN ('JP', 'BJ', 'UC'))"
)
INTERRUPTION_TIME = r"""CASE WHEN NOT starts_with(reference_date, '0000') AND regexp_full_match(
        reference_date, '\d{4}(-\d\d-|/\d\d/)\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
    THEN try_cast(replace(reference_date, '/', '-') AS TIMESTAMP) END"""


def nan_to_null(value: str) -> str:
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def parse_whole_number(text: str) -> str:
    value = rf"try_cast(regexp_replace({text}, '[\s\x0B]', '', 'g') AS DECIMAL(38, 18))"
    pattern = r"[\s\x0B]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\x0B]*"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {value} = floor({value})
        THEN try_cast({value} AS BIGINT) END"""


def is_staff(login: str) -> str:
    return f"regexp_matches({login}, '^[CTEcte]')"


def login_number(login: str) -> str:
    digits = rf"regexp_extract({login}, '\p{{Nd}}+')"
    return f"CASE WHEN {is_staff(login)} THEN try_cast({digits} AS BIGINT) END"


def latest_versions(relation: str) -> str:
    return f"""(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY order_no
        ORDER BY concluded_at DESC NULLS LAST, created_at DESC NULLS LAST, gen DESC, cpu DESC
    ) = 1)"""


def code_list(name: str) -> str:
    return f"(SELECT * FROM code_lists WHERE list_name = '{name}')"


MONITORED = (
    f"(SELECT * FROM service_orders WHERE {IS_SINCE_START} AND {HAS_MONITORED_SUBTYPE})"
)
CURRENT_ORDERS = latest_versions("service_orders")
LOCATED_ORDERS = (
    f"(SELECT * FROM {CURRENT_ORDERS} LEFT JOIN localities USING (locality_id))"
)
ACTIVE_POLES = f"""(SELECT pole_id, {nan_to_null("easting")} AS easting, {nan_to_null("northing")} AS northing
    FROM poles WHERE pole_status = 'AT')"""
MEMBERSHIPS = "(SELECT unit_id, area_id FROM unit_areas WHERE valid_to IS NULL)"
AREA_NAMES = f"(SELECT area_id, label AS area_name FROM {code_list('area')})"
DIRECTORY = f"""(SELECT employee_id, {parse_whole_number("employee_id")} AS employee_no,
    employee_name, org_unit, employment_status FROM employees)"""
CRITICAL_AREAS = (
    f"(SELECT {parse_whole_number('area_id')} FROM area_status WHERE {IS_CRITICAL})"
)
CRITICAL_FLAG = f"CASE WHEN area_id IN {CRITICAL_AREAS} THEN 'SIM' ELSE 'NÃO' END"
VISITS = f"""(SELECT DISTINCT * REPLACE ({nan_to_null("km_start")} AS km_start,
    {nan_to_null("km_end")} AS km_end) FROM dispatches)"""
NAMED_EQUIPMENT = f"""(SELECT DISTINCT order_no, {FIRST_CODE} AS equipment_code FROM order_notes
    WHERE equipment_code IS NOT NULL)"""
QUALIFYING_INTERRUPTIONS = f"""(
    SELECT equipment_code, {EQUIPMENT_CLASS} AS equipment_class,
           {INTERRUPTION_TIME} AS reference_at, coalesce({nan_to_null("net_impact")}, 0) AS impact
    FROM interruptions
    WHERE reference_at IS NOT NULL AND equipment_code IS NOT NULL
      AND {IS_ACCIDENTAL_NETWORK} AND {HAS_COUNTED_TYPE})"""


def impact_totals(as_of: str = AS_OF) -> str:
    return f"""(
        SELECT equipment_code, equipment_class,
               count(*) AS interruption_count, sum(impact) AS net_impact
        FROM {QUALIFYING_INTERRUPTIONS} WHERE reference_at >= {as_of} - INTERVAL 90 DAY GROUP BY ALL)"""


def with_impact(relation: str, as_of: str = AS_OF) -> str:
    return f"""(
        WITH totals AS {impact_totals(as_of)}
        SELECT r.*, CASE WHEN r.equipment_code IS NOT NULL
                    THEN coalesce(c.net_impact, t.net_impact, 0) END AS net_impact
        FROM {relation} r
        LEFT JOIN totals c ON c.equipment_code = r.equipment_code AND c.equipment_class = 'C'
        LEFT JOIN totals t ON t.equipment_code = r.equipment_code AND t.equipment_class = 'T')"""


def with_user_names(relation: str) -> str:
    return f"""(
        SELECT r.* REPLACE (
            CASE WHEN c.employee_name IS NULL THEN r.created_by ELSE r.created_by || ' - '
                || c.employee_name || ' - ' || c.org_unit || ' - ' || c.employment_status
            END AS created_by,
            CASE WHEN u.employee_name IS NULL THEN r.status_by
                ELSE r.status_by || ' - ' || u.employee_name || ' - ' || u.org_unit END AS status_by
        ), u.employment_status AS status_by_employment
        FROM {relation} r
        LEFT JOIN {DIRECTORY} c ON c.employee_no IS NOT DISTINCT FROM {login_number("r.created_by")}
        LEFT JOIN {DIRECTORY} u ON u.employee_no IS NOT DISTINCT FROM {login_number("r.status_by")}
    )"""


def with_area_labels(relation: str) -> str:
    return f"""(
        SELECT * EXCLUDE (area_name), area_name || ' (' || area_id || ')'
               || CASE WHEN critical_area = 'SIM' THEN ' - CRÍTICO' ELSE '' END AS area_label
        FROM (SELECT *, {CRITICAL_FLAG} AS critical_area FROM {relation}))"""


def utm_to_degrees(relation: str) -> str:
    """Build SQL converting UTM zone 22S to latitude/longitude, with WGS84 series coefficients."""
    return f"""(
        WITH grid AS (
            SELECT *, CASE WHEN isfinite(easting + northing)
                      THEN (northing - 1e7) / 0.9996 / 6367449.145823415 END AS xi,
                   CASE WHEN isfinite(easting + northing)
                   THEN (easting - 5e5) / 0.9996 / 6367449.145823415 END AS eta
            FROM {relation}
        ), sphere AS (
            SELECT * EXCLUDE (xi, eta),
                   xi - 8.377321640579e-4 * sin(2 * xi) * cosh(2 * eta)
                      - 5.905870152e-8 * sin(4 * xi) * cosh(4 * eta)
                      - 1.673483e-10 * sin(6 * xi) * cosh(6 * eta) AS north,
                   eta - 8.377321640579e-4 * cos(2 * xi) * sinh(2 * eta)
                       - 5.905870152e-8 * cos(4 * xi) * sinh(4 * eta)
                       - 1.673483e-10 * cos(6 * xi) * sinh(6 * eta) AS east,
                   asin(sin(north) / cosh(east)) AS chi
            FROM grid
        )
        SELECT * EXCLUDE (easting, northing, north, east, chi),
               degrees(chi + 3.356551469133e-3 * sin(2 * chi) + 6.571872711e-6 * sin(4 * chi)
                       + 1.764564e-8 * sin(6 * chi) + 5.33e-11 * sin(8 * chi)) AS latitude,
               degrees(atan2(sinh(east), cos(north))) - 51 AS longitude
        FROM sphere)"""


JOINED_ORDER_ROWS = f"""(
    SELECT o.order_no, o.unit_id, u.book_code, o.created_at, o.created_by, o.subtype,
           kind.label AS subtype_name, o.status_at, o.status_code, state.label AS status_name,
           o.status_by, d.service_started_at, {nan_to_null("d.km_end - d.km_start")} AS km_travelled,
           c.crew_name, o.concluded_at, outcome.label AS conclusion_name, n.description,
           n.execution_note, l.region_code, l.municipality, l.district_code, l.district_name,
           l.section_code, l.section_name, p.easting, p.northing, m.area_id, a.area_name
    FROM {MONITORED} o
    LEFT JOIN order_notes n USING (order_no, cpu, gen)
    LEFT JOIN dispatches d USING (order_no, cpu, gen)
    LEFT JOIN crews c USING (crew_id, crew_type)
    LEFT JOIN localities l USING (locality_id)
    LEFT JOIN consumer_units u USING (unit_id)
    LEFT JOIN {ACTIVE_POLES} p USING (pole_id)
    LEFT JOIN {MEMBERSHIPS} m ON m.unit_id = o.unit_id
    LEFT JOIN {AREA_NAMES} a ON a.area_id = m.area_id
    LEFT JOIN {code_list("status")} state
        ON state.status_type = o.status_type AND state.status_code = o.status_code
    LEFT JOIN {code_list("subtype")} kind
        ON kind.order_type = o.order_type AND kind.subtype = o.subtype
    LEFT JOIN {code_list("conclusion")} outcome ON outcome.order_type = o.order_type
        AND outcome.subtype = o.subtype AND outcome.conclusion_code = o.conclusion_code)"""

_TIE_BREAK_COLUMNS = (
    """concluded_at created_at service_started_at unit_id book_code created_by subtype
    subtype_name status_at status_code status_name status_by km_travelled crew_name conclusion_name
    description execution_note region_code municipality district_code district_name section_code
    section_name easting northing area_id area_name""".split()
)

EXTRACT = f"""(SELECT * FROM {JOINED_ORDER_ROWS} QUALIFY row_number() OVER (PARTITION BY order_no
    ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in _TIE_BREAK_COLUMNS)}) = 1)"""
CODED_EXTRACT = f"(SELECT *, {FIRST_CODE} AS equipment_code FROM {EXTRACT})"


def enriched_extract(as_of: str = AS_OF) -> str:
    labelled = with_area_labels(with_user_names(CODED_EXTRACT))
    categorised = f"(SELECT *, {CATEGORY} AS category FROM {labelled})"
    return f"(SELECT DISTINCT * FROM {with_impact(categorised, as_of)})"


def filter_repeated_descriptions(relation: str) -> str:
    return f"""(SELECT * FROM {relation} WHERE description IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY description) > 1)"""


# Queries for the reports and their intermediate stages.

SERVICE_ORDER_EXTRACT = f"FROM {EXTRACT}"
SERVICE_ORDER_REPORT = f"SELECT DISTINCT * FROM {utm_to_degrees(enriched_extract())}"
REPEATED_DESCRIPTION_REPORT = f"FROM {filter_repeated_descriptions(enriched_extract())}"

PUBLISHED_CONTROL_TOTALS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS report, count(*) AS row_count, count(DISTINCT order_no) AS order_count,
           count(DISTINCT description) AS description_count,
           count(*) FILTER (critical_area = 'SIM') AS critical_rows,
           coalesce(sum(net_impact), 0) AS impact_sum, 33 AS column_count, true AS marker_present
    FROM ({report})"""
    for name, report in (
        ("main", SERVICE_ORDER_REPORT),
        ("repeats", REPEATED_DESCRIPTION_REPORT),
    )
)


def _trial_token(message: str) -> str:
    key = b"trial-secret".ljust(64, b"\0")
    inner, outer = (
        f"unhex('{bytes(byte ^ pad for byte in key).hex()}')" for pad in (0x36, 0x5C)
    )
    return f"sha256({outer} || unhex(sha256({inner} || encode({message}))))"


def _with_cloaking_cells(relation: str) -> str:
    has_valid_coords = (
        "easting > 0 AND northing > 0 AND isfinite(easting) AND isfinite(northing)"
    )
    relation = f"(SELECT *, {has_valid_coords} AS usable, NULL::INTEGER AS square_metres FROM {relation})"
    for cell_size in 1_000, 4_000, 16_000, 64_000:
        relation = f"""(SELECT * REPLACE (coalesce(square_metres, CASE WHEN usable
            AND count(DISTINCT unit_id) OVER (PARTITION BY usable, square_metres,
                floor(easting / {cell_size}), floor(northing / {cell_size})) >= 5
            THEN {cell_size} END) AS square_metres) FROM {relation})"""
    return relation


_PSEUDONYMISED_ORDERS = f"""(
    SELECT {_trial_token("'order:' || order_no")} AS order_token,
           {_trial_token("'unit:' || unit_id")} AS unit_token,
           date_trunc('month', created_at)::DATE AS created_month,
           date_trunc('month', concluded_at)::DATE AS concluded_month,
           subtype, status_code, {CATEGORY} AS category, critical_area, net_impact, square_metres,
           (floor(easting / square_metres) + 0.5) * square_metres AS easting,
           (floor(northing / square_metres) + 0.5) * square_metres AS northing
    FROM {_with_cloaking_cells(with_area_labels(with_impact(CODED_EXTRACT)))})"""
PSEUDONYMISED_TRIAL_REPORT = f"FROM {utm_to_degrees(_PSEUDONYMISED_ORDERS)}"


def _completed_attempt(attempt: int, as_of: str) -> str:
    aggregates = "count(*) AS n, coalesce(sum(net_impact), 0) AS impact"
    return f"""
        SELECT {attempt} AS attempt, true AS succeeded, true AS marker_present, m.n AS main_rows,
               r.n AS repeat_rows, m.impact AS main_impact, r.impact AS repeat_impact
        FROM (SELECT {aggregates} FROM {enriched_extract(as_of)}) m,
             (SELECT {aggregates} FROM {filter_repeated_descriptions(enriched_extract(as_of))}) r"""


PUBLISH_REPORTS_AFTER_STOP = f"""
    {_completed_attempt(1, "TIMESTAMP '2025-12-01 12:00:00'")}
    UNION ALL SELECT 2, false, false, NULL, NULL, NULL, NULL
    UNION ALL {_completed_attempt(3, AS_OF)}"""

ORDER_USER_NAMES = f"""
    SELECT order_no, cpu, gen, created_by, status_by, status_by_employment
    FROM {with_user_names("service_orders")}"""

EMPLOYEE_DIRECTORY = f"FROM {DIRECTORY}"

TYPED_AREA_STATUS = f"""
    SELECT * REPLACE ({parse_whole_number("area_id")} AS area_id), {IS_CRITICAL} AS critical
    FROM area_status"""

ORDER_CRITICAL_AREAS = "FROM " + with_area_labels(f"""(
    SELECT order_no, cpu, gen, area_id, area_name FROM service_orders
    LEFT JOIN {MEMBERSHIPS} USING (unit_id) LEFT JOIN {AREA_NAMES} USING (area_id))""")

NOTE_EQUIPMENT_CODES = (
    f"SELECT order_no, cpu, gen, {FIRST_CODE} AS equipment_code FROM order_notes"
)
NOTE_CATEGORIES = f"SELECT order_no, cpu, gen, {CATEGORY} AS category FROM order_notes"
ORDER_INTERRUPTION_IMPACT = f"FROM {with_impact(f'({NOTE_EQUIPMENT_CODES})')}"
EQUIPMENT_IMPACT_TOTALS = f"FROM {impact_totals()}"
POLE_COORDINATES = f"FROM {utm_to_degrees('poles')}"

UNIT_SUPPLY_POINTS = f"""
    SELECT unit_id, book_code, pole_id, easting, northing, area_id, area_name
    FROM consumer_units LEFT JOIN {ACTIVE_POLES} USING (pole_id)
    LEFT JOIN {MEMBERSHIPS} USING (unit_id) LEFT JOIN {AREA_NAMES} USING (area_id)"""

DISPATCH_DISTANCES = f"""
    SELECT v.*, crew_name, {nan_to_null("km_end - km_start")} AS km_travelled
    FROM {VISITS} v LEFT JOIN crews USING (crew_id, crew_type)"""

LATEST_ORDER_VERSIONS = f"""
    FROM {CURRENT_ORDERS} JOIN (
        SELECT order_no, count(DISTINCT (cpu, gen)) AS version_count
        FROM service_orders GROUP BY order_no
    ) USING (order_no)"""

ORDERS_NEWEST_FIRST = f"""
    SELECT row_number() OVER (ORDER BY created_at DESC, order_no DESC, cpu DESC, gen DESC)
           AS sort_position, order_no, cpu, gen, created_at, subtype, status_code, concluded_at
    FROM {MONITORED}"""

INTERRUPTION_HISTORY = f"""
    SELECT reference_date, {INTERRUPTION_TIME} AS reference_at, interruption_type, electrical_zone,
           equipment_type, equipment_code, {nan_to_null("net_impact")} AS net_impact,
           reference_at IS NULL AS quarantined
    FROM interruptions"""

# Queries for the individual transformation steps.

ORDERS_SINCE_START = f"FROM service_orders WHERE {IS_SINCE_START}"
ORDERS_OF_MONITORED_SUBTYPES = f"FROM service_orders WHERE {HAS_MONITORED_SUBTYPE}"
DISTINCT_ORDER_ROWS = "SELECT DISTINCT * FROM service_orders"
VERSIONS_BY_CONCLUSION = (
    "FROM service_orders ORDER BY order_no DESC, concluded_at DESC NULLS LAST"
)
CURRENT_MONITORED_ORDERS = f"FROM {latest_versions(MONITORED)}"

SUBTYPE_NUMBERS = f"""
    SELECT order_no, cpu, gen, subtype, {parse_whole_number("subtype")} AS subtype_no
    FROM service_orders"""

ORDERS_WITH_LOCALITY_AND_UNIT = """
    SELECT order_no, cpu, gen, unit_id, book_code, region_code, municipality FROM service_orders
    LEFT JOIN consumer_units USING (unit_id) LEFT JOIN localities USING (locality_id)"""

ORDERS_WITH_NOTES_AND_LABELS = f"""
    SELECT order_no, cpu, gen,
           (SELECT label FROM {code_list("status")} c
            WHERE c.status_type = o.status_type AND c.status_code = o.status_code) AS status_name,
           (SELECT label FROM {code_list("subtype")} c
            WHERE c.order_type = o.order_type AND c.subtype = o.subtype) AS subtype_name,
           (SELECT label FROM {code_list("conclusion")} c WHERE c.order_type = o.order_type
            AND c.subtype = o.subtype AND c.conclusion_code = o.conclusion_code) AS conclusion_name,
           description
    FROM service_orders o LEFT JOIN order_notes USING (order_no, cpu, gen)"""

ORDERS_WITH_CREWS = """
    SELECT order_no, cpu, gen, service_started_at, crew_name FROM service_orders
    LEFT JOIN dispatches USING (order_no, cpu, gen) LEFT JOIN crews USING (crew_id, crew_type)"""

RECORDED_DISTANCES = (
    f"SELECT *, {nan_to_null('km_end - km_start')} AS km_travelled FROM dispatches"
)

UNITS_WITH_ACTIVE_POLE = f"""
    SELECT unit_id, pole_id, easting, northing
    FROM consumer_units LEFT JOIN {ACTIVE_POLES} USING (pole_id)"""

UNIT_COORDINATES = f"FROM {utm_to_degrees(f'({UNITS_WITH_ACTIVE_POLE})')}"

ORDERS_WITH_CURRENT_AREA = f"""
    SELECT order_no, cpu, gen, unit_id, area_id
    FROM service_orders LEFT JOIN {MEMBERSHIPS} USING (unit_id)"""

EXTRACT_NEWEST_FIRST = f"FROM {EXTRACT} ORDER BY created_at DESC, order_no DESC"

STAFF_LOGIN_FLAGS = f"""
    SELECT order_no, cpu, gen, {is_staff("created_by")} AS creator_is_staff,
           {is_staff("status_by")} AS updater_is_staff
    FROM service_orders"""

LOGIN_EMPLOYEE_NUMBERS = f"""
    SELECT order_no, cpu, gen, {login_number("created_by")} AS creator_no,
           {login_number("status_by")} AS updater_no
    FROM service_orders"""

CREATOR_DIRECTORY_ENTRIES = f"""
    SELECT order_no, cpu, gen, created_by, {login_number("created_by")} AS employee_no,
           d.* EXCLUDE (employee_no)
    FROM service_orders
    LEFT JOIN {DIRECTORY} d ON d.employee_no IS NOT DISTINCT FROM {login_number("created_by")}"""

EXPANDED_CREATORS = f"""
    SELECT order_no, cpu, gen, CASE WHEN employee_name IS NULL THEN created_by ELSE created_by
           || ' - ' || employee_name || ' - ' || org_unit || ' - ' || employment_status
           END AS created_by
    FROM ({CREATOR_DIRECTORY_ENTRIES})"""

UPDATER_LABELS = f"""
    SELECT DISTINCT status_by AS login, CASE WHEN employee_name IS NULL THEN status_by
           ELSE status_by || ' - ' || employee_name || ' - ' || org_unit END AS label
    FROM service_orders
    LEFT JOIN {DIRECTORY} ON employee_no IS NOT DISTINCT FROM {login_number("status_by")}"""

EXTRACT_WITH_USER_NAMES = f"FROM {with_user_names(EXTRACT)}"
UNITS_IN_CRITICAL_AREAS = f"FROM {MEMBERSHIPS} WHERE area_id IN {CRITICAL_AREAS}"
FLAGGED_MEMBERSHIPS = f"SELECT *, {CRITICAL_FLAG} AS critical_area FROM unit_areas"

UNIT_AREA_LABELS = f"""
    SELECT unit_id, area_id, area_label
    FROM {with_area_labels(f"(FROM {MEMBERSHIPS} LEFT JOIN {AREA_NAMES} USING (area_id))")}"""

EXTRACT_WITH_CRITICAL_AREAS = f"FROM {with_area_labels(EXTRACT)}"
DESCRIBED_NOTES = "FROM order_notes WHERE description IS NOT NULL"
NOTES_WITH_REPEATED_DESCRIPTION = f"FROM {filter_repeated_descriptions('order_notes')}"
EQUIPMENT_NAMED_BY_ORDERS = f"FROM {NAMED_EQUIPMENT}"
EXTRACT_WITH_CATEGORIES = f"SELECT *, {CATEGORY} AS category FROM {EXTRACT}"
INTERRUPTION_EXPORT = "FROM interruptions"

INTERRUPTION_TIMES = f"""
    SELECT reference_date, {INTERRUPTION_TIME} AS reference_at FROM interruptions"""

RECENT_INTERRUPTIONS = f"""
    SELECT *, {INTERRUPTION_TIME} AS reference_at FROM interruptions
    WHERE reference_at >= {AS_OF} - INTERVAL 90 DAY"""

ACCIDENTAL_NETWORK_INTERRUPTIONS = f"FROM interruptions WHERE {IS_ACCIDENTAL_NETWORK}"
INTERRUPTIONS_OF_COUNTED_EQUIPMENT = f"FROM interruptions WHERE {HAS_COUNTED_TYPE}"

INTERRUPTION_CLASSES = f"""
    SELECT equipment_code, equipment_type, {EQUIPMENT_CLASS} AS equipment_class
    FROM interruptions"""

LIFETIME_EQUIPMENT_IMPACT = f"""
    SELECT equipment_code, equipment_class, sum(impact) AS net_impact
    FROM {QUALIFYING_INTERRUPTIONS} GROUP BY ALL"""

NAMED_EQUIPMENT_IMPACT = f"FROM {with_impact(NAMED_EQUIPMENT)}"
EXTRACT_WITH_IMPACT = f"FROM {with_impact(CODED_EXTRACT)}"
ENRICHED_ORDER_ROWS = f"FROM {enriched_extract()}"

MAIN_REPORT_IN_PORTUGUESE = f"""
    FROM ({SERVICE_ORDER_REPORT}) AS report(
        numero_ss, unidade_consumidora, codigo_livro, data_criacao_ss, usuario_inclusao, tipo_ss,
        descricao_tipo_ss, data_situacao_ss, situacao_ss, descricao_situacao_ss, usuario_status,
        data_inicio_servico, km_percorrido, equipe, data_conclusao, descricao_tipo_conclusao,
        descricao_ss, observacao_execucao, regional, municipio, distrital, descricao_distrital,
        sigla_seccional, descricao_seccional, num_cea, equipamento_descricao, situacao_profissional,
        indicador_cea_critico, nome_num_cea, filtro, ci_liquido, latitude, longitude)"""
