"""Portuguese column name mappings for the source systems and dashboards."""

from gridorders.sources.schemas import JOINED_ORDERS

# Column names expected by the Portuguese-language dashboards.
PORTUGUESE_HEADINGS = {
    "order_no": "numero_ss",
    "unit_id": "unidade_consumidora",
    "book_code": "codigo_livro",
    "created_at": "data_criacao_ss",
    "created_by": "usuario_inclusao",
    "subtype": "tipo_ss",
    "subtype_name": "descricao_tipo_ss",
    "status_at": "data_situacao_ss",
    "status_code": "situacao_ss",
    "status_name": "descricao_situacao_ss",
    "status_by": "usuario_status",
    "service_started_at": "data_inicio_servico",
    "km_travelled": "km_percorrido",
    "crew_name": "equipe",
    "concluded_at": "data_conclusao",
    "conclusion_name": "descricao_tipo_conclusao",
    "description": "descricao_ss",
    "execution_note": "observacao_execucao",
    "region_code": "regional",
    "municipality": "municipio",
    "district_code": "distrital",
    "district_name": "descricao_distrital",
    "section_code": "sigla_seccional",
    "section_name": "descricao_seccional",
    "easting": "coordx",
    "northing": "coordy",
    "area_id": "num_cea",
    "equipment_code": "equipamento_descricao",
    "status_by_employment": "situacao_profissional",
    "critical_area": "indicador_cea_critico",
    "area_label": "nome_num_cea",
    "category": "filtro",
    "net_impact": "ci_liquido",
}

# Source column names for the four publication inputs.
PORTUGUESE_COLUMNS = {
    JOINED_ORDERS: {**PORTUGUESE_HEADINGS, "area_name": "nome_cea"},
    "employees": {
        "employee_id": "registro_profissional",
        "employee_name": "nome_profissional",
        "org_unit": "sigla_org_lotacao_profissional",
        "employment_status": "situacao_profissional",
    },
    "area_status": {"area_id": "num_cea", "area_name": "nome_cea", "status": "status"},
    "interruptions": {
        "reference_date": "data_referencia",
        "interruption_type": "tipo_interrupcao",
        "electrical_zone": "area_eletrica_interrupcao",
        "equipment_type": "tipo_equipamento",
        "equipment_code": "equipamento",
        "net_impact": "ci_liquido",
    },
}
