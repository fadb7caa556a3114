"""Column names and schemas of the lender's tables."""

KEY_COL = "sk_id_curr"
LABEL_COL = "target"

# Scores from external agencies, between 0 and 1; higher means lower risk.
EXTERNAL_SCORE_COLS = ("ext_source_1", "ext_source_2", "ext_source_3")

APPLICATION_COLUMNS = {
    "sk_id_curr": "bigint",
    "target": "bigint",
    "name_contract_type": "string",
    "code_gender": "string",
    "cnt_children": "bigint",
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
    "amt_goods_price": "double",
    "name_education_type": "string",
    "region_population_relative": "double",
    "days_birth": "bigint",
    "days_employed": "bigint",
    "flag_mobil": "bigint",
    "flag_work_phone": "bigint",
    "region_rating_client": "bigint",
    "organization_type": "string",
    "ext_source_1": "double",
    "ext_source_2": "double",
    "ext_source_3": "double",
    "flag_document_3": "bigint",
    "flag_document_6": "bigint",
}

REQUEST_SCHEMA = "request_id bigint, requested_at timestamp_ntz, request_body string"

REASONS_TYPE = "array<struct<feature: string, impact: double, direction: string>>"

PAYMENT_SCHEMA = (
    "sk_id_curr bigint, sk_id_prev bigint, num_instalment_number bigint, days_instalment double, "
    "days_entry_payment double, amt_instalment double, amt_payment double"
)
