"""Explicit DDL schemas for the input and stored tables, to avoid schema inference."""

from plaintscope.domain import EXPORT_COLUMNS


def _string_columns_ddl(columns) -> str:
    return ", ".join(f"{column} string" for column in columns)


COMPLAINTS = f"record_no bigint, {_string_columns_ddl(EXPORT_COLUMNS)}"
COMPLAINT_UPDATES = f"update_no bigint, published_at timestamp_ntz, {_string_columns_ddl(EXPORT_COLUMNS)}"
EXPORT_FILES = "file_no bigint, csv_text string"
HOLDOUT_LOG = "text_no bigint, model_name string, actual string, predicted string, filings bigint, in_balanced boolean"

PRODUCT_RULES = "product string, category string, excluded_sub_products array<string>"
RESPONSE_CODES = "response string, outcome3 string, outcome4 string"
BUREAUS = "company string, bureau string"
STOP_WORDS = "word string"

SUBSET = f"{COMPLAINTS}, category string"
INGESTED_SUBSET = (
    f"file_no bigint, {_string_columns_ddl(EXPORT_COLUMNS)}, category string"
)
EXPORT_QUARANTINE = "path string, file_no bigint, record_in_file bigint, reason string, fields array<string>"

FACTS = (
    "record_no bigint, complaint_id bigint, date_received timestamp_ntz, date_sent timestamp_ntz, "
    "product string, sub_product string, issue string, sub_issue string, company string, "
    "public_response string, response string, timely string, state string, zip_code string, tags string, "
    "submitted_via string, category string, year bigint, year_month string, has_narrative boolean, "
    "narrative_length int"
)
NARRATIVES = (
    "record_no bigint, complaint_id bigint, category string, date_received timestamp_ntz, "
    "narrative string, narrative_clean string, text_key binary"
)

DASHBOARD_FACTS = (
    "complaint_id bigint, category string, year bigint, year_month string, company string, "
    "response string, timely string, has_narrative boolean"
)
TEMPLATED_CUBE = (
    "year bigint, category string, company string, is_templated boolean, n bigint"
)
TEMPLATED_FLAG = "record_no bigint, complaint_id bigint, templated_status string"

CAMPAIGNS = (
    "first_record_no bigint, narrative_clean string, copies bigint, complaint_ids bigint, companies bigint, "
    "states bigint, top_company string, first_month string, last_month string, peak_month string, "
    "peak_copies bigint, relief_rate double"
)

VOCABULARY = (
    "term string, term_index int, doc_count bigint, total_count bigint, idf double"
)
PREDICTIONS = "record_no bigint, complaint_id bigint, category string, predicted string, agrees boolean"

CURRENT_COMPLAINTS = f"complaint_id bigint, update_no bigint, action string, {_string_columns_ddl(EXPORT_COLUMNS[1:])}"
CURRENT_STATUS = "complaint_id bigint, update_no bigint, text_key binary, status string, previous_status string"
CURRENT_CUBE = f"cell string, {TEMPLATED_CUBE}"
