"""Declared schemas of the input tables and of the JSON documents that the feeds deliver."""

from lendmark import feeds

MACRO_ITEMS_SCHEMA = "array<struct<date: string, value: string>>"
LABOR_ITEMS_SCHEMA = "array<struct<year: string, period: string, value: string>>"

MACRO_SNAPSHOT_SCHEMA = f"series_id string, observations {MACRO_ITEMS_SCHEMA}"
LABOR_SNAPSHOT_SCHEMA = (
    f"series_id string, extracted_at string, data {LABOR_ITEMS_SCHEMA}"
)

# Series data is declared as a string so that it lands with every field the API sent.
LABOR_RESPONSE_SCHEMA = (
    "status string, message array<string>,"
    " Results struct<series: array<struct<seriesID: string, data: string>>>"
)


def _build_raw_loans_schema(program_columns: tuple[str, ...]) -> str:
    column_names = feeds.CORE_COLUMNS + feeds.OPTIONAL_COLUMNS + program_columns
    string_columns_ddl = ", ".join(f"{name} string" for name in column_names)
    return f"row_id bigint, stem string, as_of date, pulled date, {string_columns_ddl}"


TABLE_SCHEMAS = {
    "source_responses": (
        "response_id bigint, run_id bigint, feed string, entity string, as_of string,"
        " received_at timestamp_ntz, http_status int, body binary"
    ),
    "landed_files": "object_key string, landed_at timestamp_ntz, body binary",
    "feed_manifest": (
        "entity string, feed string, ord bigint, prefix string, label string,"
        " max_age_days int, min_rows bigint, min_mb double, max_mb double"
    ),
    "raw_loans_7a": _build_raw_loans_schema(feeds.COLUMNS_7A),
    "raw_loans_504": _build_raw_loans_schema(feeds.COLUMNS_504),
    "raw_macro": f"payload_id bigint, series_id string, pulled date, observations {MACRO_ITEMS_SCHEMA}",
    "raw_labor": (
        f"payload_id bigint, series_id string, pulled date, extracted_at string, data {LABOR_ITEMS_SCHEMA}"
    ),
    "raw_formation": (
        "geo_level string, geo string, week_year int, week_no int, applications string, pulled date"
    ),
    "raw_formation_by_stem": (
        "stem string, geo string, week_year int, week_no int, applications string, pulled date"
    ),
    "formation_weeks": "week_year int, week_no int, start_date date, end_date date",
    "state_regions": "state string, region string",
    "county_metros": "county_code string, state string, county string, metro string",
    "county_patterns": (
        "county_code string, survey_year int, naics string, establishments bigint,"
        " annual_payroll bigint, suppressed string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "lending_documents": "doc_id bigint, kind string, published date, title string, text string",
    "lending_questions": "question_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
