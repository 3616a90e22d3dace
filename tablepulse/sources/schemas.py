"""Schemas for all source tables."""

_ACCESSED_OBJECTS_TYPE = "array<struct<object_domain string, object_name string, column_names array<string>>>"
_JOB_TABLE_TYPE = "struct<project_id string, dataset_id string, table_id string>"

# Columns that identify a table in catalog listings.
LISTING_NAME_COLUMNS = ["table_catalog", "table_schema", "table_name"]

SOURCE_SCHEMAS = {
    # One row per completed query. Rows with the same query_id are exact duplicates.
    "completed_queries": """
        query_id bigint, create_time timestamp_ntz, logged_at timestamp_ntz, usr string,
        source string, resource_group_id string, query_state string, query_text string,
        wall_time_ms bigint, cpu_time_ms bigint, queued_time_ms bigint,
        peak_user_memory_bytes bigint, peak_task_total_memory bigint, completed_splits bigint,
        total_bytes bigint, total_rows bigint, output_bytes bigint
    """,
    # One row each time a query read or wrote a table.
    "query_tables": """
        query_id bigint, catalog_name string, schema_name string, table_name string,
        is_output boolean, physical_bytes bigint, physical_rows bigint
    """,
    # Full snapshots of the tables in the verified catalogs, one per listing date.
    "existing_tables": """
        table_catalog string, table_schema string, table_name string, listed_on date
    """,
    # One row per column per table crawl; a higher entry_id supersedes a lower one.
    "table_columns": """
        entry_id bigint, table_catalog string, table_schema string, table_name string,
        captured_on date, ordinal_position int, column_name string, data_type string,
        description string, sample_values array<string>
    """,
    # One row per dbt model and metadata upload.
    "dbt_models": """
        unique_id string, database_name string, schema_name string, alias string,
        materialization string, owner string, tags string, path string, package_name string,
        description string, generated_at timestamp_ntz
    """,
    # HR records; an employee can have several.
    "employee_list": """
        record_id bigint, primary_work_email string, first_name string, last_name string,
        full_name string, job_title string, cost_center string, cost_center_hierarchy string,
        active_status int, is_deleted boolean, added_at timestamp_ntz
    """,
    "email_aliases": "login_email string, hr_email string",
    "access_roles": "id bigint, name string",
    "role_grants": "subject_user string, role_id bigint",
    # Logs from other query engines.
    "listener_events": "delivery_id bigint, received_at timestamp_ntz, payload string",
    "access_history": f"""
        query_id string, query_start_time timestamp_ntz, user_name string,
        objects_accessed {_ACCESSED_OBJECTS_TYPE}, objects_modified {_ACCESSED_OBJECTS_TYPE}
    """,
    "job_history": f"""
        job_id string, creation_time timestamp_ntz, user_email string, job_type string,
        job_state string, error_result struct<reason string, message string>,
        referenced_tables array<{_JOB_TABLE_TYPE}>, destination_table {_JOB_TABLE_TYPE},
        total_bytes_processed bigint, exported_at timestamp_ntz
    """,
    "lineage_log": """
        statement_id string, event_time timestamp_ntz, created_by string, entity_type string,
        source_catalog string, source_schema string, source_table string, source_path string,
        target_catalog string, target_schema string, target_table string
    """,
    "statement_log": """
        statement_id bigint, started_at timestamp_ntz, user_name string, client_name string,
        aborted boolean
    """,
    "scan_log": """
        statement_id bigint, step_no int, slice_no int, step_kind string, table_id bigint,
        row_count bigint, byte_count bigint
    """,
    # Effective-dated mapping from the scan log's table IDs to table names and sizes.
    "table_dictionary": """
        table_id bigint, valid_from timestamp_ntz, database_name string, schema_name string,
        table_name string, stored_bytes bigint
    """,
}

# Sources used only for enrichment. If one is missing, the columns it populates stay null.
OPTIONAL_SOURCES = frozenset(
    {
        "dbt_models",
        "table_columns",
        "employee_list",
        "email_aliases",
        "access_roles",
        "role_grants",
    }
)
