"""Access to a folder of Parquet tables (one ``<name>.parquet`` per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Landed raw inputs and dimension tables this package reads.
POST_LINES = "post_lines"
INTL_POST_LINES = "intl_post_lines"
REPORT_LINES = "report_lines"
LOOSE_REPORT_LINES = "loose_report_lines"
COUNTRY_CODES = "country_codes"
COUNTRY_ALIASES = "country_aliases"
RUN_UPDATES = "run_updates"
STEP_STATES = "step_states"
LEDGER_CHANGES = "ledger_changes"

# Column lists read from each table, so scans project only what is used.
LINE_COLUMNS = ["path", "line_no", "line", "landed_at"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


# Declared schemas of the input tables: reading with them skips schema
# inference (a footer-reading job per table) and fixes the types jobs rely on.
SCHEMAS = {
    POST_LINES: "path string, line_no int, line string, landed_at timestamp",
    INTL_POST_LINES: "path string, line_no int, line string, landed_at timestamp",
    REPORT_LINES: "path string, line_no int, line string, landed_at timestamp",
    LOOSE_REPORT_LINES: "path string, line_no int, line string, landed_at timestamp",
    COUNTRY_CODES: "code string, alpha3 string, name string, official_name string",
    COUNTRY_ALIASES: "name string, code string",
    RUN_UPDATES: (
        "seq bigint, date string, etl int, status string, cluster_id string, step_id string, "
        "submit_time double, app_id string, app_starttime double, user string, ui_web_url string, "
        "queue string, app_endtime double, app_runtime bigint, written_at timestamp"
    ),
    STEP_STATES: "step_id string, cluster_id string, state string, checked_at timestamp",
    LEDGER_CHANGES: (
        "event_id string, event_name string, seq bigint, created_at timestamp, keys string, "
        "new_image string, old_image string"
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``root/<name>.parquet`` (a file or a folder of part files) with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
