"""Fixed schemas (Spark DDL) of the parsed tables and reports, so that empty results keep their columns."""

LOG_OBJECTS = "source_file string, text string"

ENTRIES = (
    "time timestamp, category string, req_id string, ver string, secondary_time timestamp, "
    "secondary_req_id string, level string, message string, source_file string, entry_index int"
)

ERRORS_OVER_TIME = "month string, error_count bigint"


def column_names(ddl: str) -> list[str]:
    """Column names of a flat DDL schema string."""
    return [part.strip().split(" ")[0] for part in ddl.split(",")]


ENTRY_COLUMNS = column_names(ENTRIES)
