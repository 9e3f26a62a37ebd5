"""Schemas of the inputs and stored tables, as column-to-type mappings."""

from collections.abc import Mapping

Schema = Mapping[str, str]

LABELS = {"id": "bigint", "name": "string"}

EMPLOYEES = {
    "id_employee": "bigint",
    "last_name": "string",
    "first_name": "string",
    "birth_date": "date",
    "hire_date": "date",
    "income": "int",
    "vacation_days": "int",
    "address": "string",
    "id_bu": "bigint",
    "id_movement_means": "bigint",
    "id_contract_type": "bigint",
    "id_sport": "bigint",
}

# Sentinel id_sport for an employee who declares no sport. Null means that they did not answer.
NO_SPORT = 0

ACTIVITIES = {
    "id": "bigint",
    "id_employee": "bigint",
    "id_sport": "bigint",
    "distance": "double",
    "start_date": "timestamp_ntz",
    "end_date": "timestamp_ntz",
    "comment": "string",
}
ACTIVITY_VALUES = tuple(name for name in ACTIVITIES if name != "id")

# The natural key of an activity. The table itself does not enforce uniqueness.
NATURAL_KEY = ["id_employee", "start_date"]

# The lake keeps timestamps as epoch microseconds. ``name`` is the sport name.
LAKE_ACTIVITIES = {
    "id": "bigint",
    "id_employee": "bigint",
    "name": "string",
    "distance": "double",
    "start_date": "bigint",
    "end_date": "bigint",
    "comment": "string",
}

BENEFITS = {
    "id_employee": "bigint",
    "last_name": "string",
    "first_name": "string",
    "movement_means": "string",
    "home_office_distance_km": "double",
    "bonus": "double",
    "movement_means_anomaly": "boolean",
    "extra_days": "bigint",
}

CHANGE_BATCHES = {"batch_id": "bigint", "processed_at": "timestamp_ntz"}

CHANGE_LOG = {
    "log_partition": "bigint",
    "log_offset": "bigint",
    "log_ts": "timestamp_ntz",
    "msg_key": "binary",
    "msg_value": "binary",
}

FEED_RESPONSES = {
    "request_id": "bigint",
    "id_employee": "bigint",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}

HR_SHEET = {
    "row_no": "bigint",
    "source_file": "string",
    "id_employee": "bigint",
    "last_name": "string",
    "first_name": "string",
    "birth_date": "string",
    "bu": "string",
    "hire_date": "string",
    "income": "int",
    "contract_type": "string",
    "vacation_days": "int",
    "address": "string",
    "movement_means": "string",
}

SPORT_SHEET = {"row_no": "bigint", "id_employee": "bigint", "sport": "string"}

WORKBOOKS = {"source_file": "string", "kind": "string", "file_bytes": "binary"}

GEOCODE_REPLIES = {
    "call_id": "bigint",
    "called_at": "timestamp_ntz",
    "address": "string",
    "candidates": "array<struct<lat double, lng double, accuracy string>>",
}

ROUTE_REPLIES = {
    "call_id": "bigint",
    "called_at": "timestamp_ntz",
    "destinations": "array<struct<lat double, lng double>>",
    "elements": "array<struct<status string, distance_m bigint, duration_s bigint>>",
}

LABEL_TABLES = ("business_units", "movement_means", "contract_types", "sports")

# The six operational tables in foreign key dependency order, parent tables first.
OPERATIONAL_TABLES = {
    **dict.fromkeys(LABEL_TABLES, LABELS),
    "employees": EMPLOYEES,
    "activities": ACTIVITIES,
}


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
