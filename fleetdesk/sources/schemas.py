"""Declared schemas of the maintenance desk tables.

Every table is read with its declared schema; nothing is inferred. Ids are
BIGINT, money DECIMAL(18,2), instants TIMESTAMP_NTZ holding UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


# The eight evaluated systems, in the order the report prints them.
EVAL_FLAGS = [
    "eval_engine",
    "eval_steering",
    "eval_suspension",
    "eval_tires",
    "eval_transmission",
    "eval_electrical",
    "eval_brakes",
    "eval_chassis",
]

REQUESTS = _fields(
    ("request_id", ID),
    ("name", T.StringType()),
    ("company_id", ID),
    ("company_currency_id", ID),
    ("report_number", T.StringType()),
    ("create_ts", TS),
    ("schedule_ts", TS),
    ("team_id", ID),
    ("team_name", T.StringType()),
    ("supervisor_id", ID),
    ("responsible_id", ID),
    ("workshop_id", ID),
    ("city_id", ID),
    ("order_id", ID),
    ("order_partner_id", ID),
    ("partner_id", ID),
    ("rental_line_id", ID),
    ("currency_id", ID),
    ("charge_amount", MONEY),
    ("vehicle_id", ID),
    ("equipment_id", ID),
    ("last_odometer", T.DoubleType()),
    *[(flag, T.BooleanType()) for flag in EVAL_FLAGS],
    ("evaluation_html", T.StringType()),
    ("introduction_html", T.StringType()),
    ("cost_table_html", T.StringType()),
    ("conclusions_html", T.StringType()),
    ("closing_text", T.StringType()),
)

EVIDENCE = _fields(
    ("evidence_id", ID),
    ("request_id", ID),
    ("sequence", T.IntegerType()),
    ("name", T.StringType()),
    ("description", T.StringType()),
    ("image", T.BinaryType()),
    ("create_ts", TS),
)

# The request fields an update call may set, each with its own value column.
PATCHABLE_FIELDS = [
    "charge_amount",
    "report_number",
    "supervisor_id",
    "responsible_id",
    "workshop_id",
    "city_id",
    "rental_line_id",
    "currency_id",
]

REQUEST_CHANGES = _fields(
    ("change_id", ID),
    ("ts", TS),
    ("request_ids", T.ArrayType(ID)),
    ("changed_fields", T.ArrayType(T.StringType())),
    ("charge_amount", MONEY),
    ("report_number", T.StringType()),
    ("supervisor_id", ID),
    ("responsible_id", ID),
    ("workshop_id", ID),
    ("city_id", ID),
    ("rental_line_id", ID),
    ("currency_id", ID),
)

RENTAL_CHARGES = _fields(
    ("charge_id", ID),
    ("rental_line_id", ID),
    ("request_id", ID),
    ("charge_date", T.DateType()),
    ("product_id", ID),
    ("quantity", T.DoubleType()),
    ("amount", MONEY),
    ("description", T.StringType()),
)

RENTAL_LINES = _fields(
    ("rental_line_id", ID),
    ("partner_id", ID),
    ("vehicle_id", ID),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("service_currency_id", ID),
)

EMPLOYEES = _fields(
    ("employee_id", ID),
    ("name", T.StringType()),
    ("signature_html", T.StringType()),
)

FISCAL_RULE = _fields(("src_tax_id", ID), ("dst_tax_id", ID))

PARTNERS = _fields(
    ("partner_id", ID),
    ("name", T.StringType()),
    ("company_type", T.StringType()),
    ("parent_id", ID),
    ("fiscal_position_id", ID),
    ("fiscal_tax_map", T.ArrayType(FISCAL_RULE)),
)

VEHICLES = _fields(
    ("vehicle_id", ID),
    ("license_plate", T.StringType()),
    ("category_id", ID),
    ("category_name", T.StringType()),
    ("model_id", ID),
    ("model_name", T.StringType()),
    ("brand_id", ID),
    ("brand_name", T.StringType()),
    ("model_year", T.StringType()),
    ("year", T.StringType()),
)

EQUIPMENT = _fields(
    ("equipment_id", ID),
    ("name", T.StringType()),
    ("brand_id", ID),
    ("brand_name", T.StringType()),
    ("model", T.StringType()),
    ("serial_no", T.StringType()),
)

CITIES = _fields(
    ("city_id", ID),
    ("name", T.StringType()),
    ("country_id", ID),
    ("country_code", T.StringType()),
)

PRODUCT_TAX = _fields(
    ("tax_id", ID),
    ("company_id", ID),
    ("rate_pct", T.DecimalType(7, 4)),
    ("price_included", T.BooleanType()),
)

PRODUCTS = _fields(
    ("product_id", ID),
    ("name", T.StringType()),
    ("detailed_type", T.StringType()),
    ("sale_ok", T.BooleanType()),
    ("taxes", T.ArrayType(PRODUCT_TAX)),
)

CURRENCIES = _fields(
    ("currency_id", ID),
    ("name", T.StringType()),
    ("symbol", T.StringType()),
    ("decimal_places", T.IntegerType()),
)

DESK_CALLS = _fields(
    ("call_id", ID),
    ("ts", TS),
    ("kind", T.StringType()),
    ("request_id", ID),
    ("changed_fields", T.ArrayType(T.StringType())),
    ("company_id", ID),
    ("rental_line_id", ID),
    ("currency_id", ID),
    ("charge_amount", MONEY),
    ("report_number", T.StringType()),
)

PHOTO_FILES = _fields(
    ("photo_id", ID),
    ("evidence_id", ID),
    ("image", T.BinaryType()),
)

PRINT_JOBS = _fields(
    ("print_id", ID),
    ("ts", TS),
    ("employee_id", ID),
    ("request_ids", T.ArrayType(ID)),
)

# Table name -> (schema, key). Fact tables may carry identical repeated rows,
# which share the key; reference tables have a unique key.
TABLES: dict[str, tuple[T.StructType, str]] = {
    "requests": (REQUESTS, "request_id"),
    "evidence": (EVIDENCE, "evidence_id"),
    "request_changes": (REQUEST_CHANGES, "change_id"),
    "rental_charges": (RENTAL_CHARGES, "charge_id"),
    "rental_lines": (RENTAL_LINES, "rental_line_id"),
    "employees": (EMPLOYEES, "employee_id"),
    "partners": (PARTNERS, "partner_id"),
    "vehicles": (VEHICLES, "vehicle_id"),
    "equipment": (EQUIPMENT, "equipment_id"),
    "cities": (CITIES, "city_id"),
    "products": (PRODUCTS, "product_id"),
    "currencies": (CURRENCIES, "currency_id"),
    "print_jobs": (PRINT_JOBS, "print_id"),
    "desk_calls": (DESK_CALLS, "call_id"),
    "photo_files": (PHOTO_FILES, "photo_id"),
}

# Tables whose rows may be delivered more than once (identical copies).
REPEATING_TABLES = {"requests", "evidence", "request_changes", "desk_calls"}
