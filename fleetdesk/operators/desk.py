"""Who and where: workshop and city choices, the desk's request list, and
the report sign-off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetdesk.functions import expressions as X

# Country whose cities may be chosen for a request.
DESK_COUNTRY = "PE"


def workshop_candidates(partners: DataFrame) -> DataFrame:
    """Partners that are companies without a parent."""
    return partners.filter((F.col("company_type") == "company") & F.col("parent_id").isNull()).select(
        "partner_id", "name"
    )


def city_candidates(cities: DataFrame, code: str = DESK_COUNTRY) -> DataFrame:
    """Cities of the country with exactly this code."""
    return cities.filter(F.col("country_code") == F.lit(code)).select("city_id", "name")


def _names(table: DataFrame, key: str, alias: str, name: str = "name") -> DataFrame:
    return table.select(F.col(key).alias(f"_{alias}_key"), F.col(name).alias(alias))


def request_list(requests: DataFrame, employees: DataFrame, partners: DataFrame, cities: DataFrame) -> DataFrame:
    """Each request with the names of its responsible, supervisor, workshop and
    city, each looked up on its own."""
    out = requests.select(
        "request_id", "name", "schedule_ts", "responsible_id", "supervisor_id", "workshop_id", "city_id"
    )
    for ref, table, key, alias in (
        ("responsible_id", employees, "employee_id", "responsible_name"),
        ("supervisor_id", employees, "employee_id", "supervisor_name"),
        ("workshop_id", partners, "partner_id", "workshop_name"),
        ("city_id", cities, "city_id", "city_name"),
    ):
        out = out.join(_names(table, key, alias), F.col(ref) == F.col(f"_{alias}_key"), "left").drop(f"_{alias}_key")
    return out.select(
        "request_id",
        "name",
        "schedule_ts",
        "responsible_name",
        "supervisor_name",
        "workshop_name",
        "city_name",
        F.col("responsible_id").isNotNull().alias("has_responsible"),
    )


def signoff(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """(request_id, supervisor_name, responsible_name, signature_html). All
    three are null unless both employees are set; empty text reads as null."""
    sup = employees.select(
        F.col("employee_id").alias("_sup"), F.col("name").alias("_sup_name"), F.col("signature_html").alias("_sig")
    )
    resp = employees.select(F.col("employee_id").alias("_resp"), F.col("name").alias("_resp_name"))
    both = F.col("supervisor_id").isNotNull() & F.col("responsible_id").isNotNull()
    out = (
        requests.select("request_id", "supervisor_id", "responsible_id")
        .join(sup, F.col("supervisor_id") == F.col("_sup"), "left")
        .join(resp, F.col("responsible_id") == F.col("_resp"), "left")
    )
    return out.select(
        "request_id",
        F.when(both, X.present_text("_sup_name")).alias("supervisor_name"),
        F.when(both, X.present_text("_resp_name")).alias("responsible_name"),
        F.when(both, X.present_text("_sig")).alias("signature_html"),
    )
