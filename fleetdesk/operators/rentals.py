"""What the desk's exports say about customers and rentals: charge statements, damage
that was never billed, and ids that point at nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetdesk.operators.analytics import MONEY_TOTAL, money_total, month_of
from fleetdesk.sources import schemas
from fleetdesk.sources.tables import Tables


def customer_charge_statement(charges: DataFrame, rental_lines: DataFrame, top_parents: DataFrame) -> DataFrame:
    """Charges per customer, currency and month, with a running total.

    The customer is the top parent of the line's partner, or that partner itself where
    its parents loop or it is unknown. Charges are summed per line and month before the
    join, so a line with very many charges joins as a few rows."""
    damage = F.col("request_id").isNotNull()
    per_line = charges.groupBy("rental_line_id", month_of("charge_date").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"),
        money_total(F.when(damage, F.col("amount"))).alias("_damage"),
        money_total(F.when(~damage, F.col("amount"))).alias("_other"),
    )
    lines = rental_lines.select("rental_line_id", "partner_id", F.col("service_currency_id").alias("currency_id"))
    customers = lines.join(top_parents.select("partner_id", "root_id"), "partner_id", "left").select(
        "rental_line_id", F.coalesce("root_id", "partner_id").alias("customer_id"), "currency_id"
    )
    monthly = (
        per_line.join(customers, "rental_line_id")
        .groupBy("customer_id", "currency_id", "month")
        .agg(
            F.sum("_n").alias("n_charges"),
            F.sum("_damage").cast(MONEY_TOTAL).alias("damage_total"),
            F.sum("_other").cast(MONEY_TOTAL).alias("other_total"),
        )
    )
    # A window holds one row per month of a customer.
    so_far = Window.partitionBy("customer_id", "currency_id").orderBy(F.col("month").asc_nulls_first())
    running = F.sum(F.col("damage_total") + F.col("other_total")).over(so_far)
    return monthly.withColumn("running_total", running.cast(MONEY_TOTAL))


def unbilled_rental_damage(requests: DataFrame, rental_lines: DataFrame, charges: DataFrame) -> DataFrame:
    """Requests with damage but no rental line and no charge, each with the rental lines
    that had its vehicle out on the day it was created."""
    billed = charges.select("request_id")
    unbilled = (
        requests.filter("charge_amount > 0 AND vehicle_id IS NOT NULL AND rental_line_id IS NULL")
        .select("request_id", "vehicle_id", F.to_date("create_ts").alias("day"), "charge_amount", "currency_id")
        .join(billed, "request_id", "left_anti")
    )
    lines = rental_lines.select("rental_line_id", "partner_id", "vehicle_id", "start_date", "end_date")
    fitting = unbilled.join(lines, "vehicle_id").filter("day >= start_date AND (end_date IS NULL OR day <= end_date)")
    return fitting.select(
        "request_id", "rental_line_id", "partner_id", "day", "charge_amount", "currency_id",
        F.count(F.lit(1)).over(Window.partitionBy("request_id")).alias("n_lines"),
    )


#: Table -> column -> the table whose ids it holds.
LINKS = {
    "requests": {
        "supervisor_id": "employees",
        "responsible_id": "employees",
        "workshop_id": "partners",
        "partner_id": "partners",
        "order_partner_id": "partners",
        "city_id": "cities",
        "vehicle_id": "vehicles",
        "equipment_id": "equipment",
        "rental_line_id": "rental_lines",
        "currency_id": "currencies",
        "company_currency_id": "currencies",
    },
    "evidence": {"request_id": "requests"},
    "request_changes": {"request_ids": "requests"},
    "rental_charges": {"rental_line_id": "rental_lines", "product_id": "products", "request_id": "requests"},
    "rental_lines": {"partner_id": "partners", "vehicle_id": "vehicles", "service_currency_id": "currencies"},
    "partners": {"parent_id": "partners"},
}


def vehicle_use_monthly(rental_lines: DataFrame, requests: DataFrame, until: dt.date) -> DataFrame:
    """Per vehicle and month: days rented, days under two or more lines, and the requests
    created, also while rented. A line without an end counts up to ``until``; one that ends
    before it starts gives no day. Rented days and requests are summed per vehicle and day
    first, so nothing is joined and a busy vehicle is split by day."""
    end = F.coalesce("end_date", F.lit(until))
    rented = rental_lines.filter(F.col("start_date") <= end).select(
        "vehicle_id", F.explode(F.sequence("start_date", end)).alias("day"), F.lit(1).alias("lines"), F.lit(0).alias("created")
    )
    created = requests.select(
        "vehicle_id", F.to_date("create_ts").alias("day"), F.lit(0).alias("lines"), F.lit(1).alias("created")
    )
    days = (
        rented.unionByName(created)
        .filter("vehicle_id IS NOT NULL AND day IS NOT NULL")
        .groupBy("vehicle_id", "day")
        .agg(F.sum("lines").alias("lines"), F.sum("created").alias("created"))
    )
    return days.groupBy("vehicle_id", month_of("day").alias("month")).agg(
        F.count_if(F.col("lines") > 0).cast("int").alias("rented_days"),
        F.count_if(F.col("lines") > 1).cast("int").alias("overbooked_days"),
        F.sum("created").alias("n_requests"),
        F.sum(F.when(F.col("lines") > 0, F.col("created")).otherwise(0)).alias("n_while_rented"),
    )


def _linked_ids(table: DataFrame, source: str) -> DataFrame:
    """How many rows of a table carry each linked id, from one scan."""
    links = []
    for column, target in LINKS[source].items():
        ids = F.array_distinct(column) if column == "request_ids" else F.array(column)
        named = [F.lit(column).alias("source_column"), F.lit(target).alias("target")]
        links.append(F.transform(ids, lambda x: F.struct(*named, x.alias("missing_id"))))
    return (
        table.select(F.explode(F.flatten(F.array(*links))).alias("_link"))
        .select(F.lit(source).alias("source_table"), "_link.*")
        .filter(F.col("missing_id").isNotNull())
        .groupBy("source_table", "source_column", "target", "missing_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def dangling_links(tables: Tables) -> DataFrame:
    """Every id that points at a missing row, and how many rows carry it."""
    linked = known = None
    for source in LINKS:
        ids = _linked_ids(getattr(tables, source), source)
        linked = ids if linked is None else linked.unionByName(ids)
    for target in sorted({target for columns in LINKS.values() for target in columns.values()}):
        ids = tables.raw(target).select(F.lit(target).alias("target"), F.col(schemas.TABLES[target][1]).alias("missing_id"))
        known = ids if known is None else known.unionByName(ids)
    return linked.join(known, ["target", "missing_id"], "left_anti").select(
        "source_table", "source_column", "missing_id", "n_rows"
    )
