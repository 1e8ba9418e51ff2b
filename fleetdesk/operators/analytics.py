"""Audits and statistics over requests, charges, lines and evidence.

Aggregations rely on partial (map-side) aggregation, so a hot workshop,
rental line or request costs one partial row per task before the shuffle.
Orderings inside a group use the gap-free numbering of
:mod:`fleetdesk.operators.ranking` rather than a window over the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetdesk.functions import expressions as X
from fleetdesk.operators.ranking import consecutive_numbers
from fleetdesk.operators.report import SYSTEMS
from fleetdesk.sources.tables import ensure_checkpoint_dir

MONEY_TOTAL = "decimal(28,2)"


def money_total(c) -> F.Column:
    """Sum of non-null amounts as DECIMAL(28,2), 0.00 when there is none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_TOTAL)


def month_of(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM")


def sorted_ids(c: str) -> F.Column:
    return F.array_sort(F.collect_list(c))


# ------------------------------------------------------------- charges


def duplicate_charge_keys(charges: DataFrame) -> DataFrame:
    """(rental_line_id, request_id) pairs billed more than once."""
    return (
        charges.filter(F.col("rental_line_id").isNotNull() & F.col("request_id").isNotNull())
        .groupBy("rental_line_id", "request_id")
        .agg(
            F.count(F.lit(1)).alias("n_charges"),
            sorted_ids("charge_id").alias("charge_ids"),
            F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
        )
        .filter(F.col("n_charges") > 1)
    )


def stale_line_charges(charges: DataFrame, requests: DataFrame) -> DataFrame:
    """Charges on a line their request no longer uses."""
    current = requests.select(F.col("request_id").alias("_rid"), F.col("rental_line_id").alias("current_line_id"))
    return (
        charges.filter(F.col("rental_line_id").isNotNull())
        .join(current, F.col("request_id") == F.col("_rid"))
        .filter(~F.col("rental_line_id").eqNullSafe(F.col("current_line_id")))
        .select(
            "charge_id", "request_id", F.col("rental_line_id").alias("charge_line_id"), "current_line_id", "amount"
        )
    )


def rental_line_currency_conflicts(requests: DataFrame, rental_lines: DataFrame) -> DataFrame:
    """Lines whose billed requests disagree on currency; the last one wins."""
    per_line = (
        requests.filter(F.col("rental_line_id").isNotNull() & F.col("currency_id").isNotNull())
        .groupBy("rental_line_id")
        .agg(
            F.array_sort(F.collect_set("currency_id")).alias("currencies"),
            F.max_by("currency_id", "request_id").alias("winner"),
        )
        .filter(F.size("currencies") >= 2)
    )
    lines = rental_lines.select("rental_line_id", F.col("service_currency_id").alias("line_currency"))
    return per_line.join(lines, "rental_line_id", "left")


def rental_line_charge_summary(charges: DataFrame, rental_lines: DataFrame) -> DataFrame:
    """Per rental line: maintenance damage charges apart from other charges."""
    maint = F.col("request_id").isNotNull()
    per_line = (
        charges.filter(F.col("rental_line_id").isNotNull())
        .groupBy("rental_line_id")
        .agg(
            F.count(F.lit(1)).alias("n_charges"),
            F.count("request_id").alias("n_maintenance"),
            money_total(F.when(maint, F.col("amount"))).alias("maintenance_total"),
            money_total(F.when(~maint, F.col("amount"))).alias("other_total"),
        )
    )
    lines = rental_lines.select("rental_line_id", "service_currency_id")
    return per_line.join(lines, "rental_line_id", "left")


# ------------------------------------------------------------- numbering


def report_number_collisions(requests: DataFrame) -> DataFrame:
    """Trimmed report numbers held by two or more requests."""
    trimmed = requests.select("request_id", X.strip_or_null("report_number").alias("report_number")).filter(
        ~X.unnumbered("report_number")
    )
    return (
        trimmed.groupBy("report_number")
        .agg(F.count(F.lit(1)).alias("n_requests"), sorted_ids("request_id").alias("request_ids"))
        .filter(F.col("n_requests") >= 2)
    )


# A sequence-issued number: 'ITM', eight or more digits, '-', four digits.
ISSUED_NUMBER = r"^ITM([0-9]{8,})-([0-9]{4})$"


def numbering_audit(requests: DataFrame) -> DataFrame:
    """Per year of sequence-issued numbers: repeats and gaps of the counter."""
    trimmed = X.strip_or_null("report_number")
    issued = requests.select(
        F.regexp_extract(trimmed, ISSUED_NUMBER, 1).alias("_digits"),
        F.regexp_extract(trimmed, ISSUED_NUMBER, 2).alias("_year"),
    ).filter(F.col("_digits") != "")
    counters = issued.select(F.col("_year").cast("int").alias("year"), F.col("_digits").try_cast("long").alias("counter"))
    per_year = counters.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_numbers"),
        F.countDistinct("counter").alias("n_distinct"),
        F.min("counter").alias("min_counter"),
        F.max("counter").alias("max_counter"),
    )
    return per_year.select(
        "year",
        "n_numbers",
        "n_distinct",
        "min_counter",
        "max_counter",
        (F.col("n_numbers") - F.col("n_distinct")).alias("n_repeated"),
        (F.col("max_counter") - F.col("min_counter") + 1 - F.col("n_distinct")).alias("n_missing"),
    )


# ------------------------------------------------------------- workload


def workshop_workload_monthly(requests: DataFrame, partners: DataFrame) -> DataFrame:
    """Per workshop and month of creation: requests, charged ones, gross total."""
    per = (
        requests.filter(F.col("workshop_id").isNotNull())
        .groupBy("workshop_id", month_of(F.col("create_ts")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count(F.when(F.col("charge_amount") > 0, 1)).alias("n_charged"),
            money_total("charge_amount").alias("gross_total"),
        )
    )
    names = partners.select(F.col("partner_id").alias("workshop_id"), F.col("name").alias("workshop_name"))
    return per.join(names, "workshop_id", "left").select(
        "workshop_id", "month", "workshop_name", "n_requests", "n_charged", "gross_total"
    )


def supervisor_workload(requests: DataFrame, evidence: DataFrame, employees: DataFrame) -> DataFrame:
    """Per supervisor: requests, unnumbered ones, ones without photos, gross."""
    with_photos = evidence.select("request_id").distinct().withColumn("_has", F.lit(True))
    per = (
        requests.filter(F.col("supervisor_id").isNotNull())
        .join(with_photos, "request_id", "left")
        .groupBy("supervisor_id")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count(F.when(X.unnumbered("report_number"), 1)).alias("n_unnumbered"),
            F.count(F.when(F.col("_has").isNull(), 1)).alias("n_without_evidence"),
            money_total("charge_amount").alias("gross_total"),
        )
    )
    names = employees.select(F.col("employee_id").alias("supervisor_id"), F.col("name").alias("supervisor_name"))
    return per.join(names, "supervisor_id", "left").select(
        "supervisor_id", "supervisor_name", "n_requests", "n_unnumbered", "n_without_evidence", "gross_total"
    )


def net_by_month_currency(netted: DataFrame) -> DataFrame:
    """Gross, net and tax totals per currency and month of creation."""
    return (
        netted.groupBy("currency_id", month_of(F.col("create_ts")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.sum("gross").cast(MONEY_TOTAL).alias("gross_total"),
            F.sum("net").cast(MONEY_TOTAL).alias("net_total"),
        )
        .withColumn("tax_total", (F.col("gross_total") - F.col("net_total")).cast(MONEY_TOTAL))
    )


def top_workshops_by_net(netted: DataFrame, partners: DataFrame, k: int = 10) -> DataFrame:
    """The k workshops with the largest net damage charges (ties: smaller id)."""
    per = (
        netted.filter(F.col("workshop_id").isNotNull())
        .groupBy("workshop_id")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.sum("net").cast(MONEY_TOTAL).alias("net_total"))
    )
    top = per.orderBy(F.col("net_total").desc(), F.col("workshop_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("net_total").desc(), F.col("workshop_id").asc()))
    )
    names = partners.select(F.col("partner_id").alias("workshop_id"), F.col("name").alias("workshop_name"))
    return ranked.join(names, "workshop_id", "left").select(
        F.col("rank").cast("int"), "workshop_id", "workshop_name", "n_requests", "net_total"
    )


def requests_by_country(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Requests and gross per country of the city where they are attended."""
    codes = cities.select(
        F.col("city_id").alias("_city"), F.upper(X.strip_or_null("country_code")).alias("_code")
    )
    joined = requests.join(codes, F.col("city_id") == F.col("_city"), "left")
    return joined.groupBy(F.col("_code").alias("country_code")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.countDistinct("city_id").alias("n_cities"),
        money_total("charge_amount").alias("gross_total"),
    )


# ------------------------------------------------------------- vehicles


def n_flags() -> F.Column:
    return sum((X.flag(col).cast("int") for col, _, _ in SYSTEMS), F.lit(0))


def vehicle_repair_history(requests: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per vehicle: requests, first and last dates, gross total, flagged systems."""
    per = (
        requests.filter(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.min("create_ts").alias("first_ts"),
            F.max("create_ts").alias("last_ts"),
            money_total("charge_amount").alias("gross_total"),
            F.sum(n_flags()).cast("long").alias("n_flags"),
        )
    )
    plates = vehicles.select("vehicle_id", "license_plate")
    return per.join(plates, "vehicle_id", "left").select(
        "vehicle_id", "license_plate", "n_requests", "first_ts", "last_ts", "gross_total", "n_flags"
    )


REPEAT_WINDOW_SECONDS = 30 * 86400


def repeat_repairs(requests: DataFrame, within_seconds: int = REPEAT_WINDOW_SECONDS) -> DataFrame:
    """Requests of a vehicle created less than ``within_seconds`` after its
    previous request. Each request is numbered in (vehicle, time, id) order
    and joined to its predecessor by number, so a vehicle with very many
    requests is not gathered into one task."""
    rows = requests.filter(F.col("vehicle_id").isNotNull()).select("request_id", "vehicle_id", "create_ts")
    numbered = consecutive_numbers(rows, ["vehicle_id", "create_ts", "request_id"], "_n")
    prev = numbered.select(
        (F.col("_n") + 1).alias("_n"),
        F.col("vehicle_id").alias("_prev_vehicle"),
        F.col("request_id").alias("previous_request_id"),
        F.col("create_ts").alias("_prev_ts"),
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("_prev_ts"), F.col("create_ts"))
    return (
        numbered.join(prev, "_n")
        .filter(F.col("vehicle_id") == F.col("_prev_vehicle"))
        .filter(micros < F.lit(within_seconds * 1000000))
        .select("request_id", "vehicle_id", "previous_request_id", (micros / 1e6 / 86400).alias("gap_days"))
    )


def systems_failure_by_model(requests: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per vehicle model and evaluated system: how often it is flagged."""
    joined = requests.join(vehicles.select("vehicle_id", "model_id"), "vehicle_id")
    items = F.array(*[F.struct(F.lit(name).alias("system"), X.flag(col).alias("flagged")) for col, _, name in SYSTEMS])
    per = (
        joined.select("model_id", F.explode(items).alias("_s"))
        .groupBy("model_id", F.col("_s.system").alias("system"))
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count(F.when(F.col("_s.flagged"), 1)).alias("n_flagged"))
    )
    return per.withColumn("share", F.col("n_flagged") / F.col("n_requests"))


# ------------------------------------------------------------- evidence


def evidence_coverage(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Per request: photos, with image, recognised, oversize and untitled.
    ``facts`` are the per-photo facts of :func:`evidence.photo_facts`."""
    per = facts.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_evidence"),
        F.count(F.when(F.col("has_image"), 1)).alias("n_with_image"),
        F.count(F.when(F.col("mime").isNotNull(), 1)).alias("n_recognised"),
        F.count(F.when(F.col("oversize"), 1)).alias("n_oversize"),
        F.count(F.when(F.col("name").isNull() | (F.col("name") == ""), 1)).alias("n_untitled"),
    )
    counts = ["n_evidence", "n_with_image", "n_recognised", "n_oversize", "n_untitled"]
    return requests.select("request_id").join(per, "request_id", "left").select(
        "request_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]
    )


def oversize_photo_share_by_workshop(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Per workshop: photos of known size and the share beyond the bound."""
    sized = facts.filter(F.col("width").isNotNull() & F.col("height").isNotNull())
    # Photos are counted per request before the join, so a request holding a
    # large share of all photos joins as a single row.
    per_request = sized.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_sized"), F.count(F.when(F.col("oversize"), 1)).alias("_oversize")
    )
    shops = requests.filter(F.col("workshop_id").isNotNull()).select("request_id", "workshop_id")
    per = per_request.join(shops, "request_id").groupBy("workshop_id").agg(
        F.sum("_sized").cast("long").alias("n_sized"), F.sum("_oversize").cast("long").alias("n_oversize")
    )
    return per.withColumn("share", F.col("n_oversize") / F.col("n_sized"))


def duplicate_photos(facts: DataFrame) -> DataFrame:
    """Photos uploaded more than once to one request with identical bytes.

    The SHA-256 digest and the length of a photo, taken where it is read, stand
    for its bytes, so no image is shuffled."""
    return (
        facts.filter("has_image")
        .groupBy("request_id", "image_sha256", "image_bytes")
        .agg(
            F.first("image_md5").alias("image_md5"),
            F.count(F.lit(1)).alias("n_copies"),
            sorted_ids("evidence_id").alias("evidence_ids"),
        )
        .filter(F.col("n_copies") >= 2)
        .select("request_id", "image_md5", "n_copies", "evidence_ids")
    )


def top_photo_requests(facts: DataFrame, k: int = 20) -> DataFrame:
    """The k request ids with the most photos (orphans included), with bytes."""
    per = facts.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_evidence"),
        F.sum("image_bytes").cast("long").alias("total_bytes"),
    )
    order = [F.col("n_evidence").desc(), F.col("request_id").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "request_id", "n_evidence", "total_bytes"
    )


# ------------------------------------------------------------- copies


COPY_EXCLUDED = ("request_id", "report_number", "create_ts")


def request_copies(requests: DataFrame) -> DataFrame:
    """Groups of requests with identical content under different ids, from the
    requests as delivered (repeated rows count once).

    The SHA-256 digest of a request's content (every column but the id, the number
    and the creation time), taken where the row is read, stands for the content.
    Rows are deduplicated and grouped on ids and digests, so no HTML is shuffled."""
    content = [c for c in requests.columns if c not in COPY_EXCLUDED]
    exact_time = dict.fromkeys(("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    digest = F.sha2(F.to_json(F.struct(*content), exact_time), 256).alias("digest")
    return (
        requests.select("request_id", digest)
        .distinct()
        .groupBy("digest")
        .agg(
            F.min("request_id").alias("original_id"),
            F.count(F.lit(1)).alias("n_requests"),
            sorted_ids("request_id").alias("request_ids"),
        )
        .filter(F.col("n_requests") >= 2)
        .select("original_id", "n_requests", "request_ids")
    )


# ------------------------------------------------------------- partners


def partner_top_parent(partners: DataFrame) -> DataFrame:
    """Each partner's top ancestor, the depth to it, and whether its parent
    chain loops.

    Pointer doubling: every round, each unfinished partner jumps to its
    pointer's pointer and adds its step count, so a chain of length d is
    resolved in about log2(d) rounds of one join each. A chain still unfinished
    after its steps exceed the number of partners must loop. Each round's state
    is checkpointed to the shared folder to keep lineage short.
    """
    ensure_checkpoint_dir(partners.sparkSession)
    ids = partners.select(F.col("partner_id").alias("_pid"))
    # A parent that names no partner ends the chain like a null parent.
    nodes = partners.select("partner_id", "parent_id").join(ids, F.col("parent_id") == F.col("_pid"), "left")
    state = nodes.select(
        "partner_id",
        F.when(F.col("_pid").isNotNull(), F.col("parent_id")).alias("ptr"),
        F.when(F.col("_pid").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("steps"),
        F.col("_pid").isNull().alias("done"),
        F.when(F.col("_pid").isNull(), F.col("partner_id")).alias("root"),
    ).checkpoint()
    n_partners = state.count()
    while True:
        progress = state.agg(
            F.count(F.when(~F.col("done"), 1)).alias("open"), F.max(F.when(~F.col("done"), F.col("steps"))).alias("longest")
        ).first()
        if progress.open == 0 or (progress.longest or 0) > n_partners:
            break
        hop = state.select(
            F.col("partner_id").alias("_at"),
            F.col("ptr").alias("_ptr"),
            F.col("steps").alias("_steps"),
            F.col("done").alias("_done"),
            F.col("root").alias("_root"),
        )
        moved = state.join(hop, F.col("ptr") == F.col("_at"), "left")
        stay = F.col("done")
        state = moved.select(
            "partner_id",
            F.when(stay, F.col("ptr")).when(F.col("_done"), F.lit(None)).otherwise(F.col("_ptr")).alias("ptr"),
            F.when(stay, F.col("steps")).otherwise(F.col("steps") + F.col("_steps")).alias("steps"),
            (stay | F.col("_done")).alias("done"),
            F.when(stay, F.col("root")).otherwise(F.col("_root")).alias("root"),
        ).checkpoint()
    return state.select(
        "partner_id",
        F.when(F.col("done"), F.col("root")).alias("root_id"),
        F.when(F.col("done"), F.col("steps")).cast("int").alias("depth"),
        (~F.col("done")).alias("in_cycle"),
    )


# ------------------------------------------------------------- sketches


#: Each workshop's sketch holds up to 2 ** SKETCH_SIZE vehicles exactly.
SKETCH_SIZE = 14


def approx_distinct_vehicles_by_workshop(requests: DataFrame) -> DataFrame:
    """Estimated distinct vehicles per workshop.

    One theta sketch per workshop, built where the rows are read, so the
    (workshop, vehicle) pairs are not shuffled. Counts below the sketch's size
    are exact; larger ones have a relative standard error of about 1%."""
    pairs = requests.filter(F.col("workshop_id").isNotNull() & F.col("vehicle_id").isNotNull())
    sketch = F.theta_sketch_agg("vehicle_id", SKETCH_SIZE)
    return pairs.groupBy("workshop_id").agg(F.theta_sketch_estimate(sketch).alias("n_vehicles"))


QUANTILES = (0.25, 0.5, 0.75, 0.99)


def charge_amount_quantiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per currency: exact count and approximate quartiles and 99th percentile
    (rank error at most n / accuracy)."""
    rows = requests.filter(F.col("charge_amount").isNotNull() & F.col("currency_id").isNotNull())
    per = rows.groupBy("currency_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("charge_amount", list(QUANTILES), accuracy).alias("_q"),
    )
    return per.select(
        "currency_id",
        "n",
        *[F.col("_q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )
