"""The technical report: its sections as tables, and whole documents.

A report has a title and nine sections: 1 general data, 2 asset, 3
evaluation, 4 evaluated systems, 5 introduction, 6 photo evidence, 7 costs,
8 client charge, 9 conclusions, then the closing text and the sign-off.

Five values are emitted as raw HTML exactly as stored (evaluation,
introduction, costs, conclusions and the supervisor's signature): a document
is only as safe as those inputs. Names and plain text are escaped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetdesk.functions import expressions as X
from fleetdesk.operators import desk, evidence as E
from fleetdesk.operators.ranking import positions_in_group

REPORT_TITLE = "INFORME TÉCNICO "
FILE_PREFIX = "Informe Tecnico - "

# The eight evaluated systems: flag column, checklist label and the English
# name used by the failure statistics, in the report's order.
SYSTEMS = [
    ("eval_engine", "Motor", "engine"),
    ("eval_steering", "Dirección", "steering"),
    ("eval_suspension", "Suspensión", "suspension"),
    ("eval_tires", "Llantas", "tires"),
    ("eval_transmission", "Transmisión", "transmission"),
    ("eval_electrical", "Eléctrico", "electrical"),
    ("eval_brakes", "Frenos", "brakes"),
    ("eval_chassis", "Chasis", "chassis"),
]

# Narrative blocks: section, source column, whether it is raw HTML, and what
# an empty block shows ('blank_box': an empty box, 'omitted': nothing).
NARRATIVE = [
    ("evaluation", "evaluation_html", True, "blank_box"),
    ("introduction", "introduction_html", True, "blank_box"),
    ("costs", "cost_table_html", True, "omitted"),
    ("conclusions", "conclusions_html", True, "omitted"),
    ("closing", "closing_text", False, "omitted"),
]


def addressee(requests: DataFrame, partners: DataFrame) -> DataFrame:
    """(request_id, addressee): the sale order's partner name, '' when the
    order or its partner is unset or missing, or the name is empty."""
    names = partners.select(F.col("partner_id").alias("_ap"), F.col("name").alias("_aname"))
    out = requests.select("request_id", "order_id", "order_partner_id").join(
        names, F.col("order_partner_id") == F.col("_ap"), "left"
    )
    return out.select(
        "request_id",
        F.when(F.col("order_id").isNotNull(), X.text_or_empty("_aname")).otherwise(F.lit("")).alias("addressee"),
    )


def report_header(
    requests: DataFrame, employees: DataFrame, partners: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Section 1: title, team, repair date, supervisor, evaluator, addressee."""
    sign = desk.signoff(requests, employees)
    to = addressee(requests, partners)
    base = requests.select("request_id", "report_number", "team_name", "schedule_ts")
    out = base.join(sign, "request_id").join(to, "request_id")
    when = F.coalesce(F.col("schedule_ts"), X.instant(as_of))
    return out.select(
        "request_id",
        F.concat(F.lit(REPORT_TITLE), X.text_or_empty("report_number")).alias("title"),
        X.text_or_empty("team_name").alias("team"),
        F.date_format(when, "dd/MM/yyyy").alias("repair_date"),
        X.text_or_empty("supervisor_name").alias("supervisor"),
        X.text_or_empty("responsible_name").alias("evaluator"),
        "addressee",
    )


def asset_profile(requests: DataFrame, vehicles: DataFrame, equipment: DataFrame) -> DataFrame:
    """Section 2: the vehicle, or else the equipment, of each request. The
    vehicle wins whole; missing values print ''."""
    v = vehicles.select(
        F.col("vehicle_id").alias("_v"),
        "category_name",
        "model_name",
        F.col("brand_name").alias("_vbrand"),
        "license_plate",
        "model_year",
        "year",
    )
    e = equipment.select(
        F.col("equipment_id").alias("_e"),
        F.col("name").alias("_ename"),
        F.col("model").alias("_emodel"),
        F.col("brand_name").alias("_ebrand"),
        "serial_no",
    )
    out = (
        requests.select("request_id", "vehicle_id", "equipment_id", "last_odometer")
        .join(v, F.col("vehicle_id") == F.col("_v"), "left")
        .join(e, F.col("equipment_id") == F.col("_e"), "left")
    )
    is_vehicle = F.col("vehicle_id").isNotNull()

    def pick(vehicle: Column, equip: Column) -> Column:
        return X.text_or_empty(F.when(is_vehicle, vehicle).otherwise(equip))

    year = F.coalesce(X.present_text("model_year"), X.present_text("year"), F.lit(""))
    odometer = F.when(
        F.col("last_odometer").isNull() | (F.col("last_odometer") == 0), F.lit("")
    ).otherwise(X.float_text("last_odometer"))
    return out.select(
        "request_id",
        F.when(is_vehicle, "vehicle").otherwise("equipment").alias("kind"),
        pick(F.col("category_name"), F.col("_ename")).alias("unit"),
        pick(F.col("model_name"), F.col("_emodel")).alias("model"),
        pick(F.col("_vbrand"), F.col("_ebrand")).alias("brand"),
        pick(F.col("license_plate"), F.col("serial_no")).alias("serial"),
        F.when(is_vehicle, year).otherwise(F.lit("")).alias("year"),
        F.when(is_vehicle, odometer).otherwise(F.lit("")).alias("odometer"),
    )


def charge_statement(requests: DataFrame, partners: DataFrame, currencies: DataFrame) -> DataFrame:
    """Section 8: the sentence saying what the client pays, with the gross
    amount (the rental line is charged the net)."""
    to = addressee(requests, partners)
    cur = currencies.select(F.col("currency_id").alias("_c"), F.col("symbol").alias("_symbol"))
    out = (
        requests.select("request_id", "currency_id", F.col("charge_amount").alias("gross"))
        .join(to, "request_id")
        .join(cur, F.col("currency_id") == F.col("_c"), "left")
    )
    symbol = X.text_or_empty("_symbol")
    amount = F.coalesce(X.float_text("gross"), F.lit(""))
    return out.select(
        "request_id",
        F.col("addressee").alias("client"),
        symbol.alias("symbol"),
        "gross",
        F.concat(F.lit("El cliente "), F.col("addressee"), F.lit(" asume el pago de "), symbol, F.lit(" "), amount).alias(
            "statement"
        ),
    )


def systems_checklist(requests: DataFrame) -> DataFrame:
    """Eight rows per request: position, system label and mark ('X' or '')."""
    items = F.array(
        *[
            F.struct(F.lit(label).alias("system"), F.when(X.flag(col), "X").otherwise("").alias("mark"))
            for col, label, _ in SYSTEMS
        ]
    )
    return requests.select("request_id", F.posexplode(items).alias("_pos", "_item")).select(
        "request_id", (F.col("_pos") + 1).cast("int").alias("position"), "_item.system", "_item.mark"
    )


def _narrative_entry(section: str, source: str, raw: bool, empty_state: str) -> Column:
    value = F.col(source)
    present = value.isNotNull() & (value != "")
    body_present = value if raw else X.escape_html(value)
    empty_body = F.lit("") if empty_state == "blank_box" else F.lit(None).cast("string")
    return F.struct(
        F.lit(section).alias("section"),
        F.when(present, body_present).otherwise(empty_body).alias("body"),
        F.when(present, F.lit("raw" if raw else "escaped")).otherwise(F.lit(empty_state)).alias("state"),
    )


def report_sections(requests: DataFrame) -> DataFrame:
    """Five narrative blocks per request, raw or escaped, with empty states."""
    entries = F.array(*[_narrative_entry(*n) for n in NARRATIVE])
    return requests.select("request_id", F.explode(entries).alias("_s")).select(
        "request_id", "_s.section", "_s.body", "_s.state"
    )


def file_name(number: Column, name: Column) -> Column:
    """The report's file name: the number when set and not empty, else the
    request name. Not safe as a path: '/' and blanks pass through."""
    return F.concat(F.lit(FILE_PREFIX), F.coalesce(X.present_text(number), name))


def report_manifest(requests: DataFrame, evidence: DataFrame) -> DataFrame:
    """The file each request would print, its evidence count and asset kind."""
    counts = E.evidence_count(requests, evidence)
    return requests.select(
        "request_id",
        file_name(F.col("report_number"), F.col("name")).alias("file_name"),
        F.when(F.col("vehicle_id").isNotNull(), "vehicle").otherwise("equipment").alias("kind"),
    ).join(counts, "request_id").select("request_id", "file_name", "n_evidence", "kind")


# ---------------------------------------------------------------- documents


def _esc(c: Column | str) -> Column:
    return X.escape_html(X.text_or_empty(c))


def _tag(tag: str, *parts: Column, cls: str | None = None) -> Column:
    attr = f' class="{cls}"' if cls else ""
    return F.concat(F.lit(f"<{tag}{attr}>"), *parts, F.lit(f"</{tag}>"))


def _section(number: int, title: str, body: Column) -> Column:
    return _tag("section", F.lit(f"<h2>{number}. {title}</h2>"), body)


def _row(label: str, value: Column) -> Column:
    return F.concat(F.lit(f"<tr><th>{label}</th><td>"), value, F.lit("</td></tr>"))


def _photo_cell(uri: Column, title: Column, description: Column) -> Column:
    img = F.when(uri.isNotNull(), F.concat(F.lit('<img src="'), uri, F.lit('"/>'))).otherwise(F.lit(""))
    desc = F.when(
        description.isNotNull() & (description != ""), _tag("p", X.escape_html(description))
    ).otherwise(F.lit(""))
    return F.concat(F.lit("<td>"), img, _tag("p", X.escape_html(title)), desc, F.lit("</td>"))


def evidence_html(evidence: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, n_evidence, evidence_html): section 6's photo grid, two per
    row, images embedded as data URIs.

    Report positions are computed on ids alone; each photo's bytes then join
    once, by id, to become a cell; a request's cells are gathered once and
    laid out two per row in report order."""
    own = evidence.join(requests.select("request_id").distinct(), "request_id", "left_semi")
    ordered = positions_in_group(
        own.select("request_id", "evidence_id", "name", E.order_sequence().alias("_seq")),
        ["request_id"],
        ["_seq", "evidence_id"],
        "_pos",
    )
    photos = evidence.select(
        "evidence_id", "description", E.image_profile_columns(F.col("image"))["data_uri"].alias("uri")
    )
    cells = ordered.join(photos, "evidence_id").select(
        "request_id",
        "_pos",
        _photo_cell(F.col("uri"), X.text_or_empty("name"), F.col("description")).alias("_cell"),
    )
    per = cells.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_evidence"),
        F.array_sort(F.collect_list(F.struct("_pos", "_cell"))).alias("_cells"),
    )
    rows = F.transform(
        F.sequence(F.lit(0), ((F.col("n_evidence") + 1) / 2).cast("int") - 1),
        lambda i: F.concat(
            F.lit("<tr>"),
            F.get(F.col("_cells"), i * 2)["_cell"],
            F.coalesce(F.get(F.col("_cells"), i * 2 + 1)["_cell"], F.lit("<td></td>")),
            F.lit("</tr>"),
        ),
    )
    return per.select("request_id", "n_evidence", F.array_join(rows, "").alias("evidence_html"))


def report_documents(
    requests: DataFrame,
    evidence: DataFrame,
    employees: DataFrame,
    partners: DataFrame,
    vehicles: DataFrame,
    equipment: DataFrame,
    currencies: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """(request_id, file_name, html): one complete report per request."""
    header = report_header(requests, employees, partners, as_of)
    asset = asset_profile(requests, vehicles, equipment)
    statement = charge_statement(requests, partners, currencies).select("request_id", "statement")
    sign = desk.signoff(requests, employees)
    photos = evidence_html(evidence, requests)
    checklist = F.concat(
        F.lit("<table><tr>"),
        *[F.lit(f"<th>{label}</th>") for _, label, _ in SYSTEMS],
        F.lit("</tr><tr>"),
        *[F.concat(F.lit("<td>"), F.when(X.flag(col), "X").otherwise(""), F.lit("</td>")) for col, _, _ in SYSTEMS],
        F.lit("</tr></table>"),
    )
    narrative = {
        section: F.when(F.col(src).isNotNull() & (F.col(src) != ""), F.col(src) if raw else X.escape_html(F.col(src)))
        for section, src, raw, _ in NARRATIVE
    }
    boxed = {s: F.coalesce(narrative[s], F.lit('<div class="box"></div>')) for s in ("evaluation", "introduction")}
    optional = {s: F.coalesce(narrative[s], F.lit("")) for s in ("costs", "conclusions", "closing")}
    base = requests.select(
        "request_id", "report_number", "name", "closing_text", *[c for c, _, _ in SYSTEMS],
        *[src for _, src, _, _ in NARRATIVE if src != "closing_text"],
    )
    doc = (
        base.join(header, "request_id")
        .join(asset, "request_id")
        .join(statement, "request_id")
        .join(sign.withColumnRenamed("supervisor_name", "_sn").withColumnRenamed("responsible_name", "_rn"), "request_id")
        .join(photos, "request_id", "left")
    )
    n_photos = F.coalesce(F.col("n_evidence"), F.lit(0))
    html = F.concat(
        F.lit('<article class="technical-report">'),
        _tag("h1", _esc("title")),
        _section(
            1,
            "Datos generales",
            F.concat(
                F.lit("<table>"),
                _row("Equipo", _esc("team")),
                _row("Fecha de reparación", _esc("repair_date")),
                _row("Supervisor", _esc("supervisor")),
                _row("Evaluador", _esc("evaluator")),
                _row("Dirigido a", _esc("addressee")),
                F.lit("</table>"),
            ),
        ),
        _section(
            2,
            "Datos del activo",
            F.concat(
                F.lit("<table>"),
                _row("Unidad", _esc("unit")),
                _row("Modelo", _esc("model")),
                _row("Marca", _esc("brand")),
                _row("Serie / placa", _esc("serial")),
                _row("Año", _esc("year")),
                _row("Kilometraje", _esc("odometer")),
                F.lit("</table>"),
            ),
        ),
        _section(3, "Evaluación técnica", boxed["evaluation"]),
        _section(4, "Sistemas evaluados", checklist),
        _section(5, "Introducción", boxed["introduction"]),
        _section(
            6,
            "Evidencias",
            F.concat(
                F.lit("<p>Total de evidencias: "),
                n_photos.cast("string"),
                F.lit("</p><table>"),
                F.coalesce(F.col("evidence_html"), F.lit("")),
                F.lit("</table>"),
            ),
        ),
        _section(7, "Costos", optional["costs"]),
        _section(8, "Cargo al cliente", _tag("p", X.escape_html(F.col("statement")))),
        _section(9, "Conclusiones", optional["conclusions"]),
        F.when(narrative["closing"].isNotNull(), _tag("p", narrative["closing"], cls="closing")).otherwise(F.lit("")),
        F.lit('<footer class="signoff">'),
        F.coalesce(F.col("signature_html"), F.lit("")),
        _tag("p", _esc("_sn")),
        _tag("p", _esc("_rn")),
        F.lit("</footer></article>"),
    )
    return doc.select(
        "request_id",
        file_name(F.col("report_number"), F.col("name")).alias("file_name"),
        n_photos.cast("long").alias("n_evidence"),
        html.alias("html"),
    )
