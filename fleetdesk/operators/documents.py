"""Technical reports as rows: one per section, and one per photo in the evidence section,
so that a request with very many photos never becomes one huge document."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetdesk.functions import expressions as X
from fleetdesk.operators import evidence as E, report as R
from fleetdesk.operators.ranking import positions_in_group

TITLES = [
    "1. DATOS GENERALES",
    "2. DATOS DEL EQUIPO",
    "3. EVALUACIÓN",
    "4. SISTEMAS EVALUADOS",
    "5. INTRODUCCIÓN",
    "6. EVIDENCIAS",
    "7. TABLA DE COSTOS",
    "8. GASTOS QUE ASUME EL CLIENTE",
    "9. CONCLUSIONES",
]
PHOTOS = 6
EMPTY_BOX = "<div></div>"


def _heading(section: int) -> Column:
    return F.lit(f"<h4>{TITLES[section - 1]}</h4>")


def _paragraph(text: Column | str) -> Column:
    return F.concat(F.lit("<p>"), X.escape_html(X.text_or_empty(text)), F.lit("</p>"))


def _lines(**values: Column | str) -> Column:
    return F.concat(*[_paragraph(F.concat(F.lit(f"{label}: "), X.text_or_empty(v))) for label, v in values.items()])


def _written_sections(requests: DataFrame, header: DataFrame, asset: DataFrame, statement: DataFrame) -> DataFrame:
    """All sections but the photos, from one row per request."""
    blocks = {}
    for name, source, raw, empty in R.NARRATIVE:
        text = X.present_text(source)
        blocks[name] = F.coalesce(text if raw else X.escape_html(text), F.lit(EMPTY_BOX if empty == "blank_box" else ""))
    vehicle = _lines(
        **{"Unidad": "unit", "Modelo": "model", "Serie/Placa": "serial", "Marca": "brand", "Año": "year", "Kilometraje": "odometer"}
    )
    equipment = _lines(Equipo="unit", Marca="brand", Modelo="model", Serie="serial")
    bodies = {
        1: _lines(
            **{
                "Área": "team", "Fecha de Reparación": "repair_date", "Supervisor": "supervisor",
                "Evaluador": "evaluator", "Dirigido a": "addressee",
            }
        ),
        2: F.when(F.col("kind") == "vehicle", vehicle).otherwise(equipment),
        3: blocks["evaluation"],
        4: _lines(**{label: F.when(X.flag(flag), "X").otherwise("") for flag, label, _ in R.SYSTEMS}),
        5: blocks["introduction"],
        7: blocks["costs"],
        8: _paragraph("statement"),
        9: F.concat(blocks["conclusions"], blocks["closing"]),
    }
    rows = [F.struct(F.lit(n).alias("section"), F.concat(_heading(n), body).alias("html")) for n, body in bodies.items()]
    needed = ["request_id", *[flag for flag, _, _ in R.SYSTEMS], *[source for _, source, _, _ in R.NARRATIVE]]
    whole = requests.select(*needed).join(header, "request_id").join(asset, "request_id").join(statement, "request_id")
    return whole.select("request_id", F.explode(F.array(*rows)).alias("_row")).select(
        "request_id", "_row.section", F.lit(1).alias("part"), "_row.html"
    )


def _photo_parts(requests: DataFrame, evidence: DataFrame) -> DataFrame:
    """One part per photo in report order; an empty box for requests without photos.
    Positions come from ids alone; the images join once, by photo."""
    ids = requests.select("request_id")
    own = evidence.join(ids, "request_id", "left_semi")
    placed = positions_in_group(
        own.select("request_id", "evidence_id", E.order_sequence().alias("_seq")), ["request_id"], ["_seq", "evidence_id"], "part"
    )
    uri = E.image_profile_columns(F.col("image"))["data_uri"]
    html = F.concat(
        F.when(F.col("part") == 1, _heading(PHOTOS)).otherwise(""),
        _paragraph("name"),
        F.when(X.present_text("description").isNotNull(), _paragraph("description")).otherwise(""),
        F.coalesce(F.concat(F.lit('<img src="'), uri, F.lit('"/>')), F.lit("")),
    )
    photos = placed.select("evidence_id", "part").join(own, "evidence_id").select(
        "request_id", F.lit(PHOTOS).alias("section"), "part", html.alias("html")
    )
    without = ids.join(evidence.select("request_id"), "request_id", "left_anti").select(
        "request_id", F.lit(PHOTOS).alias("section"), F.lit(1).alias("part"),
        F.concat(_heading(PHOTOS), F.lit(EMPTY_BOX)).alias("html"),
    )
    return photos.unionByName(without)


def report_parts(
    requests: DataFrame,
    evidence: DataFrame,
    employees: DataFrame,
    partners: DataFrame,
    vehicles: DataFrame,
    equipment: DataFrame,
    currencies: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """(request_id, section, part, html): the nine sections of each request's report."""
    written = _written_sections(
        requests,
        R.report_header(requests, employees, partners, as_of),
        R.asset_profile(requests, vehicles, equipment),
        R.charge_statement(requests, partners, currencies).select("request_id", "statement"),
    )
    return written.unionByName(_photo_parts(requests, evidence))


def picked_requests(print_jobs: DataFrame, requests: DataFrame) -> DataFrame:
    """(print_id, position, request_id, file_name): the existing requests of each print
    job, each at the first place where it was picked."""
    picks = print_jobs.select("print_id", F.posexplode("request_ids").alias("_place", "request_id"))
    first = picks.groupBy("print_id", "request_id").agg(F.min("_place").alias("_place"))
    names = requests.select("request_id", R.file_name(F.col("report_number"), F.col("name")).alias("file_name"))
    # A window holds the picks of one job, which came as one row.
    order = Window.partitionBy("print_id").orderBy("_place")
    return first.join(names, "request_id").select(
        "print_id", F.row_number().over(order).alias("position"), "request_id", "file_name"
    )
