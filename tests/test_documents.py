"""Report sections and print jobs on small tables. All names and images are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fleetdesk.operators import documents
from fleetdesk.sources import schemas

AS_OF = dt.datetime(2025, 1, 1)


def frame(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)


def test_sections_and_photos_of_a_report(spark):
    requests = frame(
        spark,
        schemas.REQUESTS,
        {
            "request_id": 1, "name": "A", "vehicle_id": 5, "supervisor_id": 9, "responsible_id": 9, "team_name": "T&T",
            "eval_engine": True, "currency_id": 1, "charge_amount": Decimal("12.50"), "cost_table_html": "<b>c</b>", "closing_text": "x < y",
            "last_odometer": 10.0,
        },
        {"request_id": 2, "name": "B"},
    )
    evidence = frame(
        spark,
        schemas.EVIDENCE,
        {"evidence_id": 1, "request_id": 1, "name": None, "description": "d", "image": b"GIF89a"},
        {"evidence_id": 2, "request_id": 1, "sequence": 3, "name": "<n>", "description": ""},
        {"evidence_id": 3, "request_id": 8, "name": "orphan"},
    )
    parts = documents.report_parts(
        requests,
        evidence,
        frame(spark, schemas.EMPLOYEES, {"employee_id": 9, "name": "Ana"}),
        frame(spark, schemas.PARTNERS),
        frame(spark, schemas.VEHICLES, {"vehicle_id": 5, "category_name": "Bus", "license_plate": "p1", "year": "2020"}),
        frame(spark, schemas.EQUIPMENT),
        frame(spark, schemas.CURRENCIES, {"currency_id": 1, "name": "PEN", "symbol": "S/"}),
        AS_OF,
    )
    found = {(r.request_id, r.section, r.part): r.html for r in parts.collect()}
    assert len(found) == 19
    assert found[1, 1, 1] == (
        "<h4>1. DATOS GENERALES</h4><p>Área: T&amp;T</p><p>Fecha de Reparación: 01/01/2025</p>"
        "<p>Supervisor: Ana</p><p>Evaluador: Ana</p><p>Dirigido a: </p>"
    )
    assert found[1, 2, 1] == (
        "<h4>2. DATOS DEL EQUIPO</h4><p>Unidad: Bus</p><p>Modelo: </p><p>Serie/Placa: p1</p>"
        "<p>Marca: </p><p>Año: 2020</p><p>Kilometraje: 10.0</p>"
    )
    assert found[2, 2, 1] == "<h4>2. DATOS DEL EQUIPO</h4><p>Equipo: </p><p>Marca: </p><p>Modelo: </p><p>Serie: </p>"
    assert found[1, 3, 1] == "<h4>3. EVALUACIÓN</h4><div></div>"
    assert found[1, 4, 1].startswith("<h4>4. SISTEMAS EVALUADOS</h4><p>Motor: X</p><p>Dirección: </p>")
    assert found[1, 6, 1] == "<h4>6. EVIDENCIAS</h4><p>&lt;n&gt;</p>"
    assert found[1, 6, 2] == '<p></p><p>d</p><img src="data:image/gif;base64,R0lGODlh"/>'
    assert found[2, 6, 1] == "<h4>6. EVIDENCIAS</h4><div></div>"
    assert found[1, 7, 1] == "<h4>7. TABLA DE COSTOS</h4><b>c</b>"
    assert found[1, 8, 1] == "<h4>8. GASTOS QUE ASUME EL CLIENTE</h4><p>El cliente  asume el pago de S/ 12.5</p>"
    assert found[1, 9, 1] == "<h4>9. CONCLUSIONES</h4>x &lt; y"


def test_picked_requests_keep_their_first_place(spark):
    requests = frame(spark, schemas.REQUESTS, {"request_id": 1, "name": "A"}, {"request_id": 2, "name": "B"})
    jobs = frame(
        spark,
        schemas.PRINT_JOBS,
        {"print_id": 1, "request_ids": [7, 2, None, 1, 2]},
        {"print_id": 2, "request_ids": []},
        {"print_id": 3, "request_ids": [1]},
    )
    found = sorted((r.print_id, r.position, r.request_id) for r in documents.picked_requests(jobs, requests).collect())
    assert found == [(1, 1, 2), (1, 2, 1), (3, 1, 1)]
