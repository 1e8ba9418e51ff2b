"""Worked cases on small hand-built tables: numbering, billing, tax, report
sections, audit trail, photos and deletion. Every name, amount and image in
these rows is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fleetdesk.operators import (
    analytics,
    billing,
    changes as C,
    desk,
    evidence as E,
    numbering,
    ranking,
    report as R,
    tax,
)
from fleetdesk.plans import jobs
from fleetdesk.sources import schemas
from fleetdesk.sources.tables import SchemaMismatch, new_run_folder, read_declared

# Made-up JPEG headers: a preview with a size of its own, then the frame of 4000 x 2000.
PREVIEW = bytes.fromhex("FFE1000BFFC0000908006400")
FRAME = bytes.fromhex("FFC2000B0807D00FA0")


@pytest.mark.parametrize(
    ("image", "size"),
    [
        (b"\xff\xd8" + PREVIEW + b"\x00" + FRAME, (4000, 2000)),
        (b"\xff\xd8\xff\xff\x01\xff\xd0\xff" + FRAME, (4000, 2000)),
        (b"\xff\xd8" + FRAME[:-1], (None, None)),
        (b"\xff\xd8\xff\xda\x00\x02" + FRAME, (None, None)),
        (b"\xff\xd8\xff\xe0\x00\x01" + FRAME, (None, None)),
        (b"\xff\xd8\x00" + FRAME, (None, None)),
        (b"\xff\xd8\xff", (None, None)),
    ],
)
def test_jpeg_size_comes_from_the_first_frame_header(image, size):
    assert E.jpeg_size(image) == size


def test_jpeg_sizes_fit_the_bound_once_per_photo(spark):
    image = b"\xff\xd8" + FRAME
    rows = [(1, image), (1, image), (2, b"\xff\xd8\xff"), (3, b"GIF89a"), (4, None)]
    found = E.jpeg_sizes(spark.createDataFrame(rows, "evidence_id long, image binary"))
    assert sorted(map(tuple, found.collect())) == [(1, 4000, 2000, True, 1920, 960), (2, None, None, None, None, None)]


AS_OF = dt.datetime(2025, 1, 1, 3, 0, 0)
TZ = "America/Lima"
NAME = "Cargo por Daños y Desgaste"


def frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def request(**kw):
    base = {"request_id": 1, "name": "REQ", "create_ts": dt.datetime(2024, 5, 1)}
    return base | kw


def tax_row(tax_id, company, rate, included=True):
    return {"tax_id": tax_id, "company_id": company, "rate_pct": D(rate), "price_included": included}


@pytest.fixture()
def products(spark):
    return frame(
        spark,
        schemas.PRODUCTS,
        [
            {"product_id": 1, "name": NAME, "detailed_type": "consu", "sale_ok": True, "taxes": []},
            {"product_id": 2, "name": NAME, "detailed_type": "service", "sale_ok": False, "taxes": []},
            {
                "product_id": 3,
                "name": NAME,
                "detailed_type": "service",
                "sale_ok": True,
                "taxes": [tax_row(1, 1, "18"), tax_row(2, 2, "18", False), tax_row(3, 2, "2"), tax_row(5, 3, "10", False)],
            },
            # Near misses: a trailing blank and lower case.
            {"product_id": 0, "name": NAME + " ", "detailed_type": "service", "sale_ok": True, "taxes": []},
            {"product_id": 4, "name": NAME.lower(), "detailed_type": "service", "sale_ok": True, "taxes": []},
        ],
    )


@pytest.fixture()
def currencies(spark):
    return frame(
        spark,
        schemas.CURRENCIES,
        [
            {"currency_id": 1, "name": "PEN", "symbol": "S/", "decimal_places": 2},
            {"currency_id": 3, "name": "CLP", "symbol": "$", "decimal_places": 0},
            {"currency_id": 6, "name": "KWD", "symbol": "KD", "decimal_places": 3},
        ],
    )


def test_charge_product_is_exact_lowest_saleable_service(products):
    assert tax.fetch_charge_product(products).product_id == 3


def test_report_numbering_fills_only_missing_numbers(spark):
    rows = frame(
        spark,
        schemas.REQUESTS,
        [request(request_id=i, report_number=n) for i, n in enumerate([None, "", "A-1", "/", " "], start=1)],
    )
    out, counter = numbering.report_numbering(rows, 7, dt.datetime(2025, 6, 1), TZ)
    got = {r.request_id: (r.report_number, r.assigned) for r in out.collect()}
    assert got == {
        1: ("ITM00000007-2025", True),
        2: ("ITM00000008-2025", True),
        3: ("A-1", False),
        4: ("ITM00000009-2025", True),
        5: (" ", False),
    }
    assert counter.first().next_number == 10


def test_numbers_grow_past_eight_digits(spark):
    rows = frame(spark, schemas.REQUESTS, [request(request_id=1), request(request_id=2)])
    out, _ = numbering.report_numbering(rows, 99999999, dt.datetime(2026, 3, 1), TZ)
    assert sorted(r.report_number for r in out.collect()) == ["ITM100000000-2026", "ITM99999999-2026"]


def test_without_sequence_insert_writes_slash_and_update_pending(spark):
    rows = frame(spark, schemas.REQUESTS, [request(request_id=1)])
    out, _ = numbering.report_numbering(rows, None, AS_OF, TZ)
    assert out.first().report_number == "/"
    changes = frame(
        spark,
        schemas.REQUEST_CHANGES,
        [{"change_id": 1, "ts": AS_OF, "request_ids": [1], "changed_fields": ["city_id"], "city_id": 4}],
    )
    events = C.backfill_events(C.touches(changes, rows, first_touch=True), None, TZ)
    assert [r.report_number for r in events.collect()] == ["N*PENDIENTE"]


def test_consecutive_numbers_do_not_depend_on_layout(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"))
    a = ranking.consecutive_numbers(df.repartition(3), ["k"], "n", start=11, partitions=5)
    b = ranking.consecutive_numbers(df.repartition(17), ["k"], "n", start=11, partitions=2)
    rows_a = sorted((r.k, r.n) for r in a.collect())
    assert rows_a == sorted((r.k, r.n) for r in b.collect())
    assert [n for _, n in rows_a] == list(range(11, 5011))


def test_null_amount_with_rental_line_bills_zero(spark, products, currencies):
    reqs = frame(spark, schemas.REQUESTS, [request(rental_line_id=7, company_id=1, currency_id=1)])
    rows = billing.charge_rows(reqs, tax.fetch_charge_product(products), currencies, AS_OF, TZ).collect()
    assert len(rows) == 1
    assert rows[0].amount == D("0.00") and rows[0].quantity == 1.0
    assert rows[0].charge_date == dt.date(2024, 12, 31) and rows[0].description == ""


def test_missing_product_fails_only_when_billing_is_needed(spark, currencies):
    reqs = frame(spark, schemas.REQUESTS, [request(rental_line_id=7)])
    with pytest.raises(tax.MissingChargeProduct):
        billing.charge_rows(reqs, None, currencies, AS_OF, TZ)
    unbillable = frame(spark, schemas.REQUESTS, [request()])
    assert billing.charge_rows(unbillable, None, currencies, AS_OF, TZ).count() == 0


@pytest.mark.parametrize(
    "amount,company,currency,expected",
    [
        ("100.00", 1, 1, "84.75"),
        ("100.00", 1, 3, "85.00"),
        ("118.00", 1, 1, "100.00"),
        ("0.03", 2, 1, "0.03"),
        ("-0.03", 2, 1, "-0.03"),
        ("100.49", 4, 3, "100.49"),
        ("100.00", 1, 6, "84.75"),
        ("0.00", 1, 1, "0.00"),
    ],
)
def test_net_charge_treats_every_tax_as_included(spark, products, currencies, amount, company, currency, expected):
    reqs = frame(spark, schemas.REQUESTS, [request(charge_amount=D(amount), company_id=company, currency_id=currency)])
    net = tax.net_charge(reqs, tax.fetch_charge_product(products), currencies).first().net
    assert net == D(expected)


def test_declared_net_honours_included_flag(spark, products, currencies):
    partners = frame(spark, schemas.PARTNERS, [{"partner_id": 9, "name": "P"}])
    reqs = frame(spark, schemas.REQUESTS, [request(charge_amount=D("118.00"), company_id=3, currency_id=1, partner_id=9)])
    product = tax.fetch_charge_product(products)
    assert tax.net_charge(reqs, product, currencies).first().net == D("107.27")
    assert tax.net_amount_declared(reqs, partners, products, product, currencies).first().net == D("118.00")


def test_fiscal_position_replaces_and_removes_taxes(spark, products):
    partners = frame(
        spark,
        schemas.PARTNERS,
        [
            {"partner_id": 1, "name": "swap", "fiscal_tax_map": [{"src_tax_id": 1, "dst_tax_id": 6}]},
            {"partner_id": 2, "name": "drop", "fiscal_tax_map": [{"src_tax_id": 1, "dst_tax_id": None}]},
            {
                "partner_id": 3,
                "name": "split",
                "fiscal_tax_map": [{"src_tax_id": 1, "dst_tax_id": 4}, {"src_tax_id": 1, "dst_tax_id": 6}],
            },
        ],
    )
    reqs = frame(
        spark,
        schemas.REQUESTS,
        [request(request_id=i, company_id=1, partner_id=p) for i, p in [(1, 1), (2, 2), (3, 3), (4, None)]],
    )
    got = sorted(tuple(r) for r in tax.fiscal_tax_map(reqs, partners, tax.fetch_charge_product(products)).collect())
    assert got == [(1, 6), (3, 4), (3, 6), (4, 1)]


def test_upsert_updates_only_lowest_charge_and_is_idempotent(spark, products, currencies):
    charges = frame(
        spark,
        schemas.RENTAL_CHARGES,
        [
            {"charge_id": 4, "rental_line_id": 1, "request_id": 1, "quantity": 1.0, "amount": D("5.00")},
            {"charge_id": 9, "rental_line_id": 1, "request_id": 1, "quantity": 1.0, "amount": D("6.00")},
            {"charge_id": 10, "rental_line_id": 2, "request_id": None, "quantity": 2.0},
        ],
    )
    reqs = frame(
        spark,
        schemas.REQUESTS,
        [
            request(request_id=1, rental_line_id=1, charge_amount=D("118.00"), company_id=1, currency_id=1),
            request(request_id=3, rental_line_id=2, charge_amount=D("10.00"), company_id=9, currency_id=1),
        ],
    )
    rows = billing.charge_rows(reqs, tax.fetch_charge_product(products), currencies, AS_OF, TZ)
    once = billing.charge_upsert(charges, rows)
    got = {r.charge_id: (r.request_id, r.amount) for r in once.collect()}
    assert got == {4: (1, D("100.00")), 9: (1, D("6.00")), 10: (None, None), 11: (3, D("10.00"))}
    twice = billing.charge_upsert(once, rows)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_last_request_with_currency_sets_line_currency(spark):
    lines = frame(spark, schemas.RENTAL_LINES, [{"rental_line_id": 5, "start_date": dt.date(2024, 1, 1)}])
    reqs = frame(
        spark,
        schemas.REQUESTS,
        [request(request_id=i, rental_line_id=5, currency_id=c) for i, c in [(1, 1), (2, 2), (3, None)]],
    )
    assert billing.rental_currency_update(lines, reqs).first().service_currency_id == 2


def test_report_texts(spark, currencies):
    employees = frame(spark, schemas.EMPLOYEES, [{"employee_id": 5, "name": "Ana", "signature_html": "<p>s</p>"}])
    partners = frame(spark, schemas.PARTNERS, [{"partner_id": 8, "name": "Cliente SA"}])
    reqs = frame(
        spark,
        schemas.REQUESTS,
        [
            request(request_id=1, supervisor_id=5, order_id=3, order_partner_id=8, charge_amount=D("118.00"), currency_id=1),
            request(request_id=2, supervisor_id=5, responsible_id=5, charge_amount=D("118.50"), report_number="/"),
        ],
    )
    sign = {r.request_id: tuple(r)[1:] for r in desk.signoff(reqs, employees).collect()}
    assert sign == {1: (None, None, None), 2: ("Ana", "Ana", "<p>s</p>")}
    header = {r.request_id: r for r in R.report_header(reqs, employees, partners, AS_OF).collect()}
    assert header[1].repair_date == "01/01/2025" and header[1].addressee == "Cliente SA"
    assert header[2].title == "INFORME TÉCNICO /"
    statement = {r.request_id: r.statement for r in R.charge_statement(reqs, partners, currencies).collect()}
    assert statement == {1: "El cliente Cliente SA asume el pago de S/ 118.0", 2: "El cliente  asume el pago de  118.5"}
    names = {r.request_id: r.file_name for r in R.report_manifest(reqs, reqs.limit(0).select("request_id")).collect()}
    assert names == {1: "Informe Tecnico - REQ", 2: "Informe Tecnico - /"}


def test_vehicle_wins_whole_over_equipment(spark):
    vehicles = frame(spark, schemas.VEHICLES, [{"vehicle_id": 1, "license_plate": None, "model_year": "", "year": "2019"}])
    equipment = frame(spark, schemas.EQUIPMENT, [{"equipment_id": 2, "name": "Gata", "serial_no": "S-1"}])
    reqs = frame(
        spark,
        schemas.REQUESTS,
        [
            request(request_id=1, vehicle_id=1, equipment_id=2, last_odometer=0.0),
            request(request_id=2, equipment_id=2, last_odometer=1250.5),
            request(request_id=3, vehicle_id=99, last_odometer=400000.0),
        ],
    )
    got = {r.request_id: tuple(r)[1:] for r in R.asset_profile(reqs, vehicles, equipment).collect()}
    assert got[1] == ("vehicle", "", "", "", "", "2019", "")
    assert got[2] == ("equipment", "Gata", "", "", "S-1", "", "")
    assert got[3] == ("vehicle", "", "", "", "", "", "400000.0")


def test_sections_raw_escaped_and_empty_states(spark):
    reqs = frame(
        spark,
        schemas.REQUESTS,
        [request(conclusions_html="<b>x</b>", closing_text="<b>x</b> & 'y'", evaluation_html="", cost_table_html=" ")],
    )
    got = {r.section: (r.body, r.state) for r in R.report_sections(reqs).collect()}
    assert got == {
        "evaluation": ("", "blank_box"),
        "introduction": ("", "blank_box"),
        "costs": (" ", "raw"),
        "conclusions": ("<b>x</b>", "raw"),
        "closing": ("&lt;b&gt;x&lt;/b&gt; &amp; &#39;y&#39;", "escaped"),
    }


def test_systems_checklist_marks(spark):
    reqs = frame(spark, schemas.REQUESTS, [request(eval_engine=True, eval_chassis=None, eval_brakes=False)])
    rows = sorted((r.position, r.system, r.mark) for r in R.systems_checklist(reqs).collect())
    assert rows[0] == (1, "Motor", "X") and rows[6] == (7, "Frenos", "") and rows[7] == (8, "Chasis", "")


def test_evidence_grid_two_per_row(spark):
    reqs = frame(spark, schemas.REQUESTS, [request(request_id=1)])
    ev = frame(
        spark,
        schemas.EVIDENCE,
        [
            {"evidence_id": 1, "request_id": 1, "sequence": 20, "name": "a", "create_ts": AS_OF},
            {"evidence_id": 2, "request_id": 1, "sequence": 10, "name": None, "create_ts": AS_OF},
            {"evidence_id": 3, "request_id": 1, "sequence": None, "name": "c", "create_ts": AS_OF},
            {"evidence_id": 4, "request_id": 99, "sequence": 1, "name": "orphan", "create_ts": AS_OF},
        ],
    )
    got = sorted(tuple(r) for r in E.evidence_grid(ev, reqs).collect())
    assert got == [(1, 1, 2, "", 3, "c"), (1, 2, 1, "a", None, None)]


def _png(width: int, height: int) -> bytes:
    return bytes.fromhex("89504E470D0A1A0A0000000D49484452") + width.to_bytes(4, "big") + height.to_bytes(4, "big") + b"\x08"


def test_image_profile_reads_headers(spark):
    gif = b"GIF89a" + (640).to_bytes(2, "little") + (480).to_bytes(2, "little") + b"\x00"
    ev = frame(
        spark,
        schemas.EVIDENCE,
        [
            {"evidence_id": 1, "request_id": 1, "image": _png(3840, 2160)},
            {"evidence_id": 2, "request_id": 1, "image": _png(800, 600)},
            {"evidence_id": 3, "request_id": 1, "image": gif},
            {"evidence_id": 4, "request_id": 1, "image": bytes.fromhex("FFD8FFE000104A464946")},
            {"evidence_id": 5, "request_id": 1, "image": b"not an image"},
            {"evidence_id": 6, "request_id": 1, "image": bytes.fromhex("89504E470D0A1A0A00")},
        ],
    )
    got = {r.evidence_id: r for r in E.image_profile(ev).collect()}
    assert (got[1].width, got[1].height, got[1].oversize, got[1].fit_width, got[1].fit_height) == (3840, 2160, True, 1920, 1080)
    assert (got[2].fit_width, got[2].fit_height, got[2].oversize) == (800, 600, False)
    assert (got[3].mime, got[3].width, got[3].height) == ("image/gif", 640, 480)
    assert (got[4].mime, got[4].width) == ("image/jpeg", None)
    assert got[5].mime is None and got[5].data_uri is None
    assert got[6].mime == "image/png" and got[6].width is None
    assert got[1].data_uri.startswith("data:image/png;base64,iVBORw0KGgo") and "\n" not in got[1].data_uri


def test_audit_trail_records_real_changes_only(spark):
    reqs = frame(spark, schemas.REQUESTS, [request(request_id=1, supervisor_id=5, charge_amount=D("-5.10"))])
    changes = frame(
        spark,
        schemas.REQUEST_CHANGES,
        [
            {"change_id": 1, "ts": AS_OF, "request_ids": [1], "changed_fields": ["supervisor_id"], "supervisor_id": 5},
            {"change_id": 2, "ts": AS_OF, "request_ids": [1, 1], "changed_fields": ["supervisor_id", "charge_amount"],
             "charge_amount": D("118")},
            # A filled value column whose field is not named changes nothing.
            {"change_id": 3, "ts": AS_OF, "request_ids": [1, 42], "changed_fields": ["city_id"], "supervisor_id": 7},
        ],
    )
    got = sorted(tuple(r) for r in C.field_change_log(reqs, changes).collect())
    assert got == [(1, 2, "charge_amount", "-5.10", "118.00"), (1, 2, "supervisor_id", "5", None)]


def test_partner_chains_and_cycles(spark):
    partners = frame(
        spark,
        schemas.PARTNERS,
        [
            {"partner_id": 1, "name": "root"},
            {"partner_id": 2, "name": "child", "parent_id": 1},
            {"partner_id": 3, "name": "grandchild", "parent_id": 2},
            {"partner_id": 4, "name": "dangling", "parent_id": 77},
            {"partner_id": 5, "name": "loop a", "parent_id": 6},
            {"partner_id": 6, "name": "loop b", "parent_id": 5},
            {"partner_id": 7, "name": "into loop", "parent_id": 5},
        ],
    )
    got = {r.partner_id: tuple(r)[1:] for r in analytics.partner_top_parent(partners).collect()}
    assert got == {
        1: (1, 0, False),
        2: (1, 1, False),
        3: (1, 2, False),
        4: (4, 0, False),
        5: (None, None, True),
        6: (None, None, True),
        7: (None, None, True),
    }


def test_deletion_removes_photos_and_detaches_charges(spark):
    reqs = frame(spark, schemas.REQUESTS, [request(request_id=37), request(request_id=38)])
    ev = frame(
        spark,
        schemas.EVIDENCE,
        [
            {"evidence_id": 1, "request_id": 37, "create_ts": AS_OF},
            {"evidence_id": 2, "request_id": 37, "create_ts": AS_OF},
            {"evidence_id": 3, "request_id": 38, "create_ts": AS_OF},
        ],
    )
    charges = frame(spark, schemas.RENTAL_CHARGES, [{"charge_id": 1, "request_id": 37, "quantity": 1.0, "amount": D("3")}])
    paths = jobs.request_deletion_job(reqs, reqs.filter("request_id = 37"), ev, charges, new_run_folder(spark, "t"))
    assert [tuple(r) for r in spark.read.parquet(paths["deletions"]).collect()] == [(37, 2, 1)]
    assert [r.evidence_id for r in spark.read.parquet(paths["evidence"]).collect()] == [3]
    kept = spark.read.parquet(paths["rental_charges"]).first()
    assert kept.request_id is None and kept.amount == D("3.00")


def test_intake_rejects_a_batch_missing_a_column(spark, products, currencies):
    run = new_run_folder(spark, "t")
    frame(spark, schemas.REQUESTS, [request(request_id=2)]).write.parquet(f"{run}/requests")
    batch = frame(spark, schemas.REQUESTS, [request(request_id=3)]).drop("charge_amount")
    charges = frame(spark, schemas.RENTAL_CHARGES, [])
    lines = frame(spark, schemas.RENTAL_LINES, [])
    with pytest.raises(SchemaMismatch):
        jobs.request_intake_job(f"{run}/requests", batch, charges, lines, products, currencies, run, 1, AS_OF, TZ)
    assert spark.read.parquet(f"{run}/requests").count() == 1


def test_snapshot_load_rejects_a_file_missing_a_column(spark, tmp_path):
    path = str(tmp_path / "requests.parquet")
    frame(spark, schemas.REQUESTS, [request()]).drop("closing_text").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        jobs.request_snapshot_load_job(spark, path, new_run_folder(spark, "t"))


@pytest.mark.parametrize("short_first", [True, False])
def test_snapshot_load_rejects_a_table_with_one_short_part(spark, tmp_path, short_first):
    path = str(tmp_path / "requests.parquet")
    whole = frame(spark, schemas.REQUESTS, [request()]).coalesce(1)
    for short in (short_first, not short_first):
        (whole.drop("charge_amount") if short else whole).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        jobs.request_snapshot_load_job(spark, path, new_run_folder(spark, "t"))


def test_a_replaced_file_is_checked_again(spark, tmp_path):
    path = str(tmp_path / "requests.parquet")
    whole = frame(spark, schemas.REQUESTS, [request()])
    whole.write.parquet(path)
    assert read_declared(spark, path, schemas.REQUESTS, "requests").count() == 1
    whole.drop("charge_amount").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, schemas.REQUESTS, "requests")


def test_request_copies_ignore_id_number_and_creation_time(spark):
    rows = [
        request(request_id=5, report_number="A", name="Same"),
        request(request_id=3, report_number="B", name="Same", create_ts=dt.datetime(2024, 6, 1)),
        request(request_id=3, report_number="B", name="Same", create_ts=dt.datetime(2024, 6, 1)),
        request(request_id=4, name="same"),
        request(request_id=6, name=None),
        request(request_id=7, name=""),
        request(request_id=8, schedule_ts=dt.datetime(2024, 6, 1, 0, 0, 0, 1)),
        request(request_id=9, schedule_ts=dt.datetime(2024, 6, 1, 0, 0, 0, 2)),
    ]
    found = analytics.request_copies(frame(spark, schemas.REQUESTS, rows)).collect()
    assert [tuple(r) for r in found] == [(3, 2, [3, 5])]


def test_duplicate_photos_need_equal_bytes_in_one_request(spark):
    photos = [(1, 1, b"one"), (2, 1, b"one"), (2, 1, b"one"), (3, 1, b"two"), (4, 2, b"one"), (5, 1, b""), (6, 1, b""), (7, 1, None)]
    rows = [{"evidence_id": i, "request_id": r, "image": image} for i, r, image in photos]
    found = analytics.duplicate_photos(E.photo_facts(frame(spark, schemas.EVIDENCE, rows))).collect()
    assert [(r.request_id, r.n_copies, r.evidence_ids) for r in found] == [(1, 2, [1, 2])]


def test_declared_net_per_company_and_partner(spark, products, currencies):
    partners = frame(spark, schemas.PARTNERS, [{"partner_id": 1, "name": "P", "fiscal_tax_map": [{"src_tax_id": 3, "dst_tax_id": 1}]}])
    reqs = frame(
        spark,
        schemas.REQUESTS,
        [
            request(request_id=i, charge_amount=D("118.00"), company_id=c, currency_id=1, partner_id=p)
            for i, (c, p) in enumerate([(1, None), (2, 1), (2, None), (3, None), (None, None), (9, 1)], start=1)
        ],
    )
    product = tax.fetch_charge_product(products)
    rows = tax.net_amount_declared(reqs, partners, products, product, currencies).collect()
    # 18% included; tax 3 swapped for 18%; 2% included; 10% on top; the desk's own company; no tax.
    expected = ["100.00", "100.00", "115.69", "118.00", "100.00", "118.00"]
    assert {r.request_id: r.net for r in rows} == {i: D(net) for i, net in enumerate(expected, start=1)}
