"""Every query with reference SQL returns exactly what the SQL states, on the
sf0.01 tables and on the small table set with nulls and repeated rows."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from fleetdesk.plans import analytics, billing, changes, jobs, rentals, reports, streams
from oracle import assert_same

MODULES = [billing, changes, reports, analytics, jobs, rentals, streams]

# Query functions whose reference SQL is stated under another name.
ALIASES = {
    (changes, "change_stream_ingest_result"): "CHANGE_STREAM_INGEST_SQL",
    (reports, "evidence_intake_result"): "EVIDENCE_INTAKE_SQL",
}


def cases():
    out = []
    for module in MODULES:
        for name, fn in vars(module).items():
            if not callable(fn) or getattr(fn, "__module__", None) != module.__name__ or name.startswith("_"):
                continue
            sql_name = ALIASES.get((module, name), f"{name.upper()}_SQL")
            sql = getattr(module, sql_name, None)
            if isinstance(sql, str):
                out.append(pytest.param(fn, sql, id=f"{module.__name__.rsplit('.', 1)[1]}.{name}"))
    return out


FOLDERS = {"sf0.01": data_dir("sf0.01"), "odd": os.path.join(os.environ["TEST_DATA_DIR"], "odd")}


@pytest.mark.parametrize("folder", list(FOLDERS), ids=list(FOLDERS))
@pytest.mark.parametrize("query,sql", cases())
def test_query_matches_reference_sql(spark, query, sql, folder):
    path = FOLDERS[folder]
    assert_same(query(spark, path), path, sql)
