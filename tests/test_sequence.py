"""Numbers that runs share: none is issued twice, and a repeated run gets its own again."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from fleetdesk.operators import numbering
from fleetdesk.plans import params
from fleetdesk.sources.sequence import NumberSequence


def test_runs_in_a_row_and_side_by_side(spark, tmp_path):
    numbers = NumberSequence(spark, str(tmp_path), first=100)
    assert [numbers.reserve("a", 5), numbers.reserve("b", 3), numbers.reserve("a", 5)] == [100, 105, 100]
    with ThreadPoolExecutor(8) as pool:
        starts = sorted(pool.map(lambda i: numbers.reserve(f"side by side {i}", 10), range(8)))
    assert starts == list(range(108, 188, 10))


def test_intakes_number_from_the_same_counter(spark, tmp_path):
    numbers = NumberSequence(spark, str(tmp_path), first=7)
    issued = []
    for run, ids in (("first", range(3)), ("second", range(3, 8)), ("second", range(3, 8))):
        rows = spark.createDataFrame([(i, None if i % 3 else "own") for i in ids], "request_id long, report_number string")
        done, _ = numbering.report_numbering(rows, numbers.for_run(run), params.AS_OF, params.TZ)
        issued.append([r.report_number for r in done.filter("assigned").orderBy("request_id").collect()])
    assert issued[0] == ["ITM00000007-2024", "ITM00000008-2024"]
    assert issued[1] == issued[2] == [f"ITM{n:08d}-2024" for n in range(9, 12 + 1)][: len(issued[1])]
