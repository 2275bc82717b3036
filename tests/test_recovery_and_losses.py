"""Lost measurements: accounting, recovery, and the ranking of operators. Payloads are made up."""

import datetime as dt
import math

import pytest

from brute_force import canonical, clean_rows, group, load, mean
from cellscope.operators.cleaning import clean_measurements
from cellscope.operators.kpis import run_clean_measurements, run_operator_coverage_ranking
from cellscope.operators.losses import run_measurement_loss_audit
from cellscope.plans.producer import run_publish_decode_roundtrip, run_publish_rejects
from cellscope.plans.recovery import recovered_measurements, run_measurement_recovery

RECORD = "seq_no long, partition_key string, arrival_ts timestamp, data binary"
WHOLE = '"operator":"x","postal_code":"1","signal":-80.5,"precision":5,"status":"1"'
CASES = [
    (f"{{{WHOLE}}}", None),
    (f"[{{{WHOLE}}}]", "array"),
    (f" [ {{{WHOLE}}} ]\n", "array"),
    (f"[{{{WHOLE}}},{{{WHOLE}}}]", None),
    (f"[[{{{WHOLE}}}]]", None),
    (f'{{{WHOLE.replace("operator", "Operator")}}}', "operator"),
    (f'{{{WHOLE.replace("-80.5", chr(34) + " -80.5" + chr(34))}}}', "number"),
    (f'{{{WHOLE.replace("-80.5", chr(34) + "bad" + chr(34))}}}', None),
    (f'{{{WHOLE.replace("-80.5", "NaN").replace("operator", "Operator")}}}', None),
    (f'[{{"postal_code":"1","signal":"-80.5","precision":"5","status":1}}]', "array,operator,number"),
    (f'{{{WHOLE.replace(chr(34) + "1" + chr(34) + ",", chr(34) + "  " + chr(34) + ",")}}}', None),
    ("", None), ("[]", None), ("[1]", None),
]


def test_only_damage_that_can_be_undone_is_repaired(spark):
    rows = [(i, "key", dt.datetime(2026, 3, 2), text.encode()) for i, (text, _) in enumerate(CASES)] * 2
    got = {r.seq_no: r for r in recovered_measurements(spark.createDataFrame(rows, RECORD)).collect()}
    assert {i: r.repairs for i, r in got.items()} == {i: repairs for i, (_, repairs) in enumerate(CASES) if repairs}
    assert {(r.signal, r.precision, r.postal_code) for r in got.values()} == {(-80.5, 5.0, "1")}
    assert all(r.operator == ("key" if "operator" in r.repairs else "x") for r in got.values())


def test_recovered_records_are_no_clean_ones(spark, small_dir):
    recovered = run_measurement_recovery(spark, small_dir)
    assert recovered.count() > 0
    assert recovered.join(run_clean_measurements(spark, small_dir), "seq_no").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_losses_account_for_every_row(spark, data_root, folder):
    audit = run_measurement_loss_audit(spark, f"{data_root}/{folder}").collect()
    assert sum(r.rows for r in audit) == len(load(f"{data_root}/{folder}", "mobile_logs"))
    assert all(math.isclose(sum(r.share for r in own), 1) for own in group(audit, lambda r: r.operator).values())
    by_fate = {fate: sum(r.rows for r in own) for fate, own in group(audit, lambda r: r.fate).items()}
    rejects = run_publish_rejects(spark, f"{data_root}/{folder}").groupBy("reason").count().collect()
    assert {f"rejected_{r.reason}": r["count"] for r in rejects} == {f: n for f, n in by_fate.items() if f.startswith("rejected")}
    assert by_fate["counted"] == clean_measurements(run_publish_decode_roundtrip(spark, f"{data_root}/{folder}")).count()


def test_coverage_ranks_operators_of_an_area(spark, small_dir):
    def area(code):
        digits = code.removesuffix(".0")
        return digits.zfill(5) if digits.isascii() and digits.isdigit() and len(digits) <= 5 else None

    clean = [r for r in clean_rows(small_dir) if math.isfinite(r["signal"]) and canonical(r["operator"]) and area(r["postal_code"])]
    got = run_operator_coverage_ranking(spark, small_dir).collect()
    want = group(clean, lambda r: (area(r["postal_code"]), canonical(r["operator"])))
    assert {(r.area, r.canonical): r.rows for r in got} == {key: len(own) for key, own in want.items()}
    for own in group(got, lambda r: r.area).values():
        ranked = sorted(own, key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(own) + 1))
        assert all((-a.avg_signal_strength, a.canonical) < (-b.avg_signal_strength, b.canonical) for a, b in zip(ranked, ranked[1:]))
        assert all(math.isclose(r.avg_signal_strength, mean([x["signal"] for x in want[r.area, r.canonical]])) for r in own)
