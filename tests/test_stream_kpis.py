"""Stream decoding, cleaning and KPIs against the row-by-row rules."""

import math

import pytest

from brute_force import canonical, clean_rows, decoded_records, group, mean
from cellscope.operators import kpis, sketches
from compare import assert_same_rows, spark_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_decode(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    df = kpis.run_stream_decode(spark, data_dir)
    expected = decoded_records(data_dir)
    assert_same_rows(spark_rows(df), expected, df.columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_measurements(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    df = kpis.run_clean_measurements(spark, data_dir)
    assert_same_rows(spark_rows(df), clean_rows(data_dir), df.columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_operator_postal_kpis(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    df = kpis.run_operator_postal_kpis(spark, data_dir)
    expected = [
        {"operator": k[0], "postal_code": k[1],
         "avg_signal_strength": mean([r["signal"] for r in g]), "avg_precision": mean([r["precision"] for r in g])}
        for k, g in group(clean_rows(data_dir), lambda r: (r["operator"], r["postal_code"])).items()
    ]
    assert_same_rows(spark_rows(df), expected, df.columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_status_counts_and_shares(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = clean_rows(data_dir)
    counts = {k: len(g) for k, g in group(rows, lambda r: (r["postal_code"], r["status"])).items()}
    expected = [{"postal_code": k[0], "status": k[1], "status_count": n} for k, n in counts.items()]
    df = kpis.run_status_counts_clean(spark, data_dir)
    assert_same_rows(spark_rows(df), expected, df.columns)
    totals = {}
    for (p, _), n in counts.items():
        totals[p] = totals.get(p, 0) + n
    shares = [{"postal_code": k[0], "status": k[1], "rows": n, "share": n / totals[k[0]]} for k, n in counts.items()]
    df = kpis.run_status_share_by_postal(spark, data_dir)
    assert_same_rows(spark_rows(df), shares, df.columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_postal_codes(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    counts = {k: len(g) for k, g in group(clean_rows(data_dir), lambda r: r["postal_code"]).items()}
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-32-be")))[:20]
    expected = [{"rank": i + 1, "postal_code": p, "rows": n} for i, (p, n) in enumerate(ranked)]
    df = kpis.run_top_postal_codes(spark, data_dir)
    assert_same_rows(spark_rows(df), expected, df.columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_canonical_operator_kpis(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = [r for r in clean_rows(data_dir) if canonical(r["operator"]) != ""]
    expected = [
        {"canonical": k[0], "postal_code": k[1], "rows": len(g),
         "avg_signal_strength": mean([r["signal"] for r in g]), "avg_precision": mean([r["precision"] for r in g])}
        for k, g in group(rows, lambda r: (canonical(r["operator"]), r["postal_code"])).items()
    ]
    df = kpis.run_canonical_operator_kpis(spark, data_dir)
    assert_same_rows(spark_rows(df), expected, df.columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_kpis_within_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = clean_rows(data_dir)
    by_op = group(rows, lambda r: r["operator"])
    got = {r["operator"]: r for r in spark_rows(sketches.run_approx_distinct_postal_per_operator(spark, data_dir))}
    assert set(got) == set(by_op)
    for op, g in by_op.items():
        exact = len({r["postal_code"] for r in g})
        assert abs(got[op]["postal_codes"] - exact) <= 0.05 * exact
        assert got[op]["rows"] == len(g)
    q = {r["operator"]: r for r in spark_rows(sketches.run_approx_signal_quantiles(spark, data_dir))}
    for op, g in by_op.items():
        vals = sorted(r["signal"] for r in g if math.isfinite(r["signal"]))
        if not vals:
            continue
        n = len(vals)
        assert q[op]["n"] == n
        for p, col in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            lo, hi = math.floor(p * n - 0.01 * n), math.ceil(p * n + 0.01 * n)
            allowed = {vals[i - 1] for i in range(max(1, lo), min(n, hi) + 1)}
            assert q[op][col] in allowed, (op, col)
    total = len(rows)
    counts = {k: len(g) for k, g in group(rows, lambda r: r["postal_code"]).items()}
    heavy = {r["postal_code"]: r["rows_estimate"] for r in spark_rows(sketches.run_approx_top_postal_codes(spark, data_dir))}
    for p, n in counts.items():
        if n >= 0.01 * total:
            assert p in heavy
        if n < 0.005 * total:
            assert p not in heavy
    for p, est in heavy.items():
        assert abs(est - counts[p]) <= 0.001 * total


def _event_time(text):
    import datetime as dt
    if text is None:
        return None
    for fmt, size in (("%Y-%m-%d %H:%M:%S", 19), ("%Y-%m-%dT%H:%M:%SZ", 20)):
        if len(text) == size:
            try:
                return dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc)
            except ValueError:
                pass
    return None


def _utc(ts):
    import datetime as dt
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", FOLDERS)
def test_hourly_operator_kpis(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = [dict(r, et=_event_time(r["timestamp"])) for r in clean_rows(data_dir)]
    rows = [r for r in rows if r["et"] is not None]
    expected = [
        {"event_hour": k[0], "operator": k[1], "rows": len(g),
         "avg_signal_strength": mean([r["signal"] for r in g]), "avg_precision": mean([r["precision"] for r in g])}
        for k, g in group(rows, lambda r: (r["et"].replace(minute=0, second=0), r["operator"])).items()
    ]
    df = kpis.run_hourly_operator_kpis(spark, data_dir)
    assert_same_rows(spark_rows(df), expected, df.columns)


def _linear(sorted_vals, p):
    pos = (len(sorted_vals) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    f = pos - lo
    return sorted_vals[lo] if f == 0 else (1 - f) * sorted_vals[lo] + f * sorted_vals[hi]


@pytest.mark.parametrize("folder", FOLDERS)
def test_arrival_lag_profile(spark, data_root, folder):
    from cellscope.operators.stream_audit import run_arrival_lag_profile
    data_dir = f"{data_root}/{folder}"
    lags = []
    for r in decoded_records(data_dir):
        et = _event_time(r["timestamp"])
        if et is not None:
            arrival = _utc(r["arrival_ts"])
            lags.append((arrival.replace(minute=0, second=0, microsecond=0), (arrival - et).total_seconds()))
    expected = []
    for hour, g in group(lags, lambda t: t[0]).items():
        vals = sorted(v for _, v in g)
        expected.append({"arrival_hour": hour, "n": len(vals), "p50": _linear(vals, 0.5), "p95": _linear(vals, 0.95),
                         "max_lag": vals[-1], "late_share": sum(v > 600 for v in vals) / len(vals)})
    df = run_arrival_lag_profile(spark, data_dir)
    assert_same_rows(spark_rows(df), expected, df.columns, rel=1e-6)


def _trim(values):
    import statistics
    kept, rounds = list(values), 0
    while len(kept) >= 2:
        m, s = statistics.fmean(kept), statistics.stdev(kept)
        nxt = [v for v in kept if abs(v - m) <= 3 * s]
        if len(nxt) == len(kept):
            break
        kept, rounds = nxt, rounds + 1
    std = statistics.stdev(kept) if len(kept) >= 2 else None
    return kept, rounds, (statistics.fmean(kept) if kept else None), std


@pytest.mark.parametrize("folder", FOLDERS)
def test_iterative_outlier_trim(spark, data_root, folder):
    from cellscope.operators.robust import run_iterative_outlier_trim
    data_dir = f"{data_root}/{folder}"
    by_op = group([r for r in clean_rows(data_dir) if math.isfinite(r["signal"])], lambda r: r["operator"])
    expected = []
    for op, g in by_op.items():
        vals = [r["signal"] for r in g]
        kept, rounds, m, s = _trim(vals)
        expected.append({"operator": op, "kept": len(kept), "removed": len(vals) - len(kept), "rounds": rounds,
                         "mean": m, "std": s})
    df = run_iterative_outlier_trim(spark, data_dir)
    assert_same_rows(spark_rows(df), expected, df.columns, rel=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_signal_quality_bands(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = clean_rows(data_dir)

    def band(s):
        return "excellent" if s >= -70 else "good" if s >= -85 else "fair" if s >= -100 else "poor"

    totals = {k: len(g) for k, g in group(rows, lambda r: r["operator"]).items()}
    expected = [{"operator": k[0], "band": k[1], "rows": len(g), "share": len(g) / totals[k[0]]}
                for k, g in group(rows, lambda r: (r["operator"], band(r["signal"]))).items()]
    df = kpis.run_signal_quality_bands(spark, data_dir)
    assert_same_rows(spark_rows(df), expected, df.columns)
