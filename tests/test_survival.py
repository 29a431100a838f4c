"""Kaplan-Meier, Greenwood band and log-rank on the Freireich et al. (1963)
remission times, a standard published survival data set (weeks; + means
censored)."""

import pytest

from lpretain.operators import survival

GROUP_A = "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+".split()
GROUP_B = "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23".split()

BAND_A = {6: (21, 3, 0.857143, 0.619718, 0.951552), 7: (17, 1, 0.806723, 0.563147, 0.922809),
          10: (15, 1, 0.752941, 0.503200, 0.889362), 13: (12, 1, 0.690196, 0.431610, 0.849066),
          16: (11, 1, 0.627451, 0.367511, 0.804912), 22: (7, 1, 0.537815, 0.267779, 0.746791),
          23: (6, 1, 0.448179, 0.188052, 0.680143)}


def subjects(spark, groups=("A", "B")):
    rows = []
    for name, values in (("A", GROUP_A), ("B", GROUP_B)):
        if name not in groups:
            continue
        for i, v in enumerate(values):
            rows.append((f"{name}{i}", int(v.rstrip("+")), 0 if v.endswith("+") else 1, name))
    return spark.createDataFrame(rows, "owner string, duration_seconds long, status int, lp_cohort string")


@pytest.mark.parametrize("bucket", [86400, 3])
def test_band_group_a(spark, bucket):
    km = survival.km_table(subjects(spark, ("A",)), (), bucket_width=bucket)
    rows = {r["duration_seconds"]: r for r in km.collect()}
    assert rows[0]["survival"] == 1.0
    for t, (n, d, s, lo, hi) in BAND_A.items():
        r = rows[t]
        assert (r["at_risk"], r["exits"]) == (n, d)
        assert r["survival"] == pytest.approx(s, abs=1e-6)
        assert r["lower"] == pytest.approx(lo, abs=1e-6)
        assert r["upper"] == pytest.approx(hi, abs=1e-6)
    values = [rows[t]["survival"] for t in sorted(rows)]
    assert all(a >= b for a, b in zip(values, values[1:]))


@pytest.mark.parametrize("bucket", [86400, 4])
def test_medians_and_zero_survival(spark, bucket):
    km = survival.km_table(subjects(spark), ["lp_cohort"], bucket_width=bucket)
    med = {r["lp_cohort"]: r["median_days"] * 86400 for r in survival.km_median_by(subjects(spark), ["lp_cohort"]).collect()}
    assert med == {"A": pytest.approx(23), "B": pytest.approx(8)}
    last_b = max((r for r in km.collect() if r["lp_cohort"] == "B"), key=lambda r: r["duration_seconds"])
    assert last_b["duration_seconds"] == 23 and last_b["survival"] == 0.0
    assert last_b["lower"] == 0.0 and last_b["upper"] == 0.0


@pytest.mark.parametrize("bucket", [86400, 5])
def test_logrank_a_against_b(spark, bucket):
    res = survival.logrank(subjects(spark), (), pairs=(("A", "B"),), bucket_width=bucket).first()
    assert res["observed_a"] == pytest.approx(9)
    assert res["expected_a"] == pytest.approx(19.250501, abs=1e-6)
    assert res["variance"] == pytest.approx(6.256961, abs=1e-6)
    assert res["test_statistic"] == pytest.approx(16.792941, abs=1e-6)
    assert res["p_value"] == pytest.approx(4.1688e-05, rel=1e-4)
    assert (res["n_a"], res["n_b"]) == (21, 21)
    swapped = survival.logrank(subjects(spark), (), pairs=(("B", "A"),), bucket_width=bucket).first()
    assert swapped["test_statistic"] == pytest.approx(res["test_statistic"], rel=1e-12)


def test_empty_side_has_no_row(spark):
    res = survival.logrank(subjects(spark, ("A",)), (), pairs=(("A", "B"),))
    assert res.count() == 0


def test_risk_table_laws(spark):
    rt = sorted(survival.risk_table(subjects(spark)).collect(), key=lambda r: r["duration_seconds"])
    assert rt[0]["at_risk"] == 42
    for a, b in zip(rt, rt[1:]):
        assert b["at_risk"] == a["at_risk"] - a["exits"] - a["censored"]


def test_histogram_single_value(spark):
    df = spark.createDataFrame([("x", 86400, 1, "A"), ("y", 86400, 1, "A")],
                               "owner string, duration_seconds long, status int, lp_cohort string")
    hist = survival.exit_histogram(df).collect()
    assert len(hist) == 30 and sum(r["n_exits"] for r in hist) == 2
    assert hist[0]["bin_start_days"] == pytest.approx(0.5)
    empty = spark.createDataFrame([("x", 5, 0, "A")], "owner string, duration_seconds long, status int, lp_cohort string")
    assert survival.exit_histogram(empty).count() == 0
