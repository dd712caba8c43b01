"""Distribution jobs against direct Python computations on the same values."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from spendlens.functions.normal import kolmogorov_sf, norm_cdf, norm_ppf
from spendlens.operators import stats
from spendlens.plans import audit
from spendlens.plans.dashboard import ledger

N01 = NormalDist()


def phi(x):
    """Standard normal distribution function without cancellation in the lower tail."""
    return 0.5 * math.erfc(-x / math.sqrt(2))


def _amounts(spark, data_dir, by=None):
    L = ledger(spark, data_dir)
    if by:
        out = {}
        for r in L.select(by, F.col("amount").cast("double").alias("a")).collect():
            out.setdefault(r[by], []).append(r["a"])
        return out
    return sorted(r[0] for r in L.select(F.col("amount").cast("double")).collect())


def test_normal_functions(spark):
    xs = [-40, -8.5, -3.2, -1, -0.3, 0, 0.4, 1.7, 5, 9]
    ps = [1e-12, 1e-6, 0.01, 0.2, 0.425, 0.5, 0.77, 0.99, 1 - 1e-9]
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    for x, v in zip(xs, [r[0] for r in df.select(norm_cdf(F.col("x"))).collect()]):
        assert v == pytest.approx(phi(x), rel=1e-12, abs=1e-300)
    dp = spark.createDataFrame([(p,) for p in ps], "p double")
    for p, v in zip(ps, [r[0] for r in dp.select(norm_ppf(F.col("p"))).collect()]):
        assert v == pytest.approx(N01.inv_cdf(p), rel=1e-12)


def test_kolmogorov_tail(spark):
    def series(lam):
        return min(1.0, max(0.0, 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 100001))))

    lams = [0.3, 0.8, 1.0, 1.2, 1.5, 2.5]
    df = spark.createDataFrame([(x,) for x in lams], "l double")
    for lam, v in zip(lams, [r[0] for r in df.select(kolmogorov_sf(F.col("l"))).collect()]):
        assert v == pytest.approx(series(lam), abs=1e-9)


def test_density_brute_force(spark, small_dir):
    xs = _amounts(spark, small_dir)
    got = audit.amount_density(spark, small_dir).orderBy("point").collect()
    n = len(xs)
    mean = sum(xs) / n
    sd = math.sqrt(sum((x - mean) ** 2 for x in xs) / (n - 1))

    def q(p):
        h = (n - 1) * p
        lo = math.floor(h)
        return xs[lo] + (h - lo) * (xs[math.ceil(h)] - xs[lo])

    h = 1.059 * min(sd, (q(0.75) - q(0.25)) / 1.349) * n ** -0.2
    start, stop = xs[0] - 2 * h, xs[-1] + 2 * h
    assert len(got) == 200
    for r in got[::17]:
        x = start + (r["point"] - 1) * (stop - start) / 199
        want = sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in xs) / (n * h * math.sqrt(2 * math.pi))
        assert r["x"] == pytest.approx(x, rel=1e-9)
        assert r["density"] == pytest.approx(want, rel=1e-9, abs=1e-18)


def test_qq_pp_brute_force(spark, small_dir):
    xs = _amounts(spark, small_dir)
    n = len(xs)
    mean = sum(xs) / n
    sd = math.sqrt(sum((x - mean) ** 2 for x in xs) / (n - 1))
    qq = audit.qq_points(spark, small_dir).orderBy("position").collect()
    pp = audit.pp_points(spark, small_dir).orderBy("position").collect()
    assert [r["amount"] for r in qq] == xs and [r["position"] for r in pp] == list(range(1, n + 1))
    for i in range(0, n, 97):
        assert qq[i]["theoretical"] == pytest.approx(mean + sd * N01.inv_cdf((i + 0.5) / n), rel=1e-9)
        assert pp[i]["theoretical"] == pytest.approx(phi((xs[i] - mean) / sd), rel=1e-9, abs=1e-15)
        assert pp[i]["empirical"] == pytest.approx((i + 1) / n)


def _ks(xs):
    n = len(xs)
    mean = sum(xs) / n
    sd = math.sqrt(sum((x - mean) ** 2 for x in xs) / (n - 1))
    if sd == 0:
        return None
    z = sorted((x - mean) / sd for x in xs)
    return max(max((i + 1) / n - phi(v), phi(v) - i / n) for i, v in enumerate(z))


def test_ks_brute_force(spark, small_dir):
    groups = _amounts(spark, small_dir, by="unit")
    got = {r["unit"]: r for r in audit.ks_normal(spark, small_dir).collect()}
    assert set(got) == {u for u, xs in groups.items() if len(xs) >= 2}
    for u, r in got.items():
        d = _ks(groups[u])
        assert (r["statistic"] is None) == (d is None)
        if d is not None:
            assert r["statistic"] == pytest.approx(d, rel=1e-9)


# Royston (1995) AS R94 written out directly in Python, for comparison.
def _swilk(x):
    x = sorted(x)
    n = len(x)
    rng = x[-1] - x[0]
    if rng <= 0:
        return None, None
    nn2 = n // 2
    if n == 3:
        a = [math.sqrt(0.5)]
    else:
        m = [-N01.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, nn2 + 1)]
        summ2 = 2 * sum(v * v for v in m)
        ssumm2 = math.sqrt(summ2)
        rsn = 1 / math.sqrt(n)

        def poly(c, v):
            return sum(ci * v ** k for k, ci in enumerate(c))

        a1 = poly([0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056], rsn) + m[0] / ssumm2
        if n > 5:
            a2 = m[1] / ssumm2 + poly([0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633], rsn)
            fac = math.sqrt((summ2 - 2 * m[0] ** 2 - 2 * m[1] ** 2) / (1 - 2 * a1 ** 2 - 2 * a2 ** 2))
            a = [a1, a2] + [v / fac for v in m[2:]]
        else:
            fac = math.sqrt((summ2 - 2 * m[0] ** 2) / (1 - 2 * a1 ** 2))
            a = [a1] + [v / fac for v in m[1:]]
    coef = [0.0] * n
    for i in range(nn2):
        coef[i] = -a[i]
        coef[n - 1 - i] = a[i]
    xs = [v / rng for v in x]
    sa = sum(coef) / n
    sx = sum(xs) / n
    ssa = sum((c - sa) ** 2 for c in coef)
    ssx = sum((v - sx) ** 2 for v in xs)
    sax = sum((c - sa) * (v - sx) for c, v in zip(coef, xs))
    ssassx = math.sqrt(ssa * ssx)
    w1 = (ssassx - sax) * (ssassx + sax) / (ssa * ssx)
    w = 1 - w1
    if n == 3:
        return w, max(0.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3))
    y = math.log(w1)
    if n <= 11:
        gamma = -2.273 + 0.459 * n
        if y >= gamma:
            return w, 1e-99
        y = -math.log(gamma - y)
        mu = 0.544 - 0.39978 * n + 0.025054 * n ** 2 - 6.714e-4 * n ** 3
        s = math.exp(1.3822 - 0.77857 * n + 0.062767 * n ** 2 - 0.0020322 * n ** 3)
    else:
        ln = math.log(n)
        mu = -1.5861 - 0.31082 * ln - 0.083751 * ln ** 2 + 0.0038915 * ln ** 3
        s = math.exp(-0.4803 - 0.082676 * ln + 0.0030302 * ln ** 2)
    return w, phi(-(y - mu) / s)


def test_shapiro_wilk_against_direct_algorithm(spark, small_dir):
    groups = _amounts(spark, small_dir, by="unit")
    got = {r["unit"]: r for r in audit.shapiro_wilk(spark, small_dir).collect()}
    assert set(got) == {u for u, xs in groups.items() if 3 <= len(xs) <= 5000}
    for u, r in got.items():
        w, p = _swilk(groups[u])
        assert r["w"] == pytest.approx(w, rel=1e-9)
        assert r["p_value"] == pytest.approx(p, rel=1e-6, abs=1e-300)


def test_shapiro_wilk_small_groups(spark):
    rows = [("a", v) for v in [1.0, 2.0, 4.0]] + [("b", v) for v in [1.0, 2.0, 2.5, 7.0]] + [
        ("c", v) for v in [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    ] + [("d", 2.0)] * 5
    df = spark.createDataFrame(rows, "unit string, amount double")
    got = {r["unit"]: r for r in stats.shapiro_wilk(df).collect()}
    for u in "abc":
        w, p = _swilk([v for g, v in rows if g == u])
        assert got[u]["w"] == pytest.approx(w, rel=1e-9) and got[u]["p_value"] == pytest.approx(p, rel=1e-6)
    assert got["d"]["w"] is None and got["d"]["p_value"] is None


def test_normality_routing(spark):
    rows = [("big", float(i % 97)) for i in range(5001)] + [("mid", float(i)) for i in range(10)] + [("tiny", 1.0), ("tiny", 2.0)]
    got = {r["unit"]: r for r in stats.normality_test(spark.createDataFrame(rows, "unit string, amount double")).collect()}
    assert set(got) == {"big", "mid"}
    assert got["big"]["test"] == "kolmogorov_smirnov" and got["mid"]["test"] == "shapiro_wilk"


def test_approximate_answers_within_bounds(spark, small_dir):
    groups = _amounts(spark, small_dir, by="unit")
    for r in audit.quartiles_approx(spark, small_dir).collect():
        xs = groups[r["unit"]]
        n = len(xs)
        assert r["n"] == n
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert sum(1 for x in xs if x < q) <= p * n + 0.01 * n
            assert sum(1 for x in xs if x <= q) >= p * n - 0.01 * n
    L = ledger(spark, small_dir)
    exact = {(r["month"], r["unit"]): r["c"] for r in L.groupBy("month", "unit").agg(F.countDistinct("vendor_clean").alias("c")).collect()}
    est = {(r["month"], r["unit"]): r["vendors_est"] for r in audit.distinct_vendor_estimate(spark, small_dir).collect()}
    assert set(est) == set(exact)
    for k, c in exact.items():
        assert abs(est[k] - c) <= math.ceil(0.05 * c)
