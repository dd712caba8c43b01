"""Distribution statistics of payment amounts.

Moments and shape come from single-pass partial aggregates.  Exact
quantiles and the normality tests count each distinct amount first and rank
the counts (:func:`spendlens.operators.ranking.rank_counts`), so payments
are never sorted or shuffled one by one.  The ECDF and the QQ and PP points
return a row per payment; they use
:func:`spendlens.operators.ranking.with_positions`, a range-partitioned sort.
Scalars that a later step needs (the mean, the fences, the bandwidth) are
attached as scalar subqueries, computed once and inlined.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import materialize
from spendlens.functions.formatting import fixed, inr_label
from spendlens.functions.normal import kolmogorov_sf, norm_cdf, norm_pdf, norm_ppf
from spendlens.operators.ranking import rank_counts, with_positions

QUARTILES = (0.25, 0.5, 0.75)


def _x(col: str) -> Column:
    return F.col(col).cast("double")


def moments(df: DataFrame, col: str = "amount", by=()) -> DataFrame:
    """n, mean, sample deviation and variance, min and max (as doubles)."""
    x = _x(col)
    return df.groupBy(*by).agg(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std_dev"),
        F.var_samp(x).alias("variance"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )


def shape(df: DataFrame, col: str = "amount", by=()) -> DataFrame:
    """Population skewness and excess kurtosis; null for no rows or zero spread."""
    x = _x(col)
    return df.groupBy(*by).agg(F.skewness(x).alias("skewness"), F.kurtosis(x).alias("kurtosis"))


def shape_of_counts(counts: DataFrame) -> DataFrame:
    """The same two figures from the counts ``c`` of the values ``x``; no row without data."""
    x, c = F.col("x"), F.col("c")
    mean = counts.agg(F.sum(x * c) / F.sum(c)).scalar()
    powers = [F.sum(c * F.pow(x - mean, F.lit(float(k)))).alias(f"m{k}") for k in (2, 3, 4)]
    sums = counts.agg(F.sum(c).alias("n"), (F.min(x) < F.max(x)).alias("spread"), *powers).where("n > 0")
    n, m2 = F.col("n"), F.col("m2")
    return sums.select(
        F.when(F.col("spread"), F.sqrt(n) * F.col("m3") / F.sqrt(m2 * m2 * m2)).alias("skewness"),
        F.when(F.col("spread"), n * F.col("m4") / (m2 * m2) - 3.0).alias("kurtosis"),
    )


def modal_value(df: DataFrame, col: str = "amount") -> DataFrame:
    """The most frequent exact value (smallest on ties) and its count.

    Values are counted with a partial aggregation, then the winner is picked
    by one more aggregate; always one row (nulls when there is no data).
    """
    return mode_of_counts(exact_counts(df, col), col)


def exact_counts(df: DataFrame, col: str = "amount") -> DataFrame:
    """How often each distinct value occurs: the value in its own type and its count ``c``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("c"))


def mode_of_counts(counts: DataFrame, col: str = "amount") -> DataFrame:
    return counts.agg(
        F.min_by(F.col(col), F.struct(-F.col("c"), F.col(col))).alias("mode"),
        F.max("c").alias("occurrences"),
    )


def value_counts(df: DataFrame, col: str = "amount", by=()) -> DataFrame:
    """How often each group holds each distinct value: ``x`` and its count ``c``."""
    return df.select(*by, _x(col).alias("x")).where("x IS NOT NULL").groupBy(*by, "x").agg(F.count(F.lit(1)).alias("c"))


def exact_quantiles(df: DataFrame, col: str = "amount", probs=QUARTILES, by=(), names=None) -> DataFrame:
    """Linearly interpolated quantiles: x[⌊h⌋] + (h − ⌊h⌋)(x[⌈h⌉] − x[⌊h⌋]), h = (n − 1)p."""
    return quantiles_of_counts(value_counts(df, col, by), probs, by, names)


def quantiles_of_counts(counts: DataFrame, probs=QUARTILES, by=(), names=None) -> DataFrame:
    """The same quantiles from value counts; only the values around each one are kept."""
    names = names or [f"q{int(round(p * 100))}" for p in probs]
    heights = [(F.col("n") - 1) * F.lit(p) for p in probs]
    ranked = rank_counts(counts, "x", by, places=[end(h) + 1 for h in heights for end in (F.floor, F.ceil)])

    def holds(place):
        return (F.col("before") < place) & (place <= F.col("before") + F.col("c"))

    aggs, wanted = [], F.lit(False)
    for h, name in zip(heights, names):
        lo, hi = holds(F.floor(h) + 1), holds(F.ceil(h) + 1)
        wanted = wanted | lo | hi
        aggs += [
            F.max(F.when(lo, F.col("x"))).alias(f"__{name}_lo"),
            F.max(F.when(hi, F.col("x"))).alias(f"__{name}_hi"),
            F.max(h - F.floor(h)).alias(f"__{name}_f"),
        ]
    picked = ranked.where(wanted).groupBy(*by).agg(*aggs)
    cols = list(by) + [
        (F.col(f"__{n}_lo") + F.col(f"__{n}_f") * (F.col(f"__{n}_hi") - F.col(f"__{n}_lo"))).alias(n)
        for n in names
    ]
    return picked.select(*cols)


def quartiles(df: DataFrame, col: str = "amount", by=()) -> DataFrame:
    """q1, median, q3 and iqr; one row of nulls when a global input is empty."""
    return quartiles_of_counts(value_counts(df, col, by), by)


def quartiles_of_counts(counts: DataFrame, by=()) -> DataFrame:
    q = quantiles_of_counts(counts, QUARTILES, by, names=["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    if by:
        return q
    # A global statistic has exactly one row, also over no data.
    return q.agg(*[F.first(c).alias(c) for c in ("q1", "median", "q3", "iqr")])


def approx_quartiles(df: DataFrame, col: str = "amount", by=("unit",), accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch: rank error at most n / accuracy."""
    x = _x(col)
    q = F.percentile_approx(x, list(QUARTILES), accuracy)
    return df.groupBy(*by).agg(F.count(x).alias("n"), q.alias("__q")).select(
        *by, "n",
        F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"),
    )


def summary_stats(df: DataFrame, col: str = "amount", by=("unit",)) -> DataFrame:
    """Count, mean, exact median, sample deviation, min and max per group."""
    m = moments(df, col, by)
    med = exact_quantiles(df, col, (0.5,), by, names=["median"])
    return m.join(med, list(by), "left").select(
        *by, "n", "mean", "median", "std_dev", "min", "max"
    )


#: Display names of the statistics to choose from, by the function that computes them.
MOMENTS = {"Mean": "mean", "Std Dev": "std_dev", "Variance": "variance", "Min": "min", "Max": "max"}
QUANTILES = {"Median": "median", "Q1 (25th %ile)": "q1", "Q3 (75th %ile)": "q3", "IQR": "iqr"}
SHAPE = {"Skewness": "skewness", "Kurtosis": "kurtosis"}
STATISTICS = (*MOMENTS, *QUANTILES, "Mode", *SHAPE)


def chosen_statistics(df: DataFrame, chosen=STATISTICS, col: str = "amount") -> DataFrame:
    """One row per chosen statistic with its value and display label; no rows without data.

    All but the moments come from the counts of the distinct values, which are
    stored once.  Only the passes that the choice needs are made.
    """
    if not chosen:
        raise ValueError("choose at least one statistic")
    if unknown := set(chosen) - set(STATISTICS):
        raise ValueError(f"unknown statistics: {', '.join(sorted(unknown))}")
    if set(chosen) - set(MOMENTS):
        counts = materialize(exact_counts(df, col), "value-counts")
        values = counts.select(_x(col).alias("x"), "c")
    passes = [
        (MOMENTS, lambda: moments(df, col).where("n > 0")),
        (QUANTILES, lambda: quartiles_of_counts(values).where("median IS NOT NULL")),
        ({"Mode": "mode"}, lambda: mode_of_counts(counts, col).where("mode IS NOT NULL")),
        (SHAPE, lambda: shape_of_counts(values)),
    ]
    parts = []
    for names, compute in passes:
        if wanted := [n for n in names if n in chosen]:
            rows = [F.struct(F.lit(n).alias("statistic"), F.col(names[n]).cast("double").alias("value")) for n in wanted]
            parts.append(compute().select(F.inline(F.array(*rows))))
    value = F.col("value")
    label = F.when(F.col("statistic").isin(*SHAPE), fixed(value, 4)).otherwise(inr_label(value))
    return reduce(DataFrame.unionByName, parts).withColumn("label", label)


def box_summary(df: DataFrame, col: str = "amount", k: float = 1.5) -> DataFrame:
    """Quartiles, Tukey fences, whisker ends and the number of outliers."""
    q = quartiles(df, col)
    s = q.select(F.struct("q1", "median", "q3", "iqr").alias("s")).scalar()
    x = _x(col)
    lf = s["q1"] - k * s["iqr"]
    uf = s["q3"] + k * s["iqr"]
    return df.agg(
        F.first(s["q1"]).alias("q1"),
        F.first(s["median"]).alias("median"),
        F.first(s["q3"]).alias("q3"),
        F.first(lf).alias("lower_fence"),
        F.first(uf).alias("upper_fence"),
        F.min(F.when(x >= lf, x)).alias("lower_whisker"),
        F.max(F.when(x <= uf, x)).alias("upper_whisker"),
        F.count_if((x < lf) | (x > uf)).alias("outliers"),
    )


def iqr_outliers(df: DataFrame, col: str = "amount", k: float = 1.5, keep=("day", "vendor_clean", "unit")) -> DataFrame:
    """Rows strictly outside the Tukey fences, tagged 'low' or 'high'."""
    q = quartiles(df, col)
    s = q.select(F.struct("q1", "q3", "iqr").alias("s")).scalar()
    x = _x(col)
    lf = s["q1"] - k * s["iqr"]
    uf = s["q3"] + k * s["iqr"]
    side = F.when(x < lf, F.lit("low")).when(x > uf, F.lit("high"))
    return df.select(*keep, col, side.alias("side")).where(F.col("side").isNotNull())


def histogram(df: DataFrame, col: str = "amount", bins: int | None = None, log: bool = False) -> DataFrame:
    """Equal-width bins between min and max; bin count min(60, max(10, n // 20)).

    The bin grid is generated from the one-row summary with ``sequence``, so
    empty bins keep a row and the counts come from a partial aggregation.
    """
    x = F.log10(_x(col)) if log else _x(col)
    vals = df.select(x.alias("__x")).where(F.col("__x").isNotNull())
    stats = vals.agg(F.count(F.lit(1)).alias("n"), F.min("__x").alias("lo"), F.max("__x").alias("hi"))
    nbins = F.lit(bins) if bins else F.least(F.lit(60), F.greatest(F.lit(10), F.floor(F.col("n") / 20)))
    stats = stats.where(F.col("n") > 0).withColumn("b", nbins.cast("int"))
    s = stats.select(F.struct("lo", "hi", "b").alias("s")).scalar()
    idx = F.when(
        s["hi"] > s["lo"],
        F.least(F.floor(s["b"] * (F.col("__x") - s["lo"]) / (s["hi"] - s["lo"])) + 1, s["b"]),
    ).otherwise(F.lit(1))
    counts = vals.groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(
        F.explode(F.sequence(F.lit(1), F.col("b"))).alias("bin"),
        "lo", "hi", "b",
    )
    w = (F.col("hi") - F.col("lo")) / F.col("b")
    return (
        grid.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
            (F.col("lo") + F.col("bin") * w).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


# Kernel contributions beyond this many bandwidths underflow to exactly zero
# in double precision (exp(-40²/2) < 1e-300), so skipping them is exact.
_KERNEL_REACH = 40.0


def density(df: DataFrame, col: str = "amount", points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid (Silverman's rule bandwidth).

    The ledger is read once, into counts of its distinct values.  They give
    the five numbers behind the bandwidth (n, deviation, iqr, min, max) and
    then the kernel sums, for which each value is paired only with the grid
    points within reach of its kernel.
    """
    spark = df.sparkSession
    empty = spark.createDataFrame([], "point int, x double, density double")
    counts = materialize(value_counts(df, col), "value-counts")
    m = counts.agg(
        F.sum("c").alias("n"), (F.sum(F.col("x") * F.col("c")) / F.sum("c")).alias("mean"),
        F.min("x").alias("min"), F.max("x").alias("max"),
    ).first()
    if (m["n"] or 0) < 2:
        return empty
    squares = counts.agg(F.sum(F.col("c") * (F.col("x") - m["mean"]) ** 2)).first()[0]
    q = quantiles_of_counts(counts, (0.25, 0.75)).first()
    n = m["n"]
    h = 1.059 * min(math.sqrt(squares / (n - 1)), (q["q75"] - q["q25"]) / 1.349) * n ** -0.2
    if not h > 0:
        return empty
    start = m["min"] - 2 * h
    step = (m["max"] - m["min"] + 4 * h) / (points - 1)
    counts = counts.withColumnRenamed("x", "v")
    first = F.greatest(F.lit(1), F.ceil((F.col("v") - _KERNEL_REACH * h - start) / step) + 1)
    last = F.least(F.lit(points), F.floor((F.col("v") + _KERNEL_REACH * h - start) / step) + 1)
    touched = counts.select(
        "v", "c", F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("point")
    )
    gx = F.lit(start) + (F.col("point") - 1) * F.lit(step)
    touched = touched.withColumn("u", (gx - F.col("v")) / F.lit(h))
    sums = touched.groupBy("point").agg(F.sum(F.col("c") * norm_pdf(F.col("u"))).alias("k"))
    grid = spark.range(1, points + 1).select(F.col("id").cast("int").alias("point"))
    return (
        grid.join(sums, "point", "left")
        .select(
            "point",
            gx.alias("x"),
            (F.coalesce(F.col("k"), F.lit(0.0)) / F.lit(n * h)).alias("density"),
        )
        .orderBy("point")
    )


def _ranked_amounts(df: DataFrame, col: str) -> DataFrame:
    vals = df.select(_x(col).alias("amount")).where(F.col("amount").isNotNull())
    return with_positions(vals, "amount", count="n")


def ecdf(df: DataFrame, col: str = "amount") -> DataFrame:
    """Each value's position i in ascending order and i / n; ties get distinct positions."""
    r = _ranked_amounts(df, col)
    return r.select("position", "amount", (F.col("position") / F.col("n")).alias("ecdf"))


def qq_points(df: DataFrame, col: str = "amount") -> DataFrame:
    """Sorted values against mean + s·Φ⁻¹((i − 0.5) / n)."""
    ms = moments(df, col).select(F.struct("mean", "std_dev").alias("s")).scalar()
    r = _ranked_amounts(df, col)
    theo = ms["mean"] + ms["std_dev"] * norm_ppf((F.col("position") - 0.5) / F.col("n"))
    return r.select("position", "amount", theo.alias("theoretical"))


def pp_points(df: DataFrame, col: str = "amount") -> DataFrame:
    """Empirical i / n against Φ((x − mean) / s)."""
    ms = moments(df, col).select(F.struct("mean", "std_dev").alias("s")).scalar()
    r = _ranked_amounts(df, col)
    z = (F.col("amount") - ms["mean"]) / ms["std_dev"]
    return r.select(
        "position", "amount",
        (F.col("position") / F.col("n")).alias("empirical"),
        F.when(ms["std_dev"] > 0, norm_cdf(z)).alias("theoretical"),
    )


def ks_normal(df: DataFrame, col: str = "amount", by=("unit",), min_n: int = 2) -> DataFrame:
    """Kolmogorov–Smirnov distance of standardised values from N(0, 1), per group.

    D = max over i of max(i/n − Φ(z_i), Φ(z_i) − (i−1)/n) with the sample mean
    and deviation; the p-value is the asymptotic Kolmogorov tail at √n·D.  Of
    equal values only the first and last position matter, so the counts of
    distinct values are enough.
    """
    return _ks_of_counts(materialize(value_counts(df, col, by), "value-counts"), by, min_n)


def _ks_of_counts(counts: DataFrame, by, min_n: int) -> DataFrame:
    by = list(by)
    x, c, n = F.col("x"), F.col("c"), F.col("n")
    means = counts.groupBy(*by).agg(F.sum("c").alias("size"), (F.sum(x * c) / F.sum(c)).alias("mean"))
    means = means.where(F.col("size") >= min_n)
    squares = F.sum(c * (x - F.col("mean")) ** 2)
    groups = counts.join(means, by).groupBy(*by, "size", "mean").agg(
        # Equal amounts deviate by nothing, but their mean may be off by a rounding error.
        F.when(F.count(F.lit(1)) == 1, 0.0).otherwise(F.sqrt(squares / (F.col("size") - 1))).alias("deviation")
    )
    r = rank_counts(counts, "x", by).join(groups, by)
    phi = norm_cdf(F.try_divide(x - F.col("mean"), F.col("deviation")))
    gap = F.greatest((F.col("before") + c) / n - phi, phi - F.col("before") / n)
    d = r.groupBy(*by).agg(F.first("n").alias("n"), F.max(F.when(F.col("deviation") > 0, gap)).alias("statistic"))
    p = kolmogorov_sf(F.sqrt(n.cast("double")) * F.col("statistic"))
    return d.select(*by, "n", "statistic", F.when(F.col("statistic").isNotNull(), p).alias("p_value"))


# Royston (1995), algorithm AS R94: polynomial coefficients (lowest power
# first) for the two largest Shapiro-Wilk weights and for the p-value
# transformation of W for small (4..11) and larger samples.
_SW_C1 = (0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056)
_SW_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SW_G = (-2.273, 0.459)
_SW_C3 = (0.544, -0.39978, 0.025054, -6.714e-4)
_SW_C4 = (1.3822, -0.77857, 0.062767, -0.0020322)
_SW_C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)
_SW_C6 = (-0.4803, -0.082676, 0.0030302)


def _poly(coeffs, x: Column) -> Column:
    acc = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def shapiro_wilk(df: DataFrame, col: str = "amount", by=("unit",), min_n: int = 3, max_n: int = 5000) -> DataFrame:
    """Shapiro–Wilk W and its p-value per group of min_n..max_n values (AS R94).

    Group sizes come from the counts of distinct values, and larger groups are
    dropped before their rows are written out again, so the windows below
    never hold more than ``max_n`` rows.  Every per-group quantity is a window
    aggregate over the same partitioning.
    """
    return _shapiro_of_counts(value_counts(df, col, by), by, min_n, max_n)


def _shapiro_of_counts(counts: DataFrame, by, min_n: int, max_n: int) -> DataFrame:
    by = list(by)
    w_all = Window.partitionBy(*by)
    places = F.sequence(F.col("before") + 1, F.col("before") + F.col("c"))
    ranked = rank_counts(counts, "x", by).where(F.col("n").between(min_n, max_n))
    r = ranked.select(*by, "x", "n", F.explode(places).alias("i"))
    n = F.col("n").cast("double")
    r = r.withColumn("j", F.least(F.col("i"), F.col("n") + 1 - F.col("i"))).withColumn(
        "sgn", F.signum(F.col("i") - (F.col("n") + 1) / 2.0)
    )
    r = r.withColumn("m", norm_ppf((F.col("j") - 0.375) / (n + 0.25)))
    r = r.withColumns({
        "summ2": F.sum(F.when(F.col("sgn") != 0, F.col("m") * F.col("m"))).over(w_all),
        "m1": F.max(F.when(F.col("j") == 1, F.col("m"))).over(w_all),
        "m2": F.max(F.when(F.col("j") == 2, F.col("m"))).over(w_all),
        "range": F.max("x").over(w_all) - F.min("x").over(w_all),
    })
    rsn = 1.0 / F.sqrt(n)
    ssumm2 = F.sqrt(F.col("summ2"))
    a1 = F.when(F.col("n") == 3, F.lit(math.sqrt(0.5))).otherwise(_poly(_SW_C1, rsn) - F.col("m1") / ssumm2)
    a2 = -F.col("m2") / ssumm2 + _poly(_SW_C2, rsn)
    r = r.withColumn("a1", a1).withColumn("a2", a2)
    fac = F.when(F.col("n") <= 3, None).when(
        F.col("n") > 5,
        F.sqrt((F.col("summ2") - 2 * F.col("m1") ** 2 - 2 * F.col("m2") ** 2) / (1 - 2 * F.col("a1") ** 2 - 2 * F.col("a2") ** 2)),
    ).otherwise(F.sqrt((F.col("summ2") - 2 * F.col("m1") ** 2) / (1 - 2 * F.col("a1") ** 2)))
    r = r.withColumn("fac", fac)
    coef_abs = (
        F.when(F.col("j") == 1, F.col("a1"))
        .when((F.col("j") == 2) & (F.col("n") > 5), F.col("a2"))
        .otherwise(-F.col("m") / F.col("fac"))
    )
    r = r.withColumn("coef", F.when(F.col("sgn") == 0, F.lit(0.0)).otherwise(F.col("sgn") * coef_abs))
    r = r.withColumn("xs", F.try_divide(F.col("x"), F.col("range")))
    r = r.withColumn("sa", F.avg("coef").over(w_all)).withColumn("sx", F.avg("xs").over(w_all))
    asa = F.col("coef") - F.col("sa")
    xsx = F.col("xs") - F.col("sx")
    t = r.groupBy(*by).agg(
        F.first("n").alias("n"),
        F.sum(asa * asa).alias("ssa"),
        F.sum(xsx * xsx).alias("ssx"),
        F.sum(asa * xsx).alias("sax"),
        F.first("range").alias("range"),
    )
    ssassx = F.sqrt(F.col("ssa") * F.col("ssx"))
    w1 = F.try_divide((ssassx - F.col("sax")) * (ssassx + F.col("sax")), F.col("ssa") * F.col("ssx"))
    t = t.withColumn("w1", w1).withColumn("w", 1.0 - F.col("w1"))
    an = F.col("n").cast("double")
    y = F.log(F.col("w1"))
    ln_n = F.log(an)
    gamma = _poly(_SW_G, an)
    small_y = -F.log(gamma - y)
    small_m = _poly(_SW_C3, an)
    small_s = F.exp(_poly(_SW_C4, an))
    large_m = _poly(_SW_C5, ln_n)
    large_s = F.exp(_poly(_SW_C6, ln_n))
    # The normal tail is applied to a staged column so the generated code
    # stays small enough to compile.
    t = t.withColumn(
        "zneg",
        F.when(F.col("n") <= 11, -(small_y - small_m) / small_s).otherwise(-(y - large_m) / large_s),
    ).withColumn("tail", norm_cdf(F.col("zneg")))
    p3 = F.greatest(F.lit(6.0 / math.pi) * (F.asin(F.sqrt(F.col("w"))) - F.lit(math.pi / 3.0)), F.lit(0.0))
    p = (
        F.when(F.col("n") == 3, p3)
        .when((F.col("n") <= 11) & (y >= gamma), F.lit(1e-99))
        .otherwise(F.col("tail"))
    )
    degenerate = F.col("range") <= 0
    return t.select(
        *by, "n",
        F.when(~degenerate, F.col("w")).alias("w"),
        F.when(~degenerate, p).alias("p_value"),
    )


def normality_test(df: DataFrame, col: str = "amount", by=("unit",), switch: int = 5000, min_n: int = 3) -> DataFrame:
    """Shapiro–Wilk up to ``switch`` values, Kolmogorov–Smirnov above; p > 0.05 looks normal."""
    by = list(by)
    counts = materialize(value_counts(df, col, by), "value-counts")
    sw = _shapiro_of_counts(counts, by, min_n, switch).select(
        *by, "n", F.lit("shapiro_wilk").alias("test"), F.col("w").alias("statistic"), "p_value"
    )
    ks = _ks_of_counts(counts, by, switch + 1).select(
        *by, "n", F.lit("kolmogorov_smirnov").alias("test"), "statistic", "p_value"
    )
    both = sw.unionByName(ks)
    return both.withColumn("likely_normal", F.col("p_value") > 0.05)
