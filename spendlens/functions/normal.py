"""The standard normal distribution as native column expressions.

Spark SQL has no ``erf``; these rational approximations are accurate to
about 1e-15 and keep the statistics jobs inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _poly(x: Column, coeffs) -> Column:
    """coeffs[0] + coeffs[1]·x + ... evaluated by Horner's rule."""
    acc = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


# Hart (1968) double-precision normal tail, in the arrangement of West (2005),
# "Better approximations to cumulative normal functions": numerator and
# denominator polynomial coefficients, highest power first.
_HART_NUM = (
    3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
)
_HART_DEN = (
    8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
)


def norm_cdf(x: Column) -> Column:
    """Φ(x), the standard normal distribution function."""
    ax = F.abs(x)
    e = F.exp(-ax * ax / 2.0)
    central = e * _poly(ax, list(reversed(_HART_NUM))) / _poly(ax, list(reversed(_HART_DEN)))
    # Beyond 7.07 the tail is the continued fraction of Mills' ratio,
    # x + 1/(x + 2/(x + 3/(x + ...))), evaluated bottom-up to 40 levels.
    cont = ax
    for k in range(40, 0, -1):
        cont = ax + F.lit(float(k)) / cont
    tail_far = e / cont / F.lit(math.sqrt(2 * math.pi))
    lower_tail = (
        F.when(ax > 37.0, F.lit(0.0))
        .when(ax < 7.07106781186547, central)
        .otherwise(tail_far)
    )
    return F.when(x.isNull(), None).when(x > 0, 1.0 - lower_tail).otherwise(lower_tail)


# Wichura (1988), algorithm AS 241 (PPND16): coefficients of the central,
# intermediate and far-tail rational functions, lowest power first.
_A = (3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
      1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
      3.3430575583588128105e4, 2.5090809287301226727e3)
_B = (1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
      5.2264952788528545610e3)
_C = (1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4)
_D = (1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9)
_E = (6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7)
_F = (1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15)


def norm_ppf(p: Column) -> Column:
    """Φ⁻¹(p), the standard normal quantile function; null outside (0, 1)."""
    q = p - 0.5
    r_c = F.lit(0.180625) - q * q
    central = q * _poly(r_c, _A) / _poly(r_c, _B)
    r = F.sqrt(-F.log(F.least(p, 1.0 - p)))
    mid = _poly(r - 1.6, _C) / _poly(r - 1.6, _D)
    far = _poly(r - 5.0, _E) / _poly(r - 5.0, _F)
    tail = F.when(r <= 5.0, mid).otherwise(far)
    tail = F.when(q < 0, -tail).otherwise(tail)
    return (
        F.when((p <= 0) | (p >= 1) | p.isNull(), None)
        .when(F.abs(q) <= 0.425, central)
        .otherwise(tail)
    )


def norm_pdf(x: Column) -> Column:
    return F.exp(-x * x / 2.0) / F.lit(math.sqrt(2.0 * math.pi))


def chi2_sf_8df(chi2: Column) -> Column:
    """Upper tail of chi-square with 8 degrees of freedom (closed form)."""
    h = chi2 / 2.0
    return F.exp(-h) * (1.0 + h + h * h / 2.0 + h * h * h / 6.0)


# 0.95 quantile of chi-square with 8 degrees of freedom.
CHI2_8DF_CRITICAL_95 = 15.507313055865453


def kolmogorov_sf(lam: Column, terms: int = 100) -> Column:
    """Asymptotic two-sided Kolmogorov tail P(K > λ), capped to [0, 1].

    The alternating series 2 Σ (-1)^(k-1) exp(-2k²λ²) converges slowly for
    small λ, so below 1.18 the equivalent Jacobi form
    1 - √(2π)/λ Σ exp(-(2k-1)²π²/(8λ²)) is used instead.
    """
    lam2 = lam * lam
    ks = F.sequence(F.lit(1), F.lit(terms))
    alternating = F.aggregate(
        ks, F.lit(0.0),
        lambda acc, k: acc + F.when(k % 2 == 1, 1.0).otherwise(-1.0) * F.exp(-2.0 * k * k * lam2),
    ) * 2.0
    jacobi = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / lam * F.aggregate(
        ks, F.lit(0.0),
        lambda acc, k: acc + F.exp(-((2 * k - 1) * (2 * k - 1)) * F.lit(math.pi ** 2) / (8.0 * lam2)),
    )
    p = F.when(lam <= 0, F.lit(1.0)).when(lam < 1.18, jacobi).otherwise(alternating)
    return F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
