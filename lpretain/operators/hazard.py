"""How much faster campaign cohorts leave than earlier LPs of the same pool.

A proportional-hazards model with one coefficient per campaign cohort,
stratified by pool.  LPs are first reduced to at-risk and exit counts per
pool and distinct duration; each Newton step is then one aggregate over
those counts that returns six numbers.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lpretain.functions.running import SUM, running_totals
from lpretain.functions.stats import Z_95
from lpretain.operators.positions import COHORTS, POOL
from lpretain.operators.survival import DAY
from lpretain.sources.tables import checkpointed

#: Greatest change of a coefficient in one step; far from the maximum the curvature says little about the way left.
LONGEST_STEP = 3.0

SCHEMA = """lp_cohort string, n_lps bigint, n_exited bigint, coefficient double, hazard_ratio double,
            std_error double, lower double, upper double"""


def _risk_sets(lps: DataFrame) -> DataFrame:
    """Per pool and duration with an exit: LPs at risk (n0, n1, n2) and exits (d0, d1, d2) of each cohort."""
    own = [F.col("lp_cohort") == cohort for cohort in COHORTS]
    counts = lps.groupBy(*POOL, "duration_seconds").agg(
        *[F.count_if(is_own).alias(f"c{k}") for k, is_own in enumerate(own)],
        *[F.count_if(is_own & (F.col("status") == 1)).alias(f"d{k}") for k, is_own in enumerate(own)])
    at_risk = running_totals(counts, POOL, ["duration_seconds"], F.floor(F.col("duration_seconds") / DAY),
                             [(f"n{k}", F.col(f"c{k}"), SUM) for k in range(3)], descending=True)
    return at_risk.where("d0 + d1 + d2 > 0").select("n0", "n1", "n2", "d0", "d1", "d2")


def _has_maximum(risk: DataFrame, present: list[int]) -> bool:
    """Whether the likelihood has one finite maximum.

    It has none when the cohorts split in two so that no exit in one part
    happened while the other part was at risk: coefficients could then grow
    for ever, or shift together, without making the fit worse.
    """
    pairs = [(a, b) for a in range(3) for b in range(3) if a != b]
    met = risk.agg(*[F.coalesce(F.max((F.col(f"d{a}") > 0) & (F.col(f"n{b}") > 0)), F.lit(False)) for a, b in pairs]).first()
    nodes = {0, *present}
    links = {pair for pair, seen in zip(pairs, met) if seen}

    def reach(forward: bool) -> set[int]:
        found = {0}
        for _ in nodes:
            found |= {(b if forward else a) for a, b in links if (a if forward else b) in found}
        return found

    return nodes <= reach(True) and nodes <= reach(False)


def _derivatives(risk: DataFrame, b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, its gradient and its negative second derivatives at coefficients b."""
    # Shares stay the same when all weights are scaled, and the greatest factor is then 1.
    shift = max(0.0, *b.tolist())
    weight = [F.col(f"n{k}") * F.lit(math.exp(c - shift)) for k, c in enumerate([0.0, *b.tolist()])]
    total = weight[0] + weight[1] + weight[2]
    exits = (F.col("d0") + F.col("d1") + F.col("d2")).cast("double")
    p, q = weight[1] / total, weight[2] / total

    def summed(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0.0))

    value, g1, g2, h11, h12, h22 = risk.agg(
        summed(F.col("d1") * F.lit(float(b[0])) + F.col("d2") * F.lit(float(b[1])) - exits * (F.log(total) + F.lit(shift))),
        summed(F.col("d1") - exits * p), summed(F.col("d2") - exits * q),
        summed(exits * p * (1 - p)), summed(-exits * p * q), summed(exits * q * (1 - q))).first()
    return value, np.array([g1, g2]), np.array([[h11, h12], [h12, h22]])


def cohort_hazard_ratio(lps: DataFrame, steps: int = 50, tolerance: float = 1e-10) -> DataFrame:
    """One row per campaign cohort with LPs: its hazard against pre-campaign LPs of the same pool.

    LPs that exit at the same second all count the full set at risk then.
    The estimates are NULL when the likelihood has no single finite maximum.
    """
    lps = checkpointed(lps.select(*POOL, "lp_cohort", "status", "duration_seconds"))
    sizes = {r[0]: (r[1], r[2]) for r in lps.groupBy("lp_cohort").agg(F.count("*"), F.count_if(F.col("status") == 1)).collect()}
    present = [k for k in (1, 2) if COHORTS[k] in sizes]
    risk = checkpointed(_risk_sets(lps))
    estimates: dict[int, tuple[float, float]] = {}
    if present and _has_maximum(risk, present):
        use = np.array(present) - 1
        b = np.zeros(2)
        value, gradient, curvature = _derivatives(risk, b)
        for _ in range(steps):
            step = np.zeros(2)
            step[use] = np.linalg.solve(curvature[np.ix_(use, use)], gradient[use])
            step *= min(1.0, LONGEST_STEP / max(np.abs(step).max(), 1e-300))
            ahead = _derivatives(risk, b + step)
            while ahead[0] < value - 1e-9 * abs(value):  # too far: the likelihood fell
                step /= 2
                ahead = _derivatives(risk, b + step)
            b = b + step
            value, gradient, curvature = ahead
            if np.abs(step).max() < tolerance:
                break
        spread = np.sqrt(np.diag(np.linalg.inv(curvature[np.ix_(use, use)])))
        estimates = {k: (float(b[k - 1]), float(s)) for k, s in zip(present, spread)}

    def row(k: int) -> tuple:
        if k not in estimates:
            return (COHORTS[k], *sizes[COHORTS[k]], None, None, None, None, None)
        b, s = estimates[k]
        return (COHORTS[k], *sizes[COHORTS[k]], b, math.exp(b), s, math.exp(b - Z_95 * s), math.exp(b + Z_95 * s))

    return lps.sparkSession.createDataFrame([row(k) for k in present], SCHEMA)
