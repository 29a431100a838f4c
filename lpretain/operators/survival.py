"""Survival analysis of LP holding time as distributed aggregates.

Subjects are LP mart rows: a subject exits at ``duration_seconds`` when
``status = 1`` and is censored there otherwise.  Everything reduces first
to one row per group and distinct duration (whole seconds, so ties are
exact), then runs bucketed running totals: at-risk counts from the end,
the Kaplan-Meier product and the Greenwood sum from the start.  No subject
rows are collected and no window holds a whole group.

Formulas: S(t) = prod(1 - d/n); G = sum(d / (n (n - d))); the 95% band is
log-log: w = z sqrt(G) / |ln S|, lower = S^exp(w), upper = S^exp(-w).
Log-rank: O = sum dA, E = sum d nA / n, V = sum d nA nB (n - d) / (n^2 (n - 1)).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lpretain.functions.running import PRODUCT, SUM, null_safe_join_condition, running_totals
from lpretain.functions.stats import Z_95, chi2_1df_p_value
from lpretain.operators.positions import DURING, POST, PRE

DAY = 86400
DEFAULT_PAIRS = ((DURING, PRE), (POST, PRE))
MEDIAN_SLACK = 1e-12
HIST_BINS = 30


def _bucket(width: int, col: str = "duration_seconds") -> Column:
    return F.floor(F.col(col) / F.lit(width))


def survival_input(lps: DataFrame, pool: str | None = None) -> DataFrame:
    """Mart rows as survival subjects, optionally one pool on any chain."""
    subjects = lps if pool is None else lps.where(F.lower("pool_address") == pool.lower())
    return subjects.withColumn("duration_days", F.col("duration_seconds").cast("double") / F.lit(DAY))


def status_summary(subjects: DataFrame) -> DataFrame:
    return subjects.agg(
        F.count(F.lit(1)).alias("n_lps"),
        F.count_if(F.col("status") == 1).alias("n_exited"),
        F.count_if(F.col("status") == 0).alias("n_active"),
    )


def _counts(subjects: DataFrame, keys: Sequence[str]) -> DataFrame:
    return subjects.groupBy(*keys, "duration_seconds").agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col("status") == 1).alias("exits"),
        F.count_if(F.col("status") == 0).alias("censored"),
    )


def risk_table(subjects: DataFrame, keys: Sequence[str] = (), bucket_width: int = DAY) -> DataFrame:
    """At-risk, exit and censoring counts at each distinct duration."""
    keys = list(keys)
    counts = _counts(subjects, keys)
    at_risk = running_totals(
        counts, keys, ["duration_seconds"], _bucket(bucket_width),
        [("at_risk", F.col("_total"), SUM)], descending=True,
    )
    return at_risk.select(
        *keys, "duration_seconds",
        (F.col("duration_seconds").cast("double") / F.lit(DAY)).alias("duration_days"),
        F.col("at_risk").cast("bigint").alias("at_risk"),
        F.col("exits").cast("bigint").alias("exits"),
        F.col("censored").cast("bigint").alias("censored"),
    )


def km_table(subjects: DataFrame, keys: Sequence[str] = (), bucket_width: int = DAY) -> DataFrame:
    """Kaplan-Meier estimate with log-log 95% band per group.

    One row per group and distinct duration, plus a t = 0 row with S = 1
    for groups where no subject has duration 0.
    """
    keys = list(keys)
    risk = risk_table(subjects, keys, bucket_width)
    n = F.col("at_risk").cast("double")
    d = F.col("exits").cast("double")
    steps = running_totals(
        risk, keys, ["duration_seconds"], _bucket(bucket_width),
        [
            ("survival", F.lit(1.0) - d / n, PRODUCT),
            ("greenwood", F.coalesce(F.try_divide(d, n * (n - d)), F.lit(0.0)), SUM),
        ],
    )
    first = risk.groupBy(*keys).agg(F.min("duration_seconds").alias("_tmin"), F.max("at_risk").alias("_n"))
    origin = first.where(F.col("_tmin") > 0).select(
        *keys, F.lit(0).cast("bigint").alias("duration_seconds"), F.lit(0.0).alias("duration_days"),
        F.col("_n").alias("at_risk"), F.lit(0).cast("bigint").alias("exits"),
        F.lit(0).cast("bigint").alias("censored"), F.lit(1.0).alias("survival"),
        F.lit(0.0).alias("greenwood"),
    )
    cols = [*keys, "duration_seconds", "duration_days", "at_risk", "exits", "censored", "survival", "greenwood"]
    table = steps.select(*cols).unionByName(origin.select(*cols))
    s = F.col("survival")
    w = F.lit(Z_95) * F.sqrt("greenwood") / F.abs(F.log(s))
    flat = (s <= 0) | (s >= 1)
    return table.select(
        *cols,
        F.when(flat, s).otherwise(F.pow(s, F.exp(w))).alias("lower"),
        F.when(flat, s).otherwise(F.pow(s, F.exp(-w))).alias("upper"),
    )


def km_curve(subjects: DataFrame) -> DataFrame:
    return km_table(subjects).select("duration_seconds", "duration_days", "survival")


def km_confidence(subjects: DataFrame, bucket_width: int = DAY) -> DataFrame:
    return km_table(subjects, (), bucket_width).select("duration_seconds", "duration_days", "survival", "lower", "upper")


def km_median_by(subjects: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Least duration (days) with S <= 0.5 per group; NULL if S stays above."""
    km = km_table(subjects, keys)
    return km.groupBy(*keys).agg(
        (F.min(F.when(F.col("survival") <= 0.5 + MEDIAN_SLACK, F.col("duration_seconds"))).cast("double")
         / F.lit(DAY)).alias("median_days")
    )


def km_median(subjects: DataFrame) -> DataFrame:
    km = km_table(subjects)
    return km.agg(
        (F.min(F.when(F.col("survival") <= 0.5 + MEDIAN_SLACK, F.col("duration_seconds"))).cast("double")
         / F.lit(DAY)).alias("median_days")
    )


def km_grouped(subjects: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Curve and band per group with the group's size as ``n_group``."""
    keys = list(keys)
    km = km_table(subjects, keys)
    sizes = subjects.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_group"))
    return km.join(sizes, keys, "inner").select(
        *keys, "n_group", "duration_seconds", "duration_days", "survival", "lower", "upper"
    )


def km_by_cohort(subjects: DataFrame) -> DataFrame:
    return km_grouped(subjects, ["lp_cohort"])


def km_by_pool(lps: DataFrame) -> DataFrame:
    """Curves of every pool address at once, chains pooled."""
    return km_grouped(survival_input(lps), ["pool_address"])


def km_by_pool_cohort(lps: DataFrame) -> DataFrame:
    """Curves of every campaign cohort inside each pool address, chains pooled."""
    return km_grouped(survival_input(lps), ["pool_address", "lp_cohort"])


def logrank(subjects: DataFrame, keys: Sequence[str] = (), pairs=DEFAULT_PAIRS,
            group_col: str = "lp_cohort", bucket_width: int = DAY) -> DataFrame:
    """Two-sample log-rank tests of each (group_a, group_b) pair per key.

    Each subject is tagged with the pairs it belongs to (a fixed, short
    list), so one aggregation serves every pair; pairs with an empty side
    get no row.
    """
    keys = list(keys)
    pair_structs = F.array(*[
        F.struct(F.lit(a).alias("group_a"), F.lit(b).alias("group_b")) for a, b in pairs
    ])
    g = F.col(group_col)
    tagged = subjects.select(
        *keys, "duration_seconds", "status", g.alias("_g"),
        F.explode(F.filter(pair_structs, lambda p: (p["group_a"] == g) | (p["group_b"] == g))).alias("_pair"),
    ).select(*keys, "duration_seconds", "status", "_g",
             F.col("_pair.group_a").alias("group_a"), F.col("_pair.group_b").alias("group_b"))
    in_a = F.col("_g") == F.col("group_a")
    pk = keys + ["group_a", "group_b"]
    counts = tagged.groupBy(*pk, "duration_seconds").agg(
        F.count_if(in_a).alias("_ca"), F.count_if(~in_a).alias("_cb"),
        F.count_if(in_a & (F.col("status") == 1)).alias("_da"),
        F.count_if(~in_a & (F.col("status") == 1)).alias("_db"),
    )
    at_risk = running_totals(
        counts, pk, ["duration_seconds"], _bucket(bucket_width),
        [("_na", F.col("_ca"), SUM), ("_nb", F.col("_cb"), SUM)], descending=True,
    )
    na = F.col("_na").cast("double")
    nb = F.col("_nb").cast("double")
    n = na + nb
    d = (F.col("_da") + F.col("_db")).cast("double")
    var_term = F.when(n > 1, d * na * nb * (n - d) / (n * n * (n - F.lit(1.0)))).otherwise(F.lit(0.0))
    sums = at_risk.groupBy(*pk).agg(
        F.sum("_ca").alias("n_a"), F.sum("_cb").alias("n_b"),
        F.sum(F.col("_da").cast("double")).alias("observed_a"),
        F.sum(d * na / n).alias("expected_a"),
        F.sum(var_term).alias("variance"),
    ).where((F.col("n_a") > 0) & (F.col("n_b") > 0))
    stat = F.when(F.col("variance") > 0,
                  F.pow(F.col("observed_a") - F.col("expected_a"), 2) / F.col("variance"))
    with_stat = sums.select(
        *pk, F.col("n_a").cast("bigint").alias("n_a"), F.col("n_b").cast("bigint").alias("n_b"),
        "observed_a", "expected_a", "variance", stat.alias("test_statistic"),
    )
    with_p = with_stat.withColumn("p_value", chi2_1df_p_value(F.col("test_statistic")))
    return with_p.withColumn("significant", F.col("p_value") < 0.05)


LOGRANK_COLUMNS = ["group_a", "group_b", "n_a", "n_b", "observed_a", "expected_a", "variance",
                   "test_statistic", "p_value", "significant"]


def logrank_test(subjects: DataFrame, pairs=DEFAULT_PAIRS, bucket_width: int = DAY) -> DataFrame:
    return logrank(subjects, (), pairs, bucket_width=bucket_width).select(*LOGRANK_COLUMNS)


def logrank_by_pool(lps: DataFrame, pairs=DEFAULT_PAIRS) -> DataFrame:
    return logrank(survival_input(lps), ["pool_address"], pairs).select("pool_address", *LOGRANK_COLUMNS)


def exit_histogram(subjects: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """Exited subjects in ``bins`` equal-width bins of duration, empty bins kept.

    The bounds are one global row, so broadcasting it is bounded.
    """
    exited = subjects.where(F.col("status") == 1).select(F.col("duration_seconds").alias("s"))
    bounds = exited.agg(F.min("s").alias("_lo0"), F.max("s").alias("_hi0")).where(F.col("_lo0").isNotNull())
    bounds = bounds.select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - DAY // 2).otherwise(F.col("_lo0")).alias("lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + DAY // 2).otherwise(F.col("_hi0")).alias("hi"),
    )
    b = F.broadcast(bounds)
    binned = exited.crossJoin(b).select(
        F.least(F.lit(bins - 1), F.floor((F.col("s") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))))
        .cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n_exits"))
    grid = exited.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(b)
    width = (F.col("hi") - F.col("lo")).cast("double")
    return grid.join(counts, "bin", "left").select(
        "bin",
        ((F.col("lo") + F.col("bin") * width / bins) / DAY).alias("bin_start_days"),
        ((F.col("lo") + (F.col("bin") + 1) * width / bins) / DAY).alias("bin_end_days"),
        F.coalesce(F.col("n_exits"), F.lit(0)).cast("bigint").alias("n_exits"),
    ).orderBy("bin")


def median_survival_by_pool(lps: DataFrame) -> DataFrame:
    subjects = survival_input(lps)
    counts = subjects.groupBy("pool_address").agg(
        F.count(F.lit(1)).alias("n_lps"),
        F.count_if(F.col("status") == 1).alias("n_exited"),
        F.count_if(F.col("status") == 0).alias("n_active"),
    )
    med = km_median_by(subjects, ["pool_address"])
    return counts.join(med, "pool_address", "left").select(
        "pool_address", "n_lps", "n_exited", "n_active", F.col("median_days").alias("km_median_days")
    )


def dashboard_summary(subjects: DataFrame) -> DataFrame:
    """Headline numbers: counts, censoring-aware median and both p-values."""
    counts = status_summary(subjects)
    med = km_median(subjects).select(F.col("median_days").alias("km_median_days"))
    tests = logrank_test(subjects).agg(
        F.max(F.when(F.col("group_a") == DURING, F.col("p_value"))).alias("p_during_vs_pre"),
        F.max(F.when(F.col("group_a") == POST, F.col("p_value"))).alias("p_post_vs_pre"),
    )
    return counts.crossJoin(F.broadcast(med)).crossJoin(F.broadcast(tests)).select(
        "n_lps", "n_exited", "n_active", "km_median_days", "p_during_vs_pre", "p_post_vs_pre"
    )


REPORT_COLUMNS = ["section", "grp", "other_grp", "x", "metric", "value"]


def survival_report(subjects: DataFrame) -> DataFrame:
    """Full analysis in one long table: (section, group, x, metric, value).

    Sections: ``counts``, ``km_all`` and ``km_cohort`` (survival and band by
    time in days), ``logrank`` (one row per statistic and pair) and
    ``exit_histogram`` (exits per bin start in days).
    """
    def rows(df: DataFrame, section: str, grp: Column, other: Column, x: Column, metrics: list[str]) -> DataFrame:
        stacked = F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
        ]))
        return df.select(
            F.lit(section).alias("section"), grp.cast("string").alias("grp"),
            other.cast("string").alias("other_grp"), x.cast("double").alias("x"), stacked.alias("_m"),
        ).select("section", "grp", "other_grp", "x", "_m.metric", "_m.value")

    none = F.lit(None)
    parts = [
        rows(status_summary(subjects), "counts", none, none, none, ["n_lps", "n_exited", "n_active"]),
        rows(km_median(subjects), "km_median", none, none, none, ["median_days"]),
        rows(km_confidence(subjects), "km_all", none, none, F.col("duration_days"), ["survival", "lower", "upper"]),
        rows(km_by_cohort(subjects), "km_cohort", F.col("lp_cohort"), none, F.col("duration_days"),
             ["n_group", "survival", "lower", "upper"]),
        rows(logrank_test(subjects), "logrank", F.col("group_a"), F.col("group_b"), none,
             ["n_a", "n_b", "observed_a", "expected_a", "variance", "test_statistic", "p_value"]),
        rows(exit_histogram(subjects), "exit_histogram", none, none, F.col("bin_start_days"), ["n_exits"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
