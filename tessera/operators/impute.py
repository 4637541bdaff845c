"""Iterative two-column imputation by alternating least-squares fits.

Start from the observed means; then per round fit X ~ a + b*Y over rows where
X was observed (using the current Y) and refill X's missing values, then fit
Y ~ c + d*X likewise. Rounds stop once no filled value moves by more than a
tolerance (a share of the column's observed range) or after ``max_rounds``.

Every filled value is a linear function of an observed value (rows missing one
column) or the same constant (rows missing both), so each round's fits follow
from fixed per-pattern moments: count, means, centred second moments and
co-moment, and the min/max of each column. One aggregate pass collects them
(a few numbers per missingness pattern); the rounds run on those numbers in
the driver; a final projection applies the last fits to the rows. The data is
read twice no matter how many rounds run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Count, means, centred second moments and co-moment of (t, p)."""
    n: float = 0.0
    mt: float = 0.0
    mp: float = 0.0
    mtt: float = 0.0
    mpp: float = 0.0
    ctp: float = 0.0

    def merge(self, o: "Moments") -> "Moments":
        if o.n == 0:
            return self
        if self.n == 0:
            return o
        n = self.n + o.n
        dt, dp = o.mt - self.mt, o.mp - self.mp
        f = self.n * o.n / n
        return Moments(n, self.mt + dt * o.n / n, self.mp + dp * o.n / n,
                       self.mtt + o.mtt + dt * dt * f, self.mpp + o.mpp + dp * dp * f,
                       self.ctp + o.ctp + dt * dp * f)

    def fit(self) -> tuple[float, float]:
        """Least-squares (intercept, slope) of t on p; the mean when p is constant."""
        if self.n == 0:
            return float("nan"), 0.0
        if self.mpp <= 0:
            return self.mt, 0.0
        slope = self.ctp / self.mpp
        return self.mt - slope * self.mp, slope


def _pattern_stats(df: DataFrame, x: str, y: str) -> dict:
    ox, oy = F.col(x).isNotNull(), F.col(y).isNotNull()
    pattern = (F.when(ox & oy, "both").when(ox, "x_only").when(oy, "y_only").otherwise("none"))
    rows = (df.select(pattern.alias("_p"), F.col(x).cast("double").alias("_x"),
                      F.col(y).cast("double").alias("_y"))
            .groupBy("_p")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("_x").alias("mx"), F.avg("_y").alias("my"),
                 (F.var_pop("_x") * F.count("_x")).alias("mxx"),
                 (F.var_pop("_y") * F.count("_y")).alias("myy"),
                 (F.covar_pop("_x", "_y") * F.count(F.lit(1))).alias("cxy"),
                 F.min("_x").alias("lox"), F.max("_x").alias("hix"),
                 F.min("_y").alias("loy"), F.max("_y").alias("hiy"))
            .collect())
    return {r["_p"]: r.asDict() for r in rows}


def _get(stats: dict, pattern: str, key: str, default=0.0) -> float:
    v = stats.get(pattern, {}).get(key)
    return default if v is None else float(v)


def fit_alternating(df: DataFrame, x: str, y: str, max_rounds: int = 20,
                    tolerance: float = 0.001) -> dict:
    """Run the rounds on per-pattern moments; returns the final fill rules.

    Result keys: ``a, b`` (X = a + b*Y for rows missing only X), ``c, d``
    (Y = c + d*X for rows missing only Y), ``x_none, y_none`` (rows missing
    both) and ``rounds``.
    """
    s = _pattern_stats(df, x, y)
    both = Moments(_get(s, "both", "n"), _get(s, "both", "mx"), _get(s, "both", "my"),
                   _get(s, "both", "mxx"), _get(s, "both", "myy"), _get(s, "both", "cxy"))
    nb, mxb, mxxb = _get(s, "x_only", "n"), _get(s, "x_only", "mx"), _get(s, "x_only", "mxx")
    nc, myc, myyc = _get(s, "y_only", "n"), _get(s, "y_only", "my"), _get(s, "y_only", "myy")
    nd = _get(s, "none", "n")

    obs_x = both.merge(Moments(nb, mxb, 0.0, mxxb, 0.0, 0.0))
    obs_y = Moments(both.n, both.mp, 0.0, both.mpp, 0.0, 0.0).merge(
        Moments(nc, myc, 0.0, myyc, 0.0, 0.0))
    x_vals = [v for v in (_get(s, "both", "lox", None), _get(s, "both", "hix", None),
                          _get(s, "x_only", "lox", None), _get(s, "x_only", "hix", None))
              if v is not None]
    y_vals = [v for v in (_get(s, "both", "loy", None), _get(s, "both", "hiy", None),
                          _get(s, "y_only", "loy", None), _get(s, "y_only", "hiy", None))
              if v is not None]
    tol_x = tolerance * (max(x_vals) - min(x_vals)) if x_vals else 0.0
    tol_y = tolerance * (max(y_vals) - min(y_vals)) if y_vals else 0.0
    # Observed-x range of rows missing y, observed-y range of rows missing x.
    xb_lo, xb_hi = _get(s, "x_only", "lox"), _get(s, "x_only", "hix")
    yc_lo, yc_hi = _get(s, "y_only", "loy"), _get(s, "y_only", "hiy")

    # Start: every missing value is its column's observed mean.
    a, b = obs_x.mt, 0.0
    c, d = obs_y.mt, 0.0
    x_none, y_none = obs_x.mt, obs_y.mt
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        # Fit X on current Y over rows with X observed: 'both' rows, and rows
        # missing Y whose Y is c + d*X.
        fx = both.merge(Moments(nb, mxb, c + d * mxb, mxxb, d * d * mxxb, d * mxxb))
        a2, b2 = fx.fit()
        x_none2 = a2 + b2 * y_none
        # Fit Y on current X over rows with Y observed: 'both' rows (t = y, p = x)
        # and rows missing X whose X is a2 + b2*Y.
        both_y = Moments(both.n, both.mp, both.mt, both.mpp, both.mtt, both.ctp)
        fy = both_y.merge(Moments(nc, myc, a2 + b2 * myc, myyc, b2 * b2 * myyc, b2 * myyc))
        c2, d2 = fy.fit()
        y_none2 = c2 + d2 * x_none2
        move_x = max([abs((a2 - a) + (b2 - b) * v) for v in (yc_lo, yc_hi)] if nc else [0.0])
        move_y = max([abs((c2 - c) + (d2 - d) * v) for v in (xb_lo, xb_hi)] if nb else [0.0])
        if nd:
            move_x = max(move_x, abs(x_none2 - x_none))
            move_y = max(move_y, abs(y_none2 - y_none))
        a, b, c, d, x_none, y_none = a2, b2, c2, d2, x_none2, y_none2
        if move_x <= tol_x and move_y <= tol_y:
            break
    return {"a": a, "b": b, "c": c, "d": d, "x_none": x_none, "y_none": y_none, "rounds": rounds}


def impute_alternating(df: DataFrame, x: str, y: str, max_rounds: int = 20,
                       tolerance: float = 0.001, round_result: bool = True) -> DataFrame:
    """Fill missing ``x`` and ``y`` by alternating least-squares fits (see module doc);
    observed values never change. With ``round_result`` both columns are rounded to
    whole numbers, halves to even."""
    rule = fit_alternating(df, x, y, max_rounds, tolerance)
    ox, oy = F.col(x), F.col(y)
    fx = (F.when(ox.isNotNull(), ox.cast("double"))
          .when(oy.isNotNull(), F.lit(rule["a"]) + F.lit(rule["b"]) * oy)
          .otherwise(F.lit(rule["x_none"])))
    fy = (F.when(oy.isNotNull(), oy.cast("double"))
          .when(ox.isNotNull(), F.lit(rule["c"]) + F.lit(rule["d"]) * ox)
          .otherwise(F.lit(rule["y_none"])))
    if round_result:
        fx, fy = F.rint(fx), F.rint(fy)
    return df.withColumns({x: fx, y: fy})
