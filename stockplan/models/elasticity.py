"""Per-group regression of unit sales on price and market size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockplan.operators.keyed import drop_missing

ZERO_TOLERANCE = 1e-6


def fit_price_elasticity(
    sales: DataFrame, group_col: str, penalty: float = 1.0
) -> DataFrame:
    """Fit ln(1 + units) = intercept + price_effect * ln(price) + market_effect * ln(market_cap) per group.

    This is ridge regression with an unpenalized intercept. With two features it has a closed-form solution in
    the group's means and co-moments, so a single aggregation fits all groups, regardless of their size.
    """
    is_valid = "sales >= 0 AND price > 0 AND market_cap > 0 AND greatest(price, market_cap) < double('Infinity')"
    valid_df = drop_missing(sales, group_col).filter(is_valid)
    log_df = valid_df.selectExpr(
        group_col, "ln(price) AS p", "ln(market_cap) AS m", "log1p(sales) AS y"
    )
    moments = log_df.groupBy(group_col).agg(
        F.count("*").alias("row_count"),
        *(F.avg(name).alias(name) for name in "pmy"),
        *(
            (F.covar_pop(*pair) * F.count("*")).alias(pair)
            for pair in ("pp", "pm", "mm", "py", "my", "yy")
        ),
    )
    determinant = f"((pp + {penalty}) * (mm + {penalty}) - pm * pm)"
    coefficients = moments.selectExpr(
        "*",
        f"((mm + {penalty}) * py - pm * my) / {determinant} AS price_effect",
        f"((pp + {penalty}) * my - pm * py) / {determinant} AS market_effect",
    )
    # At the optimum, the residual sum of squares simplifies to this expression.
    residual_ss = f"""yy - price_effect * (py + {penalty} * price_effect)
                       - market_effect * (my + {penalty} * market_effect)"""
    outputs = {
        "intercept": "y - price_effect * p - market_effect * m",
        "price_effect": "price_effect",
        "market_effect": "market_effect",
        "rmse": f"sqrt(greatest({residual_ss}, 0) / row_count)",
    }
    thresholded = [
        f"if(abs({expr}) < {ZERO_TOLERANCE}, 0, {expr}) AS {name}"
        for name, expr in outputs.items()
    ]
    return coefficients.selectExpr(group_col, "row_count", *thresholded)
