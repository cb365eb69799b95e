"""Forecast daily unit sales for each drink.

Daily sales of a single product are mostly noise, while seasonal and weekday effects are shared by
all products. The forecast is therefore top-down: a regularised Poisson regression predicts the
daily total from trend, season and weekday, and that total is allocated by product share.

The same model is fitted to the full history, regardless of its length. Old days and outliers are
smoothly downweighted, with outliers defined relative to each product's own sales.
"""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.runtime.scratch import checkpoint

_DAYS_PER_YEAR = 365.25
_HARMONICS = 2
# Sample weights decay by a factor of e over this period.
_DECAY_YEARS = 1.5
# A sales gap of this length halves the weight of its days. Much longer gaps are not zero demand,
# but the interval between a mistyped old date and the first real sale.
_SALES_GAP_DAYS = 30
# Strength of the regularisation toward a flat forecast, in equivalent days of data.
_PRIOR_DAYS = 2.0
# A day with this multiple of a product's median units is treated as 50% likely to be a typo.
_OUTLIER_FACTOR = 20
_NEIGHBOURING_SALES = 7


def forecast_demand(
    purchases: DataFrame, products: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return ``forecast`` and ``actual_units`` per product and day in the inclusive date range.

    ``purchases`` must be valid and typed. Only those before ``start_date`` are used for training.
    """
    by_product_date = purchases.groupBy(
        "product", F.col("purchase_date").alias("sale_date")
    )
    sales = checkpoint(by_product_date.agg(F.sum("quantity").alias("actual_units")))
    history = checkpoint(
        _smooth_outliers(sales.filter(F.col("sale_date") < start_date))
    )
    forecast_dates = F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    forecast = _fit_daily_total(history, start_date) * F.coalesce("share", F.lit(0.0))
    return (
        products.select("product")
        .distinct()
        .join(
            _compute_product_shares(history, start_date + (end_date - start_date) / 2),
            "product",
            "left",
        )
        .withColumn("sale_date", forecast_dates)
        .join(sales, ["product", "sale_date"], "left")
        .fillna(0, "actual_units")
        .select(
            "product",
            "sale_date",
            "actual_units",
            F.round(forecast, 6).alias("forecast"),
        )
    )


def _soft_cutoff_weight(ratio: Column) -> Column:
    """Return a weight that is near 1 for a small ``ratio``, 0.5 at 1, and then decays quickly."""
    return 1 / (1 + ratio**4)


def _smooth_outliers(sales: DataFrame) -> DataFrame:
    """Add a ``units`` column that shrinks outliers toward the product's rolling median.

    A barcode entered as a quantity then counts as an ordinary day, while best-sellers and sustained
    increases are preserved. Window partitions stay small, with at most one row per date.
    """
    abs_units = F.abs("actual_units")
    product_window = Window.partitionBy("product").orderBy("sale_date")
    rolling_window = product_window.rowsBetween(
        -_NEIGHBOURING_SALES, _NEIGHBOURING_SALES
    )
    with_median = sales.withColumn(
        "usual", F.percentile_approx(abs_units, 0.5).over(rolling_window)
    )
    inlier_weight = _soft_cutoff_weight(
        abs_units / (_OUTLIER_FACTOR * (F.col("usual") + 1))
    )
    units = inlier_weight * F.col("actual_units") + (1 - inlier_weight) * F.col("usual")
    return with_median.select("product", "sale_date", units.alias("units"))


def _compute_product_shares(history: DataFrame, reference_date: date) -> DataFrame:
    """Compute each product's share of total units, weighted by recency and seasonal proximity."""
    years_ago = F.datediff(F.lit(reference_date), "sale_date") / _DAYS_PER_YEAR
    weight = F.exp(F.cos(2 * math.pi * years_ago) - years_ago)
    net_units = F.greatest(F.sum(weight * F.col("units")), F.lit(0.0))
    product_totals = history.groupBy("product").agg(net_units.alias("units"))
    total = product_totals.agg(F.sum("units")).first()[0] or 1.0
    return product_totals.select("product", (F.col("units") / total).alias("share"))


def _build_daily_series(history: DataFrame, forecast_start: date) -> DataFrame:
    """Build a gap-filled daily series of total ``units`` and ``weight`` from the first sale on."""
    totals = history.groupBy(F.col("sale_date").alias("sold_on")).agg(
        F.sum("units").alias("units")
    )
    # The unpartitioned window is safe because there is only one row per day.
    next_date = F.coalesce(
        F.lead("sold_on").over(Window.orderBy("sold_on")), F.lit(forecast_start)
    )
    with_gaps = totals.withColumn("pause", F.datediff(next_date, "sold_on"))
    exploded = with_gaps.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.col("pause") - 1))
    )
    sale_date = F.date_add("sold_on", F.col("later"))
    recency = F.exp(
        -F.datediff(F.lit(forecast_start), sale_date) / (_DECAY_YEARS * _DAYS_PER_YEAR)
    )
    return exploded.select(
        sale_date.alias("sale_date"),
        F.greatest(F.when(F.col("later") == 0, F.col("units")), F.lit(0.0)).alias(
            "units"
        ),
        (recency * _soft_cutoff_weight(F.col("pause") / _SALES_GAP_DAYS)).alias(
            "weight"
        ),
    )


def _fit_daily_total(history: DataFrame, forecast_start: date) -> Column:
    """Fit the model and return an expression that predicts total units from ``sale_date``."""
    years_ago = F.datediff(F.lit(forecast_start), "sale_date") / _DAYS_PER_YEAR
    angles = [2 * math.pi * k * years_ago for k in range(1, _HARMONICS + 1)]
    weekdays = [
        (F.weekday("sale_date") == weekday).cast("double") for weekday in range(7)
    ]
    trend = F.tanh(years_ago / _DECAY_YEARS)
    features = [trend, *map(F.sin, angles), *map(F.cos, angles), *weekdays]

    daily_series = _build_daily_series(history, forecast_start)
    training_data = checkpoint(
        daily_series.withColumn("features", array_to_vector(F.array(*features)))
    )
    weighted_units, total_weight = training_data.agg(
        F.sum(F.col("weight") * F.col("units")), F.sum("weight")
    ).first()
    if not weighted_units:
        return F.lit(0.0)
    # Scale labels by the mean so that regularisation strength is independent of club size.
    mean = weighted_units / total_weight
    regression = GeneralizedLinearRegression(
        family="poisson",
        weightCol="weight",
        regParam=_PRIOR_DAYS / total_weight,
        tol=1e-4,
    )
    model = regression.fit(training_data.withColumn("label", F.col("units") / mean))
    terms = (
        float(coef) * x for coef, x in zip(model.coefficients, features, strict=True)
    )
    return mean * F.exp(sum(terms, F.lit(model.intercept)))
