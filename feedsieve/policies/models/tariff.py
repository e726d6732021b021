"""A multiplicative insurance pricing model: a base price times one factor per feature."""

import math
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, ln

from feedsieve.operators.lookup import join_lookup
from feedsieve.operators.regression import (
    AdditiveModel,
    fit_additive,
    fit_median_effects,
)
from feedsieve.policies.models.traits import PRODUCT_FIELDS, bucketize

#: A price that is off from the prediction by this factor, in either direction, is an outlier.
OUTLIER_RATIO = 3

_DRIVER_AGE_SPLITS = (20, 22, 24, 26, 28, 31, 35, 40, 50, 60, 70, 75, 80, 85, 90)
_VEHICLE_AGE_SPLITS = (2, 3, 4, 6, 8, 10, 13, 16, 20, 30)
_TERM_DAYS_SPLITS = (20, 46, 121, 271, 550, 1100)
_MAX_PRICED_TERM_DAYS = 731
_TREND_YEARS = 3.0


class Tariff(NamedTuple):
    """An additive model of low-cardinality features and a lookup table of vehicle make effects."""

    traits: AdditiveModel
    makes: DataFrame

    def predict(self, features: DataFrame, without: str | None = None) -> DataFrame:
        """Add ``log_price``, optionally excluding one feature. Unknown makes have zero effect."""
        with_make_effect = join_lookup(
            features, self.makes, "make", spread_by="record_id"
        )
        prediction = self.traits.predict(without) + col("effect")
        return with_make_effect.fillna({"effect": 0.0}).withColumn(
            "log_price", prediction
        )


def fit_tariff(features: DataFrame, as_of: date) -> Tariff | None:
    """Fit a log-price model on the output of ``traits.extract_features``; return None if empty.

    The model has a factor for each feature level, a slope for term length, and a slope for the
    start date relative to ``as_of``, which extrapolates the price trend to later months. Vehicle
    make has unbounded cardinality, so it is fitted separately on the other features' residuals. A
    second pass excludes outliers so that amounts in cents do not bias the tariff upward.
    """
    factors = {
        "driver_age": bucketize("driver_age", _DRIVER_AGE_SPLITS),
        "vehicle_age": bucketize("vehicle_age", _VEHICLE_AGE_SPLITS),
        "term": bucketize("term_days", _TERM_DAYS_SPLITS),
        **{name: col(name) for name in PRODUCT_FIELDS},
    }
    years = datediff("start_day", lit(as_of)) / 365.25
    covariates = {
        "log_term": ln(clamp(col("term_days"), 1, _MAX_PRICED_TERM_DAYS)),
        "years": clamp(years, -_TREND_YEARS, _TREND_YEARS),
    }
    log_price = ln("price")
    initial_model = fit_additive(features, log_price, factors, covariates)
    if initial_model is None:
        return None

    def fit_make_effects(model: AdditiveModel) -> Tariff:
        return Tariff(
            model, fit_median_effects(features, "make", log_price - model.predict())
        )

    is_inlier = F.abs(log_price - col("log_price")) < math.log(OUTLIER_RATIO)
    inliers = fit_make_effects(initial_model).predict(features).filter(is_inlier)
    refitted_model = fit_additive(
        inliers, log_price - col("effect"), factors, covariates
    )
    return fit_make_effects(refitted_model or initial_model)


def clamp(value: Column, least: float, greatest: float) -> Column:
    """Clamp ``value`` to the inclusive range from ``least`` to ``greatest``."""
    return F.least(F.greatest(value, lit(least)), lit(greatest))
