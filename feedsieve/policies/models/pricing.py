"""Use the fitted tariff to flag price outliers and impute missing coverage types."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    lit,
    ln,
    sequence,
    struct,
    when,
)

from feedsieve.functions.rules import COVERAGE_TYPES
from feedsieve.functions.times import make_utc_timestamp
from feedsieve.operators.summary import create_small_dataframe
from feedsieve.operators.validation import Validator
from feedsieve.policies.models.tariff import OUTLIER_RATIO, clamp, fit_tariff
from feedsieve.policies.models.traits import extract_features
from feedsieve.policies.standard import FIELDS, standard_checks_on
from feedsieve.policies.tables import read_accepted_records, policy_records
from feedsieve.policies.terms import has_finite_price
from feedsieve.storage import materialize

TRAINING_CUTOFF = date(2025, 7, 1)

_NON_COVERAGE_VALIDATOR = Validator(
    standard_checks_on(f for f in FIELDS if f != "coverage_type")
)
# Price levels are 5% buckets. A record also contributes to nearby buckets with a lower weight.
_LEVEL_STEP = 0.05
_NEARBY_STEPS = 8
_MAX_LOG_PRICE = 700.0


def learn_expected_price(
    spark: SparkSession, data_dir: str, trained_until: date = TRAINING_CUTOFF
) -> DataFrame:
    """Flag accepted prices that are far from the predicted price, such as amounts in cents.

    The tariff is fitted on records received before ``trained_until`` and applied to the rest.
    Returns an empty DataFrame if there is no training data.
    """
    features = extract_features(
        read_accepted_records(spark, data_dir).filter(has_finite_price())
    )
    features = materialize(features, "priced").frame
    is_training = col("received_at") < make_utc_timestamp(trained_until)
    tariff = fit_tariff(features.filter(is_training), trained_until)
    if tariff is None:
        schema = (
            "record_id bigint, price double, expected_price double, suspicious boolean"
        )
        return create_small_dataframe(spark, [], schema)

    prediction = exp(clamp(col("log_price"), 0.0, _MAX_LOG_PRICE))
    expected = col("expected_price")
    is_inlier = col("price").between(expected / OUTLIER_RATIO, expected * OUTLIER_RATIO)
    return (
        tariff.predict(features.filter(~is_training))
        .select("record_id", "price", prediction.alias("expected_price"))
        .withColumn("suspicious", ~is_inlier)
    )


def learn_missing_coverage(
    spark: SparkSession, data_dir: str, trained_until: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a coverage type for records rejected only because of that field.

    Coverage explains most of the price residual once the tariff's other factors are removed. The
    prediction is therefore the most common type among training records at that residual level, and
    ``confidence`` is its weighted share. Accepted records from ``trained_until`` onward are also
    scored, with ``row_kind`` 'holdout', to measure accuracy.
    """
    records = _NON_COVERAGE_VALIDATOR.accepted(policy_records(spark, data_dir)).filter(
        has_finite_price()
    )
    row_kind = (
        when(~col("coverage_type").isin(*COVERAGE_TYPES).eqNullSafe(True), "discard")
        .when(col("received_at") < make_utc_timestamp(trained_until), "training")
        .otherwise("holdout")
    )
    features = materialize(
        extract_features(records).withColumn("row_kind", row_kind), "priced"
    ).frame
    is_training = col("row_kind") == "training"
    class_counts = dict(
        features.filter(is_training).groupBy("coverage_type").count().collect()
    )
    if not class_counts:
        schema = (
            "row_kind string, coverage_type string, proposed string, confidence double"
        )
        return create_small_dataframe(spark, [], f"record_id bigint, {schema}")

    tariff = fit_tariff(features.filter(is_training), trained_until)
    level = (ln("price") - col("log_price")) / _LEVEL_STEP
    bucketed = tariff.predict(features, without="coverage_type").withColumn(
        "level", floor(level)
    )
    # The class prior has the weight of one record and decides levels that have no training data.
    weights = {
        coverage: coalesce(col("votes")[index], lit(0)) / (1 << _NEARBY_STEPS)
        + class_counts.get(coverage, 0) / sum(class_counts.values())
        for index, coverage in enumerate(COVERAGE_TYPES)
    }
    top_class = greatest(
        *(
            struct(weights[name].alias("weight"), lit(name).alias("name"))
            for name in weights
        )
    )
    return (
        bucketed.filter(~is_training)
        .join(
            broadcast(_coverage_weights_by_level(bucketed.filter(is_training))),
            "level",
            "left",
        )
        .select(
            "record_id",
            "row_kind",
            "coverage_type",
            top_class["name"].alias("proposed"),
            (top_class["weight"] / sum(weights.values())).alias("confidence"),
        )
    )


def _coverage_weights_by_level(training: DataFrame) -> DataFrame:
    """Compute each coverage type's weight per price level, halving with each step of distance.

    The result size is bounded because the log of a double spans only tens of thousands of levels.
    """
    offsets = explode(sequence(lit(-_NEARBY_STEPS), lit(_NEARBY_STEPS)))
    weight = col("count") * F.pow(2.0, _NEARBY_STEPS - F.abs("step")).cast("bigint")

    def sum_weights(coverage: str) -> Column:
        return F.sum(when(col("coverage_type") == coverage, weight))

    return (
        training.groupBy("level", "coverage_type")
        .count()
        .withColumn("step", offsets)
        .groupBy((col("level") + col("step")).alias("level"))
        .agg(array(*map(sum_weights, COVERAGE_TYPES)).alias("votes"))
    )
