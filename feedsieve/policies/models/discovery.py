"""Detect anomalous records and infer validation rules for a feed that has none."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc

from feedsieve.operators.rarity import with_surprisal
from feedsieve.operators.rule_inference import infer_rules
from feedsieve.operators.summary import create_small_dataframe
from feedsieve.plans import compose
from feedsieve.policies.flows import save_spec, table_source
from feedsieve.policies.models.traits import PRODUCT_FIELDS, bucketize, extract_features
from feedsieve.policies.standard import FIELDS
from feedsieve.policies.tables import read_accepted_records, policy_records
from feedsieve.storage import materialize

log = logging.getLogger(__name__)


def learn_unusual_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accepted records by how unlikely their driver, vehicle, term and product combination is.

    ``place`` 1 is the most anomalous, and ties share a rank. ``surprise`` is the surprisal in bits,
    so each additional bit halves the record's probability. ``reason`` names the feature to inspect
    first.
    """
    features = materialize(
        extract_features(read_accepted_records(spark, data_dir), "policy_number"),
        "traits",
    )
    feature_cols = {
        "driver_age": bucketize("driver_age", (21, 25, 30, 40, 50, 60, 70, 80, 90)),
        "make": col("make"),
        "vehicle_age": bucketize("vehicle_age", (0, 3, 6, 10, 15, 20, 30, 50, 80)),
        "term_days": bucketize(
            "term_days", (7, 28, 32, 89, 93, 181, 185, 365, 367, 732)
        ),
    }
    scored = with_surprisal(
        features.frame.withColumns(feature_cols),
        [*feature_cols, *PRODUCT_FIELDS],
        "record_id",
    )
    scored = scored.select("record_id", "policy_number", "surprise", "reason")
    scored = materialize(scored, "scores").frame
    # Rank distinct scores to avoid a large sort: at most a few hundred bits, in steps of 0.01.
    cumulative_count = F.sum("count").over(Window.orderBy(desc("surprise")))
    rank = (cumulative_count - col("count") + 1).alias("place")
    score_ranks = scored.groupBy("surprise").count().select("surprise", rank)
    return scored.join(broadcast(score_ranks), "surprise").select(
        *scored.columns, "place"
    )


def suggest_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer draft rules for the policy fields from the raw feed alone, for manual refinement.

    The draft is a runnable spec that reports what it would reject. It is saved as ``spec.json`` in
    ``output_dir``, or logged if no directory is given. Returns one row per rule with its ``kind``,
    its ``parameters`` as JSON, and the number of records that pass.
    """
    records = policy_records(spark, data_dir)
    draft = infer_rules(records, FIELDS)
    step = compose.validate("checked", "feed", **draft.params)
    flow = compose.dataflow("draft", [table_source(data_dir)], [step])
    spec = compose.spec(flow)
    log.info(
        "Draft: %s",
        save_spec(spark, spec, output_dir) if output_dir else json.dumps(spec),
    )

    validator = draft.validator()
    checks = validator.on(records)
    pass_count_exprs = (count_if(checks.passes(key)) for key in validator.keys)
    total, *pass_counts = records.agg(F.count("*"), *pass_count_exprs).first()
    rows = [
        (
            rule.field,
            rule.rule_name,
            rule.kind,
            json.dumps(rule.parameters),
            count,
            count / total,
        )
        for rule, count in zip(draft.suggestions, pass_counts, strict=True)
    ]
    rule_schema = "field_name string, rule_name string, kind string, parameters string"
    return create_small_dataframe(
        spark, rows, f"{rule_schema}, passed bigint, pass_share double"
    )
