"""Read the text feeds with explicit schemas and convert the nested feed between formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lower, when

from feedsieve.operators.routing import JSON_MICROSECONDS, write_routes
from feedsieve.plans import compose
from feedsieve.plans.runner import open_dataflow, run_spec
from feedsieve.policies.flows import table_source, typed_json_source
from feedsieve.policies.landing import TYPED_CSV_OPTIONS, land_csv_feed, land_json_feed
from feedsieve.policies.standard import TYPED_SCHEMA
from feedsieve.policies.tables import SCHEMAS
from feedsieve.sources.json_lines import CLEAN
from feedsieve.storage import create_scratch_folder


def read_json_declared_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the JSON feed with the typed schema and quarantine lines that do not conform.

    Clean records go to the ``route=records`` partition. Malformed lines and type mismatches go to
    ``route=quarantine`` with their ``raw_line``. Returns both, distinguished by ``line_state``.
    """
    source = typed_json_source(land_json_feed(spark, data_dir))
    lines = open_dataflow(spark, compose.dataflow("typed-json", [source])).frames[
        "feed"
    ]
    route = when(col("line_state") == CLEAN, "records").otherwise("quarantine")
    return write_routes(
        lines.withColumn("route", route),
        "route",
        ("records", "quarantine"),
        output_dir or create_scratch_folder(spark, "typed-json"),
    ).drop("route")


def read_csv_with_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV feed with the typed schema, dropping lines with a wrong field count or type.

    Empty values and the literal ``NULL`` are read as null. No validation rules are applied.
    """
    source = compose.source(
        "feed",
        land_csv_feed(spark, data_dir),
        "CSV",
        options=TYPED_CSV_OPTIONS,
        schema=TYPED_SCHEMA,
        strict=True,
    )
    return open_dataflow(spark, compose.dataflow("typed-csv", [source])).frames["feed"]


def convert_feed_format(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the nested feed to gzipped JSON and then to Parquet without data loss.

    Returns the Parquet output, projected to the values that format conversions tend to corrupt.
    """
    output_dir = output_dir or create_scratch_folder(spark, "convert")
    json_dir = f"{output_dir}/json"
    parquet_dir = f"{output_dir}/parquet"
    schema = SCHEMAS["policy_events"]
    write_options = {**JSON_MICROSECONDS, "compression": "gzip"}
    to_json_flow = compose.dataflow(
        "to-json",
        [table_source(data_dir, "policy_events")],
        sinks=[compose.sink("feed", json_dir, "JSON", options=write_options)],
    )
    to_parquet_flow = compose.dataflow(
        "to-parquet",
        [
            compose.source(
                "feed", json_dir, "JSON", options=JSON_MICROSECONDS, schema=schema
            )
        ],
        sinks=[compose.sink("feed", parquet_dir, "PARQUET")],
    )
    run_spec(spark, compose.spec(to_json_flow, to_parquet_flow))
    return spark.read.parquet(parquet_dir).select(
        "event_id",
        "emitted_at",
        "policy_number",
        isnull("vehicle").alias("vehicle_missing"),
        "vehicle.vehicle_make",
        "cover.price",
        "policy_end_date",
        "other_driver_ages",
        lower(F.hex("seal")).alias("seal_hex"),
        "remarks",
    )
