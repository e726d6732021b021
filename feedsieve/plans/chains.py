"""Run a linear dataflow in a single pass, partitioning the output by route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from feedsieve.functions.fields import Clock
from feedsieve.functions.parsing import quoted
from feedsieve.operators.add_fields import add_fields
from feedsieve.operators.routing import write_json_routes
from feedsieve.operators.sizing import repartition_if_small
from feedsieve.operators.validation import STAGE_COLUMN, validate_in_stages
from feedsieve.plans.faults import SpecIssue
from feedsieve.plans.spec import Dataflow, SpecError, ValidateFields
from feedsieve.registry import BUILT_IN, Registry


def run_chain(
    spark: SparkSession,
    dataflow: Dataflow,
    output_dir: str,
    *,
    registry: Registry = BUILT_IN,
    time_zone: str | None = None,
) -> DataFrame:
    """Write each record as JSON to the ``route=<name>`` partition named after its final output.

    The dataflow must have one source, then validations, then steps that add new fields. Each step
    reads the previous step's output, and no sinks are needed. The source is read once, whereas a
    sink per route would need repeated scans or caching. Returns the written data as a DataFrame.
    """
    validations = [step for step in dataflow.steps if isinstance(step, ValidateFields)]
    add_steps = dataflow.steps[len(validations) :]
    outputs = [source.name for source in dataflow.sources] + [
        s.outputs[0] for s in dataflow.steps
    ]
    is_chain = [step.input for step in dataflow.steps] == outputs[:-1]
    if not (is_chain and validations and dataflow.steps == (*validations, *add_steps)):
        raise SpecError(
            [SpecIssue("not_a_chain", f"Dataflow '{dataflow.name}' is not one chain")]
        )

    (source,) = dataflow.sources
    df = repartition_if_small(registry.formats[source.format].read(spark, source))
    annotated_df, _ = validate_in_stages(
        df, [step.validator(registry) for step in validations]
    )
    fields = [field for step in add_steps for field in step.fields]
    clock = Clock.stopped(time_zone)
    is_accepted = col(STAGE_COLUMN) == len(validations)
    routes = [*(step.outputs[1] for step in validations), outputs[-1]]
    routed_df = (
        add_fields(
            annotated_df, fields, functions=registry.field_functions, clock=clock
        )
        .withColumns(
            {f["name"]: when(is_accepted, col(quoted(f["name"]))) for f in fields}
        )
        .withColumn("route", lit(routes)[col(STAGE_COLUMN)])
        .drop(STAGE_COLUMN)
    )
    return write_json_routes(routed_df, "route", routes, output_dir)
