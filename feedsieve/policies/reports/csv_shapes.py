"""Report CSV feed lines that do not match the expected schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, regexp_count, when

from feedsieve.functions.parsing import to_integer, to_number
from feedsieve.policies.landing import CSV_NULL, read_csv_cells
from feedsieve.policies.standard import FIELD_TYPES, FIELDS
from feedsieve.policies.tables import read_table, join_delivery_log

_CELL_AND_SEPARATOR = r'(?:"(?:[^"]++|"")*+"|[^;]*+);'
_NUMBER_PARSERS = {"bigint": to_integer, "double": to_number}


def count_csv_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed lines dropped by a typed read of the CSV feed, per sender.

    Each line is counted under its first ``fault``: 'too_few_cells', 'too_many_cells', or
    'bad_<field>' for a numeric cell that fails to parse.
    """
    cell_count = regexp_count(concat("line_text", lit(";")), lit(_CELL_AND_SEPARATOR))
    fault = when(col("cells") < len(FIELDS), "too_few_cells")
    fault = fault.when(col("cells") > len(FIELDS), "too_many_cells")
    for field, data_type in FIELD_TYPES.items():
        if data_type in _NUMBER_PARSERS:
            cell = col(field)
            is_invalid = (cell != CSV_NULL) & _NUMBER_PARSERS[data_type](cell).isNull()
            fault = fault.when(is_invalid, f"bad_{field}")
    # Avoid filtering on the fault: predicate pushdown would re-parse each line once per cell.
    faults_per_file = (
        read_csv_cells(spark, data_dir)
        .withColumn("cells", cell_count)
        .withColumn("fault", fault)
        .groupBy("file_id", "fault")
        .agg(count("fault").alias("lines"), F.min("line_id").alias("line_id"))
        .filter(col("lines") > 0)
    )
    return (
        join_delivery_log(
            faults_per_file,
            read_table(spark, data_dir, "deliveries"),
            "sender",
            row_id="fault",
        )
        .groupBy("sender", "fault")
        .agg(
            F.sum("lines").alias("line_count"),
            F.min("line_id").alias("example_line_id"),
        )
    )
