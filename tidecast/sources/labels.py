"""Read label dictionaries, where line c contains a code followed by the name of class c."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.functions.classes import class_name
from tidecast.operators.skew import broadcast_if_small
from tidecast.sources.lines import read_lines
from tidecast.sources.tables import read_table


def read_label_dictionary(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Read ``class_no`` and ``class_name`` for one dataset, or for all datasets with a ``dataset`` column."""
    lines = read_table(spark, data_dir, "class_labels")
    labels = lines.select("dataset", "class_no", class_name("line").alias("class_name"))
    return broadcast_if_small(
        labels
        if dataset is None
        else labels.filter(F.col("dataset") == dataset).drop("dataset")
    )


def read_label_dictionary_file(spark: SparkSession, path: str) -> DataFrame:
    """Read ``class_no`` and ``class_name`` from the text file bundled with a pretrained model."""
    class_no = (F.col("line_no") - 1).cast("int").alias("class_no")
    lines = read_lines(spark, path, required=True)
    return broadcast_if_small(
        lines.select(class_no, class_name("line").alias("class_name"))
    )
