"""Load the JSON records of multiple runs into a single DataFrame for the reports in `operators.history`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_extract, xxhash64

from plumbline.errors import ArtifactError
from plumbline.sources import files

# <run>/records/<kind>.json, <run>/records/<kind>/<model>.json and <run>/models/<model>/contract.json
_RECORD_FILES_GLOB = "{records/*.json,records/*/*.json,models/*/contract.json}"
_RECORD_PATH_PATTERN = (
    r"([^/]+)/(?:records/([^/.]+)|models)(?:/([^/.]+))?(?:/contract|\.[^/]*)?\.json$"
)


def read_run_records(spark: SparkSession, runs_dir: str) -> DataFrame:
    """Return one row per stage record or model contract in `runs_dir`. The run ID is the run's directory name."""
    paths = files.find(spark, runs_dir, f"*/{_RECORD_FILES_GLOB}")
    if not paths:
        raise ArtifactError(f"No runs were found in {runs_dir}.")
    files_df = spark.read.format("binaryFile").load(paths)
    run_id, kind, model_name = (
        nullif(regexp_extract("path", _RECORD_PATH_PATTERN, group), lit(""))
        for group in (1, 2, 3)
    )
    return files_df.select(
        xxhash64("path").alias("record_id"),
        run_id.alias("run_id"),
        coalesce(kind, lit("artifact")).alias("record_kind"),
        model_name.alias("model_name"),
        col("modificationTime").alias("written_at"),
        col("content").cast("string").alias("body"),
    )
