"""Reader for JSON exports of package and version counts: ``{"buckets": [{"key", "doc_count", "versions"}]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetledger import schemas
from fleetledger.functions.json_text import STRICT_JSON_OPTIONS


def read_exports(
    spark: SparkSession, path: str, one_per_file: bool = False
) -> DataFrame:
    """Read exports, one per line or ``one_per_file``. ``export_id`` and ``exported_at`` are optional.

    A malformed export fails the job, because a report built on partial counts would be silently wrong.
    """
    reader = spark.read.schema(schemas.DRIFT_EXPORTS).options(
        mode="FAILFAST", **STRICT_JSON_OPTIONS
    )
    return reader.json(path, multiLine=one_per_file)
