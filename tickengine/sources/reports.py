"""Summary metrics that a job reports alongside its output data."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from tickengine.sources.files import Folder

logger = logging.getLogger(__name__)


def write_report(
    spark: SparkSession, output_dir: str, name: str, metrics: Mapping[str, object]
) -> None:
    """Log ``metrics`` and write them to ``<name>.json`` in the job's output folder."""
    report_json = json.dumps(metrics, sort_keys=True)
    logger.info("%s: %s", name, report_json)
    Folder(spark, output_dir).write_text(f"{name}.json", report_json)
