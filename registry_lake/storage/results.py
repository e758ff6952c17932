"""Versioned folders for outputs regenerated on every run: reports, exports, summaries and models.

Each run writes a new version alongside the previous ones and never overwrites existing output.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from registry_lake.errors import RegistryError
from registry_lake.storage.files import Folder
from registry_lake.storage.scratch import shared_folder


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, prefix: str
) -> str:
    """Return ``output_folder`` if set, otherwise a unique path under the cluster's shared folder."""
    return output_folder or f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_version_path(folder: str) -> str:
    """Return a timestamped path for a new version, which is committed once it has a ``_SUCCESS`` marker."""
    return f"{folder}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def list_versions(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of committed versions, oldest first."""
    return [
        f"{folder}/{marker.partition('/')[0]}"
        for marker in Folder(spark, folder).glob("*/_SUCCESS")
    ]


def latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version."""
    if version_paths := list_versions(spark, folder):
        return version_paths[-1]
    raise RegistryError(f"Nothing has been published in {folder}.")


def publish(df: DataFrame, folder: str, **options) -> DataFrame:
    """Write ``df`` as a new Parquet version with the given writer options, and read it back."""
    path = new_version_path(folder)
    df.write.options(**options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest published Parquet version."""
    return spark.read.parquet(latest_version_path(spark, folder))
