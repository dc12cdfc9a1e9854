"""PyArrow access to Hadoop paths from Python tasks, where Spark's JVM file systems are unavailable."""

from __future__ import annotations

from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import SparkSession

from needmap.session import get_hadoop_conf

# Maps PyArrow S3 options to Hadoop config keys, without the "fs.s3a." prefix.
S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "region": "endpoint.region",
    "endpoint_override": "endpoint",
}


def make_filesystem_factory(
    spark: SparkSession, root: str
) -> Callable[[], fs.FileSystem]:
    """Return a factory that tasks call to open a PyArrow file system rooted at a fully qualified Hadoop path.

    S3 access uses the session's credentials, region and endpoint, which are sent to the tasks just as its Hadoop
    configuration is. If none are set, and for any other storage, PyArrow resolves credentials on the executor.
    """
    scheme, _, location = root.partition(":")
    options = (
        get_s3_options(spark, location.split("/")[2]) if scheme in ("s3", "s3a") else {}
    )

    def open_filesystem() -> fs.FileSystem:
        if scheme == "file":
            return fs.SubTreeFileSystem(location, fs.LocalFileSystem())
        if not options:
            return fs.SubTreeFileSystem(
                *reversed(fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1)))
            )
        has_region_or_endpoint = "region" in options or "endpoint_override" in options
        region = (
            {}
            if has_region_or_endpoint
            else {"region": fs.resolve_s3_region(location.split("/")[2])}
        )
        return fs.SubTreeFileSystem(
            location.removeprefix("//"), fs.S3FileSystem(**options, **region)
        )

    return open_filesystem


def get_s3_options(spark: SparkSession, bucket: str) -> dict[str, str]:
    """Return S3 options from the Hadoop config and its credential providers. Per-bucket settings take precedence."""
    hadoop_conf = get_hadoop_conf(spark)

    def get_setting(key: str) -> str:
        values = (
            hadoop_conf.getPassword(f"fs.s3a.{scope}{key}")
            for scope in (f"bucket.{bucket}.", "")
        )
        return "".join(next(filter(None, values), "")).strip()

    options = {
        option: value
        for option, key in S3_OPTIONS.items()
        if (value := get_setting(key))
    }
    return (
        options | {"scheme": "http"}
        if get_setting("connection.ssl.enabled").lower() == "false"
        else options
    )
