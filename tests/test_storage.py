"""Tests that tasks use the session's storage config. All credentials and hosts are fake, and no requests are made."""

from pyspark import cloudpickle

from needmap.sources.storage import make_filesystem_factory, get_s3_options
from tests.support import settings

S3_SETTINGS = {
    "fs.s3a.access.key": "general-id",
    "fs.s3a.secret.key": "general-key",
    "fs.s3a.endpoint.region": "eu-west-1",
    "fs.s3a.bucket.archive.access.key": "archive-id",
    "fs.s3a.bucket.archive.secret.key": " archive-key ",
    "fs.s3a.bucket.archive.endpoint": "storage.invalid:9000",
    "fs.s3a.bucket.archive.connection.ssl.enabled": "false",
}


def test_serialized_filesystem_factory_uses_per_bucket_settings(spark):
    with settings(spark, S3_SETTINGS):
        serialized_factory = cloudpickle.dumps(
            make_filesystem_factory(spark, "s3a://archive/published here")
        )
    filesystem = cloudpickle.loads(serialized_factory)()
    _, (options,) = filesystem.base_fs.__reduce__()
    assert filesystem.base_path == "archive/published here/"
    assert (options["access_key"], options["secret_key"]) == (
        "archive-id",
        "archive-key",
    )
    assert (options["scheme"], options["endpoint_override"]) == (
        "http",
        "storage.invalid:9000",
    )
    assert options["region"] == "eu-west-1"


def test_other_buckets_fall_back_to_global_settings_if_set(spark):
    assert get_s3_options(spark, "other") == {}
    with settings(spark, S3_SETTINGS):
        global_options = {
            "access_key": "general-id",
            "secret_key": "general-key",
            "region": "eu-west-1",
        }
        assert get_s3_options(spark, "other") == global_options
