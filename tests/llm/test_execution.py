"""Tests for the corpus operators' cluster requirements: kernel serialization and Arrow batch size."""

import importlib
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

from needmap.llm import execution, kernels
from tests.support import settings


def test_kernels_unpickle_without_package_installed(tmp_path):
    modules = [
        importlib.import_module(f"{kernels.__name__}.{info.name}")
        for info in pkgutil.iter_modules(kernels.__path__)
    ]
    kernel_objects = [
        member
        for module in modules
        for member in vars(module).values()
        if getattr(member, "__module__", "") == module.__name__
    ]
    script = "import pickle, sys; sys.modules['needmap'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(kernel_objects),
        cwd=tmp_path,
        check=True,
    )


def test_arrow_batch_size_is_limited_unless_already_configured(spark):
    spark.conf.unset(execution.BATCH_BYTES_CONF)
    execution.limit_arrow_batch_size(spark)
    assert spark.conf.get(execution.BATCH_BYTES_CONF) == str(execution.BATCH_BYTES)
    with settings(spark, {execution.BATCH_BYTES_CONF: "1000"}):
        execution.limit_arrow_batch_size(spark)
        assert spark.conf.get(execution.BATCH_BYTES_CONF) == "1000"
