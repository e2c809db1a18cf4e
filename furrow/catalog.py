"""Job discovery. A job is a public function with the signature ``(spark, data_dir, ...) -> DataFrame``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from furrow import models, plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    jobs = {}
    for package in (plans, models, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and _has_job_signature(function)
                ):
                    jobs[name] = function
    return jobs


def _has_job_signature(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
