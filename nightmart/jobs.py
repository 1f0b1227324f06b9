"""Registry of the jobs that can be run by name.

A job is a public function in one of the packages below that takes a session and a ``source`` or
``target``, and returns a DataFrame. Jobs are discovered and added to the CLI automatically.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = ("plans", "quality", "reports", "streaming", "learning")


def discover_jobs(package_name: str) -> Iterator[Job]:
    """Yield the jobs defined in a ``nightmart`` subpackage."""
    package = importlib.import_module(f"nightmart.{package_name}")
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module_info.name
                and not name.startswith("_")
                and member.__annotations__.get("return") is DataFrame
                and {"source", "target"} & member.__annotations__.keys()
            ):
                yield member


JOBS: dict[str, Job] = {
    job.__name__: job for package in _PACKAGES for job in discover_jobs(package)
}
