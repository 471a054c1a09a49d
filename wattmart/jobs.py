"""Registry of jobs by name, used by the CLI and schedulers."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from wattmart import plans, streaming

Job = Callable[..., DataFrame]


def _find_jobs() -> Iterator[tuple[str, Job]]:
    """Find the public functions whose parameters start with ``spark, source_dir``."""
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                first_parameters = list(inspect.signature(function).parameters)[:2]
                if first_parameters == ["spark", "source_dir"] and not name.startswith(
                    "_"
                ):
                    yield name, function


JOBS: dict[str, Job] = dict(_find_jobs())
