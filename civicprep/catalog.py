"""Registry of the library's queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from civicprep.plans.analysis import queries as analysis
from civicprep.plans.intake import queries as intake
from civicprep.plans.models import queries as models
from civicprep.plans.prepare import queries as prepare
from civicprep.plans.profiling import queries as profiling
from civicprep.plans.quality import queries as quality
from civicprep.plans.register import queries as register
from civicprep.plans.steps import queries as steps
from civicprep.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        prepare,
        steps,
        intake,
        profiling,
        quality,
        register,
        analysis,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
