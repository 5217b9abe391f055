"""Predefined queries over a data directory. Each plan takes `(spark, data_dir)` and returns a DataFrame.

The directory contains the Parquet tables `readings`, `reading_lines`, `reading_feed`, `staged_days`,
`view_requests` and `check_rules`. Plans write any intermediate tables to scratch space.

Plans that can be expressed in SQL have an equivalent DuckDB query in an adjacent `<name>.sql` file. The tests
compare the results of both.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "features",
    "dashboard",
    "quality",
    "jobs",
    "history",
    "fleet",
    "streams",
    "models",
)

Plan = Callable[[SparkSession, str], DataFrame]


def get_all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    modules = [import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_definition(name: str) -> str | None:
    """Return a plan's reference SQL query, or None if it has none.

    Dependencies listed on a `-- uses:` line are inlined as CTEs. For example, `daily_wide[readings=messages]`
    inlines `daily_wide.sql` with its `readings` table replaced by the result of `messages.sql`.
    """
    paths = [resources.files(__name__) / area / f"{name}.sql" for area in AREAS]
    sql = next(
        (path.read_text(encoding="utf-8") for path in paths if path.is_file()), None
    )
    dependencies = " ".join(re.findall(r"^-- uses: (.*)$", sql or "", re.MULTILINE))
    ctes = []
    for cte_name, table, replacement in re.findall(
        r"(\w+)(?:\[(\w+)=(\w+)\])?", dependencies
    ):
        override_cte = (
            f"WITH {table} AS ({load_sql_definition(replacement)}) " if table else ""
        )
        ctes.append(
            f"{cte_name} AS ({override_cte}SELECT * FROM ({load_sql_definition(cte_name)}))"
        )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM ({sql})" if ctes else sql
