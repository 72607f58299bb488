"""Reference DuckDB SQL definitions of each job's output.

Each query is stored in the `sql` directory next to the job's module and favors readability over
performance. Tests run the query and the job on the same tables and compare the results.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

CLEANED_INPUTS_SQL_PATH = Path(__file__).parent / "plans" / "sql" / "cleaned_inputs.sql"


def get_sql_definition(job: Callable) -> str | None:
    """Return the job's query over views named after the input tables, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return with_cleaned_inputs(sql_path.read_text()) if sql_path.exists() else None


def with_cleaned_inputs(query: str) -> str:
    """Prepend the shared cleaned-input definitions to a query."""
    return f"{CLEANED_INPUTS_SQL_PATH.read_text()}SELECT * FROM (\n{query}\n)"
