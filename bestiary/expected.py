"""Reference DuckDB queries that define the jobs' expected output. Only the tests run them, for comparison.

Each query is named after its job and stored in an ``expected`` directory next to the job's code. ``${name}``
expands to the contents of another query file. Files prefixed with an underscore are shared fragments.
"""

from functools import cache
from pathlib import Path
from string import Template


def load_expected_sql() -> dict[str, str]:
    """Return the available reference queries by job name. They read views named after the declared tables."""
    return {
        name: expand_sql(sql)
        for name, sql in sorted(_read_sql_files().items())
        if not name.startswith("_")
    }


def expand_sql(sql: str) -> str:
    template = Template(sql.strip())
    return template.substitute(
        {
            name: expand_sql(_read_sql_files()[name])
            for name in template.get_identifiers()
        }
    )


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("**/expected/*.sql")
    }
