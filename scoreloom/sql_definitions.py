"""Reference SQL definitions of the named queries.

Each package keeps these statements in its `sql` folder. They target DuckDB and the default as-of date, and
are written for clarity rather than performance. They serve as a readable specification and an independent
check on the Spark code, which never runs them.
"""

import re
from functools import cache
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_sql_statement(name: str) -> str:
    """Build a single statement over the source tables, with its `-- uses:` dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_statements()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_definition_names() -> list[str]:
    """Return the names of all definitions, including those used only as dependencies."""
    return sorted(_load_statements())


@cache
def _load_statements() -> dict[str, str]:
    folders = (
        package / "sql" for package in files("scoreloom").iterdir() if package.is_dir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = (
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    )
    return list(
        dict.fromkeys(
            [*(cte for dep in direct_deps for cte in _resolve_dependencies(dep)), name]
        )
    )
