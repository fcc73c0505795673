"""DuckDB SQL stating what some jobs return, one file per job, named after it.

The SQL reads the raw input tables registered as views under their own names and is
used only to check the Spark jobs independently. A file whose first line is ``-- uses: NAME, ...``
reads what these other files return under their names."""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str | None:
    """Text of ``<name>.sql`` beside this module, or None when the job has none."""
    f = resources.files(__package__).joinpath(f"{name}.sql")
    if not f.is_file():
        return None
    first, _, rest = f.read_text().partition("\n")
    if not first.startswith("-- uses: "):
        return f"{first}\n{rest}"
    used = ", ".join(f"{other} AS ({load_sql(other)})" for other in first.removeprefix("-- uses: ").split(", "))
    return rest.replace("WITH", f"WITH {used},", 1)
