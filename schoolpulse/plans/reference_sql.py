"""DuckDB reference SQL for the reports, used to cross-check the Spark jobs.

Each `sql/<query>.sql` file states, independently of the DataFrame code, what
one report returns, over the raw tables registered as views under their own
names.  Files whose names start with an underscore are shared sub-queries; a
query file includes one with a `{{name}}` marker, which is replaced by that
file's text.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(_[a-z_]+)\}\}")


def _read(name: str) -> str:
    return resources.files("schoolpulse.plans").joinpath("sql", f"{name}.sql").read_text()


def sql_for(name: str) -> str:
    """The reference SQL of one report, with shared sub-queries included."""
    text = _read(name)
    while True:
        expanded = _INCLUDE.sub(lambda m: _read(m.group(1)).strip(), text)
        if expanded == text:
            return text.strip()
        text = expanded


def available() -> list[str]:
    """Reports that have reference SQL."""
    folder = resources.files("schoolpulse.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def all_sql() -> dict[str, str]:
    """Reference SQL of every report that has one."""
    return {name: sql_for(name) for name in available()}
