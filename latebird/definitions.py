"""Reference SQL queries, in the DuckDB dialect, that define each job's expected output.

The queries live in the ``sql`` directories next to the jobs. They are deliberately naive, using
self-joins instead of window functions, so that they do not share bugs with the jobs. The tests
compare each job against its query. A ``-- with: a, b = c`` directive includes the queries ``a``
and ``c`` as CTEs named ``a`` and ``b``.
"""

import re
from importlib.resources import files

_PACKAGES = ("latebird.plans", "latebird.streaming")
_WITH_LINE = re.compile(r"^-- with: (.*)$", re.MULTILINE)


def get_sql_definition(name: str) -> str:
    """Return the named query over the input table views, with dependencies inlined as CTEs."""
    candidates = (files(package) / "sql" / f"{name}.sql" for package in _PACKAGES)
    sql_path = next((path for path in candidates if path.is_file()), None)
    if sql_path is None:
        raise KeyError(f"No SQL states {name}")
    query = sql_path.read_text(encoding="utf-8")
    deps = [
        item.split(" = ")
        for line in _WITH_LINE.findall(query)
        for item in line.split(", ")
    ]
    if not deps:
        return query
    ctes = ",\n".join(f"{dep[0]} AS (\n{get_sql_definition(dep[-1])})" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
