"""Reference queries in DuckDB SQL that define each job's expected result.

The queries live in ``sql`` directories next to the jobs. They ignore scale and storage, share no
code with the jobs, and serve as test oracles. They read input tables by name and declare
dependencies on other queries in comments::

    -- uses: clean_transactions, customer_segments
    -- uses: feed_audit = cleaning_audit(invoice_lines = feed_lines)

The second form runs a query with one of its inputs overridden by another query.
"""

import re
from pathlib import Path

_SQL_DIRS = [
    Path(__file__).parent / package / "sql" for package in ("plans", "streaming")
]
_USES_PATTERN = re.compile(r"^-- uses: ([\w, ]+)$", re.MULTILINE)
_USES_OVERRIDE_PATTERN = re.compile(
    r"^-- uses: (\w+) = (\w+)\((\w+) = (\w+)\)$", re.MULTILINE
)


def definition(name: str) -> str:
    """Return the named reference query as runnable SQL, including its dependencies."""
    return resolve_dependencies(_load_statement(name))


def resolve_dependencies(statement: str, **overrides: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions (CTEs)."""
    ctes = dict(overrides)

    def collect_dependencies(sql: str) -> None:
        for names in _USES_PATTERN.findall(sql):
            for name in names.split(", "):
                if name not in ctes:
                    collect_dependencies(_load_statement(name))
                    ctes[name] = _load_statement(name)
        for alias, name, input_name, replacement in _USES_OVERRIDE_PATTERN.findall(sql):
            ctes[alias] = resolve_dependencies(
                _load_statement(name), **{input_name: definition(replacement)}
            )

    collect_dependencies(statement)
    ctes["result"] = statement
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM result\n"


def _load_statement(name: str) -> str:
    for sql_dir in _SQL_DIRS:
        if (path := sql_dir / f"{name}.sql").exists():
            return path.read_text(encoding="utf-8")
    raise LookupError(f"No SQL statement is named '{name}'")
