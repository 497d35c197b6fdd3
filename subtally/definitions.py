"""Reference SQL definitions of each report's output.

Each package's ``sql`` directory defines its results in DuckDB SQL, written for clarity rather than
scale. The tests compare the Spark output against these definitions. The queries expect the tables
to be registered as views and the time zone set to UTC. In a template, ``$as_of`` is the run time,
and any other ``$name`` expands to that definition as a subquery.

A quotient to k decimal places is written
``((n * 10^(k+1))::HUGEINT // d * 10^-(k+1))::DECIMAL(18, k)``, because DuckDB would otherwise use
floating-point division.
"""

from datetime import datetime
from pathlib import Path
from string import Template

from subtally.functions.dates import DEFAULT_AS_OF, to_utc


def sql_definitions(as_of: datetime = DEFAULT_AS_OF) -> dict[str, str]:
    """Return all definitions keyed by name, each rendered as a self-contained SELECT."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    templates = {
        file.stem: Template(file.read_text(encoding="utf-8")) for file in files
    }

    def render(name: str) -> str:
        if name == "as_of":
            return f"TIMESTAMPTZ '{to_utc(as_of).isoformat()}'"
        dependencies = templates[name].get_identifiers()
        return templates[name].substitute(
            {dep: f"({render(dep)})" for dep in dependencies}
        )

    return {name: render(name) for name in templates}
