"""DuckDB reference queries that define the expected output of each job.

Each package keeps its queries in its `sql` directory, one file per job. They are written for
clarity rather than scale, and the tests compare every job with its query. A query can include another
as a subquery with a `{{name}}` placeholder; files that start with an underscore are only used this way.
"""

import re
from pathlib import Path


def load_expected_sql(*extra_roots: Path) -> dict[str, str]:
    """Load and expand the queries from packages in this library and under `extra_roots`, keyed by job name."""
    paths = [
        path
        for root in (Path(__file__).parent, *extra_roots)
        for path in sorted(root.glob("*/sql/*.sql"))
    ]
    templates = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def render_query(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{render_query(match[1])})",
            templates[name],
        )

    return {name: render_query(name) for name in templates if not name.startswith("_")}
