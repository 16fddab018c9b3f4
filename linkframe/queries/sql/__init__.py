"""DuckDB reference implementations of the queries expressible in SQL, used to cross-check results on the same tables.

Each ``<query>.sql`` may reference the common table expressions in ``shared``. DuckDB upper-cases one character at a
time, so of the characters that expand when upper-cased, the statements only handle the German sharp s (U+00DF).
DuckDB also does not decompose Hangul syllables.
"""

from __future__ import annotations

from importlib import resources
from string import Template

_SQL_FILES = resources.files(__name__)
_PERSON_DATASETS = ["client", "merged", "edit", "account", "request"]
_WEIGHTS = {"client": [1, 1, 3, 2], "merged": [1, 1, 3, 2], "firm": [2, 3, 2, 1]}


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FILES.iterdir()
        if file.name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Render a query's full SQL statement, which expects views named after the input tables."""
    shared_ctes = [
        _render_shared_sql("inputs"),
        *(
            _render_shared_sql(step, set=dataset)
            for dataset in _PERSON_DATASETS
            for step in ("metaphone", "standardized")
        ),
        *(
            _render_shared_sql("resolved", set=dataset, weights=weights)
            for dataset, weights in _WEIGHTS.items()
        ),
        *(
            _render_shared_sql("probed", set=dataset)
            for dataset in ("account", "request")
        ),
        _render_shared_sql("evidence"),
    ]
    return f"WITH RECURSIVE\n{','.join(shared_ctes)}SELECT * FROM (\n{(_SQL_FILES / f'{name}.sql').read_text('utf-8')})"


def _render_shared_sql(name: str, **substitutions: object) -> str:
    return Template(
        (_SQL_FILES / "shared" / f"{name}.sql").read_text("utf-8")
    ).substitute(substitutions)
