"""DuckDB SQL reference queries over the input tables. Tests compare each job's output with its reference query.

``<job>.sql`` contains a job's query. A first line such as ``-- uses: dim_crop, fact_production`` declares the queries
in ``shared`` that it references as tables.
"""

from __future__ import annotations

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def has_statement(job: str) -> bool:
    return resources.files(__name__).joinpath(f"{job}.sql").is_file()


def build_statement(job: str) -> str:
    """Build a single SQL statement for a job, with its shared dependencies as common table expressions."""
    shared_queries: dict[str, str] = {}

    def load_query(path: str) -> str:
        sql = resources.files(__name__).joinpath(path).read_text(encoding="utf-8")
        header, _, _ = sql.partition("\n")
        if header.startswith(_USES_DIRECTIVE):
            for name in header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
                shared_queries[name] = load_query(f"shared/{name}.sql")
        return sql

    query = load_query(f"{job}.sql")
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in {**shared_queries, "result": query}.items()
    )
    return f"WITH {ctes}\nSELECT * FROM result"
