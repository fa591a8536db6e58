"""Reference implementations of the queries in plain DuckDB SQL.

Each ``sql/<name>.sql`` is stored next to the code it describes and favors clarity over scalability.
The tests compare the Spark jobs against it. A ``-- uses: a, b`` directive lists the other
definitions it reads as tables; ``a as b`` substitutes definition ``a`` for the input table ``b``.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_sql_definition(name: str) -> str:
    """Build a self-contained query for ``name`` over a data directory's tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        (path,) = Path(__file__).parent.glob(f"*/sql/{cte_name}.sql")
        sql = path.read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    definition, _, alias = dependency.strip().partition(" as ")
                    add_cte(definition)
                    if alias:
                        ctes[alias] = f"SELECT * FROM {definition}\n"
        ctes[cte_name] = sql

    add_cte(name)
    cte_clauses = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
