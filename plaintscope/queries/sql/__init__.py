"""What the queries return, stated a second time in plain DuckDB SQL so that tests can compare the two.

`<query>.sql` is a SELECT over the input tables. `shared/<name>.sql` defines a table that several
of them use; a statement gets those that it mentions, directly or not, as common table expressions.
"""

import re
from importlib.resources import files


def load_statements() -> dict[str, str]:
    """The complete SQL of each query that has any, by the query's name."""
    shared = _read_sql_files(files(__name__) / "shared")
    return {
        name: _prepend_ctes(body, shared)
        for name, body in _read_sql_files(files(__name__)).items()
    }


def _read_sql_files(folder) -> dict[str, str]:
    scripts = sorted(
        (entry for entry in folder.iterdir() if entry.name.endswith(".sql")),
        key=lambda entry: entry.name,
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8").strip()
        for entry in scripts
    }


def _prepend_ctes(body: str, shared: dict[str, str]) -> str:
    used = _resolve_cte_dependencies(body, shared)
    if not used:
        return body
    definitions = ",\n".join(f"{name} AS (\n{shared[name]}\n)" for name in used)
    return f"WITH {definitions}\nSELECT * FROM (\n{body}\n)"


def _resolve_cte_dependencies(body: str, shared: dict[str, str]) -> list[str]:
    """The shared tables that a SELECT needs, each after those that it needs itself."""
    direct = [
        name for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", body) if name in shared
    ]
    return list(
        dict.fromkeys(
            each
            for name in direct
            for each in (*_resolve_cte_dependencies(shared[name], shared), name)
        )
    )
