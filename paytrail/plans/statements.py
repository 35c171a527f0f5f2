"""DuckDB statements that state what the jobs return, used to test them.

Each ``sql/<query>.sql`` file holds the final SELECT of one query and names the
common table expressions it needs on its first line (``-- needs: ledger``,
``classified`` or ``anomalies``). The expressions live in ``sql/ledger.sql``,
``sql/classified.sql`` and ``sql/anomalies.sql``; the statements run in DuckDB
with the input tables registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

_LAYERS = ("ledger", "classified", "anomalies")
_NEEDS = {"none": (), "ledger": ("ledger",), "classified": ("ledger", "classified"),
          "anomalies": ("ledger", "anomalies")}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def statement(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    first, _, body = text.partition("\n")
    needs = _NEEDS[first.replace("-- needs:", "").strip()]
    body = _strip_comments(body).strip()
    if not needs:
        return body
    ctes = ",\n".join(_strip_comments((SQL_DIR / f"{layer}.sql").read_text()).strip()
                      for layer in needs)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def statements() -> dict[str, str]:
    """Every query with a statement, by name."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _LAYERS)
    return {name: statement(name) for name in names}
