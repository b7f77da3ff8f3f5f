"""SQL statements (DuckDB dialect) of what some queries return.

``load(name)`` returns the statement for ``name``.  A file may begin with
``-- include: other`` lines, whose common table expressions are placed in
front of it, and may use ``{stop_words}`` for the stop-word list.  A file
holding only ``-- same as: other`` states the same result as ``other``.
"""

from __future__ import annotations

from pathlib import Path

from marquee.functions.text import english_stop_words

HERE = Path(__file__).resolve().parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    first = text.strip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- same as:"):
        # A continuous job whose final table equals a batch query's result.
        return load(first.split(":", 1)[1].strip())
    prefix = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- include:"):
            prefix.append((HERE / f"{line.split(':', 1)[1].strip()}.sql").read_text().strip())
        else:
            body.append(line)
    sql = "\n".join(body).strip()
    if prefix:
        # Included files hold "WITH a AS (...), b AS (...)" lists; the body
        # continues the list with ", name AS (...)" or ends it with SELECT.
        sql = ",\n".join(prefix) + "\n" + sql
    words = ", ".join("'" + w + "'" for w in english_stop_words())
    return sql.replace("{stop_words}", "[" + words + "]")
