"""DuckDB SQL stating what selected queries return, over views named after the tables.

Each statement sits in a ``.sql`` file beside the operator it checks and is loaded here
by query name; the tests compare the Spark result with DuckDB's."""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


_DEC = ("(CASE WHEN {c} IS NOT NULL AND trim({c}) NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') "
        "AND regexp_full_match(regexp_replace({c}, '{ws}', '', 'g'), '[+-]?[0-9]+(\\.[0-9]+)?') "
        "THEN CAST(regexp_replace({c}, '{ws}', '', 'g') AS DOUBLE) END)")
_WS = "^[\\s\\x{0B}\\x{1C}-\\x{1F}\\x{85}\\p{Z}]+|[\\s\\x{0B}\\x{1C}-\\x{1F}\\x{85}\\p{Z}]+$"


def _expand(text: str) -> str:
    """Fill placeholders: ``{{name}}`` embeds another statement, ``{{whole:col}}`` parses a
    whole-number text column the way the cohort build does."""
    files = _files()

    def whole(col: str) -> str:
        d = _DEC.format(c=col, ws=_WS)
        return f"CASE WHEN {d} = floor({d}) THEN CAST({d} AS INTEGER) END"

    out = text
    while "{{" in out:
        start = out.index("{{")
        end = out.index("}}", start)
        token = out[start + 2:end]
        if token.startswith("whole:"):
            rep = whole(token.split(":", 1)[1])
        else:
            rep = _strip_comments(files[token].read_text())
        out = out[:start] + rep + out[end + 2:]
    return out


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def sql(name: str) -> str:
    return _expand(_files()[name].read_text())


def all_sql() -> dict[str, str]:
    return {name: sql(name) for name in sorted(_files())}
