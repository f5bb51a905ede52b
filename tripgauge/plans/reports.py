"""Write job reports as machine-readable JSON and human-readable Markdown."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from tripgauge.operators.summaries import Record
from tripgauge.sources.folders import Folder


def write_report(
    folder: Folder, name: str, **sections: Record | Sequence[Record]
) -> None:
    """Write ``name.json`` and ``name.md``. Each section is a record or a short list of records."""
    folder.write_json(f"{name}.json", sections)
    parts = [f"# {_format_heading(name)}"]
    for title, content in sections.items():
        parts += [f"## {_format_heading(title)}", _format_table(content)]
    folder.write_text(f"{name}.md", "\n\n".join(parts) + "\n")


def _format_heading(name: str) -> str:
    return name.replace("_", " ").capitalize()


def _format_table(content: Record | Sequence[Record]) -> str:
    if isinstance(content, Mapping):
        content = [{"measure": name, "value": value} for name, value in content.items()]
    if not content:
        return "None."
    header = list(content[0])
    rows = [
        header,
        ["---"] * len(header),
        *([row[name] for name in header] for row in content),
    ]
    return "\n".join(f"| {' | '.join(map(_format_cell, row))} |" for row in rows)


def _format_cell(value: Any) -> str:
    if value is None:
        return ""
    if isinstance(value, float):
        return f"{value:.6g}"
    return " ".join(str(value).split()).replace("|", "\\|")
