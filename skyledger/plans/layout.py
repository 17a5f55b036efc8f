"""Output locations for the batch jobs."""

from __future__ import annotations

from dataclasses import dataclass, fields

from skyledger.sources.filesystem import join_path


@dataclass(frozen=True)
class OutputLayout:
    """The location of each output. Locations may be on different file systems."""

    raw: str
    loads: str
    rejected_payloads: str
    rejected_responses: str
    corrections: str
    clean: str
    rejected_rows: str
    published: str
    results: str
    tables: str
    vetted: str
    quarantine: str

    @classmethod
    def under(cls, root: str, **overrides: str) -> OutputLayout:
        """Build a layout with each output at ``<root>/<name>``, unless set in ``overrides``."""
        default_paths = {
            field.name: join_path(root, field.name) for field in fields(cls)
        }
        return cls(**(default_paths | overrides))
