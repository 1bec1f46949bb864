"""Failures an erasure can stop with, each raised before anything is written."""

from __future__ import annotations


class ErasureError(Exception):
    """Base class of the job's own failures."""


class CriteriaError(ErasureError):
    """One or more criteria lines are unusable; nothing was read or written.

    `count` is the number of bad lines, `lines` the first of them as
    (file, line_no, errors) and `errors` a DataFrame holding all of them. When
    `lines` is not all of them, `folder` holds the full list as JSON lines.
    """

    def __init__(self, count: int, lines: list[tuple[str, int, list[str]]], errors=None, folder: str | None = None):
        self.count = count
        self.lines = lines
        self.errors = errors
        self.folder = folder
        shown = "\n".join(f"  {f}:{n}: {'; '.join(errs)}" for f, n, errs in lines)
        more = "" if count <= len(lines) else f"\n  ... and {count - len(lines)} more; all are listed in {folder}"
        super().__init__(f"{count} invalid criteria line(s):\n{shown}{more}")


class GuardTripped(ErasureError):
    """The matched share reached the limit; nothing was written."""

    def __init__(self, matched: int, total: int, proportion: float, limit: float):
        self.matched, self.total, self.proportion, self.limit = matched, total, proportion, limit
        super().__init__(
            f"{matched} of {total} lines match (share {proportion:.6g}), "
            f"at or above the limit {limit:.6g}; nothing was written"
        )


class SettingsError(ErasureError):
    """A setting is unusable: a bad limit, or an output folder that would clash."""
