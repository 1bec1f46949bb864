"""Erase people's records from event archives with Spark DataFrame jobs."""

from scrubline.errors import CriteriaError, ErasureError, GuardTripped, SettingsError
from scrubline.functions.layout import Layout, Slot
from scrubline.operators.criteria import decode_criteria, require_valid, validate_criteria
from scrubline.operators.matching import compile_criteria
from scrubline.session import configure
from scrubline.sources.archive import read_archive, read_archive_with_paths
from scrubline.sources.criteria import read_criteria_files

__all__ = [
    "CriteriaError",
    "ErasureError",
    "GuardTripped",
    "Layout",
    "SettingsError",
    "Slot",
    "compile_criteria",
    "configure",
    "decode_criteria",
    "read_archive",
    "read_archive_with_paths",
    "read_criteria_files",
    "require_valid",
    "validate_criteria",
]
