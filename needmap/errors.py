"""Exceptions raised by needmap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence


class NeedmapError(Exception):
    """Base class for all needmap exceptions."""


class SpecificationError(NeedmapError, ValueError):
    """A specification or setting is invalid, or is incompatible with the table it is applied to."""


class FitError(NeedmapError, ValueError):
    """The requested scaling, component or tiering cannot be fitted to the data."""


class MissingInputError(NeedmapError, LookupError):
    """A requested dataset or table has never been logged or published."""


class ValidationError(NeedmapError):
    """A strict check failed with ``total`` violations.

    For row-level violations, ``path`` is the Parquet output containing all of them, ``counts`` holds the count per
    violation type, and ``descriptions`` holds a few samples of each. Otherwise ``descriptions`` lists every violation.
    """

    def __init__(
        self,
        subject: str,
        descriptions: Sequence[str],
        counts: Mapping[str, int] | None = None,
        path: str | None = None,
    ):
        self.descriptions = list(descriptions)
        self.counts = dict(counts or {})
        self.path = path
        self.total = sum(self.counts.values()) or len(self.descriptions)
        breakdown = ", ".join(
            f"{count} {kind}" for kind, count in self.counts.items() if kind != subject
        )
        lines = [
            f"{subject}: {self.total} violation(s)"
            + (f": {breakdown}" if breakdown else "")
        ]
        lines += [f"  All are listed in {path}. For example:"] if path else []
        super().__init__(
            "\n".join(
                [*lines, *(f"  - {description}" for description in self.descriptions)]
            )
        )
