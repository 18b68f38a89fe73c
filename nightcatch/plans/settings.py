"""Deployment configuration."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from nightcatch.gold.layer import STANDARD_TRANSFORMS
from nightcatch.protocol import Protocol
from nightcatch.quality.report import STANDARD_MEASURES
from nightcatch.sources.files import UploadFolder
from nightcatch.sources.sql_files import SqlFolder


class SettingsError(ValueError):
    """Raised when a run cannot start because its configuration is invalid."""


def _today() -> date:
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class Settings:
    """Input and output paths and stage options for a deployment.

    Attributes:
        lake: Root folder for all output.
        study_folder: Folder containing the correction rule, site and cluster tables.
        drop_folder: Folder that tablets upload to. ``country`` and ``community`` identify the source of these uploads.
        communities: Expected uploaders, each as ``[country, community, drop folder]``. Omit the folder for one that
            uploads under ``drop_folder``. Each is ingested separately and triggers a warning if it has no archive.
        country_code: If set, records with a different country code are not loaded.
        incremental: Append new archives to bronze and merge them into silver, instead of rebuilding both.
        by_site: Partition silver, stable and the quality results by site, so jobs for a few sites can prune the rest.
        transforms: Folder of SQL files that define gold.
        measures: Folder of SQL files that run after the quality report.
        strict: Fail the gold build on invalid dates and integer overflow.
        cast_rejects: Store values that fail to cast, and their counts, in two additional gold tables.
        database: Optional Spark catalog database for the stable tables.
        clusters: Ids of the clusters that receive reports and bundles (default: all).
        export_nights: Number of nights in the visit export, for ``export_sites`` (default: all).
        export_step: Function that transforms the mosquito exports, as ``module:name``; see ``exports.steps``.
        zero_fill_nights: Number of nights in the zero-filled export, for ``zero_fill_sites``
            (default: aspiration sites).
        zero_fill_hours: Expected hours by method label, for methods that do not use the protocol's catch hours.
    """

    lake: str = ""
    study_folder: str = ""
    drop_folder: str = ""
    country: str = ""
    community: str = ""
    communities: Sequence[Sequence[str]] | None = None
    country_code: int | None = None
    protocol: Protocol = field(default_factory=lambda: Protocol(as_of=_today()))
    incremental: bool = False
    by_site: bool = True
    transforms: SqlFolder = STANDARD_TRANSFORMS
    measures: SqlFolder = STANDARD_MEASURES
    strict: bool = False
    cast_rejects: bool = False
    database: str | None = None
    clusters: Sequence[str] | None = None
    export_nights: int = 3
    export_sites: Sequence[str] | None = None
    export_step: str = ""
    zero_fill_nights: int = 2
    zero_fill_sites: Sequence[str] | None = None
    zero_fill_hours: Mapping[str, Sequence[int]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        entries = self.communities or []
        if any(isinstance(entry, str) or len(entry) not in (2, 3) for entry in entries):
            raise SettingsError(
                "Each of the communities must be [country, community] or have its drop folder third."
            )
        if len({tuple(entry[:2]) for entry in entries}) < len(entries):
            raise SettingsError("A community is listed twice.")
        if isinstance(self.clusters, str) or not all(
            isinstance(name, str) for name in self.clusters or []
        ):
            raise SettingsError(
                "The clusters must be a list of cluster ids, each as text."
            )

    @property
    def drop_folders(self) -> list[UploadFolder]:
        """The shared drop folder, if configured, followed by any community-specific drop folders."""
        shared = (
            [UploadFolder(self.drop_folder, self.country, self.community)]
            if self.drop_folder
            else []
        )
        return shared + [
            UploadFolder(entry[2], *entry[:2])
            for entry in self.communities or []
            if len(entry) == 3
        ]

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse a JSON object keyed by attribute name; ``protocol`` is a nested object with ISO dates."""
        try:
            values = dict(json.loads(text))
            protocol = {"as_of": _today().isoformat(), **values.pop("protocol", {})}
            dates = {
                name: date.fromisoformat(protocol[name])
                for name in ("as_of", "study_start")
                if name in protocol
            }
            return cls(**values, protocol=Protocol(**protocol | dates))
        except (TypeError, ValueError) as error:
            raise SettingsError(f"The settings cannot be read: {error}") from error
