"""Reference implementation that parses feed packages with ``csv`` and imports them row by row."""

from __future__ import annotations

import csv
import io
import math
import re
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby

from signalbox.schema import INTEGER, TABLES, TEXT, TableSpec
from tests.support.feeds import read_rows

_SPECS_BY_FILE = {spec.file_name: spec for spec in TABLES.values()}


@dataclass
class PackagedFile:
    """A ``feed_files`` row with its CSV content parsed."""

    file_id: int
    package_id: int
    received_at: datetime
    file_name: str
    content: str

    def __post_init__(self) -> None:
        lines = list(
            csv.reader(io.StringIO(self.content.removeprefix("\N{BOM}"), newline=""))
        )
        self.spec = _SPECS_BY_FILE.get(self.file_name)
        self.headers = lines[0] if lines else []
        padded = (
            line + [""] * len(self.headers)
            for line in lines[1:]
            if line and self.headers
        )
        self.records = [
            {h: field or None for h, field in zip(self.headers, line)}
            for line in padded
        ]

    @property
    def missing(self) -> list[str]:
        return (
            sorted(set(self.spec.required_headers) - set(self.headers))
            if self.headers
            else []
        )

    @property
    def unknown(self) -> list[str]:
        return sorted(set(self.headers) - set(self.spec.columns))

    @property
    def status(self) -> str:
        if not self.headers:
            return "empty"
        if self.missing:
            return "missing_header"
        return "unknown_header" if self.unknown and self.records else "ok"

    @property
    def typed(self) -> list[dict]:
        return [
            {
                name: cast_field(record.get(name), dtype)
                for name, dtype in self.spec.columns.items()
            }
            for record in self.records
        ]


def packaged_files(folder: str) -> list[PackagedFile]:
    """Parse the ``feed_files`` table in a raw folder and sort the files by package ID."""
    files = [PackagedFile(**row) for row in read_rows(folder, "feed_files")]
    return sorted(files, key=lambda file: file.package_id)


def cast_field(text: str | None, dtype) -> object:
    """Cast a field to its declared type, returning None if it is null or invalid."""
    if text is None or dtype == TEXT:
        return text
    text = text.strip(" ")
    if dtype == INTEGER:
        int_part, _, frac_part = text.partition(".")
        is_integer = re.fullmatch("[+-]?[0-9]+", int_part) and not frac_part.strip("0")
        return (
            int(int_part) if is_integer and -(2**63) <= int(int_part) < 2**63 else None
        )
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def import_sequentially(folder: str) -> tuple[list[tuple], dict[str, list[dict]]]:
    """Import packages in order, row by row, and return the import report and stored tables."""
    report = []
    stored_tables = {name: [] for name in TABLES}
    seen_keys = set()
    for package_id, package_files in groupby(
        packaged_files(folder), lambda file: file.package_id
    ):
        files = [file for file in package_files if file.spec]
        statuses = {file.status for file in files}
        if any(
            row[c] is None
            for file in files
            for row in file.typed
            for c in file.spec.required
        ):
            statuses.add("null_required")
        errors_by_severity = ("missing_header", "unknown_header", "null_required")
        status = next(
            (error for error in errors_by_severity if error in statuses), "loaded"
        )
        for file in files:
            rows = stored_tables[file.spec.name]
            initial_count = len(rows)
            for row in file.typed if status == "loaded" else []:
                key = _dedup_key(file.spec, row)
                if key is None or key not in seen_keys:
                    seen_keys.add(key)
                    rows.append(row)
            total = len(file.records)
            inserted = len(rows) - initial_count
            report.append(
                (package_id, file.spec.name, status, total, inserted, total - inserted)
            )
    return report, stored_tables


def _dedup_key(spec: TableSpec, row: dict) -> tuple | None:
    key = tuple(row[name] for name in spec.key)
    if None not in key:
        return spec.name, key
    return (spec.name, tuple(row.values())) if spec.name == "translations" else None
