"""Helpers for reading job outputs as a downstream consumer would."""

import csv
import io
from pathlib import Path

from pyspark.sql import DataFrame

from tallyspark.sinks.folder import Folder
from tallyspark.sinks.table import StoredTable


def read_output_table(folder: Folder) -> DataFrame:
    return StoredTable(folder).read()


def read_output_texts(folder: Folder) -> list[str]:
    """Return the contents of an output's current part files, ordered by path."""
    return [
        path.read_text(encoding="utf-8")
        for data_dir in StoredTable(folder).current_folders()
        for path in sorted(Path(data_dir).glob("part-*"))
    ]


def read_output_csv(folder: Folder) -> list[dict[str, str]]:
    return [
        row
        for text in read_output_texts(folder)
        for row in csv.DictReader(io.StringIO(text))
    ]


class Stopped(Exception):
    """Raised to simulate the job being killed."""


def inject_commit_failure(monkeypatch, commit_number: int, after: bool = False) -> None:
    """Fail the job once, just before the given commit (1-based), or just after if `after` is set."""
    original_add_text = Folder.add_text
    attempted_commits = []

    def failing_add_text(folder: Folder, name: str, text: str) -> None:
        attempted_commits.append(name)
        should_fail = len(attempted_commits) == commit_number
        if after or not should_fail:
            original_add_text(folder, name, text)
        if should_fail:
            raise Stopped

    monkeypatch.setattr(Folder, "add_text", failing_add_text)
