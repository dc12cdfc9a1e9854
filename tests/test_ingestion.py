"""Test ingestion: validation results, archived files, the manifest and restarts."""

import csv
import hashlib
import io
import json
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs
from needmap.kernels import files as file_kernels
from needmap.kernels.files import read_file_chunks
from needmap.sources import archive
from needmap.sources.manifest import Manifest
from needmap.sources.workspace import Workspace
from tests.support import (
    records,
)


def read_manifest_entries(spark, out_dir):
    return records(Manifest(Workspace(spark, out_dir)).read().orderBy("entry_id"))


def archived(out_dir):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(out_dir, "raw").rglob("*")
        if path.is_file()
    }


def read_verified_text(out_dir, entry):
    """Return an archived file's text after verifying its checksum and size against the manifest entry."""
    content = Path(out_dir, entry["file_path"]).read_bytes()
    assert (entry["sha256"], entry["file_size_bytes"]) == (
        hashlib.sha256(content).hexdigest(),
        len(content),
    )
    return content.decode()


def read_csv_rows(out_dir, entry):
    rows = list(csv.DictReader(io.StringIO(read_verified_text(out_dir, entry))))
    assert (len(rows), len(rows[0])) == (entry["logged_rows"], entry["logged_columns"])
    return rows


def reference_parse_csv(text):
    """Parse a CSV export with the standard library and yield its valid records."""
    lines = io.StringIO((text or "").encode().decode("utf-8-sig"), newline="")
    header, *rows = [row for row in csv.reader(lines) if row] or [[]]
    patterns = ("prov", "stunting|persen|%|value|measure", "tahun|year")
    column_indices = [
        next((i for i, name in enumerate(header) if re.search(p, name, re.I)), None)
        for p in patterns
    ]
    for row_no, row in enumerate(rows, 1):
        name, rate, year = (
            dict(enumerate(row)).get(index, "") for index in column_indices
        )
        if name and re.fullmatch(
            r"[+-]?\d+(\.\d+)?", rate := rate.replace("%", "").replace(",", ".").strip()
        ):
            yield row_no, name, int(year) if year.strip().isdigit() else None, float(
                rate
            )


@pytest.mark.parametrize("batch_rows", [1, 7, 5000])
def test_file_writes_are_buffered_for_any_batch_size(tmp_path, monkeypatch, batch_rows):
    lines_by_key = {
        key: [b"%d\n" % n * (n % 3) for n in range(size)]
        for key, size in {3: 1, 5: 2000, 8: 6, 9: 1}.items()
    }
    rows = [
        (key, None if n else f"in/{key}.csv", line)
        for key, lines in lines_by_key.items()
        for n, line in enumerate(lines)
    ]
    batches = pa.table(list(zip(*rows)), ["key", "path", "text"]).to_batches(batch_rows)
    write_counts = []
    original_write_once = file_kernels.write_once

    def spy_write_once(files, path, chunks):
        write_counts.append(len(chunks := list(chunks)))
        return original_write_once(files, path, chunks)

    monkeypatch.setattr(file_kernels, "write_once", spy_write_once)
    written_files = dict(
        file_kernels.write_sorted_files(
            fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), batches
        )
    )
    actual = {
        key: read_verified_text(tmp_path, entry._asdict()).encode()
        for key, entry in written_files.items()
    }
    assert actual == {key: b"".join(lines) for key, lines in lines_by_key.items()}
    assert sum(write_counts) < len(batches) + len(lines_by_key)


@pytest.mark.parametrize("piece_bytes", [1, 7, 40, 1000])
def test_csv_chunks_end_on_record_boundaries(tmp_path, piece_bytes):
    rows = [["a", 'two\n"lines"\n'], ["b", ""], ["\n\n\n", "c"]] * 9
    with (tmp_path / "table.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(rows)
    positions, chunks, digests = zip(
        *read_file_chunks(
            fs.LocalFileSystem(), str(tmp_path / "table.csv"), piece_bytes
        )
    )
    assert [
        row for chunk in chunks for row in csv.reader(io.StringIO(chunk.decode()))
    ] == rows
    assert (
        list(positions) == sorted(set(positions))
        and digests[-1] == hashlib.sha256(b"".join(chunks)).hexdigest()
    )
