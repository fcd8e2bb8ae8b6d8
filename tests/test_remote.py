"""Copying remote files chunk by chunk, with connections that break off."""

from __future__ import annotations

import io
import os

from tripmart.sources import remote

CONTENT = bytes(range(256)) * 40


class Breaking(io.BytesIO):
    """A connection that fails, or closes without a word, after some bytes."""

    def __init__(self, content: bytes, good: int, silent: bool):
        super().__init__(content[:good])
        self.silent = silent

    def read(self, size=-1):
        chunk = super().read(size)
        if not chunk and not self.silent:
            raise ConnectionResetError("made up for this test")
        return chunk


def test_a_broken_copy_goes_on_at_the_byte_it_reached():
    for silent in (True, False):
        offsets, out = [], io.BytesIO()

        def open_at(offset):
            offsets.append(offset)
            rest = CONTENT[offset:]
            source = Breaking(rest, 4000, silent) if len(offsets) < 3 else io.BytesIO(rest)
            return source, len(CONTENT), ("v1",)

        assert remote.copy_resumed(open_at, out, 3, 0) == (len(CONTENT), 3, None)
        assert out.getvalue() == CONTENT and offsets == [0, 4000, 8000]


def test_a_file_that_changes_meanwhile_is_not_stitched_together():
    versions = iter(["v1", "v2", "v2"])
    size, attempts, error = remote.copy_resumed(
        lambda offset: (Breaking(CONTENT[offset:], 10, True), len(CONTENT), (next(versions),)), io.BytesIO(), 3, 0)
    assert (size, attempts) == (10, 2) and error.startswith("SourceChanged")


def test_fetched_files_land_whole_and_failures_leave_nothing(spark, scratch):
    with open(f"{scratch}/month", "wb") as out:
        out.write(CONTENT)
    source, _, _ = remote.open_url(f"file://{scratch}/month", 5000, 5)
    with source:
        assert source.read() == CONTENT[5000:]
    manifest = spark.createDataFrame([("a", f"file://{scratch}/month"), ("b", f"file://{scratch}/none")],
                                     "file_name string, url string")
    found = remote.fetch_files(manifest, f"{scratch}/landing", retries=2, backoff=0).collect()
    assert sorted((r.file_name, r.status, r.attempts, r.size_bytes) for r in found) == [
        ("a", "landed", 1, len(CONTENT)), ("b", "failed", 2, None)]
    assert os.listdir(f"{scratch}/landing") == ["a"]
