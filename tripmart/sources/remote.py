"""Fetching listed files from remote storage on executors.

The manifest is a DataFrame of ``(file_name, url)``; each task copies its
share chunk by chunk into the landing folder through PyArrow's file systems
(local, HDFS, S3, GCS), so memory does not grow with the files.  A copy that
breaks off goes on at the byte it had reached.  A file gets its name only
once it is whole.  One status row per file comes back, so a failed download
is reported rather than silently skipped.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame

STATUS_SCHEMA = ("file_name string, url string, landed_path string, status string, attempts int, "
                 "size_bytes bigint, error string")


CHUNK = 8 << 20


class SourceChanged(OSError):
    """The remote file became another one while it was being copied."""


def open_url(url: str, offset: int, timeout: float) -> tuple[BinaryIO, int | None, tuple]:
    """``url`` opened at byte ``offset``, its whole size if told, and what identifies its version."""
    import urllib.request
    request = urllib.request.Request(url, headers={"Range": f"bytes={offset}-"} if offset else {})
    response = urllib.request.urlopen(request, timeout=timeout)
    skipped = offset if getattr(response, "status", None) == 206 else 0
    length = response.headers.get("Content-Length")
    size = int(length) + skipped if length else None
    while skipped < offset:  # the server sends the file from its beginning
        chunk = response.read(min(CHUNK, offset - skipped))
        if not chunk:
            raise SourceChanged(f"{url} is shorter than before")
        skipped += len(chunk)
    return response, size, (size, response.headers.get("ETag"), response.headers.get("Last-Modified"))


def copy_resumed(open_at: Callable[[int], tuple[BinaryIO, int | None, tuple]], out: BinaryIO, retries: int,
                 backoff: float) -> tuple[int, int, str | None]:
    """Copy a source to ``out``, going on after a failure at the byte reached.

    Returns the bytes copied, the attempts made and the error that ended the
    copy, if one did.  A connection that closes early counts as a failure.
    """
    done, size, version, error = 0, None, None, None
    for attempt in range(1, retries + 1):
        try:
            source, size, found = open_at(done)
            with source:
                if version not in (None, found):
                    raise SourceChanged("the file changed while it was being copied")
                version = found
                while chunk := source.read(CHUNK):
                    out.write(chunk)
                    done += len(chunk)
            if size is None or done == size:
                return done, attempt, None
            raise OSError(f"{done} of {size} bytes arrived")
        except Exception as exc:
            if done == size:
                return done, attempt, None
            error = f"{type(exc).__name__}: {exc}"
            if isinstance(exc, SourceChanged):
                break
            time.sleep(backoff * attempt)
    return done, attempt, error


def fetch_files(manifest: DataFrame, landing: str, retries: int = 3, timeout: float = 120.0,
                backoff: float = 0.5, parallelism: int | None = None) -> DataFrame:
    """Download every manifest row to ``landing/<file_name>`` and report its status.

    Status is ``landed`` (present with the downloaded size), ``failed`` (not
    whole after all attempts, and nothing left behind) or ``incomplete`` (written but the size check failed).
    ``parallelism`` caps concurrent downloads by the number of tasks.
    """
    root = landing.rstrip("/")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs
        filesystem, base = pafs.FileSystem.from_uri(root)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            out = []
            for name, url in zip(batch["file_name"], batch["url"]):
                target, part = f"{base}/{name}", f"{base}/_{name}.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(part) as stream:
                    size, attempts, error = copy_resumed(lambda offset: open_url(url, offset, timeout), stream, retries, backoff)
                if error:
                    filesystem.delete_file(part)
                    out.append((name, url, None, "failed", attempts, None, error))
                    continue
                filesystem.move(part, target)
                info = filesystem.get_file_info(target)
                ok = info.type == pafs.FileType.File and info.size == size
                out.append((name, url, f"{root}/{name}", "landed" if ok else "incomplete", attempts,
                            size, None if ok else "size check failed"))
            yield pd.DataFrame(out, columns=["file_name", "url", "landed_path", "status", "attempts",
                                             "size_bytes", "error"])

    requests = manifest.select("file_name", "url")
    if parallelism:
        requests = requests.repartition(parallelism)
    return requests.mapInPandas(run, STATUS_SCHEMA)
