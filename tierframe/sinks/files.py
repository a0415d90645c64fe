"""Executor-side writer for named output files.

Sinks that must produce one file per recording or project (TextGrids, tier
tables, coding CSVs, manifests) first build a DataFrame of lines
``(relative_path, <order columns>, line)``.  This writer hashes the lines by
path, sorts them inside each partition, and streams each file from one task
to ``out_dir`` through Arrow batches; nothing passes through the driver and no
file is held in memory whole.

Each file is written to a temporary name and renamed when complete, so a task
that is retried or run twice leaves one whole file.  ``out_dir`` must be
storage every executor can reach (a shared mount, or a URI pyarrow's file
systems understand).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierframe.session import cut_lineage, new_state_dir, ship_package

SUMMARY_SCHEMA = "relative_path string, n_lines long, n_bytes long"
MANIFEST_DIR = "_manifest"
#: Characters of a file's content in one row.
PIECE_CHARS = 4096


def filesystem_for(out_dir: str):
    """A pyarrow file system and path for a local folder or a URI."""
    from pyarrow import fs

    if "://" in out_dir:
        return fs.FileSystem.from_uri(out_dir)
    return fs.LocalFileSystem(), out_dir


def _write_sorted(out_dir: str, newline: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = filesystem_for(out_dir)
        current = None
        stream = None
        tmp = final = None
        n_lines = n_bytes = 0
        done: list[tuple[str, int, int]] = []

        def close():
            if stream is not None:
                stream.close()
                filesystem.move(tmp, final)
                done.append((current, n_lines, n_bytes))

        for batch in batches:
            for path, line, lines in zip(batch["relative_path"], batch["line"], batch["n_lines"]):
                if path != current:
                    close()
                    current = path
                    final = f"{root.rstrip('/')}/{path}"
                    parent = final.rsplit("/", 1)[0]
                    filesystem.create_dir(parent, recursive=True)
                    tmp = f"{final}.part-{uuid.uuid4().hex}"
                    stream = filesystem.open_output_stream(tmp)
                    n_lines = n_bytes = 0
                data = ("" if line is None else line).encode("utf-8") + newline.encode("utf-8")
                stream.write(data)
                n_lines += lines
                n_bytes += len(data)
        close()
        yield pd.DataFrame(done, columns=["relative_path", "n_lines", "n_bytes"])

    return run


def write_lines(
    lines: DataFrame,
    out_dir: str,
    order: Sequence[str] = ("line_no",),
    newline: str = "\n",
    line: Column | None = None,
    n_lines: Column | None = None,
) -> DataFrame:
    """Write ``lines`` (``relative_path``, the ``order`` columns and ``line``)
    as one text file per path under ``out_dir``.  The per-file summary (path,
    lines, bytes) is stored as Parquet in ``out_dir/_manifest`` and returned.

    ``line`` may be made from other columns instead; that happens after the rows are
    dealt and sorted, so only those columns move.  ``n_lines`` is the number of lines
    that a row counts for, by default one."""
    ordered = (
        lines.repartition("relative_path")
        .sortWithinPartitions("relative_path", *order)
        .select(
            "relative_path",
            (F.col("line") if line is None else line).alias("line"),
            (F.lit(1) if n_lines is None else n_lines).alias("n_lines"),
        )
    )
    ship_package(lines.sparkSession)
    summary = ordered.mapInPandas(_write_sorted(out_dir, newline), SUMMARY_SCHEMA)
    manifest = f"{out_dir.rstrip('/')}/{MANIFEST_DIR}"
    summary.write.mode("overwrite").parquet(manifest)
    return lines.sparkSession.read.parquet(manifest)


def save_lines(lines: DataFrame, out_dir: str | None, job: str) -> DataFrame:
    """Write ``lines`` as files under ``out_dir``, by default a new folder for
    ``job`` under the shared state folder, and return them."""
    lines = cut_lineage(lines)
    write_lines(lines, out_dir or new_state_dir(lines.sparkSession, job))
    return lines


def save_report(rows: DataFrame, out_dir: str, name: str) -> None:
    """Write what a job left out or could not use as a table beside its output."""
    rows.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/_reports/{name}")


def write_contents(files: DataFrame, out_dir: str) -> DataFrame:
    """Write ``(relative_path, content)`` rows, one whole file each, without a
    trailing newline.

    Contents travel in pieces, so a batch of rows in Python has a bounded size
    however long the files are."""
    pieces = F.regexp_extract_all("content", F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
    lines = files.select("relative_path", F.posexplode_outer(pieces).alias("line_no", "line"))
    first = F.coalesce(F.col("line_no"), F.lit(0)) == 0
    return write_lines(lines, out_dir, newline="", n_lines=first.cast("int"))


COPY_SCHEMA = "audio_target string, copied boolean, reason string"


def _copy_partition(source_root: str, out_dir: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        src_fs, src_root = filesystem_for(source_root)
        dst_fs, dst_root = filesystem_for(out_dir)
        for batch in batches:
            done = []
            for source, target in zip(batch["audio_source"], batch["audio_target"]):
                src = f"{src_root.rstrip('/')}/{source}"
                dst = f"{dst_root.rstrip('/')}/{target}"
                if src_fs.get_file_info(src).type.name != "File":
                    done.append((target, False, "missing_source"))
                    continue
                dst_fs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
                tmp = f"{dst}.part-{uuid.uuid4().hex}"
                with src_fs.open_input_stream(src) as fin, dst_fs.open_output_stream(tmp) as fout:
                    while True:
                        chunk = fin.read(1 << 20)
                        if not chunk:
                            break
                        fout.write(chunk)
                dst_fs.move(tmp, dst)
                done.append((target, True, None))
            yield pd.DataFrame(done, columns=["audio_target", "copied", "reason"])

    return run


def copy_files(pairs: DataFrame, source_root: str, out_dir: str) -> DataFrame:
    """Copy ``audio_source`` (relative to ``source_root``) to ``audio_target``
    (relative to ``out_dir``) on the executors, streaming each file in 1 MiB
    pieces; the report is stored in ``out_dir/_copied`` and returned."""
    ship_package(pairs.sparkSession)
    report = pairs.repartition("audio_target").mapInPandas(_copy_partition(source_root, out_dir), COPY_SCHEMA)
    target = f"{out_dir.rstrip('/')}/_copied"
    report.write.mode("overwrite").parquet(target)
    return pairs.sparkSession.read.parquet(target)
