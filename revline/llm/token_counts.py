"""Token counts per document of flat token files.

Such a file is a plain sequence of fixed-size token ids in which every document ends with the same separator id; there
is no index. Tasks scan blocks of the files for separators, and a running total over each file's blocks joins documents
that reach over block borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 32 << 20


def document_lengths(files: DataFrame, separator: int, id_type: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """path, place (from 0), n_tokens and is_complete for each document of each file.

    `files` has `path`, a URI that every executor can open. The separator is not counted. Two separators in a row
    enclose a document without tokens; tokens after the last separator are one incomplete document. An empty file has
    no documents, and a path listed twice is read once. A file that is no whole number of ids raises an error.
    """
    width = np.dtype(id_type).itemsize
    step = max(1, block_bytes // width)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["path"].to_pylist()
            yield pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string()),
                                              "size": pa.array([_ids(p, width) for p in paths], pa.int64())})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, block in zip(*(batch[c].to_pylist() for c in ("path", "size", "block"))):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(width * min(step, size - block * step), width * block * step), id_type)
                ends = np.flatnonzero(ids == separator) + block * step
                is_open = (block + 1) * step >= size and ids[-1] != separator
                yield pa.RecordBatch.from_pydict({"path": [path], "block": [block], "open": [bool(is_open)],
                                                  "ends": [np.append(ends, size) if is_open else ends]})

    blocks = files.select("path").distinct().mapInArrow(sizes, "path string, size long").where("size > 0").select(
        "path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(size - 1) div {step}"))).alias("block"))
    found = blocks.repartition("path", "block").mapInArrow(scan, "path string, block long, open boolean, ends array<long>")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "path", "open", "ends", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(earlier), F.lit(-1)).alias("last"))
    ends = stitched.select("*", F.posexplode("ends").alias("k", "end"))
    previous = F.when(F.col("k") == 0, F.col("last")).otherwise(F.get("ends", F.col("k") - 1))
    return ends.select("path", (F.col("before") + F.col("k")).alias("place"), (F.col("end") - previous - 1).alias("n_tokens"),
                       (~F.col("open") | (F.col("k") + 1 < F.size("ends"))).alias("is_complete"))


def _ids(path: str, width: int) -> int:
    store, name = fs.FileSystem.from_uri(path)
    size = store.get_file_info(name).size
    if size % width:
        raise ValueError(f"{path} has {size} bytes, which is no whole number of {width}-byte ids")
    return size // width
