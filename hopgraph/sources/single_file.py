"""Write a single text file using parallel tasks."""

import os
import shutil
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession

from hopgraph import filesystem
from hopgraph.plans.scratch import ScratchFolder

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


def write_single_file(text_df: DataFrame, output_dir: str) -> None:
    """Write a string column to a single file in a new directory.

    Tasks first write part files. File systems that support concat, such as HDFS, then concatenate
    them natively. On a mounted file system, tasks copy each part to its offset in the target file.
    If neither is available, as on object stores, a single task writes all lines.
    """
    spark = text_df.sparkSession
    filesystem.require_path_absent(spark, output_dir)
    scratch = ScratchFolder(spark)
    fs, output_path = filesystem.hadoop_path(spark, output_dir)
    scratch_fs, part_glob = filesystem.hadoop_path(spark, f"{scratch.path}/part-*")
    supports_concat = fs.hasPathCapability(output_path, _CONCAT_CAPABILITY)
    is_mounted = fs.getUri().getScheme() == "file"
    if fs.getUri() != scratch_fs.getUri() or not (supports_concat or is_mounted):
        text_df.repartition(1).write.text(output_dir)
        return

    text_df.write.text(scratch.path)
    part_sizes = {
        part.getPath().toString(): part.getLen() for part in fs.globStatus(part_glob)
    }
    nonempty_parts = {path: size for path, size in part_sizes.items() if size}
    if supports_concat:
        filesystem.concat_files(spark, list(nonempty_parts), f"{scratch.path}/joined")
    else:
        _copy_parts_to_target(spark, nonempty_parts, f"{scratch.path}/joined")
    merged = part_glob.getParent().suffix("/joined")
    target = output_path.suffix("/part-00000.txt")
    if not (fs.mkdirs(output_path) and fs.rename(merged, target)):
        raise OSError(f"could not create {target.toString()}")
    scratch.remove()


def _copy_parts_to_target(
    spark: SparkSession, part_sizes: dict[str, int], target: str
) -> None:
    """Copy each part file to a fixed offset in ``target``, so task retries are idempotent."""
    local_path = target.removeprefix("file:")
    with open(local_path, "xb") as file:
        file.truncate(sum(part_sizes.values()))

    def copy_parts(part_offsets: Iterator[Row]) -> None:
        for path, offset in part_offsets:
            with open(path.removeprefix("file:"), "rb") as part, open(
                local_path, "r+b"
            ) as output:
                output.seek(offset)
                shutil.copyfileobj(part, output)
                output.flush()
                os.fsync(output.fileno())

    part_offsets = list(zip(part_sizes, accumulate(part_sizes.values(), initial=0)))
    spark.createDataFrame(part_offsets, "path STRING, offset BIGINT").foreachPartition(
        copy_parts
    )
