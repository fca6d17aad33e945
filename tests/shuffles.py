"""Measure a job's shuffle write size in a local Spark session."""

from contextlib import suppress
from pathlib import Path


def measure_shuffle_bytes(spark, job):
    """Run `job` and return its result and the total bytes of new shuffle files remaining on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes():
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    sizes_before = get_shuffle_file_sizes()
    result = job()
    return result, sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in sizes_before
    )
