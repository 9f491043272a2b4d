"""Read partitioned datasets and overwrite individual partitions, usually one per archive year."""

import time
import uuid
from collections.abc import Iterable, Mapping
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailtally.sources.files import Location


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_values: Mapping[str, Iterable],
    fmt: str = "parquet",
    **options: object,
) -> None:
    """Overwrite the partitions in ``rows`` or ``partition_values``, leaving all others unchanged.

    ``partition_values`` maps each partition column to the values this run covers. Those partitions are
    replaced even if they receive no rows, unlike with Spark's dynamic partition overwrite.

    New files are staged and moved into place once all are complete. Replaced partitions are backed up
    under ``path/_replaced``, which readers ignore, so a bad run can be rolled back.
    """
    root = Location(rows.sparkSession, path)
    partition_levels = [
        [f"{column}={value}" for value in values]
        for column, values in partition_values.items()
    ]
    expected_partitions = {
        "/".join(segments) for segments in product(*partition_levels)
    }
    backup_dir = (
        root
        / f"_replaced/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    )

    with root.staging() as staging_dir:
        rows.write.save(
            str(staging_dir), fmt, partitionBy=list(partition_values), **options
        )
        written_partitions = _partitions(staging_dir, depth=len(partition_values))
        for partition in expected_partitions - written_partitions:
            if options.get("header"):
                rows.drop(*partition_values).limit(0).write.save(
                    str(staging_dir / partition), fmt, **options
                )
            else:
                (staging_dir / partition).make_folder()

        for partition in sorted(expected_partitions | written_partitions):
            target = root / partition
            if target.exists():
                target.move_to(backup_dir / partition)
            (staging_dir / partition).move_to(target)
    rows.sparkSession.catalog.refreshByPath(path)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read a dataset with all columns, including partition columns, in schema order."""
    return (
        spark.read.schema(schema)
        .format(fmt)
        .options(**options)
        .load(path)
        .select(*schema.names)
    )


def _partitions(directory: Location, depth: int) -> set[str]:
    names = {name for name in directory.names() if "=" in name}
    if depth == 1:
        return names
    return {
        f"{name}/{subpath}"
        for name in names
        for subpath in _partitions(directory / name, depth - 1)
    }
