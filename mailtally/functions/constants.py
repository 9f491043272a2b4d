"""Small lookup tables embedded in the query plan as literals."""

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import crc32, from_json, get, lit, try_element_at

_ENTRIES_PER_BUCKET = 4


def constant_lookup(
    entries: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a function that looks up a string column in ``entries``, returning null for missing keys.

    It also works inside higher-order function lambdas. Spark map lookups are linear scans, so the
    entries are hash-bucketed into many small maps.
    """
    buckets: list[dict[str, object]] = [
        {} for _ in range(len(entries) // _ENTRIES_PER_BUCKET + 1)
    ]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    bucket_maps = from_json(
        lit(json.dumps(buckets)), f"array<map<string, {value_type}>>"
    )

    def lookup(key: Column) -> Column:
        bucket_index = (crc32(key.cast("binary")) % len(buckets)).cast("int")
        return try_element_at(get(bucket_maps, bucket_index), key)

    return lookup
