"""Tests that staged intermediate data is deleted from disk as soon as it has been consumed."""

from pyspark.sql.functions import col

from mailtally.llm.frames import stored_in_waves


def test_advancing_to_next_wave_deletes_previous_partition(
    spark, tmp_path, monkeypatch
):
    def list_partitions() -> list[str]:
        return sorted(path.name for path in tmp_path.rglob("wave=*"))

    monkeypatch.setattr("mailtally.workspace.shared_folder", lambda _: str(tmp_path))
    with stored_in_waves(spark.range(4), col("id") % 2 * 2, 3) as waves:
        actual = [
            (sorted(row.id for row in wave_df.collect()), list_partitions())
            for wave_df in waves
        ]
    assert actual == [
        ([0, 2], ["wave=0", "wave=2"]),
        ([], ["wave=2"]),
        ([1, 3], ["wave=2"]),
    ]
    assert not list(tmp_path.rglob("_staging*"))
