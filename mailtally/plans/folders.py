"""Folder selection and item counts. Paths encode the hierarchy, so no recursion is needed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    size,
)

from mailtally.functions import paths
from mailtally.settings import Settings


def select_tree(
    folders: DataFrame,
    root: str,
    excluded_folders: Sequence[str],
    listed_root: bool = True,
) -> DataFrame:
    """Return the ``folder_path`` and ``depth`` of the folders to scan under one root.

    Selects all descendants of the root, except the subtrees of folders with an excluded name. The root
    itself is selected only if no descendant is. With ``listed_root``, the result is empty if the root is
    missing from the folder list.
    """
    subtree = folders.filter(paths.is_within(col("folder_path"), root))
    return _select_folders(subtree, len(root), excluded_folders, listed_root)


def select_archives(folders: DataFrame, settings: Settings) -> DataFrame:
    """Apply the ``select_tree`` rules to all listed archive roots at once and add ``archive_year``."""
    year = paths.extract_archive_year(col("folder_path"), settings)
    root_length = len(settings.archive_root(0))
    selected_folders = _select_folders(
        folders.filter(year.isNotNull()), root_length, settings.excluded_folders, True
    )
    return selected_folders.select("folder_path", year.alias("archive_year"), "depth")


def _select_folders(
    folders: DataFrame,
    root_length: int,
    excluded_folders: Sequence[str],
    listed_root: bool,
) -> DataFrame:
    path = col("folder_path")
    names = paths.relative_folder_names(path, root_length)
    candidates = folders.filter(
        ~arrays_overlap(names, lit(list(excluded_folders)).cast("array<string>"))
    ).select(
        path, path.substr(1, root_length).alias("root"), size(names).alias("depth")
    )
    root_depths = candidates.groupBy("root").agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom")
    )
    if listed_root:
        root_depths = root_depths.filter("top = 0")
    # Safe to broadcast: there is a single root, or one per four-digit year.
    selected_folders = candidates.join(broadcast(root_depths), "root").filter(
        "depth > 0 OR bottom = 0"
    )
    return selected_folders.select("folder_path", "depth")


def with_item_counts(folders: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``items``, the number of items of any class in each folder, excluding its subfolders."""
    counts = items.groupBy("folder_path").agg(count("*").alias("items"))
    return folders.join(counts, "folder_path", "left").fillna({"items": 0})


def build_folder_inventory(
    folders: DataFrame, items: DataFrame, settings: Settings
) -> DataFrame:
    """Return each listed folder with its subfolder count and its direct and subtree item counts.

    Items are counted per path, then rolled up to the path itself and all its ancestors, so items in
    unlisted folders still count toward their listed ancestors.
    """
    is_mail = col("item_class") == settings.mail_class
    counts = items.groupBy("folder_path").agg(
        count("*").alias("items"),
        count_if(is_mail).alias("mail"),
        F.max("filed_at").alias("filed_at"),
    )
    path = col("folder_path")
    ancestor_rows = counts.unionByName(
        folders.withColumn("listed", lit(True)), allowMissingColumns=True
    ).select("*", explode(paths.self_and_ancestors(path)).alias("ancestor"))
    totals = ancestor_rows.groupBy("ancestor").agg(
        expr("count_if(listed AND folder_path != ancestor) AS subfolders"),
        expr(
            "coalesce(sum(items) FILTER (WHERE folder_path = ancestor), 0) AS own_items"
        ),
        expr("coalesce(sum(items), 0) AS subtree_items"),
        expr("coalesce(sum(mail), 0) AS subtree_mail"),
        expr("max(filed_at) AS last_filed_at"),
        expr("bool_or(listed AND folder_path = ancestor) AS is_listed"),
    )
    return (
        totals.filter("is_listed")
        .drop("is_listed")
        .withColumnRenamed("ancestor", "folder_path")
    )
