"""Parse CSV files into records and fields so that malformed records neither pass as valid nor fail the load.

Spark's CSV reader silently closes a quote left open by a truncated file, and fails on records with too many fields.
In this parser, a quote opens only at the start of a field, and records end at CRLF, LF or EOF.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    first,
    lag,
    last,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring,
    when,
)

from mailtally.operators.lookups import SkewedJoin
from mailtally.operators.materialize import save
from mailtally.sources.files import (
    FILE_NAME_PREFIX,
    parse_file_name_label,
    source_file_name,
)
from mailtally.workspace import new_workspace

_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_PLAIN_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+{_PLAIN_TEXT_PATTERN}'
_RECORD_PATTERN = rf"(?!\r?\n|\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'


def read_records(
    spark: SparkSession, path: str, max_wholetext_bytes: int = 32 * 2**20
) -> DataFrame:
    """Read each raw ``record`` after the header, with its ``file_name`` and partition columns.

    Blank lines are skipped. Files of up to ``max_wholetext_bytes`` are parsed in memory. Larger files are read
    line by line, which yields the same records at the cost of two shuffles and a materialized copy.
    """
    files, lines = (
        spark.read.text(path, wholetext=wholetext, lineSep="\n")
        for wholetext in (True, False)
    )
    small_files = files.filter(
        files.metadataColumn("_metadata").file_size <= max_wholetext_bytes
    )
    large_file_lines = lines.filter(
        lines.metadataColumn("_metadata").file_size > max_wholetext_bytes
    )
    records = _split_files_into_records(small_files)
    return (
        records
        if large_file_lines.isEmpty()
        else records.unionByName(_join_lines_into_records(large_file_lines))
    )


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)


def unquote_field(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled ones. Fields not quoted at both ends are returned unchanged."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner_text = substring(field, lit(2), length(field) - 2)
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(field)


def _split_files_into_records(files: DataFrame) -> DataFrame:
    text = col("value")
    records = posexplode_outer(regexp_extract_all(text, lit(_RECORD_PATTERN), 1)).alias(
        "number", "record"
    )
    file_metadata = {
        "file_name": parse_file_name_label(text, source_file_name(files)),
        "leading": _count_header_records(text),
    }
    numbered_records = files.withColumns(file_metadata).select(
        *files.drop("value").columns, *file_metadata, records
    )
    return numbered_records.filter("number >= leading").drop("number", "leading")


def _join_lines_into_records(lines: DataFrame) -> DataFrame:
    """Reassemble lines into records by tracking the quote state across lines and file blocks.

    Whether a line ends inside quotes depends on whether it starts inside them, so each line is parsed for both
    start states. A line either resets the state to a fixed value, preserves it or toggles it, so the state after
    any line is the last reset value with all later toggles applied. The same holds for entire blocks: tasks parse
    their blocks for both start states, and one summary row per block resolves the actual start state.
    """
    line = col("value")
    partition_columns = lines.drop("value").columns
    parsed_lines = _parse_lines_speculatively(lines)
    start_states = save(_resolve_block_start_states(parsed_lines))

    def select_by_start_state(prefix: str) -> Column:
        return when(col("begins_inside") == 1, col(f"{prefix}_1")).otherwise(
            col(f"{prefix}_0")
        )

    # The reader strips line feeds, so only the file size shows whether the last line had one.
    is_unterminated = col("bytes_before") + col("bytes") == col("file_size") + 1
    content = (
        when(is_unterminated, line)
        .when(select_by_start_state("inside") == 0, regexp_replace(line, r"\r\z", ""))
        .otherwise(concat(line, lit("\n")))
    )
    # A lone CR looks like a blank line, but counts as a record if no line feed follows.
    is_lone_cr_record = (
        is_unterminated & (line == "\r") & (select_by_start_state("inside") == 0)
    )
    record_number = (
        col("records_before")
        + select_by_start_state("records")
        + is_lone_cr_record.cast("int")
    )
    record_text = array_join(
        sort_array(collect_list(struct("block.start", "place", line)))["value"], ""
    )
    return (
        SkewedJoin(parsed_lines.drop("file_name"), "block", ["place"])
        .join(start_states.frame, start_states.bytes)
        .withColumns({"value": content, "number": record_number})
        .filter("number > leading AND value != ''")
        .groupBy("block.path", "number", "file_name", *partition_columns)
        .agg(record_text.alias("record"))
        .select(*partition_columns, "file_name", "record")
    )


def _parse_lines_speculatively(lines: DataFrame) -> DataFrame:
    """Annotate each line with its ``block``, its ending quote state and the block's running byte and record counts.

    Columns suffixed ``_0`` assume the block starts outside quotes, and those suffixed ``_1`` assume it starts inside.
    The result is materialized because a second scan might split the files into different blocks.
    """
    line = col("value")
    metadata = lines.metadataColumn("_metadata")
    from_outside, from_inside = (
        concat(lit(prefix), line).rlike(_UNCLOSED_QUOTE_PATTERN).cast("int")
        for prefix in ("", '"')
    )
    block_window = Window.partitionBy("block").orderBy("place")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    starts_record = [
        (lag(f"inside_{n}", 1, n).over(block_window) == 0) & ~line.isin("", "\r")
        for n in (0, 1)
    ]
    parsed_lines = (
        lines.select(
            "*",
            struct(
                metadata.file_path.alias("path"),
                metadata.file_block_start.alias("start"),
            ).alias("block"),
            metadata.file_size.alias("file_size"),
            source_file_name(lines).alias("file_name"),
            monotonically_increasing_id().alias("place"),
            from_outside.alias("from_outside"),
            from_inside.alias("from_inside"),
        )
        .withColumn("bytes", F.sum(octet_length(line) + 1).over(running_window))
        .transform(_with_quote_states, running_window)
        .withColumns({f"records_{n}": starts_record[n] for n in (0, 1)})
        .withColumns(
            {
                f"records_{n}": count_if(f"records_{n}").over(running_window)
                for n in (0, 1)
            }
        )
    )
    workspace_dir = new_workspace(lines.sparkSession, "csv-lines")
    parsed_lines.write.parquet(workspace_dir)
    return lines.sparkSession.read.schema(parsed_lines.schema).parquet(workspace_dir)


def _resolve_block_start_states(lines: DataFrame) -> DataFrame:
    """Return each block's starting quote state, byte and record offsets, file name and header record count."""
    line = col("value")
    block_summaries = lines.groupBy("block").agg(
        max_by("inside_0", "place").alias("from_outside"),
        max_by("inside_1", "place").alias("from_inside"),
        *(F.max(name).alias(name) for name in ("bytes", "records_0", "records_1")),
    )
    first_lines = lines.filter(col("bytes") == octet_length(line) + 1).select(
        "block",
        parse_file_name_label(line, col("file_name")).alias("file_name"),
        _count_header_records(line).alias("leading"),
    )
    file_window = Window.partitionBy("block.path").orderBy("block.start")
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _with_quote_states(block_summaries.join(first_lines, "block"), running_window)
        .withColumn("begins_inside", lag("inside_0", 1, 0).over(file_window))
        .withColumn("records", expr("if(begins_inside = 1, records_1, records_0)"))
        .select(
            "block",
            "begins_inside",
            *(
                (F.sum(name).over(running_window) - col(name)).alias(f"{name}_before")
                for name in ("bytes", "records")
            ),
            *(
                first(name).over(running_window).alias(name)
                for name in ("file_name", "leading")
            ),
        )
    )


def _with_quote_states(rows: DataFrame, so_far: WindowSpec) -> DataFrame:
    """Add the running quote states ``inside_0`` and ``inside_1``, one for each possible start state.

    The ``from_outside`` and ``from_inside`` transitions are composed over the cumulative window ``so_far``.
    """
    last_reset = last(
        expr("if(from_outside = from_inside, from_outside + flips, NULL)"), True
    ).over(so_far)
    return (
        rows.withColumn(
            "flips", expr("count_if(from_outside > from_inside)").over(so_far)
        )
        .withColumns(
            {
                f"inside_{n}": (coalesce(last_reset, lit(n)) + col("flips")) % 2
                for n in (0, 1)
            }
        )
        .drop("flips", "from_outside", "from_inside")
    )


def _count_header_records(start_of_file: Column) -> Column:
    """Count the records that precede the data: the header, plus the file name label if present."""
    return 1 + start_of_file.startswith(FILE_NAME_PREFIX).cast("int")
