"""Read a feed from CSV statement files.

The household ID is resolved in one of three ways:

* the file is under a partition directory named ``household_id=<number>``;
* the file is *consolidated*: it covers many households, with an extra first column ``household_id``;
* otherwise all files belong to the default household, ID 0.

Spark's CSV reader cannot both split a file and parse quoted line breaks, and an unclosed quote
makes it consume the rest of the file. Files are therefore read as text lines. An initial scan finds
each file's header and flags the file as ``tangled`` if any line is not a complete record. Only
the lines of flagged files are shuffled to reassemble multiline records.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    bool_and,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.functions.csv_text import (
    parse_record,
    index_of,
    is_complete_record,
    has_unclosed_quote,
)
from tallyhouse.operators.frames import with_columns_no_pushdown
from tallyhouse.operators.joins import (
    semi_join_filter,
    broadcast_if_small,
    skew_safe_join,
)
from tallyhouse.sources.csv_files import CsvFiles, household_id_from_path
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.scratch import materialize


def read_statements(
    spark: SparkSession, feed: Feed, path: str, *, consolidated: bool = False
) -> DataFrame:
    """Read a feed's records as raw strings, adding ``household_id``, ``file`` and ``reason``.

    ``reason`` is null unless the record is invalid: ``missing_field`` if its file's header lacks
    a required column, ``broken_quotes``, ``overlong_record`` or ``bad_household``. An unclosed
    quote invalidates only its own line. Header rows are skipped at any position, so files may
    be concatenated.
    """
    text = CsvFiles(spark, path).read("text", lineSep="\n")
    lines = text.withColumn("block", col("_metadata.file_block_start"))
    household_fields = ("household_id",) if consolidated else ()
    fields = household_fields + feed.fields
    files = materialize(_inspect_files(lines, feed))
    file_count, multiline_file_count = files.agg(
        count("*"), count_if("tangled")
    ).first()
    records = lines.select("file", "value", lit(False).alias("broken"))
    if multiline_file_count:
        multiline_files = broadcast_if_small(
            files.filter("tangled").select("file"), multiline_file_count
        )
        reassembled = _reassemble_multiline_records(
            semi_join_filter(multiline_files, "file")(lines)
        )
        records = skew_safe_join(
            records, multiline_files, ["file"], "anti"
        ).unionByName(reassembled)

    if feed.titles:
        headers = broadcast_if_small(
            _parse_headers(files, feed, household_fields), file_count
        )
        parsed = _with_cells(skew_safe_join(records, headers, ["file"], "left"))
        date_cell = _get_cell(fields.index(feed.date_field))
        parsed = parsed.filter(~date_cell.eqNullSafe(feed.title_of(feed.date_field)))
    else:
        positional_layout = {
            "indexes": lit(list(range(len(fields)))),
            "width": lit(len(fields)),
        }
        parsed = _with_cells(records.withColumns(positional_layout))

    values = {name: _get_cell(index) for index, name in enumerate(fields)}
    household_id = (
        values["household_id"].try_cast("long")
        if household_fields
        else household_id_from_path("file")
    )
    reason = (
        when(isnull("indexes"), "missing_field")
        .when(col("broken"), "broken_quotes")
        .when(size("cells") > col("width"), "overlong_record")
        .when(isnull("household_id"), "bad_household")
    )
    return parsed.withColumns({**values, "household_id": household_id}).select(
        "household_id", "file", *feed.fields, reason.alias("reason")
    )


def _with_line_position(lines: DataFrame) -> DataFrame:
    """Add a ``place`` sort key that increases monotonically within each file."""
    return lines.withColumn("place", struct("block", monotonically_increasing_id()))


def _inspect_files(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per ``file`` with a ``header`` or an incomplete record line (``tangled``)."""
    line = col("value")
    is_header = (
        line.contains(feed.title_of(feed.date_field)) if feed.titles else lit(False)
    )
    return (
        _with_line_position(lines.filter(is_header | ~is_complete_record(line)))
        .groupBy("file")
        .agg(
            min_by(line, when(is_header, col("place"))).alias("header"),
            bool_or(~is_complete_record(line)).alias("tangled"),
        )
    )


def _reassemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble lines into records, flagging lines that belong to no record as ``broken``.

    In a well-formed file, lines with an odd number of quotes alternately start and end a multiline
    record. If the span between two such lines is not a valid record, its lines stay separate.
    """
    line = col("value")
    quote_parity = (octet_length(line) - octet_length(replace(line, lit('"')))) % 2
    positioned = materialize(
        _with_line_position(lines).withColumn("turns", quote_parity)
    )
    running_toggles = F.sum("turns").over(Window.partitionBy("file").orderBy("block"))
    blocks = positioned.groupBy("file", "block").agg(F.sum("turns").alias("turns"))
    blocks = blocks.select(
        "file", "block", (running_toggles - col("turns")).alias("earlier")
    )
    toggles_in_block = F.sum("turns").over(
        Window.partitionBy("file", "block").orderBy("place")
    )
    line_states = positioned.join(blocks, ["file", "block"])
    line_states = line_states.withColumn("after", col("earlier") + toggles_in_block)

    starts_in_quotes = (col("after") - col("turns")) % 2 == 1
    ends_in_quotes = col("after") % 2 == 1
    requoted = when(starts_in_quotes, concat(lit('"'), line)).otherwise(line)
    is_valid_fragment = when(ends_in_quotes, has_unclosed_quote(requoted)).otherwise(
        is_complete_record(requoted)
    )
    span_window = Window.partitionBy("file", "stretch")
    is_valid_span = bool_and(is_valid_fragment).over(span_window) & (
        F.sum("turns").over(span_window) == 2
    )
    reassembled = (
        line_states.filter(starts_in_quotes | ends_in_quotes)
        .withColumn("stretch", ceil(col("after") / 2))
        .withColumn("alone_at", when(~is_valid_span, col("place")))
        .groupBy("file", "stretch", "alone_at")
        .agg(sort_array(collect_list(struct("place", "value"))).alias("parts"))
        .select("file", array_join("parts.value", "\n").alias("value"))
    )
    single_lines = line_states.filter(~starts_in_quotes & ~ends_in_quotes).select(
        "file", "value"
    )
    return single_lines.unionByName(reassembled).withColumn(
        "broken", ~is_complete_record(line)
    )


def _with_cells(records: DataFrame) -> DataFrame:
    """Drop empty records and parse the rest into ``cells``, splitting malformed ones on commas."""
    record = _strip_carriage_return(col("value"))
    fallback_cells = split(record, lit(","), col("width"))
    cells = when(col("broken"), fallback_cells).otherwise(parse_record(record))
    return with_columns_no_pushdown(
        records.filter(~col("value").isin("", "\r")), cells=cells
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _get_cell(field_index: int) -> Column:
    return nullif(get("cells", col("indexes")[field_index]), lit(""))


def _parse_headers(
    files: DataFrame, feed: Feed, household_fields: tuple[str, ...]
) -> DataFrame:
    """Return the column count (``width``) and field ``indexes`` per ``file`` with a valid header.

    Columns are resolved by name from each file's own header. Resolving them by position would
    silently swap debits and credits if a bank reordered them.
    """
    required_titles = lit([*household_fields, *map(feed.title_of, feed.roles.values())])
    indexes = transform(
        lit([*household_fields, *feed.titles]), lambda title: index_of("names", title)
    )
    return (
        with_columns_no_pushdown(
            files, names=parse_record(_strip_carriage_return(col("header")))
        )
        .filter(size(array_except(required_titles, "names")) == 0)
        .select("file", size("names").alias("width"), indexes.alias("indexes"))
    )
