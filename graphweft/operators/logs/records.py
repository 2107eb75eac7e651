"""Reassembly of log lines into records.

A record is a header line and the lines up to the next header or the end of the file. Lines before
a file's first header form an orphan record with `record_no` 0.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, count_if, explode, expr

from graphweft.functions.log_lines import (
    HEADER_PATTERN,
    HEADER_FIELDS,
    NUM_HEADER_PARTS,
    split_header,
    is_header,
    parse_log_timestamp,
)
from graphweft.functions.sql_text import quoted
from graphweft.plans.frames import aggregate

# Numbered lines are partitioned into blocks of 2^14 so that a large file is distributed across many tasks.
BLOCK_BITS = 14

_BLOCK_KEY = ["file_name", "block"]
_LINE_STRUCT = "struct(position AS line_no, line)"


def assign_blocks(numbered_lines: DataFrame) -> DataFrame:
    """Convert (file_name, line_no, line) rows to the schema returned by `sources.text.read_lines`."""
    return numbered_lines.selectExpr(
        "file_name",
        f"shiftright(line_no, {BLOCK_BITS}) AS block",
        "line_no AS position",
        "line",
    )


def assemble_records(
    lines: DataFrame, header_pattern: str = HEADER_PATTERN
) -> DataFrame:
    """Group (file_name, block, position, line) rows into (file_name, record_no, lines).

    The `lines` column is the record's ordered array of (line_no, line). The text is shuffled once,
    by block. A file-level window over just one row per block then numbers the records and appends
    each block's leading lines to the record they continue.
    """
    running_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Filter null keys up front so that both consumers of this shuffle have the same plan and reuse the exchange.
    indexed_lines = lines.where(
        "file_name IS NOT NULL AND block IS NOT NULL"
    ).withColumn(
        "piece", count_if(is_header(pattern=header_pattern)).over(running_window)
    )
    fragments = aggregate(
        indexed_lines,
        [*_BLOCK_KEY, "piece"],
        f"sort_array(collect_list({_LINE_STRUCT})) AS lines",
    )
    return (
        fragments.join(_block_boundaries(indexed_lines), _BLOCK_KEY)
        .where("piece > 0 OR opens_file")
        .selectExpr(
            "file_name",
            "headers_before + piece AS record_no",
            "if(piece = n_headers, concat(lines, overflow), lines) AS lines",
        )
    )


def parse_records(
    records: DataFrame, separator: str = "\n", keep_pipes: bool = True
) -> DataFrame:
    """Add the header fields, `message` and `status` to assembled records.

    The message is the header's last field and all continuation lines, joined by `separator`. If
    `keep_pipes` is false, that field is truncated at its first pipe. `orphan` records and `malformed`
    records (too few header fields) have null fields and keep their full text as the message.
    """
    status_expr = (
        "CASE WHEN record_no = 0 THEN 'orphan' "
        f"WHEN size(pieces) < {NUM_HEADER_PARTS} THEN 'malformed' ELSE 'ok' END AS status"
    )
    first_line_expr = (
        f"if(status = 'ok', pieces[{NUM_HEADER_PARTS - 1}], lines[0].line)"
    )
    return (
        records.withColumn("pieces", split_header("lines[0].line", keep_pipes))
        .selectExpr("*", status_expr)
        .selectExpr(
            *records.columns,
            *(
                f"if(status = 'ok', pieces[{i}], NULL) AS {name}"
                for i, name in enumerate(HEADER_FIELDS)
            ),
            f"concat_ws({quoted(separator)}, {first_line_expr}, slice(lines.line, 2, size(lines))) AS message",
            "status",
        )
    )


def build_record_table(records: DataFrame) -> DataFrame:
    """Convert assembled records to rows with a parsed timestamp and the full message."""
    return (
        parse_records(records)
        .withColumn("ts", parse_log_timestamp("date", "time"))
        .selectExpr(
            "file_name",
            "lines[0].line_no AS first_line_no",
            "ts",
            "level",
            "thread",
            "label",
            "message",
            "BIGINT(size(lines)) AS n_lines",
            "status",
        )
    )


def search_records(records: DataFrame, search_text: str) -> DataFrame:
    """Return the full text of the assembled records in which any line contains `search_text`."""
    match_count_expr = (
        f"size(filter(lines.line, line -> contains(line, {quoted(search_text)})))"
    )
    return records.selectExpr(
        "file_name",
        "lines[0].line_no AS first_line_no",
        "BIGINT(size(lines)) AS n_lines",
        f"BIGINT({match_count_expr}) AS n_matching",
        r"array_join(lines.line, '\n') AS record_text",
    ).where("n_matching > 0")


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse `line` into ts, level, thread, label and message, dropping lines with too few fields.

    Reports that need only the first line of each message use this to avoid shuffling raw text.
    """
    # The explode blocks predicate pushdown, which would otherwise repeat the split in each downstream filter.
    split_lines = lines.select("*", explode(array(split_header())).alias("pieces"))
    return (
        split_lines.where(f"size(pieces) = {NUM_HEADER_PARTS}")
        .withColumn("ts", parse_log_timestamp("get(pieces, 0)", "get(pieces, 1)"))
        .selectExpr(
            *(name for name in lines.columns if name != "line"),
            "ts",
            *(
                f"get(pieces, {HEADER_FIELDS.index(name)}) AS {name}"
                for name in HEADER_FIELDS[2:]
            ),
            f"get(pieces, {NUM_HEADER_PARTS - 1}) AS message",
        )
    )


def _block_boundaries(indexed_lines: DataFrame) -> DataFrame:
    """Return one row per block in which a record starts, with its last record's lines from later blocks."""
    blocks = aggregate(
        indexed_lines,
        _BLOCK_KEY,
        "max(piece) AS n_headers",
        f"collect_list(if(piece = 0, {_LINE_STRUCT}, NULL)) AS leading",
    )
    file_window = "OVER (PARTITION BY file_name ORDER BY block)"
    with_overflow = blocks.selectExpr(
        *_BLOCK_KEY,
        "n_headers",
        f"row_number() {file_window} = 1 AS opens_file",
        f"sum(n_headers) {file_window} - n_headers AS headers_before",
        f"lead(leading) {file_window} AS overflow",
    )
    rekeyed = with_overflow.withColumn(
        "block",
        expr(f"max(if(n_headers > 0 OR opens_file, block, NULL)) {file_window}"),
    )
    return aggregate(
        rekeyed,
        _BLOCK_KEY,
        "max(n_headers) AS n_headers",
        "any(opens_file) AS opens_file",
        "min(headers_before) AS headers_before",
        "sort_array(flatten(collect_list(overflow))) AS overflow",
    )
