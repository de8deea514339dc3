"""Parsers for the raw text feeds: tab-separated, with no header, quoting or escaping.

Each parser takes a batch or streaming DataFrame of lines (`raw_line`, plus a monotonically
increasing `line_id`). It preserves every row and adds a `status` column and the typed fields,
which are null unless the status is 'ok'.
"""

from collections.abc import Mapping
from dataclasses import astuple, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    get,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from thawline.functions.text import clean_title, parse_digits, trim_whitespace

OK = "ok"
SHORT = "short"
BAD_NUMBER = "bad_number"


@dataclass(frozen=True)
class RevisionLayout:
    """Zero-based field positions in a revision log line. `rev_id` and `rev_ts` are parsed only if set."""

    doc_id: int = 1
    user_id: int = 3
    user_name: int = 4
    rev_id: int | None = None
    rev_ts: int | None = None

    def __post_init__(self) -> None:
        if min(self.positions) < 0 or len(set(self.positions)) < len(self.positions):
            raise ValueError(
                f"field positions must be distinct and not negative: {self}"
            )

    @property
    def positions(self) -> list[int]:
        """The positions of the fields to parse."""
        return [position for position in astuple(self) if position is not None]


KEYED_LAYOUT = RevisionLayout(rev_id=0)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line. `line_id` sorts by file path, then by position in the file."""
    lines = spark.read.schema("raw_line string").text(path, lineSep="\n")
    line_id = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("sequence"),
    )
    return lines.select(line_id.alias("line_id"), "_metadata.file_name", "raw_line")


def read_name_list(
    spark: SparkSession, path: str, *, keep_blank: bool = False
) -> DataFrame:
    """Read one `user_name` per line, trimmed and deduplicated. Blank names are dropped unless `keep_blank` is set."""
    names = read_lines(spark, path).select(
        trim_whitespace("raw_line").alias("user_name")
    )
    return (names if keep_blank else names.filter(col("user_name") != "")).distinct()


def parse_revisions(
    lines: DataFrame, layout: RevisionLayout = RevisionLayout()
) -> DataFrame:
    """Parse `doc_id`, `user_id`, `user_name` and, if the layout includes them, `rev_id` and `rev_ts` (in UTC)."""
    id_positions = {
        "rev_id": layout.rev_id,
        "doc_id": layout.doc_id,
        "user_id": layout.user_id,
    }
    numbers = {
        name: parse_digits(_get_field(pos))
        for name, pos in id_positions.items()
        if pos is not None
    }
    if layout.rev_ts is not None:
        numbers["rev_ts"] = _get_field(layout.rev_ts).try_cast("timestamp_ntz")
    texts = {"user_name": nullif(_get_field(layout.user_name), lit(""))}
    return _parse(
        lines,
        _strip_carriage_return(),
        min_fields=max(layout.positions) + 1,
        numbers=numbers,
        texts=texts,
    )


def parse_term_counts(
    lines: DataFrame, *, key: str = "doc_id", allow_zero: bool = True
) -> DataFrame:
    """Parse the `key` column (a doc or concept id), `term_id` and the count `n`."""
    count = parse_digits(_get_field(2))
    numbers = {
        key: parse_digits(_get_field(0)),
        "term_id": parse_digits(_get_field(1)),
        "n": count if allow_zero else nullif(count, lit(0)),
    }
    return _parse(
        lines, _strip_carriage_return(), min_fields=3, numbers=numbers, texts={}
    )


def parse_concept_map(lines: DataFrame) -> DataFrame:
    """Parse `concept_id` and `doc_id`."""
    numbers = {
        "concept_id": parse_digits(_get_field(0)),
        "doc_id": parse_digits(_get_field(1)),
    }
    return _parse(
        lines, _strip_carriage_return(), min_fields=2, numbers=numbers, texts={}
    )


def parse_articles(lines: DataFrame, *, with_namespace: bool = True) -> DataFrame:
    """Parse `doc_id`, the cleaned `title` and optionally `ns`. Tabs within a title are replaced with commas."""
    numbers = {"doc_id": parse_digits(_get_field(0))}
    if with_namespace:
        numbers["ns"] = parse_digits(_get_field(1), max_digits=9).cast("int")
    title = clean_title(array_join(F.slice("_fields", 3, size("_fields")), ","))
    return _parse(
        lines,
        trim_whitespace("raw_line"),
        min_fields=3,
        numbers=numbers,
        texts={"title": title},
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the typed fields and `line_id` of the successfully parsed lines."""
    return parsed_df.filter(col("status") == OK).drop("status", "file_name", "raw_line")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return malformed lines with their source, raw text and rejection reason, for quarantine."""
    invalid_df = parsed_df.filter(col("status") != OK)
    return invalid_df.select(
        "line_id", "file_name", "raw_line", col("status").alias("reason")
    )


def get_latest_valid_records(parsed_df: DataFrame, key: str) -> DataFrame:
    """Return the typed fields of the latest valid record (highest `line_id`) for each key."""
    valid_df = get_valid_records(parsed_df)
    value_cols = [name for name in valid_df.columns if name not in (key, "line_id")]
    return (
        valid_df.groupBy(key)
        .agg(max_by(struct(*value_cols), "line_id").alias("last"))
        .select(key, "last.*")
    )


def _strip_carriage_return() -> Column:
    return regexp_replace("raw_line", r"\r\z", "")


def _get_field(position: int) -> Column:
    return get("_fields", position)


def _parse(
    lines: DataFrame,
    line_text: Column,
    *,
    min_fields: int,
    numbers: Mapping[str, Column],
    texts: Mapping[str, Column],
) -> DataFrame:
    field_exprs = {**numbers, **texts}
    typed_df = lines.withColumn("_fields", split(line_text, "\t")).withColumns(
        field_exprs
    )
    status = (
        when(size("_fields") < min_fields, SHORT)
        .when(reduce(or_, (isnull(name) for name in numbers)), BAD_NUMBER)
        .otherwise(OK)
    )
    output_cols = [
        when(col("status") == OK, col(name)).alias(name) for name in field_exprs
    ]
    return typed_df.withColumn("status", status).select(
        *lines.columns, "status", *output_cols
    )
