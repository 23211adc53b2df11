"""Validate and parse incoming CSV files whose headers vary from file to file.

The input, ``lines``, is a DataFrame of ``file_name``, ``line_no`` (1-based) and ``line_text``. Each
line is joined to its file's header and parsed independently, so a large file is distributed across
many tasks and a malformed line cannot corrupt the next one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.csv_text import is_blank, is_well_quoted, split_fields, unquote
from claimloom.functions.literals import map_lookup
from claimloom.operators.salting import salted_lookup_join
from claimloom.schemas import HEADER_ALIASES, REQUIRED_COLUMNS


def dataset_from_file_name(file_name: Column | str = "file_name") -> Column:
    """Return the dataset name, which is the file name up to the first underscore."""
    return F.substring_index(file_name, "_", 1)


def parse_header_fields(lines: DataFrame) -> DataFrame:
    """Return each header field with its normalized ``column_name`` and whether that collides with another field's."""
    # With a non-outer explode, Spark infers a filter on the names and then parses every line to evaluate it.
    fields = _parse_headers(lines).select(
        "*", F.posexplode_outer("names").alias("position", "column_name")
    )
    return fields.select(
        "file_name",
        (F.col("position") + 1).alias("field_no"),
        F.get("raw_names", "position").alias("raw_name"),
        "column_name",
        (
            F.size("names") - F.size(F.array_remove("names", F.col("column_name"))) > 1
        ).alias("collides"),
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Return each file's ``status``, missing required columns and data line count."""
    line_counts = lines.groupBy("file_name").agg(
        F.count_if(F.col("line_no") > 1).alias("n_lines")
    )
    extra_columns = F.filter(
        "names", lambda name: ~F.array_contains(_required_columns(), name)
    )
    return line_counts.join(_parse_headers(lines), "file_name", "left").select(
        "file_name",
        dataset_from_file_name().alias("dataset"),
        _file_status().alias("status"),
        F.array_join(_missing_columns(), ",").alias("missing_columns"),
        F.when(_required_columns().isNotNull(), F.array_size(extra_columns)).alias(
            "n_extra"
        ),
        "n_lines",
    )


def faulty_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed data lines that a permissive load would drop, pad or truncate, each with its ``reason``."""
    line_text = F.col("line_text")
    field_count_diff = F.size(split_fields(line_text)) - F.col("n_fields")
    reason = (
        F.when(F.col("header").isNull(), "no_header")
        .when(is_blank(line_text), "blank")
        .when(line_text == F.col("header"), "repeated_header")
        .when(~is_well_quoted(line_text), "bad_quotes")
        .otherwise(
            map_lookup(
                {-1: "too_few_fields", 1: "too_many_fields"},
                F.signum(field_count_diff).cast("int"),
            )
        )
    )
    headers = _parse_headers(lines).select(
        "file_name", "header", F.size("names").alias("n_fields")
    )
    validated_lines = _join_data_lines(lines, headers).withColumn("reason", reason)
    return validated_lines.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line_text"
    )


def parse_dataset(lines: DataFrame, dataset: str) -> DataFrame:
    """Parse records from the dataset's valid files, resolving required columns against each file's own header.

    Blank lines, repeated headers and lines with invalid quoting are skipped. Empty and missing fields are null.
    """
    return _parse_records(lines, dataset).drop("line_no", "fits_header")


def parse_valid_records(lines: DataFrame, dataset: str) -> DataFrame:
    """Return the records of :func:`parse_dataset` not reported by :func:`faulty_lines`, with their ``line_no``."""
    return _parse_records(lines, dataset).where("fits_header").drop("fits_header")


def _parse_records(lines: DataFrame, dataset: str) -> DataFrame:
    required_cols = REQUIRED_COLUMNS[dataset]
    positions = F.array(
        *[F.array_position("names", name).cast("int") for name in required_cols]
    )
    valid_headers = _parse_headers(lines).where(
        (dataset_from_file_name() == dataset) & (_file_status() == "ok")
    )
    layouts = valid_headers.select(
        "file_name",
        "header",
        positions.alias("positions"),
        F.size("names").alias("n_fields"),
    )

    line_text = F.col("line_text")
    records = _join_data_lines(lines, layouts).where(
        (line_text != F.col("header"))
        & ~is_blank(line_text)
        & is_well_quoted(line_text)
    )
    values = F.transform(
        "positions", lambda position: unquote(F.try_element_at("fields", position))
    )
    parsed = records.withColumn("fields", split_fields(line_text)).withColumn(
        "values", values
    )
    output_cols = [
        F.nullif(F.col("values")[index], F.lit("")).alias(name)
        for index, name in enumerate(required_cols)
    ]
    return parsed.select(
        "file_name",
        "line_no",
        (F.size("fields") == F.col("n_fields")).alias("fits_header"),
        *output_cols
    )


def _join_data_lines(lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    return salted_lookup_join(
        lines.where(F.col("line_no") > 1),
        file_metadata,
        ["file_name"],
        spread_by=["line_no"],
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each parseable header with its text, ``raw_names`` and normalized ``names``."""
    line_text = F.col("line_text")
    header_lines = lines.where(
        (F.col("line_no") == 1) & ~is_blank(line_text) & is_well_quoted(line_text)
    )
    headers = header_lines.select(
        "file_name",
        line_text.alias("header"),
        F.transform(split_fields(line_text), unquote).alias("raw_names"),
    )
    return headers.withColumn("names", F.transform("raw_names", _normalize_column_name))


def _normalize_column_name(raw_name: Column) -> Column:
    normalized = F.replace(F.lower(raw_name), F.lit(" "), F.lit("_"))
    return F.coalesce(map_lookup(HEADER_ALIASES, normalized), normalized)


def _required_columns() -> Column:
    return map_lookup(
        {dataset: sorted(names) for dataset, names in REQUIRED_COLUMNS.items()},
        dataset_from_file_name(),
    )


def _missing_columns() -> Column:
    return F.array_except(_required_columns(), "names")


def _file_status() -> Column:
    return (
        F.when(_required_columns().isNull(), "unknown_dataset")
        .when(F.col("names").isNull(), "no_header")
        .when(F.size(F.array_distinct("names")) < F.size("names"), "collision")
        .when(F.size(_missing_columns()) > 0, "missing_columns")
        .otherwise("ok")
    )
