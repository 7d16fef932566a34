"""Cast input rows to their declared types and detect constraint violations.

The input is either a raw export, in which every field is a string and an empty string means null, or a typed DataFrame,
whose strings are kept as is. A row is rejected for the first of these reasons that applies:

- `unreadable`: a field cannot be parsed as its type, or the record has the wrong number of fields;
- `missing`: a required field is null;
- `duplicate`: an earlier row that is neither unreadable nor missing has the same key or unique value.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    size,
    struct,
    when,
)

from ordermill.functions.parsing import (
    cast_lossless,
    split_csv_record,
    parse_text,
    unquote,
)
from ordermill.operators.frames import prepend_literals, repeated_keys, union_by_name
from ordermill.schema import BROKEN_RECORD, ORDERS, ROW_NO, TEXT, Table
from ordermill.sources.scratch import materialise

REJECTION_REASONS = ("unreadable", "missing", "duplicate")


class MissingColumnsError(ValueError):
    """Raised when a required column is missing from the input schema."""


def _cast_columns(raw_df: DataFrame, table: Table) -> dict[str, Column]:
    """Build a cast expression per column of `table`. Unparseable values become null; absent columns use the default."""
    source_types = {
        column.name: column.dataType
        for column in raw_df.schema
        if column.name in table.columns
    }
    if missing := [name for name in table.required_columns if name not in source_types]:
        raise MissingColumnsError(
            f"The delivery for {table.name} lacks the required columns {', '.join(missing)}."
        )
    is_export = set(source_types.values()) == {TEXT}
    exprs = {}
    for column in table.schema:
        name, target_type, source_type = (
            column.name,
            column.dataType,
            source_types.get(column.name),
        )
        if source_type is None:
            exprs[name] = lit(table.defaults.get(name)).cast(target_type)
        elif source_type == target_type and not is_export:
            exprs[name] = col(name)
        elif source_type == TEXT:
            exprs[name] = parse_text(col(name), target_type)
        else:
            exprs[name] = cast_lossless(col(name), source_type, target_type)
    return exprs


def _parse_raw_rows(
    raw_df: DataFrame, table: Table, *passthrough_columns: Column | str
) -> DataFrame:
    """Select `passthrough_columns`, the typed columns and `delivered`, a struct of the raw values."""
    raw_columns = set(raw_df.columns)
    raw_fields = (
        col(name) if name in raw_columns else lit(None).cast(TEXT).alias(name)
        for name in table.columns
    )
    return raw_df.select(
        *passthrough_columns,
        *(expr.alias(name) for name, expr in _cast_columns(raw_df, table).items()),
        struct(*raw_fields).alias("delivered"),
    )


def _unparseable_columns(table: Table) -> list[Column]:
    """For each column from `_parse_raw_rows`, return its name if a non-empty raw value parsed to null, else null."""
    return [
        when(isnull(name) & (col(f"delivered.{name}").cast(TEXT) != ""), name)
        for name in table.columns
    ]


def _first_row_error(table: Table, is_malformed: Column) -> dict[str, Column]:
    """Build `reason` and `column_name` for the output of `_parse_raw_rows`, using row-level checks only."""
    unparseable = coalesce(*_unparseable_columns(table))
    missing = coalesce(*(when(isnull(name), name) for name in table.required_columns))
    return {
        "reason": when(is_malformed | unparseable.isNotNull(), "unreadable").when(
            missing.isNotNull(), "missing"
        ),
        "column_name": when(~is_malformed, coalesce(unparseable, missing)),
    }


def conform_to_schema(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast all rows to the declared types. Unparseable fields become null and are listed in `bad_columns`."""
    passthrough = [ROW_NO] if ROW_NO in raw_df.columns else []
    bad_columns = concat_ws(",", *_unparseable_columns(table))
    return (
        _parse_raw_rows(raw_df, table, *passthrough)
        .withColumn("bad_columns", bad_columns)
        .drop("delivered")
    )


def validate_fields(raw_df: DataFrame, table: Table) -> DataFrame:
    """Parse the input once and materialise it with `reason` and `column_name` set on `unreadable` and `missing` rows.

    Rows without `row_no` are numbered in read order. `place` sorts like `row_no` but is unique even if row numbers
    repeat, e.g. when a file was delivered twice. `delivered` keeps only raw values that differ from the string form
    of their typed values, so valid rows are not stored twice.
    """
    row_no = col(ROW_NO) if ROW_NO in raw_df.columns else monotonically_increasing_id()
    malformed_record = (
        col(BROKEN_RECORD) if BROKEN_RECORD in raw_df.columns else lit(None).cast(TEXT)
    )
    raw_values = {
        name: col(f"delivered.{name}").cast(TEXT)
        for name in table.columns
        if name in raw_df.columns
    }
    differing_values = (
        nullif(value, col(name).cast(TEXT)).alias(name)
        for name, value in raw_values.items()
    )
    validated_df = (
        _parse_raw_rows(
            raw_df, table, row_no.alias(ROW_NO), malformed_record.alias(BROKEN_RECORD)
        )
        .withColumns(_first_row_error(table, isnotnull(BROKEN_RECORD)))
        .withColumn(
            "place", struct(ROW_NO, monotonically_increasing_id().alias("serial"))
        )
        .withColumn("delivered", struct(*differing_values))
    )
    return materialise(validated_df, f"checked-{table.name}")


@dataclass(frozen=True)
class ValidationResult:
    """Validation result for one table. `rows` holds the `delivered` rows with a rejection `reason`, null if valid."""

    table: Table
    delivered: DataFrame
    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter(isnull("reason")).select(*self.table.columns)

    @property
    def rejected(self) -> DataFrame:
        """Rejected rows with the reason, the invalid column and value, and all raw field values."""
        raw_values = dict.fromkeys(self.table.columns, lit(None).cast(TEXT))
        for name in self.rows.schema["delivered"].dataType.names:
            raw_values[name] = coalesce(f"delivered.{name}", col(name).cast(TEXT))
        invalid_values = (
            when(col("column_name") == name, value)
            for name, value in raw_values.items()
        )
        return self.rows.filter(isnotnull("reason")).select(
            ROW_NO,
            "reason",
            "column_name",
            coalesce(BROKEN_RECORD, *invalid_values).alias("raw_value"),
            *(value.alias(name) for name, value in raw_values.items()),
        )


def validate_table(
    raw_df: DataFrame, table: Table, find_duplicates: bool = True
) -> ValidationResult:
    """Validate types, required columns, the primary key and unique columns. Foreign keys are not enforced."""
    result_df = validated_df = validate_fields(raw_df, table)
    if not find_duplicates:
        return ValidationResult(table, validated_df, validated_df)
    is_valid = isnull("reason")
    duplicate_checks = []
    for name in (table.key, *table.unique):
        duplicates_df = repeated_keys(validated_df.filter(is_valid), [name], "place")
        result_df = result_df.join(
            duplicates_df.select(name, col("earliest").alias(f"first_{name}")),
            name,
            "left",
        )
        duplicate_checks.append(
            when(is_valid & (col("place") > col(f"first_{name}")), name)
        )
    duplicate_column = coalesce(*duplicate_checks)
    error_columns = {
        "reason": coalesce("reason", when(duplicate_column.isNotNull(), "duplicate")),
        "column_name": coalesce("column_name", duplicate_column),
    }
    return ValidationResult(table, validated_df, result_df.withColumns(error_columns))


def count_constraint_violations(raw_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Count violations of every primary key, unique and not-null constraint, including zero counts.

    Each rule is evaluated on all rows, so one row can violate several. Unparseable fields count as null.
    """
    violation_dfs = []
    for table, raw_df in raw_dfs.items():
        parsed_df = _parse_raw_rows(raw_df, table)
        rules = {
            "primary_key": {table.key: F.count("*") - count_distinct(table.key)},
            "unique": {
                name: F.count(name) - count_distinct(name) for name in table.unique
            },
            "not_null": {
                name: count_if(isnull(name))
                for name in table.required_columns
                if name != table.key
            },
        }
        for rule, counts in rules.items():
            if counts:
                counts_df = parsed_df.agg(
                    *(count.alias(name) for name, count in counts.items())
                )
                unpivoted_df = counts_df.unpivot(
                    [], list(counts), "column_name", "violations"
                )
                violation_dfs.append(
                    prepend_literals(unpivoted_df, table_name=table.name, rule=rule)
                )
    return union_by_name(violation_dfs)


def parse_csv_records(records_df: DataFrame, table: Table = ORDERS) -> DataFrame:
    """Parse `record_text` using the column names in each row's `header_line`. Supports streaming DataFrames.

    Adds `outcome` (`malformed` for a wrong field count, `unreadable`, `missing` or `ok`) and the table's columns, which
    are null unless the outcome is `ok`. Unknown columns are ignored and absent ones take their default.
    """

    def get_field(name: str) -> Column:
        position = array_position("names", name)
        default = lit(table.defaults.get(name)).cast(TEXT)
        return when(position > 0, get("fields", position.cast("int") - 1)).otherwise(
            default
        )

    # Strip quotes from simple column names once per header, which is cheaper than unquoting each name.
    unquoted_header = regexp_replace("header_line", r'(?<=\A|,)"(\w+)"(?=,|\z)', "$1")
    header = when(col("header_line").contains('"'), unquoted_header).otherwise(
        col("header_line")
    )
    raw_df = (
        records_df.withColumns(
            {
                "names": split_csv_record(header),
                "fields": split_csv_record(col("record_text")),
            }
        )
        .withColumns(
            {"malformed": size("names") != size("fields")}
            | {name: get_field(name) for name in table.columns}
        )
        .withColumns({name: unquote(col(name)) for name in table.columns})
    )
    reason = _first_row_error(table, lit(False))["reason"]
    return (
        _parse_raw_rows(raw_df, table, *records_df.columns, "malformed")
        .withColumn(
            "outcome", coalesce(when(col("malformed"), "malformed"), reason, lit("ok"))
        )
        .select(
            *records_df.columns,
            "outcome",
            *(
                when(col("outcome") == "ok", col(name)).alias(name)
                for name in table.columns
            ),
        )
    )
