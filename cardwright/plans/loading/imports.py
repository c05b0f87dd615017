"""Load text files into typed tables, accounting for every line.

Lines are parsed with column expressions rather than Spark's CSV reader, which silently repairs malformed
quoting and lines with missing fields.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwright.errors import ConstraintViolation
from cardwright.functions.money import decimals_to_double
from cardwright.functions.parsing import matches, parse_as
from cardwright.operators.changes import flag_duplicate_keys
from cardwright.operators.integrity import first_matching_case, validate_foreign_key
from cardwright.operators.joins import salted_lookup
from cardwright.plans.steps import Step, filter_valid_rows, publish, refused
from cardwright.sources.catalog import (
    COMPANIES,
    COMPANY_FK,
    COMPANY_LINES,
    TEXT_EXPIRY_CARDS,
    PAYMENT_LINES,
    PAYMENTS,
    stored_table,
)
from cardwright.sources.files import Location
from cardwright.sources.inputs import Folders, read_parent_tables, read_table
from cardwright.sources.scratch import materialize, scratch_scope
from cardwright.sources.specs import Table, TableSpec
from cardwright.sources.text_files import read_csv, stage_lines
from cardwright.sources.workspace import Workspace

# A field is either fully quoted with inner quotes doubled, or has no commas or quotes. Possessive quantifiers
# keep matching linear and prevent stack overflows, regardless of line length.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def parse_company_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines, adding the company columns and ``reason``: header, malformed, missing_id or null."""
    column_names = COMPANIES.column_names
    line = F.col("raw_line")
    well_formed = matches(line, ",".join([_CSV_FIELD_PATTERN] * len(column_names)))
    reason = first_matching_case(
        {
            "header": line == ",".join(column_names),
            "malformed": ~well_formed.eqNullSafe(True),
        }
    )
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    return (
        lines.withColumn("reason", reason)
        .withColumn("fields", F.when(F.col("reason").isNull(), fields))
        .withColumns(
            {
                name: _unquote(F.get("fields", index))
                for index, name in enumerate(column_names)
            }
        )
        .withColumn(
            "reason", F.coalesce("reason", F.when(F.col("id").isNull(), "missing_id"))
        )
        .drop("fields")
    )


def parse_payment_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines, adding the typed payment columns and ``reason``: malformed, missing_id or null."""
    raw_fields = {
        column: F.nullif(F.get("fields", index), F.lit(""))
        for index, column in enumerate(PAYMENTS.columns)
    }
    type_checks = [
        text.isNull() | F.col(column.name).isNotNull()
        for column, text in raw_fields.items()
    ]
    well_formed = F.array_size("fields").eqNullSafe(len(raw_fields)) & F.least(
        *type_checks
    )
    return (
        lines.withColumn("fields", F.split("raw_line", ",", len(raw_fields) + 1))
        .withColumns(
            {
                column.name: parse_as(text, column.type)
                for column, text in raw_fields.items()
            }
        )
        .withColumn("well_formed", well_formed)
        .withColumns(
            {
                name: F.when(F.col("well_formed"), F.col(name))
                for name in PAYMENTS.column_names
            }
        )
        .withColumn(
            "reason",
            first_matching_case(
                {"malformed": ~F.col("well_formed"), "missing_id": F.isnull("id")}
            ),
        )
        .drop("fields", "well_formed")
    )


def import_company_file(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the company table with the valid lines of the company file.

    Fields are comma-separated and may be double-quoted; empty fields become null and nothing is trimmed.
    Rejected lines are quarantined with their raw text. Returns every line with its values and status: loaded,
    header, malformed, missing_id or duplicate.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    parsed = materialize(
        parse_company_lines(_stage_raw_lines(workspace, COMPANY_LINES))
    )
    validated = _flag_duplicates(parsed)
    publish(workspace, _build_import_step("import_company_file", COMPANIES, validated))
    return _build_import_report(validated, COMPANIES)


def import_payment_file(
    spark: SparkSession, input_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the payment table with the lines of the payment file that pass type and key validation.

    Every comma is a delimiter and empty fields become null. Rejected lines are quarantined with their raw text.
    Returns every line with its values and status: loaded, malformed, missing_id, unknown_company or duplicate.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    companies = read_table(spark, input_dir, COMPANIES)
    parsed = materialize(
        parse_payment_lines(_stage_raw_lines(workspace, PAYMENT_LINES))
    )
    company_keys = companies.rows.selectExpr("id AS company_id", "true AS has_company")
    flagged = salted_lookup(parsed, company_keys, ["company_id"], spread_by="line_no")
    fk_reason = F.when(
        F.col("company_id").isNotNull() & F.col("has_company").isNull(),
        "unknown_company",
    )
    validated = _flag_duplicates(
        materialize(flagged.withColumn("reason", F.coalesce("reason", fk_reason)))
    )
    validate_foreign_key(filter_valid_rows(validated), COMPANY_FK.column, companies)
    publish(workspace, _build_import_step("import_payment_file", PAYMENTS, validated))
    return _build_import_report(validated, PAYMENTS)


def load_table(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    *,
    table: str = "credit_cards",
    csv_path: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Create or replace a stored table from the input directory or from CSV files with a header.

    The load is atomic: if any row violates the table spec, an existing table is left unchanged. CSV values must
    strictly match their type's format and respect length limits, and the parent tables of enforced foreign keys
    must be in the input directory. Pass ``multi_line`` if values contain line breaks.
    """
    spec = stored_table(table)
    workspace = Workspace(spark, input_dir, output_dir)
    with scratch_scope(spark):
        if csv_path:
            workspace.refuse_overlap(csv_path)
            spec = TEXT_EXPIRY_CARDS if table == TEXT_EXPIRY_CARDS.name else spec
            loaded = _parse_csv(Location(spark, csv_path), spec, multi_line)
            parents = read_parent_tables(spark, input_dir, spec)
            for key in spec.enforced_keys:
                validate_foreign_key(loaded.rows, key.column, parents[key.parent])
        else:
            loaded = read_table(spark, input_dir, spec)
        return decimals_to_double(
            publish(workspace, Step("load_table", [loaded]))[table]
        )


def _parse_csv(location: Location, spec: TableSpec, multi_line: bool) -> Table:
    """Read the CSV files once as strings and parse them strictly. Spark's reader would parse "12,50" as 1250."""
    raw_df = read_csv(
        location,
        ", ".join(f"`{name}` string" for name in spec.column_names),
        multi_line,
    )
    values = {
        column.name: parse_as(F.col(column.name), column.type, exported=True)
        for column in spec.columns
    }
    invalid_column = first_matching_case(
        {
            name: F.col(name).isNotNull() & value.isNull()
            for name, value in values.items()
        }
    )
    parsed = materialize(raw_df.withColumns({**values, "_unfit": invalid_column}))
    if error_counts := sorted(
        parsed.dropna(subset="_unfit").groupBy("_unfit").count().collect()
    ):
        raise ConstraintViolation(
            "; ".join(
                f"{spec.name}: unfit_{name} in {count} row(s)"
                for name, count in error_counts
            )
        )
    return Table(spec, parsed.drop("_unfit"))


def _stage_raw_lines(workspace: Workspace, spec: TableSpec) -> DataFrame:
    lines = read_table(workspace.spark, workspace.input_dir, spec)
    return stage_lines(lines, workspace.table(f"staging/{spec.name}"))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))


def _flag_duplicates(parsed: DataFrame) -> DataFrame:
    # Salt the join to handle skew: all malformed lines have a null id, and a line may have any number of duplicates.
    salted_join = partial(salted_lookup, spread_by="line_no")
    flagged = flag_duplicate_keys(
        parsed, "id", "line_no", F.col("reason").isNull(), join=salted_join
    )
    return materialize(
        flagged.withColumn(
            "reason", F.coalesce("reason", F.when(F.col("key_taken"), "duplicate"))
        )
    )


def _build_import_step(name: str, spec: TableSpec, validated: DataFrame) -> Step:
    loaded = Table(spec, filter_valid_rows(validated).select(spec.column_names))
    return Step(
        name,
        [loaded],
        {
            f"quarantine/{spec.name}": refused(validated).select(
                "line_no", "raw_line", "reason"
            )
        },
    )


def _build_import_report(validated: DataFrame, spec: TableSpec) -> DataFrame:
    status = F.coalesce("reason", F.lit("loaded")).alias("status")
    return decimals_to_double(validated.select("line_no", status, *spec.column_names))
