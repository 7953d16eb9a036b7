"""Ingest source CSV files into the warehouse."""

import zlib
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from areashift.areas.catalogue import find_invalid_surfaces
from areashift.areas.income import is_in_city
from areashift.census import deliveries
from areashift.errors import CheckFailed, InputError
from areashift.functions.parsing import parse_number
from areashift.functions.sql import format_literals, quoted
from areashift.jobs.lineage import INGESTED_CENSUS, PERIOD, derive_provenance
from areashift.operators import column_types
from areashift.operators.columns import conform_to_schema, union_all
from areashift.periods import STUDY_CALENDAR, Calendar
from areashift.runtime import (
    collect_bounded,
    run_concurrently,
    map_concurrently,
    materialize,
    small_table,
)
from areashift.sources import files
from areashift.sources.csv_tables import CsvSource
from areashift.sources.delimited import describe_files, read_lines
from areashift.sources.listing import compute_group_fingerprints, list_files
from areashift.sources.tables import read_table
from areashift.sources.versions import Provenance, Version
from areashift.sources.warehouse import Warehouse, year_part

ADDED_COLUMNS = ["folder", "fecha", "year", "premises_line", "activity_line"]
MAX_YEAR_COLUMNS = 20_000
_MONTHS_REPORT = "reports/census_months.csv"
_IS_CSV_CONDITION = "endswith(path, '.csv')"

# The column that identifies the district in each reference table.
DISTRICT_COLUMNS = {
    "population_register": "desc_distrito",
    "income_indicators": "distritos",
    "district_prices": "distrito",
    "area_catalogue": "coddis",
}
REFERENCE_SOURCES = tuple(map(CsvSource, DISTRICT_COLUMNS))


def load_census(
    folder: str, warehouse: Warehouse, calendar: Calendar = STUDY_CALENDAR
) -> DataFrame:
    """Validate and join the monthly file pairs under ``folder`` and write them as strings, partitioned by year.

    Months with a missing or invalid file are skipped, with the reason in the 'census_months' report. Each loaded
    year overwrites its partition and other partitions are preserved, so the calendar should cover whole years.
    Each source column's metadata records its original header and the years whose files contained it.
    """
    spark = warehouse.spark
    listing_df = _list_source_files(folder, warehouse)
    lines_df, inputs = run_concurrently(
        spark,
        lambda: read_lines(spark, folder, listing=listing_df),
        lambda: _fingerprint_inputs(listing_df, calendar),
    )
    if not (
        version := _validate_and_publish(
            lines_df, describe_files(lines_df), inputs, warehouse, calendar
        )
    ):
        raise InputError(f"no month under {folder} has a valid pair of files")
    return warehouse.read(INGESTED_CENSUS, version.number)


def update_census(
    folder: str, warehouse: Warehouse, calendar: Calendar = STUDY_CALENDAR
) -> DataFrame:
    """Incrementally load the census, reading only the years whose files or months have changed.

    Produces the same rows and validation results as ``load_census``. Files for unchanged years are listed but never
    opened. If no row can have changed, downstream layers stay current. The 'census_update' report lists the years
    that were read.
    """
    spark = warehouse.spark
    history = warehouse.history(INGESTED_CENSUS)
    latest = history.latest()
    if not (
        latest
        and latest.provenance.inputs
        and files.exists(spark, warehouse.path(_MONTHS_REPORT))
    ):
        return load_census(folder, warehouse, calendar)
    listing_df = _list_source_files(folder, warehouse)
    inputs = _fingerprint_inputs(listing_df, calendar)
    stored_inputs = latest.provenance.inputs
    version = None
    changed_years = [
        year
        for year in calendar.years
        if inputs[year_part(year)] != stored_inputs.get(year_part(year))
    ]
    unchanged_years = [year for year in calendar.years if year not in changed_years]
    if changed_years:
        lines_df = read_lines(
            spark,
            folder,
            "{" + ",".join(map(str, changed_years)) + "}*.csv",
            listing_df,
        )
        # Include every office's folder, so those with no files in the changed years still get validation results.
        folders_df = (
            listing_df.filter(_IS_CSV_CONDITION)
            .selectExpr("regexp_extract(path, '(?s)^(.*)/') AS folder")
            .distinct()
        )
        file_metadata_df = union_all([describe_files(lines_df), folders_df])
        version = _validate_and_publish(
            lines_df, file_metadata_df, inputs, warehouse, calendar, unchanged_years
        )
    if not version and inputs != stored_inputs:
        version = history.append(
            replace(latest, provenance=Provenance(inputs, latest.provenance.stamp)),
            latest,
        )
    warehouse.report(
        "census_update", read_years=changed_years, unchanged_years=unchanged_years
    )
    return warehouse.read(INGESTED_CENSUS, (version or latest).number)


def is_loaded(
    folder: str, warehouse: Warehouse, calendar: Calendar = STUDY_CALENDAR
) -> bool:
    """Return whether the latest load matches this period and the files currently under ``folder``."""
    spark = warehouse.spark
    latest = warehouse.history(INGESTED_CENSUS).latest()
    if not (latest and files.exists(spark, folder)):
        return False
    return latest.provenance.inputs == _fingerprint_inputs(
        list_files(spark, folder), calendar
    )


def read_ingested_rows(
    warehouse: Warehouse, calendar: Calendar = STUDY_CALENDAR
) -> DataFrame | None:
    """Return the ingested census rows for the calendar's months, or None if nothing has been ingested."""
    return (
        warehouse.read(INGESTED_CENSUS).filter(calendar.holds("fecha"))
        if warehouse.has(INGESTED_CENSUS)
        else None
    )


def resolve_column_names(
    headers: Sequence[str], stored: Mapping[str, str]
) -> dict[str, str]:
    """Map each header to a column name. Spark is case-insensitive, so colliding headers get a checksum suffix.

    Headers already ``stored`` for other years keep their existing column names.
    """
    header_counts = Counter(header.lower() for header in headers)
    reserved_names = {name.lower() for name in [*ADDED_COLUMNS, *stored.values()]}

    def resolve_name(header: str) -> str:
        is_available = header.lower() not in reserved_names and (
            header_counts[header.lower()] == 1 or header.islower()
        )
        return (
            header
            if header and is_available
            else f"{header}_{zlib.crc32(header.encode()):08x}"
        )

    return {header: stored.get(header) or resolve_name(header) for header in headers}


def harmonize_year_schemas(warehouse: Warehouse) -> DataFrame:
    """Rewrite every year partition of the ingested census with the union of all years' columns, sorted by name.

    Returns one row per year and header: whether that year's files contained the column (``present``), its
    ``position`` in code point order, and the year's row count.
    """
    spark = warehouse.spark
    history = warehouse.history(INGESTED_CENSUS)
    census_df = history.read()
    year_paths = warehouse.year_folders(INGESTED_CENSUS)
    draft = history.draft()
    unified_df = census_df.selectExpr(
        *map(quoted, sorted(census_df.drop("year").columns))
    )

    def rewrite_partition(year: int) -> tuple[set[str], int]:
        year_df = spark.read.parquet(year_paths[year])
        rewritten_df = draft.write_part(
            year_part(year), conform_to_schema(year_df, dict(unified_df.dtypes))
        )
        if rewritten_df.dtypes != unified_df.dtypes:
            raise CheckFailed(
                f"{year} does not have the common columns after it was rewritten"
            )
        year_headers = {
            field.metadata["header"]
            for field in year_df.schema
            if year in field.metadata.get("years", ())
        }
        return year_headers, rewritten_df.count()

    results = dict(
        zip(year_paths, map_concurrently(spark, rewrite_partition, year_paths))
    )
    schema = StructType([*unified_df.schema, census_df.schema["year"]])
    # No values change, so reuse the provenance to keep downstream layers current.
    draft.commit(history.version().provenance, schema, draft.written_parts())
    headers = sorted(
        set().union(*(year_headers for year_headers, _ in results.values()))
    )
    rows = [
        (year, header, header in year_headers, position, row_count)
        for year, (year_headers, row_count) in results.items()
        for position, header in enumerate(headers, start=1)
    ]
    return small_table(
        spark,
        rows,
        "year int, column_name string, present boolean, position int, year_rows bigint",
    )


def store_typed_census(warehouse: Warehouse) -> DataFrame:
    """Write a copy of the ingested census as 'typed_census', casting each year's all-numeric columns to numbers.

    A single non-numeric value keeps the column a string for that year, so types may differ between partitions; read
    them individually from the warehouse's ``year_folders``. Nothing is committed if a row or value was lost. Returns
    a profile of the written files per year and header: the type, populated and distinct value counts, and the
    minimum, maximum and mean of numeric columns.
    """
    spark = warehouse.spark
    provenance = derive_provenance(warehouse, "typed_census", INGESTED_CENSUS)
    census_df = warehouse.read(INGESTED_CENSUS)
    draft = warehouse.history("typed_census").draft()
    headers = {
        field.name: field.metadata["header"]
        for field in census_df.schema
        if "header" in field.metadata
    }
    inferred_types = column_types.infer_column_types(census_df, list(headers), ["year"])
    inferred_types = collect_bounded(inferred_types, MAX_YEAR_COLUMNS, "columns")

    def write_partition(year: int) -> list[tuple]:
        year_columns = [column for column in inferred_types if column.year == year]
        target_types = {
            column.column_name: column.stored_type for column in year_columns
        }
        typed_df = column_types.apply_types(
            census_df.filter(f"year = {year}").drop("year"), target_types
        )
        written_df = draft.write_part(year_part(year), typed_df)
        profiles = {
            name: stats
            for name, *stats in column_types.profile_columns(
                written_df, list(headers)
            ).collect()
        }
        if any(
            profiles[column.column_name][:2] != [column.total_rows, column.filled]
            for column in year_columns
        ):
            raise CheckFailed(f"typing the columns of {year} lost a row or a value")
        dtypes = dict(written_df.dtypes)
        empty_profile = [0, 0, 0, None, None, None]
        return [
            (year, header, dtypes[name], *profiles.get(name, empty_profile))
            for name, header in headers.items()
        ]

    yearly_profiles = map_concurrently(
        spark, write_partition, warehouse.year_folders(INGESTED_CENSUS)
    )
    draft.commit(provenance, parts=draft.written_parts())
    return small_table(
        spark,
        (row for year_profile in yearly_profiles for row in year_profile),
        """year int, column_name string, stored_type string, year_rows bigint, filled bigint, distinct_values bigint,
           minimum double, maximum double, mean double""",
    )


def load_reference_tables(
    folder: str, warehouse: Warehouse, sources: Sequence[CsvSource] = REFERENCE_SOURCES
) -> DataFrame:
    """Load each CSV source under ``folder`` into a table of the same name, reporting and skipping missing sources.

    Income is filtered to the city, and the catalogue's surface area is parsed as a number. Returns one row per
    loaded source: rows read and written, the distinct district count and, for the catalogue, the total surface area.
    """
    spark = warehouse.spark
    available_sources = [
        source for source in sources if files.exists(spark, source.path(folder))
    ]

    def load_source(source: CsvSource) -> tuple:
        output_df = source_df = source.read(spark, folder)
        surface_expr = "double(NULL)"
        if source.table == "income_indicators":
            output_df = source_df.filter(is_in_city())
        elif source.table == "area_catalogue":
            warehouse.report_rows(
                "unreadable_surfaces", find_invalid_surfaces(source_df)
            )
            output_df = source_df.withColumn(
                "area", parse_number("area", decimal_comma=True)
            )
            surface_expr = "sum(area) / 1e6"
        rows_read, written_df = run_concurrently(
            spark, source_df.count, lambda: warehouse.write(source.table, output_df)
        )
        district_count_expr = f"count(DISTINCT {DISTRICT_COLUMNS[source.table]})"
        return (
            source.table,
            rows_read,
            *written_df.selectExpr(
                "count(*)", district_count_expr, surface_expr
            ).first(),
        )

    load_stats = map_concurrently(spark, load_source, available_sources)
    warehouse.report(
        "side_table_load",
        loaded=[source.table for source in available_sources],
        missing=[source.table for source in sources if source not in available_sources],
    )
    return small_table(
        spark,
        load_stats,
        "dataset string, rows_read bigint, rows_written bigint, districts bigint, surface_km2 double",
    )


def _list_source_files(folder: str, warehouse: Warehouse) -> DataFrame:
    if not files.exists(warehouse.spark, folder):
        raise InputError(f"the census folder {folder} does not exist")
    return list_files(warehouse.spark, folder)


def _validate_and_publish(
    lines_df: DataFrame,
    file_metadata_df: DataFrame,
    inputs: dict[str, str],
    warehouse: Warehouse,
    calendar: Calendar,
    skipped_years: Sequence[int] = (),
) -> Version | None:
    """Validate the files and commit every year that has a valid month. Return the new version, or None if none has."""
    spark = warehouse.spark
    validated_df = materialize(
        deliveries.validate_snapshots(materialize(file_metadata_df), calendar)
    )
    accepted_df = deliveries.accepted_files(validated_df)
    year_columns, _ = run_concurrently(
        spark,
        lambda: collect_bounded(
            deliveries.loaded_columns(accepted_df), MAX_YEAR_COLUMNS, "columns"
        ),
        lambda: _report_months(validated_df, warehouse, skipped_years),
    )
    years_by_header = defaultdict(list)
    for year, header in sorted(year_columns):
        years_by_header[header].append(year)
    if not years_by_header:
        return None
    years = sorted(set().union(*years_by_header.values()))

    retained_paths = (
        path
        for year, path in warehouse.year_folders(INGESTED_CENSUS).items()
        if year not in years
    )
    retained_fields = {
        field.name: field
        for path in retained_paths
        for field in spark.read.parquet(path).schema
    }
    stored_names = {
        field.metadata["header"]: name
        for name, field in retained_fields.items()
        if "header" in field.metadata
    }
    col_names = resolve_column_names(list(years_by_header), stored_names)
    data_cols = (
        col(f"cell_{index}").alias(
            col_names[header],
            metadata={"header": header, "years": years_by_header[header]},
        )
        for index, header in enumerate(col_names)
    )
    census_df = deliveries.join_deliveries(
        lines_df, accepted_df, list(col_names)
    ).select(*ADDED_COLUMNS, *data_cols)
    draft = warehouse.history(INGESTED_CENSUS).draft()
    written_df = draft.write(census_df, "year")
    draft.cover(map(year_part, years), census_df.schema)
    schema = StructType(
        [
            *written_df.schema,
            *(
                field
                for name, field in retained_fields.items()
                if name not in written_df.columns
            ),
        ]
    )
    provenance = Provenance(inputs) if retained_fields else Provenance.of(inputs)
    version = draft.commit(provenance, schema, draft.written_parts(), keep_others=True)
    _report_load(written_df, years, warehouse)
    return version


def _report_months(
    validated_df: DataFrame, warehouse: Warehouse, skipped_years: Sequence[int]
) -> None:
    """Write the monthly validation report, carrying over the previous results for ``skipped_years``."""
    report_df = validated_df.selectExpr(
        "folder",
        "fecha",
        "status != 'missing_file' AS both_files",
        "status",
        "array_join(offending_columns, ' ') AS offending_columns",
    )
    if skipped_years:
        previous_df = read_table(
            warehouse.spark, [warehouse.path(_MONTHS_REPORT)], report_df.schema
        ).fillna("")
        skipped_df = previous_df.filter(
            f"int(left(fecha, 4)) IN ({format_literals(skipped_years)})"
        )
        retained_df = skipped_df.join(report_df, deliveries.DELIVERY, "left_semi")
        report_df = report_df.join(
            skipped_df, deliveries.DELIVERY, "left_anti"
        ).unionByName(retained_df)
    warehouse.report_rows("census_months", report_df)


def _report_load(
    written_df: DataFrame, years: Sequence[int], warehouse: Warehouse
) -> None:
    monthly_counts = written_df.groupBy("year", "fecha").count().collect()
    warehouse.report(
        "census_load",
        rows_per_year={
            year: sum(row["count"] for row in monthly_counts if row.year == year)
            for year in years
        },
        first_month=min((row.fecha for row in monthly_counts), default=None),
        last_month=max((row.fecha for row in monthly_counts), default=None),
    )


def _fingerprint_inputs(listing_df: DataFrame, calendar: Calendar) -> dict[str, str]:
    """Return the study period and, for each year, a fingerprint of its month count and source files."""
    csv_files_df = listing_df.filter(_IS_CSV_CONDITION).selectExpr(
        "*", "left(substring_index(path, '/', -1), 6) AS fecha"
    )
    fingerprints = compute_group_fingerprints(
        csv_files_df.filter(calendar.holds("fecha")), "left(fecha, 4)"
    )
    inputs = {PERIOD: str(calendar)}
    for year, month_count in Counter(month.year for month in calendar.months).items():
        inputs[year_part(year)] = (
            f"{month_count} months, {fingerprints.get(str(year), 'no files')}"
        )
    return inputs
