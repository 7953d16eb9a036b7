"""Tests for parsing and loading source files against Python's codecs and CSV reader. All files are synthetic."""

import math
import os
import re
from datetime import date
from fractions import Fraction

import pytest

from areashift import cli
from areashift.errors import InputError
from areashift.jobs.loading import (
    INGESTED_CENSUS,
    harmonize_year_schemas,
    is_loaded,
    load_census,
    load_reference_tables,
    resolve_column_names,
    store_typed_census,
    update_census,
)
from areashift.periods import Calendar
from areashift.sources import files, listing
from areashift.sources.tables import RawTables
from areashift.sources.warehouse import Warehouse
from tests.brute_force import ParsedCensusFiles
from tests.expected import assert_same_rows, read_csv
from tests.made_up import write_files

NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
ACTIVITIES_CSV = b"id_local;id_epigrafe;desc_epigrafe\n1;5610;BAR\n"


def expected_typed_columns(parsed_files):
    """Yield the inferred type and statistics expected from ``store_typed_census`` for each year and column."""
    rows = list(parsed_files.joined())
    for year, name, _, _, row_count in parsed_files.column_presence():
        raw_values = [
            row["cells"][name]
            for row in rows
            if row["year"] == year and row["cells"].get(name) is not None
        ]
        trimmed, dtype, values = (
            [text.strip() for text in raw_values],
            "string",
            raw_values,
        )
        if trimmed and all(
            re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
            for text in trimmed
        ):
            dtype, values = "bigint", list(map(int, trimmed))
        elif trimmed and all(
            re.fullmatch(NUMBER_PATTERN, text) and math.isfinite(float(text))
            for text in trimmed
        ):
            dtype = "double"
            values = list(map(float, trimmed))
        stats = [None] * 3
        if dtype != "string":
            stats = map(
                float,
                (min(values), max(values), sum(map(Fraction, values)) / len(values)),
            )
        yield year, name, dtype, row_count, len(values), len(set(values)), *stats


def test_loads_hidden_folders_without_checkpointing_binary_columns(
    warehouse, tmp_path, checkpointed
):
    offices = ["norte", "_sur", ".este", "a/_b/c", "_d/_e", "_f=1", "_g[1]"]
    monthly_files = {
        "202301_locales.csv": b"id_local\n1\n",
        "202301_actividades.csv": ACTIVITIES_CSV,
    }
    contents = {
        f"{office}/{name}": content
        for office in offices
        for name, content in monthly_files.items()
    }
    assert_same_rows(
        load_census(write_files(tmp_path / "in", contents), warehouse).select("folder"),
        zip(offices),
    )
    assert checkpointed and not any(
        dtype == "binary" for df in checkpointed for _, dtype in df.dtypes
    )


@pytest.mark.parametrize(
    "by_arrow", [True, False], ids=["walked by executors", "only Hadoop reaches it"]
)
def test_lists_all_files_without_per_file_py4j_calls(
    spark, tmp_path, monkeypatch, by_arrow
):
    folders = ["", "a b/", "_sur/", "a b/.ñ%+/deep/er/", "_d/_e/", "_f=1/", "_g[1]/"]
    contents = {
        f"{folder}{number}.csv": b"x" * number
        for folder in folders
        for number in range(1, 201)
    }
    root = write_files(tmp_path / "in [1]", contents)
    calls = []
    client = spark.sparkContext._gateway._gateway_client
    send = client.send_command
    with monkeypatch.context() as patch:
        patch.setattr(
            client,
            "send_command",
            lambda command, *args: calls.append(command) or send(command, *args),
        )
        if not by_arrow:
            patch.setattr(files, "address", lambda *_: "unknown://made/up")
        files_df = listing.list_files(spark, root, folders_per_task=2)
    assert sum(command.startswith("c") for command in calls) < len(contents) / 2
    assert_same_rows(
        files_df.select("path", "bytes"),
        ((path, len(content)) for path, content in contents.items()),
    )
    assert listing.find_hidden_folders(files_df) == [
        "_d/_e",
        "_g[1]",
        "_sur",
        "a b/.ñ%+",
    ]


def test_load_and_harmonize_match_brute_force(dataset, warehouse, tmp_path):
    parsed_files = ParsedCensusFiles(dataset.folder)
    folder = write_files(
        tmp_path / "in",
        {"/".join(key): content for key, content in parsed_files.contents.items()},
    )
    columns = [
        "folder",
        "year",
        "fecha",
        "premises_line",
        "activity_line",
        "local_id",
        "rotulo",
        "cod_postal",
    ]
    columns += [
        "coordenada_x_local",
        "id_barrio_local",
        "id_epigrafe",
        "descripcion_actividad",
    ]
    expected = [[row.get(name) for name in columns] for row in parsed_files.joined()]

    assert_same_rows(load_census(folder, warehouse).select(*columns), expected)
    assert sum(warehouse.read_report("census_load")["rows_per_year"].values()) == len(
        expected
    )
    status_df = read_csv(warehouse, "reports/census_months.csv").select(
        "folder", "fecha", "status"
    )
    assert_same_rows(
        status_df, (status_row[:3] for status_row in parsed_files.verdicts())
    )

    for _ in range(2):
        assert_same_rows(
            harmonize_year_schemas(warehouse), parsed_files.column_presence()
        )
    assert_same_rows(
        store_typed_census(warehouse), expected_typed_columns(parsed_files)
    )
    assert_same_rows(warehouse.read(INGESTED_CENSUS).select(*columns), expected)


def make_monthly_files(prefix, month, premises_csv=b"id_local\n1\n"):
    return {
        f"{prefix}{month}_locales.csv": premises_csv,
        f"{prefix}{month}_actividades.csv": ACTIVITIES_CSV,
    }


def test_incremental_update_reads_only_changed_years_and_matches_full_load(
    spark, warehouse, tmp_path
):
    files_2023 = make_monthly_files(
        "_sur/", 202301, b"id_local;own\n1;a\n"
    ) | make_monthly_files("", 202302, b"mesas_es\n1\n")
    folder = write_files(
        tmp_path / "in",
        files_2023
        | make_monthly_files("norte/", 202401)
        | make_monthly_files("norte/", 202402),
    )
    update_census(folder, warehouse)
    partition_2023 = warehouse.year_folders(INGESTED_CENSUS)[2023]
    write_files(
        tmp_path / "in",
        make_monthly_files("norte/", 202401, b"id_local;new\n1;b\n2;c\n")
        | make_monthly_files("este/", 202501),
    )
    fresh_warehouse = Warehouse(spark, str(tmp_path / "fresh"))
    expected_df = load_census(folder, fresh_warehouse)

    # Change the contents but keep the size and mtime, so rereading this file would alter the result.
    old_file = tmp_path / "in" / "_sur" / "202301_locales.csv"
    mtime_ns = old_file.stat().st_mtime_ns
    old_file.write_bytes(b"id_local;own\n9;z\n")
    os.utime(old_file, ns=(mtime_ns, mtime_ns))
    assert not is_loaded(folder, warehouse)
    assert_same_rows(
        update_census(folder, warehouse).select(*expected_df.columns),
        expected_df.collect(),
    )
    assert warehouse.read_report("census_update")["read_years"] == [2024, 2025]
    assert (
        is_loaded(folder, warehouse)
        and warehouse.year_folders(INGESTED_CENSUS)[2023] == partition_2023
    )
    assert_same_rows(
        *(
            read_csv(store, "reports/census_months.csv").collect()
            for store in (warehouse, fresh_warehouse)
        )
    )
    stored_schema = warehouse.read(INGESTED_CENSUS).schema
    assert [stored_schema[name].metadata["header"] for name in ("own", "new")] == [
        "own",
        "new",
    ]


def test_resolve_column_names_preserves_stored_names_and_avoids_collisions():
    names = resolve_column_names(
        ["rotulo", "ROTULO", "Year", "x", "X"], stored={"ROTULO": "ROTULO"}
    )
    assert [header for header, name in names.items() if header == name] == [
        "ROTULO",
        "x",
    ]
    assert len({name.lower() for name in names.values()}) == 5


def test_update_without_new_valid_month_preserves_rows_and_provenance_stamp(
    warehouse, tmp_path
):
    folder = write_files(tmp_path / "in", make_monthly_files("o/", 202301))
    history = warehouse.history(INGESTED_CENSUS)
    rows = load_census(folder, warehouse).collect()
    assert update_census(folder, warehouse).collect() == rows and history.numbers() == [
        1
    ]
    write_files(tmp_path / "in", {"o/202401_locales.csv": b"id_local\n1\n"})
    assert (
        cli.main(
            ["load", "census-changes", "--files", folder, "--warehouse", warehouse.root]
        )
        == 0
    )
    assert warehouse.read(INGESTED_CENSUS).collect() == rows and is_loaded(
        folder, warehouse
    )
    assert history.version(2).provenance.stamp == history.version(1).provenance.stamp


def test_infers_narrowest_lossless_types_per_year(spark, warehouse, tmp_path):
    header = "id_local;padded;point;comma;huge;endless;zero;vast;empty;with.dot\n"
    rows = f"1;\u00a0007 ;12.0;1,5;{2**63};1e999;0.0;1e308;;1\n{2**63 - 1};+7;3; 2;1;1;-0.0;1.5e308;NA;-1\n"
    contents = {
        "o/202301_locales.csv": (header + rows).encode(),
        "o/202401_locales.csv": b"id_local\nS/N\n1\n",
    }
    contents["o/202501_locales.csv"] = b"id_local\n"
    activity_files = {
        name.replace("locales", "actividades"): ACTIVITIES_CSV for name in contents
    }
    load_census(write_files(tmp_path / "in", contents | activity_files), warehouse)
    store_typed_census(warehouse)
    stats = {row[:2]: row[2:] for row in store_typed_census(warehouse).collect()}
    assert stats[2023, "padded"] == ("bigint", 2, 2, 1, 7, 7, 7) and stats[
        2023, "zero"
    ] == ("double", 2, 2, 1, 0, 0, 0)
    assert stats[2023, "vast"][-1] == 1.25e308 and stats[2023, "empty"] == (
        "string",
        2,
        0,
        0,
        None,
        None,
        None,
    )
    assert [stats[year, "local_id"][:2] for year in (2023, 2024, 2025)] == [
        ("bigint", 2),
        ("string", 2),
        ("string", 0),
    ]
    stored_df = spark.read.parquet(warehouse.year_folders("typed_census")[2023])
    expected = [
        (1, 12.0, "1,5", 2.0**63, "1e999", 1),
        (2**63 - 1, 3.0, " 2", 1.0, "1", -1),
    ]
    assert_same_rows(
        stored_df.select("local_id", "point", "comma", "huge", "endless", "`with.dot`"),
        expected,
    )


def test_reload_overwrites_only_requested_year_partitions(spark, warehouse, tmp_path):
    old_files = {
        "o/202301_locales.csv": b"id_local;old\n1;x\n",
        "o/202401_locales.csv": b"id_local\n1\n",
        "o/202501_locales.csv": b"id_local\n1\n",
    }
    new_files = {
        "o/202401_locales.csv": b"new;id_local\ny;1\nz;2\n",
        "o/202501_locales.csv": b"id_local\n",
    }
    activity_files = {
        name.replace("locales", "actividades"): ACTIVITIES_CSV for name in old_files
    }
    load_census(write_files(tmp_path / "in", old_files | activity_files), warehouse)
    stored_df = load_census(
        write_files(tmp_path / "in", new_files),
        warehouse,
        Calendar(date(2024, 1, 1), date(2025, 12, 1)),
    )
    assert_same_rows(
        stored_df.select("year", "old", "new"),
        [(2023, "x", None), (2024, None, "y"), (2024, None, "z")],
    )

    def get_column_layouts():
        folders = (
            warehouse.year_folders(INGESTED_CENSUS)[year] for year in (2023, 2024, 2025)
        )
        return {tuple(spark.read.parquet(folder).columns) for folder in folders}

    assert len(get_column_layouts()) == 2
    missing_df = (
        harmonize_year_schemas(warehouse)
        .filter("NOT present")
        .select("year", "column_name", "year_rows")
    )
    assert_same_rows(
        missing_df,
        [(2023, "new", 1), (2024, "old", 2), (2025, "old", 0), (2025, "new", 0)],
    )
    (harmonized_columns,) = get_column_layouts()
    assert list(harmonized_columns) == sorted(harmonized_columns)


@pytest.mark.parametrize("name", ["o/202301_locales.csv", "o/notes.txt"])
def test_load_fails_if_no_month_is_valid(warehouse, tmp_path, name):
    with pytest.raises(InputError, match="no month"):
        load_census(write_files(tmp_path / "in", {name: b"id_local\n1\n"}), warehouse)


def test_reference_tables_load_by_header_name_and_report_data_quality_issues(
    warehouse, tmp_path
):
    contents = {
        "area_catalogue.csv": (
            ' "NOMBRE" ;seq;CODDIS;NOMDIS;COD_BAR;Area;barrio_may;barrio_mt\n'
            '"Peña; ""Alta"" ";1;1;D1;11;1500000,5;;\nVega;2;1;D1;12;n/d;"";\n'
        ).encode(),
        "income_indicators.csv": (
            b"municipios;distritos;secciones;indicador;periodo;total\n28079 MADRID;d1;;i;2023;1.5\nOtra;d2;;i;2023;2\n"
        ),
    }
    summary_df = load_reference_tables(
        write_files(tmp_path / "in", contents), warehouse
    )
    assert_same_rows(
        summary_df,
        [("area_catalogue", 2, 2, 1, 1.5000005), ("income_indicators", 2, 1, 1, None)],
    )
    catalogue_df = warehouse.read("area_catalogue").select(
        "nombre", "area", "barrio_may"
    )
    assert_same_rows(
        catalogue_df, [('Peña; "Alta" ', 1500000.5, None), ("Vega", None, None)]
    )
    assert (
        RawTables(warehouse.spark, warehouse.root)["income_indicators"].first().total
        == "1.5"
    )
    assert warehouse.read_report("side_table_load")["missing"] == [
        "population_register",
        "district_prices",
    ]
    assert_same_rows(
        read_csv(warehouse, "reports/unreadable_surfaces.csv"),
        [("2", "12", "Vega", "n/d")],
    )
