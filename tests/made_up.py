"""Small raw tables for tests. All names and values, including the mojibake, are synthetic."""

import math
import random
import shutil
from collections.abc import Iterable, Iterator, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from areashift.areas.income import MEAN_INDICATOR, MEDIAN_INDICATOR
from areashift.ml.classifiers import Hyperparameters
from areashift.periods import STUDY_CALENDAR
from areashift.runtime import small_table
from areashift.sources.schemas import RAW_SCHEMAS, column_types

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Use few trees when testing model assembly; the default hyperparameters are tested separately.
FAST_RECIPE = Hyperparameters(
    forest_trees=10, boosting_trees=5, svm_landmarks=64, svm_tolerance=0.01
)

DEFAULT_PREMISES_ROW = {
    "fecha": "202301",
    "id_local": 1,
    "id_distrito_local": 1,
    "id_barrio_local": 101,
    "desc_barrio_local": "OLMO",
    "coordenada_x_local": "440000,5",
    "coordenada_y_local": "4474000.5",
}
DEFAULT_ACTIVITY_ROW = {
    "fecha": "202301",
    "id_local": 1,
    "id_barrio_local": 101,
    "id_epigrafe": "1",
    "desc_epigrafe": "BAR",
}


def make_raw_table(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a raw table from partial rows, filling missing columns with null."""
    columns = column_types(RAW_SCHEMAS[name])
    return small_table(
        spark,
        ([row.get(column) for column in columns] for row in rows),
        RAW_SCHEMAS[name],
    )


def write_raw(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write raw table rows to a single Parquet file, filling missing columns with null."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in column_types(RAW_SCHEMAS[name]).items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def copy_raw_tables(folder: str, target: Path) -> str:
    """Copy the raw tables, preserving modification times so the copy is treated as the same input."""
    target.mkdir()
    for name in RAW_SCHEMAS:
        Path(shutil.copy2(Path(folder, f"{name}.parquet"), target)).chmod(0o644)
    return str(target)


def write_files(folder: Path, contents: Mapping[str, bytes]) -> str:
    """Write file contents keyed by relative path and return the folder path."""
    for relative_path, content in contents.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(content)
    return str(folder)


class EdgeCaseDataset:
    """Generator for all raw tables of a small synthetic town, with deliberate data quality issues.

    The data includes nulls in every nullable column, NaN, duplicate rows and keys, ties, unusual
    whitespace, ambiguous and misspelt names, and one duplicated row that makes up a quarter of its table.
    """

    def __init__(self, seed: int = 7) -> None:
        self.random = random.Random(seed)
        syllables = [
            "al",
            "bé",
            "ca",
            "dor",
            "ña",
            "güi",
            "lo",
            "mar",
            "ri",
            "sol",
            "tu",
            "ven",
        ]
        codes = [
            10 * district + number
            for district in range(1, 10)
            for number in range(1, 5)
        ]
        self.names = {
            code: "".join(self.random.choices(syllables, k=5)).capitalize()
            for code in codes
        }
        self.names[23] = self.names[31]

    def write(self, folder: Path) -> str:
        premises, activities = self._census()
        tables = {
            "premises": self._spoil(premises, keep=["fecha"], copies=True),
            "activities": self._spoil(activities, keep=["fecha"], copies=True),
            "census_lines": list(census_lines(EDGE_CASE_FILES)),
            "population_register": self._spoil(self._register(), copies=True),
            "income_indicators": self._spoil(self._income(), copies=True),
            "district_prices": self._spoil(self._history()),
            "area_catalogue": self._spoil(self._catalogue()),
            "registry_prices": self._spoil(self._registry()),
            "area_coordinates": self._spoil(self._points()),
            "metro_stations": [
                {
                    "name": f"Stop {n}",
                    "lat": 40.4 + n // 2 / 170,
                    "lon": -3.7 + n // 2 / 230,
                }
                for n in range(12)
            ],
            "manual_crosswalk": [
                {"id_barrio_local": census_id, "cod_bar": code}
                for census_id, code in [(101, 12), (404, 44), (504, 999), (7777, 13)]
            ],
            "label_overrides": [
                {"pattern": pattern, "label": label}
                for pattern, label in [
                    ("ÑA", 1),
                    ("ña", 1),
                    ("solri", 0),
                    ("dorca", 0),
                    ("a.", 1),
                    ("be", 1),
                ]
            ],
        }
        tables["premises"] += [tables["premises"][5]] * (len(tables["premises"]) // 3)
        for name, rows in tables.items():
            write_raw(
                folder / f"{name}.parquet", name, self.random.sample(rows, len(rows))
            )
        for name, rows in self._histories(tables).items():
            write_raw(folder / f"{name}.parquet", name, rows)
        return str(folder)

    def _histories(
        self, current_tables: Mapping[str, list[dict]]
    ) -> dict[str, list[dict]]:
        """Build historical snapshots with late-arriving rows, some arriving at month end or the day after."""

        def with_snapshot_dates(row: dict, day: date) -> dict:
            late_dates = (
                day + timedelta(500),
                date(2025, 6, 30),
                date(2025, 7, 1),
                date(2026, 7, 1),
            )
            return row | {
                "snapshot": day,
                "known_from": self._sometimes(
                    day + timedelta(30), *late_dates, chance=0.3
                ),
            }

        snapshot_dates = [date(year, 7, 1) for year in (2022, 2023, 2024, 2025)]
        population = (
            with_snapshot_dates(row, day)
            for day in snapshot_dates
            for row in self._register()
        )
        prices = (
            with_snapshot_dates(
                row
                | {
                    "precio_m2_registradores": self._sometimes(
                        self.random.uniform(2e3, 4e3), math.nan, 0.0
                    )
                },
                day,
            )
            for day in snapshot_dates
            for row in current_tables["registry_prices"]
        )
        releases = (
            with_snapshot_dates(row, date((row["periodo"] or 2020) + 2, 4, 1))
            for row in current_tables["income_indicators"][::5]
        )
        return {
            "population_history": self._spoil(population, copies=True),
            "registry_price_history": self._spoil(prices),
            "income_releases": self._spoil(releases, copies=True),
            "label_override_history": [
                with_snapshot_dates(row, day)
                for row, day in zip(
                    current_tables["label_overrides"], snapshot_dates * 2
                )
            ],
        }

    def _sometimes(
        self, default: object, *alternatives: object, chance: float = 0.1
    ) -> object:
        return (
            self.random.choice(alternatives)
            if self.random.random() < chance
            else default
        )

    def _spelling(self, code: int) -> str:
        name = self.names[code]
        return self._sometimes(
            name,
            name[1:],
            name.lower(),
            f"\t{name}\xa0",
            name[:4] + "x" + name[4:],
            chance=0.3,
        )

    def _spoil(
        self, rows: Iterable[dict], keep: Iterable[str] = (), copies: bool = False
    ) -> list[dict]:
        """Duplicate some rows with a new ``seq``, inject nulls, and add exact duplicates if ``copies`` is set."""
        rows = [row for row in rows for _ in range(self._sometimes(1, 2))]
        rows = [
            {
                name: (
                    value if name in keep else self._sometimes(value, None, chance=0.02)
                )
                for name, value in row.items()
            }
            | {"seq": seq}
            for seq, row in enumerate(self.random.sample(rows, len(rows)))
        ]
        return rows + self.random.sample(rows, len(rows) // 20 if copies else 0)

    def _census(self) -> tuple[list[dict], list[dict]]:
        activity_names = [
            "BAR",
            "bares típicos",
            "CAFÃ‰",
            "Café",
            "FARMACIA",
            "BARBERIA",
            " PIZZERÍA 2",
            "NULO EN ORIGEN",
        ]
        premises, activities = [], []
        for premises_id in range(130):
            code = self.random.choice([11] * 8 + list(self.names)[:-1])
            activity_name = self.random.choice(activity_names)
            months = self._sometimes(
                STUDY_CALENDAR.codes,
                STUDY_CALENDAR.codes[20:],
                ["202401", "202402"],
                chance=0.4,
            )
            for month in (
                month
                for month in months
                if month != "202308" and self.random.random() < 0.9
            ):
                common_fields = {
                    "fecha": self._sometimes(
                        month, "202213", "202201", " 20230", "", chance=0.01
                    ),
                    "id_local": premises_id,
                    "id_distrito_local": code // 10,
                    "id_barrio_local": code // 10 * 100 + code % 10,
                    "fx_carga": (
                        self._sometimes(
                            datetime(int(month[:4]), int(month[4:]), 26),
                            datetime(2025, 2, 1),
                        )
                        if month > "2023"
                        else datetime(2022, 12, 31)
                    ),
                }
                premises.append(
                    common_fields
                    | {
                        "desc_distrito_local": f"D{code // 10}  ",
                        "desc_barrio_local": (
                            "RENAMED"
                            if code in (44, 54, 64)
                            else self._spelling(code).upper()
                        ),
                        "coordenada_x_local": self._sometimes(
                            f"{435000 + 97 * code},25", "", "NaN", "1d", " 4.4e5\t"
                        ),
                        "coordenada_y_local": self._sometimes(
                            f"{4470000 + 61 * premises_id}.5", "0", "4.470.000"
                        ),
                        "desc_situacion_local": self._sometimes("Abierto", "Cerrado"),
                        "rotulo": self._sometimes(
                            "la esquina", "", "ï»¿NiÃ±o", "âÂ€x", "кафе"
                        ),
                        "cod_postal": (
                            self._sometimes("28001", "28002", "", chance=0.5)
                            if month > "2023"
                            else None
                        ),
                        "hora_apertura1": self._sometimes(None, "09:00"),
                    }
                )
                activities += [
                    common_fields
                    | {
                        "id_seccion": "I",
                        "desc_seccion": "MESA",
                        "id_division": "56",
                        "desc_division": f"DIVISION {premises_id % 3}",
                        "id_epigrafe": self._sometimes("0561", "5610", "5610.0"),
                        "desc_epigrafe": self._sometimes(
                            activity_name, *activity_names
                        ),
                        "fx_datos_ini": self._sometimes(
                            "01/02/2020",
                            "2031-01-01",
                            "30/02/2020",
                            "1/2/2020",
                            "199901",
                        ),
                    }
                    for _ in range(self._sometimes(1, 0, 3, chance=0.2))
                ]
        return premises, activities

    def _register(self) -> Iterator[dict]:
        count_columns = (
            "espanoleshombres",
            "espanolesmujeres",
            "extranjeroshombres",
            "extranjerosmujeres",
        )
        for code in (code for code in self.names if code // 10 != 8 and code != 22):
            for age in (
                "5 ",
                "17",
                "18",
                "29.5",
                "30",
                "64",
                " 100 o+ ",
                "100 o +",
                "?",
            ):
                yield {name: self.random.randrange(40) for name in count_columns} | {
                    "desc_distrito": f"D{code // 10} ",
                    "desc_barrio": self.names[code],
                    "cod_dist_barrio": code // 10 * 100 + code % 10,
                    "cod_dist_seccion": code,
                    "cod_seccion": 1,
                    "cod_edad_int": "?" if code == 33 else age,
                }

    def _income(self) -> Iterator[dict]:
        for district in range(1, 9):
            for indicator in (MEAN_INDICATOR, MEDIAN_INDICATOR, "Otro")[
                district == 5 :
            ]:
                for year in (2021, 2022, 2023, 2024)[
                    : 2 if district == 6 else 3 + (district == 2)
                ]:
                    for _ in range(3):
                        amount = (
                            20 + 3 * district + 2 * (year - 2022) + self.random.random()
                        )
                        yield {
                            "municipios": self._sometimes(
                                "28079 Madrid", "28079 MADRID", "28005 Otra"
                            ),
                            "distritos": self._sometimes("", "0")
                            + f"28079{district:02} Madrid distrito {district:02}",
                            "indicador": indicator,
                            "periodo": year,
                            "total": self._sometimes(
                                f" {amount:.3f}", ".", "21,350", "NaN"
                            ),
                        }

    def _history(self) -> Iterator[dict]:
        for district in range(1, 9):
            for year in (2022, 2024, 2025, 2026)[: 3 if district == 7 else 4]:
                yield {
                    "distrito": f"D{district}",
                    "anio": year,
                    "precio_m2_eur": self._sometimes(
                        self.random.randrange(2, 6) * 1000.0, math.nan
                    ),
                    "pct_cambio_yoy": self._sometimes(
                        self.random.uniform(-3, 9), math.nan, 0.0
                    ),
                }

    def _catalogue(self) -> Iterator[dict]:
        for code, name in [*self.names.items(), (21, "Ensanche nuevo")]:
            surface_area = self._sometimes(
                f"{self.random.randrange(10**5, 10**6)},5", "0", "n/d", "1000"
            )
            yield {
                "coddis": code // 10,
                "nomdis": f"D{code // 10}",
                "cod_bar": code,
                "nombre": name,
                "area": surface_area,
            }
        yield {}

    def _registry(self) -> Iterator[dict]:
        for code in list(self.names)[4:]:
            yield {
                "barrio_nombre": self._spelling(code),
                "distrito": f"D{code // 10}",
                "precio_m2_registradores": self._sometimes(
                    self.random.randrange(20, 40) * 100.0, math.nan
                ),
            }

    def _points(self) -> Iterator[dict]:
        for code in self.names:
            yield {
                "barrio_nombre": self._spelling(code),
                "latitud": self._sometimes(
                    self.random.uniform(40.39, 40.44), math.nan, 0.0, -3.7
                ),
                "longitud": self.random.uniform(-3.71, -3.67),
            }


def census_lines(files: Mapping[str, bytes]) -> Iterator[dict]:
    """Yield ``census_lines`` rows from file contents keyed by relative path."""
    for path, content in files.items():
        folder, _, file_name = path.rpartition("/")
        for line_no, line in enumerate(
            content.removesuffix(b"\n").split(b"\n"), start=1
        ):
            yield {
                "folder": folder,
                "file_name": file_name,
                "line_no": line_no,
                "line_bytes": line,
            }


_LOCATION_HEADER = (
    "id_barrio_local;desc_barrio_local;coordenada_x_local;coordenada_y_local"
)
_ACTIVITIES_CSV = b"id_local;id_epigrafe;desc_epigrafe\n1;5610;BAR\n"

EDGE_CASE_FILES = {
    "north/202301_locales.csv": (
        f'\ufeff"id_local"; rotulo ;{_LOCATION_HEADER}\r\n'
        '1;"CAFÉ; ""EL SOL""";101;OLMO;440000,5;4474000,5\r\n'
        "\r\n"
        "2.0; padded ;101.0;OLMO;1;2\r\n"
        "3;short\r\n"
        "4;long;101;OLMO;1;2;\r\n"
        'S/N;"NA";x;OLMO;1;2\r\n'
        ";no id;101;OLMO;1;2\r\n"
        '5;"never closed;101;OLMO;1;2\r\n'
        "2.0; padded ;101.0;OLMO;1;2\r\n"
    ).encode(),
    "north/202301_actividades.csv": (
        "\n?desc_epigrafe;id_local;id_epigrafe;rotulo;cod_postal\n"
        "TODO A 2 €;1;007;shadowed;28001\nCAFÉ;1;NULL;shadowed;\nBAR;2;1;;\nBAR;3;1;shadowed;\nBAR;;1;;\n"
    ).encode("cp1252"),
    "north/202302_locales.csv": b"id_local;mesas_es;id_terraza\n1;2;3\n",
    "north/202302_locales_v2.csv": b"id_local\n1\n",
    "north/202302_actividades.csv": _ACTIVITIES_CSV,
    "north/202303_locales.csv": b"id_local\n1\n",
    "north/202303_actividades.csv": b"id_local;ID_EPIGRAFE\n1;2\n",
    "north/202304_locales.csv": b"\n\r\n",
    "north/202304_actividades.csv": _ACTIVITIES_CSV,
    "north/202305_LOCALES.csv": b"id_local\n1\n",
    "north/202305_actividades.csv": _ACTIVITIES_CSV,
    "north/202501_locales.csv": b"id_local;only_in_2025\n",
    "north/202501_actividades.csv": _ACTIVITIES_CSV,
    "north/readme.txt": b"not a census file\n",
    "south side+1/202401_locales.csv": b"id_local;ROTULO;rotulo;year;a.b`c\n1;\xd1\x81;x;1999;\\\nid_local;ROTULO\n",
    "south side+1/202401_actividades.csv": _ACTIVITIES_CSV,
}
