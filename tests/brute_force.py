"""Brute-force Python reference implementations for logic that cannot be expressed in SQL."""

import csv
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq

from areashift.periods import STUDY_CALENDAR

NULL_MARKERS = {
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
}
RENAMED = {
    "id_local": "local_id",
    "desc_epigrafe": "descripcion_actividad",
    "fx_datos_ini": "fecha_apertura",
}


@dataclass
class ParsedFile:
    encoding: str
    columns: list[str]
    records: dict[int, dict[str, str | None]]
    padded: int
    skipped: int


def split_line(line: str) -> list[str]:
    """Split a semicolon-delimited line. Malformed quoting yields more fields than any header, so the row is skipped."""
    try:
        return next(csv.reader([line], delimiter=";", strict=True))
    except csv.Error:
        return [line] * 1000


def parse_file(content: bytes) -> ParsedFile:
    for encoding in ("utf-8", "cp1252", "latin-1"):
        try:
            text = content.removeprefix(b"\xef\xbb\xbf").decode(encoding)
            break
        except UnicodeDecodeError:
            continue
    lines = {
        line_no: line.rstrip("\r")
        for line_no, line in enumerate(text.split("\n"), start=1)
    }
    rows = {line_no: split_line(line) for line_no, line in lines.items() if line}
    columns = (
        [name.strip().lstrip("?").strip() for name in rows.pop(min(rows))]
        if rows
        else []
    )
    records = {
        line_no: dict.fromkeys(columns)
        | {
            name: value
            for name, value in zip(columns, row)
            if value not in NULL_MARKERS
        }
        for line_no, row in rows.items()
        if len(row) <= len(columns)
    }
    padded_count = sum(len(row) < len(columns) for row in rows.values())
    return ParsedFile(
        encoding, columns, records, padded_count, len(rows) - len(records)
    )


class ParsedCensusFiles:
    """Reassembles and parses each file in a ``census_lines`` table."""

    def __init__(self, data_dir: str) -> None:
        self.contents = defaultdict(bytes)
        for row in (
            pq.read_table(f"{data_dir}/census_lines.parquet")
            .sort_by("line_no")
            .to_pylist()
        ):
            self.contents[row["folder"], row["file_name"]] += row["line_bytes"] + b"\n"
        self.files = {
            key: parse_file(content)
            for key, content in self.contents.items()
            if key[1].endswith(".csv")
        }

    def chosen(self, folder: str, month: str, kind: str) -> ParsedFile | None:
        names = [
            name
            for file_folder, name in self.files
            if file_folder == folder and name.startswith(month) and kind in name
        ]
        return self.files[folder, min(names)] if names else None

    def verdicts(self) -> Iterator[tuple[str, str, str, list[str]]]:
        for folder in {folder for folder, _ in self.contents}:
            for month in STUDY_CALENDAR.codes:
                premises = self.chosen(folder, month, "locales")
                activities = self.chosen(folder, month, "actividades")
                if not premises or not activities:
                    yield folder, month, "missing_file", []
                elif missing_columns := {
                    "id_local",
                    "id_epigrafe",
                    "desc_epigrafe",
                } - set(activities.columns):
                    yield folder, month, "bad_activities", sorted(missing_columns)
                elif terrace_columns := {
                    "id_terraza",
                    "mesas_es",
                    "sillas_es",
                    "id_periodo_terraza",
                } & set(premises.columns):
                    yield folder, month, "terraces", sorted(terrace_columns)
                elif "id_local" not in premises.columns:
                    yield folder, month, "bad_premises", ["id_local"]
                else:
                    yield folder, month, "accepted", []

    def accepted(self) -> Iterator[tuple[str, str, ParsedFile, ParsedFile]]:
        for folder, month, status, _ in self.verdicts():
            if status == "accepted":
                yield folder, month, self.chosen(folder, month, "locales"), self.chosen(
                    folder, month, "actividades"
                )

    def joined(self) -> Iterator[dict]:
        for folder, month, premises, activities in self.accepted():
            activities_by_id = defaultdict(list)
            for line_no, activity in activities.records.items():
                if activity["id_local"] is not None:
                    activities_by_id[activity["id_local"]].append((line_no, activity))
            for premises_line, record in premises.records.items():
                for activity_line, activity in activities_by_id[record["id_local"]] or [
                    (None, {})
                ]:
                    cells = {
                        RENAMED.get(name, name): value
                        for name, value in (activity | record).items()
                    }
                    yield cells | {
                        "cells": cells,
                        "folder": folder,
                        "fecha": month,
                        "year": int(month[:4]),
                        "premises_line": premises_line,
                        "activity_line": activity_line,
                    }

    def column_presence(self) -> Iterator[tuple[int, str, bool, int, int]]:
        columns_by_year = defaultdict(set)
        for _, month, premises, activities in self.accepted():
            columns_by_year[int(month[:4])] |= {
                RENAMED.get(name, name)
                for name in premises.columns + activities.columns
            }
        row_counts = Counter(row["year"] for row in self.joined())
        for position, name in enumerate(
            sorted(set().union(*columns_by_year.values())), start=1
        ):
            yield from (
                (year, name, name in columns_by_year[year], position, row_counts[year])
                for year in columns_by_year
            )


def matched_characters(a: str, b: str) -> int:
    """Count matching characters using Ratcliff/Obershelp.

    Find the longest common substring (earliest in ``a``, then in ``b``) and recurse on both sides of it.
    """
    for size in range(min(len(a), len(b)), 0, -1):
        for i in range(len(a) - size + 1):
            j = b.find(a[i : i + size])
            if j >= 0:
                return (
                    size
                    + matched_characters(a[:i], b[:j])
                    + matched_characters(a[i + size :], b[j + size :])
                )
    return 0


def similarity(a: str, b: str) -> float:
    return 2 * matched_characters(a, b) / len(a + b) if a + b else 1.0


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        np.mean(
            (1 + np.sign(scores[labels == 1, np.newaxis] - scores[labels == 0])) / 2
        )
    )


def z_scores(values: np.ndarray) -> np.ndarray:
    has_variance = values.min(axis=0) < values.max(axis=0)
    return np.where(
        has_variance,
        (values - values.mean(axis=0)) / np.where(has_variance, values.std(axis=0), 1),
        0,
    )


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix with infinity on the diagonal."""
    return np.linalg.norm(points[:, np.newaxis] - points, axis=2) + np.diag(
        [np.inf] * len(points)
    )


def great_circle_km(point1: tuple[float, float], point2: tuple[float, float]) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    h = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def logistic_fit(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps and return its probabilities. The intercept is not penalised."""
    design = np.column_stack([np.ones(len(features)), features])
    ridge = l2_penalty * np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        fitted = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T @ (design * (fitted * (1 - fitted))[:, np.newaxis]) + ridge
        weights -= 0.5 * np.linalg.solve(
            hessian, design.T @ (fitted - targets) + ridge @ weights
        )
    return fitted


def platt_fit(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return logistic_fit(
        scores,
        np.where(labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)),
        0,
    )


def isotonic_fit(scores: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit an isotonic regression using the max-min formula over the label means of all contiguous score ranges."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    cum_positives, cum_counts = (
        np.cumsum([0, *np.bincount(inverse, weights)]) for weights in (labels, None)
    )
    fitted = [
        max(
            (
                (cum_positives[i + 1 :] - cum_positives[start])
                / (cum_counts[i + 1 :] - cum_counts[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(len(unique_scores))
    ]
    return [fitted[i] for i in inverse]


def t_test_p(r: float, n: int) -> float:
    """Return the two-sided p-value of a correlation by integrating the density of ``asin(r)`` under independence."""

    def tail_mass(start: float) -> float:
        angles = np.linspace(start, math.pi / 2, 200_001)
        return np.trapezoid(np.cos(angles) ** (n - 3), angles)

    return tail_mass(math.asin(min(abs(r), 1))) / tail_mass(0)


def shapley(
    predict: Callable[[np.ndarray], np.ndarray],
    instance: np.ndarray,
    background: np.ndarray,
    feature_orders: list | None = None,
) -> np.ndarray:
    """Return each feature's mean marginal contribution over ``feature_orders`` (default: all permutations)."""
    ranks = np.argsort(
        list(permutations(range(len(instance))))
        if feature_orders is None
        else feature_orders
    )
    coalition_masks = ranks[:, np.newaxis] < np.arange(len(instance) + 1)[:, np.newaxis]
    rows = np.where(coalition_masks[:, :, np.newaxis], instance, background).reshape(
        -1, len(instance)
    )
    contributions = np.diff(
        predict(rows).reshape(len(ranks), len(instance) + 1, -1).mean(axis=2)
    )
    return np.take_along_axis(contributions, ranks, axis=1).mean(axis=0)
