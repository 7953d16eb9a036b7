"""Brute-force Python reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations, groupby

import numpy as np
import xxhash


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def bytes_of(text: str | None) -> bytes:
    return (text or "").encode()


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def remove_repeated_spans(
    docs: Sequence[tuple], tokenize: Callable, window: int
) -> Iterable[tuple]:
    """Return (document ID, token count, removed spans, remaining tokens) for each input row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {doc[:2] for doc in docs}, key=lambda doc: (doc[0] is None, doc[0])
    ):
        tokens = tokenize(text)
        removal_mask = [False] * len(tokens)
        for start in range(len(tokens) - window + 1):
            if tokens[start : start + window] in seen:
                removal_mask[start : start + window] = [True] * window
            seen.add(tokens[start : start + window])
        runs = [
            list(positions)
            for removed, positions in groupby(
                range(len(tokens)), removal_mask.__getitem__
            )
            if removed
        ]
        remaining_tokens = [
            token for token, removed in zip(tokens, removal_mask) if not removed
        ]
        results[doc_id, text] = (
            doc_id,
            len(tokens),
            [(run[0], run[-1] + 1) for run in runs],
            remaining_tokens,
        )
    return [results[doc[:2]] for doc in docs]


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_counts = Counter(
        words[start : start + 3] for start in range(len(words) - 2)
    )
    repeated_starts = [
        start
        for start in range(len(words) - 2)
        if trigram_counts[words[start : start + 3]] > 1
    ]
    repeated_positions = {
        start + offset for start in repeated_starts for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_simhash(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def linked_groups(
    fingerprints: Iterable[int], max_distance: int = 3
) -> set[frozenset[int]]:
    """Return the connected components of unsigned fingerprints, linking pairs within Hamming ``max_distance``."""
    unvisited = np.array(sorted(set(fingerprints)), np.uint64)
    components = set()
    while len(unvisited):
        component = [unvisited[0]]
        unvisited = unvisited[1:]
        for member in component:
            is_adjacent = np.bitwise_count(unvisited ^ member) <= max_distance
            component += list(unvisited[is_adjacent])
            unvisited = unvisited[~is_adjacent]
        components.add(frozenset(map(int, component)))
    return components


def mix_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Compute each source's target size from cycling weights 5, 2, 1, redistributing any excess over three epochs."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in targets if targets[name] > 3 * sizes[name]]
        if not over_cap:
            return targets | capped
        for name in over_cap:
            capped[name] = 3.0 * sizes[name]
            del weights[name]


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def periodic_runs(
    words: Sequence[str], min_words: int = 12
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each periodic run by testing every period at every position."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        bounds = np.flatnonzero(
            np.diff(np.r_[False, word_ids[period:] == word_ids[:-period], False])
        ).reshape(-1, 2)
        for start, end in bounds[
            bounds[:, 1] - bounds[:, 0] >= max(min_words - period, period)
        ].tolist():
            min_periods.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(words: Sequence[str], runs: Iterable[tuple[int, int, int]]) -> str:
    dropped = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    return " ".join(
        word for position, word in enumerate(words) if position not in dropped
    )


def phrase_counts(
    docs: Iterable[tuple[str | None, str | None]], max_words: int
) -> Counter:
    """Count n-grams in (text, language) rows, keyed by (language, n-gram). The empty n-gram holds the word total."""
    counts = Counter()
    for text, lang in docs:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = words_of(segment)
            for start in range(len(words)):
                stops = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, words[start:stop])
                    for stop in stops
                )
    return counts


def collocations(counts: Counter, min_count: int) -> list[tuple]:
    """Return (language, phrase, count, score, split index, left count, right count, language word total) rows."""
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) >= 2 and count >= min_count
    }
    subsumed = {
        (lang, words[start:stop])
        for (lang, words), count in candidates.items()
        for start, stop in combinations(range(len(words) + 1), 2)
        if stop - start < len(words)
        and 100 * count >= 80 * counts[lang, words[start:stop]]
    }
    rows = []
    for (lang, words), count in candidates.items():
        splits = [
            (split, counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        weakest_split = min(
            (2_000_000 * count // (left + right), split, left, right)
            for split, left, right in splits
        )
        rows += (
            []
            if (lang, words) in subsumed
            else [(lang, " ".join(words), count, *weakest_split, counts[lang, ()])]
        )
    return rows


def shingle_set(text: str | None, shingle_size: int) -> frozenset[tuple[str, ...]]:
    words = words_of(ascii_lower(text))
    return frozenset(
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def jaccard_groups(
    docs: Sequence[tuple], shingle_size: int, threshold_percent: int = 80
) -> list[tuple]:
    """Cluster documents by the Jaccard similarity of their shingle sets.

    Return (document ID, distinct shingle count, lowest ID in its component, whether it has that ID) for each row.
    """
    shingle_sets = [shingle_set(doc[1], shingle_size) for doc in docs]
    components = [{row} for row in range(len(docs))]
    for i, j in combinations(range(len(docs)), 2):
        min_size, max_size = sorted([len(shingle_sets[i]), len(shingle_sets[j])])
        if (
            min_size
            and 100 * min_size >= threshold_percent * max_size
            and components[i] is not components[j]
        ):
            intersection_size = len(shingle_sets[i] & shingle_sets[j])
            if 100 * intersection_size >= threshold_percent * (
                min_size + max_size - intersection_size
            ):
                merged = components[i] | components[j]
                for row in merged:
                    components[row] = merged
    min_ids = [
        min(
            (docs[row][0] for row in component if docs[row][0] is not None),
            default=None,
        )
        for component in components
    ]
    return [
        (doc[0], len(shingles), min_id, doc[0] == min_id)
        for doc, shingles, min_id in zip(docs, shingle_sets, min_ids)
    ]
