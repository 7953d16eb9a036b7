"""Small synthetic test corpora covering the edge cases and dirty rows found in real data."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their internal and output columns.
COLLIDING_COLUMN_NAMES = [
    "_id",
    "_tie",
    "_row",
    "block",
    "start",
    "removed",
    "KEPT",
    "n_words",
    "fingerprint",
    "host",
    "size",
    "row_id",
    "score",
    "pool",
    "name",
    "given",
    "taken",
    "sections",
    "with.dot",
]


def make_unique_text(seed: int, num_words: int) -> str:
    """Generate random text that is very unlikely to overlap with text from another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzñé", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def make_repetitive_documents(
    seed: int, num_docs: int, alphabet: list[str], max_runs: int
) -> list[tuple[int, str]]:
    """Generate documents with long runs over a small alphabet, producing repeats of varying length and overlap."""
    rng = random.Random(seed)
    doc_ids = rng.sample(range(-50, 50 * num_docs), num_docs)
    return [
        (
            doc_id,
            "".join(
                token * rng.choice([1, 1, 1, 2, 7])
                for token in rng.choices(alphabet, k=num_runs)
            ),
        )
        for doc_id, num_runs in zip(doc_ids, rng.choices(range(max_runs), k=num_docs))
    ]


def make_edge_case_documents() -> list[tuple]:
    passage = make_unique_text(1, 60)
    article = make_unique_text(2, 400)
    rows = [
        (7, None, "a"),
        (8, "", "a"),
        (9, " \t\n\x0b\x0c\r ", None),
        (10, "one", "b"),
        (11, "Two  WORDS", ""),
        (-5, f"{make_unique_text(3, 70)} {passage}\n{make_unique_text(4, 30)}", "a"),
        (12, f"{passage} {make_unique_text(5, 80)}", None),
        (13, article, "b"),
        (13, article, "b"),
        (14, article, "a"),
        (15, article.replace(article.split()[200], "changed"), "c"),
        (16, article.upper(), "c"),
        (17, "again " * 300, "c"),
        (18, f"{passage}\n\n{passage}\n \n{passage} \n{passage}", "Z"),
        (19, "no break here \x1c\x00 #*$%&|<> \U0001f642 É " * 12, "é"),
        (20, f"{make_unique_text(6, 40_000)} {passage} {make_unique_text(6, 25)}", "a"),
        (None, f"{make_unique_text(7, 55)} {passage}", "b"),
        (2**63 - 2, make_unique_text(8, 90), "b"),
    ]
    return [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, text, source in rows
    ]
