"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from shelfrank.sources.tables import small_table

SYLLABLES = "ba be di do fu ga hi jo ka le mi no pu ra se ti vo wu xé zü 字".split()

# Names of the operators' own output and intermediate columns.
CLASHING_COLUMNS = (
    "hash position marks spans kept count row node root line lines score fingerprint component_id"
    " start end length n_words n_removed seed item_id lang_pred turns words offset"
).split()


def random_text(n_words, seed):
    """Generate random words such that texts with different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 6))) for _ in range(n_words)
    )


def replace_words(text, *positions):
    words = text.split(" ")
    return " ".join(
        f"other{i}" if i in positions else word for i, word in enumerate(words)
    )


def make_documents(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from the rows, with extra columns whose names collide with the operators' own."""
    df = small_table(spark, rows, schema)
    return df.withColumns(
        {name: lit("clash") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def with_edge_case_rows(texts):
    """Convert a dict of texts by id to rows, adding null, empty and blank texts, duplicates, and null and extreme ids."""
    edge_cases = [
        (-(2**63), None),
        (2**63 - 1, ""),
        (-5, " \t\n\r"),
        (-4, "x"),
        (-3, "\0\0 \U0001f600"),
        (None, "no id"),
    ]
    first_row = next(iter(texts.items()))
    return [*texts.items(), *edge_cases, first_row, (first_row[0], " ")]


def canonical_texts_by_id(rows):
    """Return the text that corpus-level operators select for each non-null id, in id order."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
