"""Small synthetic corpora, and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

WORDS = [
    "".join(parts)
    for parts in product("bdfgklmnprst", "aeiou", "lmnrs", ["", "a", "en"])
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "document Fingerprint kept row spans score words n_words removed_lines piece_ids c0 a.b".split()


def prose(seed: object, num_words: int) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    return " ".join(random.Random(str(seed)).choices(WORDS, k=num_words))


EDGE_CASE_ROWS = [
    (9000, None),
    (9001, ""),
    (9002, " \t\n\x0b\x0c\r"),
    (9003, "Ärger İstanbul 😀 中文\xa0nbsp\x00nul \x1cfs\u2028ls"),
    (9004, prose("repeated", 30)),
    (9004, prose("repeated", 30)),
    (9005, prose("one of two", 30)),
    (9005, prose("other of two", 30)),
    (None, prose("no id", 30)),
    (9006, prose("long", 70_000)),
    (9007, "z" * 200_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of id, text and ``extra_schema``, plus null and conflicting columns."""
    docs = create_dataframe(
        spark, f"doc_id long, text string{extra_schema and ', '}{extra_schema}", rows
    )
    optional_types = {"lang": "string", "source": "string", "n_chars": "long"}
    null_columns = {
        n: lit(None).cast(dtype)
        for n, dtype in optional_types.items()
        if n not in docs.columns
    }
    return docs.repartition(2).withColumns(
        null_columns | dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def brute_force_components(nodes: Iterable, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, by checking all pairs."""
    nodes, roots = sorted(nodes), {}
    for root in nodes:
        stack = [] if root in roots else [root]
        roots.setdefault(root, root)
        while stack:
            node = stack.pop()
            neighbors = [
                other for other in nodes if other not in roots and has_edge(node, other)
            ]
            roots.update(dict.fromkeys(neighbors, root))
            stack += neighbors
    return roots
