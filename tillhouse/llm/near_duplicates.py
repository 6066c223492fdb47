"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are scanned once to compute their fingerprints. Fingerprints are deduplicated before any
comparison, so exact copies add no comparison cost. The distinct fingerprints are linked by the
bit-sliced search in ``hamming`` and then grouped into connected components.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tillhouse.llm.hamming import find_hamming_groups
from tillhouse.llm.links import find_linked_components
from tillhouse.llm.texts import document_key, map_texts, unique_column_name
from tillhouse.operators.joins import salted_join
from tillhouse.sources.scratch import materialize, temporary_folder

_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, radius: int = 2, bucket_limit: int = 8192
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each row.

    Fingerprints are linked when their Hamming distance is at most ``radius``, and ``component_id``
    is the smallest ``doc_id`` in the component. Null and blank texts get fingerprint 0, which is
    linked like any other. Duplicate rows are preserved. Rows with a null ID are linked too, but
    never supply the component ID. ``bucket_limit`` caps how much one task compares at once and
    does not affect the result.
    """
    components_df = _assign_components(docs, shingle, radius, bucket_limit)
    return components_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, bucket_limit: int = 8192
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, with all of its columns.

    Ties on the ID are broken by the text hash, and duplicate rows are reduced to one.
    """
    key_col = unique_column_name(docs, "document")
    components_df = _assign_components(docs, shingle, radius, bucket_limit)
    min_id_df = components_df.filter(col("doc_id").eqNullSafe(col("component_id")))
    canonical_keys_df = (
        min_id_df.groupBy("component")
        .agg(F.min("document").alias(key_col))
        .select(key_col)
    )
    distinct_df = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_df.join(canonical_keys_df, key_col, "left_semi").drop(key_col)


def simhash(text: bytes, shingle: int) -> int:
    """Return the signed SimHash: a bit is set if over half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle`` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _assign_components(
    docs: DataFrame, shingle: int, radius: int, bucket_limit: int
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> list:
        return [[simhash(text, shingle) for text in texts.to_pylist()]]

    keyed_df = docs.select("doc_id", document_key().alias("document"), "text")
    fingerprints_df = materialize(
        map_texts(
            keyed_df, compute_fingerprints, "fingerprint long", keyed_df.columns[:2]
        )
    )
    with temporary_folder(docs.sparkSession) as scratch_dir:
        distinct_df = materialize(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min("doc_id").alias("least_id")
            ),
            scratch_dir,
        )
        groups_df = find_hamming_groups(
            distinct_df, radius, scratch_dir, bucket_limit=bucket_limit
        )
        components_df = find_linked_components(
            groups_df.select("root", "fingerprint").toDF("a", "b")
        )
        members_df = components_df.select(col("node").alias("fingerprint"), "component")
        assigned_df = distinct_df.join(members_df, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
        assigned_df = materialize(assigned_df, scratch_dir)
        component_ids_df = assigned_df.groupBy("component").agg(
            F.min("least_id").alias("component_id")
        )
        labelled_df = materialize(
            salted_join(assigned_df, component_ids_df, ["component"], "fingerprint")
        )
    return salted_join(fingerprints_df, labelled_df, ["fingerprint"], "document")
