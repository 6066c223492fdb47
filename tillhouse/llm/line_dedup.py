"""Fuzzy line deduplication across a corpus.

1. Each line is normalised and hashed to a digest and a SimHash. Exact duplicates are merged by an
   aggregation, so even a line shared by a third of the corpus becomes a single row.
2. The distinct fingerprints are joined on pigeonhole blocks to form cells of candidates. Character
   n-gram fingerprints add cells for near-duplicates whose SimHashes are far apart.
3. Cells with the same first line, the pivot, form a bundle. Text is fetched only for candidates,
   once per bundle, in enough passes to keep each pass below half the corpus size. Edit similarity
   is verified for a pair that shares a cell only if the two lines are not already connected.
4. The verified links are grouped into connected components, and each keeps its first occurrence.

A line is identified and ordered by its ``place``, a struct of document key and line number.
"""

from __future__ import annotations

from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_except,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.functions.columns import let, named
from tillhouse.llm.gram_hashes import SHORT_LINE_THRESHOLD, count_chars
from tillhouse.llm.hamming import find_hamming_groups
from tillhouse.llm.line_bundles import NEW, SETTLED, STRAY, VISITOR, group_bundles
from tillhouse.llm.line_grams import build_gram_cells, line_tag
from tillhouse.llm.line_similarity import hash_lines
from tillhouse.llm.links import find_linked_components
from tillhouse.llm.texts import (
    DEFAULT_CHUNK_SIZE,
    to_list_array,
    document_key,
    map_chunks,
    map_texts,
    sizes_to_offsets,
    columns_except,
    unique_column_name,
    text_or_empty,
)
from tillhouse.operators.joins import lookup_join, salted_join
from tillhouse.sources.scratch import materialize, releasing_shuffles, temporary_folder

_LINE_KEYS = ["fingerprint", "digest"]
_MAX_BROADCAST_KEYS = 3_000_000
# Blocks have only 12 or 13 bits at the default radius, so all buckets grow with the corpus. At this
# limit, one bucket level supports 260 million distinct lines and two support 1,000 times as many.
_BUCKET_LIMIT = 1 << 16
# Minimum size counted per line when sizing slices, which also caps the number of lines per slice.
_MIN_LINE_BYTES = 1024
# Per-line overhead of the pivot and place, and the size below which a second pass is not worthwhile.
_MEMBER_BYTES = 48
_MIN_PASS_BYTES = 96 << 20


def duplicate_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    radius: int = 4,
    slice_bytes: int = 2 << 20,
) -> DataFrame:
    """Return each ``document`` with duplicates and their sorted line numbers in ``removed_lines``.

    Two candidates are linked if 1 - edit distance / max length is at least ``similarity``, ignoring
    case, punctuation and extra spaces. Lines are candidates if their SimHashes differ in at most
    ``radius`` bits or they share an n-gram; see ``line_grams`` for the pairs that both can miss.
    Each connected component keeps the occurrence with the lowest ``doc_id`` and line number; null
    IDs sort first. Lines are split on line feeds, and those without a letter or digit are never
    duplicates. ``slice_bytes`` sets how much a task verifies at once and never affects the result.
    """
    keyed_df = docs.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    with temporary_folder(docs.sparkSession) as scratch, releasing_shuffles(
        docs.sparkSession
    ):
        lines_df = materialize(_explode_hashed_lines(keyed_df), scratch)
        total_bytes = lines_df.agg(F.sum("size")).first()[0] or 0
        with temporary_folder(docs.sparkSession) as search_dir:
            # Run the n-gram search first because it uses the most disk space.
            gram_pass_bytes = max(3 * total_bytes // 2, _MIN_PASS_BYTES)
            gram_cells_df = build_gram_cells(
                keyed_df, lines_df, similarity, gram_pass_bytes, search_dir
            )
            distinct_df = materialize(_aggregate_distinct_lines(lines_df), scratch)
            simhash_candidates_df = _find_simhash_candidates(
                distinct_df, radius, search_dir
            )
            gram_candidates_df = _find_gram_candidates(distinct_df, gram_cells_df)
            cells_df = materialize(
                simhash_candidates_df.union(gram_candidates_df), search_dir
            )
            candidates_df = materialize(_bundled(cells_df), scratch)
        link_dfs = []
        for shard_df in _shares(candidates_df, max(total_bytes // 2, _MIN_PASS_BYTES)):
            with temporary_folder(docs.sparkSession) as shard_dir:
                members_df = materialize(_join_line_text(shard_df, keyed_df), shard_dir)
                verified_df = _links(members_df, similarity, slice_bytes, shard_dir)
                link_dfs.append(materialize(verified_df.filter("a != b"), scratch))
        components_df = find_linked_components(reduce(DataFrame.union, link_dfs))

        repeated_df = salted_join(
            lines_df, distinct_df.filter("n > 1"), _LINE_KEYS, "place", "inner"
        )
        exact_duplicates_df = repeated_df.filter("place != first").select("place.*")
        near_duplicates_df = components_df.filter("node != component").select("node.*")
        removed_lines = sort_array(collect_set("number")).alias("removed_lines")
        return materialize(
            _collect_by_keys(
                exact_duplicates_df.union(near_duplicates_df),
                ["document"],
                removed_lines,
            )
        )


def dedup_lines(docs: DataFrame, **options) -> DataFrame:
    """Remove duplicate lines from ``text`` and record their line numbers in ``removed_lines``.

    An existing ``removed_lines`` column is replaced; all other columns are preserved. A null text
    or one without duplicates is unchanged, and a text with every line removed becomes empty. Rows
    with the same ID and text are deduplicated. ``options`` are passed to ``duplicate_lines``.
    """
    removed_col = unique_column_name(docs, "removed_lines")
    keep_cols = map(named, columns_except(docs, ["removed_lines"]))
    return _remove_duplicate_lines(docs, removed_col, options).select(
        *keep_cols, col(removed_col).alias("removed_lines")
    )


def drop_duplicate_lines(docs: DataFrame, **options) -> DataFrame:
    """Like ``dedup_lines``, but keep only the input columns and drop documents that become blank."""
    removed_col = unique_column_name(docs, "removed_lines")
    deduped_df = _remove_duplicate_lines(docs, removed_col, options)
    return deduped_df.filter((size(removed_col) == 0) | col("text").rlike(r"\S")).drop(
        removed_col
    )


def _remove_duplicate_lines(
    docs: DataFrame, removed_col: str, options: dict
) -> DataFrame:
    key_col = unique_column_name(docs, "document")
    duplicates_df = duplicate_lines(docs, **options).toDF(key_col, removed_col)

    def concat_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), removed_col)
        return array_join(transform(line_numbers, lambda number: lines[number]), "\n")

    deduped_text = let(split("text", "\n"), concat_remaining_lines)
    text = when(col(removed_col).isNull(), col("text")).otherwise(deduped_text)
    distinct_docs_df = docs.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    joined_df = distinct_docs_df.join(duplicates_df, key_col, "left").drop(key_col)
    return joined_df.withColumns(
        {"text": text, removed_col: coalesce(removed_col, array())}
    )


def _explode_hashed_lines(keyed_df: DataFrame) -> DataFrame:
    """Return one row per line that has words, with its byte ``size`` and normalised ``length``.

    Normalised lines that need short n-grams are stored in ``short`` to avoid another corpus scan.
    """
    schema = (
        "number array<int>, fingerprint array<long>, digest array<long>, "
        "length array<int>, short array<binary>, size array<int>"
    )
    features_df = map_texts(
        keyed_df, _compute_line_features, schema, ["document"], DEFAULT_CHUNK_SIZE
    )
    lines_df = features_df.select(
        "document", inline(arrays_zip(*features_df.columns[1:]))
    )
    return lines_df.select(_place(), "size", "length", "short", *_LINE_KEYS)


def _compute_line_features(texts: pa.Array) -> list[pa.ListArray]:
    texts = texts.to_pylist()
    line_numbers, *hashes, normalized = hash_lines(
        texts, partial(pa.array, type=pa.binary())
    )
    lines_per_text = line_numbers.value_lengths().to_numpy()
    normalized = normalized.flatten()
    lengths = count_chars(normalized)
    short_lines = normalized.take(
        pa.array(np.arange(len(normalized)), mask=lengths > SHORT_LINE_THRESHOLD)
    )
    newline_offsets = np.flatnonzero(
        np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8) == ord("\n")
    )
    first_line_indices = newline_offsets.searchsorted(
        sizes_to_offsets([len(text) + 1 for text in texts])[:-1]
    )
    sizes = (
        np.diff(newline_offsets)[
            np.repeat(first_line_indices, lines_per_text)
            + line_numbers.flatten().to_numpy()
        ]
        - 1
    )
    return [
        line_numbers,
        *hashes,
        *(
            to_list_array(values, lines_per_text)
            for values in (lengths, short_lines, sizes)
        ),
    ]


def _place() -> Column:
    return struct("document", "number").alias("place")


def _aggregate_distinct_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy(*_LINE_KEYS).agg(
        F.min("place").alias("first"),
        count("*").alias("n"),
        F.max("size").alias("size"),
    )


def _find_simhash_candidates(
    distinct_df: DataFrame, radius: int, scratch: str
) -> DataFrame:
    """Return ``(cell, place, size)`` for distinct lines within Hamming ``radius`` of another."""
    fingerprints_df = materialize(distinct_df.groupBy("fingerprint").count(), scratch)
    near_matches_df = find_hamming_groups(
        fingerprints_df,
        radius,
        scratch,
        key_blocks=1,
        bucket_limit=_BUCKET_LIMIT,
        max_splits=2,
    )
    exact_matches_df = fingerprints_df.filter("count > 1").select(
        xxhash64("fingerprint"), "fingerprint"
    )
    cells_df = (
        near_matches_df.select("cell", "fingerprint").union(exact_matches_df).distinct()
    )
    places_df = distinct_df.select(col("first").alias("place"), "size", "fingerprint")
    joined_df = salted_join(places_df, cells_df, ["fingerprint"], "place", "inner")
    return joined_df.select("cell", "place", "size")


def _find_gram_candidates(
    distinct_df: DataFrame, gram_cells_df: DataFrame
) -> DataFrame:
    """Return ``(cell, place, size)`` for distinct lines that share a character n-gram."""
    cells_df = gram_cells_df.repartition("tag").distinct()
    places_df = distinct_df.select(
        line_tag().alias("tag"), col("first").alias("place"), "size"
    )
    return cells_df.join(places_df, "tag").select("cell", "place", "size")


def _bundled(cells: DataFrame) -> DataFrame:
    """Group cells into bundles, with one ``(pivot, place, size, cells)`` row per bundle member."""
    pivots_df = cells.groupBy("cell").agg(F.min("place").alias("pivot"))
    with_pivot_df = salted_join(cells, pivots_df, ["cell"], "place", "inner")
    return _collect_by_keys(
        with_pivot_df, ["pivot", "place", "size"], collect_set("cell").alias("cells")
    )


def _collect_by_keys(rows: DataFrame, keys: list[str], agg_expr: Column) -> DataFrame:
    """Aggregate by ``keys``. A leading hash key speeds up the sort Spark uses to collect rows."""
    return rows.groupBy(xxhash64(*keys).alias("hash"), *keys).agg(agg_expr).drop("hash")


def _shares(candidates: DataFrame, pass_bytes: int) -> list[DataFrame]:
    """Hash-partition whole bundles into shards of up to roughly ``pass_bytes`` each."""
    total_bytes = candidates.agg(F.sum(col("size") + _MEMBER_BYTES)).first()[0] or 1
    num_shards = ceil(total_bytes / pass_bytes)
    shard_id = pmod(xxhash64("pivot"), lit(num_shards))
    return [candidates.filter(shard_id == index) for index in range(num_shards)]


def _join_line_text(candidates: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Add each candidate's ``line`` text.

    If few documents contain candidates, a broadcast semi-join drops the rest before the shuffle.
    """
    entries = collect_list(struct("place.number", "pivot", "cells")).alias("entries")
    entries_df = candidates.withColumn("document", col("place.document")).repartition(
        "document"
    )
    entries_df = _collect_by_keys(entries_df, ["document"], entries)
    keys_df = candidates.select(xxhash64("place.document").alias("key"))
    if keys_df.agg(approx_count_distinct("key")).first()[0] <= _MAX_BROADCAST_KEYS:
        broadcast_keys_df = broadcast(keys_df.distinct())
        keyed_df = keyed_df.join(
            broadcast_keys_df, xxhash64("document") == col("key"), "left_semi"
        )

    def attach_lines(lines: Column) -> Column:
        return transform(
            sort_array("entries"), lambda e: e.withField("line", lines[e.number])
        )

    matched_docs_df = keyed_df.dropDuplicates(["document"]).join(entries_df, "document")
    lines_df = matched_docs_df.select(
        "document", inline(let(split("text", "\n"), attach_lines))
    )
    return lines_df.select("pivot", _place(), "cells", col("line").cast("binary"))


def _links(
    members: DataFrame, similarity: float, slice_bytes: int, scratch: str
) -> DataFrame:
    """Return edges ``(a, b)`` between places that connect all similar lines in each cell.

    A bundle too large for one task is split into slices, and its pivot is replicated to each one.
    Lines connected to the pivot are already in one component and need no comparison with each
    other. Only the remaining (``STRAY``) lines are then compared against every other slice, which
    keeps the result exact.
    """
    line_bytes = greatest(length("line"), lit(_MIN_LINE_BYTES))
    num_slices = least(F.ceil(F.sum(line_bytes) / slice_bytes), count("*"))
    slice_counts_df = members.groupBy("pivot").agg(num_slices.alias("slices"))
    large_bundles_df = materialize(slice_counts_df.filter("slices > 1"), scratch)
    with_slices_df = lookup_join(members, large_bundles_df, ["pivot"]).fillna(
        1, "slices"
    )
    target_slices = when(
        col("place") == col("pivot"), _all_tile_indexes("slices")
    ).otherwise(_assigned_tile_index("slices"))
    first_pass_df = with_slices_df.withColumns(
        {"slice": explode(target_slices), "role": lit(NEW)}
    )
    roots_df = _find_component_roots(first_pass_df, ["slice"], similarity)
    if not large_bundles_df.isEmpty():
        roots_df = materialize(roots_df, scratch)
        connected_df = roots_df.filter("root = pivot").select(
            "pivot", "place", lit(SETTLED).alias("role")
        )
        sliced_df = with_slices_df.filter("slices > 1 AND place != pivot")
        with_role_df = sliced_df.join(connected_df, ["pivot", "place"], "left").fillna(
            STRAY, "role"
        )
        with_role_df = materialize(with_role_df, scratch)
        unconnected_df = with_role_df.filter(col("role") == STRAY).withColumn(
            "role", lit(VISITOR)
        )
        part_counts_df = materialize(
            unconnected_df.groupBy("pivot").agg(num_slices.alias("parts")), scratch
        )

        def replicate_to_tiles(
            rows: DataFrame, slice_ids: Column, part_ids: Column
        ) -> DataFrame:
            joined_df = lookup_join(rows, part_counts_df, ["pivot"], "inner")
            return joined_df.withColumn("slice", explode(slice_ids)).withColumn(
                "part", explode(part_ids)
            )

        tiles_df = replicate_to_tiles(
            with_role_df, _assigned_tile_index("slices"), _all_tile_indexes("parts")
        ).unionByName(
            replicate_to_tiles(
                unconnected_df,
                array_except(
                    _all_tile_indexes("slices"), _assigned_tile_index("slices")
                ),
                _assigned_tile_index("parts"),
            )
        )
        roots_df = roots_df.union(
            _find_component_roots(tiles_df, ["slice", "part"], similarity)
        )
    return roots_df.select(col("place").alias("a"), col("root").alias("b"))


def _assigned_tile_index(count_col: str) -> Column:
    return array(pmod(xxhash64("place"), col(count_col)))


def _all_tile_indexes(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _find_component_roots(
    members: DataFrame, tile_cols: list[str], similarity: float
) -> DataFrame:
    """Return the lines connected to an earlier ``root`` line in the same tile of a bundle."""

    def verify_batch(lines: pa.Array, cells: pa.Array, roles: pa.Array) -> list:
        return [group_bundles(lines, cells, roles, similarity)]

    sorted_members = sort_array(collect_list(struct("place", "line", "cells", "role")))
    keys = ["pivot", *tile_cols]
    tiles_df = _collect_by_keys(
        members.repartition(*keys), keys, sorted_members.alias("members")
    )
    verified_df = map_chunks(
        tiles_df.withColumn("places", col("members.place")),
        [col(f"members.{name}") for name in ("line", "cells", "role")],
        verify_batch,
        "roots array<int>",
        ["pivot", "places"],
    )
    pairs = zip_with(
        "places",
        "roots",
        lambda place, root: struct(
            place.alias("place"), col("places")[root].alias("root")
        ),
    )
    return verified_df.select("pivot", inline(pairs)).filter("place != root")
