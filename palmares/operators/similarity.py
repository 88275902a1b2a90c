"""An exact similarity join for strings at edit distance one, without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_xor, col, expr, struct

from palmares.operators.joins import lookup_join
from palmares.sources.scratch import stage

_SEGMENTS = 3


def find_one_edit_pairs(
    texts: DataFrame, id_column: str, text_column: str, blocking_key: Sequence[str]
) -> DataFrame:
    """Return the pairs (``id_a`` < ``id_b``) with the same blocking key and edit distance one.

    An edit inserts, deletes or replaces one code point. Texts must be distinct within a block and
    are compared in full. Two texts are one edit apart if and only if they share a prefix and suffix
    around a gap of at most one character. Joining on a hash of that prefix and suffix produces
    very few false positives, regardless of block size.
    """
    texts = texts.select(
        col(id_column).alias("id"),
        col(text_column).alias("text"),
        struct(*blocking_key).alias("block"),
    )
    texts = stage(_filter_candidate_texts(texts))
    keys = _gap_keys(texts)
    # The optimiser can't estimate the keys per text, so hint a merge join to prevent a broadcast.
    candidates = (
        keys.withColumnRenamed("id", "id_a")
        .join(
            keys.withColumnRenamed("id", "id_b").hint("merge"), ["key", "head", "tail"]
        )
        .filter("id_a < id_b")
        .dropDuplicates(["id_a", "id_b"])
    )
    return (
        candidates.join(texts.toDF("id_a", "a", "block_a"), "id_a")
        .join(texts.toDF("id_b", "b", "block_b"), "id_b")
        .filter("block_a = block_b")
        .filter("left(a, head) = left(b, head) AND right(a, tail) = right(b, tail)")
        .select("id_a", "id_b")
    )


def _gap_keys(texts: DataFrame) -> DataFrame:
    """Hash the prefix and suffix around each gap of zero or one characters into a join key.

    ``head`` and ``tail`` hold the prefix and suffix lengths. Prefix characters are hashed with
    their offset from the start, and suffix characters with their offset from the end. Advancing the
    gap by one changes only two terms in the XOR of those hashes, so one running aggregate yields
    all keys of a text in time linear in its length.
    """
    # Append a sentinel so that the gap after the last character also gets a row.
    characters = texts.repartition("id").selectExpr(
        "id",
        "xxhash64(block) AS seed",
        "length(text) AS size",
        "posexplode(split(concat(text, '$'), '')) AS (head, character)",
    )
    prefix_hash = expr("xxhash64(character, head)")
    suffix_hash = expr("xxhash64(character, head - size - 1)")
    text_window = Window.partitionBy("id").orderBy("head")
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_window = text_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        characters.withColumns(
            {
                "own": suffix_hash,
                "all_in_tail": bit_xor(suffix_hash).over(full_window),
                "moved": bit_xor(prefix_hash.bitwiseXOR(suffix_hash)).over(
                    prefix_window
                ),
            }
        )
        .selectExpr("*", "explode(array(0, 1)) AS gap")
        .filter("head + gap <= size")
        .selectExpr(
            "id",
            "head",
            "size - head - gap AS tail",
            "seed ^ all_in_tail ^ coalesce(moved, 0) ^ IF(gap = 1, own, 0) AS key",
        )
    )


def _filter_candidate_texts(texts: DataFrame) -> DataFrame:
    """Keep texts that match another outside one segment, as all pairs at edit distance one do.

    This takes a few keys per text and avoids generating per-character keys for most texts. Segment
    boundaries are based on the shorter text of a pair, so each text is segmented for both its own
    length and that length minus one.
    """
    prefix = f"left(text, int(shorter * segment DIV {_SEGMENTS}))"
    suffix = f"right(text, int(shorter - shorter * (segment + 1) DIV {_SEGMENTS}))"
    keys = (
        texts.selectExpr(
            "*", "explode(array(length(text), length(text) - 1)) AS shorter"
        )
        .selectExpr("*", f"explode(sequence(0, {_SEGMENTS - 1})) AS segment")
        .selectExpr(
            "id", f"xxhash64(block, shorter, segment, {prefix}, {suffix}) AS key"
        )
    )
    shared_keys = stage(keys.groupBy("key").count().filter("count > 1").select("key"))
    return texts.join(
        lookup_join(keys, shared_keys, "key", "left_semi"), "id", "left_semi"
    )
