"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using built-in Spark functions.

Each n-gram of ``gram`` tokens gets a rolling hash. The minimum of every ``window`` consecutive hashes is kept with
its position, choosing the rightmost on ties. Two texts that share ``gram + window - 1`` consecutive tokens
are therefore guaranteed to share a fingerprint, and overlaps shorter than ``gram`` are never matched.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import let, sorted_contains, text_or_empty

GRAM, WINDOW = 5, 8

# Thai, Lao, kana and Han are written without spaces, so each of their characters is a token.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
_TOKEN_PATTERN = rf"[^\x00-\x20{_UNSPACED_SCRIPTS}]+|[{_UNSPACED_SCRIPTS}]"
# These low bits of each hash are overwritten to encode its position while selecting window minima.
_POSITION_MASK = (1 << 31) - 1


def winnow(text: Column | str, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Return the full text's fingerprints as an array of (``hash``, ``position``), sorted by 0-based token position.

    Tokens are not normalised, and whitespace differences are ignored. Hashes are compared by their upper 33 bits.
    A text shorter than one n-gram or one window has a single fingerprint. A null text or one without tokens has none.
    """
    if gram < 1 or window < 1:
        raise ValueError("a gram and a window hold at least one item")
    tokens = F.regexp_extract_all(text_or_empty(text), F.lit(_TOKEN_PATTERN), 0)
    gram_hashes = _reduce_sliding_windows(
        F.transform(tokens, lambda token: F.xxhash64(token)),
        gram,
        _combine_hashes,
        filler=0,
    )
    return let(gram_hashes, lambda hashes: _select_fingerprints(hashes, window))


def fingerprint_documents(
    documents: DataFrame,
    *,
    text: str = "text",
    output: str = "marks",
    gram: int = GRAM,
    window: int = WINDOW,
) -> DataFrame:
    """Add an ``output`` column with the fingerprints from ``winnow``, without a shuffle.

    Identical texts, including duplicate rows, get identical fingerprints. Empty input gives empty output.
    """
    return documents.withColumn(output, winnow(text, gram, window))


def fingerprint_similarity(hashes: Column, other_hashes: Column) -> Column:
    """Return the Jaccard similarity of two arrays of fingerprint hashes, or 1 if both are empty."""
    intersection = F.array_intersect(hashes, other_hashes)
    union = F.array_union(hashes, other_hashes)
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def shared_fingerprints(fingerprints: Column, other_fingerprints: Column) -> Column:
    """Return the ``fingerprints`` whose hash also occurs in the other text. Their positions locate shared passages."""
    other_hashes = F.sort_array(other_fingerprints["hash"])
    return let(
        other_hashes,
        lambda hashes: F.filter(
            fingerprints, lambda fp: sorted_contains(hashes, fp["hash"])
        ),
    )


def format_fingerprints(fingerprints: Column) -> Column:
    """Format fingerprints as space-separated ``position:HASH`` pairs, with the hash in hexadecimal."""
    return F.array_join(
        F.transform(
            fingerprints,
            lambda fp: F.concat(
                fp["position"].cast("string"), F.lit(":"), F.hex(fp["hash"])
            ),
        ),
        " ",
    )


def _select_fingerprints(hashes: Column, window: int) -> Column:
    # The low bits decrease with position, so ties resolve to the rightmost hash.
    sort_keys = F.transform(
        hashes, lambda value, position: value.bitwiseOR(_POSITION_MASK) - position
    )
    minima = _reduce_sliding_windows(
        sort_keys,
        window,
        lambda left, right, _: F.least(left, right),
        filler=(1 << 63) - 1,
    )
    positions = F.transform(
        F.array_distinct(minima),
        lambda min_key: F.bitwise_not(min_key).bitwiseAND(_POSITION_MASK),
    )
    return F.transform(
        positions.cast("array<int>"),
        lambda position: F.struct(
            F.get(hashes, position).alias("hash"), position.alias("position")
        ),
    )


def _combine_hashes(left: Column, right: Column, right_length: int) -> Column:
    """Combine the cyclic polynomial hashes of two adjacent spans, rotating ``left`` one bit per appended token."""
    return (
        F.shiftleft(left, right_length)
        .bitwiseOR(F.shiftrightunsigned(left, 64 - right_length))
        .bitwiseXOR(right)
    )


def _reduce_sliding_windows(
    items: Column,
    length: int,
    merge: Callable[[Column, Column, int], Column],
    filler: int,
) -> Column:
    """Reduce each sliding window of ``length`` items with ``merge``.

    Short arrays are padded to one window with ``filler``; empty arrays stay empty.
    Each window is built from half-length windows, so this takes about log2(length) passes over the array.
    """

    def merge_windows(
        left: Column, left_length: int, right: Column, right_length: int
    ) -> Column:
        count = F.size(left) - right_length
        return F.zip_with(
            F.slice(left, 1, count),
            F.slice(right, left_length + 1, count),
            lambda a, b: merge(a, b, right_length),
        )

    def reduce_windows(values: Column, size: int) -> Column:
        if size == 1:
            return values
        if size % 2:
            return let(
                reduce_windows(values, size - 1),
                lambda prefixes: merge_windows(prefixes, size - 1, values, 1),
            )
        return let(
            reduce_windows(values, size // 2),
            lambda halves: merge_windows(halves, size // 2, halves, size // 2),
        )

    def pad_and_reduce(array: Column) -> Column:
        padded = F.concat(
            array, F.array_repeat(F.lit(filler).cast("long"), length - F.size(array))
        )
        inputs = F.when(F.size(array) >= length, array).otherwise(padded)
        return F.when(F.size(array) == 0, array).otherwise(
            let(inputs, lambda values: reduce_windows(values, length))
        )

    return let(items, pad_and_reduce)
