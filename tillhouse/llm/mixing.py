"""Mix sources to target weights, interleaved so that any contiguous range of the mix also follows those weights.

Each source's documents are randomly reordered once per pass and split into blocks with a fixed word count.
The mix has one slot per block. A golden-ratio low-discrepancy sequence, mapped through the cumulative weights,
assigns a source to each slot, and a source's n-th slot gets its n-th block. Planning shuffles only document
sizes, not the text.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.columns import pack_row, count_below, sha256_digest, word_count
from tillhouse.operators.ranking import with_exclusive_prefix_sum
from tillhouse.sources.literals import literal_dataframe
from tillhouse.sources.scratch import materialize

Source = str | None

# Weights and targets are held in memory and broadcast, so inputs with more sources than this are rejected.
MAX_SOURCES = 200_000

_QUOTA_SCHEMA = (
    "name string, source_no int, source_size long, target double, quota long, passes int, "
    "first_word long, first_block long"
)


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a weighted mix of sources.

    Attributes:
        spans: The document spans in the mix, to be read in ``slot``, ``slot_offset`` order. Each covers ``n_words``
            words starting at ``word_offset``, and includes its ``doc_id``, ``source`` and ``pass_no``.
            Indices and offsets are zero-based.
        usage: One row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, the source's
            ``target``, and the number of words ``taken`` from the document, including repeats.
        documents: The input rows, each repeated as many times as it is sampled. The document that reaches a
            source's target is included in full if at least half of it is sampled.
    """

    spans: DataFrame
    usage: DataFrame
    documents: DataFrame


def list_sources(documents: DataFrame, source: str = "source") -> list[Source]:
    """Return the distinct sources, sorted by code point with null last."""
    names = [name for (name,) in _collect_sources(documents.select(source).distinct())]
    return sorted(names, key=_source_sort_key)


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_passes: float,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at ``max_passes`` times its size and redistributing the excess."""
    exact_weights = {name: Fraction(weights.get(name, 0)) for name in sizes}
    if (
        total < 0
        or max_passes < 0
        or any(weight < 0 for weight in exact_weights.values())
    ):
        raise ValueError(
            "weights, the total and the number of passes cannot be negative"
        )
    targets = dict.fromkeys(sizes, 0.0)
    remaining_words = Fraction(total)
    remaining_weight = sum(exact_weights.values())
    for name in sorted(
        filter(exact_weights.get, sizes),
        key=lambda name: sizes[name] / exact_weights[name],
    ):
        target = min(
            remaining_words * exact_weights[name] / remaining_weight,
            Fraction(max_passes) * sizes[name],
        )
        targets[name] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - exact_weights[name]
    return targets


def mix_sources(
    documents: DataFrame,
    weights: Mapping[Source, float],
    *,
    share: float = 1.0,
    max_passes: int = 3,
    block_words: int = 2048,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> MixPlan:
    """Plan a mix with a word budget of ``share`` times the total word count of ``documents``.

    Each source contributes its target, rounded to a whole word, so its last block may be partial. Long documents
    span multiple blocks. The plan is deterministic for the given rows and ``seed``, regardless of row order.

    Null is treated as a regular source. Sources without a weight and null or empty texts contribute nothing.
    Null keys are preserved. Duplicate rows (same key, source and text) are each counted; ``MixPlan.documents``
    repeats one representative row for all of them. Empty input produces an empty mix.
    """
    spark = documents.sparkSession
    row_hash = sha256_digest(
        F.to_json(F.array(F.col(key).cast("string"), F.col(source), F.sha2(text, 256)))
    )
    doc_sizes = materialize(
        documents.select(
            F.monotonically_increasing_id().alias("row_no"),
            row_hash.alias("identity"),
            F.col(key).alias("doc_id"),
            F.col(source).alias("source"),
            word_count(text).alias("size"),
        )
    )
    source_sizes = dict(
        sorted(
            _collect_sources(doc_sizes.groupBy("source").agg(F.sum("size"))),
            key=lambda row: _source_sort_key(row[0]),
        )
    )
    targets = compute_capped_targets(
        source_sizes, weights, share * sum(source_sizes.values()), max_passes
    )
    quotas, block_ends = _compute_quotas(spark, source_sizes, targets, block_words)
    doc_sizes = doc_sizes.join(
        F.broadcast(quotas), F.col("source").eqNullSafe(F.col("name"))
    )

    spans = _assign_blocks(doc_sizes, block_words, seed).join(
        _schedule_blocks(spark, block_ends), "block"
    )
    sampled_word_counts = spans.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    usage = doc_sizes.join(sampled_word_counts, "row_no", "left").fillna({"taken": 0})
    copy_counts = spans.groupBy("identity").agg(
        F.round(F.sum("n_words") / F.max("size")).cast("int").alias("copies")
    )
    resampled = (
        pack_row(documents, identity=row_hash)
        .dropDuplicates(["identity"])
        .join(copy_counts, "identity")
        .select("row", F.explode(F.array_repeat(F.lit(True), "copies")))
    )
    return MixPlan(
        spans.select(
            "slot",
            "slot_offset",
            "source",
            "doc_id",
            "pass_no",
            "word_offset",
            "n_words",
        ),
        usage.select("doc_id", "source", "size", "source_size", "target", "taken"),
        resampled.select("row.*"),
    )


def golden_ratio_stride(n_slots: int) -> int:
    """Return a stride that is coprime with ``n_slots`` and close to ``n_slots`` divided by the golden ratio.

    A coprime stride visits every slot once, so each source gets exactly its quota. Smaller terms in the
    continued fraction of stride / n_slots give more evenly spaced points.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = round(n_slots * (math.sqrt(5) - 1) / 2)
    candidates = range(max(ideal_stride - 100, 1), ideal_stride + 100)
    return min(
        (stride for stride in candidates if math.gcd(stride, n_slots) == 1),
        key=sum_continued_fraction_terms,
    )


def _compute_quotas(
    spark: SparkSession,
    sizes: Mapping[Source, int],
    targets: Mapping[Source, float],
    block_words: int,
) -> tuple[DataFrame, list[int]]:
    """Return a DataFrame with one quota row per source, and the sources' cumulative block counts."""
    word_quotas = [round(targets[name]) for name in sizes]
    passes = [
        -(-quota // max(size, 1))
        for quota, size in zip(word_quotas, sizes.values(), strict=True)
    ]
    word_offsets = [
        0,
        *accumulate(
            n_passes * size
            for n_passes, size in zip(passes, sizes.values(), strict=True)
        ),
    ]
    block_offsets = [0, *accumulate(-(-quota // block_words) for quota in word_quotas)]
    rows = [
        (
            name,
            i,
            size,
            targets[name],
            word_quotas[i],
            passes[i],
            word_offsets[i],
            block_offsets[i],
        )
        for i, (name, size) in enumerate(sizes.items())
    ]
    return literal_dataframe(spark, rows, _QUOTA_SCHEMA), block_offsets[1:]


def _assign_blocks(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split documents into spans and assign each to a ``block``. Blocks are numbered consecutively in source order."""
    doc_passes = doc_sizes.filter("size > 0 AND passes > 0").withColumn(
        "pass_no", F.explode(F.expr("sequence(0, passes - 1)"))
    )
    doc_passes = doc_passes.withColumn(
        "draw", F.xxhash64(F.lit(seed), "pass_no", "identity")
    )
    doc_offsets = with_exclusive_prefix_sum(
        doc_passes,
        ["source_no", "pass_no", "draw", "identity", "row_no"],
        F.col("size"),
        "before",
    )

    def get_block_index(word_offset: Column) -> Column:
        return F.call_function("div", word_offset, F.lit(block_words))

    block_start = F.col("block_no") * block_words
    span_start = F.greatest("start", block_start)
    span_end = F.least("end", block_start + block_words)
    return (
        doc_offsets.withColumn("start", F.expr("before - first_word"))
        .withColumn("end", F.expr("least(start + size, quota)"))
        .filter("start < end")
        .withColumn(
            "block_no",
            F.explode(
                F.sequence(
                    get_block_index(F.col("start")), get_block_index(F.col("end") - 1)
                )
            ),
        )
        .withColumns(
            {
                "block": F.expr("first_block + block_no"),
                "slot_offset": span_start - block_start,
                "word_offset": span_start - F.col("start"),
                "n_words": span_end - span_start,
            }
        )
    )


def _schedule_blocks(spark: SparkSession, block_ends: list[int]) -> DataFrame:
    """Map each ``slot`` to a ``block``. Each source has as many slots as blocks, so one global ranking is enough."""
    n_slots = max(block_ends, default=0)
    permuted_slot = (
        F.col("slot").cast("decimal(19,0)")
        * golden_ratio_stride(n_slots)
        % max(n_slots, 1)
    ).cast("long")
    slot_sources = (
        spark.range(n_slots)
        .toDF("slot")
        .withColumn("source_no", count_below(block_ends, permuted_slot + 1))
    )
    return with_exclusive_prefix_sum(
        slot_sources, ["source_no", "slot"], F.lit(1), "block"
    ).select("slot", "block")


def _collect_sources(sources: DataFrame) -> list[tuple]:
    rows = sources.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    return rows


def _source_sort_key(name: Source) -> tuple[bool, str]:
    return name is None, name or ""
