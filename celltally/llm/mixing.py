"""Weighted source mixing, interleaved so that any contiguous range preserves the target weights.

Each source's documents are shuffled once per epoch and split into blocks of equal word count.
Output slots are assigned to sources using the van der Corput sequence, and a source's n-th slot
is filled with its n-th block. Only ids and sizes are shuffled, and sources are held in a
DataFrame, so there is no limit on their number.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.columns import ceil_div, or_zero, sum_or_zero
from celltally.llm.corpus import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    doc_id,
    build_doc_key,
    read_documents,
    text_or_empty,
)
from celltally.operators.joins import join_lookup
from celltally.operators.ordered import GlobalOrder, SlicedOrder
from celltally.session import shuffle_partitions
from celltally.storage.workspace import materialize

# The range join from points to source intervals uses bins of 2 ** _CELL_BITS points.
_CELL_BITS = 12


@dataclass(frozen=True)
class Mix:
    """The result of `mix_sources`.

    `documents` has one row per input row: `doc_id`, `size`, the source's `source_size` and
    `target`, and the number of words sampled (`taken`). `schedule` lists the spans to read, to be
    sorted by `slot` and then `position`: `n_words` words of `doc_id`, starting at `first_word`.
    Slot numbers are not contiguous.
    """

    documents: DataFrame
    schedule: DataFrame

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return the full rows of `docs` in schedule order, once for each time they are sampled.

        The document that crosses a source's target is included if at least half of it is sampled.
        Duplicate rows all appear as often as the most frequently sampled copy.
        """
        doc_epochs = self.schedule.groupBy(*DOC_KEY_COLUMNS, "epoch", "size").agg(
            F.min(F.struct("slot", "position")).alias("start"),
            F.sum("n_words").alias("taken"),
        )
        starts = materialize(
            doc_epochs.filter("2 * taken >= size").select(*DOC_KEY_COLUMNS, "start.*")
        )
        keyed_docs = docs.select(*build_doc_key(), F.struct("*").alias("document"))
        return (
            join_lookup(keyed_docs, starts, DOC_KEY_COLUMNS)
            .orderBy("slot", "position")
            .select("document.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Sample `volume` times the word count of `docs`, allocated by the (`source`, `weight`) rows.

    Each source is read at most `max_epochs` times; any shortfall is redistributed to the others by
    weight. Every source meets its target to the nearest word, deterministically for a given `seed`.

    Null is treated as a regular source. Sources without a positive weight and documents with no
    words contribute nothing. Rows with a null id and duplicate rows count as separate documents.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    doc_sizes = materialize(
        docs.select(
            row_id, doc_id(), *build_doc_key(), "source", _source_key(), word_count
        )
    )
    weights = weights.groupBy(_source_key()).agg(F.sum("weight").alias("weight"))
    sources = materialize(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source_key", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
    )
    targets = sources.withColumn(
        "target", _compute_target_size(sources, volume, max_epochs)
    )
    targets = targets.withColumn("quota", F.round("target").cast("long"))
    docs_with_targets = join_lookup(doc_sizes, targets, ["source_key"])

    blocks = _build_blocks(docs_with_targets, max_epochs, block_words, seed)
    slots = _assign_slots(targets, block_words)
    schedule = materialize(
        blocks.join(slots, ["source_key", "block"]).drop("source_key")
    )
    sampled_counts = schedule.groupBy("row").agg(F.sum("n_words").alias("taken"))
    documents = docs_with_targets.join(sampled_counts, "row", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        or_zero("taken").alias("taken"),
        "source",
    )
    return Mix(documents, schedule.drop("row"))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from `cycle` round-robin to the sources, sorted by code point, nulls last."""
    sources = GlobalOrder(docs.select("source").distinct(), F.asc_nulls_last("source"))
    row_number, _ = sources.running_sum(F.lit(1))
    weight = F.lit(list(cycle))[((row_number - 1) % len(cycle)).cast("int")]
    return sources.rows.select("source", weight.alias("weight"))


def _source_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def _compute_target_size(sources: DataFrame, volume: float, max_epochs: int) -> Column:
    """Compute each source's target word count by water-filling.

    Raises the words per unit of weight until the sources below capacity cover the shortfall.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            sum_or_zero("source_size"),
            sum_or_zero(F.when(is_capped, capacity)),
            sum_or_zero(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (required := (volume * total_words - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            return F.least(capacity.cast("double"), weight * words_per_weight)
        words_per_weight = required


def _get_slice_bits(spark: SparkSession) -> int:
    """Return log2 of the slice count used to rank each source, sized so every task gets work."""
    return shuffle_partitions(spark).bit_length() + 1


def _assign_slots(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign an output `slot` to each `block` of each source.

    The first 2^n van der Corput points, scaled by 2^n, are a permutation of the integers below 2^n.
    With cumulative weights measured in blocks, each source gets exactly as many slots as it needs.
    """
    spark = targets.sparkSession
    n_blocks = ceil_div(F.col("quota"), block_words)
    ordered_sources = GlobalOrder(targets.filter("quota > 0"), "source_key")
    end, total_blocks = ordered_sources.running_sum(n_blocks)
    bins = F.sequence(F.shiftright("low", _CELL_BITS), F.shiftright("high", _CELL_BITS))
    intervals = ordered_sources.rows.select(
        "source_key", (end - n_blocks).alias("low"), (end - 1).alias("high")
    ).withColumn("cell", F.explode(bins))

    slot_bits = max(1, (total_blocks - 1).bit_length())
    point = F.conv(F.reverse(F.lpad(F.bin("slot"), slot_bits, "0")), 2, 10).cast("long")
    assigned_slots = (
        spark.range(2**slot_bits)
        .toDF("slot")
        .withColumn("point", point)
        .withColumn("cell", F.shiftright("point", _CELL_BITS))
        .join(intervals, "cell")
        .filter("point BETWEEN low AND high")
        .select("source_key", "slot", F.lit(1).alias("one"))
    )
    slice_id = F.shiftright("slot", max(0, slot_bits - _get_slice_bits(spark)))
    ranked = SlicedOrder(["source_key"], ["slot"], slice_id).running_sums(
        assigned_slots, rank="one"
    )
    return ranked.select("source_key", (F.col("rank") - 1).alias("block"), "slot")


def _build_blocks(
    docs_with_targets: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Return the document spans that make up each `block` of a source, up to its quota."""
    doc_epochs = (
        docs_with_targets.filter("size > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .filter("epoch * source_size < quota")
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", *DOC_KEY_COLUMNS))
    )
    slice_id = F.shiftright(
        "draw", 64 - _get_slice_bits(docs_with_targets.sparkSession)
    )
    random_order = SlicedOrder(
        ["source_key", "epoch"], ["draw", *DOC_KEY_COLUMNS, "row"], slice_id
    )
    start = F.col("start")
    end = F.col("end")
    block = F.col("block")
    position = F.greatest(start, block * block_words)
    overlapping_blocks = F.expr(
        f"sequence(start div {block_words}, (end - 1) div {block_words})"
    )
    return (
        random_order.running_sums(doc_epochs, so_far="size")
        .withColumn("start", F.expr("epoch * source_size + so_far - size"))
        .filter("start < quota")
        .withColumn("end", F.least(start + F.col("size"), "quota"))
        .withColumn("block", F.explode(overlapping_blocks))
        .select(
            *(
                "source_key",
                "source",
                "block",
                "doc_id",
                *DOC_KEY_COLUMNS,
                "size",
                "row",
                "epoch",
            ),
            position.alias("position"),
            (position - start).alias("first_word"),
            (F.least(end, (block + 1) * block_words) - position).alias("n_words"),
        )
    )


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2."""
    return mix_sources(docs, assign_cyclic_weights(docs, (3, 1, 2)))


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return build_standard_mix(read_documents(spark, corpus)).documents
