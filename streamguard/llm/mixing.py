"""Mix corpus sources to target weights, in blocks with a fixed word count.

Each source's documents are concatenated and split into blocks. Every output shard samples a block count per source,
a pseudorandom permutation per source and epoch selects the blocks, and a join on block index fetches them. The plan
is computed from word counts alone; document text is shuffled only when a caller requests it.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from streamguard.llm.corpus import select_texts, deduplicate_by_key, wrap_as_struct
from streamguard.operators.joins import lookup_join, materialize
from streamguard.operators.ordered import running_aggregate

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE_PATTERN = _WORD_PATTERN + r"[\x20\x09-\x0D]*"

_SHUFFLE_ROUNDS = 40
# Rows of one source handled per task, when packing documents or assigning tickets (one per block) to shards.
_SLICE_ROWS = 1 << 14

# Maps the source name column to a weight column, in a DataFrame with one row per source.
SourceWeights = Callable[[Column], Column]


def named_weights(weights: Mapping[str | None, float]) -> SourceWeights:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    return lambda source: coalesce(
        *(
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        lit(0.0)
    )


def cyclic_weights(cycle: Sequence[float]) -> SourceWeights:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with nulls last."""

    def get_weight(source: Column) -> Column:
        source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return get(lit([float(value) for value in cycle]), source_index % len(cycle))

    return get_weight


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `total_share` times the corpus word count, with at most `max_epochs` passes per source."""

    weights: SourceWeights
    total_share: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.total_share, self.max_epochs) < 0
            or min(self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "shares cannot be negative, and blocks and shards cannot be empty"
            )


class CorpusMix:
    """A weighted mix of documents by `source`, deterministic for the same rows and config regardless of partitioning.

    Null is treated as a regular source. Documents without words are left out of the mix, and long documents span
    multiple blocks. Rows are deduplicated by id. Each source contributes exactly its rounded target word count,
    so the last block of each epoch and the source's final block may be partial.
    """

    def __init__(self, docs: DataFrame, config: MixConfig) -> None:
        self._docs = docs
        self._recipe = config
        source = col("source").cast("string")
        word_count = regexp_count("text", lit(_WORD_PATTERN)).cast("bigint")
        # Wrap the source in a struct to make the join key null-safe.
        join_key = struct(source.alias("source")).alias("key")
        self._sizes = materialize(
            select_texts(docs, "source").select(
                "doc_id", join_key, word_count.alias("size")
            )
        )
        self._sources = materialize(self._quotas(self._targets()))

    def spans(self) -> DataFrame:
        """Return each block's spans: `words` words of `doc_id` starting at `first_word`, placed at block offset `at`.

        A block is identified by `shard` and `slot`, and is read from `source` in `epoch`. All indices are zero-based.
        """
        span_length = least("words", col("block_size") - col("at"))
        return (
            self._drawn_blocks()
            .join(self._packed_blocks(), ["key", "block"])
            .select(
                "shard",
                "slot",
                "key.source",
                "epoch",
                "at",
                "doc_id",
                "first_word",
                span_length.alias("words"),
            )
            .filter(col("words") > 0)
        )

    def report(self) -> DataFrame:
        """Return each document's `size` in words, its source's `source_size` and `target`, and the words `taken`."""
        taken_df = self.spans().groupBy("doc_id").agg(F.sum("words").alias("taken"))
        df = (
            lookup_join(self._sizes.rows, self._sources, "key")
            .join(taken_df, "doc_id", "left")
            .fillna({"taken": 0})
        )
        return df.select(
            "doc_id", "size", "source_size", "target", "taken", "key.source"
        )

    def blocks(self) -> DataFrame:
        """Return the mix as training sequences, with a `source` and a `words` array per `shard` and `slot`."""
        spans_df = (
            self.spans().groupBy("doc_id").agg(collect_list(struct("*")).alias("spans"))
        )
        tokenized_df = (
            select_texts(self._docs)
            .join(spans_df, "doc_id")
            .select("spans", _extract_matches(col("text"), _WORD_PATTERN).alias("all"))
        )
        segments = transform(
            "spans",
            lambda span: span.withField("words", _slice_words(col("all"), span)),
        )
        segments_df = tokenized_df.filter(F.size("all") > 0).select(inline(segments))
        sorted_segments = sort_array(collect_list(struct("at", "words")))
        return segments_df.groupBy("shard", "slot", "source").agg(
            flatten(sorted_segments["words"]).alias("words")
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per document and epoch in which it is sampled.

        If an epoch samples only some of a document's blocks, `text` is reduced to those and `n_chars` is updated.
        """
        spans = sort_array(collect_list(struct("first_word", "words")))
        sampled_df = (
            self.spans()
            .groupBy("doc_id", "epoch")
            .agg(spans.alias("spans"), F.sum("words").alias("taken"))
        )
        df = wrap_as_struct(deduplicate_by_key(self._docs)).join(
            sampled_df.join(self._sizes.rows, "doc_id"), "doc_id"
        )
        excerpt = when(
            col("taken") < col("size"),
            _extract_word_spans(col("row.text"), col("spans")),
        )
        trimmed = col("row").withField("text", col("excerpt"))
        if "n_chars" in self._docs.columns:
            trimmed = trimmed.withField(
                "n_chars", length("excerpt").cast(self._docs.schema["n_chars"].dataType)
            )
        output_row = when(isnull("excerpt"), col("row")).otherwise(trimmed)
        return (
            df.select("row", excerpt.alias("excerpt"))
            .select(output_row.alias("row"))
            .select("row.*")
        )

    def _targets(self) -> DataFrame:
        """Allocate the word budget by weight, redistributing any excess over a source's cap.

        This is water-filling in closed form. Sources saturate in order of cap per unit weight. Assuming that exactly
        the sources before a given one are saturated yields a candidate level (words per unit weight) for the rest,
        and the true level is the maximum of these.
        """
        word_cap = col("source_size") * float(self._recipe.max_epochs)
        saturation_order = Window.orderBy(
            try_divide(word_cap, "weight").asc_nulls_last(), "key"
        )
        preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
        all_rows = saturation_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        budget = F.sum("source_size").over(all_rows) * float(self._recipe.total_share)
        remaining_words = budget - coalesce(
            F.sum(word_cap).over(preceding_rows), lit(0.0)
        )
        remaining_weight = F.sum("weight").over(all_rows) - coalesce(
            F.sum("weight").over(preceding_rows), lit(0.0)
        )
        allocation = coalesce(F.max("level").over(all_rows) * col("weight"), lit(0.0))
        return (
            self._sizes.rows.groupBy("key")
            .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
            .withColumn(
                "weight", greatest(self._recipe.weights(col("key.source")), lit(0.0))
            )
            .withColumn(
                "level",
                when(col("weight") > 0, try_divide(remaining_words, remaining_weight)),
            )
            .select(
                "key",
                "documents",
                "source_size",
                least(word_cap, allocation).alias("target"),
            )
        )

    def _quotas(self, targets_df: DataFrame) -> DataFrame:
        """Compute each source's word quota and its range of globally numbered tickets, one per output block."""
        block_words = self._recipe.block_words
        size = greatest("source_size", lit(1))
        num_blocks = _div(col("quota"), size) * _ceil_div(
            size, block_words
        ) + _ceil_div(col("quota") % size, block_words)
        return (
            targets_df.withColumn("quota", F.round("target").cast("bigint"))
            .withColumn("tickets", num_blocks)
            .withColumn(
                "first_ticket",
                F.sum("tickets").over(Window.orderBy("key")) - col("tickets"),
            )
            .withColumn("all_tickets", F.sum("tickets").over(Window.partitionBy()))
        )

    def _packed_blocks(self) -> DataFrame:
        """Pack each source's documents into blocks and return the spans. A task packs at most one slice of a source."""
        block_words = self._recipe.block_words
        non_empty_df = lookup_join(
            self._sizes.rows.filter(col("size") > 0), self._sources, "key"
        )
        num_slices = greatest(
            ceil(sqrt("documents")), _ceil_div(col("documents"), _SLICE_ROWS)
        )
        slice_id = pmod(xxhash64(lit(self._recipe.seed), "doc_id"), num_slices)
        sliced_df = non_empty_df.select(
            "doc_id", "key", "size", slice_id.alias("part"), col("size").alias("end")
        )
        doc_start = col("end") - col("size")
        span_start = greatest(doc_start, col("block") * block_words)
        return (
            running_aggregate(sliced_df, ["key"], "end", F.sum, col("part"), "doc_id")
            .withColumn(
                "block",
                explode(
                    sequence(
                        _div(doc_start, block_words), _div(col("end") - 1, block_words)
                    )
                ),
            )
            .select(
                "key",
                "block",
                "doc_id",
                (span_start % block_words).alias("at"),
                (span_start - doc_start).alias("first_word"),
                (least("end", (col("block") + 1) * block_words) - span_start).alias(
                    "words"
                ),
            )
        )

    def _shard_counts(self) -> DataFrame:
        """Return the number of blocks per shard and source.

        Tickets are permuted and then split across the shards. This is a multinomial draw per shard, conditioned on
        the totals matching the quotas. Independent draws would miss small sources' targets and exceed the epoch limit.
        """
        last_index = col("tickets") - 1
        batches_df = self._sources.rows.filter(last_index >= 0).withColumn(
            "bundle", explode(sequence(lit(0), last_index, lit(_SLICE_ROWS)))
        )
        ticket_index = explode(
            sequence("bundle", least(col("bundle") + (_SLICE_ROWS - 1), last_index))
        )
        repartitioned_df = _repartition_for_explode(batches_df, "key", "bundle")
        position = permute_index(
            col("first_ticket") + col("number"),
            col("all_tickets"),
            lit(self._recipe.seed),
        )
        shard = _div(position, self._recipe.shard_blocks).alias("shard")
        return (
            repartitioned_df.withColumn("number", ticket_index)
            .groupBy(shard, "key")
            .count()
        )

    def _drawn_blocks(self) -> DataFrame:
        """Return the index and size of the block in each slot. A source's partial block comes last in each epoch."""
        block_words = self._recipe.block_words
        seed = lit(self._recipe.seed)
        shard_window = Window.partitionBy("shard")
        count = col("count")
        slots_df = (
            self._shard_counts()
            .withColumn(
                "first_draw",
                F.sum(count).over(Window.partitionBy("key").orderBy("shard")) - count,
            )
            .transform(_repartition_for_explode, "shard")
            .withColumn(
                "first_slot", F.sum(count).over(shard_window.orderBy("key")) - count
            )
            .withColumn("slots", F.sum(count).over(shard_window))
            .withColumn("number", explode(sequence(lit(0), count - 1)))
        )
        size = col("source_size")
        position = col("place")
        draw_index = col("first_draw") + col("number")
        blocks_per_epoch = _ceil_div(size, block_words)
        full_blocks = _div(size, block_words)
        slot = permute_index(
            col("first_slot") + col("number"), col("slots"), xxhash64(seed, "shard")
        )
        block = when(
            position < full_blocks,
            permute_index(position, full_blocks, xxhash64(seed, "key", "epoch")),
        ).otherwise(position)
        remaining_words = (
            least(size, col("quota") - col("epoch") * size) - position * block_words
        )
        return (
            lookup_join(slots_df, self._sources, "key")
            .withColumns(
                {
                    "epoch": _div(draw_index, blocks_per_epoch),
                    "place": draw_index % blocks_per_epoch,
                }
            )
            .withColumns(
                {
                    "slot": slot,
                    "block": block,
                    "block_size": least(remaining_words, lit(block_words)),
                }
            )
            .select("shard", "slot", "key", "epoch", "block", "block_size")
        )


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map `index` to its position in a pseudorandom permutation of `range(size)`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table or sort.
    """

    def swap_or_not(value: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(seed, round_number), size) - value, size)
        return when(
            xxhash64(seed, round_number, greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _repartition_for_explode(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before an explode. Based on byte size alone, Spark would put all these rows in a single task."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _extract_word_spans(text: Column, spans: Column) -> Column:
    """Concatenate the words of `text` covered by `spans`, keeping trailing whitespace. Tokenizes the text only once."""

    def concat_spans(words: Column) -> Column:
        return array_join(
            flatten(transform(spans, lambda span: _slice_words(words, span))), ""
        )

    return transform(
        array(_extract_matches(text, _WORD_AND_SPACE_PATTERN)), concat_spans
    )[0]


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _slice_words(words: Column, span: Column) -> Column:
    return F.slice(
        words, (span["first_word"] + 1).cast("int"), span["words"].cast("int")
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return _div(dividend + (divisor - 1), divisor)
