"""Mix sources according to target weights, with exact word budgets.

Each source's documents are ordered by a seeded hash, and a distributed prefix sum of their sizes
finds the cutoff for the source's budget. If the budget exceeds the source's size, the source is
repeated for as many full epochs as fit, and only the last epoch is truncated. Uses only built-in
Spark functions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.llm.frames import (
    StepMaterializer,
    deduplicate_by_id,
    pack_rows,
    unpack_rows,
)
from jobledger.llm.prefix_sums import with_prefix_sum
from jobledger.llm.words import WORD_PATTERN
from jobledger.operators.columns import with_columns, aggregate_by
from jobledger.operators.joins import lookup
from jobledger.operators.ordering import with_global_row_number


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigned round-robin in code point order with null last."""
    sources = deduplicate_by_id(docs).select("source").distinct()
    ranked, _ = with_global_row_number(
        sources, [F.asc_nulls_last("source")], StepMaterializer(docs.sparkSession)
    )
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(value) for value in weights])[weight_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document, including repeats.

    The total budget is `fraction` times the corpus word count, split across sources by `weights`
    (`source`, `weight`). Each target is capped at `max_epochs` times its source's size, and the
    excess is redistributed to the other sources. Each source contributes exactly its target,
    rounded to a whole word, so at most one of its documents is truncated. The result depends on
    `seed` and the rows, never on their order or partitioning.

    Returns `doc_id`, `source`, `size`, `source_size`, `target` and `taken`. Null is treated as a
    separate source. A source without a positive weight contributes nothing, and duplicate weight
    entries are summed. Null, empty and blank texts have size 0. Rows with a null id are dropped,
    rows are deduplicated by id, and other columns are ignored.
    """
    if fraction < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    with StepMaterializer(docs.sparkSession) as materializer:
        doc_sizes = materializer.keep(
            deduplicate_by_id(docs).select("doc_id", "source", word_count.alias("size"))
        )
        sources = lookup(
            aggregate_by(doc_sizes, ["source"], source_size="sum(size)"),
            aggregate_by(
                weights.filter("weight > 0"), ["source"], weight="double(sum(weight))"
            ),
            ["source"],
        )
        targets = _compute_capped_targets(
            sources.fillna(0.0, "weight"), fraction, max_epochs, materializer
        )
        doc_offsets = with_prefix_sum(
            doc_sizes, ["source"], F.col("size"), "before", seed
        )
        budgeted = with_columns(
            lookup(doc_offsets, targets, ["source"]), budget="bigint(round(target))"
        )
        taken_sql = """if(size = 0, 0, size * (budget div source_size)
                                   + greatest(0, least(size, budget % source_size - before)))"""
        plan = budgeted.selectExpr(
            *doc_sizes.columns, "source_size", "target", f"{taken_sql} AS taken"
        )
        return StepMaterializer(docs.sparkSession).keep(plan)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each document, with all its columns, as `plan` specifies.

    Copies keep their `doc_id`. The copy that exhausts a budget is truncated to its first words, and
    `n_chars` is updated if present. Documents with no sampled words are dropped.
    """
    copy_counts = plan.filter("taken > 0").selectExpr(
        "doc_id", "int(taken div size) AS whole", "int(taken % size) AS rest"
    )
    copy_counts = StepMaterializer(docs.sparkSession).keep_for_join(copy_counts)
    copies = with_columns(
        pack_rows(deduplicate_by_id(docs), "doc_id").join(copy_counts, "doc_id"),
        epoch="explode(sequence(1, whole + int(rest > 0)))",
    )
    truncated_text_sql = (
        r"array_join(slice(split(row.text, r'(?<=\S)(?=\s)'), 1, rest), '')"
    )
    return unpack_rows(copies, F.expr(f"if(epoch > whole, {truncated_text_sql}, NULL)"))


def _compute_capped_targets(
    sources: DataFrame, fraction: float, max_epochs: int, materializer: StepMaterializer
) -> DataFrame:
    """Add each source's `target`, raising the words per unit weight until the budget is allocated.

    Each iteration runs one aggregation, and either caps at least one more source or is the last.
    """
    materialized = materializer.write(sources, words="coalesce(sum(source_size), 0)")
    cap = F.col("source_size") * max_epochs
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        num_capped, capped_words, uncapped_weight = (
            materialized.rows.filter("weight > 0")
            .agg(
                F.count_if(is_capped),
                F.sum(F.when(is_capped, cap)),
                F.sum(F.when(~is_capped, F.col("weight"))),
            )
            .first()
        )
        if num_capped == prev_num_capped or not uncapped_weight:
            return with_columns(
                materialized.rows,
                target=F.least(cap, F.col("weight") * words_per_weight),
            )
        remaining = fraction * materialized.metrics["words"] - (capped_words or 0)
        words_per_weight = max(words_per_weight, remaining / uncapped_weight)
        prev_num_capped = num_capped
