"""Convert raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns,
regardless of name. Every stage returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from jobledger.llm import bpe, jaccard, mixing, substrings, toxicity
from jobledger.llm.frames import StepMaterializer
from jobledger.llm.queries import (
    RANKS_FILE,
    SOURCE_WEIGHTS,
    read_corpus_table,
    train_toxicity,
)
from jobledger.session import build_session
from jobledger.sources.scratch import releasing_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on these documents and `labels`, and drop the rows predicted toxic.

    Null and empty texts are kept, as are non-toxic duplicates and non-toxic rows with a null id.
    If no document is labelled toxic, all rows are kept.
    """
    return toxicity.drop_toxic(docs, train_toxicity(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster with Jaccard similarity >= 0.8 on 5-word shingles.

    Texts with no words are all kept. After this stage, ids are non-null and unique.
    """
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller id.

    Documents that become empty are dropped. Shorter, empty and null texts are unchanged.
    """
    return substrings.remove_repeats(docs, window=50)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight, preserving the total word count.

    An upsampled document appears once per epoch with its original id. A null source is treated
    like any other source, and texts with no words are dropped.
    """
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixing.apply_mix(docs, plan)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as `doc_id`, `n_tokens` and packed `token_ids`.

    A null or empty text has no tokens.
    """
    return bpe.encode(docs, bpe.load_ranks(RANKS_FILE)).drop("token_offsets")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table.

    Each result is materialised as Parquet on shared storage, so losing an executor recomputes only
    part of one stage. A stage's input and scratch files are deleted once its result is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_materializer = None
    for _, stage in STAGES:
        materializer = StepMaterializer(spark)
        with releasing_scratch():
            docs = materializer.keep(stage(spark, docs, sf_dir))
        if previous_materializer:
            previous_materializer.release()
        previous_materializer = materializer
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    with releasing_scratch():
        run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
