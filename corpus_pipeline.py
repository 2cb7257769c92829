"""From raw documents to a training mix, in five stages.

Each stage takes the previous stage's output and returns documents with the same columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.languages import drop_unidentified, train_language_filters
from skyledger.llm.lines import drop_common_lines
from skyledger.llm.mixing import cyclic_weights, mix_sources
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from skyledger.llm.stages import resume_stages
from skyledger.session import build_session
from skyledger.sources.scratch import IntermediateTables


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language filters on the labelled documents and drop texts that match no language.

    Null texts and texts without letters are dropped. The same filters apply to unlabelled documents.
    """
    return drop_unidentified(docs, train_language_filters(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. Documents left empty are kept."""
    return drop_common_lines(docs).withColumn("n_chars", length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the document with the smallest id."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero to three copies of each."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared folder."""
    docs = read_corpus_table(spark, sf_dir)
    intermediates = IntermediateTables()
    for _, stage in STAGES:
        previous_docs = docs
        docs = intermediates.keep(stage(spark, docs, sf_dir))
        intermediates.release(previous_docs)
    return docs


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mixed corpus")
    parser.add_argument(
        "--work-dir", help="keep each stage's result here, and go on from those"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session()
    if args.work_dir:
        docs = read_corpus_table(spark, args.data_dir)
        results = resume_stages(docs, STAGES, args.data_dir, args.work_dir)
        for name, stage_docs, reused in results:
            print(
                f"{name}: {stage_docs.count()} documents{', from an earlier run' if reused else ''}"
            )
        mixed_docs = results[-1].docs
    else:
        mixed_docs = run(spark, args.data_dir)
    mixed_docs.write.parquet(args.output)


if __name__ == "__main__":
    main()
