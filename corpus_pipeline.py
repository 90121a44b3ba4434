"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the source table directory, and processes
the full output of the previous stage. Every stage except the last preserves the input columns,
including extra columns of any name. Texts are never truncated, and empty input gives empty output.

    python corpus_pipeline.py <source table directory> <new output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from zenithal.llm.byte_bpe import ByteBpe
from zenithal.llm.decontamination import drop_leaks
from zenithal.llm.quality import filter_by_quality
from zenithal.llm.secret_scan import redact_secrets
from zenithal.llm.simhash import drop_near_duplicates
from zenithal.operators.joins import spread
from zenithal.session import build_session
from zenithal.workspace import stage, temporary_staging


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or atypical of prose in their language.

    Null and empty texts are dropped. Documents with a null or rare `lang` are checked against
    language-independent criteria. Duplicate rows get the same result and count once towards their
    language's reference statistics.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Null ids sort last, ties are broken by row hash, and identical rows are reduced to one.
    Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item.

    Null and empty texts are kept. Rows with duplicate or null ids are evaluated independently on
    their own text. Null and empty benchmark items match nothing, duplicate items count once, and
    an empty benchmark drops no rows.
    """
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker, keeping every document.

    Null and empty texts are unchanged, and `n_chars` is updated for modified texts. Overlapping
    secrets are replaced by a single marker, and duplicate rows are redacted identically.
    """
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded bytes.

    Each input row produces one output row, regardless of its id. Null and empty texts produce no
    token ids.
    """
    return ByteBpe(spark).encode_with_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("byte_bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`; each result is written to shared storage and read back."""
    docs = spread(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


@temporary_staging()
def main() -> None:
    """Run the pipeline, write the token ids and clean up the staging tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = SparkSession.getActiveSession() or build_session()
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
