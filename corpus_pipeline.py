"""Build packed training sequences from raw documents: `python corpus_pipeline.py <data dir> <output dir>`.

Each stage takes `(spark, docs, sf_dir)` and uses only `docs`. All but the last return the standard document
columns and drop any others. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import language, mixing, packing, queries, secret_scan, simhash
from orderlake.llm.tokens import resolve_tokenizer_path
from orderlake.session import build_session
from orderlake.storage.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents with a low confidence score.

    Texts that are null, empty or have no letters are dropped. A null `lang` is filled in. Duplicate rows are kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster.

    Null ids sort last. Texts that are null or have no words form a single cluster.
    """
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except widely copied examples, and recompute `n_chars` where the text changed.

    No rows are dropped. Null texts and texts without secrets are unchanged.
    """
    hashed_docs = docs.select(*DOCUMENT_COLUMNS, F.xxhash64("text").alias("before"))
    n_chars = F.when(F.xxhash64("text") == F.col("before"), F.col("n_chars")).otherwise(
        F.length("text")
    )
    return (
        secret_scan.redact_secrets(hashed_docs)
        .withColumn("n_chars", n_chars)
        .drop("before")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents by source weight, emitting each zero, one or two times.

    Null is treated as a separate source. Texts without words are never sampled, and duplicate rows count separately.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    mix_plan = mixing.plan_mix(
        docs, mixing.round_robin_weights(queries.SOURCE_WEIGHTS), queries.MIX_CONFIG
    )
    return mixing.apply_mix(docs, mix_plan).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign the chunks of `ids` to sequences, each with a checksum.

    A null or empty text yields only the EOS token. A text is split only if it exceeds the sequence length.
    """
    return packing.pack_documents(
        docs, resolve_tokenizer_path(queries.TOKENIZER)
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into padded training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    options = parser.parse_args()
    packing.build_padded_sequences(
        run(build_session("corpus pipeline"), options.data_dir)
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
