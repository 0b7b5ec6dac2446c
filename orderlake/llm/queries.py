"""Predefined `query(spark, data_dir)` reports, each of which applies an operator to a whole table.

`data_dir` contains `documents.parquet` (doc_id, text, lang, source, n_chars) and `pages.parquet` (page_id,
url, html). Each `<NAME>_SQL` constant is a DuckDB reference query for the columns that need no fitted model.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    language,
    mixing,
    packing,
    quality,
    reputation,
    secret_scan,
    sharding,
    simhash,
)
from orderlake.llm.columns import text_or_empty
from orderlake.llm.tokens import resolve_tokenizer_path
from orderlake.llm.urls import ALLOW, BLOCK, Rule
from orderlake.operators.sizes import ensure_min_parallelism
from orderlake.storage.scratch import create_scratch_dir

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = mixing.MixConfig(budget=1.5, max_epochs=2)
SHARD_COUNT = 16
TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", files_split=False
    )


URL_RULE_MATCHES_SQL = """
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
)
SELECT page_id, host, path, (
    SELECT max_by(domain || prefix, length(domain || prefix)) FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
) AS rule
FROM parts"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's proportion of junk content."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    hosts = reputation.compute_host_reputation(
        pages, reputation.is_junk_page(F.col("html"))
    )
    return reputation.classify_urls(pages, hosts, URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a weighted mix 1.5 times the size of the corpus."""
    plan = mixing.plan_mix(
        read_documents(spark, data_dir),
        mixing.round_robin_weights(SOURCE_WEIGHTS),
        MIX_CONFIG,
    )
    return mixing.count_sampled_words(plan).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of roughly equal byte size and return each document's `shard` and `slot`."""
    scratch_dir = create_scratch_dir(spark)
    shards = sharding.write_shards(
        read_documents(spark, data_dir),
        f"{scratch_dir}/shards",
        f"{scratch_dir}/maps",
        SHARD_COUNT,
    )
    return shards.select(
        "doc_id",
        sharding.record_bytes().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER next || ' ' || lead(word, 2) OVER next AS content
    FROM placed WINDOW next AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE content IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS found FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(found, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the peer group outlier check."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality.evaluate_quality(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "distance", "peers"
    )


def build_piece_manifest(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with their token ids replaced by a CRC32 checksum."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        packing.padded_length(F.col("sequence_tokens")).alias("padded_length"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2048-token training sequences and return the location of each piece."""
    return build_piece_manifest(
        packing.pack_documents(
            read_documents(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
        )
    )


SECRET_COUNTS_SQL = r"""
SELECT doc_id,
    len(list_filter(
        regexp_extract_all(coalesce(text, ''),
            '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2),
        lambda found: length(found) >= 8)) AS n_assign,
    len(list_filter(regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]+'),
        lambda found: length(found) >= 16)) AS n_access,
    len(list_filter(regexp_extract_all(coalesce(text, ''), '[0-9a-f]+'),
        lambda found: length(found) >= 32)) AS n_hex
FROM documents"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, treating documents as repositories and sources as owners."""

    def filter_secrets(field: str, value: object) -> Column:
        return F.filter("secrets", lambda secret: secret[field] == value)

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    def count_secrets_by(field: str, *values: str) -> list[Column]:
        return [
            F.size(filter_secrets(field, value)).cast("bigint").alias(f"n_{value}")
            for value in values
        ]

    return secret_scan.scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *count_secrets_by(
            "kind", *[detector.kind for detector in secret_scan.BASE_DETECTORS]
        ),
        F.sha2(format_spans(filter_secrets("is_base", True)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        *count_secrets_by("verdict", secret_scan.LIVE, secret_scan.EXAMPLE),
    )
