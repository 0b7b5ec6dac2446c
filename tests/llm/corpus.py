"""Small corpora for the operator tests. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "en": "the ing and tion er st wh ly".split(),
    "de": "sch ung keit ü ein ver pf ß".split(),
    "ru": "ст ов при ль ка щи не ый".split(),
}

# Names of the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """key row copy size position shard epoch weight target pool fingerprint label first leader tokens
lines windows group point distance kept score lang_pred start end ids offset length secrets spans owner rank
virtual_slot map_version range own host path rule verdict site is_bad message_id body depth digest _salt""".split()


def generate_text(rng, num_words, lang="en", words_per_line=12):
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(tokens[n : n + words_per_line]).capitalize() + "."
        for n in range(0, num_words, words_per_line)
    )


def make_document_rows(texts, lang="en", source="web"):
    return [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows():
    """Return rows covering nulls in every column, blank and very long texts, unusual characters, and duplicate IDs and rows."""
    rng = random.Random(1)
    duplicate_row = (7, generate_text(rng, 70), "en", "web", 1)
    return [
        (1, None, "en", "web", None),
        (2, "", None, "web", 0),
        (3, " \t\r\n\x0b\x0c", "de", None, 6),
        (4, "12 + 34 = 46 !", "en", "books", 14),
        (5, generate_text(rng, 40_000), "en", "books", 1),
        (
            6,
            "İstanbul ǅ ΣΑΣ e\u0301 \U0001f33f\u00a0x\u2028y <|endoftext|> It's A a\r\nA a\r\nA a",
            None,
            None,
            None,
        ),
        duplicate_row,
        duplicate_row,
        (7, generate_text(rng, 90, "de"), "de", "Web", 1),
        (None, generate_text(rng, 60, "ru"), "ru", "\U0001f33f", 1),
        (None, generate_text(rng, 55, "de"), "de", "Ａ", 1),
        (None, None, None, None, None),
        (-(2**63), "One", "en", "web", 3),
        (2**63 - 1, "x" * 70_000, None, "web", 70_000),
    ]


def _to_arrow_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(spark, rows):
    return spark.createDataFrame(_to_arrow_table(rows)).coalesce(3)


def with_conflicting_columns(df):
    return df.select(
        "*", *[F.lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def stored_rows(data_dir, table="documents"):
    return list(zip(*pq.read_table(f"{data_dir}/{table}.parquet").to_pydict().values()))


def write_corpus(output_dir, rows):
    pq.write_table(_to_arrow_table(rows), output_dir / "documents.parquet")
    return str(output_dir)


def run_sql(data_dir, sql, table="documents"):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(sql).to_arrow_table()
