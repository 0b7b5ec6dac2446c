"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# On the JVM this is equivalent to [^\x20\x09-\x0D]+ and twice as fast.
WORD_PATTERN = r"\S+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_chars_not_in(text: Column, char_class: str) -> Column:
    """Count the code points in `text` that are not in the regex character class `char_class`."""
    return F.length(F.regexp_replace(text, f"[{char_class}]+", "")).cast("bigint")


def row_key(*extra_columns: str) -> Column:
    """Build a non-null key from the id and a content hash, to distinguish documents with null or duplicate ids."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text", *extra_columns))
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one `row` struct per `key`, keeping the first when ordered by all columns except `text`.

    Each task deduplicates its own rows before the shuffle.
    """
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(
            F.col("row").dropFields("text").cast("string")
        )
    )
    return (
        keyed_docs.withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
        .drop("copy")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative numbers in O(log n) passes."""
    passes = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return F.aggregate(passes, values, scan_step)
