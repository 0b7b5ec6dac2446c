"""Detect credentials and use corpus frequency to distinguish private secrets from published examples.

Detectors produce candidates. Each candidate's value is hashed, and distinct repositories and owners
are counted per hash across the corpus. A value shared by many owners is assumed to come from
documentation and is classified as "example". A rare value is "live" if it looks randomly generated,
and "weak" otherwise. Findings contain hashes and offsets, never the raw values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.arrays import let
from orderlake.llm.columns import row_key, prefix_scan, text_or_empty
from orderlake.operators.sizes import broadcast_if_safe
from orderlake.operators.skew import skew_aware_join
from orderlake.storage.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex rule whose `value_group` ends the match and captures a value of at least `min_length` characters.

    Base detector matches are always reported; other matches are reported only if classified as live.
    `min_entropy` is the threshold, in bits per character, for a value to look randomly generated.
    `screen` is a prefilter regex that avoids running an expensive pattern on texts that cannot match.
    It is applied to the text with a space prepended, and must match whenever `pattern` matches the text.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    min_entropy: float = 2.8
    is_base: bool = False
    screen: str | None = None


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=8,
        is_base=True,
        screen=r"""[:=](?<=(?i:word|wd|cret|ken|key|["' ]).)""",
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}", is_base=True),
    Detector("hex", r"[0-9a-f]{32,}", is_base=True),
)
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "prefixed",
        r"(?<![\w-])(?:gh[pousr]_|glpat-|xox[abpr]-|[rs]k_live_|sk-|AIza)[\w-]{20,}",
        min_entropy=4.0,
        screen=r"[-_I][\w-]{20}",
    ),
    Detector("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    Detector(
        "url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", value_group=1, min_length=8
    ),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\r\n]{40,})",
        value_group=1,
    ),
    Detector(
        "opaque",
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}={0,2}",
        min_entropy=4.5,
        screen=r"[^+-z][+-z]{40}",
    ),
)

EXAMPLE, LIVE, WEAK = "example", "live", "weak"
MASK = "[REDACTED]"

# Common placeholders used instead of real credentials.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|x{6}|0{8}|12345678"
)
_BLOCK_CHARS = 1024


@dataclass(frozen=True)
class OwnershipConfig:
    """Repository and owner column names, and the distinct-count thresholds for classifying a value as an example.

    Repository names are scoped to their owner, so the same name under two owners counts as two repositories.
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 20
    example_owners: int = 10


def _entropy(value: Column) -> Column:
    def entropy_term(char: Column) -> Column:
        probability = 1 - F.length(F.replace(value, char)) / F.length(value)
        return -probability * F.log2(probability)

    return F.aggregate(
        F.array_distinct(F.split(value, "")),
        F.lit(0.0),
        lambda acc, char: acc + entropy_term(char),
    )


def _find_matches(text: Column, detector: Detector, rank: int) -> Column:
    """Find a detector's leftmost, non-overlapping matches, deriving offsets from cumulative gap and match lengths."""
    pattern = F.lit(detector.pattern)

    def build_candidate(match: Column) -> Column:
        value, end = match["value"], match["end"]
        looks_live = (
            (_entropy(value) >= detector.min_entropy)
            & value.rlike(".[0-9A-Z]")
            & ~value.rlike(_PLACEHOLDER_PATTERN)
        )
        return F.struct(
            (end - F.length(match["match"])).alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            (end - F.length(value)).alias("value_start"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.is_base).alias("is_base"),
            F.sha2(value, 256).alias("value_sha256"),
            looks_live.alias("looks_live"),
        )

    def locate_candidates(matches: Column) -> Column:
        gaps = F.slice(F.split(text, detector.pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        end_offsets = let(segment_lengths, lambda lengths: prefix_scan(lengths, add))
        values = (
            F.regexp_extract_all(text, pattern, detector.value_group)
            if detector.value_group
            else matches
        )
        match_structs = F.arrays_zip(matches, values, end_offsets).cast(
            "array<struct<match: string, value: string, end: int>>"
        )
        valid_matches = F.filter(
            match_structs, lambda match: F.length(match["value"]) >= detector.min_length
        )
        return F.when(
            F.size(matches) > 0, F.transform(valid_matches, build_candidate)
        ).otherwise(F.array())

    may_match = (
        F.concat(F.lit(" "), text).rlike(detector.screen)
        if detector.screen
        else F.lit(True)
    )
    return let(
        F.regexp_extract_all(F.when(may_match, text).otherwise(""), pattern, 0),
        locate_candidates,
    )


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct `repositories` and `owners` per value, pre-aggregating on finer keys to avoid hot-key skew."""
    return (
        candidates.select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))
    )


def _extract_candidates(
    docs: DataFrame, ownership: OwnershipConfig, detectors: Sequence[Detector]
) -> DataFrame:
    """Scan the texts once and return one row per `candidate`, indexed by `number`.

    A document without candidates produces one row with both columns null.
    """
    candidates = F.concat(
        *[
            _find_matches(text_or_empty(), detector, rank)
            for rank, detector in enumerate(detectors)
        ]
    )
    ownership_cols = [
        F.col(ownership.repository).alias("repository"),
        F.col(ownership.owner).alias("owner"),
    ]
    exploded = F.posexplode_outer(candidates).alias("number", "candidate")
    return materialize(
        docs.select("doc_id", row_key().alias("key"), *ownership_cols, exploded)
    )


def _collect_secrets_by_key(
    scanned: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    """Collect a sorted `secrets` array for each distinct document with at least one finding."""
    candidates = scanned.dropna(subset="number").select(
        "key", "repository", "owner", "candidate.*"
    )
    is_example = (F.col("repositories") >= ownership.example_repositories) & (
        F.col("owners") >= ownership.example_owners
    )
    position_cols = ["start", "rank", "end", "value_start"]
    secret = F.struct(
        *position_cols,
        "kind",
        "is_base",
        "value_sha256",
        "repositories",
        "owners",
        "verdict",
    )
    return (
        skew_aware_join(
            candidates, _count_repositories_and_owners(candidates), ["value_sha256"]
        )
        .withColumn(
            "verdict",
            F.when(is_example, EXAMPLE).when(F.col("looks_live"), LIVE).otherwise(WEAK),
        )
        .filter(F.col("is_base") | (F.col("verdict") == LIVE))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(secret)).alias("secrets"))
    )


def scan_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return each row's `doc_id` and the `secrets` in its full text, sorted by start offset, then detector order.

    Each secret has a `kind`, the match's `start` and exclusive `end` in code points, `value_start`,
    `value_sha256`, `repositories` and `owners` counts, and a `verdict`. Null and empty texts have no
    secrets. Null counts as one owner or repository. Duplicate rows are preserved but do not increase
    those counts, and rows with a null or duplicate id each get the secrets from their own text.
    """
    scanned = _extract_candidates(docs, ownership, detectors)
    doc_keys = scanned.filter(F.coalesce("number", F.lit(0)) == 0).select(
        "doc_id", "key"
    )
    findings = skew_aware_join(
        doc_keys, materialize(_collect_secrets_by_key(scanned, ownership)), ["key"]
    )
    return findings.select("doc_id", F.coalesce("secrets", F.array()).alias("secrets"))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each group of overlapping spans in `text` with one mask. `spans` must be sorted by start.

    Seeking to a code point requires a linear scan, so the text is first split into indexable blocks.
    """

    def build_masked_text(blocks: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_block, last_block = (
                F.floor(offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
            )
            block_text = F.concat_ws(
                "", F.slice(blocks, first_block + 1, last_block - first_block + 1)
            )
            return block_text.substr(start % _BLOCK_CHARS + 1, end - start)

        def build_masked_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), F.lit(mask)),
            )

        return F.concat_ws(
            "",
            F.transform(spans, build_masked_segment),
            slice_text(F.element_at(running_max_ends, -1), F.length(text)),
        )

    all_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    return let(
        all_blocks,
        lambda blocks: let(
            prefix_scan(spans["end"], F.greatest),
            lambda running_max_ends: build_masked_text(blocks, running_max_ends),
        ),
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    detectors: Sequence[Detector] = DETECTORS,
    mask: str = MASK,
) -> DataFrame:
    """Mask the values reported by `scan_secrets`, except those classified as examples.

    All rows are returned. Texts with nothing to redact, including nulls, are unchanged.
    """
    private_secrets = F.filter("secrets", lambda secret: secret["verdict"] != EXAMPLE)
    spans = F.transform(
        private_secrets,
        lambda secret: F.struct(
            secret["value_start"].alias("start"), secret["end"].alias("end")
        ),
    )
    findings = _collect_secrets_by_key(
        _extract_candidates(docs, ownership, detectors), ownership
    )
    redactions = materialize(
        findings.select("key", F.sort_array(spans).alias("spans")).filter(
            F.size("spans") > 0
        )
    )

    row, text = F.col("row"), F.col("row.text")
    redacted = F.when(F.col("spans").isNull(), text).otherwise(
        _mask_spans(text, F.col("spans"), mask)
    )
    return (
        docs.select(row_key().alias("key"), F.struct("*").alias("row"))
        .join(broadcast_if_safe(redactions), "key", "left")
        .select(row.withField("text", redacted).alias("row"))
        .select("row.*")
    )
