"""Convert email and forum threads to conversations by linking each reply to the message it quotes.

Messages have a `thread` (the topic, list or forum that scopes quote matching), a `sent` value of any
orderable type, a `role` and a `text`. Quoted lines start with one `>` marker per nesting level.

Most replies quote their parent in full and can be linked with one hash per message. Only threads with
a trimmed quote or a missing parent are rescanned for sentence-level matching.
"""

import re
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from orderlake.operators.membership import filter_possible_matches
from orderlake.operators.sizes import broadcast_if_safe
from orderlake.operators.skew import skew_aware_join
from orderlake.storage.scratch import materialize

_QUOTE_PREFIX_PATTERN = re.compile(r"[ \t]{0,3}>[> \t]*")
_ATTRIBUTION_PATTERN = re.compile(
    r".{0,160}\b(wrote|writes|said|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*",
    re.IGNORECASE,
)
_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?])\s+|(?<=[。！？])")
_NON_WORD_PATTERN = re.compile(r"\W+")
_PARSED_MESSAGE_TYPE = pa.struct(
    {"body": pa.string(), "own_digest": pa.int64(), "quoted_digest": pa.int64()}
)
_PASSAGES_TYPE = pa.list_(
    pa.struct({"depth": pa.int32(), "digest": pa.int64(), "chars": pa.int32()})
)


def _parse_quote_depths(text: str) -> list[tuple[int, str]]:
    """Return each line's quote depth and content, dropping attribution lines that introduce a deeper quote."""
    lines, next_depth = [], 0
    for line in reversed(text.replace("\r\n", "\n").split("\n")):
        prefix = _QUOTE_PREFIX_PATTERN.match(line)
        depth, content = (
            (prefix[0].count(">"), line[prefix.end() :]) if prefix else (0, line)
        )
        if not (next_depth > depth and _ATTRIBUTION_PATTERN.fullmatch(content)):
            lines.append((depth, content))
        next_depth = depth if content.strip() else next_depth
    return lines[::-1]


def _digest(normalized_text: str) -> int:
    return xxh3_64_intdigest(normalized_text) >> 1


def _parse_message(text: str) -> tuple[str, int, int | None]:
    """Return the body, a hash of the body and its quote, and the equivalent hash of the quoted message, if any."""
    lines_by_depth, has_quote = ([], [], []), False
    for depth, content in _parse_quote_depths(text):
        if depth < len(lines_by_depth):
            lines_by_depth[depth].append(content)
        has_quote = has_quote or bool(depth and content.strip())
    unquoted, quoted, nested = (
        "".join("".join(lines).casefold().split()) for lines in lines_by_depth
    )
    body = "\n".join(lines_by_depth[0]).strip()
    return (
        body,
        _digest(f"{unquoted}\n{quoted}"),
        _digest(f"{quoted}\n{nested}") if has_quote else None,
    )


def _iter_sentences(text: str) -> Iterator[tuple[int, str]]:
    """Yield each sentence's quote depth and text, normalized for case, punctuation and line wrapping."""
    for (depth, _), paragraph in groupby(
        _parse_quote_depths(text), lambda line: (line[0], not line[1].strip())
    ):
        for sentence in _SENTENCE_END_PATTERN.split(
            " ".join(map(itemgetter(1), paragraph)).casefold()
        ):
            if normalized := _NON_WORD_PATTERN.sub(" ", sentence).strip():
                yield depth, normalized


def _extract_passages(text: str) -> list[tuple[int, int, int]]:
    return sorted(
        {
            (depth, _digest(sentence), len(sentence))
            for depth, sentence in _iter_sentences(text)
        }
    )


def _apply_text_udf(func: Callable[[str], object], return_type: pa.DataType) -> Column:
    @F.arrow_udf(from_arrow_type(return_type))
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(
            (func(text.as_py() or "") for text in texts), return_type, size=len(texts)
        )

    return apply("text")


def _with_message_id(messages: DataFrame) -> DataFrame:
    id_fields = F.struct(
        "thread",
        F.col("sent").cast("string").alias("sent"),
        "role",
        F.xxhash64("text").alias("text"),
    )
    return messages.select(
        F.unhex(F.md5(F.to_json(id_fields))).alias("message_id"),
        "thread",
        "sent",
        "role",
        "text",
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add a `message_id`, shared by duplicate rows, and replace `text` with a `body` stripped of quotes.

    A message's `own_digest` equals the `quoted_digest` of a reply that quotes it in full, ignoring
    case and whitespace. `quoted_digest` is null if the message quotes nothing.
    """
    return (
        _with_message_id(messages)
        .select(
            "*",
            F.inline(F.array(_apply_text_udf(_parse_message, _PARSED_MESSAGE_TYPE))),
        )
        .drop("text")
    )


def _thread_scoped_digest(digest: str) -> Column:
    return F.xxhash64("thread", digest).alias("digest")


def _link_full_quotes(parsed: DataFrame) -> DataFrame:
    """Link each quoting message to the earlier message it quotes in full; `parent_id` is null if unmatched."""
    dated_messages = parsed.dropna(subset="sent")
    originals = (
        dated_messages.where(F.col("own_digest") != _parse_message("")[1])
        .groupBy(_thread_scoped_digest("own_digest"))
        .agg(F.min(F.struct("sent", "message_id")).alias("original"))
    )
    quotes = dated_messages.dropna(subset="quoted_digest").select(
        "message_id", "sent", _thread_scoped_digest("quoted_digest")
    )
    parent_id = F.when(
        F.col("original.sent") < F.col("sent"), F.col("original.message_id")
    )
    return skew_aware_join(quotes, originals, ["digest"]).select(
        "message_id",
        "sent",
        parent_id.alias("parent_id"),
        F.lit(1).alias("quote_depth"),
    )


def _select_best_parents(quotes: DataFrame, originals: DataFrame) -> DataFrame:
    return (
        skew_aware_join(quotes, originals, ["digest"], "inner")
        .where(F.col("original.sent") < F.col("sent"))
        .groupBy("message_id", "sent", "depth", "original")
        .agg(
            F.sum(F.ceil(1000.0 * F.col("chars") / F.col("writers"))).alias("evidence")
        )
        .groupBy("message_id", "sent")
        .agg(
            F.max(
                F.struct((-F.col("depth")).alias("height"), "evidence", "original")
            ).alias("best")
        )
        .select(
            "message_id",
            "sent",
            F.col("best.original.message_id").alias("parent_id"),
            (-F.col("best.height")).alias("quote_depth"),
        )
    )


def _sentence_links(messages: DataFrame, unlinked: DataFrame) -> DataFrame:
    """Find parents for the `unlinked` messages by matching sentences within their threads."""
    dated_messages = messages.dropna(subset="sent").withColumn(
        "thread_digest", F.xxhash64("thread")
    )
    message_passages = materialize(
        _with_message_id(
            filter_possible_matches(dated_messages, unlinked, "thread_digest")
        )
        .select(
            "message_id",
            "thread",
            "sent",
            _apply_text_udf(_extract_passages, _PASSAGES_TYPE).alias("passages"),
        )
        .dropDuplicates(["message_id"])
    )

    def explode_passages(df: DataFrame, depth_filter: Column) -> DataFrame:
        passages = df.select(
            "message_id", "thread", "sent", F.inline("passages")
        ).where(depth_filter)
        return passages.withColumn("digest", _thread_scoped_digest("digest")).drop(
            "thread"
        )

    originals = materialize(
        explode_passages(message_passages, F.col("depth") == 0)
        .groupBy("digest")
        .agg(
            F.min(F.struct("sent", "message_id")).alias("original"),
            F.count("*").alias("writers"),
        )
    )
    unlinked_passages = message_passages.join(
        broadcast_if_safe(unlinked), "message_id", "left_semi"
    )
    return materialize(
        _select_best_parents(
            explode_passages(unlinked_passages, F.col("depth") > 0), originals
        )
    )


def link_replies(messages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return `parent_id` and `quote_depth` for each `message_id` that quotes an earlier message in its thread.

    `parsed` is the materialized output of `parse_messages`; duplicate rows may produce duplicate links.
    A full quote is matched together with its nested quote to distinguish messages with identical bodies.

    The fallback attributes each sentence to the earliest message containing it unquoted, so a common
    sentence joins to only one row. The shallowest matching depth takes precedence, which links to an
    ancestor if the parent is missing. Candidates are ranked by quoted character count, with each sentence
    weighted inversely to the number of messages containing it unquoted. Ties go to the later message.
    """
    replies = materialize(_link_full_quotes(parsed))
    links = replies.dropna(subset="parent_id")
    unmatched = replies.where(F.col("parent_id").isNull())
    if not unmatched.count():
        return links
    message_threads = parsed.select(
        "message_id", F.xxhash64("thread").alias("thread_digest")
    )
    unlinked = skew_aware_join(
        message_threads,
        unmatched.select("message_id").distinct(),
        ["message_id"],
        "left_semi",
    ).distinct()
    return links.union(_sentence_links(messages, materialize(unlinked)))


def _compute_chain_positions(links: DataFrame) -> DataFrame:
    """Return each first reply's chain root as `conversation_id` and its distance from the root as `position`.

    Pointer jumping doubles the distance covered in each iteration. No two messages in a chain point to
    the same message, so a chain of length n takes O(log n) joins, none with a hot key.
    """
    first_replies = links.groupBy("parent_id").agg(
        F.min(F.struct("sent", "message_id")).alias("first")
    )
    unresolved = materialize(
        first_replies.select(
            "first.message_id",
            F.col("parent_id").alias("conversation_id"),
            F.lit(1).cast("bigint").alias("position"),
        )
    )
    resolved_batches = []
    while True:
        # A message pointing to a resolved message inherits its root and becomes resolved too.
        pointers = reduce(
            DataFrame.union,
            resolved_batches,
            unresolved.withColumn("settled", F.lit(False)),
        )
        ancestors = broadcast_if_safe(
            pointers.toDF("conversation_id", "further", "more", "settled")
        )
        updated_pointers = materialize(
            unresolved.join(ancestors, "conversation_id", "left").select(
                "message_id",
                F.coalesce("further", "conversation_id").alias("conversation_id"),
                (F.col("position") + F.coalesce("more", F.lit(0))).alias("position"),
                F.coalesce("settled", F.lit(True)).alias("settled"),
            )
        )
        resolved_batches.append(updated_pointers.where("settled"))
        unresolved = updated_pointers.where(~F.col("settled")).drop("settled")
        if not unresolved.count():
            return reduce(DataFrame.union, resolved_batches).drop("settled")


def build_conversations(messages: DataFrame) -> DataFrame:
    """Strip quotes and assign each distinct message a `conversation_id` and a consecutive `position`.

    Each message in a conversation replies to the previous one. A message's first reply continues its
    conversation; each later reply starts a new one, with `parent_id` identifying the branch point.
    Also returns `message_id`, `quote_depth`, `thread`, `sent`, `role` and the unquoted `text`.

    Rows are deduplicated. Null is a valid thread or role, and null text is treated as empty. A message
    with no matching quote or no `sent` value starts a conversation. Messages with equal `sent` values
    are never linked to each other, and tied replies are ordered by id. Among messages with the same
    body and quote, the earliest is chosen as the parent. Texts are not truncated.
    """
    parsed = materialize(parse_messages(messages))
    links = link_replies(messages, parsed)
    links_with_positions = (
        links.drop("sent")
        .dropDuplicates(["message_id"])
        .join(_compute_chain_positions(links), "message_id", "left")
    )
    return (
        parsed.dropDuplicates(["message_id"])
        .join(links_with_positions, "message_id", "left")
        .select(
            F.hex(F.coalesce("conversation_id", "message_id")).alias("conversation_id"),
            F.coalesce("position", F.lit(0)).alias("position"),
            F.hex("message_id").alias("message_id"),
            F.hex("parent_id").alias("parent_id"),
            "quote_depth",
            "thread",
            "sent",
            "role",
            F.col("body").alias("text"),
        )
    )


def to_chat_format(turns: DataFrame, max_turns: int = 64) -> DataFrame:
    """Collect `build_conversations` output into `messages` arrays of `role` and `content`.

    Conversations longer than `max_turns` are split into multiple rows, numbered by `part`.
    """
    turn = F.struct("position", "role", F.col("text").alias("content"))
    messages = F.transform(
        F.sort_array(F.collect_list(turn)),
        lambda message: message.dropFields("position"),
    )
    part = F.floor(F.col("position") / max_turns).alias("part")
    return turns.groupBy("conversation_id", part).agg(messages.alias("messages"))
