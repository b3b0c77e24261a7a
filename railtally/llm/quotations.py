"""Reconstruct conversation threads from messages that quote each other with ``>`` markers.

Each message is split into passages, each with a quote level. A quoted passage is joined, on the
hash of its normalised text, to the latest earlier message that wrote it. Texts are parsed in the
scan stage, so quotations are stored and shuffled only as hashes.

Usually the last message that wrote a passage precedes the quotation, so a join to one row per
passage resolves it. The rest use a range-partitioned as-of join, so a passage shared by millions
of messages is never expanded into pairs or sorted in a single task.

A message whose shallowest quotation matches no whole passage may have quoted part of one. Only
those messages are matched again, within their topics, on word shingle hashes. The module uses only
native DataFrame operations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from railtally.llm.expressions import let, or_empty
from railtally.operators.joins import skew_safe_semi_join, splittable_join
from railtally.operators.ordering import SplitWindow, running_max, number_rows, total
from railtally.sources.scratch import materialize, materialize_measuring

_QUOTE_PREFIX_PATTERN = r"^[ \t]*+>[> \t]*+"
# Fenced code is never treated as a quotation, even if its lines start with ">".
_FENCED_CODE_PATTERN = "|".join(
    rf"^[ \t]*+{fence}(?s:.*?)\n[ \t]*+{fence}.*+" for fence in ("```", "~~~")
)
# Match attribution-only lines, such as "On Monday at 9:05, Kim <k@mail.test> wrote:".
# The verb must follow either a single arbitrary word, or only names, numbers and addresses.
_NAME_PATTERN = (
    r"""(?:\p{Lu}\.|[\p{Lu}\d<("+-]\S*+(?<![.!?])|[^\s@]++@\S++|at|on|[ap]m,?)"""
)
_ATTRIBUTION_PATTERN = rf"^(?:\S++ |(?:{_NAME_PATTERN} ++){{2,20}}+)(?:wrote|writes|said):[ \t]*+\n(?=[ \t\n]*+>)"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s|(?<=[。！？])"
_SHINGLE_WORDS = 3


def build_reply_threads(
    messages: DataFrame,
    key: str = "message_id",
    topic: str = "topic",
    sent: str = "sent",
    author: str = "author",
    text: str = "text",
) -> DataFrame:
    """Return one row per message with its thread position and its ``text`` without quotations.

    A message's parent is the earlier message in its ``topic`` that it quotes, ranked by shallowest
    quote level, then most quoted text, then recency. A message that quotes no known message starts
    a conversation. The output has the five input columns plus ``parent_id``, ``quote_level`` (1 for
    a direct quotation, higher if intermediate messages are missing), ``conversation_id`` (the root
    message's key), ``depth``, and ``reply_order`` (zero-based, ordered by depth, parent and time).

    A partially quoted line matches if it has at least three words and over half of it comes from
    one message. Attribution lines are removed along with their quotations; fenced code is kept.

    Null topics form one group, null timestamps sort first, and keys break timestamp ties. Null text
    is treated as empty, and long texts are not truncated. Duplicate rows are deduplicated, other
    columns are ignored, and empty input returns no rows.
    """
    normalized = _normalize_messages(
        messages.select(topic, sent, key, author, or_empty(text))
    )
    parsed = materialize(_parse_messages(normalized))
    # Node ids follow time order within a topic, so parent links can never form a cycle.
    deduplicated = parsed.groupBy("message").agg(F.min("row").alias("row"))
    numbered = number_rows(deduplicated, ["message"], "node").rows
    node_keys = numbered.select("node", "message.key")
    replies = _resolve_replies(parsed.join(numbered.drop("message"), "row"), normalized)
    with_roots = replies.join(_find_thread_roots(replies), "node")

    window = SplitWindow(["top"], ["depth", "parent", "node"])
    with_ids = with_roots.join(
        node_keys.toDF("parent", "parent_id"), "parent", "left"
    ).join(node_keys.toDF("top", "conversation_id"), "top")
    ordered = materialize(
        window.before(window.split(with_ids), reply_order=total(lit(1)))
    )
    return parsed.join(ordered, "row").select(
        col("message.key").alias(key),
        col("message.topic").alias(topic),
        col("message.sent").alias(sent),
        col("message.author").alias(author),
        col("text").alias(text),
        *["parent_id", "quote_level", "conversation_id", "depth", "reply_order"],
    )


def passages(text: Column) -> Column:
    """Split a text into an array of passage structs with ``level``, ``hash`` and ``length``.

    Both sentences and lines are passages: sentences match rewrapped quotations, and lines match
    short excerpts of code or verse. Case and whitespace are ignored, as is punctuation unless the
    passage contains nothing else.
    """

    def append_sentences(lines: Column) -> Column:
        return concat(
            lines, flatten(transform(_group_paragraphs(lines), _split_sentences))
        )

    def hash_passage(passage: Column) -> Column:
        # Most characters to strip are spaces, which can be removed without a regex.
        without_spaces = replace(lower(passage["body"]), lit(" "))
        alphanumeric = regexp_replace(without_spaces, r"[^\p{L}\p{N}]+", "")
        non_whitespace = regexp_replace(without_spaces, r"(?U)\s+", "")
        return let(
            let(
                alphanumeric,
                lambda chars: when(chars == "", non_whitespace).otherwise(chars),
            ),
            lambda normalized: struct(
                passage["level"].alias("level"),
                xxhash64(normalized).alias("hash"),
                length(normalized).alias("length"),
            ),
        )

    hashed_passages = transform(let(_split_lines(text), append_sentences), hash_passage)
    return F.filter(hashed_passages, lambda passage: passage["length"] > 0)


def _split_lines(text: Column) -> Column:
    """Split a text into an array of line structs with quote ``level`` and ``body``."""

    def parse_block(block: Column) -> Column:
        level = regexp_count(regexp_extract(block, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
        bodies = split(regexp_replace(block, _QUOTE_PREFIX_PATTERN, ""), "\n")
        return let(
            level,
            lambda n: transform(
                bodies, lambda b: struct(n.alias("level"), b.alias("body"))
            ),
        )

    blocks = regexp_extract_all(text, lit(rf"(?md){_FENCED_CODE_PATTERN}|^.*+"), 0)
    return flatten(transform(blocks, parse_block))


def _group_paragraphs(lines: Column) -> Column:
    """Merge consecutive lines of the same quote level into paragraphs, splitting at blank lines."""

    def index_if_start(line: Column, index: Column) -> Column:
        same_level = get(lines, index - 1)["level"].eqNullSafe(line["level"])
        return when(~same_level | (trim(line["body"]) == ""), index)

    def build_paragraphs(starts: Column) -> Column:
        def build_paragraph(start: Column, index: Column) -> Column:
            end = coalesce(get(starts, index + 1), size(lines))
            body = array_join(F.slice(lines, start + 1, end - start)["body"], " ")
            return struct(lines[start]["level"].alias("level"), body.alias("body"))

        return transform(starts, build_paragraph)

    return let(array_compact(transform(lines, index_if_start)), build_paragraphs)


def _split_sentences(paragraph: Column) -> Column:
    return transform(
        split(paragraph["body"], _SENTENCE_END_PATTERN),
        lambda sentence: struct(
            paragraph["level"].alias("level"), sentence.alias("body")
        ),
    )


def _remove_outside_code(text: Column, pattern: str) -> Column:
    """Remove matches of ``pattern`` from the text, except inside fenced code blocks."""
    return regexp_replace(text, rf"(?md)({_FENCED_CODE_PATTERN})|{pattern}", "$1")


def _strip_quotations(text: Column) -> Column:
    return btrim(
        _remove_outside_code(text, rf"{_QUOTE_PREFIX_PATTERN}.*+\n?"), lit("\n")
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Return a ``message`` identity struct and ``text`` with LF endings and no attributions."""
    header_cols = ["topic", "sent", "key", "author"]
    return messages.toDF(*header_cols, "text").select(
        struct(*header_cols, xxhash64("text").alias("digest")).alias("message"),
        _remove_outside_code(
            replace("text", lit("\r\n"), lit("\n")), _ATTRIBUTION_PATTERN
        ).alias("text"),
    )


def _parse_messages(normalized: DataFrame) -> DataFrame:
    """Parse each message into its unquoted text, original passages and quoted passages.

    Returns a ``row`` id, ``message``, ``text``, ``wrote`` (original passage hashes) and ``quotes``.
    """
    text = col("text")
    distinct_passages = let(sort_array(passages(text)), _deduplicate_sorted)
    return normalized.withColumn("passages", distinct_passages).select(
        monotonically_increasing_id().alias("row"),
        "message",
        _strip_quotations(text).alias("text"),
        F.filter("passages", lambda passage: passage["level"] == 0)["hash"].alias(
            "wrote"
        ),
        F.filter("passages", lambda passage: passage["level"] > 0).alias("quotes"),
    )


def _deduplicate_sorted(ordered: Column) -> Column:
    """Deduplicate a sorted array. Avoids ``array_distinct``, which is quadratic on structs."""
    return F.filter(
        ordered, lambda entry, index: ~entry.eqNullSafe(get(ordered, index - 1))
    )


def _resolve_replies(messages: DataFrame, normalized: DataFrame) -> DataFrame:
    """Return each ``node`` and ``row`` with its ``parent`` and ``quote_level``, null for roots."""
    min_quote_level = get("quotes.level", 0).alias("nearest")
    is_unmatched = isnotnull("nearest") & ~col("nearest").eqNullSafe(col("quote_level"))
    replies, unmatched_count = materialize_measuring(
        messages.select("node", "row", min_quote_level).join(
            _find_parents(messages), "node", "left"
        ),
        count_if(is_unmatched),
    )
    if unmatched_count:
        matches = _find_parents_by_shingles(
            messages, normalized, replies.where(is_unmatched)
        )
        level = when(isnull("source"), col("quote_level")).otherwise(col("nearest"))
        updates = {"parent": coalesce("source", "parent"), "quote_level": level}
        replies = materialize(
            replies.join(matches, "node", "left").withColumns(updates)
        )
    return replies.select("node", "row", "parent", "quote_level")


def _find_parents_by_shingles(
    messages: DataFrame, normalized: DataFrame, unmatched: DataFrame
) -> DataFrame:
    """Find the ``source`` that wrote over half the shingles of each node's shallowest quotation."""
    unmatched_messages = materialize(
        unmatched.select("node", "nearest").join(
            messages.select("node", "message"), "node"
        )
    )
    lines = F.filter(
        _split_lines(col("text")), lambda line: line["level"] == col("nearest")
    )
    shingles = flatten(transform(lines, lambda line: _hash_shingles(line["body"])))
    quoted_shingles = materialize(
        normalized.join(unmatched_messages, "message")
        .select("node", "nearest", struct("message.topic"), array_distinct(shingles))
        .toDF("node", "level", "message", "hashes")
        .dropDuplicates(["node"])
    )
    quotes = transform(
        "hashes",
        lambda shingle: struct("level", shingle.alias("hash"), lit(1).alias("length")),
    )
    unquoted_texts = messages.select(
        "node", struct("message.topic").alias("message"), "text"
    )
    candidates = skew_safe_semi_join(unquoted_texts, quoted_shingles, "message").select(
        "node", "message", array_distinct(_hash_shingles(col("text"))).alias("wrote")
    )
    combined = materialize(candidates).unionByName(
        quoted_shingles.withColumn("quotes", quotes), True
    )
    matches = _find_parents(combined).join(quoted_shingles, "node")
    majority_matches = matches.where(2 * col("quoted") > size("hashes"))
    return majority_matches.select("node", col("parent").alias("source"))


def _hash_shingles(text: Column) -> Column:
    def hash_ngrams(words: Column) -> Column:
        first_words = F.slice(
            words, 1, greatest(size(words) - _SHINGLE_WORDS + 1, lit(0))
        )
        offsets = range(1, _SHINGLE_WORDS)
        return transform(
            first_words, lambda w, i: xxhash64(w, *(words[i + n] for n in offsets))
        )

    return let(regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0), hash_ngrams)


def _find_parents(messages: DataFrame) -> DataFrame:
    """Return ``parent``, ``quote_level`` and ``quoted`` length for each ``node`` with a parent."""

    def explode_passages(generator: Column) -> DataFrame:
        exploded = messages.select("message.topic", "node", generator)
        return exploded.withColumn("passage", xxhash64("topic", "hash")).drop(
            "topic", "hash"
        )

    originals = explode_passages(explode("wrote").alias("hash"))
    bound_aggs = [F.min("node").alias("first"), F.max("node").alias("last")]
    source_bounds = originals.groupBy("passage").agg(*bound_aggs)
    is_resolved = col("last") < col("node")
    matches = materialize(
        splittable_join(explode_passages(inline("quotes")), source_bounds, "passage")
        .where(col("first") < col("node"))
        .withColumn("parent", when(is_resolved, col("last")))
        .withColumn("passage", when(~is_resolved, col("passage")))
        .groupBy("node", "level", "parent", "passage")
        .agg(F.sum("length").alias("length"))
    )
    unresolved = materialize(matches.where(isnull("parent")).drop("parent"))
    best_match = F.max(
        struct((-col("level")).alias("nearness"), "quoted", "parent")
    ).alias("best")
    return (
        matches.dropna(subset="parent")
        .unionByName(_join_latest_source(unresolved, originals))
        .groupBy("node", "level", "parent")
        .agg(F.sum("length").alias("quoted"))
        .groupBy("node")
        .agg(best_match)
        .withColumn("quote_level", -col("best.nearness"))
        .select("node", "best.parent", "best.quoted", "quote_level")
    )


def _join_latest_source(quotes: DataFrame, originals: DataFrame) -> DataFrame:
    """As-of join each quoted ``passage`` to the latest earlier node that wrote it (``parent``)."""
    candidates = skew_safe_semi_join(originals, quotes, "passage")
    combined = quotes.unionByName(candidates, allowMissingColumns=True).withColumn(
        "own", isnull("level")
    )
    # A message's quotations sort before its original passages, which prevents self-matches.
    window = SplitWindow(["passage"], ["node", "own"])
    with_parent = window.before(
        window.split(combined), parent=running_max(when(col("own"), col("node")))
    )
    return with_parent.where(~col("own")).select(*quotes.columns, "parent")


def _find_thread_roots(replies: DataFrame) -> DataFrame:
    """Return the root (``top``) and ``depth`` of each ``node``, using pointer jumping.

    Each iteration doubles the resolved length of every path. Only nodes that have not reached their
    root enter the next iteration, so a few very deep threads do not force reprocessing of the rest.
    """
    is_root = isnull("parent")
    initial_paths = replies.select(
        "node", coalesce("parent", "node"), (~is_root).cast("long"), is_root
    )
    pending = initial_paths.toDF("node", "top", "depth", "done")
    resolved = pending.where("done")
    has_pending = True
    while has_pending:
        pending = pending.where("NOT done")
        ancestors = resolved.union(pending).toDF("top", "further", "beyond", "done")
        joined = pending.drop("done").join(ancestors, "top")
        advanced = joined.select(
            "node", "further", col("depth") + col("beyond"), "done"
        )
        pending, has_pending = materialize_measuring(
            advanced.toDF(*resolved.columns), count_if(~col("done"))
        )
        resolved = resolved.union(pending.where("done"))
    return resolved.drop("done")
