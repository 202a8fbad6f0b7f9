"""Turning an archive of messages that quote one another into conversations without the quotes.

Mail and forum dumps often lack reply headers, but a reply repeats what it answers behind ``>``, and
what that answered behind ``>>``. Each level's passage is normalised and hashed, whole and sentence
by sentence, so that a quote is found although it was shortened or wrapped anew. Every hash is
joined to the latest earlier message that has it in its own words, and the message that accounts
for most of the shallowest quote is the parent.

Only built-in functions are used. A hash or a thread that holds much of the archive is sorted block
by block, and no step pairs a quote with more than one message.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    ltrim,
    regexp_extract,
    replace,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from jobtide.llm.corpus import deduplicate_by_id, stored
from jobtide.operators.joins import lookup_join
from jobtide.operators.projection import with_computed_once
from jobtide.operators.running import apply_skew_aware_window, with_preceding_aggregates

# How mail programs end the line that introduces a quote, in English, French, German, Italian and Spanish.
ATTRIBUTION_PATTERNS = (
    "wrote",
    "writes",
    "a écrit",
    "schrieb[^:]{0,100}",
    "ha scritto",
    "escribió",
)
# Shorter sentences say nothing about their origin, unless they are all of a quote.
MIN_SENTENCE_CHARS = 14


def build_conversations(messages: DataFrame) -> DataFrame:
    """Thread ``messages(message_id, sent_at, role, text)``; ``sent_at`` may be of any ordered type.

    Gives ``(conversation_id, turn, message_id, parent_id, depth, quote_level, role, text)`` for
    every message. A conversation is named after its first message. Turns count from 0 in the order
    of sending, in which every reply follows its parent, and ``text`` is the author's own. Where
    the message that was answered is missing, a deeper ``quote_level`` links to an earlier one.

    A message that quotes nothing known starts a conversation. A null text is empty, a null role
    stays null, a null time is the earliest, and equal times go by id. Rows without an id are left
    out, and of rows that share one the latest counts. Other columns are ignored, no text is cut
    short, and an empty table gives an empty result.
    """
    parsed = stored(
        _parse_messages(messages.select("message_id", "sent_at", "role", "text")),
        "messages",
    )
    unique = deduplicate_by_id(
        parsed, "message_id", ["sent_at", "text", "role", "passages"]
    )
    parents = stored(
        _choose_parents(unique.select("message_id", "sent_at", inline("passages"))),
        "parents",
    )
    threaded = unique.select("message_id", "sent_at").join(
        _resolve_roots(parents), "message_id", "left"
    )
    threaded = stored(
        threaded.withColumn("conversation_id", coalesce("root", "message_id")),
        "threads",
    )
    thread = ["conversation_id"]
    order = ["sent_at", "message_id"]
    turns = apply_skew_aware_window(
        threaded,
        thread,
        order,
        lambda rows: with_preceding_aggregates(
            rows, thread, order, sums={"turn": lit(1)}
        ),
    )
    return (
        unique.select("message_id", "role", "text")
        .join(turns, "message_id")
        .join(parents, "message_id", "left")
        .withColumn("depth", zeroifnull("depth"))
        .select(
            "conversation_id",
            "turn",
            "message_id",
            "parent_id",
            "depth",
            "quote_level",
            "role",
            "text",
        )
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Reduce ``text`` to the author's own lines, and add the hashed ``passages`` of all levels of quotation."""
    raw_lines = F.split(
        replace(coalesce("text", lit("")), lit("\r\n"), lit("\n")), "\n"
    )
    split = with_computed_once(messages, "all_lines", transform(raw_lines, _parse_line))
    lines = with_computed_once(
        split,
        "lines",
        F.filter("all_lines", lambda line, at: ~_is_attribution_line(line, at)),
    )
    own_text = array_join(
        F.filter("lines", lambda line: line["level"] == 0)["raw"], "\n"
    )
    passages = flatten(
        transform(
            transform(array_distinct("lines.level"), _split_sentences), _hash_passage
        )
    )
    own = btrim(own_text, lit(" \t\n")).alias("text")
    return lines.select(
        "message_id", "sent_at", "role", own, passages.alias("passages")
    )


def _parse_line(line: Column) -> Column:
    """A line's number of quote marks, and its text behind them."""
    level = length(translate(regexp_extract(line, r"^[ \t>]*+", 0), " \t", ""))
    return struct(
        level.alias("level"), ltrim(line, lit(" \t>")).alias("text"), line.alias("raw")
    )


def _is_attribution_line(line: Column, at: Column) -> Column:
    quote_follows = (
        greatest(*(get("all_lines", at + ahead)["level"] for ahead in (0, 1, 2)))
        > line["level"]
    )
    return quote_follows & line["text"].rlike(
        rf" (?:{'|'.join(ATTRIBUTION_PATTERNS)}) ?:\s*$"
    )


def _split_sentences(level: Column) -> Column:
    """A level's sentences, in lower case and without spaces. They run on across lines, but not across gaps."""
    parts = transform(
        "lines",
        lambda line: when(
            (line["level"] == level) & (line["text"] != ""), line["text"]
        ).otherwise("\n"),
    )
    passage = lower(array_join(parts, " "))
    for old, new in [
        ("\t", " "),
        ("\xa0", " "),
        (". ", ".\n"),
        ("! ", "!\n"),
        ("? ", "?\n"),
        (" ", ""),
    ]:
        passage = replace(passage, lit(old), lit(new))
    return struct(
        level.alias("level"),
        array_remove(F.split(passage, "\n"), "").alias("sentences"),
    )


def _hash_passage(passage: Column) -> Column:
    """``(level, hash, weight)`` for a level's whole passage and for each of its longer sentences."""
    telling = F.filter(
        passage["sentences"], lambda sentence: length(sentence) >= MIN_SENTENCE_CHARS
    )
    units = array_remove(
        array_append(telling, array_join(passage["sentences"], "")), ""
    )
    hashed = transform(
        units, lambda unit: struct(passage["level"], xxhash64(unit), length(unit))
    )
    return hashed.cast("array<struct<level: int, hash: bigint, weight: int>>")


def _choose_parents(passages: DataFrame) -> DataFrame:
    """``(message_id, parent_id, quote_level)``, by an as-of join of quoted to original passages."""
    order = ["sent_at", "message_id", "original"]
    source = when(col("original"), struct("sent_at", "message_id"))
    sourced = apply_skew_aware_window(
        passages.withColumn("original", col("level") == 0),
        ["hash"],
        order,
        lambda rows: with_preceding_aggregates(
            rows, ["hash"], order, maxima={"source": source}
        ),
    )
    quotes = sourced.filter(~col("original") & col("source").isNotNull())
    votes = quotes.groupBy("message_id", "level", "source").agg(
        F.sum("weight").alias("weight")
    )
    best = F.max(struct((-col("level")).alias("nearness"), "weight", "source"))
    chosen = best["source"]["message_id"].alias("parent_id"), (-best["nearness"]).alias(
        "quote_level"
    )
    return votes.groupBy("message_id").agg(*chosen)


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """``(message_id, root, depth)`` for every reply. Each pass doubles the distance that a pointer spans.

    Parents are always earlier, so there are no cycles. A reply that has reached its root drops out.
    """
    climbing = parents.select(
        "message_id",
        col("parent_id").alias("root"),
        lit(1).cast("bigint").alias("depth"),
    )
    size = parents.count()
    arrived = [climbing.limit(0)]
    while not climbing.isEmpty():
        pointers = reduce(DataFrame.union, arrived, climbing).toDF(
            "root", "next", "further"
        )
        moved = lookup_join(climbing, pointers, "root", "left", size).select(
            "message_id",
            coalesce("next", "root").alias("root"),
            (col("depth") + zeroifnull("further")).alias("depth"),
            col("next").isNull().alias("done"),
        )
        moved = stored(moved, "roots")
        arrived.append(moved.filter("done").drop("done"))
        climbing = moved.filter("not done").drop("done")
    return reduce(DataFrame.union, arrived)
