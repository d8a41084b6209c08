"""Conversations rebuilt from messages that quote each other.

Lines that begin with ``>`` quote another message, ``>>`` a quote within a quote, and so
on. Each quoted passage, and each paragraph and line of it, is normalised, hashed and looked
up among the texts that messages wrote themselves and the parts of these, so a reply may
quote a message in part or answer between its lines. The longest match of the outermost
quotes tells which message is replied to, the latest one if several have that text. A short
part such as a greeting counts only if the message quotes nothing longer that could tell.
Replies form trees, which are followed up to their first message by doubling steps.
Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.workers import stored, unused_name

#: Equal stretches of the id range in which messages with one text are searched separately.
STRETCHES = 256
#: Shorter parts of a text, such as greetings, don't tell whose they are if longer ones could.
PART_CHARS = 12
_QUOTE = r"^((?:[ \t]*>)*)[ \t]?"


def passages(text: Column) -> Column:
    """Array of ``level`` (0: own words) and ``text``: neighbouring lines of one quote level."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n", -1), lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, _QUOTE, 1), "[^>]", "")).alias("level"),
        F.regexp_replace(x, _QUOTE, "").alias("text")))

    def grouped(x: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(x) - 1),
                          lambda i: (i == 0) | (F.get(x, i)["level"] != F.get(x, i - 1)["level"]))
        return F.transform(F.array(starts), lambda s: F.transform(s, lambda i, k: F.struct(
            F.get(x, i)["level"].alias("level"),
            F.array_join(F.transform(F.slice(x, i + 1, F.coalesce(F.get(s, k + 1), F.size(x)) - i),
                                     lambda y: y["text"]), "\n").alias("text"))))[0]

    return F.transform(F.array(lines), grouped)[0]


def normalised(text: Column) -> Column:
    """Lower case, with single blanks between words."""
    return F.trim(F.regexp_replace(F.lower(text), r"[\x20\x09-\x0D]+", " "))


def parts_of(passage: Column) -> Column:
    """A passage, its paragraphs and its lines, normalised, each once and none empty."""
    pieces = F.concat(F.array(passage), F.split(passage, r"\n(?:[ \t]*\n)+"), F.split(passage, "\n"))
    return F.filter(F.array_distinct(F.transform(pieces, normalised)), lambda x: x != "")


def _keys(text: Column) -> tuple[Column, Column]:
    """Hashes of a text as a whole message and as a part of one."""
    return F.xxhash64(text, F.lit("whole")), F.xxhash64(text)


def _originals_before(quotes: DataFrame, originals: DataFrame) -> DataFrame:
    """For each quote (``hash``, ``at``, ``rank``) the largest id below ``at`` whose own text has the hash.

    Within a stretch of ids a running maximum finds it; earlier stretches contribute their
    largest id, so a text that very many messages share is spread over STRETCHES tasks.
    """
    lo, hi = originals.agg(F.min("at"), F.max("at")).first()
    width = ((hi or 0) - (lo or 0)) // STRETCHES + 1
    stretch = F.floor((F.col("at") - (lo or 0)) / width).alias("stretch")
    quotes = quotes.select("*", stretch)
    originals = originals.select("hash", "at", stretch).join(quotes.select("hash").distinct(), "hash", "left_semi")
    within = Window.partitionBy("hash", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    events = (quotes.select("hash", "at", "stretch", "rank", F.lit(None).cast("long").alias("own"))
              .unionAll(originals.select("hash", "at", "stretch", F.lit(None).cast(quotes.schema["rank"].dataType), "at")))
    near = events.withColumn("near", F.max("own").over(within)).filter("own IS NULL")
    last = originals.groupBy("hash", "stretch").agg(F.max("at").alias("last"))
    carried = (last.unionAll(quotes.select("hash", "stretch", F.lit(None).cast("long"))).groupBy("hash", "stretch")
               .agg(F.max("last").alias("last")))
    earlier = Window.partitionBy("hash").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select("hash", "stretch", F.max("last").over(earlier).alias("far"))
    return (near.join(carried, ["hash", "stretch"])
            .select("at", "rank", F.coalesce("near", "far").alias("original")).filter("original IS NOT NULL"))


def _roots(replies: DataFrame) -> DataFrame:
    """First message (``up``) and number of replies since (``steps``) for every ``id`` with its ``parent``.

    Each round, a message that has not reached its first one skips to where the message it
    points at points. The others are not joined again.
    """
    first = F.col("parent").isNull()
    paths = replies.select("id", F.coalesce("parent", "id").alias("up"), F.when(first, 0).otherwise(1).cast("long").alias("steps"),
                           first.alias("done"))
    while True:
        paths = stored(paths, "reply-paths")
        open_paths = paths.filter("NOT done").drop("done")
        if open_paths.isEmpty():
            return paths.drop("done")
        above = paths.select(F.col("id").alias("up"), F.col("up").alias("top"), F.col("steps").alias("more"), "done")
        paths = paths.filter("done").unionAll(open_paths.join(above, "up").select(
            "id", F.col("top").alias("up"), F.col("steps") + F.col("more"), "done"))


def link_replies(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Rebuild conversations from quotes; ids are integers that grow with time.

    Replaces the text by the message's own words, without quotes, and adds ``conversation_id``
    (id of its first message), ``parent_id`` (message replied to, or null) and ``reply_order``
    (replies since the first message); order a conversation by that and the id. Messages
    that quote nothing known start a conversation. Null texts have no words and no quotes.
    Repeated rows stay, with equal results; rows without an id are alone, with null ids.
    Input columns with the names of the added ones are replaced.
    """
    messages = messages.drop("conversation_id", "parent_id", "reply_order")
    parts = stored(messages.select(F.col(id_col).cast("long").alias("at"), passages(F.col(text_col)).alias("parts"))
                   .filter("at IS NOT NULL").dropDuplicates(["at"]), "passages")
    own = F.array_join(F.transform(F.filter("parts", lambda p: p["level"] == 0), lambda p: p["text"]), "\n")
    own_parts = F.flatten(F.transform(F.filter("parts", lambda p: p["level"] == 0), lambda p: parts_of(p["text"])))
    wholes = parts.select("at", normalised(own).alias("text")).filter("text != ''").select(_keys(F.col("text"))[0].alias("hash"), "at")
    pieces = (parts.select("at", F.explode(F.array_distinct(own_parts)).alias("text"))
              .select(_keys(F.col("text"))[1].alias("hash"), "at"))
    originals = stored(wholes.unionAll(pieces), "original-texts")
    quoted = F.filter("parts", lambda p: p["level"] > 0)
    longest = F.array_max(F.transform(quoted, lambda p: F.length(normalised(p["text"]))))
    whole, part = _keys(F.col("text"))
    tells = (F.length("text") >= PART_CHARS) | (F.col("longest") < PART_CHARS)
    quotes = (parts.select("at", longest.alias("longest"), F.explode(quoted).alias("part"))
              .select("at", "longest", F.col("part.level").alias("level"), F.explode(parts_of(F.col("part.text"))).alias("text"))
              .select("at", "level", (-F.length("text")).alias("longest"), F.posexplode(F.array(whole, F.when(tells, part))).alias("partial", "hash"))
              .filter("hash IS NOT NULL").select("at", "hash", F.struct("level", "longest", "partial").alias("rank")))
    quotes = stored(quotes, "quoted-texts")
    parents = (_originals_before(quotes, originals).groupBy("at")
               .agg(F.min(F.struct("rank", (-F.col("original")).alias("latest"))).alias("best"))
               .select("at", (-F.col("best.latest")).alias("parent")))
    replies = stored(parts.select("at").join(parents, "at", "left").select(F.col("at").alias("id"), "parent"), "replies")
    name = unused_name("_id", messages.columns)
    placed = _roots(replies).join(replies, "id").select(
        F.col("id").alias(name), F.col("up").alias("conversation_id"), F.col("parent").alias("parent_id"),
        F.col("steps").alias("reply_order"))
    words = F.transform(F.filter(passages(F.col(text_col)), lambda p: p["level"] == 0), lambda p: p["text"])
    return (messages.withColumn(text_col, F.when(F.col(text_col).isNotNull(), F.trim(F.array_join(words, "\n"))))
            .join(placed, F.col(id_col) == F.col(name), "left").drop(name))
