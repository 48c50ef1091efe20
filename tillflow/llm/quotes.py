"""Conversations rebuilt from messages that quote each other.

Quoted lines begin with one ``>`` for each level.  A message that quotes several
levels shows what it answers together with what that one answered, which tells
repeated messages apart: it is joined to the message with the same text and
quotes.  Where there is none, every quoted line is normalised, hashed and joined to
the message that wrote it first; the message behind most of the text quoted at the
first level that is known is the one answered.  Following answers back to their
beginning gives each message its conversation and depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.plans.storage import materialize


def quote_levels(text: str | Column) -> Column:
    """The lines of ``text`` as ``level`` (0: not quoted) and ``line`` without its marks."""
    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, r"^(?:[ \t]*>)+", 0)
        return F.struct(F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
                        F.substring(line, F.length(marks) + 1, F.length(line)).alias("line"))
    return F.transform(F.split(text, r"\r?\n"), parse)


def passage_hash(line: Column) -> Column:
    """Equal for lines that differ in case and white space only."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(line), r"\s+", " ")))


def context_keys(lines: Column, level: int) -> Column:
    """Hashes of the lines from ``level`` on: of all, and of the first two levels.

    Those of a message from level 1 equal those of the message it quotes from level 0.
    """
    def hashed(keep) -> Column:
        kept = F.filter(lines, lambda x: keep(x["level"]) & (F.length(F.trim(x["line"])) > 0))
        return F.transform(kept, lambda x: F.struct((x["level"] - level).alias("level"), passage_hash(x["line"])))
    return F.array(F.xxhash64(F.lit(0), hashed(lambda x: x >= level)),
                   F.xxhash64(F.lit(1), hashed(lambda x: x == level), F.lit(2), hashed(lambda x: x == level + 1)))


def find_quoted_contexts(parsed: DataFrame) -> DataFrame:
    """``message_id, parent_id`` of messages whose quotes of several levels are known as a whole."""
    def keys(rows: DataFrame, level: int) -> DataFrame:
        return rows.select("mailbox", "message_id", "sent", F.posexplode(context_keys(F.col("lines"), level)).alias("kind", "key"))

    first = keys(parsed, 0).groupBy("mailbox", "kind", "key").agg(F.min(F.struct("sent", "message_id")).alias("origin"))
    nested = F.exists("lines", lambda x: x["level"] >= 2) & F.exists(
        "lines", lambda x: x["level"].isin(1, 2) & (F.length(F.trim(x["line"])) > 0))
    return (keys(parsed.where(nested), 1).join(first, ["mailbox", "kind", "key"])
            .where(F.col("origin") < F.struct("sent", "message_id"))
            .groupBy("message_id").agg(F.min(F.struct("kind", "origin"))["origin"]["message_id"].alias("parent_id")))


def find_beginnings(answers: DataFrame) -> DataFrame:
    """``message_id, conversation_id, depth`` for all ``answers`` (``message_id, parent_id``).

    Each step doubles the distance that a message looks back.  Messages that see the
    beginning of their conversation take no further steps, so long conversations cost
    the others nothing.
    """
    looking = answers.select("message_id", F.col("parent_id").alias("conversation_id"), F.lit(1).alias("depth"))
    done = looking.limit(0)
    while True:
        ahead = looking.unionByName(done).select(F.col("message_id").alias("conversation_id"),
                                                 F.col("conversation_id").alias("next"), F.col("depth").alias("more"))
        stepped = materialize(looking.join(ahead, "conversation_id", "left").select(
            "message_id", F.coalesce("next", "conversation_id").alias("conversation_id"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("looking")),
            "conversation-steps")
        done = done.unionByName(stepped.where("not looking").drop("looking"))
        looking = stepped.where("looking").drop("looking")
        if looking.isEmpty():
            return done


def link_conversations(messages: DataFrame) -> DataFrame:
    """One row for each message: ``mailbox, conversation_id, depth, sent, message_id, parent_id, text``.

    ``messages`` has a unique ``message_id``, its ``mailbox`` (quotes are looked up
    within one), ``sent`` (any sortable type) and ``text``.  The result's text has no
    quotes.  Within a conversation, ``depth`` and then ``sent`` put every message
    behind the one it answers.  A message that quotes nothing known begins a
    conversation of its own, as does one with a null or empty text; rows without
    ``message_id`` are left out, of rows that share one the smallest stays, and other
    columns are ignored.  A null mailbox is a mailbox.
    """
    rows = (messages.where("message_id is not null")
            .groupBy("message_id").agg(F.min(F.struct("sent", "mailbox", "text")).alias("m"))
            .select("message_id", "m.*").withColumn("mailbox", F.coalesce(F.col("mailbox").cast("string"), F.lit(""))))
    lines = quote_levels(F.coalesce("text", F.lit("")))
    parsed = materialize(rows.withColumn("lines", lines), "parsed-messages")
    in_context = materialize(find_quoted_contexts(parsed), "quoted-contexts")

    def passages(rows: DataFrame) -> DataFrame:
        return rows.select("mailbox", "message_id", "sent", F.explode("lines").alias("l")).select(
            "mailbox", "message_id", "sent", "l.level", passage_hash(F.col("l.line")).alias("passage"),
            F.length(F.trim("l.line")).alias("size")).where("size > 0")

    # One row for each passage, however many messages repeat it.
    first = materialize(passages(parsed).where("level = 0").groupBy("mailbox", "passage").agg(
        F.min(F.struct("sent", "message_id")).alias("origin")), "first-passages")
    earlier = F.col("origin") < F.struct("sent", "message_id")
    by_line = (passages(parsed.join(in_context, "message_id", "left_anti")).where("level > 0")
               .join(first, ["mailbox", "passage"]).where(earlier)
               .groupBy("message_id", "level", "origin").agg(F.sum("size").alias("shared"))
               .groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "shared", "origin"))["origin"]["message_id"]
                                          .alias("parent_id")))
    parents = in_context.unionByName(by_line)
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    linked = materialize(parsed.join(parents, "message_id", "left").select(
        "mailbox", "message_id", "sent", "parent_id", F.trim(own).alias("text")), "linked-messages")
    roots = linked.where("parent_id is null").select(
        "message_id", F.col("message_id").alias("conversation_id"), F.lit(0).alias("depth"))
    return linked.join(roots.unionByName(find_beginnings(linked.where("parent_id is not null"))), "message_id").select(
        "mailbox", "conversation_id", "depth", "sent", "message_id", "parent_id", "text")
