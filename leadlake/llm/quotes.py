"""Conversations in reply order, without the quotes that replies carry.

Quoted passages (lines behind one or more ">") are hashed after normalising and joined to the messages of the same
conversation that wrote them. The latest earlier message whose words a message quotes at the lowest level is the one
it replies to. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.operators.asof import asof_last
from leadlake.operators.ranking import running_count
from leadlake.session import checkpoint_root

TURNS_TOGETHER = 4096
QUOTE = r"^\s*(>[>\s]*)"


def quote_level(line: Column) -> Column:
    """How many ">" stand before the words of a line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 1), r"\s", ""))


def normalised(line: Column) -> Column:
    """The letters and digits of a line in lower case, other characters as one space."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE, "")), r"[^\p{L}\p{N}]+", " "))


def reply_ordered(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per message: conversation, position, turn, role, text, reply_to, thread, n_quoted and chat.

    text has the message's own lines: all but those quoted from an earlier turn. Lines behind ">" that no earlier turn
    wrote, such as code prompts or words of others, stay; n_quoted counts the lines that went. reply_to is the turn whose
    lines it quotes, or null; thread is the turn that began its chain of replies. position counts from 0 by thread, then
    turn, so a reply stands after its original. chat is the message as a line of a training example. Null and empty texts
    stay as empty messages; null turns come first; repeated rows are kept as messages of their own.
    """
    checkpoint_root(messages.sparkSession)
    rows = messages.select(F.col(conversation).alias("c"), F.col(turn).alias("t"), F.col(role).alias("r"), F.coalesce(F.col(text), F.lit("")).alias("x"))
    lines = F.split("x", r"\r?\n")
    parsed = rows.withColumn(
        "quoted", F.filter(F.transform(lines, lambda s: F.struct(quote_level(s).alias("level"), F.xxhash64(normalised(s)).alias("hash"), (normalised(s) != "").alias("some"))), lambda s: (s["level"] > 0) & s["some"])
    )
    quotes = parsed.where(F.size("quoted") > 0).select("c", "t", F.explode("quoted").alias("q")).select("c", F.col("t").alias("by"), "q.level", "q.hash").distinct()
    quoting = quotes.select("c").distinct()
    written = (
        rows.join(quoting, "c", "left_semi")
        .select("c", "t", F.explode(lines).alias("line"))
        .where(quote_level(F.col("line")) == 0)
        .select("c", "t", F.xxhash64(normalised(F.col("line"))).alias("hash"))
        .distinct()
    )
    # a common line is written and quoted by many turns: the latest writer before each quote is looked up, no pairs are formed
    sources = asof_last(quotes.withColumn("before", F.col("by") - 1), written, ["c", "hash"], "before", "t", "t", ["t"], bucket_seconds=TURNS_TOGETHER)
    replies = (
        sources.where("t is not null")
        .groupBy("c", "by")
        .agg(F.min(F.struct("level", (-F.col("t")).alias("back"))).alias("nearest"), F.collect_set("hash").alias("known"))  # of one message's lines
        .select("c", F.col("by").alias("t"), (-F.col("nearest.back")).alias("reply_to"), "known")
        .checkpoint()
    )
    threads = replies.select("c", "t", F.col("reply_to").alias("thread"))
    while True:  # each round doubles the length of the chains that are followed
        further = threads.select("c", F.col("t").alias("thread"), F.col("thread").alias("further"))
        moved = threads.join(further, ["c", "thread"], "left").select("c", "t", F.coalesce("further", "thread").alias("thread"), F.col("further").isNotNull().alias("moved")).checkpoint()
        threads = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    # an empty line behind ">" belongs to the quote around it
    stays = F.filter(lines, lambda s: (quote_level(s) == 0) | (normalised(s) != "") & ~F.array_contains("known", F.xxhash64(normalised(s))))
    own = F.when(F.col("known").isNull(), F.col("x")).otherwise(F.array_join(stays, "\n"))
    n_quoted = F.size(F.filter("quoted", lambda q: F.array_contains("known", q["hash"])))
    linked = parsed.join(replies, ["c", "t"], "left").join(threads, ["c", "t"], "left").select(
        "c",
        "t",
        "r",
        F.trim(F.regexp_replace(own, r"\r\n", "\n")).alias("own"),
        "reply_to",
        F.coalesce("thread", "t").alias("thread"),
        F.when(F.col("known").isNull(), 0).otherwise(n_quoted).alias("n_quoted"),
        F.lit(True).alias("every"),
    )
    numbered = running_count(linked, ["c", "thread", "t", "r", "own"], "every", "number")
    firsts = numbered.groupBy(F.col("c").alias("of")).agg(F.min("number").alias("first"))
    return numbered.join(firsts, F.col("c").eqNullSafe(F.col("of"))).select(
        F.col("c").alias(conversation),
        (F.col("number") - F.col("first")).alias("position"),
        F.col("t").alias(turn),
        F.col("r").alias(role),
        F.col("own").alias(text),
        "reply_to",
        "thread",
        "n_quoted",
        F.concat(F.lit("<|"), F.coalesce("r", F.lit("user")), F.lit("|>\n"), F.col("own"), F.lit("\n<|end|>")).alias("chat"),
    )
