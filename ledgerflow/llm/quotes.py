"""Quotation linking: which earlier message a quoted passage comes from.

Replies carry what they answer as lines that start with ``>``, one mark per level.  The
lines of every message are split into its own and the quoted ones; both are normalised
and hashed.  Each quoted line, each two neighbouring ones and the whole quote are looked up:
the last message of the same conversation that wrote them before, else the first of another
conversation.  The messages found this way are compared with all quoted lines, and the one
most of whose lines are quoted at the first level is the one replied to.  From these links
follow the thread and the depth of every message, which order a conversation by its replies.

Very many messages may write the same lines, such as greetings and signatures.  The look-up
returns one message per passage, so the comparison does not grow with their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import work_root

_MARKS = r"^[ \t]*(?:>[ \t]*)+"


def quote_lines(text: Column) -> Column:
    """The text's lines as structs of ``level`` (number of ``>`` marks before it) and ``line``
    (without them).  Null gives no lines."""
    level = lambda line: F.length(F.translate(F.regexp_extract(line, _MARKS, 0), " \t", ""))
    lines = F.split(F.coalesce(text, F.lit("")), "\r\n|\r|\n")
    return F.transform(lines, lambda line: F.struct(level(line).alias("level"), F.regexp_replace(line, _MARKS, "").alias("line")))


def own_text(lines: Column) -> Column:
    """The unquoted lines, without blank ones at either end."""
    own = F.transform(F.filter(lines, lambda x: x["level"] == 0), lambda x: x["line"])
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def normalised(line: Column) -> Column:
    """Lower case, letters and digits only, so that re-wrapped spaces and marks don't matter."""
    return F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")


def _hashed(lines: Column) -> Column:
    """The lines that are not blank, normalised, as structs of ``level``, two hashes and ``single``."""
    clean = F.transform(lines, lambda x: F.struct(x["level"].alias("level"), F.trim(normalised(x["line"])).alias("line")))
    return F.transform(
        F.filter(clean, lambda x: x["line"] != ""),
        lambda x: F.struct(x["level"].alias("level"), F.xxhash64(x["line"]).alias("h1"), F.hash(x["line"]).alias("h2"), F.lit(True).alias("single")),
    )


def _passages(hashed: Column) -> Column:
    """What a message can be recognised by: every line (``single``), every two neighbours of one
    level, and all own or directly quoted lines together."""
    passage = lambda level, *parts: F.struct(level.alias("level"), F.xxhash64(*[p["h1"] for p in parts]).alias("h1"), F.hash(*[p["h2"] for p in parts]).alias("h2"), F.lit(False).alias("single"))
    fewer = F.greatest(F.size(hashed) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(hashed, 1, fewer), F.slice(hashed, 2, fewer), lambda a, b: passage(F.when(a["level"] == b["level"], a["level"]), a, b))
    of_level = lambda level: F.filter(hashed, lambda x: x["level"] == level)
    whole = F.array(*[passage(F.when(F.size(of_level(level)) > 1, F.lit(level)), of_level(level)) for level in (0, 1)])
    return F.concat(hashed, F.filter(F.concat(pairs, whole), lambda x: x["level"].isNotNull()))


def link_quotes(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", text: str = "text") -> DataFrame:
    """One row per distinct message: the columns of ``messages`` with ``text`` reduced to its own
    words, and a struct column ``thread``:

    * ``id``: a hash of the whole row; ``reply_to``: the id of the message answered, null for
      none; ``forwarded_from``: the id of the message of another conversation that most quoted
      lines come from, where none is of this one;
    * ``root`` and ``depth``: the message that the thread starts with, and how many replies
      below it this one stands;
    * ``n_quoted`` and ``n_linked``: quoted lines that are not blank, and those with an origin.

    Conversation, root, depth and turn order the messages by reply.  Rows equal in every
    column are one message.  A null conversation or turn links to nothing; a null text has
    no lines.  An existing column ``thread`` is replaced."""
    work_root(messages.sparkSession)
    kept = [F.col(c) for c in messages.columns if c != "thread"]
    ident = F.md5(F.to_json(F.struct(*kept), {"ignoreNullFields": "false"}))
    rows = messages.select(ident.alias("id"), F.struct(*kept).alias("row")).dropDuplicates(["id"])
    parsed = rows.select("id", "row", quote_lines(F.col(f"row.{text}")).alias("lines"))

    # Stored once, because the passages use the hashes several times.
    hashed = parsed.select("id", F.col(f"row.{conversation}").alias("conv"), F.col(f"row.{turn}").alias("turn"), _hashed(F.col("lines")).alias("hashed")).checkpoint()
    said_or_quoted = hashed.select("id", "conv", "turn", F.inline(_passages(F.col("hashed")))).checkpoint()
    said = said_or_quoted.filter("level = 0 and conv is not null and turn is not null").drop("level").distinct()
    quoted = said_or_quoted.filter("level > 0").groupBy("id", "conv", "turn", "level", "h1", "h2", "single").agg(F.count("*").alias("n"))

    # The last message of the conversation that wrote the passage before the quoting turn; at
    # equal turns the quoting rows, which wrote nothing, come first.
    wrote = said.join(quoted.select("h1", "h2", "conv").distinct(), ["h1", "h2", "conv"], "left_semi").withColumn("wrote", F.struct("turn", "id"))
    so_far = Window.partitionBy("h1", "h2", "conv").orderBy("turn", "wrote").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = quoted.unionByName(wrote.drop("id"), allowMissingColumns=True).withColumn("here", F.last("wrote", ignorenulls=True).over(so_far)).filter("wrote is null")

    # Of two conversations that wrote it, one at least is not the quoting one.
    first = said.join(quoted.select("h1", "h2").distinct(), ["h1", "h2"], "left_semi").groupBy("h1", "h2", "conv").agg(F.min(F.struct("turn", "id"))["id"].alias("id"))
    first = first.withColumn("rank", F.row_number().over(Window.partitionBy("h1", "h2").orderBy("conv"))).filter("rank <= 2")
    anywhere = first.groupBy("h1", "h2").agg(F.min(F.struct("conv", "id")).alias("a"), F.max(F.struct("conv", "id")).alias("b"))
    other = F.when(F.col("a.conv") != F.col("conv"), F.col("a.id")).when(F.col("b.conv") != F.col("conv"), F.col("b.id"))
    origin = here.join(anywhere, ["h1", "h2"], "left").select("id", "level", "h1", "h2", "single", "n", "here", F.when(F.col("here").isNull(), other).alias("there")).checkpoint()

    # Every message found for one passage is compared with all lines that are quoted.
    found = F.array(F.struct(F.col("here.id").alias("who"), F.col("here.turn").alias("at"), F.lit(True).alias("inside")), F.struct(F.col("there").alias("who"), F.lit(None).alias("at"), F.lit(False).alias("inside")))
    found = origin.select("id", F.inline(found)).filter("who is not null").distinct()
    single = origin.filter("single")
    votes = found.join(single.select("id", "level", "h1", "h2", "n"), "id").join(said.filter("single").select(F.col("id").alias("who"), "h1", "h2"), ["who", "h1", "h2"])
    votes = votes.groupBy("id", "who", "at", "inside").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("level") == 1, F.col("n")).otherwise(0)).alias("direct"))
    best = lambda which: F.max(F.when(which, F.struct("direct", "n", "at", "who")))["who"]
    chosen = votes.groupBy("id").agg(best(F.col("inside")).alias("reply_to"), best(~F.col("inside")).alias("forwarded_from"))
    linked = F.col("here").isNotNull() | F.col("there").isNotNull()
    counts = single.groupBy("id").agg(F.sum("n").alias("n_quoted"), F.sum(F.when(linked, F.col("n")).otherwise(0)).alias("n_linked"))
    links = counts.join(chosen, "id", "left").checkpoint()

    threads = _threads(links.filter("reply_to is not null").select("id", "reply_to"))
    result = parsed.join(links, "id", "left").join(threads, "id", "left")
    none = F.lit(0).cast("bigint")
    thread = F.struct(
        "id", "reply_to", F.when(F.col("reply_to").isNull(), F.col("forwarded_from")).alias("forwarded_from"),
        F.coalesce("root", "id").alias("root"), F.coalesce("depth", none).alias("depth"),
        F.coalesce("n_quoted", none).alias("n_quoted"), F.coalesce("n_linked", none).alias("n_linked"),
    )
    own = own_text(F.col("lines"))
    columns = [own.alias(text) if c == text else F.col(f"row.{c}") for c in messages.columns if c != "thread"]
    return result.select(*columns, thread.alias("thread"))


def _threads(replies: DataFrame) -> DataFrame:
    """``root`` and ``depth`` of every message that replies to another.

    Each step doubles how far up a message sees, so a thread of a thousand replies takes
    ten steps; messages that see their root take no further part.  Replies point to earlier
    turns only, so there are no circles."""
    open_ = replies.select("id", F.col("reply_to").alias("root"), F.lit(1).cast("bigint").alias("depth"), F.lit(False).alias("done")).checkpoint()
    done = open_.limit(0)
    while not open_.isEmpty():
        above = done.union(open_).select(F.col("id").alias("_id"), F.col("root").alias("_root"), F.col("depth").alias("_depth"), F.col("done").alias("_done"))
        far = open_.join(above, F.col("root") == F.col("_id"), "left")
        moved = far.select("id", F.coalesce("_root", "root").alias("root"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"), F.coalesce("_done", F.lit(True)).alias("done")).checkpoint()
        done, open_ = done.union(moved.filter("done")), moved.filter("not done")
    return done.drop("done")
