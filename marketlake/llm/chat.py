"""Chat transcripts as training examples, one per assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A turn is written as <turn>role<says>text</turn>. Where role or text hold one of these
# marks themselves, a backslash goes after its "<"; one more if there are some already.
MARK = r"<(\\*(?:/?turn|says)>)"
ESCAPED_MARK = r"<\\(\\*(?:/?turn|says)>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, MARK, r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED_MARK, "<$1")


def training_examples(turns: DataFrame) -> DataFrame:
    """One example per assistant turn: all turns before it as context, and only its reply to be learnt.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Returns ``conv_id``, ``last_turn`` (position of the example's last turn, from 1), ``text``
    and the loss mask as ``loss_start`` and ``loss_end``, counted in characters of ``text``. A
    conversation that doesn't end with the assistant gets a last example without a
    loss mask (both null), so the examples hold every turn.

    Turns are ordered by ``turn``, those without a number last, then by role and text, so
    repeated rows are turns of their own. A null role or text counts as empty. The
    size of the examples grows with the square of a conversation's length, as each
    repeats its context.
    """
    said = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))
    heads = F.transform("turns", lambda t: F.concat(F.lit("<turn>"), escape(t["role"]), F.lit("<says>")))
    bodies = F.transform("turns", lambda t: escape(t["text"]))
    written = whole.select("conv_id", F.col("turns.role").alias("roles"), heads.alias("heads"), bodies.alias("bodies"))
    written = written.withColumn("turns", F.zip_with("heads", "bodies", lambda h, b: F.concat(h, b, F.lit("</turn>\n"))))
    last = F.filter(
        F.sequence(F.lit(1), F.size("roles")),
        lambda i: (F.element_at("roles", i) == "assistant") | (i == F.size("roles")),
    )
    examples = written.select("*", F.explode(last).alias("last_turn")).select(
        "conv_id",
        "last_turn",
        (F.element_at("roles", F.col("last_turn")) == "assistant").alias("reply"),
        F.array_join(F.slice("turns", F.lit(1), F.col("last_turn") - 1), "").alias("context"),
        F.element_at("heads", F.col("last_turn")).alias("head"),
        F.element_at("bodies", F.col("last_turn")).alias("body"),
    )
    start = F.char_length("context") + F.char_length("head")
    return examples.select(
        "conv_id",
        "last_turn",
        F.concat("context", "head", "body", F.lit("</turn>\n")).alias("text"),
        F.when(F.col("reply"), start).alias("loss_start"),
        F.when(F.col("reply"), start + F.char_length("body")).alias("loss_end"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Conversations as the examples hold them.

    Returns ``conv_id``, ``turns`` (array of role and text), ``learnt`` (all text under
    the loss masks, in order) and ``formatted_chars`` (characters of all examples).
    """
    under_mask = F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "last_turn").alias("text"),
        F.array_sort(F.collect_list(F.when(F.col("loss_start").isNotNull(), F.struct("last_turn", under_mask.alias("text"))))).alias("learnt"),
        F.sum(F.char_length("text")).alias("formatted_chars"),
    )
    turns = F.filter(F.split("text", "</turn>\n", -1), lambda t: t != "")
    parts = F.transform(turns, lambda t: F.split(t, "<says>", -1))
    return whole.select(
        "conv_id",
        F.transform(
            parts,
            lambda p: F.struct(unescape(F.substring(p[0], 7, 1 << 30)).alias("role"), unescape(p[1]).alias("text")),
        ).alias("turns"),
        F.array_join(F.transform("learnt", lambda x: unescape(x["text"])), "").alias("learnt"),
        "formatted_chars",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of what its training examples hold, read back from them."""
    back = read_back(training_examples(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
