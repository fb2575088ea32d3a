"""Link replies to the messages they quote, and take the quotes out.

Mail and forum replies repeat earlier messages behind ``>`` marks, one for each level. Every
quoted line is normalised and hashed and finds the latest earlier message of its conversation
that has this line as its own. A message replies to the one that most of its quoted lines come
from, at the outermost level where any is found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MARKS = r"^[ \t]*((?:>[ \t]?)+)"


def _normal(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(line, r"\s+", " ")))


def link_quotes(messages: DataFrame) -> DataFrame:
    """``messages`` (conv_id, turn, role, text) as conv_id, position, turn, role, text without
    quotes, reply_to (the turn quoted, or null) and quote_depth (levels of quotes).

    Positions order a conversation by turn, so each message follows the one it replies to. A
    null text is empty. Rows with a null conv_id or turn stay, but link with nothing; of equal
    turns, none is earlier. Quotes that match no message are taken out all the same."""
    held = messages.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    marks = lambda x: F.regexp_extract(x, _MARKS, 1)
    lines = held.withColumn("lines", F.transform(F.split("text", "\r?\n"), lambda x: F.struct(F.length(F.regexp_replace(marks(x), "[^>]", "")).alias("level"), F.regexp_replace(x, _MARKS, "").alias("line"), x.alias("whole"))))
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["whole"]), "\n")
    lines = lines.select("conv_id", "turn", "role", F.regexp_replace(own, r"^\s+|\s+$", "").alias("text"), "lines", F.coalesce(F.array_max(F.transform("lines", lambda x: x["level"])), F.lit(0)).alias("quote_depth"))

    each = lines.where("conv_id is not null and turn is not null").select("conv_id", "turn", F.explode("lines").alias("x"))
    each = each.select("conv_id", "turn", F.col("x.level").alias("level"), _normal(F.col("x.line")).alias("line")).where("line != ''")
    each = each.groupBy("conv_id", "turn", "level", F.xxhash64("line").alias("hash")).count()
    # Walking through the uses of a line by turn finds its latest owner without pairing them.
    earlier = Window.partitionBy("conv_id", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    found = each.withColumn("source", F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier)).where("level > 0 and source is not null")
    found = found.groupBy("conv_id", "turn", "level", "source").agg(F.sum("count").alias("n")).groupBy("conv_id", "turn").agg(F.max_by("source", F.struct(-F.col("level"), "n", "source")).alias("reply_to"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    linked = lines.drop("lines").join(found, ["conv_id", "turn"], "left")
    return linked.select("conv_id", F.row_number().over(order).alias("position"), "turn", "role", "text", "reply_to", "quote_depth")
