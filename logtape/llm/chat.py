"""Render dialogues once for every participant, with that speaker as the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtape.config import table
from logtape.llm.common import cut_lineage

START, END = "<|im_start|>", "<|im_end|>"
# A longer dialogue is rendered in parts of so many turns.
PART_TURNS = 512


def unmarked(text: Column) -> Column:
    """Text in which a space breaks up whatever could be read as a marker."""
    return F.replace(F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))


def speaker_name(role: Column) -> Column:
    """A name of one word for each role: all but letters, digits, dots and hyphens becomes its bytes in hexadecimal, a space "_"."""
    coded = F.transform(F.split(role, ""), lambda c: F.when(c.rlike(r"^[\p{L}\p{N}.-]$"), c).when(c == " ", "_").otherwise(
        F.concat(F.lit("%"), F.hex(F.encode(c, "UTF-8")), F.lit("%"))))
    return F.when(role.rlike(r"^[\p{L}\p{N}.-]*$"), role).otherwise(F.array_join(coded, ""))


def with_position(turns: DataFrame) -> DataFrame:
    """Add ``position``, a turn's place in its dialogue from 0 on, without bringing a dialogue into one task.

    The whole table is sorted across tasks; a place is then that within the
    task's piece of the dialogue, after the sizes of the pieces before it.
    """
    order = ["conv_id", F.coalesce("turn", F.lit(-1)), "role", "text"]
    turns = cut_lineage(turns.repartitionByRange(*order).sortWithinPartitions(*order)
                        .select("*", F.spark_partition_id().alias("piece"), F.monotonically_increasing_id().alias("at")))
    earlier = Window.partitionBy("of").orderBy("of_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (turns.groupBy(F.col("conv_id").alias("of"), F.col("piece").alias("of_piece")).agg(F.min("at").alias("first"), F.count("*").alias("turns"))
              .select("of", "of_piece", (F.coalesce(F.sum("turns").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return (turns.join(pieces, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("of_piece")))
            .select("conv_id", "turn", "role", "text", (F.col("at") + F.col("shift")).alias("position")))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """For each participant of each dialogue, the dialogue as a training text for that speaker.

    ``turns`` has conv_id, turn, role and text. The participant's turns appear as
    the assistant's, those of others as turns of users with their names, and
    system turns as they are; "system" is no participant. Returns conv_id,
    participant, part, text and mask, an array of character ranges [start, end)
    to learn from: the participant's words and the end marks after them.

    Turns are put in order of turn, then role and text. A dialogue of more than
    ``part_turns`` turns gives a row for each so many of them.
    Turns that repeat in all four columns count once. A null role speaks as
    "unknown", a null text is empty, turns without number come first, and null
    conv_ids form one dialogue. Markers inside a text are broken up by a space,
    and names are written by speaker_name, so that neither can end a turn and no
    two roles share a name. Texts of any length stay whole.
    Dialogues of system turns alone give no rows. Other columns are ignored.
    """
    clean = unmarked(F.coalesce("text", F.lit("")))
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), clean.alias("text")).distinct()
    turns = with_position(turns).withColumn("part", F.floor(F.col("position") / part_turns))
    said = F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), "role", "text")))
    parts = turns.groupBy("conv_id", "part").agg(said.alias("turns"))
    speakers = turns.where("role != 'system'").select(F.col("conv_id").alias("of"), F.col("role").alias("participant")).distinct()
    own = lambda t: t.role == F.col("participant")
    head = lambda t: F.when(own(t), F.lit(f"{START}assistant\n")).when(t.role == "system", F.lit(f"{START}system\n")).otherwise(
        F.concat(F.lit(f"{START}user name="), speaker_name(t.role), F.lit("\n")))
    pieces = F.transform("turns", lambda t: F.struct(head(t).alias("head"), F.concat(t.text, F.lit(END)).alias("body"), own(t).alias("own")))
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p.head, p.body, F.lit("\n"))), "")
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def extend(done, piece):
        start = done.at + F.length(piece.head)
        end = start + F.length(piece.body)
        return F.struct((end + 1).alias("at"), F.when(piece.own, F.concat(done.mask, F.array(F.struct(start.alias("start"), end.alias("end")))))
                        .otherwise(done.mask).alias("mask"))

    return (parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).withColumn("pieces", pieces)
            .select("conv_id", "participant", "part", text.alias("text"), F.aggregate("pieces", begin, extend).mask.alias("mask")))


def render_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations from the perspective of each participant."""
    return rotate_perspectives(table(spark, tables_dir, "conversations"))
