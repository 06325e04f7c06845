"""Drop lines whose template recurs across documents."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtape.config import table
from logtape.llm.common import cut_lineage

# Leading words that place a line in the tree below its word count.
LEADING_WORDS = 2
# Fixed words that make a template telling; each one fewer doubles the documents that it must stand in.
TELLING_WORDS = 4
# A leaf with at most so many words is worked on inside one task; the words of a larger one are spread over many.
LEAF_WORDS = 1_000_000
BLANKS = " \t\r\f\x0B"


def general(text: Column) -> Column:
    """Words with a digit are fields wherever they stand."""
    return F.when(text.rlike("[0-9]"), F.regexp_replace(text, r"[^ ]*[0-9][^ ]*", "<*>")).otherwise(text)


def single_spaced(line: Column) -> Column:
    """Put one space for each run of blanks; most lines have no others, which a plain search tells faster than a pattern."""
    uneven = reduce(or_, [F.contains(line, F.lit(blank)) for blank in ["  ", *BLANKS[1:]]])
    return F.when(uneven, F.regexp_replace(line, f"[{BLANKS}]+", " ")).otherwise(line)


def tree_lines(docs: DataFrame) -> DataFrame:
    """The lines that share their leaf of the tree with another document's line.

    A leaf is a word count with the leading words. ``line_id`` stands for the
    line's wording. ``varied`` says whether its leaf has several wordings, only then
    is the ``line`` itself kept, and ``large`` whether it has more than LEAF_WORDS words.
    """
    lines = (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .withColumn("line", F.trim("line", F.lit(BLANKS))).where("line != ''").withColumn("line", single_spaced(F.col("line")))
             .withColumn("words", F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
             .withColumn("leaf", F.xxhash64("words", general(F.substring_index("line", " ", LEADING_WORDS)))))
    wording = F.xxhash64("line")
    leaves = (lines.groupBy("leaf").agg(F.min("row").alias("first"), F.max("row").alias("last"), (F.min(wording) != F.max(wording)).alias("varied"),
                                          (F.sum("words") > LEAF_WORDS).alias("large"))
              .where("first != last").select("leaf", "varied", "large"))
    return (lines.join(cut_lineage(leaves), "leaf").withColumn("line", general(F.col("line"))).withColumn("line_id", F.xxhash64("line"))
            .withColumn("line", F.when(F.col("varied"), F.col("line"))))


def usual_words(places: DataFrame) -> DataFrame:
    """Add each place's most frequent word and number of lines, where there is a choice; counts are joined, so no task holds a whole place."""
    usual = (places.groupBy("leaf", "place", "word").agg(F.count("*").alias("lines"))
             .groupBy("leaf", "place").agg(F.max(F.struct("lines", "word")).alias("most"), F.sum("lines").alias("lines"), F.count("*").alias("choices"))
             .where("choices > 1").select("leaf", "place", "lines", F.col("most.word").alias("usual")))
    return places.join(usual, ["leaf", "place"])


def usual_words_inside_tasks(places: DataFrame) -> DataFrame:
    """The same for rows that are partitioned by leaf: windows leave them where they are, so that no word is shuffled."""
    place = Window.partitionBy("leaf", "place")
    return (places.withColumn("same", F.count("*").over(Window.partitionBy("leaf", "place", "word")))
            .withColumns({"lines": F.count("*").over(place), "most": F.max(F.struct("same", "word")).over(place)})
            .where("same < lines").withColumn("usual", F.col("most.word")))


def line_templates(lines: DataFrame, usual_words: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The template of each line_id, and how many of the line's words are the template's own.

    Lines of a leaf that have the same word before or after a position show
    which words can stand there. The most frequent one then stands for all of
    them, so that lines which differ in such fields get the same template. A
    line that has less than half of its words, or fewer than TELLING_WORDS, in
    common with its template keeps to its own wording.
    """
    words = F.split("line", " ")
    beside = F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), F.slice(words, 1, F.col("words") - 1)).alias("before"),
                          F.slice(words, 2, F.col("words")).alias("after"))
    tokens = (lines.select("line_id", "leaf", "words", F.posexplode(beside).alias("at", "token"))
              .select("line_id", "leaf", "words", "at", F.xxhash64("token.word").alias("word"), "token.before", "token.after"))
    places = tokens.select("leaf", "line_id", "at", "word", F.explode(F.array(
        F.xxhash64("leaf", "at", F.lit("before"), "before"), F.xxhash64("leaf", "at", F.lit("after"), "after"))).alias("place"))
    part = lambda word: F.xxhash64("at", word)
    changes = (usual_words(places).groupBy("leaf", "line_id", "at", "word").agg(F.max(F.struct("lines", "usual")).usual.alias("usual"))
               .where("usual != word").groupBy("leaf", "line_id")
               .agg(F.bit_xor(part("word").bitwiseXOR(part("usual"))).alias("change"), F.count("*").alias("changed")))
    alike = F.col("words") - F.col("changed") >= F.greatest(F.lit(TELLING_WORDS), F.col("words") / 2)
    return (tokens.groupBy("leaf", "line_id", "words").agg(F.bit_xor(part("word")).alias("own")).join(changes, ["leaf", "line_id"], "left")
            .withColumn("changed", F.when(alike, F.col("changed")).otherwise(0))
            .select("line_id", F.when(F.col("changed") > 0, F.col("own").bitwiseXOR(F.col("change"))).otherwise(F.col("own")).alias("template"),
                    (F.col("words") - F.col("changed")).alias("fixed")))


def drop_recurring_lines(docs: DataFrame, min_documents: int = 2) -> DataFrame:
    """Remove lines that fit a template found in ``min_documents`` documents or more.

    Lines are sorted into a tree by word count and leading words; within a leaf,
    words that vary become fields of a template, as do words with a digit. A
    template with fewer than TELLING_WORDS fixed words must stand in twice as
    many documents for each missing one, as short lines recur by chance. The
    first document with a template, by doc_id and then by text, keeps its lines,
    so nothing is lost from the corpus as a whole; repeats inside one document
    stay too.

    Returns doc_id, the text without the dropped lines, and the numbers of lines
    and of dropped lines, one row for each row of ``docs``. Other columns are
    ignored. Rows equal in doc_id and text count as one document and are cleaned
    alike. A null text stays null and an empty one empty, both without dropped
    lines; a null doc_id comes after all others. Blank lines stay. Texts and
    lines of any length are read whole.
    """
    docs = docs.select("doc_id", "text")
    lines = cut_lineage(tree_lines(docs))
    wordings = lambda kind: lines.where("varied").where(kind).select("line_id", "leaf", "words", "line")
    varied = (line_templates(wordings("not large").repartition("leaf").dropDuplicates(["leaf", "line_id"]), usual_words_inside_tasks)
              .union(line_templates(wordings("large").dropDuplicates(["leaf", "line_id"]), usual_words)))
    found = (lines.where("varied").join(varied, "line_id").select("doc_id", "row", "at", "template", "fixed")
             .union(lines.where("not varied").select("doc_id", "row", "at", "line_id", "words")))
    found = cut_lineage(found)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    needed = min_documents * F.pow(F.lit(2), F.greatest(F.lit(0), TELLING_WORDS - F.col("fixed")))
    seen = (found.groupBy("template", "doc_id", "row").agg(F.min("fixed").alias("fixed"))
            .groupBy("template").agg(F.min(place).alias("first"), F.count("*").alias("documents"), F.min("fixed").alias("fixed"))
            .where((F.col("documents") > 1) & (F.col("documents") >= needed)).select("template", F.col("first.row").alias("first")))
    dropped = found.join(cut_lineage(seen), "template").where("row != first").groupBy("row").agg(F.collect_set("at").alias("dropped"))
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("dropped", at))
    return (docs.withColumn("row", F.xxhash64("doc_id", "text")).join(dropped, "row", "left")
            .select("doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
                    F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).alias("lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).alias("dropped_lines")))


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return drop_recurring_lines(table(spark, tables_dir, "documents"))
