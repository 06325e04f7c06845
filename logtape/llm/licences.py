"""Recognise licence texts by the digest of their canonical wording."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtape.config import table
from logtape.llm.common import broadcast_if_small
from logtape.llm.licence_texts import LICENCE_TEXTS, full_licences

# Spellings that licence guidelines treat as equal, each with the one kept.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber",
    "cancelled": "canceled", "capitalisations": "capitalizations", "catalogue": "catalog",
    "categorise": "categorize", "centre": "center", "copyright holder": "copyright owner",
    "copyright holders": "copyright owner", "copyright owners": "copyright owner",
    "emphasised": "emphasized", "favour": "favor", "favourite": "favorite",
    "fulfil": "fulfill", "fulfilment": "fulfillment", "initialise": "initialize",
    "judgement": "judgment", "labelling": "labeling", "labour": "labor",
    "licence": "license", "maximise": "maximize", "modelled": "modeled",
    "modelling": "modeling", "noncommercial": "non commercial", "offence": "offense",
    "optimise": "optimize", "organisation": "organization", "organise": "organize",
    "per cent": "percent", "practise": "practice", "programme": "program",
    "realise": "realize", "recognise": "recognize", "signalling": "signaling",
    "sub licence": "sublicense", "sub license": "sublicense", "sublicence": "sublicense",
    "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}


def plain_wording(text: Column) -> Column:
    """Lower-case words with one space between them and the line breaks kept, without copyright lines."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"(?m)^[ \t/*#;-]*(?:copyright\b|\(c\)|©)[^\n]*$|\ball rights reserved\b|https?://", " ")
    return F.regexp_replace(F.replace(text, F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{N}\n]+", " ")


def with_digest(texts: DataFrame, wording: str) -> DataFrame:
    """Replace plain wording by its digest, in which equal spellings are one."""
    spaced = F.concat(F.lit(" "), F.trim(F.regexp_replace(wording, r"\s+", " ")), F.lit(" "))
    starts = "|".join(sorted({variant[:4] for variant in EQUIVALENT_SPELLINGS}))
    pairs = F.array(*[F.array(F.lit(f" {variant} "), F.lit(f" {kept} ")) for variant, kept in EQUIVALENT_SPELLINGS.items()])
    spelled = F.aggregate(pairs, F.col("_spaced"), lambda so_far, pair: F.replace(so_far, pair[0], pair[1]))
    return (texts.withColumn("_spaced", spaced)
            .withColumn("_spelled", F.when(F.col("_spaced").rlike(f" (?:{starts})"), spelled).otherwise(F.col("_spaced")))
            .withColumn("digest", F.sha2("_spelled", 256))
            .drop("_spaced", "_spelled", wording))


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licence texts as rows of licence and text."""
    return spark.createDataFrame([*LICENCE_TEXTS, *full_licences()], "licence string, text string")


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Say which known licence each text is, and which known notices stand in its lines.

    ``docs`` has doc_id and text, ``known`` has licence and text. Whole texts
    are joined to the known ones by digest; ``licence`` is null where none is
    equal. A notice is a single line, so texts are also read line by line, and
    ``notices`` lists the licences found that way in order of name. A null
    text counts as empty; texts without any word share a digest and have no
    licence. Each row of ``docs`` gives one row, repeated rows and null ids
    included; other columns of ``docs`` are ignored. If two known texts share
    a digest, the first name counts.
    """
    known = (with_digest(known.select("licence", plain_wording(F.col("text")).alias("wording"),
                                      F.instr(F.trim("text"), "\n").alias("breaks")), "wording")
             .groupBy("digest").agg(F.min("licence").alias("licence"), F.min("breaks").alias("breaks")))
    known = broadcast_if_small(known.join(with_digest(known.sparkSession.range(1).select(F.lit("").alias("none")), "none"), "digest", "left_anti"))
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), plain_wording(F.col("text")).alias("wording"))
    lines = with_digest(docs.select("row", F.explode(F.split("wording", "\n")).alias("line")), "line")
    notices = (lines.join(known.where("breaks = 0"), "digest")
               .groupBy("row").agg(F.array_sort(F.collect_set("licence")).alias("notices")))
    return (with_digest(docs, "wording")
            .join(known.drop("breaks"), "digest", "left").join(notices, "row", "left")
            .select("doc_id", "digest", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of all documents."""
    return scan_licences(table(spark, tables_dir, "documents"), known_licences(spark))
