"""Dump file names: ``<topic>-<partition>.dump``.

The topic and partition of a flat archive file live only in its name, so the
name decides where its records replay to. Parsing splits at the last hyphen
and accepts leading zeros; a partition beyond 32 bits gives no destination.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dump_file_name(topic, partition) -> Column:
    """``<topic>-<partition>.dump`` with the partition in plain decimal."""
    return F.concat(_col(topic), F.lit("-"), _col(partition).cast("string"), F.lit(".dump"))


def is_dump_file(name) -> Column:
    """Whether the whole name has the dump-file form (case-sensitive)."""
    n = _col(name)
    return F.coalesce(n.rlike(r"(?s)\A.*-[0-9]+\.dump\z"), F.lit(False))


def parse_dump_file_name(name) -> Column:
    """A struct ``(topic, partition)``, or null when the name does not parse."""
    n = _col(name)
    topic = F.regexp_extract(n, r"(?s)\A(.*)-([0-9]+)\.dump\z", 1)
    digits = F.regexp_extract(n, r"(?s)\A(.*)-([0-9]+)\.dump\z", 2)
    stripped = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    partition = F.when(F.length(stripped) <= 10, stripped.try_cast("bigint"))
    partition = F.when(partition <= F.lit(2147483647), partition.cast("int"))
    return F.when(is_dump_file(n) & partition.isNotNull(),
                  F.struct(topic.alias("topic"), partition.alias("partition")))


def base_name(path) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)
