"""The schema registry as a table: ids, subjects, versions and schema texts.

Registries hold a bounded number of schemas, so the schemas a job needs are
collected once, checked for size, and shipped to the tasks that decode or
encode message bodies.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtape.config import MAX_REGISTRY_BYTES, MAX_REGISTRY_ROWS, ship_package

SCHEMA_INFO = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
    T.StructField("normalized", T.StringType()),
    T.StructField("compact", T.StringType()),
])


def registry_rows(registry: DataFrame, which: str) -> DataFrame:
    """The rows of one registry (``source`` or ``target``)."""
    return registry.where(F.col("registry") == which)


def collect_schemas(schemas: DataFrame) -> dict[int, str]:
    """Collect ``schema_id -> schema_json`` after checking that the registry is small."""
    stats = schemas.agg(F.count("*").alias("n"), F.sum(F.length("schema_json")).alias("bytes")).first()
    if stats["n"] > MAX_REGISTRY_ROWS or (stats["bytes"] or 0) > MAX_REGISTRY_BYTES:
        raise ValueError(f"registry of {stats['n']} schemas and {stats['bytes']} bytes is too large to ship")
    return {r["schema_id"]: r["schema_json"] for r in schemas.select("schema_id", "schema_json").collect()}


def registry_latest_versions(registry: DataFrame) -> DataFrame:
    """Each subject's current schema: the highest version not soft-deleted."""
    live = F.when(~F.col("deleted"), F.col("version"))
    return (registry.groupBy("registry", "subject")
            .agg(F.max(live).alias("latest_version"),
                 F.max_by("schema_id", live).alias("schema_id"),
                 F.count("*").alias("versions"),
                 F.count_if(F.col("deleted")).alias("deleted_versions")))
