"""The wire frame of registry-encoded messages, decoded and encoded as jobs.

A message is the byte 0x00, a 4-byte big-endian schema id and an Avro binary
body. Framing checks and id lookups are plain column expressions and a
broadcast join against the (small) registry; only the body is read in Python,
inside Arrow-batched UDFs that ship just the columns they need.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from logtape.config import ship_package
from logtape.functions import avro

SHORT_FRAME = "short_frame"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"

_COMPILED: dict[tuple, object] = {}


def _schema(text: str) -> avro.Schema:
    key = ("schema", text)
    if key not in _COMPILED:
        _COMPILED[key] = avro.parse_schema(text)
    return _COMPILED[key]


def _reader(text: str):
    key = ("reader", text)
    if key not in _COMPILED:
        _COMPILED[key] = avro.make_reader(_schema(text))
    return _COMPILED[key]


def _writer(text: str):
    key = ("writer", text)
    if key not in _COMPILED:
        _COMPILED[key] = avro.make_writer(_schema(text))
    return _COMPILED[key]


def _resolver(writer: str, reader: str, positional: bool):
    key = ("positional" if positional else "by_name", writer, reader)
    if key not in _COMPILED:
        make = avro.make_positional if positional else avro.make_resolver
        try:
            _COMPILED[key] = make(_schema(writer), _schema(reader))
        except avro.Mismatch:
            _COMPILED[key] = None
    return _COMPILED[key]


def read_body(text: str, data: bytes, pos: int = 5):
    """Decode a framed body; raise :class:`avro.AvroError` when it cannot be read."""
    try:
        value, _ = _reader(text)(data, pos)
    except (IndexError, OverflowError, RecursionError) as exc:
        raise avro.AvroError(str(exc)) from exc
    return value


# ---------------------------------------------------------------- framing


def framed_schema_id(payload: Column) -> Column:
    """The 4-byte big-endian id of a payload of at least 5 bytes, else null."""
    raw = F.conv(F.hex(F.substring(payload, 2, 4)), 16, 10).cast("bigint")
    signed = F.when(raw >= F.lit(2 ** 31), raw - F.lit(2 ** 32)).otherwise(raw)
    return F.when(F.length(payload) >= 5, signed.cast("int"))


def frame_error(payload: Column) -> Column:
    """``short_frame`` or ``bad_magic`` for a payload whose frame is wrong."""
    return (F.when(payload.isNull(), F.lit(None).cast("string"))
            .when(F.length(payload) < 5, F.lit(SHORT_FRAME))
            .when(F.hex(F.substring(payload, 1, 1)) != F.lit("00"), F.lit(BAD_MAGIC)))


def frame(schema_id: Column, body: Column) -> Column:
    """The wire frame: 0x00, the 4-byte big-endian id, the body."""
    id_bytes = F.unhex(F.lpad(F.hex(schema_id.cast("bigint")), 8, "0"))
    return F.concat(F.unhex(F.lit("00")), id_bytes, body)


# --------------------------------------------------------------- decoding

_BODY_CHECK = T.StructType([
    T.StructField("key_ok", T.BooleanType()),
    T.StructField("value_ok", T.BooleanType()),
    T.StructField("key_text", T.StringType()),
])


def _body_check_udf(schemas: dict[int, str]):
    @F.pandas_udf(_BODY_CHECK)
    def body_check(key: pd.Series, key_id: pd.Series, value: pd.Series, value_id: pd.Series) -> pd.DataFrame:
        key_ok, value_ok, key_text = [], [], []
        for k, kid, v, vid in zip(key, key_id, value, value_id):
            ok = text = None
            if k is not None and not pd.isna(kid) and int(kid) in schemas:
                try:
                    decoded = read_body(schemas[int(kid)], k)
                    ok = True
                    text = decoded if isinstance(decoded, str) else None
                except avro.AvroError:
                    ok = False
            key_ok.append(ok)
            key_text.append(text)
            vok = None
            if v is not None and not pd.isna(vid) and int(vid) in schemas:
                try:
                    read_body(schemas[int(vid)], v)
                    vok = True
                except avro.AvroError:
                    vok = False
            value_ok.append(vok)
        return pd.DataFrame({"key_ok": key_ok, "value_ok": value_ok, "key_text": key_text})

    return body_check


def decode_records(raw: DataFrame, schemas: DataFrame, schema_texts: dict[int, str]) -> DataFrame:
    """Decode framed keys and values: ids, top-level types, string keys and errors.

    ``schemas`` is one row per id (``schema_id, type``); ``schema_texts`` the
    same schemas collected for the body decoder. Errors are checked in the
    order short frame, magic byte, unknown id, body, and the key before the
    value; a null payload is no error. The raw payloads stay on the frame as
    ``key_bytes`` and ``value_bytes`` for later passes.
    """
    ship_package(raw.sparkSession)
    types = F.broadcast(schemas.select("schema_id", "type"))
    framed = (raw.withColumnRenamed("key", "key_bytes").withColumnRenamed("value", "value_bytes")
              .withColumn("key_schema_id", framed_schema_id(F.col("key_bytes")))
              .withColumn("value_schema_id", framed_schema_id(F.col("value_bytes")))
              .withColumn("key_frame_error", frame_error(F.col("key_bytes")))
              .withColumn("value_frame_error", frame_error(F.col("value_bytes"))))
    kt = types.select(F.col("schema_id").alias("_kid"), F.col("type").alias("_ktype"))
    vt = types.select(F.col("schema_id").alias("_vid"), F.col("type").alias("_vtype"))
    joined = (framed.join(kt, (F.col("key_frame_error").isNull()) & (F.col("key_schema_id") == F.col("_kid")), "left")
              .join(vt, (F.col("value_frame_error").isNull()) & (F.col("value_schema_id") == F.col("_vid")), "left"))
    known_key = F.when(F.col("_kid").isNotNull(), F.col("key_schema_id"))
    known_value = F.when(F.col("_vid").isNotNull(), F.col("value_schema_id"))
    checked = joined.withColumn(
        "_body", _body_check_udf(schema_texts)(F.col("key_bytes"), known_key, F.col("value_bytes"), known_value))

    def side_error(payload: str, frame_err: str, known: str, ok: str) -> Column:
        return (F.when(F.col(payload).isNull(), F.lit(None).cast("string"))
                .when(F.col(frame_err).isNotNull(), F.col(frame_err))
                .when(F.col(known).isNull(), F.lit(UNKNOWN_SCHEMA))
                .when(~F.col(ok), F.lit(BAD_BODY)))

    key_error = side_error("key_bytes", "key_frame_error", "_kid", "_body.key_ok")
    value_error = side_error("value_bytes", "value_frame_error", "_vid", "_body.value_ok")
    out = (checked.withColumn("key_error", key_error).withColumn("value_error", value_error)
           .withColumn("error", F.coalesce("key_error", "value_error"))
           .withColumn("key_type", F.when(F.col("key_error").isNull() & F.col("key_bytes").isNotNull(),
                                          F.col("_ktype")))
           .withColumn("value_type", F.when(F.col("value_error").isNull() & F.col("value_bytes").isNotNull(),
                                            F.col("_vtype")))
           .withColumn("key", F.when(F.col("key_type") == "string", F.col("_body.key_text"))))
    return out.drop("_kid", "_ktype", "_vid", "_vtype", "_body", "key_frame_error", "value_frame_error")


DECODED_COLUMNS = ["topic", "partition", "offset", "timestamp", "key_schema_id", "value_schema_id",
                   "key_type", "value_type", "key", "error"]


# ------------------------------------------------------------- conformity

_CONFORM = T.StructType([
    T.StructField("fits_by_name", T.BooleanType()),
    T.StructField("fits_positional", T.BooleanType()),
    T.StructField("renamed", T.BooleanType()),
    T.StructField("value_json", T.StringType()),
])


def conform_udf(schemas: dict[int, str], with_json: bool):
    """A UDF checking a value body against a pinned schema under both matching rules.

    It returns whether by-name resolution and positional filling succeed,
    whether positional filling put a value under a field of another name and,
    when asked, the value resolved by name to the pin in the Avro JSON encoding.
    """
    ship_package()

    @F.pandas_udf(_CONFORM)
    def conform(value: pd.Series, value_id: pd.Series, pin: pd.Series) -> pd.DataFrame:
        rows = []
        for v, vid, pid in zip(value, value_id, pin):
            if v is None or pd.isna(vid) or pd.isna(pid) or int(vid) not in schemas or int(pid) not in schemas:
                rows.append((None, None, None, None))
                continue
            wtext, rtext = schemas[int(vid)], schemas[int(pid)]
            try:
                decoded = read_body(wtext, v)
            except avro.AvroError:
                rows.append((False, False, False, None))
                continue
            by_name = _resolver(wtext, rtext, False)
            fits, as_json = False, None
            if by_name is not None:
                try:
                    resolved = by_name(decoded)
                    fits = True
                    if with_json:
                        as_json = avro.to_json(_schema(rtext), resolved)
                except avro.AvroError:
                    fits = False
            positional = _resolver(wtext, rtext, True)
            pfits, renamed = False, False
            if positional is not None:
                try:
                    _, renamed = positional(decoded)
                    pfits = True
                except avro.AvroError:
                    pfits = False
            rows.append((fits, pfits, bool(renamed and pfits), as_json))
        return pd.DataFrame(rows, columns=["fits_by_name", "fits_positional", "renamed", "value_json"])

    return conform


# ----------------------------------------------------------- typed values


def decode_typed(df: DataFrame, schemas: dict[int, str], reader_json: str,
                 body_col: str = "value_bytes", id_col: str = "value_schema_id",
                 out_col: str = "value", framed: bool = True) -> DataFrame:
    """Decode each body under its writer schema and resolve it by name to ``reader_json``.

    Adds ``out_col`` typed as Spark reads ``reader_json``; a row that does not
    resolve gets null there and false in ``<out_col>_ok``.
    """
    ship_package(df.sparkSession)
    reader = avro.parse_schema(reader_json)
    value_type = avro.spark_type(reader)
    out_schema = T.StructType(list(df.schema.fields) + [T.StructField(out_col, value_type, True),
                                                        T.StructField(f"{out_col}_ok", T.BooleanType(), True)])
    arrow_value = to_arrow_type(value_type)
    names = df.columns
    start = 5 if framed else 0

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = batch.column(names.index(body_col)).to_pylist()
            ids = batch.column(names.index(id_col)).to_pylist()
            values, oks = [], []
            for body, wid in zip(bodies, ids):
                if body is None or wid is None or wid not in schemas:
                    values.append(None)
                    oks.append(None if body is None else False)
                    continue
                try:
                    decoded = read_body(schemas[wid], body, start)
                    res = _resolver(schemas[wid], reader_json, False)
                    if res is None:
                        raise avro.Mismatch("writer does not resolve to the reader")
                    values.append(avro.to_spark_value(reader, res(decoded)))
                    oks.append(True)
                except avro.AvroError:
                    values.append(None)
                    oks.append(False)
            cols = list(batch.columns) + [pa.array(values, type=arrow_value), pa.array(oks, type=pa.bool_())]
            yield pa.RecordBatch.from_arrays(cols, names=names + [out_col, f"{out_col}_ok"])

    return df.mapInArrow(convert, out_schema)


def encode_typed(value: Column, schema_json: str) -> Column:
    """Encode a struct column in Avro binary under ``schema_json`` (no frame); null stays null."""
    ship_package()

    @F.arrow_udf(T.BinaryType())
    def encode(values: pa.Array) -> pa.Array:
        schema, writer = _schema(schema_json), _writer(schema_json)
        return pa.array([None if v is None else avro.encode(writer, avro.from_spark_value(schema, v)) for v in values.to_pylist()], pa.binary())

    return encode(value)


def body_under_pin(schemas: dict[int, str]):
    """A UDF giving a framed value in Avro binary under another schema, its fields matched by name."""
    ship_package()

    @F.arrow_udf(T.BinaryType())
    def convert(value: pa.Array, value_id: pa.Array, pin: pa.Array) -> pa.Array:
        out = []
        for body, written, wanted in zip(value.to_pylist(), value_id.to_pylist(), pin.to_pylist()):
            resolved = _resolver(schemas[written], schemas[wanted], False)(read_body(schemas[written], body))
            out.append(avro.encode(_writer(schemas[wanted]), resolved))
        return pa.array(out, pa.binary())

    return convert


def encode_string(text: Column) -> Column:
    """An Avro string body: the length in UTF-8 bytes as a zig-zag varint, then the bytes."""
    twice = F.octet_length(text).cast("bigint") * 2
    digits = []
    for shift in range(0, 35, 7):
        rest = F.shiftright(twice, shift)
        digit = F.lpad(F.hex(rest.bitwiseAND(127) + F.when(rest > 127, 128).otherwise(0)), 2, "0")
        digits.append(digit if shift == 0 else F.when(rest > 0, digit).otherwise(""))
    return F.concat(F.unhex(F.concat(*digits)), text.cast("binary"))
