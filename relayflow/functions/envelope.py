"""Parsing and validating the JSON envelope carried by a frame.

A frame is valid when ``raw`` is exactly one JSON text (whitespace around it
allowed, nothing after it) whose top value is an object, and each of the six
known keys that is present holds a string.  Keys are case-sensitive; a key
given twice keeps its last value; unknown keys are allowed and kept in ``raw``.

Spark's JSON parsers stop after the first value and ignore what follows, so
trailing text is caught by parsing ``raw`` wrapped as the single element of an
array: ``[raw]`` must be an array of exactly one element.  That alone still
accepts ``{...}]<anything>`` (the array closes early), so when ``raw`` holds a
``]`` it is also parsed as the value of an object, ``{"k":raw}``, which fails
for any text after the first value that starts with ``]``.  Together the two
wrappers accept exactly the texts holding one JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relayflow.schemas import ENVELOPE_KEYS
from relayflow.session import configure

# Reason codes for invalid frames, in the order they are tested.
REASONS = ("empty", "not_json", "not_object", "bad_type")


# A message may carry a file of any size in one string.
JSON_OPTIONS = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse(text: Column) -> Column:
    """The JSON value that a text begins with, NULL when it is not valid."""
    return F.from_json(text, "variant", JSON_OPTIONS)


def _wrapped(raw: Column) -> Column:
    return _parse(F.concat(F.lit("["), raw, F.lit("]")))


def envelope_error(raw: Column, wrapped: Column, value: Column) -> Column:
    """Reason code for an invalid envelope, NULL when valid.

    ``wrapped`` is the parsed ``'[' || raw || ']'`` and ``value`` its
    first element.
    """
    blank = raw.isNull() | raw.rlike(r"^\s*$")
    one_text = (
        wrapped.isNotNull()
        & value.isNotNull()
        & F.variant_get(wrapped, "$[1]", "variant").isNull()
        & F.when(F.instr(raw, "]") == 0, F.lit(True)).otherwise(
            _parse(F.concat(F.lit('{"k":'), raw, F.lit("}"))).isNotNull()
        )
    )
    is_object = raw.rlike(r"^[ \t\r\n]*\{")
    bad_type = F.lit(False)
    for k in ENVELOPE_KEYS:
        kind = F.schema_of_variant(F.variant_get(value, f"$.{k}", "variant"))
        bad_type = bad_type | (kind.isNotNull() & (kind != F.lit("STRING")))
    return (
        F.when(blank, F.lit("empty"))
        .when(~one_text, F.lit("not_json"))
        .when(~is_object, F.lit("not_object"))
        .when(bad_type, F.lit("bad_type"))
    )


def with_envelope(df, raw_col: str = "raw", frame_flag: Column | None = None, keep_variant: bool = False,
                  prefix: str = ""):
    """Add the parsed envelope columns of ``raw_col`` to ``df``.

    ``frame_flag`` marks the rows that carry a frame (for the relay log,
    ``kind = 'frame'``); other rows get NULL fields, no error and false flags.
    Adds: the six fields, ``error``, ``is_parcel``, ``is_announce`` and, with
    ``keep_variant``, the parsed object as ``_v``.  Field names get ``prefix``
    (for tables that already have a column of the same name).
    """
    configure(df.sparkSession)
    raw = F.col(raw_col)
    flag = frame_flag if frame_flag is not None else F.lit(True)
    staged = df.withColumn("_w", F.when(flag, _wrapped(raw))).withColumn(
        "_v", F.variant_get(F.col("_w"), "$[0]", "variant")
    )
    staged = staged.withColumn("error", F.when(flag, envelope_error(raw, F.col("_w"), F.col("_v"))))
    valid = flag & F.col("error").isNull()
    staged = staged.select(
        "*", *[F.when(valid, F.variant_get(F.col("_v"), f"$.{k}", "string")).alias(prefix + k) for k in ENVELOPE_KEYS]
    )
    text, file, sender = (F.col(prefix + k) for k in ("string", "file", "sender"))
    staged = staged.withColumn(
        "is_parcel", F.coalesce(valid & (text.isNotNull() | file.isNotNull()), F.lit(False))
    ).withColumn("is_announce", F.coalesce(valid & sender.isNotNull(), F.lit(False)))
    staged = staged.drop("_w")
    if not keep_variant:
        staged = staged.drop("_v")
    return staged
