"""Strict reading of JSON-lines review files.

A line is a review record when, after removing surrounding spaces, tabs, CR
and LF, it is exactly one JSON object with at least one member and nothing
after it. Everything else (blank lines, truncated or single-quoted JSON,
trailing text, two values on a line, arrays, scalars, ``null``, ``{}``) is
skipped and can be sent to a quarantine table with its reason.

Spark's JSON reader is lenient in ways that would change the document count:
it unpacks top-level arrays, stops after the first value and ignores what
follows. So each line is parsed twice, with a declared schema and no
inference:

* wrapped as ``[line]`` into ``array<struct<...>>``, which extracts the fields
  and rejects any text after the value except a ``]``;
* wrapped as ``{"v": line}`` with only a corrupt-record column, which checks
  syntax and rejects any text after the value except a ``}``.

A line passes both only when it holds exactly one JSON value. Parsing is done
per row by Spark's JSON parser, so the scan is split across files and tasks
like any text scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termselect.functions.casefold import white_space_class
from termselect.functions.tokens import strip_white_space

DEFAULT_CATEGORY = "Unknown"

# Schema of the members used for term selection. Non-string values of a
# string member come back as their JSON text.
SCAN_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("category", T.StringType()),
            T.StructField("reviewText", T.StringType()),
        ]
    )
)

# Schema of the typed review table. Members that must be JSON strings, and the
# rating, which must be a number, are read as VARIANT so a value of another JSON type can be told apart and nulled.
TYPED_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("reviewerID", T.VariantType()),
            T.StructField("asin", T.VariantType()),
            T.StructField("reviewerName", T.VariantType()),
            T.StructField("helpful", T.ArrayType(T.LongType())),
            T.StructField("reviewText", T.StringType()),
            T.StructField("overall", T.VariantType()),
            T.StructField("summary", T.VariantType()),
            T.StructField("unixReviewTime", T.LongType()),
            T.StructField("reviewTime", T.VariantType()),
            T.StructField("category", T.StringType()),
        ]
    )
)

_SYNTAX_SCHEMA = T.StructType([T.StructField("_corrupt_record", T.StringType())])

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "true",
}

def read_review_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw lines of JSON-lines files: ``file_name``, ``line``.

    Lines keep a trailing CR if the file has CRLF endings; the strict parse
    treats it as surrounding white space.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.text(paths).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))


def _json_trimmed(line: Column) -> Column:
    return F.regexp_replace(line, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def _parse_columns(line: Column, schema: T.DataType) -> dict[str, Column]:
    trimmed = _json_trimmed(line)
    as_array = F.from_json(F.concat(F.lit("["), line, F.lit("]")), schema, _JSON_OPTIONS)
    syntax = F.from_json(
        F.concat(F.lit('{"v":'), line, F.lit("}")),
        _SYNTAX_SCHEMA,
        {**_JSON_OPTIONS, "columnNameOfCorruptRecord": "_corrupt_record"},
    )
    any_value = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<string>", _JSON_OPTIONS)
    blank = line.rlike(f"^{white_space_class()}*$")
    # The parser also takes these spellings of infinity, which are not valid here.
    other_infinity = r"[-+]INF|\+Infinity"
    infinity = line.rlike(other_infinity) & F.regexp_replace(line, "(?s)" + _JSON_STRING, "").rlike(other_infinity)
    syntax_ok = syntax.isNotNull() & syntax["_corrupt_record"].isNull() & ~infinity
    starts_object = trimmed.startswith("{")
    object_ok = syntax_ok & starts_object & as_array.isNotNull() & (F.size(as_array) == 1) & as_array[0].isNotNull()
    empty = trimmed.rlike(r"^\{[ \t\r\n]*\}$")
    other_ok = syntax_ok & ~starts_object & any_value.isNotNull() & (F.size(any_value) == 1)
    reason = (
        F.when(blank, F.lit("blank"))
        .when(starts_object & object_ok & empty, F.lit("empty_object"))
        .when(object_ok, F.lit(None).cast("string"))
        .when(other_ok, F.lit("not_object"))
        .otherwise(F.lit("invalid_json"))
    )
    return {"record": as_array[0], "reason": reason}


# A JSON string, and a JSON number or one of the non-numeric numbers that count as such.
_JSON_STRING = r'"(?:[^"\\]|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity"


def _as_written(value: Column, line: Column, member: str) -> Column:
    """The member's value: a string decoded, anything else as it is written in the line.

    Spark's parser gives other values in a notation of its own: ``1e-05`` becomes
    ``1.0E-5``, and escapes within arrays and objects are decoded. Where a value may not be
    a string, the line is parsed once more with marks that tell and restore what was
    written: U+0004 starts every string, member names included, U+0001 a number, which is
    made a string, and U+0002 stands for the backslash of an escape (U+0003 and U+0005 for
    a quote and a backslash behind it).
    """
    escapes = F.regexp_replace(line, r"(?s)\\(.)", r"\\u0002$1")
    escapes = F.replace(F.replace(escapes, F.lit("\\u0002\\"), F.lit("\\u0002\\u0005")), F.lit('\\u0002"'), F.lit("\\u0002\\u0003"))
    strings = F.regexp_replace(escapes, '"([^"]*+)"', r'"\\u0004$1"')
    marked = F.regexp_replace(strings, rf'\G((?:[^"0-9NI-]|"[^"]*+")*+)({_JSON_NUMBER})', r'$1"\\u0001$2"')
    schema = T.ArrayType(T.StructType([T.StructField(f"\x04{member}", T.StringType())]))
    again = F.from_json(F.concat(F.lit("["), marked, F.lit("]")), schema, _JSON_OPTIONS)[0][f"\x04{member}"]
    other = F.regexp_replace(again, r'"\\u0001([^"]*)"', "$1")
    for mark, written in (("\\u0004", ""), ("\\u0002\\u0003", '\\"'), ("\\u0002\\u0005", "\\\\"), ("\\u0002", "\\")):
        other = F.replace(other, F.lit(mark), F.lit(written))
    # A member name written with escapes is not found again; its value stays as parsed.
    found = F.when(again.isNull() | again.startswith("\x04"), value).when(again.startswith("\x01"), F.substr(again, F.lit(2))).otherwise(other)
    may_be_other = value.rlike("^\"?(?:" + _JSON_NUMBER + r')"?$|^[\[{]|^-?[0-9.]+E-?[0-9]+$')
    return F.when(may_be_other, found).otherwise(value)


def _category_of(value: Column, missing: str) -> Column:
    return F.coalesce(strip_white_space(value), F.lit(missing))


def classify_review_lines(lines: DataFrame, line_col: str = "line", schema: T.DataType = SCAN_SCHEMA) -> DataFrame:
    """Add ``_record`` (parsed struct, for kept lines) and ``reason`` (null when kept).

    The parse result is produced by a generator (``inline`` of a one-element
    array), so each line is parsed once: a later filter on ``reason`` cannot be
    pushed below it and re-evaluate the JSON parsing in the filter.
    """
    cols = _parse_columns(F.col(line_col), schema)
    parsed = F.struct(
        cols["reason"].alias("reason"),
        F.when(cols["reason"].isNull(), cols["record"]).alias("_record"),
    )
    others = [c for c in lines.columns if c not in ("reason", "_record")]
    return lines.select(*others, F.inline(F.array(parsed)))


def _typed_text(rec: Column, line: Column) -> Column:
    return F.coalesce(_as_written(rec["reviewText"], line, "reviewText"), F.lit(""))


def scan_reviews(
    lines: DataFrame,
    line_col: str = "line",
    keep_empty: bool = False,
    default_category: str | None = None,
    keep_columns: list[str] | None = None,
) -> DataFrame:
    """Strictly parsed review records: the kept lines with ``category`` and ``text``.

    ``keep_columns`` (default: every column but the line) are carried through,
    so ids and file positions stay attached. With ``keep_empty`` an empty
    object is kept with empty category and text, and a missing category
    becomes an empty string unless ``default_category`` says otherwise.
    """
    if default_category is None:
        default_category = "" if keep_empty else DEFAULT_CATEGORY
    carry = [c for c in lines.columns if c != line_col] if keep_columns is None else keep_columns
    classified = classify_review_lines(lines, line_col)
    keep = F.col("reason").isNull()
    if keep_empty:
        keep = keep | (F.col("reason") == "empty_object")
    rec = F.col("_record")
    line = F.col(line_col)
    return classified.filter(keep).select(
        *carry,
        _category_of(_as_written(rec["category"], line, "category"), default_category).alias("category"),
        F.coalesce(_as_written(rec["reviewText"], line, "reviewText"), F.lit("")).alias("text"),
    )


def quarantine_review_lines(lines: DataFrame, line_col: str = "line", keep_columns: list[str] | None = None) -> DataFrame:
    """Every skipped line with its reason: blank, invalid_json, not_object or empty_object."""
    carry = [c for c in lines.columns if c != line_col] if keep_columns is None else keep_columns
    return classify_review_lines(lines, line_col).filter(F.col("reason").isNotNull()).select(*carry, "reason")


def _json_string(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def _json_number(v: Column) -> Column:
    is_number = F.schema_of_variant(v).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.when(is_number, F.try_variant_get(v, "$", "double"))


def typed_reviews(lines: DataFrame, line_col: str = "line", keep_columns: list[str] | None = None) -> DataFrame:
    """Kept lines as a typed review table with a declared schema.

    Members that are absent, null or of the wrong JSON type give null;
    strings are decoded but not trimmed. ``category`` and ``review_text`` are
    as in :func:`scan_reviews`.
    """
    carry = [c for c in lines.columns if c != line_col] if keep_columns is None else keep_columns
    classified = classify_review_lines(lines, line_col, TYPED_SCHEMA)
    rec = F.col("_record")
    return classified.filter(F.col("reason").isNull()).select(
        *carry,
        _json_string(rec["reviewerID"]).alias("reviewer_id"),
        _json_string(rec["asin"]).alias("asin"),
        _json_string(rec["reviewerName"]).alias("reviewer_name"),
        F.when(~F.exists(rec["helpful"], lambda votes: votes.isNull()), rec["helpful"]).alias("helpful"),
        _typed_text(rec, F.col(line_col)).alias("review_text"),
        _json_number(rec["overall"]).alias("overall"),
        _json_string(rec["summary"]).alias("summary"),
        rec["unixReviewTime"].alias("unix_review_time"),
        _json_string(rec["reviewTime"]).alias("review_time"),
        _category_of(_as_written(rec["category"], F.col(line_col), "category"), DEFAULT_CATEGORY).alias("category"),
    )
