"""Document upload intake: envelopes, payload decoding, validation and safe names.

An upload request carries a JSON body ``{filename, file_base64}``, possibly
base64-wrapped. Each distinct upload_id gets exactly one outcome, the first
that applies:

``upload_failed``      the body cannot be unwrapped or is not a JSON object
``missing_fields``     filename or file_base64 is absent, null or empty
``invalid_file_data``  the payload is not strict base64 (after an optional data: prefix)
``file_too_large``     it decodes to more than 8 MiB
``uploaded``           accepted

All checks are built-in column expressions; payload bytes never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redress.functions.parallel import spread
from redress.functions.text import single_json_object

MAX_UPLOAD_BYTES = 8 * 1024 * 1024
MAX_NAME_CHARS = 200
STRICT_BASE64 = r"\A[A-Za-z0-9+/]*={0,2}\z"


def sanitize_filename(c: Column) -> Column:
    """Safe storage name: the text after the last '/', characters outside
    ``A-Za-z0-9._-`` replaced by '_', '.' and '_' stripped from both ends,
    'upload' if nothing is left, then the first 200 characters."""
    base = F.substring_index(c, "/", -1)
    replaced = F.regexp_replace(base, r"[^A-Za-z0-9._-]", "_")
    stripped = F.regexp_replace(replaced, r"^[._]+|[._]+$", "")
    named = F.when(F.coalesce(stripped, F.lit("")) == "", F.lit("upload")).otherwise(stripped)
    return F.substring(named, 1, MAX_NAME_CHARS)


def incoming_key(filename: Column) -> Column:
    return F.concat(F.lit("incoming/"), filename)


def result_key(filename: Column) -> Column:
    return F.concat(F.lit("results/"), filename, F.lit(".json"))


def name_from_key(key: Column) -> Column:
    return F.substring_index(key, "/", -1)


def _lenient_base64(body: Column) -> Column:
    """Decode a wrapped body the way a lenient decoder does: characters outside
    the alphabet are ignored and decoding stops at the first complete padding.
    Null when the data characters do not form whole quads."""
    kept = F.regexp_replace(body, r"[^A-Za-z0-9+/=]", "")
    data = F.regexp_extract(kept, r"^[A-Za-z0-9+/]*", 0)
    rest = F.substring(kept, F.length(data) + 1, 1 << 30)
    remainder = F.length(data) % 4
    padded = (
        F.when(remainder == 0, data)
        .when((remainder == 2) & rest.startswith("=="), F.concat(data, F.lit("==")))
        .when((remainder == 3) & rest.startswith("="), F.concat(data, F.lit("=")))
    )
    return F.try_to_binary(padded, F.lit("base64"))


def _parse_bodies(requests: DataFrame) -> DataFrame:
    """``readable``, ``filename`` and ``file_base64`` of every request row, repeats included."""
    raw = F.when(F.coalesce(F.col("body"), F.lit("")) == "", F.lit("{}")).otherwise(F.col("body"))
    wrapped = F.coalesce(F.col("is_base64_encoded"), F.lit(False))
    unwrapped = F.when(wrapped, F.try_validate_utf8(_lenient_base64(raw).cast("string"))).otherwise(raw)
    parsed = single_json_object(unwrapped, "filename string, file_base64 string")
    staged = spread(requests, "upload_id").select("upload_id", "received_at", parsed.alias("_parsed"))
    return staged.select(
        "upload_id", "received_at", F.col("_parsed").isNotNull().alias("readable"), "_parsed.filename", "_parsed.file_base64"
    )


def _once(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per upload_id with ``columns``, and no others: repeats of a request are alike.

    The columns are computed below the aggregate and travel in one struct, so
    a later filter on them cannot move beneath it and parse the bodies again.
    """
    per_id = rows.groupBy("upload_id").agg(F.first(F.struct(*columns)).alias("_e"))
    return per_id.select("upload_id", *[F.col(f"_e.{c}").alias(c) for c in columns])


def unpack_envelopes(requests: DataFrame) -> DataFrame:
    """One row per distinct upload_id with ``readable``, ``filename`` and ``file_base64``.

    A null or empty body reads as '{}'. A wrapped body is base64-decoded and
    must be UTF-8. The body is readable when it parses as exactly one JSON
    object (strict quoting, no trailing text); members that are not strings
    come back as their JSON text.
    """
    return _once(_parse_bodies(requests), "received_at", "readable", "filename", "file_base64")


def payload_body(file_base64: Column) -> Column:
    """Drop everything through the first comma of a 'data:' URI prefix."""
    # Anchored match on the leading white space only: payloads run to megabytes.
    is_uri = file_base64.rlike(r"(?U)^[\s\x{1c}-\x{1f}]*data:") & (F.instr(file_base64, ",") > 0)
    return F.when(is_uri, F.substring(file_base64, F.instr(file_base64, ",") + 1, 1 << 30)).otherwise(file_base64)


def is_strict_base64(text: Column) -> Column:
    """Only the base64 alphabet, at most two trailing '=', whole 4-character quads."""
    return text.rlike(STRICT_BASE64) & (F.length(text) % 4 == 0)


def strict_base64_size(text: Column) -> Column:
    """Decoded size of strict base64, from its length and padding alone; null when not strict."""
    padding = F.when(text.endswith("=="), F.lit(2)).when(text.endswith("="), F.lit(1)).otherwise(F.lit(0))
    return F.when(is_strict_base64(text), (F.length(text) / 4 * 3 - padding).cast("bigint"))


def strict_base64_bytes(text: Column) -> Column:
    """Decoded bytes of strict base64; else null."""
    return F.when(is_strict_base64(text), F.try_to_binary(text, F.lit("base64")))


def decode_payloads(envelopes: DataFrame) -> DataFrame:
    """Readable envelopes with a non-empty payload: validity, size and SHA-256 of the bytes."""
    rows = envelopes.where(F.col("readable") & (F.coalesce(F.col("file_base64"), F.lit("")) != ""))
    content = strict_base64_bytes(payload_body(F.col("file_base64")))
    decoded = rows.select("upload_id", content.alias("_content"))
    return decoded.select(
        "upload_id",
        F.col("_content").isNotNull().alias("valid"),
        F.octet_length("_content").cast("bigint").alias("n_bytes"),
        F.sha2(F.col("_content"), 256).alias("sha256"),
    )


def _check_uploads(requests: DataFrame, max_bytes: int) -> DataFrame:
    """Outcome, names, size and payload text of every request row, repeats included.

    The outcome needs only the payload's text: its decoded size follows from
    its length and padding.
    """
    checked = _parse_bodies(requests).select("*", payload_body(F.col("file_base64")).alias("_payload"))
    checked = checked.select("*", strict_base64_size(F.col("_payload")).alias("_size"))
    missing = (F.coalesce(F.col("filename"), F.lit("")) == "") | (F.coalesce(F.col("file_base64"), F.lit("")) == "")
    status = (
        F.when(~F.col("readable"), F.lit("upload_failed"))
        .when(missing, F.lit("missing_fields"))
        .when(F.col("_size").isNull(), F.lit("invalid_file_data"))
        .when(F.col("_size") > max_bytes, F.lit("file_too_large"))
        .otherwise(F.lit("uploaded"))
    )
    accepted = F.col("status") == "uploaded"
    named = checked.select("*", status.alias("status"), sanitize_filename(F.col("filename")).alias("_safe"))
    return named.select(
        "upload_id",
        "received_at",
        "status",
        F.col("filename").alias("raw_filename"),
        F.when(accepted, F.col("_safe")).alias("filename"),
        F.when(accepted, incoming_key(F.col("_safe"))).alias("key"),
        F.when(accepted, F.col("_size")).alias("n_bytes"),
        F.when(accepted, F.col("_payload")).alias("_payload"),
    )


def checked_uploads(requests: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """Outcome and safe name of every request row, repeats included; needs no shuffle, so it also works on a stream."""
    return _check_uploads(requests, max_bytes).select("upload_id", "received_at", "status", "filename")


OUTCOME_COLUMNS = ("received_at", "status", "raw_filename", "filename", "key", "n_bytes")


def upload_outcomes(requests: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """Every distinct upload with its outcome; accepted rows carry name, key and size. No content is shuffled."""
    return _once(_check_uploads(requests, max_bytes), *OUTCOME_COLUMNS)


def accepted_uploads(requests: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """Accepted uploads only: upload_id, received_at, raw and safe names, key and size."""
    return upload_outcomes(requests, max_bytes).where(F.col("status") == "uploaded").drop("status")


def upload_contents(requests: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """Accepted uploads with their decoded bytes: upload_id, filename, key and content."""
    content = F.try_to_binary(F.col("_payload"), F.lit("base64"))
    checked = _check_uploads(requests, max_bytes).withColumn("content", content)
    # Rejected rows have no name and no content; leaving them out before would parse every body again.
    return _once(checked, "filename", "key", "content").where(F.col("filename").isNotNull())


def object_keys(requests: DataFrame) -> DataFrame:
    """Storage keys of each accepted upload and of its result, and the name read back from the key."""
    acc = accepted_uploads(requests).select("upload_id", "filename")
    key = incoming_key(F.col("filename"))
    return acc.select(
        "upload_id",
        "filename",
        key.alias("incoming_key"),
        result_key(F.col("filename")).alias("result_key"),
        name_from_key(key).alias("name_from_key"),
    )


def upload_rejection_summary(requests: DataFrame) -> DataFrame:
    """Upload outcomes per UTC day of receipt, whatever the session time zone."""
    session_zone = requests.sparkSession.conf.get("spark.sql.session.timeZone")
    utc_day = F.to_date(F.to_utc_timestamp(F.col("received_at"), session_zone))
    outcomes = upload_outcomes(requests).select(utc_day.alias("day"), "status")
    return outcomes.groupBy("day", "status").agg(F.count(F.lit(1)).alias("uploads"))


def filename_collisions(requests: DataFrame) -> DataFrame:
    """Safe names shared by two or more accepted uploads; the largest upload_id wins."""
    acc = accepted_uploads(requests).select("upload_id", "filename", "raw_filename")
    grouped = acc.groupBy("filename").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.count_distinct("raw_filename").alias("n_raw_names"),
        F.max("upload_id").alias("winner_upload_id"),
    )
    return grouped.where(F.col("n_uploads") >= 2)


def raw_file_names(envelopes: DataFrame, checks: DataFrame) -> DataFrame:
    """Distinct raw names from readable upload bodies and from status checks, with their safe names."""
    from_uploads = envelopes.where(F.col("readable") & F.col("filename").isNotNull()).select(
        F.col("filename").alias("raw_name")
    )
    from_checks = checks.where(F.col("check_name").isNotNull()).select(F.col("check_name").alias("raw_name"))
    names = from_uploads.unionByName(from_checks).distinct()
    return names.select("raw_name", sanitize_filename(F.col("raw_name")).alias("safe_name"))
