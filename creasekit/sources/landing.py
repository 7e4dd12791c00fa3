"""Ingest of landed JSON match files, with file lineage and quarantine.

A landed file is a row of the upload log (``file_name``, ``modified_ts``,
``file_size``, ``body``). A *file version* is a distinct
(``file_name``, ``modified_ts``, body); its content key is the MD5 of the
body's UTF-8 bytes. A body holds one JSON object or an outer array of them;
each object is a *record*, numbered from 1 in file order.

Each body is parsed once into a variant. Records are typed by casting their
three roots to the declared document schema: absent keys become NULL, unknown
keys are ignored, and a numeric season becomes its decimal text. A record is
rejected when ``meta`` or ``info`` is not an object or ``innings`` is not an
array; a body that is not JSON is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasekit.functions.text import null_tokens_deep
from creasekit.operators.lookup import sized
from creasekit.schemas import INFO, INNINGS, META, RAW_COLUMNS

VERSION = ["file_name", "modified_ts", "stg_file_hashkey"]

ACCEPTED = "accepted"
MISSING_ROOT = "missing_root"
UNPARSEABLE = "unparseable"


def content_key(body: Column) -> Column:
    """Lower-case hex MD5 of the text's UTF-8 bytes."""
    return F.md5(F.encode(body, "UTF-8"))


def file_versions(landing: DataFrame) -> DataFrame:
    """Distinct file versions; repeated log rows count once.

    Versions are told apart by name, time and content key, so the shuffle
    groups on a short key and map-side combining drops repeats early.
    """
    keyed = landing.withColumn("stg_file_hashkey", content_key(F.col("body")))
    return keyed.dropDuplicates(VERSION)


def parse_whole(body: Column) -> Column:
    """The JSON value that makes up all of ``body``, as a variant; NULL if it is anything else.

    Spark's parser stops after the first value and ignores what follows. The body
    is therefore parsed as a member of an object that ends in a key of its own: if
    anything follows the value, the object is broken or that key is missing.
    """
    seal = content_key(body)
    framed = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit(',"seal":"'), seal, F.lit('"}')))

    def whole_body(framed: Column) -> Column:
        whole = ((F.try_variant_get(framed, "$.seal", "string") == seal)
                 & (F.size(F.map_keys(F.try_variant_get(framed, "$", "map<string,variant>"))) == 2))
        return F.when(whole, F.try_variant_get(framed, "$.body", "variant"))

    # As an array's only item the object is parsed once for all three uses.
    return F.get(F.transform(F.array(framed), whole_body), 0)


def _records(v: Column) -> Column:
    """The records of a parsed body: the elements of an outer array, or the body."""
    arr = F.try_variant_get(v, "$", "array<variant>")
    return F.when(arr.isNotNull(), arr).when(v.isNotNull(), F.array(v))


def _is_object(rec: Column, path: str) -> Column:
    return F.try_variant_get(rec, path, "map<string,variant>").isNotNull()


def _is_array(rec: Column, path: str) -> Column:
    return F.try_variant_get(rec, path, "array<variant>").isNotNull()


def parse_versions(versions: DataFrame) -> DataFrame:
    """One row per record of every version, plus one row per unparseable version.

    Columns: the version key, ``body``, ``record_no`` (NULL for an unparseable
    body), ``status`` (accepted, missing_root or unparseable) and the typed
    ``meta``, ``info`` and ``innings`` with ``""`` and ``"null"`` leaves as NULL.
    """
    parsed = versions.withColumn("__v", parse_whole(F.col("body")))
    recs = parsed.select(*VERSION, "body", (F.col("__v").isNull()).alias("__bad"),
                         F.posexplode_outer(_records(F.col("__v"))).alias("__pos", "__rec"))
    r = F.col("__rec")
    valid = _is_object(r, "$.meta") & _is_object(r, "$.info") & _is_array(r, "$.innings")
    status = (F.when(F.col("__bad"), F.lit(UNPARSEABLE))
               .when(F.coalesce(valid, F.lit(False)), F.lit(ACCEPTED))
               .otherwise(F.lit(MISSING_ROOT)))
    typed = {
        "meta": F.try_variant_get(r, "$.meta", META.simpleString()),
        "info": F.try_variant_get(r, "$.info", INFO.simpleString()),
        "innings": F.try_variant_get(r, "$.innings", INNINGS.simpleString()),
    }
    # Typed first and cleaned after: cleaning names a root once per leaf, and would cast it each time.
    rows = recs.select(*VERSION, "body", F.when(~F.col("__bad"), F.col("__pos") + 1).cast("long").alias("record_no"),
                       status.alias("status"), *[root.alias(name) for name, root in typed.items()])
    cleaned = {name: null_tokens_deep(F.col(name), kind) for name, kind in (("meta", META), ("info", INFO), ("innings", INNINGS))}
    return rows.withColumns(cleaned)


def stage(landing_rows: DataFrame, folder: str) -> DataFrame:
    """Parse every file version once and write the result to ``<folder>/parsed``.

    Accepted records, the quarantine and the counts are then read from the
    written table instead of parsing the bodies again for each of them.
    """
    path = f"{folder.rstrip('/')}/parsed"
    parse_versions(file_versions(landing_rows)).write.parquet(path)
    return landing_rows.sparkSession.read.parquet(path)


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Accepted records in the raw layer's columns."""
    return (parsed.where(F.col("status") == ACCEPTED)
                  .select("meta", "info", "innings",
                          F.col("file_name").alias("stg_file_name"),
                          F.col("record_no").alias("stg_file_row_number"),
                          "stg_file_hashkey",
                          F.col("modified_ts").alias("stg_modified_ts"))
                  .select(*RAW_COLUMNS))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Versions rejected whole or in part, with the reason and record counts."""
    per = parsed.groupBy(*VERSION).agg(
        F.max(F.col("status") == UNPARSEABLE).alias("__unparseable"),
        F.count_if(F.col("status") == MISSING_ROOT).alias("records_rejected"),
        F.count_if(F.col("status") == ACCEPTED).alias("records_accepted"),
        F.first("body").alias("body"))
    bad = per.where(F.col("__unparseable") | (F.col("records_rejected") > 0))
    return bad.select("file_name", "modified_ts", "stg_file_hashkey",
                      F.when(F.col("__unparseable"), F.lit(UNPARSEABLE))
                       .otherwise(F.lit(MISSING_ROOT)).alias("reason"),
                      "records_rejected", "records_accepted", "body")


def ingest_counts(parsed: DataFrame) -> DataFrame:
    """Records seen, accepted and rejected, and versions that did not parse."""
    return parsed.agg(
        F.count("record_no").alias("records_seen"),
        F.count_if(F.col("status") == ACCEPTED).alias("records_accepted"),
        F.count_if(F.col("status") == MISSING_ROOT).alias("records_rejected"),
        F.count_if(F.col("status") == UNPARSEABLE).alias("files_unparseable"))


def latest_versions(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Records of each file name's latest version (greatest time, then content key).

    ``versions`` has every version that was read, those without a record included:
    a later version that was rejected still ends the life of an earlier one.
    """
    best = (versions.groupBy("file_name")
                    .agg(F.max(F.struct("modified_ts", "stg_file_hashkey")).alias("__b"))
                    .select(F.col("file_name").alias("stg_file_name"), F.col("__b.modified_ts").alias("stg_modified_ts"),
                            F.col("__b.stg_file_hashkey").alias("stg_file_hashkey")))
    keys = ["stg_file_name", "stg_modified_ts", "stg_file_hashkey"]
    return records.join(sized(best), keys, "left_semi")


def upsert(raw: DataFrame, records: DataFrame, versions: DataFrame) -> DataFrame:
    """Replace every raw row of a re-delivered file name by the accepted records of its latest version.

    ``versions`` are all file versions that ``records`` come from. Raw rows of
    other file names are kept as they are, repeats included, and so are those of a
    file whose latest version has no accepted record. The names of re-delivered
    files go to the raw rows, so documents are not shuffled to compare names.
    """
    latest = latest_versions(records, versions)
    names = sized(latest.select("stg_file_name").distinct())
    kept = raw.join(names, "stg_file_name", "left_anti")
    return kept.select(*RAW_COLUMNS).unionByName(latest.select(*RAW_COLUMNS))


def preview(landing: DataFrame, file_name: str) -> DataFrame:
    """Records of the latest version of one file, roots shown as compact JSON text.

    Keys keep their document order; no type or null-token handling is done.
    """
    f = landing.where(F.col("file_name") == file_name)
    best = f.agg(F.max_by(F.struct("modified_ts", "body"), F.struct("modified_ts", "body")).alias("b"))
    b = best.select(F.col("b.modified_ts").alias("modified_ts"), F.col("b.body").alias("body"))
    whole = parse_whole(F.col("body"))
    b = b.where(whole.isNotNull())
    is_array = F.try_variant_get(whole, "$", "array<variant>").isNotNull()
    recs = F.when(is_array, F.from_json("body", "array<string>")).otherwise(F.array("body"))
    r = b.select("modified_ts", F.posexplode(recs).alias("__p", "__r"))
    roots = r.select("modified_ts", "__p",
                     F.from_json("__r", "meta string, info string, innings string").alias("__j"))
    return roots.select(F.col("__j.meta").alias("meta"), F.col("__j.info").alias("info"),
                        F.col("__j.innings").alias("innings"),
                        F.lit(file_name).alias("file_name"),
                        (F.col("__p") + 1).cast("long").alias("file_row_number"), "modified_ts")


def inventory(landing: DataFrame) -> DataFrame:
    """One row per file name: latest upload time, its size and the number of uploads."""
    per_upload = landing.groupBy("file_name", "modified_ts").agg(F.max("file_size").alias("file_size"))
    return per_upload.groupBy("file_name").agg(
        F.max("modified_ts").alias("modified_ts"),
        F.max_by("file_size", "modified_ts").alias("file_size"),
        F.count(F.lit(1)).alias("uploads"))
