"""Find credentials in texts and tell copied examples from secrets of one owner, in Spark SQL.

Base patterns find assigned values, access keys and long hex runs. A second, wider net takes
tokens with a known provider prefix. The values of all candidates are then counted over the
whole corpus: a value that many owners or repositories hold is a documentation example; one
that a single owner holds looks live.

A regular expression only tells Spark what it matched, not where. So matches are first put
between marks, the text is split at the marks, and positions follow from the lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.session import cut_lineage

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# kind -> (pattern, group that holds the value, least length of that value)
KINDS = {
    "assign": (ASSIGN, 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
    # Token prefixes of public code hosts, payment, chat and cloud services, and web tokens.
    "token": (
        r"\b(?:gh[pousr]_[A-Za-z0-9]+|github_pat_[A-Za-z0-9_]+|glpat-[A-Za-z0-9_-]+|sk_live_[A-Za-z0-9]+"
        r"|xox[abprs]-[A-Za-z0-9-]+|AIza[A-Za-z0-9_-]+|eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)",
        0,
        20,
    ),
}
BASE = ("assign", "access", "hex")
MARK, OTHER = "\x01", "\x02"


def _spans(text: Column, kind: str) -> Column:
    """Array of (start, rank, kind, end, value) of the matches of one kind, NULL without any."""
    pattern, group, least = KINDS[kind]
    # A hex run that is too short cannot hide a longer one, so short runs need no marks.
    quick = r"[0-9a-f]{32,}" if kind == "hex" else pattern
    parts = F.split(F.regexp_replace(text, quick, f"{MARK}$0{MARK}"), MARK)
    step = F.struct(F.lit(1).alias("at"), F.lit(0).alias("i"), F.array().cast(SPAN_TYPE).alias("found"))

    def walk(acc: Column, part: Column) -> Column:
        end = acc["at"] + F.char_length(part)
        value = F.regexp_extract(part, pattern, group) if group else part
        span = F.struct(
            (acc["at"] - 1).alias("start"),
            F.lit(list(KINDS).index(kind)).alias("rank"),
            F.lit(kind).alias("kind"),
            (end - 1).alias("end"),
            value.alias("value"),
        )
        keep = (acc["i"] % 2 == 1) & (F.char_length(value) >= least)
        found = F.when(keep, F.concat(acc["found"], F.array(span))).otherwise(acc["found"])
        return F.struct(end.alias("at"), (acc["i"] + 1).alias("i"), found.alias("found"))

    return F.when(F.size(parts) > 1, F.aggregate(parts, step, walk)["found"])


SPAN_TYPE = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def find_candidates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents with their candidate spans, an empty array where there are none.

    Starts and ends are code points, the end exclusive. NULL texts are empty.
    """
    body = F.translate(F.coalesce(F.col(text), F.lit("")), MARK, OTHER)
    empty = F.array().cast(SPAN_TYPE)
    found = [F.coalesce(_spans(F.col("_body"), kind), empty) for kind in KINDS]
    return docs.withColumn("_body", body).withColumn("found", F.array_sort(F.concat(*found))).drop("_body")


def ownership(candidates: DataFrame, repository: str, owner: str) -> DataFrame:
    """Distinct repositories, owners and documents that hold each candidate value's hash.

    Copies are first reduced to one row per value, repository and owner, so a value that a third
    of the corpus repeats is a few rows by the time it is counted.
    """
    held = candidates.groupBy("value_hash", repository, owner).agg(F.count(F.lit(1)).alias("n"))
    return held.groupBy("value_hash").agg(
        F.count_distinct(repository).alias("repositories"),
        F.count_distinct(owner).alias("owners"),
        F.sum("n").alias("occurrences"),
    )


def scan_secrets(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    repository: str = "source",
    owner: str = "source",
    max_owners: int = 2,
) -> DataFrame:
    """One row per document: ``found`` spans, and ``live`` for those held by at most ``max_owners``
    owners. Provider tokens that more owners hold are examples and are left out; spans of the
    base patterns always stay. A NULL owner or repository counts as none.
    """
    docs = docs.select(
        F.col(id).alias("id"), F.col(text).alias("text"), F.col(repository).alias("repo"), F.col(owner).alias("owner")
    )
    rows = cut_lineage(find_candidates(docs, "id").select("id", "repo", "owner", "found"))
    spans = rows.where(F.size("found") > 0).select("id", "repo", "owner", F.inline("found"))
    spans = spans.withColumn("value_hash", F.xxhash64("value"))
    judged = spans.join(ownership(spans, "repo", "owner"), "value_hash").withColumn(
        "live", F.col("owners") <= max_owners
    )
    kept = judged.where(F.col("kind").isin(*BASE) | F.col("live"))
    fields = ["start", "rank", "kind", "end", "live", "owners", "repositories"]
    per_doc = kept.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("spans"))
    bare = rows.where(F.size("found") == 0).select("id", F.array().cast(per_doc.schema["spans"].dataType).alias("spans"))
    dropped = rows.where(F.size("found") > 0).select("id").distinct().join(per_doc, "id", "left")
    empty = F.array().cast(per_doc.schema["spans"].dataType)
    return bare.unionByName(dropped.select("id", F.coalesce("spans", empty).alias("spans"))).withColumnRenamed("id", id)


def joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts per base kind, a digest of the base spans, all spans, and
    how many of them only one or two sources hold."""
    found = scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(F.encode(joined(base), "UTF-8"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("bigint").alias("n_live"),
    )
