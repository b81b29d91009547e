"""Finding secrets in every version of every text, without scanning anything twice.

Texts are addressed by their content. A ledger remembers which content was
scanned under which version of the rules, and what was found. A run scans
only pairs of content and rule version that the ledger lacks, adds them, and
then joins the findings to every place where that content stands.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from epitally.workspace import materialize


@dataclass(frozen=True)
class SecretRule:
    """A pattern (Java syntax), and the least length of its group that counts."""

    kind: str
    pattern: str
    group: int
    least: int


#: An assignment's value is taken whole and then measured, so that a short one
#: hides nothing inside it. The runs of the other two kinds cannot hold a
#: longer one, so their length is part of the pattern.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}", 0, 24),
)
RULES_VERSION = "1"

_FINDINGS = "array<struct<begin:int,rank:int,end:int,kind:string>>"


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Begin and end of every match, from left to right and without overlaps.

    Each piece reaches from the end of one match to the end of the next, so
    lengths add up to positions.
    """
    flags, bare = ("(?i)", rule.pattern[4:]) if rule.pattern.startswith("(?i)") else ("", rule.pattern)
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s){flags}\G.*?(?:{bare})"), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.lit([]).cast(_FINDINGS).alias("found"))

    def add(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        span = F.struct(
            (end - F.length(F.regexp_extract(piece, rule.pattern, 0))).alias("begin"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        )
        long_enough = F.length(F.regexp_extract(piece, rule.pattern, rule.group)) >= rule.least
        found = F.when(long_enough, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    found = F.aggregate(pieces, start, add, lambda state: state["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.lit([]).cast(_FINDINGS))


def find_secrets(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """All findings in ``text``, by position and then in the order of ``rules``.

    Positions are in code points, the end exclusive.
    """
    return F.array_sort(F.concat(*[_spans(text, rule, i) for i, rule in enumerate(rules)]))


def scan_new(docs: DataFrame, ledger: DataFrame | None = None, version: str = RULES_VERSION) -> DataFrame:
    """Findings for the content of ``docs`` (doc_id, text) that ``ledger`` lacks under this ``version``.

    One row per distinct content: ``blob`` (SHA-256 of the text), ``version``
    and ``findings``, empty where nothing was found. Append the result to the
    ledger. A null text is an empty one.
    """
    blob = F.sha2(F.coalesce("text", F.lit("")), 256)
    one_each = docs.groupBy(blob.alias("blob")).agg(F.min("doc_id").alias("doc_id"))
    if ledger is not None:
        one_each = one_each.join(ledger.where(F.col("version") == version), "blob", "left_anti")
    unseen = docs.select("doc_id", "text").join(
        one_each.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of")) & (blob == F.col("blob"))
    )
    return (
        unseen.select("blob", F.lit(version).alias("version"), find_secrets(F.coalesce("text", F.lit(""))).alias("findings"))
        .dropDuplicates(["blob"])
    )


def secrets_by_document(docs: DataFrame, ledger: DataFrame, version: str = RULES_VERSION) -> DataFrame:
    """``doc_id``, ``blob`` and ``findings`` for every row of ``docs``, from a ledger that covers them."""
    found = ledger.where((F.col("version") == version) & (F.size("findings") > 0)).select("blob", "findings")
    blobs = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    return blobs.join(found, "blob", "left").select(
        "doc_id", "blob", F.coalesce("findings", F.lit([]).cast(_FINDINGS)).alias("findings")
    )


def scan_documents(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Scan what is new in ``docs`` and return the findings of every row; an empty table has none."""
    new = materialize(scan_new(docs, ledger), "secret-findings")
    return secrets_by_document(docs, new if ledger is None else ledger.unionByName(new))


def scan_with_ledger(docs: DataFrame, path: str, version: str = RULES_VERSION) -> DataFrame:
    """Like ``scan_documents``, with a ledger that is kept at ``path`` from run to run.

    Only content that no earlier run has scanned under this ``version`` is
    scanned; it is then added to the ledger. A run that breaks off adds nothing
    twice, as the next one scans what is missing. One run may write at a time.
    An empty table leaves the ledger as it is.
    """
    spark = docs.sparkSession
    try:
        ledger = spark.read.parquet(path)
    except AnalysisException:
        ledger = None
    new = materialize(scan_new(docs, ledger, version), "secret-findings")
    if ledger is None or not new.isEmpty():
        new.write.mode("append").parquet(path)
    return secrets_by_document(docs, spark.read.parquet(path), version)


def masked(text: Column, findings: Column) -> Column:
    """``text`` with every finding replaced by its kind in brackets.

    Findings that overlap are replaced as one.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, x: Column) -> Column:
        gap = F.substr(text, state["at"] + 1, F.greatest(x["begin"] - state["at"], F.lit(0)))
        mark = F.when(x["begin"] >= state["at"], F.concat(F.lit("["), x["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), F.concat(state["out"], gap, mark).alias("out"))

    done = F.aggregate(findings, start, add, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1)))
    return F.when(F.size(findings) == 0, text).otherwise(done)
