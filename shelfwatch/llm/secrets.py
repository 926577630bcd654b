"""Secrets in texts, found once per distinct content and kept in a ledger.

Every version of a text is addressed by the SHA-256 of its content.  The ledger
has a row per content with the rules (name and version) that have seen it and
what they found.  A scan reads only contents that some current rule hasn't seen,
with just these rules, and findings reach every document through its content's
address.  All of it is column expressions, joins and aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .matches import match_spans


@dataclass(frozen=True)
class Rule:
    """A kind of secret; texts without ``keyword`` are not searched.  Raise ``version`` when the pattern changes."""

    name: str
    pattern: str
    keyword: str = ""
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", "AKIA", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?", "PRIVATE KEY"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", "eyJ"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}", "gh"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    Rule("url_password", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,200}:[^\s/:@]{1,200}@", "://"),
)
FINDINGS = "array<struct<start:int,rank:int,end:int,kind:string>>"
LEDGER = f"blob string, rules array<string>, findings {FINDINGS}"


def _gate(text: Column, rule: Rule) -> Column:
    """Whether the rule's full search is worth while."""
    if rule.keyword:
        return text.contains(rule.keyword)
    return text.rlike(rule.pattern if rule.least < 2 or rule.group else f"{rule.pattern[:-1]}{{{rule.least},}}")


def _finding(rank: int, kind: str):
    return lambda span: F.struct(
        span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), F.lit(kind).alias("kind"))


def findings(text: Column, rules: tuple[Rule, ...] = RULES, seen: Column | None = None) -> Column:
    """What ``rules`` find in ``text``, in order of start and rule; those named in ``seen`` are left out."""
    found = []
    for rank, rule in enumerate(rules):
        wanted = _gate(text, rule)
        if seen is not None:
            wanted = ~F.array_contains(seen, rule.key) & wanted
        spans = F.transform(match_spans(text, rule.pattern, rule.group, rule.least), _finding(rank, rule.name))
        found.append(F.when(wanted, spans).otherwise(F.array().cast(FINDINGS)))
    return F.array_sort(F.concat(*found))


def blob(text: Column) -> Column:
    """The address of a content; a null text is empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scan(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for the contents of ``docs`` (text) that some rule hasn't seen: blob, rules, findings.

    Copies of a content are scanned once.  Append the result to the ledger to
    make later scans skip it.
    """
    contents = docs.select(blob(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    contents = contents.groupBy("blob").agg(F.first("text").alias("text"))
    every = F.array(*[F.lit(r.key) for r in rules])
    if ledger is None:
        return contents.select("blob", every.alias("rules"), findings(F.col("text"), rules).alias("findings"))
    past = ledger.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("past"))
    unseen = contents.join(past, "blob", "left").withColumn("past", F.coalesce("past", F.array().cast("array<string>")))
    left = F.array_except(every, F.col("past"))
    return unseen.where(F.size(left) > 0).select(
        "blob", left.alias("rules"), findings(F.col("text"), rules, F.col("past")).alias("findings"))


def stored_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """The ledger kept at ``path``, or None before the first scan."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def update_ledger(docs: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger at ``path`` hasn't seen of ``docs`` (text), add that to it, and return all of it.

    Each row stands for itself, so a stopped run leaves a right ledger, and two runs at once at worst scan a content twice.
    """
    spark = docs.sparkSession
    scan(docs, stored_ledger(spark, path), rules).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def by_document(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``findings`` of every row of ``docs``, from the ledger's rows of the current rules."""
    current = F.array(*[F.lit(r.key) for r in rules])
    known = (
        ledger.where(F.arrays_overlap("rules", current) & (F.size("findings") > 0))
        .groupBy("blob")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("findings")))).alias("findings"))
    )
    return (
        docs.select("doc_id", blob(F.col("text")).alias("blob"))
        .join(known, "blob", "left")
        .select("doc_id", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))
    )


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[SECRET]") -> DataFrame:
    """The documents with every finding in ``text`` replaced by ``mark``; ``n_chars``, if there, follows.  Null texts stay null.

    Works on each row where it lies; meant for texts without copies left.
    """
    text, start = F.col("text"), F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(past: Column, found: Column) -> Column:
        between = F.substring(text, past["at"] + 1, F.greatest(found["start"] - past["at"], F.lit(0)))
        own = F.when((found["start"] >= past["at"]), F.lit(mark)).otherwise("")
        return F.struct(F.greatest(past["at"], found["end"]).alias("at"), F.concat(past["done"], between, own).alias("done"))

    def rest(past: Column) -> Column:
        return F.concat(past["done"], F.substring(text, past["at"] + 1, F.length(text)))

    found = docs.withColumn("secrets found", findings(text, rules))
    hit = F.size("secrets found") > 0
    out = {"text": F.when(hit, F.aggregate("secrets found", start, step, rest)).otherwise(text)}
    changed = found.withColumns(out)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.when(hit, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return changed.select(*[F.col(f"`{c}`") for c in docs.columns])
