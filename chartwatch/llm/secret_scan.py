"""Finds credentials in every version of every document, scanning each distinct text once per rule.

Texts are addressed by their content. A ledger holds, for each text and version of a rule, the
places where the rule matched, also when there are none. A run scans only the pairs that the
ledger lacks, adds them, and joins the findings back to all paths that ever held the text.
All matching is done by Spark's own regular expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.llm.storage import written


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose group `group` is shorter than `least` characters are dropped.

    `hint` is a pattern that every text with a finding also matches; others are not cut up. A
    change to a rule needs a new version, which makes the next run scan all texts for it again.
    """

    kind: str
    pattern: str
    hint: str
    group: int = 0
    least: int = 0
    version: int = 1


_ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]"""
RULES = (
    Rule("assign", _ASSIGN + "+)", hint=_ASSIGN + "{12})", group=2, least=12),
    Rule("access", "AKIA[A-Z0-9]{14,}", hint="AKIA[A-Z0-9]{14}"),
    Rule("hex", "[0-9a-f]{16,}", hint="[0-9a-f]{16}"),
)
SPANS = "array<struct<start:int,end:int>>"


def spans_of(text: Column, rule: Rule) -> Column:
    """Where a rule matches: leftmost matches that do not overlap, in code points, end exclusive.

    Matches alternate with the text between them, so their lengths add up to the places.
    """
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    sizes, tested = (F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(g)), F.length) for g in (0, rule.group))
    parts = F.arrays_zip(gaps.alias("gap"), sizes.alias("size"), tested.alias("tested"))
    none = F.array().cast(SPANS)

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + F.coalesce(part["size"], F.lit(0))
        found = F.when(part["tested"] >= max(1, rule.least), F.array(F.struct(begin.alias("start"), end.alias("end")))).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["found"], found).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step)["found"]
    return F.when(text.rlike(rule.hint), found).otherwise(none)


class Ledger:
    """What has been scanned: a row per text and rule version, with the spans found, at the shared folder `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        spark.createDataFrame([], f"blob BINARY, kind STRING, version INT, spans {SPANS}").write.mode("append").parquet(path)

    def rows(self) -> DataFrame:
        return self.spark.read.schema(f"blob BINARY, kind STRING, version INT, spans {SPANS}").parquet(self.path)

    def scan(self, versions: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
        """Findings of every row: its key as `doc_id`, and `findings`, ordered by start and then by rule.

        `versions` has a row for each version of each path. Equal texts are scanned once, and not
        at all for rule versions that an earlier run applied to them. A null text counts as
        empty; null and repeated keys keep their rows.
        """
        body = F.coalesce(F.col(text), F.lit(""))
        blob = F.unhex(F.sha2(body, 256)).alias("blob")
        rows = written(versions.select(F.col(key).alias("doc_id"), blob), "blobs")
        wanted = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules))
        known = self.rows().groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("known"))
        unseen = rows.select("blob").distinct().join(known, "blob", "left")
        unseen = unseen.select("blob", F.array_except(wanted, F.coalesce("known", F.array().cast("array<struct<kind:string,version:int>>"))).alias("missing"))
        texts = versions.select(blob, body.alias("text")).groupBy("blob").agg(F.any_value("text").alias("text"))
        texts = texts.join(unseen.where(F.size("missing") > 0), "blob")
        scans = F.array(*(
            F.when(F.array_contains("missing", wanted[k]), F.struct(wanted[k]["kind"].alias("kind"), wanted[k]["version"].alias("version"), spans_of(F.col("text"), r).alias("spans")))
            for k, r in enumerate(rules)
        ))
        texts.select("blob", F.explode(F.filter(scans, lambda x: x.isNotNull())).alias("scan")).select("blob", "scan.*").write.mode("append").parquet(self.path)

        order = F.coalesce(*(F.when((F.col("kind") == r.kind) & (F.col("version") == r.version), k) for k, r in enumerate(rules)))
        found = self.rows().withColumn("rule", order).where(F.col("rule").isNotNull() & (F.size("spans") > 0))
        found = found.select("blob", "rule", "kind", F.explode("spans").alias("span"))
        found = found.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("span.start", "rule", "kind", "span.end"))).alias("findings"))
        empty = F.array().cast("array<struct<start:int,rule:int,kind:string,end:int>>")
        return rows.join(found, "blob", "left").select("doc_id", F.coalesce("findings", empty).alias("findings"))
