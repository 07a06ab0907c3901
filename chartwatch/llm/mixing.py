"""Mixes a corpus to target weights of domains that are known for some documents only.

A naive Bayes classifier learns from a table of labelled documents how each domain's texts
look, and gives every document a probability for each domain. Projected gradient steps then
fit a rate for each document by least squares, never below zero and as close to one as can be,
so that the expected tokens of the domains match the targets. A rate is how often the document should be seen.

The classifier reads a few binned measures of a text. Documents that agree in all of them have
equal probabilities and so equal rates, so the steps run over one row for each combination.
Everything is a DataFrame expression; the driver sees sums for each domain or measure only.
"""

from __future__ import annotations

import logging
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwatch.llm.storage import written

#: Gradient steps at most, and the error of every domain, relative to its size, at which they stop.
STEPS, TOLERANCE = 60, 0.002
#: What counts as a token where no exact counts are given: up to four characters of a word in ASCII, and every other character.
TOKEN = r"[!-~]{1,4}|[^\s!-~]"

MEASURES = ("distinct_words", "symbols", "word_length")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `_tokens`, the estimated number of tokens, `_words`, and binned measures of a text's style, each a small whole number.

    A null or empty text has bins of its own.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # a cut at one fixed character is several times cheaper than one at a pattern
    spaced = reduce(lambda rest, space: F.replace(rest, F.lit(space), F.lit(" ")), "\t\n\v\f\r", body)
    rows = docs.withColumn("_list", F.array_remove(F.split(spaced, " "), ""))
    # every size is a column of its own, so that no text is cut up twice
    rows = rows.withColumns({
        "_words": F.size("_list"), "_distinct": F.size(F.array_distinct("_list")), "_length": F.length(body),
        "_tokens": F.regexp_count(body, F.lit(TOKEN)).cast("bigint"), "_odd": F.length(F.regexp_replace(body, r"[\p{L}\p{N}\s.,;:!?'()-]+", "")),
    }).drop("_list")
    share = lambda part, whole, bins: F.when(F.col(whole) > 0, F.least(F.floor(F.col(part) * bins / F.col(whole)), F.lit(bins - 1))).otherwise(-1).cast("int")
    rows = rows.withColumns({
        "_distinct_words": share("_distinct", "_words", 12), "_symbols": share("_odd", "_length", 40),
        "_word_length": F.when(F.col("_words") > 0, F.least(F.floor(F.col("_length") / F.col("_words")), F.lit(15))).otherwise(-1).cast("int"),
    })
    return rows.drop("_distinct", "_length", "_odd")


def domain_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float], key: str = "doc_id", text: str = "text", keep_text: bool = True, tokens: str | None = None) -> DataFrame:
    """Add each document's domain probabilities, its size in tokens and its rate.

    `labels` has the columns `key` and `domain` for some of the documents; rows with a null key, a null domain or
    one without a target are left out. `targets` are the domains' weights. The total is as large as it can be without
    repeating a domain's documents on average. `tokens` names a column with the documents' token counts, where they are
    known (null: 0); without it they are estimated from the text. Adds `membership` (a probability for each domain, in
    the order of `targets`), `n_tokens` and `rate`, in place of columns of these names. Without any labelled documents all
    domains are equally likely for every document. Targets that the last step misses are reported in the log. With `keep_text=False` the text is dropped, and the work is less.
    """
    domains, total = [*targets], sum(targets.values())
    names = [f"_{m}" for m in MEASURES]
    added = ["membership", "n_tokens", "rate"]
    kept = [c for c in docs.columns if c not in added and (keep_text or c != text)]
    rows = docs.withColumn("_known", F.coalesce(F.col(tokens), F.lit(0)).cast("bigint")) if tokens else docs
    size = F.col("_known" if tokens else "_tokens").alias("_size")
    rows = written(measured(rows.drop(*added), text).select(*kept, size, *names), "measured-documents")
    # the measures of labelled documents are joined, not their texts
    known = labels.where(F.col("domain").isin(domains)).select(F.col(key), F.col("domain").alias("_domain"))
    binned = rows.select(key, F.array(*names).alias("bins")).join(known, key).select(F.col("_domain").alias("domain"), "bins")
    counts = binned.select("domain", F.posexplode("bins").alias("measure", "bin")).groupBy("domain", "measure", "bin").count().collect()
    seen = {(r["domain"], r["measure"], r["bin"]): r["count"] for r in counts}
    texts = {d: sum(n for (domain, measure, _), n in seen.items() if domain == d and measure == 0) for d in domains}
    bins = sorted({(measure, b) for _, measure, b in seen})
    # log probability of a bin in each domain, less that of a bin no text was in
    weight = {d: {(m, b): math.log((seen.get((d, m, b), 0) + 0.5) / 0.5) for m, b in bins} for d in domains}
    prior = {d: math.log(texts[d] + 1) - len(names) * math.log(texts[d] + 10) for d in domains}

    def membership(own: list[Column]) -> Column:
        def score(d: str) -> Column:
            found = F.lit(prior[d])
            for m, column in enumerate(own):
                table = [x for (measure, b), w in weight[d].items() if measure == m for x in (F.lit(b), F.lit(w))]
                found = found + (F.coalesce(F.try_element_at(F.create_map(*table), column), F.lit(0.0)) if table else F.lit(0.0))
            return found

        scores = F.array(F.array(*(score(d) for d in domains)))
        share = lambda all_, s: F.lit(1.0) / F.aggregate(all_, F.lit(0.0), lambda total, other: total + F.exp(other - s))
        return F.transform(scores, lambda all_: F.transform(all_, lambda s: share(all_, s)))[0]

    cells = rows.groupBy(*names).agg(F.sum("_size").alias("tokens"))
    cells = written(cells.withColumn("membership", membership([F.col(n) for n in names])), "mixing-cells")

    def totals(rate: Column) -> list[float]:
        row = cells.agg(*(F.coalesce(F.sum(F.col("tokens") * rate * F.col("membership")[k]), F.lit(0.0)) for k in range(len(domains)))).first()
        return [float(x) for x in row]

    have = totals(F.lit(1.0))
    budget = min((h * total / targets[d] for h, d in zip(have, domains) if targets[d] > 0), default=0)
    goal = [budget * targets[d] / total for d in domains]
    scale = sum(have) or 1.0
    slope = [0.0] * len(domains)

    def rate(member: Column) -> Column:
        """Where the steps so far lead from one, projected to zero or more."""
        return F.greatest(F.lit(0.0), sum((F.lit(-s) * member[k] for k, s in enumerate(slope)), F.lit(1.0)))

    for _ in range(STEPS):
        got = totals(rate(F.col("membership")))
        # errors count relative to what the domain has or wants, so small domains settle as fast as large ones
        errors = [(g - t) / max(t, h, 1e-9 * scale) for g, t, h in zip(got, goal, have)]
        if max(map(abs, errors), default=0) <= TOLERANCE:
            break
        slope = [s + e for s, e in zip(slope, errors)]
    else:
        logging.getLogger("chartwatch").warning("mixing stopped after %d steps with relative errors %s of the domains %s", STEPS, errors, domains)
    rows = rows.withColumn("membership", membership([F.col(n) for n in names]))
    return rows.select(*kept, "membership", F.col("_size").alias("n_tokens"), rate(F.col("membership")).alias("rate"))


def sample(rated: DataFrame, key: str = "doc_id", repeat: bool = True) -> DataFrame:
    """Each document as often as its rate says: the whole part always, the rest by a hash of its key.

    With `repeat=False` a document appears once at most. The same input gives the same sample.
    """
    chance = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("mixing")), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor(F.col("rate") + chance).cast("int")
    if not repeat:
        return rated.where(copies > 0)
    return rated.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).drop("_copy")
