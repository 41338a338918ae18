"""Quality rules as a ledger: every rule is evaluated once, policies are applied to stored bits.

``measure`` reads each text once and counts what the rules need. ``ledger``
turns the counts into one integer per document, with a bit for each rule that
the document fails. Policies are versioned sets of rules, so a changed policy or
an ablation reads the small ledger and never the texts again.

Null and empty texts have counts of zero and fail ``few_words``. Documents that
repeat each give a row of their own. Columns besides the id and the text are not
read, so their names can't clash; an empty table gives an empty ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.llm import textarrays as T

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters"]
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_LETTER = np.zeros(256, bool)  # ASCII letters and the lead bytes of all other characters
_LETTER[[*range(65, 91), *range(97, 123), *range(0xC2, 0xF5)]] = True


@dataclass(frozen=True)
class Rule:
    """A document fails when ``fails`` holds; ``bit`` is the rule's place in the ledger and never reused."""

    bit: int
    name: str
    fails: str


# The rules in the order of their bits. All arithmetic is on whole numbers.
RULES = (
    Rule(0, "few_words", "n_words < 50"),
    Rule(1, "repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "10 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "n_dup_lines > 1 and 100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "short_words", "word_chars < 2 * n_words"),
    Rule(5, "long_words", "word_chars > 15 * n_words"),
    Rule(6, "few_letters", "100 * n_letters < 60 * word_chars"),
)
# A policy is the set of rules that reject a document under it.
POLICIES = {
    "v1": ("few_words", "repeated_words"),
    "v2": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "short_words", "long_words",
           "few_letters"),
}
CURRENT = "v2"


def _measure_block(b: T.Block) -> np.ndarray:
    n = len(b)
    start, end, doc = b.words()
    inside = ~T.SPACE[b.data]
    lead = (b.data & 0xC0) != 0x80
    out = np.zeros((len(MEASURES), n), np.int64)
    out[0] = np.bincount(doc, minlength=n)
    out[1] = b.per_doc(inside & lead)
    out[2] = b.per_doc(_SYMBOL[b.data])
    ls, le, ld = b.lines()
    filled = np.searchsorted(start, le) > np.searchsorted(start, ls)  # a word begins in the line
    ls, le, ld = ls[filled], le[filled], ld[filled]
    out[5] = np.bincount(ld, minlength=n)
    again = T.repeated(T.in_doc(T.span_hashes(b.data, ls, le), ld))
    out[3] = np.bincount((again >> np.uint64(T.HASH_BITS)).astype(np.int64), minlength=n)
    h, at = T.shingles(T.span_hashes(b.data, start, end), doc)
    keys = T.in_doc(h, doc[at])
    again = np.unique(T.repeated(keys))
    if len(again):
        hit = at[again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys]
        covered = np.zeros(len(start), bool)
        for i in range(3):
            covered[hit + i] = True
        out[4] = np.bincount(doc[covered], minlength=n)
    out[6] = b.per_doc(_LETTER[b.data])
    return out


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the counts in ``MEASURES`` for every document, without a shuffle."""
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches):
        for batch in batches:
            for b in T.blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(b.first, len(b)), *map(pa.array, _measure_block(b))], ["id", *MEASURES])

    kind = slim.schema["id"].dataType.simpleString()
    return (slim.mapInArrow(run, f"id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
            .withColumnRenamed("id", id_col))


def ledger(measures: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``failures``: bit i is set when the document fails the rule with bit i."""
    bits = [F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(F.lit(0)).cast("long") for r in rules]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return measures.withColumn("failures", total)


def mask(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    bit = {r.name: 1 << r.bit for r in rules}
    return sum(bit[n] for n in names)


def passes(version: str = CURRENT, failures: str = "failures") -> Column:
    """Whether a ledger row is kept under a policy."""
    return F.col(failures).bitwiseAND(F.lit(mask(POLICIES[version]))) == 0


def ablation(ledger_rows: DataFrame, policies: dict[str, tuple[str, ...]] | None = None,
             rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule does in each policy: documents that fail it, and that it alone rejects.

    Documents are first counted per distinct failure pattern, of which there are
    at most 2 ** rules, so the comparison itself is independent of the input's size.
    """
    policies = policies or POLICIES
    patterns = ledger_rows.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    cases = F.explode(F.array(*[
        F.struct(F.lit(v).alias("policy"), F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"),
                 F.lit(mask(names, rules)).cast("long").alias("mask"))
        for v, names in policies.items() for r in rules if r.name in names]))
    hit = F.col("failures").bitwiseAND(F.col("c.mask"))
    return (patterns.select("failures", "n", cases.alias("c"))
            .groupBy("c.policy", "c.rule")
            .agg(F.sum(F.when(hit.bitwiseAND(F.col("c.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(hit == F.col("c.bit"), F.col("n")).otherwise(0)).alias("rejected_alone")))
