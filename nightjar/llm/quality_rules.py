"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per failed
rule, so a policy is only a bit mask: a new policy version, or the question of what a rule removes on
its own, is answered from the ledger without reading a text again.

Words are runs of characters other than space and the control characters 9 to 13. Nothing leaves
the row: repeated word windows are found by sorting the window hashes of a document inside its row,
and only for documents in which some window hash occurs twice.

Defined cases: a NULL or blank text has no words, all measurements 0, and fails ``too_few_words``.
NULL ids and repeated rows are judged like any other row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.llm.expressions import computed_here

BLANK = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Rule name to the SQL condition under which a document fails it. The position is the rule's bit.
RULES: tuple[tuple[str, str], ...] = (
    ("too_few_words", "n_words < 10"),
    ("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "n_lines >= 4 and 10 * n_dup_lines > 3 * n_lines"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 20 * n_words"),
    ("few_letters", "2 * n_letters < word_chars"),
)

# Policy version to the rules it applies.
POLICIES: Mapping[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": tuple(name for name, _ in RULES),
}


def _count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are in ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def measure(docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` and the measurements that the rules read, one row per input row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept")
    split = docs.select(
        kept, F.length(text).alias("length"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]"))).alias("lines"),
        # Blanks and symbols are counted in the little that is left without the letters.
        F.regexp_replace(text, r"\p{L}+", "").alias("other"))
    split = split.select(
        "kept", "words", "lines", (F.col("length") - _count_of(F.col("other"), BLANK)).alias("word_chars"),
        _count_of(F.col("other"), SYMBOLS).alias("n_symbols"), (F.col("length") - F.length("other")).alias("n_letters"))
    # Each step reads the arrays of the one before by position, so it must be a stored column there.
    hashed = split.select(
        "kept", "word_chars", "n_symbols", "n_letters", F.size("words").alias("n_words"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = hashed.withColumn("windows", F.slice(
        F.transform("hashes", lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, WINDOW)])),
        F.lit(1), F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)))).drop("hashes")
    in_order = windows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))).drop("windows")
    found = in_order.withColumn("starts", F.sort_array(F.transform(
        F.filter("ordered", lambda x, i: (
            x["hash"].eqNullSafe(F.get("ordered", i - 1)["hash"]) | x["hash"].eqNullSafe(F.get("ordered", i + 1)["hash"]))),
        lambda x: x["at"]))).drop("ordered")
    # A window adds the words up to the next repeated window, or all of its own.
    covered = F.aggregate(
        F.transform("starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_letters"]
    return found.select(*[F.col(f"kept.`{c}`").alias(c) for c in keep], *[F.col(c).cast("long").alias(c) for c in counts],
                        computed_here(F.coalesce(covered, F.lit(0)).cast("long")).alias("n_repeat_words"))


def build_ledger(measured: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add ``failed_bits``: bit ``i`` is set where the document fails rule ``i``."""
    bits = F.lit(0).cast("long")
    for i, (_, condition) in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failed_bits", bits)


def policy_mask(names: Sequence[str], rules: Sequence[tuple[str, str]] = RULES) -> int:
    position = {name: i for i, (name, _) in enumerate(rules)}
    return sum(1 << position[name] for name in names)


def fails(policy: Sequence[str], rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """True where the ledger row breaks a rule of ``policy``."""
    return F.col("failed_bits").bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long")) != 0


def ablation(ledger: DataFrame, policy: Sequence[str], rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and documents that only this rule removes.

    ``kept_without`` is how many documents the policy would keep if it dropped the rule.
    """
    mask = policy_mask(policy, rules)
    patterns = (ledger.select(F.col("failed_bits").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
                .groupBy("bits").agg(F.count(F.lit(1)).alias("docs")))
    one_rule = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(policy_mask([name], rules)).cast("long").alias("bit")) for name in policy]))
    failed = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    alone = F.col("bits") == F.col("r.bit")
    return (patterns.select("bits", "docs", one_rule.alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(failed, F.col("docs")).otherwise(0)).alias("failed"),
                 F.sum(F.when(alone, F.col("docs")).otherwise(0)).alias("failed_only_this"),
                 F.sum(F.when(alone | (F.col("bits") == 0), F.col("docs")).otherwise(0)).alias("kept_without")))
