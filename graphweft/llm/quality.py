"""Rule-based quality filtering, backed by a table of text metrics and failure bitmasks.

Texts are read once, to build the metrics table. Policies and ablations are then evaluated on the bitmask,
so trying a new policy costs a scan of one small column. Everything is built-in Spark SQL, and building
the metrics table requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from graphweft.functions.sql_text import quoted
from graphweft.llm.words import WHITESPACE_CHARS, split_words
from graphweft.plans.frames import aggregate
from graphweft.plans.scratch import materialize
from graphweft.sources.stored import StoredTable

# Maps each rule name to its failure condition. A rule's position is its bit index in
# persisted metrics tables, so new rules must be appended at the end.
RULES = {
    "too_short": "n_words < 50",
    "mostly_repeated": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "mostly_duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "some_duplicate_lines": "100 * n_dup_lines > 20 * n_lines",
    "few_sentence_ends": "100 * n_sentence_lines < 50 * n_lines",
    "too_long": "n_words > 100000",
}


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps a text that fails no `required` rule and at most `tolerance` of the `advisory` ones."""

    version: str
    required: tuple[str, ...]
    advisory: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, bits_expr: str = "failure_bits") -> str:
        """Return a SQL predicate that is true when the failure bitmask `bits_expr` passes this policy."""
        advisory_failures = (
            f"bit_count(({bits_expr}) & {build_rule_mask(self.advisory)})"
        )
        return f"(({bits_expr}) & {build_rule_mask(self.required)} = 0 AND {advisory_failures} <= {self.tolerance})"


_BASE_RULES = ("too_short", "mostly_repeated")
_JUNK_RULES = (
    "odd_word_length",
    "many_symbols",
    "mostly_duplicate_lines",
    "mostly_capitals",
    "few_letters",
)
_STYLE_RULES = ("some_duplicate_lines", "few_sentence_ends", "too_long")

BASE_POLICY = QualityPolicy("v1", _BASE_RULES)
STANDARD_POLICY = QualityPolicy(
    "v2", _BASE_RULES + _JUNK_RULES, advisory=_STYLE_RULES, tolerance=1
)
STRICT_POLICY = QualityPolicy("v3", _BASE_RULES + _JUNK_RULES + _STYLE_RULES)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def build_rule_mask(rules: Sequence[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(rules))


def build_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Compute text metrics, evaluate every rule, and persist the result to `path` or a scratch table.

    There is one row per input row, with doc_id, `failure_bits` and these counts, all 0 for a null or
    empty text:

    * `n_words`, and `word_chars`, their total length in code points;
    * `n_symbols` (characters of `#*$%&|<>`), `n_letters` and `n_capitals`;
    * `n_lines`, the non-blank lines, of which `n_dup_lines` duplicate an earlier one and
      `n_sentence_lines` end in terminal punctuation;
    * `n_repeat_words`, the words covered by any word trigram that occurs more than once in the text.

    Texts are never truncated, so each must fit in a task's memory.
    """
    bits_expr = " + ".join(
        f"if({condition}, {build_rule_mask([name])}L, 0L)"
        for name, condition in RULES.items()
    )
    metrics = _compute_text_metrics(docs).withColumn("failure_bits", F.expr(bits_expr))
    return StoredTable.save(metrics, path) if path else materialize(metrics)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the `policy` version and a boolean `kept` column to the metrics table."""
    return metrics.withColumns(
        {"policy": lit(policy.version), "kept": F.expr(policy.keeps())}
    )


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count the documents and words recovered by disabling only that rule.

    Returns (policy, rule, n_failing, n_kept, n_regained, words_regained). Documents are pre-aggregated
    by failure bitmask, so the rest of the work doesn't grow with the corpus.
    """
    bitmask_counts = aggregate(
        metrics, ["failure_bits"], "count(*) AS n_docs", "sum(n_words) AS n_words"
    )
    ablation_exprs = (
        f"struct({quoted(policy.version)} AS policy, {quoted(rule)} AS rule, "
        f"failure_bits & {build_rule_mask([rule])} != 0 AS fails, {policy.keeps()} AS kept, "
        f"{policy.keeps(f'failure_bits & ~{build_rule_mask([rule])}L')} AS kept_without)"
        for policy in policies
        for rule in RULES
    )
    return aggregate(
        bitmask_counts.selectExpr(
            "n_docs", "n_words", f"inline(array({', '.join(ablation_exprs)}))"
        ),
        ["policy", "rule"],
        "sum(if(fails, n_docs, 0)) AS n_failing",
        "sum(if(kept, n_docs, 0)) AS n_kept",
        "sum(if(kept_without AND NOT kept, n_docs, 0)) AS n_regained",
        "sum(if(kept_without AND NOT kept, n_words, 0)) AS words_regained",
    )


def _compute_text_metrics(docs: DataFrame) -> DataFrame:
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "word_chars",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_letters": rf"word_chars - regexp_count(text, r'[^{WHITESPACE_CHARS}\p{{L}}\p{{M}}]')",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_sentence_lines": rf"""regexp_count(text, r'(?md)[.!?…。]["”»)]?[\x20\x09\x0D]*+$')""",
        "n_repeat_words": f"if(size(words) < 4, 0, {_count_repeated_words('words')})",
    }
    metrics_struct = f"struct({', '.join(f'CAST({expr} AS BIGINT) AS {name}' for name, expr in metric_exprs.items())})"
    metrics_struct = _let("word_chars", "length(concat_ws('', words))", metrics_struct)
    metrics_struct = _let(
        "lines",
        rf"filter(split(text, '\n'), line -> line RLIKE r'[^{WHITESPACE_CHARS}]')",
        metrics_struct,
    )
    metrics_struct = _let("words", split_words("text"), metrics_struct)
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    return texts.selectExpr("doc_id", f"inline(array({metrics_struct}))")


def _count_repeated_words(words: str) -> str:
    """Return SQL that counts the words covered by repeated trigrams, by sorting within the row.

    Trigrams are first sorted as integers that pack a hash and a position. Only those with the same
    hash as a neighbour are then built as strings and compared.
    """
    trigram = ", ".join(f"{words}[i + {offset}]" for offset in range(3))
    keys = f"sort_array(transform(sequence(0, size({words}) - 3), i -> shiftleft(xxhash64({trigram}), 32) + i))"
    candidates = f"transform({_filter_duplicate_items(keys, 'shiftright({}, 32)')}, key -> int(key & 2147483647))"
    phrases = f"sort_array(transform({candidates}, i -> struct(concat_ws(' ', {trigram}) AS phrase, i AS at)))"
    covered = f"transform({_filter_duplicate_items(phrases, '{}.phrase')}, twin -> sequence(twin.at, twin.at + 2))"
    return f"size(array_distinct(flatten({covered})))"


def _filter_duplicate_items(sorted_array: str, key_template: str) -> str:
    """Return SQL for the items of a sorted array whose key, given as a format string, equals a neighbour's."""
    item_key, prev_key, next_key = (
        key_template.format(item)
        for item in ("item", "get(items, j - 1)", "get(items, j + 1)")
    )
    return _let(
        "items",
        sorted_array,
        f"filter(items, (item, j) -> {item_key} IN ({prev_key}, {next_key}))",
    )


def _let(name: str, value: str, body: str) -> str:
    """Bind a value once. A plain alias may be inlined into a lambda and then recomputed per element."""
    return f"transform(array({value}), {name} -> {body})[0]"
