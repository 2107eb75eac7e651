"""Basic graph pattern matching: one filtered scan per triple pattern, joined on shared variables.

The plan avoids intermediate rows that a later join would drop. The join order is chosen from pattern
statistics, each pattern is first reduced by semi joins with later ones, and when several patterns close a
cycle, each row is extended using the pattern with the fewest matches for that row.
"""

import math
from collections.abc import Sequence, Set
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from graphweft.functions.sql_text import quoted
from graphweft.plans.frames import aggregate, skew_join, union_all
from graphweft.plans.scratch import materialize


@dataclass(frozen=True)
class Literal:
    """A literal in the object position of a pattern."""

    text: str
    lang: str | None = None
    datatype: str | None = None


Pattern = tuple[str, str, str | Literal]


@dataclass(frozen=True)
class _PatternScan:
    """A compiled triple pattern: a SQL filter `condition` and the SQL expression for each column it binds."""

    condition: str
    bindings: dict[str, str]

    def matches(self, triples: DataFrame) -> DataFrame:
        columns = (f"{expr} AS {name}" for name, expr in self.bindings.items())
        return triples.where(self.condition).selectExpr(*columns).distinct()

    def statistics(self) -> str:
        """Build a SQL array aggregate: the match count, then each column's approximate distinct count."""
        exprs = self.bindings.values()
        distinct_counts = (
            f"approx_count_distinct(if({self.condition}, {expr}, NULL), 0.2)"
            for expr in exprs
        )
        return f"array(count_if({self.condition}), {', '.join(distinct_counts)})"


def match_patterns(
    triples: DataFrame,
    patterns: Sequence[Pattern],
    select: Sequence[str] | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Return one row per variable binding for which every pattern matches an asserted triple.

    A term that starts with `?` is a variable; any other string is an IRI or a blank node label.
    `select` lists the variables to project, without the question mark. Patterns that aren't connected
    by shared variables would require a cross join and raise a ValueError.
    """
    variables = list(
        dict.fromkeys(name for pattern in patterns for name in _variable_names(pattern))
    )
    select = variables if select is None else list(select)
    if unknown := set(select) - set(variables):
        raise ValueError(f"No pattern has the variables {sorted(unknown)}.")
    if not patterns or not all(map(_variable_names, patterns)):
        raise ValueError(
            "Give at least one pattern, and at least one variable in each."
        )
    # Variable names are case-sensitive and free-form, so the plan uses numbered columns.
    columns = {name: f"v{i}" for i, name in enumerate(variables)}
    node_variables = {
        name for pattern in patterns for name in _variable_names(pattern[:2])
    }

    scans = _plan_join_order(
        triples, [_scan(pattern, columns, node_variables) for pattern in patterns]
    )
    solutions, *pending = _semi_join_reduce([scan.matches(triples) for scan in scans])
    while pending:
        bound = set(solutions.columns)
        new_columns = set(pending[0].columns) - bound
        join_mask = [
            set(df.columns) - bound == new_columns and not bound.isdisjoint(df.columns)
            for df in pending
        ]
        solutions = _extend_solutions(
            solutions, [df for df, selected in zip(pending, join_mask) if selected]
        )
        pending = [df for df, selected in zip(pending, join_mask) if not selected]

    if distinct:
        output_columns = {columns[name] for name in select}
        dedup_columns = [
            column
            for column in solutions.columns
            if column.removesuffix("_tag") in output_columns
        ]
        solutions = solutions.select(*dedup_columns).distinct()
    return solutions.select(*(col(columns[name]).alias(name) for name in select))


def _variable_names(terms: Sequence[str | Literal]) -> list[str]:
    return [
        term[1:] for term in terms if isinstance(term, str) and term.startswith("?")
    ]


def _plan_join_order(
    triples: DataFrame, scans: list[_PatternScan]
) -> list[_PatternScan]:
    """Order scans greedily: the most selective first, then the connected one with the lowest estimated fan-out."""
    if len(scans) == 1:
        return scans
    matching_triples = triples.where(
        " OR ".join(f"({scan.condition})" for scan in scans)
    )
    pending = list(
        zip(
            scans,
            matching_triples.selectExpr(*(scan.statistics() for scan in scans)).first(),
        )
    )

    def estimate_fan_out(
        scan: _PatternScan, statistics: list[int], bound: Set[str]
    ) -> float:
        n_matches, *distinct_counts = statistics
        return n_matches / math.prod(
            max(n, 1)
            for name, n in zip(scan.bindings, distinct_counts)
            if name in bound
        )

    ordered: list[_PatternScan] = []
    while pending:
        bound = {name for scan in ordered for name in scan.bindings}
        connected = [
            entry for entry in pending if not bound or bound & entry[0].bindings.keys()
        ]
        if not connected:
            raise ValueError("Some of the patterns share no variable with the others.")
        pending.remove(
            cheapest := min(
                connected, key=lambda entry: estimate_fan_out(*entry, bound)
            )
        )
        ordered.append(cheapest[0])
    return ordered


def _semi_join_reduce(tables: list[DataFrame]) -> list[DataFrame]:
    """In reverse join order, use each table to filter the earlier table it shares the most columns with.

    A table that adds no columns to that parent is fully applied by the semi join and is dropped.
    """
    retained: list[DataFrame] = []
    while len(tables) > 1:
        child = tables.pop()
        parent_index = max(
            range(len(tables)), key=lambda i: len(_common_columns(tables[i], child))
        )
        adds_columns = not set(child.columns) <= set(tables[parent_index].columns)
        if adds_columns:
            retained.insert(0, child)
        if len(tables) > 1 or not adds_columns:
            tables[parent_index] = _semi_join(tables[parent_index], child)
    return tables + retained


def _extend_solutions(solutions: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Join `solutions` with tables that all bind the same new columns.

    For each solution, the table with the fewest matches proposes candidate values and the others filter them by
    semi join, so high-degree nodes are only probed, not expanded. See Ammar, McSherry, Salihoglu and Joglekar,
    "Distributed evaluation of subgraph queries using worst-case optimal low-memory dataflows" (VLDB 2018).
    """
    if len(tables) == 1:
        return skew_join(solutions, tables[0], _common_columns(solutions, tables[0]))
    with_counts = solutions
    count_columns = [f"n_offers_{i}" for i in range(len(tables))]
    for table, name in zip(tables, count_columns):
        join_keys = _common_columns(solutions, table)
        with_counts = skew_join(
            with_counts, aggregate(table, join_keys, f"count(*) AS {name}"), join_keys
        )
    argmin = f"array_position(array({', '.join(count_columns)}), least({', '.join(count_columns)})) - 1 AS proposer"
    assigned = materialize(with_counts.selectExpr(*solutions.columns, argmin))

    branches = []
    for i, proposer in enumerate(tables):
        subset = assigned.where(f"proposer = {i}").drop("proposer")
        extended = skew_join(subset, proposer, _common_columns(subset, proposer))
        for other in tables[:i] + tables[i + 1 :]:
            extended = _semi_join(extended, other)
        branches.append(extended)
    return union_all(*branches)


def _common_columns(left: DataFrame, right: DataFrame) -> list[str]:
    return [name for name in right.columns if name in left.columns]


def _semi_join(left: DataFrame, right: DataFrame) -> DataFrame:
    join_keys = _common_columns(left, right)
    return skew_join(left, right.select(*join_keys).distinct(), join_keys, "left_semi")


def _scan(
    pattern: Pattern, columns: dict[str, str], node_variables: set[str]
) -> _PatternScan:
    """Compile a triple pattern into a filter condition and column bindings.

    A variable that may bind to a literal gets an extra tag column, which distinguishes the literal
    from nodes and other literals with the same text.
    """
    conditions, bindings = [], {}
    for position, term in zip("spo", pattern):
        if isinstance(term, Literal):
            tags = {"lang": term.lang, "datatype": term.datatype}
            conditions.append(f"o = {quoted(term.text)} AND o_kind = 'literal'")
            conditions += [
                f"{tag} <=> {quoted(text) if text else 'NULL'}"
                for tag, text in tags.items()
            ]
            continue
        if not term.startswith("?"):
            conditions.append(f"{position} = {quoted(term)}")
        elif (
            first_position := bindings.setdefault(columns[term[1:]], position)
        ) != position:
            conditions.append(f"{position} = {first_position}")
        if position == "o" and term.startswith("?") and term[1:] not in node_variables:
            tag = "concat_ws('', o_kind, '@' || lang, '^^' || datatype)"
            bindings[f"{columns[term[1:]]}_tag"] = tag
        elif position == "o":
            conditions.append("o_kind != 'literal'")
    return _PatternScan(" AND ".join(conditions) or "true", bindings)
