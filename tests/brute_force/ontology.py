"""Brute-force reference reasoner that applies the ontology rules to every node until a fixed point."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from functools import cache, cached_property
from itertools import combinations

from graphweft import vocabulary as v
from graphweft.vocabulary import MENU, OWL


def is_iri(node: object) -> bool:
    return isinstance(node, str) and not node.startswith("_:")


def find_reachable(start: object, get_neighbors: Callable[[object], Iterable]) -> set:
    visited, stack = {start}, [start]
    while stack:
        unvisited = set(get_neighbors(stack.pop())) - visited
        visited |= unvisited
        stack += unvisited
    return visited


class Graph:
    """An in-memory RDF graph. Nodes are strings, and literals are (text, lang, datatype) tuples."""

    def __init__(self, rows: Iterable[tuple]):
        self.rows = list(rows)
        self.index = defaultdict(lambda: defaultdict(set))
        for s, p, o, kind, lang, datatype in self.rows:
            self.index[p][s].add((o, lang, datatype) if kind == "literal" else o)
        self.nodes = {row[0] for row in self.rows} | {
            r[2] for r in self.rows if r[3] != "literal"
        }
        self.iris = set(filter(is_iri, self.nodes))
        self.declared = set(filter(is_iri, self.typed(v.CLASS)))

    def values(self, s: object, p: str) -> set:
        return self.index[p].get(s, set())

    def links(self, s: object, p: str) -> set:
        return {o for o in self.values(s, p) if isinstance(o, str)}

    def typed(self, rdf_type: str) -> set:
        return {s for s, types in self.index[v.TYPE].items() if rdf_type in types}

    def lists(self, node: object, predicate: str) -> list[list]:
        rdf_lists = []
        for cell in self.links(node, OWL(predicate)):
            members, seen = [], set()
            while (
                cell not in seen
                and len(self.values(cell, v.FIRST))
                == len(self.values(cell, v.REST))
                == 1
            ):
                seen.add(cell)
                members += self.values(cell, v.FIRST)
                (cell,) = self.values(cell, v.REST)
            if cell == v.NIL and members:
                rdf_lists.append(members)
        return rdf_lists

    def restrictions(self, node: object, predicate: str) -> set[tuple]:
        fillers = self.values(node, OWL(predicate))
        return {
            (prop, filler)
            for prop in self.links(node, v.ON_PROPERTY)
            for filler in fillers
        }

    def parents_of(self, prop: str) -> set:
        return find_reachable(prop, lambda p: self.links(p, v.SUBPROPERTY_OF))

    @cached_property
    def under(self) -> dict[str, set]:
        return {
            c: find_reachable(c, lambda x: filter(is_iri, self.links(x, v.SUBCLASS_OF)))
            for c in self.iris
        }

    def states(self, cls: str, predicate: str) -> set[tuple]:
        nodes = self.links(cls, v.SUBCLASS_OF)
        return {pair for node in nodes for pair in self.restrictions(node, predicate)}

    def has(self, cls: str, predicate: str) -> set[tuple]:
        return {
            pair
            for parent in self.under[cls]
            for pair in self.states(parent, predicate)
        }

    @cached_property
    def below(self) -> dict[object, set]:
        subsumers = defaultdict(set, {node: {node} for node in self.nodes})
        intersections, unions = (
            [
                (node, members)
                for node in self.nodes
                for members in self.lists(node, predicate)
            ]
            for predicate in ("intersectionOf", "unionOf")
        )
        kinds = ("someValuesFrom", "allValuesFrom", "hasValue")
        restrictions = [
            (n, k, *pair)
            for n in self.nodes
            for k in kinds
            for pair in self.restrictions(n, k)
        ]
        nodes_by_restriction = defaultdict(set)
        functional = self.typed(v.FUNCTIONAL)
        for node, *restriction in restrictions:
            nodes_by_restriction[tuple(restriction)].add(node)
        for node in self.nodes:
            subsumers[node] |= self.links(node, v.SUBCLASS_OF) | self.links(
                node, v.EQUIVALENT_CLASS
            )
            for other in self.links(node, v.EQUIVALENT_CLASS):
                subsumers[other].add(node)

        size = None
        while size != (size := sum(map(len, subsumers.values()))):
            for node, members in intersections:
                subsumers[node] |= self.nodes.intersection(members)
                for other in self.nodes:
                    if subsumers[other].issuperset(members):
                        subsumers[other].add(node)
            for node, members in unions:
                for member in self.nodes.intersection(members):
                    subsumers[member].add(node)
                subsumers[node] |= set.intersection(
                    *(subsumers[member] for member in members)
                )
            for node, kind, prop, filler in restrictions:
                keys = [(kind, prop)]
                if kind == "someValuesFrom":
                    keys = [(kind, parent) for parent in self.parents_of(prop)]
                    subsumers[node].update(
                        *(self.links(parent, v.DOMAIN) for _, parent in keys)
                    )
                    keys += [("allValuesFrom", prop)] * (prop in functional)
                for super_filler in (
                    [filler] if kind == "hasValue" else list(subsumers[filler])
                ):
                    subsumers[node].update(
                        *(
                            nodes_by_restriction.get((*key, super_filler), ())
                            for key in keys
                        )
                    )
            for node in self.nodes:
                subsumers[node] = set().union(
                    *(subsumers[parent] for parent in subsumers[node])
                )
        return subsumers

    def subsumptions(self) -> list[tuple]:
        return [
            (sub, sup, sup not in self.under[sub])
            for sub in self.declared
            for sup in (self.below[sub] & self.declared) - {sub}
        ]

    def equivalents(self) -> list[tuple]:
        groups = {
            tuple(
                sorted(b for b in self.below[a] & self.declared if a in self.below[b])
            )
            for a in self.declared
        }
        return [
            (a, b, group[0], self._linked(a, b))
            for group in groups
            for a, b in combinations(group, 2)
        ]

    def taxonomy(self) -> list[tuple]:
        unsatisfiable = self.unsatisfiable()
        satisfiable = self.declared - set(unsatisfiable)
        ancestors = {
            a: {b for b in self.below[a] & satisfiable if a not in self.below[b]}
            for a in satisfiable
        }
        edges = [
            (cls, v.NOTHING, "unsatisfiable", True)
            for cls in self.declared - satisfiable
        ]
        for a in satisfiable:
            for b in (self.below[a] & satisfiable) - ancestors[a] - {a}:
                edges.append((a, b, "equivalent", not self._linked(a, b)))
            for b in ancestors[a].difference(
                *(ancestors[intermediate] for intermediate in ancestors[a])
            ):
                edges.append((a, b, "parent", b not in self.links(a, v.SUBCLASS_OF)))
        return edges

    def relatives(self, direction: str, cls: str) -> list[tuple]:
        parents = {row[:2] for row in self._taxonomy if row[2] == "parent"}
        unsatisfiable = {row[0] for row in self._taxonomy if row[2] == "unsatisfiable"}
        related = []
        for other in self.declared if cls in self.declared else ():
            sub, sup = (other, cls) if direction == "children" else (cls, other)
            relations = {
                "self": sub == sup,
                "equivalent": sub in self.below[sup],
                "direct": (sub, sup) in parents,
            }
            if sup in self.below[sub]:
                related.append(
                    (
                        other,
                        next(filter(relations.get, relations), "indirect"),
                        other in unsatisfiable,
                    )
                )
        return related

    @cached_property
    def _taxonomy(self) -> list[tuple]:
        return self.taxonomy()

    @cached_property
    def stated(self) -> set[tuple]:
        return {row[:3] for row in self.rows if row[3] == "iri" and is_iri(row[0])}

    def facts(self, transitive: Iterable[str] = ()) -> set[tuple]:
        properties = self.typed(OWL("ObjectProperty"))
        inverses = [(p, q) for p in self.nodes for q in self.links(p, v.INVERSE_OF)]
        facts = {fact for fact in self.stated if fact[1] in properties}
        size = None
        while size != (size := len(facts)):
            successors = defaultdict(set)
            for s, p, o in facts:
                successors[s, p].add(o)
            for s, p, o in list(facts):
                facts |= {(s, parent, o) for parent in self.links(p, v.SUBPROPERTY_OF)}
                facts |= {
                    (o, b if a == p else a, s) for a, b in inverses if p in (a, b)
                }
                facts |= {
                    (s, p, target) for target in successors[o, p] if p in transitive
                }
        return facts

    @cached_property
    def individuals(self) -> set[str]:
        return {node for s, _, o in self.facts() for node in (s, o)} | (
            self.typed(v.INDIVIDUAL) & self.iris
        )

    @cached_property
    def types(self) -> dict[str, set]:
        facts = self.facts(self.typed(v.TRANSITIVE))
        individuals = self.individuals
        types = {ind: self.links(ind, v.TYPE) for ind in individuals}
        intersections = [
            (node, members)
            for node in self.nodes
            for members in self.lists(node, "intersectionOf")
        ]
        nodes_by_restriction = defaultdict(set)
        for node in self.nodes:
            for member in individuals.intersection(sum(self.lists(node, "oneOf"), [])):
                types[member].add(node)
            for kind in ("someValuesFrom", "hasValue"):
                for pair in self.restrictions(node, kind):
                    nodes_by_restriction[kind, *pair].add(node)
        size = None
        while size != (size := sum(map(len, types.values()))):
            for s, p, o in facts:
                types[o] |= self.links(p, v.RANGE)
                types[s] |= (
                    self.links(p, v.DOMAIN) | nodes_by_restriction["hasValue", p, o]
                )
                types[s].update(
                    *[
                        nodes_by_restriction["someValuesFrom", p, cls]
                        for cls in types[o]
                    ]
                )
            for classes in types.values():
                classes.update(*[self.below[cls] for cls in classes])
                classes |= {
                    node
                    for node, members in intersections
                    if classes.issuperset(members)
                }
        return types

    def facts_and_memberships(self) -> list[tuple]:
        facts = self.facts(self.typed(v.TRANSITIVE))
        facts |= {
            (ind, v.TYPE, cls)
            for ind, classes in self.types.items()
            for cls in classes & self.declared
        }
        return [(*fact, fact not in self.stated) for fact in facts if is_iri(fact[1])]

    def groups(self, kind: str = "AllDisjointClasses") -> list[set]:
        axioms = self.typed(OWL(kind))
        lists = (
            lst
            for node in axioms
            for lst in self.lists(node, "members") + self.lists(node, "distinctMembers")
        )
        pairs = [
            {a, b}
            for a in self.iris
            for b in self.links(a, v.DISJOINT_WITH) & self.iris
        ]
        return [self.nodes.intersection(members) for members in lists] + pairs * (
            kind == "AllDisjointClasses"
        )

    def inconsistent_individuals(self) -> set[tuple]:
        disjoint = defaultdict(set)
        for group in self.groups():
            for member in group:
                disjoint[member] |= group - {member}
        for node in self.nodes:
            for other in self.links(node, v.COMPLEMENT_OF):
                disjoint[node].add(other)
                disjoint[other].add(node)
        unions = [
            (node, members)
            for node in self.nodes
            for members in self.lists(node, "unionOf")
        ]

        @cache
        def get_excluded_classes(individual: str) -> set:
            nodes, size = (
                set().union(*(disjoint[cls] for cls in self.types[individual])),
                None,
            )
            while size != (size := len(nodes)):
                nodes |= {
                    node
                    for node in self.nodes
                    if not nodes.isdisjoint(self.below[node])
                }
                nodes |= {node for node, members in unions if nodes.issuperset(members)}
            return nodes

        unsatisfiable = set(self.unsatisfiable())
        violations = {
            (ind, "unsatisfiable")
            for ind, types in self.types.items()
            if types & unsatisfiable
        }
        violations |= {
            (ind, "disjoint")
            for ind, types in self.types.items()
            if any(disjoint[c] & types for c in types)
        }
        for s, p, o in self.facts(self.typed(v.TRANSITIVE)):
            universals = (
                pair
                for node in self.types[s]
                for pair in self.restrictions(node, "allValuesFrom")
            )
            violations |= {
                (s, "only")
                for prop, filler in universals
                if prop == p and filler in get_excluded_classes(o)
            }
        return violations

    def merged_individuals(self) -> list[tuple]:
        facts, same_as = self.facts(), {
            ind: frozenset([ind]) for ind in self.individuals
        }
        functional = self.typed(v.FUNCTIONAL)
        inverse_functional = self.typed(v.INVERSE_FUNCTIONAL)
        values = [((p, True), s, o) for s, p, o in facts if p in functional]
        values += [((p, False), o, s) for s, p, o in facts if p in inverse_functional]
        n_groups = None
        while n_groups != (n_groups := len(set(same_as.values()))):
            seen = {}
            for role, node, value in values:
                group = (
                    same_as[value]
                    | same_as[seen.setdefault((role, same_as[node]), value)]
                )
                same_as |= dict.fromkeys(group, group)

        different = self.groups("AllDifferent")
        disjoint = self.groups()
        types = {
            ind: set().union(
                *(self.under[c] for c in self.links(ind, v.TYPE) & self.iris)
            )
            for ind in same_as
        }

        def find_conflicts(ind: str) -> Iterable[tuple]:
            others = sorted(same_as[ind] - {ind})
            yield from (
                ("different", other)
                for other in others
                if any({ind, other} <= group for group in different)
            )
            for other in others:
                if any(
                    a != b
                    for group in disjoint
                    for a in group & types[ind]
                    for b in group & types[other]
                ):
                    yield "disjoint", other
            yield None, None

        return [
            (ind, min(group), len(group), *next(find_conflicts(ind)))
            for ind, group in same_as.items()
        ]

    def unsatisfiable(self) -> dict[str, str]:
        groups = self.groups()
        functional = self.typed(v.FUNCTIONAL)

        def violates_disjointness(classes: Iterable) -> bool:
            superclasses = set().union(
                *(self.under[cls] for cls in classes if is_iri(cls))
            )
            return any(len(group & superclasses) > 1 for group in groups)

        existentials, reasons = {
            cls: self.has(cls, "someValuesFrom") for cls in self.iris
        }, {}
        for cls, pairs in existentials.items():
            props = {prop for prop, _ in pairs}
            domains = [
                d
                for p in props
                for q in self.parents_of(p)
                for d in self.links(q, v.DOMAIN)
            ]
            if violates_disjointness([cls]):
                reasons[cls] = "parents"
            elif violates_disjointness([cls, *domains]):
                reasons[cls] = "domain"
            elif any(
                violates_disjointness(f for p, f in pairs if p == prop)
                for prop in props & functional
            ):
                reasons[cls] = "functional"
        while delta := {
            c
            for c in existentials
            if c not in reasons and any(f in reasons for _, f in existentials[c])
        }:
            reasons |= dict.fromkeys(delta, "needs")
        return reasons

    def existential_members(self) -> list[tuple]:
        definitions = [
            (c, node) for c in self.iris for node in self.links(c, v.EQUIVALENT_CLASS)
        ]
        intersections = [
            (node, ops)
            for node in self.nodes
            for ops in self.lists(node, "intersectionOf")
        ]
        nodes_by_restriction = defaultdict(set)
        for node in self.nodes:
            for kind in ("someValuesFrom", "hasValue"):
                for pair in self.restrictions(node, kind):
                    nodes_by_restriction[kind, *pair].add(node)

        subsumers = {cls: set(self.under[cls]) for cls in self.iris}
        size = None
        while size != (size := sum(map(len, subsumers.values()))):
            for cls, satisfied in subsumers.items():
                for prop, filler in self.has(cls, "someValuesFrom"):
                    for super_filler in list(subsumers.get(filler, ())):
                        satisfied |= nodes_by_restriction.get(
                            ("someValuesFrom", prop, super_filler), set()
                        )
                satisfied.update(
                    *(
                        nodes_by_restriction["hasValue", *pair]
                        for pair in self.has(cls, "hasValue")
                    )
                )
                satisfied |= {
                    node
                    for node, operands in intersections
                    if satisfied.issuperset(operands)
                }
                satisfied |= {
                    defined for defined, node in definitions if node in satisfied
                }
        return list(
            {
                (c, d)
                for c in self.declared
                for d, node in definitions
                if node in subsumers[c] and c != d
            }
        )

    def graph_answers(self) -> list[tuple]:
        parents = [
            (a, b) for a, b, relation, _ in self.taxonomy() if relation == "parent"
        ]
        graph = Graph(
            self.rows + [(a, v.SUBCLASS_OF, b, "iri", None, None) for a, b in parents]
        )
        edges = [
            (s, o) for s, objects in graph.index[v.SUBCLASS_OF].items() for o in objects
        ]
        children = defaultdict(set)
        for s, o in edges:
            children[o].add(s)

        def format_term(term: object) -> str:
            return (
                term[0] if isinstance(term, tuple) else term if is_iri(term) else "_:"
            )

        vegetables = children[MENU("VegetableComponent")]
        restrictions = graph.typed(v.RESTRICTION)
        component_nodes = [
            n
            for n in restrictions
            if MENU("hasComponent") in graph.links(n, v.ON_PROPERTY)
        ]
        vegetable_nodes = [
            n
            for n in component_nodes
            if graph.links(n, OWL("someValuesFrom")) & vegetables
        ]
        answers = {
            "named_items": children[MENU("NamedItem")],
            "items": find_reachable(MENU("Item"), children.__getitem__),
            "vegetables": vegetables,
            "with_component": {
                cls for node in component_nodes for cls in children[node]
            },
            "with_vegetable": {
                cls for node in vegetable_nodes for cls in children[node]
            },
        }
        description = [
            (p, o)
            for p in list(graph.index)
            for o in graph.values(MENU("NamedItem"), p)
        ]
        return [
            *(
                (question, format_term(term), None)
                for question, terms in answers.items()
                for term in terms
            ),
            *(("edges", format_term(s), format_term(o)) for s, o in edges),
            *(("describe", p, format_term(o)) for p, o in description),
        ]

    def catalog_answers(self) -> list[tuple]:
        def get_fillers(cls: str, prop: str, predicate: str = "someValuesFrom") -> set:
            return {
                f
                for p, f in self.states(cls, predicate)
                if p == MENU(prop) and is_iri(f)
            }

        def filter_subclasses(classes: Iterable, root: str) -> list:
            return [cls for cls in classes if MENU(root) in self.below[cls]]

        def get_local_name(iri: str) -> str:
            return iri.rpartition("#" if "#" in iri else "/")[2]

        categories = {
            c for c in self.iris if MENU("Component") in self.links(c, v.SUBCLASS_OF)
        }
        answers, pair_counts = set(), Counter()
        for cls in self.iris:
            components, named = get_fillers(cls, "hasComponent"), filter_subclasses(
                [cls], "NamedItem"
            )
            cheeses = filter_subclasses(components, "CheeseComponent")
            conditions = {
                1: filter_subclasses(components, "FishComponent"),
                2: filter_subclasses(components, "VegetableComponent"),
                3: named
                and any(
                    MENU("Hot") in get_fillers(c, "hasLevel")
                    for c in filter_subclasses(components, "Component")
                ),
                4: named
                and (len(cheeses) > 1 or MENU("CheeseBlendComponent") in components),
                7: MENU("EmberRelishComponent") in components,
                9: named and components and MENU("FishComponent") not in components,
            }
            answers |= {
                (question, cls, None, None)
                for question, matched in conditions.items()
                if matched
            }
            if origins := get_fillers(cls, "hasOrigin", "hasValue"):
                answers.add((5, min(origins), cls, None))
            for prop in ("hasComponent", "hasBase"):
                answers |= {
                    (6, cls, f, None)
                    for f in get_fillers(cls, prop) | get_fillers(cls, prop, "hasValue")
                }
            answers |= {
                (8, category, cls, None) for category in self.below[cls] & categories
            }
            pair_counts.update(
                "+".join(sorted(map(get_local_name, pair)))
                for pair in combinations(components, 2)
            )
        return [*answers, *((10, key, None, n) for key, n in pair_counts.items())]

    def _linked(self, a: str, b: str) -> bool:
        return b in self.links(a, v.EQUIVALENT_CLASS) or a in self.links(
            b, v.EQUIVALENT_CLASS
        )
