"""Edge-case rows that the tests append to the sample tables.

All data here is synthetic, including the malformed lines and documents.
"""

import random
from datetime import UTC, datetime, timedelta
from functools import reduce

from graphweft import vocabulary as v
from graphweft.operators.ontology.patterns import Literal
from graphweft.vocabulary import MENU, OWL
from tests.owl import EX, OntologyBuilder

# Midnight UTC on Sunday, 31 March 2024, the day Berlin switched to daylight saving time.
SUNDAY_TS = 1_711_843_200
HOUR, DAY = 3_600, 86_400


def at(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def view_events() -> list[tuple]:
    views = [
        ("kit", 1, 1, SUNDAY_TS - 1, SUNDAY_TS - 1),
        ("kit", 1, 1, SUNDAY_TS, SUNDAY_TS),
        ("kit", 1, 2, SUNDAY_TS - HOUR, SUNDAY_TS),
        ("kit", 1, 3, SUNDAY_TS + 22 * HOUR, SUNDAY_TS + 22 * HOUR),
        ("kit", 2, 1, 0, SUNDAY_TS - DAY),
        ("kit", 2, 2, SUNDAY_TS - 2 * DAY, SUNDAY_TS),
        ("kit", 2, 3, SUNDAY_TS - 2 * DAY, SUNDAY_TS + 0.001),
        ("kit", -3, -1, SUNDAY_TS + 400 * DAY, SUNDAY_TS),
        ("kit", 2**62, -1, SUNDAY_TS, SUNDAY_TS),
        ("Kit", 1, 1, SUNDAY_TS, SUNDAY_TS),
        ("kit", 4, 1, -1, SUNDAY_TS),
        ("kit", 4, 1, SUNDAY_TS * 1000, SUNDAY_TS),
        ("kit", 4, 1, 2**63 - 1, SUNDAY_TS),
        ("kit", 4, None, SUNDAY_TS, SUNDAY_TS),
        ("kit", None, 1, SUNDAY_TS, SUNDAY_TS),
        ("kit", 4, 1, None, SUNDAY_TS),
    ]
    # A long path graph: each user shares an object with the next.
    views += [
        ("path", n + step, -100 - n, SUNDAY_TS - DAY, SUNDAY_TS - DAY)
        for n in range(60)
        for step in (0, 1)
    ]
    rows = [(-n, *view[:4], at(view[4])) for n, view in enumerate(views, 1)]
    return rows + rows[:3]


def object_commands() -> list[tuple]:
    rows = [
        (-2, "kit", 1, "hide", at(SUNDAY_TS)),
        (-1, "kit", 1, "show", at(SUNDAY_TS)),
        (-4, "kit", 2, "show", at(SUNDAY_TS - 5)),
        (-3, "kit", 2, "hide", at(SUNDAY_TS - 5)),
        (-5, "kit", 2, "Show", at(SUNDAY_TS)),
        (-6, "kit", 7, "show", at(SUNDAY_TS)),
        (-7, "kit", 8, "hide", at(SUNDAY_TS - 1)),
        (-8, "kit", 8, "show", at(SUNDAY_TS)),
        (-9, "kit", 9, "hide", at(SUNDAY_TS)),
        (-10, "kit", None, "hide", at(SUNDAY_TS)),
        (-11, "kit", 1, None, at(SUNDAY_TS + 1)),
    ]
    return rows + rows[:1]


def graph_requests() -> list[tuple]:
    kinds = "recommend viewed_by is_viewed is_hidden count_views count_by_dates count_week most_viewed"
    days = [
        "2024-03-30",
        None,
        "2024-3-31",
        "2024-03-31",
        "2024-03-30",
        "2024-02-30",
        "1970-01-01",
    ]
    arguments = [
        ("kit", 1, 1, days, None, None, None, SUNDAY_TS),
        ("kit", 2, 2, days[3:4], 0, 2**31 - 1, [None, 2, 2], SUNDAY_TS - 0.5),
        ("kit", 2, 3, ["2024-03-29 ", "2024-03-29\n"], 0, 1, [1], SUNDAY_TS - 5),
        ("kit", 8, -1, [], -1, 5, [], SUNDAY_TS - 1),
        ("path", 5, -105, days, 1, 3, [], SUNDAY_TS),
        ("path", 5, -105, days, 2**31 - 1, 0, [4], SUNDAY_TS),
        ("path", 6, -105, None, 0, 1, [5], SUNDAY_TS),
        ("path", 6, -105, days, 0, -1, None, SUNDAY_TS),
        ("kit", None, None, None, None, None, None, -0.5),
        ("none", 1, 1, days, 0, 10, None, SUNDAY_TS),
    ]
    requests = [
        (kind, *values[:-1], at(values[-1]))
        for kind in kinds.split()
        for values in arguments
    ]
    return [(-n, *request) for n, request in enumerate(requests, 1)]


def battle_report_lines() -> list[tuple]:
    lines = [
        '{"map": 7, "user_alliance": "\\u00e9 \\"A\\"", "user_name": 5, "x": "1", "y": 2.0, "ihb": 1}',
        '{"map": "7", "user_alliance": "", "x": -5, "y": 9223372036854775807, "gear": [1, {"a": "b"}]}',
        '{"map": "7", "user_alliance": null, "Map": 1.5, "pos": {"x": 1}, "unused": null}',
        '  {"map": true, "ihb": false, "end": 1}  ',
        "{}",
        '{"map": "7"} and more',
        '{"map": "7"}{"map": "8"}',
        '[{"map": "7"}]',
        "null",
        "   ",
        "",
    ]
    return [("odd reports.jsonl", n, line) for n, line in enumerate(lines)]


def server_log_lines() -> list[tuple]:
    def make_header(
        message: str, time: str = "09:15:00,120", date: str = "7 mAr 2024"
    ) -> str:
        return f"{date} | {time} | WARN  | tick-1 | world |     | {message}"

    lines = [
        "left over from a timeout",
        "",
        make_header("a | b |  c ", date="07 Mar 2024"),
        "see 09:15:00,120 for the timeout",
        "",
        "  timeout again ",
        " 09:15:00,120 | short",
        "after a short header",
        make_header(""),
        make_header("link opened { sid: 007, peer: x }", date="30 Feb 2024"),
        make_header("link opened { sid: 007, peer: x }", "09:15:60,000"),
        make_header("link closed { sid: 7, cause: quit }", "09:00:00,000"),
        make_header("link opened { sid: 007, peer: x }"),
        make_header("link opened { sid: 1234567890123456789, peer: x }"),
        "7 Mar 2024| 09:15:00,120 | ERROR | t | l |     | counted, but no header",
        make_header("snapshot end odd", "09:14:00,000"),
        make_header("snapshot begin odd ", "09:14:30,000"),
        make_header("snapshot begin odd  ", "09:15:00,000"),
        make_header("snapshot end odd ", "09:15:00,250"),
        make_header("snapshot end odd ", "09:15:09,000"),
        make_header("snapshot begin odd", "09:16:00,000"),
        make_header("snapshot end odd", "09:15:59,999"),
        "a carriage\rreturn in the middle",
    ]
    # Repeat the lines in three layouts: contiguous, spanning a block boundary, and one line per block.
    file_layouts = {
        "odd/a b+c%.log": (1, 1),
        "odd/b.log": (-4, 1),
        "lonely.log": (0, 40_000),
    }
    rows = [
        (name, start + n * stride, line)
        for name, (start, stride) in file_layouts.items()
        for n, line in enumerate(lines)
    ]
    return [
        *rows,
        ("odd/headless.log", 5, "only"),
        ("odd/headless.log", 90_000, "orphans"),
    ]


def menu_triples() -> list[tuple]:
    builder = OntologyBuilder()
    _add_menu_edge_cases(builder)
    for seed in range(12):
        _add_random_ontology(builder, seed)
    return [
        (f"http://test.example/{n % 2}", *row)
        for n, row in enumerate(builder.rows + builder.rows[::7])
    ]


def ontology_lookups() -> list[tuple]:
    terms = [
        EX("Plate"),
        EX("Twin"),
        "m:NamedItem",
        "m:Hot ",
        "M:Item",
        "m:FishComponent",
        None,
        "",
    ]
    lookups = [
        (kind, term)
        for kind in ("describe", "children", "parents", "with_component")
        for term in terms
    ]
    lookups += [
        ("search", term)
        for term in ("*#a_b%*", "*\\*", "*'${x}*", "*Pl*te", "*a_*", "", None)
    ]
    return [(-n, *lookup) for n, lookup in enumerate(lookups, 1)]


def ontology_docs() -> list[tuple]:
    def make_document(content: str) -> str:
        return f'<r:RDF xmlns:r="{v.RDF}" xmlns:o="{OWL}">{content}</r:RDF>'

    return [
        (-1, "http://test.example/0", at(SUNDAY_TS), make_document("")),
        (
            -2,
            "http://test.example/0",
            at(SUNDAY_TS),
            make_document('<o:Class r:about="#A"/>'),
        ),
        (-3, "http://test.example/0", at(SUNDAY_TS + 1), make_document("<cut")),
        (-4, "http://test.example/1", at(SUNDAY_TS), None),
        (
            -5,
            "http://test.example/2",
            at(SUNDAY_TS),
            make_document("<o:Class/><o:Class/>"),
        ),
    ]


def _add_menu_edge_cases(builder: OntologyBuilder) -> None:
    has_component = MENU("hasComponent")
    named_item = MENU("NamedItem")
    cheese, leaf, fish = (
        MENU(f"{name}Component") for name in ("Cheese", "Leaf", "Fish")
    )

    tail = builder.chain(cheese, leaf)
    cyclic_list = builder.add(builder.blank(), v.FIRST, cheese)
    branching_list = builder.add(builder.chain(cheese), v.FIRST, leaf)
    heads = [
        tail,
        builder.chain(cheese, end=tail),
        builder.chain(Literal(fish), end=tail),
        builder.chain(
            leaf,
            end=builder.add(cyclic_list, v.REST, builder.chain(leaf, end=cyclic_list)),
        ),
        builder.chain(leaf, end=branching_list),
        builder.chain(leaf, end=builder.blank()),
        builder.chain(leaf, end=Literal(v.NIL)),
        builder.chain(*[cheese, leaf] * 25),
        v.NIL,
    ]
    for i, head in enumerate(heads):
        builder.cls(
            EX(f"Closed{i}"),
            named_item,
            builder.only(
                has_component, builder.add(builder.blank(), OWL("unionOf"), head)
            ),
        )

    chili = builder.cls(EX("Chili"), leaf, builder.some(MENU("hasLevel"), MENU("Hot")))
    builder.cls(
        EX("Plate"),
        named_item,
        builder.some(
            has_component,
            builder.cls(EX("SmallChili"), chili),
            "http://test.example/Chili",
        ),
    )
    builder.add(
        EX("Plate"),
        v.SUBCLASS_OF,
        builder.some(has_component, chili),
        builder.some(has_component, Literal(fish)),
        Literal(fish),
    )
    builder.add(
        EX("Plate"),
        v.SUBCLASS_OF,
        builder.at_least(has_component, "1e3"),
        builder.some(has_component),
        builder.value(has_component, EX("salt")),
    )
    builder.add(
        EX("Plate"),
        v.LABEL,
        Literal("b", "EN"),
        Literal("a", "de"),
        Literal("b", "en"),
        Literal("a"),
    )
    builder.cls(
        EX("Twin"), EX("Plate"), builder.cls(EX("Other"), EX("Twin")), EX("Twin")
    )
    builder.add(
        EX("Twin"),
        v.SUBCLASS_OF,
        *(builder.value(MENU("hasOrigin"), EX(origin)) for origin in "éZa"),
    )
    builder.add(
        "urn:undeclared", v.SUBCLASS_OF, named_item, builder.some(has_component, fish)
    )
    builder.add("urn:undeclared-contradiction", v.SUBCLASS_OF, fish, leaf)
    builder.add(builder.some(has_component, chili), v.SUBCLASS_OF, named_item)
    for name in ("Deep", "DeepCopy"):
        builder.define(
            EX(name),
            reduce(lambda inner, _: builder.some(EX("wraps"), inner), range(5), chili),
        )
    cyclic_expr = builder.some(EX("wraps"))
    builder.define(
        EX("Knot"),
        builder.add(
            cyclic_expr, OWL("someValuesFrom"), builder.all_of(chili, cyclic_expr)
        ),
    )
    for name in ("a_b%20", "axb%20", "back\\slash", "it's${x}", "'${x}"):
        builder.cls(EX(name))


def _add_random_ontology(builder: OntologyBuilder, seed: int) -> None:
    """Add a small random ontology that mixes all constructs, including cycles and nodes with two definitions."""
    rng, ns = random.Random(seed), v.Namespace(f"http://test.example/random{seed}#")
    classes = [ns(f"C{n}") for n in range(14)]
    individuals = [
        builder.add(ns(f"i{n}"), v.TYPE, v.INDIVIDUAL, rng.choice(classes))
        for n in range(5)
    ]
    characteristics = (v.FUNCTIONAL, v.INVERSE_FUNCTIONAL, v.TRANSITIVE)
    props = [
        builder.prop(ns(f"p{n}"), *rng.sample(characteristics, rng.randrange(3)))
        for n in range(3)
    ]

    def random_expr(depth: int) -> str:
        if depth == 0 or rng.random() < 0.3:
            return rng.choice(classes)
        prop = rng.choice(props)
        operands = [random_expr(depth - 1) for _ in range(2)]
        factories = [
            *[lambda: builder.some(prop, operands[0])] * 4,
            *[
                lambda: builder.all_of(*operands),
                lambda: builder.any_of(*operands),
                lambda: builder.only(prop, operands[0]),
            ]
            * 2,
            lambda: builder.some(prop, *operands),
            lambda: builder.value(prop, rng.choice(individuals[:2])),
            lambda: builder.none_of(operands[0]),
            lambda: builder.one_of(*rng.sample(individuals, 2)),
        ]
        return rng.choice(factories)()

    for i, cls in enumerate(classes[1:], 1):
        builder.cls(
            cls,
            *rng.sample(classes[:i], rng.randrange(2)),
            *[random_expr(1)] * rng.randrange(2),
        )
    for i in range(5):
        prop = rng.choice(props)
        existentials = [builder.some(prop, filler) for filler in rng.sample(classes, 4)]
        builder.cls(
            ns(f"Dish{i}"),
            classes[0],
            random_expr(2),
            builder.only(prop, random_expr(1)),
            *existentials,
        )
        builder.define(ns(f"D{i}"), random_expr(3))
        builder.add(rng.choice(classes), v.DISJOINT_WITH, rng.choice(classes))
        builder.add(rng.choice(individuals), prop, *rng.sample(individuals, 2))
    for i, prop in enumerate(props):
        builder.define(
            ns(f"Rich{i}"),
            builder.all_of(builder.at_least(prop, rng.randrange(5)), classes[0]),
        )
        union = builder.any_of(*rng.sample(classes, 5))
        builder.define(
            ns(f"Pure{i}"), builder.all_of(classes[0], builder.only(prop, union))
        )
    builder.group(*rng.sample(classes, 3))
    builder.group(*rng.sample(individuals, 2), kind="AllDifferent")
    builder.add(
        rng.choice(classes),
        OWL("intersectionOf"),
        builder.chain(random_expr(1), random_expr(1)),
    )
    builder.add(random_expr(2), v.SUBCLASS_OF, random_expr(1))
    for predicate in (v.SUBPROPERTY_OF, v.SUBPROPERTY_OF, v.INVERSE_OF):
        builder.add(rng.choice(props), predicate, rng.choice(props))
    for predicate in (v.DOMAIN, v.RANGE):
        builder.add(rng.choice(props), predicate, rng.choice(classes))


TABLES = {
    "view_events": view_events,
    "object_commands": object_commands,
    "graph_requests": graph_requests,
    "battle_report_lines": battle_report_lines,
    "server_log_lines": server_log_lines,
    "core_triples": list,
    "menu_triples": menu_triples,
    "ontology_docs": ontology_docs,
    "ontology_lookups": ontology_lookups,
}
