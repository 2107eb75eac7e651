"""DuckDB reference SQL that defines the expected results of the triple store queries."""

from graphweft.vocabulary import MENU, OWL, PREFIXES, RDF, RDFS

_PREFIX_EXPANSIONS = " ".join(
    f"WHEN starts_with(term, '{prefix}:') THEN '{iri}' || term[{len(prefix) + 2}:]"
    for prefix, iri in PREFIXES.items()
)
_PROPERTY_TYPES = (
    f"'{OWL}ObjectProperty', '{OWL}DatatypeProperty', '{OWL}AnnotationProperty'"
)


def local_name(iri: str) -> str:
    """Build SQL for an IRI's local name: the text after the last `#`, or the last `/` if there is no `#`."""
    return f"string_split({iri}, if(contains({iri}, '#'), '#', '/'))[-1]"


COMMON_CTES = f"""RECURSIVE
triples AS MATERIALIZED (
    SELECT s, p, o, o_kind, lang, datatype FROM core_triples
    UNION SELECT s, p, o, o_kind, lang, datatype FROM menu_triples
),
links AS (SELECT DISTINCT s, p, o, o_kind FROM triples WHERE o_kind != 'literal'),
named AS (SELECT * FROM links WHERE NOT starts_with(s, '_:')),
facts AS (SELECT s, p, o FROM named WHERE o_kind = 'iri'),
types AS (SELECT s, o FROM facts WHERE p = '{RDF}type'),
steps AS (SELECT s AS sub, o AS sup FROM facts WHERE p = '{RDFS}subClassOf'),
iris AS (
    SELECT s AS iri FROM triples WHERE NOT starts_with(s, '_:')
    UNION SELECT o FROM triples WHERE o_kind = 'iri'
),
under(sub, sup, distance) USING KEY (sub, sup) AS (
    SELECT iri, iri, 0 FROM iris
    UNION ALL
    SELECT DISTINCT u.sub, steps.sup, u.distance + 1 FROM under u JOIN steps ON steps.sub = u.sup
    WHERE NOT EXISTS (SELECT 1 FROM recurring.under k WHERE k.sub = u.sub AND k.sup = steps.sup)
),
cells AS (
    SELECT s AS cell,
        count(*) FILTER (p = '{RDF}first') = 1 AND count(*) FILTER (p = '{RDF}rest') = 1 AS sound,
        min(o) FILTER (p = '{RDF}first') AS member,
        min(o_kind) FILTER (p = '{RDF}first') AS member_kind,
        min(o) FILTER (p = '{RDF}rest' AND o_kind != 'literal') AS rest
    FROM triples WHERE p IN ('{RDF}first', '{RDF}rest') GROUP BY s
),
heads AS (SELECT cell FROM cells WHERE cell IN (SELECT o FROM links WHERE p != '{RDF}rest')),
walks(list_id, cell, behind) AS (
    SELECT cell, cell, []::VARCHAR[] FROM heads
    UNION ALL
    SELECT list_id, rest, list_append(behind, cell) FROM walks JOIN cells USING (cell)
    WHERE sound AND NOT list_contains(behind, cell)
),
lists AS (
    SELECT list_id, len(behind)::INT AS pos, member, member_kind FROM walks JOIN cells USING (cell)
    WHERE list_id IN (SELECT list_id FROM walks WHERE cell = '{RDF}nil')
),
listed AS (SELECT s AS node, p, lists.* FROM links JOIN lists ON list_id = o),
nodes AS (
    SELECT a.s AS node, a.o AS prop, kind, b.o AS filler, b.o_kind AS filler_kind
    FROM links a JOIN triples b USING (s)
    JOIN (VALUES ('someValuesFrom', 'some'), ('allValuesFrom', 'only'), ('hasValue', 'value'),
        ('minCardinality', 'min')) kinds(predicate, kind) ON b.p = '{OWL}' || predicate
    WHERE a.p = '{OWL}onProperty'
),
owners AS (SELECT s AS cls, o AS node FROM named WHERE p = '{RDFS}subClassOf'),
stated AS (SELECT DISTINCT cls, prop, kind, filler, filler_kind FROM owners JOIN nodes USING (node)),
has AS (SELECT sub AS cls, stated.* EXCLUDE (cls), distance FROM under JOIN stated ON stated.cls = sup),
grouped AS (
    SELECT if(t.o = '{OWL}AllDifferent', 'different', 'disjoint') AS kind, node AS group_id, member
    FROM listed JOIN links t ON t.s = node AND t.p = '{RDF}type'
    WHERE listed.p IN ('{OWL}members', '{OWL}distinctMembers')
        AND t.o IN ('{OWL}AllDifferent', '{OWL}AllDisjointClasses')
    UNION SELECT 'disjoint', least(s, o) || ' ' || greatest(s, o), unnest([s, o])
    FROM facts WHERE p = '{OWL}disjointWith'
)"""

TERMS_CTE = f"""
terms AS (
    SELECT DISTINCT lookup_kind, CASE {_PREFIX_EXPANSIONS} ELSE term END AS term FROM ontology_lookups
)"""

LIST_MEMBERS = f"WITH {COMMON_CTES} SELECT list_id, pos, member FROM lists"

BROKEN_LISTS = f"WITH {COMMON_CTES} SELECT cell AS list_id FROM heads EXCEPT SELECT list_id FROM lists"

RESTRICTIONS = f"""
WITH {COMMON_CTES}
SELECT DISTINCT node, cls, prop, kind, CASE WHEN kind != 'min' THEN filler END AS filler,
    CASE WHEN kind = 'min' AND regexp_full_match(filler, '[0-9]{{1,9}}') THEN filler::INT END AS n
FROM nodes LEFT JOIN owners USING (node)"""

UNFOLDED_DEFINITIONS = f"""
WITH {COMMON_CTES},
operands AS (
    SELECT node AS expr, kind, NULL::VARCHAR AS prop, pos, member AS operand, member_kind AS operand_kind
    FROM listed JOIN (VALUES ('intersectionOf', 'and'), ('unionOf', 'or'), ('oneOf', 'one_of'))
        kinds(predicate, kind) ON p = '{OWL}' || predicate
    UNION ALL SELECT s, 'not', NULL, 0, o, o_kind FROM triples WHERE p = '{OWL}complementOf'
    UNION ALL SELECT node, kind, prop, 0, filler, filler_kind FROM nodes
),
nested(cls, expr, depth) USING KEY (cls, expr) AS (
    SELECT s, o, 0 FROM named WHERE p = '{OWL}equivalentClass' AND o_kind = 'blank'
    UNION ALL
    SELECT DISTINCT n.cls, operand, n.depth + 1 FROM nested n JOIN operands USING (expr)
    WHERE operand_kind = 'blank'
        AND NOT EXISTS (SELECT 1 FROM recurring.nested k WHERE k.cls = n.cls AND k.expr = operand)
)
SELECT DISTINCT cls, expr, depth, kind, prop, pos, operand FROM nested JOIN operands USING (expr)"""

PROPERTY_AXIOMS = f"""
WITH {COMMON_CTES}
SELECT s AS prop, CASE
    WHEN p = '{RDFS}subPropertyOf' THEN 'parent'
    WHEN p = '{OWL}inverseOf' THEN 'inverse'
    WHEN p = '{RDFS}domain' THEN 'domain'
    WHEN p = '{RDFS}range' THEN 'range'
    WHEN p = '{RDF}type' AND o IN ({_PROPERTY_TYPES}) THEN 'kind'
    WHEN p = '{RDF}type' AND o IN (
        '{OWL}FunctionalProperty', '{OWL}InverseFunctionalProperty', '{OWL}TransitiveProperty'
    ) THEN 'characteristic'
END AS axiom, o AS arg
FROM links WHERE axiom IS NOT NULL AND s IN (SELECT s FROM types WHERE o IN ({_PROPERTY_TYPES}))"""

ENTITIES = f"""
WITH {COMMON_CTES}
SELECT DISTINCT s AS iri,
    CASE WHEN o = '{OWL}Class' THEN 'class' WHEN o = '{OWL}NamedIndividual' THEN 'individual'
        WHEN o IN ({_PROPERTY_TYPES}) THEN 'property' END AS kind,
    left(s, length(s) - length({local_name("s")})) AS namespace, {local_name("s")} AS local_name
FROM types WHERE kind IS NOT NULL"""

SUBCLASS_EDGES = f"""
WITH {COMMON_CTES}
SELECT s AS sub, o AS sup, o_kind = 'blank' AS anonymous FROM links WHERE p = '{RDFS}subClassOf'"""

SUBCLASS_CLOSURE = f"""
WITH {COMMON_CTES}
SELECT sup AS ancestor, sub AS descendant, distance FROM under
WHERE sub IN (
    SELECT s FROM types WHERE o = '{OWL}Class' UNION SELECT unnest([sub, sup]) FROM steps
)"""

INHERITED_RESTRICTIONS = f"""
WITH {COMMON_CTES} SELECT cls, prop, kind, filler, min(distance) AS distance FROM has GROUP BY ALL"""

GROUP_MEMBERS = f"""
WITH {COMMON_CTES} SELECT *, count(*) OVER (PARTITION BY kind, group_id) AS group_size FROM grouped"""

MATCHING_IRIS = rf"""
WITH {COMMON_CTES}
SELECT pattern, iri
FROM (SELECT DISTINCT term AS pattern FROM ontology_lookups WHERE lookup_kind = 'search')
JOIN (SELECT DISTINCT s AS iri FROM triples WHERE p = '{RDF}type' AND NOT starts_with(s, '_:'))
    ON iri LIKE replace(regexp_replace(pattern, '[!%_]', '!\0', 'g'), '*', '%') ESCAPE '!'"""

DESCRIPTIONS = f"""
WITH {COMMON_CTES}, {TERMS_CTE}
SELECT * FROM triples WHERE s IN (SELECT term FROM terms WHERE lookup_kind = 'describe')"""

DIRECT_RELATIVES = f"""
WITH {COMMON_CTES}, {TERMS_CTE},
relatives AS (
    SELECT 'children' AS lookup_kind, o AS term, s AS relative FROM links WHERE p = '{RDFS}subClassOf'
    UNION SELECT 'parents', s, o FROM links WHERE p = '{RDFS}subClassOf'
)
SELECT lookup_kind, term AS cls, relative, starts_with(relative, '_:') AS anonymous
FROM relatives JOIN terms USING (lookup_kind, term)"""

PART_PATTERN_SOLUTIONS = f"""
WITH {COMMON_CTES}
SELECT a.s AS item, c.o AS prop, f.o AS parent
FROM links a
JOIN links b ON b.s = a.o AND b.p = '{RDF}type' AND b.o = '{OWL}Restriction'
JOIN links c ON c.s = a.o AND c.p = '{OWL}onProperty'
JOIN links d ON d.s = c.o AND d.p = '{RDFS}subPropertyOf' AND d.o = '{MENU}hasPart'
JOIN links e ON e.s = a.o AND e.p = '{OWL}someValuesFrom'
JOIN links f ON f.s = e.o AND f.p = '{RDFS}subClassOf'
JOIN links g ON g.s = f.o AND g.p = '{RDF}type' AND g.o = '{OWL}Class'
WHERE a.p = '{RDFS}subClassOf'"""

REDUNDANT_STATEMENTS = f"""
WITH {COMMON_CTES},
hops AS (
    SELECT DISTINCT s, p, o FROM links
    WHERE s != o AND (
        p IN ('{RDFS}subClassOf', '{RDFS}subPropertyOf')
        OR p IN (SELECT s FROM types WHERE o = '{OWL}TransitiveProperty')
    )
)
SELECT direct.s, direct.p, direct.o, min(a.o) AS via, count(*) AS n_via
FROM hops direct
JOIN hops a ON a.s = direct.s AND a.p = direct.p
JOIN hops b ON b.s = a.o AND b.p = direct.p AND b.o = direct.o
GROUP BY ALL"""
