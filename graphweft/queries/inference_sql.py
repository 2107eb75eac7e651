"""DuckDB reference SQL that defines the expected results of the single-construct inference queries."""

from graphweft.queries import ontology_sql
from graphweft.vocabulary import MENU, OWL, RDFS

HELPER_CTES = f"""
definitions AS (SELECT s AS defined_class, o AS node FROM named WHERE p = '{OWL}equivalentClass'),
functional AS (SELECT s AS prop FROM types WHERE o = '{OWL}FunctionalProperty'),
inverses AS (
    SELECT s AS p, o AS inverse FROM facts WHERE p = '{OWL}inverseOf'
    UNION SELECT o, s FROM facts WHERE p = '{OWL}inverseOf'
),
superproperties(prop, parent) AS (
    SELECT s, o FROM links WHERE p = '{RDFS}subPropertyOf'
    UNION SELECT prop, o FROM superproperties JOIN links ON s = parent AND p = '{RDFS}subPropertyOf'
),
placed AS (
    SELECT sub AS iri, group_id, member FROM under JOIN grouped ON member = sup AND kind = 'disjoint'
),
unions AS (
    SELECT node, list_id, list(DISTINCT member) AS members FROM listed WHERE p = '{OWL}unionOf'
    GROUP BY ALL HAVING bool_and(member_kind = 'iri')
),
choices AS (
    SELECT iri AS filler, [iri] AS members FROM iris
    UNION ALL SELECT node, members FROM unions WHERE starts_with(node, '_:')
),
qualified AS (
    SELECT defined_class, a.member AS base, prop, kind, filler
    FROM definitions d
    JOIN listed a ON a.node = d.node AND a.p = '{OWL}intersectionOf' AND a.member_kind = 'iri'
    JOIN lists b ON b.list_id = a.list_id AND b.member != a.member
    JOIN nodes r ON r.node = b.member
    WHERE a.list_id IN (SELECT list_id FROM lists GROUP BY ALL HAVING count(DISTINCT member) = 2)
)"""

VERDICT_CTES = f"""
meatless AS (
    SELECT a.iri FROM placed a JOIN placed b ON a.group_id = b.group_id AND a.member != b.member
    WHERE b.iri IN ('{MENU}FishComponent', '{MENU}MeatComponent')
    GROUP BY a.iri HAVING count(DISTINCT b.iri) = 2
),
safe_fillers AS (
    SELECT filler FROM (SELECT filler, members, unnest(members) AS iri FROM choices)
    JOIN meatless USING (iri) GROUP BY filler, members HAVING count(*) = len(members)
),
verdicts AS (
    SELECT sub AS item, CASE
        WHEN sub IN (
            SELECT cls FROM has JOIN under u ON u.sub = filler AND filler_kind = 'iri'
            WHERE prop = '{MENU}hasComponent' AND kind = 'some'
                AND u.sup IN ('{MENU}FishComponent', '{MENU}MeatComponent')
        ) THEN 'no'
        WHEN sub IN (
            SELECT cls FROM has JOIN safe_fillers USING (filler)
            WHERE prop = '{MENU}hasComponent' AND kind = 'only' AND filler_kind != 'literal'
        ) THEN 'yes'
        ELSE 'unknown'
    END AS verdict
    FROM under WHERE sup = '{MENU}Item'
)"""

_COMMON_CTES = f"{ontology_sql.COMMON_CTES}, {HELPER_CTES}"

MEATLESS_VERDICTS = f"WITH {_COMMON_CTES}, {VERDICT_CTES} SELECT * FROM verdicts"

UNION_SUBCLASSES = f"""
WITH {_COMMON_CTES},
covers AS (
    SELECT defined_class, members, unnest(members) AS member FROM definitions JOIN unions USING (node)
)
SELECT * FROM (
    SELECT sub, defined_class AS sup, 'member' AS rule FROM covers JOIN under ON under.sup = member
    UNION SELECT defined_class, sup, 'common' FROM covers JOIN under ON sub = member
    GROUP BY defined_class, members, sup HAVING count(DISTINCT member) = len(members)
) WHERE sub != sup"""

UNIVERSAL_MEMBERS = f"""
WITH {_COMMON_CTES},
candidates AS (
    SELECT DISTINCT h.cls, defined_class, given.members AS given, allowed.members AS allowed
    FROM qualified q JOIN under u ON u.sup = base AND q.kind = 'only'
    JOIN has h ON h.cls = u.sub AND h.prop = q.prop AND h.filler_kind != 'literal'
    JOIN choices given ON given.filler = h.filler JOIN choices allowed ON allowed.filler = q.filler
    WHERE h.kind = 'only' OR (h.kind = 'some' AND h.prop IN (SELECT prop FROM functional))
)
SELECT DISTINCT cls, defined_class
FROM (SELECT *, unnest(given) AS sub FROM candidates) JOIN under USING (sub)
WHERE list_contains(allowed, sup)
GROUP BY cls, defined_class, given, allowed HAVING count(DISTINCT sub) = len(given)"""

CARDINALITY_MEMBERS = f"""
WITH {_COMMON_CTES},
options AS (
    SELECT DISTINCT h.cls, defined_class, h.prop, try_cast(q.filler AS INT) AS n, h.filler
    FROM qualified q JOIN under u ON u.sup = base AND q.kind = 'min'
    JOIN has h ON h.cls = u.sub AND h.prop = q.prop AND h.kind = 'some' AND h.filler_kind = 'iri'
),
rivals AS (
    SELECT x.cls, x.prop, x.filler, list(DISTINCT y.filler) AS earlier
    FROM options x JOIN options y ON x.cls = y.cls AND x.prop = y.prop AND y.filler < x.filler
    JOIN placed a ON a.iri = x.filler
    JOIN placed b ON b.iri = y.filler AND a.group_id = b.group_id AND a.member != b.member
    GROUP BY ALL
),
cliques(cls, defined_class, prop, n, chosen) AS (
    SELECT cls, defined_class, prop, n, [filler] FROM options
    UNION ALL
    SELECT cls, defined_class, prop, n, list_append(chosen, filler)
    FROM cliques JOIN rivals USING (cls, prop) WHERE len(chosen) < n AND list_has_all(earlier, chosen)
)
SELECT DISTINCT cls, defined_class FROM cliques WHERE len(chosen) = n"""

UNSATISFIABLE_CLASSES = f"""
WITH {_COMMON_CTES},
needs AS (SELECT DISTINCT cls, prop, filler, filler_kind FROM has WHERE kind = 'some'),
domains AS (
    SELECT s AS prop, o FROM facts WHERE p = '{RDFS}domain'
    UNION SELECT prop, o FROM superproperties JOIN facts ON s = parent AND p = '{RDFS}domain'
),
cases AS (
    SELECT iri AS cls, 1 AS reason, '' AS prop, iri FROM iris
    UNION SELECT cls, 2, '', unnest([cls, o]) FROM needs JOIN domains USING (prop)
    UNION SELECT cls, 3, prop, filler FROM needs JOIN functional USING (prop) WHERE filler_kind = 'iri'
),
broken(cls, reason) AS (
    SELECT cls, reason FROM cases JOIN placed USING (iri)
    GROUP BY cls, reason, prop, group_id HAVING count(DISTINCT member) > 1
    UNION SELECT needs.cls, 4 FROM broken JOIN needs ON filler = broken.cls AND filler_kind = 'iri'
)
SELECT cls, ['parents', 'domain', 'functional', 'needs'][min(reason)] AS reason FROM broken GROUP BY cls"""

DOMAIN_AND_RANGE_TYPES = f"""
WITH {_COMMON_CTES},
derived AS (
    SELECT t.s AS entity, b.o AS cls, 'domain' AS rule
    FROM triples t JOIN facts b ON b.s = t.p AND b.p = '{RDFS}domain' WHERE NOT starts_with(t.s, '_:')
    UNION SELECT t.o, b.o, 'range'
    FROM triples t JOIN facts b ON b.s = t.p AND b.p = '{RDFS}range' WHERE t.o_kind = 'iri'
    UNION SELECT cls, b.o, 'restriction'
    FROM stated JOIN facts b ON b.s = prop AND b.p = '{RDFS}domain' WHERE kind IN ('some', 'value')
)
SELECT derived.*, if(rule = 'restriction', sub, s) IS NOT NULL AS stated
FROM derived LEFT JOIN types ON s = entity AND o = cls LEFT JOIN steps ON sub = entity AND sup = cls"""

LIFTED_STATEMENTS = f"""
WITH {_COMMON_CTES},
statements AS (
    SELECT s, p, o, 'fact' AS form FROM facts
    UNION SELECT cls, prop, filler, 'some' FROM stated WHERE kind = 'some' AND filler_kind = 'iri'
)
SELECT s, parent AS p, o, form FROM statements JOIN superproperties ON prop = statements.p
WHERE NOT starts_with(parent, '_:')
EXCEPT SELECT * FROM statements"""

REVERSED_FACTS = f"""
WITH {_COMMON_CTES}
SELECT facts.o AS s, inverse AS p, facts.s AS o FROM facts JOIN inverses USING (p)
EXCEPT SELECT * FROM facts"""

TRANSITIVE_FACTS = f"""
WITH {_COMMON_CTES},
transitive AS (SELECT s AS root FROM types WHERE o = '{OWL}TransitiveProperty'),
families AS (
    SELECT root, root AS p FROM transitive
    UNION SELECT root, prop FROM transitive JOIN superproperties ON parent = root
),
arcs AS (
    SELECT root, s AS a, o AS b FROM families JOIN facts USING (p)
    UNION SELECT root, o, s FROM families JOIN inverses USING (p) JOIN facts ON facts.p = inverse
),
paths(s, p, o, hops) USING KEY (s, p, o) AS (
    SELECT a, root, b, 1 FROM arcs
    UNION ALL
    SELECT DISTINCT x.s, x.p, b, x.hops + 1 FROM paths x JOIN arcs ON root = x.p AND a = x.o
    WHERE NOT EXISTS (SELECT 1 FROM recurring.paths k WHERE k.s = x.s AND k.p = x.p AND k.o = b)
)
SELECT paths.*, facts.s IS NOT NULL AS stated FROM paths LEFT JOIN facts USING (s, p, o)"""

FUNCTIONAL_CONFLICTS = f"""
WITH {_COMMON_CTES},
valued AS (
    SELECT 'functional' AS axiom, prop, s AS node, o AS val FROM facts JOIN functional ON prop = p
    UNION SELECT 'inverse_functional', p, o, s FROM facts
    WHERE p IN (SELECT s FROM types WHERE o = '{OWL}InverseFunctionalProperty')
),
by_type AS (SELECT DISTINCT s AS val, group_id, member FROM types JOIN placed ON iri = o)
SELECT axiom, prop, node, x.val AS value_a, y.val AS value_b, CASE
    WHEN EXISTS (
        SELECT 1 FROM grouped a JOIN grouped b USING (kind, group_id)
        WHERE kind = 'different' AND a.member = x.val AND b.member = y.val
    ) THEN 'different'
    WHEN EXISTS (
        SELECT 1 FROM by_type a JOIN by_type b USING (group_id)
        WHERE a.val = x.val AND b.val = y.val AND a.member != b.member
    ) THEN 'disjoint'
    ELSE 'same'
END AS verdict
FROM valued x JOIN valued y USING (axiom, prop, node) WHERE x.val < y.val"""

INDIVIDUAL_TYPES = f"""
WITH {_COMMON_CTES},
defining AS (
    SELECT * FROM definitions
    UNION SELECT defined_class, member FROM definitions JOIN listed USING (node)
    WHERE p = '{OWL}intersectionOf' AND member_kind != 'literal'
),
first_classes AS (
    SELECT s AS individual, o AS sub FROM types WHERE o != '{OWL}NamedIndividual'
    UNION SELECT member, defined_class FROM defining JOIN listed USING (node)
    WHERE p = '{OWL}oneOf' AND member_kind = 'iri'
)
SELECT DISTINCT individual, sup AS cls, types.s IS NOT NULL AS stated
FROM first_classes JOIN under USING (sub) LEFT JOIN types ON s = individual AND o = sup
WHERE individual IN (SELECT s FROM types WHERE o = '{OWL}NamedIndividual')"""
