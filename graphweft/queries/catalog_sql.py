"""DuckDB reference SQL that defines the expected results of the catalogue queries."""

from graphweft.queries import inference_sql, ontology_sql
from graphweft.queries.ontology_sql import TERMS_CTE, local_name
from graphweft.vocabulary import MENU, OWL, RDF, RDFS

_COMMON_CTES = f"""{ontology_sql.COMMON_CTES},
parts AS (
    SELECT cls AS item, filler AS component FROM stated
    WHERE prop = '{MENU}hasComponent' AND kind = 'some' AND filler_kind = 'iri'
),
named_items AS (SELECT sub AS item FROM under WHERE sup = '{MENU}NamedItem'),
named_parts AS (SELECT * FROM parts JOIN named_items USING (item)),
categories AS (SELECT sub AS category FROM steps WHERE sup = '{MENU}Component'),
hot AS (
    SELECT cls AS component FROM stated JOIN under ON sub = cls AND sup = '{MENU}Component'
    WHERE prop = '{MENU}hasLevel' AND kind = 'some' AND filler = '{MENU}Hot' AND filler_kind = 'iri'
)"""

_MENU_CTES = f"""
held AS (SELECT DISTINCT cls, prop, kind, filler FROM has WHERE filler_kind = 'iri'),
contents AS (
    SELECT cls AS item, filler AS component FROM held WHERE prop = '{MENU}hasComponent' AND kind = 'some'
),
heats AS (
    SELECT cls AS component, filler AS level,
        list_position(['{MENU}Gentle', '{MENU}Warm', '{MENU}Hot'], filler) AS heat
    FROM held WHERE prop = '{MENU}hasLevel' AND kind = 'some' AND heat > 0
),
menu AS (
    SELECT item,
        coalesce((
            SELECT min(o) FROM triples
            WHERE s = i.item AND p = '{RDFS}label' AND o_kind = 'literal' AND lower(lang) = 'en'
        ), string_split(item, '#')[-1]) AS name,
        (SELECT arg_max(level, heat) FROM contents c JOIN heats USING (component) WHERE c.item = i.item)
            AS level,
        (SELECT min(filler) FROM held WHERE cls = i.item AND prop = '{MENU}hasOrigin' AND kind = 'value')
            AS origin,
        coalesce((SELECT list_sort(list(component)) FROM contents c WHERE c.item = i.item), [])
            AS components
    FROM named_items i WHERE item != '{MENU}NamedItem'
)"""

CLASSES_WITH_COMPONENT_RESTRICTION = f"""
WITH {_COMMON_CTES}
SELECT DISTINCT s AS cls FROM links WHERE p = '{RDFS}subClassOf'
    AND o IN (SELECT s FROM links WHERE p = '{RDF}type' AND o = '{OWL}Restriction')
    AND o IN (SELECT s FROM links WHERE p = '{OWL}onProperty' AND o = '{MENU}hasComponent')"""

ITEMS_WITH_DIRECT_VEGETABLE = f"""{CLASSES_WITH_COMPONENT_RESTRICTION}
    AND o IN (
        SELECT a.s FROM links a JOIN links b ON b.s = a.o WHERE a.p = '{OWL}someValuesFrom'
            AND b.p = '{RDFS}subClassOf' AND b.o = '{MENU}VegetableComponent'
    )"""

ITEMS_WITH_FISH_OR_VEGETABLE = f"""
WITH {_COMMON_CTES}
SELECT u.sup AS category, item, list_sort(list(component)) AS components, count(*) AS n_components,
    count(steps.sub) > 0 AS direct
FROM parts JOIN under u ON u.sub = component LEFT JOIN steps ON steps.sub = u.sub AND steps.sup = u.sup
WHERE u.sup IN ('{MENU}FishComponent', '{MENU}VegetableComponent') GROUP BY u.sup, item"""

HOT_COMPONENTS = f"WITH {_COMMON_CTES} SELECT component FROM hot"

HOT_ITEMS = f"""
WITH {_COMMON_CTES}
SELECT item, list_sort(list(component)) AS hot_components
FROM named_parts JOIN hot USING (component) GROUP BY item"""

ITEMS_WITH_TWO_CHEESES = f"""
WITH {_COMMON_CTES}
SELECT item, count(sub) AS n_cheeses, bool_or(component = '{MENU}CheeseBlendComponent') AS has_blend
FROM named_parts LEFT JOIN under ON sub = component AND sup = '{MENU}CheeseComponent'
GROUP BY item HAVING n_cheeses >= 2 OR has_blend"""

ORIGIN_GROUPS = f"""
WITH {_COMMON_CTES}
SELECT cls, min(filler) AS origin, list_sort(list(filler)) AS origins,
    count(*) OVER (PARTITION BY min(filler)) AS group_size
FROM stated WHERE prop = '{MENU}hasOrigin' AND kind = 'value' AND filler_kind = 'iri' GROUP BY cls"""

PROPERTY_VALUES = f"""
WITH {_COMMON_CTES}
SELECT cls, prop, filler, min(distance) > 0 AS inherited FROM has
WHERE prop IN ('{MENU}hasComponent', '{MENU}hasBase', '{MENU}hasLevel')
    AND kind IN ('some', 'value') AND filler_kind = 'iri'
GROUP BY ALL"""

ITEMS_BY_COMPONENT = f"""
WITH {_COMMON_CTES}, {TERMS_CTE}
SELECT component, item FROM parts JOIN terms ON term = component AND lookup_kind = 'with_component'"""

CATEGORY_MEMBERS = f"""
WITH {_COMMON_CTES}
SELECT category, sub AS member, count(*) OVER (PARTITION BY category) AS n_members
FROM categories JOIN under ON sup = category"""

ITEMS_WITHOUT_FISH = f"""
WITH {_COMMON_CTES}
SELECT item, count(sub) = 0 AS free_of_subclasses
FROM named_parts LEFT JOIN under ON sub = component AND sup = '{MENU}FishComponent'
GROUP BY item HAVING bool_and(component != '{MENU}FishComponent')"""

ITEMS_PER_CATEGORY = f"""
WITH {_COMMON_CTES}
SELECT category, count(DISTINCT item) AS n_items
FROM categories JOIN under ON sup = category LEFT JOIN named_parts ON component = sub GROUP BY ALL"""

COMPONENT_PAIRS = f"""
WITH {_COMMON_CTES},
labelled AS (SELECT *, {local_name("component")} AS name FROM parts)
SELECT least(a.name, b.name) || '+' || greatest(a.name, b.name) AS pair_key, count(*) AS n
FROM labelled a JOIN labelled b USING (item) WHERE a.component < b.component GROUP BY ALL"""

FREQUENT_COMPONENT_SETS = f"""
WITH {_COMMON_CTES},
needed AS (SELECT greatest(2, (count(DISTINCT item) + 99) // 100) AS n FROM parts),
holders(components, item) AS (
    SELECT [component], item FROM parts
    UNION ALL
    SELECT list_append(components, component), item FROM holders JOIN parts USING (item)
    WHERE component > components[-1]
    QUALIFY count(*) OVER (PARTITION BY components, component) >= (SELECT n FROM needed)
)
SELECT components, len(components)::INT AS set_size, count(*) AS n_items
FROM holders WHERE len(components) > 1 GROUP BY components"""

FULL_MENU = f"WITH {_COMMON_CTES}, {_MENU_CTES} SELECT * FROM menu"

VEGETARIAN_MENU = f"""
WITH {_COMMON_CTES}, {_MENU_CTES}, {inference_sql.HELPER_CTES}, {inference_sql.VERDICT_CTES}
SELECT * FROM menu WHERE item IN (SELECT item FROM verdicts WHERE verdict = 'yes')"""
