"""OWL ontology inference, implemented with bulk joins.

`facts`, `constructs` and `contradictions` each apply one kind of axiom to the asserted hierarchy.
`existential`, `subsumption` and `extended` apply progressively larger rule sets until a fixpoint is reached.
All rules are sound, but no rule set is complete for OWL DL, since no rule reasons by cases.
"""
