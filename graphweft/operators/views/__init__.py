"""Operators on the user-object view graph: counts, charts, soft deletion and recommendations.

An object is identified by (object_label, object_id); users are shared across all labels. The operators
use these tables:

* `views`: object_label, object_id, user_id, view_date. May contain duplicates.
* `audience`: distinct (object_label, object_id, user_id) rows.
* `hidden`, `objects`: distinct (object_label, object_id) rows.
"""
