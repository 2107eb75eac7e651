"""Helpers for building and parsing view graph vertex uids. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The fixed vertex labels and the two edge labels.
USER_LABEL = "User"
STATUS_LABEL = "Status"
VIEW_EDGE = "view"
DELETED_EDGE = "deleted"


def user_uid(user_id: str = "user_id") -> Column:
    """Build a user's vertex uid, e.g. `User_7` for user 7."""
    return expr(f"concat('{USER_LABEL}_', {user_id})")


def object_uid(label: str = "object_label", object_id: str = "object_id") -> Column:
    """Build an object's vertex uid, e.g. `job7` for object 7 with label `job`."""
    return expr(f"concat({label}, {object_id})")


def entity_id(uid: str = "uid", label: str = "label") -> Column:
    """Extract the integer id from the uid of a vertex with the given label, or null if there is none."""
    prefix = f"if({label} = '{USER_LABEL}', '{USER_LABEL}_', {label})"
    digits = (
        f"if(startswith({uid}, {prefix}), substr({uid}, length({prefix}) + 1), NULL)"
    )
    return expr(f"try_cast({digits} AS BIGINT)")
