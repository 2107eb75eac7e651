"""SQL expressions that extract URL components. A null URL, or one without `://`, yields empty strings."""

from graphweft.functions.sql_text import ascii_lower

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: str) -> str:
    """Return a SQL expression for the ASCII-lowercased host: the text after the first `://` up to a `/`, `?` or `#`."""
    return ascii_lower(
        f"regexp_extract(coalesce({url}, ''), '{_URL_PARTS_PATTERN}', 1)"
    )


def url_path(url: str) -> str:
    """Return a SQL expression for the path: the text after the host up to a `?` or `#`."""
    return f"regexp_extract(coalesce({url}, ''), '{_URL_PARTS_PATTERN}', 2)"
